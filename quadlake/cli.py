"""Command-line interface. Use @FILE to read options from a file."""

from __future__ import annotations

import argparse
import inspect
import logging
import shlex
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from quadlake import model
from quadlake.jobs import harvest, landing, media, migration, retention, run_log, runner
from quadlake.jobs.outcome import JobCancelled
from quadlake.plans.gathered import StagingTables
from quadlake.plans.responses.retries import RetryPolicy
from quadlake.registry import get_all_queries
from quadlake.session import build_session
from quadlake.settings import MediaRules, Settings, as_utc, start_of_day, utc_now
from quadlake.sinks.formats import CSV, PARQUET
from quadlake.sinks.store import TableStore
from quadlake.sources.json_lines import stream_lines
from quadlake.sources.landed import RESPONSE, read_landed, stream_landed
from quadlake.sources.web import HttpClient, PagedService
from quadlake.streaming import responses, video
from quadlake.streaming.sink import run_available_now

STREAMS = (
    "ingest",
    "fetch-state",
    "enrollments",
    "events",
    "hours",
    "closed-hours",
    "accounts",
    "links",
)
_APPENDED_TABLES = (
    *model.MEDIA_TABLES,
    *model.RUN_TABLES,
    model.MEDIA_FINDING,
    landing.LANDED_EVENT,
    video.CLOSED_HOURLY,
    video.CLEAN_EVENT,
    responses.ATTEMPT,
    responses.LINE_QUARANTINE,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quadlake").setLevel(options.log_level)
    spark = SparkSession.getActiveSession() or build_session()
    return options.command(spark, options) or 0


def _run_jobs_command(spark: SparkSession, options: Namespace) -> int:
    """Run jobs in order and record the runs. Exit with 1 if any job is cancelled or unknown."""
    inputs = {}
    if options.responses:
        snapshot = TableStore(spark, options.responses).live()
        if snapshot.is_empty(RESPONSE):
            raise SystemExit(f"{options.responses} holds no responses")
        inputs["response_log"] = snapshot.read(RESPONSE)
    if options.events:
        inputs["media_events"] = _events(spark, options)
    data = StagingTables(spark, options.input, _build_settings(options), inputs)
    summary = runner.run_jobs(data, TableStore(spark, options.output), options.jobs)
    return 1 if summary.cancelled or summary.unknown else 0


def _query_command(spark: SparkSession, options: Namespace) -> None:
    """Show the first rows of a query result, or save the full result."""
    query = get_all_queries()[options.name]
    accepts_settings = "settings" in inspect.signature(query).parameters
    df = query(
        spark,
        options.input,
        **{"settings": _build_settings(options)} if accepts_settings else {},
    )
    if options.save:
        (CSV if options.csv else PARQUET).write(df, options.save)
    else:
        df.show(truncate=60)


def _stream_command(spark: SparkSession, options: Namespace) -> None:
    """Update a table from a file stream. Each stream requires its own output directory."""
    writer = _build_stream_writer(spark, options)
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _fetch_command(spark: SparkSession, options: Namespace) -> None:
    """Start or resume fetching the pages that the jobs require for the configured terms."""
    harvest.fetch_all_sources(
        StagingTables(spark, options.input, _build_settings(options)),
        dict(url.split("=", 1) for url in options.url),
        _build_service(options),
        TableStore(spark, options.output),
        RetryPolicy.standard(options.attempts),
    )


def _fetch_catalog_command(spark: SparkSession, options: Namespace) -> None:
    """Fetch the required listings from the fetch_requests table, then refresh the catalog."""
    data = StagingTables(spark, options.input, _build_settings(options))
    stores = TableStore(spark, options.responses), TableStore(spark, options.output)
    requests = data.landed("fetch_requests")
    policy = RetryPolicy.standard(options.attempts)
    try:
        harvest.fetch_and_refresh_catalog(
            data, requests, _build_service(options), *stores, policy
        )
    except JobCancelled as exc:
        raise SystemExit(f"The refresh was cancelled: {exc}") from exc


def _land_events_command(spark: SparkSession, options: Namespace) -> None:
    """Ingest incoming events by day into an event store that other commands read via --events."""
    events = read_landed(spark, options.input, "media_events")
    landing.land_events(events, TableStore(spark, options.output), options.run_time)


def _merge_hours_command(spark: SparkSession, options: Namespace) -> None:
    """Update the exact hourly counts, including late-arriving start events."""
    events = _events(spark, options)
    settings = _build_settings(options)
    store = TableStore(spark, options.output)
    media.merge_hourly_starts(events, store, settings.run_time, settings.media)


def _record_reports_command(spark: SparkSession, options: Namespace) -> None:
    """Add the landed job reports to the run history."""
    reports = read_landed(spark, options.input, "job_reports")
    run_log.record_reports(reports, TableStore(spark, options.output))


def _merge_archive_command(spark: SparkSession, options: Namespace) -> None:
    """Merge stored and archived courses into the course table, unless already merged."""
    data = StagingTables(spark, options.input)
    store = TableStore(spark, options.output)
    archived = data.landed("legacy_courses")
    stored = data.landed("stored_courses")
    migration.merge_archived_courses(archived, stored, store)


def _delete_ended_terms_command(spark: SparkSession, options: Namespace) -> None:
    """Delete terms that ended before the run date, cascading to their dependent rows."""
    retention.delete_ended_terms(
        TableStore(spark, options.output), start_of_day(options.run_time)
    )


def _compact_hours_command(spark: SparkSession, options: Namespace) -> None:
    """Compact the append-only hourly table to one row per hour and course."""
    media.compact_hourly_starts(TableStore(spark, options.output))


def _compact_command(spark: SparkSession, options: Namespace) -> None:
    """Compact the small data directories appended to tables by batch loads and streams."""
    retention.compact_tables(TableStore(spark, options.output), _APPENDED_TABLES)


def _clear_command(spark: SparkSession, options: Namespace) -> None:
    """Truncate a job's tables so that its next run starts from scratch."""
    retention.clear_tables(
        TableStore(spark, options.output), runner.JOBS[options.job].tables
    )


def _tables(spark: SparkSession, options: Namespace) -> None:
    """List the live tables and their data directories."""
    snapshot = TableStore(spark, options.output).live()
    for name in snapshot.table_names:
        print(name, *snapshot.folders(name), sep="\t")


def _build_service(options: Namespace) -> PagedService:
    headers = dict(map(str.strip, header.split(":", 1)) for header in options.header)
    query_paths = dict(query.split("=", 1) for query in options.graphql)
    queries = {
        source: Path(path).read_text(encoding="utf-8")
        for source, path in query_paths.items()
    }
    return PagedService(HttpClient(headers, queries=queries), options.connections)


def _events(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.events:
        return landing.read_landed_events(TableStore(spark, options.events).live())
    return read_landed(spark, options.input, "media_events")


def _build_stream_writer(spark: SparkSession, options: Namespace) -> DataStreamWriter:
    store = TableStore(spark, options.output)
    rules = _build_settings(options).media

    def read_stream(table: str) -> DataFrame:
        return stream_landed(spark, options.input, table, options.files_per_batch)

    match options.name:
        case "ingest":
            lines = stream_lines(spark, options.input, options.files_per_batch)
            return responses.ingest_lines(lines, store)
        case "fetch-state":
            return responses.track_fetch_state(read_stream("response_log"), store)
        case "enrollments":
            return responses.keep_enrollments_current(
                read_stream("response_log"), store
            )
        case "events":
            return video.store_events_once(read_stream("media_events"), store)
        case "hours":
            return video.keep_hours_current(read_stream("media_events"), store, rules)
        case "closed-hours":
            return video.append_closed_hours(read_stream("media_events"), store, rules)
        case "accounts":
            courses = read_landed(spark, options.input, "stored_courses")
            return video.keep_account_days_current(
                read_stream("media_events"), courses, store, rules
            )
        case _:
            return video.add_new_links(read_stream("media_entries"), store, rules)


def _build_settings(options: Namespace) -> Settings:
    apps = tuple(options.app or MediaRules.apps)
    rules = MediaRules(apps, options.category_root, options.default_mark)
    return Settings(
        options.run_time,
        options.csv,
        options.require_complete,
        rules,
        options.root_account,
    )


def _parse_utc_time(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


class _Parser(argparse.ArgumentParser):
    def convert_arg_line_to_args(self, arg_line: str) -> list[str]:
        return shlex.split(arg_line, comments=True)


def _build_parser() -> argparse.ArgumentParser:
    input_args, output_args, settings_args, http_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    input_args.add_argument("--input", required=True, help="folder of landed input")
    output_args.add_argument(
        "--output", required=True, help="folder of the stored tables"
    )
    settings_args.add_argument(
        "--run-time", type=_parse_utc_time, default=utc_now(), help="ISO time; now"
    )
    settings_args.add_argument("--csv", action="store_true", help="write CSV")
    settings_args.add_argument(
        "--require-complete", action="store_true", help="cancel on any gap"
    )
    settings_args.add_argument(
        "--default-mark", type=_parse_utc_time, default=MediaRules.default_mark
    )
    settings_args.add_argument(
        "--app", action="append", help="a video player whose events count"
    )
    settings_args.add_argument("--category-root", default=MediaRules.category_root)
    settings_args.add_argument(
        "--root-account", type=int, default=Settings.root_account
    )
    settings_args.add_argument(
        "--events", help="take the events from this output of land-events"
    )
    http_args.add_argument(
        "--header", action="append", default=[], metavar="'NAME: VALUE'"
    )
    http_args.add_argument(
        "--graphql", action="append", default=[], metavar="SOURCE=QUERY_FILE"
    )
    http_args.add_argument("--connections", type=int, default=PagedService.connections)
    http_args.add_argument("--attempts", type=int, default=3)

    parser = _Parser(prog="quadlake", description=__doc__, fromfile_prefix_chars="@")
    parser.add_argument("--log-level", type=str.upper, default="INFO")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Callable, *parents: argparse.ArgumentParser):
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        return subparser

    run_parser = add_command(
        "run", _run_jobs_command, input_args, output_args, settings_args
    )
    run_parser.add_argument(
        "jobs", nargs="+", metavar="JOB", help=", ".join(runner.JOBS)
    )
    run_parser.add_argument(
        "--responses", help="take the response log from this fetch or ingest output"
    )

    query_parser = add_command("query", _query_command, input_args, settings_args)
    query_parser.add_argument(
        "name", choices=list(get_all_queries()), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument("--save", help="a new folder for the whole result")

    stream_parser = add_command(
        "stream", _stream_command, input_args, output_args, settings_args
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help="keep running, with a batch every so often: '1 minute'"
    )
    stream_parser.add_argument("--files-per-batch", type=int)

    fetch_parser = add_command(
        "fetch", _fetch_command, input_args, output_args, settings_args, http_args
    )
    fetch_parser.add_argument(
        "--url", action="append", required=True, metavar="SOURCE=URL_WITH_{id}"
    )

    catalog_parser = add_command(
        "fetch-catalog",
        _fetch_catalog_command,
        input_args,
        output_args,
        settings_args,
        http_args,
    )
    catalog_parser.add_argument(
        "--responses", required=True, help="a folder for this run's responses"
    )

    add_command(
        "merge-hours", _merge_hours_command, input_args, output_args, settings_args
    )
    add_command(
        "land-events", _land_events_command, input_args, output_args, settings_args
    )
    add_command("compact", _compact_command, output_args)
    add_command("compact-hours", _compact_hours_command, output_args)
    add_command("record-reports", _record_reports_command, input_args, output_args)
    add_command("merge-archive", _merge_archive_command, input_args, output_args)
    add_command(
        "delete-ended-terms", _delete_ended_terms_command, output_args, settings_args
    )
    add_command("clear", _clear_command, output_args).add_argument(
        "job", type=str.upper, choices=list(runner.JOBS)
    )
    add_command("tables", _tables, output_args)
    return parser
