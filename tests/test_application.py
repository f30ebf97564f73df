"""Tests for the CLI, job run history and migrations."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from quadlake import model
from quadlake.cli import main
from quadlake.jobs import migration, run_log, runner
from quadlake.jobs.outcome import SourceStatus
from quadlake.plans.runs.history import JOB_NAMES
from quadlake.settings import utc_now
from tests.campus import CHANNEL, at, make_df
from tests.compare import collect_sorted_rows
from tests.odd_campus import FLOAT_UNSAFE_INT, build_edge_case_campus


def test_run_skips_cancelled_and_unknown_jobs(campus, store, tmp_path, caplog):
    campus.respond("courses", "1-1", None, status=500)
    campus.event("03-08 02:30")
    options_file = tmp_path / "nightly.options"
    options_file.write_text(
        f"--input {campus.write(tmp_path / 'landed')}\n"
        f"--output {store.root}  # the reporting tables\n"
        "--run-time 2020-03-09T01:00-05:00 --require-complete\n"
    )
    start_time = utc_now().replace(microsecond=0)
    assert main(["run", f"@{options_file}", "catalog", "rosters", "Media"]) == 1
    assert "'rosters'" in caplog.text and "CATALOG was cancelled" in caplog.text
    assert {table.name for table in runner.ALL_TABLES} <= set(store.live().table_names)

    assert main(["clear", "media", "--output", store.root]) == 0
    assert store.live().is_empty(model.HOURLY)
    assert main(["run", f"@{options_file}", "MEDIA"]) == 0
    assert collect_sorted_rows(store.read(model.HOURLY), "id", "run") == [(1, 1)]

    runs = collect_sorted_rows(
        store.read(model.JOB_RUN), "job_run_id", "job_name", "started_at", "finished_at"
    )
    assert [run[:2] for run in runs] == [(1, "MEDIA"), (2, "MEDIA")]
    assert start_time <= runs[0][2] <= runs[0][3] <= runs[1][2] <= utc_now()
    assert collect_sorted_rows(store.read(model.SOURCE_STATUS))[2:] == [
        (2, 1, "EVENT_STORE", at("03-09 06:00")),
        (2, 2, "MEDIA_API", at("03-09 06:00")),
    ]


def test_query_command_saves_full_result(spark, campus, tmp_path):
    campus.entry("m", "03-02", f"Ours>site>channels>1,{CHANNEL}2")
    input_dir = campus.write(tmp_path / "landed")
    output_dir = str(tmp_path / "links")
    main(
        [
            "query",
            "media_course_links",
            "--input",
            input_dir,
            "--save",
            output_dir,
            "--category-root=Ours",
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(output_dir)) == [("m", 1, False)]


def test_jobs_read_responses_written_by_fetch(campus, store, tmp_path, caplog):
    campus.term(7, "Winter")
    input_args = ["--input", campus.write(tmp_path / "landed")]
    responses_dir = str(tmp_path / "fetched")
    # The URL scheme is unsupported, so the request fails without touching the network.
    main(
        [
            "fetch",
            *input_args,
            "--output",
            responses_dir,
            "--url",
            "courses=none:{id}",
            "--attempts=1",
        ]
    )
    options = [
        "--output",
        store.root,
        "--responses",
        responses_dir,
        "--require-complete",
    ]
    assert main(["run", "catalog", *input_args, *options]) == 1
    assert "page 1 of courses 1-7" in caplog.text


def test_maintenance_commands_run_against_shared_store(store, tmp_path, capsys):
    input_dir = build_edge_case_campus().write(tmp_path / "landed")
    output_args = ["--output", store.root]
    for command in ("merge-hours", "record-reports", "merge-archive"):
        assert main([command, "--input", input_dir, *output_args]) == 0
    for command in ("compact-hours", "delete-ended-terms", "tables"):
        assert main([command, *output_args]) == 0
    table_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert table_names == [
        "course",
        "exact_hourly",
        "hourly",
        "job_run",
        "source_status",
        "unknown_job",
    ]


def test_history_job_names_match_registered_jobs():
    assert tuple(runner.JOBS) == JOB_NAMES


def test_source_status_requires_known_source_and_utc():
    with pytest.raises(ValueError, match="Unknown"):
        SourceStatus("lms_api", at("03-01"))
    with pytest.raises(ValueError, match="UTC"):
        SourceStatus("LMS_API", datetime.now(timezone(timedelta(hours=1))))


def test_record_reports_skips_already_recorded_reports(store):
    reports_df = build_edge_case_campus().table("job_reports")
    run_log.record_reports(reports_df.filter("report_id > 1"), store)
    release = run_log.record_reports(reports_df, store)
    assert collect_sorted_rows(
        release.read(model.JOB_RUN), "job_run_id", "report_id", "duration_text"
    ) == [
        (1, 2, "00:00:00"),
        (2, 3, "00:00:00"),
        (3, 1, "111:06:40"),
    ]
    statuses = collect_sorted_rows(
        release.read(model.SOURCE_STATUS), "job_run_id", "position"
    )
    assert statuses == [(1, 1), (1, 2), (3, 1), (3, 2), (3, 6)]
    assert collect_sorted_rows(release.read(run_log.UNKNOWN_JOB)) == [
        (None, 1),
        (" MEDIA", 1),
    ]


def test_prepare_tables_migrates_outdated_schema(store):
    old_table = model.Table(
        "account", (), model.parse_fields("name string, account_id int, old int")
    )
    draft = store.draft()
    draft.replace(old_table, make_df(old_table.schema, [("Arts", 1, 0)]))
    draft.publish()
    for _ in range(2):
        migration.prepare_tables(store, [model.ACCOUNT, model.TERM])
    assert (store.live().number, store.live().table_names) == (2, ["account", "term"])
    assert collect_sorted_rows(store.read(model.ACCOUNT)) == [(1, "Arts", None)]


def test_only_pending_migrations_are_applied(store):
    campus = build_edge_case_campus()
    table = migration.MERGED_COURSE
    archived_df = campus.table("legacy_courses")
    stored_df = campus.table("stored_courses")
    assert "sis_id_as_text" in migration.merge_archived_courses(
        archived_df, stored_df, store
    )
    assert migration.merge_archived_courses(archived_df, stored_df, store) == []

    extended_migrations = {
        **migration.COURSE_MIGRATIONS,
        "shout": lambda df: df.withColumn("name", F.upper("name")),
    }
    assert migration.apply_migrations(
        store, table, archived_df, extended_migrations
    ) == ["shout"]
    assert collect_sorted_rows(store.read(table).filter("origin = 'legacy'")) == [
        (
            800,
            str(FLOAT_UNSAFE_INT),
            "NEWER",
            10,
            None,
            at("03-08 02:30"),
            None,
            "completed",
            "legacy",
        )
    ]
