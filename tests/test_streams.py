"""Tests for the streaming queries, restarting each query between input batches."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from quadlake.cli import main
from quadlake.model import LINK
from quadlake.settings import MediaRules
from quadlake.sinks.store import Transaction
from quadlake.sources.landed import RESPONSE
from quadlake.streaming import responses, video
from quadlake.streaming.replay import replay
from quadlake.streaming.sink import run_available_now
from tests.campus import CHANNEL, at, make_enrollment_page, node
from tests.compare import collect_sorted_rows

RULES = MediaRules()


def run_stream_with_failure(writer, published: bool) -> None:
    """Fail the first micro-batch just before or after its table commit, so Spark replays it."""
    original_publish = Transaction.publish

    def failing_publish(txn: Transaction):
        if published:
            original_publish(txn)
        raise OSError("made-up crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Transaction, "publish", failing_publish)
        run_available_now(writer)


@pytest.mark.parametrize("published", [False, True])
def test_late_start_events_are_counted_exactly_once_after_failure(
    campus, deliver, store, published
):
    for event_time in ("03-08 02:30", "04-20 00:00", "03-08 02:10"):
        campus.event(event_time)
    run_available_now(
        video.keep_hours_current(deliver("media_events", 0, 1), store, RULES)
    )
    writer = video.keep_hours_current(deliver("media_events", 2, 2), store, RULES)
    run_stream_with_failure(writer, published)
    run_available_now(writer)
    assert collect_sorted_rows(store.read(video.LIVE_HOURLY)) == [
        ("2020-03-08 02", 100, at("03-08 02:30"), 3),
        ("2020-04-20 00", 100, at("04-20 00:00"), 1),
    ]


def test_one_hour_watermark_finalizes_windows_and_drops_late_events(
    campus, deliver, store
):
    for event_time in ("01:30", "02:59:59.999999", "01:40", "03:00", "01:50", "05:00"):
        campus.event(f"03-08 {event_time}")
    campus.event("03-09 00:00", action="Paused")

    def run_and_collect_windows(
        *row_indices: int, inject_failure: bool = False
    ) -> list[tuple]:
        writer = video.append_closed_hours(
            deliver("media_events", *row_indices), store, RULES
        )
        if inject_failure:
            run_stream_with_failure(writer, published=True)
        run_available_now(writer)
        return [
            (row[0][-2:], row[3])
            for row in collect_sorted_rows(store.read(video.CLOSED_HOURLY))
        ]

    assert run_and_collect_windows(0, 1, 6) == []
    assert run_and_collect_windows(2, 3, inject_failure=True) == [("01", 2)]
    assert run_and_collect_windows(4, 5) == [("01", 2), ("02", 1), ("03", 1)]


def test_unmatched_courses_aggregate_under_null_account(campus, deliver, store):
    campus.stored(100)
    for course_id in (100, 7, 8):
        campus.event("03-08 23:30", course_id)
    for row_indices in ((0, 1), (2,), (0, 1)):
        events = deliver("media_events", *row_indices)
        run_available_now(
            video.keep_account_days_current(
                events, campus.table("stored_courses"), store, RULES
            )
        )
    assert collect_sorted_rows(
        store.read(video.ACCOUNT_DAY), "account_id", "starts"
    ) == [(None, 3), (10, 2)]


def test_events_are_deduplicated_on_all_columns_except_arrival_time(
    campus, deliver, store
):
    variants = [
        {"type": "a;", "action": None},
        {"type": "a;", "action": None, "stored": "09-01 00:00"},
        {"type": "a;", "action": ""},
        {"type": "a", "action": ";"},
        {"type": None, "action": "a;"},
    ]
    for variant in variants:
        campus.event("03-08 02:30", event_id=1, **variant)
    campus.event("08-01 00:00")
    for row_indices in ((0, 0, 2), (5,), (1, 3, 4, 2)):
        run_available_now(
            video.store_events_once(deliver("media_events", *row_indices), store)
        )
    assert store.live().row_count(video.CLEAN_EVENT) == 5


@pytest.mark.parametrize("in_place", [False, True])
def test_table_is_replayed_in_three_batches(
    spark, campus, deliver, store, tmp_path, in_place
):
    for course_id in range(6):
        campus.entry("m", "03-02", f"{CHANNEL}{course_id}")
        deliver("media_entries", course_id)
    entries = replay(spark, str(tmp_path), "media_entries", in_place=in_place)
    run_available_now(video.add_new_links(entries, store, RULES))
    assert collect_sorted_rows(store.read(LINK).groupBy("batch").count()) == [
        (1, 2),
        (2, 2),
        (3, 2),
    ]


def test_links_are_deduplicated_across_batches(campus, deliver, store):
    campus.entry("m", "03-02", f"{CHANNEL}1")
    campus.entry("m", "03-02", f"{CHANNEL}01,{CHANNEL}2")
    for row_index in (0, 1):
        run_available_now(
            video.add_new_links(deliver("media_entries", row_index), store, RULES)
        )
    assert collect_sorted_rows(store.read(LINK), "course_id", "batch") == [
        (1, 1),
        (2, 2),
    ]


def test_rejects_table_written_with_different_checkpoint(campus, deliver, store):
    campus.event("03-08 02:30")
    txn = store.draft()
    txn.notes["stream:live_hourly"] = {"query_id": "another", "batch_id": 5}
    txn.publish()
    with pytest.raises(StreamingQueryException, match="lost its checkpoint"):
        run_available_now(
            video.keep_hours_current(deliver("media_events", 0), store, RULES)
        )


def test_keeps_latest_enrollment_regardless_of_arrival_order(campus, deliver, store):
    campus.respond(
        "enrollments", 100, make_enrollment_page(node(1, state="first"), node(2))
    )
    campus.respond("enrollments", 100, make_enrollment_page(node(2, state="second")))
    campus.respond(
        "enrollments", 100, make_enrollment_page(node(1), node(1, state=None))
    )
    for row_indices in ((2,), (0,), (1, 0)):
        run_available_now(
            responses.keep_enrollments_current(
                deliver("response_log", *row_indices), store
            )
        )
    columns = ("enrollment_id", "workflow_state", "response_id")
    assert collect_sorted_rows(store.read(responses.LIVE_ENROLLMENT), *columns) == [
        (1, None, 3),
        (2, "second", 2),
    ]


def test_fetch_state_retains_page_success_and_deduplicates_responses(
    campus, deliver, store
):
    campus.respond("tabs", 1, "[]")
    campus.respond("tabs", 1, "", page=2)
    campus.respond("tabs", 1, "[]", status=500)
    columns = ("attempts", "good_pages", "failing_pages", "last_status")
    for row_indices, expected in (((2,), (1, 0, 1, 500)), ((0, 1, 2), (3, 1, 1, 500))):
        run_available_now(
            responses.track_fetch_state(deliver("response_log", *row_indices), store)
        )
        assert collect_sorted_rows(store.read(responses.FETCH_STATE), *columns) == [
            expected
        ]


def test_ingest_is_idempotent_and_quarantines_malformed_lines(campus, store, tmp_path):
    campus.respond(
        "tabs", 1, ' a\n"\\\N{GRINNING FACE} ', requested_at=at("03-08 02:30:00.000001")
    )
    campus.respond("tabs", 2, None)
    first, second = (
        json.dumps(row, default=str) for row in campus.rows["response_log"]
    )
    # Synthetic malformed lines, mapped to their expected quarantine reasons.
    malformed_lines = {
        first[:-1]: "not valid JSON",
        first * 2: "not valid JSON",
        "[1]": "not a response",
    }
    landing_dir = Path(tmp_path, "landing")
    landing_dir.mkdir()
    for name, lines in (
        ("a", [first, first, *malformed_lines]),
        ("b", [first, second]),
        (None, []),
    ):
        if name:
            (landing_dir / f"{name}.jsonl").write_text("\n".join(lines))
        main(["stream", "ingest", "--input", str(landing_dir), "--output", store.root])
    assert collect_sorted_rows(store.read(RESPONSE)) == collect_sorted_rows(
        campus.table("response_log")
    )
    quarantined_df = store.read(responses.LINE_QUARANTINE)
    assert collect_sorted_rows(quarantined_df, "line", "reason") == sorted(
        malformed_lines.items()
    )
