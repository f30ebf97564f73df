"""Tests for incremental loads: watermarks, late-arriving data, idempotency and restarts."""

from __future__ import annotations

from functools import partial

import pytest

from quadlake.jobs import media
from quadlake.jobs.drills import run_until_written
from quadlake.model import (
    EXACT_HOURLY,
    HOURLY,
    LINK,
    MEDIA,
    MEDIA_FINDING,
    MEDIA_TABLES,
)
from quadlake.settings import MediaRules, Settings
from quadlake.sinks.store import TableStore
from tests.campus import CHANNEL, at
from tests.compare import collect_tables, collect_sorted_rows
from tests.odd_campus import build_edge_case_campus

RULES = MediaRules()
FIRST = at("03-09 06:00")
SECOND = at("03-10 06:00")
THIRD = at("03-11 06:00")


@pytest.fixture
def events(campus):
    campus.event("03-08 02:30:00.000002")
    for microsecond in (1, 2, 3):
        campus.event(f"03-08 02:30:00.00000{microsecond}", stored="03-09 06:00:01")
    campus.event("03-10 00:00")
    return campus.table("media_events")


def test_append_load_counts_only_late_starts_after_watermark(events, store):
    load = partial(media.append_hourly_starts, events, rules=RULES)
    assert load(store, FIRST) == 1
    run_until_written(partial(load, run_time=SECOND), store, HOURLY)
    assert [load(store, SECOND), load(store, SECOND), store.live().number] == [1, 0, 2]
    columns = ("id", "run", "event_hour_utc", "event_count", "merged_rows")
    hour = "2020-03-08 02"
    assert collect_sorted_rows(store.read(HOURLY), *columns) == [
        (1, 1, hour, 1, 1),
        (2, 2, hour, 1, 1),
    ]

    assert [media.compact_hourly_starts(store) for _ in range(2)] == [1, 1]
    load(store, THIRD)
    assert collect_sorted_rows(store.read(HOURLY), *columns) == [
        (1, 1, hour, 2, 2),
        (3, 3, "2020-03-10 00", 1, 1),
    ]


def test_merge_load_counts_each_start_exactly_once(events, store):
    load = partial(media.merge_hourly_starts, events, rules=RULES)
    load(store, FIRST)
    run_until_written(partial(load, run_time=SECOND), store, EXACT_HOURLY)
    for run_time in (SECOND, SECOND, FIRST, THIRD):
        load(store, run_time)
    assert collect_sorted_rows(store.read(EXACT_HOURLY)) == [
        ("2020-03-08 02", 100, at("03-08 02:30:00.000003"), 4, 1, 2),
        ("2020-03-10 00", 100, at("03-10 00:00"), 1, 3, 3),
    ]


def test_inserts_new_media_and_only_adds_links_for_existing_media(campus, store):
    campus.entry("edge", "03-08 12:00", f"{CHANNEL}1,{CHANNEL}Shared", name=None)
    campus.entry(
        "edge", "03-08 12:00", f"{CHANNEL}2", fetched="03-10 00:00", name="Renamed"
    )
    campus.entry(
        "same", "03-08 12:00", "x,Campus_LMS", fetched="03-10 00:00", name="n" * 201
    )
    campus.entry("behind", "03-08 11:59:59", f"{CHANNEL}3", fetched="03-10 00:00")
    campus.entry("foreign", "03-09 00:00", "Other>Campus_LMS")
    load = partial(
        media.append_new_media, campus.table("media_entries"), store, rules=RULES
    )

    assert load(FIRST) == media.MediaLoadResult(
        1, (1, 0), flawed_media=1, invalid_course_ids=1
    )
    assert load(SECOND) == media.MediaLoadResult(
        1, (1, 1), flawed_media=1, invalid_course_ids=1
    )
    assert (load(SECOND).links, store.live().number) == ((0, 2), 2)
    assert collect_sorted_rows(store.read(MEDIA), "media_id", "run", "name")[0] == (
        "edge",
        1,
        None,
    )
    assert collect_sorted_rows(store.read(LINK), "course_id", "batch") == [
        (1, 1),
        (2, 2),
    ]
    expected_violations = [("name is longer than 200",), ("name is null",)]
    assert (
        collect_sorted_rows(store.read(MEDIA_FINDING), "reason") == expected_violations
    )


def test_job_interrupted_at_each_table_matches_uninterrupted_run(spark, store):
    extract = partial(media.extract_media, build_edge_case_campus().gathered())
    for table in MEDIA_TABLES:
        run_until_written(extract, store, table)
        assert store.live().is_empty(MEDIA) and store.live().is_empty(LINK)
    baseline_store = TableStore.in_scratch(spark)
    assert extract(store) == extract(baseline_store)
    assert collect_tables(store, MEDIA_TABLES) == collect_tables(
        baseline_store, MEDIA_TABLES
    )


def test_apps_category_root_and_initial_watermark_are_configurable(campus, store):
    campus.event("01-05 00:00", 1, ed_app="ours")
    campus.event("01-05 00:00", 2)
    campus.entry("m", "01-05 00:00", f"A>B>site>channels>3,{CHANNEL}4")
    settings = Settings(
        at("01-06 06:00"), media=MediaRules(("ours",), "A>B", at("01-01"))
    )
    result = media.extract_media(campus.gathered(settings), store)
    assert [status.name for status in result.statuses] == ["EVENT_STORE", "MEDIA_API"]
    assert [
        collect_sorted_rows(store.read(table), "course_id") for table in (HOURLY, LINK)
    ] == [[(1,)], [(3,)]]
