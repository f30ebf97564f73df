"""Partition pruning tests: a load must not read or rewrite partitions outside its batch."""

from __future__ import annotations

from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pytest

from quadlake.jobs import media
from quadlake.jobs.drills import run_until_written
from quadlake.jobs.landing import LANDED_EVENT, land_events, read_landed_events
from quadlake.model import EXACT_HOURLY, HOURLY, LINK
from quadlake.settings import MediaRules
from quadlake.streaming import responses, video
from quadlake.streaming.sink import run_available_now
from tests.campus import CHANNEL, at, make_enrollment_page, node
from tests.compare import collect_sorted_rows

RULES = MediaRules()


@contextmanager
def unreadable(folders):
    """Corrupt the Parquet files in these folders so that reads fail, and restore them on exit."""
    backups = {
        file: file.read_bytes()
        for path in folders
        for file in Path(path).glob("*.parquet")
    }
    assert backups
    for file in backups:
        file.write_bytes(b"not to be read")
    try:
        yield
    finally:
        for file, content in backups.items():
            file.write_bytes(content)


@pytest.fixture
def arrivals(campus):
    campus.event("03-02 10:00")
    campus.event("03-03 10:00")
    campus.event("03-03 10:30", stored="03-09 12:00")
    campus.event("03-09 01:00")
    campus.event("03-12 00:00", stored="03-11 23:59:59.999999", event=None)
    return campus.table("media_events")


def test_landing_is_exactly_once_and_skips_existing_partitions(arrivals, store):
    land = partial(land_events, arrivals)
    assert [land(store, at("03-01")), land(store, at("03-09 06:00"))] == [0, 3]
    existing_folders = set(store.live().folders(LANDED_EVENT.name))
    with unreadable(existing_folders):
        run_until_written(land, store, LANDED_EVENT)
        assert [land(store, at("03-09 06:00")), land(store), land(store)] == [0, 2, 0]
    assert (
        existing_folders < set(store.live().folders(LANDED_EVENT.name))
        and store.live().number == 3
    )
    events_df = read_landed_events(store.live())
    assert collect_sorted_rows(events_df, *arrivals.columns) == collect_sorted_rows(
        arrivals
    )
    days_and_runs = [
        (event_date.day, run)
        for event_date, run in collect_sorted_rows(events_df, "event_date", "run")
    ]
    assert days_and_runs == [(2, 2), (3, 2), (3, 3), (9, 2), (12, 3)]


def test_hourly_loads_skip_finalized_date_partitions(arrivals, store):
    land_events(arrivals, store)
    events_df = read_landed_events(store.live())
    for load in (media.merge_hourly_starts, media.append_hourly_starts):
        load(events_df, store, at("03-09 06:00"), RULES)
    folders = store.live().folders(LANDED_EVENT.name) + store.live().folders(
        EXACT_HOURLY.name
    )
    with unreadable(
        folder for folder in folders if folder.endswith(("03-02", "_2020-03-03"))
    ):
        media.merge_hourly_starts(events_df, store, at("03-10 06:00"), RULES)
    with unreadable(folder for folder in folders if folder.endswith("03-02")):
        media.append_hourly_starts(events_df, store, at("03-10 06:00"), RULES)
    assert collect_sorted_rows(
        store.read(EXACT_HOURLY), "event_hour_utc", "event_count"
    ) == [
        ("2020-03-02 10", 1),
        ("2020-03-03 10", 2),
        ("2020-03-09 01", 1),
    ]
    assert store.live().row_count(HOURLY) == 4


STREAMS = {
    "hours": (
        "media_events",
        partial(video.keep_hours_current, rules=RULES),
        [video.LIVE_HOURLY],
    ),
    "events": ("media_events", video.store_events_once, [video.CLEAN_EVENT]),
    "accounts": ("media_events", video.keep_account_days_current, [video.ACCOUNT_DAY]),
    "links": ("media_entries", partial(video.add_new_links, rules=RULES), [LINK]),
    "enrollments": (
        "response_log",
        responses.keep_enrollments_current,
        [responses.LIVE_ENROLLMENT],
    ),
    "fetch-state": (
        "response_log",
        responses.track_fetch_state,
        [responses.ATTEMPT, responses.PAGE_STATE, responses.FETCH_STATE],
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_micro_batch_accesses_only_affected_partitions(campus, deliver, store, name):
    # The first row's date lies between the other two, and its keys map to different buckets.
    for index, day in enumerate(("03-05", "03-01", "03-09"), 1):
        campus.event(f"{day} 10:00")
        campus.entry(f"clip{index}", day, f"{CHANNEL}1")
        sparse_id = index << 24
        campus.respond(
            "enrollments",
            index,
            make_enrollment_page(node(sparse_id)),
            response_id=sparse_id,
        )
    source, start_stream, tables = STREAMS[name]
    if name == "accounts":
        start_stream = partial(
            start_stream, courses=campus.table("stored_courses"), rules=RULES
        )

    run_available_now(start_stream(deliver(source, 0), store=store))
    with unreadable(
        folder for table in tables for folder in store.live().folders(table.name)
    ):
        run_available_now(start_stream(deliver(source, 1, 2), store=store))
    assert [store.live().row_count(table) for table in tables] == [3] * len(tables)
