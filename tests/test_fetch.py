"""Tests for paginated fetching. The service, its responses and the auth token are fakes."""

from __future__ import annotations

import io
import json
from functools import partial
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest

from quadlake.jobs.drills import run_until_written
from quadlake.jobs.fetch import FETCH_ATTEMPT, fetch_listings, summarize_fetch_outcomes
from quadlake.jobs.harvest import fetch_and_refresh_catalog, fetch_all_sources
from quadlake.model import COURSE
from quadlake.sinks.store import TableStore
from quadlake.sources import web
from quadlake.sources.web import (
    STATUS_NO_RESPONSE,
    FetchResponse,
    HttpClient,
    PagedService,
)
from tests.campus import at, make_audit_page, course, make_df, tab
from tests.compare import collect_sorted_rows

# (source, request key) -> (attempts, successful pages, failed pages, outcome)
EXPECTED = {
    ("activity", "down"): (4, 0, 1, "exhausted"),
    ("activity", "forbidden"): (1, 0, 1, "refused"),
    ("audit", "circle"): (2, 2, 0, "loop"),
    ("audit", "published"): (2, 2, 0, "found"),
    ("courses", "down"): (3, 0, 1, "exhausted"),
    ("courses", "forbidden"): (3, 0, 1, "exhausted"),
    ("courses", "foreign"): (1, 1, 0, "foreign_link"),
    ("enrollments", "cursor"): (3, 3, 0, "complete"),
    ("enrollments", "cursorless"): (1, 1, 0, "cut_off"),
    ("enrollments", "flaky"): (6, 4, 0, "complete"),
    ("meetings", "numbered"): (3, 3, 0, "complete"),
}


def create_paged_service(requests_per_pass: int) -> PagedService:
    def fake_client(request) -> FetchResponse:
        key = request["request_key"]
        page = int(request["url"][-1])
        if key in ("down", "forbidden"):
            return FetchResponse(500 if key == "down" else 403)
        if key == "circle":
            return FetchResponse(200, '{"events": []}', f"circle?page={page % 2 + 1}")
        if key == "published":
            events = [{"event_type": "published" if page > 1 else "updated"}]
            return FetchResponse(
                200, json.dumps({"events": events}), f"published?page={page + 1}"
            )
        if key == "foreign":
            return FetchResponse(200, "[]", link_withheld=True)
        if key.startswith("cursor"):
            cursor = f"a/{page + 1}" if key == "cursor" else None
            connection = {"pageInfo": {"hasNextPage": page < 3, "endCursor": cursor}}
            return FetchResponse(
                200,
                json.dumps({"data": {"course": {"enrollmentsConnection": connection}}}),
            )
        if key == "numbered":
            return FetchResponse(
                200, json.dumps({"result": {"total": 5, "pageSize": 2}})
            )
        body = "[" if page == 2 and request["attempt"] < 3 else "[]"
        return FetchResponse(200, body, f"flaky?page={page + 1}" if page < 4 else None)

    return PagedService(
        fake_client, connections=2, turn_length=requests_per_pass, pause_seconds=0
    )


@pytest.fixture
def listings():
    rows = [(source, key, f"{key}?page=1") for source, key in EXPECTED] * 2
    return make_df("source string, request_key string, url string", rows)


def collect_fetch_outcomes(store: TableStore) -> dict:
    return {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            summarize_fetch_outcomes(store.live()).drop("last_pass")
        )
    }


def test_fetch_applies_per_source_pagination_and_retry_policy(listings, store):
    assert fetch_listings(listings, create_paged_service(100), store) == 0
    assert collect_fetch_outcomes(store) == EXPECTED
    numbered_pages = collect_sorted_rows(
        store.read(FETCH_ATTEMPT).filter("source = 'meetings'"), "page", "url"
    )
    assert numbered_pages == [(page, f"numbered?page={page}") for page in (1, 2, 3)]
    cursor_urls = collect_sorted_rows(
        store.read(FETCH_ATTEMPT).filter("request_key = 'cursor' AND page > 1"), "url"
    )
    assert cursor_urls == [(f"cursor?page=1&after=a%2F{page}",) for page in (2, 3)]


def test_pagination_loop_spanning_passes_stores_each_page_once(store):
    def fake_client(request) -> FetchResponse:
        return FetchResponse(200, "[]", str(int(request["url"]) % 1_100 + 1))

    listing_df = make_df(
        "source string, request_key string, url string", [("courses", "1-1", "1")]
    )
    fetch_listings(
        listing_df, PagedService(fake_client, connections=1, turn_length=1_050), store
    )
    assert collect_fetch_outcomes(store) == {
        ("courses", "1-1"): (1_100, 1_100, 0, "loop")
    }


def test_interrupted_fetch_resumes_without_duplicate_attempts(listings, store):
    assert fetch_listings(listings, create_paged_service(1), store, max_passes=1) == 9
    assert collect_fetch_outcomes(store)["enrollments", "flaky"] == (1, 1, 0, "open")
    fetch = partial(fetch_listings, listings, create_paged_service(2))
    run_until_written(fetch, store, FETCH_ATTEMPT)
    fetch(store)
    assert collect_fetch_outcomes(store) == EXPECTED

    flaky_attempts = collect_sorted_rows(
        store.read(FETCH_ATTEMPT).filter("request_key = 'flaky'"),
        "response_id",
        "page",
        "attempt",
    )
    assert [row[1:] for row in flaky_attempts] == [
        (1, 1),
        (2, 1),
        (2, 2),
        (2, 3),
        (3, 1),
        (4, 1),
    ]
    final_version = store.live().number
    assert (fetch(store), store.live().number) == (0, final_version)


def test_fetch_all_sources_derives_requests_from_upstream_responses(campus, store):
    campus.term(7, "Winter")
    campus.stored(100, published="02-01")
    campus.add("tool_types", (1, "Meet", None))
    campus.add("extra_courses", (50, 10, None))
    make_course = partial(course, enrollment_term_id=7)
    unpublished = make_course(102, workflow_state="unpublished", published=False)
    bodies = {
        "courses/7": [
            make_course(100),
            make_course(101),
            unpublished,
            make_course(103, total_students=0),
        ],
        "tabs/50": [tab(1)],
    }

    def fake_client(request) -> FetchResponse:
        return FetchResponse(200, json.dumps(bodies.get(request["url"], [])))

    expected_keys = {
        "accounts": [10],
        "activity": [100, 101],
        "audit": [101],
        "courses": [7],
        "meetings": [50],
        "tabs": [100, 101, 103, 50],
    }
    url_templates = {source: source + "/{id}" for source in expected_keys}
    fetch_all_sources(
        campus.gathered(),
        url_templates,
        PagedService(fake_client, connections=2),
        store,
    )
    expected = [
        (f"{source}/{key}",) for source, keys in expected_keys.items() for key in keys
    ]
    assert collect_sorted_rows(store.read(FETCH_ATTEMPT), "url") == expected


def test_catalog_rerun_does_not_refetch_known_publication_dates(spark, campus, store):
    campus.term(1, "Winter")
    bodies = {
        "courses/1-1": [
            course(100),
            course(101),
            course(102, workflow_state="unpublished"),
        ],
        "accounts/10": {"id": 10, "name": "Arts"},
        "accounts/11": {"id": 11, "name": "Unneeded"},
        "audit/100": make_audit_page(("published", 100, "2020-02-01T00:00:00Z")),
        "audit/101": make_audit_page(),
        "audit/102": make_audit_page(),
    }
    request_rows = [(*url.split("/"), url) for url in bodies]
    requests_df = make_df("source string, request_key string, url string", request_rows)
    service = PagedService(
        lambda request: FetchResponse(200, json.dumps(bodies[request["url"]])), 1
    )
    for expected_audit_urls in (["audit/100", "audit/101"], ["audit/101"]):
        response_store = TableStore.in_scratch(spark)
        fetch_and_refresh_catalog(
            campus.gathered(), requests_df, service, response_store, store
        )
        requested_urls = [
            url
            for (url,) in collect_sorted_rows(response_store.read(FETCH_ATTEMPT), "url")
        ]
        assert requested_urls == ["accounts/10", *expected_audit_urls, "courses/1-1"]
        dates = collect_sorted_rows(store.read(COURSE), "course_id", "published_at")
        assert dates == [(100, at("02-01")), (101, None), (102, None)]


def test_client_posts_graphql_query_with_url_params_as_variables(monkeypatch):
    def fake_urlopen(http_request, timeout):
        assert (http_request.get_method(), http_request.full_url) == (
            "POST",
            "https://lms.test/graphql",
        )
        return addinfourl(io.BytesIO(http_request.data), {}, http_request.full_url, 200)

    monkeypatch.setattr(web, "urlopen", fake_urlopen)
    request = {
        "source": "enrollments",
        "url": "https://lms.test/graphql?id=7&after=a%2Fb",
    }
    response = HttpClient(queries={"enrollments": "{ x }"})(request)
    assert json.loads(response.body) == {
        "query": "{ x }",
        "variables": {"id": "7", "after": "a/b"},
    }


@pytest.mark.parametrize(
    ("link", "expected"),
    [
        (
            '</a?p=1>; rel="current", </a?p=2>; rel="next"',
            ("https://lms.test/a?p=2", False),
        ),
        ('<https://elsewhere.test/a>; rel="next"', (None, True)),
        (None, (None, False)),
    ],
)
def test_client_returns_only_same_origin_next_links(monkeypatch, link, expected):
    def fake_urlopen(http_request, timeout):
        assert http_request.unredirected_hdrs == {"Authorization": "Bearer made-up"}
        return addinfourl(io.BytesIO(b"[]"), {"Link": link}, http_request.full_url, 200)

    monkeypatch.setattr(web, "urlopen", fake_urlopen)
    client = HttpClient({"Authorization": "Bearer made-up"})
    assert client({"url": "https://lms.test/a"}) == FetchResponse(200, "[]", *expected)
    assert "made-up" not in repr(client)


@pytest.mark.parametrize(
    ("error", "status"),
    [(HTTPError("u", 503, "", {}, None), 503), (URLError("down"), STATUS_NO_RESPONSE)],
)
def test_client_converts_errors_to_responses(monkeypatch, error, status):
    def failing_urlopen(http_request, timeout):
        raise error

    monkeypatch.setattr(web, "urlopen", failing_urlopen)
    assert HttpClient()({"url": "https://lms.test/a"}) == FetchResponse(status)
