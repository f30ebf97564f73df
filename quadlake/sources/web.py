"""Fetch paginated API responses on the executors.

The next page's URL is known only after the current page arrives, so pages within a listing must be
fetched sequentially, while separate listings can run in parallel. For each pending request, a task
follows links or cursors and retries failures until pagination ends, the retry policy allows no
further attempts, or the per-pass attempt limit (``turn_length``) is reached.
"""

from __future__ import annotations

import json
import re
import sys
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http.client import HTTPException
from itertools import islice
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import parse_qsl, quote_plus, urljoin, urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

# Status recorded for an attempt that received no HTTP response.
STATUS_NO_RESPONSE = 0

_ATTEMPT = pa.schema(
    {
        "source": pa.string(),
        "request_key": pa.string(),
        "page": pa.int32(),
        "attempt": pa.int32(),
        "requested_at": pa.timestamp("us"),
        "status": pa.int32(),
        "url": pa.string(),
        "next_url": pa.string(),
        "body": pa.string(),
        "usable": pa.bool_(),
        "request_url": pa.string(),
        "link_withheld": pa.bool_(),
    }
)
_ATTEMPTS_PER_BATCH = 256
_CURSOR_PARAMETER = re.compile(r"(?<=[?&])after=[^&]*&|[?&]after=[^&]*\Z")
_NEXT_LINK = re.compile(r'<([^>]*)>[^<]*;\s*rel="?next\b')


class FetchResponse(NamedTuple):
    """The result of a single HTTP request."""

    status: int
    body: str | None = None
    next_url: str | None = None
    link_withheld: bool = False


@dataclass(frozen=True)
class HttpClient:
    """Fetches a page with HTTP GET and reads the next page's URL from the ``Link`` header.

    ``headers`` may contain credentials, so they are not forwarded on redirects and cross-origin
    links are withheld. Sources with a GraphQL query in ``queries`` use POST instead, sending the
    URL's query parameters as variables. The ``after`` variable holds the pagination cursor.
    """

    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60
    queries: Mapping[str, str] = field(default_factory=dict)

    def __call__(self, request: Mapping) -> FetchResponse:
        url = request["url"]
        try:
            query = self.queries.get(request.get("source"))
            http_request = _build_post_request(url, query) if query else Request(url)
            for name, value in self.headers.items():
                http_request.add_unredirected_header(name, value)
            with urlopen(http_request, timeout=self.timeout_seconds) as response:
                body = response.read().decode("utf-8", "replace")
                return FetchResponse(
                    response.status,
                    body,
                    *_parse_next_link(url, response.headers.get("Link")),
                )
        except HTTPError as error:
            return FetchResponse(error.code)
        except (OSError, HTTPException, ValueError):
            return FetchResponse(STATUS_NO_RESPONSE)


@dataclass(frozen=True)
class PagedService:
    """Executes pending requests and returns one row per attempt.

    Attributes:
        client: Executes one request, given as a row mapping with ``url``, ``page`` and ``attempt``.
        connections: Number of partitions, which caps the number of concurrent requests.
        turn_length: Maximum number of attempts per request before progress is saved.
        pause_seconds: Backoff before a page's first retry; doubles with each subsequent retry.
    """

    client: Callable[[Mapping], FetchResponse]
    connections: int = 8
    turn_length: int = 200
    pause_seconds: float = 1.0

    def __call__(self, requests: DataFrame) -> DataFrame:
        partitioned_df = requests.repartition(
            self.connections, "source", "request_key", "page"
        )
        return partitioned_df.mapInArrow(
            self._take_turns, from_arrow_schema(_ATTEMPT, True)
        )

    def _take_turns(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        requests = (request for batch in batches for request in batch.to_pylist())
        attempts = (attempt for request in requests for attempt in self._turn(request))
        while rows := list(islice(attempts, _ATTEMPTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, _ATTEMPT)

    def _turn(self, request: dict) -> Iterator[dict]:
        visited_urls = {None}
        for _ in range(self.turn_length):
            if request["attempt"] > 1:
                time.sleep(self.pause_seconds * 2 ** (request["attempt"] - 2))
            requested_at = datetime.now(timezone.utc).replace(tzinfo=None)
            response = self.client(request)
            usable = response.status == 200 and _is_json(response.body)
            metadata = {
                "requested_at": requested_at,
                "usable": usable,
                "request_url": request["url"],
            }
            yield request | response._asdict() | metadata
            visited_urls.add(request["url"])
            if (
                usable
                and (next_url := _get_next_page_url(request, response))
                not in visited_urls
            ):
                request.update(page=request["page"] + 1, attempt=1, url=next_url)
            elif not usable and _should_retry(request, response.status):
                request["attempt"] += 1
            else:
                return


def _should_retry(request: Mapping, status: int) -> bool:
    is_retryable = (
        request["retry_statuses"] is None or status in request["retry_statuses"]
    )
    return is_retryable and request["attempt"] < request["attempt_limit"]


def _is_json(body: str | None) -> bool:
    try:
        # int() rejects NaN and Infinity, which are not valid JSON.
        json.loads(body or "", parse_constant=int)
    except (ValueError, RecursionError):
        return False
    return True


def _get_next_page_url(request: Mapping, response: FetchResponse) -> str | None:
    """Return the next page's URL, if any, using the same rules the fetch applies between passes."""
    if request["source"] == "audit":
        match json.loads(response.body):
            case {"events": [*events]} if not any(map(_is_publication, events)):
                return response.next_url
        return None
    if request["source"] == "enrollments" and not response.next_url:
        match json.loads(response.body):
            case {
                "data": {"course": {"enrollmentsConnection": {"pageInfo": {**info}}}}
            }:
                if info.get("hasNextPage") is True and isinstance(
                    info.get("endCursor"), str
                ):
                    base_url = _CURSOR_PARAMETER.sub("", request["url"])
                    separator = "&" if "?" in base_url else "?"
                    return f"{base_url}{separator}after={quote_plus(info['endCursor'])}"
    return response.next_url


def _is_publication(event: object) -> bool:
    return isinstance(event, dict) and event.get("event_type") == "published"


def _build_post_request(url: str, query: str) -> Request:
    endpoint, _, query_string = url.partition("?")
    body = json.dumps({"query": query, "variables": dict(parse_qsl(query_string))})
    return Request(endpoint, body.encode(), {"Content-Type": "application/json"})


def _parse_next_link(url: str, link_header: str | None) -> tuple[str | None, bool]:
    """Return the same-origin next URL, if any, and whether a cross-origin link was withheld."""
    link_match = _NEXT_LINK.search(link_header or "")
    next_url = urljoin(url, link_match[1]) if link_match else None
    is_cross_origin = bool(next_url) and urlsplit(next_url)[:2] != urlsplit(url)[:2]
    return None if is_cross_origin else next_url, is_cross_origin


# Pickle this module by value so executors can fetch without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
