"""Fetch paginated listings and record every attempt.

Each pass runs all pending requests on the executors, then derives the next requests from the
resulting attempts. Attempts and pending requests are committed atomically, so an interrupted fetch
resumes after its last completed pass. A lost task requests its pages again, but each attempt is
recorded only once.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.model import Table, parse_fields
from quadlake.operators.combine import skew_join, union_all
from quadlake.operators.dedupe import keep_first, keep_last
from quadlake.operators.incremental import filter_new_rows
from quadlake.plans.responses.paging import with_continuation, set_query_parameter
from quadlake.plans.responses.retries import STANDARD_POLICY, RetryPolicy
from quadlake.plans.tools.meetings import get_expected_page_counts, meeting_pages
from quadlake.session import run_with_metrics, scratch_table
from quadlake.sinks.store import Snapshot, TableStore
from quadlake.sources.landed import RESPONSE
from quadlake.sources.pages import LISTING_KEY, PAGE_KEY

logger = logging.getLogger(__name__)

FETCH_ATTEMPT = RESPONSE.extended(
    "usable boolean, request_url string, follow_url string, ending string, fetch_pass int"
)
OPEN_REQUEST = Table(
    "open_request",
    PAGE_KEY,
    parse_fields(
        "source string, request_key string, page int, attempt int, url string"
    ),
)

# Maps requests to attempts, e.g. ``PagedService``. It may assign its own response IDs.
Service = Callable[[DataFrame], DataFrame]

_PAGES_PER_BLOCK = 65_536


def fetch_listings(
    listings: DataFrame,
    service: Service,
    store: TableStore,
    policy: RetryPolicy = STANDARD_POLICY,
    max_passes: int | None = None,
) -> int:
    """Fetch ``listings``, each specified by ``source``, ``request_key`` and first-page ``url``.

    Requests are deduplicated per listing, keeping the lowest ``request_id`` (or URL, if that column
    is absent). Returns the number of pending requests, which is 0 unless ``max_passes`` stopped
    the fetch early.
    """
    snapshot = store.live()
    started = snapshot.read(FETCH_ATTEMPT).filter(F.col("page") == 1)
    new_listings = filter_new_rows(listings, started, LISTING_KEY)
    order_by = ["request_id"] if "request_id" in listings.columns else ["url"]
    first_pages = keep_first(new_listings, LISTING_KEY, order_by).select(
        *LISTING_KEY, F.lit(1).alias("page"), F.lit(1).alias("attempt"), "url"
    )
    requests = first_pages.union(snapshot.read(OPEN_REQUEST))
    requests, pending_count = run_with_metrics(scratch_table, requests, F.count("*"))
    pass_count = 0
    while pending_count and pass_count != max_passes:
        snapshot = _run_pass(requests, service, store, policy)
        requests = snapshot.read(OPEN_REQUEST)
        pending_count = snapshot.row_count(OPEN_REQUEST)
        pass_count += 1
        logger.info("Fetch pass %d leaves %d requests open", pass_count, pending_count)
    return pending_count


def summarize_fetch_outcomes(
    snapshot: Snapshot, policy: RetryPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return attempt counts, page counts and the ``outcome`` for each listing.

    The outcome is ``open`` while requests are pending, then ``exhausted`` or ``refused`` if a page
    failed. Otherwise it is the last page's ``ending``, or ``loop`` if it links to an earlier page.
    """
    pages = keep_last(snapshot.read(FETCH_ATTEMPT), PAGE_KEY, ["attempt"])
    failure = F.when(
        ~F.col("usable"), policy.decision(F.col("attempt"), F.col("status"))
    )
    listings = pages.groupBy(*LISTING_KEY).agg(
        F.sum("attempt").alias("attempts"),
        F.count_if("usable").alias("good_pages"),
        F.count_if(~F.col("usable")).alias("failed_pages"),
        F.max("fetch_pass").alias("last_pass"),
        F.coalesce(F.min(failure), F.max_by("ending", "page"), F.lit("loop")).alias(
            "outcome"
        ),
    )
    pending = snapshot.read(OPEN_REQUEST).select(
        *LISTING_KEY, F.lit("open").alias("open")
    )
    return (
        listings.join(pending.distinct(), list(LISTING_KEY), "left")
        .withColumn("outcome", F.coalesce("open", "outcome"))
        .drop("open")
    )


def _run_pass(
    requests: DataFrame, service: Service, store: TableStore, policy: RetryPolicy
) -> Snapshot:
    txn = store.draft()
    prior_attempts = txn.read(FETCH_ATTEMPT)
    last_id, last_pass = prior_attempts.agg(
        F.max("response_id"), F.max("fetch_pass")
    ).first()
    current_pass = (last_pass or 0) + 1
    retry_columns = {
        "attempt_limit": policy.limit(),
        "retry_statuses": policy.statuses(),
    }
    attempts = service(requests.withColumns(retry_columns)).withColumn(
        "fetch_pass", F.lit(current_pass)
    )
    if "response_id" not in attempts.columns:
        new_id = F.monotonically_increasing_id() + (last_id or 0) + 1
        attempts = attempts.withColumn("response_id", new_id)
    txn.append(FETCH_ATTEMPT, with_continuation(attempts))

    # Long listings take many passes; filter to active listings to avoid reshuffling all history.
    prior_attempts = prior_attempts.join(
        requests.select(*LISTING_KEY), list(LISTING_KEY), "left_semi"
    )
    is_current_pass = F.col("fetch_pass") == current_pass
    attempts = txn.read(FETCH_ATTEMPT).filter(is_current_pass)
    loops, loop_count = run_with_metrics(
        scratch_table, _detect_pagination_loops(attempts, prior_attempts), F.count("*")
    )
    if loop_count:
        txn = store.draft()
        txn.append(FETCH_ATTEMPT, _truncate_at_loops(attempts, loops))
        attempts = txn.read(FETCH_ATTEMPT).filter(is_current_pass)
    txn.replace(
        OPEN_REQUEST,
        _build_next_requests(attempts, prior_attempts.unionByName(attempts), policy),
    )
    return txn.publish()


def _detect_pagination_loops(
    attempts: DataFrame, prior_attempts: DataFrame
) -> DataFrame:
    """Find the first page in each listing that repeats the request URL of an earlier page."""
    join_keys = [*LISTING_KEY, "request_url"]
    first_seen = (
        prior_attempts.unionByName(attempts)
        .groupBy(join_keys)
        .agg(F.min("page").alias("first_page"))
    )
    revisited = attempts.join(first_seen, join_keys).filter("page > first_page")
    return revisited.groupBy(*LISTING_KEY).agg(F.min("page").alias("loops_at"))


def _truncate_at_loops(attempts: DataFrame, loops: DataFrame) -> DataFrame:
    """Drop attempts at or after the page where a listing starts to loop."""
    joined = skew_join(attempts, loops, LISTING_KEY, "left")
    return joined.filter(F.isnull("loops_at") | (F.col("page") < F.col("loops_at")))


def _build_next_requests(
    attempts: DataFrame, all_attempts: DataFrame, policy: RetryPolicy
) -> DataFrame:
    """Build requests for retries, unvisited links and cursors, and remaining numbered pages."""
    latest_attempts = keep_last(attempts.drop("body"), PAGE_KEY, ["attempt"])
    is_retryable = policy.decision(F.col("attempt"), F.col("status")) == "retry"
    retries = latest_attempts.filter(~F.col("usable") & is_retryable).withColumn(
        "attempt", F.col("attempt") + 1
    )

    next_pages = attempts.filter(F.isnotnull("follow_url")).withColumns(
        {
            "page": F.col("page") + 1,
            "attempt": F.lit(1),
            "request_url": F.col("follow_url"),
        }
    )
    unvisited = filter_new_rows(next_pages, all_attempts, [*LISTING_KEY, "request_url"])
    request_dfs = (retries, unvisited, _build_numbered_page_requests(attempts))
    url = F.col("request_url").alias("url")
    return union_all(df.select(*PAGE_KEY, "attempt", url) for df in request_dfs)


def _build_numbered_page_requests(attempts: DataFrame) -> DataFrame:
    """Build numbered requests for meeting pages after the first, to be fetched in parallel.

    The page count is set by the service, so requests are generated in blocks spread across tasks.
    """
    first_pages = attempts.filter(
        (F.col("source") == "meetings") & (F.col("page") == 1) & F.col("usable")
    )
    page_counts = get_expected_page_counts(meeting_pages(first_pages)).filter(
        F.col("expected_pages") > 1
    )
    block_starts = F.sequence(F.lit(2), "expected_pages", F.lit(_PAGES_PER_BLOCK))
    page_numbers = F.sequence(
        "page", F.least(F.col("page") + _PAGES_PER_BLOCK - 1, "expected_pages")
    )
    page_url = set_query_parameter(F.col("request_url"), "page", F.col("page"))
    return (
        first_pages.filter(F.isnull("next_url"))
        .join(page_counts, "request_key")
        .withColumn("page", F.explode(block_starts))
        .repartition("request_key", "page")
        .withColumn("page", F.explode(page_numbers))
        .withColumns({"attempt": F.lit(1), "request_url": page_url})
    )
