"""Populate a response log with the data required by the catalog and tools jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.functions.text import substring_after_last
from quadlake.jobs.catalog import refresh_catalog
from quadlake.jobs.fetch import FETCH_ATTEMPT, Service, fetch_listings
from quadlake.jobs.outcome import JobResult
from quadlake.model import COURSE
from quadlake.plans.gathered import StagingTables
from quadlake.plans.responses.needs import STAGES, get_catalog_detail_listings
from quadlake.plans.responses.retries import STANDARD_POLICY, RetryPolicy
from quadlake.sinks.store import TableStore
from quadlake.sources.pages import LISTING_KEY


def fetch_all_sources(
    data: StagingTables,
    url_templates: Mapping[str, str],
    service: Service,
    store: TableStore,
    policy: RetryPolicy = STANDARD_POLICY,
) -> None:
    """Start or resume fetching into ``store``, stage by stage. Use a new store per nightly run.

    ``url_templates`` maps each source to its first-page URL, with an ``{id}`` placeholder for the
    term, account or course. Sources without a template are skipped.
    """
    template_map = F.create_map(
        *(F.lit(text) for entry in url_templates.items() for text in entry)
    )
    entity_id = substring_after_last(F.col("request_key"), "-")
    url = F.replace(template_map[F.col("source")], F.lit("{id}"), entity_id)
    for get_listings in STAGES:
        listings = get_listings(
            data.with_inputs(response_log=store.read(FETCH_ATTEMPT))
        )
        fetch_listings(listings.withColumn("url", url).dropna(), service, store, policy)


def fetch_and_refresh_catalog(
    data: StagingTables,
    requests: DataFrame,
    service: Service,
    response_store: TableStore,
    store: TableStore,
    policy: RetryPolicy = STANDARD_POLICY,
) -> JobResult:
    """Fetch the catalog sources and refresh the live tables in ``store``.

    ``requests`` contains first-page requests. Course listings are fetched first, followed by only
    the required details missing from the live course table, which may be empty. Every attempt is
    recorded in ``response_store``. Use a new response store for each run, or reuse one to resume
    an interrupted run.
    """
    listings = requests.filter(F.col("source") == "courses")
    fetch_listings(listings, service, response_store, policy)
    data = data.with_inputs(
        stored_courses=store.read(COURSE),
        response_log=response_store.read(FETCH_ATTEMPT),
    )
    detail_listings = get_catalog_detail_listings(data.reusing("courses"))
    fetch_listings(
        requests.join(detail_listings, list(LISTING_KEY), "semi"),
        service,
        response_store,
        policy,
    )
    return refresh_catalog(
        data.with_inputs(response_log=response_store.read(FETCH_ATTEMPT)),
        store,
        listings,
    )
