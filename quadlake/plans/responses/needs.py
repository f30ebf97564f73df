"""Listings required by the jobs, identified by ``source`` and ``request_key``.

Each stage's requests depend on earlier responses: terms determine the course listings, courses
determine the detail listings, and tabs determine the meeting listings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadlake.operators.combine import union_all
from quadlake.operators.dedupe import top_n_per_key
from quadlake.operators.incremental import filter_new_rows
from quadlake.operators.sequences import first_missing
from quadlake.plans.catalog.courses import is_available
from quadlake.plans.catalog.publication import get_stored_publication_dates
from quadlake.plans.gathered import StagingTables
from quadlake.plans.responses.paging import SUCCESS_END_STATES, with_continuation
from quadlake.plans.tools.meetings import get_meeting_courses
from quadlake.session import materialize
from quadlake.sources.pages import LISTING_KEY, PAGE_KEY, is_usable


def course_listings(data: StagingTables) -> DataFrame:
    """Return the listing keys for the root account's courses in each configured term."""
    request_key = F.concat_ws("-", F.lit(data.settings.root_account), "term_id")
    return _select_listing_keys("courses", data.terms, request_key)


def get_account_listings(data: StagingTables) -> DataFrame:
    """Return the listing keys for the accounts referenced by staged courses."""
    accounts = data.courses.select("account_id").dropna().distinct()
    return _select_listing_keys("accounts", accounts, F.col("account_id"))


def get_catalog_detail_listings(data: StagingTables) -> DataFrame:
    """Return the account, enrollment, activity and audit listing keys for staged courses.

    Only available courses have activity. Of those, only courses without a stored publication date
    need an audit listing.
    """
    course_id = F.col("course_id")
    undated_courses = available_courses = data.courses.filter(is_available())
    if data.has("stored_courses"):
        stored_dates = get_stored_publication_dates(data.landed("stored_courses"))
        undated_courses = filter_new_rows(
            available_courses, stored_dates, ["course_id"]
        )
    return union_all(
        [
            get_account_listings(data),
            _select_listing_keys("enrollments", data.courses, course_id),
            _select_listing_keys("activity", available_courses, course_id),
            _select_listing_keys("audit", undated_courses, course_id),
        ]
    )


def detail_listings(data: StagingTables) -> DataFrame:
    """Return the listing keys for catalog details and the tabs of courses in the tool report."""
    return get_catalog_detail_listings(data).union(
        _select_listing_keys("tabs", data.covered_courses, F.col("course_id"))
    )


def meeting_listings(data: StagingTables) -> DataFrame:
    """Return the meeting history listing keys for courses that show the meeting tool."""
    return _select_listing_keys(
        "meetings", get_meeting_courses(data.placed_tools), F.col("course_id")
    )


# In dependency order: each stage can be computed once the preceding stages have been fetched.
STAGES = (course_listings, detail_listings, meeting_listings)


def compute_listing_coverage(required: DataFrame, log: DataFrame) -> DataFrame:
    """Return the coverage ``state`` of each required or logged listing.

    A required listing is ``answered`` if every page up to the last is usable and no other page is
    failing, ``partial`` if only some are usable, ``failed`` if none is, or ``unrequested`` if it is
    not in the log. Logged listings that are not required are ``unneeded``.
    """
    pages = materialize(_classify_pages(log))
    logged = pages.groupBy(*LISTING_KEY).agg(
        F.bool_and("usable").alias("faultless"), F.min("last_page").alias("last_page")
    )
    gaps = first_missing(pages.filter("usable"), LISTING_KEY, "page")
    state = (
        F.when(F.isnull("needed"), "unneeded")
        .when(F.isnull("faultless"), "unrequested")
        .when(F.isnull("first_missing"), "failed")
        .when(
            F.col("faultless") & (F.col("last_page") < F.col("first_missing")),
            "answered",
        )
        .otherwise("partial")
    )
    joined = required.withColumn("needed", F.lit(True)).join(
        logged, list(LISTING_KEY), "full"
    )
    return joined.join(gaps, list(LISTING_KEY), "left").select(
        *LISTING_KEY, state.alias("state")
    )


def _classify_pages(log: DataFrame) -> DataFrame:
    """Return each page's ``usable`` flag and, if the page gives it, the listing's ``last_page``."""
    inputs = {
        "usable": is_usable(),
        "request_url": F.col("url"),
        "link_withheld": F.lit(False),
    }
    attempts = (
        log if "ending" in log.columns else with_continuation(log.withColumns(inputs))
    )
    is_numbered = F.col("source") == "meetings"
    page = F.col("page")
    page_info = F.from_json("body", "result struct<total: bigint, pageSize: bigint>")[
        "result"
    ]
    page_count = F.when(
        page_info["pageSize"] > 0, F.ceil(page_info["total"] / page_info["pageSize"])
    )
    last_page = F.when(
        is_numbered, F.when(page == 1, F.greatest(page_count, page))
    ).otherwise(page)
    last_page = F.when(F.col("ending").isin(*SUCCESS_END_STATES), last_page).alias(
        "last_page"
    )
    classified = attempts.select(*PAGE_KEY, "response_id", "usable", last_page)
    return top_n_per_key(
        classified, PAGE_KEY, [F.desc("usable"), F.asc("response_id")], 1, "place"
    )


def _select_listing_keys(source: str, df: DataFrame, key: Column) -> DataFrame:
    return df.select(
        F.lit(source).alias("source"), key.cast("string").alias("request_key")
    )
