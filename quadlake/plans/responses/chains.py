"""Traverse the next links of paginated listings, starting from the first page.

Nearly every link points to the next page number, so consecutively linked pages are collapsed into
segments and the traversal runs over those. A well-formed listing takes a single pass; with
out-of-order links, the number of passes is logarithmic in the length of the listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadlake.operators.combine import skew_join
from quadlake.operators.dedupe import keep_first
from quadlake.operators.graph import traverse_chains
from quadlake.session import materialize
from quadlake.sources.pages import LISTING_KEY, PAGE_KEY, is_usable

LINKED_SOURCES = ("courses", "enrollments", "audit")

# Segments never cross a block boundary, which bounds the per-task sort size for long listings.
_PAGES_PER_BLOCK = 65_536


def traverse_listings(
    log: DataFrame, pages_per_block: int = _PAGES_PER_BLOCK
) -> DataFrame:
    """Return the outcome, last page and reachability counts of each listing with a first page."""
    usable_responses = log.filter(F.col("source").isin(*LINKED_SOURCES) & is_usable())
    pages = materialize(
        keep_first(usable_responses, PAGE_KEY, ["response_id"]).select(
            *PAGE_KEY, "url", "next_url"
        )
    )
    segments = materialize(
        _build_chain_segments(_resolve_next_links(pages), pages_per_block)
    )
    visited = traverse_chains(
        segments.filter(F.col("node") == 1), segments, LISTING_KEY
    )
    traversals = (
        visited.join(segments, [*LISTING_KEY, "node"])
        .groupBy(*LISTING_KEY)
        .agg(
            F.sum(F.col("last_page") - F.col("node") + 1).alias("reached_pages"),
            *(
                F.max_by(name, "step").alias(name)
                for name in ("last_page", "next", "links_on")
            ),
        )
    )
    outcome = F.when(F.isnotnull("next"), "loop").when(F.col("links_on"), "broken")
    return traversals.join(
        pages.groupBy(*LISTING_KEY).count(), list(LISTING_KEY)
    ).select(
        *LISTING_KEY,
        outcome.otherwise("complete").alias("outcome"),
        *("reached_pages", "last_page"),
        (F.col("count") - F.col("reached_pages")).alias("unreached_pages"),
    )


def _resolve_next_links(pages: DataFrame) -> DataFrame:
    """Resolve each link to a ``next`` page number; ``links_on`` flags pages that have a link."""
    targets = (
        pages.filter(F.col("url").isNotNull())
        .groupBy(*LISTING_KEY, F.col("url").alias("next_url"))
        .agg(F.min("page").alias("next"))
    )
    return skew_join(pages, targets, [*LISTING_KEY, "next_url"], "left").select(
        *PAGE_KEY, "next", F.col("next_url").isNotNull().alias("links_on")
    )


def _build_chain_segments(links: DataFrame, pages_per_block: int) -> DataFrame:
    """Collapse consecutive pages into segments with one entry page (``node``) and one exit page."""
    page, next_page = F.col("page"), F.col("next")
    block = F.floor(page / pages_per_block)
    extends_segment = (next_page == page.cast("bigint") + 1) & (
        next_page % pages_per_block != 0
    )
    is_break = ~extends_segment.eqNullSafe(True)
    exit_link = F.struct(page.alias("last_page"), "next", "links_on")
    markers = F.array(
        F.when(is_break, page), F.when(is_break, next_page), F.when(page == 1, page)
    )
    marker_rows = links.select(
        *LISTING_KEY,
        exit_link.alias("way_out"),
        F.posexplode(markers).alias("kind", "page"),
    )
    is_exit = F.col("kind") == 0
    boundaries = (
        marker_rows.filter(page.isNotNull())
        .groupBy(*PAGE_KEY)
        .agg(
            F.bool_or(~is_exit).alias("is_entrance"),
            F.max(F.when(is_exit, F.col("way_out"))).alias("way_out"),
        )
    )
    block_window = Window.partitionBy(*LISTING_KEY, block).orderBy("page")
    next_boundary = F.lead(F.struct("page", "is_entrance", "way_out")).over(
        block_window
    )
    fallthrough = F.struct(
        (F.col("ahead.page") - 1).alias("last_page"),
        F.col("ahead.page").alias("next"),
        F.lit(True).alias("links_on"),
    )
    end = F.coalesce(
        "way_out", F.when(F.col("ahead.is_entrance"), fallthrough), "ahead.way_out"
    )
    return (
        boundaries.withColumn("ahead", next_boundary)
        .filter("is_entrance")
        .select(*LISTING_KEY, page.alias("node"), end.alias("end"))
        .select(*LISTING_KEY, "node", "end.*")
    )
