"""Deduplicate, filter and paginate media entries from the video service."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.functions.times import from_epoch_seconds, to_epoch_seconds, utc_literal
from quadlake.operators.ordered import with_row_number
from quadlake.settings import MediaRules

# Maximum number of entries that the video service returns per page.
PAGE_SIZE = 500


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Keep the first delivery of each media item, since stored media are never updated."""
    first_delivery = F.min_by(
        F.struct("created_epoch", "name", "duration"), "delivery_id"
    )
    items = entries.groupBy("media_id").agg(
        first_delivery.alias("first"), F.count("*").alias("deliveries")
    )
    return items.select(
        "media_id",
        from_epoch_seconds(F.col("first.created_epoch")).alias("created_at"),
        *("first.name", "first.duration", "deliveries"),
    )


def filter_created_since(entries: DataFrame, watermark: datetime) -> DataFrame:
    """Keep entries created in or after the watermark's second, as several may share that second."""
    return entries.filter(
        F.col("created_epoch") >= to_epoch_seconds(utc_literal(watermark))
    )


def filter_entries_to_load(
    entries: DataFrame, rules: MediaRules, watermark: datetime, run_time: datetime
) -> DataFrame:
    """Keep entries under the category root, created since ``watermark`` and fetched by ``run_time``."""
    is_under_root = F.concat(F.lit(","), "categories").contains(
        f",{rules.category_root}"
    )
    is_fetched = F.col("fetched_at") <= utc_literal(run_time)
    return filter_created_since(entries, watermark).filter(is_fetched & is_under_root)


def paginate_by_keyset(entries: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Assign entries to pages, each with the exclusive keyset cursor needed to fetch that page.

    The cursor includes the media ID as a tiebreaker, so entries created in the same second are
    neither skipped nor duplicated at page boundaries.
    """
    sort_keys = ["created_epoch", "media_id"]
    numbered = with_row_number(
        entries.select(sort_keys).distinct(), sort_keys, "index", first=0
    )
    paginated = numbered.selectExpr(
        *sort_keys,
        f"index DIV {page_size:d} + 1 AS page",
        f"CAST(index % {page_size:d} + 1 AS int) AS position",
    )
    cursors = paginated.filter(F.col("position") == page_size).select(
        (F.col("page") + 1).alias("page"),
        F.col("created_epoch").alias("resume_epoch"),
        F.col("media_id").alias("resume_media_id"),
    )
    return paginated.join(cursors, "page", "left").select(
        *paginated.columns, "resume_epoch", "resume_media_id"
    )
