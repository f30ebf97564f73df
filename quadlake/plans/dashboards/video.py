"""Video library size and viewing activity by course and account.

Starts are pre-aggregated by course and period before joining to the course table. This limits
skew: the rows any course contributes to a join or window are bounded by the number of periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadlake.functions.times import week_start
from quadlake.operators.combine import skew_join
from quadlake.plans.media.starts import event_date


def aggregate_daily_account_starts(starts: DataFrame, courses: DataFrame) -> DataFrame:
    """Count daily starts per account with a rolling 7-day sum. Unknown accounts form one group."""
    daily_starts = (
        starts.groupBy("course_id", event_date())
        .count()
        .join(courses.select("course_id", "account_id"), "course_id", "left")
        .groupBy("account_id", "event_date")
        .agg(F.sum("count").alias("starts"), F.count("*").alias("courses"))
    )
    account_window = Window.partitionBy("account_id").orderBy(F.unix_date("event_date"))
    return daily_starts.withColumn(
        "starts_7_days", F.sum("starts").over(account_window.rangeBetween(-6, 0))
    )


def aggregate_starts_by_hour_of_week(
    starts: DataFrame, courses: DataFrame
) -> DataFrame:
    """Compute total and peak hourly starts per term, UTC weekday (1 is Monday) and hour."""
    hourly_starts = (
        starts.groupBy(
            "course_id", event_date(), F.hour("event_time").alias("hour_of_day")
        )
        .count()
        .join(courses.select("course_id", "term_id").dropna(), "course_id")
        .groupBy("term_id", "event_date", "hour_of_day")
        .agg(F.sum("count").alias("in_hour"))
    )
    weekday = (F.weekday("event_date") + 1).alias("weekday")
    profile = hourly_starts.groupBy("term_id", weekday, "hour_of_day").agg(
        F.sum("in_hour").alias("starts"), F.max("in_hour").alias("peak_starts")
    )
    term_starts = F.sum("starts").over(Window.partitionBy("term_id"))
    return profile.withColumn("start_share", F.col("starts") / term_starts)


def summarize_course_libraries(
    links: DataFrame, media: DataFrame, starts: DataFrame
) -> DataFrame:
    """Summarize linked media per course: count, duration and items never played in that course."""
    item_keys = ["course_id", "media_id"]
    course_media = links.groupBy(item_keys).agg(
        F.bool_or("in_context").alias("embedded")
    )
    play_counts = starts.groupBy(item_keys).agg(F.count("*").alias("plays"))
    plays_sort_key = F.when(F.isnotnull("plays"), F.struct(-F.col("plays"), "media_id"))
    return (
        skew_join(
            course_media.join(play_counts, item_keys, "left"), media, ["media_id"]
        )
        .groupBy("course_id")
        .agg(
            F.count("*").alias("media"),
            F.count_if("embedded").alias("embedded_media"),
            _sum_duration_seconds(),
            F.max("created_at").alias("newest_created_at"),
            F.count_if(F.isnull("plays")).alias("unplayed_media"),
            F.min(plays_sort_key)["media_id"].alias("top_media_id"),
        )
    )


def aggregate_weekly_media_creation(
    links: DataFrame, media: DataFrame, courses: DataFrame
) -> DataFrame:
    """Count the media linked to each account's courses by creation week, with a running total."""
    course_accounts = courses.select("course_id", "account_id").dropna()
    account_media = (
        skew_join(links, course_accounts, ["course_id"])
        .select("account_id", "media_id")
        .distinct()
    )
    weekly_media = (
        skew_join(account_media, media, ["media_id"])
        .groupBy("account_id", week_start(F.col("created_at")).alias("week_start"))
        .agg(F.count("*").alias("media"), _sum_duration_seconds())
    )
    cumulative_window = Window.partitionBy("account_id").orderBy("week_start")
    return weekly_media.withColumn(
        "media_to_date", F.sum("media").over(cumulative_window)
    )


def _sum_duration_seconds() -> Column:
    return F.coalesce(F.sum("duration"), F.lit(0)).alias("total_seconds")
