"""Publication and usage metrics for course sites."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadlake.functions.times import utc_literal, week_start
from quadlake.operators.combine import skew_join, join_aggregates
from quadlake.operators.dedupe import top_n_per_key
from quadlake.plans.catalog.courses import is_available
from quadlake.plans.catalog.usage import zip_daily_activity, aggregate_course_usage
from quadlake.plans.dashboards.people import ACCOUNT_TERM_KEY, count_distinct_students
from quadlake.session import materialize
from quadlake.settings import start_of_day
from quadlake.sources.pages import course_request_key


def compute_publication_curves(dated_courses: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute the cumulative share of each term's courses published as of each publication date."""
    daily_counts = (
        dated_courses.filter(F.col("term_id").isNotNull())
        .groupBy("term_id", F.col("published_at").cast("date").alias("published_date"))
        .agg(F.count("*").alias("courses"), F.count("published_at").alias("published"))
    )
    term_window = Window.partitionBy("term_id")
    totals = {
        "published_total": F.sum("published").over(
            term_window.orderBy("published_date")
        ),
        "term_courses": F.sum("courses").over(term_window),
    }
    return (
        daily_counts.withColumns(totals)
        .filter(F.col("published_date").isNotNull())
        .join(terms.select("term_id", "start_at"), "term_id", "left")
        .select(
            *("term_id", "published_date"),
            F.datediff("published_date", F.col("start_at").cast("date")).alias(
                "days_from_start"
            ),
            *("published", "published_total"),
            (F.col("published_total") / F.col("term_courses")).alias("published_share"),
        )
    )


def aggregate_weekly_account_activity(
    courses: DataFrame, usage: DataFrame
) -> DataFrame:
    """Aggregate available courses' activity by account and week, with week-over-week change."""
    sums = [
        F.sum(F.coalesce(name, F.lit(0))).alias(name)
        for name in ("views", "participations")
    ]
    course_weeks = (
        usage.filter(F.col("usage_date").isNotNull())
        .groupBy("course_id", week_start(F.col("usage_date")).alias("week_start"))
        .agg(F.bool_or(F.col("views") > 0).alias("active"), *sums)
    )
    course_accounts = (
        courses.filter(is_available()).select("course_id", "account_id").dropna()
    )
    weekly = (
        course_weeks.join(course_accounts, "course_id")
        .groupBy("account_id", "week_start")
        .agg(F.count_if("active").alias("active_courses"), *sums)
    )
    account_window = Window.partitionBy("account_id").orderBy(F.unix_date("week_start"))
    prev_views = F.sum("views").over(account_window.rangeBetween(-7, -7))
    return weekly.withColumn(
        "views_change", F.try_divide(F.col("views") - prev_views, prev_views)
    )


def rank_courses_by_views(
    courses: DataFrame, usage: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the most viewed available courses per account and term, breaking ties by lowest ID."""
    eligible_courses = courses.filter(is_available()).dropna(subset=ACCOUNT_TERM_KEY)
    course_usage = join_aggregates(
        eligible_courses, ["course_id"], aggregate_course_usage(usage)
    )
    order_by = [F.desc("views"), F.asc("course_id")]
    return top_n_per_key(
        course_usage, ACCOUNT_TERM_KEY, order_by, top_n, "place"
    ).select(*ACCOUNT_TERM_KEY, "place", "course_id", "name", "views", "participations")


def find_inactive_courses(
    courses: DataFrame,
    terms: DataFrame,
    activity_pages: DataFrame,
    students: DataFrame,
    run_time: datetime,
    inactive_days: int = 14,
) -> DataFrame:
    """Return available courses in current terms with no views in the last ``inactive_days`` days.

    ``activity_fetched`` distinguishes inactive courses from those with missing activity data.
    """
    as_of = utc_literal(start_of_day(run_time))
    today = as_of.cast("date")
    day = F.col("usage_date")
    last_view = F.max(F.when((F.col("views") > 0) & (day < today), day)).alias(
        "last_view_date"
    )
    activity = materialize(
        activity_pages.select(
            "request_key", "course_id", F.inline_outer(zip_daily_activity())
        )
        .groupBy("request_key", "course_id")
        .agg(last_view)
    )
    last_views = activity.groupBy("course_id").agg(
        F.max("last_view_date").alias("last_view_date")
    )
    fetched_requests = activity.select(
        "request_key", F.lit(True).alias("fetched")
    ).distinct()

    current_terms = terms.filter(
        (F.col("start_at") <= as_of) & (F.col("end_at") > as_of)
    ).select("term_id")
    inactive = (
        skew_join(
            courses.filter(is_available()), current_terms, ["term_id"], "left_semi"
        )
        .select("course_id", "account_id", course_request_key())
        .join(last_views, "course_id", "left")
        .withColumn("silent_days", F.datediff(today, "last_view_date"))
        .filter(F.isnull("silent_days") | (F.col("silent_days") > inactive_days))
    )
    return (
        join_aggregates(
            inactive, ["course_id"], count_distinct_students(students, "course_id")
        )
        .join(fetched_requests, "request_key", "left")
        .select(
            *("course_id", "account_id", "last_view_date", "silent_days", "students"),
            F.col("fetched").isNotNull().alias("activity_fetched"),
        )
    )
