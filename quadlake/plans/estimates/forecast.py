"""Forecast each course's views one day ahead with a single ridge regression over all courses.

The target y is log1p of daily views. The features are its 1-day lag, its 7-day lag and its mean
over the previous 7 days. A course's training examples start a week after its first record. After a
week of inactivity, examples are all zeros and only affect the example count, so they are never
generated. The cost therefore scales with the number of input rows rather than the date range.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadlake.session import materialize

_DAYS_PER_WEEK = 7
_FEATURES = ("day_before", "week_before", "week_mean")
_VARIABLES = (*_FEATURES, "y")
_RIDGE_PENALTY = 1.0


def forecast_views(usage: DataFrame, forecast_date: date) -> DataFrame:
    """Return predicted views and the training example count for each course with earlier usage."""
    history = usage.withColumn(
        "day", F.datediff("usage_date", F.lit(forecast_date))
    ).filter(F.col("day") < 0)
    courses = materialize(
        _aggregate_course_moments(
            _build_daily_features(_build_two_week_windows(history))
        )
    )
    prediction = F.lit(None).cast("double")
    if model := _fit(courses):
        intercept, weights = model
        y = sum(
            (F.col(name) * weight for name, weight in zip(_FEATURES, weights)),
            F.lit(intercept),
        )
        prediction = F.greatest(F.expm1(y), F.lit(0.0))
    return courses.select("course_id", "examples", prediction.alias("forecast_views"))


def _build_two_week_windows(history: DataFrame) -> DataFrame:
    """Return a row per course for each ``week`` that has data or follows a week with data.

    ``ys`` holds the daily y values of the previous and current week. Days and weeks are offsets
    from the forecast date, which is 0.
    """
    day, week = F.col("day"), F.col("week")
    daily_views = (
        F.sum(F.when(F.pmod(day, _DAYS_PER_WEEK) == day_index, F.col("views")))
        for day_index in range(_DAYS_PER_WEEK)
    )
    weekly_history = history.groupBy(
        "course_id", F.floor(day / _DAYS_PER_WEEK).alias("week")
    ).agg(
        F.min(day).alias("first_day"),
        F.array(*(F.log1p(F.greatest(views, F.lit(0))) for views in daily_views)).alias(
            "ys"
        ),
    )
    course_window = Window.partitionBy("course_id").orderBy("week")
    zero_padding = F.array_repeat(F.lit(0.0), _DAYS_PER_WEEK)
    prev_week_values = F.when(
        F.lag(week).over(course_window) == week - 1, F.lag("ys").over(course_window)
    )
    current_week = F.struct(
        week, F.concat(prev_week_values.otherwise(zero_padding), "ys").alias("ys")
    )
    padded_next_week = F.struct(
        (week + 1).alias("week"), F.concat("ys", zero_padding).alias("ys")
    )
    has_next_week = F.lead(week).over(course_window) == week + 1
    return weekly_history.select(
        "course_id",
        F.min("first_day").over(course_window).alias("first_day"),
        F.when(has_next_week, F.array(current_week))
        .otherwise(F.array(current_week, padded_next_week))
        .alias("fortnights"),
    ).select("course_id", "first_day", F.inline("fortnights"))


def _build_daily_features(two_week_windows: DataFrame) -> DataFrame:
    day_index = F.col("at")
    *lags, y = (F.col("ys")[day_index + offset] for offset in range(_DAYS_PER_WEEK + 1))
    values = (lags[-1], lags[0], sum(lags[1:], lags[0]) / _DAYS_PER_WEEK, y)
    return two_week_windows.withColumn(
        "at", F.explode(F.lit(list(range(_DAYS_PER_WEEK))))
    ).select(
        *("course_id", "first_day"),
        (F.col("week") * _DAYS_PER_WEEK + day_index).alias("day"),
        *(value.alias(name) for name, value in zip(_VARIABLES, values)),
    )


def _aggregate_course_moments(daily_features: DataFrame) -> DataFrame:
    """Compute each course's training sums and cross products, plus its forecast-day features."""
    day = F.col("day")
    is_training_example = day.between(F.col("first_day") + _DAYS_PER_WEEK, -1)
    return daily_features.groupBy("course_id").agg(
        F.greatest(-F.min("first_day") - _DAYS_PER_WEEK, F.lit(0))
        .cast("bigint")
        .alias("examples"),
        *(
            F.sum(F.when(is_training_example, term)).alias(name)
            for name, term in _build_moment_terms().items()
        ),
        *(
            F.sum(F.when(day == 0, F.col(name)).otherwise(0.0)).alias(name)
            for name in _FEATURES
        ),
    )


def _build_moment_terms() -> dict[str, Column]:
    linear_terms = {_moment_column_name(a): F.col(a) for a in _VARIABLES}
    return linear_terms | {
        _moment_column_name(a, b): F.col(a) * F.col(b)
        for a in _FEATURES
        for b in _VARIABLES
    }


def _moment_column_name(*variables: str) -> str:
    return "sum_" + "_".join(sorted(variables))


def _fit(courses: DataFrame) -> tuple[float, list[float]] | None:
    """Solve the normal equations for the intercept and weights. The intercept isn't regularized."""
    moment_cols = ["examples", *_build_moment_terms()]
    totals = courses.agg(*(F.sum(name).alias(name) for name in moment_cols)).first()
    if not totals["examples"]:
        return None
    means = (
        np.array([totals[_moment_column_name(a)] for a in _VARIABLES])
        / totals["examples"]
    )
    cross_products = np.array(
        [[totals[_moment_column_name(a, b)] for b in _VARIABLES] for a in _FEATURES]
    )
    centered = cross_products - totals["examples"] * np.outer(means[:-1], means)
    weights = np.linalg.solve(
        centered[:, :-1] + _RIDGE_PENALTY * np.eye(len(_FEATURES)), centered[:, -1]
    )
    return float(means[-1] - weights @ means[:-1]), weights.tolist()
