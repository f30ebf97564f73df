"""Test sketch error bounds and compare models with brute-force reference implementations."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from quadlake.model import USAGE
from quadlake.plans.estimates import queries, sketches
from quadlake.plans.estimates.clusters import with_clusters
from quadlake.plans.estimates.forecast import forecast_views
from quadlake.registry import get_all_queries, has_sql, build_sql
from tests.campus import CampusDataBuilder, make_df
from tests.compare import sort_rows, collect_sorted_rows, run_sql
from tests.odd_campus import build_edge_case_campus

RUN_DAY = date(2020, 4, 30)


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, sample_data, tmp_path_factory) -> str:
    if request.param == "odd":
        return build_edge_case_campus().write(tmp_path_factory.mktemp("odd"))
    return str(sample_data / "sf0.1")


def exact(folder: str, query_name: str) -> list[tuple]:
    return sort_rows(run_sql(folder, build_sql(query_name))[1])


def assert_counts_close(
    actual: list[tuple], expected: list[tuple], num_exact_cols: int
) -> None:
    assert [row[:num_exact_cols] for row in actual] == [
        row[:num_exact_cols] for row in expected
    ]
    for row, expected_row in zip(actual, expected):
        for estimate, true_count in zip(
            row[num_exact_cols:], expected_row[num_exact_cols:], strict=True
        ):
            assert abs(estimate - true_count) <= (
                max(0.05 * true_count, 2) if true_count else 0
            )


def test_approx_weekly_viewers_within_tolerance(spark, folder):
    actual = collect_sorted_rows(queries.approx_weekly_viewers(spark, folder))
    assert_counts_close(actual, exact(folder, "exact_weekly_viewers"), 3)


def test_approx_student_reach_within_tolerance(spark, folder):
    actual = collect_sorted_rows(queries.approx_student_reach(spark, folder))
    assert_counts_close(actual, exact(folder, "exact_student_reach"), 4)


def test_arrival_delay_quantiles_within_rank_error(spark, folder):
    sql = """SELECT event_time::DATE, list(epoch_us(stored_at) - epoch_us(event_time))
             FROM media_events GROUP BY ALL"""
    delays = {day: np.array(values) for day, values in run_sql(folder, sql)[1]}
    actual = collect_sorted_rows(queries.approx_arrival_delay(spark, folder))
    assert [row[:3] for row in actual] == sorted(
        (d, len(v), v.max()) for d, v in delays.items()
    )
    for day, row_count, _, *values in actual:
        for quantile, value in zip((0.5, 0.95, 0.99), values, strict=True):
            assert value in delays[day]
            assert (delays[day] <= value).sum() >= (quantile - 0.002) * row_count - 1
            assert (delays[day] < value).sum() <= (quantile + 0.002) * row_count + 1


def assert_frequent_items(actual: list[tuple], counts: dict[str, int]) -> None:
    total = sum(counts.values())
    assert {item for item, n in counts.items() if n >= 0.002 * total} <= {
        row[0] for row in actual
    }
    for item, estimate, reported_total in actual:
        assert reported_total == total
        assert counts[item] >= 0.001 * total >= abs(estimate - counts[item])


def test_approx_most_started_media_within_tolerance(spark, folder):
    sql = f"""SELECT object_id, count(*) FROM ({build_sql("video_starts")})
              WHERE object_id IS NOT NULL GROUP BY ALL"""
    actual = collect_sorted_rows(queries.approx_most_started_media(spark, folder))
    assert_frequent_items(actual, dict(run_sql(folder, sql)[1]))


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    item_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 7 = 0 THEN -floor(sqrt(id % 9973)) ELSE id END"
    starts_df = spark.range(300_000, numPartitions=8).selectExpr(
        f"string({item_expr}) AS media_id"
    )
    counts = dict(starts_df.groupBy("media_id").count().collect())
    actual = collect_sorted_rows(sketches.find_frequent_media(starts_df))
    assert len(actual) > 10
    assert_frequent_items(actual, counts)


def compute_reference_forecasts(usage: list[tuple]) -> list[tuple]:
    views_by_course = defaultdict(lambda: defaultdict(int))
    for course_id, day, views, _ in usage:
        if day and day < RUN_DAY:
            views_by_course[course_id][(day - RUN_DAY).days] += views or 0
    features, targets, latest = [], [], {}
    for course_id, daily_views in views_by_course.items():
        y = [0] * 7 + [
            np.log1p(max(daily_views.get(day, 0), 0))
            for day in range(min(daily_views), 0)
        ]
        rows = [
            [1, y[t - 1], y[t - 7], sum(y[t - 7 : t]) / 7] for t in range(7, len(y) + 1)
        ]
        features += rows[7:-1]
        targets += y[14:]
        latest[course_id] = (len(y[14:]), rows[-1])
    x = np.array(features)
    weights = np.linalg.solve(x.T @ x + np.diag([0, 1, 1, 1]), x.T @ targets)
    return sorted(
        (c, n, max(np.expm1(weights @ row), 0)) for c, (n, row) in latest.items()
    )


def assert_forecasts_close(actual: list[tuple], expected: list[tuple]) -> None:
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], 1e-8, 1e-10
    )


def test_forecast_matches_regression_on_dense_daily_series(spark, folder):
    actual = collect_sorted_rows(queries.course_views_forecast(spark, folder))
    assert_forecasts_close(
        actual, compute_reference_forecasts(exact(folder, "course_usage_daily"))
    )


def test_forecast_handles_gaps_duplicates_and_negative_views():
    rng = random.Random(11)
    usage = [
        (course_id, RUN_DAY - timedelta(rng.randint(-2, history_days)), views, 0)
        for course_id, history_days in enumerate([3, 7, 8, 15, 30, 90, 400, 5_000])
        for views in rng.choices([None, -9, 0, 1, 20, 300], k=25)
    ]
    actual = collect_sorted_rows(forecast_views(make_df(USAGE.schema, usage), RUN_DAY))
    assert_forecasts_close(actual, compute_reference_forecasts(usage))


def test_forecast_is_null_without_training_examples():
    usage_df = make_df(USAGE.schema, [(1, date(2020, 4, 23), 5, 0)])
    assert collect_sorted_rows(forecast_views(usage_df, RUN_DAY)) == [(1, 0, None)]


def assert_clusters_converged(rows: list[tuple]) -> None:
    points = np.log1p(np.maximum([row[1:-1] for row in rows], 0))
    labels = np.array([row[-1] for row in rows])
    num_distinct = len(np.unique(points, axis=0))
    assert set(labels) == set(range(min(5, num_distinct)))
    assert len(np.unique(np.column_stack([points, labels]), axis=0)) == num_distinct
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.98


def test_usage_clusters_match_profiles_and_converge(spark, folder):
    actual = collect_sorted_rows(queries.course_usage_clusters(spark, folder))
    profiles_sql = build_sql("course_technology_profile")
    sql = f"SELECT course_id, views, participations, starts, meetings FROM ({profiles_sql})"
    assert [row[:-1] for row in actual] == sort_rows(run_sql(folder, sql)[1])
    assert_clusters_converged(actual)


@pytest.mark.parametrize(
    "values", [[0, -3], [0, 1, 2, 3, 10**12], range(2**31, 2**31 + 9), range(500)]
)
def test_clusters_do_not_depend_on_row_order_or_partitioning(values):
    rng = random.Random(12)
    rows = [(row_id, rng.choice(values), 4) for row_id in range(400)]
    schema = "id int, a bigint, b bigint"
    actual = collect_sorted_rows(with_clusters(make_df(schema, rows), ["a", "b"], 5))
    assert_clusters_converged(actual)
    assert (
        collect_sorted_rows(
            with_clusters(make_df(schema, rows[::-1]).repartition(3), ["a", "b"], 5)
        )
        == actual
    )


@pytest.mark.parametrize(
    "name", [name for name in get_all_queries() if not has_sql(name)]
)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert (
        get_all_queries()[name](spark, CampusDataBuilder().write(tmp_path)).collect()
        == []
    )
