"""Cluster courses by usage with k-means on log-transformed counts.

MLlib's k-means samples initial centroids per partition and may leave a cluster empty. Dashboards
need deterministic clusters, so this implementation samples initial centroids by hashing the counts
and sums coordinates as integers. Each iteration is one aggregation that returns a row per cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadlake.session import materialize

Centroids = list[list[float]]

# Fixed-point scale factor. Every scaled coordinate is an integer, so sums are exact in any order.
_UNITS = 2**53

# Training stops once at most this fraction of rows would be reassigned to another cluster.
_CONVERGENCE_THRESHOLD = 0.01


def with_clusters(
    df: DataFrame, feature_cols: Sequence[str], num_clusters: int
) -> DataFrame:
    """Add a zero-based ``cluster_id``. No cluster is empty, given enough distinct points."""
    point = F.array(*(F.log1p(F.greatest(name, F.lit(0))) for name in feature_cols))
    vectorized = materialize(df.withColumn("point", point))
    points = materialize(vectorized.groupBy("point").agg(F.count("*").alias("weight")))
    centroids = _fit_kmeans(points, num_clusters)
    cluster_id = _nearest_centroid(centroids) if centroids else F.lit(0)
    return vectorized.withColumn("cluster_id", cluster_id).drop("point")


def _fit_kmeans(points: DataFrame, num_clusters: int) -> Centroids:
    """Iterate until assignments converge with no empty clusters, and return the centroids."""
    centroids = _seed_centroids(points, [], num_clusters)
    prev_centroids = None
    while centroids:
        means, reassigned_fraction = _update_centroids(
            points, centroids, prev_centroids or centroids
        )
        if prev_centroids and reassigned_fraction <= _CONVERGENCE_THRESHOLD:
            return prev_centroids
        prev_centroids = centroids if len(means) == len(centroids) else None
        centroids = _seed_centroids(points, means, len(centroids))
    return []


def _seed_centroids(
    points: DataFrame, centroids: Centroids, num_clusters: int
) -> Centroids:
    """Sample additional centroids, weighted by squared distance to the nearest one (k-means++)."""
    centroids = list(centroids)
    while len(centroids) < num_clusters:
        sampling_weight = F.col("weight") * (
            F.array_min(_squared_distances(centroids)) if centroids else 1
        )
        uniform_sample = (
            F.pmod(F.xxhash64("point", F.lit(len(centroids))), 2**52) + 0.5
        ) / 2**52
        sampling_key = F.when(
            sampling_weight > 0,
            F.struct(-F.log(uniform_sample) / sampling_weight, "point"),
        )
        new_centroid = points.agg(F.min(sampling_key)["point"]).first()[0]
        if new_centroid is None:
            break
        centroids.append(new_centroid)
    return centroids


def _update_centroids(
    points: DataFrame, centroids: Centroids, prev_centroids: Centroids
) -> tuple[Centroids, float]:
    """Return the non-empty clusters' means and the fraction of rows that changed cluster."""
    weight = F.col("weight")
    scaled_coords = [
        (F.col("point")[axis] * _UNITS).cast("bigint")
        for axis in range(len(centroids[0]))
    ]
    cluster_stats = (
        points.withColumn("cluster", _nearest_centroid(centroids))
        .groupBy("cluster")
        .agg(
            F.sum(weight).alias("size"),
            F.sum(
                weight
                * (F.col("cluster") != _nearest_centroid(prev_centroids)).cast("int")
            ).alias("moved"),
            F.array(
                *(F.sum(coord.cast("decimal(18)") * weight) for coord in scaled_coords)
            ).alias("sums"),
        )
        .collect()
    )
    means = [
        [int(total) / (row.size * _UNITS) for total in row.sums]
        for row in sorted(cluster_stats)
    ]
    return means, sum(row.moved for row in cluster_stats) / sum(
        row.size for row in cluster_stats
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _squared_distances(centroids: Centroids) -> Column:
    distance_exprs = (
        " + ".join(
            f"pow(point[{axis}] - {coord!r}D, 2)" for axis, coord in enumerate(centroid)
        )
        for centroid in centroids
    )
    return F.expr(f"array({', '.join(distance_exprs)})")
