"""Tests for the shard layout of the n-gram model."""

from __future__ import annotations

from pyspark.sql import functions as F

from quadlake.llm import kneser_ney
from tests.llm.samples import documents, text


def test_small_model_shards_are_sorted_and_balanced_across_partitions(configure):
    num_partitions = 12
    configure(
        {
            "spark.sql.shuffle.partitions": str(num_partitions),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    corpus_df = documents({1: text(1, 2000, "bb")}, {1: "bb"})
    shards_df = kneser_ney.train(corpus_df, order=3).shards.withColumn(
        "file", F.input_file_name()
    )

    assert all(row.hashes == sorted(row.hashes) for row in shards_df.collect())
    sizes = [
        size
        for _, size in shards_df.groupBy("file").agg(F.sum(F.size("hashes"))).collect()
    ]
    assert (
        len(sizes) == num_partitions and max(sizes) <= 2 * sum(sizes) / num_partitions
    )
