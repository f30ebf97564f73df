"""A byte n-gram model per language, with interpolated modified Kneser-Ney smoothing.

Spark counts the n-grams of the whole corpus and derives continuation counts, discounts and
back-off weights from them (Chen and Goodman, "An empirical study of smoothing techniques for
language modeling", 1998). The model is not pruned and is stored as shards of sorted hash arrays.

Scoring broadcasts the shards of the most frequent n-grams, up to a fixed number of entries. All
other n-grams are resolved by a join with the full model, so the broadcast size does not affect
scores. Log probabilities are integers scaled by one million, making sums order-independent.

Each n-gram is packed into an integer with its first byte in the least significant position.
Byte-level modeling needs no tokenizer and works for any script.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadlake.llm import arrays
from quadlake.llm.corpus import Batches, trigger_spark_cleanup, map_batches
from quadlake.llm.texts import Texts, blocks, sliding_uint64
from quadlake.operators.combine import skew_join, union_all
from quadlake.session import run_with_metrics, scratch_table

LOG_PROB_SCALE = 1_000_000

# Start- and end-of-text markers. Neither byte occurs in valid UTF-8.
_START, _END = 0xFF, 0xFE
_ALPHABET_SIZE = 256
# Fallback discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
_CONTEXT_TAG = 8
_TAG_SHIFT = 56
_SHARD_ENTRIES = 1 << 16
_SHARDS_PER_TASK = 8
_NOT_RESIDENT = 1
# The five primes of the XXH64 hash function.
_XXH_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


@dataclass(frozen=True)
class Model:
    """An n-gram model whose ``shards`` hold sorted ``hashes``, their ``values`` and a ``tier``.

    Higher tiers hold more frequent n-grams. Each value is the log probability of an n-gram or the
    log back-off weight of a context. ``shards`` can be saved and loaded like any other table.
    """

    order: int
    shards: DataFrame

    def resident(self, limit: int) -> ResidentModel:
        """Collect the highest tiers, totaling at most ``limit`` entries, into an in-memory model."""
        full_order_shards = self.shards.filter("tier >= 0")
        tier_sizes = (
            full_order_shards.groupBy("tier").agg(F.sum(F.size("hashes"))).collect()
        )
        tiers, entry_counts = (
            np.array(sorted(tier_sizes, reverse=True), np.int64).reshape(-1, 2).T
        )
        resident_shards = full_order_shards.filter(
            F.col("tier").isin(tiers[entry_counts.cumsum() <= limit].tolist())
        )
        hashes, values = (
            pc.list_flatten(column).to_numpy()
            for column in resident_shards.drop("tier").toArrow()
        )
        table = arrays.HashTable(hashes.view(np.uint64), values, _NOT_RESIDENT)
        return ResidentModel(self.order, table)

    def log_probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Compute the last byte's ``log_prob`` for each distinct ``lang`` and full-order ``gram``."""
        lookup_keys = []
        for length in range(1, self.order + 1):
            ngram = F.shiftright("gram", 8 * (self.order - length))
            context = _extract_context(ngram, F.lit(length))
            lookup_keys += [
                _hash_ngram(context, F.lit(_CONTEXT_TAG + length)),
                _hash_ngram(ngram, F.lit(length)),
            ]
        lookups = ngrams.select("lang", "gram").distinct()
        lookups = lookups.select(
            "*", F.posexplode(F.array(*lookup_keys)).alias("slot", "hash")
        )
        entries = self.shards.select(F.inline(F.arrays_zip("hashes", "values")))
        joined = skew_join(lookups, entries.toDF("hash", "value"), ["hash"], "left")
        values = [
            F.max(F.when(F.col("slot") == slot, F.col("value")))
            for slot in range(len(lookup_keys))
        ]
        log_prob = _to_scaled_log_prob(F.lit(1 / _ALPHABET_SIZE)).cast("bigint")
        for back_off, ngram_log_prob in zip(values[::2], values[1::2]):
            log_prob = F.coalesce(
                ngram_log_prob, F.coalesce(back_off, F.lit(0)) + log_prob
            )
        return joined.groupBy("lang", "gram").agg(log_prob.alias("log_prob"))


@dataclass(frozen=True)
class ResidentModel:
    """The in-memory subset of a model that is broadcast to every task."""

    order: int
    table: arrays.HashTable

    def score(
        self, texts: Texts, language_hashes: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return each text's total log probability over resident n-grams, and its other n-grams.

        ``language_hashes`` holds Spark's ``xxhash64`` of each text's language.
        """
        ngrams, offsets = _extract_ngrams(texts, self.order)
        seeds = np.repeat(language_hashes.view(np.uint64), np.diff(offsets))
        log_probs = self.table.get(_xxhash64(ngrams | self.order << _TAG_SHIFT, seeds))
        miss_indices = np.flatnonzero(log_probs == _NOT_RESIDENT)
        log_probs[miss_indices] = 0
        unresolved_ngrams = pa.ListArray.from_arrays(
            np.searchsorted(miss_indices, offsets), ngrams[miss_indices].view("i8")
        )
        return (
            arrays.segment_sums(log_probs.astype(np.int64), offsets),
            unresolved_ngrams,
        )


def train(texts: DataFrame, order: int = 5) -> Model:
    """Train a model of the given ``order`` per ``lang``. ``text`` and ``lang`` must not be null."""
    if not 1 <= order <= _TAG_SHIFT // 8:
        raise ValueError(f"The order must lie between 1 and {_TAG_SHIFT // 8}")
    ngrams, num_ngrams = run_with_metrics(
        scratch_table,
        _apply_discounts(_compute_adjusted_counts(texts, order)),
        F.count("*"),
    )
    trigger_spark_cleanup(texts.sparkSession)
    ngrams = _interpolate_probabilities(ngrams, order)
    is_full_order = F.col("length") == order
    entries = ngrams.select(
        F.when(is_full_order, F.floor(F.log2("count"))).otherwise(-1).alias("tier"),
        _hash_ngram(F.col("gram"), F.col("length")).alias("hash"),
        _to_scaled_log_prob(F.col("probability")).alias("value"),
    ).union(
        ngrams.filter("opens_context").select(
            F.lit(-1),
            _hash_ngram(
                _extract_context(F.col("gram"), F.col("length")),
                F.col("length") + _CONTEXT_TAG,
            ),
            _to_scaled_log_prob(F.col("back_off")),
        )
    )
    shard_id = F.pmod(
        "hash", F.lit(_compute_shard_count(texts.sparkSession, num_ngrams))
    )
    sorted_entries = F.sort_array(F.collect_list(F.struct("hash", "value"))).alias(
        "entries"
    )
    shards = entries.groupBy("tier", shard_id).agg(sorted_entries)
    shards = shards.select("tier", "entries.hash", "entries.value").toDF(
        "tier", "hashes", "values"
    )
    return Model(order, scratch_table(shards))


def _compute_shard_count(spark: SparkSession, num_ngrams: int) -> int:
    """Return the shard count per tier. Tier sizes are skewed, so each task gets several per tier."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(num_ngrams // _SHARD_ENTRIES + 1, _SHARDS_PER_TASK * num_partitions)


def _extract_ngrams(texts: Texts, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and end-of-text marker, plus per-text offsets."""
    lengths = np.diff(texts.offsets) + 1
    markers = np.tile(np.array([_START] * (order - 1) + [_END], np.uint8), len(texts))
    padded = np.insert(
        texts.data, np.repeat(texts.offsets, order)[1 : len(markers) + 1], markers
    )
    ngrams = sliding_uint64(padded)[: len(padded) - order + 1] & ((1 << 8 * order) - 1)
    return ngrams[padded[order - 1 :] != _START], arrays.lengths_to_offsets(lengths)


def _compute_adjusted_counts(texts: DataFrame, order: int) -> DataFrame:
    """Compute raw counts for full-order n-grams and continuation counts for lower orders."""

    def count_ngrams(batches: Batches) -> Batches:
        for batch in blocks(batches, size=1 << 25):
            for lang in batch["lang"].unique():
                ngrams = counts = np.zeros(0, np.int64)
                for block in blocks(
                    [batch.filter(pc.equal(batch["lang"], lang))], size=1 << 20
                ):
                    new_ngrams = _extract_ngrams(Texts.of(block["text"]), order)[
                        0
                    ].view(np.int64)
                    ngrams, counts = _merge_counts(ngrams, counts, new_ngrams)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )

    partial_counts = map_batches(
        texts.select("lang", "text"), count_ngrams, "lang string, gram long, count long"
    )
    level = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    levels = []
    for length in range(order, 0, -1):
        levels.append(scratch_table(level.withColumn("length", F.lit(length))))
        level = (
            levels[-1].groupBy("lang", F.shiftright("gram", 8).alias("gram")).count()
        )
    return union_all(levels)


def _merge_counts(
    ngrams: np.ndarray, counts: np.ndarray, new_ngrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add the occurrences in ``new_ngrams`` and return the sorted n-grams with updated counts."""
    ngrams, counts = map(
        np.concatenate, zip((ngrams, counts), np.unique(new_ngrams, return_counts=True))
    )
    sort_indices = np.argsort(ngrams, kind="stable")
    run_starts = np.flatnonzero(arrays.run_start_mask(ngrams[sort_indices]))
    return ngrams[sort_indices[run_starts]], np.add.reduceat(
        counts[sort_indices], run_starts
    )


def _apply_discounts(counts: DataFrame) -> DataFrame:
    """Add each n-gram's discounted probability (``share``) and its context's ``back_off`` weight."""
    n = {count: F.count_if(F.col("count") == count) for count in range(1, 5)}
    base_discount = F.try_divide(n[1], n[1] + 2 * n[2])
    estimates = F.array(
        *(
            k - (k + 1) * base_discount * F.try_divide(n[k + 1], n[k])
            for k in range(1, 4)
        )
    )
    is_valid = (F.least(*n.values()) > 0) & (F.array_min(estimates) > 0)
    discounts = F.when(is_valid, estimates).otherwise(F.lit(list(_DEFAULT_DISCOUNTS)))
    level_discounts = counts.groupBy("lang", "length").agg(discounts.alias("discounts"))

    # A context has at most 256 continuations, so window partitions stay small.
    context_window = Window.partitionBy(
        "lang", "length", _extract_context(F.col("gram"), F.col("length"))
    )
    discount = F.element_at("discounts", F.least(F.col("count"), F.lit(3)).cast("int"))
    context_total = F.sum("count").over(context_window)
    return skew_join(counts, level_discounts, ["lang", "length"]).select(
        *counts.columns,
        ((F.col("count") - discount) / context_total).alias("share"),
        (F.sum(discount).over(context_window) / context_total).alias("back_off"),
        (F.col("gram") == F.min("gram").over(context_window)).alias("opens_context"),
    )


def _interpolate_probabilities(ngrams: DataFrame, order: int) -> DataFrame:
    """Add ``probability``, computed as ``share`` plus ``back_off`` times the suffix's probability."""
    levels = []
    for length in range(1, order + 1):
        level = ngrams.filter(F.col("length") == length)
        if levels:
            lower_order = levels[-1].select("lang", "gram", "probability")
            level = level.withColumn("suffix", F.shiftright("gram", 8))
            level = level.join(
                lower_order.toDF("lang", "suffix", "below"), ["lang", "suffix"]
            )
        lower_order_prob = F.col("below") if levels else F.lit(1 / _ALPHABET_SIZE)
        probability = F.col("share") + F.col("back_off") * lower_order_prob
        levels.append(
            scratch_table(
                level.select(*ngrams.columns, probability.alias("probability"))
            )
        )
    return union_all(levels)


def _extract_context(ngram: Column, length: Column) -> Column:
    return ngram % F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), 8 * (length - 1)
    )


def _hash_ngram(ngram: Column, tag: Column) -> Column:
    return F.xxhash64(
        "lang", ngram.bitwiseOR(F.shiftleft(tag.cast("bigint"), _TAG_SHIFT))
    )


def _to_scaled_log_prob(probability: Column) -> Column:
    return F.rint(F.log(probability) * LOG_PROB_SCALE).cast("int")


def _xxhash64(values: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Compute XXH64 of each 64-bit value, matching Spark when seeded with the running hash."""
    p1, p2, p3, p4, p5 = _XXH_PRIMES
    lane = values * p2
    state = (seeds + (p5 + 8)) ^ (lane << 31 | lane >> 33) * p1
    state = (state << 27 | state >> 37) * p1 + p4
    for shift, prime in ((33, p2), (29, p3)):
        state ^= state >> shift
        state *= prime
    return state ^ state >> 32
