"""Quality rules: plain counts, and bands of n-gram perplexity for each language.

Text that a model of its language predicts far better than usual is repetitive or machine-made, and
text that it predicts far worse is garbled or in another language. Model and bands come from the
whole corpus. Each distinct text counts once, so no number of copies moves either.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadlake.llm import arrays, kneser_ney
from quadlake.llm.corpus import (
    BROADCAST_ROWS,
    Batches,
    broadcast_if_few,
    doc_id,
    fingerprint,
    free_scratch,
    map_batches,
    one_per_id,
    whole_text,
)
from quadlake.llm.texts import Texts, blocks, sliding_hashes
from quadlake.operators.combine import skew_join
from quadlake.session import measured, scratch_table

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT_WINDOW = 8


@dataclass(frozen=True)
class Rules:
    """When a document is rejected.

    It fails the base rules with fewer than ``min_words`` words, or with more than
    ``max_repeat_percent`` of them in repeated windows. Its language's band of log perplexity
    reaches ``lower_fence`` interquartile ranges below the first quartile and ``upper_fence`` above
    the third; a range counts as ``min_spread`` at least. A text of fewer than ``steady_words``
    words is a noisier measure, and its fences widen with the square root of the shortfall.

    ``order`` is that of the model. ``resident_entries`` and ``broadcast_rows`` bound what is
    broadcast, and change no result.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    lower_fence: float = 1.5
    upper_fence: float = 3.0
    min_spread: float = 0.25
    steady_words: int = 300
    order: int = 5
    resident_entries: int = 4_000_000
    broadcast_rows: int = BROADCAST_ROWS


def judge_quality(
    documents: DataFrame, rules: Rules = Rules(), model: kneser_ney.Model | None = None
) -> DataFrame:
    """A verdict on each document, by its ``text`` and ``lang``.

    The columns are ``doc_id``, the ``COUNTS`` of ``text_counts``, ``base_failed``, ``kept``, the
    ``perplexity`` per word (the text's end counting as one) and the ``min_perplexity`` and
    ``max_perplexity`` allowed for it. The ``model`` is counted from these documents unless given.

    A null or empty text has no words and fails the base rules. A text of any length is scored
    whole. Documents without ``lang`` form a language of their own. A language none of whose
    documents passes the base rules has no band; a perplexity on the edge of a band is inside.
    Rows without an id or with the same id are read as by ``one_per_id``.
    """
    texts = one_per_id(documents.select(doc_id(), whole_text("lang"), whole_text()))
    texts = texts.withColumn("content", fingerprint("lang", "text"))
    model = model or kneser_ney.train(
        _distinct(texts, rules.broadcast_rows), rules.order
    )
    free_scratch(documents.sparkSession)
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | too_repetitive
    scores = _scores(texts, model, rules.resident_entries).withColumn(
        "base_failed", base_failed
    )

    lowest, highest = _band(rules)
    is_kept = ~F.col("base_failed") & F.col("log_perplexity").between(lowest, highest)
    return skew_join(
        scores, scratch_table(_quartiles(scores)), ["lang"], "left"
    ).select(
        "doc_id",
        *COUNTS,
        "base_failed",
        is_kept.alias("kept"),
        F.exp("log_perplexity").alias("perplexity"),
        F.exp(lowest).alias("min_perplexity"),
        F.exp(highest).alias("max_perplexity"),
    )


def text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """For each text: its words, their characters, its symbols of ``#*$%&|<>``, its lines that have
    a word and equal an earlier line, and its words in 8-word windows that it has more than once.
    """
    texts = Texts.of(column)
    words = texts.words()
    word_bytes = arrays.segment_sums(words.ends - words.starts, words.offsets)
    firsts = words.window_starts(_REPEAT_WINDOW)
    hashes = sliding_hashes(words.hashes(), _REPEAT_WINDOW)[firsts]
    owners = arrays.segment_numbers(words.offsets)[firsts]
    repeated = firsts[arrays.occurs_twice(arrays.combine(hashes, owners))]
    in_repeat = arrays.covered(len(words), repeated, repeated + _REPEAT_WINDOW)
    filled_lines = (
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.to_arrow().tolist()
    )
    counts = (
        np.diff(words.offsets),
        word_bytes - texts.count(texts.continuation_bytes()),
        texts.count(_IS_SYMBOL.take(texts.data)),
        np.array([len(lines) - len(set(lines)) for lines in filled_lines], np.int64),
        arrays.segment_sums(in_repeat.astype(np.int64), words.offsets),
    )
    return dict(zip(COUNTS, counts))


def _distinct(texts: DataFrame, broadcast_rows: int) -> DataFrame:
    """The first document of each content. Only the contents that have copies are joined."""
    groups = texts.groupBy("content").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    copied, size = measured(
        scratch_table, groups.filter("n > 1").drop("n"), F.count("*")
    )
    marked = skew_join(
        texts, broadcast_if_few(copied, size, broadcast_rows), ["content"], "left"
    )
    return marked.filter(F.col("doc_id") == F.coalesce("first", "doc_id"))


def _scores(
    texts: DataFrame, model: kneser_ney.Model, resident_entries: int
) -> DataFrame:
    resident = texts.sparkSession.sparkContext.broadcast(
        model.resident(resident_entries)
    )
    free_scratch(texts.sparkSession)

    def score(batches: Batches) -> Batches:
        for block in blocks(batches):
            flat = Texts.of(block["text"])
            log_prob, unresolved = resident.value.score(
                flat, block["lang_hash"].to_numpy()
            )
            yield pa.record_batch(
                {
                    **{name: block[name] for name in ("doc_id", "lang", "content")},
                    **text_counts(block["text"]),
                    "log_prob": log_prob,
                    "unresolved": unresolved,
                }
            )

    schema = (
        "doc_id long, lang string, content struct<a:long,b:long>, "
        + "".join(f"{name} long, " for name in COUNTS)
        + "log_prob long, unresolved array<long>"
    )
    scores = map_batches(
        texts.withColumn("lang_hash", F.xxhash64("lang")), score, schema
    )
    scores, unresolved = measured(scratch_table, scores, F.sum(F.size("unresolved")))
    log_prob = F.col("log_prob")
    if unresolved:
        grams = scores.select("doc_id", "lang", F.explode("unresolved").alias("gram"))
        found = skew_join(grams, model.log_probabilities(grams), ["lang", "gram"])
        rest = found.groupBy("doc_id").agg(F.sum("log_prob").alias("rest"))
        scores, log_prob = scores.join(rest, "doc_id", "left"), log_prob + F.zeroifnull(
            "rest"
        )
    per_word = -log_prob / kneser_ney.MILLIONTHS / (F.col("n_words") + 1)
    return scores.withColumn("log_perplexity", per_word)


def _quartiles(scores: DataFrame) -> DataFrame:
    """Exact to a thousandth, from a histogram, so a language of any size is a few thousand rows."""
    passing = scores.filter(~F.col("base_failed"))
    values = passing.select(
        "lang", "content", F.round("log_perplexity", 3).alias("value")
    )
    histogram = values.distinct().groupBy("lang", "value").count()
    quartiles = F.percentile("value", [0.25, 0.75], F.col("count"))
    return histogram.groupBy("lang").agg(quartiles.alias("quartiles"))


def _band(rules: Rules) -> tuple[Column, Column]:
    first = F.col("quartiles")[0]
    third = F.col("quartiles")[1]
    noise = F.sqrt(F.greatest(rules.steady_words / (F.col("n_words") + 1), F.lit(1.0)))
    spread = F.greatest(third - first, F.lit(rules.min_spread)) * noise
    return first - rules.lower_fence * spread, third + rules.upper_fence * spread
