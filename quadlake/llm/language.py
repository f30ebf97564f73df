"""Language identification using logistic regression on TF-IDF character n-grams.

Spark counts document frequencies over all labeled documents. The classifier is trained on a
bounded sample with elastic-net regularization, then calibrated by temperature scaling on a
held-out part of that sample. Prediction is a single pass with no shuffle. N-grams are hashed into a
fixed number of features, which bounds the amount of data collected and broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadlake.llm import arrays
from quadlake.llm.corpus import Batches, doc_id, map_batches, sanitize_text
from quadlake.llm.ftrl import Ftrl, SparseRows, fit_temperature
from quadlake.llm.texts import Texts, blocks

UNDETERMINED = "und"

_FEATURE_BITS = 18
_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_CALIBRATION_SHARE = 5


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``rows`` maps each feature to its row in ``weights``. Features with all-zero weights share row 0.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the calibrated probability of each language for each text."""
        vectors = compute_tf_idf(texts, self.idf)
        weight_rows = self.rows[vectors.features]
        active_indices = np.flatnonzero(weight_rows)
        offsets = np.searchsorted(active_indices, vectors.offsets)
        logits = SparseRows(
            offsets, weight_rows[active_indices], vectors.values[active_indices]
        ).times(self.weights)
        return arrays.softmax(logits.astype(np.float64) / self.temperature)


def train(
    labeled_documents: DataFrame, max_examples: int = 4000, optimizer: Ftrl = Ftrl()
) -> LanguageModel:
    """Train on ``text`` and ``lang``, skipping rows with a null language or no letters.

    The classifier uses at most ``max_examples`` distinct, untruncated texts, sampled by hash with
    an equal quota per language. Empty input produces a model with no languages.
    """
    examples = labeled_documents.select(F.col("lang").cast("string"), sanitize_text())
    examples = examples.filter(F.col("lang").isNotNull() & _has_letter())
    language_counts = examples.groupBy("lang").agg(
        F.count("*"), F.approx_count_distinct("text")
    )
    language_counts = sorted(language_counts.limit(max_examples + 1).collect())
    if len(language_counts) > max_examples:
        raise ValueError("There are more languages than examples allowed")
    languages = tuple(lang for lang, _, _ in language_counts)
    idf = _compute_idf(examples, sum(count for _, count, _ in language_counts))
    if not languages:
        return LanguageModel(
            (), idf, np.zeros(_FEATURES, np.int32), np.zeros((1, 0)), 1.0
        )

    distinct_counts = {lang: count for lang, _, count in language_counts}
    vectors, sample_languages = _sample_vectors(
        examples, distinct_counts, max_examples, idf
    )
    labels = np.array([languages.index(lang) for lang in sample_languages], np.int64)
    rank = np.arange(len(labels)) - np.searchsorted(labels, labels)
    is_holdout = rank % _CALIBRATION_SHARE == _CALIBRATION_SHARE - 1
    train_indices = np.flatnonzero(~is_holdout)
    holdout_indices = np.flatnonzero(is_holdout)
    weights = optimizer.fit(
        vectors.take(train_indices), labels[train_indices], (_FEATURES, len(languages))
    )
    temperature = fit_temperature(
        vectors.take(holdout_indices).times(weights), labels[holdout_indices]
    )
    is_active = weights.any(axis=1)
    weight_rows = (np.cumsum(is_active) * is_active).astype(np.int32)
    return LanguageModel(
        languages, idf, weight_rows, np.insert(weights[is_active], 0, 0, 0), temperature
    )


def detect_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the predicted language ``lang_pred`` and its probability ``score``.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties are broken alphabetically. Texts are never truncated, and every input
    row produces one output row, including duplicates and rows with a null id.
    """
    if not model.languages:
        undetermined_columns = F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias(
            "score"
        )
        return documents.select(doc_id(), *undetermined_columns)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Batches) -> Batches:
        languages = np.array(broadcast_model.value.languages, object)
        for block in blocks(batches):
            probabilities = broadcast_model.value.probabilities(block["text"])
            has_letter = block["has_letter"].to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "lang_pred": np.where(
                        has_letter,
                        languages[probabilities.argmax(axis=1)],
                        UNDETERMINED,
                    ),
                    "score": probabilities.max(axis=1) * has_letter,
                }
            )

    texts = documents.select(doc_id(), sanitize_text()).withColumn(
        "has_letter", _has_letter()
    )
    return map_batches(texts, predict, "doc_id bigint, lang_pred string, score double")


def compute_term_frequencies(texts: pa.Array) -> SparseRows:
    """Count the hashed character n-grams of length 1 to 3 in each text, ignoring case."""
    padded = pa.array([f" {text} ".lower() for text in texts.to_pylist()], pa.string())
    code_points, offsets = Texts.of(padded).code_points()
    key_dtype = np.min_scalar_type((len(padded) + 1) << _FEATURE_BITS)
    row_start_keys = np.arange(len(padded) + 1, dtype=key_dtype) << _FEATURE_BITS
    row_prefixes = np.repeat(row_start_keys[:-1], np.diff(offsets))
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    keys = []
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        hashes = (hashes[:-1] + code_points[length - 1 :] + length) * np.uint32(
            arrays.GOLDEN_GAMMA >> 32
        )
        hashes ^= hashes >> 15
        is_within_text = row_prefixes[: len(hashes)] == row_prefixes[length - 1 :]
        keys.append(
            (row_prefixes[: len(hashes)] | hashes >> 32 - _FEATURE_BITS)[is_within_text]
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    features = (keys & _FEATURES - 1).astype(np.int32)
    return SparseRows(
        np.searchsorted(keys, row_start_keys), features, counts.astype(np.float32)
    )


def compute_tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalized TF-IDF vectors with sublinear (logarithmic) term frequencies."""
    counts = compute_term_frequencies(texts)
    values = (1 + np.log(counts.values)) * idf[counts.features]
    norms = np.sqrt(arrays.segment_sums(values**2, counts.offsets))
    values /= np.repeat(norms, np.diff(counts.offsets))
    return SparseRows(counts.offsets, counts.features, values)


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _compute_idf(examples: DataFrame, num_documents: int) -> np.ndarray:
    def count_doc_frequencies(batches: Batches) -> Batches:
        doc_frequencies = np.zeros(_FEATURES, np.int64)
        for block in blocks(batches):
            doc_frequencies += np.bincount(
                compute_term_frequencies(block["text"]).features, minlength=_FEATURES
            )
        observed_features = np.flatnonzero(doc_frequencies)
        yield pa.record_batch(
            {
                "feature": observed_features,
                "documents": doc_frequencies[observed_features],
            }
        )

    partial_counts = map_batches(
        examples.select("text"),
        count_doc_frequencies,
        "feature bigint, documents bigint",
    )
    features, counts = partial_counts.groupBy("feature").sum("documents").toArrow()
    doc_frequencies = np.bincount(features.to_numpy(), counts.to_numpy(), _FEATURES)
    return (np.log((1 + num_documents) / (1 + doc_frequencies)) + 1).astype(np.float32)


def _sample_vectors(
    examples: DataFrame, distinct_counts: dict[str, int], limit: int, idf: np.ndarray
) -> tuple[SparseRows, list[str]]:
    """Sample each language's lowest-hash texts and return vectors and labels, sorted by language.

    A loose hash threshold is applied first so that only a few texts are shuffled and ranked.
    """
    quota = limit // len(distinct_counts)
    fractions = {
        lang: (2 * quota + 20) / max(count, 1)
        for lang, count in distinct_counts.items()
    }
    fraction = F.map_from_arrays(
        F.lit(list(fractions)), F.lit(list(fractions.values()))
    )[F.col("lang")]
    hashed_examples = examples.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked = (
        hashed_examples.filter(F.col("draw") <= fraction)
        .distinct()
        .withColumn("rank", rank)
    )

    def vectorize(batches: Batches) -> Batches:
        for block in blocks(batches):
            vectors = compute_tf_idf(block["text"], idf)
            yield pa.record_batch(
                {
                    "lang": block["lang"],
                    "rank": block["rank"],
                    "features": pa.ListArray.from_arrays(
                        vectors.offsets, vectors.features
                    ),
                    "values": pa.ListArray.from_arrays(vectors.offsets, vectors.values),
                }
            )

    schema = "lang string, rank int, features array<int>, values array<float>"
    sample = map_batches(
        ranked.filter(F.col("rank") <= quota), vectorize, schema
    ).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("rank", "ascending")])
    features = sample["features"].combine_chunks()
    values = sample["values"].combine_chunks()
    offsets = arrays.lengths_to_offsets(features.value_lengths().to_numpy())
    vectors = SparseRows(
        offsets, features.flatten().to_numpy(), values.flatten().to_numpy()
    )
    return vectors, sample["lang"].to_pylist()
