"""Corpus-wide substring deduplication of word sequences, using prefix doubling.

A window can repeat only if both its halves do (Karp, Miller and Rosenberg, "Rapid identification
of repeated patterns in strings, trees and arrays", 1972). At the first level every short window is
a candidate. Repeated windows are paired into candidates of twice the length, and so on until none
remain or the target length is reached. In the last step the halves may overlap.

Documents are hash-partitioned into shards once, and every level reuses that shuffle. Each shard
sends its distinct candidate hashes to their buckets and receives one bit per hash, indicating
whether another shard also sent it. Positions are therefore never exchanged between shards, and
however frequent a window is, its bucket receives it at most once per shard.

Intermediate levels send 32 bits of each hash, since a false positive only costs time. The last
level sends 64: with ``n`` candidates, each has a collision probability of ``n / 2**64``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from quadlake.llm import arrays
from quadlake.llm.corpus import (
    doc_id,
    deduplicate_by_doc_id,
    add_library_to_worker_path,
    sanitize_text,
)
from quadlake.llm.texts import Texts, Words, hash_windows

_MESSAGE_SCHEMA = "bucket bigint, shard bigint, payload binary"
_CLEANED_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "spans array<struct<start:bigint,end:bigint>>, text string"
)
_SMALLEST_SHARD, _LARGEST_SHARD = 1 << 22, 1 << 26


def remove_repeated_substrings(
    documents: DataFrame, window: int = 35, first_length: int = 9
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace. All occurrences are removed, including the first and any
    repeats within one document. The columns are ``doc_id``, ``n_words``, ``n_removed``, the removed
    ``spans`` (zero-based word offsets, end exclusive) and ``text``, the remaining words joined by
    single spaces. ``first_length`` is the first level's window length and doesn't affect the result.

    Null or empty texts have no words, and texts shorter than the window keep all of theirs. Long
    texts are never truncated. Null and duplicate ids are handled by ``deduplicate_by_doc_id``, so a
    duplicated row isn't treated as a repeat of itself.
    """
    if min(window, first_length) < 1:
        raise ValueError("Lengths must be positive")
    add_library_to_worker_path(documents.sparkSession)
    texts = deduplicate_by_doc_id(documents.select(doc_id(), sanitize_text()))
    n_shards = _compute_shard_count(texts)
    shards = texts.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id"), F.lit(n_shards))
    ).groupBy("shard")

    level = None
    responses = documents.sparkSession.createDataFrame([], _MESSAGE_SCHEMA).limit(0)
    while level is None or level.length < window:
        length = min(2 * level.length if level else first_length, window)
        level = _Level(
            level, length, np.uint64 if length == window else np.uint32, n_shards
        )
        responses = _apply_per_bucket(
            _apply_per_shard(shards, responses, level.ask, _MESSAGE_SCHEMA), level
        )
    return _apply_per_shard(shards, responses, level.cut, _CLEANED_SCHEMA)


def _apply_per_shard(
    shards: GroupedData, responses: DataFrame, func: Callable, schema: str
) -> DataFrame:
    cogrouped = shards.cogroup(responses.groupBy("shard"))
    return cogrouped.applyInArrow(
        lambda documents, messages: func(documents, messages), schema
    )


def _apply_per_bucket(requests: DataFrame, level: _Level) -> DataFrame:
    def process_bucket(bucket: pa.Table) -> pa.Table:
        return level.answer(bucket)

    return requests.groupBy("bucket").applyInArrow(process_bucket, _MESSAGE_SCHEMA)


def _compute_shard_count(texts: DataFrame) -> int:
    """Return the number of shards for the corpus.

    Shard size grows with the square root of the corpus size, within bounds, to avoid tiny messages.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard_size = min(max(isqrt(200 * total_bytes), _SMALLEST_SHARD), _LARGEST_SHARD)
    return max(
        total_bytes // shard_size,
        8 * texts.sparkSession.sparkContext.defaultParallelism,
    )


@dataclass(frozen=True)
class _Level:
    """One round of duplicate lookups for windows of ``length`` words, partitioned into ``buckets``.

    Along with its requests, each shard sends itself a bitmap of its candidate positions, using a
    negative bucket id.
    """

    shorter: _Level | None
    length: int
    sent_type: type
    buckets: int

    def ask(self, documents: pa.Table, responses: pa.Table) -> pa.Table:
        """Build one request per bucket from a shard's sorted, distinct candidate hashes.

        A shard with no candidates skips all later levels.
        """
        if self.shorter and not len(responses):
            return responses
        _, words = _tokenize_shard(documents)
        word_hashes = words.hashes()
        starts = words.window_starts(self.length)
        if self.shorter:
            is_repeated = self.shorter.survivors(word_hashes, responses)
            starts = starts[
                is_repeated[starts]
                & is_repeated[starts + self.length - self.shorter.length]
            ]
        if not len(starts):
            return responses.slice(0, 0)
        window_hashes = np.sort(hash_windows(word_hashes, self.length)[starts])
        window_hashes = window_hashes[arrays.run_start_mask(window_hashes)]
        buckets, bucket_starts = np.unique(
            self._owners(window_hashes), return_index=True
        )
        sent_hashes = window_hashes.astype(self.sent_type)
        bitmap = np.packbits(np.bincount(starts))
        offsets = np.append(
            0,
            len(bitmap)
            + np.append(bucket_starts, len(sent_hashes)) * sent_hashes.itemsize,
        )
        payloads = Texts(np.concatenate([bitmap, sent_hashes.view(np.uint8)]), offsets)
        shard = documents["shard"][0].as_py()
        return _build_messages(
            np.append(-1 - shard, buckets), np.full(len(payloads), shard), payloads
        )

    def answer(self, requests: pa.Table) -> pa.Table:
        """Return one bit per requested hash, set if another shard also sent it.

        Shards with no matches get no response.
        """
        buckets = requests["bucket"].to_numpy()
        shards = requests["shard"].to_numpy()
        if buckets[0] < 0:
            return requests
        request_payloads = Texts.of(requests["payload"].combine_chunks())
        window_hashes = request_payloads.data.view(self.sent_type)
        counts = np.diff(request_payloads.offsets) // window_hashes.itemsize
        offsets = arrays.lengths_to_offsets((counts + 7) // 8)
        bits = np.zeros(8 * offsets[-1], bool)
        bits[arrays.ranges(8 * offsets[:-1], counts)] = arrays.duplicate_mask(
            window_hashes
        )
        payloads = Texts(np.packbits(bits), offsets)
        return _build_messages(buckets, shards, payloads).filter(
            payloads.count(payloads.data) > 0
        )

    def survivors(self, word_hashes: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Return a mask of the words that start a window repeated within or across shards."""
        is_repeated = np.zeros(len(word_hashes), bool)
        if not len(responses):
            return is_repeated
        responses = responses.sort_by("bucket")
        payloads = Texts.of(responses["payload"].combine_chunks())
        set_bits = np.flatnonzero(np.unpackbits(payloads.data))
        bounds = np.searchsorted(set_bits, 8 * payloads.offsets)
        candidates = set_bits[: bounds[1]]
        window_hashes, inverse, counts = np.unique(
            hash_windows(word_hashes, self.length)[candidates],
            return_inverse=True,
            return_counts=True,
        )
        bucket_starts = np.searchsorted(
            self._owners(window_hashes), responses["bucket"].to_numpy()
        )
        remote_matches = set_bits + np.repeat(
            bucket_starts - 8 * payloads.offsets[:-1], np.diff(bounds)
        )
        counts[remote_matches[bounds[1] :]] += 1
        is_repeated[candidates] = counts[inverse] > 1
        return is_repeated

    def cut(self, documents: pa.Table, responses: pa.Table) -> pa.Table:
        """Remove the words covered by repeated windows from a shard's documents."""
        doc_ids, words = _tokenize_shard(documents)
        starts = np.flatnonzero(self.survivors(words.hashes(), responses))
        is_removed = arrays.interval_mask(len(words), starts, starts + self.length)
        span_starts, span_ends = arrays.find_true_runs(is_removed, words.offsets)
        span_offsets = np.searchsorted(span_starts, words.offsets)
        doc_starts = np.repeat(words.offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [span_starts - doc_starts, span_ends - doc_starts], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": doc_ids,
                "n_words": np.diff(words.offsets),
                "n_removed": arrays.segment_sums(span_ends - span_starts, span_offsets),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "text": words.joined(np.flatnonzero(~is_removed)),
            }
        )

    def _owners(self, window_hashes: np.ndarray) -> np.ndarray:
        """Range-partition hashes on their upper 32 bits, so sorted hashes are sorted by bucket."""
        return ((window_hashes >> 32) * self.buckets >> 32).astype(np.int64)


def _tokenize_shard(documents: pa.Table) -> tuple[pa.Array, Words]:
    """Tokenize documents in id order, so word indices are stable across levels and task retries."""
    documents = documents.sort_by("doc_id")
    return documents["doc_id"], Texts.of(documents["text"].combine_chunks()).words()


def _build_messages(
    buckets: np.ndarray, shards: np.ndarray, payloads: Texts
) -> pa.Table:
    payload = payloads.to_arrow().cast(pa.binary())
    return pa.table({"bucket": buckets, "shard": shards, "payload": payload})
