"""Exact token counts for a byte-level BPE tokenizer, with minimal calls to the tokenizer.

BPE never merges across pre-tokens, so a text's token count is the sum over its pre-tokens. Tasks
split texts into pre-tokens with vectorized operations and look up their counts in two tiers: a
broadcast table of frequent pre-tokens, then a cache that lives as long as the Python worker. Only
pre-tokens that miss both are encoded. Pre-tokens are never shuffled, and neither tier affects the
result.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from quadlake.llm import arrays
from quadlake.llm.corpus import Batches, doc_id, map_batches, sanitize_text
from quadlake.llm.texts import Texts, blocks, hash_spans

_UNSEEN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_CACHE_SLOTS = 1 << 22
_SAMPLING_TASKS = 8


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    table_size: int = 1 << 18,
    sample_size: int = 8000,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, matching ``tokenizers`` counts.

    No special tokens are added, nothing is truncated or padded, and a special token that appears
    in a text counts as one token. Null or empty texts have 0 bytes and 0 tokens, texts of any
    length are counted in full, and duplicate rows and rows with null ids are preserved.

    The broadcast table holds up to ``table_size`` of the most frequent pre-tokens in a random
    sample of about ``sample_size`` documents. Both parameters affect performance only.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    _require_byte_level(json.loads(definition))
    texts_df = documents.select(doc_id(), sanitize_text())
    count_table = build_token_count_table(texts_df, definition, table_size, sample_size)
    broadcast = documents.sparkSession.sparkContext.broadcast((definition, count_table))

    def count_batch_tokens(batches: Batches) -> Batches:
        counter = _get_token_counter(broadcast.value[0])
        lookup_table = broadcast.value[1]
        for block in blocks(batches):
            n_bytes = pc.binary_length(block["text"]).cast(pa.int64())
            n_tokens = counter.count(block["text"], lookup_table)
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    return map_batches(
        texts_df, count_batch_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


def build_token_count_table(
    texts_df: DataFrame, definition: str, table_size: int, sample_size: int
) -> arrays.HashTable:
    """Build a lookup table of token counts for frequent pre-tokens.

    Each of the eight sampling tasks sends at most ``table_size`` rows to the driver.
    """

    def find_frequent_pre_tokens(batches: Batches) -> Batches:
        counter = _get_token_counter(definition)
        chunks = [
            counter.pre_tokens(block["text"])[0].to_arrow() for block in blocks(batches)
        ]
        value_counts = pc.value_counts(pa.chunked_array(chunks, pa.large_binary()))
        freqs = value_counts.field("counts").to_numpy()
        top_idx = np.argsort(-freqs)[: min(table_size, np.count_nonzero(freqs > 1))]
        pre_tokens = Texts.of(value_counts.field("values").take(top_idx))
        lengths = counter.encoded_lengths(pre_tokens.to_arrow())
        yield pa.record_batch(
            {
                "hash": _hashes(pre_tokens).view(np.int64),
                "length": lengths,
                "uses": freqs[top_idx],
            }
        )

    fraction = min(1.0, sample_size / max(texts_df.count(), 1))
    sample_df = (
        texts_df.select("text").sample(fraction, seed=0).repartition(_SAMPLING_TASKS)
    )
    candidates = map_batches(
        sample_df, find_frequent_pre_tokens, "hash bigint, length int, uses bigint"
    ).toArrow()
    totals = candidates.group_by(["hash", "length"]).aggregate([("uses", "sum")])
    top = totals.sort_by([("uses_sum", "descending")]).slice(0, table_size)
    return arrays.HashTable(
        top["hash"].to_numpy().view(np.uint64), top["length"].to_numpy(), 0
    )


class _TokenCounter:
    """A per-worker tokenizer with a direct-mapped cache of token counts by pre-token."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._added = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._classes = np.full(0x110000, _UNSEEN, np.uint8)
        self._cached_hashes = np.zeros(_CACHE_SLOTS, np.uint64)
        self._cached_lengths = np.zeros(_CACHE_SLOTS, np.int32)

    def count(self, texts: pa.Array, lookup_table: arrays.HashTable) -> np.ndarray:
        """Count tokens per text: its added tokens plus the tokens in the segments between them."""
        if not self._added:
            return self._count_plain(texts, lookup_table)
        segments = pc.split_pattern_regex(texts, self._added)
        counts = self._count_plain(segments.flatten(), lookup_table)
        return arrays.segment_sums(counts + 1, segments.offsets.to_numpy()) - 1

    def _count_plain(
        self, texts: pa.Array, lookup_table: arrays.HashTable
    ) -> np.ndarray:
        pre_tokens, offsets = self.pre_tokens(texts)
        hashes = _hashes(pre_tokens)
        lengths = lookup_table.get(hashes).astype(np.int64)
        misses = np.flatnonzero(lengths == 0)
        unique_hashes, first_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_lengths = self._through_cache(
            unique_hashes, pre_tokens.to_arrow().take(misses[first_idx])
        )
        lengths[misses] = unique_lengths[inverse]
        return arrays.segment_sums(lengths, offsets)

    def _through_cache(self, hashes: np.ndarray, pre_tokens: pa.Array) -> np.ndarray:
        slots = (hashes % _CACHE_SLOTS).view(np.int64)
        lengths = self._cached_lengths[slots]
        misses = np.flatnonzero(self._cached_hashes[slots] != hashes)
        lengths[misses] = self.encoded_lengths(pre_tokens.take(misses))
        to_cache = misses[np.unique(slots[misses], return_index=True)[1]]
        self._cached_hashes[slots[to_cache]] = hashes[to_cache]
        self._cached_lengths[slots[to_cache]] = lengths[to_cache]
        return lengths

    def encoded_lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        """Encode the pre-tokens with the tokenizer and return the token count of each."""
        strings = pre_tokens.cast(pa.large_string()).to_pylist()
        lengths = np.zeros(len(strings), np.int32)
        for start in range(0, len(strings), 1024):
            batch = strings[start : start + 1024]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths[start : start + 1024] = np.bincount(
                encoded.word_ids, minlength=len(batch)
            )
        return lengths

    def pre_tokens(self, column: pa.Array) -> tuple[Texts, np.ndarray]:
        """Return the pre-tokens of all texts and each text's offset into them.

        A pre-token is a run of letters, numbers, other symbols or whitespace. The last whitespace
        character before a run is a separate pre-token, unless it is a space, which is prepended to
        the run. There is no split between an apostrophe and a following letter: the tokenizer
        handles contractions when it encodes the pre-token.
        """
        texts = Texts.of(column)
        code_points, offsets = texts.code_points()
        classes = self._classes_of(code_points)
        is_text_boundary = np.zeros(len(code_points) + 1, bool)
        is_text_boundary[offsets] = True
        is_class_change = (classes[1:] != classes[:-1]) & ~is_text_boundary[1:-1]
        is_contraction = (code_points[:-1] == ord("'")) & (classes[1:] == _LETTER)
        split_mask = is_text_boundary.copy()
        split_mask[1:-1] |= (
            is_class_change & (code_points[:-1] != ord(" ")) & ~is_contraction
        )
        split_mask[:-2] |= is_class_change & (classes[:-1] == _SPACE)
        byte_split_mask = np.append(~texts.continuation_bytes(), True)
        byte_split_mask[byte_split_mask.copy()] = split_mask
        byte_offsets = np.flatnonzero(byte_split_mask)
        return Texts(texts.data, byte_offsets), np.searchsorted(
            byte_offsets, texts.offsets
        )

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points, probing the tokenizer for new ones to match its Unicode version."""
        classes = self._classes.take(code_points)
        unseen = np.unique(code_points[classes == _UNSEEN])
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        probes = {"a": _LETTER, "1": _NUMBER, "!": _OTHER}
        for code_point in unseen:
            matches = (
                char_class
                for probe, char_class in probes.items()
                if len(pre_tokenize(probe + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matches, _SPACE)
        return self._classes.take(code_points) if unseen.size else classes


@lru_cache(maxsize=1)
def _get_token_counter(definition: str) -> _TokenCounter:
    return _TokenCounter(definition)


def _hashes(pre_tokens: Texts) -> np.ndarray:
    return hash_spans(pre_tokens.data, pre_tokens.offsets[:-1], pre_tokens.offsets[1:])


def _require_byte_level(definition: dict) -> None:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = ("single_word", "lstrip", "rstrip")
    if (
        definition["normalizer"]
        or definition["model"].get("dropout")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[option]
            for token in definition["added_tokens"]
            for option in unsupported_options
        )
    ):
        raise ValueError(
            "Only plain byte-level tokenizers can be counted by their pre-tokens"
        )
