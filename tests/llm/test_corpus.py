"""Tests for the helpers shared by all corpus operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from quadlake.llm import arrays
from quadlake.llm.corpus import (
    ascii_lower,
    deduplicate_by_doc_id,
    sanitize_text,
    join_texts,
)
from quadlake.llm.texts import Texts, blocks
from tests.campus import make_df
from tests.compare import collect_sorted_rows
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, text, with_conflicting_columns


def test_deduplicate_keeps_one_row_per_id_and_drops_null_ids():
    rows = [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    df = with_conflicting_columns(make_df("doc_id int, text string", rows))
    assert deduplicate_by_doc_id(df).columns == df.columns
    assert collect_sorted_rows(deduplicate_by_doc_id(df), "doc_id", "text") == [
        (1, "b"),
        (2, None),
    ]


def test_replaces_invalid_utf8_and_lowercases_only_ascii(spark):
    # The invalid UTF-8 byte is synthetic test data.
    df = spark.sql(
        "SELECT explode(array(CAST(X'41FF' AS string), 'ÄÉ B', NULL)) AS text"
    )
    assert collect_sorted_rows(df.select(ascii_lower(sanitize_text()))) == [
        ("",),
        ("a\ufffd",),
        ("ÄÉ b",),
    ]


def test_join_texts_with_and_without_broadcast():
    texts_df = make_df("doc_id int, text string", [(1, "a"), (2, "b")])
    for broadcast_limit in (0, 9):
        assert collect_sorted_rows(
            join_texts(make_df("doc_id int", [(2,), (3,)]), texts_df, broadcast_limit)
        ) == [(2, "b")]


def test_word_hashes_are_equal_iff_words_are_equal():
    texts = [
        *EDGE_CASE_TEXTS,
        text(1, 3_000),
        "x" * 8,
        "x" * 9,
        "x" * 99 + "y",
        "x" * 100,
        "a\x00 a",
    ]
    words = Texts.of(pa.array(["skipped", *texts]).slice(1)).words()
    expected = [plain.tokenize_words(doc_text) for doc_text in texts]
    assert words.joined(np.arange(len(words))).to_pylist() == list(
        map(" ".join, expected)
    )
    pairs = set(zip(sum(expected, []), words.hashes().tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(words.hashes()))


def test_blocks_limit_size_and_preserve_all_rows():
    texts = ["x" * 5_000, None, *["y" * 100] * 50]
    batches = list(blocks([pa.record_batch({"text": texts})], size=1_000))
    assert [
        doc_text for batch in batches for doc_text in batch["text"].to_pylist()
    ] == texts
    assert max(batch.num_rows for batch in batches) < 10


def test_hash_table_returns_stored_value_or_default():
    hashes = np.append(
        arrays.mix64(np.arange(2_000, dtype=np.uint64)), np.uint64([0, 2**64 - 1])
    )
    for size in (0, 1, 1_000):
        table = arrays.HashTable(hashes[:size], np.arange(size), -1)
        assert table.get(hashes).tolist() == [
            *range(size),
            *[-1] * (len(hashes) - size),
        ]
