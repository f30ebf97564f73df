"""Tests for substring deduplication against a brute-force count of every window."""

from __future__ import annotations

import random

import pytest

from quadlake.llm.substrings import remove_repeated_substrings
from tests.compare import get_executed_plan, collect_sorted_rows
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, documents, numbered, generate_words, text


def expected_rows(texts: dict, window: int) -> list[tuple]:
    word_counts = {
        doc_id: len(plain.tokenize_words(doc_text))
        for doc_id, doc_text in texts.items()
    }
    retained_words = plain.remove_duplicate_spans(texts, window)
    return [
        (
            doc_id,
            word_counts[doc_id],
            word_counts[doc_id] - len(retained_words[doc_id]),
            " ".join(retained_words[doc_id]),
        )
        for doc_id in texts
    ]


def test_removes_all_35_word_repeats_and_keeps_34_word_repeats():
    at_threshold = generate_words(1, 35)
    below_threshold = generate_words(2, 34)
    texts = numbered(
        " ".join(["before", *at_threshold, "between", *below_threshold]),
        "\n\t".join([*below_threshold, "apart", *at_threshold]),
        " ".join(["again"] * 36),
        " ".join(["once"] * 35),
        " ".join(at_threshold[:20]),
        " ".join(at_threshold[20:]),
        " ".join(at_threshold).upper(),
        text(3, 120_000) + " " + text(4, 60),
        *[text(4, 60)] * 200,
        *EDGE_CASE_TEXTS,
    )
    df = documents(texts)
    cleaned_df = remove_repeated_substrings(df.union(df.filter("text LIKE 'once%'")))
    rows = collect_sorted_rows(cleaned_df)
    assert [row[:3] + row[4:] for row in rows] == expected_rows(texts, 35)
    assert [row[3] for row in rows[:4]] == [[(1, 36)], [(35, 70)], [(0, 36)], []]


@pytest.mark.parametrize(("window", "first_length"), [(1, 9), (11, 1), (12, 3)])
def test_window_is_not_duplicate_when_halves_repeat_separately(window, first_length):
    rng = random.Random(window)
    texts = numbered(*(" ".join(rng.choices("ab", k=size)) for size in range(60)), "c")
    cleaned_df = remove_repeated_substrings(
        documents(texts), window, first_length
    ).drop("spans")
    assert collect_sorted_rows(cleaned_df) == expected_rows(texts, window)


def test_texts_are_scanned_and_shuffled_once_across_levels(spark, sample_data):
    cleaned_df = remove_repeated_substrings(
        spark.read.parquet(f"{sample_data}/sf0.001/documents.parquet")
    )
    assert get_executed_plan(cleaned_df).count("FileScan parquet") == 1
