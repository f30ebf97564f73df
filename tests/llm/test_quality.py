"""Tests for the quality rules, and for the Kneser-Ney model against a reference implementation."""

from __future__ import annotations

import math

import pyarrow as pa
import pytest

from quadlake.llm import kneser_ney
from quadlake.llm.quality import QualityRules, evaluate_quality, compute_text_counts
from tests.campus import make_df
from tests.compare import collect_sorted_rows
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_words, text


def test_text_counts_match_reference_implementation():
    phrase = text(1, 8)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{phrase} #<>& {phrase}",
        phrase,
        "x " * 9,
        "x " * 8,
        text(2, 50_000),
    ]
    counts = zip(
        *(values.tolist() for values in compute_text_counts(pa.array(texts)).values())
    )
    assert list(counts) == list(map(plain.text_counts, texts))


def test_perplexity_matches_reference_for_any_resident_entry_limit():
    train_texts = {
        "aa": [text(seed, 40) for seed in range(30)],
        "cc": [text(1, 5, "cc"), ""],
    }
    train_rows = [
        (lang, doc_text) for lang, texts in train_texts.items() for doc_text in texts
    ]
    model = kneser_ney.train(make_df("lang string, text string", train_rows), order=4)
    eval_rows = [
        *train_rows[-4:],
        ("aa", text(99, 30)),
        ("aa", text(1, 9, "bb")),
        ("new", "no model"),
    ]
    df = make_df(
        "doc_id int, lang string, text string",
        [(doc_id, *row) for doc_id, row in enumerate(eval_rows)],
    )
    expected = [
        math.log(plain.KneserNey(train_texts.get(lang, []), 4).perplexity(doc_text))
        * (len(doc_text.encode()) + 1)
        / (len(doc_text.split()) + 1)
        for lang, doc_text in eval_rows
    ]
    for resident_entries in (10**6, 200, 0):
        quality_df = evaluate_quality(
            df, QualityRules(resident_entries=resident_entries), model
        )
        actual = [
            math.log(value)
            for _, value in collect_sorted_rows(quality_df, "doc_id", "perplexity")
        ]
        assert actual == pytest.approx(expected, abs=1e-4)


def test_per_language_bands_reject_both_tails_and_ignore_duplicates():
    texts = {
        doc_id: text(doc_id, 300, "aa" if doc_id % 2 else "bb") for doc_id in range(60)
    }
    langs = {doc_id: "aa" if doc_id % 2 else None for doc_id in range(300)}
    texts |= {doc_id: texts[1] for doc_id in range(101, 200, 2)}
    low_quality_texts = {
        201: text(1, 300, "bb"),
        203: " ".join(word[:2] for word in generate_words(2, 300)),
        205: text(3, 19),
        207: f"{text(4, 30)} {text(4, 30)}",
        209: None,
        211: "",
    }
    df = documents(texts | low_quality_texts, langs)
    actual = collect_sorted_rows(
        evaluate_quality(df.union(df)), "doc_id", "base_failed", "kept"
    )
    assert actual == [
        *((doc_id, False, True) for doc_id in texts),
        *((doc_id, doc_id > 203, False) for doc_id in low_quality_texts),
    ]
