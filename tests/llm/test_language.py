"""Tests for language identification accuracy on held-out texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from quadlake.llm import arrays, language
from quadlake.llm.ftrl import Ftrl, SparseRows, fit_temperature
from tests.campus import make_df
from tests.compare import collect_sorted_rows
from tests.llm.samples import SYLLABLES, documents, text


@pytest.fixture(scope="module")
def model() -> language.LanguageModel:
    """Train on imbalanced data: language cc is rare and a third of the rows duplicate one text."""
    langs = dict(enumerate(["aa"] * 150 + ["bb"] * 40 + ["cc"] * 10))
    texts = {
        doc_id: text(doc_id, 3 + doc_id % 40, lang) for doc_id, lang in langs.items()
    }
    texts |= {doc_id: texts[0] for doc_id in range(200, 300)} | {
        300: None,
        301: "12",
        302: "unlabelled",
    }
    langs |= dict.fromkeys(range(200, 300), "aa") | {300: "dd", 301: "dd"}
    return language.train(documents(texts, langs), max_examples=90)


def test_identifies_held_out_texts_with_high_confidence(model):
    expected = dict(enumerate([*SYLLABLES] * 30))
    texts = {
        doc_id: text(1_000 + doc_id, 8 if doc_id else 50_000, lang)
        for doc_id, lang in expected.items()
    }
    rows = collect_sorted_rows(
        language.detect_language(documents(texts).drop("lang"), model)
    )
    assert model.languages == tuple(SYLLABLES)
    assert {doc_id: lang for doc_id, lang, _ in rows} == expected
    assert all(0.5 < score <= 1 for *_, score in rows)


def test_returns_und_for_empty_model_or_text_without_letters(model):
    rows = [(None, "12 ?"), (1, None), (1, None), (2, "")]
    df = make_df("doc_id int, text string", rows)
    assert collect_sorted_rows(language.detect_language(df, model)) == [
        (doc_id, "und", 0.0) for doc_id, _ in rows
    ]
    unlabelled_df = documents({1: "words"})
    assert collect_sorted_rows(
        language.detect_language(unlabelled_df, language.train(unlabelled_df))
    ) == [(1, "und", 0.0)]


def test_ngrams_do_not_cross_document_boundaries():
    frequencies = language.compute_term_frequencies(pa.array(["Ab", "", "ab"]))
    assert arrays.segment_sums(frequencies.values, frequencies.offsets).tolist() == [
        9,
        3,
        9,
    ]
    first = frequencies.take(np.array([0]))
    last = frequencies.take(np.array([2]))
    assert first.features.tolist() == last.features.tolist()


def test_l1_penalty_zeroes_uninformative_features():
    labels = np.arange(200) % 2
    features = np.column_stack([labels, 2 + np.arange(200) // 2]).ravel()
    rows = SparseRows(2 * np.arange(201), features, np.ones(400, np.float32))
    weights = Ftrl(l1=1.0).fit(rows, labels, (102, 2))
    assert weights[:2].argmax(axis=1).tolist() == [0, 1] and not weights[2:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, (5_000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)
