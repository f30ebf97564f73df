"""Tests for PII detection. All addresses, numbers, names and credentials here are synthetic."""

from __future__ import annotations

import random
from itertools import pairwise, product

import numpy as np
import pytest

from quadlake.llm import arrays, crf, pii
from quadlake.llm.pii_patterns import find_pattern_spans
from tests.campus import make_df
from tests.compare import collect_sorted_rows
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, SYLLABLES, documents, text

HELD_OUT_CASES = {
    "reach me on (512) 555-0147 tomorrow": "reach me on [PHONE] tomorrow",
    "für \N{GRINNING FACE} or 718-555-0109, thanks": "für \N{GRINNING FACE} or [PHONE], thanks",
    "write to bob at example dot org please": "write to [EMAIL] please",
    "We saw Dr. Nora Quist at the fair.": "We saw Dr. [NAME] at the fair.",
    "my ssn is 901-22-3344 ok": "my ssn is [ACCOUNT] ok",
    'secret = "abcdef0123456789abcdef0123456789"': 'secret = "[SECRET]"',
    "it reads 4000123456789011 there": "it reads [CARD] there",
    "from 2001:db8:4::9a1 again": "from [IP] again",
    "<a@192.0.2.1>\n+44 20 7946 0000": "<[EMAIL]>\n[PHONE]",
}
NON_PII_TEXTS = [
    "In 2019 we sold 1,200 units at 3.50 each.",
    "He looked at the dot on the map.",
    "Version 10.2.3 is out on 2021-04-05.",
    "Stop. Wait. Think. " * 300,
    *(text(1, 20_000, lang) for lang in SYLLABLES),
]


@pytest.fixture(scope="module")
def tagger(spark) -> pii.Tagger:
    return pii.train_tagger(pii.load_starter_examples(spark))


def test_pattern_spans_match_reference_implementation():
    rng = random.Random(1)
    parts = [
        *"a.@-_+ (0é",
        "1.2.",
        "255",
        "256",
        "b.c",
        "+49 30 1234",
        "4111111111111111",
    ]
    for size in range(20_000):
        sample = "".join(rng.choices(parts, k=size % 16))
        assert list(find_pattern_spans(sample)) == plain.pattern_spans(sample)


def test_patterns_take_linear_time_on_long_runs():
    sample = f"{'a' * 300_000} {'1' * 300_000} {'0' * 9_000}.1.1.1 {'@a' * 100_000}"
    assert [kind for kind, *_ in find_pattern_spans(sample)] == ["ip"]


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(2)
    feature_hashes = arrays.mix64(np.arange(5, dtype=np.uint64))
    features = arrays.HashTable(feature_hashes, np.arange(1, 6), 0)
    model = crf.Crf(features, rng.normal(size=(5, 6, 3)), rng.normal(size=(3, 3)))
    offsets = arrays.lengths_to_offsets(np.array([3, 1, 5, 0, 4, 5]))
    sequences = crf.Sequences(
        feature_hashes[:, None], rng.integers(4, size=offsets[-1]), offsets
    )
    order, bounds, context = sequences.interleaved()
    emissions = model.emissions(sequences.kinds, context)
    marginals = crf.compute_marginals(emissions, model.transitions, bounds)[0][
        np.argsort(order)
    ]
    labels = model.decode(sequences)
    emissions = emissions[np.argsort(order)]
    for start, end in pairwise(np.unique(offsets)):
        paths = np.array(list(product(range(3), repeat=end - start)))
        transitions = model.transitions[np.insert(paths[:, :-1], 0, 0, axis=1), paths]
        scores = (emissions[np.arange(start, end), paths] + transitions).sum(axis=1)
        assert labels[start:end].tolist() == paths[scores.argmax()].tolist()
        assert marginals[start:end, 1] == pytest.approx(
            arrays.softmax(scores) @ (paths == 1)
        )


def test_masks_held_out_pii_and_preserves_other_text(tagger):
    expected = HELD_OUT_CASES | {
        doc_text: doc_text or "" for doc_text in [*NON_PII_TEXTS, *EDGE_CASE_TEXTS]
    }
    masked_df = pii.detect_pii(documents(dict(enumerate(expected))), tagger, mask=True)
    assert [
        doc_text for _, doc_text in collect_sorted_rows(masked_df, "doc_id", "text")
    ] == list(expected.values())


def test_detects_pattern_spans_with_untrained_tagger(spark):
    untrained = pii.train_tagger(pii.parse_examples(spark, []))
    df = make_df(
        "doc_id int, text string", [(None, "é a@192.0.2.1 (512) 555-0147")] * 2
    )
    spans = [("email", 2, 13, True), ("ip", 4, 13, True)]
    assert collect_sorted_rows(pii.detect_pii(df, untrained)) == [(None, spans)] * 2


def test_tagger_learns_custom_entity_type(spark):
    annotated = [
        f"{text(n, n % 4)} {{badge|B-{n**3}/X}} {text(-n, n % 3)}" for n in range(1, 40)
    ]
    null_df = make_df(
        "text string, spans array<struct<kind:string,start:long,end:long>>",
        [(None, None)],
    )
    tagger = pii.train_tagger(pii.parse_examples(spark, annotated).union(null_df))
    masked_df = pii.detect_pii(documents({1: "show B-9997/X here"}), tagger, mask=True)
    assert collect_sorted_rows(masked_df, "text") == [("show [BADGE] here",)]
