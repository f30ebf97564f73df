"""Tests for index-based contamination search against a brute-force reference scan."""

from __future__ import annotations

import random

import pytest

from quadlake.llm.contamination import (
    SearchConfig,
    build_index,
    measure_contamination,
    find_matches,
    open_index,
)
from tests.campus import make_df
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    generate_words,
    text,
    with_conflicting_columns,
)


def benchmark(*items):
    return with_conflicting_columns(make_df("item_id bigint, text string", items))


@pytest.mark.parametrize(
    "search",
    [
        SearchConfig(4),
        SearchConfig(4, slop=2, probes=3),
        SearchConfig(3, probes=1, broadcast_words=0),
    ],
)
def test_finds_all_phrase_matches_with_and_without_slop(search):
    rng = random.Random(2)

    def generate_text(num_terms: int) -> str:
        return "".join(
            rng.choice("abcdAé") + rng.choice(" ,_\n") for _ in range(num_terms)
        )

    texts = numbered(
        *(generate_text(num_terms) for num_terms in range(40)), *EDGE_CASE_TEXTS
    )
    items = [
        *enumerate(
            [
                generate_text(2),
                generate_text(5),
                generate_text(9),
                "a b unknown c",
                *EDGE_CASE_TEXTS,
            ]
        )
    ]
    items += [(None, "d d"), (1, "c c c"), items[2]]
    matches_df = find_matches(build_index(documents(texts)), benchmark(*items), search)
    expected = plain.find_phrase_matches(texts, items, search.window, search.slop)
    assert collect_sorted_rows(matches_df) == sort_rows(expected)


def test_persisted_index_counts_each_matched_word_once(tmp_path):
    item_words = generate_words(1, 14, "bb")
    texts = {
        1: f"{text(2, 50_000)} {'. '.join(item_words)}",
        2: " ".join(item_words[:9]),
        3: " ".join([*item_words[:10], "and", *item_words[:10]]),
        4: None,
    }
    docs_df = documents(texts).union(documents(texts))
    index_path = str(tmp_path / "index")
    build_index(docs_df, index_path)
    benchmark_df = benchmark(
        (7, " ".join(item_words)), (10, " ".join(item_words[4:])), (None, "and")
    )
    assert collect_sorted_rows(
        measure_contamination(open_index(docs_df, index_path), benchmark_df)
    ) == [
        (1, 50_014, 14, [7, 10]),
        (2, 9, 0, []),
        (3, 21, 21, [7]),
        (4, 0, 0, []),
    ]
