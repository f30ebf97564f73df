"""Tests for the LSH forest against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from quadlake.llm import shingles
from quadlake.llm.corpus import map_batches
from quadlake.llm.near_duplicates import (
    LshForestConfig,
    _find_neighbours,
    _extract_prefix_shingles,
    _find_prefix_candidates,
    group_near_duplicates,
)
from tests.campus import make_df
from tests.compare import collect_sorted_rows
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, documents, numbered, generate_words, text


def corpus() -> dict:
    rng = random.Random(1)
    base = generate_words(1, 120)

    def make_edited_copy(num_edits: int) -> str:
        positions = set(rng.sample(range(len(base)), num_edits))
        return " ".join(
            f"{word}x" if i in positions else word for i, word in enumerate(base)
        )

    distinct_words = [f"w{number}" for number in range(400)]
    return numbered(
        *EDGE_CASE_TEXTS,
        *(" ".join(distinct_words[:size]) for size in (44, 34, 26)),
        *(
            " ".join(distinct_words[start : start + 74])
            for start in range(100, 300, 10)
        ),
        *(make_edited_copy(number % 7) for number in range(150)),
        *(
            f"{text(2, 40)} {text(100 + number, 5 + number % 30)}"
            for number in range(100)
        ),
        *[text(3, 30)] * 100,
        text(3, 30).upper(),
        "a b c",
        "A  B\nC",
        "a b c d",
        "ä b c d e",
        "Ä b c d e",
        text(4, 60_000),
        text(4, 60_000) + " more",
        *EDGE_CASE_TEXTS[:3],
    )


@pytest.mark.parametrize(
    "forest",
    [
        LshForestConfig(),
        LshForestConfig(run_length=16, block_shingles=900, links_per_task=50),
    ],
)
def test_groups_match_brute_force_for_clusters_chains_and_borderline_pairs(forest):
    texts = corpus()
    df = documents(texts)
    groups_df = group_near_duplicates(df.union(df.limit(9)), forest)
    assert collect_sorted_rows(groups_df) == plain.find_near_duplicate_groups(texts)


def generate_borderline_clusters(size: int) -> dict:
    """Generate edited copies, plus pairs at the similarity threshold that all share a passage."""
    rng = random.Random(2)
    passage = text(5, 63)
    base = generate_words(6, 120)

    def make_pair_member(number: int) -> str:
        unique_words = (f"own{number}x{i}" for i in range(8 + number % 2 * 4))
        return " ".join([passage, f"pair{number // 2}", *unique_words])

    def make_edited_copy(number: int) -> str:
        positions = rng.sample(range(5, 115, 5), 3)
        return " ".join(
            f"edit{number}" if i in positions else word for i, word in enumerate(base)
        )

    return numbered(
        *map(make_pair_member, range(size)), *map(make_edited_copy, range(size))
    )


def brute_force_groups(texts: dict) -> list[tuple[int, int, int, bool]]:
    shingle_sets = {
        doc_id: set(plain.make_ngrams(plain.tokenize_words(doc_text), 5))
        for doc_id, doc_text in texts.items()
    }
    counts = Counter(
        shingle for doc_shingles in shingle_sets.values() for shingle in doc_shingles
    )
    bits = {
        shingle: 1 << i for i, shingle in enumerate(s for s in counts if counts[s] > 1)
    }
    masks = {
        doc_id: sum(bits.get(shingle, 0) for shingle in doc_shingles)
        for doc_id, doc_shingles in shingle_sets.items()
    }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        overlap = (masks[left] & masks[right]).bit_count()
        if 4 * overlap >= 3 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(groups[doc_id]),
            min(groups[doc_id]) == doc_id,
        )
        for doc_id in shingle_sets
    ]


def test_groups_match_brute_force_for_large_borderline_clusters():
    texts = generate_borderline_clusters(1_500)
    assert collect_sorted_rows(
        group_near_duplicates(documents(texts))
    ) == brute_force_groups(texts)


def test_large_root_pairs_each_document_with_its_predecessor():
    ordered_ids = random.Random(3).sample(range(2_000), 2_000)
    rows = [
        (doc_id, 7, len(ordered_ids), 1, b"%040d" % i)
        for i, doc_id in enumerate(ordered_ids)
    ]
    entries_df = make_df(
        "doc_id bigint, root bigint, size bigint, typical bigint, path binary", rows
    )
    neighbours_df = _find_neighbours(entries_df, LshForestConfig()).filter(
        "prefix IS NOT NULL"
    )
    expected = {(max(pair), min(pair)) for pair in pairwise(ordered_ids)}
    assert set(collect_sorted_rows(neighbours_df, "doc_id", "other")) == expected


def make_singleton_groups(texts: list[str]):
    """Put each text in its own group and block. Assumes no word repeats within a text."""
    rows = [
        (doc_id, doc_id, doc_id, False, len(doc_text.split()) - 4, doc_text)
        for doc_id, doc_text in enumerate(texts)
    ]
    id_schema = "doc_id bigint, group bigint, block bigint"
    return make_df(
        f"{id_schema}, is_large boolean, n_shingles bigint, text string", rows
    )


def make_word_sequence(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}x{i}" for i in range(start, end))


def test_passage_shared_by_all_documents_emits_no_per_document_rows(monkeypatch):
    captured_dfs = []

    def spy_map_batches(*args):
        captured_dfs.append(map_batches(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(shingles, "map_batches", spy_map_batches)
    texts = [
        f"{make_word_sequence('all', 0, 64)} {make_word_sequence(f'own{doc_id}', 0, 40)}"
        for doc_id in range(400)
    ]
    assert (
        _extract_prefix_shingles(
            make_singleton_groups(texts), LshForestConfig()
        ).count()
        == 0
    )
    assert 0 < sum(df.count() for df in captured_dfs) < 40 * len(texts)


@pytest.mark.parametrize("common_shingles", [0, 7, 1_000])
def test_prefix_filter_keeps_all_similar_pairs_for_any_common_shingle_limit(
    common_shingles,
):
    rng = random.Random(4)
    spans = [(0, rng.randrange(12), rng.randrange(1, 60)) for _ in range(80)]
    spans += [
        (pair_id, 0, size * (pair_id % 25 + 1))
        for pair_id in range(1, 200)
        for size in (3, 4)
    ]
    texts = [
        make_word_sequence(f"w{sequence_id}", start, start + size + 4)
        for sequence_id, start, size in spans
    ]
    shingle_sets = [
        set(plain.make_ngrams(plain.tokenize_words(doc_text), 5)) for doc_text in texts
    ]
    similar_pairs = {
        (left, right)
        for left, right in combinations(range(len(shingle_sets)), 2)
        if 4 * len(shingle_sets[left] & shingle_sets[right])
        >= 3 * len(shingle_sets[left] | shingle_sets[right])
    }
    prefixes_df = _extract_prefix_shingles(
        make_singleton_groups(texts), LshForestConfig(common_shingles=common_shingles)
    )
    assert len(similar_pairs) > 199 and similar_pairs <= set(
        collect_sorted_rows(_find_prefix_candidates(prefixes_df))
    )
