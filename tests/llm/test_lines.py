"""Tests for line deduplication against a brute-force comparison with all earlier lines."""

from __future__ import annotations

import random

import pytest

from quadlake.llm.lines import remove_repeated_lines, find_repeated_lines
from tests.compare import collect_sorted_rows
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, documents, numbered, generate_words


def generate_edited_lines(rng: random.Random, count: int) -> str:
    """Generate lines, each within three edits of one of a few base lines of 3 to 26 words."""
    lines = []
    for _ in range(count):
        size = rng.choice([3, 5, 6, 7, 16, 23, 24, 26])
        words = generate_words(size, size) if size != 7 else list("aaabaaa")
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(2)] = rng.choice(["", "a", "b"])
        lines.append(rng.choice([" ", " ", "  ", "\t"]).join(words))
    return "\n".join(lines)


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_removes_line_iff_near_duplicate_of_earlier_line(max_edits):
    rng = random.Random(max_edits)
    texts = numbered(
        *(generate_edited_lines(rng, 6) for _ in range(30)), *EDGE_CASE_TEXTS
    )
    df = documents(texts)
    cleaned_df = remove_repeated_lines(df.union(df.limit(1)), max_edits)
    expected = plain.remove_duplicate_lines(texts, max_edits, 6)
    assert dict(collect_sorted_rows(cleaned_df, "doc_id", "text")) == expected
    assert set(cleaned_df.columns) == {*df.columns, "n_lines"}


def test_long_lines_and_large_clusters_reference_earliest_match():
    long_line = generate_words(1, 40_000)
    cluster = [f"the same notice with number {number}" for number in range(2_000)]
    texts = {
        1: " ".join(long_line),
        2: " ".join(long_line[:9] + long_line[10:]),
        3: "\n".join(cluster + cluster[5:6]),
    }
    assert collect_sorted_rows(find_repeated_lines(documents(texts))) == [
        (2, 0, False, (1, 0)),
        *((3, number, False, (3, 0)) for number in range(1, 2_000)),
        (3, 2_000, True, (3, 5)),
    ]
