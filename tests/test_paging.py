"""Tests for page traversal and assembly against brute-force results on random listings."""

from __future__ import annotations

import random

import pytest

from quadlake.plans.responses.chains import traverse_listings
from quadlake.plans.responses.enrollment_pages import assemble_listings
from tests.campus import make_enrollment_page
from tests.compare import sort_rows, collect_sorted_rows


def generate_random_pages(rng: random.Random) -> dict[int, tuple]:
    """Map page numbers to (url, next_url); most link in order, some jump, end or share a URL."""
    page_count = rng.choice([1, 3, 12, 40])
    jump_rate = rng.choice([0, 0.05, 0.3, 1])

    def generate_url(page: int) -> str | None:
        if rng.random() < jump_rate:
            page = rng.randint(0, page_count + 1)
        return f"u{page}" if 0 < page <= page_count else rng.choice([None, "elsewhere"])

    sampled_pages = [page for page in range(1, page_count + 1) if rng.random() > 0.02]
    return {
        p: (generate_url(p) if rng.random() < 0.2 else f"u{p}", generate_url(p + 1))
        for p in sampled_pages
    }


def traverse_pages(pages: dict[int, tuple]) -> tuple:
    visited = [1]
    while True:
        next_url = pages[visited[-1]][1]
        matches = [
            page for page, (url, _) in pages.items() if next_url and url == next_url
        ]
        if not matches or min(matches) in visited:
            outcome = "loop" if matches else "broken" if next_url else "complete"
            return outcome, len(visited), visited[-1], len(pages) - len(visited)
        visited.append(min(matches))


@pytest.mark.parametrize("pages_per_block", [5, 1_000])
def test_traverse_listings_matches_sequential_traversal(campus, pages_per_block):
    rng = random.Random(9)
    listings = {str(key): generate_random_pages(rng) for key in range(300)}
    listings["backwards"] = {
        page: (f"u{page}", f"u{page - 1 or 20}") for page in range(1, 21)
    }
    for key, pages in listings.items():
        for page, (url, next_url) in pages.items():
            campus.respond("audit", key, "{}", page, url=url, next_url=next_url)
    expected = [
        ("audit", key, *traverse_pages(pages))
        for key, pages in listings.items()
        if 1 in pages
    ]
    assert {row[2] for row in expected} == {"complete", "broken", "loop"}
    actual_df = traverse_listings(campus.table("response_log"), pages_per_block)
    assert collect_sorted_rows(actual_df) == sort_rows(expected)


def test_long_listing_is_assembled_in_page_order(campus):
    ids_by_page = {
        page: [f"{page}a", f"{page}b"] if page % 300 < 30 else []
        for page in range(1, 921)
    }
    for page in random.Random(10).sample(list(ids_by_page), len(ids_by_page)):
        nodes = [{"_id": node_id} for node_id in ids_by_page[page]]
        campus.respond(
            "enrollments",
            1,
            make_enrollment_page(*nodes, more=page < 920, cursor=f"c{page}"),
            page,
        )
    expected_ids = [
        node_id for page_ids in ids_by_page.values() for node_id in page_ids
    ]
    assert collect_sorted_rows(assemble_listings(campus.table("response_log"))) == [
        ("1", 920, 920, len(expected_ids), ",".join(expected_ids), "c920", False, True)
    ]
