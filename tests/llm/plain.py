"""Naive pure-Python reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def make_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(digits: list[int]) -> bool:
        weighted = (digit * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
        luhn_sum = sum(value - 9 if value > 9 else value for value in weighted)
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: is_valid_card(extract_digits(m))),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 8 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def remove_duplicate_spans(
    texts: dict[int, str | None], ngram_size: int
) -> dict[int, list[str]]:
    words_by_doc = {doc_id: tokenize_words(text) for doc_id, text in texts.items()}
    counts = Counter(
        ngram
        for words in words_by_doc.values()
        for ngram in make_ngrams(words, ngram_size)
    )
    deduped = {}
    for doc_id, words in words_by_doc.items():
        starts = (
            i
            for i, ngram in enumerate(make_ngrams(words, ngram_size))
            if counts[ngram] > 1
        )
        duplicate_positions = {
            pos for start in starts for pos in range(start, start + ngram_size)
        }
        deduped[doc_id] = [
            word for pos, word in enumerate(words) if pos not in duplicate_positions
        ]
    return deduped


def text_counts(text: str | None) -> tuple[int, ...]:
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    counts = Counter(make_ngrams(words, 8))
    starts = (i for i, ngram in enumerate(make_ngrams(words, 8)) if counts[ngram] > 1)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len({pos for start in starts for pos in range(start, start + 8)}),
    )


class KneserNey:
    """Byte-level Kneser-Ney language model, implemented from the recursive definition."""

    def __init__(self, texts: list[str], order: int):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.discounts = {n: self.estimate(counts) for n, counts in self.counts.items()}
        self.following = defaultdict(list)
        for counts in self.counts.values():
            for ngram, count in counts.items():
                self.following[ngram[:-1]].append(count)

    @staticmethod
    def estimate(counts: Counter) -> list[float]:
        n = Counter(counts.values())
        if all(n[k] for k in (1, 2, 3, 4)):
            base = n[1] / (n[1] + 2 * n[2])
            discounts = [k - (k + 1) * base * n[k + 1] / n[k] for k in (1, 2, 3)]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def grams(self, text: str) -> list[bytes]:
        padded = b"\xff" * (self.order - 1) + text.encode() + b"\xfe"
        return [padded[i : i + self.order] for i in range(len(padded) - self.order + 1)]

    def probability(self, ngram: bytes) -> float:
        if not ngram:
            return 1 / 256
        backoff_prob = self.probability(ngram[1:])
        context_counts = self.following.get(ngram[:-1])
        if not context_counts:
            return backoff_prob
        discounts = self.discounts[len(ngram)]
        count = self.counts[len(ngram)][ngram]
        backoff_mass = sum(discounts[min(c, 3)] for c in context_counts)
        return (count - discounts[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            context_counts
        )

    def perplexity(self, text: str) -> float:
        log_probs = [math.log(self.probability(ngram)) for ngram in self.grams(text)]
        return math.exp(-sum(log_probs) / len(log_probs))


def find_near_duplicate_groups(
    texts: dict[int, str | None],
) -> list[tuple[int, int, int, bool]]:
    shingles, docs_by_shingle = {}, defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        words = tokenize_words((text or "").translate(_LOWER))
        shingles[doc_id] = (
            set(make_ngrams(words, min(5, len(words)))) if words else set()
        )
        for shingle in shingles[doc_id]:
            docs_by_shingle[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for doc_ids in set(map(tuple, docs_by_shingle.values()))
        for pair in combinations(doc_ids, 2)
    }
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if 4 * len(shingles[a] & shingles[b]) >= 3 * len(shingles[a] | shingles[b])
    ]
    component_ids = {doc_id: doc_id for doc_id in shingles}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    ]


def edit_distance(left: list[str], right: list[str]) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_word != right_word),
                )
            )
    return row[-1]


def remove_duplicate_lines(
    texts: dict[int, str | None], max_edits: int, min_words: int
) -> dict[int, str | None]:
    def is_duplicate(left: list[str], right: list[str]) -> bool:
        meets_min_words = min(len(left), len(right)) >= min_words
        return (
            left == right or meets_min_words and edit_distance(left, right) <= max_edits
        )

    seen_lines, deduped = [], {}
    for doc_id, text in sorted(texts.items()):
        retained_lines = []
        for line in (text or "").split("\n"):
            words = tokenize_words(line)
            if not words or not any(
                is_duplicate(words, seen_line) for seen_line in seen_lines
            ):
                retained_lines.append(line)
            seen_lines.append(words)
        deduped[doc_id] = None if text is None else "\n".join(retained_lines)
    return deduped


def find_phrase_matches(
    texts: dict[int, str | None], items: list[tuple], window: int, slop: int
) -> set[tuple]:
    phrases_by_first_term = defaultdict(list)
    for item_id, text in items:
        if terms := tokenize_terms(text):
            for phrase in make_ngrams(terms, min(window, len(terms))):
                phrases_by_first_term[phrase[0]].append((item_id, phrase))
    matches = set()
    for doc_id, text in texts.items():
        words = tokenize_terms(text)
        for start, word in enumerate(words):
            for item_id, phrase in phrases_by_first_term.get(word, ()):
                for gaps in range(slop + 1):
                    passage = iter(words[start : start + len(phrase) + gaps])
                    if all(term in passage for term in phrase):
                        matches.add(
                            (doc_id, item_id, start, start + len(phrase) + gaps, gaps)
                        )
                        break
    return matches


def classify_url(url: str | None, rules: list[tuple[str, str, str]]) -> tuple:
    without_scheme = (url or "").partition("://")[2]
    host, slash, path = re.split("[?#]", without_scheme)[0].partition("/")
    host, path = host.translate(_LOWER), slash + path
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]
