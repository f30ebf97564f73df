"""Word-shape features, which encode a word's character pattern rather than its content.

A word's *core* spans its first to its last alphanumeric character. Its shape is the core with each
run of lowercase letters, uppercase letters or digits collapsed to one symbol, so
``Ann.Lee7@example.org`` becomes ``Aa.Aa0@a.a``. The only lexical features are a few cue words that
tend to appear next to personal data.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa

from quadlake.llm import arrays
from quadlake.llm.crf import Sequences
from quadlake.llm.texts import Texts, Words, hash_spans

# Groups of cue words that signal or spell out personal data, or signal non-sensitive numbers.
CUE_WORDS = (
    "at",
    "dot",
    "mail email e-mail contact correo courriel",
    "tel phone telephone telefon mobile cell fax call dial",
    "card visa mastercard amex karte carte tarjeta",
    "iban ssn account passport konto compte cuenta",
    "token secret password passwd passwort key api_key apikey bearer",
    "mr mrs ms dr prof herr frau mme sr sra",
    "ip host server",
    "version release section isbn order invoice commit checksum",
)

_BYTE_CLASSES = np.arange(256, dtype=np.uint8)
_BYTE_CLASSES[[*ascii_lowercase.encode(), *range(0x80, 0x100)]] = ord("a")
_BYTE_CLASSES[list(ascii_uppercase.encode())] = ord("A")
_BYTE_CLASSES[list(digits.encode())] = ord("0")
_IS_ALPHANUMERIC = np.isin(_BYTE_CLASSES, list(b"aA0"))
# Longer shapes rarely recur, so they share a single bucket.
_MAX_SHAPE_LENGTH = 7
_INDICATOR_CLASSES = np.frombuffer(b"aA0@.-:/=_", np.uint8)
_SIZE_CLASS = np.searchsorted(
    [1, 2, 3, 4, 5, 8, 12, 16, 20, 32], np.arange(33), side="right"
)
_DIGIT_CLASS = np.searchsorted(
    [1, 2, 3, 4, 5, 7, 9, 10, 13, 15, 20], np.arange(33), side="right"
)


def _hash_case_insensitive(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    return hash_spans(data | 0x20, starts, ends)


def _build_cue_table() -> arrays.HashTable:
    cues = Texts.of(pa.array(CUE_WORDS)).words()
    hashes = _hash_case_insensitive(cues.data, cues.starts, cues.ends)
    return arrays.HashTable(hashes, arrays.offsets_to_segment_ids(cues.offsets) + 1, 0)


_CUES = _build_cue_table()


@dataclass(frozen=True)
class WordShapes:
    """Word ``cores`` as byte ranges, and ``sequences`` of word type ids, one per line."""

    cores: Words
    sequences: Sequences


def extract_word_shapes(texts: Texts) -> WordShapes:
    """Extract shape, indicator, length, digit, cue and adjacent punctuation features per word."""
    words, data = texts.words(), texts.data
    starts, ends = _find_core_spans(words)
    classes = _BYTE_CLASSES.take(data)
    is_run_start = np.append(arrays.run_start_mask(classes), True)
    is_run_start[texts.offsets] = True
    run_ids = np.cumsum(is_run_start, dtype=np.int32) - 1
    run_classes = classes[is_run_start[:-1]]
    shapes = hash_spans(run_classes, run_ids[starts], run_ids[ends])
    shapes[run_ids[ends] - run_ids[starts] > _MAX_SHAPE_LENGTH] = 0
    digit_positions = np.flatnonzero(classes == ord("0"))
    n_digits = np.searchsorted(digit_positions, ends) - np.searchsorted(
        digit_positions, starts
    )

    attributes = np.zeros((len(words), 8), np.uint8)
    # Length is uninformative for words without digits, and would overfit a small training table.
    attributes[:, 0] = _SIZE_CLASS.take(ends - starts, mode="clip") * (n_digits > 0)
    attributes[:, 1] = _DIGIT_CLASS.take(n_digits, mode="clip")
    attributes[:, 2] = _CUES.get(_hash_case_insensitive(data, starts, ends))
    attributes[:, 3] = data[starts - 1] * (starts > words.starts)
    attributes[:, 4] = data[np.minimum(ends, len(data) - 1)] * (ends < words.ends)
    word_types = pa.array(
        arrays.combine_hashes(shapes, attributes.view(np.uint64)[:, 0])
    ).dictionary_encode()
    type_ids = word_types.indices.to_numpy()
    example_idx = np.zeros(len(word_types.dictionary), np.int64)
    example_idx[type_ids] = np.arange(len(type_ids))
    indicator_counts = _count_indicator_runs(
        run_classes, run_ids[starts[example_idx]], run_ids[ends[example_idx]]
    )
    features = _hash_features(
        shapes[example_idx], indicator_counts, attributes[example_idx]
    )

    line_ends = np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))
    sequences = Sequences(features, type_ids, np.union1d(words.offsets, line_ends))
    return WordShapes(Words(data, starts, ends, words.offsets), sequences)


def _find_core_spans(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the span of each word's core, or of the whole word if it has no alphanumerics."""
    is_alnum = _IS_ALPHANUMERIC.take(words.data)
    starts = words.starts.copy()
    ends = words.ends.copy()
    to_trim = np.flatnonzero(~is_alnum[starts] | ~is_alnum[ends - 1])
    alnum_positions = np.flatnonzero(is_alnum)
    lo = np.searchsorted(alnum_positions, starts[to_trim])
    hi = np.searchsorted(alnum_positions, ends[to_trim])
    has_alnum = lo < hi
    starts[to_trim[has_alnum]] = alnum_positions[lo[has_alnum]]
    ends[to_trim[has_alnum]] = alnum_positions[hi[has_alnum] - 1] + 1
    return starts, ends


def _count_indicator_runs(
    classes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Count the runs of each indicator class in each shape, capped at 4."""
    span_classes = classes[arrays.ranges(starts, ends - starts)]
    is_indicator = span_classes[:, None] == _INDICATOR_CLASSES
    counts = arrays.segment_sums(
        is_indicator.astype(np.int32), arrays.lengths_to_offsets(ends - starts)
    )
    return np.minimum(counts, 4).astype(np.uint64)


def _hash_features(
    shapes: np.ndarray, indicator_counts: np.ndarray, attributes: np.ndarray
) -> np.ndarray:
    """Return one row of feature hashes per word type, plus a final row for line boundaries."""
    size, n_digits, cue, leading_punct, trailing_punct = (
        attributes[:, :5].astype(np.uint64).T
    )
    indicator_bits = (indicator_counts > 0) @ (
        1 << np.arange(len(_INDICATOR_CLASSES), dtype=np.uint64)
    )
    columns = [
        shapes,
        indicator_bits,
        size,
        n_digits,
        cue,
        leading_punct,
        trailing_punct,
        *indicator_counts.T,
    ]
    columns += [shapes + n_digits, indicator_bits << 8 | size, cue << 8 | leading_punct]
    values = np.vstack(
        [np.column_stack(columns), np.full(len(columns), 2**64 - 1, np.uint64)]
    )
    return arrays.combine_hashes(arrays.mix64(values), np.arange(len(columns)))
