"""Vectorized hashing, segment and lookup utilities for the flat NumPy arrays used in tasks."""

from __future__ import annotations

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to uint64 values."""
    values = values + GOLDEN_GAMMA
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine the hashes in ``left`` element-wise with the integers in ``right``. Order matters."""
    return mix64(left * GOLDEN_GAMMA + right.astype(np.uint64, copy=False))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of True, split at segment boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of all occurrences of duplicated values, including the first."""
    order = np.argsort(values)
    repeat_indices = np.flatnonzero(~run_start_mask(values[order]))
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[repeat_indices]] = is_duplicate[order[repeat_indices - 1]] = True
    return is_duplicate


def interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions in any ``[start, end)`` interval."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class HashTable:
    """A map from uniformly distributed 64-bit hashes to values, as two arrays sorted by hash.

    A directory indexed by the leading bits gives the starting slot for linear probing, so a lookup
    averages little more than one probe. Lookups are vectorized over an array of hashes.
    """

    def __init__(self, hashes: np.ndarray, values: np.ndarray, default: int):
        hashes, first_indices = np.unique(hashes, return_index=True)
        prefix_bits = len(hashes).bit_length() + 1
        self._shift = 64 - prefix_bits
        bucket_bounds = np.arange(1 << prefix_bits, dtype=np.uint64) << self._shift
        self._directory = np.searchsorted(hashes, bucket_bounds).astype(np.int32)
        self._hashes = np.append(hashes, np.uint64(2**64 - 1))
        self._values = np.append(values[first_indices], values.dtype.type(default))

    def __len__(self) -> int:
        return len(self._hashes) - 1

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each hash in ``keys``, or ``default`` if it is not found."""
        slots = self._directory[(keys >> self._shift).view(np.int64)].astype(np.int64)
        slot_hashes = self._hashes[slots]
        pending = np.flatnonzero(slot_hashes < keys)
        while pending.size:
            slots[pending] += 1
            slot_hashes[pending] = self._hashes[slots[pending]]
            pending = pending[slot_hashes[pending] < keys[pending]]
        slots[slot_hashes != keys] = len(self)
        return self._values[slots]
