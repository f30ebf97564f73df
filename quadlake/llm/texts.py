"""Arrow text columns as flat byte arrays, with word tokenization and n-gram hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quadlake.llm import arrays

BLOCK_BYTES = 1 << 19

_ROW_WEIGHT = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that ``column`` holds about ``size`` bytes or elements.

    Memory use then depends on the block size and the longest text, not on Spark's batch size.
    """
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        weights = length_fn(values).fill_null(0).to_numpy() + _ROW_WEIGHT
        block_ids = arrays.lengths_to_offsets(weights)[:-1] // size
        boundaries = [*np.flatnonzero(arrays.run_start_mask(block_ids)), batch.num_rows]
        yield from (
            batch.slice(start, end - start) for start, end in pairwise(boundaries)
        )


@dataclass(frozen=True)
class Texts:
    """Byte strings in a contiguous buffer: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Build from a string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        """Return a zero-copy Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def count(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``byte_mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), self.offsets))

    def continuation_bytes(self) -> np.ndarray:
        """Return a mask of the UTF-8 continuation bytes."""
        return (self.data & 0xC0) == 0x80

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated Unicode code points and each text's offset into them."""
        points = np.frombuffer(
            self.data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        return points, self.offsets - arrays.lengths_to_offsets(
            self.count(self.continuation_bytes())
        )

    def words(self) -> Words:
        """Split each text into words on ASCII whitespace."""
        is_word_byte = (self.data != 0x20) & (self.data - np.uint8(0x09) > 4)
        starts, ends = arrays.find_true_runs(is_word_byte, self.offsets)
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """Byte ranges of ``data``; text ``i`` has the words ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within one text."""
        return arrays.ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - width + 1, 0)
        )

    def joined(self, word_indices: np.ndarray) -> pa.Array:
        """Rebuild each text from the words at ``word_indices``, joined by single spaces."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        words = (
            Texts(self.data, boundaries)
            .to_arrow()
            .take(2 * word_indices)
            .cast(pa.string())
        )
        offsets = np.searchsorted(word_indices, self.offsets)
        return pc.binary_join(pa.ListArray.from_arrays(offsets, words), " ")


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the combined hash of each sliding window of ``width`` hashes."""
    length = 1
    while length < width:
        step = min(length, width - length)
        hashes = arrays.combine_hashes(hashes[:-step], hashes[step:])
        length += step
    return hashes


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each full byte range, processed in 8-byte chunks."""
    chunks = sliding_uint64(data)
    lengths = ends - starts
    head_chunks = chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = arrays.combine_hashes(lengths.astype(np.uint64), head_chunks)
    long_spans = np.flatnonzero(lengths > 8)
    counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, counts)
    offsets = 8 * arrays.ranges(np.ones_like(counts), counts)
    tail_chunks = (
        chunks[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    chunk_hashes = arrays.combine_hashes(offsets.astype(np.uint64), tail_chunks)
    tail_hashes = arrays.segment_sums(chunk_hashes, arrays.lengths_to_offsets(counts))
    hashes[long_spans] = arrays.combine_hashes(hashes[long_spans], tail_hashes)
    return hashes
