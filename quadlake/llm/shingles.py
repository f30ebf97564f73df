"""MinHash signatures and exact Jaccard similarity for sets of word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from quadlake.llm import arrays
from quadlake.llm.corpus import Batches, map_batches
from quadlake.llm.texts import Texts, blocks, hash_windows

LABEL_BYTES = 2
SKETCH_BITS = 4

_SHINGLE_BATCH_SIZE = 1024


def iter_shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each text, after ASCII lowercasing.

    A text with fewer than ``width`` words is a single shingle, and one without words has none.
    """
    words = Texts.of(pc.ascii_lower(column)).words()
    hashes = words.hashes()
    windows = hash_windows(hashes, width)
    for start, end in pairwise(words.offsets.tolist()):
        if end - start < width:
            yield hash_windows(hashes[start:end], end - start) + np.uint64(end - start)
        else:
            shingles = np.sort(windows[start : end - width + 1])
            yield shingles[arrays.run_start_mask(shingles)]


def compute_minhash_signatures(texts: DataFrame, width: int, length: int) -> DataFrame:
    """Compute each document's ``n_shingles``, 128-bit ``set_id``, ``signature`` and ``sketch``.

    The signature stores a two-byte label for each of ``length`` MinHash values, and ``length`` must
    be a multiple of 16. The sketch packs four other bits of each into integers for fast comparison.
    """
    multipliers = (arrays.mix64(np.arange(length, dtype=np.uint64)) >> 32).astype(
        np.uint32
    ) | 1

    def minhash(shingles: np.ndarray) -> np.ndarray:
        min_hashes = np.full(length, 2**32 - 1, np.uint32)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            chunk = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32) | 1
            np.minimum(
                min_hashes,
                np.multiply.outer(chunk, multipliers).min(axis=0),
                out=min_hashes,
            )
        return min_hashes

    def compute_signatures(batches: Batches) -> Batches:
        for block in blocks(batches):
            sets = list(iter_shingle_sets(block["text"], width))
            labels = arrays.mix64(
                np.array([minhash(shingles) for shingles in sets], np.uint64)
            )
            nibbles = (labels >> 64 - SKETCH_BITS).astype(np.uint8)
            sketches = (nibbles[:, ::2] << SKETCH_BITS | nibbles[:, 1::2]).view(
                np.int64
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "set_id": [
                        xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                    ],
                    "signature": [
                        row.tobytes() for row in labels.astype(f"<u{LABEL_BYTES}")
                    ],
                    "sketch": list(sketches),
                }
            )

    schema = "doc_id long, n_shingles long, set_id binary, signature binary, sketch array<long>"
    return map_batches(texts, compute_signatures, schema)


def find_shared_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return each ``shingle`` shared within a batch, with its document frequency and group range.

    A shingle gets one row for every batch in which multiple texts contain it.
    """

    def count_shingles(batches: Batches) -> Batches:
        for block in blocks(batches):
            sets = list(iter_shingle_sets(block["text"], width))
            groups = np.repeat(
                block["group"].to_numpy(), [len(shingles) for shingles in sets]
            )
            hashes = np.concatenate(sets).view(np.int64)
            order = np.argsort(hashes)
            starts = np.flatnonzero(arrays.run_start_mask(hashes[order]))
            counts = {
                "shingle": hashes[order[starts]],
                "holders": np.diff(starts, append=len(hashes)),
                "first_group": np.minimum.reduceat(groups[order], starts),
                "last_group": np.maximum.reduceat(groups[order], starts),
            }
            yield pa.record_batch(counts).filter(pa.array(counts["holders"] > 1))

    schema = "shingle long, holders long, first_group long, last_group long"
    return map_batches(texts, count_shingles, schema)


def extract_prefixes(
    texts: DataFrame, width: int, holders: arrays.HashTable, tail_percent: int
) -> DataFrame:
    """Return each text's prefix ``shingle`` rows, with ``doc_id`` and ``group``.

    All sets are sorted by ascending document frequency (``holders``), then by hash, and the prefix
    excludes the last ``tail_percent``. ``rest`` counts the shingles from the current one to the end
    of the full set.
    """
    broadcast_frequencies = texts.sparkSession.sparkContext.broadcast(holders)

    def select_prefixes(batches: Batches) -> Batches:
        for block in blocks(batches):
            sets = list(iter_shingle_sets(block["text"], width))
            sizes = np.array([len(shingles) for shingles in sets])
            hashes = np.concatenate(sets)
            offsets = arrays.lengths_to_offsets(sizes)
            text_ids = arrays.offsets_to_segment_ids(offsets)
            order = np.lexsort((broadcast_frequencies.value.get(hashes), text_ids))
            positions = arrays.ranges(offsets[:-1], sizes - sizes * tail_percent // 100)
            columns = {
                name: block[name].take(text_ids[positions])
                for name in ("doc_id", "group")
            }
            columns["shingle"] = hashes[order[positions]].view(np.int64)
            yield pa.record_batch(
                {**columns, "rest": offsets[text_ids[positions] + 1] - positions}
            )

    return map_batches(
        texts, select_prefixes, "doc_id long, group long, shingle long, rest long"
    )


def verify_candidate_links(
    rows: DataFrame, width: int, threshold_percent: int
) -> DataFrame:
    """Link each probe to one ``other`` member per group that meets the Jaccard threshold.

    ``rows`` have a ``doc_id`` and ``text`` and must be sorted by ``task``. Within a task, rows with
    ``probe`` false come first and have a ``group``. Only those are indexed in memory; probes are
    streamed against them. Groups linked by a probe are merged for the rest of the task.
    """

    def verify_batches(batches: Batches) -> Batches:
        current_task = index = None
        for block in blocks(batches):
            links = []
            columns = (
                block[name].to_pylist() for name in ("task", "probe", "doc_id", "group")
            )
            sets = iter_shingle_sets(block["text"], width)
            for task, is_probe, doc_id, group, shingles in zip(*columns, sets):
                if task != current_task:
                    current_task, index = task, _ShingleIndex()
                if is_probe:
                    links += [
                        (doc_id, other)
                        for other in index.link(shingles, threshold_percent)
                    ]
                else:
                    index.sets[doc_id], index.groups[doc_id] = shingles, group
            pairs = np.array(links, np.int64).reshape(-1, 2)
            yield pa.record_batch({"doc_id": pairs[:, 0], "other": pairs[:, 1]})

    return map_batches(rows, verify_batches, "doc_id long, other long")


class _ShingleIndex:
    """In-memory index of shingle sets by document, for vectorized intersection with a probe set."""

    def __init__(self):
        self.sets: dict[int, np.ndarray] = {}
        self.groups: dict[int, int] = {}

    @cached_property
    def _united(self) -> np.ndarray:
        return np.array([*self.groups.values()], np.int64)

    @cached_property
    def _index(self) -> tuple[np.ndarray, ...]:
        vocabulary, shingle_ids = np.unique(
            np.concatenate([*self.sets.values()]), return_inverse=True
        )
        sizes = np.array([len(shingles) for shingles in self.sets.values()])
        return (
            np.array([*self.sets]),
            vocabulary,
            shingle_ids,
            sizes,
            arrays.lengths_to_offsets(sizes)[:-1],
        )

    def link(self, shingles: np.ndarray, threshold_percent: int) -> np.ndarray:
        """Merge groups with a set that meets the Jaccard threshold; return one match per group."""
        doc_ids, vocabulary, shingle_ids, sizes, starts = self._index
        positions = np.minimum(
            np.searchsorted(vocabulary, shingles), len(vocabulary) - 1
        )
        is_shared = np.zeros(len(vocabulary), bool)
        is_shared[positions[vocabulary[positions] == shingles]] = True
        n_shared = np.add.reduceat(is_shared[shingle_ids], starts, dtype=np.int64)
        is_similar = 100 * n_shared >= threshold_percent * (
            sizes + len(shingles) - n_shared
        )
        groups, first_indices = np.unique(self._united[is_similar], return_index=True)
        if len(groups) > 1:
            self._united[np.isin(self._united, groups)] = groups[0]
        return doc_ids[is_similar][first_indices]
