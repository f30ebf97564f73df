"""A vectorised SentencePiece BPE tokenizer that encodes and decodes texts in blocks.

All distinct words in a block are stored in one flat symbol array. Each round finds the best-ranked
pair in every word with a segmented minimum, merges its leftmost occurrence in all words at once,
and compacts the array. Words with no mergeable pair are emitted, until no words remain.
"""

from __future__ import annotations

import heapq
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from quadlake.llm import arrays
from quadlake.llm.texts import Texts

_SPACE_MARKER = "▁"
_NO_MERGE = -1
_NO_RANK = 1 << 30
_POSITION_BITS = 32
# Vectorised merging is quadratic in word length, so longer words are merged using a heap.
_MAX_VECTORIZED_LENGTH = 512
# Detects unsupported models: those with normalisation, unigram models, or no byte fallback.
_VALIDATION_TEXT = "  Ｔhe ﬁrst\tunbelievably  misspeled wörds\n\U0010fffd "


class PieceModel:
    """A BPE model with byte fallback that prepends a space and applies no normalisation.

    A symbol is a piece id or, for an out-of-vocabulary character, its code point plus ``size``.
    """

    def __init__(self, model_file: str):
        processor = SentencePieceProcessor(model_file=model_file)
        self.size = len(processor)
        self.begin_id = processor.bos_id()
        self.end_id = processor.eos_id()
        self._surfaces = pa.array(
            [_get_piece_bytes(processor, id_) for id_ in range(self.size)]
        )
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        pieces = {
            processor.id_to_piece(id_).replace(_SPACE_MARKER, " "): id_
            for id_ in range(self.size)
            if not any(check(id_) for check in reserved_checks)
        }
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        ids = range(self.size)
        self._is_control = np.array([processor.is_control(id_) for id_ in ids])
        self._continues_character = np.isin(ids, self._byte_ids[0x80:0xC0])
        self._opens_word = np.isin(
            ids, [id_ for piece, id_ in pieces.items() if piece[0] == " "]
        )
        scores = np.array([processor.get_score(id_) for id_ in ids])
        self._ranks = np.append(np.unique(-scores, return_inverse=True)[1], _NO_RANK)
        self._index_pairs(pieces)
        if self.encode(pa.array([_VALIDATION_TEXT]), framed=False).to_pylist() != [
            processor.encode(_VALIDATION_TEXT)
        ]:
            raise ValueError(f"{model_file} is no plain BPE model with byte fallback")

    def _index_pairs(self, pieces: dict[str, int]) -> None:
        """Build lookup tables for symbols, pair merges and the byte pairs where text can split."""
        symbols = {
            char: self.size + ord(char) for char in set("".join(pieces))
        } | pieces
        self._symbol_of = np.arange(self.size, self.size + 0x110000, dtype=np.int32)
        for char in (piece for piece in pieces if len(piece) == 1):
            self._symbol_of[ord(char)] = pieces[char]
        merge_rules = [
            (symbols[piece[:split]], symbols[piece[split:]], id_)
            for piece, id_ in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        ]
        left, right, merged = np.array(merge_rules, np.int32).T
        self._merges = arrays.HashTable(_hash_pairs(left, right), merged, _NO_MERGE)
        vocab_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in pieces), np.uint8
        )
        self._separable = np.ones((256, 256), bool)
        self._separable[vocab_bytes[:-1], vocab_bytes[1:]] = self._separable[
            :, 0x80:0xC0
        ] = False

    def encode(self, column: pa.Array, framed: bool = True) -> pa.ListArray:
        """Encode each text as token ids, adding BOS and EOS tokens if ``framed``."""
        texts = _prepend_space(column)
        boundaries = self._word_edges(texts)
        words = Texts(texts.data, boundaries).to_arrow().dictionary_encode()
        ids = self._encode_words(Texts.of(words.dictionary)).take(words.indices)
        offsets = ids.offsets.to_numpy()[np.searchsorted(boundaries, texts.offsets)]
        flat_ids = ids.flatten().to_numpy()
        if framed:
            special_ids = np.tile([self.begin_id, self.end_id], len(texts))
            flat_ids = np.insert(flat_ids, np.repeat(offsets, 2)[1:-1], special_ids)
            offsets = offsets + 2 * np.arange(len(offsets))
        return pa.ListArray.from_arrays(offsets, flat_ids)

    def _word_edges(self, texts: Texts) -> np.ndarray:
        """Return word boundaries: offsets between characters that are never adjacent in a piece."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[1:-1] = self._separable.take(
            texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        )
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(self, words: Texts) -> pa.ListArray:
        code_points, offsets = words.code_points()
        symbols = self._symbol_of.take(code_points)
        lengths = np.diff(offsets)
        merged = np.full(len(symbols), _NO_MERGE, np.int32)
        is_short = lengths <= _MAX_VECTORIZED_LENGTH
        positions = arrays.ranges(offsets[:-1][is_short], lengths[is_short])
        self._merge_in_rounds(symbols[positions], positions, lengths[is_short], merged)
        for start, end in zip(offsets[:-1][~is_short], offsets[1:][~is_short]):
            merged[start:end] = self._merge_from_heap(symbols[start:end])
        positions = np.flatnonzero(merged != _NO_MERGE)
        return self._with_byte_fallback(
            merged[positions], np.searchsorted(positions, offsets)
        )

    def _merge_in_rounds(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        lengths: np.ndarray,
        merged: np.ndarray,
    ) -> None:
        """Apply BPE merges and write each final symbol to ``merged`` at its start position."""
        offsets = arrays.lengths_to_offsets(lengths)
        pair_ids = self._pair_pieces(symbols, np.roll(symbols, -1))
        while len(lengths):
            pair_ids[offsets[1:] - 1] = _NO_MERGE
            priorities = self._ranks[pair_ids] << _POSITION_BITS | np.arange(
                len(pair_ids)
            )
            best_priorities = np.minimum.reduceat(priorities, offsets[:-1])
            can_merge = best_priorities >> _POSITION_BITS != _NO_RANK
            is_active = np.repeat(can_merge, lengths)
            finished = np.flatnonzero(~is_active)
            merged[positions[finished]] = symbols[finished]

            merge_idx = best_priorities[can_merge] & ((1 << _POSITION_BITS) - 1)
            symbols[merge_idx] = pair_ids[merge_idx]
            is_active[merge_idx + 1] = False
            idx_in_word = merge_idx - offsets[:-1][can_merge]
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            positions = positions[active]
            pair_ids = pair_ids[active]
            lengths = lengths[can_merge] - 1
            offsets = arrays.lengths_to_offsets(lengths)

            merge_idx = offsets[:-1] + idx_in_word
            pair_ids[merge_idx - 1] = self._pair_pieces(
                symbols[merge_idx - 1], symbols[merge_idx]
            )
            pair_ids[merge_idx] = self._pair_pieces(
                symbols[merge_idx], symbols.take(merge_idx + 1, mode="clip")
            )

    def _merge_from_heap(self, word: np.ndarray) -> list[int]:
        """Apply BPE merges to one long word using a heap; ``_NO_MERGE`` marks removed symbols."""
        symbols, size = word.tolist(), len(word)
        prev_idx = list(range(-1, size))
        next_idx = list(range(1, size + 1))
        merge_cache: dict[tuple[int, int], int] = {}
        heap: list[tuple[int, int, int]] = []

        def lookup_merge(left: int) -> int:
            if left < 0 or next_idx[left] == size or symbols[left] == _NO_MERGE:
                return _NO_MERGE
            pair = symbols[left], symbols[next_idx[left]]
            if pair not in merge_cache:
                merge_cache[pair] = int(self._pair_pieces(*np.array(pair)[:, None])[0])
            return merge_cache[pair]

        def push_candidate(left: int) -> None:
            if (piece_id := lookup_merge(left)) != _NO_MERGE:
                heapq.heappush(heap, (int(self._ranks[piece_id]), left, piece_id))

        for left in range(size):
            push_candidate(left)
        while heap:
            _, left, piece_id = heapq.heappop(heap)
            if lookup_merge(left) == piece_id:
                symbols[left], symbols[next_idx[left]] = piece_id, _NO_MERGE
                next_idx[left] = next_idx[next_idx[left]]
                prev_idx[next_idx[left]] = left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return symbols

    def _pair_pieces(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merges.get(_hash_pairs(left, right))

    def _with_byte_fallback(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        """Replace each out-of-vocabulary character with the pieces for its UTF-8 bytes."""
        unknown = np.flatnonzero(symbols >= self.size)
        code_points = (symbols[unknown] - self.size).astype("<u4")
        widths = np.ones(len(symbols), np.int64)
        widths[unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, side="right"
        )
        ids = np.repeat(symbols, widths)
        utf8_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids >= self.size] = self._byte_ids[utf8_bytes]
        return pa.ListArray.from_arrays(arrays.lengths_to_offsets(widths)[offsets], ids)

    def decode(self, column: pa.ListArray) -> pa.Array:
        """Decode each list of ids. Null lists, null ids and control ids decode to empty strings."""
        ids = column.flatten().fill_null(self.end_id).to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < self.size:
            raise ValueError(f"Ids must lie between 0 and {self.size - 1}")
        id_offsets = arrays.lengths_to_offsets(
            column.value_lengths().fill_null(0).to_numpy()
        )
        # Characters can't span a control id: a continuation byte after one becomes invalid 0xFF.
        is_orphan_byte = (
            np.roll(self._is_control[ids], 1) & self._continues_character[ids]
        )
        surfaces = Texts.of(
            self._surfaces.take(np.where(is_orphan_byte, self._byte_ids[0xFF], ids))
        )
        offsets = surfaces.offsets[id_offsets]
        non_empty = np.flatnonzero(np.diff(offsets))
        first_visible = (
            np.searchsorted(surfaces.offsets, offsets[non_empty], side="right") - 1
        )
        prefix_spaces = offsets[non_empty[self._opens_word[ids[first_visible]]]]
        offsets = offsets - np.searchsorted(prefix_spaces, offsets)
        return _decode_utf8(
            Texts(np.delete(surfaces.data, prefix_spaces), offsets).to_arrow()
        )


def _get_piece_bytes(processor: SentencePieceProcessor, id_: int) -> bytes:
    if processor.is_byte(id_):
        return bytes.fromhex(processor.id_to_piece(id_)[3:5])
    if processor.is_control(id_) or processor.is_unknown(id_):
        return processor.decode([id_]).encode()
    return processor.id_to_piece(id_).replace(_SPACE_MARKER, " ").encode()


def _prepend_space(column: pa.Array) -> Texts:
    texts = Texts.of(pc.replace_substring(column, _SPACE_MARKER, " "))
    starts = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    offsets = texts.offsets + np.searchsorted(starts, texts.offsets)
    return Texts(np.insert(texts.data, starts, ord(" ")), offsets)


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return arrays.mix64(left.astype(np.uint64) << 32 | right.astype(np.uint64))


def _decode_utf8(column: pa.Array) -> pa.Array:
    """Decode UTF-8, replacing each invalid byte with U+FFFD, as byte pieces can be arbitrary."""
    try:
        return column.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (data.decode(errors="surrogateescape") for data in column.to_pylist())
        return pa.array([re.sub("[\udc80-\udcff]", "�", text) for text in escaped])
