"""PII detection and masking.

Validated regex patterns detect PII with a fixed format. A conditional random field (CRF) over word
shapes adds free-form PII, such as national phone numbers, spelled-out addresses, credentials and
names with titles. The CRF is trained on a small table of labelled texts, broadcast, and applied to
every word of the corpus with batched Viterbi decoding. Detection requires no shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadlake.llm import arrays, crf
from quadlake.llm.corpus import Batches, doc_id, map_batches, sanitize_text
from quadlake.llm.pii_patterns import find_pattern_spans
from quadlake.llm.texts import Texts, blocks
from quadlake.llm.word_shapes import extract_word_shapes

PATTERN_KINDS = ("email", "ip", "card", "phone")

_SPAN_FIELDS = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
_ANNOTATION_PATTERN = re.compile(r"\{(\w+)\|([^{}]*)\}")
# Larger than the default, so that each vectorized Viterbi step processes more lines.
_BLOCK_SIZE = 1 << 21

Span = tuple[str, int, int]


@dataclass(frozen=True)
class Tagger:
    """CRF tagger with BIO labels: 0 is outside, ``2k + 1`` begins ``kinds[k]``, ``2k + 2`` is inside.

    ``caution`` compensates for PII being far rarer in a corpus than in the training examples.
    """

    kinds: tuple[str, ...]
    field: crf.Crf
    caution: float = 2.0

    def spans(self, texts: Texts) -> list[list[Span]]:
        """Return each text's tagged character spans, including any leading ``+`` or ``(``."""
        shapes = extract_word_shapes(texts)
        labels = np.append(self.field.decode(shapes.sequences, self.caution), 0)
        is_inside = (labels > 0) & (labels % 2 == 0)
        first_words = np.flatnonzero(labels % 2)
        last_words = np.flatnonzero(labels[:-1] * ~is_inside[1:])
        text_ids = np.searchsorted(shapes.cores.offsets, first_words, side="right") - 1
        text_offsets = texts.offsets[text_ids]
        starts = shapes.cores.starts[first_words]
        ends = shapes.cores.ends[last_words]
        prev_bytes = texts.data[starts - 1] * (starts > text_offsets)
        next_bytes = texts.data[np.minimum(shapes.cores.ends[first_words], ends - 1)]
        starts -= (prev_bytes == ord("+")) | (prev_bytes == ord("(")) & (
            next_bytes == ord(")")
        )
        positions = np.stack([text_offsets, starts, ends])
        positions -= np.searchsorted(
            np.flatnonzero(texts.continuation_bytes()), positions
        )
        spans_by_text: list[list[Span]] = [[] for _ in range(len(texts))]
        for text_id, label, (offset, start, end) in zip(
            text_ids, labels[first_words], positions.T.tolist()
        ):
            spans_by_text[text_id].append(
                (self.kinds[label // 2], start - offset, end - offset)
            )
        return spans_by_text


def load_starter_examples(spark: SparkSession) -> DataFrame:
    """Load the bundled labelled examples, for use alone or alongside custom training data."""
    lines = (
        files(__package__).joinpath("pii_examples.txt").read_text("utf-8").splitlines()
    )
    return parse_examples(
        spark, [line for line in lines if line and not line.startswith("#")]
    )


def parse_examples(spark: SparkSession, annotated_texts: list[str]) -> DataFrame:
    """Parse texts with ``{kind|value}`` annotations into ``text`` and ``spans`` columns."""
    rows = []
    for line in annotated_texts:
        text, *parts = _ANNOTATION_PATTERN.split(line)
        spans = []
        for kind, value, suffix in zip(parts[::3], parts[1::3], parts[2::3]):
            spans.append((kind, len(text), len(text) + len(value)))
            text += value + suffix
        rows.append({"text": text, "spans": spans})
    schema = pa.schema(
        {"text": pa.string(), "spans": pa.list_(pa.struct(_SPAN_FIELDS))}
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def train_tagger(labelled: DataFrame, max_examples: int = 5000) -> Tagger:
    """Fit a tagger on at most ``max_examples`` rows of ``text`` and ``spans``, sampled by hash.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in characters, and labels every word
    it overlaps. Spans with a null field are ignored. Empty input produces a tagger that detects
    nothing.
    """
    rows = labelled.select(sanitize_text(), "spans").orderBy(
        F.xxhash64("text", "spans")
    )
    examples = rows.limit(max_examples).toArrow()
    spans = [
        (text_id, span["kind"], span["start"], span["end"])
        for text_id, text_spans in enumerate(examples["spans"].to_pylist())
        for span in text_spans or ()
        if span and None not in span.values()
    ]
    kinds = (*PATTERN_KINDS, *sorted({span[1] for span in spans} - set(PATTERN_KINDS)))
    texts = Texts.of(examples["text"].combine_chunks())
    shapes = extract_word_shapes(texts)
    offsets = texts.code_points()[1]
    bounds = np.stack([shapes.cores.starts, shapes.cores.ends])
    starts, ends = bounds - np.searchsorted(
        np.flatnonzero(texts.continuation_bytes()), bounds
    )
    labels = np.zeros(len(starts), np.int64)
    for text_id, kind, start, end in spans:
        start, end = np.clip(
            offsets[text_id] + np.array([start, end]), *offsets[text_id:][:2]
        )
        span_labels = labels[
            np.searchsorted(ends, start, side="right") : np.searchsorted(starts, end)
        ]
        if len(span_labels) and not span_labels.any():
            span_labels[:] = 2 * kinds.index(kind) + 2
            span_labels[0] -= 1
    prev, curr = np.indices((2 * len(kinds) + 1,) * 2)
    allowed_transitions = (
        (curr == 0) | (curr % 2 == 1) | (prev == curr) | (prev == curr - 1)
    )
    return Tagger(kinds, crf.fit(shapes.sequences, labels, allowed_transitions))


def detect_pii(documents: DataFrame, tagger: Tagger, mask: bool = False) -> DataFrame:
    """Return the ``doc_id`` and PII ``spans`` of each document.

    If ``mask`` is set, also return ``text`` with each span replaced by ``[KIND]``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in characters, and ``by_pattern``.
    Spans are ordered by kind (``PATTERN_KINDS`` first), then by start. All pattern matches are
    kept; tagger spans are added only if they don't overlap a pattern match.

    Null or empty texts have no spans, and long texts are never truncated. Every input row produces
    one output row, including duplicates and rows with a null id.
    """
    broadcast_tagger = documents.sparkSession.sparkContext.broadcast(tagger)

    def detect_spans(batches: Batches) -> Batches:
        spans_type = pa.list_(pa.struct({**_SPAN_FIELDS, "by_pattern": pa.bool_()}))
        for block in blocks(batches, size=_BLOCK_SIZE):
            spans = _find_all_spans(block["text"], broadcast_tagger.value)
            columns = {"doc_id": block["doc_id"], "spans": pa.array(spans, spans_type)}
            if mask:
                columns["text"] = list(
                    map(_mask_spans, block["text"].to_pylist(), spans)
                )
            yield pa.record_batch(columns)

    schema = "doc_id long, spans array<struct<kind:string,start:long,end:long,by_pattern:boolean>>"
    texts = documents.select(doc_id(), sanitize_text())
    return map_batches(
        texts, detect_spans, f"{schema}, text string" if mask else schema
    )


def _find_all_spans(column: pa.Array, tagger: Tagger) -> list[list[tuple]]:
    texts = Texts.of(column)
    at_or_digit_counts = texts.count(
        (texts.data == ord("@")) | (texts.data - np.uint8(ord("0")) < 10)
    )
    spans_by_text = []
    for text, tagged, may_match in zip(column, tagger.spans(texts), at_or_digit_counts):
        matched = list(find_pattern_spans(text.as_py())) if may_match else []
        if matched:
            _, starts, ends = zip(*matched)
            is_matched = arrays.interval_mask(
                max(ends), np.array(starts), np.array(ends)
            )
            tagged = [
                span for span in tagged if not is_matched[span[1] : span[2]].any()
            ]
        spans = [(*span, True) for span in matched] + [
            (*span, False) for span in tagged
        ]
        spans_by_text.append(
            sorted(spans, key=lambda span: (tagger.kinds.index(span[0]), span[1]))
        )
    return spans_by_text


def _mask_spans(text: str, spans: list[tuple]) -> str:
    """Replace each span with ``[KIND]``, merging overlapping spans under the first one's kind."""
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
