"""SentencePiece encoding and decoding of a corpus, with the same token ids as the library.

Each function is a single pass with no shuffle. The vocabulary, whose size is fixed by the model
file, is broadcast, so the file is only needed on the driver. Every input row produces one output
row, including duplicates and null ids. Null texts are treated as empty, and none are truncated.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.llm.corpus import Batches, doc_id, map_batches, sanitize_text
from quadlake.llm.piece_model import PieceModel
from quadlake.llm.texts import Texts, blocks

# Larger than usual, because each distinct word is encoded only once per block.
_BLOCK_SIZE = 1 << 21


def encode(documents: DataFrame, model_file: str, framed: bool = True) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` per document, with BOS and EOS tokens if ``framed``."""
    return _map_with_model(
        documents.select(doc_id(), sanitize_text()),
        model_file,
        lambda model, texts: {"token_ids": model.encode(texts, framed)},
        "token_ids array<int>",
    )


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``token_ids``; fail on out-of-range ids."""
    return _map_with_model(
        encoded.select(doc_id(), F.col("token_ids").cast("array<int>")),
        model_file,
        lambda model, ids: {"text": model.decode(ids)},
        "text string",
    )


def encode_and_decode(documents: DataFrame, model_file: str) -> DataFrame:
    """Return ``doc_id``, ``packed_ids`` (with BOS and EOS) and the text ``decoded`` from them.

    The ids are packed as little-endian unsigned 32-bit integers, the format that training jobs
    memory-map. ``decoded`` equals the input, except that the model treats U+2581 as a space.
    """

    def round_trip(model: PieceModel, texts: pa.Array) -> dict[str, pa.Array]:
        ids = model.encode(texts)
        id_bytes = ids.flatten().to_numpy().astype("<u4").view(np.uint8)
        packed = Texts(id_bytes, 4 * ids.offsets.to_numpy().astype(np.int64)).to_arrow()
        return {"packed_ids": packed.cast(pa.binary()), "decoded": model.decode(ids)}

    texts = documents.select(doc_id(), sanitize_text())
    return _map_with_model(
        texts, model_file, round_trip, "packed_ids binary, decoded string"
    )


def _map_with_model(
    df: DataFrame,
    model_file: str,
    convert: Callable[[PieceModel, pa.Array], dict[str, pa.Array]],
    output_schema: str,
) -> DataFrame:
    """Apply ``convert`` to the second column of ``df`` and return its output with ``doc_id``."""
    broadcast_model = df.sparkSession.sparkContext.broadcast(PieceModel(model_file))
    input_col = df.columns[1]

    def convert_batches(batches: Batches) -> Batches:
        for block in blocks(batches, input_col, _BLOCK_SIZE):
            converted = convert(broadcast_model.value, block[input_col])
            yield pa.record_batch({"doc_id": block["doc_id"], **converted})

    return map_batches(df, convert_batches, f"doc_id bigint, {output_schema}")
