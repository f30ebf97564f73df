"""Tests for piece encoding and token counts against the sentencepiece and tokenizers libraries."""

from __future__ import annotations

import random
import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quadlake.llm import pieces
from quadlake.llm.piece_model import PieceModel
from quadlake.llm.queries import get_tokenizer_path
from quadlake.llm.token_counts import count_tokens
from tests.campus import make_df
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, text, with_conflicting_columns

FRAGMENTS = [
    *"ast'1!_-. \n\t\r\x00\x1c\x85\u00a0\u2003\u2581\u0301\ufffdéß漢٣²\N{GRINNING FACE}",
    *(
        "  ",
        "'s",
        "'re",
        "'LL",
        "the",
        "ing",
        "<|endoftext|>",
        "<s>",
        "<0x41>",
        "\U0010fffd",
    ),
]


def generate_edge_case_texts(count: int) -> list[str | None]:
    rng = random.Random(1)
    fuzzed_texts = (
        "".join(rng.choices(FRAGMENTS, k=size % 25)) for size in range(count)
    )
    random_unicode = "".join(chr(rng.randrange(0xD800)) for _ in range(3_000))
    long_runs = [
        " " * 511,
        " " * 30_000 + "x",
        "a" * 30_000,
        "=" * 700,
        text(2, 900).replace(" ", ""),
    ]
    return [
        *EDGE_CASE_TEXTS,
        *fuzzed_texts,
        random_unicode,
        *long_runs,
        text(3, 100_000, "bb"),
    ]


@pytest.fixture(scope="module")
def piece_file() -> str:
    return get_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(piece_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=piece_file, add_bos=True, add_eos=True)


def create_documents_df(rows):
    return with_conflicting_columns(make_df("doc_id bigint, text string", rows))


def test_bpe_encoding_matches_sentencepiece(piece_file, library):
    texts = generate_edge_case_texts(5_000)
    actual = PieceModel(piece_file).encode(pa.array(texts)).to_pylist()
    assert actual == library.encode([doc_text or "" for doc_text in texts])


def test_decoding_arbitrary_ids_matches_sentencepiece(piece_file, library):
    rng = random.Random(2)
    model = PieceModel(piece_file)
    id_pool = [0, 1, 2, 35, 259, library.piece_to_id("\u2581")] * 30 + [*range(600)]
    sequences = [rng.choices(id_pool, k=size % 7) for size in range(5_000)]
    assert model.decode(pa.array(sequences)).to_pylist() == [
        library.decode(ids) for ids in sequences
    ]
    with pytest.raises(ValueError, match="between"):
        model.decode(pa.array([[32_000]]))


def test_dataframe_encoding_and_decoding_preserve_all_rows(piece_file, library):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, " two  blanks\u2581")]
    expected = [(doc_id, library.encode(doc_text or "")) for doc_id, doc_text in rows]
    encoded_df = pieces.encode(create_documents_df(rows), piece_file)
    assert collect_sorted_rows(encoded_df) == sort_rows(expected)
    decoded_df = pieces.decode(
        encoded_df.union(make_df("a long, b array<int>", [(9, None)])), piece_file
    )
    assert collect_sorted_rows(decoded_df) == sort_rows(
        [(9, ""), *((doc_id, library.decode(ids)) for doc_id, ids in expected)]
    )
    assert collect_sorted_rows(
        pieces.encode_and_decode(create_documents_df(rows), piece_file)
    ) == sort_rows(
        (doc_id, struct.pack(f"<{len(ids)}I", *ids), library.decode(ids))
        for doc_id, ids in expected
    )


@pytest.mark.parametrize("table_size", [0, 50, 100_000])
def test_token_counts_match_reference_for_any_lookup_table_size(table_size):
    path, rows = get_tokenizer_path("byte_bpe_50k.json"), [
        *enumerate(generate_edge_case_texts(3_000))
    ]
    rows += [rows[3], (None, "no id")]
    texts = [doc_text or "" for _, doc_text in rows]
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert collect_sorted_rows(
        count_tokens(create_documents_df(rows), path, table_size)
    ) == sort_rows(
        (doc_id, len(doc_text.encode()), len(ids))
        for (doc_id, _), doc_text, ids in zip(rows, texts, encodings)
    )


def test_rejects_unsupported_pre_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(create_documents_df([]), get_tokenizer_path("word_bpe_49k.json"))
