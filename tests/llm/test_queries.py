"""Tests for the queries and the pipeline on sample, synthetic and empty tables."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from quadlake.llm import queries
from tests.campus import make_arrow_table, make_df
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.llm import plain
from tests.llm.samples import generate_words, text, with_conflicting_columns

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string",
}
QUERIES = [
    member
    for member in vars(queries).values()
    if inspect.isfunction(member)
    and [*inspect.signature(member).parameters] == ["spark", "folder"]
]


def write_input_tables(data_dir, **rows_by_table) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, ())),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_queries(spark, data_dir: str, selected_queries) -> list[list[tuple]]:
    with ThreadPoolExecutor(4) as pool:
        return list(
            pool.map(
                lambda query: collect_sorted_rows(query(spark, data_dir)),
                selected_queries,
            )
        )


def test_empty_tables_give_empty_results(spark, tmp_path):
    assert (
        run_queries(
            spark, write_input_tables(tmp_path), [corpus_pipeline.run, *QUERIES]
        )
        == [[]] * 11
    )


@pytest.mark.parametrize(
    "name", ["substring_dedup", "url_verdicts", "benchmark_contamination"]
)
def test_query_matches_reference_sql(spark, sample_data, name):
    data_dir = str(sample_data / "sf0.001")
    assert_matches_sql(
        getattr(queries, name)(spark, data_dir),
        data_dir,
        queries.get_reference_sql(name),
    )


def test_pii_spans_and_held_out_language_accuracy_on_sample_data(spark, sample_data):
    data_dir = sample_data / "sf0.001"
    columns = (
        pq.read_table(data_dir / "documents.parquet").sort_by("doc_id").to_pydict()
    )
    texts = dict(zip(columns["doc_id"], columns["text"]))
    selected_queries = [queries.personal_data, queries.predicted_languages]
    pii_rows, language_rows = run_queries(spark, str(data_dir), selected_queries)

    for doc_id, *_, digest, spans in pii_rows:
        expected_spans = [
            ":".join(map(str, span)) for span in plain.pattern_spans(texts[doc_id])
        ]
        assert digest == plain.sha256(",".join(expected_spans)) and set(
            expected_spans
        ) <= set(spans.split(","))
        assert not spans or any(map(str.isdigit, texts[doc_id]))

    held_out_correct = [
        row[2] == lang for row, lang in zip(language_rows, columns["lang"]) if row[1]
    ]
    assert (
        len(pii_rows) == len(texts)
        and sum(held_out_correct) >= 0.95 * len(held_out_correct) > 0
    )


def test_each_stage_removes_expected_documents(spark, tmp_path):
    texts = {
        doc_id: f"{text(doc_id, 150)}\n{text(100 + doc_id, 150)}"
        for doc_id in range(30)
    }
    texts |= {
        30: "too short",
        31: None,
        32: texts[0],
        33: f"{text(33, 150)}\n{text(1, 150)} more",
        34: " ".join(generate_words(2, 150) + generate_words(102, 150)),
        35: f"{text(35, 150)} {text(999, 12)}",
    }
    rows = [
        (doc_id, doc_text, "aa", None, doc_text and len(doc_text))
        for doc_id, doc_text in texts.items()
    ]
    data_dir = write_input_tables(tmp_path, benchmark=[(1, text(999, 12))])
    docs_df = with_conflicting_columns(
        make_df(SCHEMAS["documents"], [*rows, rows[5], (None,) * 5])
    )
    expected_dtypes, removed_ids = docs_df.dtypes, set()
    for (_, stage), ids_to_remove in zip(
        corpus_pipeline.STAGES, [{30, 31}, {32}, {34}, {35}]
    ):
        stage(spark, docs_df, data_dir).write.parquet(
            path := f"{data_dir}/{stage.__name__}"
        )
        docs_df, removed_ids = spark.read.parquet(path), removed_ids | ids_to_remove
        assert docs_df.dtypes == expected_dtypes
        assert collect_sorted_rows(docs_df, "doc_id") == [
            (doc_id,) for doc_id in texts if doc_id not in removed_ids
        ]

    expected_text = text(33, 150)
    assert collect_sorted_rows(docs_df.filter("doc_id = 33"), "text", "n_chars") == [
        (expected_text, len(expected_text))
    ]
    encoded_df = corpus_pipeline.encode_pieces(spark, docs_df, data_dir)
    digests = [
        (doc_id, plain.sha256(doc_text))
        for doc_id, doc_text in collect_sorted_rows(docs_df, "doc_id", "text")
    ]
    assert collect_sorted_rows(encoded_df, "doc_id", "decoded_sha256") == digests
