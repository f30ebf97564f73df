"""Corpus pipeline: quality filtering, line and near-duplicate dedup, decontamination, tokenization.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages but the last preserve the input columns. Handling of null, empty and duplicate rows
follows the stage's underlying operator; empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadlake.llm import contamination, lines, near_duplicates, pieces, quality
from quadlake.llm.corpus import (
    broadcast_if_few,
    trigger_spark_cleanup,
    deduplicate_by_doc_id,
    read_table,
)
from quadlake.llm.queries import piece_digests, get_tokenizer_path
from quadlake.session import run_with_metrics, scratch_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outside their language's perplexity range."""
    return _exclude_rejected_docs(
        docs, quality.evaluate_quality(docs).filter(~F.col("kept"))
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left blank as a result.

    ``n_chars`` is recomputed for documents whose text changed.
    """
    packed = docs.select(
        "doc_id", "text", F.struct(docs.drop("text")["*"]).alias("row")
    )
    is_changed = F.col("n_removed") > 0
    cleaned = lines.remove_repeated_lines(packed).filter(
        ~is_changed | F.col("text").rlike(r"\S")
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", length)
    return cleaned.select(*(row[name].alias(name) for name in docs.columns))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of near duplicates."""
    return _exclude_rejected_docs(
        docs, near_duplicates.group_near_duplicates(docs).filter(~F.col("kept"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from any item in the ``benchmark`` table."""
    benchmark_items = read_table(spark, sf_dir, "benchmark")
    return _exclude_rejected_docs(
        docs,
        contamination.find_matches(contamination.build_index(docs), benchmark_items),
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into ``packed_ids``, with token counts and ID and decoded-text digests."""
    encoded = pieces.encode_and_decode(docs, get_tokenizer_path("piece_bpe_32k.model"))
    return encoded.select("doc_id", *piece_digests(), "packed_ids")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
        trigger_spark_cleanup(spark)
    return docs


def _exclude_rejected_docs(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected_ids, count = run_with_metrics(
        scratch_table, rejected.select("doc_id").distinct(), F.count("*")
    )
    trigger_spark_cleanup(docs.sparkSession)
    unique_docs = deduplicate_by_doc_id(docs)
    rejected_ids = broadcast_if_few(rejected_ids, count)
    return unique_docs.join(
        rejected_ids, unique_docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )
