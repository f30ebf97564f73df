"""Queries that run each corpus operator on a folder of tables with production settings.

Long values such as texts and id lists are reported as SHA-256 digests, so that two runs are quick
to compare. The operators themselves return the full values.
"""

from __future__ import annotations

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadlake.llm import (
    contamination,
    language,
    lines,
    near_duplicates,
    pieces,
    pii,
    quality,
    substrings,
    token_counts,
    url_rules,
)
from quadlake.llm.corpus import read_table

CONTEXT_TOKENS = 512
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans and the number of pattern matches of each kind."""
    tagger = pii.train_tagger(pii.load_starter_examples(spark))
    detections = pii.detect_pii(read_table(spark, folder, "documents"), tagger)
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in pii.PATTERN_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 35-word sequences that occur more than once in the corpus."""
    cleaned = substrings.remove_repeated_substrings(
        read_table(spark, folder, "documents")
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and perplexity, and whether it passes the quality filter."""
    return quality.evaluate_quality(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's representative."""
    return near_duplicates.group_near_duplicates(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether ``URL_RULES`` allow each page. Pages that match no rule are allowed."""
    rules = url_rules.create_rule_table(spark, URL_RULES)
    return url_rules.apply_url_rules(read_table(spark, folder, "pages"), rules)


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document to SentencePiece ids and decode them back to text."""
    documents = read_table(spark, folder, "documents")
    encoded = pieces.encode_and_decode(
        documents, get_tokenizer_path("piece_bpe_32k.model")
    )
    return encoded.select("doc_id", *piece_digests())


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_table(spark, folder, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predicted = language.detect_language(
        documents, language.train(documents.filter(~held_out))
    )
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that differ from an earlier line by at most one word."""
    cleaned = lines.remove_repeated_lines(read_table(spark, folder, "documents"))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_removed", digest)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document covered by 10-word sequences from benchmark items."""
    index = contamination.build_index(read_table(spark, folder, "documents"))
    report = contamination.measure_contamination(
        index, read_table(spark, folder, "benchmark")
    )
    items = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those longer than ``CONTEXT_TOKENS``."""
    documents = read_table(spark, folder, "documents")
    counts = token_counts.count_tokens(
        documents, get_tokenizer_path("byte_bpe_50k.json")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL for query ``name``. Not every query is expressible in SQL."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def get_tokenizer_path(name: str) -> str:
    """Return a tokenizer file's path, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_digests() -> list[Column]:
    """Return token count and digest columns for the output of ``pieces.encode_and_decode``."""
    return [
        (F.octet_length("packed_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]
