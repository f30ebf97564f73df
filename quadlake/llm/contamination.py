"""Detect benchmark contamination in training documents using a positional inverted index.

Postings for all training words are written once, in partitions sorted by term. To search for a
window of a benchmark item, the posting lists of its rarest terms are shifted by the terms' offsets
in the window and intersected, so posting lists of common words are never shuffled. The few
remaining candidates are verified against the document's words. Only the DataFrame API is used.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null or empty
text has no words, in both documents and items. Texts are never truncated. Null and duplicate
document ids are handled by ``deduplicate_by_doc_id``. Items may be duplicated or share an id; an
item with a null id counts toward hits but is omitted from ``item_ids``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadlake.llm.corpus import (
    MAX_BROADCAST_ROWS,
    ascii_lower,
    bind_once,
    broadcast_if_few,
    doc_id,
    deduplicate_by_doc_id,
    sanitize_text,
    join_texts,
)
from quadlake.operators.combine import skew_join
from quadlake.session import run_with_metrics, new_scratch_folder, scratch_table

_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_POSTINGS_SCHEMA = "term int, doc_id bigint, position int"


@dataclass(frozen=True)
class PositionalIndex:
    """Corpus ``texts`` and their ``postings`` (term hash, document id and position)."""

    texts: DataFrame
    postings: DataFrame


@dataclass(frozen=True)
class SearchConfig:
    """Match criteria and performance settings for phrase search.

    A phrase is ``window`` consecutive words of an item, or the whole item if it is shorter. A
    document matches if it contains those words in order with at most ``slop`` other words in
    between. The posting lists of the ``probes`` rarest terms are intersected. Phrases are broadcast
    if they total at most ``broadcast_words`` words, and shuffled otherwise. ``probes`` and
    ``broadcast_words`` only affect performance, never results.
    """

    window: int = 10
    slop: int = 0
    probes: int = 2
    broadcast_words: int = MAX_BROADCAST_ROWS


def build_index(documents: DataFrame, folder: str | None = None) -> PositionalIndex:
    """Write the postings of every word to ``folder``, or to scratch space, without a shuffle."""
    folder = folder or new_scratch_folder(documents.sparkSession, "postings")
    texts = deduplicate_by_doc_id(documents.select(doc_id(), sanitize_text()))
    words = texts.select(
        "doc_id", F.posexplode(_tokenize(F.col("text"))).alias("position", "word")
    )
    postings = words.select(
        F.hash(ascii_lower(F.col("word"))).alias("term"), "doc_id", "position"
    )
    postings.sortWithinPartitions("term").write.parquet(folder)
    return PositionalIndex(
        texts, documents.sparkSession.read.schema(_POSTINGS_SCHEMA).parquet(folder)
    )


def open_index(documents: DataFrame, folder: str) -> PositionalIndex:
    """Load the index that ``build_index`` wrote for these documents, for reuse with other items."""
    texts = deduplicate_by_doc_id(documents.select(doc_id(), sanitize_text()))
    return PositionalIndex(
        texts, documents.sparkSession.read.schema(_POSTINGS_SCHEMA).parquet(folder)
    )


def find_matches(
    index: PositionalIndex, items: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``start``, ``end`` and ``gaps`` for every phrase match.

    Positions are zero-based word offsets and ``end`` is exclusive. ``gaps`` is the number of other
    words inside the match, or 0 for an exact match.
    """
    occurrences, item_phrases = _find_phrase_occurrences(index, items, config)
    matches = skew_join(occurrences, item_phrases, ["phrase"])
    return matches.select("doc_id", "item_id", "start", "end", "gaps").distinct()


def measure_contamination(
    index: PositionalIndex, items: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``n_words``, ``n_hit`` (words inside matches) and sorted ``item_ids`` per ``doc_id``."""
    occurrences, item_phrases = _find_phrase_occurrences(index, items, config)
    spans = F.array_sort(F.collect_set(F.struct("start", "end")))
    hit_counts = occurrences.groupBy("doc_id").agg(
        _count_covered_words(spans).alias("n_hit")
    )
    matches = skew_join(
        occurrences.select("doc_id", "phrase"), item_phrases, ["phrase"]
    )
    matched_items = matches.groupBy("doc_id").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids")
    )
    word_counts = index.postings.groupBy("doc_id").agg(F.count("*").alias("n_words"))
    report = index.texts.select("doc_id")
    for metric_df in (word_counts, hit_counts, matched_items):
        report = report.join(metric_df, "doc_id", "left")
    report = report.fillna(0, ["n_words", "n_hit"])
    return report.withColumn("item_ids", F.coalesce("item_ids", F.array()))


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _find_phrase_occurrences(
    index: PositionalIndex, items: DataFrame, config: SearchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the occurrences of each distinct ``phrase`` and the phrase-to-item mapping."""
    if min(config.window, config.probes) < 1 or config.slop < 0:
        raise ValueError("Window and probes must be positive, and slop not negative")
    item_phrases, word_count = run_with_metrics(
        scratch_table,
        _extract_item_phrases(items, config.window),
        F.sum(F.size("words")),
    )
    maybe_broadcast = partial(
        broadcast_if_few, count=word_count or 0, limit=config.broadcast_words
    )
    phrases = item_phrases.select("phrase", "words").distinct()

    terms = phrases.select("phrase", F.posexplode("words").alias("offset", "word"))
    terms = terms.select("phrase", "offset", F.hash("word").alias("term"))
    term_postings = skew_join(
        index.postings,
        maybe_broadcast(terms.select("term").distinct()),
        ["term"],
        "semi",
    )
    probe_plans = scratch_table(
        _select_rarest_terms(
            terms, term_postings.groupBy("term").count(), config.probes
        )
    )

    probe_terms = probe_plans.select(F.explode("probes.term").alias("term")).distinct()
    postings = skew_join(index.postings, maybe_broadcast(probe_terms), ["term"], "semi")
    candidates = skew_join(
        postings,
        maybe_broadcast(probe_plans.withColumn("term", _get_probe_field(0, "term"))),
        ["term"],
    )
    start = (F.col("position") - _get_probe_field(0, "offset")).alias("start")
    candidates = candidates.select("doc_id", start, "length", "probes")
    for rank in range(1, config.probes):
        candidates = _intersect_postings(candidates, postings, rank, config.slop)

    passages = _extract_passages(
        index.texts, _group_starts_by_document(candidates, config.slop), config.slop
    )
    verify_matches = _verify_proximity_matches if config.slop else _verify_exact_matches
    occurrences = scratch_table(verify_matches(passages, maybe_broadcast(phrases)))
    return occurrences, maybe_broadcast(item_phrases.select("phrase", "item_id"))


def _extract_item_phrases(items: DataFrame, window_size: int) -> DataFrame:
    def build_windows(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - window_size + 1, F.lit(1))
        )
        return F.transform(starts, lambda start: F.slice(words, start, window_size))

    all_windows = bind_once(_tokenize(ascii_lower(sanitize_text())), build_windows)
    item_phrases = items.select("item_id", F.explode(all_windows).alias("words"))
    phrase_hash = F.unhex(F.md5(F.array_join("words", " ")))
    return (
        item_phrases.filter(F.size("words") > 0)
        .distinct()
        .withColumn("phrase", phrase_hash)
    )


def _select_rarest_terms(
    terms: DataFrame, frequencies: DataFrame, num_probes: int
) -> DataFrame:
    """Return each phrase's ``length`` and rarest terms, skipping phrases with an unindexed term."""
    term_counts = skew_join(terms, frequencies, ["term"], "left").fillna(0, ["count"])
    ranked = F.array_sort(F.collect_list(F.struct("count", "offset", "term")))
    probe_plans = term_counts.groupBy("phrase").agg(ranked.alias("ranked"))
    rarest = F.transform(
        F.slice("ranked", 1, num_probes), lambda term: term.dropFields("count")
    )
    matchable_plans = probe_plans.filter(F.col("ranked")[0]["count"] > 0)
    return matchable_plans.select(
        F.size("ranked").alias("length"), rarest.alias("probes")
    ).distinct()


def _get_probe_field(rank: int, field: str) -> Column:
    """Return ``field`` of the probe at ``rank``, reusing the last probe if the phrase has too few."""
    return F.col("probes")[F.least(F.lit(rank), F.size("probes") - 1)][field]


def _intersect_postings(
    candidates: DataFrame, postings: DataFrame, rank: int, slop: int
) -> DataFrame:
    """Keep candidates whose probe term at ``rank`` is within ``slop`` of its expected position."""
    positions = F.explode(
        F.sequence(F.col("position") - slop, F.col("position") + slop)
    )
    expanded_postings = postings.select("doc_id", positions.alias("position"), "term")
    probe_keys = {
        "position": F.col("start") + _get_probe_field(rank, "offset"),
        "term": _get_probe_field(rank, "term"),
    }
    return (
        candidates.withColumns(probe_keys)
        .join(expanded_postings, expanded_postings.columns, "semi")
        .drop(*probe_keys)
    )


def _group_starts_by_document(candidates: DataFrame, slop: int) -> DataFrame:
    """Collect the distinct (start, length) pairs for each document.

    There is at most one entry per word and phrase length, so document length bounds the array size.
    """
    starts = F.explode(F.sequence(F.col("start") - slop, F.col("start"))).alias("start")
    valid_starts = candidates.select("doc_id", starts, "length").filter(
        F.col("start") >= 0
    )
    return valid_starts.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "length")).alias("at")
    )


def _extract_passages(texts: DataFrame, candidates: DataFrame, slop: int) -> DataFrame:
    """Extract the words at each candidate position, re-tokenizing only documents with candidates."""

    def slice_passages(words: Column) -> Column:
        def add_passage(candidate: Column) -> Column:
            return candidate.withField(
                "passage",
                F.slice(words, candidate["start"] + 1, candidate["length"] + slop),
            )

        return F.transform("at", add_passage)

    passages = bind_once(_tokenize(ascii_lower(F.col("text"))), slice_passages)
    return join_texts(candidates, texts).select("doc_id", F.inline(passages))


def _verify_exact_matches(passages: DataFrame, phrases: DataFrame) -> DataFrame:
    complete_passages = passages.filter(F.size("passage") == F.col("length"))
    matches = skew_join(
        complete_passages.withColumnRenamed("passage", "words"), phrases, ["words"]
    )
    return _select_match_spans(matches, F.lit(0))


def _verify_proximity_matches(passages: DataFrame, phrases: DataFrame) -> DataFrame:
    """Greedily match each phrase as a subsequence of the passage, from left to right."""
    keyed_phrases = phrases.withColumns(
        {"opening": F.col("words")[0], "length": F.size("words")}
    )
    keyed_passages = passages.withColumn("opening", F.get("passage", 0))

    def advance_match(state: Column, word: Column) -> Column:
        is_match = (word == F.get("words", state["matched"])).cast("int")
        matched = state["matched"] + is_match
        gaps = state["gaps"] + 1 - is_match
        next_state = F.struct(matched.alias("matched"), gaps.alias("gaps"))
        return F.when(state["matched"] < F.col("length"), next_state).otherwise(state)

    initial_state = F.struct(F.lit(0).alias("matched"), F.lit(0).alias("gaps"))
    candidates = skew_join(keyed_passages, keyed_phrases, ["opening", "length"])
    candidates = candidates.withColumn(
        "read", F.aggregate("passage", initial_state, advance_match)
    )
    return _select_match_spans(
        candidates.filter(F.col("read.matched") == F.col("length")), F.col("read.gaps")
    )


def _select_match_spans(matches: DataFrame, gaps: Column) -> DataFrame:
    end = F.col("start") + F.col("length") + gaps
    return matches.select(
        "doc_id", "phrase", "start", end.alias("end"), gaps.alias("gaps")
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the word positions in the union of ``spans``, which must be sorted."""

    def merge_span(state: Column, span: Column) -> Column:
        max_end = F.greatest(state["reach"], span["end"])
        word_count = (
            state["words"] + max_end - F.greatest(state["reach"], span["start"])
        )
        return F.struct(word_count.alias("words"), max_end.alias("reach"))

    initial_state = F.struct(F.lit(0).alias("words"), F.lit(0).alias("reach"))
    return F.aggregate(spans, initial_state, merge_span)["words"].cast("bigint")
