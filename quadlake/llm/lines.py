"""Dropping lines that repeat an earlier line of the corpus, exactly or within a few edited words.

Near lines are found by a join of deletion neighbourhoods. A variant of a line has a hole for each
allowed edit: a word was deleted there, or none was. Two lines are within the bound exactly if
they share a variant. As the holes keep their places, all lines of one variant are near each
other, so each is compared with the earliest alone and no pairs are listed. The edit distance of
each such match is then verified on the words.

Two steps that lose no match keep the join small. Equal lines are reduced to the earliest. And if
a line is cut into one segment more than there are edits, a near line has one of them unchanged, so
a line that shares no segment with another needs no variants. Everything is DataFrame code.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadlake.llm.corpus import (
    bind,
    fingerprint,
    free_scratch,
    named,
    one_per_id,
    with_texts,
)
from quadlake.operators.combine import skew_join
from quadlake.session import scratch_table

_PLACE = ["doc_id", "line_no"]
_HOLE = ""
_ODD_SPACING = ("  ", "\t", "\x0b", "\x0c", "\r")
# Segments of long lines are a multiple of this many words, so that most lines need only one cut.
_SEGMENT_STEP = 4


def remove_repeated_lines(
    documents: DataFrame, max_edits: int = 1, min_words: int = 6
) -> DataFrame:
    """``documents`` without the lines of ``repeated_lines``, plus ``n_lines`` and ``n_removed``.

    All other columns stay, unless they have one of these two names. A null text stays null and
    has no lines, and a text whose lines all go becomes empty. Rows without an id or with the same
    id are read as by ``one_per_id``.
    """
    documents = one_per_id(documents.drop("n_lines", "n_removed"))
    repeats = _repeats(documents.select("doc_id", "text"), max_edits, min_words)
    gone = repeats.groupBy("doc_id").agg(
        F.array_sort(F.collect_list("line_no")).alias("n_removed")
    )
    numbers = F.col("n_removed")
    shortened = F.when(numbers.isNull(), F.col("text")).otherwise(
        _without_lines(numbers)
    )
    kept = {name: named(name) for name in documents.columns} | {
        "text": shortened.alias("text")
    }
    return documents.join(gone.hint("shuffle_hash"), "doc_id", "left").select(
        *kept.values(),
        F.coalesce(_parts(F.col("text"), "\n"), F.lit(0))
        .cast("bigint")
        .alias("n_lines"),
        F.coalesce(F.array_size(numbers), F.lit(0)).cast("bigint").alias("n_removed"),
    )


def repeated_lines(
    documents: DataFrame, max_edits: int = 1, min_words: int = 6
) -> DataFrame:
    """Each line that an earlier one makes redundant, whether or not that one stays itself.

    Lines end at ``\\n``, are numbered from 0 and are ordered by ``doc_id``, then ``line_no``. They
    are compared as sequences of words, so spacing doesn't count, and one without words is never
    redundant. Lines of at least ``min_words`` words also match if ``max_edits`` insertions,
    deletions or replacements of a word turn one into the other. A line of ``n`` words, however
    many, has about ``(2 * n) ** max_edits`` variants at most.

    The columns are ``doc_id``, ``line_no``, whether the line is an ``exact`` repeat, and as
    ``earlier`` the place of the first equal line or, if there is none, of the first near one.
    """
    return _repeats(
        one_per_id(documents.select("doc_id", "text")), max_edits, min_words
    )


def _repeats(texts: DataFrame, max_edits: int, min_words: int) -> DataFrame:
    if not 0 <= max_edits < min_words:
        raise ValueError("max_edits must be at least 0 and less than min_words")
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    # A generator keeps the filter below from evening out the spacing a second time.
    lines = lines.select(
        *_PLACE, F.explode(F.array(_evenly_spaced(F.col("line")))).alias("line")
    )
    lines = lines.filter(F.col("line") != "").withColumn(
        "n_words", _parts(F.col("line"), " ")
    )
    segments = F.when(F.col("n_words") >= min_words, _segment_keys(max_edits))
    lines = scratch_table(
        lines.select(
            *_PLACE, fingerprint("line").alias("id"), "n_words", segments.alias("keys")
        )
    )

    first = F.min(F.struct(*_PLACE)).alias("earlier")
    copied = (
        lines.groupBy("id")
        .agg(first, F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    lines = skew_join(lines, scratch_table(copied.drop("copies")), ["id"], "left")
    is_copy = F.coalesce(F.col("earlier") < F.struct(*_PLACE), F.lit(False))
    exact = lines.filter(is_copy).select(*_PLACE, F.lit(True).alias("exact"), "earlier")
    if not max_edits:
        return exact

    suspects = scratch_table(
        _with_words(_sharing_a_segment(lines.filter(~is_copy)), texts)
    )
    free_scratch(texts.sparkSession)
    repeats = scratch_table(exact.unionByName(_near_repeats(suspects, max_edits)))
    free_scratch(texts.sparkSession)
    return repeats


def _evenly_spaced(line: Column) -> Column:
    is_odd = reduce(or_, (line.contains(spacing) for spacing in _ODD_SPACING))
    return F.trim(F.when(is_odd, F.regexp_replace(line, r"\s+", " ")).otherwise(line))


def _parts(text: Column, separator: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(separator))) + 1


def _segment_keys(max_edits: int) -> Column:
    """Hashes of the line's segments, cut to suit itself and each length of a shorter partner.

    The first and last segment hang on the line's ends; edits may have shifted those between.
    """
    line, blank = F.col("line"), F.lit(" ")
    keys = []
    for shorter_by in range(max_edits + 1):
        share = F.floor((F.col("n_words") - shorter_by) / (max_edits + 1)).cast("int")
        width = F.when(
            share > 2 * _SEGMENT_STEP, share - share % _SEGMENT_STEP
        ).otherwise(share)
        segments = [(0, _words_from_end(line, blank, width))]
        for number in range(1, max_edits):
            for shift in range(-max_edits, max_edits + 1):
                up_to_end = _words_from_end(line, blank, (number + 1) * width + shift)
                segments.append((number, _words_from_end(up_to_end, blank, -width)))
        segments.append((max_edits, _words_from_end(line, blank, -width)))
        keys += [F.xxhash64(F.lit(number), segment) for number, segment in segments]
    return F.array_distinct(F.array(*keys))


def _words_from_end(line: Column, blank: Column, count: Column) -> Column:
    """The first ``count`` words, or the last ones if it is negative."""
    return F.call_function("substring_index", line, blank, count)


def _sharing_a_segment(lines: DataFrame) -> DataFrame:
    """Per document, the lines that share a segment, and whether with a longer line."""
    segments = lines.select(*_PLACE, "n_words", F.explode("keys").alias("key"))
    groups = segments.groupBy("key").agg(
        F.count("*").alias("n"), F.max("n_words").alias("most")
    )
    sharing = skew_join(segments, groups.filter("n > 1"), ["key"])
    has_longer = F.bool_or(F.col("most") > F.col("n_words")).alias("has_longer")
    wanted = sharing.groupBy(*_PLACE).agg(has_longer)
    listed = F.collect_list(F.struct("line_no", "has_longer"))
    return wanted.groupBy("doc_id").agg(listed.alias("wanted"))


def _with_words(wanted: DataFrame, texts: DataFrame) -> DataFrame:
    def pick(lines: Column) -> Column:
        return F.transform(
            "wanted", lambda one: one.withField("line", lines[one["line_no"]])
        )

    picked = F.inline(bind(F.split("text", "\n"), pick))
    lines = with_texts(wanted, texts).select("doc_id", picked)
    return lines.withColumn("line", _evenly_spaced(F.col("line")))


def _near_repeats(suspects: DataFrame, max_edits: int) -> DataFrame:
    variants = scratch_table(_variants(suspects, max_edits))
    shared = variants.groupBy("variant").count().filter("count > 1").drop("count")
    members = scratch_table(skew_join(variants, shared, ["variant"]))
    earliest = members.groupBy("variant").agg(F.min(F.struct(*_PLACE)).alias("earlier"))
    matches = skew_join(members, earliest, ["variant"]).filter(
        F.col("earlier") < F.struct(*_PLACE)
    )
    matches = matches.select(*_PLACE, "earlier").distinct().join(suspects, _PLACE)
    others = suspects.select(
        F.struct(*_PLACE).alias("earlier"), F.col("line").alias("other")
    )
    both = F.struct(
        F.split("line", " ").alias("left"), F.split("other", " ").alias("right")
    )
    is_near = bind(both, lambda pair: _within(pair, max_edits))
    verified = skew_join(matches, others, ["earlier"]).filter(is_near)
    first = F.min("earlier").alias("earlier")
    return verified.groupBy(*_PLACE).agg(F.lit(False).alias("exact"), first)


def _variants(suspects: DataFrame, max_edits: int) -> DataFrame:
    """The hash of every ``variant`` of each line.

    The last hole isn't cut but computed. A variant's hash is made of a running hash of the words
    before the hole and one of those after it, so a line costs no more than its length.
    """
    lines = suspects.repartition(*_PLACE).select(
        *_PLACE,
        "has_longer",
        F.split("line", " ").alias("words"),
        F.lit(0).alias("form"),
    )
    for _ in range(max_edits - 1):
        holed = F.posexplode(_with_one_hole(F.col("words"))).alias("hole", "holed")
        lines = lines.select(*_PLACE, "form", holed).select(
            *_PLACE,
            F.lit(True).alias("has_longer"),
            F.col("holed").alias("words"),
            F.xxhash64("form", "hole").alias("form"),
        )
    closed = F.posexplode(F.array_append("words", "\n")).alias("at", "word")
    lines = lines.withColumn("size", F.size("words"))
    words = lines.select(*_PLACE, "form", "has_longer", "size", closed).withColumns(
        {
            "from_start": F.xxhash64("word", "at"),
            "from_end": F.xxhash64("word", F.col("at") - F.col("size") - 1),
        }
    )
    line = Window.partitionBy(*_PLACE, "form").orderBy("at")
    so_far = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.bit_xor("from_start").over(so_far).bitwiseXOR(F.col("from_start"))
    after = (
        F.bit_xor("from_end").over(whole).bitwiseXOR(F.bit_xor("from_end").over(so_far))
    )
    words = words.withColumn("around", before.bitwiseXOR(after))
    word_deleted = F.when(F.col("at") < F.col("size"), F.col("around"))
    none_deleted = F.when(
        F.col("has_longer"), F.col("around").bitwiseXOR(F.col("from_end"))
    )
    variant = F.explode(F.array(word_deleted, none_deleted)).alias("variant")
    return words.select(*_PLACE, variant).filter(F.col("variant").isNotNull())


def _with_one_hole(words: Column) -> Column:
    """The word list with a hole before each word, in place of each word, and at the end."""

    def holed(choice: Column) -> Column:
        before = F.shiftright(choice, 1)
        skipped = F.shiftright(choice + 1, 1)
        after = F.slice(words, skipped + 1, F.size(words))
        return F.concat(F.slice(words, 1, before), F.array(F.lit(_HOLE)), after)

    return F.transform(F.sequence(F.lit(0), 2 * F.size(words)), holed)


def _within(pair: Column, edits: int) -> Column:
    """Whether the word lists ``left`` and ``right`` are at most ``edits`` apart.

    The first difference has to be a replacement, a deletion or an insertion; each is tried.
    """
    left, right = pair["left"], pair["right"]
    if not edits:
        return left == right

    def try_edits(differs_at: Column) -> Column:
        rests = [
            F.struct(
                F.slice(left, differs_at + off_left, F.size(left)).alias("left"),
                F.slice(right, differs_at + off_right, F.size(right)).alias("right"),
            )
            for off_left, off_right in ((1, 1), (1, 0), (0, 1))
        ]
        return F.exists(F.array(*rests), lambda rest: _within(rest, edits - 1))

    agreement = F.zip_with(left, right, lambda one, other: one.eqNullSafe(other))
    first_difference = F.array_position(agreement, False)
    return F.when(left == right, True).otherwise(bind(first_difference, try_edits))


def _without_lines(numbers: Column) -> Column:
    def keep(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers)
        return F.array_join(F.transform(kept, lambda number: lines[number]), "\n")

    return bind(F.split("text", "\n"), keep)
