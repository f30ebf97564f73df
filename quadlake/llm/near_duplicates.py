"""Near-duplicate document clustering with an LSH forest over MinHash signatures.

Each tree sorts the signatures starting from a different offset, and a bucket is a range of
documents with a common prefix (Bawa, Condie and Ganesan, "LSH Forest", 2005). Identical shingle
sets are deduplicated first, and documents with no collision in any root bucket are skipped.

1. Each document is compared with its nearest neighbour (longest common prefixes over all trees)
   and with the representative of its root buckets (the document with the most collisions). This
   connects most of any group, regardless of size, with two comparisons per member.
2. In a root bucket with few members outside its largest group, these minority members are compared
   with all members of other groups.
3. The members of the remaining, dense root buckets are joined on their rarest shingles using prefix
   filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). This
   join finds every link among them, regardless of bucket size.

Documents are compared in blocks, so a candidate is paired with a large group or dense bucket once
per block rather than once per member. Every link is verified on the full shingle sets. By default,
two documents at the threshold share no root bucket with a probability of five in a million.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import sqrt
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadlake.llm import arrays, shingles
from quadlake.llm.corpus import (
    Batches,
    doc_id,
    trigger_spark_cleanup,
    map_batches,
    deduplicate_by_doc_id,
    sanitize_text,
    join_texts,
)
from quadlake.operators.combine import skew_join, union_all
from quadlake.operators.graph import connected_components
from quadlake.session import run_with_metrics, scratch_table


@dataclass(frozen=True)
class LshForestConfig:
    """Settings for linking documents whose Jaccard similarity is at least ``percent`` percent.

    Shingles are ``shingle_words`` words long.
    Each of the ``trees`` is bucketed by ``min_depth`` labels and sorted by ``max_depth`` labels.
    A root bucket is dense if more than ``outsiders`` members are outside its largest group.
    Large root buckets are sorted in runs of about ``run_length`` documents.
    A verification task compares about ``run_length`` documents with a block of about
    ``block_shingles`` shingles. A union-find task processes about ``links_per_task`` links.
    The ``common_shingles`` most frequent shingles in dense buckets are sent to the tasks so they
    can be ordered last. This saves comparisons without affecting the result.
    """

    shingle_words: int = 5
    percent: int = 75
    trees: int = 32
    min_depth: int = 4
    max_depth: int = 20
    outsiders: int = 32
    run_length: int = 256
    block_shingles: int = 100_000
    links_per_task: int = 1_000_000
    common_shingles: int = 1_000_000

    @property
    def labels(self) -> int:
        """The signature length, chosen so that the trees' root prefixes don't overlap."""
        return -(-max(self.trees * self.min_depth, self.max_depth) // 16) * 16


def group_near_duplicates(
    documents: DataFrame, config: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Null, empty and blank texts have no shingles and are never linked. Texts are never truncated,
    and the similarity threshold is inclusive. Null and duplicate ids are handled as in
    ``deduplicate_by_doc_id``.
    """
    spark = documents.sparkSession
    texts = deduplicate_by_doc_id(documents.select(doc_id(), sanitize_text()))
    signatures = scratch_table(
        shingles.compute_minhash_signatures(texts, config.shingle_words, config.labels)
    )
    signature_aggs = (
        F.first(name).alias(name) for name in ("n_shingles", "signature", "sketch")
    )
    by_set = signatures.filter("n_shingles > 0").groupBy("set_id")
    distinct_docs = scratch_table(
        by_set.agg(F.min("doc_id").alias("doc_id"), *signature_aggs)
    )
    candidates = scratch_table(
        join_texts(_find_root_collisions(distinct_docs, config), texts)
    )
    trigger_spark_cleanup(spark)

    neighbours = scratch_table(
        _find_neighbours(_build_tree_entries(candidates, config), config)
    )
    trigger_spark_cleanup(spark)
    singletons = candidates.withColumns(
        {"group": F.col("doc_id"), "block": F.col("doc_id")}
    )
    initial_components = _find_connected_components(
        _verify_candidates(
            _select_closest_pairs(neighbours), singletons, candidates, config
        ),
        config,
    )
    members = scratch_table(
        _add_block_and_profile(
            _assign_groups(candidates.drop("text"), initial_components), config
        )
    )
    trigger_spark_cleanup(spark)

    links = _find_cross_group_links(
        members, candidates.select("doc_id", "text"), config
    )
    groups = _assign_groups(
        distinct_docs,
        _find_connected_components(initial_components.union(links), config),
    )

    component_id = F.coalesce("group", "doc_id")
    return skew_join(
        signatures, groups.select("set_id", "group"), ["set_id"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def _path(tree: Column, depth: Column | int, config: LshForestConfig) -> Column:
    """Return ``depth`` labels of the signature, starting at the offset of ``tree``."""
    start = tree * config.min_depth * shingles.LABEL_BYTES + 1
    return F.substring(
        F.concat("signature", "signature"), start, depth * shingles.LABEL_BYTES
    )


def _find_root_collisions(
    distinct_docs: DataFrame, config: LshForestConfig
) -> DataFrame:
    """Return the documents that share a root bucket, with the shared buckets in ``places``.

    ``typical`` is the total size of those buckets and scores how representative the document is.
    """
    trees = distinct_docs.withColumn(
        "tree", F.explode(F.lit(list(range(config.trees))))
    )
    root = F.xxhash64("tree", _path(F.col("tree"), config.min_depth, config)).alias(
        "root"
    )
    entries = trees.select("doc_id", "tree", root)
    shared_roots = (
        entries.groupBy("root").agg(F.count("*").alias("size")).filter("size > 1")
    )
    by_document = skew_join(entries, shared_roots, ["root"]).groupBy("doc_id")
    buckets = F.collect_list(F.struct("tree", "root", "size")).alias("places")
    collisions = by_document.agg(buckets, F.sum("size").alias("typical"))
    return collisions.join(distinct_docs.drop("set_id"), "doc_id")


def _build_tree_entries(documents: DataFrame, config: LshForestConfig) -> DataFrame:
    entries = documents.select("*", F.inline("places"))
    return entries.withColumn("path", _path(F.col("tree"), config.max_depth, config))


def _assign_sorted_runs(entries: DataFrame, config: LshForestConfig) -> DataFrame:
    """Assign each entry to a ``run``, a contiguous range of its root bucket's sorted paths.

    The last entry of each run is copied into the next, so adjacent entries always share a run.
    """
    sort_cols = ("root", "path", "doc_id")
    is_large = F.col("size") > config.run_length
    small_buckets = entries.filter(~is_large).select(*sort_cols, F.lit(0).alias("run"))
    large_buckets = entries.filter(is_large).select(*sort_cols).orderBy(*sort_cols)
    run_id = F.floor(F.monotonically_increasing_id() / config.run_length)
    large_buckets = scratch_table(large_buckets.withColumn("run", run_id))
    last_entries = large_buckets.groupBy("root", "run").agg(
        F.max(F.struct("path", "doc_id")).alias("last")
    )
    next_run = F.lead("run").over(Window.partitionBy("root").orderBy("run"))
    boundary_entries = last_entries.select(
        "root", "last.*", next_run.alias("run")
    ).filter("run IS NOT NULL")
    return union_all([small_buckets, large_buckets, boundary_entries])


def _find_neighbours(entries: DataFrame, config: LshForestConfig) -> DataFrame:
    """Pair each document with its predecessors in the trees and its buckets' representatives."""
    run_window = Window.partitionBy("root", "run").orderBy("path", "doc_id")
    lag_cols = {
        "other": F.lag("doc_id").over(run_window),
        "before": F.lag("path").over(run_window),
    }
    prefix_lengths = range(
        shingles.LABEL_BYTES, (config.max_depth + 1) * shingles.LABEL_BYTES
    )
    prefix_matches = (
        (F.substring("path", 1, length) == F.substring("before", 1, length)).cast("int")
        for length in prefix_lengths[:: shingles.LABEL_BYTES]
    )
    adjacent_pairs = (
        _assign_sorted_runs(entries, config)
        .withColumns(lag_cols)
        .filter(F.col("other").isNotNull())
        .select(
            F.greatest("doc_id", "other").alias("doc_id"),
            F.least("doc_id", "other").alias("other"),
            reduce(add, prefix_matches).alias("prefix"),
        )
    )
    representative = F.max(F.struct("typical", F.col("doc_id").alias("other"))).alias(
        "centre"
    )
    representative_pairs = skew_join(
        entries, entries.groupBy("root").agg(representative), ["root"]
    )
    representative_pairs = representative_pairs.select("doc_id", "centre.*").filter(
        F.col("doc_id") != F.col("other")
    )
    by_pair = adjacent_pairs.unionByName(
        representative_pairs, allowMissingColumns=True
    ).groupBy("doc_id", "other")
    return by_pair.agg(
        F.sum("prefix").alias("prefix"), F.max("typical").alias("typical")
    )


def _select_closest_pairs(neighbours: DataFrame) -> DataFrame:
    def get_top_neighbour(score_col: str) -> Column:
        return F.max(
            F.when(F.col(score_col).isNotNull(), F.struct(score_col, "other"))
        )["other"]

    top_neighbours = F.array_compact(
        F.array(get_top_neighbour("prefix"), get_top_neighbour("typical"))
    ).alias("chosen")
    pairs = (
        neighbours.groupBy("doc_id")
        .agg(top_neighbours)
        .withColumn("other", F.explode("chosen"))
    )
    ordered_pairs = pairs.select(
        F.least("doc_id", "other"), F.greatest("doc_id", "other")
    )
    return ordered_pairs.toDF("doc_id", "block").distinct()


def _add_block_and_profile(members: DataFrame, config: LshForestConfig) -> DataFrame:
    profile = F.struct("n_shingles", "sketch")
    return _assign_blocks(members, "group", config).withColumn("profile", profile)


def _assign_blocks(
    documents: DataFrame, key: str, config: LshForestConfig
) -> DataFrame:
    n_blocks = F.ceil(F.sum("n_shingles") / config.block_shingles).alias("blocks")
    with_block_counts = skew_join(
        documents, documents.groupBy(key).agg(n_blocks), [key]
    )
    return with_block_counts.withColumn(
        "block", F.xxhash64(key, F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    )


def _build_probe_struct() -> Column:
    return F.struct("doc_id", "group", "profile").alias("probe")


def _find_cross_group_links(
    members: DataFrame, texts: DataFrame, config: LshForestConfig
) -> DataFrame:
    """Find the links between groups that share a root bucket."""
    entries = members.select("doc_id", "group", F.inline("places"))
    largest_group = F.max(F.struct("count", "group"))
    root_stats = (
        entries.groupBy("root", "group")
        .count()
        .groupBy("root")
        .agg(
            largest_group["group"].alias("major"),
            (F.sum("count") - largest_group["count"]).alias("outside"),
        )
    )
    is_dense = F.col("outside") > config.outsiders
    mixed_entries = skew_join(
        entries.drop("group", "tree"), root_stats.filter("outside > 0"), ["root"]
    )
    mixed_entries, n_dense_entries = run_with_metrics(
        scratch_table, mixed_entries, F.count_if(is_dense)
    )
    minority_probes = _find_minority_members(
        mixed_entries.filter(~is_dense), members, config
    )
    links = _verify_candidates(minority_probes, members, texts, config)
    if n_dense_entries:
        dense_docs = scratch_table(
            join_texts(
                _pool_into_blocks(mixed_entries.filter(is_dense), members, config),
                texts,
            )
        )
        prefixes = scratch_table(_extract_prefix_shingles(dense_docs, config))
        links = links.union(
            _verify_candidates(
                _find_prefix_candidates(prefixes), dense_docs, dense_docs, config
            )
        )
    trigger_spark_cleanup(members.sparkSession)
    return links


def _find_minority_members(
    entries: DataFrame, members: DataFrame, config: LshForestConfig
) -> DataFrame:
    """Pair the members outside each root bucket's ``major`` group with its other groups' blocks."""
    member_profiles = members.select("doc_id", "group", "block", "profile")
    root_members = scratch_table(
        entries.select("root", "major", "doc_id").join(member_profiles, "doc_id")
    )
    minority_probes = root_members.filter(F.col("group") != F.col("major")).select(
        "root", _build_probe_struct()
    )
    block_profiles = root_members.groupBy("root", "major", "group", "block").agg(
        F.collect_list("profile").alias("profiles")
    )
    should_compare = (F.col("group") == F.col("major")) | (
        F.col("group") < F.col("probe.group")
    )
    return _filter_by_size_and_sketch(
        skew_join(block_profiles, minority_probes, ["root"]).filter(should_compare),
        config,
    )


def _pool_into_blocks(
    entries: DataFrame, members: DataFrame, config: LshForestConfig
) -> DataFrame:
    """Assign each document in ``entries`` to one ``block``.

    Groups larger than a block get dedicated blocks. Members of smaller groups are pooled by their
    largest root bucket, so a dense bucket of singletons produces few blocks.
    """
    largest_roots = entries.groupBy("doc_id").agg(
        F.max(F.struct("size", "root"))["root"].alias("home")
    )
    is_large = F.col("blocks") > 1
    pool_key = F.xxhash64(
        is_large, F.when(is_large, F.col("group")).otherwise(F.col("home"))
    )
    dense_docs = members.join(largest_roots, "doc_id").select(
        "doc_id",
        "group",
        "n_shingles",
        is_large.alias("is_large"),
        pool_key.alias("pool"),
    )
    return _assign_blocks(dense_docs, "pool", config).drop("pool", "blocks")


def _estimate_shingle_frequencies(
    dense_docs: DataFrame, config: LshForestConfig
) -> arrays.HashTable:
    """Estimate document frequencies of the most common cross-group shingles; others map to 0.

    A block's texts are processed together, so the shingles they share are counted within the task.
    """
    texts = dense_docs.select("block", "group", "text").repartition("block")
    counts = shingles.find_shared_shingles(
        texts.sortWithinPartitions("block"), config.shingle_words
    )
    is_shared = (F.min("first_group") < F.max("last_group")).alias("is_shared")
    totals = counts.groupBy("shingle").agg(F.sum("holders").alias("holders"), is_shared)
    ranked_shingles = totals.filter("is_shared").orderBy(F.desc("holders"), "shingle")
    top_shingles = ranked_shingles.limit(config.common_shingles).toArrow()
    hashes = top_shingles["shingle"].to_numpy().view(np.uint64)
    return arrays.HashTable(hashes, top_shingles["holders"].to_numpy(), 0)


def _extract_prefix_shingles(
    dense_docs: DataFrame, config: LshForestConfig
) -> DataFrame:
    """Return each ``shingle`` that could be the first a document shares with a similar document.

    Under any global shingle order, the overlap of two sets is at most the number of shingles
    remaining in either from their first common shingle on. ``reach`` is the largest set size for
    which that remainder can still meet the threshold.

    Frequent shingles sort last, and a set's suffix never leaves its task. Omitting two suffixes
    misses at most as many shared shingles as the longer one holds, which is too few for a link. The
    prefixes must make up the difference, with shingles that are also in another group's prefixes.
    """
    suffix_percent = config.percent * 8 // 9
    texts = dense_docs.select("doc_id", "group", "text")
    frequencies = _estimate_shingle_frequencies(dense_docs, config)
    prefixes = scratch_table(
        shingles.extract_prefixes(
            texts, config.shingle_words, frequencies, suffix_percent
        )
    )
    is_shared = (F.min("group") < F.max("group")).alias("is_shared")
    shared_shingles = (
        prefixes.groupBy("shingle").agg(is_shared).filter("is_shared").select("shingle")
    )
    n_shared_remaining = (
        F.row_number().over(Window.partitionBy("doc_id").orderBy("rest")).cast("bigint")
    )
    n_remaining = F.col("rest")
    size = F.col("n_shingles")
    max_match_size = (
        F.floor(n_remaining * (100 + config.percent) / config.percent) - size
    )
    return (
        skew_join(prefixes.drop("group"), shared_shingles, ["shingle"])
        .withColumn("shared_rest", n_shared_remaining)
        .join(dense_docs.drop("text"), "doc_id")
        .filter(100 * n_remaining >= config.percent * size)
        .filter(100 * F.col("shared_rest") >= (config.percent - suffix_percent) * size)
        .select(
            "shingle",
            "doc_id",
            "group",
            "is_large",
            "block",
            size,
            max_match_size.alias("reach"),
        )
    )


def _find_prefix_candidates(prefixes: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``block`` pairs that share a prefix shingle and meet both size bounds.

    The inverted index has one row per shingle and block, with the loosest bounds of its documents.
    Each pair of blocks is compared in one direction only, with small groups probing large ones.
    """
    inverted_index = prefixes.groupBy("shingle", "is_large", "block").agg(
        F.min("n_shingles").alias("smallest"),
        F.max("reach").alias("reach"),
        F.when(F.min("group") == F.max("group"), F.min("group")).alias("only_group"),
    )
    block_order = F.struct("is_large", "block")
    probe = F.struct(
        "doc_id", "group", "n_shingles", "reach", block_order.alias("turn")
    ).alias("probe")
    pairs = skew_join(
        prefixes.select("shingle", probe), inverted_index, ["shingle"]
    ).filter(
        (F.col("probe.turn") <= block_order)
        & ~F.col("probe.group").eqNullSafe(F.col("only_group"))
        & (F.col("smallest") <= F.col("probe.reach"))
        & (F.col("probe.n_shingles") <= F.col("reach"))
    )
    return pairs.select("probe.doc_id", "block").distinct()


def _filter_by_size_and_sketch(pairs: DataFrame, config: LshForestConfig) -> DataFrame:
    """Keep the pairs whose ``probe`` matches one of the block's ``profiles`` in size and sketch.

    A true link exceeds the Hamming distance limit on sketches less than once in a million.
    """
    probe_profile = F.col("probe.profile")
    bits = shingles.SKETCH_BITS
    jaccard_distance = 1 - config.percent / 100
    mean = jaccard_distance * bits / 2
    second_moment = jaccard_distance * bits * (bits + 1) / 4
    max_hamming_distance = config.labels * mean + 5.5 * sqrt(
        config.labels * (second_moment - mean**2)
    )

    def is_candidate(profile: Column) -> Column:
        hamming_distances = (
            F.bit_count(probe_profile["sketch"][i].bitwiseXOR(profile["sketch"][i]))
            for i in range(config.labels * bits // 64)
        )
        sizes = probe_profile["n_shingles"], profile["n_shingles"]
        passes_size_filter = 100 * F.least(*sizes) >= config.percent * F.greatest(
            *sizes
        )
        return passes_size_filter & (
            reduce(add, hamming_distances) <= max_hamming_distance
        )

    return pairs.filter(F.exists("profiles", is_candidate)).select(
        "probe.doc_id", "block"
    )


def _verify_candidates(
    probes: DataFrame, blocks: DataFrame, texts: DataFrame, config: LshForestConfig
) -> DataFrame:
    """Link each ``doc_id`` in ``probes`` to every group it is similar to in its ``block``.

    Blocks with many probes are salted and replicated across tasks to keep each task small.
    """
    probes = scratch_table(probes)
    n_salts = F.col("shares")
    salt_counts = probes.groupBy("block").agg(
        F.ceil(F.count("*") / config.run_length).alias("shares")
    )

    def assign_tasks(df: DataFrame, salt: Column, is_probe: bool) -> DataFrame:
        group = (F.lit(None).cast("bigint") if is_probe else F.col("group")).alias(
            "group"
        )
        df = skew_join(df.select("doc_id", "block", group), salt_counts, ["block"])
        df = df.withColumn("n", salt)
        return df.select(F.struct("block", "n"), F.lit(is_probe), "doc_id", "group")

    probe_side = assign_tasks(probes, F.pmod(F.hash("doc_id"), n_salts), True)
    build_side = assign_tasks(
        blocks, F.explode(F.sequence(F.lit(0), n_salts - 1)), False
    )
    task_rows = probe_side.union(build_side).toDF("task", "probe", "doc_id", "group")
    task_rows = skew_join(
        task_rows, texts.select("doc_id", "text").hint("merge"), ["doc_id"]
    )
    sorted_rows = task_rows.repartition("task").sortWithinPartitions("task", "probe")
    return shingles.verify_candidate_links(
        sorted_rows, config.shingle_words, config.percent
    )


def _assign_groups(documents: DataFrame, components: DataFrame) -> DataFrame:
    grouped = documents.join(components.toDF("doc_id", "group"), "doc_id", "left")
    return grouped.withColumn("group", F.coalesce("group", "doc_id"))


def _find_connected_components(links: DataFrame, config: LshForestConfig) -> DataFrame:
    """Compute connected components after reducing each partition's links to star graphs."""
    links, n_links = run_with_metrics(
        scratch_table, links.toDF("one", "other"), F.count("*")
    )
    partitioned_links = links.repartition(n_links // config.links_per_task + 1)
    return connected_components(
        map_batches(partitioned_links, _reduce_to_stars, "node long, lowest long")
    )


def _reduce_to_stars(batches: Batches) -> Batches:
    """Map each node to the smallest node in its component, using hooking and pointer jumping."""
    link_arrays = [
        np.column_stack([column.to_numpy() for column in batch]) for batch in batches
    ]
    nodes, links = np.unique(
        np.vstack([np.zeros((0, 2), np.int64), *link_arrays]), return_inverse=True
    )
    parents = np.arange(len(nodes))
    while len(links := links[links[:, 0] != links[:, 1]]):
        np.minimum.at(parents, links.max(axis=1), links.min(axis=1))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        links = parents[links]
    yield pa.record_batch({"node": nodes, "lowest": nodes[parents]})
