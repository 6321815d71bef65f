"""Find similarity links between ordered sets, using clusters of similar sets (the ``family`` column).

The cluster assignment affects only performance, never the result.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sidewatch.llm.expressions import bind_once, indices
from sidewatch.llm.set_relations import (
    TILE_LINKS_SCHEMA,
    CLUSTER_PAIRS_SCHEMA,
    answer_tiles,
    probe_lists,
)
from sidewatch.operators.combine import null_safe_join, repartition_for_compute
from sidewatch.storage.scratch import Scratch

# When sizing chunks, this many differences from the pivot count as one additional member.
_DIFFERENCES_PER_MEMBER = 256


def summarize_set_links(
    sets: DataFrame, percent: int, tile_size: int, count_links: bool, scratch: Scratch
) -> DataFrame:
    """Aggregate each set's similarity links without materialising every pair.

    Args:
        sets: ``doc_id``, ``size``, the number of ``copies`` the set represents, its ``n_shared``
            ``shingles`` in ascending frequency order, their ``prefix`` length, its cluster
            (``family``) and its ``centrality`` in that cluster.
        percent: The Jaccard similarity threshold, as a percentage.
        tile_size: The approximate number of sets per chunk, or postings per posting list segment.
        count_links: Whether ``n_links`` must be exact.
        scratch: Storage for intermediate tables.

    Returns:
        Rows of a ``node``, an ``other`` set in its connected component, and a partial ``n_links`` count.
    """
    candidates = _find_candidate_cluster_pairs(
        scratch.store(_build_prefix_index(sets, percent)), tile_size
    )
    pivots = scratch.store(_select_pivots(sets))
    pivot_diffs = scratch.store(
        _diff_against_pivots(sets, pivots, percent, count_links)
    )
    cluster_stats = scratch.store(_compute_cluster_stats(pivot_diffs, tile_size))
    members = scratch.store(_assign_chunks(pivot_diffs, cluster_stats))
    tile_links = _compute_tile_links(
        _build_tiles(candidates, cluster_stats), members, pivots, percent
    )
    return scratch.store(tile_links.union(members.select("core_answer.*").dropna()))


def _select_pivots(sets: DataFrame) -> DataFrame:
    """Select the set with the highest centrality in each cluster as its pivot."""
    pivot_ids = sets.groupBy("family").agg(
        F.max(F.struct("centrality", "doc_id"))["doc_id"].alias("doc_id")
    )
    pivot = F.struct("doc_id", "size", "shingles").alias("pivot")
    return sets.join(pivot_ids.select("doc_id"), "doc_id").select("family", pivot)


def _diff_against_pivots(
    sets: DataFrame, pivots: DataFrame, percent: int, count_links: bool
) -> DataFrame:
    """Encode each set as a diff against its pivot and flag whether it is in its cluster's ``core``.

    Core sets need no pairwise comparison. Two sets that each use at most half of the slack allowed by
    the threshold are guaranteed to be linked, and two sets linked to the pivot are transitively connected.
    """
    diff_columns = {
        "added": F.array_except("shingles", "pivot.shingles"),
        "lacking": F.array_except("pivot.shingles", "shingles"),
    }
    pivot_diffs = null_safe_join(sets, pivots, ["family"]).withColumns(diff_columns)
    n_pivot_shingles, n_missing = (
        F.size(name).cast("long") for name in ("pivot.shingles", "lacking")
    )
    size = F.col("size")
    overlap = n_pivot_shingles - n_missing
    if count_links:
        in_core = (
            2 * (100 * n_missing + percent * (size - overlap))
            <= (100 - percent) * n_pivot_shingles
        )
    else:
        is_linked = 100 * overlap >= percent * (size + F.col("pivot.size") - overlap)
        in_core = is_linked | (F.col("doc_id") == F.col("pivot.doc_id"))
    member = F.struct("doc_id", "size", "copies", "added", "lacking")
    return pivot_diffs.select("family", in_core.alias("core"), member.alias("member"))


def _compute_cluster_stats(members: DataFrame, tile_size: int) -> DataFrame:
    """Compute each cluster's set count, non-core and core chunk counts, core id and core document count."""
    in_core = F.col("core")
    load = (
        1
        + (F.size("member.added") + F.size("member.lacking")) / _DIFFERENCES_PER_MEMBER
    ) / tile_size
    return members.groupBy("family").agg(
        F.count("*").alias("sets"),
        F.ceil(F.sum(F.when(in_core, 0).otherwise(load))).alias("outer_chunks"),
        F.ceil(F.sum(F.when(in_core, load).otherwise(0))).alias("core_chunks"),
        F.min(F.when(in_core, F.col("member.doc_id"))).alias("core_id"),
        F.sum(F.when(in_core, F.col("member.copies"))).alias("core_documents"),
    )


def _assign_chunks(members: DataFrame, cluster_stats: DataFrame) -> DataFrame:
    """Hash each member to a ``chunk``, core chunks last. Links within a core are derived from aggregates."""
    in_core = F.col("core")
    member_hash = F.xxhash64("member.doc_id")
    core_chunk = F.when(
        in_core, F.col("outer_chunks") + F.pmod(member_hash, "core_chunks")
    )
    core_links = F.struct(
        F.col("member.doc_id").alias("node"),
        F.col("core_id").alias("other"),
        (F.col("core_documents") - F.col("member.copies")).alias("n_links"),
    )
    return null_safe_join(members, cluster_stats, ["family"]).select(
        "family",
        core_chunk.otherwise(F.pmod(member_hash, "outer_chunks")).alias("chunk"),
        "member",
        F.when(in_core, core_links).alias("core_answer"),
    )


def _build_prefix_index(sets: DataFrame, percent: int) -> DataFrame:
    """Build an inverted index with one posting per prefix shingle and cluster, keeping the loosest bounds."""
    prefixes = F.posexplode(F.slice("shingles", 1, F.col("prefix"))).alias(
        "position", "shingle"
    )
    max_match_size = F.expr(
        f"(n_shared - position) * {100 + percent} div {percent} - size"
    )
    postings = sets.select("family", "size", "n_shared", prefixes).groupBy(
        "shingle", "family"
    )
    return postings.agg(
        F.min("size").alias("size"), F.max(max_match_size).alias("reach")
    )


def _find_candidate_cluster_pairs(index: DataFrame, tile_size: int) -> DataFrame:
    """Probe each posting list. Long lists are split into segments, and each segment pair is probed separately."""
    list_lengths = index.groupBy("shingle").count().where("count > 1")
    n_segments = F.ceil(F.col("count") / tile_size).cast("int")

    def build_segment_pairs(segment: Column) -> Column:
        return F.transform(
            indices(n_segments), lambda other: F.sort_array(F.array(segment, other))
        )

    pairs = F.explode(
        bind_once(F.pmod(F.hash("family"), n_segments), build_segment_pairs)
    )
    grouped = (
        null_safe_join(index, list_lengths, ["shingle"])
        .withColumn("segments", pairs)
        .groupBy("shingle", "segments")
    )
    posting_lists = grouped.agg(
        F.collect_list(F.struct("size", "reach", "family")).alias("entries")
    )
    return (
        posting_lists.select("entries")
        .mapInArrow(probe_lists, from_arrow_schema(CLUSTER_PAIRS_SCHEMA))
        .distinct()
    )


def _build_tiles(candidates: DataFrame, cluster_stats: DataFrame) -> DataFrame:
    """List the chunk pairs to compare: all between candidate clusters, and all but core-core within a cluster."""
    n_chunks = (F.col("outer_chunks") + F.col("core_chunks")).alias("chunks")
    pairs = candidates.union(
        cluster_stats.where("sets > 1 AND outer_chunks > 0").select("family", "family")
    )
    pairs = null_safe_join(
        pairs,
        cluster_stats.select("family", n_chunks).toDF("right", "right_chunks"),
        ["right"],
    )
    pairs = null_safe_join(
        pairs,
        cluster_stats.select(F.col("family").alias("left"), "outer_chunks", n_chunks),
        ["left"],
    )
    left_chunk = F.expr(
        "explode(sequence(0L, if(left = right, outer_chunks, chunks) - 1))"
    )
    right_chunk = F.expr(
        "explode(sequence(if(left = right, left_chunk, 0L), right_chunks - 1))"
    )
    tile_rows = pairs.withColumn("left_chunk", left_chunk).repartition(
        "left", "left_chunk", "right"
    )
    return tile_rows.select(
        "left", "left_chunk", "right", right_chunk.alias("right_chunk")
    )


def _compute_tile_links(
    tiles: DataFrame, members: DataFrame, pivots: DataFrame, percent: int
) -> DataFrame:
    chunks = members.groupBy("family", "chunk").agg(
        F.collect_list("member").alias("members")
    )
    chunk_sets = F.struct(F.col("pivot.shingles").alias("pivot"), "members")
    chunks = null_safe_join(chunks, pivots, ["family"]).select(
        "family", "chunk", chunk_sets
    )
    joined_df = tiles
    for side in ("left", "right"):
        joined_df = null_safe_join(
            joined_df,
            chunks.toDF(side, f"{side}_chunk", f"{side}_sets"),
            [side, f"{side}_chunk"],
        )
    joined_df = (
        repartition_for_compute(joined_df, *tiles.columns)
        .select("left_sets", "right_sets")
        .toDF("left", "right")
    )
    return joined_df.mapInArrow(
        partial(answer_tiles, percent=percent), from_arrow_schema(TILE_LINKS_SCHEMA)
    )
