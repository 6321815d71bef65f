"""Exact Jaccard self-join of word shingles that exploits the relations between sets.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join"
(VLDB 2017), whose two ideas are to skip whole blocks of a posting list by position, and to derive a
set's results from those of a very similar set. The steps:

1. Prune sets that share too few shingles with any other set, and deduplicate identical sets.
2. Sort each set's shingles by ascending frequency. Keep one representative per group of equivalent
   sets, which have the same size and differ only in shingles unique to them (e.g. filled-in forms).
3. Cluster similar sets into families, and store each member as a delta from the family's pivot.
4. Build an inverted index of prefixes by family, so that thousands of near-duplicates share one
   entry, and probe the posting lists with block skipping.
5. For each candidate pair of families, derive the members' overlaps from the pivots', in tiles of
   bounded size. Members so close to the pivot that they must all be linked are only counted.

No step materializes document pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sidewatch.llm.corpus import deduplicate_by_doc_id, select_texts
from sidewatch.llm.expressions import total
from sidewatch.llm.set_families import summarize_set_links
from sidewatch.llm.shingles import build_shingle_sets, find_candidate_ids
from sidewatch.llm.words import limit_arrow_batch_bytes
from sidewatch.operators.combine import null_safe_join
from sidewatch.operators.components import connected_components
from sidewatch.storage.scratch import Scratch, stored


def jaccard_join(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    tile_side: int = 512,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    A shingle is ``words`` consecutive words, split on ASCII whitespace with A to Z lowercased, and
    is compared by a 64-bit hash. A shorter text is one shingle. A null or blank text has no shingles
    and no links. The threshold is inclusive. Rows with a null id are dropped, and duplicate ids are
    resolved by keeping the greatest text.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``; other columns are ignored.
        words: Number of words per shingle.
        percent: Similarity threshold, from 1 to 100.
        tile_side: Approximate number of family members, or posting list entries, per block.
        count_links: If false, ``n_links`` is omitted. The components are the same, but sets that are
            linked to the same pivot need not be compared, which is far cheaper for a large family.

    Returns:
        One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
        connected component) and ``n_links`` (the number of other documents it is linked to).
    """
    docs = deduplicate_by_doc_id(select_texts(docs))
    with Scratch(docs.sparkSession, "jaccard") as scratch, limit_arrow_batch_bytes(
        docs.sparkSession
    ):
        sets = scratch.store(
            build_shingle_sets(
                docs, scratch.store(find_candidate_ids(docs, words, percent)), words
            )
        )
        candidate_sets = sets.filter(F.col("fingerprint").isNotNull())
        dedup_aggs = (F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        canonical_docs = scratch.store(
            candidate_sets.groupBy("fingerprint").agg(*dedup_aggs)
        )
        sorted_sets = scratch.store(
            _order_by_rarity(candidate_sets, canonical_docs, percent, scratch)
        )
        set_groups = scratch.store(
            sorted_sets.groupBy("outline").agg(
                F.min("doc_id").alias("node"), F.sum("copies").alias("documents")
            )
        )
        representative_ids = set_groups.select(
            F.col("node").alias("doc_id"), F.col("documents").alias("copies")
        )
        representatives = scratch.store(
            sorted_sets.drop("copies").join(representative_ids, "doc_id")
        )

        links = summarize_set_links(
            representatives, percent, tile_side, count_links, scratch
        )
        result = _expand_to_documents(
            sets,
            canonical_docs,
            _aggregate_links_per_set(sorted_sets, set_groups, links, percent),
        )
        return stored(result if count_links else result.drop("n_links"), "links")


def _order_by_rarity(
    sets: DataFrame, canonical_docs: DataFrame, percent: int, scratch: Scratch
) -> DataFrame:
    """Return each distinct set with its shared ``shingles``, rarest first, and its ``family`` key.

    Shingles unique to one set would sort first and can never match, so they only count toward ``size``.
    """
    distinct_sets = scratch.store(
        sets.drop("fingerprint").join(canonical_docs.drop("fingerprint"), "doc_id")
    )
    postings = distinct_sets.select("doc_id", F.explode("shingles").alias("shingle"))
    frequencies = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    ranked = F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias(
        "ranked"
    )
    shared_shingles = (
        null_safe_join(postings, frequencies, ["shingle"]).groupBy("doc_id").agg(ranked)
    )

    ranked, size = F.col("ranked"), F.col("size")
    prefix_length = (F.size(ranked) - F.ceil(percent * size / 100) + 1).cast("int")
    eligible_sets = shared_shingles.join(
        distinct_sets.drop("shingles"), "doc_id"
    ).filter(prefix_length > 0)
    return eligible_sets.select(
        "doc_id",
        "size",
        "copies",
        ranked["shingle"].alias("shingles"),
        prefix_length.alias("prefix"),
        F.xxhash64("size", ranked["shingle"]).alias("outline"),
        F.size(ranked).cast("long").alias("n_shared"),
        _cluster_key(ranked, ranked[prefix_length - 1]["holders"]).alias("family"),
        (total(ranked["holders"]) / size).alias("centrality"),
    )


def _cluster_key(ranked: Column, reference_frequency: Column) -> Column:
    """Return the smallest shingle whose frequency is within a factor of two of the last prefix shingle's.

    This excludes a near-duplicate's own edits, which are rarer, and boilerplate, which is more common.
    """

    def has_similar_frequency(entry: Column) -> Column:
        return entry["holders"].between(
            reference_frequency / 2, reference_frequency * 2
        )

    return F.array_min(F.filter(ranked, has_similar_frequency)["shingle"])


def _aggregate_links_per_set(
    sorted_sets: DataFrame, set_groups: DataFrame, links: DataFrame, percent: int
) -> DataFrame:
    """Compute the component id and link count of each distinct set.

    Equivalent sets have the same links to other sets. Within a group, either all pairs are linked or none are.
    """
    components = connected_components(links)
    min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
    counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    group_links = set_groups.join(
        null_safe_join(components, min_ids, ["component"]).join(counts, "node"),
        "node",
        "left",
    )

    is_linked_in_group = 100 * F.col("n_shared") >= percent * (
        2 * F.col("size") - F.col("n_shared")
    )
    n_links_in_group = F.when(
        is_linked_in_group, F.col("documents") - F.col("copies")
    ).otherwise(0)
    return null_safe_join(sorted_sets, group_links, ["outline"]).select(
        F.col("doc_id").alias("original"),
        F.coalesce("smallest", F.when(is_linked_in_group, F.col("node"))).alias(
            "component_id"
        ),
        (F.zeroifnull("n_links") + n_links_in_group).alias("n_links"),
    )


def _expand_to_documents(
    sets: DataFrame, canonical_docs: DataFrame, set_links: DataFrame
) -> DataFrame:
    """Join each distinct set's component id and link count back to all documents with that set."""
    fingerprint_links = canonical_docs.withColumnRenamed("doc_id", "original").join(
        set_links, "original", "left"
    )
    columns = ("doc_id", F.col("size").alias("n_shingles"))
    has_fingerprint = F.col("fingerprint").isNotNull()
    candidate_docs = null_safe_join(
        sets.filter(has_fingerprint), fingerprint_links, ["fingerprint"]
    ).select(
        *columns,
        F.coalesce("component_id", "original").alias("component_id"),
        (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
    )
    return candidate_docs.union(
        sets.filter(~has_fingerprint).select(*columns, "doc_id", F.lit(0))
    )
