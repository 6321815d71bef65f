"""Mix sources to target weights using hierarchical budget allocation.

A token budget is allocated top-down over a tree of domains, languages and sources. Each node splits
its budget among its children by weight. Budget that exceeds a child's capacity is redistributed to
its siblings, and only what exceeds the whole node's capacity goes to the node's own siblings. Each
source then fills its budget with a prefix of its documents, in a new random order for each epoch.

The tree is a DataFrame, so it scales to any number of sources. The text column is never shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sidewatch.llm.corpus import deduplicate_by_doc_id, text_or_empty
from sidewatch.llm.expressions import indices, lookup_or_default, split_on_whitespace
from sidewatch.operators.combine import null_safe_join
from sidewatch.operators.sequences import Sequences, running_sum
from sidewatch.storage.scratch import Scratch, broadcast_if_small, stored

MIX_LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class MixConfig:
    """Weights and token budget for a data mix.

    Attributes:
        domains: Mapping from source to domain. Unmapped and null sources default to ``other``.
        weights: For ``domain``, ``lang`` and ``source``, the weight of each value relative to its
            siblings. Null and unlisted values default to 1. A weight of 0 excludes the branch.
        total_tokens: Token budget. Defaults to ``corpus_share`` times the corpus token count.
        max_epochs: Maximum number of times a document may be used.
        seed: Random seed for the document order in each epoch.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        if not set(self.weights) <= set(MIX_LEVELS):
            raise ValueError(f"Weights can be given for {', '.join(MIX_LEVELS)} only.")
        if self.max_epochs < 1 or min(self.total_tokens or 0, self.corpus_share) < 0:
            raise ValueError(
                "A mix needs at least one epoch and a budget that is not negative."
            )


def mix_sources(
    docs: DataFrame, config: MixConfig, tokens: Column | None = None
) -> DataFrame:
    """Sample documents so that domains, languages and sources meet their token budgets.

    Documents are never truncated, so a source may exceed its budget by less than one document. If the
    corpus can't fill the budget, all of it is used ``max_epochs`` times. A null language or source
    forms its own group. A document without tokens, such as a null text, is never selected. Rows with
    a null id are dropped and the rest are deduplicated by id. Ties in an epoch's order are broken by id.

    Args:
        docs: DataFrame with ``doc_id``, ``lang``, ``source`` and ``text``; other columns are ignored.
        config: Mix weights and token budget.
        tokens: Expression for a document's token count; defaults to its word count.

    Returns:
        One row per selected document and epoch: ``doc_id``, ``epoch`` (zero-based), ``domain``,
        ``lang``, ``source``, ``n_tokens``, and the ``budget`` of its source in that language.
    """
    lang, source = (F.col(name).cast("string") for name in ("lang", "source"))
    doc_sizes = docs.select(
        "doc_id",
        lookup_or_default(config.domains, source, "other").alias("domain"),
        lang,
        source,
        (F.size(split_on_whitespace(text_or_empty())) if tokens is None else tokens)
        .cast("long")
        .alias("n_tokens"),
    )
    with Scratch(docs.sparkSession, "mixing") as scratch:
        doc_sizes = deduplicate_by_doc_id(scratch.store(doc_sizes)).filter(
            "n_tokens > 0"
        )
        leaf_totals = doc_sizes.groupBy(*MIX_LEVELS).agg(
            F.sum("n_tokens").alias("stock"), F.count("*").alias("n_docs")
        )
        leaves = broadcast_if_small(
            _compute_leaf_budgets(scratch.store(leaf_totals), config, scratch)
        )
        return stored(
            _select_prefixes(
                null_safe_join(doc_sizes, leaves, MIX_LEVELS), config.seed, scratch
            ),
            "mix",
        )


def _compute_leaf_budgets(
    leaves: DataFrame, config: MixConfig, scratch: Scratch
) -> DataFrame:
    """Return the leaves with positive weight, each with its ``budget`` rounded to whole tokens."""
    total_budget = config.total_tokens
    if total_budget is None:
        total_budget = (
            config.corpus_share * leaves.agg(F.zeroifnull(F.sum("stock"))).first()[0]
        )
    weights = {
        level: lookup_or_default(config.weights.get(level, {}), F.col(level), 1.0)
        for level in MIX_LEVELS
    }
    leaves = leaves.filter(F.least(*weights.values()) > 0).withColumn(
        "root", F.lit(True)
    )

    keys, nodes = ["root"], None
    for level, weight in weights.items():
        capacity = (F.sum("stock") * config.max_epochs).alias("capacity")
        children = (
            leaves.groupBy(*keys, level).agg(capacity).withColumn("weight", weight)
        )
        children = (
            null_safe_join(children, nodes, keys)
            if nodes
            else children.withColumn("budget", F.lit(total_budget))
        )
        nodes = scratch.store(_allocate_budget(scratch.store(children), keys, level))
        keys.append(level)
    return null_safe_join(leaves, nodes, keys).withColumn(
        "budget", F.round("budget").cast("long")
    )


def _allocate_budget(
    children: DataFrame, parent_keys: Sequence[str], level: str
) -> DataFrame:
    """Split each parent's ``budget`` by weight, capping each child at its capacity (water-filling).

    Children saturate in ascending order of capacity per weight. Assuming all earlier children are saturated,
    each child gives a candidate rate of remaining budget over remaining weight. The actual rate is the maximum.
    """
    budget = F.col("budget")
    capacity = F.col("capacity")
    weight = F.col("weight")
    sorted_children = Sequences.of(
        children.withColumn("lasts", capacity / weight), parent_keys, ["lasts", level]
    )
    sums = sorted_children.scan(
        capacity_so_far=running_sum(capacity), weight_so_far=running_sum(weight)
    ).rows
    sums = null_safe_join(
        sums,
        children.groupBy(*parent_keys).agg(F.sum(weight).alias("all_weight")),
        parent_keys,
    )
    remaining_budget = budget - F.col("capacity_so_far") + capacity
    remaining_weight = (
        F.greatest(F.col("all_weight") - F.col("weight_so_far"), F.lit(0)) + weight
    )
    rates = sums.groupBy(*parent_keys).agg(
        F.max(remaining_budget / remaining_weight).alias("rate")
    )
    child_budget = F.least(capacity, weight * F.col("rate")).alias("budget")
    return null_safe_join(children, rates, parent_keys).select(
        *parent_keys, level, child_budget
    )


def _select_prefixes(docs: DataFrame, seed: int, scratch: Scratch) -> DataFrame:
    """Select all full epochs, then documents from a partial epoch until the leaf's budget is met.

    The partial epoch's order is split into about sqrt(n_docs) buckets. Running sums are computed
    across buckets and within each bucket, so a large source is never processed by a single task.
    """
    docs = docs.withColumn("full_epochs", F.expr("budget div stock"))
    docs = docs.withColumn("lot", F.xxhash64(F.lit(seed), "full_epochs", "doc_id"))
    docs = scratch.store(
        docs.withColumn("slice", F.floor(F.col("lot") / 2.0**64 * F.sqrt("n_docs")))
    )

    def sum_preceding_tokens(partition_cols: Sequence[str], *order_cols: str) -> Column:
        return F.sum("n_tokens").over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        ) - F.col("n_tokens")

    bucket_keys = [*MIX_LEVELS, "slice"]
    bucket_totals = docs.groupBy(*bucket_keys).agg(F.sum("n_tokens").alias("n_tokens"))
    offsets = bucket_totals.select(
        *bucket_keys, sum_preceding_tokens(MIX_LEVELS, "slice").alias("offset")
    )
    doc_offset = F.col("offset") + sum_preceding_tokens(bucket_keys, "lot", "doc_id")
    n_epochs = F.col("full_epochs") + (
        doc_offset < F.col("budget") % F.col("stock")
    ).cast("int")
    doc_epochs = null_safe_join(
        docs, broadcast_if_small(offsets), bucket_keys
    ).withColumn("uses", n_epochs.cast("int"))
    epoch = F.explode(indices(F.col("uses"))).alias("epoch")
    return doc_epochs.select("doc_id", epoch, *MIX_LEVELS, "n_tokens", "budget")
