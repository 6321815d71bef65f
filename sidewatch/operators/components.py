"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node picks as its leader the node with the lowest random rank among itself
and its neighbours. This shrinks any graph by a constant factor, so even a long chain takes O(log n)
iterations. Each iteration is one aggregation and two joins, and never collects an adjacency list.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sidewatch.operators.combine import null_safe_join
from sidewatch.storage.scratch import materialize


def build_star_edges(members: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Connect each ``node`` to the smallest node in its group, avoiding all-pairs edges."""
    hubs = members.groupBy(*group_keys).agg(F.min("node").alias("other"))
    return null_safe_join(members, hubs, group_keys).select("node", "other")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each node in the edge list with its connected ``component``.

    Args:
        input_edges: Undirected edges between the non-null columns ``node`` and ``other``.
            Self-loops are ignored.

    Returns:
        A DataFrame of ``node`` and ``component``. Each component is labelled with one of its nodes.
    """
    edges = materialize(
        input_edges.select("node", "other").filter(F.col("node") != F.col("other"))
    )
    leader_history = []
    while not edges.isEmpty():
        leaders = materialize(_elect_leaders(edges, seed=len(leader_history)))
        edges = materialize(_contract_edges(edges, leaders))
        leader_history.append(leaders)

    labels = (leader_history.pop() if leader_history else edges).toDF(
        "node", "component"
    )
    for leaders in reversed(leader_history):
        joined = null_safe_join(
            leaders, labels.toDF("leader", "component"), ["leader"], "left"
        )
        labels = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return materialize(labels)


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours.

    In the first iteration (seed 0), all ranks tie and the smallest node wins, contracting whole stars.
    """

    def random_rank(node_col: str) -> Column:
        rank = F.xxhash64(F.lit(seed), node_col) if seed else F.lit(0)
        return F.struct(rank.alias("lot"), F.col(node_col).alias("holder"))

    candidates = edges.select(
        F.explode(F.array("node", "other")).alias("node"),
        F.least(random_rank("node"), random_rank("other")).alias("lowest"),
    )
    return candidates.groupBy("node").agg(F.min("lowest")["holder"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    with_leaders = null_safe_join(
        null_safe_join(edges, leaders, ["node"]),
        leaders.toDF("other", "other_leader"),
        ["other"],
    )
    leader_cols = ("leader", "other_leader")
    without_self_loops = with_leaders.filter(F.col("leader") != F.col("other_leader"))
    return without_self_loops.select(
        F.least(*leader_cols).alias("node"), F.greatest(*leader_cols).alias("other")
    ).distinct()
