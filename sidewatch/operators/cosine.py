"""Exact nearest neighbours of sparse unit vectors, using block matrix multiplication.

A self-join on the feature would emit one row per item pair and shared feature. Instead, items are
hashed into blocks and features into slices. Each task multiplies two blocks within one slice (a
tile), and Spark sums the partial products across slices. Tile size is bounded, and the number of
tiles grows with both the item count and the feature count.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sidewatch.operators.combine import null_safe_join, repartition_for_compute
from sidewatch.operators.ranking import top_k_per_group
from sidewatch.storage.scratch import broadcast_if_small, materialize

BLOCK_ITEMS = 512
SLICE_FEATURES = 4096

# Compare similarities at this many decimals so that ties don't depend on floating-point summation order.
TIE_DECIMALS = 9


def nearest_neighbours(
    vectors: DataFrame,
    k: int,
    block_items: int = BLOCK_ITEMS,
    slice_features: int = SLICE_FEATURES,
) -> DataFrame:
    """Find each item's ``k`` most similar other items, among those that share a feature with it.

    Args:
        vectors: Rows of ``item``, ``feature`` and a positive ``weight``, L2-normalized per item.
            They are read several times, so materialize them if they are expensive to compute.
        k: The number of neighbours per item. Ties are broken by ascending ``neighbour``.
        block_items: The mean number of items in a block.
        slice_features: The mean number of features in a slice.

    Returns:
        ``item``, ``position``, ``neighbour``, ``similarity`` and ``shared_features``.
    """
    # A feature that occurs in only one item contributes to no dot product.
    shared_features = materialize(
        vectors.groupBy("feature").count().filter("count > 1").drop("count")
    )
    items = vectors.select("item").distinct()
    num_blocks = max(math.ceil(items.count() / block_items), 1)
    num_slices = max(math.ceil(shared_features.count() / slice_features), 1)
    item_id = F.row_number().over(
        Window.partitionBy("block").orderBy("item")
    ) * num_blocks + F.col("block")
    item_blocks = items.withColumn(
        "block", F.pmod(F.xxhash64("item"), F.lit(num_blocks))
    )
    item_ids = broadcast_if_small(item_blocks.withColumn("seat", item_id))

    weights = (
        null_safe_join(
            null_safe_join(vectors, shared_features, ["feature"]), item_ids, ["item"]
        )
        .groupBy("feature", "block")
        .agg(F.collect_list(F.struct("seat", "weight")).alias("cells"))
    )
    tile_keys = ("block", "other_block", "slice")
    tiles = null_safe_join(
        weights, weights.toDF("feature", "other_block", "other_cells"), ["feature"]
    )
    tiles = tiles.filter("block <= other_block").withColumn(
        "slice", F.pmod(F.hash("feature"), F.lit(num_slices))
    )
    products = repartition_for_compute(tiles.drop("feature"), *tile_keys).groupBy(
        *tile_keys
    )
    products = products.applyInArrow(
        _make_tile_multiplier(), "seat long, other long, product double, shared long"
    )

    similarities = products.groupBy("seat", "other").agg(
        F.sum("product").alias("similarity"), F.sum("shared").alias("shared_features")
    )
    symmetric_pairs = similarities.select(
        F.stack(F.lit(2), "seat", "other", "other", "seat").alias("seat", "other"),
        "similarity",
        "shared_features",
        F.rint(F.col("similarity") * 10**TIE_DECIMALS).alias("level"),
    )
    rank = F.rank().over(Window.partitionBy("seat").orderBy(F.desc("level")))
    top_pairs = symmetric_pairs.withColumn("rank", rank).filter(F.col("rank") <= k)
    candidates = top_pairs.join(item_ids, "seat").join(
        item_ids.toDF("neighbour", "other_block", "other"), "other"
    )
    neighbours = top_k_per_group(
        candidates, ["item"], [F.desc("level"), "neighbour"], k
    )
    return neighbours.select(
        "item", "position", "neighbour", "similarity", "shared_features"
    )


def _make_tile_multiplier() -> Callable[[pa.Table], pa.Table]:
    """Build the tile UDF. Nested functions are pickled by value, so executors don't need this library."""

    def to_dense_matrix(sparse_rows: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        sparse_rows = sparse_rows.combine_chunks()
        cells = sparse_rows.flatten()
        item_ids, columns = np.unique(cells.field("seat"), return_inverse=True)
        matrix = np.zeros((len(sparse_rows), len(item_ids)))
        matrix[
            np.repeat(np.arange(len(sparse_rows)), sparse_rows.value_lengths()), columns
        ] = cells.field("weight")
        return item_ids, matrix

    def multiply_tile(tile: pa.Table) -> pa.Table:
        (left_ids, left), (right_ids, right) = to_dense_matrix(
            tile["cells"]
        ), to_dense_matrix(tile["other_cells"])
        shared_counts = np.sign(left).T @ np.sign(right)
        rows, columns = np.nonzero(
            np.triu(shared_counts, 1) if left_ids[0] == right_ids[0] else shared_counts
        )
        return pa.table(
            {
                "seat": left_ids[rows],
                "other": right_ids[columns],
                "product": (left.T @ right)[rows, columns],
                "shared": shared_counts[rows, columns].astype(np.int64),
            }
        )

    return multiply_tile
