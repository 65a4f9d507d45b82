"""Size-balanced sharding using the largest differencing method (Karmarkar and Karp, 1982).

The algorithm is sequential, so it is applied hierarchically. Blocks of groups are partitioned into bundles in
parallel, and the bundles become the indivisible items of the next level, until all items fit in one block.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrainery.llm.frames import ScratchSpace, join_lookup, unused_column_name
from refrainery.operators.relational import add_dense_index

ITEMS_PER_BLOCK = 32_768
# A block produces about 2 log2(items per shard) bundles per shard, so this minimum ensures each level shrinks.
MIN_ITEMS_PER_SHARD = 64


def balance_shards(
    df: DataFrame, size: Column, group: Column, shards: int = 16, order: str = "doc_id"
) -> DataFrame:
    """Assign each row a ``shard``, balanced by total ``size``, and a consecutive ``slot`` in it, both zero-based.

    Rows with the same ``group`` share a shard, and null is treated as a regular group. A group larger than the
    average shard size gets its own shard. Null or negative sizes count as 0. Slots are ordered by the ``order``
    column; ties and duplicate rows get distinct slots. Empty input gives empty output.
    Other columns are preserved unless an output column has the same name.
    """
    key = F.struct(group.alias("value"))
    with ScratchSpace(df.sparkSession) as scratch:
        row_sizes = df.select(
            key.alias("key"), F.greatest(size.cast("bigint"), F.lit(0)).alias("size")
        )
        group_sizes = scratch.table(
            row_sizes.groupBy("key").agg(F.sum("size").alias("size"))
        )
        joined, lookup_col = join_lookup(
            df, key, scratch.table(_assign_shards(group_sizes, shards, scratch))
        )
        position_col = unused_column_name(joined, "_position")
        shard = F.col(lookup_col)["shard"]
        indexed = add_dense_index(joined, [shard, F.col(order), key], position_col)
    shard_offsets = dict(indexed.groupBy(shard).agg(F.min(position_col)).collect())
    shard_offset = F.lit(
        [shard_offsets.get(shard_id, 0) for shard_id in range(shards)]
    )[shard]
    return indexed.withColumns(
        {"shard": shard, "slot": F.col(position_col) - shard_offset}
    ).drop(lookup_col, position_col)


def _assign_shards(items: DataFrame, shards: int, scratch: ScratchSpace) -> DataFrame:
    """Return (key, shard) assignments for the materialized ``items`` (key, size)."""
    num_blocks = max(
        -(-items.count() // max(ITEMS_PER_BLOCK, MIN_ITEMS_PER_SHARD * shards)), 1
    )
    partition_fn = largest_differencing if num_blocks == 1 else graded_bundles

    def partition_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("size", "descending"), ("draw", "ascending")])
        return block.append_column(
            "part",
            pa.array(partition_fn(block["size"].to_pylist(), shards), pa.int32()),
        )

    bucketed = items.withColumn("draw", F.xxhash64("key")).withColumn(
        "block", F.pmod("draw", F.lit(num_blocks))
    )
    assignments = bucketed.groupBy("block").applyInArrow(
        partition_block, bucketed.withColumn("part", F.lit(None).cast("int")).schema
    )
    if num_blocks == 1:
        return assignments.selectExpr("key", "part AS shard")
    assignments = scratch.table(
        assignments.select("key", "size", F.struct("block", "part").alias("bundle"))
    )
    bundles = scratch.table(
        assignments.groupBy("bundle").agg(F.sum("size")).toDF("key", "size")
    )
    return assignments.join(
        _assign_shards(bundles, shards, scratch).toDF("bundle", "shard"), "bundle"
    ).select("key", "shard")


def graded_bundles(sizes: Sequence[int], shards: int) -> np.ndarray:
    """Return a bundle ID for each of ``sizes``, which must be sorted in descending order.

    Tiers double in length from both ends, and each is partitioned independently. This keeps the largest items in
    singleton bundles and gives the next level bundles of every magnitude to balance the shards with.
    """
    steps = [
        shards * 2**power for power in range((len(sizes) // (2 * shards)).bit_length())
    ]
    boundaries = sorted({0, len(sizes), *steps, *(len(sizes) - step for step in steps)})
    tiers = enumerate(zip(boundaries, boundaries[1:]))
    return np.concatenate(
        [
            tier * shards + largest_differencing(sizes[a:b], shards)
            for tier, (a, b) in tiers
        ]
    )


def largest_differencing(sizes: Sequence[int], shards: int) -> np.ndarray:
    """Return a shard ID for each size using the Karmarkar-Karp heuristic.

    Each item starts as its own partial partition. The two partitions with the largest spread between subset sums
    are merged, pairing the largest subsets with the smallest, until one remains. Subsets are stored as
    (sum, representative item), and empty subsets are omitted.
    """
    heap = [(-size, item, [(size, item)]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    parents = list(range(len(sizes)))
    while len(heap) > 1:
        (_, partition_id, subsets), (_, _, other_subsets) = heapq.heappop(
            heap
        ), heapq.heappop(heap)
        num_empty = shards - len(subsets)
        for i, (total, member) in enumerate(other_subsets[num_empty:], 1):
            subsets[-i] = (subsets[-i][0] + total, subsets[-i][1])
            parents[member] = subsets[-i][1]
        subsets = sorted(subsets + other_subsets[:num_empty], reverse=True)
        min_sum = subsets[-1][0] if len(subsets) == shards else 0
        heapq.heappush(heap, (min_sum - subsets[0][0], partition_id, subsets))
    root = np.array(parents, np.int64)
    while (root[root] != root).any():
        root = root[root]
    return np.unique(root, return_inverse=True)[1]
