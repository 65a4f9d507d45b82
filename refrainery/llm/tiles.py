"""Partition the remaining pairwise comparisons within near-duplicate groups into tiles of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrainery.execution import repartition_full_width
from refrainery.llm.frames import iter_sorted_groups

TileFunction = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]


def node_partition_id(num_partitions: Column) -> Column:
    """Hash ``node`` into [0, ``num_partitions``). Nodes sharing an ID get nearby IDs for other partition counts."""
    return F.shiftright(
        F.shiftrightunsigned(F.xxhash64("node"), 33) * num_partitions, 31
    )


def assign_self_join_tiles(members: DataFrame, rows_per_side: int) -> DataFrame:
    """Replicate ``members`` so that each pair in a group is compared in one ``tile``, unless both are ``settled``.

    Expects the columns ``node``, ``group`` and ``settled``, plus the group counts ``n_settled`` and ``n_loose``.
    Each tile compares its ``left`` rows with its ``right`` rows, about ``rows_per_side`` of each. Rows in diagonal
    tiles are on both sides. Fully settled groups produce no tiles, regardless of size.
    """
    unsettled_partitions, settled_partitions = (
        F.ceil(F.col(name) / rows_per_side) for name in ("n_loose", "n_settled")
    )
    partition_id = F.when(
        F.col("settled"), unsettled_partitions + node_partition_id(settled_partitions)
    ).otherwise(node_partition_id(unsettled_partitions))
    num_replicas = F.when(F.col("settled"), unsettled_partitions).otherwise(
        unsettled_partitions + settled_partitions
    )
    replicated = members.filter("n_loose > 0").withColumn("part", partition_id)
    replicated = replicated.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_replicas - 1))
    )
    return replicated.withColumns(
        {
            "tile": F.xxhash64(
                "group", F.least("part", "other"), F.greatest("part", "other")
            ),
            "left": F.col("part") <= F.col("other"),
            "right": F.col("part") >= F.col("other"),
        }
    ).drop("group", "settled", "n_settled", "n_loose", "part", "other")


def assign_cross_join_tiles(members: DataFrame, rows_per_side: int) -> DataFrame:
    """Replicate ``members`` (node, group, left) so that each ``left``/``right`` pair in a group shares a tile.

    Each ``tile`` has about ``rows_per_side`` rows from each side. Groups with only one side produce no tiles.
    """
    is_left = F.col("left")
    partition_counts = members.groupBy("group").agg(
        F.ceil(F.count_if(is_left) / rows_per_side),
        F.ceil(F.count_if(~is_left) / rows_per_side),
    )
    partition_counts = partition_counts.toDF("group", "lefts", "rights").filter(
        "lefts > 0 AND rights > 0"
    )
    partition_id = node_partition_id(
        F.when(is_left, F.col("lefts")).otherwise(F.col("rights"))
    )
    num_replicas = F.when(is_left, F.col("rights")).otherwise(F.col("lefts"))
    replicated = members.join(partition_counts.hint("rebalance"), "group").withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_replicas - 1))
    )
    tile_id = F.when(is_left, F.xxhash64("group", partition_id, "other")).otherwise(
        F.xxhash64("group", "other", partition_id)
    )
    return replicated.withColumns({"tile": tile_id, "right": ~is_left}).drop(
        "lefts", "rights", "other"
    )


def map_tiles(rows: DataFrame, function: TileFunction, schema: str) -> DataFrame:
    """Call ``function`` on the rows of each ``tile``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile in iter_sorted_groups(batches, "tile"):
            yield from (result for result in function(tile) if result.num_rows)

    return (
        repartition_full_width(rows, "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_partition, schema)
    )
