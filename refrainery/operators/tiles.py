"""All-pairs comparisons partitioned into tiles of bounded size, for groups too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from refrainery.execution import repartition_full_width
from refrainery.functions.sets import iter_chunks

TILE_SIDE = 2048

# Takes the left rows in small chunks and the right rows as one table, and yields result rows.
Comparison = Callable[[Iterable[pa.Table], pa.Table], Iterable[pa.Table]]


def compare_in_tiles(
    left: DataFrame,
    right: DataFrame,
    sizes: tuple[Column, Column],
    compare: Comparison,
    schema: StructType,
    by: Sequence[str] = (),
    key: str = "song_id",
    block_size: int | None = None,
) -> DataFrame:
    """Run ``compare`` on pairs of blocks, so that each left-right row pair in a group is compared exactly once.

    Rows are hash-partitioned into blocks by ``key``, and ``sizes`` holds the group's left and right row counts.
    Blocks are shuffled rather than row pairs; ``compare`` determines each tile's output.
    """
    tile_keys = [*by, "_left_block", "_right_block"]
    num_left_blocks, num_right_blocks = (
        F.greatest(F.ceil(size / (block_size or TILE_SIDE)), F.lit(1)) for size in sizes
    )
    empty_table = to_arrow_schema(schema).empty_table()

    def assign_tiles(
        df: DataFrame,
        block_col: str,
        num_blocks: Column,
        other_block_col: str,
        num_other_blocks: Column,
    ) -> DataFrame:
        with_block = df.withColumn(block_col, F.pmod(F.xxhash64(key), num_blocks))
        replicated = with_block.withColumn(
            other_block_col, F.explode(F.sequence(F.lit(0), num_other_blocks - 1))
        )
        # toDF assigns new attribute IDs, avoiding ambiguous columns when both sides are the same DataFrame.
        return repartition_full_width(replicated.toDF(*replicated.columns), *tile_keys)

    def compare_tile(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        results = (
            compare(iter_chunks(left_block), right_block)
            if left_block.num_rows and right_block.num_rows
            else []
        )
        return pa.concat_tables(
            [empty_table, *(result.cast(empty_table.schema) for result in results)]
        )

    left_grouped = assign_tiles(
        left, "_left_block", num_left_blocks, "_right_block", num_right_blocks
    ).groupBy(*tile_keys)
    right_grouped = assign_tiles(
        right, "_right_block", num_right_blocks, "_left_block", num_left_blocks
    ).groupBy(*tile_keys)
    return left_grouped.cogroup(right_grouped).applyInArrow(compare_tile, schema)
