"""Row numbering, top-k and latest-version selection that stay parallel under key skew."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refrainery.execution import checkpoint, get_shuffle_partitions

Order = Sequence[Column | str]
# monotonically_increasing_id stores the row position in the lower 33 bits and the partition ID in the upper bits.
POSITION_BITS = 33


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (default: all). Unlike ``dropna``, this pushes down to the scan."""
    return df.filter(
        reduce(and_, (F.col(name).isNotNull() for name in columns or df.columns))
    )


def add_dense_index(
    df: DataFrame, order: Order, output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive numbers from ``start`` in the given order, without a single-partition window.

    Rows are range-partitioned, then sorted and numbered within each partition. Only the partition sizes are
    collected to the driver, to compute each partition's offset.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = checkpoint(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, POSITION_BITS).cast("int")
    row_counts = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=start,
    )
    offset = F.split(F.lit(",".join(map(str, offsets))), ",").cast("array<bigint>")[
        partition_id
    ]
    return indexed.withColumn(
        output_col, offset + F.col(output_col).bitwiseAND(2**POSITION_BITS - 1)
    )


def top_k(df: DataFrame, order: Order, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the top ``k`` rows per ``by`` group, or of the whole table, with a 1-based rank in ``place``.

    Each task limits its rows to ``k`` per group before the shuffle. Spark does this automatically up to
    a configured ``k``; above that, the groups are salted and limited in two stages.
    """
    spark = df.sparkSession

    def limit_per_group(rows: DataFrame, group_keys: Order) -> DataFrame:
        if len(group_keys) > 1:
            # Spark sorts fastest on the leading key, so that key should distinguish all groups.
            group_keys = [F.xxhash64(*group_keys), *group_keys]
        rank = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
        return rows.withColumn("place", rank).filter(F.col("place") <= k)

    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = limit_per_group(
            df,
            [
                *by,
                F.pmod(F.xxhash64(*df.columns), F.lit(get_shuffle_partitions(spark))),
            ],
        )
    return limit_per_group(df, by)


def get_latest_by_key(
    df: DataFrame, key: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key, the latest by ``version_cols``. Older rows are dropped before the shuffle."""
    return top_k(df, [F.desc(name) for name in version_cols], 1, by=key).drop("place")


def semi_join(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in ``keys``, using null-safe equality."""
    return _filter_by_keys(df, keys, on, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``keys``, using null-safe equality."""
    return _filter_by_keys(df, keys, on, "left_anti")


def _filter_by_keys(
    df: DataFrame, keys: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    join_keys = keys.select(*(F.col(name).alias(f"_key_{name}") for name in on))
    return df.join(
        join_keys, [F.col(name).eqNullSafe(F.col(f"_key_{name}")) for name in on], how
    )


def select_seeds(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Return the rows whose ``column`` matches a value in the single-column table ``labels``."""
    return df.join(labels.toDF("_label"), F.col(column) == F.col("_label"), "left_semi")


def exclude_seeds(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Return the rows whose ``column`` is non-null and not in ``labels``."""
    non_null = df.filter(F.col(column).isNotNull())
    return non_null.join(
        labels.toDF("_label"), F.col(column) == F.col("_label"), "left_anti"
    )


def symmetrize_pairs(pairs: DataFrame, *swaps: tuple[str, str]) -> DataFrame:
    """Emit each row twice in a single pass: once unchanged and once with each column pair in ``swaps`` swapped."""
    swap_map = {
        name: swap[1 - side] for swap in swaps for side, name in enumerate(swap)
    }
    swapped = (F.col(swap_map.get(name, name)).alias(name) for name in pairs.columns)
    return pairs.select(F.inline(F.array(F.struct(*pairs.columns), F.struct(*swapped))))
