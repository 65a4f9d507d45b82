"""Agreement metrics for two scoring methods applied to the same items."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrainery.execution import checkpoint
from refrainery.operators.relational import add_dense_index, top_k


def rank_correlation(
    df: DataFrame, score_cols: tuple[str, str], by: Sequence[str]
) -> DataFrame:
    """Compute the ``spearman`` correlation of two score columns per group; null if either is constant.

    Ties get their average rank. Ranks come from a range-partitioned sort, so one group may span the whole table.
    Ranks do not restart for each group, which does not affect the correlation.
    """
    ranked = df.select(*by, *score_cols, F.xxhash64(*df.columns).alias("_row"))
    for score_col in score_cols:
        indexed = add_dense_index(ranked, [*by, score_col, "_row"], "_position")
        midrank = (F.min("_position") + F.max("_position")) / 2
        mean_ranks = checkpoint(
            indexed.groupBy(*by, score_col).agg(midrank.alias("_mean"))
        )
        ranked = (
            indexed.join(mean_ranks, [*by, score_col])
            .withColumn(score_col, F.col("_mean"))
            .drop("_position", "_mean")
        )
    has_variance = (
        F.least(*(F.max(score_col) - F.min(score_col) for score_col in score_cols)) > 0
    )
    spearman = F.try_divide(
        F.covar_pop(*score_cols),
        F.stddev_pop(score_cols[0]) * F.stddev_pop(score_cols[1]),
    )
    return ranked.groupBy(*by).agg(F.when(has_variance, spearman).alias("spearman"))


def top_k_overlap(
    left: DataFrame,
    right: DataFrame,
    item_cols: Sequence[str],
    k: int,
    by: Sequence[str],
) -> DataFrame:
    """Count the items in the top ``k`` by ``score`` of both DataFrames, as ``top_overlap`` per group.

    Ties are broken by ``item_cols``. Groups with no overlap are omitted.
    """
    left_top, right_top = (
        top_k(df, [F.desc("score"), *item_cols], k, by).select(*by, *item_cols)
        for df in (left, right)
    )
    return (
        left_top.intersect(right_top)
        .groupBy(*by)
        .agg(F.count("*").cast("int").alias("top_overlap"))
    )
