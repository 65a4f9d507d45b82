"""Approximate n-gram statistics from mergeable sketches. Tasks shuffle fixed-size summaries instead of n-grams."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrainery.execution import repartition_if_small
from refrainery.functions.text import drop_first, tokenize
from refrainery.operators.ngrams import NGRAM_SIZES, tokenize_and_filter, explode_ngrams
from refrainery.operators.stoplist import StopList
from refrainery.operators.wording import explode_lyrics_by_genre

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14
# Sketches are merged in two stages, so that no single task receives a sketch from every partition.
SKETCHES_PER_MERGE = 1000


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "merge_group", F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE)
    )


def estimate_distinct_ngrams(songs: DataFrame, genres: DataFrame) -> DataFrame:
    """Return an ``estimate`` of the distinct n-gram count per genre and ``n``. A null genre represents all songs."""
    hashes = F.transform(tokenize("lyric"), lambda token: F.xxhash64(token))
    hashed = _with_merge_group(
        explode_lyrics_by_genre(songs, genres, overall=True).select(
            "genre", hashes.alias("hashes")
        )
    )
    token_cols = [f"token{n}" for n in NGRAM_SIZES]
    windows = F.arrays_zip(
        *(
            drop_first("hashes", offset).alias(name)
            for offset, name in enumerate(token_cols)
        )
    )
    ngram_hashes = {
        str(n): F.when(
            F.col(token_cols[n - 1]).isNotNull(), F.xxhash64(*token_cols[:n])
        )
        for n in NGRAM_SIZES
    }
    return (
        hashed.select("genre", "merge_group", F.inline(windows))
        .groupBy("genre", "merge_group")
        .agg(
            *(
                F.hll_sketch_agg(ngram_hash, REGISTER_BITS).alias(n)
                for n, ngram_hash in ngram_hashes.items()
            )
        )
        .unpivot("genre", list(ngram_hashes), "n", "sketch")
        .groupBy("genre", F.col("n").cast("int").alias("n"))
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate"))
        .filter("estimate > 0")
    )


def estimate_frequent_ngrams(
    songs: DataFrame, stop: StopList, inverse_support: int = 5000
) -> DataFrame:
    """Return n-grams whose count ``estimate`` is at least 1 / ``inverse_support`` of the ``total`` for their ``n``.

    A frequent-items sketch never undercounts, and overcounts by at most 3.5 * total / map size, where three quarters
    of the map tracks items. The sketch is sized to keep this error below half of the reporting threshold.
    """
    max_items_tracked = math.ceil(2 * inverse_support * 3.5 * 0.75)
    ngrams = stop.drop_rows(
        explode_ngrams(
            tokenize_and_filter(repartition_if_small(songs.select("lyric")), stop)
        ),
        "words",
    )
    grouped = _with_merge_group(ngrams).groupBy("n", "merge_group")
    partial_sketches = grouped.agg(
        F.expr(f"approx_top_k_accumulate(words, {max_items_tracked}) AS sketch"),
        F.count("*").alias("total"),
    )
    merged = partial_sketches.groupBy("n").agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("total").alias("total"),
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {2 * inverse_support})) AS (words, estimate)"
    return merged.selectExpr("n", top_k_expr, "total").filter(
        F.col("estimate") * inverse_support >= F.col("total")
    )
