"""Second-pass LSH bucketing for large families of lyrics that are all rewrites of one text.

These lyrics share much of the original, so MinHash makes most pairs candidates even if none reaches the threshold.
They are distinguished by their *diffs* from the family's consensus (``departures``): the consensus terms each lyric
lacks and the other terms it adds. Two lyrics have the same symmetric difference as their diffs. Lyrics far from
the consensus can therefore be similar only if their diffs are, so the diffs are banded instead.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrainery.execution import checkpoint, repartition_full_width, materialize
from refrainery.functions.sets import pack, unpack

# A lyric is an outlier if any match must share at least this fraction of its diff.
OUTLIER_DISTANCE_RATIO = 0.25
# Bands are sized so that a lyric collides with about this many unrelated lyrics per band. This balances bucketing
# and scoring costs, as scoring a pair shuffles roughly 30 times the bytes of a bucket entry.
RANDOM_COLLISION_RATE = 0.03


def rebucket_outliers(
    members: DataFrame, threshold: float, miss_rate: float, min_size: int
) -> DataFrame:
    """Assign new LSH ``buckets`` to the outliers in ``members`` (song_id, family, terms), and null to other rows.

    Two outliers in a family whose similarity reaches ``threshold`` share a bucket, with a false negative rate of
    ``miss_rate``. A family with at most ``min_size`` outliers gets no buckets.
    """
    # Two lyrics can reach the threshold only if they share this fraction of each one's diff.
    allowed_distance = (1 - threshold) / (1 + threshold) * F.size("terms")
    min_overlap_ratio = (
        (F.col("distance") - allowed_distance)
        / 2
        / F.greatest(F.size("departures"), F.lit(1))
    )
    member_diffs = materialize(
        with_consensus_diffs(members).withColumn("needed_share", min_overlap_ratio)
    )
    outliers = member_diffs.filter(F.col("needed_share") >= OUTLIER_DISTANCE_RATIO)
    term_counts = (
        outliers.select("family", F.explode("departures"))
        .groupBy("family", "col")
        .count()
    )
    overlaps = term_counts.groupBy("family").agg(
        F.expr("sum(double(count) * (count - 1)) / sum(count) AS others")
    )
    families = outliers.groupBy("family").agg(
        F.count("*").alias("size"), F.least(F.min("needed_share"), F.lit(0.49))
    )
    families = (
        families.toDF("family", "size", "least")
        .filter(F.col("size") > min_size)
        .join(overlaps, "family")
    )

    # Jaccard similarity between diffs: the lower bound for a matching pair, and the expected value for a random pair.
    min_sim = F.expr("least / (1 - least)")
    expected_sim = F.expr("greatest(others / (2 * (size - 1) - others), 1e-9)")
    rows_per_band = F.greatest(
        F.log(F.col("size") / RANDOM_COLLISION_RATE) / -F.log(expected_sim), F.lit(1.0)
    )
    num_bands = F.ceil(math.log(miss_rate) / F.log1p(-(min_sim**rows_per_band)))
    lsh_params = families.filter(expected_sim < min_sim**1.5).select(
        "family", "size", rows_per_band.alias("rows"), num_bands.alias("bands")
    )
    lsh_params = checkpoint(lsh_params).filter("bands < size").drop("size")

    with_params = member_diffs.join(lsh_params, "family", "left").fillna(
        0, ["rows", "bands"]
    )
    effective_bands = F.when(
        F.col("needed_share") >= OUTLIER_DISTANCE_RATIO, F.col("bands")
    ).otherwise(0)
    band_keys = F.arrow_udf(_compute_band_keys, "array<bigint>")(
        "departures", "family", effective_bands, "rows"
    )
    return repartition_full_width(with_params, "song_id").select(
        *members.columns, F.when(effective_bands > 0, band_keys).alias("buckets")
    )


def with_consensus_diffs(members: DataFrame) -> DataFrame:
    """Add each member's ``distance`` from its family's consensus, and its non-unique diff terms as ``departures``."""
    family_sizes = checkpoint(members.groupBy("family").agg(F.count("*").alias("size")))
    song_terms = members.select("song_id", "family", F.explode("terms").alias("term"))
    shared_terms = (
        song_terms.groupBy("family", "term")
        .count()
        .filter("count > 1")
        .join(family_sizes, "family")
    )
    shared_terms = materialize(
        shared_terms.selectExpr("family", "term", "2 * count > size AS common")
    )
    consensus = checkpoint(
        shared_terms.filter("common")
        .groupBy("family")
        .agg(F.collect_list("term").alias("consensus"))
    )
    added_terms = song_terms.join(
        shared_terms.filter("NOT common"), ["family", "term"], "left_semi"
    )
    added_by_song = added_terms.groupBy("song_id").agg(
        F.collect_list("term").alias("added")
    )

    joined = members.join(consensus, "family", "left").join(
        added_by_song, "song_id", "left"
    )
    joined = joined.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("consensus", "added")}
    )
    missing_terms = F.array_except("consensus", "terms")
    distance = 2 * F.size(missing_terms) + F.size("terms") - F.size("consensus")
    member_diffs = joined.withColumns(
        {"distance": distance, "departures": F.concat(missing_terms, "added")}
    )
    return member_diffs.drop("consensus", "added")


def _compute_band_keys(
    departures: pa.Array, families: pa.Array, bands: pa.Array, rows: pa.Array
) -> pa.Array:
    """Compute MinHash band keys with per-family LSH parameters. Band lengths vary if ``rows`` is fractional."""
    values, lengths = unpack(departures)
    diffs = np.split(values.astype(np.uint32), np.cumsum(lengths)[:-1])
    band_counts = np.where(lengths > 0, bands.to_numpy(), 0)
    band_keys = [np.zeros(0, np.uint64)]
    coeffs_by_family = {}
    for diff, family, num_bands, rows_per_band in zip(
        diffs, families.to_pylist(), band_counts.tolist(), rows.to_pylist()
    ):
        if not num_bands:
            continue
        if family not in coeffs_by_family:
            rng = np.random.default_rng(family % 2**64)
            shape = (num_bands, math.ceil(rows_per_band))
            row_mask = (
                np.arange(shape[1])
                < np.diff(np.floor(np.arange(num_bands + 1) * rows_per_band))[:, None]
            )
            band_coeffs = (
                rng.integers(0, 2**64, shape, np.uint64) | np.uint64(1)
            ) * row_mask
            coeffs_by_family[family] = (
                rng.integers(0, 2**32, shape, np.uint32) | np.uint32(1),
                band_coeffs,
            )
        hash_coeffs, band_coeffs = coeffs_by_family[family]
        blocks = (
            diff[start : start + 64, None, None] * hash_coeffs
            for start in range(0, len(diff), 64)
        )
        band_keys.append(
            (
                np.minimum.reduce([block.min(axis=0) for block in blocks]) * band_coeffs
            ).sum(axis=1)
        )
    return pack(np.concatenate(band_keys).view(np.int64), band_counts)
