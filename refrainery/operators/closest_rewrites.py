"""Approximate nearest-neighbor search within a family of rewrites, without scoring all pairs.

Two rewrites are similar if both are near the family's consensus, or if they differ from it in the same way. Each
lyric is therefore compared with the members nearest the consensus, and then, in rounds, with representatives of
the MinHash buckets of its diffs (``departures``). Its score threshold rises as matches are found: weaker pairs are
pruned as they are scored, and a lyric whose matches cannot improve is no longer queried. The search stops when it
reaches the target recall on an exhaustively searched sample.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrainery.execution import checkpoint, repartition_full_width, materialize
from refrainery.functions.minhash import band_keys
from refrainery.operators.relational import top_k
from refrainery.operators.rewrites import with_consensus_diffs

log = logging.getLogger(__name__)

CENTRAL_MEMBERS = 64
EXTRA_REPRESENTATIVES = 3
# Short bands suit small or loosely related families; long bands suit large families or those with subclusters.
BAND_LENGTHS = (1, 2, 3, 5, 10, 30)
BANDS_PER_ROUND = (8, 16, 32, 64)
AUDIT_SIZE = 200
MIN_RECALL = 0.98

# Takes (queries, candidates), scores all pairs within each family, and returns at least each query's top matches.
ExhaustiveSearch = Callable[[DataFrame, DataFrame], DataFrame]


def find_closest_rewrites(
    members: DataFrame,
    k: int,
    threshold: float,
    two_sided: bool,
    exhaustive_search: ExhaustiveSearch,
) -> DataFrame:
    """Return (song_id, other_id, jaccard) for each lyric's top ``k`` family matches scoring at least ``threshold``.

    ``members`` has columns (song_id, family, side, terms). Queries come from side 0. Candidates come from side 1 if
    ``two_sided``, otherwise from side 0. If the last round misses the target recall, unresolved queries fall back
    to exhaustive search.
    """
    members = materialize(
        with_consensus_diffs(members).withColumn("size", F.size("terms"))
    )
    queries = members.filter("side = 0")
    candidates = members.filter(F.col("side") == int(two_sided))

    def select_top_matches(pairs: DataFrame) -> DataFrame:
        distinct_pairs = pairs.select("song_id", "other_id", "jaccard").distinct()
        return materialize(
            top_k(distinct_pairs, [F.desc("jaccard"), "other_id"], k, by=["song_id"])
        )

    central_members = materialize(
        top_k(candidates, ["distance", "song_id"], CENTRAL_MEMBERS, by=["family"])
    )
    top_matches = select_top_matches(exhaustive_search(queries, central_members))
    if central_members.count() == candidates.count():
        return top_matches.drop("place")
    ground_truth = select_top_matches(
        exhaustive_search(
            materialize(top_k(queries, [F.xxhash64("song_id")], AUDIT_SIZE)), candidates
        )
    )
    for round_index, num_bands in enumerate(BANDS_PER_ROUND):
        unresolved = _get_unresolved_queries(
            queries, candidates, top_matches, k, threshold, settle=round_index > 0
        )
        new_matches = _score_candidates(
            _join_bucket_representatives(
                unresolved,
                candidates,
                k + EXTRA_REPRESENTATIVES,
                num_bands,
                round_index,
            )
        ).filter("jaccard >= floor")
        top_matches = select_top_matches(
            top_matches.unionByName(new_matches, allowMissingColumns=True)
        )
        recall = _recall(top_matches, ground_truth, two_sided)
        log.info(
            "after wave %d, the audited recall within families is %.3f",
            round_index + 1,
            recall,
        )
        if recall >= MIN_RECALL:
            return top_matches.drop("place")
    fallback_matches = exhaustive_search(
        _get_unresolved_queries(
            queries, candidates, top_matches, k, threshold, settle=not two_sided
        ),
        candidates,
    )
    return select_top_matches(top_matches.drop("place").union(fallback_matches)).drop(
        "place"
    )


def _get_unresolved_queries(
    queries: DataFrame,
    candidates: DataFrame,
    top_matches: DataFrame,
    k: int,
    threshold: float,
    settle: bool,
) -> DataFrame:
    """Add each query's ``floor``, its k-th best score so far. If ``settle``, drop queries that cannot improve.

    A term unique to one member is in every union and no intersection, which gives an upper bound on its score.
    """
    unique_term_count = F.col("distance") - F.size("departures")
    kth_scores = top_matches.filter(F.col("place") == k).selectExpr(
        "song_id", "jaccard AS floor"
    )
    queries_with_floor = queries.join(kth_scores, "song_id", "left").fillna(
        threshold, "floor"
    )
    if not settle:
        return queries_with_floor
    min_unique_counts = checkpoint(
        candidates.groupBy("family").agg(
            F.min(unique_term_count).alias("least_private")
        )
    )
    upper_bound = (F.col("size") - unique_term_count) / (
        F.col("size") + F.col("least_private")
    )
    return queries_with_floor.join(min_unique_counts, "family").filter(
        (F.col("floor") < upper_bound) | (F.col("floor") == threshold)
    )


def _join_bucket_representatives(
    queries: DataFrame,
    candidates: DataFrame,
    num_representatives: int,
    num_bands: int,
    round_index: int,
) -> DataFrame:
    """Join each query to its buckets' representatives (other_id, ...), keeping pairs that could reach its ``floor``.

    A bucket's representatives are the ``num_representatives`` candidates nearest the consensus.
    """

    def explode_buckets(df: DataFrame, *extra_cols: str) -> DataFrame:
        keys = (
            band_keys("departures", num_bands, length, seed=round_index * 1000 + length)
            for length in BAND_LENGTHS
        )
        repartitioned = repartition_full_width(
            df.select(
                "song_id", "family", "size", "distance", "departures", *extra_cols
            ),
            "song_id",
        )
        return repartitioned.withColumn("bucket", F.explode_outer(F.concat(*keys)))

    representatives = top_k(
        explode_buckets(candidates),
        ["distance", "song_id"],
        num_representatives,
        by=["family", "bucket"],
    )
    candidate_expr = "struct(song_id AS other_id, size AS other_size, distance AS other_distance, departures AS others)"
    buckets = representatives.groupBy("family", "bucket").agg(
        F.collect_list(F.expr(candidate_expr)).alias("leaders")
    )
    pairs = explode_buckets(queries, "floor").join(
        buckets.hint("rebalance"), ["family", "bucket"]
    )
    pairs = pairs.select(
        "song_id", "size", "distance", "departures", "floor", F.inline("leaders")
    )
    upper_bound = _jaccard(F.least(F.size("departures"), F.size("others")))
    return pairs.filter(
        (F.col("song_id") != F.col("other_id")) & (upper_bound >= F.col("floor"))
    )


def _score_candidates(pairs: DataFrame) -> DataFrame:
    with_overlap = pairs.withColumn(
        "shared", F.size(F.array_intersect("departures", "others"))
    )
    return with_overlap.select(
        "song_id", "other_id", _jaccard(F.col("shared")).alias("jaccard"), "floor"
    )


def _jaccard(shared_count: Column) -> Column:
    """Compute exact Jaccard similarity. The unshared consensus diffs are the two lyrics' symmetric difference."""
    total_size = F.col("size") + F.col("other_size")
    diff_size = F.col("distance") + F.col("other_distance") - 2 * shared_count
    return (total_size - diff_size) / (total_size + diff_size)


def _recall(top_matches: DataFrame, ground_truth: DataFrame, two_sided: bool) -> float:
    """Return the fraction of ground-truth ranks matched on score. Two-sided matches must also break ties the same."""
    join_keys = ["song_id", "place", "other_id" if two_sided else "jaccard"]
    joined = ground_truth.join(
        top_matches.select(*join_keys, F.lit(True).alias("found")), join_keys, "left"
    )
    hits, total = joined.agg(F.count("found"), F.count("*")).first()
    return hits / total if total else 1.0
