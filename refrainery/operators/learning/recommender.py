"""Recommend performers that a composer is likely to work with next.

Performer embeddings are initialized randomly. Composer and performer embeddings are then alternately updated to the
normalized weighted sum of their collaborators' embeddings, so members of a community align, however many communities
there are (Chen et al., 2019). Each update is one pass over the pairs and never enumerates paths, so the cost of a
high-degree catch-all name is linear in its pairs. A performer's score is their popularity, weighted by cosine
similarity to the composer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrainery.execution import (
    broadcast_if_small,
    checkpoint,
    repartition_full_width,
    materialize,
)
from refrainery.operators.credits import get_distinct_credits
from refrainery.operators.learning.partners import find_approximate_neighbors
from refrainery.operators.learning.vectors import (
    dot,
    random_sign_vector,
    sum_neighbor_vectors,
    to_unit_length,
    estimate_vector_bytes,
)
from refrainery.operators.relational import add_dense_index, filter_not_null, top_k

POSITIONS_PER_ROW = 10_000
PAIR_COLUMNS = ["artist", "performer"]


def build_collaborations(songs: DataFrame, performers: DataFrame) -> DataFrame:
    """Build and materialize the weighted (artist, performer) pairs.

    A pair's ``weight`` is the square root of its song count, so that one prolific partnership does not dominate.
    """
    credits = get_distinct_credits(performers).join(
        filter_not_null(songs.select("song_id", "artist")), "song_id"
    )
    return materialize(
        credits.groupBy(*PAIR_COLUMNS).agg(F.sqrt(F.count("*")).alias("weight"))
    )


def recommend_performers(
    pairs: DataFrame,
    fallback: DataFrame,
    k: int = 10,
    dimensions: int = 96,
    iterations: int = 3,
    sharpness: int = 4,
) -> DataFrame:
    """Return the top ``k`` new performers for each ``artist`` in ``pairs``, the output of ``build_collaborations``.

    Candidates come from ``find_approximate_neighbors`` and from ``fallback``, the output of
    ``recommend_popular_performers``, which ensures there are enough of them.
    """
    artists, performers = (_aggregate_by_role(pairs, role) for role in PAIR_COLUMNS)
    counts = artists.count(), performers.count()
    edges = pairs.join(
        artists.selectExpr("artist", "id AS artist_id", "total AS artist_total"),
        "artist",
    )
    edges = materialize(edges.join(performers, "performer").drop(*PAIR_COLUMNS))
    # Down-weight high-degree nodes, which carry little information about any one community.
    to_artists = edges.selectExpr("id", "artist_id", "weight / sqrt(total) AS weight")
    to_performers = edges.selectExpr(
        "artist_id", "id", "weight / sqrt(artist_total) AS weight"
    )
    performer_vectors = performers.select(
        "id", random_sign_vector("id", dimensions).alias("vector")
    )
    for _ in range(iterations):
        artist_vectors = materialize(
            to_unit_length(
                sum_neighbor_vectors(
                    to_artists, performer_vectors, counts[1], dimensions
                )
            )
        )
        performer_vectors = materialize(
            to_unit_length(
                sum_neighbor_vectors(
                    to_performers, artist_vectors, counts[0], dimensions
                )
            )
        )

    artists = artists.join(artist_vectors.toDF("id", "vector"), "id")
    performers = performers.join(performer_vectors, "id")
    queries = artists.selectExpr(
        "id", "vector", f"partners + {k} AS wanted", "0D AS appeal"
    )
    search_input = queries.union(performers.selectExpr("id", "vector", "0", "total"))
    neighbors = find_approximate_neighbors(search_input, sharpness, used=k)
    neighbors = neighbors.join(artists, "id").join(
        performers.selectExpr("id AS partner", "performer"), "partner"
    )
    fallback_vectors = materialize(
        performers.join(
            fallback.select("performer").distinct(), "performer", "left_semi"
        )
    )
    fallback_vectors = broadcast_if_small(
        fallback_vectors, estimate_vector_bytes(fallback_vectors.count(), dimensions)
    )
    popular = fallback.join(
        artists.selectExpr("artist", "vector AS taste"), "artist"
    ).join(fallback_vectors, "performer")
    popular = popular.withColumn("cosine", dot("taste", "vector"))
    scored = popular.selectExpr(
        *PAIR_COLUMNS,
        f"round(signum(cosine) * pow(abs(cosine), {sharpness}) * total, 6) AS score",
    )
    scores = (
        scored.union(neighbors.select(*PAIR_COLUMNS, "score"))
        .groupBy(*PAIR_COLUMNS)
        .agg(F.max("score").alias("score"))
    )
    return _get_top_unseen_performers(scores, pairs, k)


def _aggregate_by_role(pairs: DataFrame, role: str) -> DataFrame:
    """Return each name in the ``role`` column with an ``id``, its ``total`` weight and its number of ``partners``."""
    totals = pairs.groupBy(role).agg(
        F.sum("weight").alias("total"), F.count("*").alias("partners")
    )
    return materialize(totals.withColumn("id", F.xxhash64(F.lit(role), role)))


def recommend_popular_performers(pairs: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` new performers for each ``artist``, ranked by how many composers they work with.

    For an artist with m existing performers, only the ``m + k`` most popular need to be considered.
    """
    popularity = pairs.groupBy("performer").agg(
        F.count("*").cast("double").alias("score")
    )
    ranking = add_dense_index(
        popularity, [F.desc("score"), "performer"], "position", start=1
    )
    depths = pairs.groupBy("artist").agg((F.count("*") + k).alias("depth"))
    ranges = depths.withColumn(
        "start", F.explode(F.sequence(F.lit(1), "depth", F.lit(POSITIONS_PER_ROW)))
    )
    positions = F.sequence(
        "start", F.least(F.col("start") + POSITIONS_PER_ROW - 1, "depth")
    )
    candidates = repartition_full_width(ranges, "artist", "start").select(
        "artist", F.explode(positions).alias("position")
    )
    return _get_top_unseen_performers(candidates.join(ranking, "position"), pairs, k)


def _get_top_unseen_performers(
    scores: DataFrame, pairs: DataFrame, k: int
) -> DataFrame:
    ranked = top_k(
        scores.join(pairs, PAIR_COLUMNS, "left_anti"),
        [F.desc("score"), "performer"],
        k,
        by=["artist"],
    )
    return ranked.select("artist", "place", "performer", "score")


def count_holdout_hits(
    recommended: DataFrame,
    baseline: DataFrame,
    pairs: DataFrame,
    held_out_songs: DataFrame,
    performers: DataFrame,
) -> DataFrame:
    """Return one row counting the new holdout pairs of known names (``test_pairs``) and each recommender's hits."""
    test_pairs = (
        held_out_songs.join(performers, "song_id")
        .select(*PAIR_COLUMNS)
        .distinct()
        .join(pairs, PAIR_COLUMNS, "left_anti")
    )
    for name in PAIR_COLUMNS:
        test_pairs = test_pairs.join(
            checkpoint(pairs.select(name).distinct()), name, "left_semi"
        )
    for name, predictions in (("hits", recommended), ("baseline_hits", baseline)):
        test_pairs = test_pairs.join(
            predictions.select(*PAIR_COLUMNS, F.col("place").alias(name)),
            PAIR_COLUMNS,
            "left",
        )
    return test_pairs.agg(
        F.count("*").alias("test_pairs"),
        *(F.count(name).alias(name) for name in ("hits", "baseline_hits")),
    )
