"""Jobs that evaluate rankings to tune their parameters and compare ranking methods."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrainery.execution import run_concurrently, empty_table, materialize
from refrainery.functions.minhash import HashFamily
from refrainery.operators import features, similarity
from refrainery.operators.agreement import rank_correlation, top_k_overlap
from refrainery.operators.graph.model import build_catalog_graph
from refrainery.plans.graph import closeness
from refrainery.plans.similarity import catalog_signer
from refrainery.sources.folders import output_path, publish_table
from refrainery.sources.tables import Tables, create_label_table

SETTING_COLUMNS = ["min_n", "max_n", "num_hashes"]
ANCHOR_COLUMNS = ["kind", "label"]
MAX_CONCURRENT_ANCHORS = 6

# Inclusive (min_n, max_n) ranges of the n-gram sizes used in a signature.
Ranges = Sequence[tuple[int, int]]


def signature_tuning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ngram_ranges: Ranges = ((1, 1), (1, 2), (2, 3)),
    signature_lengths: Sequence[int] = (100, 300, 1000),
    seed: int | None = None,
    size: int = 50,
) -> DataFrame:
    """Compare MinHash estimates with exact Jaccard similarity across settings and write the ``comparison`` table.

    Songs with an anchor title are compared with all other songs. Each row reports the mean and maximum absolute error
    of the positional estimate, and the top-``size`` overlap between the signature-set ranking and the exact ranking.
    If ``seed`` is given, hash functions are generated from it instead of being read from ``hash_family``.
    """
    tables = Tables(spark, data_dir)
    path = output_path(spark, output_dir, "comparison")
    songs_df = tables["songs"]
    titles_df = tables.anchor_labels("song")
    max_length = max(signature_lengths)
    if min(signature_lengths) < 1 or not all(
        1 <= min_n <= max_n for min_n, max_n in ngram_ranges
    ):
        raise ValueError(
            "lengths must be positive, and a range must run upwards from at least 1"
        )
    family = (
        HashFamily.from_table(tables["hash_family"])
        if seed is None
        else HashFamily.random(max_length, seed)
    )
    family = HashFamily(family.a[:max_length], family.b[:max_length])
    vocabulary_df = features.fit_vocabulary(
        songs_df,
        sizes=[n for min_n, max_n in ngram_ranges for n in range(min_n, max_n + 1)],
    )

    def score_songs(min_n: int, max_n: int) -> DataFrame:
        """Score all signature lengths in one pass, since a shorter signature is a prefix of a longer one."""
        vocabulary = features.Vocabulary.of(
            vocabulary_df.filter(F.col("n").between(min_n, max_n))
        )
        compute_signatures = partial(
            features.sign_songs, vocabulary=vocabulary, family=family
        )
        pairs_df = similarity.pair_scores(
            songs_df.drop("artist"),
            titles_df,
            compute_signatures,
            sorted(set(signature_lengths)),
        )
        abs_error = F.abs(F.col("positional_score") - F.col("exact_jaccard"))
        mean_aggs = [
            F.round(F.avg(name), 9).alias(name)
            for name in ("set_score", "exact_jaccard")
        ]
        error_aggs = (
            F.count("*").alias("pairs"),
            F.sum(abs_error).alias("error"),
            F.max(abs_error).alias("max_error"),
        )
        song_metrics_df = pairs_df.groupBy("song_id", "num_hashes").agg(
            *mean_aggs, *error_aggs
        )
        return materialize(
            song_metrics_df.withColumns({"min_n": F.lit(min_n), "max_n": F.lit(max_n)})
        )

    unique_ranges = sorted(set(map(tuple, ngram_ranges)))
    scores_df = reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(score_songs, *bounds) for bounds in unique_ranges)
        ),
    )
    error_metrics_df = scores_df.groupBy(*SETTING_COLUMNS).agg(
        F.sum("pairs").alias("pairs"),
        (F.sum("error") / F.sum("pairs")).alias("mean_error"),
        F.max("max_error").alias("max_error"),
    )
    rankings = (
        scores_df.withColumnRenamed(name, "score")
        for name in ("set_score", "exact_jaccard")
    )
    comparison_df = error_metrics_df.join(
        top_k_overlap(*rankings, ["song_id"], size, SETTING_COLUMNS),
        SETTING_COLUMNS,
        "left",
    )
    return publish_table(comparison_df.fillna(0, "top_overlap"), path)


def ranking_agreement(spark: SparkSession, data_dir: str, size: int = 50) -> DataFrame:
    """Compare the lyric similarity and personalized PageRank rankings for each anchor song and composer.

    Each row reports the number of ``items`` ranked by lyrics, how many of them the random walk ``reached``, the
    Spearman correlation and the top-``size`` overlap. The signatures and graph are built once and reused,
    and a single pass over the signatures scores all anchors of the same kind.
    """
    tables = Tables(spark, data_dir)
    anchors_df = (
        tables["anchors"]
        .filter("kind IN ('song', 'composer')")
        .select(*ANCHOR_COLUMNS)
        .distinct()
    )

    def score_lyrics() -> list[DataFrame]:
        signatures_df = materialize(
            catalog_signer(tables)(tables["songs"]).drop("indices")
        )
        titles_df, composers_df = map(tables.anchor_labels, ("song", "composer"))
        return run_concurrently(
            spark,
            lambda: materialize(
                similarity.similar_songs(signatures_df, titles_df, each=True).drop(
                    "name", "artist"
                )
            ),
            lambda: materialize(
                similarity.similar_composers(signatures_df, composers_df, each=True)
            ),
        )

    (song_scores_df, composer_scores_df), graph = run_concurrently(
        spark,
        score_lyrics,
        lambda: build_catalog_graph(tables["songs"], tables["performers"]),
    )

    def score_items(kind: str, label: str) -> DataFrame:
        ranks_df = closeness(
            graph, kind, create_label_table(spark, [label])
        ).withColumnRenamed("label", "artist")
        join_key, similarity_df = (
            ("song_id", song_scores_df)
            if kind == "song"
            else ("artist", composer_scores_df)
        )
        joined_df = (
            similarity_df.toDF(join_key, "label", "jaccard")
            .filter(F.col("label") == label)
            .join(ranks_df.select(join_key, "rank"), join_key)
        )
        score_columns = (F.round(name, 12).alias(name) for name in ("jaccard", "rank"))
        return materialize(
            joined_df.select(
                F.lit(kind).alias("kind"),
                F.lit(label).alias("label"),
                join_key,
                *score_columns,
            )
        )

    scores_df = empty_table(
        spark,
        "kind string, label string, song_id bigint, artist string, jaccard double, rank double",
    )
    with graph.network.laid_out():
        for anchor_batch in batched(
            anchors_df.toLocalIterator(), MAX_CONCURRENT_ANCHORS
        ):
            for anchor_scores_df in run_concurrently(
                spark, *(partial(score_items, *anchor) for anchor in anchor_batch)
            ):
                scores_df = scores_df.unionByName(
                    anchor_scores_df, allowMissingColumns=True
                )
    counts_df = scores_df.groupBy(*ANCHOR_COLUMNS).agg(
        F.count("*").alias("items"), F.count_if(F.col("rank") > 0).alias("reached")
    )
    rankings = (
        scores_df.withColumnRenamed(name, "score").filter("score > 0")
        for name in ("jaccard", "rank")
    )
    overlaps_df = top_k_overlap(*rankings, ["song_id", "artist"], size, ANCHOR_COLUMNS)
    metrics_df = counts_df.join(
        rank_correlation(scores_df, ("jaccard", "rank"), ANCHOR_COLUMNS), ANCHOR_COLUMNS
    )
    return metrics_df.join(overlaps_df, ANCHOR_COLUMNS, "left").fillna(0, "top_overlap")
