"""Lyric similarity jobs: features, MinHash signatures, rankings against anchors, and near-duplicate detection."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from refrainery.execution import checkpoint, materialize
from refrainery.functions.minhash import HashFamily
from refrainery.operators import features, near_copies, records, similarity
from refrainery.operators.features import FEATURE_SIZES, VOCABULARY_SIZE, Vocabulary
from refrainery.sources.folders import output_path, publish, publish_table
from refrainery.sources.reports import write_ranking
from refrainery.sources.tables import Tables

# MinHash values repeat across songs, but their cardinality is too high for dictionary encoding
# and the repeats are too far apart for Snappy.
SIGNATURE_WRITE_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": False}

write_song_ranking = partial(
    write_ranking, columns=["name", "artist", "jaccard"], score="jaccard", key="song_id"
)
write_composer_ranking = partial(
    write_ranking,
    columns=["artist", "mean_jaccard"],
    score="mean_jaccard",
    key="artist",
)


def catalog_signer(
    tables: Tables, vocabulary_dir: str | None = None
) -> similarity.Signer:
    """Return a function that computes MinHash signatures using the stored hash family and the catalog vocabulary.

    ``vocabulary_dir`` is an output directory of ``fit_vocabulary``; if omitted, the vocabulary is fitted in this call.
    """
    if vocabulary_dir:
        vocabulary = Vocabulary.of(
            tables.spark.read.parquet(f"{vocabulary_dir}/vocabulary")
        )
    else:
        vocabulary = Vocabulary.of(features.fit_vocabulary(tables["songs"]))
    return partial(
        features.sign_songs,
        vocabulary=vocabulary,
        family=HashFamily.from_table(tables["hash_family"]),
    )


def fit_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = VOCABULARY_SIZE,
    ngram_sizes: Sequence[int] = FEATURE_SIZES,
) -> DataFrame:
    """Fit a vocabulary for each n-gram size and write them to the ``vocabulary`` table."""
    path = output_path(spark, output_dir, "vocabulary")
    return publish_table(
        features.fit_vocabulary(Tables(spark, data_dir)["songs"], size, ngram_sizes),
        path,
    )


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vocabulary feature counts with one row per song and feature, for use in joins."""
    songs_df = Tables(spark, data_dir)["songs"].select("song_id", "lyric")
    return features.count_vectors(
        features.with_tokens(songs_df), Vocabulary.of(features.fit_vocabulary(songs_df))
    )


def song_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each lyric to a sparse vector of unigram and bigram counts."""
    songs_df = Tables(spark, data_dir)["songs"].select("song_id", "lyric")
    return features.song_features(
        songs_df, Vocabulary.of(features.fit_vocabulary(songs_df))
    )


def minhash_signatures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute a MinHash signature for each lyric and write the results to the ``signatures`` table."""
    tables = Tables(spark, data_dir)
    path = output_path(spark, output_dir, "signatures")
    signatures_df = catalog_signer(tables)(
        tables["songs"].select("song_id", "lyric")
    ).select("song_id", "hashes")
    return publish_table(signatures_df, path, SIGNATURE_WRITE_OPTIONS)


def record_signatures(
    spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None
) -> DataFrame:
    """Compute MinHash signatures for incoming songs.

    Uses the catalog's stored vocabulary so that new and existing signatures are comparable.
    ``vocabulary_dir`` is the output directory of ``fit_vocabulary``; if omitted, that job runs first.
    """
    tables = Tables(spark, data_dir)
    vocabulary_df = (
        spark.read.parquet(f"{vocabulary_dir}/vocabulary")
        if vocabulary_dir
        else fit_vocabulary(spark, data_dir)
    )
    incoming_df = records.get_latest_records(tables["record_files"])
    return features.sign_new_songs(
        incoming_df,
        Vocabulary.of(vocabulary_df),
        HashFamily.from_table(tables["hash_family"]),
    )


def similar_songs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    estimator: str = "set",
    vocabulary_dir: str | None = None,
) -> DataFrame:
    """Rank other songs by similarity to the anchor songs, writing text output to ``similar_songs``."""
    tables = Tables(spark, data_dir)
    path = output_path(spark, output_dir, "similar_songs")
    titles_df = tables.anchor_labels("song")
    signature_fn = catalog_signer(tables, vocabulary_dir)
    ranking_df = checkpoint(
        similarity.similar_songs(tables["songs"], titles_df, signature_fn, estimator)
    )
    publish(spark, path, partial(write_song_ranking, ranking_df))
    return ranking_df


def similar_composers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    estimator: str = "set",
    vocabulary_dir: str | None = None,
) -> DataFrame:
    """Rank other composers by similarity to the anchor composers, writing text output to ``similar_composers``."""
    tables = Tables(spark, data_dir)
    path = output_path(spark, output_dir, "similar_composers")
    composers_df = tables.anchor_labels("composer")
    signature_fn = catalog_signer(tables, vocabulary_dir)
    ranking_df = checkpoint(
        similarity.similar_composers(
            tables["songs"], composers_df, signature_fn, estimator
        )
    )
    publish(spark, path, partial(write_composer_ranking, ranking_df))
    return ranking_df


def similar_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score performers by the similarity of their songs to those of the anchor performers."""
    tables = Tables(spark, data_dir)
    anchors_df = tables.anchor_labels("performer")
    return similarity.similar_performers(
        tables["songs"], tables["performers"], anchors_df, catalog_signer(tables)
    )


def anchor_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every song against each anchor song to compare both MinHash estimators with exact Jaccard similarity."""
    tables = Tables(spark, data_dir)
    return similarity.pair_scores(
        tables["songs"], tables.anchor_labels("song"), catalog_signer(tables)
    )


def similar_song_pairs(
    spark: SparkSession, data_dir: str, threshold: float = near_copies.THRESHOLD
) -> DataFrame:
    """Find pairs of near-duplicate lyrics, such as covers and rewrites."""
    return near_copies.similar_pairs(Tables(spark, data_dir)["songs"], threshold)


def nearest_songs(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Return each song's top ``size`` near-duplicates by lyric similarity."""
    return near_copies.nearest_songs(Tables(spark, data_dir)["songs"], size)


def record_catalog_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each new incoming song to its closest near-duplicate in the catalog by lyric similarity."""
    tables = Tables(spark, data_dir)
    new_songs_df = records.get_latest_records(tables["record_files"]).join(
        tables["songs"], "song_id", "left_anti"
    )
    return near_copies.best_matches(
        materialize(new_songs_df.select("song_id", "lyric")), tables["songs"]
    )
