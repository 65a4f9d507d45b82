"""Lyric clustering and topic modeling for songs with a ``tokens`` column."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrainery.execution import checkpoint
from refrainery.operators.relational import top_k
from refrainery.operators.wording import compute_document_frequencies

NUM_THEMES = 10
WORDS_PER_TOPIC = 10
NUM_HASHED_FEATURES = 2**16
# Cosine distance requires non-zero vectors, so add a padding token to every song and a small floor to every weight.
PADDING_TOKEN = ""
WEIGHT_FLOOR = 1e-6
# Fraction of a song's words attributed to the background language model rather than its topic.
BACKGROUND_SHARE = 0.7


def _pad_tokens(tokenized: DataFrame) -> DataFrame:
    return tokenized.withColumn("_padded", F.array_append("tokens", PADDING_TOKEN))


def fit_clusters(
    tokenized: DataFrame,
    k: int = NUM_THEMES,
    presence_only: bool = False,
    seed: int = 1,
    features: int = NUM_HASHED_FEATURES,
) -> PipelineModel:
    """Fit spherical k-means on TF-IDF vectors, hashing all words into ``features`` buckets to bound the model size."""
    songs = _pad_tokens(tokenized)
    hashing_tf = HashingTF(
        inputCol="_padded",
        outputCol="_counts",
        numFeatures=features,
        binary=presence_only,
    )
    term_counts = hashing_tf.transform(songs).select("_counts").persist()
    try:
        idf = IDF(inputCol="_counts").fit(term_counts).idf
        idf_scaler = ElementwiseProduct(
            inputCol="_counts", outputCol="_weights", scalingVec=idf + WEIGHT_FLOOR
        )
        kmeans = KMeans(
            k=k,
            featuresCol="_weights",
            predictionCol="cluster",
            distanceMeasure="cosine",
            seed=seed,
        )
        return PipelineModel(
            [hashing_tf, idf_scaler, kmeans.fit(idf_scaler.transform(term_counts))]
        )
    finally:
        term_counts.unpersist()


def assign_clusters(tokenized: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the nearest ``cluster`` to each song, including songs not seen during training."""
    return model.transform(_pad_tokens(tokenized)).select(*tokenized.columns, "cluster")


def fit_topics(
    tokenized: DataFrame,
    k: int = NUM_THEMES,
    min_songs: int = 2,
    max_songs_divisor: int = 5,
) -> DataFrame:
    """Fit ``k`` topics and return the probability (``weight``) of each ``word`` under each ``topic``.

    Songs are clustered, and each is modeled as a mixture of its cluster's topic and a shared background distribution.
    A topic is estimated from its cluster's word counts in excess of that background (Zhai and Lafferty, 2001).
    Words count once per song, since choruses repeat them. Words in fewer than ``min_songs`` songs, or in more than
    ``1 / max_songs_divisor`` of all songs, are excluded.
    """
    frequencies, song_count, _ = compute_document_frequencies(tokenized)
    vocabulary = frequencies.filter(
        (F.col("songs") >= min_songs)
        & (F.col("songs") * max_songs_divisor <= song_count)
    )
    vocab_size, total_occurrences = vocabulary.agg(F.count("*"), F.sum("songs")).first()
    if vocab_size < WORDS_PER_TOPIC:
        return vocabulary.selectExpr("0 AS topic", "word", "0D AS weight").limit(0)

    clustered = assign_clusters(
        tokenized, fit_clusters(tokenized, k, presence_only=True)
    )
    topic_words = clustered.select(
        F.col("cluster").alias("topic"),
        F.explode(F.array_distinct("tokens")).alias("word"),
    )
    grid = vocabulary.withColumn("topic", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    counts = checkpoint(
        grid.join(
            topic_words.groupBy("topic", "word").count(), ["topic", "word"], "left"
        ).fillna(0, "count")
    )

    background = F.col("songs") / total_occurrences
    excess = F.greatest(
        F.col("count") - BACKGROUND_SHARE * background * F.col("total"), F.lit(0.0)
    )
    masses = _with_topic_total(counts, "count").select(
        "topic", "word", (excess + background).alias("mass")
    )
    return _with_topic_total(masses, "mass").selectExpr(
        "topic", "word", "mass / total AS weight"
    )


def _with_topic_total(df: DataFrame, column: str) -> DataFrame:
    return df.join(
        F.broadcast(df.groupBy("topic").agg(F.sum(column).alias("total"))), "topic"
    )


def get_top_topic_words(topics: DataFrame, k: int = WORDS_PER_TOPIC) -> DataFrame:
    """Return the ``k`` most probable words for each topic."""
    return top_k(topics, [F.desc("weight"), "word"], k, by=["topic"]).select(
        "topic", "place", "word", "weight"
    )
