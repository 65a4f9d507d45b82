"""Exact search for any number of phrases in one pass over the lyrics.

A small lookup table maps each word to the lengths of the phrases that may start with it. Only n-grams of those lengths
are hashed to 128 bits, and each hash matches at most one distinct phrase. The cost per lyric is therefore independent
of how many phrases share a first word and length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrainery.execution import (
    broadcast_if_small,
    checkpoint_with_metrics,
    repartition_if_small,
    estimate_table_bytes,
)
from refrainery.functions.text import has_words, words

HASH_COLUMNS = ["high", "low"]
# First words are hashed into buckets, capping the lookup table at this many rows regardless of the phrase count.
MOST_OPENINGS = 1_000_000


def find_phrase_matches(songs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return (anchor_id, song_id, hits, first_pos) for whole-word matches of ``phrases`` (anchor_id, label).

    Matches may overlap, and positions are zero-based word offsets. Anchors with the same phrase each get their own
    rows, duplicate phrase rows count once, and null or blank phrases and lyrics never match.
    """
    tokenized = phrases.filter(has_words("label")).select(
        "anchor_id", words("label").alias("phrase")
    )
    hashed = tokenized.select(
        "anchor_id",
        F.get("phrase", 0).alias("word"),
        F.size("phrase").alias("n"),
        *_hash_ngram("phrase"),
    )
    targets, metrics = checkpoint_with_metrics(
        hashed.distinct(), size=estimate_table_bytes()
    )
    hashes = broadcast_if_small(
        targets.select(*HASH_COLUMNS).distinct(), metrics["size"]
    )
    matches = (
        _candidate_runs(songs, targets)
        .join(hashes, HASH_COLUMNS)
        .groupBy("song_id", *HASH_COLUMNS)
    )
    match_counts = matches.agg(
        F.count("*").alias("hits"), F.min("pos").cast("bigint").alias("first_pos")
    )
    anchors = broadcast_if_small(
        targets.select("anchor_id", *HASH_COLUMNS), metrics["size"]
    )
    return match_counts.join(anchors, HASH_COLUMNS).select(
        "anchor_id", "song_id", "hits", "first_pos"
    )


def _candidate_runs(songs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return (song_id, pos, high, low) for n-grams that may share a first word and length with a ``wanted`` phrase."""
    num_buckets = max(MOST_OPENINGS // max(wanted.select("n").distinct().count(), 1), 1)
    bucket = F.pmod(F.xxhash64("word"), F.lit(num_buckets)).alias("slot")
    length_lookup, metrics = checkpoint_with_metrics(
        wanted.select(bucket, "n").distinct(), size=estimate_table_bytes()
    )
    lyrics = repartition_if_small(songs.select("song_id", "lyric")).select(
        "song_id", words("lyric").alias("words")
    )
    positions = lyrics.select(
        "*", F.posexplode_outer("words").alias("pos", "word")
    ).select("*", bucket)
    candidates = positions.join(
        broadcast_if_small(length_lookup, metrics["size"]), "slot"
    ).filter("pos + n <= size(words)")
    return candidates.select(
        "song_id", "pos", *_hash_ngram(F.slice("words", F.col("pos") + 1, "n"))
    )


def _hash_ngram(ngram: Column | str) -> list[Column]:
    return [F.xxhash64(F.lit(name), ngram).alias(name) for name in HASH_COLUMNS]
