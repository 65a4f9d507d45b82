"""Integrity checks, summaries and name normalization for the three catalog tables."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrainery.functions.text import canonical_title, empty_to_null, is_blank


def find_integrity_issues(
    songs: DataFrame, performers: DataFrame, genres: DataFrame
) -> DataFrame:
    """Return one row per song id and ``problem``: blank fields, and missing, duplicate or orphaned credits."""
    fields = ("name", "artist", "lyric")
    song_checks = songs.select(
        "song_id",
        F.lit(True).alias("known"),
        *(is_blank(name).alias(name) for name in fields),
    )
    song_exists = F.col("known").isNotNull()
    row_counts: dict[str, Column] = {
        f"no_{name}": F.when(F.col(name), 1) for name in fields
    }
    for credits, name in ((performers, "performer"), (genres, "genre")):
        song_checks = song_checks.join(
            _summarize_credits(credits, name), "song_id", "full"
        )
        summary = F.col(name)
        row_counts[f"no_{name}"] = F.when(
            song_exists & ~summary["named"].eqNullSafe(True), 1
        )
        row_counts[f"repeated_{name}"] = summary["surplus"]
        row_counts[f"orphan_{name}"] = F.when(~song_exists, summary["rows"])
    issue_counts = song_checks.select(
        "song_id",
        *(count.cast("bigint").alias(name) for name, count in row_counts.items()),
    )
    return issue_counts.unpivot(
        "song_id", list(row_counts), "problem", "row_count"
    ).filter(F.col("row_count") > 0)


def _summarize_credits(credits: DataFrame, credit_col: str) -> DataFrame:
    """Count each song's credits (``rows``) and duplicates (``surplus``), and flag if any is non-blank (``named``)."""
    summary = F.struct(
        F.sum("count").alias("rows"),
        F.sum(F.col("count") - 1).alias("surplus"),
        F.bool_or(~is_blank(credit_col)).alias("named"),
    )
    return (
        credits.groupBy("song_id", credit_col)
        .count()
        .groupBy("song_id")
        .agg(summary.alias(credit_col))
    )


def find_shared_titles(songs: DataFrame, performers: DataFrame) -> DataFrame:
    """Return the canonical titles shared by multiple songs, with distinct composer and performer counts."""
    titles = songs.select(
        "song_id", "artist", canonical_title("name").alias("title")
    ).filter(F.col("title") != "")
    title_stats = titles.groupBy("title").agg(
        F.count("*").alias("songs"),
        F.min("song_id").alias("first_song_id"),
        F.count_distinct("artist").alias("composers"),
    )
    performer_counts = (
        titles.join(performers, "song_id")
        .groupBy("title")
        .agg(F.count_distinct("performer").alias("performers"))
    )
    return (
        title_stats.filter(F.col("songs") > 1)
        .join(performer_counts, "title", "left")
        .fillna(0, "performers")
    )


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name, trim and collapse whitespace, and normalize to Unicode NFC; null if the result is empty.

    Spark has no built-in NFC function, so a Python UDF normalizes each distinct name once per batch.
    """

    @F.arrow_udf("string")
    def normalize_nfc(names: pa.Array) -> pa.Array:
        encoded = names.dictionary_encode()
        normalized = [
            unicodedata.normalize("NFC", text)
            for text in encoded.dictionary.to_pylist()
        ]
        return pa.array(normalized, pa.string()).take(encoded.indices)

    cleaned = F.trim(
        F.regexp_replace(F.lower(F.make_valid_utf8(name)), r"\p{IsWhite_Space}+", " ")
    )
    # Mark the UDF nondeterministic so that a later filter is not pushed down, which would evaluate it twice.
    return normalize_nfc.asNondeterministic()(empty_to_null(cleaned))


def normalize_catalog_names(
    songs: DataFrame, performers: DataFrame, genres: DataFrame
) -> dict[str, DataFrame]:
    """Normalize names across the catalog, keeping every song and dropping null and duplicate credits."""
    return {
        "songs": songs.withColumn("artist", normalize_name("artist")),
        "performers": performers.withColumn("performer", normalize_name("performer"))
        .dropna()
        .distinct(),
        "genres": genres.withColumn("genre", normalize_name("genre"))
        .dropna()
        .distinct(),
    }


def summarize_credit_spellings(
    songs: DataFrame, performers: DataFrame, genres: DataFrame
) -> DataFrame:
    """List sorted ``spellings`` and count ``credits`` and distinct ``songs`` per ``kind`` and normalized ``name``."""
    credits = songs.selectExpr("'composer' AS kind", "song_id", "artist AS spelling")
    for table, kind in ((performers, "performer"), (genres, "genre")):
        credits = credits.union(table.select(F.lit(kind), "song_id", kind))
    by_name = (
        credits.withColumn("name", normalize_name("spelling"))
        .dropna(subset="name")
        .groupBy("kind", "name")
    )
    spellings = F.sort_array(F.collect_set("spelling")).alias("spellings")
    return by_name.agg(
        spellings,
        F.count("*").alias("credits"),
        F.count_distinct("song_id").alias("songs"),
    )
