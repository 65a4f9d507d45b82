"""Parsing, validation and export of the single-song record format.

A record is a text file ``<song_id>.txt``. Its lines are the title, the composer, the comma-separated
performers, the comma-separated genres, and then any number of lyric lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrainery.execution import checkpoint, materialize
from refrainery.functions.text import (
    extract_integer,
    empty_to_null,
    normalize_field,
    drop_first,
    strip,
    strip_punctuation,
)
from refrainery.operators.relational import get_latest_by_key

HEADER_FIELDS = ("name", "artist", "performers", "genres")
FIELDS = (*HEADER_FIELDS, "lyric")
VERSION_COLUMNS = ("written_at", "file_id")
# Maps each credit table to the column that holds its exploded list items.
CREDIT_COLUMNS = {"performers": "performer", "genres": "genre"}

NUMERIC_STEM_PATTERN = r"(?:\A|/)([0-9]{1,18})(?:\.[^./]*)?\z"
LINE_PATTERN = r"(?!\z)([^\r\n]*+)(?>\r\n?|\n|\z)"


def extract_song_id(path: Column | str) -> Column:
    """Parse the file name without its last extension as an integer, or return null if it is not numeric."""
    return extract_integer(path, NUMERIC_STEM_PATTERN)


def split_lines(body: Column | str) -> Column:
    """Split text on LF, CRLF or CR. A trailing line terminator does not add an empty line."""
    return F.regexp_extract_all(body, F.lit(LINE_PATTERN), 1)


def with_faults(files: DataFrame) -> DataFrame:
    """Add ``song_id`` and ``fault``, the file's first validation error (null if the file is valid)."""
    validation_error = (
        F.when(F.col("song_id").isNull(), "bad_name")
        .when(F.col("body").isNull(), "unreadable")
        .when(
            ~F.col("body").rlike(rf"\A(?:{LINE_PATTERN}){{{len(HEADER_FIELDS)}}}"),
            "too_short",
        )
    )
    return files.withColumn("song_id", extract_song_id("path")).withColumn(
        "fault", validation_error
    )


def get_valid_records(files: DataFrame) -> DataFrame:
    """Return the files that pass validation, with their ``song_id``."""
    return with_faults(files).filter(F.col("fault").isNull()).drop("fault")


def get_rejected_records(files: DataFrame) -> DataFrame:
    """Return the distinct invalid files, each with its body and its rejection reason as ``verdict``."""
    invalid = with_faults(files).filter(F.col("fault").isNotNull())
    return invalid.select(
        "file_id", "path", "written_at", "body", F.col("fault").alias("verdict")
    ).distinct()


def parse_records(records: DataFrame, line_separator: str = ".") -> DataFrame:
    """Replace the ``body`` of valid records with their five parsed fields. Empty strings become null.

    The performer and genre lists preserve order, duplicates and spaces. Lyric lines are joined with
    ``line_separator``, and leading and trailing punctuation is stripped from each word.
    """
    lines = F.col("_lines")
    lyric = F.array_join(
        F.transform(drop_first(lines, len(HEADER_FIELDS)), strip), line_separator
    )
    fields = {
        "name": empty_to_null(strip(F.get(lines, 0))),
        "artist": empty_to_null(strip(F.get(lines, 1))),
        "lyric": empty_to_null(strip_punctuation(lyric)),
        "performers": _parse_list_items(F.get(lines, 2)),
        "genres": _parse_list_items(F.get(lines, 3)),
    }
    return (
        records.withColumn("_lines", split_lines("body"))
        .withColumns(fields)
        .drop("body", "_lines")
    )


def _parse_list_items(line: Column) -> Column:
    return F.transform(F.split(strip(line), ","), lambda item: F.when(item != "", item))


def get_latest_records(files: DataFrame, line_separator: str = ".") -> DataFrame:
    """Parse the latest valid record for each song. Superseded versions are dropped before parsing."""
    return parse_records(
        get_latest_by_key(
            get_valid_records(files).drop("path"), ["song_id"], VERSION_COLUMNS
        ),
        line_separator,
    )


def build_catalog_tables(parsed: DataFrame) -> dict[str, DataFrame]:
    """Split parsed records into a ``songs`` table and exploded ``performers`` and ``genres`` tables."""
    credits = {
        name: parsed.select("song_id", F.explode(name).alias(item_col))
        for name, item_col in CREDIT_COLUMNS.items()
    }
    return {"songs": parsed.select("song_id", "name", "artist", "lyric"), **credits}


def classify_record_versions(files: DataFrame) -> DataFrame:
    """Return one row per file version with its ``verdict``: current, superseded or a validation error."""
    line_count = F.array_size(split_lines("body")).alias("line_count")
    grouped = with_faults(files).groupBy(
        "file_id", "path", "written_at", "song_id", "fault", line_count
    )
    versions = checkpoint(grouped.agg(F.count("*").alias("copies")))
    latest = get_latest_by_key(
        versions.filter(F.col("fault").isNull()), ["song_id"], VERSION_COLUMNS
    )
    status = F.coalesce("fault", "standing", F.lit("superseded")).alias("verdict")
    flagged = versions.join(
        latest.select("file_id", F.lit("current").alias("standing")), "file_id", "left"
    )
    return flagged.select("file_id", "path", "song_id", "line_count", "copies", status)


def classify_folder_files(files: DataFrame, line_separator: str = ".") -> DataFrame:
    """Return each file from ``read_record_folder`` with its ``verdict`` and, if 'current', its five parsed fields.

    ``7.txt``, ``007.txt`` and ``7.bak`` are versions of the same song. The latest is selected, with ties broken by
    name. Timestamps are truncated to seconds because not every storage system supports finer precision.
    """
    files = materialize(
        files.withColumn("line_count", F.array_size(split_lines("body"))).transform(
            with_faults
        )
    )
    valid = files.filter(F.col("fault").isNull()).withColumn(
        "second", F.unix_seconds("written_at")
    )
    latest = get_latest_by_key(
        valid.select("path", "song_id", "second", "body"),
        ["song_id"],
        ["second", "path"],
    )
    parsed = (
        parse_records(latest, line_separator)
        .drop("song_id", "second")
        .withColumn("standing", F.lit("current"))
    )
    empty_status = F.when(
        (F.col("size_bytes") == 0) & F.col("song_id").isNotNull(), "empty"
    )
    status = F.coalesce(empty_status, "fault", "standing", F.lit("superseded")).alias(
        "verdict"
    )
    metadata_cols = (
        F.col("path").alias("file_name"),
        "size_bytes",
        "song_id",
        "line_count",
        status,
    )
    return files.join(parsed, "path", "left").select(
        *metadata_cols, "name", "artist", "lyric", *CREDIT_COLUMNS
    )


def record_path(song_id: str = "song_id") -> Column:
    return F.concat(F.col(song_id).cast("string"), F.lit(".txt"))


def record_body() -> Column:
    """Concatenate the five field columns, each followed by a line feed."""
    return F.concat_ws("\n", *FIELDS, F.lit(""))


def normalize_fields(songs: DataFrame) -> DataFrame:
    """Normalize the five field columns to the record format."""
    return songs.withColumns({name: normalize_field(name) for name in FIELDS})


def export_records(
    songs: DataFrame, performers: DataFrame, genres: DataFrame
) -> DataFrame:
    """Serialize the catalog as records (``song_id``, ``path``, ``body``) with deduplicated, sorted credits."""
    for credits, (name, item_col) in zip((performers, genres), CREDIT_COLUMNS.items()):
        credit_list = F.array_join(F.sort_array(F.collect_set(item_col)), ",")
        songs = songs.join(
            credits.groupBy("song_id").agg(credit_list.alias(name)), "song_id", "left"
        )
    single_line_headers = {
        name: F.translate(name, "\r\n", "  ") for name in HEADER_FIELDS
    }
    normalized = normalize_fields(songs).withColumns(single_line_headers)
    return normalized.select(
        "song_id", record_path().alias("path"), record_body().alias("body")
    )
