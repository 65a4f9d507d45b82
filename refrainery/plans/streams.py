"""Streaming jobs that process all available input files and then stop.

When restarted with the same ``output_dir``, a job processes only new files. To run a job continuously,
set a processing-time trigger on its writer from ``refrainery.streaming``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from refrainery.execution import new_shared_path
from refrainery.operators.crawl import Sites
from refrainery.operators.records import CREDIT_COLUMNS
from refrainery.operators.relational import select_seeds
from refrainery.operators.stoplist import StopList
from refrainery.sources.store import TableSpec, TableStore
from refrainery.sources.tables import Tables
from refrainery.streaming import crawl, records
from refrainery.streaming.sink import run_available_now


def _process_available_data(
    build_writer: Callable[[DataFrame, TableStore], DataStreamWriter],
    stream_df: DataFrame,
    output_dir: str | None,
    table_specs: Mapping[str, TableSpec],
) -> TableStore:
    store = TableStore(
        stream_df.sparkSession,
        output_dir or new_shared_path(stream_df.sparkSession),
        table_specs,
    )
    run_available_now(build_writer(stream_df, store))
    return store


def stream_record_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert incoming records into the catalog and return each song with its performer and genre row counts."""
    files_df = Tables(spark, data_dir).stream("record_files", files_per_batch)
    store = _process_available_data(
        records.ingest_records, files_df, output_dir, records.CATALOG_TABLES
    )
    songs_df = store.read("songs").select(
        "song_id", "file_id", "name", "artist", "lyric"
    )
    for table, column in CREDIT_COLUMNS.items():
        songs_df = songs_df.join(
            store.read(table)
            .groupBy("song_id")
            .agg(F.count("*").alias(f"{column}_rows")),
            "song_id",
        )
    return songs_df


def stream_daily_top_ngrams(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a daily report of the most frequent unigrams, bigrams and trigrams in incoming records."""
    tables = Tables(spark, data_dir)
    build_writer = partial(
        records.report_daily_ngrams, stop=StopList.from_table(tables["stopwords"])
    )
    files_df = tables.stream("record_files", files_per_batch)
    return _process_available_data(
        build_writer, files_df, output_dir, records.DAILY_REPORT_TABLES
    ).read("reports")


def stream_performer_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain credit counts per performer as new and updated records arrive."""
    files_df = Tables(spark, data_dir).stream("record_files", files_per_batch)
    return _process_available_data(
        records.count_performers, files_df, output_dir, records.PERFORMER_COUNT_TABLES
    ).read("counts")


def stream_anchor_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit an alert whenever an incoming lyric is similar to a song with an anchor title."""
    tables = Tables(spark, data_dir)
    anchor_songs_df = select_seeds(
        tables["songs"], "name", tables.anchor_labels("song")
    )
    build_writer = partial(records.alert_on_resemblance, watched=anchor_songs_df)
    files_df = tables.stream("record_files", files_per_batch)
    return _process_available_data(
        build_writer, files_df, output_dir, records.ALERT_TABLES
    ).read("alerts")


def stream_crawl_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor a running crawl by counting fetches, failures and new pages per hour and page kind."""
    fetches_df = Tables(spark, data_dir).stream("fetched_pages", files_per_batch)
    return _process_available_data(
        crawl.track_progress, fetches_df, output_dir, crawl.PROGRESS_TABLES
    ).read("progress")


def stream_song_enrichment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    sites: Sites = Sites(),
) -> DataFrame:
    """Enrich songs with their performers and genres as crawled pages arrive."""
    fetches_df = Tables(spark, data_dir).stream("fetched_pages", files_per_batch)
    build_writer = partial(crawl.enrich_songs, sites=sites)
    return _process_available_data(
        build_writer, fetches_df, output_dir, crawl.ENRICHMENT_TABLES
    ).read("songs")
