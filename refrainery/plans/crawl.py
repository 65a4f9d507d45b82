"""Jobs that process stored crawl data."""

from __future__ import annotations

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from refrainery.execution import (
    checkpoint,
    run_concurrently,
    materialize,
    new_shared_path,
)
from refrainery.operators import crawl
from refrainery.operators.crawl import Sites
from refrainery.operators.records import record_path
from refrainery.sources.folders import RunFolder, output_path, publish_table
from refrainery.sources.store import TableSpec, TableStore
from refrainery.sources.tables import Tables

log = logging.getLogger(__name__)

CRAWLED_RECORDS = {
    "records": TableSpec(
        "song_id bigint, url string, name string, body string", ["song_id"]
    ),
    "delivery": TableSpec("path string, body string", ["path"]),
}


def _load_pages(
    spark: SparkSession, data_dir: str, sites: Sites, *kinds: str
) -> DataFrame:
    return crawl.parse_pages(
        Tables(spark, data_dir)["fetched_pages"], kinds or crawl.PAGE_KINDS, sites
    )


def listing_links(
    spark: SparkSession, data_dir: str, sites: Sites = Sites()
) -> DataFrame:
    """Extract the song links of every listing page, in page order."""
    return crawl.extract_listing_links(_load_pages(spark, data_dir, sites, "listing"))


def song_page_fields(
    spark: SparkSession, data_dir: str, sites: Sites = Sites()
) -> DataFrame:
    """Extract the canonical title, composer and lyrics of every song page."""
    return crawl.extract_song_fields(_load_pages(spark, data_dir, sites, "song"))


def search_hits(
    spark: SparkSession, data_dir: str, sites: Sites = Sites()
) -> DataFrame:
    """Extract the title and track link of every search hit."""
    return crawl.extract_search_hits(_load_pages(spark, data_dir, sites, "search"))


def track_genres(
    spark: SparkSession, data_dir: str, sites: Sites = Sites()
) -> DataFrame:
    """Extract the genre tags of every track page."""
    return crawl.extract_track_genres(
        Tables(spark, data_dir)["fetched_pages"],
        _load_pages(spark, data_dir, sites, "track"),
    )


def search_enrichment(
    spark: SparkSession, data_dir: str, sites: Sites = Sites()
) -> DataFrame:
    """Look up the performers and genres of every searched title."""
    return crawl.build_search_enrichment(
        checkpoint(_load_pages(spark, data_dir, sites, "search", "track")), sites
    )


def enrichment_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sites: Sites = Sites(),
) -> DataFrame:
    """Report the performer and genre lookup status of every crawled song.

    Writes the ``findings`` table and a ``summary`` table of song counts per status. Logs a warning if no song gets
    performers or no song gets genres, which can indicate an incorrect URL or selector.
    """
    output_dir = output_dir or new_shared_path(spark)
    paths = [output_path(spark, output_dir, name) for name in ("findings", "summary")]
    pages_df = materialize(
        _load_pages(spark, data_dir, sites, "song", "search", "track")
    )
    findings_df = publish_table(
        crawl.get_enrichment_statuses(pages_df, sites), paths[0]
    )
    statuses_df = findings_df.selectExpr(
        "stack(2, 'performers', performer_status, 'genres', genre_status) AS (credits, status)"
    )
    summary_rows = publish_table(
        statuses_df.groupBy(*statuses_df.columns)
        .count()
        .withColumnRenamed("count", "songs"),
        paths[1],
    ).collect()
    for credit_type in ("performers", "genres"):
        status_counts = {
            row.status: row.songs for row in summary_rows if row.credits == credit_type
        }
        log.info("songs by the status of their %s: %s", credit_type, status_counts)
        if "found" not in status_counts:
            log.warning(
                "no song gets any %s; check the sites' addresses and selectors",
                credit_type,
            )
    return findings_df


def recrawl_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stored: str | None = None,
    sites: Sites = Sites(),
) -> DataFrame:
    """Merge retried and refetched pages into the stored records, preserving existing song ids.

    The ``records`` table persists in ``output_dir`` between runs. It is initialized from the Parquet table at
    ``stored`` (e.g. the output of ``pages_to_records``) if given, otherwise from each page's earliest fetch. A single
    commit replaces ``records`` and the ``delivery`` table (path, body) of added and changed records. Each returned
    record includes the ``action`` applied to it.
    """
    fetches_df = Tables(spark, data_dir)["fetched_pages"]
    store = TableStore(spark, output_dir or new_shared_path(spark), CRAWLED_RECORDS)

    def build_records(df: DataFrame) -> DataFrame:
        return materialize(
            crawl.build_song_records(
                materialize(crawl.parse_pages(df, sites=sites)), sites
            )
        )

    if not store.has("records"):
        store.replace(
            {
                "records": (
                    spark.read.parquet(stored)
                    if stored
                    else build_records(crawl.get_earliest_fetches(fetches_df))
                )
            }
        )
    reconciled_df = materialize(
        crawl.reconcile_song_ids(store.read("records"), build_records(fetches_df))
    )
    changes_df = reconciled_df.filter("action IN ('added', 'changed')").withColumn(
        "path", record_path()
    )
    store.replace({"records": reconciled_df, "delivery": changes_df})
    return reconciled_df


def crawl_frontier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sites: Sites = Sites(),
) -> DataFrame:
    """Write the pages that an interrupted crawl has yet to fetch to the ``frontier`` table."""
    path = output_path(spark, output_dir, "frontier")
    pages_df = materialize(_load_pages(spark, data_dir, sites))
    return publish_table(
        crawl.build_frontier(Tables(spark, data_dir)["fetched_pages"], pages_df, sites),
        path,
    )


def skipped_song_links(
    spark: SparkSession, data_dir: str, sites: Sites = Sites()
) -> DataFrame:
    """List the links that produce no record because their song page is missing or unusable."""
    return crawl.find_skipped_links(
        checkpoint(_load_pages(spark, data_dir, sites, "listing", "song"))
    )


def selector_extraction(
    spark: SparkSession,
    data_dir: str,
    links: str = ".//nav/ul/li/a",
    heading: str = ".//h1",
    text: str = ".//article",
) -> DataFrame:
    """Extract links, heading and text from another site's ``pages`` table using the given selectors."""
    return crawl.extract_page_content(
        Tables(spark, data_dir)["pages"].select("page_id", "html"), links, heading, text
    )


def pages_to_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sites: Sites = Sites(),
) -> DataFrame:
    """Convert crawled pages into song records with ids, performers and genres.

    Writes the ``pages``, ``records`` and ``skipped_links`` tables. A restarted run skips completed stages.
    """
    tables = Tables(spark, data_dir)
    run_folder = RunFolder(
        spark,
        output_dir or new_shared_path(spark),
        [tables.path("fetched_pages")],
        asdict(sites),
    )
    return stored_records(run_folder, tables["fetched_pages"], sites).drop("path")


def stored_records(
    run_folder: RunFolder, fetches_df: DataFrame, sites: Sites = Sites()
) -> DataFrame:
    """Build song records from fetched pages, persisting each stage's output in ``run_folder``."""
    pages_df = run_folder.table(
        "pages", lambda: crawl.parse_pages(fetches_df, sites=sites)
    )
    records_df, _ = run_concurrently(
        run_folder.spark,
        lambda: run_folder.table(
            "records",
            lambda: crawl.build_song_records(pages_df, sites).withColumn(
                "path", record_path()
            ),
        ),
        lambda: run_folder.once(
            "skipped_links", crawl.find_skipped_links(pages_df).write.parquet
        ),
    )
    return records_df
