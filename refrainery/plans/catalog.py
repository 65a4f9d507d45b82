"""Jobs that load, validate, export and update the catalogue."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrainery.execution import materialize, new_shared_path
from refrainery.operators import catalog, entries, records
from refrainery.sources import text_files
from refrainery.sources.folders import Location, publish, publish_table, publish_version
from refrainery.sources.store import ChangeSet, TableSpec, TableStore
from refrainery.sources.tables import CATALOG_TABLES, SCHEMAS, Tables, write_tables

log = logging.getLogger(__name__)

PARSED_COLUMNS = ("song_id", "name", "artist", "lyric", "performers", "genres")
STORED_CATALOG = {
    name: TableSpec(SCHEMAS[name], ["song_id"]) for name in CATALOG_TABLES
}


def normalize_corpus(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    line_separator: str = ".",
) -> DataFrame:
    """Parse the ``record_files`` table into a CSV catalogue. A rerun replaces its three tables together."""
    parsed_df = materialize(
        records.get_latest_records(
            Tables(spark, data_dir)["record_files"], line_separator
        )
    )
    text_files.replace_catalog_csv(
        spark,
        records.build_catalog_tables(parsed_df),
        output_dir or new_shared_path(spark),
    )
    return parsed_df.select(*PARSED_COLUMNS)


def normalize_record_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    line_separator: str = ".",
) -> DataFrame:
    """Ingest a folder of single-song text files with ``record_folder_ingest`` and return the parsed songs."""
    classified_df = record_folder_ingest(
        spark, data_dir, output_dir or new_shared_path(spark), line_separator
    )
    return classified_df.filter("verdict = 'current'").select(*PARSED_COLUMNS)


def record_folder_ingest(
    spark: SparkSession, input_dir: str, output_dir: str, line_separator: str = "."
) -> DataFrame:
    """Ingest a folder of single-song text files into a CSV catalogue and return each file's validation status.

    The ``verdict`` column holds the first status that applies: 'bad_name', 'empty', 'unreadable', 'too_short',
    'superseded' or 'current'. Current files are loaded into the catalogue; all others are listed in ``skipped_files``.
    A rerun replaces the four tables together. The input folder is never modified.
    """
    if f"{Location(spark, output_dir).qualified()}/".startswith(
        f"{Location(spark, input_dir).qualified()}/"
    ):
        raise ValueError("the output folder must lie outside the input folder")
    classified_df = materialize(
        records.classify_folder_files(
            text_files.read_record_folder(spark, input_dir), line_separator
        )
    )
    skipped_df = classified_df.filter("verdict != 'current'").drop(*records.FIELDS)
    tables = records.build_catalog_tables(
        classified_df.filter("verdict = 'current'")
    ) | {"skipped_files": skipped_df}
    text_files.replace_catalog_csv(spark, tables, output_dir)
    log.info(
        "files by verdict: %s", dict(classified_df.groupBy("verdict").count().collect())
    )
    return classified_df


def record_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the validation status of each incoming file and write rejected files to the ``quarantine`` table."""
    files_df = Tables(spark, data_dir)["record_files"]
    publish_table(
        records.get_rejected_records(files_df),
        f"{output_dir or new_shared_path(spark)}/quarantine",
    )
    return records.classify_record_versions(files_df)


def catalog_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the catalogue as CSV to the ``catalog`` folder, read it back and return the union of its tables."""
    catalog_dir = f"{output_dir or new_shared_path(spark)}/catalog"
    publish(
        spark,
        catalog_dir,
        partial(text_files.write_catalog_csv, Tables(spark, data_dir).catalog()),
    )
    column_renames = dict.fromkeys(records.CREDIT_COLUMNS.values(), "credit")
    reloaded_dfs = (
        text_files.read_catalog_csv(spark, catalog_dir, name).select(
            F.lit(name).alias("source"), "*"
        )
        for name in CATALOG_TABLES
    )
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(
        union_by_name, (df.withColumnsRenamed(column_renames) for df in reloaded_dfs)
    )


def catalog_record_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the catalogue to the ``records`` table in the single-song record format."""
    exported_df = records.export_records(**Tables(spark, data_dir).catalog())
    return publish_table(exported_df, f"{output_dir or new_shared_path(spark)}/records")


def catalog_integrity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report missing values, duplicate credits and orphaned credits in the ``findings`` table."""
    findings_df = catalog.find_integrity_issues(**Tables(spark, data_dir).catalog())
    return publish_table(
        findings_df, f"{output_dir or new_shared_path(spark)}/findings"
    )


def title_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group remixes, covers and other songs with the same title by canonical title."""
    tables = Tables(spark, data_dir)
    return catalog.find_shared_titles(tables["songs"], tables["performers"])


def unify_credit_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize the case, whitespace and Unicode form of credit names and return each name's spelling variants.

    All three normalized catalogue tables are published atomically as the next version in ``output_dir``.
    """
    tables = Tables(spark, data_dir).catalog()
    publish_version(
        spark,
        output_dir or new_shared_path(spark),
        partial(write_tables, catalog.normalize_catalog_names(**tables)),
    )
    return catalog.summarize_credit_spellings(**tables)


def merge_song_entries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = entries.THRESHOLD,
) -> DataFrame:
    """Deduplicate songs with the same title and composer and near-identical lyrics, merging their credits.

    The merged catalogue and the ``kept_ids`` table, which maps each original id to its canonical id, are published
    atomically as the next version in ``output_dir``.
    """
    tables = Tables(spark, data_dir).catalog()
    id_mapping_df = materialize(
        entries.resolve_canonical_ids(tables["songs"], threshold)
    )
    merged_tables = entries.build_merged_tables(id_mapping_df, **tables) | {
        "kept_ids": id_mapping_df
    }
    version_dir = publish_version(
        spark,
        output_dir or new_shared_path(spark),
        partial(write_tables, merged_tables),
    )
    return entries.build_merged_entries(
        id_mapping_df, **Tables(spark, version_dir).catalog()
    )


def upsert_songs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming records into the stored songs and return each song with the ``action`` applied to it."""
    store, incoming_tables = _load_store_and_delivery(
        spark, data_dir, output_dir, ["songs"]
    )
    existing_df = store.read("songs").selectExpr("song_id", "'replaced' AS action")
    store.upsert({"songs": ChangeSet(incoming_tables["songs"])})
    actions_df = (
        incoming_tables["songs"]
        .select("song_id")
        .join(existing_df, "song_id", "left")
        .fillna("inserted", "action")
    )
    return (
        store.read("songs").join(actions_df, "song_id", "left").fillna("kept", "action")
    )


def upsert_credits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the stored performers and genres of every incoming song in a single commit."""
    store, incoming_tables = _load_store_and_delivery(
        spark, data_dir, output_dir, list(records.CREDIT_COLUMNS)
    )
    store.upsert(
        {name: ChangeSet(incoming_tables[name]) for name in records.CREDIT_COLUMNS}
    )
    merged_dfs = (
        store.read(name).select(F.lit(kind), "song_id", kind)
        for name, kind in records.CREDIT_COLUMNS.items()
    )
    credits_df = reduce(DataFrame.union, merged_dfs).toDF("kind", "song_id", "credit")
    return credits_df.groupBy(*credits_df.columns).agg(F.count("*").alias("copies"))


def delivery(tables: Tables) -> dict[str, DataFrame]:
    """Build the three catalogue tables from the latest incoming record for each song."""
    return records.build_catalog_tables(
        materialize(records.get_latest_records(tables["record_files"]))
    )


def _load_store_and_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None, names: Sequence[str]
) -> tuple[TableStore, dict[str, DataFrame]]:
    """Return the store and incoming tables, initializing any missing table in ``names`` from its input table."""
    tables = Tables(spark, data_dir)
    store = TableStore(spark, output_dir or new_shared_path(spark), STORED_CATALOG)
    missing_tables = {name: tables[name] for name in names if not store.has(name)}
    if missing_tables:
        store.replace(missing_tables)
    return store, delivery(tables)
