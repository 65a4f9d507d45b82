"""Input tables and their schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrainery.execution import run_concurrently

SCHEMAS = {
    "songs": "song_id bigint, name string, artist string, lyric string",
    "performers": "song_id bigint, performer string",
    "genres": "song_id bigint, genre string",
    "record_files": "file_id bigint, path string, written_at timestamp, body string",
    "fetched_pages": "fetch_id bigint, kind string, url string, fetched_at timestamp, html string",
    "stopwords": "term string",
    "anchors": "anchor_id bigint, kind string, label string",
    "hash_family": "hash_id bigint, a bigint, b bigint",
    "pages": "page_id bigint, url string, html string",
    "documents": "doc_id bigint, text string, lang string, source string",
}
CATALOG_TABLES = ("songs", "performers", "genres")


@dataclass(frozen=True)
class Tables:
    """A folder that stores each table as ``<name>.parquet``, either a single file or a folder of files."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's existing and newly arriving files as a stream."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source accepts a single file only if the path is a glob pattern.
        return reader.parquet(f"{self.folder}/{name}[.]parquet")

    def catalog(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in CATALOG_TABLES}

    def anchor_labels(self, kind: str) -> DataFrame:
        """Return the user-requested titles or names (``label``) for the given anchor kind."""
        return self["anchors"].filter(F.col("kind") == kind).select("label")


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Write ``tables`` to ``folder`` as Parquet, in the layout that ``Tables`` reads."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark,
        *(
            partial(df.write.parquet, Tables(spark, folder).path(name))
            for name, df in tables.items()
        ),
    )


def create_label_table(spark: SparkSession, labels: Iterable[str]) -> DataFrame:
    """Create a DataFrame of titles or names with the same schema as ``Tables.anchor_labels``."""
    return spark.createDataFrame(
        pa.table({"label": pa.array(list(labels), pa.string())})
    )
