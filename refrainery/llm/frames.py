"""DataFrame helpers for adding result columns and managing an operator's intermediate tables."""

from __future__ import annotations

import threading
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refrainery.execution import new_shared_path, new_table_path, repartition_if_small
from refrainery.sources.folders import Location

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_active_writes: dict[SparkSession, tuple[int, str]] = {}
_active_writes_lock = threading.Lock()


def text_bytes(text: Column | str) -> Column:
    """Return the text as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def text_key(text: Column | str) -> Column:
    """Hash the text to a 16-byte join and grouping key. Null has the same key as an empty string."""
    return F.unhex(F.substring(F.sha2(text_bytes(text), 256), 1, 32))


def select_keyed_texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Select ``doc_id``, the hash ``key`` and ``text`` as bytes, repartitioning small inputs to use all cores."""
    return repartition_if_small(
        docs.select(doc_id, text_key(text), text_bytes(text)).toDF(
            "doc_id", "key", "text"
        )
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names."""
    temp_name = unused_column_name(df, "_record")
    struct_df = df.withColumn(temp_name, struct_col)
    return struct_df.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in struct_df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left join ``df`` on the expression ``key`` to ``lookup_df``, whose ``key`` column must be unique.

    Returns ``df`` with an added struct column, and that column's name. The struct holds the non-key columns of
    ``lookup_df``, and is null for unmatched rows.
    """
    key_name = unused_column_name(df, "_key")
    result_name = unused_column_name(df, "_found")
    right_df = lookup_df.select(
        F.col("key").alias(key_name),
        F.struct(*lookup_df.drop("key").columns).alias(result_name),
    )
    return (
        df.withColumn(key_name, key).join(right_df, key_name, "left").drop(key_name),
        result_name,
    )


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back. The default path is on shared storage, so it survives executor loss.

    This truncates the lineage, so the upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    path = path or new_table_path(spark)
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable ``SHUFFLE_CLEANUP_CONF``, restoring its original value when the last concurrent write finishes."""
    with _active_writes_lock:
        num_writes, original_value = _active_writes.get(spark) or (
            0,
            spark.conf.get(SHUFFLE_CLEANUP_CONF),
        )
        _active_writes[spark] = num_writes + 1, original_value
        spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _active_writes_lock:
            if num_writes := _active_writes.pop(spark)[0] - 1:
                _active_writes[spark] = num_writes, original_value
            else:
                spark.conf.set(SHUFFLE_CLEANUP_CONF, original_value)


class ScratchSpace:
    """A temporary directory on shared storage for one operator call's intermediate tables, deleted on exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = new_shared_path(spark, "scratch")
        self.tables = 0
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        self._remove(self.folder)

    def table(self, df: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialize ``df`` as a scratch table, then delete the earlier table ``replacing``, if given."""
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        table = materialize(df, path)
        self._paths[table] = path
        if replacing is not None:
            self._remove(self._paths.pop(replacing))
        return table

    def _remove(self, path: str) -> None:
        location = Location(self.spark, path)
        location.files.delete(location.path, True)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group from a partition sorted by ``key``. Much cheaper than one UDF call per group."""
    slices, current_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(
            np.r_[True, keys[1:] != keys[:-1]][: len(keys)]
        ).tolist()
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            if slices and keys[start] != current_key:
                yield slices[0] if len(slices) == 1 else pa.concat_batches(slices)
                slices = []
            slices.append(batch.slice(start, end - start))
            current_key = keys[start]
    if slices:
        yield pa.concat_batches(slices)
