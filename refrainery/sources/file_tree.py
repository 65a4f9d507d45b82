"""Recursively read all files in a folder into a DataFrame.

Spark's built-in file scan silently skips empty and hidden files, and keeps the entire listing on the driver. This
module lists folders breadth-first on the executors, then distributes the file reads across tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrainery.execution import checkpoint_with_metrics, materialize
from refrainery.sources.folders import Location

FILE_SCHEMA = "name string, size_bytes bigint, modified_ms bigint, content binary"
FILES_PER_TASK = 10_000
BYTES_PER_TASK = 128 * 1024 * 1024
BYTES_PER_BATCH = 16 * 1024 * 1024
# Each small file costs a round trip, so every task reads several concurrently.
MAX_CONCURRENT_READS = 8
# Matches file and folder names that Spark's file scan treats as hidden.
HIDDEN_PATH_PATTERN = re.compile(r"(\A|/)[._]|\._COPYING_(/|\Z)")


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return (name, size_bytes, modified_ms, content) for all files recursively, including empty and hidden ones.

    ``name`` is the path relative to ``folder``. ``content`` is null if read permission is denied or the file was
    deleted after listing.
    """
    location = Location(spark, folder)
    if not location.files.isDirectory(location.path):
        raise NotADirectoryError(f"{folder} is not a folder")
    java_uri = location.files.makeQualified(location.path).toUri()
    uri = f"{java_uri.getScheme()}://{java_uri.getAuthority() or ''}{quote(java_uri.getPath())}"
    try:
        fs, root = FileSystem.from_uri(uri)
    except (pa.ArrowException, OSError):
        return _read_files_with_hadoop(spark, location)
    return _read_listed_files(*_list_files_distributed(spark, fs, root), fs, root)


def _list_files_distributed(
    spark: SparkSession, fs: FileSystem, root: str
) -> tuple[DataFrame, int]:
    """Return the file metadata and the number of tasks to use for reading the files."""
    schema = pa.schema(
        {"name": pa.string(), "size_bytes": pa.int64(), "modified_ms": pa.int64()}
    )

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parent in (name for batch in batches for name in batch["name"].to_pylist()):
            entries = fs.get_file_info(FileSelector(f"{root}/{parent}"))
            rows = [
                (parent + e.base_name, e.size, (e.mtime_ns or 0) // 10**6)
                for e in entries
                if e.is_file
            ]
            rows += [
                (f"{parent}{e.base_name}/", None, None)
                for e in entries
                if e.type == FileType.Directory
            ]
            if rows:
                yield from pa.table(
                    list(map(list, zip(*rows))), schema=schema
                ).to_batches(FILES_PER_TASK)

    parallelism = spark.sparkContext.defaultParallelism
    is_folder = F.col("size_bytes").isNull()
    folders = spark.sql("SELECT '' AS name")
    num_pending = 1
    files_by_level = []
    task_estimate = 0.0
    while num_pending:
        entries, metrics = checkpoint_with_metrics(
            folders.repartition(min(num_pending, 4 * parallelism)).mapInArrow(
                list_folders, FILE_SCHEMA.rpartition(",")[0]
            ),
            folders=F.count_if(is_folder),
            load=F.sum(F.col("size_bytes") / BYTES_PER_TASK + 1 / FILES_PER_TASK),
        )
        files_by_level.append(entries.filter(~is_folder))
        folders = entries.filter(is_folder)
        num_pending = metrics["folders"]
        task_estimate = task_estimate + (metrics["load"] or 0)
    return reduce(DataFrame.union, files_by_level), max(
        parallelism, round(task_estimate)
    )


def _read_listed_files(
    listing: DataFrame, num_tasks: int, fs: FileSystem, root: str
) -> DataFrame:
    def read_content(name: str) -> bytes | None:
        try:
            with fs.open_input_file(f"{root}/{name}") as file:
                return file.read()
        except (FileNotFoundError, PermissionError):
            return None

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(MAX_CONCURRENT_READS) as pool:
            for batch in batches:
                chunk_ids = np.cumsum(batch["size_bytes"].to_numpy()) // BYTES_PER_BATCH
                for files in (
                    batch.filter(chunk_ids == chunk_id)
                    for chunk_id in np.unique(chunk_ids)
                ):
                    contents = pa.array(
                        pool.map(read_content, files["name"].to_pylist()), pa.binary()
                    )
                    yield files.append_column("content", contents)

    return listing.repartition(num_tasks, "name").mapInArrow(read_batches, FILE_SCHEMA)


def _read_files_with_hadoop(spark: SparkSession, location: Location) -> DataFrame:
    """Read through Hadoop when Arrow cannot open the file system. The driver reads only the files Spark skips."""
    root = location.qualified() + "/"
    escaped_root = re.sub(r"([\\*?\[\]{}])", r"\\\1", root)
    scanned = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(escaped_root)
    )
    name = F.substr("path", F.lit(len(root) + 1)).alias("name")
    scanned = scanned.select(
        name, "length", F.unix_millis("modificationTime"), "content"
    )
    dfs = [
        scanned.filter(
            ~F.col("name").rlike(HIDDEN_PATH_PATTERN.pattern.replace("Z", "z"))
        )
    ]
    rows = []
    batch_fill_ratio = 0.0
    for row in _read_skipped_files(location, location.path, ""):
        rows.append(row)
        batch_fill_ratio += row[1] / BYTES_PER_BATCH + 1 / FILES_PER_TASK
        if batch_fill_ratio >= 1:
            dfs.append(materialize(spark.createDataFrame(rows, FILE_SCHEMA)))
            rows, batch_fill_ratio = [], 0.0
    return reduce(DataFrame.union, dfs, spark.createDataFrame(rows, FILE_SCHEMA))


def _read_skipped_files(
    location: Location, folder, prefix: str
) -> Iterator[tuple[str, int, int, bytes]]:
    for entry in location.files.listStatus(folder):
        path = entry.getPath()
        name = prefix + path.getName()
        if entry.isDirectory():
            yield from _read_skipped_files(location, path, f"{name}/")
        elif not (size := entry.getLen()) or HIDDEN_PATH_PATTERN.search(name):
            yield name, size, entry.getModificationTime(), (
                location.at(path).read_bytes() if size else b""
            )
