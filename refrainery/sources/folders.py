"""Atomic output folders, so that an interrupted job never exposes partial output.

Each output is written to a hidden staging path and then renamed. Like Spark's streaming checkpoints, this
requires a file system with atomic renames. Existing data is never overwritten or deleted: a replaceable
output gets a new numbered version instead.
"""

from __future__ import annotations

import copy
import hashlib
import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from refrainery.execution import TABLE_DIR, new_shared_path

Writer = Callable[[str], Any]
RUN_MANIFEST_FILE = "_run.json"
VERSION_NAME_PATTERN = re.compile(r"v([0-9]{8,})")


class Location:
    """A path on any Hadoop-compatible file system available to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self.files = self.path.getFileSystem(spark._jsc.hadoopConfiguration())

    def at(self, path) -> Location:
        """Return a location for another Hadoop ``Path`` on the same file system."""
        other = copy.copy(self)
        other.path = path
        return other

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self.files.makeQualified(self.path).toString()

    def exists(self) -> bool:
        return self.files.exists(self.path)

    def children(self) -> list[str]:
        return (
            [entry.getPath().getName() for entry in self.files.listStatus(self.path)]
            if self.exists()
            else []
        )

    def size(self) -> int:
        return self.files.getContentSummary(self.path).getLength()

    def fingerprint(self) -> list[int]:
        """Return the size in bytes, file count and modification time, for change detection."""
        summary = self.files.getContentSummary(self.path)
        modified_ms = self.files.getFileStatus(self.path).getModificationTime()
        return [summary.getLength(), summary.getFileCount(), modified_ms]

    def rename(self, target: Location) -> None:
        if target.exists() or not self.files.rename(self.path, target.path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def read_bytes(self) -> bytes:
        stream = self.files.open(self.path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_text(self, text: str) -> None:
        stream = self.files.create(self.path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


def _require_new_location(spark: SparkSession, path: str) -> Location:
    target = Location(spark, path)
    if target.exists():
        raise FileExistsError(f"{path} exists already; choose a new output folder")
    return target


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the output path for ``name``. Call this before doing any work to fail fast if it already exists."""
    path = f"{output_dir or new_shared_path(spark)}/{name}"
    _require_new_location(spark, path)
    return path


def publish(spark: SparkSession, path: str, write: Writer) -> None:
    """Call ``write`` on a hidden staging path next to ``path``, then rename it to ``path`` on success."""
    target = _require_new_location(spark, path)
    parent, separator, _ = path.rstrip("/").rpartition("/")
    staging_path = f"{parent}{separator}_unfinished-{uuid.uuid4().hex}"
    write(staging_path)
    Location(spark, staging_path).rename(target)


def publish_table(
    df: DataFrame, path: str, options: Mapping[str, Any] | None = None
) -> DataFrame:
    """Publish ``df`` as Parquet and read it back to avoid recomputation."""
    publish(df.sparkSession, path, df.write.options(**options or {}).parquet)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_table(spark: SparkSession, df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` in a temporary folder that is deleted when the context exits."""
    path = new_shared_path(spark, "scratch")
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        temp_location = Location(spark, path)
        temp_location.files.delete(temp_location.path, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Store intermediate tables in a temporary folder that is deleted when the context exits.

    Results are evaluated lazily and depend on these tables, so write or collect them inside the block.
    """
    temp_location = Location(spark, folder := new_shared_path(spark, "tables"))
    token = TABLE_DIR.set(folder)
    try:
        yield
    finally:
        TABLE_DIR.reset(token)
        temp_location.files.delete(temp_location.path, True)


def list_versions(spark: SparkSession, folder: str) -> list[int]:
    matches = map(VERSION_NAME_PATTERN.fullmatch, Location(spark, folder).children())
    return sorted(int(match[1]) for match in matches if match)


def format_version_name(version: int) -> str:
    return f"v{version:08d}"


def publish_version(spark: SparkSession, folder: str, write: Writer) -> str:
    """Atomically publish the next version of ``folder`` and return its path."""
    path = _next_version_path(spark, folder)
    publish(spark, path, write)
    return path


def _next_version_path(spark: SparkSession, folder: str) -> str:
    return f"{folder}/{format_version_name(max(list_versions(spark, folder), default=-1) + 1)}"


def current_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest version in ``folder``, or ``folder`` itself if it is unversioned."""
    versions = list_versions(spark, folder)
    return f"{folder}/{format_version_name(versions[-1])}" if versions else folder


class RunFolder:
    """The outputs of a resumable run. A restart reuses completed outputs and builds the rest.

    A manifest records the run's settings and inputs. A restart with different ones is rejected, so that
    stale and new outputs are never mixed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        inputs: Iterable[str],
        settings: Mapping[str, Any],
    ):
        self.spark = spark
        self.folder = folder
        manifest = _build_run_manifest(spark, inputs, settings)
        manifest_path = self.once(
            RUN_MANIFEST_FILE, lambda path: Location(spark, path).write_text(manifest)
        )
        if Location(spark, manifest_path).read_text() != manifest:
            raise ValueError(
                f"{folder} belongs to a run with other inputs or settings; choose a new output folder"
            )

    def has(self, name: str) -> bool:
        return Location(self.spark, f"{self.folder}/{name}").exists()

    def once(self, name: str, write: Writer) -> str:
        """Publish the output ``name`` unless it already exists, and return its path."""
        path = f"{self.folder}/{name}"
        if not self.has(name):
            publish(self.spark, path, write)
        return path

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the Parquet table ``name``, calling ``build`` to create it only if it does not exist."""
        return self.spark.read.parquet(
            self.once(name, lambda path: build().write.parquet(path))
        )


def publish_run(
    spark: SparkSession,
    folder: str,
    inputs: Sequence[str],
    settings: Mapping[str, Any],
    build: Callable[[RunFolder], Any],
) -> str:
    """Run ``build`` in a staging ``RunFolder``, publish it as the next version of ``folder`` and return its path.

    If the current version has the same inputs and settings, return its path without rebuilding.
    """
    manifest = _build_run_manifest(spark, inputs, settings)
    current_path = current_version_path(spark, folder)
    manifest_location = Location(spark, f"{current_path}/{RUN_MANIFEST_FILE}")
    if manifest_location.exists() and manifest_location.read_text() == manifest:
        return current_path
    staging_path = (
        f"{folder}/_unfinished-{hashlib.sha256(manifest.encode()).hexdigest()[:32]}"
    )
    build(RunFolder(spark, staging_path, inputs, settings))
    path = _next_version_path(spark, folder)
    Location(spark, staging_path).rename(Location(spark, path))
    return path


def _build_run_manifest(
    spark: SparkSession, inputs: Iterable[str], settings: Mapping[str, Any]
) -> str:
    locations = {path: Location(spark, path) for path in inputs}
    fingerprints = {
        path: location.fingerprint()
        for path, location in locations.items()
        if location.exists()
    }
    return json.dumps(
        {"inputs": fingerprints, "settings": settings}, sort_keys=True, indent=1
    )
