"""Keyed merge-on-read Parquet tables with upserts and atomic multi-table commits.

Each commit atomically publishes one version folder. An upsert writes only the changed rows as a delta,
which readers merge into the base snapshot with an anti join. Write volume therefore scales with the size
of the change rather than the table. Each version has a ``_tables.json`` manifest listing the folders that
make up every table; folders not referenced by the latest manifest are no longer needed.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from refrainery.execution import checkpoint, run_concurrently, empty_table
from refrainery.operators.relational import select_seeds, semi_join, anti_join
from refrainery.sources.folders import (
    Location,
    publish,
    format_version_name,
    list_versions,
)

# Compact a table once it has this many delta folders. The deltas are merged into the base snapshot if they
# total at least REWRITE_SHARE of its size, and otherwise into a single delta.
MOST_CHANGE_FOLDERS = 16
REWRITE_SHARE = 0.25
SLOT, SLOTS = "_slot", 2**16
SLOTTED_GROUP_BYTES = 1024 * 1024
MANIFEST_FILE = "_tables.json"


class TableSpec(NamedTuple):
    """A table's schema and upsert key. The key does not have to be unique.

    With ``counters``, changes are added to the key's row instead of replacing it, and all-zero rows are dropped.
    Files are partitioned by ``partition_by``. A ``slotted`` table is sorted by a hash bucket (slot) of its first
    key column and written in small row groups, so that lookups can skip most of them.
    """

    schema: str
    key: Sequence[str]
    counters: bool = False
    partition_by: Sequence[str] = ()
    slotted: bool = False


class ChangeSet(NamedTuple):
    """``rows`` replace all stored rows with the same keys; stored rows with a key in ``deleted`` are always removed."""

    rows: DataFrame
    deleted: DataFrame | None = None


def _slot(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(SLOTS)).cast("int")


class TableStore:
    """A folder of keyed tables with one writer and any number of readers."""

    def __init__(
        self, spark: SparkSession, folder: str, tables: Mapping[str, TableSpec]
    ):
        self.spark = spark
        self.folder = folder
        self.tables = tables
        self._commits = max(list_versions(spark, folder), default=-1) + 1

    def commits(self) -> int:
        """Return the commit count, which is also the next version number."""
        while self._at(format_version_name(self._commits)).exists():
            self._commits += 1
        return self._commits

    def has(self, name: str) -> bool:
        return name in self._listing()

    def read(self, name: str) -> DataFrame:
        """Return the table's current snapshot. Later commits do not affect the returned DataFrame."""
        return self._read_part(name, F.lit(True))

    def look_up(self, name: str, values: DataFrame) -> DataFrame:
        """Return the rows whose first key column is in the single-column DataFrame ``values``.

        The table must be slotted or partitioned. Only the matching slots or partitions are read, and their number
        is bounded regardless of the size of ``values``.
        """
        spec = self.tables[name]
        if not self.has(name):
            return self.read(name)
        column = spec.key[0]
        values = (
            values.toDF(column)
            .to(StructType([StructType.fromDDL(spec.schema)[column]]))
            .dropna()
        )
        filter_values = [
            value
            for (value,) in values.select(_slot(column) if spec.slotted else column)
            .distinct()
            .collect()
        ]
        if not spec.slotted or not filter_values:
            return self._read_part(name, F.col(column).isin(filter_values))
        slot_filter = (
            F.expr(f"{SLOT} IN ({','.join(map(str, filter_values))})")
            if len(filter_values) <= SLOTS / 2
            else F.lit(True)
        )
        return select_seeds(
            self._read_part(name, slot_filter), column, values.distinct()
        )

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace the full contents of the given tables in a single commit."""
        self._commit(
            {name: ([], self._conform(name, df)) for name, df in tables.items()}
        )

    def upsert(self, changes: Mapping[str, ChangeSet]) -> None:
        """Apply changes to the given tables in a single commit."""
        manifest = self._listing()
        self._commit(
            {
                name: self._apply(name, manifest.get(name, []), change)
                for name, change in changes.items()
            }
        )

    def adding(self, name: str, increments: DataFrame) -> ChangeSet:
        """Build a change set that adds ``increments`` to a counter table and deletes rows that reach zero."""
        existing = self.read(name)
        key = self.tables[name].key
        counter_cols = [column for column in existing.columns if column not in key]
        sums = [F.sum(column).alias(column) for column in counter_cols]
        net = increments.groupBy(*key).agg(*sums)
        totals = checkpoint(
            net.unionByName(semi_join(existing, net, key)).groupBy(*key).agg(*sums)
        )
        is_zero = F.greatest(F.lit(0), *map(F.abs, counter_cols)) == 0
        return ChangeSet(totals.filter(~is_zero), deleted=totals.filter(is_zero))

    def _apply(
        self, name: str, folders: list[str], change: ChangeSet
    ) -> tuple[list[str], DataFrame]:
        """Return the folders to retain and the rows to write to a new folder, compacting if needed."""
        df = self._conform(name, change.rows)
        if self.tables[name].counters:
            df = self._summed(name, [df])
        if not folders:
            return [], df
        delta = df.withColumn("_deleted", F.lit(False))
        if change.deleted is not None:
            tombstones = change.deleted.select(
                *self.tables[name].key, F.lit(True).alias("_deleted")
            )
            delta = delta.unionByName(tombstones, allowMissingColumns=True)
        base_folder, *delta_folders = folders
        if len(delta_folders) < MOST_CHANGE_FOLDERS:
            return folders, delta
        deltas = [*self._read_changes(name, delta_folders), delta]
        if (
            sum(self._at(folder).size() for folder in delta_folders)
            < REWRITE_SHARE * self._at(base_folder).size()
        ):
            return [base_folder], self._newest(name, deltas)
        return [], self._overlay(name, base_folder, deltas)

    def _commit(self, outputs: Mapping[str, tuple[list[str], DataFrame]]) -> None:
        version = format_version_name(self.commits())
        manifest = self._listing() | {
            name: [*retained, f"{version}/{name}"]
            for name, (retained, _) in outputs.items()
        }

        def write_version(path: str) -> None:
            writes = (
                partial(self._write, name, df, f"{path}/{name}")
                for name, (_, df) in outputs.items()
            )
            run_concurrently(self.spark, *writes)
            Location(self.spark, f"{path}/{MANIFEST_FILE}").write_text(
                json.dumps(manifest, indent=1)
            )

        publish(self.spark, f"{self.folder}/{version}", write_version)

    def _write(self, name: str, df: DataFrame, path: str) -> None:
        spec = self.tables[name]
        if spec.slotted:
            sort_cols = [SLOT, *spec.key]
            df = (
                df.withColumn(SLOT, _slot(spec.key[0]))
                .repartitionByRange(*sort_cols)
                .sortWithinPartitions(*sort_cols)
            )
        writer = (
            df.write.option("parquet.block.size", SLOTTED_GROUP_BYTES)
            if spec.slotted
            else df.write
        )
        writer.partitionBy(*spec.partition_by).parquet(path)

    def _read(
        self, schema: str, folder: str, predicate: Column | None = None
    ) -> DataFrame:
        df = self.spark.read.schema(f"{schema}, {SLOT} int").parquet(
            f"{self.folder}/{folder}"
        )
        return (df if predicate is None else df.filter(predicate)).select(
            *StructType.fromDDL(schema).names
        )

    def _read_part(self, name: str, predicate: Column) -> DataFrame:
        """Read the current rows matching ``predicate``, which must depend only on the key."""
        folders = self._listing().get(name)
        if not folders:
            return empty_table(self.spark, self.tables[name].schema)
        return self._overlay(
            name,
            folders[0],
            self._read_changes(name, folders[1:], predicate),
            predicate,
        )

    def _summed(self, name: str, dfs: Sequence[DataFrame]) -> DataFrame:
        key = self.tables[name].key
        combined = reduce(DataFrame.union, (df.drop("_deleted") for df in dfs))
        counter_cols = [column for column in combined.columns if column not in key]
        totals = combined.groupBy(*key).agg(
            *(F.sum(column).alias(column) for column in counter_cols)
        )
        return totals.filter(
            F.greatest(F.lit(0), *map(F.abs, counter_cols)) > 0
        ).select(*combined.columns)

    def _at(self, path: str) -> Location:
        return Location(self.spark, f"{self.folder}/{path}")

    def _listing(self) -> dict[str, list[str]]:
        """Read the latest manifest: each table's base folder followed by its delta folders, oldest first."""
        num_commits = self.commits()
        return (
            json.loads(
                self._at(
                    f"{format_version_name(num_commits - 1)}/{MANIFEST_FILE}"
                ).read_text()
            )
            if num_commits
            else {}
        )

    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        return df.to(StructType.fromDDL(self.tables[name].schema))

    def _read_changes(
        self, name: str, folders: Sequence[str], predicate: Column | None = None
    ) -> list[DataFrame]:
        return [
            self._read(
                f"{self.tables[name].schema}, _deleted boolean", folder, predicate
            )
            for folder in folders
        ]

    def _newest(self, name: str, deltas: Sequence[DataFrame]) -> DataFrame:
        """Merge deltas, keeping each key's rows from the latest delta that contains it. Counters are summed instead."""
        if self.tables[name].counters:
            return self._summed(name, deltas).withColumn("_deleted", F.lit(False))
        if len(deltas) == 1:
            return deltas[0]
        key = self.tables[name].key
        combined = reduce(
            DataFrame.union,
            (df.withColumn("_step", F.lit(step)) for step, df in enumerate(deltas)),
        )
        latest_steps = combined.groupBy(*key).agg(F.max("_step").alias("_step"))
        return semi_join(combined, latest_steps, [*key, "_step"]).drop("_step")

    def _overlay(
        self,
        name: str,
        folder: str,
        deltas: Sequence[DataFrame],
        predicate: Column | None = None,
    ) -> DataFrame:
        key = self.tables[name].key
        base = self._read(self.tables[name].schema, folder, predicate)
        if not deltas:
            return base
        if self.tables[name].counters:
            return self._summed(name, [base, *deltas])
        upserts = self._newest(name, deltas).filter("NOT _deleted").drop("_deleted")
        return anti_join(base, reduce(DataFrame.union, deltas), key).union(upserts)
