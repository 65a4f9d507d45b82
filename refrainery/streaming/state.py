"""Per-key streaming state. Each batch looks up only its own keys, regardless of how long the stream has run."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrainery.execution import materialize
from refrainery.operators.relational import get_latest_by_key, semi_join

VERSION, SEEN = "_version", "_seen"


def deduplicate_stream(
    df: DataFrame, key: Sequence[str], watermark: tuple[str, str] | None = None
) -> DataFrame:
    """Deduplicate a stream by ``key``. Per-key state is kept indefinitely or until a ``watermark`` (column, delay)."""
    df = _deduplicate_within_batches(df, key)
    return (df.withWatermark(*watermark) if watermark else df).dropDuplicates(list(key))


def _deduplicate_within_batches(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one row per key in each Arrow batch, so that a hot key does not overload a single task."""

    def drop_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.flatnonzero(~batch.select(list(key)).to_pandas().duplicated())
            )

    return df.mapInArrow(drop_duplicates, df.schema)


@dataclass(frozen=True)
class LatestVersionAggregator:
    """Tracks the maximum ``version`` (a list of SQL expressions) per ``key`` in a streaming aggregation.

    State holds only the version and a count, so it stays small regardless of row size, and hot keys are partially
    aggregated before the shuffle. Data rows bypass the aggregation and are joined to its updates in each batch.
    """

    key: Sequence[str]
    version: Sequence[str]

    def track(self, df: DataFrame) -> DataFrame:
        """Union the stream ``df`` with one state row for every key updated in each batch."""
        versioned_df = df.withColumn(
            VERSION, F.expr(f"struct({', '.join(self.version)})")
        )
        state_df = versioned_df.groupBy(*self.key).agg(
            F.max(VERSION).alias(VERSION), F.count("*").alias(SEEN)
        )
        return versioned_df.unionByName(state_df, allowMissingColumns=True)

    def winners(self, batch_df: DataFrame) -> DataFrame:
        """Return the latest row per key in a batch from ``track``, unless an earlier batch had a newer version.

        A redelivered latest row is returned again, so downstream writes must be idempotent.
        """
        data_df, state_df = self._parts(batch_df)
        latest_df = semi_join(
            get_latest_by_key(data_df, self.key, [VERSION]),
            state_df,
            [*self.key, VERSION],
        )
        return materialize(latest_df.drop(VERSION, SEEN))

    def seen_before(self, batch_df: DataFrame, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key appeared in an earlier batch. Only these can supersede stored rows."""
        data_df, state_df = self._parts(batch_df)
        counts_df = data_df.select(*self.key, F.lit(-1).alias(SEEN)).union(
            state_df.select(*self.key, SEEN)
        )
        return semi_join(
            df,
            counts_df.groupBy(*self.key)
            .agg(F.sum(SEEN).alias(SEEN))
            .where(F.col(SEEN) > 0),
            self.key,
        )

    @staticmethod
    def _parts(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        tracked_df = batch_df.where(F.col(VERSION).isNotNull())
        return tracked_df.where(F.col(SEEN).isNull()), tracked_df.where(
            F.col(SEEN).isNotNull()
        )
