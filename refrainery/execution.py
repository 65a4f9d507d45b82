"""Spark execution helpers for checkpointing, size-checked broadcasts, repartitioning and concurrent actions."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BROADCAST_BYTES = 64 * 1024 * 1024
SMALL_INPUT_BYTES_PER_CORE = 16 * 1024 * 1024
TEXT_BYTES_PER_TASK = 16 * 1024 * 1024
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Directory for intermediate tables while a ``temporary_tables`` context is active.
TABLE_DIR: ContextVar[str | None] = ContextVar("table_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out: on a cluster, a temporary folder would be invisible
    to the other machines and would vanish with its executor.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="refrainery-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str = "output") -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_table_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate table."""
    return f"{TABLE_DIR.get() or get_shared_dir(spark)}/table-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and compute global aggregate metrics in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return checkpointed_df, observation.get


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, enabling column pruning and accurate size statistics.

    Use this instead of ``checkpoint`` for iterative self-joins. A checkpoint inherits Spark's size estimate,
    which is squared at each self-join until computing it dominates query planning time.
    """
    path = new_table_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, size_bytes: int | None) -> DataFrame:
    """Hint a broadcast join if ``size_bytes`` is within the threshold, otherwise a sort-merge join."""
    return F.broadcast(df) if (size_bytes or 0) <= BROADCAST_BYTES else df.hint("merge")


def estimate_table_bytes(*text_columns: str) -> Column:
    """Return an aggregate that estimates a table's in-memory size as text bytes plus a fixed per-row overhead."""
    return F.sum(
        sum(
            (F.coalesce(F.octet_length(name), F.lit(0)) for name in text_columns),
            F.lit(48),
        )
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Large inputs already have enough splits and are returned without a shuffle. Streaming inputs are also unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or estimate_plan_bytes(df) > num_cores * SMALL_INPUT_BYTES_PER_CORE
    ):
        return df
    return df.repartition(num_cores, *keys)


def repartition_by_text_size(df: DataFrame, text_column: str, *keys: str) -> DataFrame:
    """Repartition to limit the bytes of ``text_column`` per task, with at least one partition per core.

    Use this for operations whose memory usage is many times their input size, making a full input split too large.
    """
    num_partitions = (
        df.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    ) // TEXT_BYTES_PER_TASK + 1
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def estimate_plan_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def repartition_full_width(df: DataFrame, *keys: str, at_least: int = 1) -> DataFrame:
    """Repartition to the configured shuffle partition count or ``at_least``, whichever is larger.

    Use this before a step that is expensive relative to its input size. Adaptive query execution (AQE) sizes
    partitions by input bytes and would otherwise coalesce them into too few tasks.
    """
    return df.repartition(max(get_shuffle_partitions(df.sparkSession), at_least), *keys)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.createDataFrame(spark.sparkContext.emptyRDD(), schema).limit(0)


def bind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind ``df`` to ``session`` and its configuration. A union inherits the session of its left operand."""
    return (
        df if df.sparkSession is session else empty_table(session, df.schema).union(df)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle."""
    get_shared_dir(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
