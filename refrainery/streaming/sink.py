"""Shared sink for all streaming jobs: one atomic commit to a table store per micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from refrainery.sources.folders import scratch_table, temporary_tables
from refrainery.sources.store import ChangeSet, TableStore


def create_store_writer(
    df: DataFrame,
    store: TableStore,
    build_changes: Callable[[DataFrame], Mapping[str, ChangeSet]],
) -> DataStreamWriter:
    """Return a writer that commits ``build_changes(batch_df)`` per batch. The caller sets a trigger and starts it.

    Commits are numbered by batch ID. Replaying an already committed batch after a restart leaves the store
    unchanged, which gives exactly-once semantics.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Read replayed batches too, because consuming the batch is what advances the streaming state.
        with temporary_tables(store.spark), scratch_table(
            store.spark, batch_df
        ) as staged_df:
            if store.commits() == batch_id:
                store.upsert(build_changes(staged_df))
            elif store.commits() != batch_id + 1:
                raise ValueError(
                    f"{store.folder} does not belong to the stream's checkpoint"
                )

    writer = df.writeStream.outputMode("update")
    return writer.option("checkpointLocation", f"{store.folder}/_stream").foreachBatch(
        commit_batch
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data and stop. The next run resumes from the checkpoint."""
    writer.trigger(availableNow=True).start().awaitTermination()
