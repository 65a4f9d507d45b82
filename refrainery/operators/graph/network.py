"""Numeric graph representation and a partitioned adjacency table for iterative algorithms.

Vertices with identical neighbours, such as all songs with the same title, are equivalent in every algorithm here.
They are collapsed into one *node*, whose ``size`` is the vertex count, and the edges between two nodes into one
*arc*, whose ``weight`` is the edge count. A title with a million songs and a million people then needs two million
arcs, where a plain edge list would need two trillion rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import lru_cache
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refrainery.execution import (
    SHUFFLE_PARTITIONS,
    checkpoint,
    checkpoint_with_metrics,
    bind_to_session,
)

MIN_ARCS_PER_TASK = 25_000
MAX_ARCS_PER_TASK = 2_000_000
MIN_HUB_ARCS = 100_000
STEPS_PER_CHECKPOINT = 8
# The adjacency table fixes the partitioning and join strategy of every step, so adaptive re-planning only adds
# overhead. Omitting stage ids from generated class names also lets all steps reuse the same generated code.
STEP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


@dataclass
class Network:
    """A weighted graph of checkpointed ``arcs`` (node, dst, weight) and ``nodes`` (node, size, volume, arc_count).

    ``volume`` is a node's total outgoing weight, so each of its vertices has degree ``volume / size``.
    """

    arcs: DataFrame
    nodes: DataFrame
    vertex_count: int
    node_count: int
    arc_count: int
    volume: int
    most_arcs: int
    destinations: DataFrame | None = None
    _adjacency: Adjacency | None = field(default=None, init=False, repr=False)

    @classmethod
    def of(cls, arcs: DataFrame, sizes: DataFrame | None = None) -> Network:
        """Build a network from materialized ``arcs``. ``sizes`` (node, size) adds collapsed and dangling nodes."""
        rows = arcs.select("node", F.lit(1).cast("bigint").alias("size"), "weight")
        if sizes is not None:
            rows = rows.unionByName(
                sizes.select("node", "size"), allowMissingColumns=True
            )
        nodes, metrics = checkpoint_with_metrics(
            rows.groupBy("node").agg(
                F.max("size").alias("size"),
                F.coalesce(F.sum("weight"), F.lit(0)).alias("volume"),
                F.count("weight").alias("arc_count"),
            ),
            vertex_count=F.sum("size"),
            node_count=F.count("*"),
            arc_count=F.sum("arc_count"),
            volume=F.sum("volume"),
            most_arcs=F.max("arc_count"),
        )
        return cls(arcs, nodes, **{name: value or 0 for name, value in metrics.items()})

    def towards(self, destinations: DataFrame) -> Network:
        """Return a network restricted to arcs into ``destinations`` (dst, ...), with their columns joined on."""
        return replace(
            self,
            arcs=checkpoint(self.arcs.join(destinations, "dst")),
            destinations=destinations,
        )

    @contextmanager
    def laid_out(self) -> Iterator[Adjacency]:
        """Partition and cache the adjacency table for the duration of the context; nested contexts share it.

        The cache is backed by checkpoints, so losing an executor only requires recomputing its partitions.
        """
        if self._adjacency is not None:
            yield self._adjacency
            return
        self._adjacency = Adjacency(self)
        try:
            self._adjacency.table.persist()
            yield self._adjacency
        finally:
            self._adjacency.table.unpersist()
            self._adjacency = None


class Adjacency:
    """Arcs partitioned by source node, so that each step shuffles only its messages and never the graph.

    Every node also has a self-loop row (``stay``) that carries its own state through the same join and
    aggregation as the messages. A step therefore reads its input once, and many steps can be chained in one plan.

    To avoid skew, a hub (a node with more arcs than the average partition) is salted across all partitions.
    By that definition there are fewer hubs than partitions.
    """

    def __init__(self, network: Network):
        spark = network.arcs.sparkSession
        row_count = network.arc_count + network.node_count
        parallelism = min(
            math.ceil(row_count / MIN_ARCS_PER_TASK),
            spark.sparkContext.defaultParallelism,
        )
        partitions = max(parallelism, math.ceil(row_count / MAX_ARCS_PER_TASK), 2)
        self._caller = spark
        self._session = _get_step_session(spark, partitions)

        hub_threshold = max(network.arc_count // partitions, MIN_HUB_ARCS)
        self._partitions = partitions
        self._hubs: list[int] = []
        if network.most_arcs > hub_threshold:
            self._hubs = [
                row.node
                for row in network.nodes.filter(
                    F.col("arc_count") > hub_threshold
                ).collect()
            ]
        self._key = ["node", "shard"] if self._hubs else ["node"]

        receivers = (
            network.nodes.selectExpr("node AS dst")
            if network.destinations is None
            else network.destinations
        )
        self_loops = receivers.selectExpr(
            "*", "dst AS node", "0L AS weight", "true AS stay"
        )
        rows = network.arcs.withColumn("stay", F.lit(False)).unionByName(self_loops)
        if self._hubs:
            rows = rows.withColumn("shard", F.pmod(F.hash("dst"), self._shards()))
        sources = self._per_shard(network.nodes.select("node", "size", "volume"))
        joined = rows.repartition(partitions, *self._key).join(
            sources.hint("shuffle_hash"), self._key
        )
        self.table = bind_to_session(
            joined.withColumn("share", F.expr("if(stay, 0D, weight / volume)")),
            self._session,
        )

    def leaving(self, state: DataFrame, one_row_per_node: bool = True) -> DataFrame:
        """Join ``state`` (node, ...) to the outgoing arcs and self-loops of its nodes.

        Adds ``dst``, ``weight``, ``stay``, the node's ``size`` and ``volume``, and ``share``, the arc's transition
        probability. The hash join builds on a side whose partition size is known to be bounded.
        """
        state = self._per_shard(state)
        if one_row_per_node:
            return state.hint("shuffle_hash").join(self.table, self._key)
        return state.join(self.table.hint("shuffle_hash"), self._key)

    def spread_mass(self, state: DataFrame) -> DataFrame:
        """Propagate the ``mass`` of the nodes in ``state`` by one random-walk step."""
        messages = self.leaving(state).filter("NOT stay")
        return messages.groupBy(destination_key()).agg(
            F.expr("sum(mass * share) AS mass")
        )

    def advance(
        self, steps: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Checkpoint a chain of steps and compute table-level ``metrics``, in a session with ``STEP_SETTINGS``."""
        steps = bind_to_session(steps, self._session)
        return (
            checkpoint_with_metrics(steps, **metrics)
            if metrics
            else (checkpoint(steps), {})
        )

    def hand_back(self, state: DataFrame) -> DataFrame:
        """Rebind a state from ``advance`` to the caller's session, whose configuration is unchanged."""
        return bind_to_session(state, self._caller)

    def run(self, steps: DataFrame) -> DataFrame:
        """Checkpoint a final chain of steps and return the result in the caller's session."""
        return self.hand_back(self.advance(steps)[0])

    def until_settled(
        self,
        state: DataFrame,
        step: Callable[[DataFrame], DataFrame],
        moving: Column,
        **metrics: Column,
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Repeat ``step`` until no row satisfies ``moving``, and return the converged state with its ``metrics``.

        Several steps run between checkpoints, so ``step`` must be safe to apply to an already converged state.
        """
        while True:
            for _ in range(STEPS_PER_CHECKPOINT):
                state = step(state)
            state, observed_metrics = self.advance(
                state, moving=F.count_if(moving), **metrics
            )
            if not observed_metrics["moving"]:
                return self.hand_back(state), observed_metrics

    def _shards(self) -> Column:
        return F.when(F.col("node").isin(self._hubs), self._partitions).otherwise(1)

    def _per_shard(self, state: DataFrame) -> DataFrame:
        if not self._hubs:
            return state
        return state.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), self._shards() - 1))
        )


@lru_cache(maxsize=16)
def _get_step_session(spark: SparkSession, partitions: int) -> SparkSession:
    """Return a session with ``STEP_SETTINGS``. Sessions are reused because each has its own codegen cache."""
    session = spark.newSession()
    for setting, value in {**STEP_SETTINGS, SHUFFLE_PARTITIONS: partitions}.items():
        session.conf.set(setting, value)
    return session


def destination_key() -> Column:
    """Return the grouping key for aggregating the rows of ``Adjacency.leaving`` into the next state."""
    return F.col("dst").alias("node")


def receiver_value(column: Column | str) -> Column:
    """Return an aggregate that selects the receiving node's own value of ``column``, or null if it had none."""
    return F.max(
        F.when(F.col("stay"), F.col(column) if isinstance(column, str) else column)
    )
