"""Connected components of the near-duplicate graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refrainery.llm.frames import ScratchSpace
from refrainery.operators.relational import symmetrize_pairs

LINKS_PER_TASK = 500_000
NUM_SALTS = 64


def connected_components(
    links: DataFrame, scratch: ScratchSpace, level: int = 0
) -> DataFrame:
    """Return (node, component) for the integer edge list ``links`` (a, b). A component's ID is one of its nodes.

    Each round contracts the graph by mapping every node to whichever of itself and its neighbours has the smallest
    hash. This shrinks both chains and cliques by a constant factor, and partial aggregation handles high-degree
    nodes. Once at most ``LINKS_PER_TASK`` edges remain, a single task labels the remaining graph.
    """
    links = scratch.table(
        links.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    if links.count() <= LINKS_PER_TASK:
        return scratch.table(
            links.coalesce(1).mapInArrow(
                _compute_local_components, "node bigint, component bigint"
            )
        )

    hash_a = F.xxhash64(F.lit(level), "a")
    hash_b = F.xxhash64(F.lit(level), "b")
    leader = F.min_by(
        F.when(hash_a < hash_b, F.col("a")).otherwise(F.col("b")),
        F.least(hash_a, hash_b),
    )
    leaders = scratch.table(
        symmetrize_pairs(links, ("a", "b"))
        .groupBy("a")
        .agg(leader)
        .toDF("node", "leader")
    )
    contracted = links.join(leaders.toDF("a", "leader_a"), "a").join(
        leaders.toDF("b", "leader_b"), "b"
    )
    leader_components = connected_components(
        contracted.selectExpr("leader_a AS a", "leader_b AS b"), scratch, level + 1
    )
    assignments = leaders.join(
        leader_components.toDF("leader", "component"), "leader", "left"
    )
    return scratch.table(
        assignments.select("node", F.coalesce("component", "leader").alias("component"))
    )


def with_component_min(members: DataFrame, column: str, name: str) -> DataFrame:
    """Add the per-component minimum of ``column`` to ``members`` (node, component, ...) as column ``name``.

    Component sizes can be heavily skewed, so the key is salted and only the partial minima go to a single task.
    """
    salted = members.withColumn("salt", F.pmod(F.xxhash64("node"), F.lit(NUM_SALTS)))
    partial_mins = salted.groupBy("component", "salt").agg(F.min(column).alias(name))
    component_mins = partial_mins.withColumn(
        name, F.min(name).over(Window.partitionBy("component"))
    )
    return salted.join(component_mins, ["component", "salt"]).drop("salt")


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edges:
        return
    nodes, endpoints = np.unique(
        np.concatenate(edges, axis=1).ravel(), return_inverse=True
    )
    yield pa.record_batch(
        {
            "node": nodes,
            "component": nodes[label_components(*endpoints.reshape(2, -1), len(nodes))],
        }
    )


def label_components(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Label each node in ``range(size)`` with the smallest node in its component, given edges ``(a[i], b[i])``."""
    root = np.arange(size)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    return root
