"""Single-source SimRank (Jeh and Widom, 2002), computed without materializing vertex pairs.

The similarity of two vertices is the expected ``decay ** t``, where ``t`` is the first step at which random
walks from both meet. Counting each pair of walks at its *last* meeting instead turns this into a sum, over
steps and vertices, of the probability that both walks are there times a correction for meeting again later. A
forward pass computes the source's probabilities, and a backward pass those of all other vertices. Only a small part
of the correction, for walks that diverge and meet again, is estimated by Monte Carlo sampling.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from refrainery.execution import (
    broadcast_if_small,
    checkpoint,
    checkpoint_with_metrics,
    estimate_table_bytes,
)
from refrainery.operators.graph.model import Graph
from refrainery.operators.graph.network import Network
from refrainery.operators.relational import add_dense_index


def simrank(
    graph: Graph, source: Row, steps: int = 5, decay: float = 0.8, samples: int = 10_000
) -> DataFrame:
    """Return the vertices of an undirected graph with their SimRank ``score`` relative to the person ``source``."""
    network = graph.network
    with network.laid_out() as adjacency:
        distributions = [
            network.nodes.filter(F.col("node") == source.node).selectExpr(
                "node", "1D AS mass"
            )
        ]
        for _ in range(steps):
            distributions.append(adjacency.spread_mass(distributions[-1]))
        step_distributions = (
            df.withColumn("step", F.lit(step))
            for step, df in enumerate(distributions)
            if step
        )
        visits = adjacency.run(
            reduce(DataFrame.union, step_distributions).join(network.nodes, "node")
        )

        degree = F.col("volume") / F.col("size")
        next_step_correction = F.when(F.col("step") < steps, decay / degree).otherwise(
            0.0
        )
        last_meeting_mass = F.col("mass") * (1 - next_step_correction) - F.coalesce(
            "meets_later", F.lit(0.0)
        )
        with_corrections = visits.join(
            _estimate_remeeting_mass(network, visits, steps, decay, samples),
            ["step", "node"],
            "left",
        )
        # Walks are reversible, so propagating a degree-weighted value forwards equals averaging it backwards.
        weighted_mass = F.pow(F.lit(decay), "step") * last_meeting_mass * degree
        meetings = checkpoint(
            with_corrections.select("step", "node", weighted_mass.alias("mass"))
        )

        backward_state = meetings.drop("step").limit(0)
        for step in range(steps, 0, -1):
            step_meetings = meetings.filter(F.col("step") == step).drop("step")
            backward_state = adjacency.spread_mass(backward_state.union(step_meetings))
        scores = adjacency.run(
            backward_state.join(network.nodes, "node").selectExpr(
                "node", "mass / volume AS score"
            )
        )
    score = F.when(F.col("id") == source.id, 1.0).otherwise(
        F.greatest("score", F.lit(0.0))
    )
    return graph.vertices.join(scores, "node", "left").withColumn("score", score)


def _estimate_remeeting_mass(
    network: Network, visits: DataFrame, steps: int, decay: float, samples: int
) -> DataFrame:
    """Estimate each visit's mass times the decayed probability that two walks from it diverge and meet again.

    Only meetings within ``steps`` count. Each step gets about ``samples`` walk pairs, allocated in proportion to mass.
    """
    rounding_noise = F.pmod(F.xxhash64("step", "node"), F.lit(2**30)) / 2**30
    pair_count = F.floor(F.col("mass") * samples + rounding_noise)
    walkers = visits.filter((F.col("step") <= steps - 2) & (pair_count > 0)).select(
        "step",
        F.col("node").alias("origin"),
        F.explode(F.sequence(F.lit(0), 2 * pair_count - 1)).alias("walker"),
        "node",
        F.array().cast("array<bigint>").alias("trail"),
    )
    walkers, metrics = checkpoint_with_metrics(walkers, size=estimate_table_bytes())
    ranges, indexed_arcs = _build_edge_sampling_tables(network)
    for hop in range(1, steps):
        sample_hash = F.xxhash64(F.lit(hop), "step", "origin", "walker")
        offset = F.pmod(sample_hash, "volume") - F.col("start")
        candidate_ranges = ranges.join(
            broadcast_if_small(walkers, metrics["size"]), "node"
        ).withColumn("offset", offset)
        sampled_edges = candidate_ranges.filter(
            "offset >= 0 AND offset < span"
        ).selectExpr(
            "step",
            "origin",
            "walker",
            "trail",
            "first_slot + offset div weight AS slot",
            "offset % weight AS edge",
        )
        next_positions = indexed_arcs.join(
            broadcast_if_small(sampled_edges, metrics["size"]), "slot"
        )
        vertex_hash = F.xxhash64("node", F.col("edge") % F.col("size"))
        walkers = next_positions.select(
            "step",
            "origin",
            "walker",
            "node",
            F.array_append("trail", vertex_hash).alias("trail"),
        )
    pairs = walkers.groupBy("step", "origin", F.expr("walker div 2")).agg(
        F.collect_list("trail").alias("trails")
    )
    first_meeting = F.array_position(
        F.zip_with(F.get("trails", 0), F.get("trails", 1), lambda a, b: a == b), True
    )
    remeeting_pairs = pairs.filter(first_meeting.between(2, steps - F.col("step")))
    remeeting_mass = F.sum(F.pow(F.lit(decay), first_meeting)) / samples
    return remeeting_pairs.groupBy("step", F.col("origin").alias("node")).agg(
        remeeting_mass.alias("meets_later")
    )


def _build_edge_sampling_tables(network: Network) -> tuple[DataFrame, DataFrame]:
    """Build lookup tables that map a random number below a node's volume to one of its edges with two equi-joins.

    Arcs are indexed by ``slot``, and those with the same node and weight form a range. A hub has few distinct
    weights, so a walker at a hub is never joined to all of its arcs.
    """
    arcs = network.arcs.join(network.nodes.selectExpr("node AS dst", "size"), "dst")
    indexed_arcs = add_dense_index(arcs, ["node", "weight", "dst"], "slot")
    ranges = indexed_arcs.groupBy("node", "weight").agg(
        F.min("slot").alias("first_slot"), F.sum("weight").alias("span")
    )
    node_window = Window.partitionBy("node")
    bounds = {
        "start": F.sum("span").over(node_window.orderBy("weight")) - F.col("span"),
        "volume": F.sum("span").over(node_window),
    }
    return checkpoint(ranges.withColumns(bounds)), indexed_arcs.selectExpr(
        "slot", "dst AS node", "size"
    )
