"""Modularity-based community detection using a synchronous variant of the Louvain method (Blondel et al., 2008).

At each level, nodes move to the neighbouring community with the highest modularity gain, and the communities then
become the nodes of the next level. Neighbours that move simultaneously can overshoot or oscillate, so nodes
are split into sides that update alternately: songs and people on the first level, where the graph is bipartite,
and a pseudorandom split on later levels. Nodes move only along arcs, so no community spans two components.
The splits are hash-based, so results are deterministic.
"""

from __future__ import annotations

import logging
from contextlib import ExitStack
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrainery.execution import checkpoint
from refrainery.operators.graph.model import Graph
from refrainery.operators.graph.network import Network, destination_key
from refrainery.operators.graph.traversal import (
    aggregate_arcs_by_group,
    label_groups,
    apply_group_merges,
)
from refrainery.operators.relational import top_k
from refrainery.sources.folders import scratch_table

log = logging.getLogger(__name__)

NUM_SIDES = 2


class CommunityAssignment(NamedTuple):
    """A network's ``groups`` (node, group), the network aggregated by group, and the resulting modularity."""

    groups: DataFrame
    merged: Network
    modularity: float

    @classmethod
    def of(cls, network: Network, groups: DataFrame) -> CommunityAssignment:
        merged = Network.of(aggregate_arcs_by_group(network, groups))
        intra_community_terms = merged.arcs.filter("node = dst").select(
            (F.col("weight") / network.volume).alias("term")
        )
        null_model_terms = merged.nodes.select(
            -((F.col("volume") / network.volume) ** 2)
        )
        modularity = (
            intra_community_terms.union(null_model_terms)
            .agg(F.round(F.sum("term"), 9))
            .first()[0]
        )
        log.info(
            "%d communities reach a modularity of %.3f", merged.node_count, modularity
        )
        return cls(groups, merged, modularity)


def detect_communities(graph: Graph, min_gain: float = 0.005) -> DataFrame:
    """Label each vertex with its community's smallest vertex id (``community``) and size.

    Each iteration moves whole communities and then individual nodes, which corrects early merges. The algorithm
    stops after the first iteration that improves modularity by less than ``min_gain``.
    """
    network = graph.network
    if not network.volume:
        return label_groups(
            graph, network.nodes.selectExpr("node", "node AS group"), "community"
        )
    people = graph.vertices.filter("kind != 'song'").selectExpr("node", "1 AS side")
    bipartite_nodes = checkpoint(
        network.nodes.join(people, "node", "left").fillna(0, "side")
    )
    best = CommunityAssignment.of(network, _move_nodes(network, bipartite_nodes, 0))
    for iteration in count(1):
        community_nodes = best.merged.nodes.selectExpr("*", "int(NULL) AS side")
        coarsened_groups = apply_group_merges(
            best.groups, _move_nodes(best.merged, community_nodes, iteration)
        )
        previous = best
        candidate = CommunityAssignment.of(
            network, _move_nodes(network, bipartite_nodes, iteration, coarsened_groups)
        )
        best = max(previous, candidate, key=lambda assignment: assignment.modularity)
        if candidate.modularity - previous.modularity < min_gain:
            return label_groups(graph, best.groups, "community")


def _move_nodes(
    network: Network, nodes: DataFrame, iteration: int, groups: DataFrame | None = None
) -> DataFrame:
    """Assign ``nodes``, one side at a time, to their highest-gain groups, which may be their current ones.

    Nodes start in ``groups`` if given, or else as singletons. A null ``side`` is assigned by a hash seeded
    with ``iteration``.
    """
    volume_excluding_node = F.col("group_volume") - F.when(
        F.col("present"), F.col("own_volume")
    ).otherwise(0)
    gain = F.col("ties") - volume_excluding_node / network.volume * F.col("own_volume")
    if groups is not None:
        groups = groups.join(nodes.selectExpr("node", "volume AS own_volume"), "node")
    dst_nodes = nodes.selectExpr("node AS dst", "volume AS own_volume", "side")
    with ExitStack() as stack, network.towards(dst_nodes).laid_out() as adjacency:
        for active_side in range(NUM_SIDES):
            hashed_side = F.pmod(F.xxhash64(F.lit(iteration), "dst"), F.lit(NUM_SIDES))
            messages = adjacency.leaving(_with_group_volumes(nodes, groups))
            candidate_groups = (
                messages.filter(
                    F.col("stay") | (F.coalesce("side", hashed_side) == active_side)
                )
                .groupBy(destination_key(), "own_volume", "group", "group_volume")
                .agg(
                    F.expr("sum(if(node = dst, 0, weight)) AS ties"),
                    F.bool_or("stay").alias("present"),
                )
            )
            best_groups = top_k(
                candidate_groups,
                [gain.desc(), F.desc("present"), "group"],
                1,
                by=["node"],
            )
            updated_groups = best_groups.select("node", "group", "own_volume")
            groups = stack.enter_context(
                scratch_table(updated_groups.sparkSession, updated_groups)
            )
        return checkpoint(groups.select("node", "group"))


def _with_group_volumes(nodes: DataFrame, groups: DataFrame | None) -> DataFrame:
    if groups is None:
        return nodes.selectExpr("node", "node AS group", "volume AS group_volume")
    volumes = checkpoint(
        groups.groupBy("group").agg(F.sum("own_volume").alias("group_volume"))
    )
    return groups.drop("own_volume").join(volumes, "group")
