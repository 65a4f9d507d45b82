"""Graph traversal: connected components, shortest distances and genre label propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrainery.execution import checkpoint, materialize
from refrainery.operators.credits import get_distinct_tags
from refrainery.operators.graph.model import Graph
from refrainery.operators.graph.network import (
    STEPS_PER_CHECKPOINT,
    Network,
    destination_key,
    receiver_value,
)
from refrainery.operators.relational import top_k


def connected_components(graph: Graph) -> DataFrame:
    """Label each vertex of an undirected graph with its component's smallest vertex id (``component``) and size."""
    return label_groups(
        graph, _contract_components(graph.network, level=0), "component"
    )


def _contract_components(network: Network, level: int) -> DataFrame:
    """Group each node with the lowest-hash node within a few hops, contract each group, and recurse.

    Ranking by hash shrinks even a long chain by a constant factor, so the recursion depth is logarithmic.
    """
    groups = network.nodes.selectExpr("node", "node AS group")
    representative = F.min_by("group", F.xxhash64(F.lit(level), "group")).alias("group")
    with network.laid_out() as adjacency:
        for _ in range(STEPS_PER_CHECKPOINT):
            groups = (
                adjacency.leaving(groups).groupBy(destination_key()).agg(representative)
            )
        groups = adjacency.run(groups)
    contracted = Network.of(
        aggregate_arcs_by_group(network, groups).filter("node != dst")
    )
    return (
        apply_group_merges(groups, _contract_components(contracted, level + 1))
        if contracted.arc_count
        else groups
    )


def aggregate_arcs_by_group(network: Network, groups: DataFrame) -> DataFrame:
    """Sum and materialize arc weights between and within the ``groups`` (node, group) of an undirected network."""
    arcs_with_groups = network.arcs.join(groups, "node").join(
        groups.toDF("dst", "dst_group"), "dst"
    )
    return materialize(
        arcs_with_groups.groupBy("group", "dst_group")
        .agg(F.sum("weight"))
        .toDF("node", "dst", "weight")
    )


def apply_group_merges(groups: DataFrame, merges: DataFrame) -> DataFrame:
    """Remap ``groups`` using ``merges``. Both tables are (node, group); groups not in ``merges`` are unchanged."""
    merged = groups.join(merges.toDF("group", "merged"), "group", "left")
    return checkpoint(
        merged.select("node", F.coalesce("merged", "group").alias("group"))
    )


def label_groups(graph: Graph, groups: DataFrame, name: str) -> DataFrame:
    """Label each vertex with its group's smallest id (``name``) and size. Isolated vertices form singleton groups."""
    connected_nodes = graph.network.nodes.filter("volume > 0").join(groups, "node")
    group_stats = checkpoint(
        connected_nodes.groupBy("group").agg(
            F.min("node").alias(name), F.sum("size").alias(f"{name}_size")
        )
    )
    node_labels = checkpoint(groups.join(group_stats, "group").drop("group"))
    singleton_defaults = {
        name: F.coalesce(name, "id"),
        f"{name}_size": F.coalesce(f"{name}_size", F.lit(1)),
    }
    return graph.vertices.join(node_labels, "node", "left").withColumns(
        singleton_defaults
    )


def compute_shortest_distances(graph: Graph, sources: DataFrame) -> DataFrame:
    """Return the vertices with the ``hops`` to the nearest source and the smallest ``source_id`` at that distance.

    ``sources`` are rows of ``graph.vertices`` that are the only vertex in their node, such as people. Both columns
    are null for unreachable vertices.
    """
    updates = (
        F.expr("min(if(stay, hops, hops + 1)) AS hops"),
        F.coalesce(receiver_value("source_id"), F.min("source_id")).alias("source_id"),
        (~F.bool_or("stay")).alias("new"),
    )
    start = sources.selectExpr("node", "0 AS hops", "id AS source_id", "true AS new")
    with graph.network.laid_out() as adjacency:

        def expand_frontier(state: DataFrame) -> DataFrame:
            return (
                adjacency.leaving(state)
                .filter("stay OR new")
                .groupBy(destination_key())
                .agg(*updates)
            )

        distances, _ = adjacency.until_settled(start, expand_frontier, F.col("new"))
    return graph.vertices.join(distances.drop("new"), "node", "left")


def propagate_genres(graph: Graph, genres: DataFrame, max_hops: int = 3) -> DataFrame:
    """Suggest a ``genre`` and ``weight`` for each untagged song, from songs within ``max_hops`` song-to-song hops.

    A tagged song has a fixed weight of 1, split evenly among its genres. People and untagged songs are updated
    alternately with the mean weights of their neighbours.
    """
    tags = get_distinct_tags(genres)
    songs = graph.of_kind("song").join(
        tags.groupBy("song_id").agg(F.count("*").alias("tags")), "song_id", "left"
    )
    songs = checkpoint(songs.select("song_id", "node", "tags"))
    untagged = songs.filter("tags IS NULL")
    seed_weights = checkpoint(
        songs.join(tags, "song_id")
        .groupBy("node", "genre")
        .agg(F.expr("sum(1 / tags) AS total"))
    )

    people = graph.vertices.filter("kind != 'song'")
    unlabelled_counts = (
        untagged.select("node")
        .union(people.select("node"))
        .groupBy("node")
        .agg(F.count("*").alias("free"))
    )
    receivers = unlabelled_counts.join(graph.network.nodes, "node").selectExpr(
        "node AS dst", "free", "volume AS dst_volume"
    )
    mean_weight = F.expr("sum(total / size * weight) / max(dst_volume)")
    with graph.network.towards(checkpoint(receivers)).laid_out() as adjacency:

        def propagate_weights(senders: DataFrame) -> DataFrame:
            messages = adjacency.leaving(
                senders.select(*seed_weights.columns), one_row_per_node=False
            ).filter("NOT stay")
            return messages.groupBy(destination_key(), "genre").agg(
                (mean_weight * F.max("free")).alias("total"),
                mean_weight.alias("weight"),
            )

        weights = propagate_weights(propagate_weights(seed_weights))
        for _ in range(max_hops - 1):
            weights = propagate_weights(
                propagate_weights(seed_weights.union(weights.drop("weight")))
            )
        top_genres = checkpoint(
            top_k(weights, [F.round("weight", 9).desc(), "genre"], 1, by=["node"])
        )
    return (
        untagged.join(top_genres, "node", "left")
        .select("song_id", "genre", "weight")
        .fillna(0.0, "weight")
    )
