"""Global, personalized and power-iteration PageRank.

A node's state is the sum over its vertices; divide by ``size`` to get the per-vertex value.
``reset`` is the probability that the random walk restarts at each step.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from refrainery.execution import (
    broadcast_if_small,
    checkpoint,
    checkpoint_with_metrics,
    repartition_full_width,
    materialize,
    estimate_table_bytes,
)
from refrainery.operators.graph.model import Graph
from refrainery.operators.graph.network import (
    STEPS_PER_CHECKPOINT,
    Adjacency,
    destination_key,
    receiver_value,
)
from refrainery.operators.relational import add_dense_index, top_k

RESET_PROBABILITY = 0.15
GLOBAL_TOLERANCE = 0.001
PERSONALIZED_TOLERANCE = 0.0001
WALKS_PER_ROW = 10
# Reverse push replaces titles that have at most this many people with direct person-to-person arcs.
BRIDGED_PEOPLE = 16
# Fraction of a score's error budget allocated to residuals at the remaining titles.
TITLE_ERROR_SHARE = 0.15
ARCS_PER_ROW = 1024
PUSHES_PER_MERGE = 2


class SourceNotFoundError(ValueError):
    """Raised when no vertex matches the source label of a personalized ranking."""


def find_first_source(graph: Graph, kind: str, labels: DataFrame) -> Row:
    """Return the vertex of ``kind`` with the smallest id among those matching ``labels``."""
    source = graph.labelled(kind, labels).orderBy("id").first()
    if source is None:
        raise SourceNotFoundError(
            f"no {kind} in the catalogue matches the given anchors"
        )
    return source


def pagerank(
    graph: Graph, tolerance: float = GLOBAL_TOLERANCE, reset: float = RESET_PROBABILITY
) -> DataFrame:
    """Return the vertices with their global ``rank``, normalized to a mean of 1.

    Each vertex propagates only its latest rank increment, and only while that exceeds ``tolerance``.
    """
    _validate_params(tolerance, reset)
    initial_rank = F.col("size") * reset
    start = graph.network.nodes.select(
        "node", initial_rank.alias("rank"), initial_rank.alias("increment")
    )
    with graph.network.laid_out() as adjacency:
        ranks, total = _propagate_increments(adjacency, start, tolerance, reset)
    return _scale_to_unit_mean(graph, ranks, total)


def personalized_pagerank(
    graph: Graph,
    source: Row,
    tolerance: float = PERSONALIZED_TOLERANCE,
    reset: float = RESET_PROBABILITY,
) -> DataFrame:
    """Return the vertices with their ``rank`` personalized to the vertex ``source``, normalized to sum to 1."""
    _validate_params(tolerance, reset)
    # Keep the source's initial unit of rank out of the state: the other vertices in its node do not share it.
    start = graph.network.nodes.filter(F.col("node") == source.node).selectExpr(
        "node", "0D AS rank", "1D AS increment"
    )
    with graph.network.laid_out() as adjacency:
        start = _make_increment_step(adjacency, F.lit(tolerance), reset)(start)
        ranks, total = _propagate_increments(adjacency, start, tolerance, reset)
    rank = F.coalesce(F.col("rank") / F.col("size"), F.lit(0.0)) + (
        F.col("id") == source.id
    ).cast("double")
    return graph.vertices.join(ranks, "node", "left").withColumn(
        "rank", rank / (total + 1)
    )


def _make_increment_step(
    adjacency: Adjacency, threshold: Column, reset: float
) -> Callable[[DataFrame], DataFrame]:
    """Build a step function over (node, rank, increment) that propagates only increments above ``threshold``."""
    message_filter = F.col("stay") | (F.col("increment") > threshold)
    received = F.sum(F.col("increment") * F.col("share")) * (1 - reset)
    updates = (F.coalesce(receiver_value("rank"), F.lit(0.0)) + received).alias(
        "rank"
    ), received.alias("increment")
    group_key = destination_key()
    return (
        lambda state: adjacency.leaving(state)
        .filter(message_filter)
        .groupBy(group_key)
        .agg(*updates)
    )


def _propagate_increments(
    adjacency: Adjacency, start: DataFrame, tolerance: float, reset: float
) -> tuple[DataFrame, float]:
    """Propagate increments until none remain, and return the unnormalized ranks and their sum."""
    step = _make_increment_step(adjacency, F.col("size") * tolerance, reset)
    state, metrics = adjacency.until_settled(
        start, step, F.col("increment") > 0, total=F.sum("rank")
    )
    return state.select("node", "rank"), metrics["total"] or 0.0


def power_pagerank(
    graph: Graph,
    tolerance: float,
    reset: float = RESET_PROBABILITY,
    max_steps: int | None = None,
    sources: DataFrame | None = None,
) -> DataFrame:
    """Return the vertices with their unnormalized ``rank``, computed by power iteration from 1/N.

    The walk restarts at any vertex, or at one of ``sources`` (rows of ``graph.vertices``) if given. An empty
    ``sources`` gives an empty result. Stops after the first step that changes no rank by more than ``tolerance``.
    """
    uniform = F.col("size") / max(graph.network.vertex_count, 1)
    state = graph.network.nodes.select(
        "node", uniform.alias("rank"), (uniform * reset).alias("restart")
    )
    vertices = graph.vertices
    rank = F.col("rank") / F.col("size")
    if sources is not None:
        sources, metrics = checkpoint_with_metrics(
            sources.select("id", "node"), count=F.count("*")
        )
        if not metrics["count"]:
            return vertices.withColumn("rank", F.lit(0.0)).limit(0)
        restarts = sources.withColumn("own_restart", F.lit(reset / metrics["count"]))
        node_restarts = restarts.groupBy("node").agg(
            F.sum("own_restart").alias("restart")
        )
        state = (
            state.drop("restart")
            .join(node_restarts, "node", "left")
            .fillna(0.0, "restart")
        )
        vertices = vertices.join(restarts.drop("node"), "id", "left").fillna(
            0.0, "own_restart"
        )
        rank = (F.col("rank") - F.col("restart")) / F.col("size") + F.col("own_restart")
    ranks = _power_iteration(graph, state, tolerance, reset, max_steps)
    return vertices.join(ranks, "node").select(
        *graph.vertices.columns, rank.alias("rank")
    )


def _power_iteration(
    graph: Graph,
    state: DataFrame,
    tolerance: float,
    reset: float,
    max_steps: int | None,
) -> DataFrame:
    """Iterate ``state`` (node, restart, rank) until it converges within ``tolerance`` or reaches ``max_steps``.

    Between checkpoints, each step's ranks are kept in a separate column, so the first converged step
    can be selected even after later steps have run.
    """
    if max_steps is None:
        _validate_params(tolerance, reset)
    steps_left = float("inf") if max_steps is None else max_steps
    next_rank = F.sum(F.col("rank") * F.col("share")) * (1 - reset) + receiver_value(
        "restart"
    )
    state_aggs = [
        receiver_value("restart").alias("restart"),
        receiver_value("size").alias("vertices"),
        next_rank.alias("rank"),
    ]
    history_columns = [f"before_{step}" for step in range(STEPS_PER_CHECKPOINT)]
    history_aggs = [receiver_value(name).alias(name) for name in history_columns]
    with graph.network.laid_out() as adjacency:
        while steps_left > 0:
            steps = int(min(STEPS_PER_CHECKPOINT, steps_left))
            steps_left -= steps
            for step in range(steps):
                updates = [
                    *state_aggs,
                    *history_aggs[:step],
                    receiver_value("rank").alias(history_columns[step]),
                ]
                state = (
                    adjacency.leaving(state).groupBy(destination_key()).agg(*updates)
                )
            rank_columns = [*history_columns[1:steps], "rank"]
            max_deltas = {
                new: F.max(F.abs(F.col(new) - F.col(old)) / F.col("vertices"))
                for old, new in zip(history_columns, rank_columns)
            }
            state, metrics = adjacency.advance(state, **max_deltas)
            converged_column = next(
                (name for name in rank_columns if (metrics[name] or 0.0) <= tolerance),
                None,
            )
            state = state.select(
                "node", "restart", F.col(converged_column or "rank").alias("rank")
            )
            if converged_column:
                break
    return adjacency.hand_back(state)


def warm_start_pagerank(
    graph: Graph,
    previous_ranks: DataFrame | None = None,
    precision: float = 0.01,
    reset: float = RESET_PROBABILITY,
) -> DataFrame:
    """Return an undirected graph's vertices with their ``rank`` to a relative ``precision``, normalized to mean 1.

    ``previous_ranks`` (kind, label, rank) supplies initial ranks from a similar graph. Each step uses the optimal
    relaxation factor of the second-order Richardson method, which needs a third of the steps of plain power
    iteration. Stops once no rank changes by more than a tenth of the precision.
    """
    _validate_params(precision, reset)
    nodes = graph.network.nodes
    # The rank a vertex receives is roughly proportional to its degree.
    rank_per_edge = (
        (1 - reset) * graph.network.vertex_count / max(graph.network.volume, 1)
    )
    initial_rank = F.col("size") * reset + F.col("volume") * rank_per_edge
    if previous_ranks is not None:
        node_ranks = (
            graph.vertices.filter("id = node")
            .join(previous_ranks, ["kind", "label"])
            .select("node", "rank")
        )
        nodes = checkpoint(nodes.join(node_ranks, "node", "left"))
        initial_rank = F.coalesce(F.col("rank") * F.col("size"), initial_rank)

    relaxation = 2 / (1 + math.sqrt(1 - (1 - reset) ** 2))
    power_update = (
        F.sum(F.col("rank") * F.col("share")) * (1 - reset)
        + receiver_value("size") * reset
    )
    updates = (
        relaxation * power_update + (1 - relaxation) * receiver_value("before")
    ).alias("rank"), receiver_value("rank").alias("before")
    not_converged = F.abs(F.col("rank") - F.col("before")) > F.col("rank") * (
        precision / 10
    )
    with graph.network.laid_out() as adjacency:
        ranks, metrics = adjacency.until_settled(
            nodes.select(
                "node", initial_rank.alias("rank"), initial_rank.alias("before")
            ),
            lambda state: adjacency.leaving(state)
            .groupBy(destination_key())
            .agg(*updates),
            not_converged,
            total=F.sum("rank"),
        )
    return _scale_to_unit_mean(graph, ranks.drop("before"), metrics["total"])


def _scale_to_unit_mean(
    graph: Graph, ranks: DataFrame, total: float | None
) -> DataFrame:
    scale = graph.network.vertex_count / (total or 1)
    return graph.vertices.join(ranks, "node").withColumn(
        "rank", F.col("rank") / F.col("size") * scale
    )


def batch_personalized_pagerank(
    graph: Graph, sources: DataFrame, steps: int, reset: float = RESET_PROBABILITY
) -> DataFrame:
    """Run a batch of personalized PageRanks, each for a fixed number of steps.

    ``sources`` has one row (walk, node) per vertex at which a walk starts and restarts. The result has the
    unnormalized ``rank`` of every node that a ``walk`` reaches. Up to ``WALKS_PER_ROW`` walks are packed into the
    columns of one row to amortize the join and shuffle cost.
    """
    source_counts = checkpoint(sources.groupBy("walk", "node").count())
    walks = add_dense_index(
        source_counts.groupBy("walk").agg(F.sum("count").alias("total")),
        ["walk"],
        "number",
    )
    walk_count = max(walks.count(), 1)
    width = min(walk_count, WALKS_PER_ROW)
    walk_columns = [f"lane_{i}" for i in range(width)]
    key = ["node"] if walk_count == width else ["node", "first_walk"]

    indexed_sources = source_counts.join(walks, "walk").withColumn(
        "first_walk", F.col("number") - F.col("number") % width
    )
    initial_ranks = (
        F.expr(f"sum(if(number % {width} = {i}, count / total, 0D)) AS {name}")
        for i, name in enumerate(walk_columns)
    )
    state = checkpoint(indexed_sources.groupBy(*key).agg(*initial_ranks))
    restarts = state.select(*key, *(F.col(name) * reset for name in walk_columns))
    message_exprs = [
        "dst AS node",
        *key[1:],
        *(f"{name} * share * {1 - reset}D AS {name}" for name in walk_columns),
    ]
    rank_aggs = [F.sum(name).alias(name) for name in walk_columns]
    with graph.network.laid_out() as adjacency:
        for step in range(1, steps + 1):
            messages = (
                adjacency.leaving(state, one_row_per_node=walk_count == width)
                .filter("NOT stay")
                .selectExpr(*message_exprs)
            )
            state = messages.union(restarts).groupBy(*key).agg(*rank_aggs)
            if step % STEPS_PER_CHECKPOINT == 0 and step < steps:
                state, _ = adjacency.advance(state)
        ranks = adjacency.run(state).select(
            *key, F.posexplode(F.array(*walk_columns)).alias("lane", "rank")
        )
    walk_index = sum(map(F.col, key[1:]), F.col("lane"))
    return (
        ranks.filter("rank > 0")
        .withColumn("number", walk_index)
        .join(walks, "number")
        .select("walk", "node", "rank")
    )


def mean_personalized_pagerank(
    graph: Graph, sources: DataFrame, steps: int = 5, reset: float = RESET_PROBABILITY
) -> DataFrame:
    """Return the vertices with their ``mean_rank`` over one walk per source, each normalized to sum to 1.

    ``sources`` are rows of ``graph.vertices`` that are the only vertex in their node, such as people.
    """
    ranks = batch_personalized_pagerank(
        graph, sources.selectExpr("id AS walk", "node"), steps, reset
    )
    totals, metrics = checkpoint_with_metrics(
        ranks.groupBy("walk").agg(F.sum("rank").alias("total")), walks=F.count("*")
    )
    if not metrics["walks"]:
        return graph.vertices.withColumn("mean_rank", F.lit(0.0)).limit(0)
    rank_sums = (
        ranks.join(totals, "walk")
        .groupBy("node")
        .agg(F.expr("sum(rank / total) AS mean_rank"))
    )
    mean_rank = F.coalesce(
        F.col("mean_rank") / F.col("size") / metrics["walks"], F.lit(0.0)
    )
    return graph.vertices.join(rank_sums, "node", "left").withColumn(
        "mean_rank", mean_rank
    )


def find_top_related_by_kind(
    graph: Graph,
    kind: str,
    k: int = 5,
    precision: float = 0.002,
    reset: float = RESET_PROBABILITY,
) -> DataFrame:
    """For each person (``label``) of ``kind``, return the top ``k`` others (``related``) by personalized PageRank.

    ``graph`` links songs with people, as in ``build_catalog_graph``. Uses reverse push (Andersen et al., 2007) from
    each target to the sources that can reach it, along direct person-to-person arcs. A node accumulates residual
    probability and pushes it once it exceeds the node's threshold. No residual is discarded, and the thresholds
    ensure that no score is underestimated by more than ``precision``. A hub's transition probability to any one
    target is tiny, so the cost is linear rather than quadratic in the size of the graph.
    """
    _validate_params(precision, reset)
    # After its start, a person's walk spends (1 - reset) ** 2 / (2 - reset) of its time at people, and
    # (1 - reset) / (2 - reset) at songs. Residuals are scaled so that each node's push threshold is 1.
    person_scale = (1 - reset) ** 2 / (2 - reset) / (
        precision * (1 - TITLE_ERROR_SHARE)
    ) or 1.0
    title_scale = (1 - reset) / (2 - reset) / (precision * TITLE_ERROR_SHARE) or 1.0
    arcs, expected_visits = _build_reverse_arcs(
        graph, reset, title_scale / person_scale
    )
    people = (
        graph.of_kind(kind)
        .select("node", "label")
        .join(expected_visits, "node", "left")
        .fillna(1.0, "visits")
    )
    people, people_metrics = checkpoint_with_metrics(
        people, size=estimate_table_bytes()
    )

    state = materialize(
        people.select(
            F.col("node").alias("target"),
            "node",
            *_init_push_columns(F.lit(person_scale)),
        )
    )
    is_active = F.col("waiting") > 1
    converged_states = []
    while True:
        targets, target_metrics = checkpoint_with_metrics(
            state.filter(is_active).select("target").distinct(),
            size=estimate_table_bytes(),
        )
        targets = broadcast_if_small(targets, target_metrics["size"])
        converged_states.append(state.join(targets, "target", "left_anti"))
        if not target_metrics["size"]:
            break
        state = state.join(targets, "target", "left_semi")
        # Push only the active rows; inactive rows are merged with the results afterwards.
        frontier = state.filter(is_active)
        for _ in range(PUSHES_PER_MERGE - 1):
            frontier = _added_up(_push_residuals(frontier, arcs))
        state = _added_up(
            _push_residuals(frontier, arcs).union(state.filter(~is_active))
        )

    sources = broadcast_if_small(people.drop("label"), people_metrics["size"])
    totals = (
        reduce(DataFrame.union, converged_states)
        .filter("node != target")
        .join(sources, "node")
    )
    score = (
        (F.col("waiting") + F.col("passed")) * F.col("visits") * (reset / person_scale)
    )
    # Round so that equal scores tie regardless of floating-point summation order.
    scored = totals.select(
        "node", "target", (F.floor(score * 1e13 + 0.5) / 1e13).alias("score")
    ).filter("score > 0")
    top_related = top_k(scored, [F.desc("score"), "target"], k, by=["node"])
    labels = people.drop("visits")
    labelled = top_related.join(labels, "node").join(
        labels.toDF("target", "related"), "target"
    )
    return labelled.select("label", "place", "related", "score")


def _build_reverse_arcs(
    graph: Graph, reset: float, title_scale_ratio: float
) -> tuple[DataFrame, DataFrame]:
    """Return reverse adjacency lists (node, receivers, shares) and each node's expected ``visits`` via self-loops.

    Low-degree titles are replaced by arcs between their people. Other titles remain nodes, with residuals scaled by
    ``title_scale_ratio``. Self-loops are summed in closed form, and a hub's receivers are split across several rows.
    """
    nodes = graph.network.nodes
    damped_weight = F.col("weight") * (1 - reset)
    titles = nodes.join(graph.of_kind("song"), "node", "left_semi")
    links = graph.network.arcs.join(
        nodes.selectExpr("node AS dst", "volume AS dst_volume"), "dst"
    ).join(titles, "node")
    transition_probs = (damped_weight / F.col("volume")).alias("to_person"), (
        damped_weight / F.col("dst_volume")
    ).alias("to_title")
    links = materialize(
        links.select(
            F.col("node").alias("title"),
            F.col("dst").alias("person"),
            "arc_count",
            *transition_probs,
        )
    )
    low_degree_links = links.filter(f"arc_count <= {BRIDGED_PEOPLE}")
    high_degree_links = links.filter(f"arc_count > {BRIDGED_PEOPLE}")
    senders = low_degree_links.selectExpr("title", "person AS node", "to_person")
    person_pairs = senders.join(
        low_degree_links.selectExpr("title", "person AS dst", "to_title"), "title"
    ).groupBy("node", "dst")
    arcs = materialize(
        person_pairs.agg(F.expr("sum(to_person * to_title) AS share"))
        .union(
            high_degree_links.select(
                "person", "title", F.col("to_person") * title_scale_ratio
            )
        )
        .union(
            high_degree_links.select(
                "title", "person", F.col("to_title") / title_scale_ratio
            )
        )
    )
    visits = F.expr("1 / (1 - sum(if(node = dst, share, 0D))) AS visits")
    node_stats = materialize(
        arcs.groupBy("node").agg(
            visits, F.ceil(F.count("*") / ARCS_PER_ROW).alias("rows")
        )
    )
    arc_buckets = (
        arcs.filter("node != dst")
        .join(node_stats, "node")
        .groupBy("node", F.pmod(F.hash("dst"), "rows"))
    )
    adjacency_lists = arc_buckets.agg(
        F.expr("collect_list(struct(dst, share * visits AS share)) AS arcs")
    )
    return materialize(
        adjacency_lists.selectExpr(
            "node", "arcs.dst AS receivers", "arcs.share AS shares"
        )
    ), node_stats.drop("rows")


def _init_push_columns(residual: Column) -> tuple[Column, Column]:
    return residual.alias("waiting"), F.lit(0.0).alias("passed")


def _push_residuals(state: DataFrame, arcs: DataFrame) -> DataFrame:
    """Push residuals above the threshold in ``state`` (target, node, waiting, passed) and return unaggregated rows."""
    senders = repartition_full_width(
        state.filter("waiting > 1").drop("passed"), "node"
    ).join(arcs, "node")
    exploded = senders.select(
        "target", "waiting", F.inline(F.arrays_zip("receivers", "shares"))
    )
    updated_state = state.selectExpr(
        "target",
        "node",
        "if(waiting > 1, 0D, waiting)",
        "passed + if(waiting > 1, waiting, 0D)",
    )
    messages = exploded.select(
        "target", "receivers", *_init_push_columns(F.col("waiting") * F.col("shares"))
    )
    return messages.union(updated_state).toDF(*state.columns)


def _added_up(rows: DataFrame) -> DataFrame:
    """Sum rows by (target, node). Keys rarely repeat within a task, so shuffle first to skip map-side aggregation."""
    repartitioned = repartition_full_width(rows, "target", "node")
    return materialize(
        repartitioned.groupBy("target", "node")
        .sum("waiting", "passed")
        .toDF(*rows.columns)
    )


def _validate_params(tolerance: float, reset: float) -> None:
    if not (tolerance > 0 and 0 < reset <= 1):
        raise ValueError(
            "the iteration ends only for a positive tolerance and a reset probability in (0, 1]"
        )
