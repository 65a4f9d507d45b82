"""Near-duplicate embedding detection with NN-descent (Dong, Charikar and Li, 2011).

Neighbour lists are initialised from a few random-projection orderings and refined by neighbour-of-neighbour joins.
A list doubles in capacity when it fills with links (edges at or above the similarity threshold). Recall is estimated
on a fixed-size sample, and more orderings are added only if it is too low. Vectors whose links exceed the maximum list
size form dense clusters. Their links, including those to nearby vectors and other dense clusters, are counted exactly
using nested bounding balls, without enumerating pairs.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refrainery.execution import empty_table, repartition_if_small
from refrainery.functions.sets import iter_chunks
from refrainery.llm.components import connected_components, with_component_min
from refrainery.llm.crowds import DenseClusters
from refrainery.llm.frames import ScratchSpace, materialize
from refrainery.llm.projections import (
    group_by_dimension,
    cosine,
    pairwise_cosine_similarity,
    map_leaves,
    estimate_num_orderings,
    rotate_randomly,
    normalize_to_matrix,
)
from refrainery.operators.relational import symmetrize_pairs, top_k

log = logging.getLogger(__name__)

FIRST_LIST, LONGEST_LIST = 4, 64
NEIGHBOURS_TO_EXPAND = 3
# Fraction of pairs at the threshold that the initial orderings may miss, leaving them for NN-descent to find.
SEEDING_MISS_RATE = 0.1
# Each ordering shuffles every vector once. Larger tables need more orderings, so cap how many are on disk at a time.
ORDERINGS_PER_PASS = 6
AUDIT_VALUES = 2**22
# Probe angle as a fraction of the threshold angle; just below 1 so that the probe stays linked despite rounding.
PROBE_ANGLE = 0.999
MAX_ATTEMPTS = 5
EDGE_SCHEMA = "a bigint, b bigint, cosine double"

RecallEstimates = tuple[float | None, float | None]


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.95,
    min_recall: float = 0.98,
    min_probe_recall: float = 0.9,
    audit_size: int = 2000,
    num_probes: int = 500,
    vector: str = "embedding",
    vec_id: str = "vec_id",
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, ``kept``, ``recall`` and ``probe_recall`` for each input row.

    Two vectors are linked if the search finds the pair and their double-precision cosine similarity is at least
    ``threshold``. ``component_id`` is the smallest id in the connected component, and rows with that id are kept.

    The recall audit takes one scan, however rare links are. It samples by hash up to ``audit_size`` vectors inside
    dense clusters and as many outside, and compares them with all other vectors. ``recall`` is the lower of the two
    samples' mean recalls, or null if they have no links. In addition, up to ``num_probes`` vectors get a temporary
    synthetic neighbour (a probe) right at the threshold, where links are hardest to find. ``probe_recall`` is the
    fraction of probes found, measured outside dense clusters. If either recall is below its minimum, the search is
    retried with more orderings, and fails after ``MAX_ATTEMPTS``.

    Vectors that are null, empty, all zero, or contain a null or non-finite element are never linked, nor are vectors
    of different dimensions. A very long vector does not raise the cost of the others. Identical vectors and duplicate
    rows are linked to each other. ``component_id`` is null only if every id in the component is null. Empty input
    gives empty output, and other input columns are dropped.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the cosine threshold must be above 0 and at most 1")
    is_float32 = vectors.select(vector).dtypes[0][1] == "array<float>"
    values = F.col(vector) if is_float32 else F.col(vector).cast("array<double>")
    is_finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = is_finite & F.exists(values, lambda x: x != 0)
    rows = vectors.select(
        F.col(vec_id).alias("vec_id"), F.when(is_valid, values).alias("vector")
    )

    with ScratchSpace(vectors.sparkSession) as scratch:
        rows = scratch.table(
            repartition_if_small(rows).withColumn(
                "key", F.unhex(F.md5(F.col("vector").cast("string")))
            )
        )
        agg_exprs = (
            F.first("vector").alias("vector"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
        deduplicated = rows.filter("key IS NOT NULL").groupBy("key").agg(*agg_exprs)
        points = scratch.table(
            deduplicated.withColumn("node", F.monotonically_increasing_id())
        )
        groups, recalls = NNDescent(points, threshold, scratch).search(
            (min_recall, min_probe_recall), audit_size, num_probes
        )
        component_id = F.coalesce("component_id", "vec_id")
        return materialize(
            rows.join(groups, "key", "left").select(
                "vec_id",
                F.coalesce(F.col("linked") + F.col("copies") - 1, F.lit(0)).alias(
                    "n_links"
                ),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
                *(
                    F.lit(value).cast("double").alias(name)
                    for name, value in zip(("recall", "probe_recall"), recalls)
                ),
            )
        )


@dataclass
class NNDescent:
    """Approximate nearest-neighbour search over deduplicated ``points`` (node, key, vector, copies, first_id).

    The neighbour graph is an edge table (a, b, cosine, since, links, place). ``since`` is the step that found the
    edge, ``links`` is the link count of ``a``, and ``place`` is the rank of ``b`` in a random order shared by all
    neighbour lists. Links are never pruned and are stored in both directions.
    """

    points: DataFrame
    threshold: float
    scratch: ScratchSpace
    vectors: DataFrame = field(init=False)
    size: int = 0
    steps: int = 0
    explored: int = 0

    def search(
        self, min_recalls: tuple[float, float], audit_size: int, num_probes: int
    ) -> tuple[DataFrame, RecallEstimates]:
        """Search until the recall estimates meet ``min_recalls``.

        Returns (node, key, copies, linked, crowded, component_id) for every point, and the recall estimates.
        """
        probes = self._plant(num_probes)
        self.vectors = self.points.select("node", "vector").union(probes)
        self.size = self.vectors.count()
        graph, orderings = None, range(0)
        for _ in range(MAX_ATTEMPTS):
            orderings = range(
                orderings.stop, 2 * orderings.stop or self._orders_needed()
            )
            for start in range(0, len(orderings), ORDERINGS_PER_PASS):
                graph = self._lists(
                    self._seed(orderings[start : start + ORDERINGS_PER_PASS]), graph
                )
            graph = self._descend(graph)
            groups = self._groups(graph.filter("a >= 0 AND b >= 0"))
            recalls = self._audit(groups, audit_size), self._probes_found(
                probes, graph, groups
            )
            log.info(
                "after %d orders of %d vectors, the recalls are %s and %s",
                orderings.stop,
                self.size,
                *recalls,
            )
            if all(
                recall is None or recall >= minimum
                for recall, minimum in zip(recalls, min_recalls)
            ):
                return groups, recalls
        raise RuntimeError(
            f"the recalls of sample and probes are {recalls} after {orderings.stop} projection orders"
        )

    def _orders_needed(self) -> int:
        return estimate_num_orderings(
            self.size, math.acos(self.threshold), SEEDING_MISS_RATE
        )

    def _plant(self, count: int) -> DataFrame:
        """Generate up to ``count`` synthetic probes as (node, vector). The probe for node ``n`` has id ``-1 - n``."""
        sources = top_k(self.points.filter("size(vector) > 1"), [F.desc("key")], count)
        angle = PROBE_ANGLE * math.acos(self.threshold)
        probe = rotate_randomly("vector", F.crc32("key"), angle).cast(
            self.points.schema["vector"].dataType
        )
        valid_probes = sources.withColumn("probe", probe).filter(
            cosine("vector", "probe") > self.threshold + 1e-12
        )
        return self.scratch.table(
            valid_probes.selectExpr("-1 - node AS node", "probe AS vector")
        )

    def _probes_found(
        self, probes: DataFrame, graph: DataFrame, groups: DataFrame
    ) -> float | None:
        """Return the fraction of probes linked to their source point.

        Dense clusters are excluded because links into them are not found through neighbour lists.
        """
        expected = groups.filter("NOT crowded").join(
            probes.selectExpr("-1 - node AS node"), "node", "left_semi"
        )
        probe_links = graph.filter("a >= 0 AND b = -1 - a").filter(
            F.col("cosine") >= self.threshold
        )
        joined = expected.join(probe_links, F.col("node") == F.col("a"), "left")
        return joined.agg(F.try_divide(F.count("a"), F.count("*"))).first()[0]

    def _seed(self, orderings: range) -> DataFrame:
        """Generate initial edges within each leaf, a run of points sorted by random-hyperplane signature.

        Each point gets its nearest neighbours and its weakest link, which is the most likely to reach another dense
        cluster. Only links are also emitted in reverse, since the other endpoint has nearer neighbours of its own.
        """
        threshold = self.threshold

        def build_leaf_edges(leaf: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            nodes = leaf["node"].to_numpy()
            scores = pairwise_cosine_similarity(leaf["vector"], leaf["vector"])
            scores[nodes[:, None] == nodes] = -1
            nearest = np.argpartition(-scores, min(FIRST_LIST, len(nodes) - 1), axis=1)[
                :, :FIRST_LIST
            ]
            weakest = np.where(scores >= threshold, scores, 3 - scores).argmin(axis=1)
            edge_mask = np.zeros(scores.shape, bool)
            np.put_along_axis(edge_mask, np.c_[nearest, weakest], True, axis=1)
            scores = np.maximum(scores, scores.T)
            a, b = np.nonzero(
                edge_mask & (scores > -1) | edge_mask.T & (scores >= threshold)
            )
            yield pa.record_batch(
                {"a": nodes[a], "b": nodes[b], "cosine": scores[a, b]}
            )

        return map_leaves(
            self.vectors, self.size, orderings, build_leaf_edges, EDGE_SCHEMA
        )

    def _descend(self, graph: DataFrame) -> DataFrame:
        """Refine the graph until an iteration finds no new links.

        The convergence check ignores links of points with a full neighbour list, whose dense clusters are counted
        exactly, and links between a probe and anything but its source point.
        """
        while True:
            edges, self.explored = (
                self._score(self._neighbours_of_neighbours(graph)),
                self.steps,
            )
            graph = self._lists(symmetrize_pairs(edges, ("a", "b")), graph)
            new_links = graph.filter(
                (F.col("since") == self.steps) & (F.col("cosine") >= self.threshold)
            )
            relevant_links = new_links.filter(
                f"links < {LONGEST_LIST} AND (least(a, b) >= 0 OR a + b = -1)"
            )
            if (
                relevant_links.groupBy(F.least("a", "b"), F.greatest("a", "b"))
                .count()
                .filter("count = 2")
                .isEmpty()
            ):
                return graph

    def _lists(self, edges: DataFrame, graph: DataFrame | None) -> DataFrame:
        """Merge ``edges`` into ``graph``, keeping each point's links and its highest-scoring other edges.

        A neighbour list doubles in capacity whenever links fill it.
        """
        self.steps += 1
        edges = edges.withColumn("since", F.lit(self.steps))
        if graph is not None:
            edges = edges.union(graph.select(*edges.columns))
        is_link = F.col("cosine") >= self.threshold
        node_window = Window.partitionBy("a")
        capacity = FIRST_LIST * F.pow(
            2, F.greatest(F.ceil(F.log2((F.col("links") + 1) / FIRST_LIST)), F.lit(0))
        )
        deduplicated = edges.groupBy("a", "b").agg(
            F.max("cosine").alias("cosine"), F.min("since").alias("since")
        )
        ranked = deduplicated.withColumns(
            {
                "rank": F.row_number().over(node_window.orderBy(F.desc("cosine"), "b")),
                "links": F.count_if(is_link).over(node_window),
            }
        )
        pruned_graph = ranked.filter(
            is_link | (F.col("rank") <= F.least(capacity, F.lit(LONGEST_LIST)))
        ).drop("rank")
        random_rank = F.row_number().over(
            node_window.orderBy(~is_link, F.xxhash64("b", F.lit(self.steps)))
        )
        return self.scratch.table(
            pruned_graph.withColumn("place", random_rank), replacing=graph
        )

    def _neighbours_of_neighbours(self, graph: DataFrame) -> DataFrame:
        """Generate new candidate pairs (a, b) by expanding a few neighbours of each point whose list is not full.

        A two-hop path of previously explored edges is revisited only if its first edge is a link, so each iteration
        does less work as the graph converges.
        """
        is_new = F.col("since") > self.explored
        is_new_or_link = (is_new | (F.col("cosine") >= self.threshold)).alias(
            "promising"
        )
        first_hop = graph.filter(
            (F.col("links") < LONGEST_LIST) & (F.col("place") <= NEIGHBOURS_TO_EXPAND)
        )
        first_hop = first_hop.select("a", F.col("b").alias("via"), is_new_or_link)
        second_hop = graph.filter(F.col("place") <= LONGEST_LIST).select(
            F.col("a").alias("via"), "b", is_new.alias("fresh")
        )
        candidates = first_hop.join(second_hop, "via").filter(
            "a != b AND (promising OR fresh)"
        )
        return (
            candidates.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
            .join(graph, ["a", "b"], "left_anti")
        )

    def _score(self, pairs: DataFrame) -> DataFrame:
        vector_pairs = pairs.join(self.vectors.toDF("a", "vector_a"), "a").join(
            self.vectors.toDF("b", "vector_b"), "b"
        )
        return vector_pairs.select(
            "a", "b", cosine("vector_a", "vector_b").alias("cosine")
        )

    def _groups(self, graph: DataFrame) -> DataFrame:
        """Assign each point a component id, and count the input rows of its linked neighbours as ``linked``."""
        links = graph.filter(F.col("cosine") >= self.threshold)
        components = connected_components(links, self.scratch)
        link_counts = self._listed_counts(links)
        saturated_nodes = (
            links.filter(F.col("links") >= LONGEST_LIST)
            .selectExpr("a AS node")
            .distinct()
        )
        dense_nodes = empty_table(graph.sparkSession, "node bigint, crowded boolean")
        if not saturated_nodes.isEmpty():
            components, clusters = self._join_crowds(graph, components, saturated_nodes)
            dense_nodes = clusters.points.selectExpr("node", "true AS crowded")
            flagged_links = links.join(dense_nodes.toDF("a", "in_a"), "a", "left").join(
                dense_nodes.toDF("b", "in_b"), "b", "left"
            )
            link_counts = self._listed_counts(
                flagged_links.filter("in_a IS NULL OR in_b IS NULL")
            ).union(clusters.link_counts())
        totals = link_counts.groupBy("node").agg(F.sum("linked").alias("linked"))
        members = components.join(self.points.select("node", "first_id"), "node")
        components = with_component_min(members, "first_id", "component_id").select(
            "node", "component_id"
        )
        joined = (
            self.points.join(components, "node", "left")
            .join(totals, "node", "left")
            .fillna(0, "linked")
        )
        joined = joined.join(dense_nodes, "node", "left").fillna(False, "crowded")
        component_id = F.coalesce("component_id", "first_id").alias("component_id")
        return self.scratch.table(
            joined.select("node", "key", "copies", "linked", "crowded", component_id)
        )

    def _listed_counts(self, links: DataFrame) -> DataFrame:
        copy_counts = self.points.selectExpr("node AS b", "copies")
        return links.join(copy_counts, "b").selectExpr("a AS node", "copies AS linked")

    def _join_crowds(
        self, graph: DataFrame, components: DataFrame, saturated_nodes: DataFrame
    ) -> tuple[DataFrame, DenseClusters]:
        """Merge components connected through dense clusters, and return the components and clusters.

        The clusters contain ``saturated_nodes`` (points with full neighbour lists) and every point linked to one.
        """

        def build_clusters(nodes: DataFrame, components: DataFrame) -> DenseClusters:
            members = self.points.join(nodes, "node", "left_semi").join(
                components.toDF("node", "crowd"), "node"
            )
            return DenseClusters(
                members.select("node", "vector", "copies", "crowd"),
                self.threshold,
                self.scratch,
            )

        clusters = build_clusters(saturated_nodes, components)
        incoming_edges = graph.filter(F.col("links") < LONGEST_LIST).join(
            clusters.points.selectExpr("node AS b", "crowd"), "b"
        )
        candidates = (
            incoming_edges.selectExpr("a AS node", "crowd")
            .distinct()
            .join(self.points.select("node", "vector"), "node")
        )
        bridges = self.scratch.table(clusters.bridges(candidates))
        if bridges.isEmpty():
            return components, clusters
        components = connected_components(bridges.union(components), self.scratch)
        return components, build_clusters(
            saturated_nodes.union(bridges.select("a")), components
        )

    def _audit(self, groups: DataFrame, audit_size: int) -> float | None:
        """Estimate recall inside and outside dense clusters, and return the lower value.

        The two are measured separately because the exact counts inside clusters would mask misses elsewhere.
        """
        dense_sample, sparse_sample = (
            top_k(groups.filter(condition), ["key"], audit_size)
            for condition in ("crowded", "NOT crowded")
        )
        sampled_nodes = dense_sample.union(sparse_sample).select("node", "place")
        sampled_points = self.points.join(F.broadcast(sampled_nodes), "node")
        # Take the shortest vectors first and cap the total element count so the sample is small enough to broadcast.
        cumulative_size = F.sum(F.size("vector")).over(
            Window.orderBy(F.size("vector"), "place", "node")
        )
        sample = (
            sampled_points.withColumn("load", cumulative_size)
            .filter(F.col("load") <= AUDIT_VALUES)
            .select("node", "vector")
            .toArrow()
        )
        comparison = self._true_links(sample).join(groups, "node")
        recalls = (
            comparison.groupBy("crowded")
            .agg(F.avg(F.col("linked") / F.col("actual")))
            .collect()
        )
        return min((recall for _, recall in recalls), default=None)

    def _true_links(self, sample: pa.Table) -> DataFrame:
        """Return exact link counts (node, actual) for ``sample`` against all points, omitting zero counts."""
        threshold = self.threshold
        nodes = sample["node"].to_numpy()
        vectors = sample["vector"].combine_chunks()
        unit_vectors_by_dim = {
            dim: (rows, normalize_to_matrix(vectors.take(rows)))
            for dim, rows in group_by_dimension(vectors).items()
        }
        broadcast_sample = self.points.sparkSession.sparkContext.broadcast(
            unit_vectors_by_dim
        )

        def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(len(nodes), np.int64)
            for chunk in (chunk for batch in batches for chunk in iter_chunks(batch)):
                for dim, rows in group_by_dimension(chunk["vector"]).items():
                    if dim in broadcast_sample.value:
                        sample_rows, matrix = broadcast_sample.value[dim]
                        query_idx, match_idx = np.nonzero(
                            matrix @ normalize_to_matrix(chunk["vector"].take(rows)).T
                            >= threshold
                        )
                        query_idx = sample_rows[query_idx]
                        match_idx = rows[match_idx]
                        not_self = (
                            nodes[query_idx] != chunk["node"].to_numpy()[match_idx]
                        )
                        np.add.at(
                            totals,
                            query_idx[not_self],
                            chunk["copies"].to_numpy()[match_idx[not_self]],
                        )
            yield pa.record_batch(
                {"node": nodes[totals > 0], "actual": totals[totals > 0]}
            )

        partial_counts = self.points.select("node", "vector", "copies").mapInArrow(
            count_links, "node bigint, actual bigint"
        )
        return partial_counts.groupBy("node").agg(F.sum("actual").alias("actual"))
