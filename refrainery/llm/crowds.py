"""Exact link counts for vectors with too many links for a neighbour list, without materializing the links."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrainery.llm.balls import ANGLE_TOLERANCE, BallIndex, angle_between
from refrainery.llm.frames import ScratchSpace
from refrainery.llm.projections import (
    pairwise_cosine_similarity,
    map_leaves,
    estimate_num_orderings,
    normalize_vector,
)
from refrainery.llm.tiles import assign_cross_join_tiles, map_tiles
from refrainery.operators.learning.vectors import dot

TILE_SIDE = 1024
NEIGHBOURS_SCHEMA = "crowd bigint, other bigint"


class DenseClusters:
    """Dense clusters of ``points`` (node, vector, copies, crowd), each with a centre and an angular radius.

    The ``crowd`` column holds the cluster ID.
    """

    def __init__(self, points: DataFrame, threshold: float, scratch: ScratchSpace):
        self.threshold = threshold
        self.angle = math.acos(threshold)
        self.scratch = scratch
        self._outermost = BallIndex.around(
            scratch.table(points.withColumnRenamed("crowd", "ball")), scratch
        )
        self.points = self._outermost.members.withColumnRenamed("ball", "crowd")
        self.balls = self._outermost.balls.withColumnRenamed("ball", "crowd")

    def link_counts(self) -> DataFrame:
        """Return partial counts (node, linked) of all intra-cluster links."""
        return self._outermost.link_counts(self.threshold, TILE_SIDE, self.scratch)

    def bridges(self, external_points: DataFrame) -> DataFrame:
        """Return one link from each point ``a`` to a member ``b`` of each other cluster that it links to.

        A neighbour list includes only a few members of a cluster, so it misses links that few members have. The
        candidates are points in nearby clusters and ``external_points`` (node, vector, crowd) found near a cluster.
        """
        threshold = self.threshold

        def find_first_links(tile: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            left = tile.filter(tile["left"])
            right = tile.filter(tile["right"])
            is_linked = (
                pairwise_cosine_similarity(left["vector"], right["vector"]) >= threshold
            )
            if is_linked.any():
                matches = {
                    "group": left["group"],
                    "a": left["node"],
                    "b": right["node"].take(is_linked.argmax(axis=1)),
                }
                yield pa.record_batch(matches).filter(is_linked.any(axis=1))

        candidates = self._visitors_and_hosts(external_points)
        if not (neighbours := self._neighbouring_crowds()).isEmpty():
            candidates = candidates.union(self._fronts(neighbours))
        tiles = assign_cross_join_tiles(self.scratch.table(candidates), TILE_SIDE)
        links = map_tiles(tiles, find_first_links, "group bigint, a bigint, b bigint")
        return (
            links.groupBy("group", "a")
            .agg(F.min_by("b", F.xxhash64("a", "b")).alias("b"))
            .drop("group")
        )

    def _visitors_and_hosts(self, external_points: DataFrame) -> DataFrame:
        """Return (node, vector, group, left) rows for comparing external points with cluster members.

        Points within the threshold angle of a cluster's ball form the left side, and its members form the right.
        """
        with_bounds = external_points.withColumn("unit", normalize_vector("vector"))
        with_bounds = with_bounds.join(self.balls.hint("rebalance"), "crowd")
        candidates = with_bounds.filter(
            angle_between("unit", "centre")
            <= F.col("radius") + self.angle + ANGLE_TOLERANCE
        )
        candidates = self.scratch.table(
            candidates.selectExpr("node", "vector", "crowd AS group", "true AS left")
        )
        members = self.points.selectExpr(
            "node", "vector", "crowd AS group", "false AS left"
        )
        return candidates.unionByName(
            members.join(candidates.select("group").distinct(), "group", "left_semi")
        )

    def _neighbouring_crowds(self) -> DataFrame:
        """Return cluster pairs (crowd, other), in both directions, whose balls are within the threshold angle.

        Centres use the regular neighbour search, with enough orderings to cover radii up to that angle. A wider
        cluster, such as a long chain, can be adjacent to a cluster with an arbitrarily distant centre, so its centre
        is compared with all others in a tiled cross join.
        """
        max_gap = self.angle + ANGLE_TOLERANCE
        num_clusters = self.balls.count()

        def find_adjacent_pairs(leaf: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            ids = leaf["node"].to_numpy()
            radii = leaf["radius"].to_numpy()
            centre_angles = np.arccos(
                pairwise_cosine_similarity(leaf["vector"], leaf["vector"]).clip(-1, 1)
            )
            a, b = np.nonzero(
                (centre_angles <= radii[:, None] + radii + max_gap)
                & (ids[:, None] < ids)
            )
            yield pa.record_batch(
                {"crowd": ids[np.r_[a, b]], "other": ids[np.r_[b, a]]}
            )

        centres = self.balls.selectExpr("crowd AS node", "centre AS vector", "radius")
        orderings = range(
            estimate_num_orderings(num_clusters, min(3 * self.angle, math.pi / 2))
        )
        pairs = map_leaves(
            centres, num_clusters, orderings, find_adjacent_pairs, NEIGHBOURS_SCHEMA
        )
        if not (
            wide_clusters := centres.filter(F.col("radius") > self.angle)
        ).isEmpty():
            join_sides = wide_clusters.withColumn("left", F.lit(True)).union(
                centres.withColumn("left", F.lit(False))
            )
            tiles = assign_cross_join_tiles(
                join_sides.withColumn("group", F.size("vector")), TILE_SIDE
            )
            pairs = pairs.union(
                map_tiles(tiles, find_adjacent_pairs, NEIGHBOURS_SCHEMA)
            )
        return self.scratch.table(pairs.distinct())

    def _fronts(self, neighbours: DataFrame) -> DataFrame:
        """Return (node, vector, group, left) for the boundary points of each pair of neighbouring clusters.

        When projected onto the axis between the centres, linked points are at most the threshold's chord length
        apart. A cluster has little spread along any one axis, so this prunes most points even when ball bounds
        prune none.
        """
        chord_length = 2 * math.sin(self.angle / 2)
        centres = self.balls.select("crowd", "centre")
        axis = F.zip_with("far_centre", "centre", lambda x, y: x - y).alias("axis")
        axes = neighbours.join(centres, "crowd").join(
            centres.toDF("other", "far_centre"), "other"
        )
        normalized = self.points.withColumn("unit", normalize_vector("vector"))
        projected = normalized.join(
            axes.select("crowd", "other", axis).hint("rebalance"), "crowd"
        )
        projected = projected.withColumn("advance", dot("unit", "axis"))
        max_projections = (
            projected.groupBy("crowd", "other")
            .agg(F.max("advance"))
            .toDF("other", "crowd", "far_advance")
        )
        gap = -F.col("advance") - F.col("far_advance")
        boundary_points = projected.join(
            max_projections.hint("rebalance"), ["crowd", "other"]
        )
        boundary_points = boundary_points.filter(
            gap <= chord_length * F.sqrt(dot("axis", "axis")) + ANGLE_TOLERANCE
        )
        group_id = F.xxhash64(
            F.least("crowd", "other"), F.greatest("crowd", "other")
        ).alias("group")
        return boundary_points.select(
            "node", "vector", group_id, (F.col("crowd") < F.col("other")).alias("left")
        )
