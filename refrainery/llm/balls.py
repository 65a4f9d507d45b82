"""Count similarity links within dense vector clusters using a ball tree (after Gray and Moore, 2001).

By the triangle inequality, two small, nearby balls are fully linked, and two distant balls have no links. Only the
remaining ball pairs are split further, and only undecided pairs of leaves are compared vector by vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrainery.llm.frames import ScratchSpace
from refrainery.llm.projections import (
    pairwise_cosine_similarity,
    normalize_to_matrix,
    normalize_vector,
)
from refrainery.llm.spans import bind
from refrainery.llm.tiles import map_tiles, node_partition_id
from refrainery.operators.learning.vectors import dot
from refrainery.operators.relational import top_k

# Added to every geometric bound so rounding errors cannot cause missed or spurious links.
ANGLE_TOLERANCE = 1e-6
CHILDREN, SAMPLE_PER_BALL = 16, 256
# Balls that are still large at this depth are compared across multiple tiles.
MAX_TREE_DEPTH = 8


@dataclass(frozen=True)
class BallIndex:
    """One materialized level of a ball tree.

    ``members`` has columns (node, vector, copies, ball, offset), where ``offset`` is the angle to the centre.
    ``balls`` has columns (ball, centre, radius, median, size, rows), where ``median`` is the approximate median
    offset and ``rows`` is the sum of ``copies``.
    """

    members: DataFrame
    balls: DataFrame

    @classmethod
    def around(
        cls, points: DataFrame, scratch: ScratchSpace, centres: DataFrame | None = None
    ) -> BallIndex:
        """Build an index from ``points`` already assigned to balls. Balls not in ``centres`` use their centroid."""
        points = points.withColumn("unit", normalize_vector("vector"))
        centroids = _compute_centroids(
            points if centres is None else points.join(centres, "ball", "left_anti")
        )
        centres = scratch.table(
            centroids if centres is None else centroids.union(centres)
        )
        with_offsets = points.join(centres.hint("rebalance"), "ball").withColumn(
            "offset", angle_between("unit", "centre")
        )
        members = scratch.table(with_offsets.drop("unit", "centre"))
        aggregations = [
            F.max("offset").alias("radius"),
            F.percentile_approx("offset", 0.5, 100).alias("median"),
        ]
        aggregations += [F.count("*").alias("size"), F.sum("copies").alias("rows")]
        return cls(
            members,
            scratch.table(
                centres.join(members.groupBy("ball").agg(*aggregations), "ball")
            ),
        )

    def link_counts(
        self, threshold: float, tile_side: int, scratch: ScratchSpace
    ) -> DataFrame:
        """Return partial counts (node, linked) that sum, per node, to the rows of other linked members of its ball."""
        max_angle, level = math.acos(threshold), self
        # Each member matches itself once, so subtract its own copies up front.
        counts = self.members.selectExpr("node", "-copies AS linked")
        pairs = self.balls.selectExpr("ball", "ball AS other")
        for depth in range(MAX_TREE_DEPTH + 1):
            candidates = scratch.table(level._judge(pairs, max_angle))
            ball_counts = (
                candidates.filter("all_linked")
                .groupBy("ball")
                .agg(F.sum("other_rows").alias("linked"))
            )
            counts = counts.union(
                level.members.join(ball_counts.hint("rebalance"), "ball").select(
                    "node", "linked"
                )
            )
            pairs = candidates.filter("NOT all_linked")
            if (
                depth == MAX_TREE_DEPTH
                or pairs.filter(F.col("size") > tile_side).isEmpty()
            ):
                break
            assignments = level._split(
                pairs.select("ball").distinct(),
                depth,
                max_angle / 2 - ANGLE_TOLERANCE,
                tile_side,
                scratch,
            )
            children = scratch.table(assignments.select("parent", "ball").distinct())
            if children.groupBy("parent").count().filter("count > 1").isEmpty():
                break
            level = BallIndex.around(
                assignments.drop("parent"),
                scratch,
                level.balls.select("ball", "centre"),
            )
            pairs = pairs.selectExpr("ball AS parent", "other AS other_parent").join(
                children, "parent"
            )
            pairs = pairs.join(
                children.toDF("other_parent", "other"), "other_parent"
            ).select("ball", "other")
        return counts.union(
            _compare(_assign_tiles(level.members, pairs, tile_side), threshold)
        )

    def _judge(self, pairs: DataFrame, max_angle: float) -> DataFrame:
        """Prune ``pairs`` (ball, other) that cannot have a link, and add ball sizes and an ``all_linked`` flag."""
        other_balls = self.balls.toDF(
            "other", *(f"other_{name}" for name in self.balls.columns[1:])
        )
        ball_pairs = pairs.join(self.balls, "ball").join(other_balls, "other")
        centre_angle = F.when(F.col("ball") == F.col("other"), 0).otherwise(
            angle_between("centre", "other_centre")
        )
        ball_pairs = ball_pairs.withColumn("apart", centre_angle)
        radius_sum = F.col("radius") + F.col("other_radius") + ANGLE_TOLERANCE
        all_linked = (F.col("apart") + radius_sum <= max_angle).alias("all_linked")
        candidates = ball_pairs.filter(F.col("apart") - radius_sum <= max_angle)
        return candidates.select(
            "ball", "other", "size", "other_size", "other_rows", all_linked
        )

    def _split(
        self,
        parents: DataFrame,
        depth: int,
        core_radius: float,
        tile_side: int,
        scratch: ScratchSpace,
    ) -> DataFrame:
        """Assign the members of ``parents`` to child balls, returning (node, vector, copies, parent, ball).

        Small balls are not split. Neither is the fully linked core of a wide ball, if it contains most of the
        members. All other members are assigned to the nearest of a few pivots.
        """
        members = self.members.join(
            self.balls.drop("centre").join(parents, "ball").hint("rebalance"), "ball"
        )
        in_core = (F.greatest("offset", "median") <= core_radius) & (
            F.col("radius") > core_radius
        )
        skip_split = (F.col("size") <= tile_side) | in_core
        to_split = members.filter(~skip_split).select(
            "node", "vector", "copies", "ball"
        )
        samples = top_k(
            to_split, [F.xxhash64("ball", "node")], SAMPLE_PER_BALL, by=["ball"]
        ).groupBy("ball")
        samples = samples.agg(
            F.sort_array(F.collect_list(F.struct("place", "vector")))["vector"].alias(
                "sample"
            )
        )
        select_pivots_udf = F.arrow_udf(_select_pivots, "array<array<double>>")
        pivots = scratch.table(
            samples.select("ball", select_pivots_udf("sample").alias("pivots"))
        )

        with_pivots = to_split.withColumn("unit", normalize_vector("vector")).join(
            pivots, "ball"
        )
        similarities = F.transform("pivots", lambda pivot: dot(pivot, "unit"))
        child_id = F.xxhash64(
            "ball",
            F.lit(depth),
            bind(
                similarities,
                lambda scores: F.array_position(scores, F.array_max(scores)),
            ),
        )
        assignments = with_pivots.select(*to_split.columns, child_id).union(
            members.filter(skip_split).select(*to_split.columns, "ball")
        )
        return scratch.table(
            assignments.toDF("node", "vector", "copies", "parent", "ball")
        )


def _select_pivots(samples: pa.Array) -> pa.Array:
    """Select up to ``CHILDREN`` unit vectors from each ball's sample by farthest-first traversal.

    Unclustered high-dimensional data does not split into tighter subclusters, so it gets a single pivot.
    """
    pivots = []
    for sample in samples:
        unit_vectors = normalize_to_matrix(sample.values)
        pivot_indices = [0]
        max_similarity = unit_vectors @ unit_vectors[0]
        while (
            len(pivot_indices) < CHILDREN and max_similarity.min() < 1 - ANGLE_TOLERANCE
        ):
            pivot_indices.append(max_similarity.argmin())
            max_similarity = np.maximum(
                max_similarity, unit_vectors @ unit_vectors[pivot_indices[-1]]
            )
        should_split = (
            2 - 2 * np.quantile(max_similarity, 0.75) < unit_vectors.var(axis=0).sum()
        )
        pivots.append(
            list(unit_vectors[pivot_indices if should_split else pivot_indices[:1]])
        )
    return pa.array(pivots, pa.list_(pa.list_(pa.float64())))


def angle_between(unit: str, other: str) -> Column:
    return F.acos(F.greatest(F.least(dot(unit, other), F.lit(1.0)), F.lit(-1.0)))


def _compute_centroids(points: DataFrame) -> DataFrame:
    """Return (ball, centre) with the normalized mean of ``unit``, or an arbitrary direction if it is near zero."""
    sums = (
        points.select("ball", F.posexplode_outer("unit"))
        .groupBy("ball", "pos")
        .agg(F.sum("col").alias("total"))
    )
    totals = F.sort_array(F.collect_list(F.struct("pos", "total")))["total"]
    vector_sums = sums.groupBy("ball").agg(
        totals.alias("totals"), F.sqrt(F.sum(F.col("total") ** 2)).alias("norm")
    )
    normalized = F.transform("totals", lambda total: total / F.col("norm"))
    fallback = F.array_repeat(F.size("totals") ** -0.5, F.size("totals"))
    return vector_sums.select(
        "ball",
        F.when(F.col("norm") > ANGLE_TOLERANCE, normalized)
        .otherwise(fallback)
        .alias("centre"),
    )


def _assign_tiles(members: DataFrame, pairs: DataFrame, side: int) -> DataFrame:
    """Assign members to tiles so that the members of each ball pair are compared exactly once.

    ``pairs`` must contain each ball pair in both directions.
    """
    replicated = members.join(pairs, "ball")
    replicated = replicated.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.ceil(F.col("other_size") / side) - 1))
    )
    block = F.xxhash64("ball", node_partition_id(F.ceil(F.col("size") / side)))
    other_block = F.xxhash64("other", "part")
    tile_id = F.xxhash64(
        F.least(block, other_block), F.greatest(block, other_block)
    ).alias("tile")
    return replicated.select(
        tile_id,
        "node",
        "vector",
        "copies",
        (block <= other_block).alias("left"),
        (block >= other_block).alias("right"),
    )


def _compare(tiles: DataFrame, threshold: float) -> DataFrame:
    def count_tile_links(tile: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        left = tile.filter(tile["left"])
        right = tile.filter(tile["right"])
        is_linked = (
            pairwise_cosine_similarity(left["vector"], right["vector"]) >= threshold
        )
        is_linked |= left["node"].to_numpy()[:, None] == right["node"].to_numpy()
        yield pa.record_batch(
            {"node": left["node"], "linked": is_linked @ right["copies"].to_numpy()}
        )
        if left.num_rows + right.num_rows == tile.num_rows:
            yield pa.record_batch(
                {"node": right["node"], "linked": left["copies"].to_numpy() @ is_linked}
            )

    return map_tiles(tiles, count_tile_links, "node bigint, linked bigint")
