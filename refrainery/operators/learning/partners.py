"""Approximate nearest neighbor search with a multi-probe inverted file (IVF) index (Jégou et al., 2011).

Centroids are fitted on a bounded sample, and each candidate vector is assigned to the list of its nearest centroid.
A query probes its highest-ranked lists. The probe count is tuned first, on a sample of queries that probe every list.
Nearby lists share a shard, and a query is sent to a shard once, however many of its lists it probes. Shards and
tiles grow with the table, up to what a task can hold, to limit vector replication.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from refrainery.execution import (
    empty_table,
    repartition_full_width,
    materialize,
    repartition_if_small,
)
from refrainery.functions.sets import ROWS_PER_CHUNK, iter_chunks, pack
from refrainery.operators.learning.vectors import as_matrix
from refrainery.operators.relational import top_k
from refrainery.operators.tiles import compare_in_tiles

log = logging.getLogger(__name__)

# Minimum target list size. Above this, lists grow with the square root of the row count.
TARGET_LIST_SIZE = 512
# The lists a query probes in a shard are encoded as a bitmask in one signed 64-bit integer.
MAX_LISTS_PER_SHARD = 63
TILE_SIDE = 16_384
# For larger tables, the tile side is the row count divided by this factor, capped at TILE_SIDE times this factor.
TILE_GROWTH_FACTOR = 8
CHUNKS_PER_BATCH = 32
MIN_PROBES = 16
MIN_RECALL = 0.95
RECALL_SAMPLE_SIZE = 1000
SAMPLE_PER_LIST = 32
KMEANS_ITERATIONS = 8
# Vectors whose scaled norms differ by this factor are in different tiers, so high-appeal outliers get their own list.
TIER_RATIO = 1.5
# Lists are ranked by their mean score plus this many standard deviations.
SPREAD_MULTIPLIER = 2.0
NEIGHBOR_SCHEMA = "id bigint, partner bigint, score double, list int, wanted bigint"


def find_approximate_neighbors(
    vectors: DataFrame,
    sharpness: int = 1,
    used: int | None = None,
    sample_size: int = 131_072,
) -> DataFrame:
    """Return approximate neighbors (id, partner, score) among ``vectors`` (id, unit vector, wanted, appeal).

    Each row queries for its top ``wanted`` neighbors among rows with positive ``appeal``. The score is the neighbor's
    appeal times the cosine similarity raised to ``sharpness``, preserving its sign. The index is fitted on at most
    about ``sample_size`` vectors. The probe count is tuned to reach ``MIN_RECALL`` on ``RECALL_SAMPLE_SIZE`` queries,
    and the measured recall is logged. Set ``used`` if only that many neighbors per query are used downstream;
    every miss then counts against that smaller number.
    """
    vectors = materialize(vectors)
    queries = vectors.filter("wanted > 0").drop("appeal")
    max_neighbors = vectors.agg(F.max("wanted")).first()[0] or 0
    # Ties are broken by id, so only the first few of any identical candidates can appear in the results.
    candidates = top_k(
        vectors.filter("appeal > 0"), ["id"], max_neighbors + 1, by=["vector", "appeal"]
    )
    tier = F.floor(F.log("appeal") / (sharpness * math.log(TIER_RATIO)))
    candidates = materialize(
        candidates.select("id", "vector", "appeal", tier.alias("tier"))
    )
    if not max_neighbors or candidates.isEmpty():
        return empty_table(vectors.sparkSession, NEIGHBOR_SCHEMA).drop("list", "wanted")

    index = vectors.sparkSession.sparkContext.broadcast(
        InvertedFileIndex.fit(candidates, sharpness, sample_size)
    )
    indexed = materialize(
        repartition_if_small(candidates).select(
            "id", "vector", "appeal", _nearest_list(index).alias("list")
        )
    )
    sample = materialize(
        top_k(queries, [F.xxhash64("id")], RECALL_SAMPLE_SIZE).drop("place")
    )
    num_probes, recall = _tune_probe_count(sample, indexed, index, used)
    log.info(
        "with %d probes of %d lists, the audited recall is %.3f",
        num_probes,
        len(index.value.tiers),
        recall,
    )
    neighbors = _search_index(
        repartition_if_small(queries), indexed, index, num_probes
    ).drop("list")
    neighbors = repartition_full_width(
        neighbors, "id", at_least=queries.count() // TILE_SIDE
    )
    # Keep all ties at the cutoff, since callers apply their own tie-breakers.
    ranked = neighbors.withColumn(
        "place", F.rank().over(Window.partitionBy("id").orderBy(F.desc("score")))
    )
    return ranked.filter("place <= wanted").select("id", "partner", "score")


@dataclass(frozen=True)
class InvertedFileIndex:
    """IVF index holding the lists' ``centroids``, per-axis standard deviations (``spreads``) and ``tiers``.

    Vectors are scaled to norm ``appeal ** (1 / sharpness)`` for indexing, so scores increase with the inner product.
    """

    centroids: np.ndarray
    spreads: np.ndarray
    tiers: np.ndarray
    sharpness: int
    list_size: int
    per_shelf: int
    tile_side: int

    @classmethod
    def fit(
        cls, candidates: DataFrame, sharpness: int, sample_size: int
    ) -> InvertedFileIndex:
        tier_sizes = dict(candidates.groupBy("tier").count().collect())
        total = sum(tier_sizes.values())
        list_size = max(
            TARGET_LIST_SIZE, math.isqrt(total), total * SAMPLE_PER_LIST // sample_size
        )
        list_counts = {
            tier: math.ceil(size / list_size) for tier, size in tier_sizes.items()
        }
        fractions = [
            list_counts[tier] * SAMPLE_PER_LIST / size
            for tier, size in tier_sizes.items()
        ]
        fraction = F.map_from_arrays(
            F.lit(list(tier_sizes)).cast("array<bigint>"), F.lit(fractions)
        )[F.col("tier")]
        sample = (
            candidates.filter(
                F.pmod(F.xxhash64("tier", "id"), F.lit(2**40)) < fraction * 2**40
            )
            .toArrow()
            .sort_by("id")
        )
        points = _scale_vectors(sample["vector"], sample["appeal"], sharpness)
        fitted = [
            _fit_kmeans(points[sample["tier"].to_numpy() == tier], list_counts[tier])
            for tier in sorted(list_counts)
        ]
        centroids, spreads = (np.concatenate(parts) for parts in zip(*fitted))
        tiers = np.repeat(
            sorted(list_counts), [len(tier_spreads) for _, tier_spreads in fitted]
        )
        tile_side = min(
            max(total // TILE_GROWTH_FACTOR, TILE_SIDE), TILE_SIDE * TILE_GROWTH_FACTOR
        )
        # List sizes vary, so size each shard to leave 25% headroom in its tile.
        lists_per_shard = min(
            max(tile_side * 3 // 4 // list_size, 1), MAX_LISTS_PER_SHARD
        )
        order = _order_centroids_by_locality(centroids, lists_per_shard)
        return cls(
            centroids[order],
            spreads[order],
            tiers[order],
            sharpness,
            list_size,
            lists_per_shard,
            tile_side,
        )

    def nearest_lists(
        self, vectors: pa.Array, appeals: pa.Array, tiers: pa.Array
    ) -> np.ndarray:
        distances = _compute_centroid_distances(
            _scale_vectors(vectors, appeals, self.sharpness), self.centroids
        )
        return np.where(
            tiers.to_numpy()[:, None] == self.tiers, distances, np.inf
        ).argmin(axis=1)

    def probe_order(self, vectors: pa.Array) -> np.ndarray:
        """Return all list ids for each vector, ordered by descending estimated score."""
        estimated_scores = (
            as_matrix(vectors) @ self.centroids.T + SPREAD_MULTIPLIER * self.spreads
        )
        return np.argsort(-estimated_scores, axis=1).astype(np.int32)


def _scale_vectors(vectors: pa.Array, appeals: pa.Array, sharpness: int) -> np.ndarray:
    return as_matrix(vectors) * appeals.to_numpy()[:, None] ** (1 / sharpness)


def _compute_centroid_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return squared distances to the centroids, minus each point's squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _fit_kmeans(points: np.ndarray, num_clusters: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``num_clusters`` centroids and each cluster's per-axis standard deviation."""
    centroids = np.random.default_rng(0).permutation(points)[:num_clusters]
    for _ in range(KMEANS_ITERATIONS):
        chunks = np.array_split(points, len(points) // ROWS_PER_CHUNK + 1)
        labels = np.concatenate(
            [
                _compute_centroid_distances(chunk, centroids).argmin(axis=1)
                for chunk in chunks
            ]
        )
        _, labels, sizes = np.unique(labels, return_inverse=True, return_counts=True)
        centroids = (
            np.column_stack([np.bincount(labels, axis) for axis in points.T])
            / sizes[:, None]
        )
    return centroids, np.sqrt(
        np.bincount(labels, ((points - centroids[labels]) ** 2).mean(axis=1)) / sizes
    )


def _order_centroids_by_locality(
    centroids: np.ndarray, lists_per_shard: int
) -> np.ndarray:
    """Return an ordering that puts nearby centroids in the same shard, by recursive bisection on the principal axis."""
    if len(centroids) <= lists_per_shard:
        return np.arange(len(centroids))
    order = np.argsort(
        np.linalg.svd(centroids - centroids.mean(axis=0), full_matrices=False)[0][:, 0]
    )
    halves = np.split(
        order, [math.ceil(len(order) / 2 / lists_per_shard) * lists_per_shard]
    )
    return np.concatenate(
        [
            half[_order_centroids_by_locality(centroids[half], lists_per_shard)]
            for half in halves
        ]
    )


def _nearest_list(index: Broadcast) -> Column:
    @F.arrow_udf("int")
    def assign_lists(vectors: pa.Array, appeals: pa.Array, tiers: pa.Array) -> pa.Array:
        list_ids = map(
            index.value.nearest_lists,
            iter_chunks(vectors),
            iter_chunks(appeals),
            iter_chunks(tiers),
        )
        return pa.array(np.concatenate(list(list_ids)), pa.int32())

    return assign_lists("vector", "appeal", "tier")


def _lists_per_probe(index: Broadcast) -> Column:
    """Return the number of lists per probe, which exceeds 1 if a query needs more neighbors than a list holds."""
    return F.ceil(F.col("wanted") / index.value.list_size)


def _tune_probe_count(
    sample: DataFrame, indexed: DataFrame, index: Broadcast, used: int | None
) -> tuple[int, float]:
    """Return the smallest allowed probe count that reaches ``MIN_RECALL`` on ``sample``, and the measured recall."""
    num_lists = len(index.value.tiers)

    @F.arrow_udf("array<int>")
    def rank_lists(vectors: pa.Array) -> pa.Array:
        return pack(
            index.value.probe_order(vectors).argsort().astype(np.int32).ravel(),
            np.full(len(vectors), num_lists),
        )

    list_ranks = sample.select("id", rank_lists("vector").alias("places"))
    probe = F.ceil((F.get("places", "list") + 1) / _lists_per_probe(index)).alias(
        "probe"
    )
    scored = (
        _search_index(sample, indexed, index, num_lists)
        .join(list_ranks, "id")
        .select("id", "wanted", "score", probe)
    )
    window = Window.partitionBy("id")
    ranked = scored.withColumn(
        "place", F.row_number().over(window.orderBy(F.desc("score"), "probe"))
    )
    num_expected = F.least(F.count("*").over(window), F.lit(used))
    probe_rank = F.row_number().over(window.orderBy(F.desc("probe")))
    ground_truth = (
        ranked.filter("place <= wanted")
        .withColumns({"due": num_expected, "lateness": probe_rank})
        .filter("lateness <= due")
    )
    gains = np.zeros(max(num_lists, MIN_PROBES) + 1)
    for probe_number, gain in (
        ground_truth.groupBy("probe").agg(F.sum(1 / F.col("due"))).collect()
    ):
        gains[probe_number] = gain
    recalls = np.cumsum(gains) / gains.sum() if gains.any() else np.ones_like(gains)
    num_probes = min(
        max(int(np.searchsorted(recalls, MIN_RECALL)), MIN_PROBES), num_lists
    )
    return num_probes, float(recalls[num_probes])


def _search_index(
    queries: DataFrame, indexed: DataFrame, index: Broadcast, num_probes: int
) -> DataFrame:
    """Return each query's top ``wanted`` neighbors per shard from the lists it probes, as ``NEIGHBOR_SCHEMA`` rows."""
    sharpness = index.value.sharpness
    lists_per_shard = index.value.per_shelf

    @F.arrow_udf("array<struct<shelf: int, lists: bigint>>")
    def plan_probes(vectors: pa.Array, depths: pa.Array) -> pa.Array:
        plans = []
        for chunk, depth in zip(iter_chunks(vectors), iter_chunks(depths)):
            order = index.value.probe_order(chunk)
            probed = np.zeros(
                (
                    len(chunk),
                    math.ceil(order.shape[1] / lists_per_shard) * lists_per_shard,
                ),
                bool,
            )
            np.put_along_axis(
                probed,
                order,
                np.arange(order.shape[1]) < depth.to_numpy()[:, None],
                axis=1,
            )
            masks = probed.reshape(len(chunk), -1, lists_per_shard) @ (
                1 << np.arange(lists_per_shard, dtype=np.int64)
            )
            fields = np.nonzero(masks)[1].astype(np.int32), masks[masks > 0]
            plans.append(
                pack(
                    pa.StructArray.from_arrays(fields, ["shelf", "lists"]),
                    (masks > 0).sum(axis=1),
                )
            )
        return pa.concat_arrays(plans)

    def search_tile(rows: Iterable[pa.Table], columns: pa.Table) -> Iterator[pa.Table]:
        columns = columns.sort_by("id")
        for batch in batched(rows, CHUNKS_PER_BATCH):
            yield _search_shard(
                pa.concat_tables(batch), columns, sharpness, lists_per_shard
            )

    planned = materialize(
        queries.withColumn(
            "visits", plan_probes("vector", num_probes * _lists_per_probe(index))
        )
    )
    shard_queries = planned.select("id", "vector", "wanted", F.inline("visits"))
    shard_candidates = indexed.withColumn(
        "shelf", F.expr(f"int(list div {lists_per_shard})")
    )
    query_counts, candidate_counts = (
        side.groupBy("shelf").count() for side in (shard_queries, shard_candidates)
    )
    # Safe to broadcast: there is one row per shard, and the sample size bounds the number of shards.
    sizes = F.broadcast(
        materialize(
            query_counts.toDF("shelf", "rows").join(
                candidate_counts.toDF("shelf", "columns"), "shelf"
            )
        )
    )
    sides = (side.join(sizes, "shelf") for side in (shard_queries, shard_candidates))
    lengths = (F.col("rows"), F.col("columns"))
    schema = StructType.fromDDL(NEIGHBOR_SCHEMA)
    return compare_in_tiles(
        *sides, lengths, search_tile, schema, ["shelf"], "id", index.value.tile_side
    )


def _search_shard(
    rows: pa.Table, columns: pa.Table, sharpness: int, lists_per_shard: int
) -> pa.Table:
    query_ids, limits, masks = (
        rows[name].to_numpy() for name in ("id", "wanted", "lists")
    )
    candidate_ids, appeal, list_ids = (
        columns[name].to_numpy() for name in ("id", "appeal", "list")
    )
    query_vectors = as_matrix(rows["vector"])
    # Each query's threshold is the highest top-k cutoff seen in any single list; lower scores are pruned.
    thresholds = np.full(len(query_ids), -np.inf)
    matches = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    for list_id in np.unique(list_ids):
        candidate_idx = np.flatnonzero(list_ids == list_id)
        query_idx = np.flatnonzero(masks >> list_id % lists_per_shard & 1)
        candidate_vectors = as_matrix(columns["vector"].take(candidate_idx))
        for start in range(0, len(query_idx), ROWS_PER_CHUNK):
            chunk = query_idx[start : start + ROWS_PER_CHUNK]
            scores = (query_vectors[chunk] @ candidate_vectors.T).clip(-1, 1)
            scores *= (
                appeal[candidate_idx]
                if sharpness == 1
                else np.abs(scores) ** (sharpness - 1) * appeal[candidate_idx]
            )
            scores.round(6, out=scores)
            scores[query_ids[chunk, None] == candidate_ids[candidate_idx]] = -np.inf
            cutoffs = np.sort(scores, axis=1)[
                np.arange(len(chunk)), -np.minimum(limits[chunk], len(candidate_idx))
            ]
            thresholds[chunk] = np.maximum(
                thresholds[chunk],
                np.where(limits[chunk] <= len(candidate_idx), cutoffs, -np.inf),
            )
            ties = scores == thresholds[chunk, None]
            ties &= np.cumsum(ties, axis=1, dtype=np.int32) <= limits[chunk, None]
            row, column = np.nonzero((scores > thresholds[chunk, None]) | ties)
            matches.append((chunk[row], candidate_idx[column], scores[row, column]))
    row, column, score = map(np.concatenate, zip(*matches))
    order = np.lexsort((column, -score, row))
    row = row[order]
    column = column[order]
    score = score[order]
    in_top_k = (np.arange(len(row)) - np.searchsorted(row, row) < limits[row]) & (
        score > -np.inf
    )
    row = row[in_top_k]
    column = column[in_top_k]
    score = score[in_top_k]
    neighbors = {"id": query_ids[row], "partner": candidate_ids[column], "score": score}
    return pa.table(neighbors | {"list": list_ids[column], "wanted": limits[row]})
