"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005), stored as sorted tables.

Tree ``t`` sorts the signatures after rotating each to start at its ``t``-th band of ``root_depth`` values.
Two texts share a root bucket if any band matches. At a similarity of 0.8, three pairs in a million share none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrainery.functions.sets import pack
from refrainery.llm.batches import unpack
from refrainery.llm.tiles import map_tiles, assign_self_join_tiles

SIGNATURE_DTYPE = np.dtype(">u2")
SHINGLES_PER_STEP = 512
MAX_DEPTH = 24
REGION_SIZE = 4
TILE_SIDE = 256
# Prune a pair if its signature agreement is this many standard deviations below the expected value at the threshold.
MARGIN_SIGMAS = 5.5


@dataclass(frozen=True)
class LSHForest:
    """LSH forest parameters and candidate search for pairs with a Jaccard similarity of at least ``percent``."""

    percent: int = 80
    trees: int = 32
    root_depth: int = 5
    seed: int = 42

    @classmethod
    def for_threshold(cls, percent: int, miss_rate: float = 1e-5) -> LSHForest:
        """Size a forest so a pair at the threshold shares no root bucket with probability at most ``miss_rate``."""
        if not 0 < percent <= 100:
            raise ValueError("the similarity threshold must be from 1 to 100 percent")
        similarity = min(percent / 100, 0.9)
        root_depth = max(int(np.log(0.3) / np.log(similarity)), 1)
        return cls(
            percent,
            max(
                cls.trees,
                int(np.log(miss_rate) / np.log1p(-(similarity**root_depth))) + 1,
            ),
            root_depth,
        )

    @property
    def length(self) -> int:
        return self.trees * self.root_depth

    def multipliers(self) -> np.ndarray:
        """Return one odd multiplier per signature value. Each defines a permutation of the 32-bit shingle hashes."""
        return np.random.default_rng(self.seed).integers(
            0, 2**32, (self.length, 1), np.uint32
        ) | np.uint32(1)

    def root(self, tree: Column) -> Column:
        """Return the root bucket hash of the ``signature`` column in ``tree``."""
        band_bytes = self.root_depth * SIGNATURE_DTYPE.itemsize
        return F.xxhash64(
            tree, F.substring("signature", tree * band_bytes + 1, band_bytes)
        )

    def neighbours(self, members: DataFrame) -> DataFrame:
        """Return candidate pairs (a, b, agreement) from ``members`` (node, n_shingles, signature, trees).

        Pairs adjacent rows in a root bucket, which have the longest common prefixes, and all rows within a region.
        A region is the shallowest subtree with at most ``REGION_SIZE`` rows, so a bucket of any size yields only a
        few candidates per row. Range partitioning spreads large buckets across tasks. Pairs are not deduplicated.
        """
        start = F.col("tree") * self.root_depth * SIGNATURE_DTYPE.itemsize + 1
        prefix = F.substring(
            F.concat("signature", "signature"),
            start,
            MAX_DEPTH * SIGNATURE_DTYPE.itemsize,
        )
        leaves = members.select(
            "node", "n_shingles", "signature", F.explode("trees").alias("tree")
        )
        sort_keys = [self.root(F.col("tree")), prefix, F.col("node")]

        def generate_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                signatures = self._signatures(batch)
                trees = batch["tree"].to_numpy()
                prefix_idx = (
                    trees[:, None] * self.root_depth + np.arange(MAX_DEPTH)
                ) % self.length
                prefixes = np.take_along_axis(signatures, prefix_idx, axis=1)
                lcp = np.cumprod(prefixes[1:] == prefixes[:-1], axis=1).sum(axis=1) * (
                    trees[1:] == trees[:-1]
                )
                for a, b in region_pairs(lcp, self.root_depth):
                    agreement = (signatures[a] == signatures[b]).sum(axis=1)
                    pairs = {
                        "a": batch["node"].take(a),
                        "b": batch["node"].take(b),
                        "agreement": agreement,
                    }
                    yield pa.record_batch(pairs).filter(
                        self._plausible(batch, a, b, agreement)
                    )

        sorted_leaves = leaves.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        return sorted_leaves.mapInArrow(
            generate_pairs, "a bigint, b bigint, agreement bigint"
        )

    def strangers(self, members: DataFrame) -> DataFrame:
        """Return all candidates that share a root bucket but not a ``component``, as (block_a, block_b, nodes).

        Instead of individual pairs, each row lists the nodes with a candidate match between two ``block`` values.
        A bucket's largest component is never compared with itself, so a connected bucket needs no comparisons.
        """
        tree = F.explode("trees").alias("tree")
        leaves = members.select(
            "node", "block", "component", "n_shingles", "signature", tree
        )
        leaves = leaves.withColumn("group", self.root(F.col("tree")))
        counts = leaves.groupBy("group", "component").count()
        buckets = counts.groupBy("group").agg(
            F.expr("max(struct(count, component)) AS top"), F.sum("count").alias("n")
        )
        bucket_sizes = buckets.selectExpr(
            "group", "top.component", "top.count", "n - top.count"
        )
        mixed_buckets = bucket_sizes.toDF(
            "group", "largest", "n_settled", "n_loose"
        ).filter("n_loose > 0")
        candidate_leaves = leaves.join(mixed_buckets, "group").withColumn(
            "settled", F.expr("component = largest")
        )

        def compare_tile(tile: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            left, right = (
                np.flatnonzero(tile[side].to_numpy(zero_copy_only=False))
                for side in ("left", "right")
            )
            component = tile["component"].to_numpy()
            signatures = self._signatures(tile)
            comparator = (
                np.less if len(left) == len(right) == tile.num_rows else np.not_equal
            )
            rows, columns = np.nonzero(
                comparator.outer(component[left], component[right])
            )
            a, b = left[rows], right[columns]
            matches = signatures[a] == signatures[b]
            pair_idx = np.flatnonzero(self._plausible(tile, a, b, matches.sum(axis=1)))
            first_tree = (
                matches[pair_idx]
                .reshape(len(pair_idx), self.trees, self.root_depth)
                .all(axis=2)
                .argmax(axis=1)
            )
            if len(pair_idx := pair_idx[first_tree == tile["tree"][0].as_py()]):
                yield _group_nodes_by_block_pair(tile, a[pair_idx], b[pair_idx])

        tiles = assign_self_join_tiles(candidate_leaves.drop("largest"), TILE_SIDE)
        return map_tiles(
            tiles, compare_tile, "block_a bigint, block_b bigint, nodes array<bigint>"
        )

    def _signatures(self, batch: pa.RecordBatch) -> np.ndarray:
        return unpack(batch["signature"])[0].view(np.uint16).reshape(-1, self.length)

    def _plausible(
        self, batch: pa.RecordBatch, a: np.ndarray, b: np.ndarray, agreement: np.ndarray
    ) -> np.ndarray:
        threshold = self.percent / 100
        sizes = batch["n_shingles"].to_numpy()
        min_agreement = (
            self.length * threshold
            - MARGIN_SIGMAS * (self.length * threshold * (1 - threshold)) ** 0.5
        )
        passes_size_filter = 100 * np.minimum(
            sizes[a], sizes[b]
        ) >= self.percent * np.maximum(sizes[a], sizes[b])
        return passes_size_filter & (agreement >= min_agreement)


def _group_nodes_by_block_pair(
    batch: pa.RecordBatch, a: np.ndarray, b: np.ndarray
) -> pa.RecordBatch:
    blocks, codes = np.unique(batch["block"].to_numpy(), return_inverse=True)
    pair_keys = (
        np.minimum(codes[a], codes[b]) * len(blocks) + np.maximum(codes[a], codes[b])
    ) * len(batch)
    pair_keys, rows = np.divmod(
        np.unique(np.r_[pair_keys + a, pair_keys + b]), len(batch)
    )
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    block_a, block_b = blocks[np.array(np.divmod(pair_keys, len(blocks)))]
    return pa.record_batch(
        {
            "block_a": block_a,
            "block_b": block_b,
            "nodes": pack(batch["node"].take(rows), counts),
        }
    )


def minhash(shingles: np.ndarray, multipliers: np.ndarray) -> bytes:
    """Compute the MinHash signature of a set of 64-bit hashes, keeping 16 bits of each permutation's minimum."""
    hashes = shingles.astype(np.uint32)
    minima = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(hashes), SHINGLES_PER_STEP):
        np.minimum(
            minima,
            (multipliers * hashes[start : start + SHINGLES_PER_STEP]).min(axis=1),
            out=minima,
        )
    return minima.astype(SIGNATURE_DTYPE).tobytes()


def region_pairs(
    lcp: np.ndarray, root_depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate row pairs in a sorted tree, given the longest common prefix (LCP) lengths of adjacent rows."""
    lcp_by_distance = [lcp]
    for distance in range(1, REGION_SIZE):
        lcp_by_distance.append(np.minimum(lcp_by_distance[-1][:-1], lcp[distance:]))
    # If more than REGION_SIZE rows share a prefix, their regions must start deeper than that prefix.
    overflow_lcp = lcp_by_distance.pop()
    region_depths = np.full(len(lcp) + 1, root_depth)
    for shift in range(REGION_SIZE + 1):
        depth_view = region_depths[shift : shift + len(overflow_lcp)]
        np.maximum(depth_view, overflow_lcp + 1, out=depth_view)
    for distance, pair_lcp in enumerate(lcp_by_distance, 1):
        left_idx = np.flatnonzero(
            pair_lcp >= (region_depths[: len(pair_lcp)] if distance > 1 else root_depth)
        )
        yield left_idx, left_idx + distance
