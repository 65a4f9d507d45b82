"""Cosine similarity for vector columns, and random-projection LSH that groups similar vectors into leaves.

Vectors of different dimensions never match. They are processed separately rather than padded to a common dimension.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrainery.execution import get_shuffle_partitions
from refrainery.functions import sets
from refrainery.llm.batches import pack
from refrainery.llm.tiles import TileFunction

LEAF_SIZE = 512
CODE_BITS = 128
# Larger vectors are reduced to this dimension before projection, which bounds the size of the hyperplane matrices.
MAX_PROJECTION_DIM = 4096


def normalize_flat(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalize non-zero ``vectors`` and return their flattened values and the dimension of each."""
    values, dims = sets.unpack(vectors)
    offsets = np.cumsum(dims) - dims
    values = values / np.maximum.reduceat(np.abs(values, dtype=float), offsets).repeat(
        dims
    )
    return values / np.sqrt(np.add.reduceat(values**2, offsets)).repeat(dims), dims


def normalize_to_matrix(vectors: pa.Array) -> np.ndarray:
    """L2-normalize ``vectors`` of equal dimension and return them as the rows of a matrix."""
    return normalize_flat(vectors)[0].reshape(len(vectors), -1)


def group_by_dimension(vectors: pa.Array) -> dict[int, np.ndarray]:
    """Return the row indices of ``vectors``, grouped by dimension."""
    dims = vectors.value_lengths().to_numpy()
    return {dim: np.flatnonzero(dims == dim) for dim in np.unique(dims).tolist()}


def normalize_vector(vector: str) -> Column:
    """L2-normalize the ``vector`` column."""

    @F.arrow_udf("array<double>")
    def normalize(vectors: pa.Array) -> pa.Array:
        return sets.pack(*normalize_flat(vectors))

    return normalize(vector)


def cosine(left: Column | str, right: Column | str) -> Column:
    """Compute the row-wise cosine similarity of two vector columns. Dimensions must match within each row."""

    @F.arrow_udf("double")
    def compute_cosine(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        (a, dims), (b, _) = normalize_flat(left_vectors), normalize_flat(right_vectors)
        return pa.array(np.add.reduceat(a * b, np.cumsum(dims) - dims))

    return compute_cosine(left, right)


def pairwise_cosine_similarity(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return the cosine similarity matrix of ``left`` and ``right``. All vectors must have the same dimension."""
    return (
        normalize_to_matrix(left) @ normalize_to_matrix(right).T
        if len(left) and len(right)
        else np.zeros((len(left), len(right)))
    )


def rotate_randomly(vector: str, seed: Column, angle: float) -> Column:
    """Normalize ``vector`` and rotate it by ``angle`` in a random direction. Requires at least two dimensions."""

    @F.arrow_udf("array<double>")
    def rotate(vectors: pa.Array, seeds: pa.Array) -> pa.Array:
        values, dims = normalize_flat(vectors)
        for unit_vector, row_seed in zip(
            np.split(values, np.cumsum(dims)[:-1]), seeds.to_pylist()
        ):
            orthogonal = np.random.default_rng(
                [row_seed, len(unit_vector)]
            ).standard_normal(len(unit_vector))
            orthogonal -= (orthogonal @ unit_vector) * unit_vector
            unit_vector[:] = math.cos(angle) * unit_vector + math.sin(
                angle
            ) * orthogonal / np.linalg.norm(orthogonal)
        return sets.pack(values, dims)

    return rotate(vector, seed)


def estimate_num_orderings(size: int, angle: float, miss_rate: float = 0.01) -> int:
    """Estimate how many orderings of ``size`` vectors put a pair at ``angle`` in one leaf, at the given miss rate."""
    collision_prob = 0.75 * (1 - angle / math.pi) ** math.log2(
        max(2 * size / LEAF_SIZE, 1)
    )
    return math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))


def map_leaves(
    points: DataFrame, size: int, orderings: range, func: TileFunction, schema: str
) -> DataFrame:
    """Apply ``func`` to each leaf of ``points`` (node, vector and any other columns), which has ``size`` rows.

    Each ordering sorts the points by dimension and random-hyperplane hash. A leaf is up to ``LEAF_SIZE`` consecutive
    points of the same dimension. A leaf can span the boundary between orderings, so it may contain a point twice.
    """

    @F.arrow_udf("array<binary>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        codes = np.empty((len(vectors), len(orderings), CODE_BITS // 8), np.uint8)
        for rows in group_by_dimension(vectors).values():
            matrix = _reduce_dimensions(normalize_to_matrix(vectors.take(rows)))
            planes = (
                np.random.default_rng(seed).standard_normal(
                    (matrix.shape[1], CODE_BITS)
                )
                for seed in orderings
            )
            codes[rows] = np.stack(
                [np.packbits(matrix @ normals > 0, axis=1) for normals in planes],
                axis=1,
            )
        flat_codes = pack(codes.ravel(), np.arange(0, codes.size + 1, CODE_BITS // 8))
        return sets.pack(flat_codes, np.full(len(vectors), len(orderings)))

    leaf_size = LEAF_SIZE

    def process_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in group_by_dimension(batch["vector"]).values():
                for start in range(0, len(rows), leaf_size):
                    yield from func(batch.take(rows[start : start + leaf_size]))

    hashed_points = points.select(
        "*", F.posexplode(hash_vectors("vector")).alias("order", "code")
    )
    sort_keys = ["order", F.size("vector"), "code", F.xxhash64("node", "order")]
    n_partitions = min(
        get_shuffle_partitions(points.sparkSession),
        size * len(orderings) // (4 * leaf_size) + 1,
    )
    sorted_points = hashed_points.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return sorted_points.select(*points.columns).mapInArrow(process_leaves, schema)


def _reduce_dimensions(matrix: np.ndarray) -> np.ndarray:
    """Reduce rows to at most ``MAX_PROJECTION_DIM`` dimensions using random-sign sums, roughly preserving angles."""
    if (dim := matrix.shape[1]) <= MAX_PROJECTION_DIM:
        return matrix
    signed = matrix * np.random.default_rng(0).choice([-1.0, 1.0], dim)
    return (
        np.pad(signed, ((0, 0), (0, -dim % MAX_PROJECTION_DIM)))
        .reshape(len(matrix), -1, MAX_PROJECTION_DIM)
        .sum(axis=1)
    )
