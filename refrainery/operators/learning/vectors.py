"""Dense vector operations on DataFrames, including weighted sums over graph edges."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrainery.execution import BROADCAST_BYTES, checkpoint, repartition_full_width
from refrainery.functions.sets import unpack

LINKS_PER_BLOCK = 250_000
HUB_LINKS = 10_000


def random_sign_vector(key: str, dimensions: int, seed: int = 42) -> Column:
    """Return a deterministic vector of 1 and -1 for each ``key``. Vectors for different keys are nearly orthogonal."""
    indices = F.sequence(F.lit(1), F.lit(dimensions))
    return F.transform(
        indices, lambda i: F.signum(F.xxhash64(F.lit(seed), key, i)).cast("float")
    )


def dot(a: Column | str, b: Column | str) -> Column:
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x * y),
        F.lit(0.0),
        lambda total, product: total + product,
    )


def to_unit_length(vectors: DataFrame) -> DataFrame:
    """L2-normalize each ``vector``, leaving zero vectors unchanged."""
    norms = F.array_repeat(
        F.greatest(F.sqrt(dot("vector", "vector")), F.lit(1e-30)), F.size("vector")
    )
    return vectors.withColumn(
        "vector", F.zip_with("vector", norms, lambda x, norm: (x / norm).cast("float"))
    )


def vector_sum(dimensions: int, weight: str = "1") -> Column:
    """Return an aggregate expression that sums each row's ``vector`` multiplied by its ``weight``."""
    sums = ", ".join(f"float(sum(vector[{i}] * {weight}))" for i in range(dimensions))
    return F.expr(f"array({sums}) AS vector")


def estimate_vector_bytes(count: int, dimensions: int) -> int:
    return count * (4 * dimensions + 64)


def sum_neighbor_vectors(
    links: DataFrame, vectors: DataFrame, count: int, dimensions: int
) -> DataFrame:
    """Return the weighted sum of source ``vectors`` for each destination in ``links`` (source, destination, weight).

    ``count`` is the number of source vectors. If they are too large to broadcast, each is shuffled once to every block
    of destinations that needs it, and the sums are completed there. Hubs (high-degree destinations) would skew their
    blocks, so they are partially aggregated in the source vectors' partitions instead.
    """
    src, dst, weight = links.columns
    src_vectors = vectors.select(src, "vector")
    weighted_sum = vector_sum(dimensions, weight)
    if estimate_vector_bytes(count, dimensions) <= BROADCAST_BYTES:
        return links.join(F.broadcast(src_vectors), src).groupBy(dst).agg(weighted_sum)
    src_vectors = src_vectors.hint("merge")
    num_blocks = links.count() // LINKS_PER_BLOCK + 1
    hubs = F.broadcast(
        checkpoint(
            links.groupBy(dst).count().filter(F.col("count") > HUB_LINKS).select(dst)
        )
    )
    hub_links, non_hub_links = (
        links.join(hubs, dst, how) for how in ("left_semi", "left_anti")
    )
    block = F.pmod(F.xxhash64(dst), F.lit(num_blocks)).alias("block")
    adjacency = (
        repartition_full_width(non_hub_links, src)
        .groupBy(src, block)
        .agg(F.collect_list(F.struct(dst, weight)).alias("ends"))
    )
    joined = repartition_full_width(
        adjacency.join(src_vectors, src), "block", at_least=2 * num_blocks
    ).select("block", "vector", F.inline("ends"))
    sums = joined.groupBy("block", dst).agg(weighted_sum).drop("block")
    return sums.union(hub_links.join(src_vectors, src).groupBy(dst).agg(weighted_sum))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return unpack(vectors)[0].reshape(len(vectors), -1).astype(np.float64)
