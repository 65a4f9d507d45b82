"""Executor-side helpers for computing intersection sizes between two Arrow columns of integer sets."""

from __future__ import annotations

from collections.abc import Iterator
from typing import TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

ROWS_PER_CHUNK = 256
ROWS_PER_LOT, VALUES_PER_LOT = 2048, 200_000
# Values that occur in more than this fraction of the indexed sets are counted by matrix multiplication.
FREQUENT_VALUE_FRACTION = 1 / 32
MAX_MATCHES_PER_BATCH = 100_000

Rows = TypeVar("Rows", pa.Table, pa.RecordBatch, pa.Array)


def unpack(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lists.value_lengths().fill_null(
        0
    ).to_numpy().astype(np.int64)


def pack(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build a list column from flattened values and list lengths. Inverse of ``unpack``."""
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), values
    )


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the parent row index of each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def iter_chunks(rows: Rows) -> Iterator[Rows]:
    """Yield chunks of at most ``ROWS_PER_CHUNK`` rows to limit the size of dense matrices built from them."""
    return (
        rows.slice(start, ROWS_PER_CHUNK)
        for start in range(0, len(rows), ROWS_PER_CHUNK)
    )


def iter_list_slices(lists: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of a list column, capped by row and value count. Oversized lists get their own slice."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    start = 0
    while start < len(lists):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + VALUES_PER_LOT, side="right"))
            - 1
        )
        stop = min(max(max_stop, start + 1), start + ROWS_PER_LOT)
        yield slice(start, stop)
        start = stop


def group_by_shard(batch: pa.RecordBatch, shards: np.ndarray) -> pa.RecordBatch:
    """Return one row per distinct ``shard``, collecting each column's values for that shard into a list."""
    sorted_batch = batch.take(pc.sort_indices(shards))
    ids, lengths = np.unique(shards, return_counts=True)
    return pa.record_batch(
        {"shard": ids}
        | {name: pack(sorted_batch[name], lengths) for name in batch.schema.names}
    )


class SetIndex:
    """An index over a bounded collection of sets, built for comparison with many query sets.

    Rare values use an inverted index, whose cost is proportional to the number of matches. Frequent values,
    which dominate near-duplicates, would produce too many matches and use a dense incidence matrix instead.
    """

    def __init__(self, values: np.ndarray, lengths: np.ndarray):
        self._lengths = lengths
        distinct, codes, self._holder_counts = np.unique(
            values, return_inverse=True, return_counts=True
        )
        self._codes = pd.Index(distinct)
        self._holders = owners(lengths)[np.argsort(codes, kind="stable")]
        self._first_holder = np.cumsum(self._holder_counts) - self._holder_counts
        self._common = self._holder_counts > max(
            len(lengths) * FREQUENT_VALUE_FRACTION, 2
        )
        self._column = np.cumsum(self._common) - 1
        self._matrix = self._incidence(owners(lengths), codes, len(lengths)).T

    def jaccard(self, values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the Jaccard similarity of each query set (rows) with each indexed set (columns)."""
        intersection_sizes = self.overlaps(values, lengths)
        return intersection_sizes / np.maximum(
            lengths[:, None] + self._lengths - intersection_sizes, 1
        )

    def overlaps(self, values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the intersection size of each query set (rows) with each indexed set (columns)."""
        codes = self._codes.get_indexer(values)
        rows = owners(lengths)[codes >= 0]
        codes = codes[codes >= 0]
        intersection_sizes = (
            self._incidence(rows, codes, len(lengths)) @ self._matrix
        ).astype(np.int64, order="C")

        rows = rows[~self._common[codes]]
        codes = codes[~self._common[codes]]
        # The match count grows with the number of indexed sets, so expand matches in batches to bound memory usage.
        split_points = (
            np.flatnonzero(
                np.diff(np.cumsum(self._holder_counts[codes]) // MAX_MATCHES_PER_BATCH)
            )
            + 1
        )
        for batch_rows, batch_codes in zip(
            np.split(rows, split_points), np.split(codes, split_points)
        ):
            counts = self._holder_counts[batch_codes]
            offsets = np.repeat(
                self._first_holder[batch_codes] - (np.cumsum(counts) - counts), counts
            )
            idx = (
                np.repeat(batch_rows, counts) * len(self._lengths)
                + self._holders[np.arange(len(offsets)) + offsets]
            )
            np.add.at(intersection_sizes.reshape(-1), idx, 1)
        return intersection_sizes

    def _incidence(
        self, rows: np.ndarray, codes: np.ndarray, num_rows: int
    ) -> np.ndarray:
        matrix = np.zeros((num_rows, np.count_nonzero(self._common)), np.float32)
        is_frequent = self._common[codes]
        matrix[rows[is_frequent], self._column[codes[is_frequent]]] = 1
        return matrix
