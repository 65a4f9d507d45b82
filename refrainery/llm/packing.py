"""Pack tokenised documents into training sequences (based on Krell, Kosec, Perez and Fitzgibbon, 2021).

The packing plan depends only on the histogram of piece lengths, which has ``capacity`` entries at any corpus size.
Spark then indexes the pieces in length order and uses that index to look up each piece's slot in the plan.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrainery.execution import repartition_if_small
from refrainery.llm.batches import pack, concat_ranges, iter_text_slices
from refrainery.llm.frames import unused_column_name, materialize, with_struct_fields
from refrainery.llm.tokens import (
    TOKEN_ID_DTYPE,
    Encoder,
    to_encoder_input,
    read_tokenizer,
)
from refrainery.operators.relational import add_dense_index

# Maps each packing pattern, a tuple of (length, piece count) pairs, to the number of sequences that use it.
PackingPlan = Counter[tuple[tuple[int, int], ...]]
PRICING_STEPS = 12
GRADIENT_STEPS = 150


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = 2048,
    tokenizer: str | None = None,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Tokenise each full text, append EOS (id 0), and return one row per piece of at most ``capacity`` tokens.

    The output has ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32); other input columns are dropped. Only documents over ``capacity`` are split, and
    only their first piece can be short. A null or empty text yields just the EOS token. Duplicate rows yield
    duplicate pieces, and null document ids are preserved. Empty input gives empty output.
    """
    tokenizer_definition = read_tokenizer(tokenizer)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_definition)
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                token_ids, doc_offsets = encoder.encode(batch["text"][row_slice])
                counts = -(-np.diff(doc_offsets) // capacity)
                doc_idx = np.repeat(np.arange(len(counts)), counts)
                piece_idx = concat_ranges(np.zeros_like(counts), counts)
                piece_offsets = np.r_[
                    0,
                    doc_offsets[doc_idx + 1]
                    - (counts[doc_idx] - 1 - piece_idx) * capacity,
                ]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": piece_offsets[:-1] - doc_offsets[doc_idx],
                        "length": np.diff(piece_offsets),
                        "ids": pack(token_ids, piece_offsets * TOKEN_ID_DTYPE.itemsize),
                    }
                )

    texts = repartition_if_small(
        docs.select(
            F.col(doc_id).cast("bigint").alias("doc_id"),
            to_encoder_input(text).alias("text"),
        )
    )
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within it, aiming for the fewest sequences.

    ``pieces`` needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other lengths raise ``ValueError``.
    Pieces of equal length are assigned slots in (doc_id, piece) order, and duplicate rows each get their own slot.
    Empty input gives empty output. Other columns are preserved unless an output column has the same name.
    """
    # Materialize the pieces once and sort without the token ids, which are as large as the corpus.
    row_id_col = unused_column_name(pieces, "_row")
    pieces = materialize(pieces.withColumn(row_id_col, F.monotonically_increasing_id()))
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for size, count in pieces.groupBy(length).count().collect():
        histogram[size] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    sort_keys = ["length", "doc_id", "piece", row_id_col]
    indexed = add_dense_index(pieces.select(*sort_keys), sort_keys, "position")
    broadcast_ranges = pieces.sparkSession.sparkContext.broadcast(
        _build_slot_ranges(plan_sequences(histogram))
    )

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def lookup_slots(positions: pa.Array) -> pa.Array:
        ranges = broadcast_ranges.value
        slots = positions.to_numpy()
        start, size, per_sequence, sequence_id, offset = ranges[
            :, np.searchsorted(ranges[0], slots, side="right") - 1
        ]
        sequence_idx, piece_idx = np.divmod(slots - start, per_sequence)
        return pa.StructArray.from_arrays(
            [sequence_id + sequence_idx, offset + piece_idx * size],
            ["sequence_id", "offset"],
        )

    slot_col = unused_column_name(pieces, "_place")
    assigned = pieces.join(
        indexed.select(row_id_col, lookup_slots("position").alias(slot_col)), row_id_col
    )
    return with_struct_fields(assigned, F.col(slot_col)).drop(row_id_col, slot_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``, in order."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", token_ids, "parts.doc_id", "parts.length")
        .toDF("sequence_id", "ids", "doc_ids", "lengths")
    )


def plan_sequences(histogram: np.ndarray) -> PackingPlan:
    """Build a packing plan for exactly the pieces counted in ``histogram``, whose last index is the capacity.

    The fitted counts of the full patterns are rounded down and capped by the available pieces. The remaining
    pieces are packed with best-fit decreasing.
    """
    patterns, pattern_counts = fit_pattern_counts(
        enumerate_full_patterns(histogram), histogram
    )
    plan = PackingPlan()
    remaining = histogram.tolist()
    for index in np.argsort(-pattern_counts, kind="stable"):
        required = Counter(filter(None, patterns[:, index].tolist()))
        if count := min(
            int(pattern_counts[index] + 0.01),
            *(remaining[length] // n for length, n in required.items()),
        ):
            plan[tuple(required.items())] += count
            for length, n in required.items():
                remaining[length] -= count * n
    return plan + best_fit_decreasing(remaining)


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all patterns of up to three observed lengths that sum to capacity, one per column, padded with 0."""
    capacity = len(histogram) - 1
    usable = np.r_[True, histogram[1:] > 0]
    patterns = []
    for shortest in np.flatnonzero(usable[: capacity // 3 + 1]):
        middle = np.arange(shortest, (capacity - shortest) // 2 + 1)
        middle = middle[usable[middle] & usable[capacity - shortest - middle]]
        patterns.append(
            np.array(
                [capacity - shortest - middle, middle, np.full_like(middle, shortest)],
                np.int32,
            )
        )
    return np.concatenate(patterns, axis=1)


def fit_pattern_counts(
    patterns: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit ``histogram`` with non-negative least squares and return the selected patterns and their counts.

    Residuals are weighted by length because long pieces are harder to place later. An active set keeps the solution
    sparse: each iteration adds the best pattern for every length, solves, and drops unused patterns.
    """
    weights = (np.arange(len(histogram)) / len(histogram)) ** 2
    active = np.zeros(0, np.int64)
    counts = np.zeros(0)
    rng = np.random.default_rng(0)
    for _ in range(PRICING_STEPS):
        residuals = weights * (
            histogram - _count_used_pieces(patterns[:, active], counts, len(histogram))
        )
        # Add jitter so that all lengths do not select the same few complementary lengths at once.
        gains = sum(residuals[lengths] for lengths in patterns) * rng.random(
            patterns.shape[1]
        )
        gains[active] = 0
        best_gains = np.zeros(len(histogram))
        for lengths in patterns:
            np.maximum.at(best_gains, lengths, gains)
        added = np.flatnonzero(
            (gains > 0) & (gains == best_gains[patterns]).any(axis=0)
        )
        active = np.r_[active, added]
        counts = _descend(
            patterns[:, active], np.r_[counts, np.zeros(len(added))], histogram, weights
        )
        active = active[counts > 0]
        counts = counts[counts > 0]
    return patterns[:, active], counts


def _count_used_pieces(
    patterns: np.ndarray, counts: np.ndarray, n_bins: int
) -> np.ndarray:
    return np.bincount(patterns.ravel(), np.tile(counts, len(patterns)), n_bins)


def _descend(
    patterns: np.ndarray, counts: np.ndarray, histogram: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent, bounding each pattern's step by its row of the normal equations."""
    curvature = (
        weights * _count_used_pieces(patterns, np.ones_like(counts), len(histogram))
    )[patterns].sum(axis=0)
    lookahead = counts
    for step in range(GRADIENT_STEPS):
        residuals = weights * (
            histogram - _count_used_pieces(patterns, lookahead, len(histogram))
        )
        prev_counts = counts
        counts = np.maximum(lookahead + residuals[patterns].sum(axis=0) / curvature, 0)
        lookahead = counts + step / (step + 3) * (counts - prev_counts)
    return counts


def best_fit_decreasing(histogram: list[int]) -> PackingPlan:
    """Pack with best-fit decreasing, filling identical bins in bulk so runtime does not scale with piece counts."""
    capacity = len(histogram) - 1
    plan, open_bins = PackingPlan(), []

    def add_bins(space: int, pattern: tuple, count: int) -> None:
        if count and space:
            insort(open_bins, (space, pattern, count))
        elif count:
            plan[pattern] += count

    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            best_idx = bisect_left(open_bins, (length,))
            space, pattern, count = (
                open_bins.pop(best_idx)
                if best_idx < len(open_bins)
                else (capacity, (), remaining)
            )
            pieces_per_bin = min(space // length, remaining)
            bins_used = min(count, remaining // pieces_per_bin)
            add_bins(
                space - pieces_per_bin * length,
                (*pattern, (length, pieces_per_bin)),
                bins_used,
            )
            add_bins(space, pattern, count - bins_used if pattern else 0)
            remaining -= pieces_per_bin * bins_used
    for _, pattern, count in open_bins:
        plan[pattern] += count
    return plan


def _build_slot_ranges(plan: PackingPlan) -> np.ndarray:
    """Return slot ranges sorted by length, with rows: first slot, length, pieces per sequence, first sequence, offset."""
    ranges, sequence_id = [], 0
    for pattern, count in plan.items():
        offset = 0
        for length, per_sequence in pattern:
            ranges.append(
                (length, per_sequence, sequence_id, offset, count * per_sequence)
            )
            offset += length * per_sequence
        sequence_id += count
    *fields, sizes = np.array(sorted(ranges), np.int64).reshape(-1, 5).T
    return np.array([np.cumsum(sizes) - sizes, *fields])
