"""Vectorized text utilities for Arrow batches, used by steps that run in Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 4 * 1024 * 1024
SPACE = 0x20
WHITESPACE = b" \t\n\x0b\x0c\r"
# The 64-bit golden ratio constant: an odd multiplier that spreads its input across all 64 bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def make_translation_table(separators: bytes, fold_case: bool) -> bytes:
    """Build a translation table that maps ASCII ``separators`` to spaces and optionally lowercases A-Z."""
    table = bytes(SPACE if value in separators else value for value in range(256))
    return table.lower() if fold_case else table


def unpack(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a binary or string array, which must not contain nulls."""
    _, offset_buffer, data = values.buffers()
    dtype = (
        np.int64 if values.type in (pa.large_binary(), pa.large_string()) else np.int32
    )
    offsets = np.frombuffer(offset_buffer or bytes(8), dtype)[
        values.offset : values.offset + len(values) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a ``data`` buffer and the byte ``offsets`` that delimit its values."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_text_slices(texts: pa.Array, size: int | None = None) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of about ``size`` bytes to limit a task's working memory."""
    slice_ids = unpack(texts)[1][:-1] // (size or SLICE_BYTES)
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in zip(boundaries, boundaries[1:]))


def make_sliced_udf(
    func: Callable[..., pa.Array], return_type: str, size: int | None = None
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each batch in slices. Its first argument must be a text column."""

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[rows] for column in columns))
                for rows in iter_text_slices(columns[0], size)
            ]
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it twice when filtering on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply an avalanche step to 64-bit hashes so each output bit depends on all input bits."""
    hashes = (hashes ^ hashes >> np.uint64(32)) * HASH_MULTIPLIER
    return hashes ^ hashes >> np.uint64(29)


@dataclass(frozen=True)
class WordBatch:
    """The dictionary-encoded words of a batch of texts, flattened in text order.

    Text ``i`` spans word indices ``bounds[i]`` to ``bounds[i + 1]``. Each word is ``vocabulary[code]``, and
    ``starts`` and ``ends`` hold its byte offsets in the concatenated texts.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, rule: bytes) -> WordBatch:
        """Split ``texts`` into words using ``rule``, a table from ``make_translation_table``."""
        data, text_offsets = unpack(texts)
        normalized = data.tobytes().translate(rule)
        is_word_byte = np.r_[False, np.frombuffer(normalized, np.uint8) != SPACE, False]
        continues_word = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte[1:] > continues_word)
        ends = np.flatnonzero(is_word_byte[:-1] > continues_word)
        encoded = pack(
            normalized.translate(None, b" "), np.r_[0, np.cumsum(ends - starts)]
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, text_offsets),
            starts,
            ends,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def of_each_text(self) -> Iterator[slice]:
        offsets = self.bounds.tolist()
        return (slice(start, end) for start, end in zip(offsets, offsets[1:]))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.codes]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each sliding window of ``width`` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a combined hash for each sliding window of ``width`` consecutive ``hashes``."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for shift in range(1, width):
        combined *= HASH_MULTIPLIER
        combined += hashes[shift : shift + num_windows]
    return mix_hashes(combined)
