"""A word-level FM-index (Ferragina and Manzini, 2000) for a single shard, with batched phrase search."""

from __future__ import annotations

import numpy as np

from refrainery.llm.bits import RankBitVector

SUFFIX_SAMPLE_INTERVAL = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. ``symbols`` must end with a unique 0 sentinel.

    Uses prefix doubling, re-sorting only the suffixes that are still tied in each iteration.
    """
    size = len(symbols)
    order = np.arange(size)
    rank = np.zeros(size, np.int64)
    tied = np.arange(size)
    keys = symbols.astype(np.int64) * (int(symbols.max()) + 1) + np.roll(symbols, -1)
    prefix_length = 2
    while len(tied):
        sort_idx = np.argsort(keys)
        suffixes = order[tied[sort_idx]]
        keys = keys[sort_idx]
        order[tied] = suffixes
        is_group_start = np.r_[True, keys[1:] != keys[:-1], True]
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start[:-1])
        still_tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return order


class WaveletTree:
    """A symbol sequence stored as one bitmap per symbol bit, in the pointer-free wavelet matrix layout.

    Levels start at the least significant bit, so the leaves are in symbol order. A traversal therefore ends at the
    symbol's rank plus the number of smaller symbols, which is the FM-index LF mapping.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = (symbols & 1 << bit) != 0
            left_symbols = symbols.compress(~is_set)
            self.levels.append((RankBitVector.of(is_set), len(left_symbols)))
            symbols = np.concatenate([left_symbols, symbols.compress(is_set)])

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map ``positions`` to leaf positions for ``symbols``, which default to the symbols stored there."""
        for bit, (bitmap, num_zeros) in enumerate(self.levels):
            is_set = (
                bitmap.at(positions) if symbols is None else (symbols & 1 << bit) != 0
            )
            ones_before = bitmap.rank(positions)
            positions = np.where(
                is_set, num_zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """An index of positive ``symbols``, stored as their Burrows-Wheeler transform and a sampled suffix array."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0).astype(np.int32)
        order = suffix_array(symbols)
        is_sampled = order % SUFFIX_SAMPLE_INTERVAL == 0
        self.size = len(symbols)
        self.transform = WaveletTree(symbols[order - 1])
        self.sampled = RankBitVector.of(is_sampled)
        self.samples = order[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the half-open suffix array range of each phrase ``symbols[end - length : end]``.

        Uses backward search, starting from each phrase's last symbol. Negative symbols never match.
        """
        ranges = np.repeat([[0], [self.size]], len(ends), axis=1)
        active, num_matched = np.arange(len(ends)), 0
        while len(active):
            query_symbols = symbols[ends[active] - 1 - num_matched]
            ranges[:, active[query_symbols < 0]] = 0
            active = active[query_symbols >= 0]
            query_symbols = query_symbols[query_symbols >= 0]
            ranges[:, active] = self.transform.descend(ranges[:, active], query_symbols)
            num_matched += 1
            active = active[
                (ranges[0, active] < ranges[1, active])
                & (lengths[active] > num_matched)
            ]
        return ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by following the LF mapping to a sampled row."""
        positions = np.zeros(len(rows), np.int64)
        active = np.arange(len(rows))
        for steps in range(SUFFIX_SAMPLE_INTERVAL):
            is_sampled = self.sampled.at(rows)
            positions[active[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            active = active[~is_sampled]
            rows = self.transform.descend(rows[~is_sampled])
        return positions
