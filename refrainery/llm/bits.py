"""A bit vector with constant-time rank queries (Jacobson, 1989)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WORDS_PER_BLOCK = 4


@dataclass(frozen=True)
class RankBitVector:
    """Bits packed into 64-bit ``words``, with an absolute rank per block and a block-relative rank per word."""

    words: np.ndarray
    block_ranks: np.ndarray
    word_ranks: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> RankBitVector:
        num_blocks = len(bits) // (64 * WORDS_PER_BLOCK) + 1
        packed = np.packbits(bits, bitorder="little")
        words = np.pad(
            packed, (0, num_blocks * WORDS_PER_BLOCK * 8 - len(packed))
        ).view("<u8")
        popcounts = np.bitwise_count(words)
        ranks = np.cumsum(popcounts, dtype=np.int64) - popcounts
        block_ranks = ranks[::WORDS_PER_BLOCK]
        return cls(
            words,
            block_ranks.astype("<u4"),
            (ranks - block_ranks.repeat(WORDS_PER_BLOCK)).astype(np.uint8),
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64)
            & np.uint64(1)
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position. The length of the bit vector is also a valid position."""
        word_idx = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        base_ranks = (
            self.block_ranks[word_idx // WORDS_PER_BLOCK].astype(np.int64)
            + self.word_ranks[word_idx]
        )
        return base_ranks + np.bitwise_count(self.words[word_idx] & mask)
