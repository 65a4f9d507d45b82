"""Executor-side tokenization and n-gram extraction for Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from refrainery.functions.sets import owners


class NgramOccurrences(NamedTuple):
    """Distinct n-grams (``terms``), with the term id (``numbers``) and row index (``rows``) of each occurrence."""

    n: int
    terms: pa.Array
    numbers: np.ndarray
    rows: np.ndarray


def split_tokens(texts: pa.Array) -> pa.Array:
    """Split the output of ``normalize_for_tokenization`` into the same tokens as ``tokenize``, preserving nulls."""
    return pc.split_pattern(pc.replace_substring_regex(texts, r"[\t-\r]", " "), " ")


def extract_distinct_ngrams(
    tokens: pa.Array, sizes: Sequence[int]
) -> Iterator[NgramOccurrences]:
    """Yield the n-grams of each size in ``sizes``, deduplicated by integer id so each string is built only once."""
    lengths = tokens.value_lengths().fill_null(0).to_numpy()
    encoded = tokens.flatten().dictionary_encode()
    rows = owners(lengths)
    ends = np.cumsum(lengths)
    vocab = encoded.dictionary
    codes = encoded.indices.to_numpy()
    starts = np.arange(len(codes))
    terms = vocab
    term_ids = codes.astype(np.int64)
    for n in range(1, max(sizes) + 1):
        if n > 1:
            in_bounds = starts + n <= ends[rows]
            starts, rows = starts[in_bounds], rows[in_bounds]
            term_ids, keys = pd.factorize(
                term_ids[in_bounds] * len(vocab) + codes[starts + n - 1]
            )
            parts = terms.take(keys // len(vocab)), vocab.take(keys % len(vocab))
            terms = pc.binary_join_element_wise(*parts, pa.scalar(" ", vocab.type))
        if n in sizes:
            yield NgramOccurrences(n, terms, term_ids, rows)
