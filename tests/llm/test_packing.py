import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from refrainery.llm import packing, queries
from refrainery.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    plan_sequences,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    create_docs_df,
    make_doc_rows,
    generate_words,
    with_conflicting_columns,
)
from tests.support import create_df, read_table_rows

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


def assert_contiguous_packing(rows, capacity):
    """Assert that sequences are gap-free, within capacity and consecutively numbered, and return their count."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity and sorted(end_offsets) == list(
        range(len(end_offsets))
    )
    return len(end_offsets)


def reference_best_fit(lengths, capacity):
    free_space = np.full(len(lengths), capacity)
    for length in sorted(lengths, reverse=True):
        free_space[
            np.where(free_space >= length, free_space, capacity + 1).argmin()
        ] -= length
    return int((free_space < capacity).sum())


def test_enumerates_all_exact_fit_patterns_of_up_to_three_lengths():
    lengths = [2, 3, 5, 6, 7, 12]
    expected = {
        triple
        for triple in combinations_with_replacement([0, *lengths], 3)
        if sum(triple) == 12
    }
    patterns = packing.enumerate_full_patterns(np.bincount(lengths))
    assert sorted(tuple(sorted(pattern)) for pattern in patterns.T.tolist()) == sorted(
        expected
    )


def test_least_squares_finds_optimal_packing_that_best_fit_misses():
    lengths = [51, 26, 23] * 600 + [27, 27, 46] * 300
    assert reference_best_fit(lengths, 100) > 950
    assert sum(plan_sequences(np.bincount(lengths, minlength=101)).values()) == 900


@pytest.mark.parametrize("median", [15, 80, 200, 600])
def test_packs_lognormal_lengths_as_efficiently_as_best_fit(median):
    lengths = (
        np.random.default_rng(median).lognormal(np.log(median), 1, 6000).astype(int)
        % 512
        + 1
    ).tolist()
    assert sum(
        plan_sequences(np.bincount(lengths, minlength=513)).values()
    ) <= 1.002 * reference_best_fit(lengths, 512)


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=24)
)
def test_plan_assigns_every_piece_exactly_once(counts):
    planned_counts = Counter()
    for pattern, num_sequences in plan_sequences(np.array([0, *counts])).items():
        assert (
            0
            < sum(length * num_pieces for length, num_pieces in pattern)
            <= len(counts)
        )
        for length, num_pieces in pattern:
            planned_counts[length] += num_pieces * num_sequences
    assert planned_counts == Counter(dict(enumerate(counts, 1)))


def test_sequences_preserve_all_tokens_of_edge_case_documents(spark, ids_of):
    rows = make_doc_rows(
        [
            *EDGE_CASE_TEXTS,
            generate_words(1, 30_000),
            " a" * 63,
            " a" * 64,
            *(generate_words(n, n) for n in range(40)),
        ]
    )
    rows += [rows[3], (None, "no id")]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            with_conflicting_columns(create_docs_df(spark, rows)), capacity=64
        ),
        capacity=64,
    )
    pieces = packed_df.collect()
    assert_contiguous_packing(pieces, 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    expected = Counter()
    for doc_id, text in rows:
        token_ids = ids_of(text)
        boundaries = [0, *range((len(token_ids) - 1) % 64 + 1, len(token_ids) + 1, 64)]
        expected.update(
            (doc_id, n, start, tuple(token_ids[start:end]))
            for n, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
        )
    actual = (
        (
            p.doc_id,
            p.piece,
            p.start,
            tuple(sequences[p.sequence_id][p.offset :][: p.length]),
        )
        for p in pieces
    )
    assert Counter(actual) == expected


def test_preserves_other_columns_and_rejects_invalid_lengths(spark):
    packed_df = pack_pieces(
        with_conflicting_columns(
            create_df(spark, PIECE_SCHEMA, [(1, 0, 5), (1, 0, 5), (None, None, 3)])
        ),
        8,
    )
    assert_other_columns_preserved(packed_df, replaced=["length"])
    assert assert_contiguous_packing(packed_df.collect(), 8) == 2
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_df(spark, PIECE_SCHEMA, [(1, 0, 9), (2, 0, None), (3, 0, 0)]), 8
        )


def test_handles_empty_input(spark):
    assert (
        assemble_sequences(
            pack_pieces(tokenize_into_pieces(create_docs_df(spark, [])))
        ).collect()
        == []
    )


def test_packs_sample_corpus_as_efficiently_as_best_fit(spark, small_dir, ids_of):
    tokens_by_doc = {
        row[0]: np.array(ids_of(row[1]), "<u4")
        for row in read_table_rows(small_dir, "documents")
    }
    pieces = queries.packed_pieces(spark, small_dir).collect()
    assert all(
        p.ids_crc32 == zlib.crc32(tokens_by_doc[p.doc_id][p.start :][: p.length])
        for p in pieces
    )
    assert sum(p.length for p in pieces) == sum(map(len, tokens_by_doc.values()))
    assert assert_contiguous_packing(pieces, 2048) <= reference_best_fit(
        [p.length for p in pieces], 2048
    )
