import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from refrainery.llm import batches, decontamination, queries, queries_sql
from refrainery.llm.decontamination import decontaminate
from refrainery.llm.fm_index import FMIndex, suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    create_docs_df,
    make_doc_rows,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows, create_df, get_physical_plan

ITEM_SCHEMA = "item_id bigint, text string"
SYMBOLS_STRATEGY = st.lists(st.integers(1, 3) | st.integers(1, 40), max_size=300)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items, window):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width])
            for i in range(len(item_words) - width + 1)
            if width
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))


@settings(deadline=None, database=None)
@given(SYMBOLS_STRATEGY)
def test_suffixes_are_sorted(symbols):
    terminated = [*symbols, 0]
    assert suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )


@settings(deadline=None, database=None)
@given(SYMBOLS_STRATEGY, st.lists(st.integers(1, 3), min_size=1, max_size=4))
def test_fm_index_locates_every_occurrence(symbols, pattern):
    symbols = [3, *symbols]
    index = FMIndex(np.array(symbols))
    (low,), (high,) = index.search(
        np.array(pattern), np.array([len(pattern)]), np.array([len(pattern)])
    )
    expected = [
        start
        for start in range(len(symbols))
        if symbols[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize(
    "bytes_per_pass", [2**24, 500], ids=["one pass", "several passes"]
)
def test_hits_match_brute_force(spark, monkeypatch, bytes_per_pass):
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES_PER_PASS", bytes_per_pass)
    monkeypatch.setattr(batches, "SLICE_BYTES", 1000)
    items = make_doc_rows(
        [
            *EDGE_CASE_TEXTS,
            *(generate_words(n, 12, vocabulary=4) for n in range(5)),
            "w0 w0 w0 w0 w0 w0",
        ]
    )
    items += [items[-1], (9, "w1, W2"), (None, "two spaces and")]
    rows = make_doc_rows(
        [
            *EDGE_CASE_TEXTS,
            "w0 " * 50_000,
            "w1",
            "w2",
            *(generate_words(n, 3 * n, vocabulary=4) for n in range(40)),
        ]
    )
    rows += [rows[-1], (None, "one")]
    result = decontaminate(
        create_docs_df(spark, rows), create_df(spark, ITEM_SCHEMA, items), window=5
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, 5)) for doc_id, text in rows
    ]
    assert_rows(result.select("doc_id", "n_words", "n_hit", "item_ids"), expected)
    assert all(
        len(split_words(row.clean_text)) == row.n_words - row.n_hit
        for row in result.collect()
    )


def test_multiple_passes_do_not_materialize_text(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES_PER_PASS", 150)
    original_parquet = DataFrameWriter.parquet
    written_dfs = []
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: written_dfs.append(self._df) or original_parquet(self, path),
    )
    items = make_doc_rows(generate_words(n, 10) for n in range(3))
    result = decontaminate(
        create_docs_df(spark, [*items, (3, "clean")]),
        create_df(spark, ITEM_SCHEMA, items),
    )
    assert_rows(
        result.select("doc_id", "item_ids"),
        [(0, ["0"]), (1, ["1"]), (2, ["2"]), (3, [])],
    )
    assert len(written_dfs) == 3 and {
        name for df in written_dfs for name in df.columns
    } == {"key", "item_ids", "spans"}


def test_spans_are_merged_and_removed_by_code_point_offset(spark):
    docs_df = with_conflicting_columns(
        create_docs_df(spark, [(1, "😀é: A b, c d! Stays. b c"), (2, None), (3, "a c")])
    )
    result = decontaminate(
        docs_df, create_df(spark, ITEM_SCHEMA, [(10, "a b c"), (9, "c d")]), window=2
    )
    assert_other_columns_preserved(result, replaced=["spans"])
    contaminated_row, null_row, clean_row = result.orderBy("doc_id").collect()
    assert [tuple(span) for span in contaminated_row.spans] == [
        (4, 12, 1, 5),
        (21, 24, 6, 8),
    ]
    assert (contaminated_row.clean_text, contaminated_row.item_ids) == (
        "😀é: ! Stays. ",
        ["10", "9"],
    )
    assert (null_row.clean_text, clean_row.clean_text) == (None, "a c")


def test_handles_empty_tables(spark):
    result = decontaminate(
        create_docs_df(spark, [(1, "a b")]), create_df(spark, ITEM_SCHEMA, [])
    )
    assert_rows(result.select("n_words", "n_hit", "clean_text"), [(2, 0, "a b")])
    assert (
        decontaminate(
            create_docs_df(spark, []), create_df(spark, ITEM_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )


def test_sample_corpus_matches_sql_without_shuffle(spark, small_dir, monkeypatch):
    monkeypatch.setattr("refrainery.execution.SMALL_INPUT_BYTES_PER_CORE", 0)
    result = queries.benchmark_overlap(spark, small_dir)
    assert (
        "Exchange" not in get_physical_plan(result)
        and not result.filter("contaminated").isEmpty()
    )
    assert_matches_sql(result, queries_sql.BENCHMARK_OVERLAP, small_dir)
