import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from refrainery.llm import queries, sharding
from refrainery.llm.sharding import balance_shards, largest_differencing
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    make_doc_rows,
    generate_words,
    with_conflicting_columns,
)
from tests.support import create_df, write_tables

ROW_SCHEMA = "doc_id bigint, weight bigint, family string"


def run_balance_shards(spark, rows, num_shards):
    return balance_shards(
        with_conflicting_columns(create_df(spark, ROW_SCHEMA, rows)),
        F.col("weight"),
        F.col("family"),
        num_shards,
    )


def validate_shard_loads(rows, size_col, group_col):
    loads = defaultdict(int)
    slots_by_shard = defaultdict(list)
    shard_by_group = {}
    for row in rows:
        loads[row.shard] += max(row[size_col] or 0, 0)
        slots_by_shard[row.shard].append(row.slot)
        assert shard_by_group.setdefault(row[group_col], row.shard) == row.shard
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(loads.values())


def reference_karmarkar_karp(sizes, num_shards):
    partial_sums = [[size] + [0] * (num_shards - 1) for size in sizes]
    while len(partial_sums) > 1:
        *partial_sums, second, first = sorted(
            partial_sums, key=lambda sums: sums[0] - sums[-1]
        )
        partial_sums.append(
            sorted(map(sum, zip(first, reversed(second))), reverse=True)
        )
    return partial_sums[0]


def test_textbook_example_gives_load_difference_of_two():
    sizes = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(largest_differencing(sizes, 2), sizes)) == [14, 16]


@settings(deadline=None, database=None)
@given(st.integers(0, 10**6), st.integers(1, 60), st.integers(2, 7))
def test_shard_loads_match_reference_karmarkar_karp(seed, num_items, num_shards):
    sizes = random.Random(seed).sample(range(10**12), num_items)
    loads = np.bincount(largest_differencing(sizes, num_shards), sizes, num_shards)
    assert sorted(loads, reverse=True) == reference_karmarkar_karp(sizes, num_shards)


def generate_family_rows(seed, num_rows, num_families):
    """Return rows with random weights and family keys, and the total weight of each family."""
    rng, sizes = random.Random(seed), Counter()
    rows = [
        (i, rng.randrange(10**9), f"family {rng.randrange(num_families)}")
        for i in range(num_rows)
    ]
    for _, weight, family in rows:
        sizes[family] += weight
    return rows, list(sizes.values())


def test_max_shard_load_is_near_optimal(spark):
    rows, sizes = generate_family_rows(1, 40, 9)
    loads = validate_shard_loads(
        run_balance_shards(spark, rows, 3).collect(), "weight", "family"
    )
    optimal_max_load = min(
        np.bincount(assignment, sizes).max()
        for assignment in product(range(3), repeat=len(sizes))
    )
    assert loads[::-1] == reference_karmarkar_karp(sizes, 3)
    # Worst-case approximation ratio for three shards (Michiels, Korst, Aarts and van Leeuwen, 2003).
    assert optimal_max_load <= loads[-1] <= optimal_max_load * (4 / 3 - 1 / 9)


def test_hierarchical_balancing_outperforms_greedy_largest_first(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ITEMS_PER_BLOCK", 1)
    rows, sizes = generate_family_rows(2, 4000, 1500)
    greedy_loads = [0] * 4
    for size in sorted(sizes, reverse=True):
        greedy_loads[greedy_loads.index(min(greedy_loads))] += size
    loads = validate_shard_loads(
        run_balance_shards(spark, rows, 4).collect(), "weight", "family"
    )
    assert sum(loads) == sum(sizes) and loads[-1] - loads[0] < max(greedy_loads) - min(
        greedy_loads
    )


def test_hierarchical_balancing_handles_skewed_groups(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ITEMS_PER_BLOCK", 1)
    rng = random.Random(1)
    rows = [(i, rng.randint(800, 1000), f"single {i}") for i in range(6000)]
    rows += [(i, 900, "a third") for i in range(3500)] + [
        (i, 900, "large") for i in range(1100)
    ]
    *other_loads, max_load = validate_shard_loads(
        run_balance_shards(spark, rows, 4).collect(), "weight", "family"
    )
    assert (
        max_load == 3500 * 900
        and len(other_loads) == 3
        and other_loads[-1] - other_loads[0] <= 1000
    )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    result_df = run_balance_shards(
        spark,
        [
            (1, 5, "a"),
            (1, 5, "a"),
            (None, 4, None),
            (3, 6, None),
            (4, None, "b"),
            (5, -9, "b"),
        ],
        2,
    )
    assert_other_columns_preserved(result_df, replaced=["shard", "slot"])
    assert validate_shard_loads(result_df.collect(), "weight", "family") == [10, 10]


def test_handles_empty_input(spark):
    assert run_balance_shards(spark, [], 4).collect() == []


def test_documents_are_balanced_by_bytes(spark, tmp_path):
    texts = dict(
        make_doc_rows(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "long " * 400_000,
                *(generate_words(n, n % 300) for n in range(900)),
            ]
        )
    )
    rows = queries.balanced_shards(
        spark, write_tables(tmp_path, documents=texts.items())
    ).collect()
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    assert sorted(row[:4] for row in rows) == [
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes")
        for doc_id, data in encoded.items()
    ]
    *other_loads, max_load = validate_shard_loads(rows, "size", "text_crc32")
    assert (
        max_load == 2_000_001
        and len(other_loads) == 15
        and other_loads[-1] - other_loads[0] <= 20
    )
