from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from refrainery.llm import components, lsh_forest, near_duplicates, queries, queries_sql
from refrainery.llm.frames import ScratchSpace
from refrainery.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    create_docs_df,
    replace_random_words,
    make_doc_rows,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows, create_df


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def brute_force_duplicates(rows, width, threshold_percent=80):
    shingle_sets, component_ids = [shingles(text, width) for _, text in rows], [
        doc_id for doc_id, _ in rows
    ]
    for i, j in combinations(range(len(rows)), 2):
        if component_ids[i] != component_ids[j] and shingle_sets[i] and shingle_sets[j]:
            overlap = len(shingle_sets[i] & shingle_sets[j])
            if 100 * overlap >= threshold_percent * (
                len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
            ):
                min_id, max_id = sorted([component_ids[i], component_ids[j]])
                component_ids = [
                    min_id if component == max_id else component
                    for component in component_ids
                ]
    return [
        (doc_id, len(shingle_set), component, doc_id == component)
        for (doc_id, _), shingle_set, component in zip(
            rows, shingle_sets, component_ids
        )
    ]


@pytest.mark.parametrize("width, percent", [(2, 80), (5, 80), (1, 50)])
def test_duplicate_clusters_match_brute_force(spark, monkeypatch, width, percent):
    monkeypatch.setattr(lsh_forest, "TILE_SIDE", 16)
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_BLOCK", 5000)
    base_words = generate_words(1, 100)
    chain_words = generate_words(2, 400)
    long_doc = generate_words(3, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_doc,
        replace_random_words(long_doc, 300, 0),
        long_doc[:30_000] + generate_words(4, 30_000),
    ]
    texts += [
        replace_random_words(base_words, 1 + seed % 9, seed) for seed in range(150)
    ]
    texts += [chain_words[start : start + 100] for start in range(300, 0, -9)]
    texts += [
        " ".join(base_words).upper(),
        "\n".join(base_words),
        *(generate_words(seed, 30) for seed in range(10, 40)),
    ]
    rows = make_doc_rows(texts)
    clusters_df = find_near_duplicates(
        with_conflicting_columns(create_docs_df(spark, rows)), width, percent
    )
    assert_rows(clusters_df, brute_force_duplicates(rows, width, percent))


def test_threshold_is_exact_and_null_or_duplicate_ids_are_handled(spark):
    rows = [
        (1, "a b c d e"),
        (2, "a b c d e f"),
        (3, "p q r s"),
        (4, "p q r s t"),
        (4, "a b c d e"),
    ]
    rows += [(1, "a b c d e"), (None, "p q r s"), (None, "all alone")]
    expected = [
        (1, 4, 1, True),
        (2, 5, 1, False),
        (3, 3, 3, True),
        (4, 4, 4, True),
        (4, 4, 1, False),
    ]
    expected += [(1, 4, 1, True), (None, 3, 3, False), (None, 1, None, True)]
    assert_rows(find_near_duplicates(create_docs_df(spark, rows), width=2), expected)


def test_keeps_exactly_one_row_per_cluster(spark):
    base_text = " ".join(generate_words(1, 100))
    unique_rows = [
        (1, base_text),
        (5, None),
        (6, None),
        (7, ""),
        (8, "other"),
        (None, "unnamed"),
    ]
    duplicate_rows = [
        (1, base_text),
        (1, base_text + " tail"),
        (2, base_text),
        (3, base_text + " more"),
        (None, "other"),
        (None, "unnamed"),
    ]
    docs_df = with_conflicting_columns(
        create_docs_df(spark, unique_rows + duplicate_rows)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_other_columns_preserved(deduplicated_df)
    assert Counter(
        (row.doc_id, row.text and row.text.removesuffix(" tail"))
        for row in deduplicated_df.collect()
    ) == Counter(unique_rows)


@pytest.fixture
def candidate_rows(monkeypatch):
    original_confirm = near_duplicates._confirm
    counts = []

    def confirm_spy(candidates, *args):
        counts.append(candidates.count())
        return original_confirm(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    return counts


def test_large_cluster_needs_few_candidates_per_document(spark, candidate_rows):
    rows = make_doc_rows(
        replace_random_words(generate_words(1, 200), 1, seed) for seed in range(2000)
    )
    assert_rows(drop_near_duplicates(create_docs_df(spark, rows)), rows[:1])
    assert sum(candidate_rows) <= 4 * len(rows)


def test_large_cluster_near_threshold_avoids_enumerating_all_pairs(
    spark, candidate_rows
):
    rows = make_doc_rows(
        replace_random_words(generate_words(1, 150), seed % 12, seed)
        for seed in range(700)
    )
    assert_rows(
        find_near_duplicates(create_docs_df(spark, rows), width=2),
        brute_force_duplicates(rows, 2),
    )
    assert sum(candidate_rows) <= 4 * len(rows)


def make_templated_pages(suffix_lengths):
    """Build pages from a shared 300-word template followed by words unique to each page."""
    template = generate_words(1, 300, vocabulary=10**6)
    return [
        [*template, *(f"p{page}x{i}" for i in range(length))]
        for page, length in enumerate(suffix_lengths)
    ]


@pytest.mark.parametrize(
    "own_lengths", [[60], range(20, 100)], ids=["none linked", "the short ones linked"]
)
def test_comparisons_scale_linearly_with_templated_pages(
    spark, monkeypatch, own_lengths
):
    original_map_tiles = near_duplicates.map_tiles
    comparison_counts = []

    def map_tiles_spy(df, *args):
        comparison_counts.append(
            df.groupBy("tile").count().selectExpr("sum(count * count)").first()[0] or 0
        )
        return original_map_tiles(df, *args)

    monkeypatch.setattr(near_duplicates, "map_tiles", map_tiles_spy)
    monkeypatch.setattr(lsh_forest, "map_tiles", map_tiles_spy)
    lengths = np.resize(own_lengths, 3000)
    clusters_df = find_near_duplicates(
        create_docs_df(spark, make_doc_rows(make_templated_pages(lengths))), width=2
    )
    is_linked = 100 * 299 >= 80 * (299 + lengths + lengths.min())
    assert_rows(
        clusters_df.select("doc_id", "component_id"),
        [(i, 0 if is_linked[i] else i) for i in range(len(lengths))],
    )
    assert sum(comparison_counts) <= 250 * len(lengths)


def test_prefix_filter_alone_finds_all_duplicates_in_oversized_root_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "CROWDED_ROOT", 0)
    monkeypatch.setattr(
        near_duplicates,
        "_a_few_each",
        lambda neighbours: neighbours.select("a", "b").limit(0),
    )
    pages = make_templated_pages([60] * 60)
    pages += [
        replace_random_words(pages[seed % 5], 10 + seed, seed) for seed in range(15)
    ]
    pages += [
        replace_random_words(pages[9], 6 + seed % 12, seed) for seed in range(100, 160)
    ]
    pages += [pages[10][start:] for start in (71, 72, 129)] + [
        pages[11][: 300 + suffix_length] for suffix_length in (14, 15)
    ]
    rows = make_doc_rows(pages)
    assert_rows(
        find_near_duplicates(create_docs_df(spark, rows), width=2),
        brute_force_duplicates(rows, 2),
    )


def test_region_pairs_use_longer_prefixes_for_oversized_buckets():
    def get_pairs(common_prefix_lengths):
        return {
            pair
            for batch in lsh_forest.region_pairs(np.array(common_prefix_lengths), 5)
            for pair in zip(*batch)
        }

    assert get_pairs([5, 6, 0]) == {(0, 1), (1, 2), (0, 2)}
    assert get_pairs([5, 9, 9, 5, 5]) == {
        (0, 1),
        (1, 2),
        (2, 3),
        (3, 4),
        (4, 5),
        (1, 3),
    }


def test_connected_components_handles_graph_too_large_for_one_task(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 40)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(-5, -6), (-6, -5), (7, 7)]
    )
    with ScratchSpace(spark) as scratch:
        rows = components.connected_components(
            create_df(spark, "a bigint, b bigint", edges), scratch
        ).collect()
    node_sets = {
        frozenset(node for node, node_component in rows if node_component == component)
        for _, component in rows
    }
    assert node_sets == {
        frozenset(range(301)),
        frozenset(range(1000, 1200)),
        frozenset([-5, -6]),
    }


def test_handles_empty_input(spark):
    assert find_near_duplicates(create_docs_df(spark, [])).collect() == []


def test_sample_corpus_matches_sql(spark, sample_dir):
    result_df = queries.near_duplicate_documents(spark, sample_dir)
    assert_matches_sql(result_df, queries_sql.NEAR_DUPLICATE_DOCUMENTS, sample_dir)
