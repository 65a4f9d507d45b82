import numpy as np
import pytest
from pyspark.sql import functions as F

from refrainery.llm import balls, crowds, embedding_duplicates, projections, queries
from refrainery.llm.embedding_duplicates import (
    LONGEST_LIST,
    NNDescent,
    find_embedding_duplicates,
)
from refrainery.llm.frames import ScratchSpace
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, create_df, read_table_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def brute_force_duplicates(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency, labels = unit_vectors @ unit_vectors.T >= 0.95, np.arange(len(matrix))
    while (
        (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return [
        (i, int(adjacency[i].sum()) - 1, int(label), bool(label == i))
        for i, label in enumerate(labels)
    ]


def generate_clusters(rng, sizes, noise, width=32):
    return np.concatenate(
        [
            rng.normal(size=width) + noise * rng.normal(size=(size, width))
            for size in sizes
        ]
    )


def test_links_and_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(crowds, "TILE_SIDE", 50)
    rng = np.random.default_rng(5)
    angles = np.arange(12) * 0.25
    chain = np.pad(np.c_[np.cos(angles), np.sin(angles)], ((0, 0), (0, 30)))
    clusters = generate_clusters(rng, [600, 70, 40, 20, 9, *[2] * 40], 0.13)
    matrix = rng.permutation(
        np.concatenate([rng.normal(size=(900, 32)), clusters, clusters[::7], 3 * chain])
    )
    result = find_embedding_duplicates(
        create_df(spark, VECTOR_SCHEMA, list(enumerate(matrix.tolist())))
    )
    assert_rows(result.select(*RESULT_COLUMNS), brute_force_duplicates(matrix))
    assert result.first().recall == 1


def test_audit_widens_search_when_recall_is_low(spark, monkeypatch):
    monkeypatch.setattr(projections, "LEAF_SIZE", 16)
    monkeypatch.setattr(NNDescent, "_orders_needed", lambda self: 2)
    original_audit, recalls = NNDescent._audit, []
    monkeypatch.setattr(
        NNDescent,
        "_audit",
        lambda *args: recalls.append(original_audit(*args)) or recalls[-1],
    )
    matrix = generate_clusters(np.random.default_rng(6), [2] * 500, 0.14, width=64)
    result = find_embedding_duplicates(
        create_df(spark, VECTOR_SCHEMA, list(enumerate(matrix.tolist()))),
        min_recall=0.9,
    )
    actual_recall = sum(row.n_links for row in result.collect()) / sum(
        row[1] for row in brute_force_duplicates(matrix)
    )
    assert recalls[0] < 0.9 <= recalls[-1] == pytest.approx(actual_recall)


def test_later_iterations_score_pairs_incrementally(spark, monkeypatch):
    original_score, pair_counts = NNDescent._score, []
    monkeypatch.setattr(
        NNDescent,
        "_score",
        lambda self, pairs_df: pair_counts.append(pairs_df.count())
        or original_score(self, pairs_df),
    )
    rng = np.random.default_rng(8)
    matrix = np.concatenate(
        [rng.normal(size=(3000, 32)), generate_clusters(rng, [30], 0.1)]
    )
    result = find_embedding_duplicates(
        create_df(spark, VECTOR_SCHEMA, list(enumerate(matrix.tolist())))
    )
    assert_rows(result.select(*RESULT_COLUMNS), brute_force_duplicates(matrix))
    assert len(pair_counts) > 1 and pair_counts[-1] < pair_counts[0] / 4


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors + invalid_vectors),
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (None, [1e300, 1e300]),
    ]
    rows += [
        (19, [1e-320, 1e-320]),
        (30, [1.0, 1.0, 0.0]),
        (31, [-1.0, -1.0]),
        (None, [5.0]),
    ]
    expected = [(i, 0, i, True) for i in [*range(12), 30, 31, None]]
    expected += [
        (20, 3, 19, False),
        (20, 3, 19, False),
        (None, 3, 19, False),
        (19, 3, 19, True),
    ]
    vectors_df = with_conflicting_columns(create_df(spark, VECTOR_SCHEMA, rows))
    assert_rows(find_embedding_duplicates(vectors_df).select(*RESULT_COLUMNS), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_embedding_duplicates(create_df(spark, VECTOR_SCHEMA, [])).collect() == []
    )


def test_sample_vectors_match_brute_force(spark, small_dir):
    matrix = np.array(
        [row[1] for row in sorted(read_table_rows(small_dir, "embeddings"))]
    )
    assert_rows(
        queries.near_duplicate_embeddings(spark, small_dir).select(*RESULT_COLUMNS),
        brute_force_duplicates(matrix),
    )


def around(rng, angle, size, width=64):
    """Generate a dense cluster centered at ``angle`` in the plane of the first two axes."""
    return np.c_[
        np.full((size, 2), [np.cos(angle), np.sin(angle)]),
        0.01 * rng.normal(size=(size, width - 2)),
    ]


def make_weakly_linked_cluster(cluster, size, target_links):
    """Generate a cluster with exactly ``target_links`` links to ``cluster`` by binary search on its angle."""
    low, high = 0.0, 1.0
    for _ in range(30):
        candidate = around(np.random.default_rng(size), (low + high) / 2, size)
        similarities = (
            cluster
            @ candidate.T
            / np.outer(
                np.linalg.norm(cluster, axis=1), np.linalg.norm(candidate, axis=1)
            )
        )
        if (num_links := (similarities >= 0.95).sum()) == target_links:
            return candidate
        low, high = (
            ((low + high) / 2, high)
            if num_links > target_links
            else (low, (low + high) / 2)
        )
    raise AssertionError("no angle gives that many links")


@pytest.mark.parametrize(
    "size, links", [(900, 2), (1, 5)], ids=["another crowd", "a lone vector"]
)
def test_finds_all_sparse_links_to_dense_cluster(spark, size, links):
    cluster = around(np.random.default_rng(7), 0, 3000)
    matrix = np.concatenate([cluster, make_weakly_linked_cluster(cluster, size, links)])
    result = find_embedding_duplicates(
        create_df(spark, VECTOR_SCHEMA, list(enumerate(matrix.tolist())))
    )
    assert_rows(result.select(*RESULT_COLUMNS), brute_force_duplicates(matrix))


def test_adjacent_wide_clusters_are_neighbors_despite_distant_centers(
    spark, monkeypatch
):
    monkeypatch.setattr(projections, "LEAF_SIZE", 8)
    # Two long arcs of the same circle meet at their endpoints, among many singleton clusters.
    angles = np.linspace(0, 5.8, 60)
    arcs = np.pad(np.c_[np.cos(angles), np.sin(angles)], ((0, 0), (0, 30)))
    matrix = np.r_[arcs, np.random.default_rng(16).normal(size=(300, 32))]
    labels = [*[0] * 30, *[1] * 30, *range(2, 302)]
    rows = [
        (node, vector, 1, label)
        for node, (vector, label) in enumerate(zip(matrix.tolist(), labels))
    ]
    points_df = create_df(
        spark, "node bigint, vector array<double>, copies bigint, crowd bigint", rows
    )
    with ScratchSpace(spark) as scratch:
        neighbors_df = crowds.DenseClusters(
            points_df, 0.95, scratch
        )._neighbouring_crowds()
        assert_rows(neighbors_df.filter("crowd < 2 AND other < 2"), [(0, 1), (1, 0)])


def test_recall_is_null_without_links(spark):
    result = find_embedding_duplicates(
        create_df(spark, VECTOR_SCHEMA, list(enumerate(np.eye(3).tolist())))
    )
    assert_rows(result.select("recall"), [(None,)] * 3)


def test_probes_detect_failed_search_when_sample_has_no_links(spark, monkeypatch):
    monkeypatch.setattr(
        NNDescent, "_descend", lambda self, graph_df: graph_df.filter("cosine < 0.95")
    )
    monkeypatch.setattr(embedding_duplicates, "MAX_ATTEMPTS", 1)
    # The only linked pair is not among the ten sampled vectors.
    matrix = generate_clusters(np.random.default_rng(12), [2, *[1] * 58], 0.01)
    with pytest.raises(RuntimeError, match=r"\(None, 0.0\)"):
        find_embedding_duplicates(
            create_df(spark, VECTOR_SCHEMA, list(enumerate(matrix.tolist()))),
            audit_size=10,
        )


def test_table_without_links_is_audited_in_one_scan(spark, monkeypatch):
    original_true_links = NNDescent._true_links
    sample_sizes = []
    monkeypatch.setattr(
        NNDescent,
        "_true_links",
        lambda self, rows: sample_sizes.append(len(rows))
        or original_true_links(self, rows),
    )
    vectors_df = create_df(
        spark,
        VECTOR_SCHEMA,
        list(enumerate(np.random.default_rng(13).normal(size=(3000, 32)).tolist())),
    )
    (row,) = (
        find_embedding_duplicates(vectors_df, audit_size=100)
        .drop("vec_id", "component_id")
        .distinct()
        .collect()
    )
    assert (
        sample_sizes == [100] and row[:3] == (0, True, None) and row.probe_recall >= 0.9
    )


def test_high_dimensional_vectors_do_not_inflate_cost_of_other_rows(spark):
    rng = np.random.default_rng(14)
    low_dim = generate_clusters(rng, [2] * 1000, 0.01, width=16)
    high_dim = generate_clusters(rng, [2], 0.01, width=300_000)
    result = find_embedding_duplicates(
        create_df(
            spark,
            VECTOR_SCHEMA,
            list(enumerate([*low_dim.tolist(), *high_dim.tolist()])),
        )
    )
    assert_rows(
        result.select(*RESULT_COLUMNS),
        [
            *brute_force_duplicates(low_dim),
            (2000, 1, 2000, True),
            (2001, 1, 2000, False),
        ],
    )


def test_ball_index_prunes_most_comparisons_in_wide_cluster(spark, monkeypatch):
    original_compare = balls._compare
    comparison_counts = []

    def count_and_compare(tiles_df, threshold):
        pair_counts_df = tiles_df.groupBy("tile").agg(
            (F.count_if("left") * F.count_if("right")).alias("pairs")
        )
        comparison_counts.append(pair_counts_df.agg(F.sum("pairs")).first()[0] or 0)
        return original_compare(tiles_df, threshold)

    monkeypatch.setattr(balls, "_compare", count_and_compare)
    rng = np.random.default_rng(15)
    # Twelve subclusters along an arc, each linked only to its immediate neighbors.
    matrix = np.concatenate(
        [around(rng, 0.21 * step, 250, width=8) for step in range(12)]
    )
    points_df = create_df(spark, VECTOR_SCHEMA, list(enumerate(matrix.tolist()))).toDF(
        "node", "vector"
    )
    with ScratchSpace(spark) as scratch:
        index = balls.BallIndex.around(
            points_df.selectExpr("*", "1L AS copies", "0L AS ball"), scratch
        )
        counts_df = index.link_counts(0.95, 260, scratch).groupBy("node").sum("linked")
        assert_rows(counts_df, [row[:2] for row in brute_force_duplicates(matrix)])
    assert sum(comparison_counts) <= 0.02 * len(matrix) ** 2


def test_dense_cluster_does_not_mask_missed_links_elsewhere(spark, monkeypatch):
    def keep_only_dense_cluster(self, graph_df):
        return graph_df.filter("links > 3").withColumn("links", F.lit(LONGEST_LIST))

    monkeypatch.setattr(NNDescent, "_descend", keep_only_dense_cluster)
    matrix = generate_clusters(np.random.default_rng(10), [200, 2], 0.01)
    vectors_df = create_df(spark, VECTOR_SCHEMA, list(enumerate(matrix.tolist())))
    assert (
        find_embedding_duplicates(vectors_df, min_recall=0, min_probe_recall=0)
        .first()
        .recall
        == 0
    )
