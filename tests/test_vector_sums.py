"""Check that blockwise vector sums match the sums computed directly."""

import numpy as np

from refrainery.operators.learning import vectors, word_vectors
from tests.support import create_df, collect_sorted_rows, stored_tables


def test_blockwise_vector_sums_match_broadcast_sums(spark, monkeypatch):
    edges = spark.range(900).selectExpr(
        "id % 101 AS near", "if(id % 3 = 0, -1, id % 70) AS far", "id / 4 AS weight"
    )
    node_vectors = (
        spark.range(100)
        .select("id", vectors.random_sign_vector("id", 5))
        .toDF("near", "vector")
    )
    expected = collect_sorted_rows(
        vectors.sum_neighbor_vectors(edges, node_vectors, 100, 5)
    )
    for name, value in {
        "BROADCAST_BYTES": 0,
        "LINKS_PER_BLOCK": 200,
        "HUB_LINKS": 50,
    }.items():
        monkeypatch.setattr(vectors, name, value)
    assert (
        collect_sorted_rows(vectors.sum_neighbor_vectors(edges, node_vectors, 100, 5))
        == expected
        and len(expected) == 71
    )


def test_word_vectors_avoid_materializing_song_word_pairs_and_are_independent_of_block_size(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    lyrics = [
        " ".join(f"w{word}" for word in rng.integers(0, 20, 15) + i % 2 * 15)
        for i in range(600)
    ]
    rows = [
        (i % 550 or None, "t", "c", lyric)
        for i, lyric in enumerate([*lyrics, None, "", "rare"])
    ]
    with stored_tables(spark) as materialized:
        expected = dict(
            word_vectors.fit_word_vectors(
                create_df(spark, "songs", rows), 4, passes=2
            ).collect()
        )
    assert len(expected) == 35 and max(count for count, _ in materialized) <= 300
    monkeypatch.setattr(word_vectors, "TEXT_BYTES_PER_BLOCK", 3000)
    actual = dict(
        word_vectors.fit_word_vectors(
            create_df(spark, "songs", rows), 4, passes=2
        ).collect()
    )
    np.testing.assert_allclose(
        [actual[word] for word in expected], list(expected.values()), atol=1e-5
    )
