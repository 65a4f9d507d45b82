"""Tests comparing graph algorithms with known values, and approximate algorithms with dense matrix solutions."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from refrainery.operators.graph import model, network, pagerank, traversal
from refrainery.operators.graph.model import Graph, build_catalog_graph
from refrainery.plans import catalog_sql, graph, graph_sql
from refrainery.sources.tables import create_label_table
from refrainery.sources.store import TableStore
from tests.support import (
    assert_matches_sql,
    assert_rows,
    assert_dataframes_equal,
    create_df,
    collect_sorted_rows,
    fetch_sql_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def small(spark):
    """Build a graph of seven connected vertices, plus an edge to a sink that is missing from the vertex table."""
    links = [(1, 4), (2, 4), (3, 5), (1, 6), (2, 6), (3, 6), (3, 7)]
    edges = create_df(
        spark, "src bigint, dst bigint", [*links, *((b, a) for a, b in links), (7, 8)]
    )
    return Graph.from_edges(
        spark.range(1, 8).selectExpr("id", "'song' AS kind", "string(id) AS label"),
        edges,
    )


def assert_ranks(ranks_df, expected, key="id"):
    assert [row["rank"] for row in ranks_df.orderBy(key).collect()] == pytest.approx(
        expected, abs=1e-6
    )


def test_missing_vertices_get_a_placeholder(small):
    degrees_df = small.degrees().filter("id > 6").select("id", "label", "out_degree")
    assert_rows(degrees_df, [(7, "7", 2), (8, "Missing Node", 0)])


def test_neighbor_sums_with_custom_values(spark, small):
    sums = small.neighbor_sums(
        create_df(spark, "id bigint, value double", [(4, 2.0), (6, 9.0)])
    )
    assert_rows(sums.select("id", "msg_sum"), [(1, 4.0), (2, 4.0), (3, 3.0)])


def test_pagerank_matches_graphx(small):
    expected = [
        1.131811,
        1.131811,
        1.390529,
        1.159432,
        0.592164,
        1.552386,
        0.592164,
        0.449702,
    ]
    assert_ranks(pagerank.pagerank(small), expected)


def test_personalized_pagerank_matches_graphx(spark, small):
    source = pagerank.find_first_source(
        small, "song", create_label_table(spark, ["5", "4"])
    )
    expected = [
        0.185055,
        0.185055,
        0.079740,
        0.315507,
        0.022589,
        0.179874,
        0.022589,
        0.009592,
    ]
    assert_ranks(pagerank.personalized_pagerank(small, source), expected)


def test_mean_personalized_pagerank_matches_graphx_after_five_iterations(small):
    ranks_from_4 = [
        0.264414,
        0.264414,
        0.122171,
        0.236813,
        0.004350,
        0.091163,
        0.004350,
        0.012325,
    ]
    ranks_from_5 = [
        0.089209,
        0.089209,
        0.400803,
        0.009529,
        0.221331,
        0.066567,
        0.057038,
        0.066315,
    ]
    mean_ranks = pagerank.mean_personalized_pagerank(
        small, small.vertices.filter("id IN (4, 5)")
    )
    assert_ranks(
        mean_ranks.withColumnRenamed("mean_rank", "rank"),
        np.mean([ranks_from_4, ranks_from_5], axis=0),
    )


def test_power_iteration_stops_at_max_steps(small):
    ranks_df = pagerank.power_pagerank(
        small, 0.0, max_steps=5, sources=small.vertices.filter("id IN (4, 5)")
    )
    assert_ranks(
        ranks_df,
        [
            0.106312,
            0.106312,
            0.163568,
            0.172228,
            0.119703,
            0.141931,
            0.044703,
            0.020601,
        ],
    )


def test_pagerank_rejects_zero_tolerance(small):
    with pytest.raises(ValueError, match="positive tolerance"):
        pagerank.pagerank(small, tolerance=0)


def test_unknown_anchor_is_reported(spark, small, caplog):
    with pytest.raises(pagerank.SourceNotFoundError):
        pagerank.find_first_source(
            small, "song", create_label_table(spark, ["unknown"])
        )
    assert graph.closeness(
        small, "song", create_label_table(spark, ["unknown"])
    ).isEmpty()
    assert "no song in the catalogue matches" in caplog.text


@pytest.fixture(scope="module")
def lopsided_dir(spark, tmp_path_factory):
    """Write a skewed dataset where one title, one composer and one performer each cover a third of the songs."""
    songs = [
        (
            i,
            "hit" if i % 3 == 0 else f"t{i}",
            "trad" if i % 3 == 1 else f"c{i % 20}",
            None,
        )
        for i in range(150)
    ]
    performers = [(i, "band" if i % 3 == 2 else f"p{i % 31}") for i in range(150)]
    anchors = [(1, "song", "hit"), (2, "composer", "c2")]
    return write_tables(
        tmp_path_factory.mktemp("lopsided"),
        songs=songs,
        performers=performers,
        anchors=anchors,
    )


@pytest.mark.parametrize(
    "job, sql",
    [
        (graph.related_songs, graph_sql.RELATED_SONGS),
        (graph.transition_weights, graph_sql.TRANSITION_WEIGHTS),
        (graph.parallel_personalized_pagerank, graph_sql.MEAN_PERSONALIZED_RANKS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_sharding_hubs_and_titles_preserves_results(
    spark, lopsided_dir, monkeypatch, job, sql
):
    monkeypatch.setattr(network, "MIN_HUB_ARCS", 1)
    monkeypatch.setattr(network, "MAX_ARCS_PER_TASK", 55)
    monkeypatch.setattr(model, "SONGS_PER_SHARD", 8)
    with graph._build_graph(
        graph.Tables(spark, lopsided_dir)
    ).network.laid_out() as adjacency:
        assert "shard" in adjacency.table.columns
    assert_matches_sql(job(spark, lopsided_dir), sql, lopsided_dir)


def test_iteration_recovers_from_lost_cached_blocks_and_shuffle_files(
    spark, lopsided_dir, monkeypatch
):
    """Simulate executor loss by dropping cached blocks and shuffle outputs after each checkpoint."""
    original_advance = network.Adjacency.advance
    spark_env = spark._jsc.sc().env()
    evictions = []

    def advance_with_executor_loss(adjacency, steps, **metrics):
        result = original_advance(adjacency, steps, **metrics)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            block_manager = spark_env.blockManager()
            first_block = spark._jvm.org.apache.spark.storage.RDDBlockId(rdd_id, 0)
            was_cached = block_manager.getStatus(first_block).isDefined()
            block_manager.master().removeRdd(rdd_id, True)
            evictions.append(
                was_cached and block_manager.getStatus(first_block).isEmpty()
            )
        return result

    monkeypatch.setattr(network.Adjacency, "advance", advance_with_executor_loss)
    assert_matches_sql(
        graph.rank_composers(spark, lopsided_dir),
        graph_sql.COMPOSER_RANKS,
        lopsided_dir,
    )
    assert sum(evictions) > 1


def test_shared_title_does_not_materialize_quadratic_edges(spark):
    songs = spark.range(30_000).selectExpr(
        "id AS song_id", "'hit' AS name", "string(id) AS artist"
    )
    catalog_graph = build_catalog_graph(songs, create_df(spark, "performers", []))
    assert (catalog_graph.network.volume, catalog_graph.network.arc_count) == (
        1_800_000_000,
        60_000,
    )
    assert_rows(
        catalog_graph.neighbor_sums().agg(F.min("msg_sum"), F.max("msg_sum")),
        [(1.0, 1.0)],
    )


def build_chain_graph(spark, num_songs):
    """Build a path graph by linking song i to composer i // 2 and performer (i + 1) // 2."""
    songs = spark.range(num_songs).selectExpr(
        "id AS song_id", "string(id) AS name", "string(id div 2) AS artist"
    )
    return build_catalog_graph(
        songs, songs.selectExpr("song_id", "string((song_id + 1) div 2) AS performer")
    )


def test_long_chain_forms_one_connected_component(spark):
    components = traversal.connected_components(build_chain_graph(spark, 1000))
    assert_rows(
        components.select("component", "component_size").distinct(), [(1, 2001)]
    )


def test_shortest_distances_have_no_depth_limit(spark):
    chain_graph = build_chain_graph(spark, 10)
    distances = traversal.compute_shortest_distances(
        chain_graph, chain_graph.labelled("performer", create_label_table(spark, ["0"]))
    )
    assert sorted(row.hops for row in distances.collect()) == list(range(21))


def build_transition_matrix(data_dir):
    """Return the transition matrix and a mapping from composer name to matrix index."""
    vertices = fetch_sql_rows(graph_sql.VERTICES, data_dir)
    transitions = np.zeros((len(vertices), len(vertices)))
    for src, dst, weight in fetch_sql_rows(graph_sql.TRANSITION_WEIGHTS, data_dir):
        transitions[src - 1, dst - 1] = weight
    return transitions, {
        label: i - 1
        for i, kind, label, _ in vertices
        if kind == "composer" and label is not None
    }


def personalized_pagerank_matrix(transitions):
    return 0.15 * np.linalg.inv(np.eye(len(transitions)) - 0.85 * transitions)


@pytest.mark.parametrize("data", ["sample_dir", "lopsided_dir"])
def test_related_composers_for_all_is_within_error_bound(spark, request, data):
    data_dir = request.getfixturevalue(data)
    transitions, composers = build_transition_matrix(data_dir)
    exact = personalized_pagerank_matrix(transitions)
    actual = defaultdict(dict)
    for row in (
        graph.related_composers_for_all(spark, data_dir).orderBy("place").collect()
    ):
        actual[row.artist][row.related] = row.score
        assert row.place == len(actual[row.artist]) <= 5 and row.related != row.artist
        assert (
            0
            < row.score
            <= exact[composers[row.artist], composers[row.related]] + 1e-12
        )
    for artist, source in composers.items():
        scores = {
            other: exact[source, target]
            for other, target in composers.items()
            if other != artist
        }
        cutoff = (
            min(scores[other] for other in actual[artist])
            if len(actual[artist]) == 5
            else 0
        )
        assert all(
            score <= actual[artist].get(other, cutoff) + 0.002
            for other, score in scores.items()
        )


@pytest.mark.parametrize("data", ["awkward_dir", "lopsided_dir"])
def test_simrank_approximates_full_recurrence(spark, request, data):
    data_dir = request.getfixturevalue(data)
    transitions, _ = build_transition_matrix(data_dir)
    exact = np.eye(len(transitions))
    for _ in range(5):
        exact = 0.8 * transitions @ exact @ transitions.T
        np.fill_diagonal(exact, 1)
    scores = {
        row.id - 1: row.score
        for row in graph.simrank_composers(spark, data_dir).collect()
    }
    (source,) = (vertex for vertex, score in scores.items() if score == 1)
    for vertex, score in scores.items():
        assert score == pytest.approx(exact[source, vertex], rel=0.03, abs=0)


def test_pagerank_refresh_is_within_one_percent_after_interruption_and_rerun(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def compute_exact_ranks(data_dir):
        transitions, composers = build_transition_matrix(data_dir)
        ranks = personalized_pagerank_matrix(transitions).sum(axis=0)
        return {
            artist: ranks[vertex] / ranks.mean() for artist, vertex in composers.items()
        }

    songs = [row[:4] for row in fetch_sql_rows(catalog_sql.MERGED_SONGS, awkward_dir)]
    performers = [
        row[1:3]
        for row in fetch_sql_rows(catalog_sql.MERGED_CREDITS, awkward_dir)
        if row[0] == "performer"
    ]
    merged_dir = write_tables(tmp_path / "merged", songs=songs, performers=performers)
    original_replace = TableStore.replace

    def fail_after_last_commit(store, tables):
        original_replace(store, tables)
        if store.commits() == 2:
            raise InterruptedError

    monkeypatch.setattr(TableStore, "replace", fail_after_last_commit)
    with pytest.raises(InterruptedError):
        graph.pagerank_refresh(spark, awkward_dir, f"{tmp_path}/ranks")
    rows = graph.pagerank_refresh(spark, awkward_dir, f"{tmp_path}/ranks").collect()
    for column, data_dir in (("old_rank", awkward_dir), ("new_rank", merged_dir)):
        assert {
            row.artist: row[column] for row in rows if row[column]
        } == pytest.approx(compute_exact_ranks(data_dir), rel=0.01)
    assert set(
        graph.pagerank_refresh(spark, awkward_dir, f"{tmp_path}/ranks").collect()
    ) == set(rows)


def modularity(community, data_dir):
    edges = [
        (community[src], community[dst])
        for src, dst, _ in fetch_sql_rows(graph_sql.EDGES, data_dir)
    ]
    expected_fraction = sum(
        (count / len(edges)) ** 2 for count in Counter(src for src, _ in edges).values()
    )
    return sum(src == dst for src, dst in edges) / len(edges) - expected_fraction


def test_communities_have_high_modularity_and_stay_within_components(spark, sample_dir):
    rows = graph.graph_communities(spark, sample_dir).collect()
    community = {row.id: row.community for row in rows}
    members = defaultdict(list)
    component = {
        row[0]: row[3] for row in fetch_sql_rows(graph_sql.COMPONENTS, sample_dir)
    }
    for row in rows:
        members[row.community].append(row.id)
    assert community.keys() == component.keys() and len(rows) == len(component)
    for row in rows:
        assert (row.community, row.community_size) == (
            min(members[row.community]),
            len(members[row.community]),
        )
        assert component[row.id] == component[row.community]
    assert modularity(community, sample_dir) >= 0.5


def test_detects_noisy_planted_communities(spark, tmp_path):
    """Use four planted communities, with 40% of credits assigned to a random performer from any community."""
    rng = random.Random(6)
    song_ids = [*range(800)] * 8
    credits = [
        (i, rng.randrange(i % 4, 200, 4) if rng.random() < 0.6 else rng.randrange(200))
        for i in song_ids
    ]
    songs = [(i, str(i), None, None) for i in range(800)]
    performers = [(i, str(performer)) for i, performer in credits]
    data_dir = write_tables(tmp_path, songs=songs, performers=performers)
    assert (
        modularity(
            dict(
                graph.graph_communities(spark, data_dir)
                .select("id", "community")
                .collect()
            ),
            data_dir,
        )
        >= 0.35
    )


def test_community_detection_is_deterministic(spark, awkward_dir):
    first, second = (
        collect_sorted_rows(graph.graph_communities(spark, awkward_dir))
        for _ in range(2)
    )
    assert first == second


def test_splitting_walks_across_rows_preserves_results(small, monkeypatch):
    sources = small.vertices.selectExpr("label AS walk", "node")
    expected = pagerank.batch_personalized_pagerank(small, sources, steps=2)
    monkeypatch.setattr(pagerank, "WALKS_PER_ROW", 3)
    assert_dataframes_equal(
        pagerank.batch_personalized_pagerank(small, sources, steps=2), expected
    )


@pytest.mark.parametrize("bridged", [2, 16])
def test_backward_walks_stay_within_error_bound_when_bypassing_low_degree_titles(
    spark, tmp_path, monkeypatch, bridged
):
    monkeypatch.setattr(pagerank, "BRIDGED_PEOPLE", bridged)
    monkeypatch.setattr(pagerank, "ARCS_PER_ROW", 3)
    original_aggregate = pagerank._added_up
    states = []
    monkeypatch.setattr(
        pagerank,
        "_added_up",
        lambda df: states.append(original_aggregate(df)) or states[-1],
    )
    rng = random.Random(4)
    songs = [
        (i, f"title {i % 290}", f"composer {rng.randrange(6)}", "") for i in range(300)
    ]
    data_dir = write_tables(
        tmp_path,
        songs=songs,
        performers=[(i % 300, str(rng.randrange(9))) for i in range(400)],
    )
    transitions, composers = build_transition_matrix(data_dir)
    exact = personalized_pagerank_matrix(transitions)
    rows = graph.related_composers_for_all(spark, data_dir).collect()
    assert len(rows) == 6 * 5
    assert all(
        -1e-12
        <= exact[composers[row.artist], composers[row.related]] - row.score
        <= 0.002
        for row in rows
    )
    assert bridged == 2 or max(state.count() for state in states) <= 6 * (6 + 9)
