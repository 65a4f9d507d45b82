"""Check the physical plan properties that matter for performance at scale."""

import re

import pytest
from refrainery.operators import crawl, credits, ngrams
from refrainery.operators.graph.model import build_catalog_graph
from refrainery.operators.stoplist import StopList
from refrainery.sources.tables import Tables
from tests.support import get_physical_plan, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def tables(spark, awkward_dir, monkeypatch):
    """Small tables that are planned as if they were large."""
    monkeypatch.setattr("refrainery.execution.SMALL_INPUT_BYTES_PER_CORE", 0)
    with settings(spark, NO_BROADCAST_CONF):
        yield Tables(spark, awkward_dir)


def test_top_ngrams_scans_one_column_once_and_reduces_before_each_shuffle(tables):
    plan = get_physical_plan(
        ngrams.top_ngrams(tables["songs"], StopList.from_table(tables["stopwords"]))
    )
    assert re.findall(r"ReadSchema: (\S+)", plan) == ["struct<lyric:string>"]
    assert (
        plan.count("Exchange") == 2
        and "partial_count" in plan
        and re.search("WindowGroupLimit.*Partial", plan)
    )
    assert "Python" not in plan


def test_top_ngrams_by_genre_scans_lyrics_once(tables):
    plan = get_physical_plan(
        ngrams.top_ngrams_by_genre(
            tables["songs"], tables["genres"], StopList.of(["la"])
        )
    )
    assert plan.count("FileScan") == 2 and plan.count("split(") == 1


def test_page_filter_is_pushed_down_and_pages_are_parsed_once_before_shuffle(tables):
    plan = get_physical_plan(
        crawl.extract_song_fields(crawl.parse_pages(tables["fetched_pages"], ["song"]))
    )
    assert "EqualTo(kind,song)" in plan and plan.count("ArrowEvalPython") == 1
    assert (
        "html" not in plan[: plan.index("ArrowEvalPython")]
        and "Exchange" in plan[: plan.index("ArrowEvalPython")]
    )


def test_graph_iteration_adds_one_shuffle(tables):
    network = build_catalog_graph(tables["songs"], tables["performers"]).network
    with network.laid_out() as adjacency:
        initial_state, _ = adjacency.advance(
            network.nodes.selectExpr("node", "1D AS mass")
        )
        next_state = adjacency.spread_mass(initial_state)
        plans = [
            get_physical_plan(next_state),
            get_physical_plan(adjacency.spread_mass(next_state)),
        ]
    one_step_shuffles, two_step_shuffles = (
        len(set(re.findall(r"plan_id=(\d+)", plan))) for plan in plans
    )
    assert (
        two_step_shuffles == one_step_shuffles + 1
        and plans[1].count("InMemoryTableScan") == 2
    )


def test_skewed_composer_join_partition_is_split(spark):
    songs = spark.range(30_000).selectExpr(
        "id AS song_id", "if(id % 3 = 0, 'trad', string(id)) AS artist"
    )
    performers = songs.selectExpr("song_id", "string(song_id) AS performer")
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    }
    with settings(spark, NO_BROADCAST_CONF | skew_join_conf):
        pairs = credits.count_composer_performer_pairs(songs, performers)
        assert len(pairs.collect()) == 30_000
    assert "skew=true" in get_physical_plan(pairs)
