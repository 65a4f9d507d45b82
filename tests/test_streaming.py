"""Streaming jobs must produce the same results regardless of row order, batching and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from refrainery.operators.crawl import parse_fetches
from refrainery.operators.records import get_valid_records
from refrainery.plans import streams, streams_sql
from refrainery.sources.store import TableSpec, TableStore
from refrainery.sources.tables import Tables
from refrainery.streaming import crawl
from refrainery.streaming.records import CATALOG_TABLES, LATEST_RECORDS
from refrainery.streaming.sink import run_available_now
from tests.awkward_rows import at
from tests.small_crawl import EXPECTED_ENRICHED_ROWS, FETCHES
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_rows,
    create_df,
    get_physical_plan,
    settings,
    read_table_rows,
    write_tables,
)


class FileStreamFeed:
    """Simulate a file stream source by appending Parquet files to one table in a data directory."""

    def __init__(self, base_dir, name, **tables):
        self.name = name
        self.output = f"{base_dir}/output"
        Path(base_dir, "data", f"{name}.parquet").mkdir(parents=True)
        self.folder = write_tables(f"{base_dir}/data", **tables)

    def deliver(self, *batches):
        table_dir = Path(self.folder, f"{self.name}.parquet")
        for rows in batches:
            pq.write_table(
                create_arrow_table(self.name, rows),
                table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
            )

    def run(self, spark, job):
        return job(spark, self.folder, self.output, files_per_batch=1)


def fail_next_commit(monkeypatch, after_commit):
    """Inject a failure just before or just after the next commit takes effect."""
    original_upsert = TableStore.upsert

    def failing_upsert(store, *args, **kwargs):
        monkeypatch.setattr(TableStore, "upsert", original_upsert)
        if after_commit:
            original_upsert(store, *args, **kwargs)
        raise InterruptedError("stopped for the test")

    monkeypatch.setattr(TableStore, "upsert", failing_upsert)


@pytest.mark.parametrize(
    "job, name, sql, after_commit",
    [
        (
            streams.stream_record_ingest,
            "record_files",
            streams_sql.INGESTED_SONGS,
            False,
        ),
        (
            streams.stream_daily_top_ngrams,
            "record_files",
            streams_sql.DAILY_TOP_NGRAMS,
            True,
        ),
        (
            streams.stream_performer_counts,
            "record_files",
            streams_sql.PERFORMER_COUNTS,
            True,
        ),
        (
            streams.stream_anchor_alerts,
            "record_files",
            streams_sql.ANCHOR_ALERTS,
            False,
        ),
        (
            streams.stream_crawl_progress,
            "fetched_pages",
            streams_sql.CRAWL_PROGRESS,
            True,
        ),
    ],
    ids=["ingest", "daily_ngrams", "performer_counts", "alerts", "progress"],
)
def test_stream_handles_out_of_order_and_duplicate_rows_across_restart(
    spark, awkward_dir, tmp_path, monkeypatch, job, name, sql, after_commit
):
    static_tables = {
        table: read_table_rows(awkward_dir, table)
        for table in ("songs", "anchors", "stopwords")
    }
    feed = FileStreamFeed(tmp_path, name, **static_tables)
    rows = read_table_rows(awkward_dir, name)
    random.Random(4).shuffle(rows)
    feed.deliver(rows[0::3])
    fail_next_commit(monkeypatch, after_commit)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        feed.run(spark, job)
    feed.deliver(rows[1::3] + rows[:12], rows[2::3])
    assert assert_matches_sql(feed.run(spark, job), sql, awkward_dir) > 0


RECORD_VERSIONS = [
    (1, "1.txt", at(2), "first\nc\nann,ann,bob\npop\nla"),
    (2, "1.txt", at(3), "second\nc\nbob,\nfolk\nla"),
    (3, "1.txt", at(1), "late and outdated\nc\ncat\nrock\nla"),
    (4, "notes.txt", at(4), "no record"),
]


def test_ingest_replaces_credits_on_update_and_quarantines_invalid_files(
    spark, tmp_path
):
    feed = FileStreamFeed(tmp_path, "record_files")
    feed.deliver(RECORD_VERSIONS[:1])
    assert_rows(
        feed.run(spark, streams.stream_record_ingest),
        [(1, 1, "first", "c", "la", 3, 1)],
    )
    feed.deliver(RECORD_VERSIONS[1::2], RECORD_VERSIONS[2:])
    assert_rows(
        feed.run(spark, streams.stream_record_ingest),
        [(1, 2, "second", "c", "la", 2, 1)],
    )
    store = TableStore(spark, feed.output, CATALOG_TABLES)
    assert_rows(store.read("performers"), [(1, "bob"), (1, None)])
    assert_rows(store.read("quarantine"), [(*RECORD_VERSIONS[3], "bad_name")])


def test_performer_with_no_remaining_credits_is_removed(spark, tmp_path):
    feed = FileStreamFeed(tmp_path, "record_files")
    feed.deliver(RECORD_VERSIONS[:1])
    assert_rows(
        feed.run(spark, streams.stream_performer_counts), [("ann", 2, 1), ("bob", 1, 1)]
    )
    feed.deliver(RECORD_VERSIONS[1:])
    assert_rows(
        feed.run(spark, streams.stream_performer_counts), [("bob", 1, 1), (None, 1, 1)]
    )


def test_watermark_drops_only_fetches_beyond_allowed_lateness(spark, tmp_path):
    feed = FileStreamFeed(tmp_path, "fetched_pages")
    store = TableStore(spark, feed.output, crawl.PROGRESS_TABLES)
    for days in ([9], [9, 8, 1]):
        feed.deliver([(day, "song", "url", at(day), "page") for day in days])
        run_available_now(
            crawl.track_progress(
                Tables(spark, feed.folder).stream(feed.name), store, lateness="3 days"
            )
        )
    assert_rows(
        store.read("progress"), [(at(8), "song", 1, 0, 1), (at(9), "song", 1, 0, 0)]
    )


@pytest.mark.parametrize(
    "order", [(0, 1, 2), (2, 1, 0)], ids=["songs_first", "corrections_first"]
)
def test_song_enrichment_is_independent_of_page_arrival_order(spark, tmp_path, order):
    corrections = [fetch for fetch in FETCHES if fetch[3] > at(1)]
    searches = [fetch for fetch in FETCHES if fetch[1] == "search"]
    batches = [
        [fetch for fetch in FETCHES if fetch not in corrections + searches],
        searches,
        corrections,
    ]
    feed = FileStreamFeed(tmp_path, "fetched_pages")
    for index in order:
        feed.deliver(batches[index])
        songs = feed.run(spark, streams.stream_song_enrichment)
    assert_rows(songs, EXPECTED_ENRICHED_ROWS)


@pytest.mark.parametrize(
    "job, name, rows, history",
    [
        (streams.stream_record_ingest, "record_files", RECORD_VERSIONS, "*"),
        (
            streams.stream_performer_counts,
            "record_files",
            [(5, "2.txt", *RECORD_VERSIONS[0][2:]), *RECORD_VERSIONS],
            "*",
        ),
        (streams.stream_performer_counts, "record_files", RECORD_VERSIONS, "counts"),
        (streams.stream_crawl_progress, "fetched_pages", FETCHES, "*"),
        (
            streams.stream_daily_top_ngrams,
            "record_files",
            RECORD_VERSIONS,
            "counts/day=*",
        ),
    ],
    ids=["ingest", "new_casts", "corrected_casts", "progress", "daily_ngrams"],
)
def test_micro_batch_does_not_read_historical_files(
    spark, tmp_path, job, name, rows, history
):
    feed = FileStreamFeed(tmp_path, name)
    feed.deliver(rows[:1])
    feed.run(spark, job)
    historical_files = list(Path(feed.output).glob(f"v00000000/{history}/*.parquet"))
    for path in historical_files:
        # Deliberately corrupt the file so that any read of it fails the stream.
        path.write_bytes(b"unreadable")
    feed.deliver(rows[1:])
    feed.run(spark, job)
    assert historical_files and Path(feed.output, "v00000001").exists()


@pytest.mark.parametrize("keys, share_read", [(1, 0.01), (1200, 0.5)])
def test_lookup_skips_most_rows_of_slotted_table(
    spark, tmp_path, monkeypatch, keys, share_read
):
    monkeypatch.setattr("refrainery.sources.store.SLOTTED_GROUP_BYTES", 1024)
    store = TableStore(
        spark, str(tmp_path), {"pages": TableSpec("url string", ["url"], slotted=True)}
    )
    store.replace({"pages": spark.range(300_000).selectExpr("string(id) AS url")})
    lookup_keys = create_df(
        spark,
        "id string",
        [*((str(i),) for i in range(keys)), ("0",), (None,), ("absent",)],
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = store.look_up("pages", lookup_keys)
        assert sorted(int(row.url) for row in result.collect()) == list(range(keys))
    scan = result._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 300_000 * share_read


def test_version_tracking_avoids_python_udfs_and_parses_pages_once(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    plan = get_physical_plan(
        LATEST_RECORDS.track(get_valid_records(tables["record_files"]))
    )
    assert "partial_max" in plan and not any(
        name in plan for name in ("Python", "Pandas", "Arrow")
    )
    assert (
        get_physical_plan(
            crawl.LATEST_PAGES.track(parse_fetches(tables["fetched_pages"]))
        ).count("EvalPython")
        == 1
    )


def test_stream_supports_large_stop_list(spark, tmp_path):
    feed = FileStreamFeed(
        tmp_path,
        "record_files",
        stopwords=[(f"s{i}",) for i in range(25_000)] + [("a b",)],
    )
    feed.deliver([(1, "1.txt", at(1), "t\nc\np\ng\na s7 b S24999 c")])
    report = feed.run(spark, streams.stream_daily_top_ngrams)
    assert_rows(report.select("words"), [("a",), ("b",), ("c",), ("b c",), ("a b c",)])
