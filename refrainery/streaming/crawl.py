"""Streaming jobs for a running crawl. Results do not depend on arrival order or batch size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from refrainery.execution import checkpoint
from refrainery.operators import crawl
from refrainery.operators.crawl import PAGE_KEY, Sites
from refrainery.operators.relational import semi_join, anti_join
from refrainery.sources.store import ChangeSet, TableSpec, TableStore
from refrainery.streaming.sink import create_store_writer
from refrainery.streaming.state import LatestVersionAggregator, deduplicate_stream

SECONDS_PER_HOUR = 3600

PROGRESS_TABLES = {
    "progress": TableSpec(
        "hour_start timestamp, kind string, fetches bigint, failures bigint, new_pages bigint",
        ["hour_start", "kind"],
        counters=True,
    ),
    "obtained": TableSpec(
        "url string, kind string, hour_start timestamp", ["url", "kind"], slotted=True
    ),
}
# ``titles`` and ``hits`` are reverse indexes from a page to the pages that depend on it. A stale entry only causes
# a redundant rebuild of a song.
ENRICHMENT_TABLES = {
    "song_pages": TableSpec(
        "url string, name string, artist string, lyric string", ["url"], slotted=True
    ),
    "searches": TableSpec(
        "query string, link string, performers string", ["query"], slotted=True
    ),
    "tracks": TableSpec("link string, genres string", ["link"], slotted=True),
    "titles": TableSpec("name string, url string", ["name", "url"], slotted=True),
    "hits": TableSpec("link string, query string", ["link", "query"], slotted=True),
    "songs": TableSpec(
        "url string, name string, artist string, performers string, genres string, lyric string",
        ["url"],
    ),
}
LATEST_PAGES = LatestVersionAggregator(PAGE_KEY, crawl.FETCH_VERSION)
EARLIEST_HOURS = LatestVersionAggregator(PAGE_KEY, ["-unix_seconds(hour_start)"])


def track_progress(
    fetches: DataFrame, store: TableStore, lateness: str | None = None
) -> DataStreamWriter:
    """Maintain ``PROGRESS_TABLES``: counts of fetches, failures and new pages per UTC hour and kind.

    A late-arriving fetch can move a page's first successful fetch to an earlier hour. Fetch IDs are kept in state
    indefinitely unless ``lateness`` (e.g. '3 days') sets a watermark, beyond which fetches are no longer counted.
    """
    hour = F.timestamp_seconds(
        F.floor(F.unix_seconds("fetched_at") / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )
    outcomes = fetches.withColumns(
        {"hour_start": hour, "failed": F.col("html").isNull()}
    ).drop("html")
    deduplicated = deduplicate_stream(
        outcomes, crawl.FETCH_VERSION, lateness and ("fetched_at", lateness)
    )
    successful = (
        (deduplicated if lateness else outcomes)
        .filter("NOT failed")
        .select(*PAGE_KEY, "hour_start")
    )
    fetch_counts = deduplicated.selectExpr(
        "hour_start", "kind", "1 AS fetches", "int(failed) AS failures"
    )

    def build_changes(batch: DataFrame) -> dict[str, ChangeSet]:
        earliest = EARLIEST_HOURS.winners(batch)
        previously_seen = EARLIEST_HOURS.seen_before(batch, earliest)
        superseded = semi_join(
            store.look_up("obtained", previously_seen.select("url")), earliest, PAGE_KEY
        )
        increments = batch.filter("fetches = 1").selectExpr(
            "hour_start", "kind", "fetches", "failures", "0 AS new_pages"
        )
        for pages, increment in ((earliest, "1"), (superseded, "-1")):
            increments = increments.union(
                pages.selectExpr("hour_start", "kind", "0", "0", increment)
            )
        return {"progress": ChangeSet(increments), "obtained": ChangeSet(earliest)}

    return create_store_writer(
        EARLIEST_HOURS.track(successful).unionByName(
            fetch_counts, allowMissingColumns=True
        ),
        store,
        build_changes,
    )


def enrich_songs(
    fetches: DataFrame, store: TableStore, sites: Sites = Sites()
) -> DataStreamWriter:
    """Maintain ``ENRICHMENT_TABLES`` by joining song, search and track pages, regardless of arrival order.

    Each page is parsed once, and its version is tracked in streaming state. A micro-batch rebuilds only the songs
    that depend on a changed page, looking up their inputs in one narrow table per page kind.
    """

    def get_current_rows(
        name: str, keys: DataFrame, updates: DataFrame, replaced_keys: DataFrame
    ) -> DataFrame:
        """Return ``updates`` plus the stored rows that match ``keys`` and are not in ``replaced_keys``."""
        unchanged = anti_join(
            store.look_up(name, keys), replaced_keys, store.tables[name].key
        )
        return (
            checkpoint(updates.unionByName(unchanged)) if store.has(name) else updates
        )

    def build_changes(batch: DataFrame) -> dict[str, ChangeSet]:
        pages = LATEST_PAGES.winners(batch)
        song_urls = crawl.of_kind(pages, "song")
        new_songs = crawl.extract_song_fields(pages)
        new_searches = crawl.extract_search_results(pages, sites)
        new_tracks = crawl.extract_track_results(pages)
        titles = new_searches.select("query").union(
            store.look_up("hits", new_tracks.select("link")).select("query")
        )
        songs = get_current_rows(
            "song_pages",
            store.look_up("titles", titles).select("url"),
            new_songs,
            song_urls,
        )
        searches = get_current_rows(
            "searches", songs.select("name"), new_searches, new_searches
        )
        tracks = get_current_rows(
            "tracks", searches.select("link"), new_tracks, new_tracks
        )
        return {
            "song_pages": ChangeSet(new_songs, deleted=song_urls),
            "searches": ChangeSet(new_searches),
            "tracks": ChangeSet(new_tracks),
            "titles": ChangeSet(new_songs),
            "hits": ChangeSet(new_searches.dropna(subset="link")),
            "songs": ChangeSet(
                crawl.enrich_songs(songs, crawl.with_track_genres(searches, tracks)),
                deleted=song_urls,
            ),
        }

    parsed = crawl.parse_fetches(fetches, ("song", "search", "track"), sites)
    return create_store_writer(LATEST_PAGES.track(parsed), store, build_changes)
