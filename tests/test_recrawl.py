"""Tests for auditing enrichment lookups and merging recrawls into existing records."""

import logging

from refrainery.operators.crawl import Sites
from refrainery.plans import crawl
from refrainery.sources.store import TableStore
from tests.awkward_rows import at
from tests.small_crawl import (
    LISTING,
    SEARCH,
    SITE,
    SONG,
    hit,
    make_listing_html,
    song,
    track,
)
from tests.support import assert_rows, write_tables

# Title -> (search page HTML, expected performer lookup status, expected genre lookup status).
SEARCH_CASES = {
    "unsought": (None, "no_search_page", "no_search_page"),
    "unknown": ("<p>No results", "no_hits", "no_hits"),
    "other": (hit('title="Else - A"') + hit('title="other"'), "no_match", "no_link"),
    "nameless": (
        hit('title="Nameless - , "') + hit('href="/failed"'),
        "no_names",
        "no_track_page",
    ),
    "untagged": (hit('href="/error" title="Untagged - ,A"'), "found", "no_tags"),
    "tagged": (hit('href="/pop"'), "no_match", "found"),
}
TRACK_PAGES = {"/failed": None, "/error": "404", "/pop": track("Pop")}


def write_crawl_tables(data_dir, *crawl_passes):
    pages = [
        (kind, url, at(day), html)
        for day, crawl_pass in enumerate(crawl_passes, 1)
        for kind, url, html in crawl_pass
    ]
    return write_tables(
        data_dir,
        fetched_pages=[(fetch_id, *page) for fetch_id, page in enumerate(pages)] * 2,
    )


def test_enrichment_audit_reports_lookup_statuses_and_warns_on_wrong_url_prefix(
    spark, tmp_path, caplog
):
    pages = [
        ("song", f"{SONG}{name}{suffix}", song(name, "c", "la"))
        for name in SEARCH_CASES
        for suffix in "12"
    ]
    pages += [
        ("search", SEARCH + name, html) for name, (html, *_) in SEARCH_CASES.items()
    ]
    pages += [("track", SITE + path, html) for path, html in TRACK_PAGES.items()]
    data_dir = write_crawl_tables(tmp_path / "data", pages)
    kinds = ("performers", "genres")
    expected = [
        (f"{SONG}{name}{suffix}", name, *statuses)
        for name, (_, *statuses) in SEARCH_CASES.items()
        for suffix in "12"
    ]
    with caplog.at_level(logging.WARNING, "refrainery"):
        assert_rows(crawl.enrichment_audit(spark, data_dir), expected)
        assert not caplog.messages
        crawl.enrichment_audit(
            spark,
            data_dir,
            str(tmp_path),
            Sites(search_url_prefix="https://wrong.example/?q="),
        )
    assert [message.split(";")[0] for message in caplog.messages] == [
        f"no song gets any {kind}" for kind in kinds
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/summary"),
        [(kind, "no_search_page", 12) for kind in kinds],
    )


def test_recrawl_preserves_ids_and_delivers_only_new_or_changed_records(
    spark, tmp_path
):
    def make_page(key, lyric="la"):
        return "song", SONG + key, lyric and song(key, "c", lyric)

    def make_record(song_id, key, action, lyric="la"):
        return song_id, SONG + key, key, f"{key}\nc\n\n\n{lyric}\n", action

    first_pass = [
        ("listing", f"{LISTING}1", make_listing_html("late", "a", "b", "a", "c")),
        make_page("late", None),
        *map(make_page, "abc"),
    ]
    second_pass = [
        ("listing", f"{LISTING}1", make_listing_html("late", "c", "a", "b", "c")),
        make_page("late"),
        make_page("b", "new"),
    ]
    output_dir = str(tmp_path / "out")
    store = TableStore(spark, output_dir, crawl.CRAWLED_RECORDS)
    data_dir = write_crawl_tables(tmp_path / "two", first_pass, second_pass)
    expected = [
        make_record(1, "a", "kept"),
        make_record(2, "b", "changed", "new"),
        make_record(3, "a", "gone"),
    ]
    expected += [
        make_record(4, "c", "kept"),
        make_record(5, "late", "added"),
        make_record(6, "c", "added"),
    ]
    assert_rows(crawl.recrawl_delivery(spark, data_dir, output_dir), expected)
    assert_rows(
        store.read("delivery"), [(f"{i}.txt", expected[i - 1][3]) for i in (2, 5, 6)]
    )

    unchanged_rows = [(*row[:4], "gone" if row[0] == 3 else "kept") for row in expected]
    data_dir = write_crawl_tables(
        tmp_path / "three",
        first_pass,
        second_pass,
        [("listing", f"{LISTING}0", make_listing_html("d")), make_page("d")],
    )
    assert_rows(
        crawl.recrawl_delivery(spark, data_dir, output_dir),
        [*unchanged_rows, make_record(7, "d", "added")],
    )
    assert_rows(store.read("delivery").select("path"), [("7.txt",)])
