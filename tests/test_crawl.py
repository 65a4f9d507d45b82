import re
from html import unescape

import pytest

from refrainery.plans import crawl
from tests.awkward_rows import at
from tests.small_crawl import FETCHES, LISTING, SEARCH, SITE, SONG
from tests.support import (
    assert_rows,
    assert_dataframes_equal,
    read_table_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def crawl_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("crawl"), fetched_pages=FETCHES)


def test_listing_links(spark, crawl_dir):
    pages = {
        ("10", 10): ["moon", "broken"],
        ("9", 9): ["failed", "sea", "moon", "untried"],
        ("last", None): ["rain"],
    }
    expected = [
        (LISTING + suffix, page_no, i, SONG + slug)
        for (suffix, page_no), slugs in pages.items()
        for i, slug in enumerate(slugs)
    ]
    assert_rows(crawl.listing_links(spark, crawl_dir), expected)


def test_song_page_fields(spark, crawl_dir):
    expected = [
        (f"{SONG}moon", "moon", " Ann ", "La, la \nLove you!"),
        (f"{SONG}rain", "rain & wind", "Bob", "rain"),
        (f"{SONG}sea", "sea", "Bob", ""),
    ]
    assert_rows(crawl.song_page_fields(spark, crawl_dir), expected)


def test_search_hits(spark, crawl_dir):
    expected = [
        (f"{SEARCH}moon", 0, "Moon - B, A", None),
        (f"{SEARCH}moon", 1, "Sun - C", f"{SITE}/sun"),
        (f"{SEARCH}moon", 2, "MOON (Remix) - b,B, - live", f"{SITE}/moon"),
        (f"{SEARCH}moon", 3, "Moon", f"{SITE}/plain"),
        (f"{SEARCH}moon", 4, None, f"{SITE}/untitled"),
        (f"{SEARCH}sea", 0, "Lake - D", f"{SITE}/lost"),
    ]
    assert_rows(crawl.search_hits(spark, crawl_dir), expected)


def test_track_genres(spark, crawl_dir):
    assert_rows(
        crawl.track_genres(spark, crawl_dir),
        [(f"{SITE}/sun", ["Pop/Rock", " Folk "]), (f"{SITE}/lost", [])],
    )


def test_genres_come_from_the_first_link_even_if_its_title_differs(spark, crawl_dir):
    expected = [
        ("moon", ",A,B,b", "Pop/Rock, Folk "),
        ("sea", "", ""),
        ("nothing", "", ""),
    ]
    assert_rows(crawl.search_enrichment(spark, crawl_dir), expected)


def test_frontier(spark, crawl_dir, tmp_path):
    expected = [
        ("listing", f"{LISTING}11", 1, at(1)),
        ("song", f"{SONG}failed", 2, at(2)),
        ("song", f"{SONG}untried", 0, None),
        ("search", f"{SEARCH}rain & wind", 0, None),
        ("track", f"{SITE}/lost", 1, at(1)),
    ]
    assert_rows(crawl.crawl_frontier(spark, crawl_dir, str(tmp_path)), expected)
    assert_rows(spark.read.parquet(f"{tmp_path}/frontier"), expected)


def test_pages_to_records_assigns_ids_in_listing_order_and_is_idempotent(
    spark, crawl_dir, tmp_path
):
    moon_record = (
        f"{SONG}moon",
        "moon",
        "moon\nann\n,a,b,b\npop/rock, folk\nla, la \nlove you!\n",
    )
    expected = [
        (1, f"{SONG}sea", "sea", "sea\nbob\n\n\n\n"),
        (2, *moon_record),
        (3, *moon_record),
        (4, f"{SONG}rain", "rain & wind", "rain & wind\nbob\n\n\nrain\n"),
    ]
    for _ in range(2):
        assert_rows(crawl.pages_to_records(spark, crawl_dir, str(tmp_path)), expected)
    records_df = spark.read.parquet(f"{tmp_path}/records").select("path", "body")
    assert_rows(
        records_df, [(f"{song_id}.txt", body) for song_id, _, _, body in expected]
    )
    assert_dataframes_equal(
        spark.read.parquet(f"{tmp_path}/skipped_links"),
        crawl.skipped_song_links(spark, crawl_dir),
    )


def test_skipped_links_include_reason(spark, crawl_dir):
    skipped_df = crawl.skipped_song_links(spark, crawl_dir).select("href", "reason")
    assert_rows(
        skipped_df,
        [
            (f"{SONG}broken", "unusable"),
            (f"{SONG}failed", "missing"),
            (f"{SONG}untried", "missing"),
        ],
    )


def test_selectors_are_configurable(spark, tmp_path):
    markup = "<nav><ul><li><a href=/a><li><a href=/a></ul></nav><article><h1> Hi </h1><p>x<br>  y<p>z</article><i>end"
    data_dir = write_tables(tmp_path, pages=[(1, "u", markup), (2, "u", None)])
    null_page_row = (2, [], None, None)
    assert_rows(
        crawl.selector_extraction(spark, data_dir),
        [(1, ["/a", "/a"], " Hi ", "Hi x yz"), null_page_row],
    )
    assert_rows(
        crawl.selector_extraction(spark, data_dir, ".//p/a", ".//i", ".//p"),
        [(1, [], "end", "x y"), null_page_row],
    )


def test_sample_lyrics_match_regex_tag_stripping(spark, sample_dir):
    """Lyrics come last on the sample pages, so the first lyric block can be extracted without an HTML parser."""
    fetches = sorted(
        read_table_rows(sample_dir, "fetched_pages"),
        key=lambda fetch: (fetch[3], fetch[0]),
    )
    pages = {
        url: html
        for _, kind, url, _, html in fetches
        if kind == "song" and html is not None
    }
    songs = crawl.song_page_fields(spark, sample_dir).collect()
    assert len(songs) > 0.9 * len(pages)
    for song in songs:
        body = re.sub(
            r"(?s)<script>.*?</script>|<!--.*?-->|<p class=\"foot\">.*",
            "",
            pages[song.url],
        )
        markup = re.split(r"""(?i)<div [^<]*class=["']?lyric["']?>""", body)[1]
        text = unescape(re.sub("<.*?>", "", re.sub("(?i)<br.*?>", " ", markup)))
        assert song.lyric == re.sub(" +", " ", text).strip()
