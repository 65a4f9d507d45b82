"""Check that job and command-line options are passed through to the operators."""

import json

from refrainery import cli
from refrainery.operators import crawl as crawl_operators
from refrainery.operators.crawl import Sites
from refrainery.plans import catalog, crawl, graph, similarity
from tests.awkward_rows import at
from tests.small_crawl import FETCHES
from tests.support import assert_rows, assert_dataframes_equal, create_df, write_tables


def test_custom_site_urls_and_selectors_produce_same_records(
    spark, tmp_path, monkeypatch
):
    def rewrite_for_custom_site(text):
        return text and text.replace("tunes.example", "other.example").replace(
            'class="lyric"', 'class="verse"'
        )

    sites = {
        "track_url_prefix": "https://other.example",
        "search_url_prefix": "https://other.example/search?q=",
        "lyric": ".//div[@class='verse']",
    }
    fetches = [
        (
            fetch_id,
            kind,
            rewrite_for_custom_site(url),
            fetched_at,
            rewrite_for_custom_site(html),
        )
        for fetch_id, kind, url, fetched_at, html in FETCHES
    ]
    data_dir = write_tables(tmp_path / "other", fetched_pages=fetches)
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(
        [
            "pages_to_records",
            "--data-dir",
            data_dir,
            "--sites",
            json.dumps(sites),
            "--save",
            f"{tmp_path}/rows",
        ]
    )
    expected = crawl.pages_to_records(
        spark, write_tables(tmp_path / "usual", fetched_pages=FETCHES)
    )
    assert_dataframes_equal(spark.read.parquet(f"{tmp_path}/rows"), expected)
    assert (
        crawl.search_enrichment(spark, data_dir, Sites(**sites))
        .filter("genres != ''")
        .count()
        == 1
    )


def test_parse_pages_extracts_only_fields_for_page_kind(spark):
    pages = crawl_operators.parse_pages(create_df(spark, "fetched_pages", FETCHES))
    non_null_flags = pages.selectExpr(
        "kind", "links IS NOT NULL", "hits IS NOT NULL", "genres IS NOT NULL"
    ).distinct()
    kinds = ("listing", "search", "track")
    assert_rows(
        non_null_flags,
        [
            (kind, *(kind == field_kind for field_kind in kinds))
            for kind in (*kinds, "song")
        ],
    )


def test_normalize_corpus_uses_custom_line_separator(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, record_files=[(1, "1.txt", at(1), "t\nc\np\ng\none\ntwo")]
    )
    assert_rows(
        catalog.normalize_corpus(spark, data_dir, line_separator=" ").select("lyric"),
        [("one two",)],
    )


def test_link_by_song_id_separates_songs_with_same_title(spark, tmp_path):
    songs = [(1, "moon", "ann", None), (2, "moon", "bob", None)]
    data_dir = write_tables(tmp_path, songs=songs, anchors=[(1, "composer", "ann")])
    ranks = graph.related_composers(spark, data_dir, tolerance=0.1, link_by="song_id")
    assert_rows(ranks.selectExpr("label", "rank > 0"), [("ann", True), ("bob", False)])


def test_similar_songs_uses_saved_vocabulary(spark, tmp_path):
    songs = [(1, "seed", "a", "one two"), (2, "other", "b", "two one")]
    hash_family = [(1, 5, 3), (2, 2_038_074_742, 9)]
    data_dir = write_tables(
        tmp_path, songs=songs, anchors=[(1, "song", "seed")], hash_family=hash_family
    )
    similarity.fit_vocabulary(spark, data_dir, f"{tmp_path}/words", ngram_sizes=[1])
    assert_rows(
        similarity.similar_songs(spark, data_dir, vocabulary_dir=f"{tmp_path}/words"),
        [(2, "other", "b", 1.0)],
    )
