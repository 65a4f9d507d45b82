"""Transform stored crawl data into song records.

The crawl covers two sites. A lyrics site has ``listing`` pages that link to ``song`` pages. A music site has
a ``search`` page per title, whose hits name the performers and link to ``track`` pages with the genres.
This module makes no network requests.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrainery.execution import checkpoint, repartition_if_small
from refrainery.functions import html
from refrainery.functions.text import (
    canonical_title,
    extract_integer,
    empty_string_array,
    null_to_empty,
    strip,
)
from refrainery.operators.records import FIELDS, normalize_fields, record_body
from refrainery.operators.relational import add_dense_index, get_latest_by_key, top_k

PAGE_KINDS = ("listing", "song", "search", "track")
PAGE_KEY = ("kind", "url")
FETCH_VERSION = ("fetched_at", "fetch_id")
PAGE_NUMBER_PATTERN = r"/([0-9]{1,18})\z"


@dataclass(frozen=True)
class Sites:
    """URL prefixes and HTML element selectors for the two crawled sites."""

    track_url_prefix: str = "https://tunes.example"
    search_url_prefix: str = "https://tunes.example/search?q="
    song_link: str = ".//h2[@class='name']/a"
    title: str = ".//h2[@class='name']"
    composer: str = ".//div[@class='artist']/a"
    lyric: str = ".//div[@class='lyric']"
    hit: str = ".//div[@class='item-song']"
    hit_title: str = ".//a"
    hit_link: str = "./div/a"
    genre: str = ".//a[@class='genre-track-log']"

    @classmethod
    def from_json(cls, text: str) -> Sites:
        """Create an instance from a JSON object whose fields override the defaults."""
        return cls(**json.loads(text))


def normalize_spaces(text: Column) -> Column:
    """Collapse runs of spaces, but not line breaks, and strip leading and trailing whitespace."""
    return strip(F.regexp_replace(text, " {2,}", " "))


def extract_page_content(
    pages: DataFrame, link_selector: str, heading_selector: str, text_selector: str
) -> DataFrame:
    """Replace the ``html`` column of any site's pages with the links, first heading and text matching the selectors."""
    fields = {
        "links": html.select_attributes(link_selector, "href"),
        "heading": html.select_own_texts(heading_selector),
        "text": html.select_full_text(text_selector),
    }
    extracted = F.col("_found")
    columns = {
        "links": extracted["links"],
        "heading": F.get(extracted["heading"], 0),
        "text": normalize_spaces(extracted["text"]),
    }
    return (
        repartition_if_small(pages)
        .withColumn("_found", html.extract("html", fields))
        .withColumns(columns)
        .drop("html", "_found")
    )


def parse_pages(
    fetches: DataFrame, kinds: Sequence[str] = PAGE_KINDS, sites: Sites = Sites()
) -> DataFrame:
    """Return the parsed fields of each page's latest successful fetch, as input for the other operators here.

    Fetches are parsed before deduplication, so that only the few extracted values are shuffled and not
    the raw HTML.
    """
    return get_latest_by_key(
        parse_fetches(fetches, kinds, sites), PAGE_KEY, FETCH_VERSION
    )


def parse_fetches(
    fetches: DataFrame, kinds: Sequence[str] = PAGE_KINDS, sites: Sites = Sites()
) -> DataFrame:
    """Parse every successful fetch. Columns that do not apply to a page's kind are null."""
    hit_fields = {
        "titles": html.select_attributes(sites.hit_title, "title"),
        "paths": html.select_attributes(sites.hit_link, "href"),
    }
    fields_by_kind = {
        "listing": {"links": html.select_attributes(sites.song_link, "href")},
        "song": {
            "titles": html.select_own_texts(sites.title),
            "composers": html.select_own_texts(sites.composer),
            "lyric": html.select_full_text(sites.lyric),
        },
        "search": {"hits": html.select_structs(sites.hit, hit_fields)},
        "track": {"genres": html.select_own_texts(sites.genre)},
    }

    def parse_hit(hit: Column) -> Column:
        link = F.concat(F.lit(sites.track_url_prefix), F.get(hit["paths"], 0))
        return F.struct(F.get(hit["titles"], 0).alias("title"), link.alias("link"))

    successful_fetches = repartition_if_small(
        fetches.filter(F.col("kind").isin(*kinds) & F.col("html").isNotNull())
    )
    return successful_fetches.withColumn(
        "page", html.extract_by_kind("html", "kind", fields_by_kind)
    ).select(
        *PAGE_KEY,
        *FETCH_VERSION,
        "page.links",
        canonical_title(F.get("page.titles", 0)).alias("name"),
        F.get("page.composers", 0).alias("artist"),
        normalize_spaces(F.col("page.lyric")).alias("lyric"),
        F.transform("page.hits", parse_hit).alias("hits"),
        "page.genres",
    )


def of_kind(pages: DataFrame, kind: str) -> DataFrame:
    return pages.filter(F.col("kind") == kind)


def extract_listing_links(pages: DataFrame) -> DataFrame:
    """Return the song links of each listing page, indexed by ``pos`` in document order."""
    page_number = extract_integer("url", PAGE_NUMBER_PATTERN).alias("page_no")
    return of_kind(pages, "listing").select(
        "url", page_number, F.posexplode("links").alias("pos", "href")
    )


def extract_song_fields(pages: DataFrame) -> DataFrame:
    """Return the song pages that have a title, a composer and a lyric."""
    return of_kind(pages, "song").select("url", "name", "artist", "lyric").dropna()


def extract_search_hits(pages: DataFrame) -> DataFrame:
    """Return the hits of each search page, indexed by ``pos`` in document order. A missing title or link is null."""
    hits = of_kind(pages, "search").select(
        "url", F.posexplode("hits").alias("pos", "hit")
    )
    return hits.select("url", "pos", "hit.title", "hit.link")


def extract_track_genres(fetches: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the genres of every attempted track URL, with an empty array if all its fetches failed."""
    attempted_urls = of_kind(fetches, "track").select("url").distinct()
    track_genres = attempted_urls.join(
        of_kind(pages, "track").select("url", "genres"), "url", "left"
    )
    return track_genres.withColumn("genres", F.coalesce("genres", empty_string_array()))


def first_link() -> Column:
    """Return the first non-null link among a search page's hits. Its track page supplies the genres."""
    return F.get(F.array_compact("hits.link"), 0)


def extract_searches(pages: DataFrame, sites: Sites = Sites()) -> DataFrame:
    """Return each search's ``query``, the ``titles`` of its hits, and their first non-null ``link``."""
    search_pages = of_kind(pages, "search").filter(
        F.col("url").startswith(sites.search_url_prefix)
    )
    query = F.substr("url", F.lit(len(sites.search_url_prefix) + 1))
    return search_pages.select(
        query.alias("query"),
        F.col("hits.title").alias("titles"),
        first_link().alias("link"),
    )


def matching_performers(titles: Column | str, query: Column | str) -> Column:
    """Return the sorted, distinct performers of the hits (``TITLE - A, B``) whose title matches ``query``."""
    split_titles = F.transform(titles, lambda title: F.split(title, "-"))
    matches = F.filter(
        split_titles,
        lambda hit: (F.size(hit) > 1)
        & (canonical_title(F.get(hit, 0)) == canonical_title(query)),
    )
    names = F.flatten(F.transform(matches, lambda hit: F.split(F.get(hit, 1), ",")))
    return F.sort_array(F.array_distinct(F.transform(names, strip)))


def extract_search_results(pages: DataFrame, sites: Sites = Sites()) -> DataFrame:
    """Return each search's ``query``, its first ``link``, and the matching hits' comma-separated ``performers``."""
    performers = F.array_join(matching_performers("titles", "query"), ",").alias(
        "performers"
    )
    return extract_searches(pages, sites).select("query", "link", performers)


def extract_track_results(pages: DataFrame) -> DataFrame:
    """Return each track's ``link`` and its comma-separated ``genres``."""
    return of_kind(pages, "track").select(
        F.col("url").alias("link"), F.array_join("genres", ",").alias("genres")
    )


def with_track_genres(search_results: DataFrame, track_results: DataFrame) -> DataFrame:
    """Replace the ``link`` in ``search_results`` with its genres from ``track_results``, or an empty string."""
    return search_results.join(track_results, "link", "left").select(
        "query", "performers", null_to_empty("genres").alias("genres")
    )


def build_search_enrichment(pages: DataFrame, sites: Sites = Sites()) -> DataFrame:
    """Return the matching hits' performers and the first linked track's genres per query, both comma-separated."""
    return with_track_genres(
        extract_search_results(pages, sites), extract_track_results(pages)
    )


def enrich_songs(songs: DataFrame, enrichment: DataFrame) -> DataFrame:
    """Return each song page's ``url`` and five record fields. Unmatched songs get empty performers and genres."""
    joined = songs.join(enrichment.withColumnRenamed("query", "name"), "name", "left")
    return normalize_fields(joined).select("url", *FIELDS)


def get_enrichment_statuses(pages: DataFrame, sites: Sites = Sites()) -> DataFrame:
    """Return the status of the performer and genre lookups for each valid song page."""
    searches = extract_searches(pages, sites).withColumn(
        "names", matching_performers("titles", "query")
    )
    tracks = of_kind(pages, "track").select(
        F.col("url").alias("link"), F.size("genres").alias("tags")
    )
    no_hits = F.when(F.size("titles") == 0, "no_hits")
    performer_status = no_hits.when(F.size("names") == 0, "no_match").when(
        F.array_max("names") == "", "no_names"
    )
    genre_status = no_hits.when(F.col("link").isNull(), "no_link").when(
        F.col("tags").isNull(), "no_track_page"
    )
    statuses = {
        "performer_status": performer_status,
        "genre_status": genre_status.when(F.col("tags") == 0, "no_tags"),
    }
    query_statuses = searches.join(tracks, "link", "left").select(
        "query", *(status.otherwise("found") for status in statuses.values())
    )
    song_statuses = extract_song_fields(pages).join(
        query_statuses.toDF("name", *statuses), "name", "left"
    )
    return song_statuses.select("url", "name", *statuses).fillna("no_search_page")


def assign_song_ids(pages: DataFrame) -> DataFrame:
    """Assign sequential ids from 1, in listing order, to the links that point to a valid song page."""
    valid_links = extract_listing_links(pages).join(
        extract_song_fields(pages).select(F.col("url").alias("href")),
        "href",
        "left_semi",
    )
    indexed = add_dense_index(
        valid_links, [F.asc_nulls_last("page_no"), "url", "pos"], "song_id", start=1
    )
    return indexed.select("song_id", F.col("href").alias("url"))


def build_song_records(pages: DataFrame, sites: Sites = Sites()) -> DataFrame:
    """Build one record with its own id per listed song. A song that is listed twice gets two records."""
    songs = enrich_songs(
        extract_song_fields(pages), build_search_enrichment(pages, sites)
    )
    return (
        assign_song_ids(pages)
        .join(songs, "url")
        .select("song_id", "url", "name", record_body().alias("body"))
    )


def get_earliest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the earliest fetch of each page, even if it failed. Only the keys are ranked, without the HTML."""
    earliest = top_k(
        fetches.select(*PAGE_KEY, *FETCH_VERSION), FETCH_VERSION, 1, by=PAGE_KEY
    )
    return fetches.join(earliest, "fetch_id", "left_semi")


def reconcile_song_ids(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert a later crawl's ``incoming`` records into ``existing``, preserving ids and assigning new ones to inserts.

    Both inputs have the schema of ``build_song_records``. Records with the same url are matched in id order. The
    ``action`` is 'kept' or 'changed' for a match, 'gone' for an unmatched existing record (which is retained),
    and 'added' for a new record.
    """

    def key_by_occurrence(records: DataFrame, side: str) -> DataFrame:
        indexed = add_dense_index(
            records.select("song_id", "url", "name", "body"), ["url", "song_id"], "turn"
        )
        url_offsets = checkpoint(
            indexed.groupBy("url").agg(F.min("turn").alias("first"))
        )
        record = F.struct("song_id", "name", "body").alias(side)
        return indexed.join(url_offsets, "url").select(
            "url", (F.col("turn") - F.col("first")).alias("turn"), record
        )

    joined = checkpoint(
        key_by_occurrence(existing, "old").join(
            key_by_occurrence(incoming, "new"), ["url", "turn"], "full"
        )
    )
    action = F.expr(
        "CASE WHEN new IS NULL THEN 'gone' WHEN new.body = old.body THEN 'kept' ELSE 'changed' END"
    )
    reconciled = joined.filter("old IS NOT NULL").withColumns(
        {"action": action, "new": F.coalesce("new", "old")}
    )
    next_id = (existing.agg(F.max("song_id")).first()[0] or 0) + 1
    inserts = add_dense_index(
        joined.filter("old IS NULL"), ["new.song_id"], "song_id", start=next_id
    )
    columns = "url", "new.name", "new.body"
    return reconciled.select("old.song_id", *columns, "action").union(
        inserts.select("song_id", *columns, F.lit("added"))
    )


def find_skipped_links(pages: DataFrame) -> DataFrame:
    """Return the links that produce no record, with the ``reason``: the song page is 'missing' or 'unusable'."""
    is_unusable = (
        F.col("name").isNull() | F.col("artist").isNull() | F.col("lyric").isNull()
    )
    song_pages = of_kind(pages, "song").select(
        F.col("url").alias("href"), is_unusable.alias("unusable")
    )
    reason = F.when(F.col("unusable").isNull(), "missing").when(
        F.col("unusable"), "unusable"
    )
    links = extract_listing_links(pages).join(song_pages, "href", "left")
    return links.select("url", "pos", "href", reason.alias("reason")).dropna(
        subset="reason"
    )


def build_frontier(
    fetches: DataFrame, pages: DataFrame, sites: Sites = Sites()
) -> DataFrame:
    """Build the crawl frontier: required pages not yet fetched successfully, with their failed attempt counts."""
    search_url = F.concat(F.lit(sites.search_url_prefix), "name")
    required_pages = (
        of_kind(fetches, "listing")
        .select(*PAGE_KEY)
        .union(extract_listing_links(pages).select(F.lit("song"), "href"))
        .union(extract_song_fields(pages).select(F.lit("search"), search_url))
        .union(
            of_kind(pages, "search")
            .select(F.lit("track"), first_link().alias("url"))
            .dropna()
        )
    )
    failures = fetches.filter(F.col("html").isNull()).groupBy(*PAGE_KEY)
    attempts = failures.agg(
        F.count_distinct("fetch_id").alias("attempts"),
        F.max("fetched_at").alias("last_attempt"),
    )
    missing_pages = required_pages.distinct().join(
        pages.select(*PAGE_KEY), list(PAGE_KEY), "left_anti"
    )
    return missing_pages.join(attempts, list(PAGE_KEY), "left").fillna(0, "attempts")
