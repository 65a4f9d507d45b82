"""Synthetic crawl data with failed, duplicate, stale and unusable fetches."""

from tests.awkward_rows import NBSP, at

LISTING = "http://songbook.example/karaoke/page/"
SONG = "http://songbook.example/song/"
SITE = "https://tunes.example"
SEARCH = "https://tunes.example/search?q="


def make_listing_html(*slugs):
    return "".join(
        f'<li><h2 class="name"><a href="{SONG}{slug}">song</a></h2>' for slug in slugs
    )


def song(name, artist, lyric):
    return f'<h2 class="name">{name}</h2><div class="artist">By <a>{artist}</a></div><div class="lyric">{lyric}</div>'


def hit(attributes):
    return f'<div class="item-song"><div><a {attributes}>Play</a></div></div>'


def track(*genres):
    return "".join(f'<a class="genre-track-log">{genre}</a>' for genre in genres)


MOON_HITS = [
    hit('title="Moon - B, A"'),
    hit('href="/sun" title="Sun - C"'),
    hit('href="/moon" title="MOON (Remix) - b,B, - live"'),
    hit('href="/plain" title="Moon"'),
    hit('href="/untitled"'),
]
FETCHES = [
    (1, "listing", f"{LISTING}10", at(1), make_listing_html("moon", "broken")),
    (
        2,
        "listing",
        f"{LISTING}9",
        at(2),
        make_listing_html("failed", "sea", "moon", "untried"),
    ),
    (3, "listing", f"{LISTING}9", at(1), make_listing_html("outdated")),
    (4, "listing", f"{LISTING}last", at(1), make_listing_html("rain")),
    (5, "listing", f"{LISTING}11", at(1), None),
    (6, "song", f"{SONG}moon", at(1), song("Draft", "Nobody", "draft")),
    (
        7,
        "song",
        f"{SONG}moon",
        at(1),
        song(" Moon - Remix ", " Ann ", f"{NBSP}La,  la<br>\nLove <i>you</i>! "),
    ),
    (
        7,
        "song",
        f"{SONG}moon",
        at(1),
        song(" Moon - Remix ", " Ann ", f"{NBSP}La,  la<br>\nLove <i>you</i>! "),
    ),
    (8, "song", f"{SONG}moon", at(3), None),
    (9, "song", f"{SONG}sea", at(1), song("Sea", "Bob", "")),
    (10, "song", f"{SONG}rain", at(1), song("Rain &amp; Wind", "Bob", "rain")),
    (11, "song", f"{SONG}broken", at(1), song("Broken", "Bob", "fine at first")),
    (12, "song", f"{SONG}broken", at(2), "<h2>Not found</h2>"),
    (13, "song", f"{SONG}failed", at(1), None),
    (13, "song", f"{SONG}failed", at(1), None),
    (14, "song", f"{SONG}failed", at(2), None),
    (15, "search", f"{SEARCH}moon", at(1), "".join(MOON_HITS)),
    (16, "search", f"{SEARCH}sea", at(1), hit('href="/lost" title="Lake - D"')),
    (17, "search", f"{SEARCH}nothing", at(1), "<p>No results"),
    (18, "search", "https://elsewhere.example/?q=sea", at(1), "<p>No results"),
    (19, "track", f"{SITE}/sun", at(1), track("Old")),
    (20, "track", f"{SITE}/sun", at(2), track("Pop/Rock", "<i>nested</i>", " Folk ")),
    (21, "track", f"{SITE}/lost", at(1), None),
]
EXPECTED_ENRICHED_ROWS = [
    (f"{SONG}moon", "moon", "ann", ",a,b,b", "pop/rock, folk", "la, la \nlove you!"),
    (f"{SONG}rain", "rain & wind", "bob", "", "", "rain"),
    (f"{SONG}sea", "sea", "bob", "", "", ""),
]
