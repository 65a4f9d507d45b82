"""Tests for HTML parsing on synthetic markup, much of it intentionally malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from refrainery.functions import html

LINKS = html.select_attributes(".//h2[@class='name']/a", "href")
TITLE = html.select_own_texts(".//h2[@class='name']")
LYRIC = html.select_full_text(".//div[@class='lyric']")
MENU = html.select_attributes(".//ul/li/a", "href")


def read(field, markup):
    page = html.Page(markup)
    return field.read(page, page.root)


@pytest.mark.parametrize(
    "field, markup, expected",
    [
        (
            LINKS,
            "<H2 CLASS=name><A HREF=a></A><a href='b'></a><a name=c></a><a href></a></H2>",
            ["a", "b", ""],
        ),
        (LINKS, '<h2 title="a > b" class="name"><a href=" x " href="y">', [" x "]),
        (
            LINKS,
            '<h2 class="name hot"><a href=a></a></h2><h2 class=name><span><a href=b></a></span></h2>',
            [],
        ),
        (
            LINKS,
            "<!-- <h2 class=name><a href=a> --><script>'<h2 class=name><a href=b>'</script>",
            [],
        ),
        (
            LINKS,
            "<title><h2 class=name><a href=a></title><!-- never closed > <h2 class=name><a href=b>",
            [],
        ),
        (LINKS, "<h2 class=name><a href=a>unclosed<a href=b>", ["a", "b"]),
        (
            LINKS,
            '<h2 class=name><a href="?a&amp;b&copy=1&region=2&#38;&lt;">',
            ["?a&b&copy=1&region=2&<"],
        ),
        (
            TITLE,
            "<h2 class=name><span>new</span>a &amp; b<small>x</small>c<!-- d -->e</h2>",
            ["a & b", "c", "e"],
        ),
        (
            TITLE,
            "<h2 class=name>1 < 2 </i>still one node</h3>outside",
            ["1 < 2 still one node"],
        ),
        (TITLE, "<h2 class=name>first<h2>second</h2>outside", ["first"]),
        (
            LYRIC,
            "<div class=lyric>a<br>b<BR />c<div>d</div><b>e</div>f<div class=lyric>g</div>",
            "a b cde",
        ),
        (LYRIC, "<div class=lyric></div>", ""),
        (LYRIC, '<a href=x><div class="lyric">one</a> two</div>', "one two"),
        (LYRIC, "<div class=lyrics>a</div>", None),
        (LYRIC, "<div class=lyric>cut off &amp", "cut off &"),
        (LYRIC, '<div class=lyric>cut in a tag<a href="x', "cut in a tag"),
        (LYRIC, '<span><div class="lyric"/>a</span>b</body>c', "abc"),
        (LYRIC, "<p><div class=lyric>a</p>b<p>c</div>d", "abc"),
        (LYRIC, "<table><tr><td><div class=lyric>a<td>b</table>", "a"),
        (
            MENU,
            "<ul><li><a href=1>x<li><p><b>y<li><a href=2></a><ul><li><a href=3></ul><a href=4></ul>",
            list("1234"),
        ),
    ],
)
def test_parsing_matches_browser_behavior(field, markup, expected):
    assert read(field, markup) == expected


def test_unmatched_end_tags_parse_in_linear_time():
    start_time = time.process_time()
    assert (
        read(
            LYRIC, "<i><div class=lyric>" + "<b>" * 20_000 + "</i></u>" * 20_000 + "end"
        )
        == "end"
    )
    assert time.process_time() - start_time < 10


FRAGMENTS = "< > </ <! <![ <? <!-- --> ]]> & &# &#x &copy ; = ' \" / a br li script <div <a class=lyric href=".split()


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from([*FRAGMENTS, " ", "\x00", "9" * 5000]), max_size=25))
def test_malformed_markup_does_not_raise(fragments):
    for field in (LINKS, TITLE, LYRIC):
        read(field, "".join(fragments))
