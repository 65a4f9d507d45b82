"""Cleaning and splitting of text. All of it is built-in expressions; Unicode is never normalised."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_SPACE = "\t\n\x0b\x0c\r "
# The characters with the Unicode White_Space property.
UNICODE_SPACE = ASCII_SPACE + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)
# A whole run of ASCII punctuation that starts or ends a word. Each run is tried once, however long it is.
EDGE_PUNCTUATION = (
    r"\p{Punct}(?:(?<![^ ].)\p{Punct}*+|(?<!\p{Punct}.)\p{Punct}*+(?![^ ]))"
)
# The endings that mark a title as a remix, in the order in which they are removed.
REMIX_MARKERS = ("- remix", "(remix)")


def empty_string_array() -> Column:
    return F.array().cast("array<string>")


def empty_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def strip(text: Column | str) -> Column:
    """Remove surrounding Unicode white space; SQL ``trim`` alone removes only U+0020."""
    return F.btrim(text, F.lit(UNICODE_SPACE))


def is_blank(text: Column | str) -> Column:
    return strip(null_to_empty(text)) == ""


def normalize_field(text: Column | str) -> Column:
    """The form in which a record holds a field: stripped, lower-cased, and empty rather than null."""
    return F.lower(strip(null_to_empty(text)))


def canonical_title(title: Column | str) -> Column:
    """A title without case, padding or remix mark, so that versions of one song compare equal."""
    canonical = strip(F.lower(title))
    for mark in REMIX_MARKERS:
        canonical = F.regexp_replace(canonical, rf"\Q{mark}\E\z", "")
    return strip(canonical)


def strip_punctuation(text: Column | str) -> Column:
    """Strip ASCII punctuation from both ends of every word and join the words with single spaces.

    A word of nothing but punctuation leaves an empty slot.
    """
    spaced = F.array_join(F.array_remove(F.split(text, r"\p{IsWhite_Space}"), ""), " ")
    return F.regexp_replace(spaced, EDGE_PUNCTUATION, "")


def normalize_for_tokenization(text: Column | str) -> Column:
    """A text as ``tokenize`` splits it: in lower case, without trailing white space, and null if that leaves none."""
    return F.lower(empty_to_null(F.rtrim(text, F.lit(ASCII_SPACE))))


def tokenize(text: Column | str) -> Column:
    """Lower-case and split at each ASCII white-space character; only trailing empty tokens are dropped."""
    return F.coalesce(
        F.split(normalize_for_tokenization(text), r"\s"), empty_string_array()
    )


def words(text: Column | str) -> Column:
    """The non-empty tokens."""
    return F.coalesce(
        F.array_remove(F.split(F.lower(text), r"\s"), ""), empty_string_array()
    )


def has_words(text: Column | str) -> Column:
    return F.regexp_like(text, F.lit(r"\S"))


def drop_first(items: Column | str, by: int) -> Column:
    """An array without its first ``by`` items."""
    return F.slice(items, by + 1, F.size(items))


def ngrams(tokens: Column | str, n: int) -> Column:
    """Every run of ``n`` consecutive tokens, joined with one space; empty if there are too few."""
    runs = F.greatest(F.size(tokens) - (n - 1), F.lit(0))
    joined = F.slice(tokens, 1, runs)
    for start in range(2, n + 1):
        joined = F.zip_with(
            joined,
            F.slice(tokens, start, runs),
            lambda run, last: F.concat(run, F.lit(" "), last),
        )
    return joined


def ngram_size(ngram: Column | str) -> Column:
    """The ``n`` of an n-gram. Tokens hold no spaces, so it is one more than the number of spaces."""
    return F.octet_length(ngram) - F.octet_length(F.replace(ngram, F.lit(" "))) + 1


def extract_integer(text: Column | str, pattern: str) -> Column:
    """The integer in the first group of ``pattern``, or null if the text does not match."""
    return F.regexp_extract(text, pattern, 1).try_cast("bigint")
