"""URL filtering by host and path rules and by a list of exact URLs, with built-in functions only.

A blocked Bloom filter of the list (Putze, Sanders and Singler, 2007) clears most URLs where they are read. Only
its possible hits are shuffled, to an exact hash join that removes the false ones.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrainery.execution import materialize
from refrainery.llm.frames import join_lookup, unused_column_name
from refrainery.llm.spans import bind

ALLOW, BLOCK = "allow", "block"
# A block is one cache line of eight words, and a URL sets one bit in each.
WORDS_PER_BLOCK = 8
URLS_PER_BLOCK = 48
# This bounds the broadcast at 32 MB of bits. A longer list only sends more URLs on to the exact join.
MAX_BLOCKS = 2**19
HOST_PATTERN = r"://([^/?#]*)"
PATH = r"://[^/?#]*([^?#]*)"
QUERY_PATTERN = r"://[^?#]*(?:\?([^#]*))?"
# Query parameters that record where a visitor came from and do not choose the page.
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|\z)"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A ``verdict`` for the URLs on the lower-case ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty if there is none."""
    return F.translate(
        F.regexp_extract(F.coalesce(url, F.lit("")), HOST_PATTERN, 1), UPPER, LOWER
    )


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), PATH, 1)


def canonical_url(url: Column) -> Column:
    """One spelling for the URLs of a page; null without a host.

    The scheme, user, ``www.``, default port, trailing slashes, tracking parameters and fragment are dropped,
    and the other parameters are sorted.
    """
    parameters = F.split(F.regexp_extract(url, QUERY_PATTERN, 1), "&")
    query = F.array_join(
        F.sort_array(
            F.filter(
                parameters, lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETER_PATTERN)
            )
        ),
        "&",
    )
    rest = F.concat_ws(
        "?", F.rtrim(url_path(url), F.lit("/")), F.nullif(query, F.lit(""))
    )
    site = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    return bind(site, lambda site: F.when(site != "", F.concat(site, rest)))


@dataclass(frozen=True)
class BlockedBloomFilter:
    """The non-empty ones of ``size`` blocks, as a table (key, words)."""

    blocks: DataFrame
    size: int

    @classmethod
    def of(cls, keys: DataFrame) -> BlockedBloomFilter:
        """The filter of a stored table's column ``key``."""
        size = min(keys.count() // URLS_PER_BLOCK + 1, MAX_BLOCKS)
        block, bits = _hash_to_block_and_masks(F.col("key"), size)
        return cls(
            keys.groupBy(block).agg(F.array(*map(F.bit_or, bits))).toDF("key", "words"),
            size,
        )

    def screen(self, rows: DataFrame, key: Column, name: str) -> DataFrame:
        """Add the column ``name``: false if ``key`` is surely not in the filter."""
        block, bits = _hash_to_block_and_masks(key, self.size)
        probed, found = join_lookup(rows, block, F.broadcast(self.blocks))
        present = reduce(
            and_,
            (
                F.col(found)["words"][i].bitwiseAND(bit) != 0
                for i, bit in enumerate(bits)
            ),
        )
        return probed.withColumn(
            name, key.isNotNull() & F.coalesce(present, F.lit(False))
        ).drop(found)


def _hash_to_block_and_masks(key: Column, size: int) -> tuple[Column, list[Column]]:
    draws = F.xxhash64(key, F.lit("bits"))
    places = (
        F.shiftright(draws, 6 * word).bitwiseAND(63).cast("int")
        for word in range(WORDS_PER_BLOCK)
    )
    one = F.lit(1).cast("bigint")
    return F.pmod(F.xxhash64(key), F.lit(size)), [
        F.call_function("shiftleft", one, place) for place in places
    ]


def filter_urls(
    pages: DataFrame, blocklist: DataFrame, rules: Iterable[Rule] = (), url: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the longest fitting ``rule`` (else null), whether it is ``listed``, and the ``verdict``.

    The verdict is the rule's. Without a rule, a page is blocked if its canonical URL is that of a row of
    ``blocklist``. Among rules of equal length the longer host wins, then blocking.

    A URL that is null or has no ``://`` has an empty host and path, is never listed, and is allowed. Such entries
    and repeats in the list are ignored. Repeated pages are each judged. Either table may be empty.
    URLs are read whole. Other columns pass through, except that a result replaces one of its name.
    """
    listed = materialize(
        blocklist.select(canonical_url(F.col(url)).alias("key"))
        .filter("key IS NOT NULL")
        .distinct()
    )
    canonical, possible, hit = (
        unused_column_name(pages, name) for name in ("_canonical", "_possible", "_hit")
    )
    keyed = pages.withColumn(canonical, canonical_url(F.col(url)))
    screened = BlockedBloomFilter.of(listed).screen(keyed, F.col(canonical), possible)
    entries = listed.toDF(hit).hint("shuffle_hash")
    checked = screened.filter(F.col(possible)).join(
        entries, F.col(canonical) == F.col(hit), "left"
    )
    judged = checked.union(
        screened.filter(~F.col(possible)).withColumn(hit, F.lit(None))
    )

    host = F.col("host")
    path = F.col("path")
    is_listed = F.col(hit).isNotNull()
    chosen = F.lit(None).cast("array<string>")
    for rule in sorted(
        rules, key=lambda rule: (len(rule.name), len(rule.host), rule.verdict == BLOCK)
    ):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(
            rule.path
        )
        chosen = F.when(fits, F.lit([rule.name, rule.verdict])).otherwise(chosen)
    verdict = F.coalesce(chosen[1], F.when(is_listed, BLOCK).otherwise(ALLOW))
    return (
        judged.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
        .withColumns({"rule": chosen[0], "listed": is_listed, "verdict": verdict})
        .drop(canonical, possible, hit)
    )
