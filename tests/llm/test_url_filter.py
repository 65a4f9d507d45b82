import re

import pytest
from pyspark.sql import functions as F

from refrainery.llm import queries, url_filter
from refrainery.llm.url_filter import (
    ALLOW,
    BLOCK,
    BlockedBloomFilter,
    Rule,
    canonical_url,
    filter_urls,
)
from tests.llm.corpus import assert_other_columns_preserved, with_conflicting_columns
from tests.support import assert_rows, create_df, get_physical_plan, read_table_rows

# All URLs in this module are synthetic.
RULES = [
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(BLOCK, "tie.test"),
    Rule(ALLOW, "tie.test"),
]
LONG_PATH = "/" + "x" * 200_000
URL_CASES = [
    ("http://a.example.org/en/2", "a.example.org", "/en/2", "org/", True, ALLOW),
    (
        "http://A.Example.ORG/en/12?x#y",
        "a.example.org",
        "/en/12",
        "example.org/en/1",
        False,
        BLOCK,
    ),
    ("http://notexample.org/en/1", "notexample.org", "/en/1", "org/", False, ALLOW),
    ("http://example.org/EN/1", "example.org", "/EN/1", "org/", False, ALLOW),
    ("http://example.org?/en/1", "example.org", "", None, False, ALLOW),
    ("http://tie.test/", "tie.test", "/", "tie.test/", False, BLOCK),
    (
        "https://WWW.bad.test:443/a/?utm_source=x&b=2&a=1#top",
        "www.bad.test:443",
        "/a/",
        None,
        True,
        BLOCK,
    ),
    ("https://bad.test/a?a=2", "bad.test", "/a", None, False, ALLOW),
    ("x://É.test#http://example.org/en/1", "É.test", "", None, False, ALLOW),
    (f"http://long.test{LONG_PATH}", "long.test", LONG_PATH, None, False, ALLOW),
    ("example.org/en/1", "", "", None, False, ALLOW),
    ("", "", "", None, False, ALLOW),
    (None, "", "", None, False, ALLOW),
]


def create_urls_df(spark, urls):
    return create_df(spark, "url string", [(url,) for url in urls])


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    blocklist = [
        "http://bad.test/a?a=1&b=2",
        "http://bad.test/a/?b=2&a=1",
        "http://a.example.org/en/2",
        None,
        "",
        "junk",
    ]
    expected = URL_CASES + URL_CASES[6:7]
    result = filter_urls(
        with_conflicting_columns(create_urls_df(spark, [row[0] for row in expected])),
        create_urls_df(spark, blocklist),
        RULES,
    )
    assert_rows(
        result.select("url", "host", "path", "rule", "listed", "verdict"), expected
    )
    assert_other_columns_preserved(result, replaced=["host"])
    plan = get_physical_plan(result)
    assert (
        "Python" not in plan and "ShuffledHashJoin" in plan and "NestedLoop" not in plan
    )


def test_canonical_urls(spark):
    cases = [
        ("ftp://me@www.a.test.:80//", "a.test"),
        ("http://a.test:81/B?gclid=1&&z", "a.test:81/B?z"),
        ("://", None),
    ]
    assert_rows(
        create_urls_df(spark, [url for url, _ in cases]).select(
            "url", canonical_url(F.col("url"))
        ),
        cases,
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(40_000).selectExpr("id", "string(id) AS key")
    screened = BlockedBloomFilter.of(keys.filter("id < 10000")).screen(
        keys, F.col("key"), "possible"
    )
    positive_rates = dict(
        screened.groupBy(F.col("id") < 10_000)
        .agg(F.avg(F.col("possible").cast("int")))
        .collect()
    )
    assert positive_rates[True] == 1 and 0 < positive_rates[False] < 0.02


def test_exact_join_removes_false_positives_from_saturated_bloom_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(url_filter, "MAX_BLOCKS", 1)
    pages = spark.range(3000).selectExpr("id", "concat('http://site.test/', id) AS url")
    result = filter_urls(pages, pages.filter("id % 3 = 0"))
    assert_rows(
        result.select("id", "verdict"),
        [(i, ALLOW if i % 3 else BLOCK) for i in range(3000)],
    )


@pytest.mark.parametrize(
    "pages, listed", [([], ["http://a.test/"]), (["http://a.test/"], [])]
)
def test_empty_tables(spark, pages, listed):
    assert_rows(
        filter_urls(create_urls_df(spark, pages), create_urls_df(spark, listed)).select(
            "verdict"
        ),
        [(ALLOW,)] * len(pages),
    )


def test_sample_url_verdicts_match_regex_reference(spark, small_dir):
    pages = read_table_rows(small_dir, "pages")
    blocklist = {url for _, url, _ in pages[::3]}
    expected = []
    for page_id, url, _ in pages:
        host, path = re.search("://([^/?#]*)([^?#]*)|$", url or "").groups("")
        host = host.encode().lower().decode()
        matching_rules = [
            r
            for r in queries.URL_RULES
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        rule = max(matching_rules, key=lambda r: len(r.host + r.path), default=None)
        verdict = rule.verdict if rule else BLOCK if url in blocklist else ALLOW
        expected.append(
            (
                page_id,
                host,
                path,
                rule and rule.host + rule.path,
                verdict,
                url in blocklist,
            )
        )
    url_variants = [
        re.sub(r"^\w+://([^/]*)", lambda match: f"ftp://{match[1].upper()}", f"{url}#x")
        for url in blocklist
    ]
    assert_rows(
        queries.url_verdicts(spark, small_dir, create_urls_df(spark, url_variants)),
        expected,
    )
