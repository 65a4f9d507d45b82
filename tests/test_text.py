import pytest
from pyspark.ml.feature import NGram, StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from refrainery.functions import text
from refrainery.operators import ngrams, phrase_search, wording
from refrainery.operators.stoplist import StopList
from refrainery.sources.tables import Tables
from tests.awkward_rows import NBSP, WIDE_SPACE
from tests.support import (
    assert_rows,
    assert_dataframes_equal,
    create_df,
    create_lyrics_df,
)

LYRICS = ["la la la love you", "love you  the moon", "the moon and the sea"]
STOP_LIST = StopList.of(["The", "and", "la la"])


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            text.tokenize,
            {
                " A  b ": ["", "a", "", "b"],
                "": [],
                "  ": [],
                None: [],
                f"a{NBSP}b\tc": [f"a{NBSP}b", "c"],
            },
        ),
        (text.words, {" A  b ": ["a", "b"], "\r\n": [], None: []}),
        (text.strip, {f"{WIDE_SPACE}\t a b{NBSP}\n": "a b", None: None}),
        (
            text.strip_punctuation,
            {
                "hey, ... don't (go)!": "hey  don't go",
                f" a{NBSP}{NBSP}b ": "a b",
                "!": "",
            },
        ),
        (
            text.canonical_title,
            {
                " Moon - Remix ": "moon",
                "Moon (Remix) - Remix": "moon (remix)",
                "(Remix)": "",
            },
        ),
        (
            lambda value: text.ngrams(text.tokenize(value), 3),
            {"a b": [], "a b c d": ["a b c", "b c d"], None: []},
        ),
        (text.ngram_size, {"": 1, " ": 2, "a b c": 3}),
    ],
)
def test_text_column_functions(spark, function, cases):
    df = create_df(spark, "value string", [(value,) for value in cases])
    assert dict(df.select("value", function(F.col("value"))).collect()) == cases


def test_ngrams_span_removed_stop_words_and_stop_phrases_match_whole_ngrams(spark):
    report = (
        ngrams.top_ngrams(create_lyrics_df(spark, LYRICS), STOP_LIST)
        .orderBy("n", "place")
        .collect()
    )
    assert [(row.words, row["count"]) for row in report] == [
        *[("la", 3), ("love", 2), ("moon", 2), ("you", 2), ("", 1), ("sea", 1)],
        *[("love you", 2), (" moon", 1), ("la love", 1), ("moon sea", 1), ("you ", 1)],
        *[
            ("la la la", 1),
            ("la la love", 1),
            ("la love you", 1),
            ("love you ", 1),
            ("you  moon", 1),
        ],
    ]


def test_top_ngrams_supports_custom_sizes_and_dropping_empty_tokens(spark):
    report = ngrams.top_ngrams(
        create_lyrics_df(spark, [" a  b c d a b c d"]),
        StopList(),
        1,
        sizes=[4],
        drop_empty=True,
    )
    assert_rows(report, [(4, 1, "a b c d", 2)])


def test_token_table_matches_spark_ml(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    songs = tables["songs"].filter("lyric != ''")
    stop_list = StopList.from_table(tables["stopwords"])
    expected = Tokenizer(inputCol="lyric", outputCol="tokens").transform(songs)
    remover = StopWordsRemover(stopWords=sorted(stop_list.terms), locale="en")
    expected = (
        remover.setInputCol("tokens").setOutputCol("unigrams").transform(expected)
    )
    for n, name in ((2, "bigrams"), (3, "trigrams")):
        expected = NGram(n=n, inputCol="unigrams", outputCol=f"all_{name}").transform(
            expected
        )
        expected = (
            remover.setInputCol(f"all_{name}").setOutputCol(name).transform(expected)
        )
    actual = ngrams.token_table(songs, stop_list)
    assert_dataframes_equal(actual, expected.select(*actual.columns))


@pytest.mark.parametrize(
    "operator", [ngrams.token_table, ngrams.top_ngrams, wording.stopword_candidates]
)
def test_stop_list_over_inline_limit_is_joined_with_same_result(
    spark, awkward_dir, operator
):
    tables = Tables(spark, awkward_dir)
    inlined, joined = (
        StopList.from_table(tables["stopwords"], limit) for limit in (1000, 10)
    )
    assert inlined.table is None and joined.table is not None
    assert_dataframes_equal(
        operator(tables["songs"], joined), operator(tables["songs"], inlined)
    )


def test_long_lyric_is_not_truncated(spark):
    songs = create_lyrics_df(spark, ["la " * 200_000 + "the very end"])
    phrases = create_df(
        spark, "anchors", [(1, "phrase", "very END"), (2, "phrase", "la la")]
    )
    assert_rows(
        phrase_search.find_phrase_matches(songs, phrases),
        [(1, 1, 1, 200_001), (2, 1, 199_999, 0)],
    )
    assert (
        ngrams.build_ngram_table(songs, StopList())
        .filter("words = 'the very end'")
        .count()
        == 1
    )


def test_lift_ordering_is_correct_beyond_double_precision(spark):
    large = 10**15
    assert (large - 1) / large == large / (large + 1)
    fractions = create_df(
        spark,
        "part bigint, whole bigint",
        [(large - 1, large), (large, large + 1), (1, 3), (2, 6)],
    )
    lower, higher, one_third, two_sixths = fractions.select(
        *wording._fraction_digits("part", "whole")
    ).collect()
    assert lower < higher and one_third == two_sixths


@pytest.mark.parametrize("broadcast_bytes", [0, 20_000])
def test_keywords_are_independent_of_broadcast_limit(
    spark, awkward_dir, broadcast_bytes
):
    songs = Tables(spark, awkward_dir)["songs"]
    actual = wording.extract_song_keywords(
        songs, STOP_LIST, broadcast_bytes=broadcast_bytes
    )
    assert_dataframes_equal(actual, wording.extract_song_keywords(songs, STOP_LIST))
