"""Tests comparing block-wise top n-gram counts with exhaustive counting."""

import random
import re

import pytest

from refrainery.operators import ngrams
from refrainery.operators.stoplist import StopList
from tests.support import assert_rows, create_lyrics_df, collect_sorted_rows


@pytest.mark.parametrize("options", [{}, {"drop_empty": True}, {"clean": True}])
def test_tokenizes_and_filters_stopwords_within_each_block(spark, monkeypatch, options):
    rng = random.Random(2)
    fragments = ["a", "B", "ΟΣ", "İ", "!", "\0", "\xa0", "\x1c", *"    \t\n\v\f\r"]
    songs = create_lyrics_df(
        spark,
        ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(200)],
    )
    stoplist = StopList.of(["b", "a a", "ος"])
    expected = collect_sorted_rows(ngrams.top_ngrams(songs, stoplist, **options))
    monkeypatch.setattr(ngrams, "SMALL_CORPUS_BYTES", -1)
    monkeypatch.setattr(
        StopList, "drop_items", lambda *_: pytest.fail("every token was looked up")
    )
    assert_rows(ngrams.top_ngrams(songs, stoplist, **options), expected)
