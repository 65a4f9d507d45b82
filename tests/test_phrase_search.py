import random

import pytest

from refrainery.operators import phrase_search
from refrainery.operators.phrase_search import find_phrase_matches
from tests.support import (
    assert_rows,
    create_df,
    create_lyrics_df,
    get_physical_plan,
    words_of,
)


def search(spark, lyrics, phrases):
    return find_phrase_matches(
        create_lyrics_df(spark, lyrics),
        create_df(spark, "anchor_id bigint, label string", phrases),
    )


def brute_force_phrase_hits(lyrics, phrases):
    for song_id, lyric in enumerate(map(words_of, lyrics), 1):
        for anchor_id, label in set(phrases):
            phrase = words_of(label)
            if starts := [
                pos
                for pos in range(len(lyric))
                if phrase and lyric[pos : pos + len(phrase)] == phrase
            ]:
                yield anchor_id, song_id, len(starts), starts[0]


def generate_repetitive_texts(seed, count, word_limit):
    rng = random.Random(seed)
    syllables = ["la", "LA", "l", "a", "na\t", "oh,", "é"]
    return [
        " ".join(rng.choices(syllables, k=rng.randrange(word_limit)))
        for _ in range(count)
    ]


LYRICS = [
    *generate_repetitive_texts(1, 60, 50),
    None,
    "",
    " \n",
    "la " * 3000,
    "la " * 3000,
]
PHRASES = list(
    enumerate(
        [
            *generate_repetitive_texts(2, 150, 6),
            None,
            " ",
            "la  la",
            "La la",
            "la " * 300,
            "la " * 3001,
        ]
    )
)


def test_phrase_search_matches_brute_force(spark):
    assert_rows(
        search(spark, LYRICS, PHRASES + PHRASES[:20]),
        brute_force_phrase_hits(LYRICS, PHRASES),
    )


def test_phrases_over_broadcast_limit_share_slots_and_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(phrase_search, "MOST_OPENINGS", 14)
    monkeypatch.setattr("refrainery.execution.BROADCAST_BYTES", 1000)
    matches = search(spark, LYRICS, PHRASES)
    assert [
        get_physical_plan(matches).count(join)
        for join in ("BroadcastHashJoin", "SortMergeJoin")
    ] == [1, 2]
    assert_rows(matches, brute_force_phrase_hits(LYRICS, PHRASES))


def test_shared_phrase_prefix_does_not_duplicate_candidates(spark, monkeypatch):
    original_candidate_runs = phrase_search._candidate_runs
    candidate_dfs = []
    monkeypatch.setattr(
        phrase_search,
        "_candidate_runs",
        lambda *args: candidate_dfs.append(original_candidate_runs(*args))
        or candidate_dfs[-1],
    )
    lyrics = [" ".join(f"oh my w{song + i}" for i in range(50)) for song in range(10)]
    phrases = [(i, f"oh my w{i}") for i in range(1000)]
    assert_rows(
        search(spark, lyrics, phrases), brute_force_phrase_hits(lyrics, phrases)
    )
    assert candidate_dfs[0].count() == 10 * 50


@pytest.mark.parametrize("lyrics, phrases", [([], [(1, "la")]), (["la"], [])])
def test_empty_input_returns_no_matches(spark, lyrics, phrases):
    assert search(spark, lyrics, phrases).collect() == []
