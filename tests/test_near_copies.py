"""Check the near-duplicate searches against brute-force results."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import pytest
from refrainery.plans import catalog_sql, similarity
from tests.support import fetch_sql_rows, read_table_rows, words_of


def build_term_sets(lyrics):
    tokenized = ((song_id, words_of(lyric)) for song_id, lyric in sorted(lyrics))
    return {
        song_id: frozenset([*words, *pairwise(words)])
        for song_id, words in tokenized
        if words
    }


def jaccard(a, b):
    intersection_size = len(a & b)
    return intersection_size / (len(a) + len(b) - intersection_size)


def brute_force_similar_pairs(terms):
    return {
        (a, b): score
        for a, b in combinations(terms, 2)
        if (score := jaccard(terms[a], terms[b])) >= 0.5
    }


def check_pairs(result, terms, similar_pairs):
    canonical_ids = set(
        {term_set: song_id for song_id, term_set in reversed(terms.items())}.values()
    )
    expected = {
        (*pair, score)
        for pair, score in similar_pairs.items()
        if canonical_ids.issuperset(pair)
    }
    rows = [tuple(row) for row in result.collect()]
    assert len(set(rows)) == len(rows) >= 0.97 * len(expected) > 0
    assert {row for row in expected if row[2] >= 0.8} <= set(rows) <= expected


def check_neighbors(result, terms, similar_pairs):
    scores = defaultdict(list)
    neighbors = defaultdict(list)
    for pair, score in similar_pairs.items():
        for song_id in pair:
            scores[song_id].append(score)
    for row in result.orderBy("place").collect():
        assert row.neighbor_id not in [
            row.song_id,
            *(previous.neighbor_id for previous in neighbors[row.song_id]),
        ]
        assert row.jaccard == jaccard(terms[row.song_id], terms[row.neighbor_id])
        neighbors[row.song_id].append(row)
        assert row.place == len(neighbors[row.song_id])
    expected = {
        (song_id, *entry)
        for song_id in scores
        for entry in enumerate(sorted(scores[song_id])[:-6:-1], 1)
    }
    actual = {
        (row.song_id, row.place, row.jaccard)
        for rows in neighbors.values()
        for row in rows
    }
    assert len(expected & actual) >= 0.97 * len(expected) > 0


def check_matches(result, new_terms, catalog_terms):
    best_matches = {
        song_id: max(
            (jaccard(terms, candidate), -i) for i, candidate in catalog_terms.items()
        )
        for song_id, terms in new_terms.items()
    }
    expected = {
        (song_id, -negated_id, score)
        for song_id, (score, negated_id) in best_matches.items()
        if score >= 0.5
    }
    rows = [tuple(row) for row in result.collect()]
    assert len({row[0] for row in rows}) == len(rows)
    assert all(
        score == jaccard(new_terms[song_id], catalog_terms[match_id]) >= 0.5
        for song_id, match_id, score in rows
    )
    assert len(expected & set(rows)) >= 0.97 * len(expected) > 0


def test_similarity_searches_match_brute_force_on_sample_catalog(spark, sample_dir):
    terms = build_term_sets(
        (row[0], row[3]) for row in read_table_rows(sample_dir, "songs")
    )
    similar_pairs = brute_force_similar_pairs(terms)
    check_pairs(similarity.similar_song_pairs(spark, sample_dir), terms, similar_pairs)
    check_neighbors(similarity.nearest_songs(spark, sample_dir), terms, similar_pairs)
    inserted_songs = fetch_sql_rows(
        f"SELECT song_id, lyric FROM ({catalog_sql.MERGED_SONGS}) WHERE action = 'inserted'",
        sample_dir,
    )
    check_matches(
        similarity.record_catalog_matches(spark, sample_dir),
        build_term_sets(inserted_songs),
        terms,
    )


def generate_dissimilar_variants(count, seed):
    """Generate variants of a 100-word lyric with 20 words replaced; all pairs are well below the threshold."""
    rng = random.Random(seed)
    replaced_positions = (set(rng.sample(range(100), 20)) for _ in range(count))
    return [
        [f"x{variant_id}-{i}" if i in positions else f"w{i}" for i in range(100)]
        for variant_id, positions in enumerate(replaced_positions)
    ]


def generate_near_duplicates(count, seed):
    """Generate variants of a 100-word lyric with 2 to 5 words replaced; all pairs are near-duplicates."""
    rng = random.Random(seed)
    replaced_positions = (
        set(rng.sample(range(100), rng.randint(2, 5))) for _ in range(count)
    )
    return [
        " ".join(
            f"x{rng.randrange(9999)}" if i in positions else f"w{i}" for i in range(100)
        )
        for positions in replaced_positions
    ]
