"""Tests comparing the ranking agreement metrics with Python reference implementations."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from refrainery.operators.agreement import rank_correlation
from refrainery.plans import evaluation, graph_sql, similarity_sql, text_sql
from tests.support import (
    assert_rows,
    create_df,
    fetch_sql_rows,
    stored_tables,
    read_table_rows,
    write_tables,
)

SCORE_QUERIES = {
    "song": f"SELECT song_id, jaccard, rank FROM ({similarity_sql.SIMILAR_SONGS})"
    f" JOIN ({graph_sql.RELATED_SONGS}) USING (song_id)",
    "composer": f"SELECT artist, mean_jaccard, rank FROM ({similarity_sql.SIMILAR_COMPOSERS})"
    f" JOIN ({graph_sql.RELATED_COMPOSERS}) ON artist = label",
}


def count_top_overlap(*rankings):
    return len(
        set.intersection(
            *(
                set(sorted(scores, key=lambda item: (-scores[item], item))[:50])
                for scores in rankings
            )
        )
    )


def extract_ngram_features(tokenized, min_n, max_n):
    def build_ngrams(tokens):
        return [
            " ".join(tokens[i : i + n])
            for n in range(min_n, max_n + 1)
            for i in range(len(tokens) - n + 1)
        ]

    ngrams_by_song = {song: build_ngrams(tokens) for song, tokens in tokenized}
    counts = Counter(term for ngrams in ngrams_by_song.values() for term in ngrams)
    vocabulary = {
        term: i
        for i, term in enumerate(
            sorted(counts, key=lambda t: (t.count(" "), -counts[t], t))
        )
    }
    return {
        song: {vocabulary[term] for term in ngrams}
        for song, ngrams in ngrams_by_song.items()
        if ngrams
    }


def jaccard(left, right):
    return len(set(left) & set(right)) / len(set(left) | set(right))


def mean_jaccard_scores(features, candidates, seeds):
    return {
        song: round(
            np.mean([jaccard(features[song], features[seed]) for seed in seeds]), 9
        )
        for song in candidates
    }


def test_signature_errors_and_overlaps_match_python_reference(
    spark, awkward_dir, tmp_path
):
    titles = {row[0]: row[1] for row in read_table_rows(awkward_dir, "songs")}
    anchor_titles = {
        label
        for _, kind, label in read_table_rows(awkward_dir, "anchors")
        if kind == "song"
    }
    _, a, b = np.array(sorted(read_table_rows(awkward_dir, "hash_family"))).T
    expected = []
    for min_n, max_n in [(1, 1), (2, 3)]:
        features = extract_ngram_features(
            fetch_sql_rows(
                f"SELECT song_id, {text_sql.tokens('lyric')} FROM songs", awkward_dir
            ),
            min_n,
            max_n,
        )
        seeds = [song for song in features if titles[song] in anchor_titles]
        candidates = [
            song for song in features if titles[song] is not None and song not in seeds
        ]
        for length in (7, 60):
            hashes = {
                song: (np.outer(list(term_ids), a[:length]) + b[:length]) % 2038074743
                for song, term_ids in features.items()
            }
            signatures = {
                song: (values % 10**9).min(axis=0) for song, values in hashes.items()
            }
            errors = [
                abs(
                    (signatures[x] == signatures[y]).mean()
                    - jaccard(features[x], features[y])
                )
                for x in candidates
                for y in seeds
            ]
            overlap = count_top_overlap(
                mean_jaccard_scores(signatures, candidates, seeds),
                mean_jaccard_scores(features, candidates, seeds),
            )
            expected.append(
                (
                    min_n,
                    max_n,
                    length,
                    len(errors),
                    float(np.mean(errors)),
                    float(max(errors)),
                    overlap,
                )
            )
    assert_rows(
        evaluation.signature_tuning(
            spark, awkward_dir, str(tmp_path), [(1, 1), (2, 3)], [7, 60]
        ),
        expected,
    )
    assert spark.read.parquet(f"{tmp_path}/comparison").count() == 4


def test_ranking_agreement_evaluates_each_anchor_independently(
    spark, awkward_dir, tmp_path
):
    tables = {
        name: read_table_rows(awkward_dir, name) for name in ("songs", "performers")
    }
    tables["hash_family"] = read_table_rows(awkward_dir, "hash_family")[:40]
    anchors = [
        ("song", "moon"),
        ("composer", "only nameless songs"),
        ("composer", tables["songs"][0][2]),
    ]
    expected = []
    for index, (kind, label) in enumerate(anchors):
        single_anchor_dir = write_tables(
            tmp_path / str(index), anchors=[(1, kind, label)], **tables
        )
        scores_df = (
            pd.DataFrame(fetch_sql_rows(SCORE_QUERIES[kind], single_anchor_dir))
            .set_index(0)
            .round(12)
        )
        spearman = scores_df.corr("spearman").replace({np.nan: None}).iloc[0, 1]
        overlap = count_top_overlap(
            *(dict(scores[scores > 0]) for _, scores in scores_df.items())
        )
        expected.append(
            (kind, label, len(scores_df), (scores_df[2] > 0).sum(), spearman, overlap)
        )
    anchor_rows = [
        (i, *anchor)
        for i, anchor in enumerate(
            [*anchors, anchors[0], ("song", "absent"), ("phrase", "moon")]
        )
    ]
    assert_rows(
        evaluation.ranking_agreement(
            spark, write_tables(tmp_path / "all", anchors=anchor_rows, **tables)
        ),
        expected,
    )


def test_rank_correlation_averages_tied_ranks_and_is_null_for_constant_scores(spark):
    rows = [("tied", x, y) for x, y in [(1, 1), (2, 1), (2, 3), (2, 3), (9, 2)]] + [
        ("flat", 1, 5),
        ("flat", 2, 5),
    ]
    correlations = dict(
        rank_correlation(
            create_df(spark, "name string, x int, y int", rows), ("x", "y"), ["name"]
        ).collect()
    )
    assert correlations == {
        "tied": pytest.approx(
            np.corrcoef([1, 3, 3, 3, 5], [1.5, 1.5, 4.5, 4.5, 3])[0, 1]
        ),
        "flat": None,
    }


def test_tuning_materializes_scores_but_not_signatures(spark, sample_dir):
    with stored_tables(spark) as table_sizes:
        assert (
            evaluation.signature_tuning(
                spark, sample_dir, ngram_ranges=[(1, 2)]
            ).count()
            == 3
        )
    assert sum(size for _, size in table_sizes) <= 300 * len(
        read_table_rows(sample_dir, "songs")
    )
