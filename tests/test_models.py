"""Tests evaluating trained models on held-out songs or against a simple baseline."""

import random
from collections import Counter

import numpy as np
import pytest

from refrainery.operators.learning import themes, word_vectors
from tests.support import assert_rows, read_table_rows, words_of


@pytest.fixture(scope="module")
def content_words(sample_dir):
    stopwords = {term.lower() for (term,) in read_table_rows(sample_dir, "stopwords")}
    words_by_song = {
        row[0]: [w for w in words_of(row[3]) if w not in stopwords]
        for row in read_table_rows(sample_dir, "songs")
    }
    return {song_id: words for song_id, words in words_by_song.items() if words}


def check_predictions(spark, predictions_df, output_dir, labels, unlabelled_roles):
    """Check the predictions and saved metrics, requiring held-out accuracy to beat the majority-class baseline.

    ``labels`` maps songs with words to their ground-truth labels; ``unlabelled_roles`` maps unlabelled songs to roles.
    """
    rows = predictions_df.collect()
    held_out = {song_id: "held_out" for song_id in labels if song_id % 5 == 0}
    assert sorted(row[:2] for row in rows) == sorted(
        (held_out | unlabelled_roles).items()
    )
    train_label_counts = Counter(
        label for song_id in labels if song_id % 5 for label in labels[song_id]
    )
    assert {row[2] for row in rows} <= train_label_counts.keys()
    accuracy = np.mean(
        [row[2] in labels[row.song_id] for row in rows if row.role == "held_out"]
    )
    baseline = np.mean(
        [
            train_label_counts.most_common(1)[0][0] in labels[song_id]
            for song_id in held_out
        ]
    )
    assert accuracy >= baseline + 0.15
    assert_rows(
        spark.read.parquet(f"{output_dir}/evaluation"),
        [(len(held_out), float(accuracy), float(baseline))],
    )


def test_finds_nearest_neighbor_for_every_word_in_large_vocabulary(spark):
    stanza_expr = "array_join(transform(sequence(1, 30), place -> concat(id % 2000, '-', place)), ' ')"
    songs = spark.range(4000).selectExpr("id AS song_id", f"{stanza_expr} AS lyric")
    neighbors = word_vectors.find_nearest_words(
        word_vectors.fit_word_vectors(songs, 16, min_songs=2, passes=1), k=1
    )
    same_stanza_expr = (
        "count_if(substring_index(word, '-', 1) = substring_index(neighbor, '-', 1))"
    )
    assert_rows(
        neighbors.selectExpr("count(DISTINCT word)", same_stanza_expr),
        [(60_000, 60_000)],
    )


def test_clustering_counts_all_tokens_when_vocabulary_exceeds_feature_count(spark):
    songs = spark.range(40).selectExpr(
        "id AS song_id", "transform(sequence(1, 9), i -> concat(id, '-', i)) AS tokens"
    )
    vectorizer = themes.fit_clusters(songs, k=2, features=64).stages[0]
    rows = vectorizer.transform(
        songs.withColumnRenamed("tokens", vectorizer.getInputCol())
    ).collect()
    assert {row[vectorizer.getOutputCol()].values.sum() for row in rows} == {9}
