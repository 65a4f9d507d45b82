"""Tests for name normalization and song deduplication on synthetic catalogues."""

import random

import pytest

from refrainery.operators import entries
from refrainery.plans import catalog, catalog_sql
from refrainery.sources.folders import current_version_path
from tests.awkward_rows import ACUTE, NBSP
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_df,
    stored_tables,
    write_tables,
)


def read_current_table(spark, folder, name):
    return spark.read.parquet(
        f"{current_version_path(spark, str(folder))}/{name}.parquet"
    )


def test_name_normalization_merges_variants_and_is_idempotent(spark, tmp_path):
    spellings = [f" RENE{ACUTE}{NBSP} Li", "rené li"]
    data_dir = write_tables(
        tmp_path / "data",
        songs=[(1, "t", spellings[0], "la"), (2, "t", NBSP, None)],
        performers=[(1, spellings[0]), (1, spellings[1]), (9, "rene li"), (2, None)],
        genres=[(1, "Pop "), (1, "Pop "), (2, "")],
    )
    expected = [
        ("composer", "rené li", spellings[:1], 1, 1),
        ("performer", "rené li", spellings, 2, 1),
    ]
    expected += [
        ("performer", "rene li", ["rene li"], 1, 1),
        ("genre", "pop", ["Pop "], 2, 1),
    ]
    output_dir = str(tmp_path / "out")
    assert_rows(catalog.unify_credit_names(spark, data_dir, output_dir), expected)
    rerun_df = catalog.unify_credit_names(
        spark, current_version_path(spark, output_dir), output_dir
    )
    assert_rows(rerun_df, [(kind, name, [name], 1, 1) for kind, name, *_ in expected])
    assert_rows(
        read_current_table(spark, output_dir, "songs"),
        [(1, "t", "rené li", "la"), (2, "t", None, None)],
    )
    assert_rows(
        read_current_table(spark, output_dir, "performers"),
        [(1, "rené li"), (9, "rene li")],
    )
    assert_rows(read_current_table(spark, output_dir, "genres"), [(1, "pop")])


def test_merges_transitive_matches_and_combines_credits(spark, tmp_path):
    songs = [
        (3, "Moon (Remix)", "a", "a b c"),
        (2, "moon", "a", "a b c d"),
        (5, "moon", "a", "a b c d e"),
    ]
    songs += [(4, "moon", "A", "a b c"), (6, "moon", "a", None), (7, "moon", "a", " ")]
    songs += [(8, "", "a", "x"), (9, "", "a", "x")]
    credits = {
        "performers": [(3, "p"), (5, "p"), (5, None), (2, "o"), (99, "lost")],
        "genres": [(5, "g")],
    }
    data_dir = write_tables(tmp_path / "data", songs=songs, **credits)
    output_dir = tmp_path / "out"
    merged_df = catalog.merge_song_entries(
        spark, data_dir, str(output_dir), threshold=5 / 7
    )
    assert_rows(
        merged_df,
        [
            (*songs[1], [2, 3, 5], ["o", "p"], ["g"]),
            *((*row, [row[0]], [], []) for row in songs[3:]),
        ],
    )
    assert_rows(
        read_current_table(spark, output_dir, "kept_ids"),
        [(i, 2 if i in (3, 5) else i) for i in range(2, 10)],
    )
    assert_rows(
        read_current_table(spark, output_dir, "performers"), [(2, "o"), (2, "p")]
    )
    with pytest.raises(ValueError, match="threshold"):
        catalog.merge_song_entries(spark, data_dir, threshold=0)


def test_finds_all_duplicates_when_many_songs_share_a_title(spark, tmp_path):
    rng = random.Random(3)
    mutation_rates = [rng.uniform(0.04, 0.12) for _ in range(250)] + [1] * 100
    lyrics = [
        " ".join(
            f"x{rng.randrange(300)}" if rng.random() < r else f"w{i}" for i in range(60)
        )
        for r in mutation_rates
    ]
    data_dir = write_tables(
        tmp_path,
        songs=[(i, "t", "trad", lyric) for i, lyric in enumerate(lyrics + lyrics[::9])],
    )
    assert (
        100
        < assert_matches_sql(
            catalog.merge_song_entries(spark, data_dir),
            catalog_sql.MERGED_ENTRIES,
            data_dir,
        )
        < 300
    )


def test_does_not_materialize_lyrics_of_songs_with_unique_titles(spark):
    songs = [
        (i, f"title {i}", "composer", " ".join(f"x{i}-{word}" for word in range(200)))
        for i in range(500)
    ]
    with stored_tables(spark) as table_sizes:
        canonical_ids = entries.resolve_canonical_ids(
            create_df(spark, "songs", [*songs, (500, "Title 3 - Remix", *songs[3][2:])])
        )
    assert_rows(canonical_ids, [(i, i) for i in range(500)] + [(500, 3)])
    assert sum(size for _, size in table_sizes) <= 200_000
