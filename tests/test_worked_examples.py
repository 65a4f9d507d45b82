"""Small test cases with hand-computed results, covering ties, nulls and duplicate rows."""

from math import log, sqrt

from refrainery.plans import catalog, graph
from tests.support import assert_rows, write_tables


def make_song_rows(*lyrics):
    return [
        (song_id, "title", "composer", lyric) for song_id, lyric in enumerate(lyrics, 1)
    ]


def test_catalog_integrity(spark, tmp_path):
    songs = [(1, "t", "a", "sound"), (2, None, " ", "")]
    performers = [
        (1, "ann"),
        (1, "Ann"),
        (2, None),
        (2, None),
        (2, None),
        (2, " "),
        (9, "bob"),
        (9, "bob"),
    ]
    data_dir = write_tables(
        tmp_path, songs=songs, performers=performers, genres=[(1, "pop"), (8, None)]
    )
    expected = [
        (2, f"no_{field}", 1)
        for field in ("name", "artist", "lyric", "performer", "genre")
    ]
    expected += [
        (2, "repeated_performer", 2),
        (9, "repeated_performer", 1),
        (9, "orphan_performer", 2),
    ]
    assert_rows(
        catalog.catalog_integrity(spark, data_dir), [*expected, (8, "orphan_genre", 1)]
    )


def test_title_versions(spark, tmp_path):
    names = [
        "Moon - Remix",
        " moon ",
        "MOON(remix)",
        "Moon (Remix) - Remix",
        "sea",
        "sea",
        None,
        None,
        "(remix)",
        " ",
    ]
    artists = ["ann", "ann", "Ann", "bob", None, None, "bob", "bob", "bob", "bob"]
    songs = [
        (song_id, *song, None) for song_id, song in enumerate(zip(names, artists), 1)
    ]
    data_dir = write_tables(
        tmp_path,
        songs=songs,
        performers=[(1, "x"), (1, "x"), (2, "x"), (3, None), (4, "y")],
    )
    assert_rows(
        catalog.title_versions(spark, data_dir),
        [("moon", 3, 1, 2, 1), ("sea", 2, 5, 0, 0)],
    )


def test_genre_propagation(spark, tmp_path):
    """Song 1 has weight 1/2 per genre. The composer averages both songs each iteration: 1/4, then 3/8, then 7/16."""
    songs = [(1, "a", "ann", None), (2, "b", "ann", None), (3, "c", None, None)]
    data_dir = write_tables(
        tmp_path, songs=songs, genres=[(1, "pop"), (1, "pop"), (1, "folk"), (2, None)]
    )
    assert_rows(
        graph.genre_propagation(spark, data_dir), [(2, "folk", 7 / 16), (3, None, 0.0)]
    )


def test_rank_composers_by_genre(spark, tmp_path):
    """Unit mass alternates between a song and its only composer, giving ``sole_composer_rank`` after 20 iterations."""
    sole_composer_rank = 0.15 * sum(0.85**step for step in range(1, 20, 2))
    songs = [(1, "a", "bob", None), (2, "b", "ann", None), (3, "c", None, None)]
    genres = [(1, "pop"), (1, "pop"), (2, "pop"), (1, "folk"), (2, None), (3, "ska")]
    result = graph.rank_composers_by_genre(
        spark, write_tables(tmp_path, songs=songs, genres=genres)
    )
    expected_pop = [
        ("pop", 1, 5, "ann", sole_composer_rank / 2),
        ("pop", 2, 6, "bob", sole_composer_rank / 2),
    ]
    assert_rows(result, [*expected_pop, ("folk", 1, 6, "bob", sole_composer_rank)])


def test_hybrid_song_recommendations(spark, tmp_path):
    """Song 4 matches the seed on both lyric and composer, songs 2 and 3 on one each, and song 5 on neither."""
    songs = [
        (1, "seed", "ann", "la"),
        (2, "b", "bob", "la"),
        (3, "c", "ann", None),
        (4, "d", "ann", "la"),
    ]
    songs += [(5, "e", "bob", "other"), (6, None, "ann", "la")]
    anchors = [(1, "song", "seed"), (2, "song", "seed")]
    data_dir = write_tables(
        tmp_path, songs=songs, anchors=anchors, hash_family=[(1, 5, 3)]
    )
    result = graph.hybrid_song_recommendations(spark, data_dir).select(
        "place", "song_id", "lyric_score", "score"
    )
    assert_rows(result, [(1, 4, 1.0, 1.0), (2, 2, 1.0, 0.5), (3, 3, 0.0, 0.5)])
