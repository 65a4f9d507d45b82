"""The results of the report jobs, stated in DuckDB SQL."""

from refrainery.plans.reports import PROSE_STOP_TERMS
from refrainery.plans.text_sql import cleaned, top, top_runs

TOP_NGRAMS = top_runs("SELECT lyric FROM songs")

TOP_NGRAMS_BY_GENRE = top_runs(
    "SELECT genre, lyric FROM songs JOIN genres USING (song_id) WHERE genre IS NOT NULL",
    "genre",
)

TOP_NGRAMS_BY_COMPOSER = top_runs(
    "SELECT artist, lyric FROM songs WHERE artist IS NOT NULL", "artist"
)

TOP_NGRAMS_BY_LANGUAGE = top_runs(
    f"SELECT lang, {cleaned('text')} AS lyric FROM documents WHERE lang IS NOT NULL",
    "lang",
    f"SELECT unnest({list(PROSE_STOP_TERMS)}) AS term",
)

GENRE_COUNTS = """
SELECT row_number() OVER (ORDER BY count DESC, genre NULLS FIRST)::INT AS place, genre, count,
       place <= 10 AND genre IS NOT NULL AS reported
FROM (SELECT genre, count(*) AS count FROM genres GROUP BY genre)"""

GENRE_PERFORMERS = "SELECT genre, performer, count(*) AS count FROM genres JOIN performers USING (song_id) GROUP BY ALL"

_BY_CREDITS = "count DESC, performer NULLS FIRST"
_CREDITS = "SELECT performer, count(*) AS count FROM performers GROUP BY ALL"
_CREDITS_BY_GENRE = f"FROM ({GENRE_PERFORMERS}) WHERE genre IN (SELECT genre FROM ({GENRE_COUNTS}) WHERE reported)"

TOP_PERFORMERS = f"SELECT place, performer, count FROM {top(_CREDITS, _BY_CREDITS, 50)}"

TOP_PERFORMERS_BY_GENRE = f"""
SELECT genre, place, performer, count FROM {top(_CREDITS_BY_GENRE, _BY_CREDITS, 50, "genre")}"""

ALL_REPORTS = f"""
SELECT 'top_ngrams' AS report, NULL::VARCHAR AS genre, n, place, words AS item, count FROM ({TOP_NGRAMS})
UNION ALL SELECT 'top_ngrams_by_genre', genre, n, place, words, count FROM ({TOP_NGRAMS_BY_GENRE})
UNION ALL SELECT 'top_performers', NULL, 0, place, performer, count FROM ({TOP_PERFORMERS})
UNION ALL SELECT 'top_performers_by_genre', genre, 0, place, performer, count FROM ({TOP_PERFORMERS_BY_GENRE})"""

COMPOSER_PERFORMER_PAIRS = """
WITH credits AS (
    SELECT DISTINCT song_id, artist, performer FROM songs JOIN performers USING (song_id) WHERE performer IS NOT NULL
)
SELECT artist, performer, count(*) AS songs,
       count(*) / (SELECT count(*) FROM songs s WHERE s.artist = c.artist) AS composer_share,
       count(*) / (SELECT count(*) FROM credits o WHERE o.performer = c.performer) AS performer_share
FROM credits c WHERE artist IS NOT NULL GROUP BY artist, performer"""

_SHARED_SONGS = """
SELECT a.performer, b.performer AS partner, count(*) AS shared_songs,
       count(*) / (max(a.repertoire + b.repertoire) - count(*)) AS jaccard
FROM credits a JOIN credits b ON a.song_id = b.song_id AND a.performer <> b.performer GROUP BY ALL"""

PERFORMER_PARTNERS = f"""
WITH credits AS (
    SELECT *, count(*) OVER (PARTITION BY performer) AS repertoire FROM (SELECT DISTINCT * FROM performers)
)
SELECT performer, place, partner, shared_songs, jaccard
FROM {top(_SHARED_SONGS, "shared_songs DESC, partner", 10, "performer")}"""
