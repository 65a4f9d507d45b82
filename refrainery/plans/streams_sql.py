"""Expected results of the streaming jobs after processing all available input, expressed in DuckDB SQL."""

from refrainery.plans.catalog_sql import RECORD_CTES
from refrainery.plans.text_sql import (
    select_anchor_labels,
    ngrams,
    select_top_ngrams,
    words,
)

INGESTED_SONGS = f"""
WITH {RECORD_CTES}
SELECT song_id, file_id, name, artist, lyric, len(performers) AS performer_rows, len(genres) AS genre_rows
FROM delivery"""

DAILY_TOP_NGRAMS = f"""
WITH {RECORD_CTES} {select_top_ngrams("SELECT make_timestamp(epoch_us(written_at))::DATE AS day, lyric FROM records", "day")}"""

PERFORMER_COUNTS = f"""
WITH {RECORD_CTES}
SELECT performer, count(*) AS count, count(DISTINCT song_id) AS songs
FROM (SELECT song_id, unnest(performers) AS performer FROM delivery) GROUP BY performer"""

CRAWL_PROGRESS = """
SELECT date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour_start, kind, count(*) AS fetches,
       count(*) FILTER (failed) AS failures, count(DISTINCT url) FILTER (fetched_at = obtained_at) AS new_pages
FROM (
    SELECT *, min(fetched_at) FILTER (NOT failed) OVER (PARTITION BY kind, url) AS obtained_at
    FROM (SELECT DISTINCT fetch_id, kind, url, fetched_at, html IS NULL AS failed FROM fetched_pages)
) GROUP BY ALL"""

_TERMS = f"list_distinct(items || {ngrams('items', 2)}) AS terms"

ANCHOR_ALERTS = f"""
WITH {RECORD_CTES},
arrived AS (SELECT file_id, song_id, {_TERMS} FROM (SELECT *, {words("lyric")} AS items FROM records)),
watched AS (
    SELECT song_id, {_TERMS} FROM (SELECT *, {words("lyric")} AS items FROM songs)
    WHERE name IN {select_anchor_labels("song")} AND len(items) > 0
)
SELECT file_id, a.song_id, w.song_id AS seed_id,
       len(list_intersect(a.terms, w.terms)) / list_unique(a.terms || w.terms) AS jaccard
FROM arrived a, watched w WHERE jaccard >= 0.3"""
