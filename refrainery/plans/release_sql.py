"""Expected result of a release, expressed in DuckDB SQL by wrapping each job's query in CTEs for its input tables."""

from refrainery.plans import catalog_sql, graph_sql, reports_sql, similarity_sql
from refrainery.plans.text_sql import select_anchor_labels, words

_CLEANED_CATALOG_CTES = f"""
songs AS (SELECT song_id, array_to_string({words("lyric")}, ' ') AS lyric FROM merged_songs),
performers AS (FROM merged_performers WHERE performer IS NOT NULL),
genres AS (FROM merged_genres)"""
# Use the song ID as the name so that songs with the same title don't share composers and performers.
_ID_AS_NAME_CTES = """
songs AS (SELECT song_id, song_id::VARCHAR AS name, artist FROM merged_songs),
performers AS (FROM merged_performers),
anchors AS (FROM anchors_by_id)"""
_MERGED_SONGS_CTE = "songs AS (FROM merged_songs)"


def _wrap_with_ctes(ctes: str, query: str) -> str:
    return f"(WITH {ctes} SELECT * FROM ({query}))"


def _build_upsert_query(table: str, source_columns: str) -> str:
    return f"SELECT song_id, {source_columns} FROM delivery UNION ALL FROM {table} ANTI JOIN delivery USING (song_id)"


RELEASED_ROWS = f"""
WITH {catalog_sql.build_record_ctes(line_separator=" ")},
merged_songs AS MATERIALIZED ({_build_upsert_query("songs", "name, artist, lyric")}),
merged_performers AS MATERIALIZED ({_build_upsert_query("performers", "unnest(performers) AS performer")}),
merged_genres AS MATERIALIZED ({_build_upsert_query("genres", "unnest(genres) AS genre")}),
anchors_by_id AS (
    SELECT kind, label FROM anchors WHERE kind = 'composer'
    UNION ALL SELECT 'song', song_id::VARCHAR FROM merged_songs WHERE name IN {select_anchor_labels("song")}
)
SELECT 'top_ngrams' AS report, NULL::VARCHAR AS genre, n, NULL::BIGINT AS song_id, words AS item, count,
       NULL::DOUBLE AS score
FROM {_wrap_with_ctes(_CLEANED_CATALOG_CTES, reports_sql.TOP_NGRAMS)}
UNION ALL SELECT 'top_ngrams_by_genre', genre, n, NULL, words, count, NULL
FROM {_wrap_with_ctes(_CLEANED_CATALOG_CTES, reports_sql.TOP_NGRAMS_BY_GENRE)}
UNION ALL SELECT 'top_performers', NULL, NULL, NULL, performer, count, NULL
FROM {_wrap_with_ctes(_CLEANED_CATALOG_CTES, reports_sql.TOP_PERFORMERS)}
UNION ALL SELECT 'top_performers_by_genre', genre, NULL, NULL, performer, count, NULL
FROM {_wrap_with_ctes(_CLEANED_CATALOG_CTES, reports_sql.TOP_PERFORMERS_BY_GENRE)}
UNION ALL SELECT 'similar_songs', NULL, NULL, song_id, name, NULL, jaccard
FROM {_wrap_with_ctes(_MERGED_SONGS_CTE, similarity_sql.SIMILAR_SONGS)}
UNION ALL SELECT 'similar_composers', NULL, NULL, NULL, artist, NULL, mean_jaccard
FROM {_wrap_with_ctes(_MERGED_SONGS_CTE, similarity_sql.SIMILAR_COMPOSERS)}
UNION ALL SELECT 'rank_composers', NULL, NULL, NULL, label, NULL, rank
FROM {_wrap_with_ctes(_ID_AS_NAME_CTES, graph_sql.COMPOSER_RANKS)}
UNION ALL SELECT 'related_composers', NULL, NULL, NULL, label, NULL, rank
FROM {_wrap_with_ctes(_ID_AS_NAME_CTES, graph_sql.RELATED_COMPOSERS)}
UNION ALL SELECT 'related_songs', NULL, NULL, song_id, name, NULL, rank
FROM {_wrap_with_ctes(_ID_AS_NAME_CTES, graph_sql.RELATED_SONGS)} JOIN merged_songs USING (song_id)"""
