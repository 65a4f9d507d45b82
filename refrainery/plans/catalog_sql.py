"""DuckDB SQL equivalents of the catalogue jobs."""

from refrainery.plans.text_sql import (
    UNICODE_SPACE,
    clean_text,
    ngrams,
    strip_text,
    words,
)


def build_record_ctes(line_separator: str = ".") -> str:
    """Build CTEs for deduplicated ``files``, valid ``records`` and the latest record per song (``delivery``)."""
    lyric_expr = clean_text(f"array_to_string(fields[5:], '{line_separator}')")
    return rf"""
files AS (
    SELECT *, try_cast(regexp_extract(path, '(^|/)([0-9]{{1,18}})(\.[^./]*)?$', 2) AS BIGINT) AS song_id,
           CASE WHEN body = '' THEN [] ELSE string_split(
               regexp_replace(regexp_replace(body, '\r\n?', chr(10), 'g'), '\n$', ''), chr(10)) END AS lines
    FROM (SELECT file_id, path, written_at, body, count(*) AS copies FROM record_files GROUP BY ALL)
),
records AS (
    SELECT song_id, file_id, written_at, nullif(fields[1], '') AS name, nullif(fields[2], '') AS artist,
           nullif({lyric_expr}, '') AS lyric,
           list_transform(string_split(fields[3], ','), lambda item: nullif(item, '')) AS performers,
           list_transform(string_split(fields[4], ','), lambda item: nullif(item, '')) AS genres
    FROM (SELECT *, list_transform(lines, lambda line: {strip_text("line")}) AS fields FROM files)
    WHERE song_id IS NOT NULL AND len(lines) >= 4
),
delivery AS (
    SELECT * FROM records QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY written_at DESC, file_id DESC) = 1
)"""


RECORD_CTES = build_record_ctes()

NORMALIZED_CORPUS = f"WITH {RECORD_CTES} SELECT song_id, name, artist, lyric, performers, genres FROM delivery"

RECORD_VERDICTS = f"""
WITH {RECORD_CTES}
SELECT file_id, path, song_id, len(lines)::INT AS line_count, copies,
       CASE WHEN song_id IS NULL THEN 'bad_name' WHEN body IS NULL THEN 'unreadable'
            WHEN len(lines) < 4 THEN 'too_short'
            WHEN file_id IN (SELECT file_id FROM delivery) THEN 'current' ELSE 'superseded' END AS verdict
FROM files"""

MERGED_SONGS = f"""
WITH {RECORD_CTES}
SELECT song_id, name, artist, lyric,
       CASE WHEN song_id IN (SELECT song_id FROM songs) THEN 'replaced' ELSE 'inserted' END AS action
FROM delivery
UNION ALL SELECT song_id, name, artist, lyric, 'kept' FROM songs ANTI JOIN delivery USING (song_id)"""

MERGED_CREDITS = f"""
WITH {RECORD_CTES}
SELECT kind, song_id, credit, count(*) AS copies FROM (
    SELECT 'performer' AS kind, song_id, unnest(performers) AS credit FROM delivery
    UNION ALL SELECT 'genre', song_id, unnest(genres) FROM delivery
    UNION ALL SELECT 'performer', song_id, performer FROM performers ANTI JOIN delivery USING (song_id)
    UNION ALL SELECT 'genre', song_id, genre FROM genres ANTI JOIN delivery USING (song_id)
) GROUP BY ALL"""

ROUND_TRIP_CATALOG = """
SELECT 'songs' AS source, song_id, nullif(name, '') AS name, nullif(artist, '') AS artist,
       nullif(lyric, '') AS lyric, NULL::VARCHAR AS credit FROM songs
UNION ALL SELECT 'performers', song_id, NULL, NULL, NULL, nullif(performer, '') FROM performers
UNION ALL SELECT 'genres', song_id, NULL, NULL, NULL, nullif(genre, '') FROM genres"""

EXPORTED_RECORDS = rf"""
SELECT song_id, song_id || '.txt' AS path,
       array_to_string(list_transform(fields[:4], lambda field: regexp_replace(field, '[\r\n]', ' ', 'g')), chr(10))
           || chr(10) || fields[5] || chr(10) AS body
FROM (
    SELECT song_id, list_transform([
        name, artist,
        (SELECT string_agg(DISTINCT performer, ',' ORDER BY performer) FROM performers p WHERE p.song_id = s.song_id),
        (SELECT string_agg(DISTINCT genre, ',' ORDER BY genre) FROM genres g WHERE g.song_id = s.song_id),
        lyric
    ], lambda field: coalesce(lower({strip_text("field")}), '')) AS fields FROM songs s
)"""

INTEGRITY_FINDINGS = "\nUNION ALL ".join(
    [
        f"""SELECT song_id, 'no_{field}' AS problem, 1::BIGINT AS row_count FROM songs
        WHERE coalesce({strip_text(field)}, '') = ''"""
        for field in ("name", "artist", "lyric")
    ]
    + [f"""SELECT song_id, 'no_{credit}', 1 FROM songs
        WHERE song_id NOT IN (SELECT song_id FROM {credit}s WHERE {strip_text(credit)} <> '')
        UNION ALL SELECT song_id, 'repeated_{credit}', count(*) - count(DISTINCT [{credit}]) AS surplus FROM {credit}s
        GROUP BY song_id HAVING surplus > 0
        UNION ALL SELECT song_id, 'orphan_{credit}', count(*) FROM {credit}s ANTI JOIN songs USING (song_id)
        GROUP BY song_id""" for credit in ("performer", "genre")]
)

_TITLE_WITHOUT_REMIX_SUFFIX = rf"regexp_replace(regexp_replace({strip_text('lower(name)')}, '- remix$', ''), '\(remix\)$', '')"

TITLE_VERSIONS = f"""
SELECT {strip_text(_TITLE_WITHOUT_REMIX_SUFFIX)} AS title, count(DISTINCT song_id) AS songs, min(song_id) AS first_song_id,
       count(DISTINCT artist) AS composers, count(DISTINCT performer) AS performers
FROM songs LEFT JOIN performers USING (song_id)
GROUP BY title HAVING title <> '' AND count(DISTINCT song_id) > 1"""

CREDIT_SPELLINGS = f"""
SELECT kind, nfc_normalize(trim(regexp_replace(lower(spelling), '{UNICODE_SPACE}+', ' ', 'g'), ' ')) AS name,
       list_sort(list(DISTINCT spelling)) AS spellings, count(*) AS credits, count(DISTINCT song_id) AS songs
FROM (
    SELECT 'composer' AS kind, song_id, artist AS spelling FROM songs
    UNION ALL SELECT 'performer', song_id, performer FROM performers
    UNION ALL SELECT 'genre', song_id, genre FROM genres
) WHERE name <> '' GROUP BY kind, name"""

MERGED_ENTRIES = f"""
WITH RECURSIVE entries AS MATERIALIZED (
    SELECT song_id, artist, title, list_distinct(items || {ngrams("items", 2)}) AS terms
    FROM (SELECT *, {strip_text(_TITLE_WITHOUT_REMIX_SUFFIX)} AS title, {words("lyric")} AS items FROM songs)
    WHERE title <> '' AND len(items) > 0
),
matches AS MATERIALIZED (
    SELECT a.song_id AS near, b.song_id AS far FROM entries a JOIN entries b USING (title, artist)
    WHERE 5 * len(list_intersect(a.terms, b.terms)) >= 4 * len(list_distinct(a.terms || b.terms))
),
reached(song_id, near) AS (
    SELECT song_id, song_id FROM songs UNION SELECT song_id, far FROM reached JOIN matches USING (near)
),
kept AS (SELECT song_id, min(near) AS kept_id FROM reached GROUP BY song_id),
pooled AS (
    SELECT kept_id AS song_id, list_sort(list(DISTINCT kept.song_id)) AS member_ids,
           list_sort(list_distinct(list(performer))) AS performers, list_sort(list_distinct(list(genre))) AS genres
    FROM kept LEFT JOIN performers USING (song_id) LEFT JOIN genres USING (song_id) GROUP BY kept_id
)
FROM songs JOIN pooled USING (song_id)"""
