"""Expected results of the similarity jobs, expressed in DuckDB SQL."""

from refrainery.plans.catalog_sql import NORMALIZED_CORPUS
from refrainery.plans.text_sql import select_anchor_labels, ngrams, tokens


def _select_terms(source_table: str) -> str:
    return f"""
    SELECT song_id, n, unnest({ngrams("items", "n")}) AS term
    FROM (SELECT song_id, {tokens("lyric")} AS items FROM {source_table}), (VALUES (1), (2)) sizes(n)"""


def _build_minhash_ctes(source_table: str = "songs") -> str:
    """Build CTEs for the terms, features and MinHash values of ``source_table``, using the vocabulary of ``songs``."""
    return f"""
    vocabulary AS (
        SELECT n, term, count(*) AS count, row_number() OVER (PARTITION BY n ORDER BY count(*) DESC, term) - 1 AS idx
        FROM ({_select_terms("songs")}) GROUP BY n, term QUALIFY idx < 262144
    ),
    terms AS ({_select_terms(source_table)}),
    features AS (
        SELECT song_id, idx + (n - 1) * (SELECT count(*) FROM vocabulary WHERE n = 1) AS feature, count(*) AS count
        FROM terms JOIN vocabulary USING (n, term) GROUP BY song_id, feature
    ),
    hashed AS MATERIALIZED (
        FROM (SELECT song_id, list(feature::INT) AS indices FROM features GROUP BY song_id), hash_family
    ),
    minima AS MATERIALIZED (
        SELECT song_id, hash_id,
               list_min(list_transform(indices, lambda x: (a * x + b) % 2038074743 % 1000000000))::INT AS hash
        FROM hashed
    )"""


def _build_jaccard_query(table: str, item_expr: str) -> str:
    """Build a query for the Jaccard similarity of each ``others`` and ``seeds`` song pair, as sets of ``item_expr``."""
    return f"""
    WITH members AS (SELECT DISTINCT song_id, {item_expr} AS item FROM {table}),
    sizes AS (SELECT song_id, count(*) AS size FROM members GROUP BY song_id),
    shared AS (
        SELECT a.song_id, b.song_id AS seed_id, count(*) AS shared
        FROM members a JOIN (FROM members SEMI JOIN seeds USING (song_id)) b USING (item) GROUP BY ALL
    )
    SELECT a.song_id, b.song_id AS seed_id, coalesce(shared, 0) AS shared,
           coalesce(shared / (a.size + b.size - shared), 0) AS score
    FROM (FROM sizes SEMI JOIN others USING (song_id)) a CROSS JOIN (FROM sizes SEMI JOIN seeds USING (song_id)) b
    LEFT JOIN shared s ON s.song_id = a.song_id AND s.seed_id = b.song_id"""


def _build_score_ctes(seed_predicate: str, candidate_predicate: str = "true") -> str:
    return f"""{_build_minhash_ctes()},
    seeds AS (SELECT song_id FROM songs WHERE {seed_predicate}),
    others AS (SELECT song_id FROM songs ANTI JOIN seeds USING (song_id) WHERE {candidate_predicate}),
    pairs AS ({_build_jaccard_query("minima", "hash")}),
    scores AS (SELECT song_id, avg(score) AS jaccard FROM pairs GROUP BY song_id)"""


_TITLE_SCORE_CTES = _build_score_ctes(
    f"name IN {select_anchor_labels('song')}", "name IS NOT NULL"
)

VOCABULARY = f"WITH {_build_minhash_ctes()} SELECT n, term, count, idx FROM vocabulary"

COUNT_VECTORS = (
    f"WITH {_build_minhash_ctes()} SELECT song_id, feature, count FROM features"
)

SONG_FEATURES = f"""
WITH {_build_minhash_ctes()}
SELECT song_id, list(feature ORDER BY feature) AS indices, list(count ORDER BY feature) AS counts
FROM features GROUP BY song_id"""

SIGNATURES = f"WITH {_build_minhash_ctes()} SELECT song_id, list(hash ORDER BY hash_id) AS hashes FROM minima GROUP BY song_id"

RECORD_SIGNATURES = f"""
WITH delivered AS ({NORMALIZED_CORPUS}), {_build_minhash_ctes("delivered")}
SELECT song_id, coalesce(known, 0) AS known_terms, coalesce(total, 0) - coalesce(known, 0) AS unknown_terms, hashes
FROM delivered
LEFT JOIN (SELECT song_id, count(DISTINCT term) AS total FROM terms GROUP BY song_id) USING (song_id)
LEFT JOIN (SELECT song_id, count(*) AS known FROM features GROUP BY song_id) USING (song_id)
LEFT JOIN (SELECT song_id, list(hash ORDER BY hash_id) AS hashes FROM minima GROUP BY song_id) USING (song_id)"""

SIMILAR_SONGS = f"WITH {_TITLE_SCORE_CTES} SELECT song_id, name, artist, jaccard FROM scores JOIN songs USING (song_id)"

SIMILAR_COMPOSERS = f"""
WITH {_build_score_ctes(f"artist IN {select_anchor_labels('composer')}", "artist IS NOT NULL")}
SELECT artist, avg(jaccard) AS mean_jaccard FROM scores JOIN songs USING (song_id) GROUP BY artist"""

SIMILAR_PERFORMERS = f"""
WITH {_build_score_ctes(f"song_id IN (SELECT song_id FROM performers WHERE performer IN {select_anchor_labels('performer')})")}
SELECT performer, count(*) AS songs, avg(jaccard) AS mean_jaccard
FROM scores JOIN (SELECT DISTINCT * FROM performers WHERE performer IS NOT NULL) USING (song_id) GROUP BY performer"""

ANCHOR_PAIR_SCORES = f"""
WITH {_TITLE_SCORE_CTES}
SELECT song_id, seed_id, pairs.score AS set_score,
       positions.shared / (SELECT count(*) FROM hash_family) AS positional_score, exact.score AS exact_jaccard
FROM pairs
JOIN ({_build_jaccard_query("minima", "(hash_id, hash)")}) positions USING (song_id, seed_id)
JOIN ({_build_jaccard_query("features", "feature")}) exact USING (song_id, seed_id)"""
