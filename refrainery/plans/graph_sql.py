"""The results of the graph jobs, stated in DuckDB SQL on the plain, unfolded edge list."""

from refrainery.plans.reports_sql import GENRE_COUNTS
from refrainery.plans.similarity_sql import SIMILAR_SONGS
from refrainery.plans.text_sql import anchors, top

_PEOPLE = """
    SELECT song_id, 2 AS position, 'composer' AS kind, artist AS label FROM songs
    UNION ALL SELECT song_id, 3, 'performer', performer FROM performers"""
_PEOPLE_AND_GENRES = (
    f"{_PEOPLE} UNION ALL SELECT song_id, 4, 'genre', genre FROM genres"
)
_SONGS = "SELECT song_id, name FROM songs"
_CREDITED_SONGS = f"{_SONGS} UNION SELECT song_id, 'Missing Node' FROM performers ANTI JOIN songs USING (song_id)"


def _graph(credits: str = _PEOPLE, songs: str = _SONGS, link_by: str = "name") -> str:
    return f"""
    WITH RECURSIVE credits AS ({credits}), titles AS (FROM ({songs})),
    vertices AS MATERIALIZED (
        SELECT row_number() OVER (ORDER BY position, song_id, label NULLS FIRST) AS id, kind, label, song_id FROM (
            SELECT 1 AS position, 'song' AS kind, name AS label, song_id FROM titles
            UNION ALL SELECT DISTINCT position, kind, label, NULL FROM credits
        )
    ),
    links AS (
        SELECT DISTINCT song.id AS song, person.id AS person
        FROM vertices song JOIN titles own USING (song_id) JOIN titles twin ON twin.{link_by} = own.{link_by}
        JOIN credits ON credits.song_id = twin.song_id
        JOIN vertices person ON person.kind = credits.kind AND person.label = credits.label
    ),
    edges AS MATERIALIZED (
        SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share
        FROM (SELECT song AS src, person AS dst FROM links UNION ALL SELECT person, song FROM links)
    ),
    degrees AS (SELECT id, count(src) AS out_degree FROM vertices LEFT JOIN edges ON src = id GROUP BY id)"""


def _anchored(kind: str) -> str:
    return f"SELECT id FROM vertices WHERE kind = '{kind}' AND label IN {anchors(kind)}"


def _ranks(start: str, tolerance: float, total: str) -> str:
    """``ranks`` from passing on increments above ``tolerance``, scaled to sum to ``total``."""
    return f""",
    increments(id, amount) AS (
        ({start}) UNION ALL
        SELECT dst, 0.85 * sum(amount * share) FROM increments JOIN edges ON src = id
        WHERE amount > {tolerance} GROUP BY dst
    ),
    ranks AS (
        SELECT id, coalesce(sum(amount), 0) * {total} / (SELECT sum(amount) FROM increments) AS rank
        FROM vertices LEFT JOIN increments USING (id) WHERE EXISTS (FROM increments) GROUP BY id
    )"""


def _personalized(kind: str) -> str:
    return _ranks(
        f"SELECT id, 1::DOUBLE FROM ({_anchored(kind)}) ORDER BY id LIMIT 1",
        0.0001,
        "1",
    )


def _power(sources: str, tolerance: float) -> str:
    """``ranks`` by power iteration with restarts at ``sources``."""
    return f""",
    restarts AS MATERIALIZED (SELECT id, 0.15::DOUBLE / count(*) OVER () AS restart FROM ({sources})),
    steps(id, rank, change) AS (
        SELECT id, 1 / count(*) OVER (), 'infinity'::DOUBLE FROM vertices WHERE EXISTS (FROM restarts)
        UNION ALL
        SELECT id, updated, max(abs(updated - rank)) OVER () FROM (
            SELECT id, rank, 0.85 * coalesce(received, 0) + coalesce(restart, 0) AS updated
            FROM steps LEFT JOIN restarts USING (id) LEFT JOIN (
                SELECT dst AS id, sum(rank * share) AS received FROM steps JOIN edges ON src = steps.id GROUP BY dst
            ) USING (id)
            WHERE change > {tolerance}
        )
    ),
    ranks AS (SELECT id, rank FROM steps WHERE change <= {tolerance})"""


def _walks(sources: str, steps: int) -> str:
    """``ranks`` per walk after a fixed number of steps, with restarts at ``sources`` (walk, id)."""
    return f""",
    starts AS MATERIALIZED (SELECT walk, id, 1 / count(*) OVER (PARTITION BY walk) AS mass FROM ({sources})),
    steps(step, walk, id, rank) AS (
        SELECT 0, walk, id, mass FROM starts
        UNION ALL
        SELECT step + 1, walk, id, sum(amount) FROM (
            SELECT step, walk, dst AS id, 0.85 * rank * share AS amount FROM steps JOIN edges ON src = steps.id
            UNION ALL SELECT step, walk, id, 0.15 * mass FROM starts, (SELECT DISTINCT step FROM steps)
        ) WHERE step < {steps} GROUP BY step, walk, id
    ),
    ranks AS (SELECT walk, id, rank FROM steps WHERE step = {steps})"""


_GLOBAL = _ranks(
    "SELECT id, 0.15::DOUBLE FROM vertices", 0.001, "(SELECT count(*) FROM vertices)"
)
_RANKED = "vertices JOIN ranks USING (id)"
_RANKED_COMPOSERS = f"FROM {_RANKED} WHERE kind = 'composer'"
_BY_RANK = "round(rank, 12) DESC, id"

VERTICES = f"{_graph()} SELECT id, kind, label, song_id FROM vertices"

EDGES = f"{_graph()} SELECT src, dst, 1::DOUBLE AS weight FROM edges"

TRANSITION_WEIGHTS = f"{_graph()} SELECT src, dst, share AS weight FROM edges"

DEGREES = f"{_graph()} SELECT id, kind, label, out_degree FROM vertices JOIN degrees USING (id)"

SUMMARY = f"""
SELECT kind, count(*) AS vertices, min(id) AS min_id, max(id) AS max_id, count(*) FILTER (out_degree = 0) AS isolated,
       sum(out_degree)::BIGINT AS edges, max(out_degree) AS max_degree
FROM ({DEGREES}) GROUP BY kind"""

NEIGHBOR_SUMS = f"""
{_graph()} SELECT id, kind, label, sum(share) AS msg_sum FROM vertices JOIN edges ON dst = id GROUP BY ALL"""

COMPOSER_RANKS = f"{_graph()}{_GLOBAL} SELECT id, label, rank {_RANKED_COMPOSERS}"

RELATED_COMPOSERS = (
    f"{_graph()}{_personalized('composer')} SELECT id, label, rank {_RANKED_COMPOSERS}"
)

RELATED_SONGS = f"{_graph()}{_personalized('song')} SELECT id, song_id, label, rank FROM {_RANKED} WHERE kind = 'song'"

GENRE_GRAPH_RANKS = f"""
{_graph(_PEOPLE_AND_GENRES)}{_GLOBAL} SELECT id, kind, label, out_degree, rank FROM {_RANKED} JOIN degrees USING (id)"""

CREDIT_GRAPH_RANKS = f"""
{_graph(songs=_CREDITED_SONGS, link_by="song_id")}{_GLOBAL} SELECT kind, song_id, label, rank FROM {_RANKED}"""

POWER_RANKS = f"{_graph()}{_power('FROM vertices', 0.0001)} SELECT id, kind, label, rank FROM {_RANKED}"

SEED_SET_RANKS = f"""
{_graph()}{_power(_anchored("composer"), 0.001)}
SELECT place, id, label, rank FROM {top(_RANKED_COMPOSERS, _BY_RANK, 10)}"""

_MEAN_RANKS = """
SELECT id, label, coalesce(sum(part), 0) / (SELECT count(*) FROM starts) AS rank
FROM vertices LEFT JOIN (SELECT id, rank / sum(rank) OVER (PARTITION BY walk) AS part FROM ranks) USING (id)
WHERE kind = 'composer' AND EXISTS (FROM starts) GROUP BY id, label"""

MEAN_PERSONALIZED_RANKS = f"""
{_graph()}{_walks(f"SELECT id AS walk, id FROM ({_anchored('composer')})", 5)}
SELECT place, id, label, rank AS mean_rank FROM {top(_MEAN_RANKS, _BY_RANK, 10)}"""

_GENRE_SONGS = f"""
SELECT DISTINCT genre AS walk, id FROM vertices JOIN genres USING (song_id)
WHERE genre IN (SELECT genre FROM ({GENRE_COUNTS}) WHERE reported)"""

COMPOSER_RANKS_BY_GENRE = f"""
{_graph()}{_walks(_GENRE_SONGS, 20)}
SELECT walk AS genre, place, id, label, rank FROM {top(_RANKED_COMPOSERS, _BY_RANK, 50, "walk")}"""

COMPONENTS = f"""
{_graph()},
smallest(id, component) USING KEY (id) AS (
    SELECT id, id FROM vertices
    UNION ALL
    SELECT dst, min(sender.component) FROM smallest sender JOIN edges ON src = sender.id
    JOIN recurring.smallest known ON known.id = dst WHERE sender.component < known.component GROUP BY dst
)
SELECT id, kind, label, component, count(*) OVER (PARTITION BY component) AS component_size
FROM vertices JOIN smallest USING (id)"""

DISTANCES = f"""
{_graph()},
reached(id, hops, source_id) USING KEY (id) AS (
    SELECT id, 0, id FROM ({_anchored("composer")})
    UNION ALL
    SELECT dst, min(hops) + 1, min(source_id) FROM reached JOIN edges ON src = id
    WHERE dst NOT IN (SELECT id FROM recurring.reached) GROUP BY dst
)
SELECT id, kind, label, hops, source_id FROM vertices LEFT JOIN reached USING (id)"""

PROPAGATED_GENRES = f"""
{_graph()},
tagged AS MATERIALIZED (
    SELECT id, genre, 1 / count(*) OVER (PARTITION BY id) AS weight
    FROM vertices JOIN (SELECT DISTINCT * FROM genres WHERE genre IS NOT NULL) USING (song_id)
),
steps(step, id, genre, weight) AS (
    SELECT 0, * FROM tagged
    UNION ALL
    SELECT step + 1, id, genre, sum(weight) FROM (
        SELECT step, src AS id, genre, weight * share AS weight FROM steps JOIN edges ON dst = steps.id
        WHERE src NOT IN (SELECT id FROM tagged)
        UNION ALL SELECT step, id, genre, weight FROM tagged, (SELECT DISTINCT step FROM steps)
    ) WHERE step < 6 GROUP BY step, id, genre
)
SELECT song_id, genre, coalesce(weight, 0) AS weight
FROM vertices LEFT JOIN {top("FROM steps WHERE step = 6", "round(weight, 9) DESC, genre", 1, "id")} USING (id)
WHERE kind = 'song' AND id NOT IN (SELECT id FROM tagged)"""

_BLENDED = f"""
SELECT *, (coalesce(lyric_score / nullif(max(lyric_score) OVER (), 0), 0)
           + coalesce(graph_score / nullif(max(graph_score) OVER (), 0), 0)) / 2 AS score
FROM (
    SELECT song_id, songs.name, coalesce(jaccard, 0) AS lyric_score, coalesce(rank, 0) AS graph_score
    FROM songs LEFT JOIN ({SIMILAR_SONGS}) USING (song_id) LEFT JOIN ({RELATED_SONGS}) USING (song_id)
    WHERE songs.name IS NOT NULL AND songs.name NOT IN {anchors("song")}
) QUALIFY score > 0"""

HYBRID_RECOMMENDATIONS = f"""
SELECT place, song_id, name, lyric_score, graph_score, score
FROM {top(_BLENDED, "round(score, 9) DESC, song_id", 50)}"""
