"""The results of the wording jobs, stated in DuckDB SQL."""

from refrainery.plans.catalog_sql import MERGED_SONGS
from refrainery.plans.text_sql import STOP_TERMS, ngrams, runs, tokens, top, words

_WORDS = f"""
worded AS (SELECT song_id, {words("lyric")} AS items FROM songs WHERE len(items) > 0),
uses AS (SELECT song_id, unnest(items) AS word FROM worded),
content AS (SELECT * FROM uses WHERE word NOT IN ({STOP_TERMS})),
tags AS (SELECT DISTINCT song_id, genre FROM genres SEMI JOIN songs USING (song_id) WHERE genre IS NOT NULL)"""

_UNLISTED = "lambda item: NOT list_contains(terms, item)"

LYRIC_TOKENS = f"""
SELECT song_id, tokens, unigrams, list_filter({ngrams("unigrams", 2)}, {_UNLISTED}) AS bigrams,
       list_filter({ngrams("unigrams", 3)}, {_UNLISTED}) AS trigrams
FROM (
    SELECT song_id, terms, {tokens("lyric")} AS tokens, list_filter(tokens, {_UNLISTED}) AS unigrams
    FROM songs, (SELECT coalesce(list(term), []) AS terms FROM ({STOP_TERMS}))
)"""

NGRAM_COUNTS = f"""
SELECT n, words, count(*) AS count, count(DISTINCT song_id) AS songs
FROM {runs("SELECT song_id, lyric FROM songs")} GROUP BY ALL"""

_OLD_AND_NEW = f"SELECT true AS is_old, lyric FROM songs UNION ALL SELECT false, lyric FROM ({MERGED_SONGS})"

CHANGED_NGRAM_COUNTS = f"""
SELECT n, words, count(*) FILTER (is_old) AS old_count, count(*) FILTER (NOT is_old) AS new_count
FROM {runs(_OLD_AND_NEW)} GROUP BY n, words HAVING old_count <> new_count"""

_WORDS_BY_GENRE = """
SELECT genre, word, count(*) AS count, count(*) / (SELECT count(*) FROM content o WHERE o.word = c.word) AS part
FROM content c JOIN tags USING (song_id) GROUP BY genre, word HAVING count(DISTINCT song_id) >= 5"""

DISTINCTIVE_WORDS = f"""
WITH {_WORDS}
SELECT genre, place, word, count, part * (SELECT count(*) FROM content) / total AS lift
FROM {top(_WORDS_BY_GENRE, "part DESC, count DESC, word", 50, "genre")}
JOIN (SELECT genre, count(*) AS total FROM content JOIN tags USING (song_id) GROUP BY genre) USING (genre)"""

COMPOUND_WORDS = f"""
WITH {_WORDS},
pairs AS (SELECT song_id, unnest(items[:-2]) AS first_word, unnest(items[2:]) AS second_word FROM worded),
shares AS (SELECT word, count(*) / (SELECT count(*) FROM uses) AS share FROM uses GROUP BY word)
SELECT first_word, second_word, count(*) AS count, count(DISTINCT song_id) AS songs,
       ln(count(*) / (SELECT count(*) FROM pairs) / max(a.share * b.share)) AS pmi
FROM pairs JOIN shares a ON a.word = first_word JOIN shares b ON b.word = second_word
GROUP BY first_word, second_word HAVING count(DISTINCT song_id) >= 5 AND pmi >= 3"""

_WORD_SCORES = """
SELECT song_id, word, count(*) * max(ln(((SELECT count(DISTINCT song_id) FROM content) + 1) / (holders + 1))) AS score
FROM content JOIN (SELECT word, count(DISTINCT song_id) AS holders FROM content GROUP BY word) USING (word)
GROUP BY song_id, word"""

SONG_KEYWORDS = f"""
WITH {_WORDS} SELECT song_id, place, word, score FROM {top(_WORD_SCORES, "round(score, 9) DESC, word", 5, "song_id")}"""

STOPWORD_CANDIDATES = f"""
WITH {_WORDS}
SELECT word, count(DISTINCT song_id) AS songs, count(DISTINCT song_id) / (SELECT count(*) FROM worded) AS share,
       word IN ({STOP_TERMS}) AS listed
FROM uses GROUP BY word HAVING 5 * count(DISTINCT song_id) >= (SELECT count(*) FROM worded)"""

GENRE_PROFILES = f"""
WITH {_WORDS}
SELECT genre, count(*) AS songs, sum(len(items))::BIGINT AS words,
       len(list_distinct(flatten(list(items)))) AS distinct_words, median(len(items))::DOUBLE AS median_words,
       avg(1 - list_unique({ngrams("items", 3)}) / (len(items) - 2)) FILTER (len(items) >= 3) AS mean_repetition
FROM worded JOIN tags USING (song_id) GROUP BY genre"""

GENRE_SIMILARITY = f"""
WITH {_WORDS},
vectors AS (SELECT genre, word, count(*) AS count FROM content JOIN tags USING (song_id) GROUP BY ALL),
norms AS (SELECT genre, sqrt(sum(count * count)) AS norm FROM vectors GROUP BY genre)
SELECT a.genre AS genre_a, b.genre AS genre_b,
       (SELECT count(*) FROM tags x JOIN tags y USING (song_id)
        WHERE x.genre = a.genre AND y.genre = b.genre) AS shared_songs,
       (SELECT coalesce(sum(x.count * y.count), 0) FROM vectors x JOIN vectors y USING (word)
        WHERE x.genre = a.genre AND y.genre = b.genre) / (a.norm * b.norm) AS cosine
FROM norms a JOIN norms b ON a.genre < b.genre"""

PHRASE_HITS = f"""
WITH {_WORDS}
SELECT anchor_id, song_id, count(*) AS hits, min(start) AS first_pos FROM (
    SELECT anchor_id, song_id, pos - phrase_pos AS start
    FROM (SELECT song_id, unnest(items) AS word, generate_subscripts(items, 1) AS pos FROM worded)
    JOIN (
        SELECT anchor_id, len(phrase) AS size, unnest(phrase) AS word, generate_subscripts(phrase, 1) AS phrase_pos
        FROM (SELECT anchor_id, {words("label")} AS phrase FROM anchors WHERE kind = 'phrase')
    ) USING (word)
    GROUP BY anchor_id, song_id, start, size HAVING count(*) = size
) GROUP BY anchor_id, song_id"""
