"""The text rules as DuckDB SQL, from which the other ``*_sql`` modules build their statements."""

UNICODE_SPACE = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
PUNCTUATION = "[[:punct:]]"
STOP_TERMS = "SELECT lower(term) AS term FROM stopwords"


def stripped(text: str, characters: str = UNICODE_SPACE) -> str:
    return f"regexp_replace({text}, '^{characters}+|{characters}+$', '', 'g')"


def cleaned(text: str) -> str:
    pieces = f"list_filter(string_split_regex({text}, '{UNICODE_SPACE}'), lambda piece: piece <> '')"
    return f"array_to_string(list_transform({pieces}, lambda word: {stripped('word', PUNCTUATION)}), ' ')"


def tokens(text: str) -> str:
    spaced = rf"rtrim(regexp_replace(lower({text}), '[\t-\r]', ' ', 'g'), ' ')"
    return f"coalesce(string_split(nullif({spaced}, ''), ' '), [])"


def words(text: str) -> str:
    return f"list_filter({tokens(text)}, lambda token: token <> '')"


def ngrams(items: str, n: int | str) -> str:
    """The runs of ``n`` items of a list, for ``n`` up to 3."""
    windows = f"list_zip({items}, {items}[2:], {items}[3:])[:greatest(len({items}) - {n} + 1, 0)]"
    run = f"concat_ws(' ', w[1], if({n} > 1, w[2], NULL), if({n} > 2, w[3], NULL))"
    return f"list_transform({windows}, lambda w: {run})"


def runs(source: str, stop_terms: str = STOP_TERMS) -> str:
    """One row per run of the ``lyric`` in ``source``: its other columns, ``n`` and ``words``."""
    return f"""(
        SELECT * FROM (
            SELECT * EXCLUDE (kept), unnest({ngrams("kept", "n")}) AS words
            FROM (
                SELECT * EXCLUDE (lyric, terms),
                       list_filter({tokens("lyric")}, lambda token: NOT list_contains(terms, token)) AS kept
                FROM ({source}), (SELECT coalesce(list(term), []) AS terms FROM ({stop_terms}))
            ), (VALUES (1), (2), (3)) sizes(n)
        ) WHERE words NOT IN ({stop_terms})
    )"""


def top(source: str, order: str, k: int, by: str = "") -> str:
    """The first ``k`` rows of each group, with their ``place``."""
    partition = f"PARTITION BY {by}" if by else ""
    place = f"row_number() OVER ({partition} ORDER BY {order})::INT"
    return f"(SELECT *, {place} AS place FROM ({source}) QUALIFY place <= {k})"


def top_runs(source: str, by: str = "", stop_terms: str = STOP_TERMS) -> str:
    group = f"{by}, n" if by else "n"
    counts = f"SELECT {group}, words, count(*) AS count FROM {runs(source, stop_terms)} GROUP BY ALL"
    return f"SELECT {group}, place, words, count FROM {top(counts, 'count DESC, words', 50, group)}"


def anchors(kind: str) -> str:
    return f"(SELECT label FROM anchors WHERE kind = '{kind}')"
