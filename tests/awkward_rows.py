"""Synthetic edge-case rows: blank values, duplicates, unusual whitespace and deliberately malformed data."""

from datetime import UTC, datetime

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
ACUTE = "\N{COMBINING ACUTE ACCENT}"
NOTE = "\N{MUSICAL NOTE}"
LAST_BMP_LETTER = "\N{FULLWIDTH LATIN SMALL LETTER Z}"
LARGE_ID = 7_000_000_000_000


def at(day, hour=0, minute=0):
    return datetime(2024, 3, day, hour, minute, tzinfo=UTC)


EDGE_CASE_ROWS = {
    "songs": [
        (-5, "moon", "ann", "La la la  love you \t"),
        (LARGE_ID + 1, "moon", "bob", " leading space\r\nand\x0bbreaks\x0c"),
        (
            LARGE_ID + 2,
            " Moon (Remix) ",
            "ann",
            f'say "hi", \\ back{NBSP}slash {NOTE} {LAST_BMP_LETTER}',
        ),
        (LARGE_ID + 3, "Moon (Remix) - Remix", None, ""),
        (LARGE_ID + 4, "moon (remix) - remix", "", "   "),
        (LARGE_ID + 5, None, "only nameless songs", "one"),
        (LARGE_ID + 6, None, None, None),
        (LARGE_ID + 7, "", f"e{ACUTE}", NBSP),
        (LARGE_ID + 8, "nobody's", None, "la la la la"),
        (LARGE_ID + 9, "nobody's", None, "LA LA LA LA"),
        (LARGE_ID + 10, "two\nlines\r", WIDE_SPACE, "it's ${user.name} 100%"),
    ],
    "performers": [
        (-5, "ann"),
        (-5, "ann"),
        (-5, " ann"),
        (LARGE_ID + 1, None),
        (LARGE_ID + 1, None),
        (LARGE_ID + 2, ""),
        (LARGE_ID + 2, NOTE),
        (LARGE_ID + 2, LAST_BMP_LETTER),
        (LARGE_ID + 5, "sings a nameless song"),
        (LARGE_ID + 7, NBSP),
        (LARGE_ID + 99, "sings an unknown song"),
        (LARGE_ID + 98, None),
    ],
    "genres": [
        (-5, "a/b=c"),
        (-5, "a/b=c"),
        (LARGE_ID + 1, ""),
        (LARGE_ID + 2, "very long " * 40),
        (LARGE_ID + 3, "wordless"),
        (LARGE_ID + 5, ".."),
        (LARGE_ID + 6, "a/b=c"),
        (LARGE_ID + 6, ".."),
        (LARGE_ID + 8, None),
        (LARGE_ID + 99, "orphan"),
    ],
    "record_files": [
        (LARGE_ID + 1, "data/0900001.txt", at(2), "t\nc\np1, p2\n\none two\nthree!\n"),
        (LARGE_ID + 1, "data/0900001.txt", at(2), "t\nc\np1, p2\n\none two\nthree!\n"),
        (LARGE_ID + 2, "900001.bak", at(1, 23, 59), "older\nc\np3\ng\nold words"),
        (LARGE_ID + 3, "data/900001.txt", at(3), "newer but cut\nc\np\n"),
        (
            LARGE_ID + 4,
            "a.b/900002",
            at(3),
            f"{WIDE_SPACE}T{NBSP}\r\n\r\na,a,\rg\r... hey, --- (go)!\r\n\r\n?",
        ),
        (LARGE_ID + 5, "data/900003.txt", at(3), "first\nc\np\ng"),
        (LARGE_ID + 6, "data/900003.txt", at(3), "\n\n\n\n"),
        (LARGE_ID + 7, "data/900004.txt.tmp", at(3), "t\nc\np\ng\n"),
        (LARGE_ID + 8, "data/1234567890123456789.txt", at(3), "t\nc\np\ng\n"),
        (LARGE_ID + 9, "900005/notes.txt", at(3), None),
        (LARGE_ID + 10, "data/900006.txt", at(3), None),
        (LARGE_ID + 11, "data/900006.txt", at(3), ""),
        (LARGE_ID + 12, "data/900007.txt", at(3), "t\r\nc\r\n"),
        (
            LARGE_ID + 13,
            f"data/{LARGE_ID + 8}.txt",
            at(4),
            "nobody's\n\n\n\nla la la love you",
        ),
        (LARGE_ID + 14, f"data/{LARGE_ID + 5}.txt", at(4), "renamed\n\n\n\n"),
    ],
    "fetched_pages": [
        (LARGE_ID + 1, "song", "http://songbook.example/song/odd", at(5, 10), None),
        (LARGE_ID + 2, "song", "http://songbook.example/song/odd", at(5, 12), ""),
        (LARGE_ID + 2, "song", "http://songbook.example/song/odd", at(5, 12), ""),
        (LARGE_ID + 3, "song", "http://songbook.example/song/odd", at(5, 10, 59), "<"),
        (
            LARGE_ID + 4,
            "other",
            "http://songbook.example/song/odd",
            at(5, 10),
            "<![oops",
        ),
    ],
    "stopwords": [
        ("La La",),
        ("la la",),
        ("AND",),
        ("you ",),
        ("it's",),
        ("${user.name}",),
        ("\\",),
    ],
    "anchors": [
        (LARGE_ID + 1, "song", "moon"),
        (LARGE_ID + 2, "composer", "only nameless songs"),
        (LARGE_ID + 3, "phrase", " LA  la "),
        (LARGE_ID + 4, "phrase", "la la"),
        (LARGE_ID + 5, "phrase", " "),
    ],
    "documents": [
        (LARGE_ID + 1, None, "en"),
        (LARGE_ID + 2, "no language", None),
        (LARGE_ID + 3, f"... The orre orre{NBSP}orre -- (end) !!", "xx"),
        (LARGE_ID + 4, "?!", "yy"),
    ],
}
