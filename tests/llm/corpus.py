"""Small test corpora. All texts, names and numbers are synthetic."""

import random

from pyspark.sql import functions as F

from tests.support import create_df

DOC_SCHEMA = "doc_id bigint, text string"
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "node",
    "row",
    "score",
    "spans",
    "size",
    "shard",
    "slot",
    "host",
    "length",
    "count",
    "a.b",
    "_key",
    "_found",
    "_record",
    "_position",
    "_findings",
    "_hit",
    "_canonical",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "...",
    "\ufeffé ß 😀 中文\u00a0no-break\u2028next\x00nul\x1cend",
    "  two  spaces\r\nand\x0bmore\x0c ",
]


def generate_words(seed, length, vocabulary=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def replace_random_words(words, num_replacements, seed):
    rng, edited = random.Random(seed), list(words)
    for index in rng.sample(range(len(words)), num_replacements):
        edited[index] = f"e{seed}x{index}"
    return edited


def make_doc_rows(texts, first_id=0):
    return [
        (i, " ".join(text) if isinstance(text, list) else text)
        for i, text in enumerate(texts, first_id)
    ]


def create_docs_df(spark, rows):
    return create_df(spark, DOC_SCHEMA, rows)


def with_conflicting_columns(df):
    return df.withColumns(
        {
            name: F.lit("mine")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def assert_other_columns_preserved(result, replaced=()):
    preserved_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in replaced
    ]
    assert len(set(result.columns)) == len(result.columns)
    assert {row[name] for row in result.collect() for name in preserved_columns} == {
        "mine"
    }
