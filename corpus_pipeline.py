"""Pipeline that converts raw documents into packed training sequences.

Each stage in ``STAGES`` takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory, and processes the full
output of the previous stage. All stages except the last preserve the columns of ``docs``, including any extra
columns. Empty input produces empty output. Texts are processed without truncation.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrainery.execution import new_shared_path
from refrainery.llm.decontamination import decontaminate
from refrainery.llm.frames import materialize
from refrainery.llm.language import LanguageThresholds, screen_languages
from refrainery.llm.near_duplicates import drop_near_duplicates
from refrainery.llm.packing import tokenize_into_pieces, pack_pieces
from refrainery.llm.queries import read_table
from refrainery.llm.sanitization import sanitize
from refrainery.session import build_session
from refrainery.sources.folders import RunFolder, temporary_tables
from refrainery.sources.tables import Tables

REJECTS_DIR = "language_rejects"


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    rules: LanguageThresholds = LanguageThresholds(),
    store_rejects: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Filter out texts that are null, empty, contain no letters, or match no known language under ``rules``.

    The language classifier is trained on the labels in ``docs``. Rejected rows are passed to ``store_rejects`` as a
    ``row`` struct column, along with ``reason``, ``lang_pred``, ``score`` and ``fit``. Ties are broken by language
    name, and duplicate rows are either all kept or all rejected.
    """
    scored_df = screen_languages(_wrap_rows(docs), docs, rules)
    row = F.col("row").withField("text", F.col("text")).alias("row")
    scored_df = scored_df.select(row, "reason", "lang_pred", "score", "fit")
    if store_rejects:
        scored_df = materialize(scored_df)
        store_rejects(scored_df.filter("reason IS NOT NULL"))
    return scored_df.filter("reason IS NULL").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles, keeping the row with the smallest id per group.

    Exact duplicate rows also form a group. Texts that are null or have no words are never grouped and are all kept.
    """
    return drop_near_duplicates(docs, width=5, percent=80)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also appear in the ``benchmark`` table, and drop fully contaminated documents.

    Other texts, including null and empty ones, are unchanged. Overlapping passages are merged before removal, and
    duplicate rows are cleaned identically.
    """
    cleaned_df = decontaminate(_wrap_rows(docs), read_table(spark, sf_dir, "benchmark"))
    return _apply_clean_text(cleaned_df.filter("n_hit = 0 OR n_hit < n_words"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask identifiers, keys and terms that disclose an identifier. No rows are dropped.

    Texts with no matches, including null and empty ones, are unchanged. When spans start at the same offset, the
    longest determines the mask. Duplicate rows are masked identically.
    """
    return _apply_clean_text(sanitize(_wrap_rows(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a 2048-token sequence.

    A null or empty text produces only the end-of-text token. Pieces of equal length are packed in id order, and
    duplicate rows produce duplicate pieces.
    """
    pieces_df = tokenize_into_pieces(docs)
    return pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("ids")))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", cut_benchmark_passages),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    language_rules: LanguageThresholds = LanguageThresholds(),
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed pieces.

    Each stage's output and the ``language_rejects`` table are written as Parquet to ``output_dir``, which defaults to
    a new directory under ``spark.checkpoint.dir``. Temporary tables are deleted after each stage is written.
    Rerunning with the same directory resumes after the last completed stage.
    """
    input_paths = [
        Tables(spark, sf_dir).path(name) for name in ("documents", "benchmark")
    ]
    settings = {"stages": list(dict(STAGES)), "language_rules": asdict(language_rules)}
    outputs = RunFolder(
        spark, output_dir or new_shared_path(spark, "corpus"), input_paths, settings
    )
    lang_kwargs = {
        "rules": language_rules,
        "store_rejects": lambda df: outputs.once(REJECTS_DIR, df.write.parquet),
    }
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_kwargs = lang_kwargs if stage is keep_known_languages else {}
        with temporary_tables(spark):
            docs = outputs.table(
                name, partial(stage, spark, docs, sf_dir, **stage_kwargs)
            )
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the other columns in a ``row`` struct to avoid collisions with operator output."""
    return docs.select("text", F.struct("*").withField("text", F.lit("")).alias("row"))


def _apply_clean_text(cleaned_df: DataFrame) -> DataFrame:
    """Flatten ``row``, replacing its text with ``clean_text`` and updating ``n_chars`` where the text changed."""
    row_schema = cleaned_df.schema["row"].dataType
    row = F.col("row").withField("text", F.col("clean_text"))
    if "n_chars" in row_schema.names:
        length = F.length("clean_text").cast(row_schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.size("spans") > 0, length).otherwise(F.col("row.n_chars")),
        )
    return cleaned_df.select(row.alias("row")).select("row.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="gets one Parquet table per stage")
    for rule, default in asdict(LanguageThresholds()).items():
        parser.add_argument(
            f"--{rule.replace('_', '-')}",
            type=float,
            default=default,
            help="see LanguageRules",
        )
    arguments = vars(parser.parse_args())
    folders = arguments.pop("data_dir"), arguments.pop("output_dir")
    run(build_session("corpus pipeline"), *folders, LanguageThresholds(**arguments))
