"""Queries that run each operator on a full input table and return counts and digests for easy comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refrainery.execution import materialize, new_shared_path
from refrainery.llm.alignment import COUNT_COLUMNS, align_tokens, score_links
from refrainery.llm.decontamination import decontaminate
from refrainery.llm.divergence import (
    count_terms,
    compute_source_distances,
    rank_distinctive_terms,
)
from refrainery.llm.embedding_duplicates import find_embedding_duplicates
from refrainery.llm.frames import text_bytes, text_key
from refrainery.llm.language import fit_language_model, held_out, identify_languages
from refrainery.llm.near_duplicates import find_near_duplicates
from refrainery.llm.packing import tokenize_into_pieces, pack_pieces
from refrainery.llm.quality import fit_quality_model, score_quality
from refrainery.llm.repeated_spans import remove_repeated_spans
from refrainery.llm.sanitization import IDENTIFIER_PATTERNS, SPAN_KINDS, sanitize
from refrainery.llm.sharding import balance_shards
from refrainery.llm.token_files import read_token_files, write_token_files
from refrainery.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from refrainery.sources.tables import Tables

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in ``data_dir``."""
    return spark.read.parquet(Tables(spark, data_dir).path(name))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language mixture with a model fitted on the 80% training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~held_out()))
    )
    mixture = F.transform(
        "languages",
        lambda entry: F.format_string("%s:%.3f", entry["lang"], entry["share"]),
    )
    return predictions.select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        "score",
        F.array_join(mixture, ",").alias("mixture"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and token ID checksum."""
    pieces = tokenize_into_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_file_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files and read them back, replacing the token IDs with a checksum."""
    token_dir = output_dir or new_shared_path(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), token_dir)
    return (
        read_token_files(spark, token_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarize the matching items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontaminate(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using word bigrams and a Jaccard similarity threshold of 0.8."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"), width=2)


def url_verdicts(spark: SparkSession, data_dir: str, blocklist: DataFrame) -> DataFrame:
    """Classify each page URL by the longest match in ``URL_RULES``, falling back to the ``url``s in ``blocklist``."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, blocklist, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "listed"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by byte size. Identical texts share a shard."""
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes("text")) + 1).cast("bigint").alias("size"),
        F.crc32(text_bytes("text")).alias("text_crc32"),
        text_key("text").alias("key"),
    )
    sharded = balance_shards(
        materialize(doc_sizes), F.col("size"), F.col("key"), shards=16
    )
    annotated = sharded.withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}
    )
    return annotated.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's near-duplicate links and cluster at a cosine similarity threshold of 0.95."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's PII identifiers by kind and list all redacted spans."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(kinds) -> Column:
        ordered = F.concat(*map(filter_spans, kinds))
        return F.array_join(
            F.transform(
                ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return sanitize(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in IDENTIFIER_PATTERNS
        ),
        F.sha2(format_spans(IDENTIFIER_PATTERNS), 256).alias("base_sha256"),
        format_spans(SPAN_KINDS).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word windows seen earlier in the corpus, and return word counts and a digest of each cleaned text."""
    cleaned = remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("clean_text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the two default tokenizers on each document and score end-aligned token pairs by frequency."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    aligned = align_tokens(docs, link="end", outputs=["pairs", "groups"])
    digest = (
        F.when(F.col("groups") == "", "")
        .otherwise(F.sha2("groups", 256))
        .alias("groups_sha256")
    )
    scored = score_links(aligned.select("doc_id", *COUNT_COLUMNS, digest, "pairs"))
    return scored.select(
        "doc_id", *COUNT_COLUMNS, "n_best", "count_sum", "groups_sha256"
    )


def document_quality(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Predict each document's probability of being high quality with a model fitted on the 75% training split."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True)
    )
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "margin"
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise source distances and each source's ten most distinctive terms, per language."""
    term_counts = count_terms(read_table(spark, data_dir, "documents"))
    pairs = compute_source_distances(term_counts).selectExpr(
        "lang", "source", "'pair' AS part", "other AS item", "value", "rank"
    )
    return pairs.union(
        rank_distinctive_terms(term_counts).selectExpr(
            "lang", "source", "'term'", "term", "value", "rank"
        )
    )
