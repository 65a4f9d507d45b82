"""Measure term distribution divergence between corpus sources, per language, using exact integer arithmetic.

A term's scaled probability in a source or language is ``1 + floor(SCALE * (count + 2) / (N + 2 * V))``, where ``V`` is
the language's vocabulary size and ``N`` is the total count of those terms. Probabilities ``p`` and ``q`` contribute
``floor((p - q)^2 / (p + q))``, and the sum over all terms is the triangular discrimination.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refrainery.execution import get_shuffle_partitions, repartition_if_small
from refrainery.llm.batches import WordBatch, make_translation_table, iter_text_slices
from refrainery.llm.frames import (
    ScratchSpace,
    iter_sorted_groups,
    materialize,
    text_bytes,
)
from refrainery.llm.tiles import map_tiles
from refrainery.operators.relational import top_k

TERM_TRANSLATION = make_translation_table(
    bytes(value for value in range(128) if not chr(value).isalpha()), fold_case=True
)
SCALE = 1_000_000_000
PSEUDO_COUNT = 2
GROUP_COLUMNS = ["lang", "source"]
SKYBANDS_PER_MERGE = 64
POINTS_PER_STEP = 256
SOURCES_PER_BLOCK = 64
COUNTS_PER_TILE = 16_384


@dataclass(frozen=True)
class TermCounts:
    """Materialized ``counts`` (lang, source, term, count, lang_count) of vocabulary terms, and all ``groups``.

    Each group (lang, source) has its number of distinct ``terms``, its language's ``vocabulary`` size, and the
    probability denominators for the source (``mass``) and the language (``lang_mass``).
    """

    counts: DataFrame
    groups: DataFrame


def count_terms(
    docs: DataFrame,
    min_docs: int = 10,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
) -> TermCounts:
    """Count terms per language and source, keeping those in at least ``min_docs`` documents of the language.

    A term is a run of ASCII letters and non-ASCII characters, with only A-Z lowercased. A null text, language or
    source is treated as an empty string. Texts are not truncated, and rows are not deduplicated. Groups with no terms
    are retained, and empty input produces no groups. Other columns are ignored regardless of their names.
    """
    group_cols = [
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in (lang, source)
    ]
    texts = docs.select(*group_cols, text_bytes(text)).toDF(*GROUP_COLUMNS, "text")
    schema = "lang string, source string, term binary, count bigint, docs bigint"
    partial_counts = (
        repartition_if_small(texts)
        .withColumn("group", _group_key())
        .mapInArrow(_count_partition_terms, schema)
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        grouped = partial_counts.groupBy(
            *GROUP_COLUMNS, F.col("term").cast("string").alias("term")
        )
        source_counts = scratch.table(
            grouped.agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
        )
        lang_counts = source_counts.groupBy("lang", "term").agg(
            F.sum("count").alias("lang_count"), F.sum("docs").alias("docs")
        )
        vocabulary = scratch.table(
            lang_counts.filter(F.col("docs") >= min_docs).drop("docs")
        )
        counts = materialize(
            source_counts.drop("docs").join(vocabulary, ["lang", "term"])
        )

        source_totals = counts.groupBy(*GROUP_COLUMNS).agg(
            F.count("*").alias("terms"), F.sum("count").alias("mass")
        )
        lang_totals = vocabulary.groupBy("lang").agg(
            F.count("*").alias("vocabulary"), F.sum("lang_count").alias("lang_mass")
        )
        groups = (
            texts.select(*GROUP_COLUMNS)
            .distinct()
            .join(source_totals, GROUP_COLUMNS, "left")
            .join(lang_totals, "lang", "left")
            .fillna(0)
        )
        smoothed_totals = {
            name: F.col(name) + PSEUDO_COUNT * F.col("vocabulary")
            for name in ("mass", "lang_mass")
        }
        return TermCounts(counts, materialize(groups.withColumns(smoothed_totals)))


def rank_distinctive_terms(term_counts: TermCounts, k: int = 10) -> DataFrame:
    """Return (lang, source, term, value, rank) for each source's ``k`` most overrepresented terms within its language.

    A term must occur in the source with a higher probability than in the language. Ties are broken by UTF-8 order.

    A term *dominates* another if it is at least as frequent in the source, at most as frequent in the language, and
    sorts first in UTF-8 order, so it ranks higher regardless of the totals. Each partition therefore keeps only its
    k-skyband: the terms with fewer than ``k`` dominators. Skybands are tree-reduced before scoring and ranking.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def keep_skybands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in iter_sorted_groups(batches, "group"):
            yield group.take(
                find_skyband(
                    group["count"].to_numpy(), group["lang_count"].to_numpy(), k
                )
            )

    def prune_partitions(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions("group", "term").mapInArrow(
            keep_skybands, df.schema
        )

    skyband = prune_partitions(term_counts.counts.withColumn("group", _group_key()))
    num_buckets = max(get_shuffle_partitions(skyband.sparkSession), 2)
    while num_buckets > 1:
        num_buckets = math.ceil(num_buckets / SKYBANDS_PER_MERGE)
        skyband = prune_partitions(
            skyband.repartition("group", F.pmod(F.xxhash64("term"), F.lit(num_buckets)))
        )
    probs = skyband.join(term_counts.groups, GROUP_COLUMNS)
    probs = probs.withColumns(
        {
            "p": _scaled_probability("count", "mass"),
            "q": _scaled_probability("lang_count", "lang_mass"),
        }
    )
    scored = probs.filter("p > q").selectExpr(
        *GROUP_COLUMNS, "term", "(p - q) * (p - q) div (p + q) AS value"
    )
    return top_k(
        scored, [F.desc("value"), "term"], k, by=GROUP_COLUMNS
    ).withColumnRenamed("place", "rank")


def compute_source_distances(term_counts: TermCounts) -> DataFrame:
    """Return pairwise source distances per language as (lang, source, other, value, rank), ranked largest first.

    The distance is 0 if the language's vocabulary is empty, and ties are broken by UTF-8 order. Each pair of source
    blocks is sharded by term into tiles, and each tile yields one partial sum per source pair. Terms absent from both
    sources all contribute the same amount, so they are never enumerated.
    """
    num_blocks = F.ceil(
        F.count("*").over(Window.partitionBy("lang")) / SOURCES_PER_BLOCK
    )
    source_blocks = term_counts.groups.withColumns(
        {
            "block": F.pmod(F.xxhash64("source"), num_blocks),
            "floor": _scaled_probability("0", "mass"),
        }
    )
    source_blocks = materialize(source_blocks)
    block_sizes = source_blocks.groupBy("lang", "block").agg(
        F.sum("terms").alias("size")
    )
    block_pairs = block_sizes.join(
        block_sizes.toDF("lang", "facing", "facing_size"), "lang"
    )
    num_shards = F.expr(f"greatest(size, facing_size) div {COUNTS_PER_TILE} + 1")
    block_pairs = materialize(
        block_pairs.select("lang", "block", "facing", num_shards.alias("shards"))
    )

    def assign_tiles(df: DataFrame, shard: Column, *columns: Column | str) -> DataFrame:
        tile = F.concat_ws(
            ":",
            F.least("block", "facing"),
            F.greatest("block", "facing"),
            "shard",
            "lang",
        )
        joined = df.join(block_pairs, ["lang", "block"]).withColumn("shard", shard)
        return joined.select(
            tile.alias("tile"), *GROUP_COLUMNS, "block", "facing", *columns
        )

    source_terms = term_counts.counts.join(source_blocks, GROUP_COLUMNS)
    entries = assign_tiles(
        source_terms,
        F.pmod(F.xxhash64("term"), "shards"),
        "term",
        _scaled_probability("count", "mass").alias("p"),
    )
    # Every tile gets a header row per source. Only a block pair's first tile accounts for the full vocabulary.
    vocabulary_size = F.expr("if(shard = 0, vocabulary, 0) AS vocabulary")
    headers = assign_tiles(
        source_blocks,
        F.explode(F.expr("sequence(0, shards - 1)")),
        F.col("floor").alias("p"),
        vocabulary_size,
    )
    tiles = entries.unionByName(headers, allowMissingColumns=True)
    partial_distances = map_tiles(
        tiles,
        _compute_partial_distances,
        "lang string, source string, other string, value bigint",
    )
    distances = partial_distances.groupBy(*GROUP_COLUMNS, "other").agg(
        F.sum("value").alias("value")
    )
    return distances.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy(*GROUP_COLUMNS).orderBy(F.desc("value"), "other")
        ),
    )


def find_skyband(benefit: np.ndarray, cost: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of points dominated by fewer than ``k`` earlier points (``benefit`` >= and ``cost`` <=).

    Points are compared only with the frontier: earlier points with fewer than ``k`` dominators so far on these values.
    """

    def dominates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (benefit[left, None] >= benefit[right]) & (
            cost[left, None] <= cost[right]
        )

    frontier = np.zeros(0, np.int64)
    selected = [frontier]
    for start in range(0, len(benefit), POINTS_PER_STEP):
        candidates = np.arange(start, min(start + POINTS_PER_STEP, len(benefit)))
        # With the frontier sorted by descending ``benefit``, the running k-th smallest ``cost`` is the pruning threshold.
        thresholds = np.r_[
            np.iinfo(np.int64).max, _running_kth_smallest(cost[frontier], k)
        ]
        candidates = candidates[
            cost[candidates]
            < thresholds[
                np.searchsorted(-benefit[frontier], -benefit[candidates], side="right")
            ]
        ]
        candidates = candidates[
            dominates(frontier, candidates).sum(axis=0)
            + np.triu(dominates(candidates, candidates), 1).sum(axis=0)
            < k
        ]
        selected.append(candidates)
        frontier = np.r_[frontier, candidates]
        frontier = frontier[np.lexsort((cost[frontier], -benefit[frontier]))]
        frontier = frontier[
            cost[frontier]
            < np.r_[
                np.iinfo(np.int64).max, _running_kth_smallest(cost[frontier], k)[:-1]
            ]
        ]
    return np.concatenate(selected)


def _running_kth_smallest(values: np.ndarray, k: int) -> np.ndarray:
    """Return the ``k``-th smallest value of each prefix, or the int64 maximum for prefixes shorter than ``k``."""
    running_min = np.minimum.accumulate(values)
    for _ in range(k - 1):
        values = np.maximum(values, np.r_[np.iinfo(np.int64).max, running_min][:-1])
        running_min = np.minimum.accumulate(values)
    return running_min


def _group_key() -> Column:
    return F.concat_ws(":", F.length("lang"), *GROUP_COLUMNS)


def _scaled_probability(count_expr: str, total_expr: str) -> Column:
    """Return the smoothed, scaled probability, using decimals to avoid int64 overflow. Unused for empty vocabularies."""
    return F.expr(
        f"1 + (CAST({count_expr} AS decimal(20)) + {PSEUDO_COUNT}) * {SCALE} div greatest({total_expr}, {PSEUDO_COUNT})"
    )


def _count_partition_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            rows = batch[row_slice]
            words = WordBatch.of(rows["text"], TERM_TRANSLATION)
            vocabulary_size = max(len(words.vocabulary), 1)
            keys = (
                np.repeat(np.arange(len(rows)) * vocabulary_size, words.counts)
                + words.codes
            )
            keys, term_freqs = np.unique(keys, return_counts=True)
            # Use the index of each group's first row as its ID.
            group_ids = (
                pc.index_in(rows["group"], rows["group"]).to_numpy().astype(np.int64)
            )
            keys = (
                group_ids[keys // vocabulary_size] * vocabulary_size
                + keys % vocabulary_size
            )
            keys, inverse, doc_freqs = np.unique(
                keys, return_inverse=True, return_counts=True
            )
            group_cols = {
                name: rows[name].take(keys // vocabulary_size) for name in GROUP_COLUMNS
            }
            count_cols = {
                "count": np.bincount(inverse, term_freqs).astype(np.int64),
                "docs": doc_freqs,
            }
            yield pa.record_batch(
                group_cols
                | {"term": words.vocabulary.take(keys % vocabulary_size)}
                | count_cols
            )


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compute_partial_distances(tile: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Compute one tile's contribution to the pairwise distances between its sources in O(entries * sources)."""
    headers = tile.filter(tile["term"].is_null())
    entries = tile.filter(tile["term"].is_valid())
    zero_count_probs = headers["p"].to_numpy()
    terms = entries["term"].dictionary_encode()
    entry_indices = (
        terms.indices.to_numpy(),
        pc.index_in(entries["source"], headers["source"]).to_numpy(),
    )
    probs = np.tile(zero_count_probs, (len(terms.dictionary), 1))
    is_present = np.zeros(probs.shape, bool)
    probs[entry_indices], is_present[entry_indices] = entries["p"].to_numpy(), True

    baseline = _triangular_discrimination(zero_count_probs[:, None], zero_count_probs)
    weighted_excess = np.zeros_like(baseline)
    for source, term_mask in enumerate(is_present.T):
        excess = (
            _triangular_discrimination(probs[term_mask, source, None], probs[term_mask])
            - baseline[source]
        )
        # Terms present in both sources are visited twice, so they get half the weight of the others.
        weighted_excess[source] = (excess * (2 - is_present[term_mask])).sum(axis=0)
    distances = (weighted_excess + weighted_excess.T) // 2 + baseline * headers[
        "vocabulary"
    ].to_numpy()

    pair_mask = headers["facing"].to_numpy()[:, None] == headers["block"].to_numpy()
    left, right = np.nonzero(pair_mask & ~np.eye(len(zero_count_probs), dtype=bool))
    key_cols = {
        "lang": headers["lang"].take(left),
        "source": headers["source"].take(left),
        "other": headers["source"].take(right),
    }
    yield pa.record_batch(key_cols | {"value": distances[left, right]})
