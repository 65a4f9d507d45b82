"""Near-duplicate text detection using the Jaccard similarity of word shingles.

Exact duplicates are collapsed first. Each remaining text is verified against a few of its LSH forest neighbours,
which connects a cluster of any size in linear work. The second pass has no candidate cap: it verifies the remaining
pairs in small root buckets, and uses an exact prefix filter in large buckets to find texts that can still match.
Matches are always verified on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrainery.execution import get_shuffle_partitions, repartition_if_small
from refrainery.functions.sets import SetIndex, iter_chunks, pack, unpack
from refrainery.llm.batches import (
    WHITESPACE,
    WordBatch,
    make_translation_table,
    make_sliced_udf,
    window_hashes,
)
from refrainery.llm.components import connected_components, label_components
from refrainery.llm.frames import (
    ScratchSpace,
    join_lookup,
    unused_column_name,
    select_keyed_texts,
    materialize,
    text_key,
)
from refrainery.llm.lsh_forest import LSHForest, minhash
from refrainery.llm.tiles import map_tiles, node_partition_id
from refrainery.operators.prefix_filter import PrefixIndex
from refrainery.operators.relational import symmetrize_pairs

WORD_TRANSLATION = make_translation_table(WHITESPACE, fold_case=True)
CROWDED_ROOT = 32
SHINGLES_PER_BLOCK = 200_000
SHINGLES_PER_BUNDLE = 6_000
# Fixed per-text overhead, measured in shingles, which limits the number of texts in a block.
SHINGLES_PER_TEXT = 200
RANDOM_NEIGHBOURS = 2
EDGE_SCHEMA = "a bigint, b bigint"


def find_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Cluster near-duplicates, returning only ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    A text's shingles are its distinct ``width``-word n-grams, split on ASCII whitespace with A-Z lowercased; a
    shorter text is a single shingle. Two texts match if their Jaccard similarity is at least ``percent`` percent.
    ``component_id`` is the smallest id in the connected component, and ``kept`` is true for rows with that id.

    Null or blank texts have no shingles and no matches. Texts are never truncated. Rows sharing an id are evaluated
    on their own text, and duplicate rows get identical results. ``component_id`` is null only if every id in the
    component is null. Empty input gives empty output. Other columns are ignored, regardless of their names.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        rows, groups = _find_groups(
            docs, width, LSHForest.for_threshold(percent), text, doc_id, scratch
        )
        labelled = rows.join(groups, "key", "left").withColumn(
            "component_id", F.coalesce("component_id", "doc_id")
        )
        return materialize(
            labelled.selectExpr(
                "doc_id",
                "n_shingles",
                "component_id",
                "doc_id <=> component_id AS kept",
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, with all columns unchanged.

    The row with the smallest id is kept. Ties are broken by text hash, or arbitrarily if both id and text are
    equal. All rows with null or blank text are kept. Empty input gives empty output.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        _, groups = _find_groups(
            docs, width, LSHForest.for_threshold(percent), text, doc_id, scratch
        )
        groups = materialize(groups)
    joined, group_col = join_lookup(docs, text_key(text), groups)
    group = F.col(group_col)
    retained = joined.filter(
        group.isNull()
        | group["leads"] & group["component_id"].eqNullSafe(F.col(doc_id))
    )
    if groups.filter("leads AND repeated").isEmpty():
        return retained.drop(group_col)
    key_col = unused_column_name(retained, "_key")
    has_duplicates = F.coalesce(group["repeated"], F.lit(False))
    deduped = (
        retained.filter(has_duplicates)
        .withColumn(key_col, text_key(text))
        .dropDuplicates([key_col])
        .drop(key_col)
    )
    return retained.filter(~has_duplicates).union(deduped).drop(group_col)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingles of each text as sorted 64-bit hashes."""
    words = WordBatch.of(texts, WORD_TRANSLATION)
    word_hashes = words.hashes()
    shingle_hashes = window_hashes(word_hashes, width)
    shingle_sets = []
    for span in words.of_each_text():
        n_words = span.stop - span.start
        if n_words < width:
            shingle_sets.append(window_hashes(word_hashes[span], max(n_words, 1)))
        else:
            shingles = np.sort(shingle_hashes[span.start : span.stop - width + 1])
            shingle_sets.append(
                np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )
            )
    return shingle_sets


def _find_groups(
    docs: DataFrame,
    width: int,
    forest: LSHForest,
    text: str,
    doc_id: str,
    scratch: ScratchSpace,
) -> tuple[DataFrame, DataFrame]:
    """Return the keyed rows (doc_id, key, n_shingles) and duplicate groups (key, component_id, leads, repeated).

    The groups have one row per distinct text with an exact or near duplicate. ``leads`` marks each component's
    representative text, and ``repeated`` is true if multiple rows of a text share its smallest id.
    """
    texts = select_keyed_texts(docs, doc_id, text)

    def compute_sketches(batch: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(batch, width)
        multipliers = forest.multipliers()
        sizes = pa.array(map(len, shingle_sets), pa.int64())
        signatures = pa.array(
            [minhash(shingles, multipliers) for shingles in shingle_sets], pa.binary()
        )
        return pa.StructArray.from_arrays(
            [sizes, signatures], ["n_shingles", "signature"]
        )

    sketch_col = make_sliced_udf(
        compute_sketches, "n_shingles bigint, signature binary"
    )("text").alias("sketch")
    rows = texts.select("doc_id", "key", sketch_col).select("doc_id", "key", "sketch.*")
    rows = scratch.table(rows.withColumn("node", F.monotonically_increasing_id()))
    by_id = rows.filter("n_shingles > 0").groupBy("key", "doc_id")
    by_id = by_id.agg(F.min("node").alias("node"), F.count("*").alias("n"))
    first_row = F.min(
        F.struct(
            F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key", "node", "n"
        )
    ).alias("first")
    distinct_texts = by_id.groupBy("key").agg(first_row, F.sum("n").alias("copies"))
    distinct_texts = scratch.table(
        distinct_texts.select("first.node", "key", "first", "copies")
    )

    members = scratch.table(
        _find_candidate_members(rows.join(distinct_texts, "node", "left_semi"), forest)
    )
    in_large_bucket = "size(trees) > size(sparse_trees) AS crowded"
    member_keys = members.selectExpr(
        "node", "key AS own_key", "doc_id AS own_id", in_large_bucket
    )
    join_condition = [
        F.col("key") == F.col("own_key"),
        F.col("doc_id").eqNullSafe(F.col("own_id")),
    ]
    member_texts = scratch.table(
        texts.join(member_keys, join_condition)
        .select("node", "crowded", "text")
        .distinct()
    )

    def verify(candidates: DataFrame) -> DataFrame:
        return scratch.table(
            _confirm(candidates, member_texts.drop("crowded"), width, forest.percent)
        )

    prefix_index = PrefixIndex.of(
        _shingle_texts(member_texts.filter("crowded"), width),
        forest.percent,
        scratch.table,
    )
    initial_pairs = _a_few_each(forest.neighbours(members)).union(
        prefix_index.likeliest_partners()
    )
    components = connected_components(
        verify(_bundle_candidate_pairs(initial_pairs, members)), scratch
    )
    labelled = members.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    new_edges = verify(
        _find_cross_component_candidates(
            scratch.table(labelled), forest, prefix_index, scratch
        )
    )
    if not new_edges.isEmpty():
        components = connected_components(
            components.toDF("a", "b").union(new_edges), scratch
        )

    duplicates = distinct_texts.join(components, "node", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    duplicates = duplicates.withColumn("component", F.coalesce("component", "node"))
    representatives = duplicates.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    groups = duplicates.join(scratch.table(representatives), "component").selectExpr(
        "key",
        "leader.doc_id AS component_id",
        "leader.node = node AS leads",
        "first.n > 1 AS repeated",
    )
    return rows.select("doc_id", "key", "n_shingles"), groups


def _find_candidate_members(sketches: DataFrame, forest: LSHForest) -> DataFrame:
    """Return texts that share a root bucket, with the matching ``trees`` and their small-bucket ``sparse_trees``.

    Likely matches are co-located in the same coarse ``block`` and the same fine-grained ``bundle``.
    """
    tree = F.explode(F.sequence(F.lit(0), F.lit(forest.trees - 1))).alias("tree")
    roots = sketches.select("node", "signature", tree).select(
        "node", "tree", forest.root(F.col("tree")).alias("root")
    )
    shared_roots = (
        roots.groupBy("root")
        .agg(F.min("node").alias("family"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    # The rebalance hint lets adaptive query execution split the join on a skewed root bucket.
    per_text = roots.join(shared_roots.hint("rebalance"), "root").groupBy("node")
    sparse_trees = F.collect_list(
        F.when(F.col("n") <= CROWDED_ROOT, F.col("tree"))
    ).alias("sparse_trees")
    per_text = per_text.agg(
        F.collect_list("tree").alias("trees"),
        sparse_trees,
        F.min("family").alias("family"),
    )
    members = sketches.join(per_text, "node")
    group_loads = members.groupBy("family").agg(
        F.sum(F.col("n_shingles") + SHINGLES_PER_TEXT).alias("load")
    )
    n_bundles, n_blocks = (
        F.ceil(F.col("load") / size)
        for size in (SHINGLES_PER_BUNDLE, SHINGLES_PER_BLOCK)
    )
    # Each pair of blocks forms a tile, so give large groups enough blocks for one tile per task.
    n_blocks = F.greatest(
        n_blocks,
        F.least(
            n_bundles,
            F.lit(math.isqrt(2 * get_shuffle_partitions(members.sparkSession))),
        ),
    )
    partition_cols = {
        name: F.xxhash64("family", node_partition_id(n))
        for name, n in (("block", n_blocks), ("bundle", n_bundles))
    }
    return (
        members.join(group_loads.hint("rebalance"), "family")
        .withColumns(partition_cols)
        .drop("family", "load")
    )


def _shingle_texts(texts: DataFrame, width: int) -> DataFrame:
    def shingle_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            (hashes.view(np.int64) for hashes in build_shingle_sets(batch, width)),
            pa.list_(pa.int64()),
        )

    return repartition_if_small(texts).select(
        "node",
        make_sliced_udf(shingle_batch, "array<bigint>")("text").alias("shingles"),
    )


def _a_few_each(neighbours: DataFrame) -> DataFrame:
    """Return pairs (a, b) of each text with its best neighbour and a few random ones, enough to connect a cluster."""
    random_neighbours = (
        F.min_by("b", F.xxhash64("a", "b", F.lit(seed)))
        for seed in range(RANDOM_NEIGHBOURS)
    )
    sample_agg = F.array(F.max_by("b", "agreement"), *random_neighbours).alias("some")
    sampled = symmetrize_pairs(neighbours, ("a", "b")).groupBy("a").agg(sample_agg)
    return sampled.select("a", F.explode(F.array_distinct("some")).alias("b"))


def _bundle_candidate_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Convert ``pairs`` (a, b) to candidates (tile, nodes), using the bundle of ``a`` as the tile."""
    tiled_pairs = pairs.join(members.selectExpr("node AS a", "bundle AS tile"), "a")
    return tiled_pairs.select("tile", F.array("a", "b").alias("nodes"))


def _find_cross_component_candidates(
    members: DataFrame,
    forest: LSHForest,
    prefix_index: PrefixIndex,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return candidates (tile, nodes) that could still merge components of ``members``, one tile per block pair."""
    components = members.select("node", "component")
    blocks = members.select("node", "block")
    unresolved = (
        DataFrame.union(*prefix_index.undecided(components))
        .distinct()
        .withColumn("undecided", F.lit(True))
    )
    to_search = members.join(unresolved, "node", "left").withColumn(
        "trees", F.expr("if(undecided, trees, sparse_trees)")
    )
    rare_pairs = (
        prefix_index.rare_pairs(components)
        .join(blocks.toDF("a", "block_a"), "a")
        .join(blocks.toDF("b", "block_b"), "b")
    )
    candidates = forest.strangers(scratch.table(to_search)).union(
        rare_pairs.select("block_a", "block_b", F.array("a", "b"))
    )
    tile = F.xxhash64(F.least("block_a", "block_b"), F.greatest("block_a", "block_b"))
    return candidates.select(tile.alias("tile"), "nodes")


def _confirm(
    candidates: DataFrame, texts: DataFrame, width: int, percent: int
) -> DataFrame:
    """Verify ``candidates`` (tile, nodes) and return edges (a, b) that connect the similar texts.

    Each text is shuffled once per tile. The tile computes exact Jaccard similarity and emits at most one edge per text.
    """

    def verify_tile(tile: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shingle_sets = build_shingle_sets(tile["text"], width)
        values = np.concatenate(shingle_sets)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        index, match_masks = SetIndex(values, sizes), []
        for chunk_values, chunk_sizes in map(unpack, iter_chunks(pack(values, sizes))):
            overlaps = index.overlaps(chunk_values, chunk_sizes)
            match_masks.append(
                100 * overlaps >= percent * (chunk_sizes[:, None] + sizes - overlaps)
            )
        nodes = tile["node"].to_numpy()
        representatives = nodes[
            label_components(
                *np.nonzero(np.triu(np.concatenate(match_masks), 1)), len(nodes)
            )
        ]
        yield pa.record_batch({"a": nodes, "b": representatives}).filter(
            nodes != representatives
        )

    tile_nodes = candidates.groupBy("tile").agg(
        F.array_distinct(F.flatten(F.collect_list("nodes"))).alias("nodes")
    )
    return map_tiles(
        tile_nodes.select("tile", F.explode("nodes").alias("node")).join(texts, "node"),
        verify_tile,
        EDGE_SCHEMA,
    )
