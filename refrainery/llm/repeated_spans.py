"""Passage-level deduplication of a corpus using a compacted de Bruijn graph over its words.

1. Use minimizers (Roberts et al., 2004) to find passages that may contain a repeated window, with no false negatives.
2. Turn each n-word window in those passages into an edge from its (n-1)-word prefix to its (n-1)-word suffix.
3. Compact repeated edges into maximal paths wherever no occurrence branches off.
4. Verify each later occurrence of a path, word for word, against its first occurrence in the corpus.

Identical texts are deduplicated first and all counts are pre-aggregated, so frequent passages do not cause task skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refrainery.llm.batches import (
    WHITESPACE,
    WordBatch,
    make_translation_table,
    make_sliced_udf,
    iter_text_slices,
    unpack,
    window_hashes,
)
from refrainery.llm.frames import (
    ScratchSpace,
    join_lookup,
    select_keyed_texts,
    materialize,
    text_bytes,
    text_key,
    with_struct_fields,
)
from refrainery.operators.relational import add_dense_index

WORD_TRANSLATION = make_translation_table(WHITESPACE, fold_case=False)
# A corpus position (``place``) packs the passage index, in corpus order, and the window offset into one integer.
OFFSET_BITS = 10
# Leave the last offset unused so that paths cannot cross passage boundaries.
WINDOWS_PER_PASSAGE = 2**OFFSET_BITS - 1
REMOVAL_SCHEMA = "n_words bigint, n_removed bigint, spans array<struct<first_word: int, end_word: int>>, clean_text binary"
SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("first_word", pa.int32()), ("end_word", pa.int32())])
)


def remove_repeated_spans(
    docs: DataFrame,
    window_size: int = 20,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Remove every word covered by a window of ``window_size`` words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Occurrences are ordered by document ID,
    then by starting word, and are matched against the original input. Adds ``n_words``, ``n_removed``, the merged
    ``spans`` (first_word, end_word) and ``clean_text``, which preserves the formatting of the remaining text.

    Null or empty texts have no words and are unchanged. Texts are not truncated. Null IDs sort last, and ties on ID
    are broken by text digest. Duplicate rows get identical results, since neither precedes the other.
    Empty input gives empty output. Other columns are preserved unless an output column has the same name.
    """
    if window_size < 2:
        raise ValueError("a window needs at least two words")
    texts = select_keyed_texts(docs, id_col, text_col)
    with ScratchSpace(docs.sparkSession) as scratch:
        distinct_texts, passages = _find_candidate_passages(texts, window_size, scratch)
        edges = _build_edges(passages, window_size)
        paths = scratch.table(compact_paths(scratch.table(_find_repeated_edges(edges))))
        repeats = _verify_repeats(
            scratch.table(_find_later_occurrences(edges, paths)), passages, window_size
        )
        spans_by_text = repeats.groupBy("key").agg(
            F.collect_list(F.struct("first_word", "end_word")).alias("spans")
        )
        affected_texts = distinct_texts.join(spans_by_text, "key", "left").filter(
            "copies > 1 OR spans IS NOT NULL"
        )
        removals = materialize(affected_texts.select("key", "first_id", "spans"))

    joined, lookup_col = join_lookup(docs, text_key(text_col), removals)
    removal = F.col(lookup_col)
    is_duplicate = removal.isNotNull() & ~removal["first_id"].eqNullSafe(F.col(id_col))
    result = make_sliced_udf(
        lambda *columns: _remove_spans(*columns, window_size), REMOVAL_SCHEMA
    )(text_bytes(text_col), removal["spans"], is_duplicate)
    clean_text = F.when(
        F.col(text_col).isNotNull(), removal["clean_text"].cast("string")
    )
    return with_struct_fields(
        joined.withColumn(lookup_col, result),
        removal.withField("clean_text", clean_text),
    ).drop(lookup_col)


def _find_candidate_passages(
    texts: DataFrame, window_size: int, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct texts (key, first_id, copies) and their passages of windows with a repeated minimizer.

    Each passage row is (passage, key, first_word, words), with the words joined by single spaces.
    """
    with ScratchSpace(texts.sparkSession) as stage_scratch:
        distinct_texts, candidates = _find_candidate_windows(
            texts, window_size, scratch, stage_scratch
        )
    join_condition = [
        F.col("key") == F.col("own_key"),
        F.col("doc_id").eqNullSafe(F.col("first_id")),
    ]
    extract_udf = make_sliced_udf(
        lambda *columns: _extract_passages(*columns, window_size),
        "array<struct<first_word: int, words: binary>>",
    )
    passages = texts.join(candidates, join_condition).select(
        "first_id", "key", extract_udf("text", "runs").alias("found")
    )
    with ScratchSpace(texts.sparkSession) as stage_scratch:
        passages = stage_scratch.table(
            passages.select("first_id", "key", F.inline("found")).distinct()
        )
        indexed = add_dense_index(
            passages,
            [F.col("first_id").asc_nulls_last(), "key", "first_word"],
            "passage",
        )
    return distinct_texts, indexed.drop("first_id")


def _find_candidate_windows(
    texts: DataFrame,
    window_size: int,
    scratch: ScratchSpace,
    stage_scratch: ScratchSpace,
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct texts, and (own_key, first_id, runs) for those that contain a repeated minimizer."""
    minimizer_udf = make_sliced_udf(
        lambda batch: compute_minimizers(batch, window_size),
        "array<struct<seed: bigint, first: int, size: int>>",
    )
    minimizers = texts.select("doc_id", "key", minimizer_udf("text").alias("seeds"))
    minimizers = stage_scratch.table(
        minimizers.withColumn("row", F.monotonically_increasing_id())
    )
    aggregations = (
        F.min("doc_id").alias("first_id"),
        F.min("row").alias("row"),
        F.count("*").alias("copies"),
    )
    distinct_texts = scratch.table(minimizers.groupBy("key").agg(*aggregations))

    # Exact duplicates of a text have each seed at the same position, which must not count as a repeat.
    seeds = minimizers.select("row", "key", F.inline("seeds"))
    position_hash = F.xxhash64("key", "first")
    seed_flags = seeds.groupBy("seed").agg(
        (F.min(position_hash) != F.max(position_hash)).alias("repeated")
    )
    repeated_seeds = stage_scratch.table(seed_flags.filter("repeated").select("seed"))
    runs = F.sort_array(F.collect_list(F.struct("first", "size"))).alias("runs")
    candidates = (
        seeds.join(repeated_seeds, "seed", "left_semi")
        .groupBy("row")
        .agg(runs)
        .join(distinct_texts, "row")
    )
    return distinct_texts, scratch.table(
        candidates.selectExpr("key AS own_key", "first_id", "runs")
    )


def compute_minimizers(texts: pa.Array, window_size: int) -> pa.Array:
    """Group each text's windows into runs (seed, first, size) that share a minimizer at the same position.

    A window's minimizer, or seed, is its smallest half-window hash. Identical windows have the same seed and never
    share a run, so a window whose seed occurs once is unique.
    """
    words = WordBatch.of(texts, WORD_TRANSLATION)
    kmers_per_window = window_size - window_size // 2 + 1
    index_bits = np.uint64(kmers_per_window.bit_length())
    kmer_hashes = (
        window_hashes(words.hashes(), window_size // 2) >> index_bits << index_bits
    )
    num_windows = max(len(kmer_hashes) - kmers_per_window + 1, 0)
    min_hashes = kmer_hashes[:num_windows].copy()
    for shift in range(1, kmers_per_window):
        np.minimum(
            min_hashes,
            kmer_hashes[shift : shift + num_windows] | np.uint64(shift),
            out=min_hashes,
        )
    starts = words.window_starts(window_size)
    minimizer_positions = starts + (
        min_hashes[starts] & (np.uint64(1) << index_bits) - np.uint64(1)
    ).astype(np.int64)
    run_starts = np.flatnonzero(np.diff(minimizer_positions, prepend=-1))
    bounds = np.searchsorted(starts[run_starts], words.bounds)
    run_offsets = starts[run_starts] - np.repeat(words.bounds[:-1], np.diff(bounds))
    run_lengths = np.diff(run_starts, append=len(starts))
    fields = [
        kmer_hashes[minimizer_positions[run_starts]].view(np.int64),
        run_offsets.astype(np.int32),
        run_lengths.astype(np.int32),
    ]
    runs = pa.StructArray.from_arrays(fields, ["seed", "first", "size"])
    return pa.ListArray.from_arrays(bounds.astype(np.int32), runs)


def _extract_passages(texts: pa.Array, runs: pa.Array, window_size: int) -> pa.Array:
    run_offsets, run_lengths = (
        runs.flatten().field(name).to_numpy() for name in ("first", "size")
    )
    bounds = np.r_[0, np.cumsum(runs.value_lengths().to_numpy())].tolist()
    spans = list(zip(run_offsets.tolist(), (run_offsets + run_lengths).tolist()))
    passages = []
    for text, start, stop in zip(texts.to_pylist(), bounds, bounds[1:]):
        words = text.split()
        passages.append(
            [
                (
                    offset,
                    b" ".join(
                        words[
                            offset : min(offset + WINDOWS_PER_PASSAGE, end)
                            + window_size
                            - 1
                        ]
                    ),
                )
                for first, end in _merge_spans(spans[start:stop])
                for offset in range(first, end, WINDOWS_PER_PASSAGE)
            ]
        )
    return pa.array(
        passages,
        pa.list_(pa.struct([("first_word", pa.int32()), ("words", pa.binary())])),
    )


def _build_edges(passages: DataFrame, window_size: int) -> DataFrame:
    """Build one edge (tail, head, place) per window, holding its two node hashes and its corpus position."""

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["words"]):
                words = WordBatch.of(batch["words"][row_slice], WORD_TRANSLATION)
                nodes = window_hashes(words.hashes(), window_size - 1).view(np.int64)
                starts = words.window_starts(window_size)
                base_offsets = (
                    batch["passage"][row_slice].to_numpy() << OFFSET_BITS
                ) - words.bounds[:-1]
                positions = (
                    np.repeat(base_offsets, words.counts - window_size + 1) + starts
                )
                yield pa.record_batch(
                    {
                        "tail": nodes[starts],
                        "head": nodes[starts + 1],
                        "place": positions,
                    }
                )

    return passages.select("passage", "words").mapInArrow(
        generate_edges, "tail bigint, head bigint, place bigint"
    )


def _find_repeated_edges(edges: DataFrame) -> DataFrame:
    """Return edges that occur more than once, with their first position and checksums of start and end positions."""
    edge_stats = edges.groupBy("tail", "head").agg(
        F.count("*").alias("uses"),
        F.min("place").alias("source"),
        F.bit_xor(F.xxhash64("place")).alias("starts"),
        F.bit_xor(F.xxhash64(F.col("place") + 1)).alias("ends"),
    )
    return edge_stats.filter("uses > 1").drop("uses")


def compact_paths(repeated_edges: DataFrame) -> DataFrame:
    """Return each maximal non-branching path as its first edge (tail, head), ``source`` position and ``length``.

    An edge extends a predecessor if it starts at the predecessor's head node, at exactly the positions where the
    predecessor ends. A path's edges are therefore consecutive at its source, so a single window function can label
    them regardless of path length.
    """
    predecessors = repeated_edges.selectExpr(
        "head AS tail", "ends AS starts", "source + 1 AS source", "true AS continues"
    )
    linked = repeated_edges.join(predecessors, ["tail", "starts", "source"], "left")
    linked = linked.withColumn("passage", F.shiftright("source", OFFSET_BITS))
    is_path_start = F.col("continues").isNull()
    path_id = F.max(F.when(is_path_start, F.col("source"))).over(
        Window.partitionBy("passage").orderBy("source")
    )
    first_edge = (F.min_by(node, "source").alias(node) for node in ("tail", "head"))
    paths = (
        linked.withColumn("path", path_id)
        .groupBy("passage", "path")
        .agg(*first_edge, F.count("*").alias("length"))
    )
    return paths.selectExpr("tail", "head", "path AS source", "length")


def _find_later_occurrences(edges: DataFrame, paths: DataFrame) -> DataFrame:
    """Return (place, source, length) for each repeat of a path, merging repeats adjacent in both place and source."""
    occurrences = edges.join(paths, ["tail", "head"]).filter("place != source")
    group_keys = {
        "passage": F.shiftright("place", OFFSET_BITS),
        "source_passage": F.shiftright("source", OFFSET_BITS),
        "distance": F.col("place") - F.col("source"),
    }
    cumulative_length = F.sum("length").over(
        Window.partitionBy(*group_keys).orderBy("place")
    )
    with_gaps = occurrences.withColumns(group_keys).withColumn(
        "gaps", F.col("place") + F.col("length") - cumulative_length
    )
    merged = with_gaps.groupBy(*group_keys, "gaps").agg(
        F.min("place"), F.min("source"), F.sum("length")
    )
    return merged.drop(*group_keys, "gaps").toDF("place", "source", "length")


def _verify_repeats(
    repeats: DataFrame, passages: DataFrame, window_size: int
) -> DataFrame:
    """Return (key, first_word, end_word) for the ``repeats`` whose words exactly match their source."""
    num_words = (F.col("length") + window_size - 1).cast("int")

    def extract_span_text(position_col: str) -> Column:
        prefix = F.call_function(
            "substring_index",
            F.col("words").cast("string"),
            F.lit(" "),
            _offset(position_col) + num_words,
        )
        return F.call_function("substring_index", prefix, F.lit(" "), -num_words)

    with_source = repeats.join(
        passages, F.shiftright("source", OFFSET_BITS) == F.col("passage")
    )
    expected = with_source.select(
        "place", "length", extract_span_text("source").alias("expected")
    )
    candidates = expected.join(
        passages, F.shiftright("place", OFFSET_BITS) == F.col("passage")
    )
    first_word = F.col("first_word") + _offset("place")
    verified = candidates.filter(extract_span_text("place") == F.col("expected"))
    return verified.select(
        "key",
        first_word.alias("first_word"),
        (first_word + num_words).alias("end_word"),
    )


def _offset(position_col: str) -> Column:
    return F.col(position_col).bitwiseAND(2**OFFSET_BITS - 1).cast("int")


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(
    texts: pa.Array, spans: pa.Array, is_duplicate: pa.Array, window_size: int
) -> pa.Array:
    """Remove each span and its trailing whitespace. Every window of a later exact duplicate counts as a repeat."""
    words = WordBatch.of(texts, WORD_TRANSLATION)
    data, text_bounds = unpack(texts)
    rows = zip(
        words.of_each_text(),
        text_bounds,
        text_bounds[1:],
        spans.to_pylist(),
        is_duplicate.to_pylist(),
    )
    all_spans, cleaned = [], []
    for word_slice, start, stop, row_spans, row_is_duplicate in rows:
        num_words = word_slice.stop - word_slice.start
        row_spans = (
            [(0, num_words)]
            if row_is_duplicate and num_words >= window_size
            else _merge_spans([tuple(span.values()) for span in row_spans or ()])
        )
        offsets = [
            (
                words.starts[word_slice.start + word_index]
                if word_index < num_words
                else stop
            )
            for span in row_spans
            for word_index in span
        ]
        cleaned.append(
            b"".join(
                data[a:b].tobytes()
                for a, b in zip([start, *offsets[1::2]], [*offsets[::2], stop])
            )
        )
        all_spans.append(row_spans)
    removed_counts = pa.array(
        [sum(end - first for first, end in row_spans) for row_spans in all_spans],
        pa.int64(),
    )
    fields = [
        pa.array(words.counts),
        removed_counts,
        pa.array(all_spans, SPANS_ARROW_TYPE),
        pa.array(cleaned, pa.binary()),
    ]
    return pa.StructArray.from_arrays(
        fields, ["n_words", "n_removed", "spans", "clean_text"]
    )
