"""Benchmark decontamination for a training corpus.

Each task splits its texts into shards of a few megabytes, builds a word-level FM-index per shard, and searches it for
every benchmark window (word n-gram). The corpus is never copied, and is only shuffled if the benchmark needs many
passes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrainery.execution import repartition_if_small, estimate_table_bytes
from refrainery.functions import sets
from refrainery.llm.batches import (
    WordBatch,
    make_translation_table,
    make_sliced_udf,
    concat_ranges,
    unpack,
)
from refrainery.llm.fm_index import FMIndex
from refrainery.llm.frames import (
    ScratchSpace,
    join_lookup,
    unused_column_name,
    materialize,
    text_bytes,
    text_key,
    with_struct_fields,
)
from refrainery.llm.spans import replace_spans

WORD_TRANSLATION = make_translation_table(
    bytes(value for value in range(128) if not chr(value).isalnum()), fold_case=True
)
BENCHMARK_BYTES_PER_PASS = 16 * 1024 * 1024
BOUNDARY, FIRST_WORD = 1, 2

SPAN_ARROW_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("start", "end", "first_word", "end_word")]
)
MATCHES_SCHEMA = (
    "n_words bigint, n_hit bigint, item_ids array<string>,"
    " spans array<struct<start: int, end: int, first_word: int, end_word: int>>"
)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text: str = "text",
    item_id: str = "item_id",
) -> DataFrame:
    """Find and remove the spans of each text that match ``window`` consecutive words of a benchmark item.

    Words are delimited by ASCII punctuation, whitespace and control characters, and only A-Z is lowercased. An item
    shorter than ``window`` forms a single window, and an item with no words forms none. Adds the columns ``n_words``,
    ``n_hit``, ``item_ids`` (distinct, as sorted strings), ``spans`` (merged, with code point and word offsets), and
    ``clean_text`` (the text with the spans removed).

    Null and empty texts have no words and are left unchanged. Texts are not truncated, and duplicate rows get
    identical results. Items with a null ID still match but are omitted from ``item_ids``. An empty benchmark matches
    nothing, and an empty corpus returns no rows. A benchmark too large to broadcast is split into blocks, with one
    corpus pass per block. Other columns are preserved, unless overwritten by an output column of the same name.
    """
    items = (
        benchmark.select(F.col(item_id).cast("string"), text_bytes(text))
        .toDF("item_id", "text")
        .distinct()
    )
    num_blocks = (
        items.agg(estimate_table_bytes("item_id", "text")).first()[0] or 0
    ) // BENCHMARK_BYTES_PER_PASS + 1

    def broadcast_block(block_id: int) -> Broadcast:
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        )
        return docs.sparkSession.sparkContext.broadcast(
            WindowIndex.of(block_items.toArrow(), window)
        )

    result, matches_col, prior_matches = (
        repartition_if_small(docs),
        unused_column_name(docs, "_findings"),
        [],
    )
    if num_blocks > 1:
        result, matches_col = join_lookup(
            result,
            text_key(text),
            _findings(docs, text, map(broadcast_block, range(1, num_blocks))),
        )
        prior_matches = [
            F.struct(
                *(
                    F.coalesce(F.col(matches_col)[field], F.array()).alias(field)
                    for field in ("item_ids", "spans")
                )
            )
        ]
    result = result.withColumn(
        matches_col,
        _match_benchmark_block(broadcast_block(0), text_bytes(text), *prior_matches),
    )
    clean_text = replace_spans(
        F.col(text), F.col(matches_col)["spans"], lambda span: F.lit("")
    )
    return with_struct_fields(
        result, F.col(matches_col).withField("clean_text", clean_text)
    ).drop(matches_col)


@dataclass(frozen=True)
class WindowIndex:
    """Deduplicated windows for a block of benchmark items, with words dictionary-encoded as ``vocabulary[codes]``.

    Window ``i`` covers the ``lengths[i]`` words before ``ends[i]`` and occurs in the items ``ids[owners[i]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    owners: pa.ListArray
    ids: list[str | None]

    @classmethod
    def of(cls, items: pa.Table, window: int) -> WindowIndex:
        words = WordBatch.of(items["text"].combine_chunks(), WORD_TRANSLATION)
        widths = np.minimum(words.counts, window)
        window_counts = np.where(widths > 0, words.counts - widths + 1, 0)
        item_indices = sets.owners(window_counts)
        ends = concat_ranges(words.bounds[:-1] + widths, window_counts)
        # Refine the IDs one word at a time from the end, so that only identical windows share an ID.
        window_ids = widths[item_indices]
        for offset in range(1, window + 1):
            word_codes = words.codes[ends - np.minimum(offset, widths[item_indices])]
            window_ids = (
                pa.array(window_ids.astype(np.int64) << 32 | word_codes)
                .dictionary_encode()
                .indices.to_numpy()
            )
        _, first_indices, occurrence_counts = np.unique(
            window_ids, return_index=True, return_counts=True
        )
        items_by_window = sets.pack(
            item_indices[np.argsort(window_ids, kind="stable")].astype(np.int32),
            occurrence_counts,
        )
        ends_and_lengths = ends[first_indices].astype(np.int32), widths[
            item_indices[first_indices]
        ].astype(np.int32)
        return cls(
            words.vocabulary,
            words.codes,
            *ends_and_lengths,
            items_by_window,
            items["item_id"].to_pylist(),
        )


def _findings(docs: DataFrame, text: str, blocks: Iterable[Broadcast]) -> DataFrame:
    """Return (key, item_ids, spans) for texts that match any of ``blocks``. Only matches are kept between passes."""
    texts = repartition_if_small(
        docs.select(text_key(text).alias("key"), text_bytes(text).alias("text"))
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        block_matches = []
        for block in blocks:
            matches = texts.select(
                "key", _match_benchmark_block(block, F.col("text")).alias("found")
            ).filter("found.n_hit > 0")
            block_matches.append(
                scratch.table(
                    matches.select("key", "found.item_ids", "found.spans").distinct()
                )
            )
            block.destroy()
        merge_exprs = (
            F.array_distinct(F.flatten(F.collect_list(field))).alias(field)
            for field in ("item_ids", "spans")
        )
        return materialize(
            reduce(DataFrame.union, block_matches).groupBy("key").agg(*merge_exprs)
        )


def _match_benchmark_block(block: Broadcast, *columns: Column) -> Column:
    """Match a text column against one benchmark ``block``, merging in matches from previous blocks if provided."""

    def search_shard(
        texts: pa.Array, prior_matches: pa.Array | None = None
    ) -> pa.Array:
        words = WordBatch.of(texts, WORD_TRANSLATION)
        starts, ends, item_ids = _find_occurrences(words, block.value)
        if prior_matches is not None:
            spans = prior_matches.field("spans")
            word_offsets = np.repeat(
                words.bounds[:-1], spans.value_lengths().to_numpy()
            )
            starts = np.r_[
                starts, word_offsets + spans.flatten().field("first_word").to_numpy()
            ]
            ends = np.r_[
                ends, word_offsets + spans.flatten().field("end_word").to_numpy()
            ]
            for row, prior_ids in enumerate(
                prior_matches.field("item_ids").to_pylist()
            ):
                item_ids[row].update(prior_ids)
        size = len(words.codes) + 1
        hit_mask = (
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
            )[:-1]
            > 0
        )
        fields = {
            "n_words": pa.array(words.counts),
            "n_hit": pa.array(
                np.diff(np.searchsorted(np.flatnonzero(hit_mask), words.bounds))
            ),
            "item_ids": pa.array(
                [sorted(item_ids[row] - {None}) for row in range(len(texts))],
                pa.list_(pa.string()),
            ),
            "spans": _merge_hit_spans(texts, words, hit_mask),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return make_sliced_udf(search_shard, MATCHES_SCHEMA)(*columns)


def _find_occurrences(
    words: WordBatch, windows: WindowIndex
) -> tuple[np.ndarray, np.ndarray, dict[int, set]]:
    """Return the start and exclusive end word offsets of every window match, and the matched item IDs per text."""
    index = FMIndex(np.insert(words.codes + FIRST_WORD, words.bounds[1:], BOUNDARY))
    code_to_symbol = (
        pc.add(pc.index_in(windows.vocabulary, words.vocabulary), FIRST_WORD)
        .fill_null(-1)
        .to_numpy()
    )
    symbols = code_to_symbol[windows.codes]
    # Skip windows with a word outside the shard's vocabulary, since they cannot match.
    missing_cumsum = np.r_[0, np.cumsum(symbols < 0)]
    candidates = np.flatnonzero(
        missing_cumsum[windows.ends] == missing_cumsum[windows.ends - windows.lengths]
    )
    low, high = index.search(
        symbols, windows.ends[candidates], windows.lengths[candidates]
    )
    matched_windows = np.repeat(candidates, high - low)
    positions = index.locate(concat_ranges(low, high - low))
    rows = (
        np.searchsorted(
            words.bounds + np.arange(len(words.bounds)), positions, side="right"
        )
        - 1
    )

    unique_windows = np.unique(matched_windows)
    items_by_window = dict(
        zip(unique_windows.tolist(), windows.owners.take(unique_windows).to_pylist())
    )
    item_ids = defaultdict(set)
    for row, window_id in set(zip(rows.tolist(), matched_windows.tolist())):
        item_ids[row].update(
            windows.ids[item_index] for item_index in items_by_window[window_id]
        )
    return (
        positions - rows,
        positions - rows + windows.lengths[matched_windows],
        item_ids,
    )


def _merge_hit_spans(
    texts: pa.Array, words: WordBatch, hit_mask: np.ndarray
) -> pa.Array:
    """Merge consecutive matched words into spans for each text."""
    padded = np.r_[False, hit_mask, False]
    continues_span = padded[1:] & padded[:-1]
    continues_span[words.bounds] = False
    starts = np.flatnonzero(padded[1:] > continues_span)
    ends = np.flatnonzero(padded[:-1] > continues_span)
    rows = np.searchsorted(words.bounds, starts, side="right") - 1
    data, text_bounds = unpack(texts)
    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    text_starts = to_char_offsets(text_bounds[rows])
    word_offsets = words.bounds[rows]
    fields = [
        to_char_offsets(words.starts[starts]) - text_starts,
        to_char_offsets(words.ends[ends - 1]) - text_starts,
    ]
    fields += [starts - word_offsets, ends - word_offsets]
    spans = pa.StructArray.from_arrays(
        [field.astype(np.int32) for field in fields], fields=list(SPAN_ARROW_TYPE)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, words.bounds).astype(np.int32), spans
    )
