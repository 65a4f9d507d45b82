"""Align two tokenizations of the same text, for model distillation or embedding transfer.

Each token is a byte interval of the text. Tokens from both tokenizers are sorted together by start offset, and a
new group begins wherever a start offset reaches the running maximum of the end offsets. Overlapping tokens within
a group are paired. Alignment runs map-side; only counts of token ID pairs are shuffled.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from refrainery.execution import BROADCAST_BYTES, repartition_if_small
from refrainery.functions.sets import pack as pack_lists
from refrainery.llm.batches import SPACE, pack, iter_text_slices, unpack
from refrainery.llm.frames import (
    join_lookup,
    unused_column_name,
    materialize,
    text_bytes,
    with_struct_fields,
)
from refrainery.llm.tokens import Encoder

DEFAULT_A = "byte_bpe_50k.json"
DEFAULT_B = "piece_bpe_32k.model"
# The byte range boundaries that two overlapping tokens must share to be linked.
LINK_RULES = {
    "overlap": (),
    "start": ("starts",),
    "end": ("ends",),
    "equal": ("starts", "ends"),
}
# Alignment needs on the order of a hundred bytes of working memory per byte of text.
SLICE_BYTES = 256 * 1024
# Per-worker word cache size. Frequent words tend to appear early, so the earliest entries are kept.
REMEMBERED_WORDS = 150_000
# Character classes that a byte-level BPE splits between, keyed by the first letter of the Unicode category.
CHARACTER_CLASSES = {
    "L": "letter",
    "N": "number",
    "M": "other",
    "P": "other",
    "S": "other",
}
ID_BITS, ID_BYTES = 32, 4
BYTES_PER_PAIR = 64
COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
INT_ARRAY_COLUMNS = ("a_ids", "b_ids", "a_sizes", "b_sizes", "a_links", "b_links")
OUTPUT_TYPES = dict.fromkeys(INT_ARRAY_COLUMNS, "array<int>") | {
    "pairs": "array<bigint>",
    "groups": "string",
}


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file: a byte-level BPE from the ``tokenizers`` library, or a SentencePiece model."""

    contents: bytes

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a tokenizer file on the driver. Its contents are broadcast, so executors need no local copy."""
        return cls(Path(path).read_bytes())

    @cached_property
    def tokenizer(self) -> ByteLevel | SentencePieceEncoder:
        """The tokenizer, built once per Python worker and reused across tasks."""
        return (
            ByteLevel(self.contents)
            if self.contents.startswith(b"{")
            else SentencePieceEncoder(self.contents)
        )


class ByteLevel:
    """A byte-level BPE tokenizer that prepends a space to each text and encodes special tokens as plain text."""

    def __init__(self, contents: bytes):
        config = json.loads(contents)
        config["added_tokens"] = [
            token for token in config["added_tokens"] if not token["special"]
        ]
        self.encoder = Encoder(json.dumps(config))
        # The vocabulary maps printable bytes to themselves and all other bytes to code points starting at U+0100.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        non_printable = sorted(set(range(0x100)) - set(printable))
        to_latin1 = dict(enumerate(non_printable, 0x100))
        token_bytes = {
            i: entry.translate(to_latin1).encode("latin-1")
            for entry, i in config["model"]["vocab"].items()
        }
        token_bytes |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self.spellings = pa.array(
            [token_bytes.get(i, b"") for i in range(max(token_bytes) + 1)], pa.binary()
        )
        self.by_kind = (
            self.encoder.word_openers is not None and not config["added_tokens"]
        )

    def splits(self, prev_char: str, next_char: str) -> bool:
        """Return whether there is always a token boundary between two characters.

        An apostrophe may start a contraction suffix, so a boundary after one is never guaranteed.
        """
        prev_class = _classify_character(prev_char)
        next_class = _classify_character(next_char)
        return (
            self.by_kind
            and prev_char != "'"
            and prev_class not in (None, "space", next_class)
            and next_class is not None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = self.encoder.encode(_prepend_space(texts))
        self.encoder.forget_all_but(REMEMBERED_WORDS)
        return np.delete(ids, offsets[1:] - 1).astype(np.int32), np.diff(offsets) - 1


class SentencePieceEncoder:
    """A SentencePiece tokenizer. The model prepends a space to each text itself.

    A BPE model, whose scores are merge ranks, cannot merge a space with the preceding character unless some piece
    contains both. If no piece does, texts are split into words and only uncached words are passed to the model.
    """

    def __init__(self, contents: bytes):
        self.model = SentencePieceProcessor(model_proto=contents)
        token_ids = range(self.model.vocab_size())
        token_bytes = [self._spelling(token_id) for token_id in token_ids]
        self.spellings = pa.array(token_bytes, pa.binary())
        is_bpe = all(
            score.is_integer() for score in self.model.get_score(list(token_ids))
        )
        self.by_word = is_bpe and not any(
            b" " in piece.lstrip(b" ") for piece in token_bytes
        )
        self.joined = {
            pair
            for piece in token_bytes
            for pair in pairwise(piece.decode(errors="ignore"))
        }
        self.known: dict[bytes, bytes] = {}

    def _spelling(self, number: int) -> bytes:
        piece = self.model.id_to_piece(number)
        return (
            bytes.fromhex(piece[3:5])
            if self.model.is_byte(number)
            else piece.replace("▁", " ").encode()
        )

    def splits(self, prev_char: str, next_char: str) -> bool:
        """Return whether there is always a token boundary between two characters."""
        return self.by_word and (prev_char, next_char) not in self.joined

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self.by_word:
            ids, offsets = unpack(self._ids(texts.to_pylist()))
            return ids.view(np.int32), np.diff(offsets) // ID_BYTES
        data, text_offsets = unpack(_prepend_space(texts))
        is_boundary = np.r_[False, (data[1:] == SPACE) & (data[:-1] != SPACE), False]
        is_boundary[text_offsets - 1], is_boundary[text_offsets] = False, True
        word_offsets = np.flatnonzero(is_boundary)
        words = pack(data, word_offsets).dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        encodings = np.fromiter(
            map(self.known.get, unique_words), object, len(unique_words)
        )
        cache_misses = np.flatnonzero(~encodings.astype(bool))
        encodings[cache_misses] = self._ids(
            [word[1:] for word in unique_words[cache_misses]]
        ).to_numpy(zero_copy_only=False)
        to_cache = cache_misses[: REMEMBERED_WORDS - len(self.known)]
        self.known.update(zip(unique_words[to_cache], encodings[to_cache]))
        ids, offsets = unpack(pa.array(encodings, pa.binary()).take(words.indices))
        return (
            ids.view(np.int32),
            np.diff(offsets[np.searchsorted(word_offsets, text_offsets)]) // ID_BYTES,
        )

    def _ids(self, texts: list[bytes]) -> pa.Array:
        ids = (
            self.model.encode([text.decode() for text in texts], num_threads=1)
            if texts
            else []
        )
        return pack(
            np.fromiter(chain.from_iterable(ids), np.int32),
            np.cumsum([0, *map(len, ids)]) * ID_BYTES,
        )


@dataclass(frozen=True)
class TokenBatch:
    """Tokens for a batch of texts, with their byte ranges in the concatenated texts and the ``counts`` per text."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def from_byte(self, start: int) -> TokenBatch:
        """Drop the tokens that begin before byte offset ``start``, which must fall within the first text."""
        first_index = np.searchsorted(self.starts, start)
        counts = np.r_[self.counts[0] - first_index, self.counts[1:]]
        return TokenBatch(
            self.ids[first_index:],
            self.starts[first_index:],
            self.ends[first_index:],
            counts,
        )


def align_tokens(
    docs: DataFrame,
    a: Vocabulary | None = None,
    b: Vocabulary | None = None,
    link: str = "overlap",
    text: str = "text",
    outputs: Sequence[str] = tuple(OUTPUT_TYPES),
) -> DataFrame:
    """Tokenize each full text, prefixed with a space, with both ``a`` and ``b``, and add alignment columns.

    The defaults are the byte-level BPE and the SentencePiece model in ``$TOKENIZER_DIR``. The added columns are:

    - ``n_a``, ``n_b``, ``n_groups`` and ``n_links``: token, group and link counts;
    - ``a_ids`` and ``b_ids``: token IDs, excluding special tokens;
    - ``a_sizes`` and ``b_sizes``: each side's token count per group; a group ends at each shared token boundary;
    - ``groups``: the groups serialized as ``a1,a2|b1;a3|b2,b3``;
    - ``a_links`` and ``b_links``: zero-based indices of the tokens linked by the chosen rule in ``LINK_RULES``;
    - ``pairs``: the two IDs of each link, packed as ``a_id * 2 ** 32 + b_id``.

    The full output is about 15 times the size of the text, so request only the ``outputs`` you need; the counts
    are always added. Very long texts are aligned in passages, split at token boundaries guaranteed on both sides.
    Splits can occur at line breaks, punctuation and digits as well as spaces, so only a single very long word has
    to be aligned unsplit.

    Texts that are null, empty, malformed, or do not round-trip through both tokenizers get zero counts, empty
    arrays and an empty ``groups``. Duplicate rows get identical results, and empty input yields empty output.
    Input columns are preserved unless an output column has the same name, in which case they are overwritten.
    """
    if link not in LINK_RULES:
        raise ValueError(f"choose a link rule among {', '.join(LINK_RULES)}")
    if not set(outputs) <= OUTPUT_TYPES.keys():
        raise ValueError(f"choose outputs among {', '.join(OUTPUT_TYPES)}")
    broadcast_vocabs = docs.sparkSession.sparkContext.broadcast(
        [
            a or _load_default_vocabulary(DEFAULT_A),
            b or _load_default_vocabulary(DEFAULT_B),
        ]
    )
    column_types = dict.fromkeys(COUNT_COLUMNS, "bigint") | {
        name: OUTPUT_TYPES[name] for name in outputs
    }
    slice_bytes = SLICE_BYTES

    @F.arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
    )
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizers = [vocabulary.tokenizer for vocabulary in broadcast_vocabs.value]

        def align_texts(texts: pa.Array, start: int = 0) -> pa.RecordBatch:
            token_batches = (
                tokens.from_byte(start) for tokens in _tokenize(texts, tokenizers)
            )
            return _build_alignment(
                *token_batches, LINK_RULES[link], list(column_types)
            )

        for texts in (
            batch[rows]
            for batch in batches
            if len(batch)
            for rows in iter_text_slices(batch, slice_bytes)
        ):
            # Only the last text in a slice can exceed the slice size.
            is_oversized = len(last_text := texts[-1].as_py()) > slice_bytes
            if len(short_texts := texts[:-1] if is_oversized else texts):
                yield align_texts(short_texts).to_struct_array()
            if is_oversized:
                alignments = [
                    align_texts(pa.array([passage]), start)
                    for passage, start in _split_passages(
                        last_text, tokenizers, slice_bytes
                    )
                ]
                yield _merge_passage_alignments(
                    pa.concat_batches(alignments)
                ).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not evaluate it twice when filtering on its result.
    return with_struct_fields(
        repartition_if_small(docs),
        align.asNondeterministic()(text_bytes(F.try_validate_utf8(text))),
    )


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Return one row per linked (``a_id``, ``b_id``) with its packed ``pair``, link ``count`` and ``best`` flag.

    A pair is best if it has the highest count for its ``b_id``, including ties. Duplicate rows are each counted.
    """
    counts = aligned_df.select(F.explode("pairs").alias("pair")).groupBy("pair").count()
    id_columns = {
        "a_id": F.shiftright("pair", ID_BITS),
        "b_id": F.col("pair") % 2**ID_BITS,
    }
    counts = counts.withColumns(
        {name: value.cast("int") for name, value in id_columns.items()}
    )
    # Each window partition is bounded by the size of the other tokenizer's vocabulary.
    return counts.withColumn(
        "best", F.expr("count = max(count) OVER (PARTITION BY b_id)")
    )


def score_links(aligned_df: DataFrame) -> DataFrame:
    """Score each row by how frequent its links are across the dataset, adding ``n_best`` and ``count_sum``.

    Rows without links get zeros. The input is materialized once and scanned twice, so drop unneeded columns first;
    only ``pairs`` is used. Input columns are preserved unless overwritten by an output column of the same name.
    """
    row_id_col = unused_column_name(aligned_df, "_row")
    aligned_df = materialize(
        aligned_df.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    links = aligned_df.select(
        F.col(row_id_col).alias("key"), F.explode("pairs").alias("pair")
    )
    links_with_counts = _join_pair_counts(links, materialize(count_links(aligned_df)))
    totals = links_with_counts.groupBy("key").agg(
        F.count_if("best").alias("n_best"), F.sum("count").alias("count_sum")
    )
    scored_df, lookup_col = join_lookup(aligned_df, F.col(row_id_col), totals)
    scores = {
        name: F.coalesce(F.col(lookup_col)[name], F.lit(0))
        for name in ("n_best", "count_sum")
    }
    return scored_df.withColumns(scores).drop(row_id_col, lookup_col)


def _join_pair_counts(links: DataFrame, counts: DataFrame) -> DataFrame:
    """Join ``links`` to their pair ``counts``, broadcasting frequent pairs to avoid shuffle skew.

    Fewer than ``n`` pairs can each account for more than ``1/n`` of all links. Those pairs fit in a broadcast even
    when the full table does not, and none of the remaining pairs is a hot key.
    """
    max_broadcast_pairs = max(BROADCAST_BYTES // BYTES_PER_PAIR, 1)
    num_pairs, num_links = counts.agg(F.count("*"), F.sum("count")).first()
    if num_pairs <= max_broadcast_pairs:
        return links.join(F.broadcast(counts), "pair")
    is_frequent = F.col("count") > num_links // max_broadcast_pairs
    frequent = F.broadcast(counts.filter(is_frequent))
    rare = counts.filter(~is_frequent).hint("merge")
    return links.join(frequent, "pair").union(
        links.join(frequent, "pair", "left_anti").join(rare, "pair")
    )


def _load_default_vocabulary(name: str) -> Vocabulary:
    return Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], name))


def _prepend_space(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(
        pa.scalar(b"", texts.type), texts, pa.scalar(b" ", texts.type)
    )


@cache
def _classify_character(character: str) -> str | None:
    """Return a ``CHARACTER_CLASSES`` value or ``space``, or None if Unicode or tokenizer versions might disagree."""
    if character in " \t\n\r":
        return "space"
    legacy_class, current_class = (
        CHARACTER_CLASSES.get(ucd.category(character)[0])
        for ucd in (unicodedata.ucd_3_2_0, unicodedata)
    )
    return current_class if legacy_class == current_class else None


def _split_passages(
    text: bytes, tokenizers: list[ByteLevel | SentencePieceEncoder], size: int
) -> Iterator[tuple[bytes, int]]:
    """Split a text roughly every ``size`` bytes, at the next token boundary guaranteed by all ``tokenizers``.

    Each passage after the first is prefixed with the preceding character, which absorbs the leading space added
    during tokenization. Yields each passage with the number of prefix bytes to skip, including that space.
    """
    chars = text.decode()
    step = max(size * len(chars) // len(text), 1)
    start = 0
    while start < len(chars):
        candidates = range(start + step, len(chars))
        boundaries = (
            i
            for i in candidates
            if all(tokenizer.splits(chars[i - 1], chars[i]) for tokenizer in tokenizers)
        )
        end = next(boundaries, len(chars))
        prefix = chars[start - 1].encode() if start else b""
        yield prefix + chars[start:end].encode(), len(prefix) + 1 if prefix else 0
        start = end


def _merge_passage_alignments(passages: pa.RecordBatch) -> pa.RecordBatch:
    """Merge the alignments of a text's ``passages``. If any passage has no tokens, the alignment is empty."""
    counts = {name: passages[name].to_numpy() for name in COUNT_COLUMNS}
    if not counts["n_a"].all():
        return passages.take([counts["n_a"].argmin()])

    def merge_column(name: str) -> pa.Array:
        if name in COUNT_COLUMNS:
            return pa.array(counts[name].sum(keepdims=True))
        if name == "groups":
            return pa.array([";".join(passages[name].to_pylist())])
        values = passages[name].flatten().to_numpy()
        if count_col := {"a_links": "n_a", "b_links": "n_b"}.get(name):
            values = values + np.repeat(
                (np.cumsum(counts[count_col]) - counts[count_col]).astype(np.int32),
                counts["n_links"],
            )
        return pack_lists(values, np.array([len(values)]))

    return pa.record_batch({name: merge_column(name) for name in passages.column_names})


def _tokenize(
    texts: pa.Array, tokenizers: list[ByteLevel | SentencePieceEncoder]
) -> list[TokenBatch]:
    """Return one token batch per tokenizer. Texts that do not round-trip through every tokenizer get no tokens."""
    encodings = []
    is_valid = pc.binary_length(texts).to_numpy() > 0
    for tokenizer in tokenizers:
        ids, counts = tokenizer.encode(texts)
        data, offsets = unpack(tokenizer.spellings.take(ids))
        decoded = pack(data, offsets[np.r_[0, np.cumsum(counts)]])
        is_valid &= pc.equal(decoded, _prepend_space(texts)).to_numpy(
            zero_copy_only=False
        )
        encodings.append((ids, np.diff(offsets), counts))
    token_batches = []
    for ids, lengths, counts in encodings:
        token_mask = np.repeat(is_valid, counts)
        ends = np.cumsum(lengths[token_mask])
        token_batches.append(
            TokenBatch(
                ids[token_mask], ends - lengths[token_mask], ends, counts * is_valid
            )
        )
    return token_batches


def coalesce(a: TokenBatch, b: TokenBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return overlapping token pairs in text order: indices into ``a`` and ``b``, and whether each starts a group."""
    starts = np.r_[a.starts, b.starts]
    ends = np.r_[a.ends, b.ends]
    is_from_b = np.arange(len(starts)) >= len(a.ids)
    order = np.lexsort((is_from_b, starts))
    starts = starts[order]
    ends = ends[order]
    is_from_b = is_from_b[order]
    is_group_start = starts >= np.r_[0, np.maximum.accumulate(ends)][:-1]
    # Every token except the first in a group overlaps the most recent token from the other side.
    overlap_indices = np.flatnonzero(~is_group_start)
    b_running_count = np.cumsum(is_from_b)[overlap_indices]
    return (
        overlap_indices - b_running_count,
        b_running_count - 1,
        is_group_start[overlap_indices - 1],
    )


def _build_alignment(
    a: TokenBatch, b: TokenBatch, shared_boundaries: tuple[str, ...], columns: list[str]
) -> pa.RecordBatch:
    a_idx, b_idx, is_group_start = coalesce(a, b)
    a_sizes = np.diff(a_idx[is_group_start], append=len(a.ids))
    b_sizes = np.diff(b_idx[is_group_start], append=len(b.ids))
    a_offsets = np.r_[0, np.cumsum(a.counts)]
    b_offsets = np.r_[0, np.cumsum(b.counts)]
    n_groups = np.diff(np.searchsorted(a_idx[is_group_start], a_offsets))
    for boundary in shared_boundaries:
        is_linked = getattr(a, boundary)[a_idx] == getattr(b, boundary)[b_idx]
        a_idx, b_idx = a_idx[is_linked], b_idx[is_linked]
    n_links = np.diff(np.searchsorted(a_idx, a_offsets))
    arrays = [
        (a.ids, a.counts),
        (b.ids, b.counts),
        (a_sizes, n_groups),
        (b_sizes, n_groups),
    ]
    arrays += [
        (a_idx - np.repeat(a_offsets[:-1], n_links), n_links),
        (b_idx - np.repeat(b_offsets[:-1], n_links), n_links),
    ]
    fields = dict(zip(COUNT_COLUMNS, (a.counts, b.counts, n_groups, n_links)))
    fields |= {
        name: pack_lists(values.astype(np.int32), sizes)
        for name, (values, sizes) in zip(INT_ARRAY_COLUMNS, arrays)
    }
    fields["pairs"] = pack_lists(
        a.ids[a_idx].astype(np.int64) << ID_BITS | b.ids[b_idx], n_links
    )
    if "groups" in columns:
        fields["groups"] = _serialize_groups(a, b, a_sizes, b_sizes)
    return pa.record_batch(fields).select(columns)


def _serialize_groups(
    a: TokenBatch, b: TokenBatch, a_sizes: np.ndarray, b_sizes: np.ndarray
) -> pa.Array:
    run_lengths = np.column_stack([a_sizes, b_sizes]).ravel()
    is_from_b = np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)
    ids = np.empty(len(is_from_b), np.int32)
    ids[~is_from_b], ids[is_from_b] = a.ids, b.ids
    data, offsets = unpack(
        _build_decimal_strings(int(ids.max(initial=0)).bit_length()).take(ids)
    )
    data = data.copy()
    data[offsets[np.cumsum(run_lengths)] - 1] = np.tile(
        np.frombuffer(b"|;", np.uint8), len(a_sizes)
    )
    return pc.ascii_rtrim(
        pack(data, offsets[np.r_[0, np.cumsum(a.counts + b.counts)]]).view(pa.string()),
        ";",
    )


@cache
def _build_decimal_strings(bits: int) -> pa.Array:
    """Build a lookup table of comma-terminated decimal strings for the integers in ``range(2**bits)``."""
    return pa.array([b"%d," % number for number in range(2**bits)], pa.binary())
