"""Store token ids in files using directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each id is replaced by its frequency rank in the file, and the rank is split into chunks, low bits first. Level 0
holds the first chunk of every token, level 1 the second chunk of those that need one, and so on. Each level has a
continuation bitmap whose rank directory gives a token's position in the next level. Any token can therefore be
read with a few lookups, optionally from a memory-mapped file, without decoding a block.

File layout: ``MAGIC``, the section count, the section sizes in bytes, the sections (each padded to eight bytes),
and a line feed. Numbers are little-endian. The sections follow ``HEADER_DTYPES``, then ``LEVEL_DTYPES`` per level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refrainery.execution import (
    broadcast_if_small,
    materialize,
    get_shuffle_partitions,
    estimate_table_bytes,
)
from refrainery.llm.batches import pack, iter_text_slices
from refrainery.llm.bits import RankBitVector
from refrainery.llm.tokens import (
    TOKEN_ID_DTYPE,
    Encoder,
    to_encoder_input,
    read_tokenizer,
)
from refrainery.sources.folders import publish

MAGIC = b"TOKDAC01"
# (shard, file index within the shard), doc ids, doc id null mask, document token offsets, token ids by rank.
HEADER_DTYPES = ("<i8", "<i8", "?", "<i8", "<u4")
# The chunks, then the continuation bitmap and the two parts of its rank directory.
LEVEL_DTYPES = ("u1", "<u8", "<u4", "u1")
FIRST_CHUNK_BITS, LATER_CHUNK_BITS = 8, 4
TOKENS_PER_BATCH = 2**20
POSITIONS_PER_BUCKET = 2**22


@dataclass(frozen=True)
class TokenFile:
    """The tokenized documents in one file. Document ``i`` spans tokens ``bounds[i]`` to ``bounds[i + 1]``."""

    order: np.ndarray
    doc_ids: np.ndarray
    id_is_null: np.ndarray
    bounds: np.ndarray
    ids_by_rank: np.ndarray
    levels: list[tuple[np.ndarray, RankBitVector]]

    @classmethod
    def of(
        cls,
        order: tuple[int, int],
        doc_ids: pa.Array,
        ids: np.ndarray,
        bounds: np.ndarray,
    ) -> TokenFile:
        counts = np.zeros(int(ids.max()) + 1, np.int64)
        np.add.at(counts, ids, 1)
        ids_by_rank = np.argsort(-counts, kind="stable")
        remaining = np.argsort(ids_by_rank).astype(
            np.uint16 if len(counts) <= 2**16 else np.uint32
        )[ids]
        levels = []
        while len(remaining):
            bits = LATER_CHUNK_BITS if levels else FIRST_CHUNK_BITS
            chunks = (remaining & 2**bits - 1).astype(np.uint8)
            has_more = remaining >= 2**bits
            if levels:
                chunks = (
                    chunks[::2] | np.pad(chunks[1::2], (0, len(chunks) % 2)) << bits
                )
            levels.append((chunks, RankBitVector.of(has_more)))
            remaining = remaining.compress(has_more) >> bits
        filled_ids = doc_ids.fill_null(0).to_numpy()
        null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
        return cls(
            np.array(order),
            filled_ids,
            null_mask,
            bounds,
            ids_by_rank[: np.count_nonzero(counts)].astype(TOKEN_ID_DTYPE),
            levels,
        )

    @classmethod
    def from_buffer(cls, buffer) -> TokenFile:
        """Open a token file from its bytes or a ``numpy.memmap``. Only the section sizes are read eagerly."""
        data = np.frombuffer(buffer, np.uint8)
        if data[:8].tobytes() != MAGIC:
            raise ValueError("not a token file")
        num_sections = int(data[8:16].view("<i8")[0])
        sizes = data[16 : 16 + 8 * num_sections].view("<i8")
        starts = 16 + 8 * num_sections + np.r_[0, np.cumsum(sizes + -sizes % 8)]
        if starts[-1] + 1 != len(data):
            raise ValueError("the token file is incomplete")
        dtypes = HEADER_DTYPES + LEVEL_DTYPES * num_sections
        sections = [
            data[start : start + size].view(dtype)
            for start, size, dtype in zip(starts, sizes, dtypes)
        ]
        level_starts = range(len(HEADER_DTYPES), num_sections, len(LEVEL_DTYPES))
        levels = [
            (sections[i], RankBitVector(*sections[i + 1 : i + len(LEVEL_DTYPES)]))
            for i in level_starts
        ]
        return cls(*sections[: len(HEADER_DTYPES)], levels)

    def to_bytes(self) -> bytes:
        """Serialize the file without its trailing line feed, which Spark's writer adds."""
        arrays = [
            self.order,
            self.doc_ids,
            self.id_is_null,
            self.bounds,
            self.ids_by_rank,
        ]
        for chunks, continuation in self.levels:
            arrays += [
                chunks,
                continuation.words,
                continuation.block_ranks,
                continuation.word_ranks,
            ]
        sections = [
            array.astype(dtype).tobytes()
            for array, dtype in zip(
                arrays, HEADER_DTYPES + LEVEL_DTYPES * len(self.levels)
            )
        ]
        sizes = np.array([len(sections), *map(len, sections)], "<i8").tobytes()
        return b"".join(
            [
                MAGIC,
                sizes,
                *(section + bytes(-len(section) % 8) for section in sections),
            ]
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at arbitrary ``positions`` in the file."""
        ranks = np.zeros(len(positions), np.uint32)
        active_indices = np.arange(len(positions))
        shift = 0
        for chunks, continuation in self.levels:
            values = (
                chunks[positions >> 1] >> (positions & 1) * LATER_CHUNK_BITS & 15
                if shift
                else chunks[positions]
            )
            ranks[active_indices] |= values.astype(np.uint32) << shift
            shift += LATER_CHUNK_BITS if shift else FIRST_CHUNK_BITS
            has_more = continuation.at(positions)
            active_indices = active_indices[has_more]
            positions = continuation.rank(positions[has_more])
        return self.ids_by_rank[ranks]

    def between(self, start: int, end: int) -> np.ndarray:
        """Return the ids in ``[start, end)``. The range stays contiguous, so each level needs two rank queries."""
        return self.ids_by_rank[self._ranks_between(start, end, 0)]

    def _ranks_between(self, start: int, end: int, level: int) -> np.ndarray:
        if start == end:
            return np.zeros(0, np.uint32)
        chunks, continuation = self.levels[level]
        if level:
            packed = chunks[start // 2 : (end + 1) // 2]
            ranks = np.stack([packed & 15, packed >> LATER_CHUNK_BITS], axis=1).ravel()[
                start % 2 :
            ][: end - start]
        else:
            ranks = chunks[start:end]
        flags = np.unpackbits(
            continuation.words.view(np.uint8)[start // 8 : end // 8 + 1],
            bitorder="little",
        )
        high_bits = self._ranks_between(
            *continuation.rank(np.array([start, end])).tolist(), level + 1
        )
        ranks = ranks.astype(np.uint32)
        continued_indices = np.flatnonzero(flags[start % 8 :][: end - start].view(bool))
        ranks[continued_indices] |= high_bits << (
            LATER_CHUNK_BITS if level else FIRST_CHUNK_BITS
        )
        return ranks


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str | None = None,
    tokens_per_file: int = 2**23,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> None:
    """Tokenize whole texts, append end id 0 to each, and write them by ascending doc id to a new ``output_dir``.

    The output contains ``files``, each with whole documents and about ``tokens_per_file`` ids, and a Parquet
    ``manifest`` (file, first_token, n_tokens). Spark's writer commits the files, so task retries leave no orphans.

    A null or empty text yields only the end id. Null doc ids sort last, ties are broken by a hash of the text,
    and duplicate rows are preserved. Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer(tokenizer_path)

    def iter_file_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        encoder, parts = Encoder(tokenizer_json), []
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                ids, bounds = encoder.encode(batch["text"][row_slice])
                parts.append(
                    (batch["doc_id"][row_slice].to_pylist(), ids, np.diff(bounds))
                )
                if sum(len(ids) for _, ids, _ in parts) >= tokens_per_file:
                    yield parts
                    parts = []
        if parts:
            yield parts

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_index, parts in enumerate(iter_file_parts(batches)):
            doc_ids, ids, lengths = zip(*parts)
            file = TokenFile.of(
                (TaskContext.get().partitionId(), file_index),
                pa.array(
                    [doc_id for part_doc_ids in doc_ids for doc_id in part_doc_ids],
                    pa.int64(),
                ),
                np.concatenate(ids),
                np.r_[0, np.cumsum(np.concatenate(lengths))],
            )
            yield pa.record_batch({"content": pa.array([file.to_bytes()], pa.binary())})

    def write(path: str) -> None:
        sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
        texts = docs.select(
            F.col(id_col).cast("bigint").alias("doc_id"),
            to_encoder_input(text_col).alias("text"),
        )
        sorted_texts = texts.repartitionByRange(
            get_shuffle_partitions(spark), *sort_keys
        ).sortWithinPartitions(*sort_keys)
        # The text writer emits each value's bytes unchanged and works on any file system Spark supports.
        contents = sorted_texts.mapInArrow(encode, "content binary").select(
            F.col("content").cast("string")
        )
        contents.write.option("maxRecordsPerFile", 1).text(
            f"{path}/files", compression="none", lineSep="\n"
        )
        _build_manifest(_read_binary_files(spark, path)).write.parquet(
            f"{path}/manifest"
        )

    publish(spark, output_dir, write)


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, row in _parse_token_files(batches):
            _, batch_starts = np.unique(
                file.bounds[:-1] // TOKENS_PER_BATCH, return_index=True
            )
            for start, end in zip(batch_starts, [*batch_starts[1:], len(file.doc_ids)]):
                bounds = file.bounds[start : end + 1]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            file.doc_ids[start:end], mask=file.id_is_null[start:end]
                        ),
                        "start": row["first_token"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": pack(
                            file.between(bounds[0], bounds[-1]),
                            (bounds - bounds[0]) * TOKEN_ID_DTYPE.itemsize,
                        ),
                    }
                )

    manifest = spark.read.parquet(f"{input_dir}/manifest")
    (manifest_bytes,) = manifest.agg(estimate_table_bytes("file")).first()
    files_with_offsets = _read_binary_files(spark, input_dir).join(
        broadcast_if_small(manifest, manifest_bytes), "file"
    )
    return files_with_offsets.mapInArrow(
        decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def lookup_tokens(positions: DataFrame, input_dir: str) -> DataFrame:
    """Return (position, token_id) for each distinct in-range ``position``, using random access."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, row in _parse_token_files(batches):
            requested = np.array(row["positions"])
            token_ids = file.at(requested - row["first_token"])
            yield pa.record_batch(
                {"position": requested, "token_id": token_ids.astype(np.int64)}
            )

    spark = positions.sparkSession
    width = POSITIONS_PER_BUCKET
    bucket_expr = f"explode(sequence(first_token DIV {width}, (first_token + n_tokens - 1) DIV {width})) AS bucket"
    file_ranges = spark.read.parquet(f"{input_dir}/manifest").selectExpr(
        "*", bucket_expr
    )
    requested = positions.selectExpr(
        "bigint(position) AS position", f"position DIV {width} AS bucket"
    ).distinct()
    matched = requested.join(file_ranges, "bucket").filter(
        "position >= first_token AND position < first_token + n_tokens"
    )
    file_lookups = matched.groupBy("file", "first_token", "bucket").agg(
        F.collect_list("position").alias("positions")
    )
    return (
        _read_binary_files(spark, input_dir)
        .join(file_lookups, "file")
        .mapInArrow(look_up, "position bigint, token_id bigint")
    )


def _read_binary_files(spark: SparkSession, input_dir: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .load(f"{input_dir}/files")
        .selectExpr("_metadata.file_name AS file", "content")
    )


def _parse_token_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[TokenFile, dict]]:
    for batch in batches:
        for content, row in zip(
            batch["content"], batch.drop_columns("content").to_pylist()
        ):
            yield TokenFile.from_buffer(content.as_buffer()), row


def _build_manifest(files: DataFrame) -> DataFrame:
    """Compute each file's global token offset from running sums within shards and over the shard totals."""

    def extract_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, row in _parse_token_files(batches):
            metadata = {
                "shard": file.order[:1],
                "number": file.order[1:],
                "n_tokens": file.bounds[-1:],
            }
            yield pa.record_batch({"file": [row["file"]], **metadata})

    file_sizes = materialize(
        files.mapInArrow(
            extract_metadata,
            "file string, shard bigint, number bigint, n_tokens bigint",
        )
    )
    shards = file_sizes.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    shards = shards.withColumn(
        "before", F.sum("total").over(Window.orderBy("shard")) - F.col("total")
    )
    offset_in_shard = F.sum("n_tokens").over(
        Window.partitionBy("shard").orderBy("number")
    ) - F.col("n_tokens")
    return file_sizes.join(shards, "shard").select(
        "file", (F.col("before") + offset_in_shard).alias("first_token"), "n_tokens"
    )
