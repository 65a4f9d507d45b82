"""Word vectors from latent semantic analysis: words are similar if they occur in similar songs.

The leading singular vectors of the song-word matrix are computed by subspace iteration (Halko et al., 2011).
Vectors stay distributed and are looked up with joins; only their moment matrix is collected to the driver.
Songs are partitioned into blocks of bounded size. In each pass, a block fetches each of its word vectors once and
emits one partial sum per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from refrainery.execution import (
    broadcast_if_small,
    checkpoint_with_metrics,
    repartition_full_width,
    materialize,
)
from refrainery.functions.sets import owners, pack, unpack
from refrainery.functions.text import words
from refrainery.operators.learning.partners import find_approximate_neighbors
from refrainery.operators.learning.vectors import (
    as_matrix,
    random_sign_vector,
    to_unit_length,
    estimate_vector_bytes,
    vector_sum,
)
from refrainery.operators.relational import top_k

TEXT_BYTES_PER_BLOCK = 32 * 1024 * 1024
VECTOR_SUM_SCHEMA = pa.schema({"id": pa.int64(), "vector": pa.list_(pa.float64())})


def fit_word_vectors(
    songs: DataFrame,
    dimensions: int = 48,
    min_songs: int = 5,
    passes: int = 4,
    seed: int = 42,
) -> DataFrame:
    """Fit a unit ``vector`` for every ``word`` that occurs in at least ``min_songs`` songs."""
    blocks, num_blocks = _build_song_blocks(songs)
    block_words = blocks.select(
        "block", F.posexplode(F.arrays_zip("word", "songs")).alias("slot", "entry")
    )
    block_words = block_words.select("block", "slot", "entry.*").withColumn(
        "id", F.xxhash64("word")
    )
    frequencies = (
        block_words.groupBy("id", "word")
        .agg(F.sum("songs").alias("songs"))
        .where(F.col("songs") >= min_songs)
    )
    vocabulary, metrics = checkpoint_with_metrics(frequencies, words=F.count("*"))
    word_slots = materialize(
        block_words.join(vocabulary, "id", "left_semi").select("block", "slot", "id")
    )
    grouped_blocks = repartition_full_width(
        blocks.select("block", "slots", "lengths"), "block", at_least=num_blocks
    ).groupBy("block")

    vectors = vocabulary.withColumn(
        "vector", random_sign_vector("id", dimensions, seed)
    )
    for _ in range(passes if metrics["words"] else 0):
        basis = _whiten_vectors(vectors, dimensions).select("id", "vector")
        block_vectors = word_slots.join(
            broadcast_if_small(
                basis, estimate_vector_bytes(metrics["words"], dimensions)
            ),
            "id",
        )
        cogrouped = grouped_blocks.cogroup(
            repartition_full_width(block_vectors, "block", at_least=num_blocks).groupBy(
                "block"
            )
        )
        sums = (
            cogrouped.applyInArrow(
                _sum_song_means, from_arrow_schema(VECTOR_SUM_SCHEMA)
            )
            .groupBy("id")
            .agg(vector_sum(dimensions))
        )
        mean = F.transform(
            "vector", lambda total: (total / F.col("songs")).cast("float")
        )
        vectors = materialize(sums.join(vocabulary, "id").withColumn("vector", mean))
    return to_unit_length(vectors).select("word", "vector")


def _build_song_blocks(songs: DataFrame) -> tuple[DataFrame, int]:
    """Return the song-word matrix, materialized as one row per ``block`` of songs, and the number of blocks.

    Each block has a ``word`` dictionary with document frequencies (``songs``). ``slots`` holds the dictionary indices
    concatenated by song, and ``lengths`` holds the number of indices per song.
    """
    num_blocks = (
        songs.agg(F.sum(F.octet_length("lyric"))).first()[0] or 0
    ) // TEXT_BYTES_PER_BLOCK + 1
    num_blocks = max(num_blocks, songs.sparkSession.sparkContext.defaultParallelism)

    def encode_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("song_id")
        song_words = block["held"].combine_chunks()
        encoded = song_words.flatten().dictionary_encode()
        ids = block["song_id"].combine_chunks().drop_null()
        # Rows with the same id form one song. Rows with a null id sort last and count only towards the frequencies.
        lengths = np.bincount(
            ids.dictionary_encode().indices, song_words.value_lengths()[: len(ids)]
        ).astype(np.int32)
        slots = encoded.indices.to_numpy()
        array_columns = {
            "word": encoded.dictionary,
            "songs": np.bincount(slots),
            "lengths": lengths,
        }
        scalar_columns = {
            "block": block["block"][:1],
            "slots": [slots[: lengths.sum()].astype("<i4").tobytes()],
        }
        return pa.table(
            scalar_columns
            | {
                name: pack(values, [len(values)])
                for name, values in array_columns.items()
            }
        )

    bucketed = songs.select(
        F.pmod(F.xxhash64("song_id"), F.lit(num_blocks)).alias("block"),
        "song_id",
        "lyric",
    )
    partitioned = repartition_full_width(
        bucketed, "block", at_least=num_blocks
    ).sortWithinPartitions("block")
    tokenized = partitioned.select(
        "block", "song_id", F.array_distinct(words("lyric")).alias("held")
    )
    schema = "block bigint, slots binary, word array<string>, songs array<bigint>, lengths array<int>"
    return (
        materialize(tokenized.groupBy("block").applyInArrow(encode_block, schema)),
        num_blocks,
    )


def _sum_song_means(block: pa.Table, basis: pa.Table) -> pa.Table:
    """For each word in ``basis``, sum the mean word vectors of the songs in ``block`` that contain it."""
    if not basis.num_rows:
        return VECTOR_SUM_SCHEMA.empty_table()
    slots = np.frombuffer(block["slots"][0].as_buffer(), "<i4")
    song_idx = owners(unpack(block["lengths"])[0])
    word_idx = pd.Index(basis["slot"].to_numpy()).get_indexer(slots)
    song_idx = song_idx[word_idx >= 0]
    word_idx = word_idx[word_idx >= 0]
    weights = 1 / np.bincount(song_idx)[song_idx]
    sums = []
    for axis in np.ascontiguousarray(as_matrix(basis["vector"]).T):
        means = (
            np.bincount(song_idx, axis[word_idx] * weights)
            .astype(np.float32)
            .astype(np.float64)
        )
        sums.append(np.bincount(word_idx, means[song_idx], len(basis)))
    vectors = pack(
        np.column_stack(sums).astype(np.float64).ravel(), np.full(len(basis), len(sums))
    )
    return pa.table([basis["id"], vectors], schema=VECTOR_SUM_SCHEMA).filter(
        np.bincount(word_idx, minlength=len(basis)) > 0
    )


def _whiten_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Center the vectors to remove the effect of raw word frequency, then make their dimensions orthonormal."""

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1, dimensions + 1))
        for batch in batches:
            rows = np.c_[np.ones(len(batch)), as_matrix(batch["vector"])]
            total += (rows.T * batch["songs"].to_numpy()) @ rows
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    cells = vectors.select("vector", "songs").mapInArrow(
        compute_partial_moments, "cell bigint, value double"
    )
    summed = (
        cells.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")["value"]
        .to_numpy()
    )
    moments = summed.reshape(dimensions + 1, -1) / summed[0]
    mean = moments[0, 1:]
    variances, axes = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean))
    whitening = axes / np.sqrt(np.where(variances > 1e-9, variances, np.inf))

    @F.arrow_udf("array<float>")
    def whiten(batch: pa.Array) -> pa.Array:
        rows = (as_matrix(batch) - mean) @ whitening
        return pack(rows.astype(np.float32).ravel(), np.full(len(batch), dimensions))

    return vectors.withColumn("vector", whiten("vector"))


def find_nearest_words(vectors: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` nearest words (``neighbor``) to each fitted ``word``, using ``find_approximate_neighbors``."""
    search_input = vectors.selectExpr(
        "xxhash64(word) AS id", "vector", f"{k} AS wanted", "1D AS appeal"
    )
    neighbors = top_k(
        find_approximate_neighbors(search_input),
        [F.desc("score"), "partner"],
        k,
        by=["id"],
    )
    word_lookup = vectors.select(F.xxhash64("word").alias("id"), "word")
    word_pairs = neighbors.join(word_lookup, "id").join(
        word_lookup.toDF("partner", "neighbor"), "partner"
    )
    return word_pairs.selectExpr("word", "place", "neighbor", "score AS similarity")
