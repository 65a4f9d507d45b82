import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from refrainery.llm import batches, queries
from refrainery.llm.token_files import (
    TokenFile,
    read_token_files,
    lookup_tokens,
    write_token_files,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    make_doc_rows,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df, read_table_rows


def serialize_token_file(token_ids):
    return (
        TokenFile.of(
            (0, 0), pa.array([1]), token_ids, np.array([0, len(token_ids)])
        ).to_bytes()
        + b"\n"
    )


@pytest.mark.parametrize(
    "size, distinct, levels",
    [(1, 1, 1), (256, 256, 1), (1001, 257, 2), (200_001, 70_000, 4)],
)
def test_supports_random_access_and_range_reads(size, distinct, levels):
    rng = np.random.default_rng(size)
    token_ids = rng.permutation(np.arange(size) % distinct * 3).astype("<u4")
    token_file = TokenFile.from_buffer(serialize_token_file(token_ids))
    positions = rng.permutation(size)
    assert (
        len(token_file.levels) == levels
        and (token_file.at(positions) == token_ids[positions]).all()
    )
    for start, end in [
        (0, size),
        *np.sort(rng.integers(0, size + 1, (20, 2))).tolist(),
    ]:
        assert np.array_equal(token_file.between(start, end), token_ids[start:end])


def test_frequent_ids_get_short_codes():
    token_ids = (50_000 - np.random.default_rng(0).zipf(1.3, 100_000) % 50_000).astype(
        "<u4"
    )
    assert len(serialize_token_file(token_ids)) < 1.8 * len(token_ids)


def test_rejects_corrupt_files():
    # The inputs are deliberately truncated or in the wrong format.
    with pytest.raises(ValueError, match="incomplete"):
        TokenFile.from_buffer(serialize_token_file(np.arange(9, dtype="<u4"))[:-8])
    with pytest.raises(ValueError, match="not a token file"):
        TokenFile.from_buffer(b"something else entirely")


def test_edge_case_documents_round_trip_in_id_order(
    spark, tmp_path, ids_of, monkeypatch
):
    monkeypatch.setattr(batches, "SLICE_BYTES", 500)
    rows = make_doc_rows(
        [
            *EDGE_CASE_TEXTS,
            generate_words(1, 30_000),
            *(generate_words(n, n) for n in range(60)),
        ],
        first_id=-3,
    )
    rows = [*rows, rows[-1], (2**62, "large id"), (None, "no id")]
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        with_conflicting_columns(create_docs_df(spark, rows[::-1])),
        output_dir,
        tokens_per_file=300,
    )

    token_stream = [token for _, text in rows for token in ids_of(text)]
    offsets = accumulate((len(ids_of(text)) for _, text in rows), initial=0)
    expected = [
        (doc_id, offset, len(ids_of(text)), np.array(ids_of(text), "<u4").tobytes())
        for (doc_id, text), offset in zip(rows, offsets)
    ]
    assert_rows(read_token_files(spark, output_dir), expected)

    positions = [
        0,
        0,
        -1,
        None,
        len(token_stream) - 1,
        len(token_stream),
        *range(5, len(token_stream), 997),
    ]
    tokens_df = lookup_tokens(
        create_df(spark, "position bigint", [(position,) for position in positions]),
        output_dir,
    )
    assert_rows(
        tokens_df,
        {
            (position, token_stream[position])
            for position in positions
            if position in range(len(token_stream))
        },
    )

    manifest = spark.read.parquet(f"{output_dir}/manifest").collect()
    assert len(manifest) > 8
    for file_name, start_offset, num_tokens in manifest:
        token_file = TokenFile.from_buffer(
            np.memmap(Path(output_dir, "files", file_name), mode="r")
        )
        assert token_file.at(np.array([num_tokens // 2])).tolist() == [
            token_stream[start_offset + num_tokens // 2]
        ]
    with pytest.raises(FileExistsError):
        write_token_files(create_docs_df(spark, rows), output_dir)


def test_handles_empty_input(spark, tmp_path):
    write_token_files(create_docs_df(spark, []), str(tmp_path / "tokens"))
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []


def test_sample_corpus_round_trips(spark, small_dir, ids_of):
    tokens_by_doc = {
        row[0]: np.array(ids_of(row[1]), "<u4")
        for row in sorted(read_table_rows(small_dir, "documents"))
    }
    offsets = accumulate(map(len, tokens_by_doc.values()), initial=0)
    expected = [
        (doc_id, offset, len(token_ids), zlib.crc32(token_ids))
        for (doc_id, token_ids), offset in zip(tokens_by_doc.items(), offsets)
    ]
    assert_rows(queries.token_file_round_trip(spark, small_dir), expected)
