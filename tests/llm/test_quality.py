import shutil
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from refrainery.llm import quality, queries
from refrainery.llm.quality import calibrate, fit_quality_model, score_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    create_docs_df,
    make_doc_rows,
    generate_words,
    with_conflicting_columns,
)
from tests.support import (
    create_arrow_table,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    read_table_rows,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def plain(seed, length=150):
    return " ".join(generate_words(seed, length, vocabulary=300))


def shouted(seed, length=150):
    """Generate synthetic low-quality text: uppercase words separated by exclamation marks."""
    return "!!! ".join(generate_words(seed, length, vocabulary=300)).upper()


@pytest.fixture(scope="module")
def examples(spark):
    rows = make_doc_rows([*map(plain, range(90)), *map(shouted, range(90, 120))])
    label_rows = [(doc_id, int(doc_id < 90)) for doc_id, _ in rows]
    return with_conflicting_columns(
        create_docs_df(spark, rows)
    ), with_conflicting_columns(create_df(spark, LABEL_SCHEMA, label_rows))


@pytest.fixture(scope="module")
def model(examples):
    return fit_quality_model(*examples)


def scores(spark, model, texts):
    return [
        row.score
        for row in score_quality(create_docs_df(spark, make_doc_rows(texts)), model)
        .orderBy("doc_id")
        .collect()
    ]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    label_by_id = {row[0]: row[1] for row in read_table_rows(sample_dir, "labels")}
    rows = queries.document_quality(spark, sample_dir).collect()
    assert len(rows) == len(read_table_rows(sample_dir, "documents"))
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.7)
        for row in rows
    )
    held_out_results = [
        (row.score, row.predicted, label_by_id[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in label_by_id
    ]
    score, predicted, label = np.array(held_out_results).T
    assert (predicted == label).mean() >= 0.93 and (
        (score - label) ** 2
    ).mean() < label.var() / 3


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    shutil.copyfile(f"{small_dir}/documents.parquet", tmp_path / "documents.parquet")
    flipped_labels = [
        (doc_id, label ^ is_held_out(doc_id))
        for doc_id, label, _ in read_table_rows(small_dir, "labels")
    ]
    pq.write_table(
        create_arrow_table(LABEL_SCHEMA, flipped_labels[::-1]),
        tmp_path / "labels.parquet",
    )
    expected = collect_sorted_rows(queries.document_quality(spark, small_dir))
    assert (
        collect_sorted_rows(queries.document_quality(spark, str(tmp_path))) == expected
    )


def test_margin_is_compressed_size_difference_per_byte(spark, model):
    texts = [*EDGE_CASE_TEXTS, plain(500), shouted(501), plain(500)]
    negative_compressor, positive_compressor = (
        zstandard.ZstdCompressor(
            quality.COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        )
        for dictionary in model.dictionaries
    )
    for row in score_quality(
        create_docs_df(spark, make_doc_rows(texts)), model
    ).collect():
        data = (row.text or "").encode()
        sizes = [
            sum(
                len(compressor.compress(data[i : i + 1024]))
                for i in range(0, len(data), 1024)
            )
            for compressor in (negative_compressor, positive_compressor)
        ]
        assert row.margin == (sizes[0] - sizes[1]) / max(len(data), 1)
        assert 0 < row.score < 1 and (data or row.margin == 0)


def test_long_text_is_not_truncated(spark, model):
    clean_score, junk_score, mixed_score = scores(
        spark,
        model,
        [plain(600), shouted(601), f"{plain(602, 2000)} {shouted(603, 60_000)}"],
    )
    assert clean_score > 0.9 and junk_score < 0.1 and mixed_score < 0.1


def test_training_ignores_invalid_and_duplicate_rows(spark, examples, model):
    docs_df, labels_df = (df.select(df.columns[:2]) for df in examples)
    docs_df = docs_df.union(docs_df).union(
        create_docs_df(spark, [(None, "no id"), (200, "no label"), (201, "odd label")])
    )
    labels_df = labels_df.union(labels_df).union(
        create_df(spark, LABEL_SCHEMA, [(None, 1), (200, None), (201, 7), (202, 0)])
    )
    assert fit_quality_model(docs_df.repartition(3), labels_df) == model


def test_training_sample_is_bounded_and_weighted_by_class_size(examples, monkeypatch):
    calibrate_args = []
    monkeypatch.setattr(
        quality,
        "calibrate",
        lambda *args: calibrate_args.extend(args) or calibrate(*args),
    )
    fitted_model = fit_quality_model(*examples, sample_size=10, passages=4)
    assert np.bincount(calibrate_args[1]) == pytest.approx(
        [10, 10], abs=5
    ) and calibrate_args[2].tolist() == [3, 9]
    assert all(
        0 < len(dictionary) <= 8 * quality.PASSAGE_BYTES
        for dictionary in fitted_model.dictionaries
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(-5, 5), st.integers(0, 1)), min_size=1, max_size=30)
)
def test_calibration_matches_isotonic_regression(points):
    margins, classes = np.array(points).T
    weights = np.array([1.0, 2.5])
    num_negative, num_positive = np.bincount(classes, minlength=2)
    targets = np.where(
        classes, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )

    def weighted_mean(low, high):
        in_range = (low <= margins) & (margins <= high)
        return np.average(targets[in_range], weights=weights[classes[in_range]])

    unique_margins = sorted(set(margins))
    expected = [
        max(
            min(weighted_mean(a, b) for b in unique_margins if b >= x)
            for a in unique_margins
            if a <= x
        )
        for x in unique_margins
    ]
    assert np.interp(
        unique_margins, *calibrate(margins.astype(float), classes, weights)
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    "marks, score", [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(1, 0), (2, 0)], 0.25)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, marks, score):
    fitted_model = fit_quality_model(
        create_docs_df(spark, make_doc_rows([None, "a text", ""])),
        create_df(spark, LABEL_SCHEMA, marks),
    )
    assert scores(spark, fitted_model, [None, "a text", shouted(1)]) == pytest.approx(
        [score] * 3
    )


def test_scoring_does_not_shuffle(spark, small_dir, model, monkeypatch):
    monkeypatch.setattr("refrainery.execution.SMALL_INPUT_BYTES_PER_CORE", 0)
    assert "Exchange" not in get_physical_plan(
        score_quality(queries.read_table(spark, small_dir, "documents"), model)
    )


def test_preserves_other_columns_and_handles_empty_input(spark, model):
    docs_df = with_conflicting_columns(create_docs_df(spark, [(1, "a")]))
    empty_df = create_docs_df(spark, [])
    assert_other_columns_preserved(score_quality(docs_df, model), replaced=["score"])
    assert (
        score_quality(
            empty_df,
            fit_quality_model(empty_df, create_df(spark, LABEL_SCHEMA, [(1, 1)])),
        ).collect()
        == []
    )
