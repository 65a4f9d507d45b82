"""A compression-based text quality classifier (based on Frank, Chui and Witten, 2000).

One zstandard dictionary is trained on good texts and another on bad ones. A text's margin is the number of bytes the
good dictionary saves over the bad one, per byte of text. The full text is compressed in 1 KiB passages, because a
long text's own history would soon outweigh the dictionary. Isotonic regression on out-of-fold margins converts the
margin to a probability. Scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrainery.execution import broadcast_if_small, repartition_if_small
from refrainery.llm.frames import ScratchSpace, text_bytes, with_struct_fields
from refrainery.operators.relational import top_k

BAD, GOOD = 0, 1
NUM_FOLDS = 4
COMPRESSION_LEVEL = 9
DICTIONARY_BYTES = 110 * 1024
PASSAGE_BYTES = 1024
# Segment and match lengths for zstandard's dictionary trainer. Setting them skips its parameter search.
SEGMENT_BYTES, MATCH_BYTES = 200, 8
BYTES_PER_LABEL = 128


@dataclass(frozen=True)
class QualityModel:
    """The (bad, good) ``dictionaries`` and a calibration curve from ascending ``margins`` to P(good)."""

    dictionaries: tuple[bytes, bytes]
    margins: tuple[float, ...]
    probabilities: tuple[float, ...]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 10_000,
    passages: int = 8_000,
    label: str = "quality",
    text: str = "text",
    doc_id: str = "doc_id",
) -> QualityModel:
    """Fit a quality model on the documents that ``labels`` marks as good (1) or bad (0).

    About ``sample_size`` labelled ids per class are sampled by hash and weighted by the inverse sampling rate. The
    dictionaries are trained on about ``passages`` 1 KiB passages per class, sampled from anywhere in those texts, and
    the score is calibrated on the full texts. Only those passages and one margin per id are collected to the driver.

    Null or invalid labels, null ids and ids without a document are ignored. Duplicate rows count once, and an id
    with both labels counts in both classes. If several texts share an id, one is selected by hash. Null text is
    treated as empty. With fewer than two classes, every text gets the same score. Other columns are ignored,
    regardless of their names.
    """
    valid_labels = labels.select(F.col(doc_id).alias("id"), F.col(label).alias("label"))
    valid_labels = valid_labels.filter(
        F.col("id").isNotNull() & F.col("label").cast("double").isin(BAD, GOOD)
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        valid_labels = scratch.table(
            valid_labels.withColumn("label", F.col("label").cast("int")).distinct()
        )
        sampled_labels, class_counts = _sample_by_label(valid_labels, "id", sample_size)
        sampled_labels = scratch.table(sampled_labels)
        sampled_labels = broadcast_if_small(
            sampled_labels, sampled_labels.count() * BYTES_PER_LABEL
        )
        texts = docs.select(
            F.col(doc_id).alias("id"), text_bytes(text).alias("text")
        ).join(sampled_labels, "id")
        texts = top_k(
            texts.withColumn("digest", F.xxhash64("text")),
            ["digest"],
            1,
            by=["id", "label"],
        )
        # Assign duplicates to the same fold to prevent leakage: no text is scored by a dictionary trained on it.
        sample = scratch.table(
            texts.select(
                "label",
                "text",
                "digest",
                F.pmod("digest", F.lit(NUM_FOLDS)).alias("fold"),
            )
        )
        train_passages = _sample_passages(sample, passages, scratch)
        fold_dicts = [
            _train_dictionaries([row for row in train_passages if row["fold"] != fold])
            for fold in range(NUM_FOLDS)
        ]
        margin = _out_of_fold_margin(
            sample, fold_dicts, F.col("text"), F.col("fold")
        ).alias("margin")
        scored = repartition_if_small(sample).select("label", margin).toArrow()
    classes = scored["label"].to_numpy()
    weights = np.array(
        [
            max(class_counts.get(class_id, 0) / sample_size, 1.0)
            for class_id in (BAD, GOOD)
        ]
    )
    return QualityModel(
        _train_dictionaries(train_passages),
        *calibrate(scored["margin"].to_numpy(), classes, weights),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add each full text's compression ``margin`` and its ``score``, the probability (0 to 1) that it is good.

    Null or empty texts are scored with a margin of 0. Identical texts get identical results, and empty input gives
    empty output. Other columns are preserved unless an output column has the same name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("margin double, score double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = broadcast_model.value
        scorer = CompressionMarginScorer(local_model.dictionaries)
        for texts in batches:
            margins = scorer(texts)
            scores = np.interp(margins, local_model.margins, local_model.probabilities)
            yield pa.StructArray.from_arrays([margins, scores], ["margin", "score"])

    # Mark the UDF as nondeterministic so Spark does not evaluate it again for a filter on its result.
    return with_struct_fields(
        repartition_if_small(docs), score_batches.asNondeterministic()(text_bytes(text))
    )


class CompressionMarginScorer:
    """Measures the bytes that the good dictionary saves over the bad one, per byte of each text."""

    def __init__(self, dictionaries: Sequence[bytes]):
        zstd_dicts = (
            zstandard.ZstdCompressionDict(contents) if contents else None
            for contents in dictionaries
        )
        self.bad, self.good = (
            zstandard.ZstdCompressor(COMPRESSION_LEVEL, zdict, write_dict_id=False)
            for zdict in zstd_dicts
        )

    def __call__(self, texts: pa.Array) -> np.ndarray:
        return np.fromiter(
            (self._of(text.as_py()) for text in texts), float, len(texts)
        )

    def _of(self, text: bytes) -> float:
        passages = (
            text[start : start + PASSAGE_BYTES]
            for start in range(0, len(text), PASSAGE_BYTES)
        )
        return sum(
            len(self.bad.compress(part)) - len(self.good.compress(part))
            for part in passages
        ) / (len(text) or 1)


class CalibrationBin(NamedTuple):
    """A margin range [``least``, ``greatest``] with its total weight (``mass``) and positive rate (``share``)."""

    least: float
    greatest: float
    mass: float
    share: float


def calibrate(
    margins: np.ndarray, classes: np.ndarray, weights: np.ndarray
) -> tuple[tuple, tuple]:
    """Fit an isotonic regression with per-class ``weights`` and return the curve as (margins, probabilities).

    Uses the pool adjacent violators algorithm. Targets are smoothed with one pseudo-count per class (Platt, 1999),
    so no probability is exactly 0 or 1. With no examples, the curve is a constant 0.5.
    """
    n_bad, n_good = np.bincount(classes, minlength=2)
    targets = np.array([1 / (n_bad + 2), (n_good + 1) / (n_good + 2)])
    unique_margins, inverse = np.unique(margins, return_inverse=True)
    bin_weights = np.bincount(inverse, weights[classes])
    good_weights = np.bincount(inverse, (weights * targets)[classes])
    pools = []
    for upper, weight, good_weight in zip(
        unique_margins.tolist(), bin_weights.tolist(), good_weights.tolist()
    ):
        lower = upper
        while pools and pools[-1].share >= good_weight / weight:
            prev = pools.pop()
            lower = prev.least
            weight = weight + prev.mass
            good_weight = good_weight + prev.mass * prev.share
        pools.append(CalibrationBin(lower, upper, weight, good_weight / weight))
    curve = {
        margin: pool.share for pool in pools for margin in (pool.least, pool.greatest)
    } or {0.0: 0.5}
    return tuple(curve), tuple(curve.values())


def _out_of_fold_margin(
    df: DataFrame, fold_dicts: list[tuple[bytes, bytes]], text: Column, fold: Column
) -> Column:
    """Compute each text's margin using the dictionaries trained with its fold held out."""
    broadcast_dicts = df.sparkSession.sparkContext.broadcast(fold_dicts)

    @F.arrow_udf("double")
    def compute_margins(texts: pa.Array, folds: pa.Array) -> pa.Array:
        margins = np.zeros(len(texts))
        for fold_id, dictionaries in enumerate(broadcast_dicts.value):
            in_fold = folds.to_numpy() == fold_id
            margins[in_fold] = CompressionMarginScorer(dictionaries)(
                texts.filter(in_fold)
            )
        return pa.array(margins)

    return compute_margins(text, fold)


def _sample_by_label(
    df: DataFrame, key: str, count: int
) -> tuple[DataFrame, dict[int, int]]:
    """Return a stratified sample of about ``count`` rows per label (all if fewer) and the total rows per label.

    Expects ``df`` to be deduplicated.
    """
    class_counts = dict(df.groupBy("label").count().collect())
    class_size = F.lit([class_counts.get(class_id, 1) for class_id in (BAD, GOOD)])[
        F.col("label")
    ]
    return df.filter(F.pmod(F.xxhash64(key), class_size) < count), class_counts


def _sample_passages(
    sample: DataFrame, count: int, scratch: ScratchSpace
) -> list[dict]:
    """Collect about ``count`` distinct passages (label, fold, passage) per class, sorted by content hash."""
    starts = F.sequence(F.lit(1), F.length("text"), F.lit(PASSAGE_BYTES))
    chunks = F.transform(
        starts, lambda start: F.substring("text", start, PASSAGE_BYTES)
    )
    passages = sample.filter("length(text) > 0").select(
        "label", "fold", F.explode(chunks).alias("passage")
    )
    distinct_passages = scratch.table(
        passages.groupBy("label", "passage").agg(F.min("fold").alias("fold"))
    )
    sampled_passages, _ = _sample_by_label(distinct_passages, "passage", count)
    return (
        sampled_passages.withColumn("order", F.xxhash64("passage"))
        .toArrow()
        .sort_by("order")
        .to_pylist()
    )


def _train_dictionaries(passages: Sequence[dict]) -> tuple[bytes, bytes]:
    bad, good = (
        _train_dictionary(row["passage"] for row in passages if row["label"] == label)
        for label in (BAD, GOOD)
    )
    return bad, good


def _train_dictionary(passages: Iterable[bytes]) -> bytes:
    """Train a zstandard dictionary, falling back to the concatenated passages if there is too little data."""
    passages = list(passages)
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES,
            passages,
            k=SEGMENT_BYTES,
            d=MATCH_BYTES,
            level=COMPRESSION_LEVEL,
        )
    except zstandard.ZstdError:
        return b"".join(passages)[:DICTIONARY_BYTES]
    return dictionary.as_bytes()
