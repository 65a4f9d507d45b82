"""Language identification for texts that may mix languages.

A text is modelled as words drawn from a mixture of languages, each of which is a distribution over character
n-grams. Expectation-maximisation estimates the mixture weights, and a language is added only if it improves the
likelihood by more than a penalty (after Lui, Lau and Baldwin, 2014).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrainery.execution import repartition_if_small
from refrainery.llm.batches import (
    HASH_MULTIPLIER,
    SPACE,
    WordBatch,
    make_translation_table,
    make_sliced_udf,
    iter_text_slices,
)
from refrainery.llm.frames import ScratchSpace, text_bytes, with_struct_fields

UNDETERMINED = "und"
LETTER_TRANSLATION = make_translation_table(
    bytes(value for value in range(128) if not chr(value).isalpha()), fold_case=True
)
MAX_NGRAM_ORDER = 4
MAX_MODEL_CELLS = 2**25
# Interpolation weight of the pooled all-language distribution in each language's n-gram distribution.
SMOOTHING = 0.01
# Floor on a word's likelihood in any language, relative to its most likely language. Prevents proper names and
# loanwords from adding a language to the mixture.
OUTLIER_WORD_PROBABILITY = 0.01
LETTERS_PER_WORD = 5
TOLERANCE = 1e-3
# Expanding a slice into code points takes dozens of times its size in memory, on top of what a reused worker still
# holds from earlier jobs.
SLICE_BYTES = 768 * 1024

SHARES_ARROW_TYPE = pa.list_(
    pa.struct([("lang", pa.string()), ("share", pa.float64())])
)
PREDICTION_ARROW_TYPE = pa.struct(
    [
        ("lang_pred", pa.string()),
        ("score", pa.float64()),
        ("fit", pa.float64()),
        ("languages", SHARES_ARROW_TYPE),
    ]
)
PREDICTION_SCHEMA = "lang_pred string, score double, fit double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed n-grams, with one row for each of the sorted ``languages``."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


@dataclass(frozen=True)
class LanguageThresholds:
    """Thresholds for the language filter.

    A text is rejected if its score is below ``min_score``, or if its fit is both below ``min_fit`` and more than
    ``deviations`` standard deviations below the mean fit of held-out labelled texts. A fit of 0.5 is midway between
    chance and a language's own training data.
    """

    min_score: float = 0.3
    min_fit: float = 0.5
    deviations: float = 4.0


def held_out(doc_id: str = "doc_id", num_folds: int = 5) -> Column:
    """Return whether a document is in the held-out fold. Documents with a null id are always held out."""
    return F.coalesce(
        F.crc32(F.col(doc_id).cast("string")) % num_folds == 0, F.lit(True)
    )


def fit_language_model(
    docs: DataFrame, text: str = "text", label: str = "lang", bits: int = 17
) -> LanguageModel:
    """Train a model by hashing the character 1- to 4-grams of labelled texts into ``2 ** bits`` buckets per language.

    Texts are not truncated. Rows with no label or no letters are ignored, and duplicate rows are counted each time.
    The model size depends on the number of languages, not the corpus size, and is checked before collecting.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_language: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = batch["lang"].to_numpy(zero_copy_only=False)
            for language in set(labels):
                texts = batch["text"].filter(labels == language)
                bucket_counts = counts_by_language.setdefault(
                    language, np.zeros(2**bits + 1)
                )
                for text_slice in iter_text_slices(texts, SLICE_BYTES):
                    words = WordBatch.of(texts[text_slice], LETTER_TRANSLATION)
                    code_points = WordCodePoints.of(words.vocabulary)
                    frequencies = np.bincount(words.codes, minlength=1)[
                        code_points.owners
                    ]
                    for buckets in code_points.grams(bits):
                        bucket_counts += np.bincount(
                            buckets, frequencies, len(bucket_counts)
                        )
        for language, bucket_counts in counts_by_language.items():
            nonzero = np.flatnonzero(bucket_counts[:-1])
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(nonzero)),
                    "bucket": nonzero,
                    "uses": bucket_counts[nonzero],
                }
            )

    labelled_docs = docs.select(
        text_bytes(text).alias("text"), F.col(label).cast("string").alias("lang")
    )
    partial_counts = repartition_if_small(
        labelled_docs.filter("lang IS NOT NULL")
    ).mapInArrow(count_ngrams, "lang string, bucket bigint, uses double")
    with ScratchSpace(docs.sparkSession) as scratch:
        counts = scratch.table(
            partial_counts.groupBy("lang", "bucket").agg(F.sum("uses").alias("uses"))
        )
        if (
            num_languages := counts.select("lang").distinct().count()
        ) * 2**bits > MAX_MODEL_CELLS:
            raise ValueError(
                f"a model of {num_languages} languages is too large to broadcast; choose fewer bits"
            )
        table = counts.toArrow()
    languages, language_idx = np.unique(table["lang"].to_numpy(), return_inverse=True)
    count_matrix = np.zeros((len(languages), 2**bits))
    count_matrix[language_idx, table["bucket"].to_numpy()] = table["uses"].to_numpy()
    language_probs = count_matrix / count_matrix.sum(axis=1, keepdims=True)
    pooled_probs = (language_probs.sum(axis=0) + 2.0**-bits) / (len(languages) + 1)
    return LanguageModel(
        tuple(languages),
        np.log((1 - SMOOTHING) * language_probs + SMOOTHING * pooled_probs).astype(
            np.float32
        ),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text", penalty: float = 4.0
) -> DataFrame:
    """Add the prediction columns ``lang_pred``, ``score``, ``fit`` and ``languages``.

    ``languages`` lists (lang, share of letters) by descending share, and ``lang_pred`` is the top language. ``score``
    is its share times the probability that it fits better than the excluded languages, so it only compares languages
    known to the model. ``fit`` is the result of ``compute_absolute_fit`` for the detected languages, or null if there
    are none. Each additional language must improve the log-likelihood by ``penalty`` plus half the log word count.

    The prediction is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties are broken by language name; an unknown script, for example, scores one over the number of languages.
    Texts are not truncated, and identical texts get identical results. Empty input gives empty output.
    Input columns are preserved, unless replaced by a prediction column of the same name.
    """
    languages = model.languages
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    uniform_log_prob = -np.log(model.log_probabilities.shape[1])
    expected_gains = (np.exp(model.log_probabilities) * model.log_probabilities).sum(
        axis=1
    ) - uniform_log_prob

    def predict(texts: pa.Array) -> pa.Array:
        words = WordBatch.of(texts, LETTER_TRANSLATION)
        code_points = WordCodePoints.of(words.vocabulary)
        scores, ngram_counts = code_points.scores(broadcast_log_probs.value)
        likelihoods = (
            np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
            + OUTLIER_WORD_PROBABILITY
        )
        gains = scores - uniform_log_prob * ngram_counts[:, None]
        vocab_weights = code_points.letters() / LETTERS_PER_WORD
        predictions = []
        for word_slice in words.of_each_text():
            word_ids = words.codes[word_slice]
            word_weights = vocab_weights[word_ids]
            if not languages or not word_weights.any():
                predictions.append((UNDETERMINED, 0.0, None, []))
                continue
            shares, score = infer_mixture(
                likelihoods.take(word_ids, axis=0), word_weights, penalty
            )
            fit = compute_absolute_fit(
                gains[word_ids], ngram_counts[word_ids], shares, expected_gains
            )
            detected = [
                (languages[i], shares[i])
                for i in np.argsort(-shares, kind="stable")
                if shares[i]
            ]
            predictions.append((detected[0][0], score, fit, detected))
        return pa.array(predictions, PREDICTION_ARROW_TYPE)

    return with_struct_fields(
        repartition_if_small(docs),
        make_sliced_udf(predict, PREDICTION_SCHEMA, SLICE_BYTES)(text_bytes(text)),
    )


def screen_languages(
    docs: DataFrame,
    labelled_docs: DataFrame,
    rules: LanguageThresholds = LanguageThresholds(),
) -> DataFrame:
    """Add the ``identify_languages`` columns and a rejection ``reason``, which is null for accepted texts.

    The reasons are 'no_letters' (including null and empty texts), 'unknown_language' and 'no_main_language'. The model
    is trained on ``labelled_docs`` (doc_id, text, lang), with a fifth held out to calibrate the outlier threshold for
    ``fit``. The smaller the held-out set, the more lenient the threshold; if it is empty, no fit is an outlier.
    """
    model = fit_language_model(labelled_docs.filter(~held_out()))
    holdout_predictions = identify_languages(
        labelled_docs.filter(held_out() & F.col("lang").isNotNull()).select("text"),
        model,
    )
    small_sample_factor = F.sqrt(F.try_divide(F.count("fit") + 1, F.count("fit") - 1))
    outlier_threshold = holdout_predictions.agg(
        F.avg("fit") - rules.deviations * small_sample_factor * F.stddev("fit")
    ).first()[0]
    reason = (
        F.when(
            F.col("fit").isNull(),
            F.when(~F.coalesce("text", F.lit("")).rlike(r"\p{L}"), "no_letters"),
        )
        .when(
            (F.col("fit") < rules.min_fit) & (F.col("fit") < outlier_threshold),
            "unknown_language",
        )
        .when(F.col("score") < rules.min_score, "no_main_language")
    )
    return identify_languages(docs, model).withColumn("reason", reason)


def infer_mixture(
    fits: np.ndarray, sizes: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Estimate a text's language shares and score from per-language word likelihoods ``fits`` and weights ``sizes``."""
    total_weight = sizes.sum()
    monolingual_scores = sizes @ np.log(fits)
    selected = [int(monolingual_scores.argmax())]
    shares = np.ones(1)
    log_likelihood = monolingual_scores.max()
    mixture_probs = fits[:, selected[0]]
    min_gain = penalty + 0.5 * np.log1p(total_weight)
    while len(selected) < len(monolingual_scores):
        gradient = (sizes / mixture_probs) @ fits / total_weight
        gradient[selected] = 0
        # By Jensen's inequality, this is an upper bound on the gain from adding any language.
        if total_weight * np.log(gradient.max()) <= min_gain:
            break
        candidates = [*selected, int(gradient.argmax())]
        new_shares = _run_em(fits[:, candidates], sizes, np.r_[0.9 * shares, 0.1])
        new_mixture_probs = fits[:, candidates] @ new_shares
        new_log_likelihood = sizes @ np.log(new_mixture_probs)
        if new_log_likelihood - log_likelihood <= min_gain:
            break
        selected = candidates
        shares = new_shares
        log_likelihood = new_log_likelihood
        mixture_probs = new_mixture_probs
    all_shares = np.zeros(len(monolingual_scores))
    all_shares[selected] = shares
    monolingual_scores[selected] = -np.inf
    return all_shares, min(
        1.0, shares.max() / (1 + np.exp(monolingual_scores - log_likelihood).sum())
    )


def compute_absolute_fit(
    gains: np.ndarray,
    ngram_counts: np.ndarray,
    shares: np.ndarray,
    expected_gains: np.ndarray,
) -> float:
    """Return a text's goodness of fit to its languages: 1 matches their training data, 0 is no better than chance.

    ``gains`` are each word's log-likelihood gains over a uniform n-gram distribution, and ``expected_gains`` are each
    language's mean gain per n-gram. Each word is scored in its most likely language among those with a nonzero share.
    """
    best_languages = np.where(shares > 0, gains, -np.inf).argmax(axis=1)
    return gains[np.arange(len(best_languages)), best_languages].sum() / (
        ngram_counts @ expected_gains[best_languages]
    )


def _run_em(fits: np.ndarray, sizes: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Run expectation-maximisation to convergence, updating ``shares`` to the weighted mean of the word posteriors."""
    word_weights = sizes / sizes.sum()
    while True:
        previous_shares = shares
        shares = shares * ((word_weights / (fits @ shares)) @ fits)
        if np.abs(shares - previous_shares).max() < TOLERANCE:
            return shares


@dataclass(frozen=True)
class WordCodePoints:
    """A vocabulary as a flat array of lower-case code points. Spaces terminate words and replace non-letters."""

    points: np.ndarray
    owners: np.ndarray
    size: int

    @classmethod
    def of(cls, vocabulary: pa.Array) -> WordCodePoints:
        joined = (
            b" ".join([*vocabulary.to_numpy(zero_copy_only=False), b""])
            .decode(errors="replace")
            .lower()
        )
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        is_word_end = code_points == SPACE
        letters = np.where(
            np.strings.isalpha(code_points.view("<U1")), code_points, SPACE
        )
        return cls(
            letters.astype(np.uint64),
            np.cumsum(is_word_end) - is_word_end,
            len(vocabulary),
        )

    def letters(self) -> np.ndarray:
        return np.bincount(self.owners, self.points != SPACE, self.size)

    def grams(self, bits: int) -> Iterator[np.ndarray]:
        """Yield, for each n-gram order, the hash bucket of the n-gram ending at each code point.

        N-grams that are not within a single word get the sentinel bucket ``2 ** bits``.
        """
        padded = np.r_[np.full(MAX_NGRAM_ORDER, SPACE, np.uint64), self.points]
        hashes = np.zeros(len(self.points), np.uint64)
        within_word = np.ones(len(hashes), bool)
        has_letter = np.zeros(len(hashes), bool)
        for offset in range(MAX_NGRAM_ORDER):
            first_chars = padded[MAX_NGRAM_ORDER - offset : len(padded) - offset]
            hashes = (hashes ^ hashes >> np.uint64(31) ^ first_chars) * HASH_MULTIPLIER
            has_letter |= first_chars != SPACE
            yield np.where(
                within_word & has_letter,
                (hashes >> np.uint64(64 - bits)).view(np.int64),
                2**bits,
            )
            if offset:
                within_word &= first_chars != SPACE

    def scores(self, log_probabilities: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's per-language log-likelihood and n-gram count, averaged over the overlapping orders."""
        num_languages, num_buckets = log_probabilities.shape
        buckets_by_order = list(self.grams(num_buckets.bit_length() - 1))
        scores = np.zeros((self.size, num_languages))
        for language_idx, log_probs in enumerate(log_probabilities):
            log_probs = np.append(log_probs, np.float32(0))
            scores[:, language_idx] = (
                np.bincount(
                    self.owners,
                    sum(log_probs[buckets] for buckets in buckets_by_order),
                    self.size,
                )
                / MAX_NGRAM_ORDER
            )
        return (
            scores,
            np.bincount(
                self.owners,
                sum(buckets < num_buckets for buckets in buckets_by_order),
                self.size,
            )
            / MAX_NGRAM_ORDER,
        )
