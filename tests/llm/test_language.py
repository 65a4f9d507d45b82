import random
import tracemalloc
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from refrainery.llm import language, queries
from refrainery.llm.language import (
    LanguageThresholds,
    fit_language_model,
    identify_languages,
    screen_languages,
)
from tests.llm.corpus import (
    assert_other_columns_preserved,
    create_docs_df,
    make_doc_rows,
    with_conflicting_columns,
)
from tests.support import create_df, read_table_rows

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka mi to ru sa ne".split(),
    "bb": "sch ung ver ei ß lö".split(),
    "cc": "да не ло ви ст ра".split(),
}


def generate_text(lang, num_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(lang, 50, seed), lang)
        for lang in SYLLABLES
        for seed in range(10)
    ]
    rows += [(generate_text("aa", 500), None), (None, "dd"), ("123 ...", "ee"), rows[0]]
    return fit_language_model(
        with_conflicting_columns(create_df(spark, "text string, lang string", rows))
    )


def predict_languages(spark, model, texts):
    return (
        identify_languages(create_docs_df(spark, make_doc_rows(texts)), model)
        .orderBy("doc_id")
        .collect()
    )


def test_training_uses_only_labelled_texts_with_letters(model):
    assert model.languages == ("aa", "bb", "cc")


def test_language_shares_match_letter_proportions(spark, model):
    text_by_lang = {
        "cc": generate_text("cc", 120, 77),
        "aa": generate_text("aa", 60, 78),
        "bb": generate_text("bb", 20, 79),
    }
    letter_counts = {
        lang: len(text.replace(" ", "")) for lang, text in text_by_lang.items()
    }
    (row,) = predict_languages(spark, model, [" ".join(text_by_lang.values())])
    assert [detected.lang for detected in row.languages] == ["cc", "aa", "bb"]
    assert dict(row.languages) == pytest.approx(
        {k: n / sum(letter_counts.values()) for k, n in letter_counts.items()}, abs=0.02
    )
    assert row.lang_pred == "cc" and row.score == pytest.approx(row.languages[0].share)


def test_single_foreign_word_does_not_add_a_language(spark, model):
    (row,) = predict_languages(
        spark,
        model,
        [f"{generate_text('aa', 100, 80).upper()} {generate_text('bb', 1)}"],
    )
    assert dict(row.languages) == {"aa": 1.0} and row.score == pytest.approx(1)


def test_long_text_is_not_truncated(spark, model):
    (row,) = predict_languages(
        spark, model, [f"{generate_text('aa', 30_000)} {generate_text('bb', 70_000)}"]
    )
    assert [detected.lang for detected in row.languages] == ["bb", "aa"]


def test_texts_without_letters_are_undetermined_and_ties_break_alphabetically(
    spark, model
):
    *no_letters, unknown, duplicate = predict_languages(
        spark, model, [None, "", " 12 !", "… 😀 ½", "中", "中"]
    )
    assert {(row.lang_pred, row.score, len(row.languages)) for row in no_letters} == {
        ("und", 0.0, 0)
    }
    assert unknown[2:] == duplicate[2:] and (unknown.lang_pred, unknown.score) == (
        "aa",
        pytest.approx(1 / 3),
    )


def test_preserves_other_columns(spark, model):
    docs_df = with_conflicting_columns(create_docs_df(spark, [(None, "kamito")]))
    assert_other_columns_preserved(
        identify_languages(docs_df, model), replaced=["score"]
    )


def test_handles_empty_input(spark, model):
    empty_df = create_df(spark, "doc_id bigint, text string, lang string", [])
    assert identify_languages(empty_df, model).collect() == []
    assert [
        row.lang_pred
        for row in predict_languages(spark, fit_language_model(empty_df), ["kamito"])
    ] == ["und"]


def test_rejects_oversized_model(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_CELLS", 2**10)
    docs_df = create_df(
        spark, "text string, lang string", [("ka", "aa"), ("ung", "bb")]
    )
    with pytest.raises(ValueError, match="fewer bits"):
        fit_language_model(docs_df, bits=10)


def test_held_out_predictions_are_accurate(spark, sample_dir):
    lang_by_id = {row[0]: row[2] for row in read_table_rows(sample_dir, "documents")}
    rows = queries.document_languages(spark, sample_dir).collect()
    assert len(rows) == len(lang_by_id) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [
        row.lang_pred == lang_by_id[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_drops_texts_in_unknown_languages(spark):
    rng = random.Random(1)
    # Synthetic inputs: random letters, a language missing from the training data, and an unknown script.
    gibberish = " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(50)
    )
    unknown_texts = [
        gibberish,
        "pieni koira juoksee joka aamu metsän halki järven rannalle",
        "μικρό σκυλί",
    ]
    known_texts = [
        generate_text("aa", 3, 50),
        generate_text("bb", 200, 51),
        f"{generate_text('cc', 30, 52)} {generate_text('aa', 30, 53)}",
    ]
    rows = [
        (generate_text(lang, 50, seed), lang)
        for lang in SYLLABLES
        for seed in range(10)
    ]
    rows += [(text, None) for text in known_texts + unknown_texts]
    docs_df = create_df(
        spark,
        "doc_id bigint, text string, lang string",
        [(i, *row) for i, row in enumerate(rows)],
    )
    retained_texts = {
        row.text
        for row in corpus_pipeline.keep_known_languages(spark, docs_df, "").collect()
    }
    assert {text for text, _ in rows} - retained_texts == set(unknown_texts)


@pytest.mark.parametrize("labels", [0, 1, 3, 200])
def test_clean_texts_pass_screening_regardless_of_label_count(spark, small_dir, labels):
    docs_df = queries.read_table(spark, small_dir, "documents")
    assert (
        screen_languages(docs_df, docs_df.orderBy("doc_id").limit(labels))
        .filter("reason IS NOT NULL")
        .isEmpty()
    )


def test_thresholds_are_configurable_and_rejected_rows_have_a_reason(spark):
    rows = [
        (3 * seed + i, generate_text(lang, 50, seed), lang)
        for i, lang in enumerate(SYLLABLES)
        for seed in range(10)
    ]
    labelled_df = create_df(spark, "doc_id bigint, text string, lang string", rows)
    docs_df = create_docs_df(
        spark,
        make_doc_rows(
            [
                None,
                "if (x > y) { qwxz[j] = 0; }",
                f"{generate_text('aa', 30)} {generate_text('cc', 30)}",
            ]
        ),
    )

    def get_rejection_reasons(thresholds):
        return [
            row.reason
            for row in screen_languages(docs_df, labelled_df, thresholds)
            .orderBy("doc_id")
            .collect()
        ]

    assert get_rejection_reasons(LanguageThresholds()) == [
        "no_letters",
        "unknown_language",
        None,
    ]
    assert get_rejection_reasons(LanguageThresholds(min_score=0.6, min_fit=-9))[
        ::2
    ] == ["no_letters", "no_main_language"]
    assert get_rejection_reasons(LanguageThresholds(min_score=0, min_fit=-9)) == [
        "no_letters",
        None,
        None,
    ]


def brute_force_language_mixture(likelihoods, sizes, penalty):
    """Run expectation-maximisation on every language subset and return the shares with the best penalised likelihood."""
    penalty_per_lang = penalty + 0.5 * np.log1p(sizes.sum())
    candidates = []
    for subset in (
        s
        for size in range(1, likelihoods.shape[1] + 1)
        for s in combinations(range(likelihoods.shape[1]), size)
    ):
        shares = np.isin(np.arange(likelihoods.shape[1]), subset) / len(subset)
        for _ in range(200):
            posterior = likelihoods * shares / (likelihoods @ shares)[:, None]
            shares = np.average(posterior, axis=0, weights=sizes)
        candidates.append(
            (
                sizes @ np.log(likelihoods @ shares) - penalty_per_lang * len(subset),
                shares,
            )
        )
    return max(candidates, key=lambda candidate: candidate[0])[1]


@pytest.mark.parametrize("words", [3, 20, 300])
def test_inferred_mixture_matches_brute_force(words):
    rng = np.random.default_rng(words)
    for _ in range(15):
        true_langs = rng.choice(4, words, p=rng.dirichlet([0.5] * 4))
        scores = rng.normal(size=(words, 4)) + 6 * np.eye(4)[true_langs]
        likelihoods = np.exp(scores - scores.max(axis=1, keepdims=True)) + 0.01
        sizes = rng.uniform(0.4, 2, words)
        shares = language.infer_mixture(likelihoods, sizes, 4.0)[0]
        expected = brute_force_language_mixture(likelihoods, sizes, 4.0)
        assert ((shares > 0) == (expected > 0)).all() and shares == pytest.approx(
            expected, abs=0.005
        )


def test_peak_memory_is_bounded_for_large_batch(spark, monkeypatch):
    captured_funcs = []
    original_arrow_udf = F.arrow_udf
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda func, return_type: captured_funcs.append(func)
        or original_arrow_udf(func, return_type),
    )
    model = language.LanguageModel(
        ("aa", "bb"), np.full((2, 256), -np.log(256), np.float32)
    )
    identify_languages(spark.sql("SELECT '' AS text"), model)
    # Generate random letters so that almost every word is unique.
    letters = np.random.default_rng(1).integers(
        ord("a"), ord("z"), (100, 40_000), np.uint8
    )
    letters[:, ::8] = ord(" ")
    tracemalloc.start()
    try:
        assert (
            len(captured_funcs[0](pa.array([row.tobytes() for row in letters]))) == 100
        )
        assert tracemalloc.get_traced_memory()[1] <= 150_000_000
    finally:
        tracemalloc.stop()
