import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from refrainery.llm import alignment, queries
from refrainery.llm.alignment import Vocabulary, align_tokens, count_links, score_links
from refrainery.llm.frames import materialize
from refrainery.llm.tokens import read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    create_docs_df,
    make_doc_rows,
    generate_words,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows,
    assert_dataframes_equal,
    get_physical_plan,
    read_table_rows,
    write_tables,
)

TOKENIZER_EDGE_CASE_TEXTS = [
    *EDGE_CASE_TEXTS,
    " ",
    "a<|endoftext|>b <s> </s> <unk>",
    "<0x41>",
    "has ▁ in it",
    "𝔘𝔫𝔦 ꙮ 12345",
    " " * 40,
]


def sentencepiece_model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], alignment.DEFAULT_B)


@pytest.fixture(scope="module")
def tokens_of():
    """Return a function that encodes text directly with both tokenizers into (id, start, end) tuples."""
    tokenizer_a = Tokenizer.from_str(read_tokenizer())
    tokenizer_b = SentencePieceProcessor(model_file=sentencepiece_model_path())
    tokenizer_a.encode_special_tokens = True

    def decode_piece(piece):
        return (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )

    def add_offsets(ids, lengths):
        return [
            (token_id, end - length, end)
            for token_id, length, end in zip(ids, lengths, accumulate(lengths))
        ]

    def tokenize(text):
        ids = tokenizer_b.encode(text or "")
        pieces = [decode_piece(tokenizer_b.id_to_piece(token_id)) for token_id in ids]
        if not text or b"".join(pieces) != f" {text}".encode():
            return [], []
        encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        return add_offsets(encoded.ids, list(map(len, encoded.tokens))), add_offsets(
            ids, list(map(len, pieces))
        )

    return tokenize


def get_alignment_groups(a, b):
    boundaries = {end for _, _, end in a} & {end for _, _, end in b}
    sides = []
    for tokens in (a, b):
        groups = [[]]
        for token_id, _, end in tokens:
            groups[-1].append(token_id)
            groups += [[]] if end in boundaries else []
        sides.append(groups[:-1])
    return list(zip(*sides))


def serialize_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def brute_force_alignment(rows, tokenize):
    tokenized = [
        (doc_id, a, b, get_alignment_groups(a, b))
        for doc_id, text in rows
        for a, b in [tokenize(text)]
    ]
    counts = Counter((a[-1], b[-1]) for *_, groups in tokenized for a, b in groups)
    max_counts = defaultdict(int)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for doc_id, a_tokens, b_tokens, groups in tokenized:
        links = [(a[-1], b[-1]) for a, b in groups]
        num_best = sum(counts[link] == max_counts[link[1]] for link in links)
        total = sum(counts[link] for link in links)
        digest = (
            hashlib.sha256(serialize_groups(groups).encode()).hexdigest()
            if groups
            else ""
        )
        yield doc_id, len(a_tokens), len(b_tokens), len(groups), len(
            links
        ), num_best, total, digest


@pytest.mark.parametrize(
    "bytes_per_pair", [64, 2**16, 2**40], ids=["broadcast", "both", "shuffled"]
)
def test_alignment_metrics_match_brute_force(
    spark, tmp_path, small_dir, tokens_of, monkeypatch, bytes_per_pair
):
    monkeypatch.setattr(alignment, "SLICE_BYTES", 20_000)
    monkeypatch.setattr(alignment, "BYTES_PER_PAIR", bytes_per_pair)
    rows = make_doc_rows(
        [
            *TOKENIZER_EDGE_CASE_TEXTS,
            generate_words(1, 30_000),
            *(row[1] for row in read_table_rows(small_dir, "documents")[:60]),
        ]
    )
    rows += [rows[3], (None, "no id")]
    result = queries.tokenizer_alignment(spark, write_tables(tmp_path, documents=rows))
    assert_rows(result, brute_force_alignment(rows, tokens_of))
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 7 + ["string"]


@pytest.mark.parametrize(
    "link, holds",
    [
        ("overlap", lambda a, b: a[1] < b[2] and b[1] < a[2]),
        ("start", lambda a, b: a[1] == b[1]),
        ("end", lambda a, b: a[2] == b[2]),
        ("equal", lambda a, b: a[1:] == b[1:]),
    ],
)
def test_links_match_pairwise_token_comparison(spark, tokens_of, link, holds):
    rng = random.Random(2)
    parts = [*" \n\té😀中ꙮ'.,0", "  ", "the", "ing", "tion", "Schön", "2024"]
    texts = [
        *TOKENIZER_EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(200)),
    ]
    for row in align_tokens(
        create_docs_df(spark, make_doc_rows(texts)), link=link
    ).collect():
        a, b = tokens_of(row.text)
        groups = get_alignment_groups(a, b)
        links = [
            (i, j)
            for i, a_token in enumerate(a)
            for j, b_token in enumerate(b)
            if holds(a_token, b_token)
        ]
        assert (row.a_ids, row.b_ids) == (
            [token[0] for token in a],
            [token[0] for token in b],
        )
        assert list(zip(row.a_sizes, row.b_sizes)) == [
            tuple(map(len, group)) for group in groups
        ]
        assert list(
            zip(row.a_links, row.b_links)
        ) == links and row.groups == serialize_groups(groups)
        assert row.pairs == [a[i][0] * 2**32 + b[j][0] for i, j in links]


def test_splitting_into_passages_preserves_alignment(spark, monkeypatch):
    rng = random.Random(3)
    parts = [*"   \n\té😀中'.0\u00a0\u3000", "'s", "the", "ing", "<|endoftext|>"]
    texts = [
        *TOKENIZER_EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=rng.randint(1, 80))) for _ in range(100)),
    ]
    docs_df = create_docs_df(
        spark,
        make_doc_rows([*texts, [*generate_words(1, 30), "▁", *generate_words(2, 30)]]),
    )
    expected = align_tokens(docs_df)
    monkeypatch.setattr(alignment, "SLICE_BYTES", 8)
    assert_dataframes_equal(align_tokens(docs_df), expected)


@pytest.fixture(scope="module")
def tokenizers():
    return [
        Vocabulary(read_tokenizer().encode()).tokenizer,
        Vocabulary.read(sentencepiece_model_path()).tokenizer,
    ]


@pytest.mark.parametrize("separator", [" ", "\n", "中文。", '","', "7"])
def test_long_text_is_split_into_bounded_passages(tokenizers, separator):
    text = separator.join(generate_words(1, 50_000)).encode()
    passages = list(alignment._split_passages(text, tokenizers, 1000))
    assert b"".join((b" " + part)[start:] for part, start in passages) == b" " + text
    assert max(len(part) for part, _ in passages) < 1100


def test_every_split_point_preserves_tokens(tokenizers, tokens_of):
    rng = random.Random(4)
    parts = [
        *"  \n\r\t'.,-_/\"0²é\u0301😀中。ก\u0e31\u00a0\u3000\x1c\x85\u200b",
        "'s",
        "'ll",
        "the",
        "://",
        "<s>",
        "12",
    ]
    for text in (
        "".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(2000)
    ):
        splits = alignment._split_passages(text.encode(), tokenizers, 1)
        passages = [(tokens_of(part.decode()), start) for part, start in splits]
        for side, expected_tokens in enumerate(tokens_of(text)):
            actual_ids = [
                token[0]
                for tokens, start in passages
                for token in tokens[side]
                if token[1] >= start
            ]
            assert actual_ids == [token[0] for token in expected_tokens]


def test_frequent_pairs_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BROADCAST_BYTES", 10 * alignment.BYTES_PER_PAIR)
    links_df = spark.range(3000).selectExpr(
        "id AS key", "if(id % 3 = 0, 0, id) AS pair"
    )
    result = alignment._join_pair_counts(
        links_df, materialize(links_df.groupBy("pair").count())
    )
    assert (
        sorted(row["count"] for row in result.collect()) == [1] * 2000 + [1000] * 1000
    )
    assert re.search(
        r"SortMergeJoin.*Exchange hashpartitioning.*LeftAnti",
        get_physical_plan(result),
        re.DOTALL,
    )


def test_adds_only_requested_output_columns(spark):
    docs_df = create_docs_df(spark, make_doc_rows(TOKENIZER_EDGE_CASE_TEXTS))
    expected = align_tokens(docs_df).select(
        *docs_df.columns, *alignment.COUNT_COLUMNS, "b_ids"
    )
    assert_dataframes_equal(align_tokens(docs_df, outputs=["b_ids"]), expected)
    with pytest.raises(ValueError, match="outputs"):
        align_tokens(docs_df, outputs=["offsets"])


def test_identical_tokenizers_align_one_to_one(spark):
    vocabulary = Vocabulary.read(sentencepiece_model_path())
    (row,) = align_tokens(
        create_docs_df(spark, [(1, "one tokenizer, twice")]), vocabulary, vocabulary
    ).collect()
    assert row.a_ids == row.b_ids and set(row.a_sizes + row.b_sizes) == {1}


def test_tied_pairs_are_all_marked_best(spark):
    aligned_df = spark.createDataFrame(
        [([1, 2**32 + 1, 2],), ([2, 2**32 + 2],), ([],), (None,)], "pairs array<bigint>"
    )
    expected_counts = [
        (1, 0, 1, True),
        (1, 1, 1, True),
        (2, 0, 2, True),
        (1, 1, 2, False),
    ]
    assert_rows(count_links(aligned_df).drop("pair"), expected_counts)
    assert_rows(score_links(aligned_df).drop("pairs"), [(3, 4), (1, 3), (0, 0), (0, 0)])


def test_invalid_utf8_produces_no_tokens(spark):
    # Deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert_rows(
        align_tokens(docs_df).select("a_ids", "b_ids", "groups"), [([], [], "")]
    )


def test_texts_are_tokenized_once_without_shuffle(spark, small_dir, monkeypatch):
    monkeypatch.setattr("refrainery.execution.SMALL_INPUT_BYTES_PER_CORE", 0)
    plan = get_physical_plan(
        align_tokens(queries.read_table(spark, small_dir, "documents")).filter(
            "groups != ''"
        )
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_handles_extra_columns_empty_input_and_invalid_link_rule(spark):
    assert_other_columns_preserved(
        score_links(
            align_tokens(with_conflicting_columns(create_docs_df(spark, [(1, "a b")])))
        )
    )
    assert score_links(align_tokens(create_docs_df(spark, []))).collect() == []
    with pytest.raises(ValueError, match="link rule"):
        align_tokens(create_docs_df(spark, []), link="near")
