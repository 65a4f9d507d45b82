import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from refrainery.llm import tokens
from refrainery.llm.tokens import Encoder, read_tokenizer
from tests.llm.corpus import generate_words

TEXT_FRAGMENTS = [
    *" " * 6,
    *"\n\t\x1c\x85\u00a0\u2003\u3000aé中😀1.<'",
    "'s",
    "'ll",
    "the",
    "\n\n",
    "<|endoftext|>",
    "|>",
]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer())


def encode_to_lists(encoder, texts):
    token_ids, offsets = encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    return [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join) | st.text(),
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encode_to_lists(encoder, texts) == [ids_of(text) for text in texts]


def test_word_cache_eviction_does_not_change_token_ids(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 100)
    for seed in range(4):
        text = " ".join(generate_words(seed, 300, vocabulary=400))
        assert encode_to_lists(encoder, [text]) == [ids_of(text)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode("Two  Words", add_special_tokens=False)
        .ids
    )
    assert encode_to_lists(Encoder(tokenizer_json, end_id=7), ["Two  Words", ""]) == [
        [*expected, 7],
        [7],
    ]
