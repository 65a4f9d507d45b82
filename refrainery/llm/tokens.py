"""Encode whole texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from refrainery.llm.batches import SPACE, pack, unpack
from refrainery.llm.frames import text_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")
REMEMBERED_WORDS = 1_000_000
WORDS_PER_CALL = 64
# UTF-8 lead bytes of the non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def read_tokenizer(path: str | None = None) -> str:
    """Return the contents of a tokenizer file, by default the byte-level BPE in ``$TOKENIZER_DIR``.

    The file is read on the driver and shipped with the job, so executors need no local copy.
    """
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text(encoding="utf-8")


def to_encoder_input(text: str) -> Column:
    """Convert a text column to bytes for ``Encoder``. Null becomes empty and malformed UTF-8 becomes U+FFFD."""
    return text_bytes(F.make_valid_utf8(text))


class Encoder:
    """Produces exactly the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, followed by ``end_id``.

    A byte-level BPE never merges across a space that precedes a visible character. Texts are split there and the
    results are cached, so a task tokenizes each distinct word only once. Other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int = 0):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.end_id = end_id
        settings = json.loads(tokenizer_json)
        self.word_openers = _word_start_bytes(settings)
        if self.word_openers is not None:
            sizes = {
                token_id: len(token)
                for token, token_id in settings["model"]["vocab"].items()
            }
            sizes |= {
                token["id"]: len(token["content"].encode())
                for token in settings["added_tokens"]
            }
            self.token_bytes = np.bincount(list(sizes), list(sizes.values())).astype(
                np.int64
            )
            self.known_words = self.known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all ``texts`` as a flat array, and the offsets of each text in it."""
        ids, bounds = (
            self._by_text(texts) if self.word_openers is None else self._by_word(texts)
        )
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))

    def forget_all_but(self, words: int) -> None:
        """Truncate the word cache to its first ``words`` entries."""
        if self.word_openers is not None:
            self.known_words, self.known_ids = (
                self.known_words[:words],
                self.known_ids[:words],
            )

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self.tokenizer.encode_batch_fast
        id_lists = [
            encode([text.decode()], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(id_lists), TOKEN_ID_DTYPE), np.cumsum(
            [0, *map(len, id_lists)]
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_bounds = unpack(texts)
        is_boundary = self._safe_cuts(data)
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = pack(data, word_bounds).dictionary_encode()
        ids, bounds = unpack(self._ids_of_words(words.dictionary).take(words.indices))
        return (
            ids.view(TOKEN_ID_DTYPE),
            bounds[np.searchsorted(word_bounds, text_bounds)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        spaces = np.flatnonzero(data[:-1] == SPACE)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces] = self.word_openers[data[spaces + 1]]
        return is_boundary

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        if len(self.known_words) > REMEMBERED_WORDS:
            retained = slice(REMEMBERED_WORDS // 2)
            self.known_words, self.known_ids = (
                self.known_words[retained],
                self.known_ids[retained],
            )
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[
            pc.index_in(self.known_words, words).fill_null(len(words)).to_numpy()
        ] = np.arange(len(self.known_words))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(self.known_words) + np.arange(
            len(cache_misses)
        )
        self.known_words = pa.concat_arrays(
            [self.known_words, words.take(cache_misses)]
        )
        self.known_ids = pa.concat_arrays(
            [self.known_ids, self._ids_of_new_words(words.take(cache_misses))]
        )
        return self.known_ids.take(cache_indices[:-1])

    def _ids_of_new_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches joined at safe boundaries, then split the ids per word using token byte lengths."""
        data, word_bounds = unpack(words)
        is_batch_boundary = ~self._safe_cuts(data)[word_bounds] | (
            np.diff(word_bounds, append=len(data)) < 2
        )
        is_batch_boundary[::WORDS_PER_CALL] = True
        ids, _ = self._by_text(pack(data, word_bounds[is_batch_boundary]))
        return pack(
            ids,
            np.searchsorted(np.r_[0, np.cumsum(self.token_bytes[ids])], word_bounds)
            * TOKEN_ID_DTYPE.itemsize,
        )


def _word_start_bytes(settings: dict) -> np.ndarray | None:
    """Return a mask of the bytes before which a space always starts a token, or None if that is not guaranteed."""
    pre_tokenizer = settings["pre_tokenizer"] or {}
    model = settings["model"]
    is_plain_byte_bpe = (
        settings["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in settings["added_tokens"]
        )
    )
    if not is_plain_byte_bpe:
        return None
    is_word_start = np.arange(256) > SPACE
    is_word_start[
        [
            *UNICODE_SPACE_LEAD_BYTES,
            *(token["content"].encode()[0] for token in settings["added_tokens"]),
        ]
    ] = False
    return is_word_start
