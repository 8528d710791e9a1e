"""Encode Arrow strings as token ids, using a vocabulary file from the ``tokenizers`` library."""

import json
import os
from collections.abc import Iterator
from itertools import batched
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from jamcast.llm.ragged import Ragged, chunk_slices
from jamcast.llm.words import to_utf8_bytes

TOKEN_DTYPE = np.dtype("<u4")
# Bytes of text split into words per chunk, and the approximate capacity of the word cache.
DICTIONARY_BYTES = 8 << 20
MAX_KNOWN_WORDS = 700_000

_WORDS_PER_CALL = 256
_WORDS_PER_STEP = 1 << 16
_TEXTS_PER_CALL = 32
_PUNCTUATION = ".,"
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    A byte-level tokenizer always splits at a space followed by a visible character, and at a period
    or comma after a letter. Texts are split at these boundaries and only uncached words are encoded,
    which is several times faster than encoding whole texts. Other tokenizers fall back to whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Each task has one core, so extra threads would only add memory overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._by_words = _is_plain_byte_level(config)
        if self._by_words:
            # Disable the model's cache: distinct words never hit it, and it outlives the task in a reused worker.
            self._tokenizer.model._resize_cache(0)

        self._known_words = pa.array([], pa.large_string())
        self._known_ids = Ragged.of_sizes(np.empty(0, TOKEN_DTYPE), [])
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[_UNICODE_SPACE_LEAD_BYTES] = False
        self._opens_word[
            [token["content"].encode()[0] for token in config["added_tokens"]]
        ] = False

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text. A null text yields an empty array."""
        if not self._by_words:
            yield from self._encode_whole(texts.fill_null(""))
            return
        for rows in chunk_slices(to_utf8_bytes(texts).offsets, DICTIONARY_BYTES):
            yield from self._encode_by_words(to_utf8_bytes(texts[rows]))

    def _encode_whole(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for batch in batched(texts.to_pylist(), _TEXTS_PER_CALL):
            for encoding in self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            ):
                yield np.array(encoding.ids, TOKEN_DTYPE)

    def _encode_by_words(self, text: Ragged) -> Iterator[np.ndarray]:
        is_boundary = self._word_starts(text.values)
        for punctuation in _PUNCTUATION:
            prev_indices = np.flatnonzero(text.values[1:] == ord(punctuation))
            is_boundary[
                prev_indices[
                    np.isin(text.values[prev_indices], list(ascii_letters.encode()))
                ]
                + 1
            ] = True
        is_boundary[text.offsets] = True
        offsets = np.flatnonzero(is_boundary)
        words = Ragged(
            self._learn(_to_string_array(text.values, offsets)),
            np.searchsorted(offsets, text.offsets),
        )
        for rows in chunk_slices(words.offsets, _WORDS_PER_STEP):
            bounds = words.offsets[rows.start : rows.stop + 1]
            ids = self._known_ids.take(words.values[bounds[0] : bounds[-1]])
            yield from Ragged(ids.values, ids.offsets[bounds - bounds[0]])

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Cache new words and return each word's cache index. Eviction keeps the earliest, most common words."""
        cached = self._known_words[:MAX_KNOWN_WORDS]
        dict_encoded = pa.concat_arrays([cached, words]).dictionary_encode()
        old_ids = self._known_ids
        new_ids = self._encode_words(
            to_utf8_bytes(dict_encoded.dictionary[len(cached) :])
        )
        self._known_words = dict_encoded.dictionary
        self._known_ids = Ragged.of_sizes(
            np.append(old_ids.values[: old_ids.offsets[len(cached)]], new_ids.values),
            np.append(old_ids.sizes[: len(cached)], new_ids.sizes),
        )
        return dict_encoded.indices.to_numpy()[len(cached) :]

    def _encode_words(self, words: Ragged) -> Ragged:
        """Encode words in concatenated chunks, then split the ids per word using token byte lengths."""
        is_chunk_start = ~self._word_starts(words.values)[words.offsets]
        is_chunk_start[::_WORDS_PER_CALL] = True
        chunks = _to_string_array(words.values, words.offsets[is_chunk_start])
        ids = np.concatenate([np.empty(0, TOKEN_DTYPE), *self._encode_whole(chunks)])
        return Ragged(
            ids,
            np.searchsorted(np.cumsum(self._token_bytes[ids]), words.offsets, "right"),
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the tokenizer's word boundaries, with one entry per byte plus one for the end."""
        is_start = np.zeros(len(data) + 1, bool)
        is_start[:-2] = (data[:-1] == ord(" ")) & self._opens_word[data[1:]]
        return is_start


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        model.get("type") == "BPE"
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and all(_is_plain_token(token) for token in config["added_tokens"])
    )


def _is_plain_token(token: dict) -> bool:
    is_one_word = token["content"].isascii() and set(token["content"]).isdisjoint(
        f" {_PUNCTUATION}"
    )
    return is_one_word and not (token["lstrip"] or token["rstrip"])


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
