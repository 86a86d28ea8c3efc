"""Encode text with the tokenizers library, caching so each distinct word is encoded about once."""

import functools
import itertools
import json
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from fourfold.llm.arrays import unpack_binary_array, list_array, offsets
from fourfold.llm.words import ChunkCache, split_into_chunks, find_safe_boundaries

_WORDS_PER_CALL = 48


def _find_pattern_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where the byte-level pre-tokenizer always splits: before a space
    or newline that ends a word, and between a lowercase letter and a period or comma.
    """
    is_boundary = find_safe_boundaries(data) | find_safe_boundaries(data, "\n")
    punct_indices = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    is_boundary[punct_indices] = (data[punct_indices - 1] >= ord("a")) & (
        data[punct_indices - 1] <= ord("z")
    )
    return is_boundary


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check for a plain byte-level BPE tokenizer, whose tokens never cross pattern boundaries."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsafe_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(map(model.get, unsafe_options))
        and not any(
            token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" \n.,")
            for token in config["added_tokens"]
        )
    )


class TextEncoder:
    """Encodes text like ``Tokenizer.encode(text, add_special_tokens=False)``, never truncating."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._by_words = _is_plain_byte_level_bpe(config)
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        # Byte-level tokens use one character per byte; added tokens are plain text.
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token in config["added_tokens"]:
            self._token_bytes[token["id"]] = len(token["content"].encode())
        self._cache = ChunkCache(self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text offsets and the flattened token ids."""
        if not self._by_words:
            return self._call(texts.tolist())
        return self._cache.encode(split_into_chunks(texts, _find_pattern_boundaries))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Concatenate words where safe, encode them, and split the ids per word by byte length."""
        bounds, data = unpack_binary_array(words)
        is_break = ~_find_pattern_boundaries(data)[bounds]
        is_break[::_WORDS_PER_CALL] = True
        runs = (
            data[a:b].tobytes().decode()
            for a, b in itertools.pairwise(bounds[is_break])
        )
        _, ids = self._call(runs)
        return list_array(np.searchsorted(offsets(self._token_bytes[ids]), bounds), ids)

    def _call(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode one text at a time to keep the tokenizer single-threaded."""
        encode = functools.partial(
            self._tokenizer.encode_batch_fast, add_special_tokens=False
        )
        ids = [np.array(encode([text])[0].ids, np.int32) for text in texts]
        return offsets(list(map(len, ids))), np.concatenate(
            [np.empty(0, np.int32), *ids]
        )
