"""Tokenization with a per-word cache, matching the ``tokenizers`` output for whole texts.

Many tokenizers ignore case and whitespace, and split words at punctuation. For those, each
distinct word only needs to be encoded once. Other tokenizers fall back to encoding whole texts.
"""

import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gridsheaf.llm.kernels.arrays import to_binary_array, concat_binaries, flatten_bytes
from gridsheaf.llm.kernels.piece_cache import ID_TYPE, PieceCache
from gridsheaf.llm.kernels.text import split_words

_WORDS_PER_CALL = 256
_SEPARATOR = "\x01"
_PROBE_TEXT = " The  CAT's\tnaïve,\n\x0b\x0c\r'd 12 3.\u0301 \u0301x" + "ab".join(
    string.punctuation
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))


class DocumentEncoder:
    """Encodes texts using a tokenizer's JSON definition, without adding special tokens."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added_names = (
            "|".join(re.escape(token.content) for token in added_tokens) or r"\z."
        )
        self._separator = self._ids(_SEPARATOR)
        self._words = PieceCache(self._encode_words)
        self._is_wordwise = self._by_word(pa.array([_PROBE_TEXT])) == [
            self._ids(_PROBE_TEXT).tobytes()
        ]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text. Texts containing an added token are encoded whole."""
        if not self._is_wordwise:
            return [self._ids(text).tobytes() for text in texts.to_pylist()]
        encoded = self._by_word(texts)
        has_added_token = pc.match_substring_regex(
            texts, self._added_names, ignore_case=True
        )
        for index in pc.indices_nonzero(has_added_token).to_pylist():
            encoded[index] = self._ids(texts[index].as_py()).tobytes()
        return encoded

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)

    def _by_word(self, texts: pa.Array) -> list[bytes]:
        data, bounds = flatten_bytes(pc.ascii_lower(texts))
        splits = np.flatnonzero(_IS_LETTER[data[:-1]] & _IS_PUNCTUATION[data[1:]]) + 1
        spaced = to_binary_array(
            np.insert(data, splits, ord(" ")), bounds + np.searchsorted(splits, bounds)
        )
        words, word_bounds = split_words(spaced.view(pa.string()))
        return concat_binaries(
            self._words.encode(words.view(pa.binary())), word_bounds
        ).to_pylist()

    def _encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        strings = words.view(pa.string()).to_numpy(zero_copy_only=False).tolist()
        starts = range(0, len(strings), _WORDS_PER_CALL)
        encoded = [
            self._in_one_call(strings[start : start + _WORDS_PER_CALL])
            for start in starts
        ]
        return pa.chunked_array(encoded, pa.binary()).combine_chunks()

    def _in_one_call(self, words: list[str]) -> pa.BinaryArray:
        """Encode delimited words in one call, or individually if the separator id is ambiguous."""
        if len(self._separator) == 1:
            ids = self._ids(f" {_SEPARATOR} ".join([*words, ""]))
            ends = np.flatnonzero(ids == self._separator)
            if len(ends) == len(words):
                bounds = np.append(0, ends - np.arange(len(ends))) * ID_TYPE.itemsize
                return to_binary_array(np.delete(ids, ends).view(np.uint8), bounds)
        return pa.array([self._ids(word).tobytes() for word in words], pa.binary())
