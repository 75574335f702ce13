"""Vectorized text utilities for code points, character classes, word splitting and hashing."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from gridsheaf.llm.kernels.arrays import (
    to_binary_array,
    bounds_from_lengths,
    flatten_bytes,
    slices_by_weight,
)

OTHER, LETTER, NUMBER, BLANK = range(4)

# Per-row overhead added to the text size, so batches of empty texts are also bounded.
_ROW_BYTES = 64
# Arrow counts these four control characters as space; Unicode's White_Space property does not.
_INFORMATION_SEPARATORS = slice(0x1C, 0x20)


def batch_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split rows into slices of about ``target_bytes``. Oversized texts are not split."""
    return slices_by_weight(
        pc.binary_length(texts).to_numpy() + _ROW_BYTES, target_bytes
    )


def rebatch_texts(batches: Iterable[pa.Array], target_bytes: int) -> Iterator[pa.Array]:
    """Split each input batch into batches of about ``target_bytes``, preserving order."""
    return (
        texts[rows] for texts in batches for rows in batch_slices(texts, target_bytes)
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of code points and the offsets of each text within it."""
    joined = str(flatten_bytes(texts)[0], "utf-8")
    points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return points, bounds_from_lengths(pc.utf8_length(texts).to_numpy())


def split_at_positions(texts: pa.Array, positions: np.ndarray) -> pa.BinaryArray:
    """Return the bytes between consecutive code point offsets in the concatenated texts."""
    data, _ = flatten_bytes(texts)
    byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    return to_binary_array(data, byte_offsets[positions])


def character_classes() -> np.ndarray:
    """Classify every Unicode code point as a letter, number, whitespace or other."""
    points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = pa.array([points.tobytes().decode("utf-32-le", "replace")])
    characters = split_at_positions(all_chars, np.arange(len(points) + 1)).cast(
        pa.string()
    )
    classes = np.full(len(points), OTHER, np.uint8)
    predicates = {
        LETTER: pc.utf8_is_alpha,
        NUMBER: pc.utf8_is_numeric,
        BLANK: pc.utf8_is_space,
    }
    for char_class, predicate in predicates.items():
        classes[predicate(characters).to_numpy(zero_copy_only=False)] = char_class
    classes[_INFORMATION_SEPARATORS] = OTHER
    return classes


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the non-empty words and each text's offsets."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return (
        tokens.filter(is_word),
        bounds_from_lengths(is_word)[token_lists.offsets.to_numpy()],
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = pc.dictionary_encode(words.cast(pa.large_binary()))
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    return hashes[encoded.indices.to_numpy()]
