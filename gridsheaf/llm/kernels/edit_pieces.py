"""Q-gram prefix filtering: texts of any length within a relative edit distance share a bucket.

``k`` edits leave at least one of ``k + 1`` disjoint q-grams intact. Each text sorts its q-grams by
a global ordering and selects the shortest prefix containing ``k + 1`` disjoint ones. For two
near-duplicates, the prefix that ends earlier in the ordering contains a q-gram that occurs in the
other text, and therefore in its prefix too (Xiao, Wang and Lin, VLDB 2008).

This holds for any ordering, so the choice only affects cost. Q-grams with small hashes sort first,
so the rest need not be counted. Among those, the rarest sort first, so texts that only share a
common line do not become candidate pairs.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from gridsheaf.llm.kernels.arrays import (
    bounds_from_lengths,
    hash_pairs,
    to_list_array,
    mix64,
    random_bits,
)
from gridsheaf.llm.kernels.text import rebatch_texts

QGRAMS_SCHEMA = "n_chars int, keys array<bigint>, starts array<int>"

_BATCH_BYTES = 1 << 20
# Unrelated texts rarely share a substring of this length.
_MAX_QGRAM_WIDTH = 32
# Short texts are sampled more densely so that they retain roughly this many q-grams.
_MIN_SAMPLES = 48
_KEY_BITS = 64
_POWERS_OF_TWO = np.uint64(1) << np.arange(_KEY_BITS, dtype=np.uint64)
_MULTIPLIERS = random_bits(0, _MAX_QGRAM_WIDTH) | np.uint64(1)
_EMPTY_KEYS = np.empty(0, np.uint64)


class QGramSketcher:
    """Samples and buckets q-grams for an edit threshold relative to the longer text's length."""

    def __init__(self, edit_share: float):
        self._share = edit_share
        # Minimum number of characters per edit in the shorter text of a near-duplicate pair.
        self._spacing = (1 - edit_share) / edit_share if edit_share > 0 else math.inf
        self._width = int(min(self._spacing / 2, _MAX_QGRAM_WIDTH))

    def sample(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return keys and starts of all q-grams the prefix may need, regardless of frequency."""
        if not self._width or not (max_edits := self._most_edits(len(text))):
            return _EMPTY_KEYS, np.empty(0, np.int64)
        keys = _hash_qgrams(text, self._width)
        min_bits = max(map(self._sampled_bits, self._length_classes(len(text))))
        for n_bits in range(min_bits, _KEY_BITS + 1):
            starts = np.flatnonzero(keys <= np.uint64(2**n_bits - 1))
            if self._n_disjoint(starts) > max_edits:
                break
        return keys[starts], starts

    def buckets(
        self, n_chars: int, keys: np.ndarray, starts: np.ndarray, doc_freqs: np.ndarray
    ) -> np.ndarray:
        """Return a text's bucket keys, given the document frequency of each sampled q-gram."""
        if not self._width:
            # At this threshold the edits may alter every q-gram, so all texts share one bucket.
            return np.zeros(1, np.uint64)
        if not (doc_freqs > 1).any():
            return _EMPTY_KEYS
        n_bits = np.searchsorted(_POWERS_OF_TWO, keys, "right")
        shared_keys = {}
        bucket_keys = []
        for length_class in self._length_classes(n_chars):
            if (sampled_bits := self._sampled_bits(length_class)) not in shared_keys:
                order = np.lexsort((keys, doc_freqs, np.maximum(n_bits, sampled_bits)))
                prefix = order[
                    : self._n_needed(starts[order], self._most_edits(n_chars))
                ]
                shared_keys[sampled_bits] = keys[prefix[doc_freqs[prefix] > 1]]
            if len(shared_keys[sampled_bits]):
                bucket_keys.append(
                    hash_pairs(shared_keys[sampled_bits], np.uint64(length_class))
                )
        return np.unique(np.concatenate(bucket_keys)) if bucket_keys else _EMPTY_KEYS

    def _most_edits(self, n_chars: int) -> int:
        """Return the maximum edit distance to any near-duplicate, allowing for rounding error."""
        return int(n_chars / self._spacing + 1e-6)

    def _length_classes(self, n_chars: int) -> range:
        """Return the length classes of a text and of all its possible longer near-duplicates."""
        lengths = (n_chars, n_chars + self._most_edits(n_chars))
        min_class, max_class = (
            int(math.log(length) / (2 * self._share)) for length in lengths
        )
        return range(min_class, max_class + 1)

    def _sampled_bits(self, length_class: int) -> int:
        """Return the bit length up to which every text in a length class samples all its keys."""
        n_chars = math.exp(length_class * 2 * self._share)
        sample_interval = max(1, min(self._spacing / 3, n_chars / _MIN_SAMPLES))
        return _KEY_BITS - int(math.log2(sample_interval))

    def _n_needed(self, starts: np.ndarray, n_edits: int) -> int:
        """Return the prefix length needed for at least one q-gram to survive ``n_edits`` edits."""
        prefix_length, n_missing = 0, n_edits + 1
        # Each extra q-gram raises the disjoint count by at most one, so this never overshoots.
        while n_missing and prefix_length < len(starts):
            prefix_length += n_missing
            n_missing = n_edits + 1 - self._n_disjoint(np.sort(starts[:prefix_length]))
        return prefix_length

    def _n_disjoint(self, sorted_starts: np.ndarray) -> int:
        n_qgrams = prev_end = 0
        for start in sorted_starts.tolist():
            if start >= prev_end:
                n_qgrams = n_qgrams + 1
                prev_end = start + self._width
        return n_qgrams


def _hash_qgrams(text: str, width: int) -> np.ndarray:
    """Hash the q-gram at each position by repeatedly doubling the hashed span."""
    keys = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    span = 1
    while step := min(span, width - span):
        keys = keys[:-step] * _MULTIPLIERS[span] + keys[step:]
        span = span + step
    return mix64(keys)


def piece_batches(
    batches: Iterable[pa.Array], edit_share: float
) -> Iterator[pa.RecordBatch]:
    """Yield the length and sampled q-grams of each text, following ``QGRAMS_SCHEMA``."""
    sketcher = QGramSketcher(edit_share)
    for batch in rebatch_texts(batches, _BATCH_BYTES):
        texts = batch.to_pylist()
        keys, starts = zip(*map(sketcher.sample, texts))
        yield pa.record_batch(
            {
                "n_chars": pa.array(map(len, texts), pa.int32()),
                "keys": _pack_list_array(keys, np.int64),
                "starts": _pack_list_array(starts, np.int32),
            }
        )


def bucket_batches(
    batches: Iterable[pa.Array], edit_share: float
) -> Iterator[pa.RecordBatch]:
    """Yield ``buckets`` for rows containing the ``QGRAMS_SCHEMA`` fields and ``shared``.

    ``shared`` lists the sample index (``place``) and document frequency (``n``) of each q-gram that
    also occurs in another text's sample.
    """
    sketcher = QGramSketcher(edit_share)
    for batch in filter(len, batches):
        keys, starts = (
            batch.field(name).flatten().to_numpy() for name in ("keys", "starts")
        )
        bounds = bounds_from_lengths(batch.field("keys").value_lengths().to_numpy())
        shared = batch.field("shared")
        shared_idx, shared_freqs = (
            field.to_numpy() for field in shared.flatten().flatten()
        )
        n_shared = shared.value_lengths().fill_null(0).to_numpy()
        keys, doc_freqs = keys.view(np.uint64), np.ones(len(keys), np.int64)
        doc_freqs[np.repeat(bounds[:-1], n_shared) + shared_idx] = shared_freqs
        rows = zip(batch.field("n_chars").to_pylist(), map(slice, bounds, bounds[1:]))
        buckets = [
            sketcher.buckets(n, keys[span], starts[span], doc_freqs[span])
            for n, span in rows
        ]
        yield pa.record_batch({"buckets": _pack_list_array(buckets, np.int64)})


def _pack_list_array(items: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    return to_list_array(
        np.concatenate(items).astype(dtype),
        bounds_from_lengths([len(item) for item in items]),
    )
