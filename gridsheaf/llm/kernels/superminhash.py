"""Word shingling, SuperMinHash signatures (Ertl, 2017) and exact Jaccard verification."""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from gridsheaf.llm.kernels.arrays import (
    bounds_from_lengths,
    hash_pairs,
    to_list_array,
    mix64,
    parent_indices,
    random_bits,
    is_run_start,
    slices_by_weight,
)
from gridsheaf.llm.kernels.text import hash_words, rebatch_texts, split_words

SKETCH_SCHEMA = "n_shingles bigint, digest binary, bands array<bigint>"

_BATCH_BYTES = 2 << 20
_UNSET = np.iinfo(np.uint64).max
# Size limits for the partial permutations held in memory and for one incidence matrix block.
_MAX_PERMUTED = 16 << 20
_MAX_CELLS = 2 << 20


def shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit word shingle hashes, and the per-text bounds.

    Only ASCII letters are lowercased. A text shorter than ``n_words`` words has one shingle, and a
    text with no words has none.
    """
    words, word_bounds = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(word_bounds)
    # Zero padding after each text completes the single shingle of a short text.
    padded = np.zeros(len(words) + n_words * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words)) + n_words * parent_indices(word_bounds)] = hash_words(
        words
    )
    hashes = padded[:-n_words]
    for offset in range(1, n_words):
        hashes = hash_pairs(hashes, padded[offset : offset - n_words])

    bounds = bounds_from_lengths(np.maximum(word_counts - n_words + 1, word_counts > 0))
    text_ids = parent_indices(bounds)
    shingles = hashes[
        np.arange(bounds[-1]) + (word_bounds - bounds)[text_ids] + n_words * text_ids
    ]
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_first = is_run_start(shingles) | is_run_start(text_ids)
    return shingles[is_first], bounds_from_lengths(is_first)[bounds]


def shingle_batches(
    batches: Iterable[pa.Array], n_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield record batches with the ``shingles`` of each text."""
    for texts in rebatch_texts(batches, _BATCH_BYTES):
        shingles, bounds = shingle_sets(texts, n_words)
        yield pa.record_batch(
            {"shingles": to_list_array(shingles.view(np.int64), bounds)}
        )


def compute_signatures(
    elements: np.ndarray, bounds: np.ndarray, size: int, seed: int
) -> np.ndarray:
    """Return one SuperMinHash signature of ``size`` values per set.

    Two signatures match in a slot with probability equal to the Jaccard similarity of their sets.

    Each element has its own permutation of the slots, and its candidate value for the slot of rank
    ``j`` is ``j`` plus a random fraction. Each slot keeps the minimum. Ranks are drawn one at a time
    for all elements. A set is done once all its slots are filled, as later candidates are larger.
    """
    signatures = np.full((len(bounds) - 1, size), _UNSET)
    salts = random_bits(seed, size)
    set_ids = parent_indices(bounds)
    permutations = None
    columns = None
    for rank in range(size):
        hashes = mix64(elements ^ salts[rank])
        swap_rows = (rank + ((hashes >> 32) * np.uint64(size - rank) >> 32)).view(
            np.int64
        )
        if rank == 0:
            slots = swap_rows
        else:
            # Apply one step of a Fisher-Yates shuffle to each element's column.
            flat_indices = swap_rows * permutations.shape[1] + columns
            slots = permutations.take(flat_indices)
            permutations.put(flat_indices, permutations[rank].take(columns))
        candidates = np.uint64(rank << 32) | (hashes & np.uint64(0xFFFFFFFF))
        np.minimum.at(signatures.reshape(-1), set_ids * size + slots, candidates)

        active_sets = set_ids[is_run_start(set_ids)]
        has_empty_slot = np.zeros(len(signatures), bool)
        has_empty_slot[active_sets] = signatures[active_sets].max(axis=1) == _UNSET
        if not has_empty_slot.any():
            break
        if rank == 0 or not has_empty_slot[active_sets].all():
            is_active = has_empty_slot[set_ids]
            elements = elements[is_active]
            set_ids = set_ids[is_active]
            if rank == 0:
                columns = np.arange(len(elements))
                identity = np.arange(size, dtype=np.min_scalar_type(size - 1))
                permutations = np.repeat(identity[:, None], len(columns), axis=1)
                permutations[swap_rows[is_active], columns] = 0
            else:
                columns = columns[is_active]
    return signatures


def sketch_batches(
    batches: Iterable[pa.Array], n_words: int, n_bands: int, band_rows: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield record batches with each text's ``n_shingles``, set ``digest`` and LSH band keys."""
    size = n_bands * band_rows
    for texts in rebatch_texts(batches, _BATCH_BYTES):
        shingles, bounds = shingle_sets(texts, n_words)
        keys = np.tile(np.arange(n_bands, dtype=np.uint64), (len(texts), 1))
        for chunk in slices_by_weight(np.diff(bounds) + 8, _MAX_PERMUTED // size):
            offsets = bounds[chunk.start : chunk.stop + 1]
            signatures = compute_signatures(
                shingles[offsets[0] : offsets[-1]], offsets - offsets[0], size, seed
            )
            for row in np.split(signatures, band_rows, axis=1):
                keys[chunk] = hash_pairs(keys[chunk], row)
        digests = [xxh3_128_digest(shingles[a:b]) for a, b in pairwise(bounds.tolist())]
        yield pa.record_batch(
            {
                "n_shingles": np.diff(bounds),
                "digest": pa.array(digests, pa.binary()),
                "bands": to_list_array(
                    keys.ravel().view(np.int64), np.arange(len(texts) + 1) * n_bands
                ),
            }
        )


def link_by_overlap(
    texts: pa.Array, groups: np.ndarray, n_words: int, threshold: Fraction
) -> np.ndarray:
    """Merge groups of texts whose exact shingle Jaccard similarity is at least ``threshold``."""
    shingles, bounds = shingle_sets(texts, n_words)
    sizes = np.diff(bounds)
    n_common = _intersection_sizes(shingles, bounds)
    n_union = sizes[:, None] + sizes - n_common
    adjacency = (n_common * threshold.denominator >= n_union * threshold.numerator) & (
        n_common > 0
    )
    adjacency |= groups[:, None] == groups
    while True:
        min_labels = np.where(adjacency, groups, groups.max()).min(axis=1)
        if (min_labels == groups).all():
            return groups
        groups = min_labels


def _intersection_sizes(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute the intersection size of each pair of different sets via an incidence matrix product."""
    n_sets = len(bounds) - 1
    order = np.argsort(elements)
    is_first = is_run_start(elements[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    set_ids = parent_indices(bounds)[order[is_shared]]
    element_ids = np.cumsum(is_first[is_shared]) - 1
    n_common = np.zeros((n_sets, n_sets), np.int64)
    block_width = max(1, _MAX_CELLS // n_sets)
    block_starts = np.flatnonzero(is_run_start(element_ids // block_width)).tolist()
    for start, end in pairwise([*block_starts, len(element_ids)]):
        columns = element_ids[start:end] % block_width
        incidence = np.zeros((n_sets, columns[-1] + 1), np.float32)
        incidence[set_ids[start:end], columns] = 1
        n_common += (incidence @ incidence.T).astype(np.int64)
    return n_common
