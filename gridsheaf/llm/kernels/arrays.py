"""Utilities for ragged arrays, hashing and prefix scans.

A ragged array is a flat array plus offsets (*bounds*): item ``i`` is
``flat[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def bounds_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to ragged array bounds."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the parent item index of each element in the flat array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and bounds for a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from bytes and bounds; the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.array(bounds, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def concat_binaries(values: pa.Array, bounds: np.ndarray) -> pa.BinaryArray:
    """Concatenate the binary values within each item of a ragged array."""
    data, value_bounds = flatten_bytes(values)
    return to_binary_array(data, value_bounds[bounds])


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def slices_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices whose weight, excluding the last item, is below ``max_weight``."""
    starts = np.flatnonzero(
        is_run_start(bounds_from_lengths(weights)[:-1] // max_weight)
    ).tolist()
    return (slice(*endpoints) for endpoints in pairwise([*starts, len(weights)]))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of 64-bit hashes into one 64-bit hash."""
    return mix64(first * ODD_MULTIPLIER + second)


def random_bits(seed: int, *shape: int) -> np.ndarray:
    """Generate random 64-bit integers that are reproducible across machines and numpy versions."""
    counter = np.arange(1, np.prod(shape) + 1, dtype=np.uint64)
    return hash_pairs(counter, mix64(np.array([seed], np.uint64))).reshape(shape)


def scan(
    items: np.ndarray, combine: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute the inclusive prefix scan of an associative operation along the last axis.

    Adjacent pairs are combined recursively, so the total work is linear and takes a logarithmic
    number of vectorised steps.
    """
    n_items = items.shape[-1]
    if n_items < 2:
        return items
    odd_prefixes = scan(
        combine(items[..., : n_items - 1 : 2], items[..., 1::2]), combine
    )
    prefixes = np.empty_like(items)
    prefixes[..., 0] = items[..., 0]
    prefixes[..., 1::2] = odd_prefixes
    prefixes[..., 2::2] = combine(
        odd_prefixes[..., : (n_items - 1) // 2], items[..., 2::2]
    )
    return prefixes
