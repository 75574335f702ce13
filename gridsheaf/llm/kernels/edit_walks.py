"""Random-walk embedding of edit distance into Hamming distance, with exact distance verification.

At each step a walk emits the current character, and a random bit decides whether it advances. The
bit depends on the step and the character, and is shared by all texts. After an edit, the walks over
two texts diverge until they realign on the same character at the same step, and match from then on
(Chakraborty, Goldenberg and Koucky, STOC 2016).
"""

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridsheaf.llm.kernels.arrays import bounds_from_lengths, hash_pairs, random_bits
from gridsheaf.llm.kernels.edit_bounds import pairs_within_edits
from gridsheaf.llm.kernels.text import code_points, rebatch_texts

_BATCH_BYTES = 6 << 20
# Approximate number of characters per block, to limit the size of wide temporary arrays.
_BLOCK_CHARS = 1 << 17
_N_SYMBOLS = 256
# Period of the random bits, in steps. Far longer than two diverged walks take to realign.
_PERIOD = 2048
# Below this many texts, one NumPy call per character is slower than a plain loop.
_MIN_VECTORISED_ITEMS = 16
# The equivalent threshold for the total edit budget of all pairs in a tile.
_MIN_VECTORISED_EDITS = 400
_N_LEVELS = 96
_MAX_WALK_LENGTH = 2.0**40


class RandomWalkSketcher:
    """Fingerprints texts by sampling the output of several independent random walks."""

    def __init__(self, n_walks: int, n_samples: int, seed: int):
        advances = random_bits(2 * seed, n_walks, _N_SYMBOLS, _PERIOD) >> 63 == 1
        self._stays = np.ones(advances.shape, np.uint8)
        is_repeating = ~advances
        while is_repeating.any():
            self._stays += is_repeating
            is_repeating &= np.roll(is_repeating, -1, axis=-1)

        # Each sample uses the largest of its candidate steps that the walk reaches. That step is
        # uniformly distributed over the walk, yet usually the same for walks of similar length.
        uniform_draws = (
            random_bits(2 * seed + 1, _N_LEVELS, n_walks, n_samples) >> 11
        ) / 2.0**53
        levels = [np.zeros((n_walks, n_samples))]
        for draw in uniform_draws:
            levels.append(
                np.minimum(np.floor((levels[-1] + 1) / (1 - draw)), _MAX_WALK_LENGTH)
            )
        self._ladders = np.stack(levels, axis=-1).astype(np.int64)

    def fingerprints(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text, with a one-byte hash of (step, symbol) per walk and sample."""
        samples = []
        for candidates, (embedded, bounds) in zip(self._ladders, self.embed(texts)):
            lengths = np.diff(bounds)
            steps = np.array(
                [row[np.searchsorted(row[1:], lengths)] for row in candidates]
            )
            symbols = np.full(steps.shape, _N_SYMBOLS, np.uint64)
            symbols[:, lengths > 0] = embedded[(bounds[:-1] + steps)[:, lengths > 0]]
            sample_keys = steps * len(candidates) + np.arange(len(candidates))[:, None]
            samples.append(
                hash_pairs(sample_keys.astype(np.uint64), symbols).astype(np.uint8)
            )
        return np.ascontiguousarray(np.concatenate(samples).T)

    def embed(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each walk's concatenated output symbols and the bounds of each text in them."""
        symbols = np.concatenate(
            [_encode_symbols(block) for block in rebatch_texts([texts], _BLOCK_CHARS)]
        )
        repeats, n_steps = self._walk(
            symbols, bounds_from_lengths(pc.utf8_length(texts).to_numpy())
        )
        for walk in range(len(self._stays)):
            yield np.repeat(symbols, repeats[walk]), bounds_from_lengths(n_steps[walk])

    def _walk(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each walk's repeat count per character and output length per text.

        Vectorised across texts, one position at a time, until only the longest few remain.
        """
        n_walks = len(self._stays)
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        starts = bounds[order]
        lengths = lengths[order].tolist()
        repeats = np.empty((n_walks, len(symbols)), np.uint8)
        steps = np.zeros((n_walks, len(order)), np.int64)
        offset = 0
        for n_active in range(len(order), _MIN_VECTORISED_ITEMS, -1):
            while n_chars := min(
                lengths[n_active - 1] - offset, _BLOCK_CHARS // n_active + 1
            ):
                indices = (
                    np.arange(offset, offset + n_chars)[:, None] + starts[:n_active]
                )
                repeats[:, indices] = self._in_lockstep(
                    symbols[indices], steps[:, :n_active]
                )
                offset += n_chars
        for text_idx in range(min(len(order), _MIN_VECTORISED_ITEMS)):
            tail = slice(
                starts[text_idx] + offset, starts[text_idx] + lengths[text_idx]
            )
            for walk in range(n_walks):
                repeats[walk, tail] = self._alone(
                    walk, symbols[tail], int(steps[walk, text_idx])
                )
            steps[:, text_idx] += repeats[:, tail].sum(axis=1, dtype=np.int64)
        return repeats, steps[:, np.argsort(order)]

    def _in_lockstep(self, symbols: np.ndarray, steps: np.ndarray) -> np.ndarray:
        """Return repeat counts by (walk, position, text), advancing ``steps[walk, text]`` in place."""
        walk_offsets = np.arange(len(steps))[:, None] * _N_SYMBOLS
        table_indices = (symbols[:, None, :] + walk_offsets) * _PERIOD
        repeats = np.empty(table_indices.shape, np.uint8)
        current_steps = steps.copy()
        for indices, counts in zip(table_indices, repeats):
            indices += current_steps & (_PERIOD - 1)
            current_steps += self._stays.take(indices, out=counts, mode="clip")
        steps[:] = current_steps
        return repeats.swapaxes(0, 1)

    def _alone(self, walk: int, symbols: np.ndarray, step: int) -> np.ndarray:
        table = self._stays[walk].ravel().data
        repeats = bytearray()
        for symbol in symbols.tobytes():
            count = table[symbol * _PERIOD + step % _PERIOD]
            repeats.append(count)
            step += count
        return np.frombuffer(repeats, np.uint8)


def _encode_symbols(texts: pa.Array) -> np.ndarray:
    """Encode each character as one byte: its code point if that fits, otherwise a hash of it."""
    octets = code_points(texts)[0].view(np.uint8).reshape(-1, 4)
    return octets[:, 0] + octets[:, 1] * np.uint8(167) + octets[:, 2] * np.uint8(59)


def fingerprint_batches(
    batches: Iterable[pa.Array], n_walks: int, n_samples: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield record batches with the ``fingerprint`` of each text."""
    sketcher = RandomWalkSketcher(n_walks, n_samples, seed)
    for texts in rebatch_texts(batches, _BATCH_BYTES):
        rows = [row.tobytes() for row in sketcher.fingerprints(texts)]
        yield pa.record_batch({"fingerprint": pa.array(rows, pa.binary())})


def within_edits(first: str, second: str, most: int) -> bool:
    """Return whether the Levenshtein distance between two texts is no greater than ``most``.

    Tracks the furthest point on each diagonal (Ukkonen, 1985), so matching runs are cheap.
    """
    n_first, n_second = len(first), len(second)
    if abs(target := n_second - n_first) > most:
        return False
    # Negative diagonals are indexed from the end of the list.
    furthest = [-1] + [-2] * (2 * most + 2)
    for edits in range(most + 1):
        previous = furthest
        furthest = [-2] * len(furthest)
        budget = most - edits
        low = max(-edits, target - budget, -n_first)
        high = min(edits, target + budget, n_second)
        for diagonal in range(low, high + 1):
            row = max(
                previous[diagonal] + 1,
                previous[diagonal + 1] + 1,
                previous[diagonal - 1],
            )
            if row >= n_first or row + diagonal >= n_second:
                row = min(n_first, n_second - diagonal)
            elif first[row] == second[row + diagonal]:
                row += _common_prefix_length(first, row, second, row + diagonal)
            furthest[diagonal] = row
        if furthest[target] == n_first:
            return True
    return False


def _common_prefix_length(
    first: str, first_pos: int, second: str, second_pos: int
) -> int:
    """Return the common prefix length from the given offsets, using galloping search."""
    max_run = min(len(first) - first_pos, len(second) - second_pos)
    run = 0
    stride = 1
    while stride := min(stride, max_run - run):
        if second.startswith(
            first[first_pos + run : first_pos + run + stride], second_pos + run
        ):
            run, stride = run + stride, 2 * stride
        else:
            stride //= 2
    return run


def link_by_edits(texts: pa.Array, groups: np.ndarray, edit_share: float) -> np.ndarray:
    """Merge groups of texts whose edit distance is at most ``edit_share`` of the longer length.

    The most similar pairs are checked first, since a merge skips all other pairs between its two
    groups. After the first failure most remaining pairs will fail too, so they are filtered in bulk.
    """
    strings, groups = texts.to_pylist(), groups.copy()

    def try_merge(a: int, b: int, most: int) -> bool:
        if groups[a] != groups[b] and within_edits(strings[a], strings[b], most):
            groups[groups == max(groups[a], groups[b])] = min(groups[a], groups[b])
        return groups[a] == groups[b]

    pairs = (pair[1:] for pair in sorted(_candidate_pairs(texts, groups, edit_share)))
    for pair in pairs:
        if not try_merge(*pair):
            break
    pending = [(a, b, max_edits) for a, b, max_edits in pairs if groups[a] != groups[b]]
    if sum(max_edits for _, _, max_edits in pending) >= _MIN_VECTORISED_EDITS:
        # Symbol hash collisions can only cause false positives, which the exact check rejects.
        bounds = bounds_from_lengths(pc.utf8_length(texts).to_numpy())
        pending = compress(
            pending,
            pairs_within_edits(_encode_symbols(texts), bounds, *np.array(pending).T),
        )
    for pair in pending:
        try_merge(*pair)
    return groups


def _candidate_pairs(
    texts: pa.Array, groups: np.ndarray, edit_share: float
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (bigram distance, index a, index b, edit budget) for cross-group candidate pairs."""
    points, bounds = code_points(texts)
    bigrams = (points[:-1] * 31 + points[1:]) % 1024
    lengths = np.diff(bounds)
    text_bigrams = (
        bigrams[start : max(start, end - 1)] for start, end in zip(bounds, bounds[1:])
    )
    histograms = np.array(
        [np.bincount(hashes, minlength=1024) for hashes in text_bigrams], np.int32
    )
    for b in range(1, len(texts)):
        max_edits = (edit_share * np.maximum(lengths[:b], lengths[b])).astype(np.int64)
        candidates = np.flatnonzero(
            (groups[:b] != groups[b]) & (abs(lengths[:b] - lengths[b]) <= max_edits)
        )
        distances = np.abs(histograms[candidates] - histograms[b]).sum(axis=1)
        # One edit removes at most two bigrams and adds at most two.
        in_budget = distances <= 4 * max_edits[candidates]
        for distance, a in zip(
            distances[in_budget].tolist(), candidates[in_budget].tolist()
        ):
            yield distance, a, b, int(max_edits[a])
