"""Per-task cache of token ids, to avoid re-encoding repeated pieces.

Ids are packed into binary values as little-endian unsigned 32-bit integers, the usual format of
token files. Concatenating the ids of several pieces is then just a byte copy.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID_TYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 16 << 20


class PieceCache:
    """Caches the results of a piece encoder, evicting all entries once over the size limit."""

    def __init__(
        self,
        encode_fn: Callable[[pa.Array], pa.Array],
        most_bytes: int = _MAX_CACHE_BYTES,
    ):
        self._encode_new = encode_fn
        self._most_bytes = most_bytes
        self._pieces = self._ids = pa.array([], pa.binary())

    def encode(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """Return the token ids of each piece."""
        if self._pieces.nbytes + self._ids.nbytes > self._most_bytes:
            self._pieces = self._ids = pa.array([], pa.binary())
        dict_encoded = pc.dictionary_encode(pieces)
        slots = self._slots_of(dict_encoded.dictionary)
        return self._ids.take(slots).take(dict_encoded.indices)

    def _slots_of(self, distinct_pieces: pa.BinaryArray) -> np.ndarray:
        """Return the cache index of each distinct piece, encoding and inserting cache misses.

        Cached pieces are looked up in the input, so the hash table does not grow with the cache.
        """
        matches = pc.index_in(self._pieces, distinct_pieces)
        slots = np.full(len(distinct_pieces), -1)
        slots[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._pieces) + np.arange(len(misses))
        new_pieces = distinct_pieces.take(misses)
        self._ids = pa.concat_arrays([self._ids, self._encode_new(new_pieces)])
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        return slots
