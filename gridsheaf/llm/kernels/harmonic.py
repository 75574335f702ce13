"""Harmonic bin packing of the documents read by a single task."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gridsheaf.llm.kernels.piece_cache import ID_TYPE
from gridsheaf.llm.kernels.text import batch_slices
from gridsheaf.llm.kernels.word_tokens import DocumentEncoder

_BATCH_BYTES = 3 << 20
_TOKENS_PER_BATCH = 1 << 19
_ID_BYTES = ID_TYPE.itemsize


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset ``start``."""

    doc_id: object
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def part(self, offset: int, length: int) -> "Piece":
        """Return a slice of at most ``length`` tokens, starting at ``offset`` in this piece."""
        ids = self.ids[offset * _ID_BYTES : (offset + length) * _ID_BYTES]
        return Piece(self.doc_id, self.doc_tokens, self.start + offset, ids)


def encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: DocumentEncoder, eos_id: int
) -> Iterator[Piece]:
    """Encode each (``id``, ``text``) row as one piece, with ``eos_id`` appended."""
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()
    for batch in batches:
        for row_slice in batch_slices(batch["text"], _BATCH_BYTES):
            chunk = batch[row_slice]
            for doc_id, ids in zip(
                chunk["id"].to_pylist(), encoder.encode(chunk["text"])
            ):
                yield Piece(doc_id, len(ids) // _ID_BYTES + 1, 0, ids + eos_bytes)


def split_by_size_class(
    document: Piece, capacity: int, max_pad_ratio: float
) -> Iterator[Piece]:
    """Split a document into pieces that each nearly fill a slot of their size class.

    A piece that would need too much padding is cut to the slot size of the next smaller class. The
    remainder is much shorter, as in the greedy expansion of a fraction into unit fractions.
    """
    start = 0
    while remaining := document.length - start:
        length = min(remaining, capacity)
        slots_per_bin = capacity // length
        if length < (1 - max_pad_ratio) * (capacity // slots_per_bin):
            length = capacity // (slots_per_bin + 1)
        yield document.part(start, length)
        start += length


def pack_bins(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Yield bins of ``k`` pieces with lengths in ``(capacity / (k + 1), capacity / k]``.

    Each size class has at most one open bin. Bins still open at the end are repacked sequentially.
    """
    open_bins = defaultdict(list)
    for piece in pieces:
        slots_per_bin = capacity // piece.length
        open_bins[slots_per_bin].append(piece)
        if len(open_bins[slots_per_bin]) == slots_per_bin:
            yield open_bins.pop(slots_per_bin)
    yield from _pack_sequentially(
        (piece for key in sorted(open_bins) for piece in open_bins[key]), capacity
    )


def _pack_sequentially(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Fill bins in input order, splitting pieces at bin boundaries."""
    current_bin, free_space = [], capacity
    for piece in pieces:
        if piece.length >= free_space:
            yield [*current_bin, piece.part(0, free_space)]
            piece = piece.part(free_space, capacity)
            current_bin = []
            free_space = capacity
        if piece.length:
            current_bin.append(piece)
            free_space -= piece.length
    if current_bin:
        yield current_bin


def to_record_batches(
    bins: Iterable[list[Piece]], first_id: int, capacity: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per piece, including its sequence id and offset in the bin."""
    indexed_bins = enumerate(bins, first_id)
    while batch_bins := list(
        islice(indexed_bins, max(1, _TOKENS_PER_BATCH // capacity))
    ):
        rows = []
        for sequence_id, pieces in batch_bins:
            offset = 0
            for piece in pieces:
                rows.append((*piece, piece.length, sequence_id, offset))
                offset += piece.length
        yield pa.record_batch([list(column) for column in zip(*rows)], schema)
