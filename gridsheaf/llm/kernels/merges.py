"""Byte pair encoding (BPE): the adjacent pair whose merged token has the lowest rank merges first."""

import heapq
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridsheaf.llm.kernels.arrays import (
    to_binary_array,
    bounds_from_lengths,
    concat_binaries,
    flatten_bytes,
    to_list_array,
    parent_indices,
)
from gridsheaf.llm.kernels.piece_cache import ID_TYPE, PieceCache
from gridsheaf.llm.kernels.pretokenize import Pretokenizer
from gridsheaf.llm.kernels.text import code_points, split_at_positions, rebatch_texts

_BATCH_BYTES = 2 << 20
_NO_MERGE = 2**31 - 1
# The vectorised path takes one pass per merge, so longer pieces are merged individually with a heap.
_MAX_VECTORISED_LENGTH = 64


class Vocabulary:
    """A byte-level BPE vocabulary whose ranks are also token ids. Every byte must be a token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = dict(ranks)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._pair_ranks = map(
            np.array, zip(*pairs, (2**63 - 1, _NO_MERGE))
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )

    def encode_pieces(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """Encode non-empty pieces as token ids. A piece in the vocabulary is never split."""
        is_long = pc.greater(pc.binary_length(pieces), _MAX_VECTORISED_LENGTH)
        use_scalar = pc.or_(is_long, pc.is_in(pieces, self.tokens))
        scalar_ids = map(self._merge_alone, pieces.filter(use_scalar).to_pylist())
        return pc.replace_with_mask(
            self._merge_in_lockstep(pc.if_else(use_scalar, b" ", pieces)),
            use_scalar,
            pa.array(
                [np.array(ids, ID_TYPE).tobytes() for ids in scalar_ids], pa.binary()
            ),
        )

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._pair_ranks[indices], _NO_MERGE
        )

    def _merge_in_lockstep(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """Run vectorised BPE, applying each piece's lowest-rank merge on every pass."""
        data, bounds = flatten_bytes(pieces)
        ids = self._byte_ids[data]
        ranks = self._rank_of(ids, np.roll(ids, -1))
        while len(ids):
            ranks[bounds[1:] - 1] = _NO_MERGE
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), bounds[:-1])
            has_merge = best >> 32 != _NO_MERGE
            if not has_merge.any():
                break
            indices = best[has_merge] & 0xFFFFFFFF
            ids[indices] = ranks[indices]
            ids = np.delete(ids, indices + 1)
            ranks = np.delete(ranks, indices + 1)
            bounds = bounds - bounds_from_lengths(has_merge)
            indices = indices - np.arange(len(indices))
            changed = np.append(indices - 1, indices)
            ranks[changed] = self._rank_of(
                ids[changed], ids.take(changed + 1, mode="wrap")
            )
        return to_binary_array(
            ids.astype(ID_TYPE).view(np.uint8), bounds * ID_TYPE.itemsize
        )

    def _merge_alone(self, piece: bytes) -> list[int]:
        """Run BPE on one piece of any length, tracking tokens by their start and end offsets."""
        ranks, size = self._ranks, len(piece)
        if piece in ranks:
            return [ranks[piece]]
        end_by_start: list[int | None] = [*range(1, size + 1), None]
        start_by_end, heap = list(range(-1, size)), []

        def push_candidate(start: int, middle: int, end: int) -> None:
            if (rank := ranks.get(piece[start:end])) is not None:
                heapq.heappush(heap, (rank, start, middle, end))

        for start in range(size - 1):
            push_candidate(start, start + 1, start + 2)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if end_by_start[start] == middle and end_by_start[middle] == end:
                end_by_start[start], end_by_start[middle], start_by_end[end] = (
                    end,
                    None,
                    start,
                )
                if start > 0:
                    push_candidate(start_by_end[start], start, end)
                if end < size:
                    push_candidate(start, end, end_by_start[end])
        return [
            ranks[piece[start:end]]
            for start, end in enumerate(end_by_start)
            if end is not None
        ]


def encode_batches(
    batches: Iterable[pa.Array],
    vocabulary: Vocabulary,
    with_offsets: bool,
    with_decoded: bool,
) -> Iterator[pa.RecordBatch]:
    """Encode each text as token ``ids``, optionally adding piece offsets and the decoded bytes."""
    pretokenizer = Pretokenizer()
    cache = PieceCache(vocabulary.encode_pieces)
    for texts in rebatch_texts(batches, _BATCH_BYTES):
        points, bounds = code_points(texts)
        starts = pretokenizer.piece_starts(points, bounds)
        piece_ids = cache.encode(
            split_at_positions(texts, np.append(starts, len(points)))
        )
        piece_bounds = np.searchsorted(starts, bounds)
        columns = {"ids": concat_binaries(piece_ids, piece_bounds)}
        if with_offsets:
            first_piece = piece_bounds[parent_indices(piece_bounds)]
            token_starts = flatten_bytes(piece_ids)[1][:-1] // ID_TYPE.itemsize
            for name, offsets in (
                ("char_offsets", starts),
                ("token_offsets", token_starts),
            ):
                relative_offsets = (offsets - offsets[first_piece]).astype(np.int32)
                columns[name] = to_list_array(relative_offsets, piece_bounds)
        if with_decoded:
            columns["decoded"] = _decode(columns["ids"], vocabulary.tokens)
        yield pa.record_batch(columns)


def decode_batches(
    batches: Iterable[pa.Array], tokens: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Decode packed token ids into a binary ``decoded`` column, skipping unknown ids."""
    for encoded in rebatch_texts(batches, _BATCH_BYTES):
        yield pa.record_batch({"decoded": _decode(encoded, tokens)})


def _decode(encoded: pa.Array, tokens: pa.Array) -> pa.BinaryArray:
    data, bounds = flatten_bytes(encoded)
    if (bounds % ID_TYPE.itemsize).any():
        raise ValueError("ids must be binaries of whole 32-bit integers")
    lookup_table = pa.concat_arrays([tokens, pa.nulls(1, tokens.type)]).fill_null(b"")
    token_bytes = lookup_table.take(np.minimum(data.view(ID_TYPE), len(tokens)))
    return concat_binaries(token_bytes, bounds // ID_TYPE.itemsize)
