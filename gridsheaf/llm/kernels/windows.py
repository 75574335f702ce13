"""Duplicate detection for sliding word windows, packed thousands per row for shuffling.

A *segment* is a batch of consecutive documents, identified by its first id. A window is stored as
a 64-bit hash key of its words and its position in the segment. A *message* packs windows from one
segment at about nine bytes each; one row per window would be several times larger. There are three
message kinds:

- ``ASKED``: a request to check for duplicates in other segments, with one window per distinct key
  in a bucket;
- ``REPEATED``: windows that are confirmed duplicates;
- ``DIRECTORY``: the id and start position of each document, instead of windows.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridsheaf.llm.kernels.arrays import (
    bounds_from_lengths,
    hash_pairs,
    to_list_array,
    mix64,
    parent_indices,
    is_run_start,
)
from gridsheaf.llm.kernels.text import (
    hash_words,
    batch_slices,
    rebatch_texts,
    split_words,
)

ASKED, REPEATED, DIRECTORY = range(3)
MESSAGE_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "segment": pa.int64(),
        "kind": pa.int32(),
        "n_windows": pa.int64(),
        "windows": pa.binary(),
    }
)
PASSAGE_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
PASSAGES_SCHEMA = pa.schema({"id": pa.int64(), "passages": pa.list_(PASSAGE_TYPE)})

_BATCH_BYTES = 1 << 19
_RESOLVED_WINDOWS_PER_MESSAGE = 1024
_MESSAGES_PER_BATCH = 64
_WINDOW_DTYPE = np.dtype([("key", "<u8"), ("position", "<u4")])


def first_windows(
    batches: Iterable[pa.RecordBatch], length: int, n_buckets: int, segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the initial messages for all ``length``-word windows in (``id``, ``text``) rows."""
    for batch in batches:
        for rows in batch_slices(batch["text"], segment_bytes):
            ids = batch["id"][rows].to_numpy()
            keys, positions, doc_starts = _hash_windows(batch["text"][rows], length)
            segment = int(ids[0])
            directory = _encode_message(
                _directory_bucket(segment, n_buckets),
                segment,
                DIRECTORY,
                ids.view(np.uint64),
                doc_starts,
            )
            messages = chain(
                [directory], _build_requests(segment, keys, positions, n_buckets)
            )
            while message_batch := list(islice(messages, _MESSAGES_PER_BATCH)):
                yield from _messages_to_table(message_batch).to_batches()


def keep_repeated(bucket: pa.Table) -> pa.Table:
    """Respond to a bucket's requests with the windows whose key occurs more than once."""

    def is_duplicated(keys: np.ndarray) -> np.ndarray:
        order = np.argsort(keys)
        mask = np.zeros(len(keys), bool)
        mask[order] = _has_duplicate(is_run_start(keys[order]))
        return mask

    return _build_responses(bucket, is_duplicated)


def forward_requests(relay: pa.Table, n_buckets: int) -> pa.Table:
    """Forward a relay's requests to finer-grained buckets, treating the relay as one segment."""
    keys, _ = _decode_messages(relay.filter(pc.field("kind") == ASKED))
    relay_id = relay["relay"][0].as_py()
    return _messages_to_table(
        list(_build_requests(relay_id, keys, np.zeros(len(keys), np.int32), n_buckets))
    )


def pass_back(relay: pa.Table, answers: pa.Table) -> pa.Table:
    """Respond to a relay's original requests using the responses to its forwarded requests."""
    duplicate_keys, _ = _decode_messages(answers)
    return _build_responses(
        relay.drop_columns("relay"), lambda keys: np.isin(keys, duplicate_keys)
    )


def extend(messages: pa.Table, step: int, n_buckets: int) -> pa.Table:
    """Build requests for longer windows by merging a segment's duplicates ``step`` words apart."""
    keys, positions = _decode_in_text_order(messages)
    next_indices = np.searchsorted(positions, positions + step).clip(
        max=len(positions) - 1
    )
    has_next = positions[next_indices] == positions + step
    merged_keys = hash_pairs(keys[has_next], keys[next_indices[has_next]])
    segment = messages["segment"][0].as_py()
    return _messages_to_table(
        list(_build_requests(segment, merged_keys, positions[has_next], n_buckets))
    )


def covered_passages(messages: pa.Table, length: int) -> pa.Table:
    """Return the word ranges covered by a segment's duplicate windows, per affected document."""
    ids, doc_starts = _decode_messages(messages.filter(pc.field("kind") == DIRECTORY))
    _, positions = _decode_in_text_order(messages.filter(pc.field("kind") == REPEATED))
    is_start = np.diff(positions, prepend=-length - 1) > length
    starts = positions[is_start]
    ends = positions[np.roll(is_start, -1)] + length
    doc_indices = np.searchsorted(doc_starts, starts, "right") - 1
    local_bounds = [
        pa.array(pos - doc_starts[doc_indices], pa.int32()) for pos in (starts, ends)
    ]
    passages = pa.StructArray.from_arrays(local_bounds, fields=list(PASSAGE_TYPE))
    run_starts = np.flatnonzero(is_run_start(doc_indices))
    by_doc = to_list_array(passages, np.append(run_starts, len(doc_indices)))
    return pa.table(
        [ids.view(np.int64)[doc_indices[run_starts]], by_doc], schema=PASSAGES_SCHEMA
    )


def cut_passages(batches: Iterable[pa.StructArray]) -> Iterator[pa.RecordBatch]:
    """Remove ``passages`` from ``text`` and yield the word counts and remaining text."""
    for batch in batches:
        for rows in batch_slices(batch.field("text"), _BATCH_BYTES):
            words, bounds = split_words(batch.field("text")[rows])
            by_doc = batch.field("passages")[rows]
            passages = by_doc.flatten()
            doc_starts = np.repeat(
                bounds[:-1], by_doc.value_lengths().fill_null(0).to_numpy()
            )
            depth_deltas = np.zeros(len(words) + 1, np.int8)
            depth_deltas[doc_starts + passages.field("start").to_numpy()] += 1
            depth_deltas[doc_starts + passages.field("end").to_numpy()] -= 1
            keep_mask = np.cumsum(depth_deltas[:-1], dtype=np.int8) == 0
            kept_bounds = bounds_from_lengths(keep_mask)[bounds]
            kept_words = to_list_array(words.filter(keep_mask), kept_bounds)
            yield pa.record_batch(
                {
                    "n_words": np.diff(bounds),
                    "n_removed": np.diff(bounds - kept_bounds),
                    "kept_text": pc.binary_join(kept_words, pa.scalar(" ", words.type)),
                }
            )


def _hash_windows(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Return the keys and positions of all windows, and the start position of each text.

    One position is skipped after each text, so windows from different texts are never adjacent.
    """
    parts, offset = [], 0
    for batch in rebatch_texts([texts], _BATCH_BYTES):
        words, bounds = split_words(batch)
        keys = hash_words(words)
        text_indices = parent_indices(bounds)
        width = 1
        while step := min(width, length - width):
            keys = hash_pairs(keys[:-step], keys[step:])
            width = width + step
        valid_starts = np.flatnonzero(
            text_indices[: len(keys)] == text_indices[length - 1 :]
        )
        positions = (offset + valid_starts + text_indices[valid_starts]).astype(
            np.int32
        )
        parts.append(
            (
                keys[valid_starts],
                positions,
                offset + bounds[:-1] + np.arange(len(batch)),
            )
        )
        offset += len(words) + len(batch)
    return [np.concatenate(part) for part in zip(*parts)]


def _build_requests(
    segment: int, keys: np.ndarray, positions: np.ndarray, n_buckets: int
) -> Iterator[tuple]:
    """Resolve duplicates within a segment and request one lookup per distinct key.

    Resolved windows can go to any bucket, so they are distributed round-robin. ``keys`` and
    ``positions`` are sorted in place.
    """
    positions[:] = positions[np.argsort(keys)]
    keys.sort()
    is_first = is_run_start(keys)
    buckets = _assign_buckets(keys, n_buckets)
    for start, end in pairwise(
        [*np.flatnonzero(is_run_start(buckets)).tolist(), len(keys)]
    ):
        distinct = start + np.flatnonzero(is_first[start:end])
        yield _encode_message(
            int(buckets[start]), segment, ASKED, keys[distinct], positions[distinct]
        )
    duplicates = np.flatnonzero(_has_duplicate(is_first))
    for i, start in enumerate(
        range(0, len(duplicates), _RESOLVED_WINDOWS_PER_MESSAGE),
        _directory_bucket(segment, n_buckets),
    ):
        resolved = duplicates[start : start + _RESOLVED_WINDOWS_PER_MESSAGE]
        yield _encode_message(
            i % n_buckets, segment, REPEATED, keys[resolved], positions[resolved]
        )


def _build_responses(
    messages: pa.Table, is_duplicated: Callable[[np.ndarray], np.ndarray]
) -> pa.Table:
    requests = messages.filter(pc.field("kind") == ASKED)
    keys, positions = _decode_messages(requests)
    mask = is_duplicated(keys)
    keys, positions = keys[mask], positions[mask]
    bounds = bounds_from_lengths(mask)[
        bounds_from_lengths(requests["n_windows"].to_numpy())
    ].tolist()
    senders = zip(requests["bucket"].to_pylist(), requests["segment"].to_pylist())
    responses = [
        _encode_message(*sender, REPEATED, keys[start:end], positions[start:end])
        for sender, (start, end) in zip(senders, pairwise(bounds))
        if start < end
    ]
    passthrough = messages.filter(pc.field("kind") != ASKED).cast(MESSAGE_SCHEMA)
    return pa.concat_tables([_messages_to_table(responses), passthrough])


def _has_duplicate(is_first: np.ndarray) -> np.ndarray:
    return ~(is_first & np.roll(is_first, -1))


def _assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    scaled = keys >> 32
    scaled *= np.uint64(n_buckets)
    scaled >>= 32
    return scaled


def _directory_bucket(segment: int, n_buckets: int) -> int:
    """Return the bucket that a segment's directory message is routed through."""
    return int(
        _assign_buckets(mix64(np.array([segment]).view(np.uint64)), n_buckets)[0]
    )


def _encode_message(
    bucket: int, segment: int, kind: int, keys: np.ndarray, positions: np.ndarray
) -> tuple:
    """Serialize windows with delta-encoded keys and byte shuffling to improve compression."""
    windows = np.empty(len(keys), _WINDOW_DTYPE)
    windows["key"], windows["position"] = keys, positions
    windows["key"][1:] -= keys[:-1]
    byte_planes = windows.view(np.uint8).reshape(-1, _WINDOW_DTYPE.itemsize).T
    return bucket, segment, kind, len(keys), byte_planes.tobytes()


def _decode_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    bounds = bounds_from_lengths(messages["n_windows"].to_numpy()).tolist()
    windows = np.empty(bounds[-1], _WINDOW_DTYPE)
    window_bytes = windows.view(np.uint8).reshape(-1, _WINDOW_DTYPE.itemsize)
    keys = windows["key"]
    for payload, (start, end) in zip(messages["windows"], pairwise(bounds)):
        byte_planes = np.frombuffer(payload.as_buffer(), np.uint8).reshape(
            _WINDOW_DTYPE.itemsize, -1
        )
        window_bytes[start:end] = byte_planes.T
        keys[start:end] = np.cumsum(keys[start:end])
    return keys.copy(), windows["position"].astype(np.int32)


def _decode_in_text_order(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys, positions = _decode_messages(messages)
    order = np.argsort(positions)
    order = order[is_run_start(positions[order])]
    return keys[order], positions[order]


def _messages_to_table(messages: list[tuple]) -> pa.Table:
    columns = [list(column) for column in zip(*messages)]
    return (
        pa.table(columns, schema=MESSAGE_SCHEMA)
        if messages
        else MESSAGE_SCHEMA.empty_table()
    )
