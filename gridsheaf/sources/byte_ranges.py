"""Byte-range reads of files by path, which Spark has no built-in function for.

A first pass builds an *outline* of each range: it splits the range into pieces before every C or I
record and counts the lines and rows in each. Spark uses this small index to interpret and filter
the pieces, so only the selected ones are fetched. Archive offsets refer to the decompressed entry.
"""

import io
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from typing import IO, Any

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Accumulator

from gridsheaf.sources import unpack

OUTLINE_SCHEMA = (
    "struct<status: string, n_entries: int, pieces: array<struct<first_byte: bigint, "
    "n_bytes: bigint, n_lines: bigint, n_rows: bigint, record: string>>>"
)
PIECE_BYTES = 1 << 19

_BATCH_BYTES = 4 << 20
_LINE_END = re.compile(rb"\r\n?|\n")


class UnreadableFileError(Exception):
    """A listed file cannot be read. Indicates a file system failure, not corrupt content."""


@dataclass(frozen=True)
class Store:
    """A directory that tasks can read from. Paths are ``prefix`` plus a name relative to ``top``."""

    filesystem: fs.FileSystem
    top: str
    prefix: str
    meter: Accumulator

    def entries(self, subfolder: str) -> list[tuple[str, int | None]]:
        """List the name and size of each entry in a subdirectory. Directories have size None."""
        file_infos = self.filesystem.get_file_info(
            fs.FileSelector(self.top + subfolder)
        )
        return [
            (
                entry.base_name,
                None if entry.type == fs.FileType.Directory else entry.size or 0,
            )
            for entry in file_infos
        ]

    def size_of(self, name: str) -> int | None:
        """Return the size of a file, or None if it does not exist."""
        return self.filesystem.get_file_info(self.top + name).size

    def open(self, path: str, size: int) -> IO[bytes]:
        """Open a file, limiting reads to its size at listing time even if it has grown since."""
        return io.BufferedReader(_ListedFile(self, path, size))


class _ListedFile(io.RawIOBase):
    def __init__(self, store: Store, path: str, size: int):
        self._meter = store.meter
        self._path = path
        self._size = size
        self._position = 0
        self._file = None
        with self._naming_failures():
            self._file = store.filesystem.open_input_file(
                store.top + path[len(store.prefix) :]
            )

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("cannot seek before the start of a file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        n_bytes = min(len(buffer), max(self._size - self._position, 0))
        if n_bytes:
            with self._naming_failures():
                if len(data := self._file.read_at(n_bytes, self._position)) < n_bytes:
                    raise OSError("it is shorter than when it was listed")
            buffer[:n_bytes] = data
            self._position += n_bytes
            self._meter.add(n_bytes)
        return n_bytes

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
        super().close()

    @contextmanager
    def _naming_failures(self) -> Iterator[None]:
        try:
            yield
        except OSError as error:
            raise UnreadableFileError(f"cannot read {self._path}: {error}") from error


def read_header(store: Store, path: str, size: int) -> str | None:
    """Return the header record of a file, reading as few bytes as possible."""
    with store.open(path, size) as file:
        return unpack.peek_header(path, file)


def outline(store: Store, path: str, size: int, start: int, end: int) -> dict[str, Any]:
    """Build the outline of a whole archive, or of the lines starting in a range of a plain file."""
    with store.open(path, size) as file:
        if not path.endswith(".zip"):
            start, end = _find_line_start(file, start, size), _find_line_start(
                file, end, size
            )
            file.seek(start)
            return {"status": "read", "pieces": list(_pieces(file, start, end))}
        try:
            archive, entry = unpack.open_archive(path, file)
            pieces = (
                [] if entry is None else list(_pieces(archive.open(entry), 0, 2**62))
            )
        except unpack.CORRUPT_ARCHIVE_ERRORS as error:
            unpack.warn_unreadable(path, error)
            return {"status": "unreadable", "pieces": []}
        status = "no_entry" if entry is None else "read"
        return {
            "status": status,
            "n_entries": len(archive.infolist()),
            "pieces": pieces,
        }


def fetch_texts(store: Store, batches: Iterable[pa.StructArray]) -> Iterator[pa.Array]:
    """Fetch each ``(path, size_bytes, first_byte, n_bytes)`` range as LF-separated text."""
    with _RangeReader(store) as reader:
        yield from _fetch_bounded_batches(
            batches,
            lambda *byte_range: _decode_lines(reader.read(*byte_range)),
            pa.string(),
        )


def fetch_rows(store: Store, batches: Iterable[pa.StructArray]) -> Iterator[pa.Array]:
    """Fetch ``n_rows`` D records from each byte range, after skipping the first ``skip``."""
    with _RangeReader(store) as reader:

        @lru_cache(maxsize=1)
        def read_data_lines(*byte_range: Any) -> np.ndarray:
            block = reader.read(*byte_range)
            return np.array(_decode_lines(block).split("\n"), object)[
                _classify_lines(block)[1] == ord("D")
            ]

        def fetch_slice(
            path: str, size: int, first_byte: int, n_bytes: int, skip: int, n_rows: int
        ) -> list:
            return read_data_lines(path, size, first_byte, n_bytes)[
                skip : skip + n_rows
            ].tolist()

        yield from _fetch_bounded_batches(batches, fetch_slice, pa.list_(pa.string()))


def _fetch_bounded_batches(
    batches: Iterable[pa.StructArray],
    fetch: Callable[..., Any],
    result_type: pa.DataType,
) -> Iterator[pa.Array]:
    for batch in batches:
        results, n_bytes = [], 0
        for request in batch.to_pylist():
            results.append(fetch(*request.values()))
            if (n_bytes := n_bytes + request["n_bytes"]) >= _BATCH_BYTES:
                yield pa.array(results, result_type)
                results, n_bytes = [], 0
        if results:
            yield pa.array(results, result_type)


class _RangeReader(ExitStack):
    """Keeps the file open and buffers the last range, so sequential ranges read each byte once."""

    def __init__(self, store: Store):
        super().__init__()
        self._store, self._path = store, None

    def read(self, path: str, size: int, first_byte: int, n_bytes: int) -> bytes:
        if path != self._path:
            self.close()
            file = self.enter_context(self._store.open(path, size))
            self._report = unpack.open_report_stream(path, file)
            self._path, self._start, self._held = path, 0, b""
        if self._start <= first_byte <= self._start + len(self._held):
            self._held = self._held[first_byte - self._start :]
        else:
            self._report.seek(first_byte)
            self._held = b""
        self._start = first_byte
        self._held += self._report.read(max(n_bytes - len(self._held), 0))
        return self._held[:n_bytes]


def _find_line_start(file: IO[bytes], offset: int, size: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    if not 0 < offset < size:
        return min(offset, size)
    file.seek(offset - 1)
    block = next(_read_blocks(file, size, io.DEFAULT_BUFFER_SIZE))
    line_end = _LINE_END.search(block)
    return offset - 1 + (line_end.end() if line_end else len(block))


def _read_blocks(stream: IO[bytes], n_bytes: int, block_bytes: int) -> Iterator[bytes]:
    """Read up to ``n_bytes`` from a stream, yielding blocks aligned to line boundaries."""
    buffer = b""
    while data := stream.read(min(max(block_bytes, len(buffer)), n_bytes)):
        buffer = buffer + data
        n_bytes = n_bytes - len(data)
        if boundary := max(buffer.rfind(b"\n"), buffer.rfind(b"\r", 0, -1)) + 1:
            yield buffer[:boundary]
            buffer = buffer[boundary:]
    if buffer:
        yield buffer


def _pieces(stream: IO[bytes], start: int, end: int) -> Iterator[tuple]:
    for block in _read_blocks(stream, end - start, PIECE_BYTES):
        offsets, kinds = _classify_lines(block)
        is_control = (kinds == ord("C")) | (kinds == ord("I"))
        for first, stop in pairwise(
            [0, *(np.flatnonzero(is_control[1:]) + 1).tolist(), len(kinds)]
        ):
            record = (
                _decode_lines(block[offsets[first] : offsets[first + 1]])
                if is_control[first]
                else None
            )
            n_rows = np.count_nonzero(kinds[first:stop] == ord("D"))
            n_bytes = offsets[stop] - offsets[first]
            yield start + offsets[first], n_bytes, stop - first, n_rows, record
        start += len(block)


def _classify_lines(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the line boundary offsets and each line's first byte (0 if it is not a record)."""
    data = np.frombuffer(block + b"\n", np.uint8)
    offsets = np.cumsum([0, *map(len, block.splitlines(keepends=True))])
    n_quotes = np.diff(np.searchsorted(np.flatnonzero(data == ord('"')), offsets))
    starts = offsets[:-1]
    return offsets, data[starts] * (
        (data[starts + 1] == ord(",")) & (n_quotes % 2 == 0)
    )


def _decode_lines(lines: bytes) -> str:
    return b"\n".join(lines.splitlines()).decode(errors="replace")
