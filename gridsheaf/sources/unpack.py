"""Executor-side unpacking of whole files, which Spark has no built-in function for.

Zip entries are not splittable, so a single task decompresses each one sequentially. That task emits
the text in *pieces* of bounded size, each tagged with the preceding header and I record. Data lines
are not parsed here; Spark splits and casts them later, on any executor.
"""

import io
import logging
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from typing import IO, Any

import pyarrow as pa

_log = logging.getLogger(__name__)

# One row per piece of text, then one summary row per file. Only the summary row has a status.
PIECE_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("size_bytes", pa.int64()),
        ("header", pa.string()),
        ("opening", pa.string()),
        ("section_line", pa.int64()),
        ("section_no", pa.int32()),
        ("first_line", pa.int64()),
        ("text", pa.string()),
        ("status", pa.string()),
        ("n_entries", pa.int32()),
        ("n_lines", pa.int64()),
        ("footer", pa.string()),
    ]
)
PIECE_CHARS = 1 << 19

_PEEK_CHARS = 1 << 10
_BATCH_BYTES = 8 << 20
_ROW_BYTES = 512
_MAX_IN_MEMORY_INFLATE_BYTES = 16 << 20
_RECORD_START = re.compile(r"\n([CID],.*)")
_CONTROL_START = re.compile(r"\n([CI],.*)")
# Exceptions the standard library raises for corrupt, encrypted or unsupported archives.
CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


# Opens a file given its path and size. With an opener, ``content`` holds the size, not the bytes.
Opener = Callable[[str, int], IO[bytes]]


def unpack_batches(
    batches: Iterable[pa.RecordBatch],
    opener: Opener | None = None,
    with_text: bool = True,
) -> Iterator[pa.RecordBatch]:
    """Unpack batches of ``path`` and ``content`` into size-limited batches of pieces."""
    rows, n_bytes = [], 0
    for batch in batches:
        for path, file in _iter_open_files(batch["path"], batch["content"], opener):
            for row in unpack(path, file):
                if not with_text:
                    row.pop("text", None)
                rows.append(row)
                n_bytes += _ROW_BYTES + len(row.get("text", ""))
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, PIECE_SCHEMA)
                    rows, n_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, PIECE_SCHEMA)


def unpack(
    path: str, content: bytes | IO[bytes], piece_chars: int | None = PIECE_CHARS
) -> Iterator[dict[str, Any]]:
    """Yield a file's pieces, then its summary row. A corrupt archive yields only the summary.

    If ``piece_chars`` is None, each section is a single piece.
    """
    content = io.BytesIO(content) if isinstance(content, bytes) else content
    file_metadata = {"path": path, "size_bytes": content.seek(0, io.SEEK_END)}
    content.seek(0)
    try:
        stream, n_entries = _open_report(path, content)
    except CORRUPT_ARCHIVE_ERRORS as error:
        warn_unreadable(path, error)
        yield file_metadata | {"status": "unreadable", "n_lines": 0}
        return

    parser = _OutlineParser()
    if stream is not None:
        for block in _read_text_blocks(stream, piece_chars):
            yield from (file_metadata | piece for piece in parser.cut(block))
    yield file_metadata | {
        "status": (
            "no_entry" if stream is None else "read" if parser.n_lines else "empty"
        ),
        "n_entries": n_entries,
        "n_lines": parser.n_lines,
        "header": parser.header,
        "footer": parser.footer,
    }


def peek_headers(
    paths: pa.Array, contents: pa.Array, opener: Opener | None = None
) -> pa.Array:
    """Return the header record of each file, or null for files without one."""
    return pa.array(
        [
            peek_header(*path_and_file)
            for path_and_file in _iter_open_files(paths, contents, opener)
        ],
        pa.string(),
    )


def peek_header(path: str, file: IO[bytes]) -> str | None:
    """Return a file's header record, reading and decompressing only as much as needed."""
    with suppress(*CORRUPT_ARCHIVE_ERRORS):
        for block in _read_text_blocks(open_report_stream(path, file), _PEEK_CHARS):
            if first_match := next(_find_records(_RECORD_START, block), None):
                return first_match[1] if first_match[1].startswith("C") else None
    return None


def open_report_stream(path: str, file: IO[bytes]) -> IO[bytes]:
    """Return the file itself, or an archive's report entry, without checking its integrity."""
    if not path.endswith(".zip"):
        return file
    archive = zipfile.ZipFile(file)
    entry = _find_report_entry(path, archive)
    return io.BytesIO() if entry is None else archive.open(entry)


def open_archive(
    path: str, file: IO[bytes]
) -> tuple[zipfile.ZipFile, zipfile.ZipInfo | None]:
    """Return an archive and its report entry, warning about skipped, missing or empty entries."""
    archive = zipfile.ZipFile(file)
    report_entry = _find_report_entry(path, archive)
    if skipped := [
        entry.filename for entry in archive.infolist() if entry is not report_entry
    ]:
        _log.warning("%s: skipping entries %s", path, ", ".join(skipped))
    if report_entry is None:
        _log.warning("%s gives no lines: it has no entry %s", path, entry_name(path))
    elif report_entry.file_size == 0:
        _log.warning("%s gives no lines: its report is empty", path)
    return archive, report_entry


def warn_unreadable(path: str, error: Exception) -> None:
    """Log a warning that an archive is unreadable."""
    _log.warning("%s gives no lines: it is unreadable (%s)", path, error)


def entry_name(path: str) -> str:
    """Return the report entry's name: the archive's file name with ``.zip`` replaced by ``.CSV``."""
    return path.rpartition("/")[2].removesuffix(".zip") + ".CSV"


def _find_report_entry(path: str, archive: zipfile.ZipFile) -> zipfile.ZipInfo | None:
    expected_name = entry_name(path)
    return next(
        (entry for entry in archive.infolist() if entry.filename == expected_name), None
    )


def _iter_open_files(
    paths: pa.Array, contents: pa.Array, opener: Opener | None
) -> Iterator[tuple[str, IO[bytes]]]:
    for path, content in zip(paths.to_pylist(), contents):
        with (
            opener(path, content.as_py()) if opener else io.BytesIO(content.as_py())
        ) as file:
            yield path, file


def _open_report(path: str, file: IO[bytes]) -> tuple[IO[bytes] | None, int | None]:
    """Return the report stream and, for an archive, the number of entries.

    The whole entry is validated up front so that corruption cannot surface partway through a read.
    """
    if not path.endswith(".zip"):
        return file, None
    archive, report_entry = open_archive(path, file)
    entries = archive.infolist()
    if report_entry is None:
        return None, len(entries)
    if report_entry.file_size <= _MAX_IN_MEMORY_INFLATE_BYTES:
        with archive.open(report_entry) as stream:
            return io.BytesIO(stream.read(report_entry.file_size + 1)), len(entries)
    with archive.open(report_entry) as validation_stream:
        while validation_stream.read(_MAX_IN_MEMORY_INFLATE_BYTES):
            pass
    return archive.open(report_entry), len(entries)


def _read_text_blocks(stream: IO[bytes], block_chars: int | None) -> Iterator[str]:
    """Yield the stream's text in blocks of whole lines, with a line feed *before* each line."""
    with io.TextIOWrapper(
        stream, encoding="utf-8", errors="replace", newline=None
    ) as reader:
        while block := reader.read(block_chars):
            yield "\n" + (block + reader.readline()).removesuffix("\n")


def _find_records(start: re.Pattern, block: str) -> Iterator[re.Match]:
    return (match for match in start.finditer(block) if match[1].count('"') % 2 == 0)


class _OutlineParser:
    """Stateful parser that tracks a file's header, sections and footer across blocks."""

    def __init__(self) -> None:
        self.n_lines = 0
        self.header: str | None = None
        self.footer: str | None = None
        self._seen_record = False
        self._section: dict[str, Any] = {}

    def cut(self, block: str) -> Iterator[dict[str, Any]]:
        """Split the next block into pieces, starting a new one at each I record and at the footer."""
        header_offset = self._look_for_header(block)
        start = 0
        for match in _find_records(_CONTROL_START, block):
            if self.footer is not None:
                break
            if match.start() == header_offset:
                continue
            yield from self._piece(block[start : match.start()])
            start = match.start()
            self._enter(match[1])
        yield from self._piece(block[start:])

    def _look_for_header(self, block: str) -> int | None:
        first_match = (
            None
            if self._seen_record
            else next(_find_records(_RECORD_START, block), None)
        )
        if first_match is None:
            return None
        self._seen_record = True
        if not first_match[1].startswith("C"):
            return None
        self.header = first_match[1]
        return first_match.start()

    def _enter(self, record: str) -> None:
        if record.startswith("C"):
            self.footer, self._section = record, {}
        else:
            self._section = {
                "opening": record,
                "section_line": self.n_lines + 1,
                "section_no": self._section.get("section_no", 0) + 1,
            }

    def _piece(self, lines: str) -> Iterator[dict[str, Any]]:
        if lines:
            first_line = self.n_lines + 1
            self.n_lines += lines.count("\n")
            piece = {"header": self.header, "first_line": first_line, "text": lines[1:]}
            yield self._section | piece
