"""Read report files from local disk, HDFS or any object store that Spark is configured for.

Every matching file is read, regardless of name or size. Files ending in ``.zip`` are treated as
archives and all others as plain text. Byte order marks are not stripped.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gridsheaf import globs
from gridsheaf.filesystem import Folder
from gridsheaf.functions.values import string_literal
from gridsheaf.plans.partitioning import n_cores, with_bounded_batches
from gridsheaf.plans.projections import create_local_df
from gridsheaf.sources.base import CombinedSource, Condition, FileSource
from gridsheaf.sources.binary import CONTENT_SCHEMA, BinarySource
from gridsheaf.sources.byte_ranges import UnreadableFileError
from gridsheaf.sources.chunks import ChunkLimits, to_chunks
from gridsheaf.sources.listing import Listing, list_files, open_store
from gridsheaf.sources.paths import PathSource, work_for

_log = logging.getLogger(__name__)

_LEAST_SPLIT_BYTES = 1 << 20
_MOST_SPLIT_BYTES = 128 << 20
# Fail the job on unreadable files, even if the session is configured to skip them.
_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class ReaderOptions:
    """Input path and chunking options for the reader."""

    file_name: str
    base_path: str | None = None
    limits: ChunkLimits = ChunkLimits()

    @classmethod
    def parse(cls, options: Mapping[str, str | int]) -> ReaderOptions:
        """Parse ``fileName``, ``basePath``, ``maxRowsPerPartition`` and ``minSplitFilesize``.

        As with Spark's readers, option names are case-insensitive and numbers may be strings.
        """
        remaining = {name.lower(): value for name, value in options.items()}
        if "filename" not in remaining:
            raise ValueError("the option fileName is required")
        parsed = cls(
            file_name=str(remaining.pop("filename")),
            base_path=remaining.pop("basepath", None),
            limits=ChunkLimits(
                max_rows=int(
                    remaining.pop("maxrowsperpartition", ChunkLimits.max_rows)
                ),
                min_split_size=int(
                    remaining.pop("minsplitfilesize", ChunkLimits.min_split_size)
                ),
            ),
        )
        if remaining:
            raise ValueError(f"unknown reader options: {', '.join(sorted(remaining))}")
        return parsed


def read_chunks(
    spark: SparkSession,
    where: Condition | None = None,
    numbered: bool = False,
    **options: str | int,
) -> DataFrame:
    """Read plain and zipped files into chunk rows. See :meth:`ReaderOptions.parse` for options.

    Only the file listing is eager. Filters and projections on the result are pushed down: files
    excluded by header values have only their first bytes read, rows in excluded sections are never
    parsed, and no rows are parsed unless ``data`` is selected.

    Args:
        where: a predicate on header values and the report. Unlike a downstream filter, it applies
            before chunking, so the ranges of a split file count only matching rows.
        numbered: whether to add ``chunk_no``, the 1-based position of each chunk in its file.
    """
    parsed = ReaderOptions.parse(options)
    source = open_files(spark, parsed.file_name, parsed.base_path)
    return to_chunks(
        source if where is None else source.where(where), parsed.limits, numbered
    )


def open_files(
    spark: SparkSession,
    pattern: str,
    base_path: str | None = None,
    split_bytes: int | None = None,
) -> FileSource:
    """Create a source from a file, a directory (listed recursively) or a glob pattern.

    Directories matched by a glob are ignored, and a glob with no matches only logs a warning. A
    literal path must exist. If ``base_path`` is given, it must also exist, and the pattern and all
    output paths are relative to it. A listed file that cannot be read fails the job.

    Args:
        split_bytes: approximate bytes of text per task. The default is small enough to use all
            cores and at most 128 MiB. Does not affect results.
    """
    listing = list_files(spark, pattern, base_path)
    if not listing.sizes:
        _log.warning("found no files for %s", pattern)
    if not listing.sizes or listing.store is None:
        return BinarySource(_read_binary_files(spark, listing))

    sizes = {listing.prefix + name: size for name, size in listing.sizes.items()}
    bytes_per_core = sum(map(work_for, sizes, sizes.values())) // n_cores(spark) + 1
    split_bytes = split_bytes or min(
        max(bytes_per_core, _LEAST_SPLIT_BYTES), _MOST_SPLIT_BYTES
    )
    file_groups: dict[bool, dict[str, int]] = {}
    for path, size in sizes.items():
        is_large_archive = (
            path.endswith(".zip") and work_for(path, size) > 2 * split_bytes
        )
        file_groups.setdefault(is_large_archive, {})[path] = size
    return CombinedSource(
        PathSource(spark, listing.store, file_sizes, split_bytes, force_repartition)
        for force_repartition, file_sizes in file_groups.items()
    )


def watch_files(
    spark: SparkSession, folder: str, name_glob: str = "*", **options: str
) -> BinarySource:
    """Create a streaming source of files arriving under ``folder``, with paths relative to it.

    Files can be any size but must appear atomically. Spark's file stream treats names starting
    with ``_`` or ``.`` as in-progress downloads and ignores them until they are renamed. If such
    names are final, use ``watch_announced``. ``options`` are passed to the file stream.
    """
    base_dir = Folder(spark, folder)
    if not base_dir.exists():
        raise FileNotFoundError(f"there is no folder {base_dir.path}")
    store = open_store(spark, base_dir)
    root = base_dir.child("")
    file_stream = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(
            pathGlobFilter=name_glob, **_READ_OPTIONS, **with_bounded_batches(options)
        )
        .load(globs.escape(root))
    )
    path_expr = f"substring(path, {len(root) + 1}) AS path"
    if store is None:
        return BinarySource(file_stream.selectExpr(path_expr, "content"))
    return BinarySource(
        file_stream.selectExpr(path_expr, "length AS content"), opener=store.open
    )


def _read_binary_files(spark: SparkSession, listing: Listing) -> DataFrame:
    """Read whole files with Spark's ``binaryFile`` source, which is limited to 2 GB per file."""
    base_dir, prefix, _, sizes = listing
    empty_files = [(prefix + name, b"") for name, size in sizes.items() if size == 0]
    contents = create_local_df(spark, empty_files, CONTENT_SCHEMA)
    non_empty_paths = [base_dir.child(name) for name, size in sizes.items() if size > 0]
    for path in non_empty_paths:
        if path.rpartition("/")[2].startswith(("_", ".")) or path.endswith(
            "._COPYING_"
        ):
            raise UnreadableFileError(
                f"cannot read {path}: Spark hides it, and Arrow cannot reach it"
            )
    if not non_empty_paths:
        return contents
    reader = spark.read.format("binaryFile").options(**_READ_OPTIONS)
    path = f"{string_literal(prefix)} || substring(path, {len(base_dir.child('')) + 1}) AS path"
    return (
        reader.load(list(map(globs.escape, non_empty_paths)))
        .selectExpr(path, "content")
        .union(contents)
    )
