"""Lists the files matching a path or glob pattern and resolves a store for tasks to read them.

Spark's built-in listing is unsuitable: it skips empty files and names starting with ``_`` or ``.``,
and it recurses into matched folders. Like Spark, ``list_files`` holds the name and size of every
matched file on the driver. ``list_files_as_df`` builds and stores the listing on the executors.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from itertools import chain
from typing import NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import Accumulator, SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsheaf import globs
from gridsheaf.filesystem import Folder
from gridsheaf.plans.partitioning import n_cores
from gridsheaf.plans.projections import has_rows, create_local_df
from gridsheaf.plans.scratch import checkpoint
from gridsheaf.sources.byte_ranges import Store

_log = logging.getLogger(__name__)

_SCHEMA = "path string, size bigint"
_MAX_CONCURRENT_LISTINGS = 16
# Maps Hadoop S3A config keys to Arrow S3FileSystem options.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "assumed.role.arn": "role_arn",
}


class Listing(NamedTuple):
    """File sizes keyed by path relative to the root folder ``top``.

    ``prefix`` is prepended to these paths in results. ``store`` is None if only Hadoop has a
    connector for the file system.
    """

    top: Folder
    prefix: str
    store: Store | None
    sizes: dict[str, int]


def list_files(
    spark: SparkSession, pattern: str, base_path: str | None = None
) -> Listing:
    """List a single file, a folder recursively, or the matches of a glob. See ``open_files``."""
    top, prefix, store, rel_pattern = _resolve_listing_root(spark, pattern, base_path)
    if globs.has_wildcards(rel_pattern):
        sizes = dict(sorted(_walk(store or top, rel_pattern))) if top.exists() else {}
    elif (size := (store or top).size_of(globs.unescape(rel_pattern))) is not None:
        sizes = {globs.unescape(rel_pattern): size}
    else:
        raise FileNotFoundError(
            f"there is no file or folder {top.child(globs.unescape(rel_pattern))}"
        )
    return Listing(top, prefix, store, sizes)


def list_files_as_df(
    spark: SparkSession, pattern: str, base_path: str | None = None
) -> DataFrame:
    """Return the prefixed ``path`` and the ``size`` of each file that ``list_files`` would find.

    Executors list the folders level by level, unless only Hadoop supports the file system.
    """
    _, prefix, store, rel_pattern = _resolve_listing_root(spark, pattern, base_path)
    if store is None or not globs.has_wildcards(rel_pattern):
        files = create_local_df(
            spark, list_files(spark, pattern, base_path).sizes.items(), _SCHEMA
        )
    else:
        files = _walk_distributed(spark, store, rel_pattern)
    return files.withColumn("path", F.concat(F.lit(prefix), "path"))


def bytes_read(spark: SparkSession) -> int:
    """Return how many bytes this application's tasks read by path. Spark's metrics omit these."""
    return _meter(spark.sparkContext).value


@cache
def _meter(context: SparkContext) -> Accumulator:
    return context.accumulator(0)


def _resolve_listing_root(
    spark: SparkSession, pattern: str, base_path: str | None
) -> tuple[Folder, str, Store | None, str]:
    """Return a listing's ``top``, ``prefix`` and ``store``, and the pattern relative to ``top``."""
    root = "" if base_path is None else Folder(spark, base_path).child("")
    if root and not Folder(spark, root).exists():
        raise FileNotFoundError(f"there is no folder {root}")
    base, rel_pattern = globs.split_base(pattern)
    if (
        not globs.has_wildcards(rel_pattern)
        and Folder(spark, root + base + globs.unescape(rel_pattern)).exists()
    ):
        base = base + globs.unescape(rel_pattern)
        rel_pattern = "**"
    top = Folder(spark, root + base or ".")
    prefix = top.child("").removeprefix(root)
    store = open_store(spark, top, prefix) if top.exists() else None
    return top, prefix, store, rel_pattern


def _make_folder_lister(
    top: Store | Folder, pattern: str
) -> Callable[[str], list[tuple[str, int | None]]]:
    """Build a function that lists a folder's matching files and candidate subfolders (size None)."""
    is_match = globs.compile_matcher(pattern)
    may_contain_match = globs.compile_matcher(*globs.folder_patterns(pattern))
    return lambda folder: [
        (f"{folder}{name}/" if size is None else folder + name, size)
        for name, size in top.entries(folder)
        if (may_contain_match if size is None else is_match)(folder + name)
    ]


def _walk(top: Store | Folder, pattern: str) -> Iterator[tuple[str, int]]:
    """Yield matching files breadth-first, pruning folders that cannot contain a match."""
    list_entries = _make_folder_lister(top, pattern)
    pending_dirs = [""]
    with ThreadPoolExecutor(_MAX_CONCURRENT_LISTINGS) as pool:
        while pending_dirs:
            listings, pending_dirs = pool.map(list_entries, pending_dirs), []
            for path, size in chain.from_iterable(listings):
                if size is None:
                    pending_dirs.append(path)
                else:
                    yield path, size


def _walk_distributed(spark: SparkSession, store: Store, pattern: str) -> DataFrame:
    """Like :func:`_walk`, but run one Spark job per directory level and checkpoint its result."""
    list_entries = _make_folder_lister(store, pattern)
    entry_type = pa.struct([("path", pa.string()), ("size", pa.int64())])

    def list_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entries in filter(None, map(list_entries, batch["path"].to_pylist())):
                yield pa.RecordBatch.from_struct_array(pa.array(entries, entry_type))

    files = create_local_df(spark, [], _SCHEMA)
    pending_dirs = create_local_df(spark, [("", None)], _SCHEMA)
    while has_rows(pending_dirs):
        listing = checkpoint(
            pending_dirs.repartition(n_cores(spark)).mapInArrow(list_folders, _SCHEMA)
        )
        files = files.union(listing.where("size IS NOT NULL"))
        pending_dirs = listing.where("size IS NULL")
    return files


def open_store(spark: SparkSession, top: Folder, prefix: str = "") -> Store | None:
    """Return a ``Store`` for an existing folder, or None if Arrow cannot access it."""
    try:
        filesystem, path = _arrow_filesystem(top)
        if filesystem.get_file_info(path).type == fs.FileType.Directory:
            return Store(
                filesystem, f"{path.rstrip('/')}/", prefix, _meter(spark.sparkContext)
            )
    except (OSError, pa.ArrowException) as error:
        _log.info("Arrow cannot open %s: %s", top.path, error)
    return None


def _arrow_filesystem(top: Folder) -> tuple[fs.FileSystem, str]:
    """Return an Arrow file system configured from the session, and the folder's path within it."""
    resolved = top.resolved_path()
    scheme, authority, *_ = urlsplit(resolved)
    path = resolved.removeprefix(f"{scheme}:").removeprefix(f"//{authority}")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    if scheme in ("s3", "s3a"):
        s3a_conf = top.settings("fs.s3a.") | top.settings(f"fs.s3a.bucket.{authority}.")
        options = {
            option: s3a_conf[name]
            for name, option in _S3_OPTIONS.items()
            if s3a_conf.get(name)
        }
        return fs.S3FileSystem(**options), authority + path
    # If Hadoop's native library is installed, Arrow can open any scheme that Hadoop supports.
    hadoop_conf = {
        prefix + name: value
        for prefix in ("fs.", "dfs.")
        for name, value in top.settings(prefix).items()
    }
    return (
        fs.HadoopFileSystem(f"{scheme}://{authority}", 0, extra_conf=hadoop_conf),
        path,
    )
