"""Versioned Parquet tables with atomic writes.

Overwriting a Parquet folder deletes it first, so a job that fails midway destroys the table. Here
each write goes to a new version folder and becomes visible only once its commit file is written::

    unit_output/
        _commits/000001.json                             plus a claim file per reserved version
        _commits/000003.json
        table_version=1/trading_day=2025-03-01/part-...
        table_version=2/...                              uncommitted write, never read
        table_version=3/trading_day=2025-03-01/part-...  overwrites that partition

A table supports one writer at a time. Files are never deleted, so concurrent readers are
unaffected; :meth:`Table.unused_folders` lists the folders that can be cleaned up.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridsheaf import globs
from gridsheaf.filesystem import Folder
from gridsheaf.functions.values import identifier, string_literal
from gridsheaf.plans.projections import collect_at_most, create_local_df
from gridsheaf.plans.scratch import checkpoint

# Commit files list every partition. Date or small-integer partitions stay well below this limit.
MAX_PARTITIONS = 1_000_000

_VERSION_PREFIX = "table_version="
_EMPTY_MANIFEST = {"live": {}, "intact": []}


class VersionLog:
    """A commit log that tracks the version folders under a path and which are committed.

    Version numbers are reserved sequentially, so the full history is listed only once. Later
    lookups just probe for the next claim file, regardless of how long a stream has been writing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.root = Folder(spark, path)
        self._log = Folder(spark, self.root.child("_commits"))
        self._last_taken = self._last_committed = 0

    def written(self) -> list[int]:
        """Return the versions that have a folder, committed or not."""
        names = [name for name in self.root.names() if name.startswith(_VERSION_PREFIX)]
        return sorted(int(name.removeprefix(_VERSION_PREFIX)) for name in names)

    def committed(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return self._logged("json")

    def latest(self) -> int | None:
        """Return the latest committed version, or None if there are no commits."""
        if not self._is_logged(self._last_committed, "json"):
            self._last_committed = max(self.committed(), default=0)
            self._last_taken = max(
                [self._last_committed, *self.written(), *self._logged("claim")]
            )
        while self._is_logged(self._last_taken + 1, "claim"):
            self._last_taken += 1
        newer_versions = range(self._last_taken, self._last_committed, -1)
        committed_versions = (
            version for version in newer_versions if self._is_logged(version, "json")
        )
        self._last_committed = next(committed_versions, self._last_committed)
        return self._last_committed or None

    def claim(self) -> int:
        """Reserve and return the next unused version number."""
        self.latest()
        self._log.publish_text(f"{self._last_taken + 1:06d}.claim", "")
        return self._last_taken + 1

    def folder(self, version: int) -> str:
        """Return the path of a version's data folder."""
        return self.root.child(f"{_VERSION_PREFIX}{version}")

    def commit(self, version: int, **metadata: Any) -> None:
        """Commit a fully written version, making it visible to readers."""
        self._log.publish_text(f"{version:06d}.json", json.dumps(metadata))

    def details(self, version: int) -> dict[str, Any]:
        """Return a version's commit metadata."""
        return json.loads(self._log.read_text(f"{version:06d}.json"))

    def _logged(self, suffix: str) -> list[int]:
        entries = (name.partition(".") for name in self._log.names())
        return sorted(
            int(version) for version, _, extension in entries if extension == suffix
        )

    def _is_logged(self, version: int, suffix: str) -> bool:
        return self._log.size_of(f"{version:06d}.{suffix}") is not None


class Table:
    """A versioned table, optionally partitioned by one non-null date or small-integer column.

    Each write can record a streaming ``batch_id``, which is used to detect replayed batches.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self._spark = spark
        self._versions = VersionLog(spark, path)
        self.partition_by = partition_by

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._latest() is not None

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch, or a later one, has already been committed."""
        last_batch_id = (self._latest() or {}).get("batch_id")
        return last_batch_id is not None and batch_id <= last_batch_id

    def read(self) -> DataFrame:
        """Read the table as of its latest commit."""
        manifest = self._latest()
        if manifest is None:
            raise FileNotFoundError(
                f"no table has been written to {self._versions.root.path}"
            )
        schema = StructType.fromJson(manifest["schema"])
        folders = [globs.escape(folder) for folder in self._live_folders(manifest)]
        if not folders:
            return create_local_df(self._spark, [], schema)
        reader = self._spark.read.schema(schema)
        if "" not in manifest["live"]:
            reader = reader.option("basePath", self._versions.root.path)
        return reader.parquet(*folders).select(*map(identifier, schema.names))

    def replace(
        self, rows: DataFrame, batch_id: int | None = None, **options: str
    ) -> None:
        """Overwrite the whole table with ``rows``, passing ``options`` to the Parquet writer."""
        self._write(rows, _EMPTY_MANIFEST, batch_id, **options)

    def replace_partitions(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        manifest = self._latest() or _EMPTY_MANIFEST
        if self.partition_by is None or not all(
            map(self._is_partition, manifest["live"])
        ):
            raise ValueError(
                f"{self._versions.root.path} is not partitioned as it was opened"
            )
        self._write(rows, manifest, batch_id)

    def merge(
        self,
        incoming_df: DataFrame,
        merge_fn: Callable[[DataFrame | None, DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> DataFrame:
        """Rewrite the partitions present in ``incoming_df`` and return their new contents.

        ``merge_fn`` receives the existing rows of those partitions (None for a new table) and the
        incoming rows. Cost scales with the affected partitions, not the size of the table.
        """
        incoming_df = checkpoint(incoming_df)
        partitions_df = incoming_df.select(self.partition_by).distinct()
        partitions = collect_at_most(
            partitions_df, MAX_PARTITIONS, "partitions to merge"
        )
        partition_filter = F.col(self.partition_by).isin(
            [value for (value,) in partitions]
        )
        existing_df = self.read().where(partition_filter) if self.exists() else None
        self.replace_partitions(merge_fn(existing_df, incoming_df), batch_id)
        return self.read().where(partition_filter)

    def is_last_written(self) -> str:
        """Return a SQL predicate matching rows in the partitions written by the latest commit."""
        version = self._versions.latest()
        partition_versions = self._versions.details(version)["live"]
        values = [
            name.partition("=")[2]
            for name in partition_versions
            if partition_versions[name] == version
        ]
        in_list = ", ".join(map(string_literal, values))
        return f"(string({self.partition_by}) IN ({in_list}))" if values else "false"

    def unused_folders(self) -> list[str]:
        """Return folders of uncommitted or fully superseded versions before the latest commit."""
        if (latest_version := self._versions.latest()) is None:
            return []
        live_versions = set(self._versions.details(latest_version)["live"].values())
        older_versions = [
            version for version in self._versions.written() if version < latest_version
        ]
        return [
            self._versions.folder(version)
            for version in older_versions
            if version not in live_versions
        ]

    def _latest(self) -> dict[str, Any] | None:
        version = self._versions.latest()
        return None if version is None else self._versions.details(version)

    def _live_folders(self, manifest: dict[str, Any]) -> Iterator[str]:
        """Yield version folders with no overwritten data, then other versions' live partitions."""
        intact_versions = set(manifest["intact"])
        yield from map(self._versions.folder, sorted(intact_versions))
        for partition, version in manifest["live"].items():
            if version not in intact_versions:
                yield f"{self._versions.folder(version)}/{partition}"

    def _is_partition(self, name: str) -> bool:
        return name.startswith(f"{self.partition_by}=")

    def _write(
        self,
        rows: DataFrame,
        before: dict[str, Any],
        batch_id: int | None,
        **options: str,
    ) -> None:
        """Write a version and commit a manifest mapping each partition to its current version."""
        version = self._versions.claim()
        folder = self._versions.folder(version)
        if self.partition_by is None:
            rows.write.options(**options).parquet(folder)
            written_partitions = [""]
        else:
            # Rebalancing coalesces small partitions into fewer files and splits large ones.
            rebalanced_df = rows.hint("rebalance", self.partition_by)
            rebalanced_df.write.options(**options).partitionBy(
                self.partition_by
            ).parquet(folder)
            written_partitions = list(
                filter(self._is_partition, Folder(self._spark, folder).names())
            )
        affected_versions = {
            before["live"].get(partition) for partition in written_partitions
        }
        intact_versions = [v for v in before["intact"] if v not in affected_versions]
        self._versions.commit(
            version,
            live=before["live"] | dict.fromkeys(written_partitions, version),
            intact=(
                [*intact_versions, version] if written_partitions else intact_versions
            ),
            schema=rows.schema.jsonValue(),
            batch_id=batch_id,
        )
