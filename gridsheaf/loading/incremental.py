"""Scheduled incremental loads that ingest each archive exactly once, even if interrupted."""

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from gridsheaf import globs
from gridsheaf.functions.values import string_literal
from gridsheaf.loading.tables import VersionLog
from gridsheaf.plans.joins import materialize_lookup
from gridsheaf.plans.projections import collect_at_most, create_local_df, measure
from gridsheaf.sources.base import FileSource, with_row_counts
from gridsheaf.sources.binary import BinarySource
from gridsheaf.sources.rows import ROW_METADATA_EXPRS, ROW_SCHEMA

_LEDGER_SCHEMA = "path string, run_no int"


class StagedRun(NamedTuple):
    """A run whose files are written but not yet committed."""

    run_no: int
    version: int


class IncrementalLoad:
    """An append-only table of data rows, with a ledger of ingested archives.

    Each run writes its rows and ledger entries to its own folder, then commits both atomically.
    A run that fails before the commit has no visible effect on either and can safely be retried.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = VersionLog(spark, path)

    def run(self, archives: DataFrame | FileSource, run_no: int) -> bool:
        """Load the archives not yet ingested, and return whether there were any.

        ``archives`` is a source from ``open_files`` or a DataFrame of ``path`` and ``content``.
        """
        staged = self.stage(archives, run_no)
        if staged is not None:
            self.commit(staged)
        return staged is not None

    def stage(self, archives: DataFrame | FileSource, run_no: int) -> StagedRun | None:
        """Extract and write only the new archives, without committing."""
        paths_df = (
            archives.paths()
            if isinstance(archives, FileSource)
            else archives.select("path")
        )
        new_paths_df = materialize_lookup(
            paths_df.join(self.ledger(), "path", "left_anti")
        )
        if new_paths_df.isEmpty():
            return None
        version = self._versions.claim()
        folder = self._versions.folder(version)
        run_no_expr = f"{run_no:d} AS run_no"
        if not isinstance(archives, FileSource):
            archives = BinarySource(_prune_files_by_path(archives, new_paths_df))
        archives.only_files(new_paths_df).rows(
            run_no_expr, *ROW_METADATA_EXPRS
        ).write.parquet(f"{folder}/rows")
        new_paths_df.selectExpr("path", run_no_expr).write.parquet(f"{folder}/ledger")
        return StagedRun(run_no, version)

    def commit(self, staged: StagedRun) -> None:
        """Atomically commit a staged run's rows and ledger entries."""
        self._versions.commit(staged.version, run_no=staged.run_no)

    def ledger(self) -> DataFrame:
        """Return the ``path`` and ``run_no`` of every ingested archive, even if it had no rows."""
        return self._read("ledger", _LEDGER_SCHEMA)

    def rows(self) -> DataFrame:
        """Return all data rows loaded so far."""
        return self._read("rows", f"{ROW_SCHEMA}, run_no int")

    def summary(self) -> DataFrame:
        """Return the ledger with each archive's loaded row count as ``n_rows``."""
        return with_row_counts(self.ledger(), self.rows(), "path")

    def _read(self, subfolder: str, schema: str) -> DataFrame:
        folders = [
            self._versions.folder(version) for version in self._versions.committed()
        ]
        if not folders:
            return create_local_df(self._spark, [], schema)
        paths = [globs.escape(f"{folder}/{subfolder}") for folder in folders]
        return self._spark.read.schema(schema).parquet(*paths)


def load_new_files(source: FileSource, target: str) -> DataFrame:
    """Load new files into ``target``; return ``path``, ``run_no`` and ``n_rows`` for all runs.

    Previously ingested files are listed but not opened. Files are identified by path, so a
    corrected file needs a new name. Run numbers start at 1 and advance only if there are new files.
    """
    loader = IncrementalLoad(source.spark, target)
    loader.run(
        source, measure(loader.ledger(), last="coalesce(max(run_no), 0)").last + 1
    )
    return loader.summary()


def _prune_files_by_path(df: DataFrame, paths_df: DataFrame) -> DataFrame:
    """Prune a scan to the Parquet files that contain any of the given archive paths.

    A join alone would still read every archive's bytes. DataFrames that are not file scans are
    returned unchanged.
    """
    if not (n_files := len(df.inputFiles())):
        return df
    try:
        locations_df = df.selectExpr("path", "_metadata.file_path")
    except AnalysisException:
        return df
    matched_df = (
        locations_df.join(paths_df, "path", "left_semi").select("file_path").distinct()
    )
    file_literals = [
        string_literal(file)
        for (file,) in collect_at_most(matched_df, n_files, "input files")
    ]
    return df.where(f"_metadata.file_path IN ({', '.join(file_literals)})")
