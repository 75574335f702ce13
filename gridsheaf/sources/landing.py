"""The landing area: a directory of Parquet tables holding downloaded files and related data."""

from pyspark.sql import DataFrame, SparkSession

from gridsheaf import globs
from gridsheaf.filesystem import Folder
from gridsheaf.loading.tables import Table
from gridsheaf.plans.partitioning import with_bounded_batches
from gridsheaf.plans.projections import measure
from gridsheaf.sources.base import CombinedSource
from gridsheaf.sources.binary import CONTENT_SCHEMA, BinarySource
from gridsheaf.sources.chunks import CHUNK_SCHEMA, ChunkSource
from gridsheaf.sources.lines import LINE_SCHEMA, LineSource

TABLE_SCHEMAS = {
    "report_lines": LINE_SCHEMA,
    "report_zips": CONTENT_SCHEMA,
    "bulk_lines": LINE_SCHEMA,
    "bulk_zips": CONTENT_SCHEMA,
    "report_chunks": f"chunk_id bigint, {CHUNK_SCHEMA}",
    "file_arrivals": "arrival_id bigint, path string, arrived_at timestamp",
    "unit_solution_store": (
        "duid string, settlementdate timestamp, initialmw double, totalcleared double, "
        "availability double, lastchanged timestamp"
    ),
    "model_columns": (
        "report_type string, report_subtype string, column_name string, value_type string, "
        "in_key boolean"
    ),
}


class Landing:
    """Reads the tables in ``TABLE_SCHEMAS``, each a file or directory ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(folder).rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read a landing table as a batch DataFrame."""
        return self._spark.read.schema(TABLE_SCHEMAS[name]).parquet(self._pattern(name))

    def stream(self, name: str, **options: str) -> DataFrame:
        """Stream the Parquet files added to a landing table, in bounded micro-batches."""
        reader = self._spark.readStream.schema(TABLE_SCHEMAS[name])
        return reader.options(**with_bounded_batches(options)).parquet(
            self._pattern(f"{{{name}}}")
        )

    def plain_files(self) -> LineSource:
        """Return a source for the plain files, using the stored index if it is up to date."""
        index_table = self._index_table() if self._indexes().exists() else None
        index = index_table.read() if index_table and index_table.exists() else None
        return LineSource(self.table("report_lines"), index)

    def store_index(self) -> None:
        """Persist an index of the plain files, saving each job a scan until their table changes."""
        if not (index_table := self._index_table()).exists():
            index_table.replace(LineSource(self.table("report_lines")).index())

    def archives(self) -> BinarySource:
        """Return a source for the zipped files."""
        return BinarySource(self.table("report_zips"))

    def all_files(self) -> CombinedSource:
        """Return a source combining the plain and zipped files."""
        return CombinedSource([self.plain_files(), self.archives()])

    def stored_chunks(self) -> ChunkSource:
        """Return a source for the chunk rows stored by an earlier scan."""
        return ChunkSource(self.table("report_chunks"))

    def _indexes(self) -> Folder:
        return Folder(self._spark, f"{self._folder}/report_lines_index")

    def _index_table(self) -> Table:
        """Return the current index table, named by a hash of the ``report_lines`` file metadata."""
        metadata_columns = (
            "_metadata.file_name, _metadata.file_size, _metadata.file_modification_time"
        )
        file_hashes = (
            self.table("report_lines")
            .selectExpr(f"xxhash64({metadata_columns}) AS file")
            .distinct()
        )
        fingerprint = measure(
            file_hashes, digest="hex(coalesce(bit_xor(file), 0))"
        ).digest
        return Table(self._spark, self._indexes().child(fingerprint))

    def _pattern(self, name: str) -> str:
        return f"{globs.escape(self._folder)}/{name}.parquet"
