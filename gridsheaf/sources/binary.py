"""Source for zipped or plain report files, given as a DataFrame with one binary file per row."""

from __future__ import annotations

from copy import copy
from functools import cache, partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridsheaf.functions import records
from gridsheaf.plans.partitioning import (
    TYPICAL_COMPRESSION_RATIO,
    keeps_cores_busy,
    n_cores,
)
from gridsheaf.plans.projections import select_with_pushdown_barrier, measure
from gridsheaf.plans.scratch import WIDE_ROW_OPTIONS, write_partitioned_scratch_table
from gridsheaf.sources import unpack
from gridsheaf.sources.base import (
    FILE_COLUMNS,
    FILE_SECTION_COLUMNS,
    REPORT_KEY,
    SECTION_LOCATION,
    Condition,
    FileSource,
    Filter,
    apply_filters,
    explode_text,
    is_archive,
    split_lines,
)

CONTENT_SCHEMA = "path string, content binary"

# Each task that writes unpacked text buffers one row group per bucket.
_N_BUCKETS = 16

# Pickle the unpack module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(unpack)


class BinarySource(FileSource):
    """Reads reports from a batch or streaming DataFrame of ``path`` and ``content``.

    Paths ending in ``.zip`` are treated as archives. Only the first entry that matches the archive
    name, with ``.CSV`` in place of ``.zip``, is read. Other entries are skipped, and a corrupt
    archive yields no lines; both cases log a warning on the executor without failing the job.

    Args:
        contents: the input files, one per row.
        force_repartition: whether to always repartition the text before parsing, which helps with
            very large archives. By default, only batches with too few tasks for the available
            cores are repartitioned.
        opener: opens files by path. If set, ``content`` holds the file size instead of the bytes.
    """

    def __init__(
        self,
        contents: DataFrame,
        force_repartition: bool = False,
        opener: unpack.Opener | None = None,
    ):
        self._contents = contents
        self._opener = opener
        self._deal_out = force_repartition
        self._is_spread = cache(
            lambda: contents.isStreaming or keeps_cores_busy(contents)
        )
        self._filters: tuple[Filter, ...] = ()
        self._header_filters: tuple[Filter, ...] = ()
        self._unpacked: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return self._contents.sparkSession

    def select_sections(self, keep: Filter) -> BinarySource:
        filtered = copy(self)
        filtered._filters += (keep,)
        return filtered

    def where_header(self, condition: Condition) -> BinarySource:
        filtered = self.where(condition)
        filtered._header_filters += (lambda files: files.where(condition),)
        return filtered

    def select_files(self, keep: Filter) -> BinarySource:
        filtered = copy(self)
        filtered._contents = keep(self._contents)
        filtered._unpacked = None if self._unpacked is None else keep(self._unpacked)
        return filtered

    def reusable(self) -> BinarySource:
        """Eagerly unpack the selected sections and materialize their text for reuse.

        Text is written as it is unpacked, hash-partitioned into buckets by report key. No task has
        to hold its whole split in memory, and a scan of one report skips the other buckets.
        """
        if self._unpacked is not None:
            return self
        bucket_expr = f"pmod(xxhash64({', '.join(REPORT_KEY)}), {_N_BUCKETS}) AS shelf"
        materialized = copy(self)
        pieces = self._section_pieces().selectExpr("*", bucket_expr)
        stored = write_partitioned_scratch_table(
            pieces, "unpacked", "shelf", _N_BUCKETS, **WIDE_ROW_OPTIONS
        )
        materialized._unpacked = stored.drop("shelf")
        return materialized

    def inspect(self) -> DataFrame:
        file_summaries = self._pieces(self._contents, with_text=False).where(
            "status IS NOT NULL"
        )
        return file_summaries.selectExpr(
            "*",
            f"{is_archive('path')} AS is_zip",
            "header IS NOT NULL AS has_header",
            "footer IS NOT NULL AS has_footer",
            f"{records.declared_count(records.fields('footer'))} AS declared_lines",
        ).selectExpr(*FILE_COLUMNS, "n_entries", "status")

    def text_bytes(self) -> int:
        file_size = "octet_length(content)" if self._opener is None else "content"
        estimated_size = (
            f"{file_size} * IF({is_archive('path')}, {TYPICAL_COMPRESSION_RATIO}L, 1L)"
        )
        return measure(
            self._contents, n_bytes=f"coalesce(sum({estimated_size}), 0)"
        ).n_bytes

    def paths(self) -> DataFrame:
        return self._contents.select("path")

    def files(self) -> DataFrame:
        return self.inspect().selectExpr(*FILE_COLUMNS)

    def lines(self) -> DataFrame:
        return self._explode(
            self._pieces(self._contents).select("path", "first_line", "text")
        )

    def sections(self) -> DataFrame:
        first_pieces = self._section_pieces(with_text=False).where(
            "first_line = section_line"
        )
        return first_pieces.selectExpr(*FILE_SECTION_COLUMNS)

    def data_lines(self, *columns: str) -> DataFrame:
        return self._lines_like_data(columns).where(records.has_balanced_quotes("line"))

    def rows(self, *columns: str) -> DataFrame:
        return split_lines(self._lines_like_data(columns))

    def _wanted_files(self) -> DataFrame:
        """Prune files with the header filters, inspecting only the first bytes of each file."""
        if not self._header_filters:
            return self._contents
        opener = self._opener

        def peek_headers(paths: pa.Array, contents: pa.Array) -> pa.Array:
            return unpack.peek_headers(paths, contents, opener)

        header = F.arrow_udf(peek_headers, "string")("path", "content")
        with_header = self._contents.select("path", "content", header.alias("header"))
        with_fields = select_with_pushdown_barrier(
            with_header, ["path", "content"], fields=records.fields("header")
        )
        parsed = with_fields.selectExpr(
            "path", "content", *records.header_columns("fields")
        )
        return apply_filters(parsed, self._header_filters)

    def _section_pieces(self, with_text: bool = True) -> DataFrame:
        pieces = self._unpacked
        if pieces is None:
            pieces = self._pieces(self._wanted_files(), with_text).where(
                "section_line IS NOT NULL"
            )
            pieces = pieces.selectExpr(*FILE_SECTION_COLUMNS, "first_line", "text")
        return apply_filters(pieces, self._filters)

    def _lines_like_data(self, columns: tuple[str, ...]) -> DataFrame:
        projected = self._section_pieces().selectExpr(
            *SECTION_LOCATION, *columns, "first_line", "text"
        )
        return self._explode(projected).where(records.has_data_prefix("line"))

    def _explode(self, pieces: DataFrame) -> DataFrame:
        if self._deal_out:
            pieces = pieces.repartition("path", "first_line")
        elif not self._is_spread():
            pieces = pieces.repartition(n_cores(self.spark), "path", "first_line")
        return explode_text(pieces)

    def _pieces(self, contents: DataFrame, with_text: bool = True) -> DataFrame:
        """Unpack files into ``unpack.PIECE_SCHEMA`` rows and parse their header and I records."""
        unpack_fn = partial(
            unpack.unpack_batches, opener=self._opener, with_text=with_text
        )
        files = contents.select("path", "content")
        pieces = files.mapInArrow(unpack_fn, from_arrow_schema(unpack.PIECE_SCHEMA))
        field_exprs = {
            f"{record}_fields": records.fields(record)
            for record in ("header", "opening")
        }
        return select_with_pushdown_barrier(pieces, ["*"], **field_exprs).selectExpr(
            "*",
            *records.header_columns("header_fields"),
            *records.section_columns("opening_fields"),
        )
