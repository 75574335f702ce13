"""Base interfaces for report data sources.

A source describes each section with the *section columns*: ``path``, ``section_line`` (where the
section starts), the eight header values of its file, the report key and ``column_headers``.
File sources add ``section_no`` and the file's ``size_bytes``.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsheaf import globs
from gridsheaf.functions.records import split_on_quotes, row_values
from gridsheaf.operators.ordered import with_rank
from gridsheaf.plans.concurrency import run_concurrently
from gridsheaf.plans.partitioning import TYPICAL_COMPRESSION_RATIO, file_sizes
from gridsheaf.plans.projections import select_with_pushdown_barrier, named

HEADER_COLUMNS = (
    "system",
    "report_id",
    "report_from",
    "report_to",
    "publish_datetime",
    "id1",
    "id2",
    "id3",
)
REPORT_FAMILY = ("report_type", "report_subtype")
REPORT_KEY = (*REPORT_FAMILY, "report_version")
SECTION_LOCATION = ("path", "section_line")
SECTION_COLUMNS = (*SECTION_LOCATION, *HEADER_COLUMNS, *REPORT_KEY, "column_headers")
FILE_SECTION_COLUMNS = (*SECTION_COLUMNS, "section_no", "size_bytes")
FILE_COLUMNS = (
    "path",
    "is_zip",
    "size_bytes",
    *HEADER_COLUMNS,
    "has_header",
    "has_footer",
    "declared_lines",
    "n_lines",
)
# Uniquely identifies a data row, and orders rows by file and position within the file.
ROW_LOCATION = (*SECTION_LOCATION, "line_no")

Condition = Column | str
# Filters a DataFrame without changing its schema: a ``where``, a semi join or an anti join.
Filter = Callable[[DataFrame], DataFrame]


class ReportSource(ABC):
    """A source of report sections and their data rows."""

    @property
    @abstractmethod
    def spark(self) -> SparkSession:
        """The session that reads this source."""

    @abstractmethod
    def sections(self) -> DataFrame:
        """Return one row of section columns per section, including empty sections."""

    @abstractmethod
    def rows(self, *columns: str) -> DataFrame:
        """Return each data row with its location, ``columns``, and its values as ``datarow``.

        ``columns`` are SQL expressions over the section columns. They are evaluated per
        section, not per row.
        """

    @abstractmethod
    def select_sections(self, filter_fn: Filter) -> Self:
        """Filter sections by applying ``filter_fn`` to the section columns.

        Rows of excluded sections are dropped before they are split into values.
        """

    def where(self, condition: Condition) -> Self:
        """Filter sections by a condition on the section columns."""
        return self.select_sections(lambda sections_df: sections_df.where(condition))

    def where_header(self, condition: Condition) -> Self:
        """Filter sections by a condition on their file's header values.

        Archive sources decompress only the header of non-matching files.
        """
        return self.where(condition)

    def reusable(self) -> Self:
        """Return an equivalent source that is cheap to scan repeatedly."""
        return self

    def text_bytes(self) -> int:
        """Estimate the uncompressed text size for task sizing, without parsing any rows."""
        return TYPICAL_COMPRESSION_RATIO * sum(file_sizes(self.sections()))

    def having(self, **column_filters: object) -> Self:
        """Keep the sections where each named column equals a value or is in a list of values."""
        source = self
        for name, value in column_filters.items():
            allowed_values = (
                list(value) if isinstance(value, list | tuple | set) else [value]
            )
            predicate = F.col(name).isin(allowed_values)
            source = (
                source.where_header(predicate)
                if name in HEADER_COLUMNS
                else source.where(predicate)
            )
        return source

    def identified(self) -> Self:
        """Keep the sections whose report type, subtype and version are all non-null."""
        return self.where(" AND ".join(f"{name} IS NOT NULL" for name in REPORT_KEY))


class FileSource(ReportSource):
    """A source backed by whole files, which also exposes their lines, sizes and footers."""

    @abstractmethod
    def paths(self) -> DataFrame:
        """Return the ``path`` of every file without reading its contents."""

    @abstractmethod
    def files(self) -> DataFrame:
        """Return one row of ``FILE_COLUMNS`` per file, regardless of section filters."""

    @abstractmethod
    def lines(self) -> DataFrame:
        """Return ``path``, ``line_no`` and ``line`` for every line, including non-record lines."""

    @abstractmethod
    def data_lines(self, *columns: str) -> DataFrame:
        """Like :meth:`rows`, but with the unparsed ``line`` instead of ``datarow``."""

    @abstractmethod
    def select_files(self, filter_fn: Filter) -> Self:
        """Filter files by ``path`` using ``filter_fn``. Excluded files are not opened."""

    def where_path(self, condition: Condition) -> Self:
        """Filter files by a condition on ``path``."""
        return self.select_files(lambda df: df.where(condition))

    def only_files(self, paths_df: DataFrame) -> Self:
        """Keep the files whose ``path`` appears in ``paths_df``."""
        return self.select_files(lambda df: df.join(paths_df, "path", "left_semi"))

    def inspect(self) -> DataFrame:
        """Return :meth:`files` with each archive's ``n_entries`` and a ``status``.

        The status is ``unreadable``, ``no_entry``, ``empty`` or ``read``.
        """
        return self.files().selectExpr(
            "*", "int(NULL) AS n_entries", "'read' AS status"
        )

    def counted_sections(self) -> DataFrame:
        """Return :meth:`sections` with each section's row count as ``n_rows``."""
        source = self.reusable()
        return with_row_counts(
            source.sections(), source.data_lines(), *SECTION_LOCATION
        )

    def numbered_lines(self, *columns: str) -> DataFrame:
        """Return :meth:`data_lines` with a 1-based ``row_no`` per file, counted after filtering."""
        return with_rank(
            self.reusable().data_lines(*columns), ["path"], "line_no", "row_no"
        )

    def ranged_lines(self, width: str) -> tuple[DataFrame, DataFrame]:
        """Return :meth:`data_lines` with ``range_no``, and the distinct ranges per section location.

        After filtering, each file's rows are bucketed into ranges of ``width`` rows, where
        ``width`` is a SQL expression over the section columns.
        """
        lines_df = self.numbered_lines(f"{width} AS width").selectExpr(
            "* EXCEPT (row_no, width)", "(row_no - 1) div width AS range_no"
        )
        return lines_df, lines_df.select(*SECTION_LOCATION, "range_no").distinct()

    def parts(self) -> tuple[FileSource, ...]:
        """Return the underlying sources, each of which uses a single read strategy."""
        return (self,)

    def matching(self, *patterns: str) -> Self:
        """Keep the files whose entire path matches one of the glob patterns."""
        return self.where_path(
            F.col("path").rlike("|".join(map(globs.to_regex, patterns)))
        )


class CombinedSource(FileSource):
    """The union of several file sources, such as plain and zipped files."""

    def __init__(self, sources: Iterable[FileSource]):
        self._parts = tuple(part for source in sources for part in source.parts())

    @property
    def spark(self) -> SparkSession:
        return self._parts[0].spark

    def parts(self) -> tuple[FileSource, ...]:
        return self._parts

    def paths(self) -> DataFrame:
        return self._union(lambda part: part.paths())

    def files(self) -> DataFrame:
        return self._union(lambda part: part.files())

    def lines(self) -> DataFrame:
        return self._union(lambda part: part.lines())

    def sections(self) -> DataFrame:
        return self._union(lambda part: part.sections())

    def data_lines(self, *columns: str) -> DataFrame:
        return self._union(lambda part: part.data_lines(*columns))

    def rows(self, *columns: str) -> DataFrame:
        return self._union(lambda part: part.rows(*columns))

    def select_sections(self, filter_fn: Filter) -> CombinedSource:
        return CombinedSource(part.select_sections(filter_fn) for part in self._parts)

    def where_header(self, condition: Condition) -> CombinedSource:
        return CombinedSource(part.where_header(condition) for part in self._parts)

    def select_files(self, filter_fn: Filter) -> CombinedSource:
        return CombinedSource(part.select_files(filter_fn) for part in self._parts)

    def inspect(self) -> DataFrame:
        return self._union(lambda part: part.inspect())

    def counted_sections(self) -> DataFrame:
        return self._union(lambda part: part.counted_sections())

    def numbered_lines(self, *columns: str) -> DataFrame:
        return self._union(lambda part: part.numbered_lines(*columns))

    def reusable(self) -> CombinedSource:
        return CombinedSource(
            run_concurrently(self.spark, [part.reusable for part in self._parts])
        )

    def text_bytes(self) -> int:
        return sum(part.text_bytes() for part in self._parts)

    def _union(self, get_df: Callable[[FileSource], DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, map(get_df, self._parts))


def apply_filters(df: DataFrame, filters: Iterable[Filter]) -> DataFrame:
    """Return the rows that pass every filter."""
    return reduce(DataFrame.transform, filters, df)


def is_archive(path_expr: str) -> str:
    """Build a SQL predicate that checks whether a path or file name ends in ``.zip``."""
    return f"endswith({path_expr}, '.zip')"


def with_row_counts(
    df: DataFrame, data_lines_df: DataFrame, *join_keys: str
) -> DataFrame:
    """Add ``n_rows``, the number of data lines matching each row's join keys (0 if none)."""
    counts_df = data_lines_df.groupBy(*join_keys).agg(*named(n_rows="count(*)"))
    return df.join(counts_df, list(join_keys), "left").selectExpr(
        *df.columns, "coalesce(n_rows, 0) AS n_rows"
    )


def explode_text(blocks_df: DataFrame) -> DataFrame:
    """Explode text blocks, replacing ``first_line`` and ``text`` with ``line_no`` and ``line``."""
    return blocks_df.selectExpr(
        "* EXCEPT (text)", r"posexplode(split(text, '\n')) AS (offset, line)"
    ).selectExpr("* EXCEPT (first_line, offset)", "first_line + offset AS line_no")


def split_lines(lines_df: DataFrame) -> DataFrame:
    """Parse D records, replacing ``line`` with ``datarow``, the array of field values.

    Lines with an unclosed quote are not valid records and are dropped.
    """
    passthrough_cols = [f"`{name}`" for name in lines_df.columns if name != "line"]
    split_df = lines_df.selectExpr("*", f"{split_on_quotes('line')} AS _parts")
    rows_df = select_with_pushdown_barrier(
        split_df, passthrough_cols, datarow=row_values("line", "_parts")
    )
    return rows_df.where("datarow IS NOT NULL")
