"""Report files of any size, plain or zipped, which tasks read by path.

Every file goes the same way, and all steps are one lazy plan::

    listing -> header -> outline -> sections and row numbers -> text

The first bytes of a file give its header. Its outline, a few rows per megabyte, is made by many
tasks for a plain file and by one for an archive. Windows over the outline bind each piece to its
section and count lines and rows. Last, the text of each piece or chunk is fetched by its offsets.

So Spark itself moves a filter on header values before the outline and one on the report before
the fetch, and leaves the fetch out if no text is selected. Nothing is copied, and only the pieces
of large archives are ever shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from copy import copy
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gridsheaf.functions import records
from gridsheaf.operators.ordered import RUNNING_FRAME, over_clause
from gridsheaf.plans.partitioning import TYPICAL_COMPRESSION_RATIO
from gridsheaf.plans.projections import (
    select_with_pushdown_barrier,
    create_local_df,
    named,
)
from gridsheaf.plans.scratch import checkpoint
from gridsheaf.sources import byte_ranges, unpack
from gridsheaf.sources.base import (
    FILE_COLUMNS,
    FILE_SECTION_COLUMNS,
    HEADER_COLUMNS,
    SECTION_LOCATION,
    FileSource,
    Filter,
    apply_filters,
    explode_text,
    is_archive,
    split_lines,
)
from gridsheaf.sources.byte_ranges import Store

# The in-task code travels with each job, so executors need not have the library installed.
cloudpickle.register_pickle_by_value(byte_ranges)
cloudpickle.register_pickle_by_value(unpack)

# Opening a file costs about as much as parsing so many bytes.
_FILE_OPEN_COST_BYTES = 8 << 10
_IS_ZIP = is_archive("path")
# All that is the same throughout a file. Spark moves filters on these below windows and groups.
_FILE_FIELDS = ("path", "size_bytes", "work_before", "header", *HEADER_COLUMNS)
_SECTION_FIELDS = tuple(
    dict.fromkeys([*_FILE_FIELDS, *FILE_SECTION_COLUMNS, "opening"])
)
_FILE_RUNNING_WINDOW = over_clause(_FILE_FIELDS, ["first_byte"], RUNNING_FRAME)


def work_for(path: str, size: int) -> int:
    """About how many bytes of text reading a file amounts to."""
    return _FILE_OPEN_COST_BYTES + size * (
        TYPICAL_COMPRESSION_RATIO if path.endswith(".zip") else 1
    )


class PathSource(FileSource):
    """Reads reports from the files of a store. They must not change while it is in use.

    Args:
        sizes: the size of each file, by its path.
        split_bytes: about how much text one task reads. No result depends on it.
        deal_out: whether text moves on to other tasks to be parsed. That pays for large archives,
            each of which only one task can inflate.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: Store,
        sizes: Mapping[str, int],
        split_bytes: int,
        deal_out: bool = False,
    ):
        # Laid end to end, the files are cut into stretches of equal work, one for each task.
        *before, total = accumulate(map(work_for, sizes, sizes.values()), initial=0)
        schema = "path string, size_bytes bigint, work_before bigint"
        self._listing = create_local_df(
            spark, zip(sizes, sizes.values(), before), schema
        )
        self._store = store
        self._text_bytes = total
        self._split_bytes = split_bytes
        self._n_tasks = max(2, -(-total // split_bytes))
        self._deal_out = deal_out
        self._filters: tuple[Filter, ...] = ()
        self._stored_pieces: DataFrame | None = None
        self._stored_kept: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return self._listing.sparkSession

    def select_sections(self, keep: Filter) -> PathSource:
        narrowed = copy(self)
        narrowed._filters += (keep,)
        return narrowed

    def select_files(self, keep: Filter) -> PathSource:
        narrowed = copy(self)
        narrowed._listing, narrowed._stored_pieces, narrowed._stored_kept = (
            None if frame is None else keep(frame)
            for frame in (self._listing, self._stored_pieces, self._stored_kept)
        )
        return narrowed

    def reusable(self) -> PathSource:
        """Outline the files that may hold kept sections now, and store that, but no text."""
        if self._stored_kept is not None:
            return self
        prepared = copy(self)
        prepared._stored_kept = checkpoint(
            self._kept() if self._filters else self._pieces()
        )
        prepared._stored_pieces = None if self._filters else prepared._stored_kept
        return prepared

    def text_bytes(self) -> int:
        return self._text_bytes

    def paths(self) -> DataFrame:
        return self._listing.select("path")

    def files(self) -> DataFrame:
        return self.inspect().selectExpr(*FILE_COLUMNS)

    def inspect(self) -> DataFrame:
        totals = named(
            status="max(status)",
            n_entries="max(n_entries)",
            n_lines="coalesce(sum(n_lines), 0)",
            footer="min_by(record, IF(closes, first_byte, NULL))",
        )
        is_read = "status = 'read'"
        return (
            self._pieces()
            .groupBy(*_FILE_FIELDS)
            .agg(*totals)
            .selectExpr(
                "path",
                f"{_IS_ZIP} AS is_zip",
                "size_bytes",
                *(f"IF({is_read}, {name}, NULL) AS {name}" for name in HEADER_COLUMNS),
                f"{is_read} AND header IS NOT NULL AS has_header",
                "footer IS NOT NULL AS has_footer",
                f"{records.declared_count(records.fields('footer'))} AS declared_lines",
                "n_lines",
                "n_entries",
                f"IF({is_read} AND n_lines = 0, 'empty', status) AS status",
            )
        )

    def lines(self) -> DataFrame:
        return self._lines_of(self._pieces().where("n_lines > 0"), "path")

    def sections(self) -> DataFrame:
        return (
            self._kept()
            .where("first_line = section_line")
            .selectExpr(*FILE_SECTION_COLUMNS)
        )

    def counted_sections(self) -> DataFrame:
        counted = (
            self._kept().groupBy(*_SECTION_FIELDS).agg(*named(n_rows="sum(n_rows)"))
        )
        return counted.select(*FILE_SECTION_COLUMNS, "n_rows")

    def data_lines(self, *columns: str) -> DataFrame:
        return self._lines_like_data(columns).where(records.has_balanced_quotes("line"))

    def rows(self, *columns: str) -> DataFrame:
        return split_lines(self._lines_like_data(columns))

    def line_ranges(self, width: str, by_section: bool = False) -> DataFrame:
        """Cut the kept data rows of each file, or of each section, into ranges of ``width`` rows.

        ``width`` is a SQL expression over the section columns. Gives one row per section and range
        that have rows in common: the section columns, its ``header`` and ``opening`` records as
        written, ``chunk_no`` (from 1 in each file) and the ``lines``.
        """
        so_far = over_clause(
            [*_FILE_FIELDS, "section_line"] if by_section else _FILE_FIELDS,
            ["first_byte"],
            RUNNING_FRAME,
        )
        touched = (
            "sequence(rows_before div width, (rows_before + n_rows - 1) div width)"
        )
        extents = (
            self._kept()
            .where("n_rows > 0")
            .selectExpr(
                "*",
                f"{width} AS width",
                f"sum(n_rows) {so_far} - n_rows AS rows_before",
            )
            .selectExpr("*", f"explode({touched}) AS range_no")
            .selectExpr("*", "range_no * width - rows_before AS range_start")
            .groupBy(*_SECTION_FIELDS, "range_no")
            .agg(
                *named(
                    first_byte="min(first_byte)",
                    n_bytes="max(first_byte + n_bytes) - min(first_byte)",
                    skip="greatest(max(range_start), 0)",
                    n_rows="sum(least(range_start + width, n_rows) - greatest(range_start, 0))",
                )
            )
            .selectExpr(
                "*",
                f"row_number() {over_clause(_FILE_FIELDS, ['section_no', 'range_no'])} AS chunk_no",
            )
        )
        lines = self._fetcher(byte_ranges.fetch_rows, "array<string>", "skip", "n_rows")
        described = [*FILE_SECTION_COLUMNS, "header", "opening", "chunk_no"]
        fetched = self._in_reading_order(extents, "chunk_no").withColumn("lines", lines)
        return self._dealt(fetched.select(*described, "lines"), "chunk_no")

    def _pieces(self) -> DataFrame:
        """One row per piece of each file, or one of nulls for a file without, placed in context."""
        if self._stored_pieces is not None:
            return self._stored_pieces
        opens = "startswith(record, 'I')"
        record_no = (
            f"sum(n_rows + int(record IS NOT NULL)) {_FILE_RUNNING_WINDOW} - n_rows"
        )
        # Outlines repeat their file's values and compress so well that Spark would crowd them
        # into a few tasks.
        placed = (
            self._outlines()
            .repartition(self._n_tasks, "path")
            .selectExpr(
                "*",
                f"sum(n_lines) {_FILE_RUNNING_WINDOW} - n_lines + 1 AS first_line",
                f"startswith(record, 'C') AND {record_no} > 1 AS closes",
            )
            .selectExpr(
                "*",
                f"count_if(closes) {_FILE_RUNNING_WINDOW} > 0 AS is_closed",
                f"int(count_if({opens}) {_FILE_RUNNING_WINDOW}) AS section_no",
                f"max(IF({opens}, first_line, NULL)) {_FILE_RUNNING_WINDOW} AS section_line",
                f"last(IF({opens}, record, NULL)) IGNORE NULLS {_FILE_RUNNING_WINDOW} AS opening",
            )
        )
        split = select_with_pushdown_barrier(
            placed, ["*"], fields=records.fields("opening")
        )
        return split.selectExpr("* EXCEPT (fields)", *records.section_columns("fields"))

    def _outlines(self) -> DataFrame:
        header = self._for_each(byte_ranges.read_header, "string", "path", "size_bytes")
        peeked = self._listing.withColumn("header", header)
        width = f"{self._split_bytes:d}L"
        starts = (
            f"sequence(0L, IF({_IS_ZIP}, 0L, greatest(size_bytes - 1, 0)), {width})"
        )
        splits = select_with_pushdown_barrier(
            peeked, ["*"], fields=records.fields("header")
        ).selectExpr(
            "* EXCEPT (fields)",
            *records.header_columns("fields"),
            f"explode({starts}) AS start",
        )
        place = ("path", "size_bytes", "start", f"start + {width} AS end")
        outline = self._for_each(
            byte_ranges.outline, byte_ranges.OUTLINE_SCHEMA, *place
        )
        return (
            self._by_task(splits, "start")
            .select(*_FILE_FIELDS, F.inline(F.array(outline)))
            .selectExpr("* EXCEPT (pieces)", "inline_outer(pieces)")
        )

    def _kept(self) -> DataFrame:
        """The pieces of the kept sections."""
        pieces = self._pieces() if self._stored_kept is None else self._stored_kept
        return apply_filters(
            pieces.where("section_no > 0 AND NOT is_closed"), self._filters
        )

    def _lines_like_data(self, columns: tuple[str, ...]) -> DataFrame:
        lines = self._lines_of(
            self._kept().where("n_rows > 0"), *SECTION_LOCATION, *columns
        )
        return lines.where(records.has_data_prefix("line"))

    def _lines_of(self, pieces: DataFrame, *columns: str) -> DataFrame:
        text = self._fetcher(byte_ranges.fetch_texts, "string")
        fetched = self._in_reading_order(pieces, "first_line").withColumn("text", text)
        carried = fetched.selectExpr(*columns, "first_line", "text")
        return explode_text(self._dealt(carried, "first_line"))

    def _by_task(self, ranges: DataFrame, offset: str) -> DataFrame:
        task = (
            f"int((work_before + IF({_IS_ZIP}, 0, {offset})) div {self._split_bytes:d})"
        )
        return ranges.repartitionById(self._n_tasks, F.expr(task))

    def _in_reading_order(self, ranges: DataFrame, order: str) -> DataFrame:
        """The generator keeps Spark from dropping this sort where it deems order of no account."""
        in_order = self._by_task(ranges, "first_byte").sortWithinPartitions(
            "work_before", order
        )
        return select_with_pushdown_barrier(
            in_order, ["* EXCEPT (first_byte)"], first_byte="first_byte"
        )

    def _dealt(self, fetched: DataFrame, order: str) -> DataFrame:
        return (
            fetched.repartition(self._n_tasks, "path", order)
            if self._deal_out
            else fetched
        )

    def _for_each(self, read: Callable, result: str, *arguments: str) -> Column:
        """A column of what a function reads from the store for the arguments of each row."""
        store = self._store
        result_type = DataType.fromDDL(result)
        arrow_type = to_arrow_type(result_type)

        def call(rows: pa.Array) -> pa.Array:
            return pa.array(
                [read(store, *row.values()) for row in rows.to_pylist()], arrow_type
            )

        call.__name__ = read.__name__
        return F.arrow_udf(call, result_type)(F.expr(f"struct({', '.join(arguments)})"))

    def _fetcher(self, fetch: Callable, result: str, *more: str) -> Column:
        """A column of what a function fetches from the store for the ranges of a whole task."""
        store = self._store

        def call(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return fetch(store, batches)

        call.__name__ = fetch.__name__
        place = F.struct("path", "size_bytes", "first_byte", "n_bytes", *more)
        return F.arrow_udf(call, result)(place)
