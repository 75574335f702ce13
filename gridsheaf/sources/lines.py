"""Source for plain-text report files supplied as a DataFrame with one row per line."""

from __future__ import annotations

from copy import copy
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsheaf.functions.records import has_balanced_quotes, has_data_prefix
from gridsheaf.functions.values import identifier
from gridsheaf.plans.joins import (
    broadcast_if_small,
    fits_broadcast,
    prefilter_by_bitmap,
    row_size_expr,
    estimate_size_bytes,
)
from gridsheaf.plans.projections import measure
from gridsheaf.plans.scratch import checkpoint
from gridsheaf.sources.base import (
    FILE_COLUMNS,
    FILE_SECTION_COLUMNS,
    SECTION_LOCATION,
    FileSource,
    Filter,
    apply_filters,
    split_lines,
)
from gridsheaf.sources.line_index import (
    BLOCK,
    ROW_NO,
    build_index,
    build_index_with_row_bitmaps,
    with_row_ranks,
)

LINE_SCHEMA = "path string, line_no bigint, line string"

# Joining on path compares each line with every span in its file. Above this limit, join by block.
_MAX_SECTIONS_TO_JOIN_BY_FILE = 64
# Headroom for columns derived from the section columns, as a multiple of the latter's size.
_DERIVED_SIZE_FACTOR = 4
_BOUNDS = ("first_line", "last_line")
_WIDE_TYPES = ("string", "array")


class _SpanStats(NamedTuple):
    """Span statistics for join planning: size per join strategy, section count and path range."""

    bytes_by_file: int
    bytes_by_block: int
    most_sections: int
    first_path: str | None
    last_path: str | None


class _LazyLineIndex:
    """Line index that is built on first access and shared between derived sources."""

    def __init__(self, lines: DataFrame, prebuilt_index: DataFrame | None):
        self.given = prebuilt_index
        self._lines = lines
        self._build = lambda: build_index(lines)

    @cached_property
    def spans(self) -> DataFrame:
        return self._build() if self.given is None else self.given

    @cached_property
    def row_words(self) -> DataFrame:
        self._build, row_bitmaps = build_index_with_row_bitmaps(self._lines)
        return row_bitmaps


class LineSource(FileSource):
    """Reads reports from a DataFrame with ``path``, ``line_no`` and ``line`` columns.

    Rows may be unordered and line numbers may have gaps. The table is scanned on first use to
    index its sections, unless a prebuilt :meth:`index` of the same lines is passed in. Sources
    derived with :meth:`where` share the index. File size is the sum of ``line_bytes`` if that
    column exists, and otherwise the UTF-8 size of the lines, assuming CRLF line endings.
    """

    def __init__(self, lines: DataFrame, index: DataFrame | None = None):
        self._lines = lines
        self._index = _LazyLineIndex(lines, index)
        self._filters: tuple[Filter, ...] = ()
        self._known_extent: _SpanStats | None = None

    @property
    def spark(self) -> SparkSession:
        return self._lines.sparkSession

    def select_sections(self, filter_fn: Filter) -> LineSource:
        filtered = copy(self)
        filtered._filters += (filter_fn,)
        return filtered

    def select_files(self, filter_fn: Filter) -> LineSource:
        index = None if self._index.given is None else filter_fn(self._index.given)
        filtered = LineSource(filter_fn(self._lines), index)
        filtered._filters = self._filters
        return filtered

    def reusable(self) -> LineSource:
        """Compute stats for the selected sections, caching them if the spans can be broadcast."""
        if self._known_extent is not None:
            return self
        spans = self._section_spans()
        prepared = copy(self)
        stats = _compute_span_stats(spans, FILE_SECTION_COLUMNS[1:])
        if fits_broadcast(spans, _DERIVED_SIZE_FACTOR * stats.bytes_by_block):
            prepared._known_extent = stats
        return prepared

    def text_bytes(self) -> int:
        return measure(self.files(), n_bytes="coalesce(sum(size_bytes), 0)").n_bytes

    def index(self) -> DataFrame:
        """Return the index of all files. It can be saved for reuse and appended to for new files."""
        return self._index.spans

    def paths(self) -> DataFrame:
        return self._lines.select("path").distinct()

    def files(self) -> DataFrame:
        return self.index().where("starts_file").selectExpr(*FILE_COLUMNS)

    def lines(self) -> DataFrame:
        return self._lines.selectExpr("path", "line_no", "line")

    def sections(self) -> DataFrame:
        return (
            self._section_spans()
            .where("NOT continued")
            .selectExpr(*FILE_SECTION_COLUMNS)
        )

    def data_lines(self, *columns: str) -> DataFrame:
        return self._lines_like_data(columns).where(has_balanced_quotes("line"))

    def rows(self, *columns: str) -> DataFrame:
        return split_lines(self._lines_like_data(columns))

    def numbered_lines(self, *columns: str) -> DataFrame:
        """Return data lines with their sections and row numbers, assigned in a single join."""
        joined = self._rows_with(self._ranked_spans(), "ranks", *columns)
        return joined.selectExpr("* EXCEPT (ranks)", f"{ROW_NO} AS row_no")

    def ranged_lines(self, width: str) -> tuple[DataFrame, DataFrame]:
        """Return data lines with their ``range_no``, and the distinct ranges of each section.

        Ranges come from the index. Rows are only numbered in blocks that cross a range boundary.
        """
        spans = (
            self._ranked_spans()
            .where("n_rows > 0")
            .selectExpr(
                "*",
                f"ranks.before div ({width}) AS first_range",
                f"(ranks.before + n_rows - 1) div ({width}) AS last_range",
            )
        )
        ranks_expr = f"struct(ranks.before, ranks.words, {width} AS width)"
        lines = self._rows_with(
            spans,
            "first_range",
            f"IF(first_range < last_range, {ranks_expr}, NULL) AS ranks",
        ).selectExpr(
            "* EXCEPT (first_range, ranks)",
            f"IF(ranks IS NULL, first_range, ({ROW_NO} - 1) div ranks.width) AS range_no",
        )
        range_no_expr = "explode(sequence(first_range, last_range)) AS range_no"
        return lines, spans.selectExpr(*SECTION_LOCATION, range_no_expr).distinct()

    def lines_in_context(self, *columns: str) -> DataFrame:
        """Return every line with the given SQL expressions evaluated on its index span."""
        return _join_span_metadata(
            self.lines(),
            self.index(),
            columns,
            _compute_span_stats(self.index(), columns),
        )

    def _section_spans(self) -> DataFrame:
        return apply_filters(self.index().where("is_section"), self._filters)

    def _spans_of_rows(self) -> DataFrame:
        return self._section_spans().selectExpr(
            "* EXCEPT (last_line)", "least(last_line, footer_line) AS last_line"
        )

    def _ranked_spans(self) -> DataFrame:
        row_bitmaps = self._index.row_words
        return checkpoint(with_row_ranks(self._spans_of_rows(), row_bitmaps))

    def _rows_with(self, spans: DataFrame, *columns: str) -> DataFrame:
        """Join data lines to spans by block, for SQL expressions whose values vary per block."""
        columns = ("section_line", *columns)
        lines = self.lines().where(
            f"{has_data_prefix('line')} AND {has_balanced_quotes('line')}"
        )
        return _join_spans(
            lines, spans, columns, _compute_span_stats(spans, columns), by_block=True
        )

    def _lines_like_data(self, columns: tuple[str, ...]) -> DataFrame:
        columns = ("section_line", *columns)
        data_spans = self._spans_of_rows()
        stats = self._known_extent or _compute_span_stats(data_spans, columns)
        lines = self.lines().where(has_data_prefix("line"))
        return _join_span_metadata(lines, data_spans, columns, stats)


def as_line_source(source: FileSource) -> LineSource:
    """Convert a source to a ``LineSource`` for jobs that scan every line. Drops empty files."""
    return source if isinstance(source, LineSource) else LineSource(source.lines())


def _compute_span_stats(spans: DataFrame, columns: tuple[str, ...]) -> _SpanStats:
    projected = spans.selectExpr("path", *_BOUNDS, *columns, "continued", "n_sections")
    span_bytes = row_size_expr(projected)
    return _SpanStats(
        *measure(
            projected,
            bytes_by_file=f"coalesce(sum(IF(continued, 0, {span_bytes})), 0)",
            bytes_by_block=f"coalesce(sum({span_bytes}), 0)",
            most_sections="coalesce(max(n_sections), 0)",
            first_path="min(path)",
            last_path="max(path)",
        )
    )


def _join_span_metadata(
    lines: DataFrame, spans: DataFrame, columns: tuple[str, ...], stats: _SpanStats
) -> DataFrame:
    """Like :func:`_join_spans`, but dictionary-encode wide columns if that allows a broadcast.

    Report and column names make up most of a span's size but have low cardinality. Replacing them
    with an ID lets several times as many spans fit under the broadcast threshold.
    """
    if fits_broadcast(spans, stats.bytes_by_block):
        return _join_spans(lines, spans, columns, stats)
    dtypes = dict(spans.selectExpr(*columns).dtypes)
    wide_cols = [
        identifier(name)
        for name, dtype in dtypes.items()
        if dtype.startswith(_WIDE_TYPES)
    ]
    if not wide_cols:
        return _join_spans(lines, spans, columns, stats)
    output_cols = list(map(identifier, dtypes))
    location_cols = ("path", "block", *_BOUNDS, "continued")
    packed = spans.selectExpr(
        *location_cols, "n_sections", f"struct({', '.join(columns)}) AS _all"
    )
    packed = packed.selectExpr(
        "*", f"struct(_all.{', _all.'.join(wide_cols)}) AS _texts"
    )
    distinct_values = packed.select("_texts").distinct()
    lookup = checkpoint(
        distinct_values.selectExpr("*", "monotonically_increasing_id() AS _kind")
    )
    if not fits_broadcast(lookup, lookup_bytes := estimate_size_bytes(lookup)):
        return _join_spans(lines, spans, columns, stats)
    lookup = broadcast_if_small(lookup, lookup_bytes)
    encoded_spans = checkpoint(packed.join(lookup, "_texts").drop("_texts"))
    encoded_cols = (
        "_kind",
        *(f"_all.{name}" for name in output_cols if name not in wide_cols),
    )
    encoded_stats = _compute_span_stats(encoded_spans, encoded_cols)
    if not fits_broadcast(encoded_spans, encoded_stats.bytes_by_file):
        return _join_spans(lines, spans, columns, stats)
    joined = _join_spans(lines, encoded_spans, encoded_cols, encoded_stats)
    return joined.join(lookup.select("_kind", "_texts.*"), "_kind").select(
        *lines.columns, *output_cols
    )


def _join_spans(
    lines: DataFrame,
    spans: DataFrame,
    columns: tuple[str, ...],
    stats: _SpanStats,
    by_block: bool = False,
) -> DataFrame:
    """Join each line to the span that contains it.

    Spans are broadcast when small enough, which avoids shuffling the lines. Otherwise the lines of
    the matching files are shuffled by block, so even very large files do not cause skew. The path
    range filter is pushed down to the scan to skip row groups outside it.
    """
    lines = lines.where(F.col("path").between(stats.first_path, stats.last_path))
    has_few_sections = stats.most_sections <= _MAX_SECTIONS_TO_JOIN_BY_FILE
    if has_few_sections and not by_block and fits_broadcast(spans, stats.bytes_by_file):
        join_keys = ["path"]
        n_bytes = stats.bytes_by_file
        spans = spans.where("NOT continued")
    else:
        join_keys = ["path", "block"]
        n_bytes = stats.bytes_by_block
        lines = lines.selectExpr("*", f"{BLOCK} AS block")
    if not fits_broadcast(spans, n_bytes):
        lines = prefilter_by_bitmap(lines, spans, "path")
    spans = broadcast_if_small(
        spans.selectExpr(*join_keys, *_BOUNDS, *columns), n_bytes, "shuffle_hash"
    )
    return (
        lines.join(spans, join_keys)
        .where("line_no >= first_line AND line_no <= last_line")
        .drop("block", *_BOUNDS)
    )
