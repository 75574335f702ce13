"""Chunk rows: a fixed 14-column schema that can hold any mix of reports.

A chunk is a bounded sequence of data rows from one section, along with the section's column names
and the file's header values. Chunks can be persisted and reports extracted from them later.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from gridsheaf.functions.records import row_values
from gridsheaf.operators.groups import collect_in_order
from gridsheaf.operators.ordered import over_clause
from gridsheaf.plans.joins import materialize_lookup
from gridsheaf.plans.projections import measure, named
from gridsheaf.plans.scratch import checkpoint
from gridsheaf.sources.base import (
    FILE_SECTION_COLUMNS,
    HEADER_COLUMNS,
    REPORT_KEY,
    SECTION_COLUMNS,
    SECTION_LOCATION,
    FileSource,
    Filter,
    ReportSource,
    is_archive,
)
from gridsheaf.sources.lines import LineSource
from gridsheaf.sources.paths import PathSource

CHUNK_SCHEMA = (
    "original_filename string, system string, report_id string, report_from string, "
    "report_to string, publish_datetime timestamp, id1 string, id2 string, id3 string, "
    "report_type string, report_subtype string, report_version int, "
    "column_headers array<string>, data array<array<string>>"
)
_CHUNK_LOCATION = (*SECTION_LOCATION, "range_no")
# Estimated size of a file's lines in a sort, including their sort keys, per byte of file size.
_SORTED_PER_PLAIN_BYTE = 2
_SORTED_PER_ZIPPED_BYTE = 32


@dataclass(frozen=True)
class ChunkLimits:
    """Thresholds for splitting files into chunks.

    A file of at least ``min_split_size`` bytes (compressed size for archives) is split: its data
    rows are numbered across sections and grouped into ranges of ``max_rows``, and each section
    yields one chunk per range it overlaps. Smaller files yield one chunk per section.
    """

    max_rows: int = 50_000
    min_split_size: int = 1 << 20

    def __post_init__(self) -> None:
        if self.max_rows < 1:
            raise ValueError(
                f"a chunk needs room for at least one row, not {self.max_rows}"
            )

    @property
    def width(self) -> str:
        """SQL expression for rows per range, based on ``size_bytes``; unlimited for unsplit files."""
        return (
            f"IF(size_bytes >= {self.min_split_size:d}, {self.max_rows:d}L, {1 << 62}L)"
        )


def to_chunks(
    source: FileSource, limits: ChunkLimits = ChunkLimits(), numbered: bool = False
) -> DataFrame:
    """Convert a source to chunk rows, omitting sections that have no data rows.

    Lines are parsed into values last, so Spark skips parsing for chunks dropped by a downstream
    filter, and skips it entirely if ``data`` is not selected. ``numbered`` adds ``chunk_no``, the
    1-based position of each chunk in its file.
    """
    return chunk_lines(source, limits).selectExpr(
        "path AS original_filename",
        *(["chunk_no"] if numbered else []),
        *HEADER_COLUMNS,
        *REPORT_KEY,
        "column_headers",
        f"transform(lines, line -> {row_values('line')}) AS data",
    )


def chunk_lines(source: FileSource, limits: ChunkLimits) -> DataFrame:
    """Return the section columns, ``chunk_no`` and unparsed ``lines`` of each chunk."""
    chunk_dfs = (
        (
            part.line_ranges(limits.width)
            if isinstance(part, PathSource)
            else _collect_chunks_by_shuffle(part, limits)
        )
        for part in source.parts()
    )
    columns = [*FILE_SECTION_COLUMNS, "chunk_no", "lines"]
    return reduce(DataFrame.union, (df.select(*columns) for df in chunk_dfs))


def with_chunk_ids(chunks: DataFrame, paths: DataFrame) -> DataFrame:
    """Replace ``chunk_no`` with a unique ``chunk_id`` that increases within each file.

    The ID preserves order in stored chunks, so a restated row can be distinguished from the row it
    supersedes. It packs 24 bits of the path hash, 12 bits for the file's rank among ``paths`` with
    colliding hashes, and 27 bits for the chunk number. This avoids numbering all files in a single
    task, and the lookup table only needs files with a rank above 0.
    """
    bucket_expr = "shiftrightunsigned(xxhash64(original_filename), 40)"
    rank_expr = f"row_number() {over_clause([bucket_expr], ['original_filename'])} - 1 AS file_rank"
    ranked = paths.selectExpr("path AS original_filename").selectExpr("*", rank_expr)
    collisions = materialize_lookup(ranked.where("file_rank > 0"))
    file_no = f"shiftleft({bucket_expr}, 12) + coalesce(file_rank, 0)"
    return chunks.join(collisions, "original_filename", "left").selectExpr(
        f"shiftleft({file_no}, 27) + chunk_no AS chunk_id",
        "* EXCEPT (file_rank, chunk_no)",
    )


def chunk_extents(source: FileSource, limits: ChunkLimits = ChunkLimits()) -> DataFrame:
    """Compute the line range of each chunk without collecting its rows.

    Returns the section columns plus ``first_line_no``, ``last_line_no`` and ``n_rows``.
    """
    source = source.reusable()
    lines, _ = source.ranged_lines(limits.width)
    return (
        lines.groupBy(*_CHUNK_LOCATION)
        .agg(
            *named(
                first_line_no="min(line_no)",
                last_line_no="max(line_no)",
                n_rows="count(*)",
            )
        )
        .join(source.sections(), list(SECTION_LOCATION))
    )


def _collect_chunks_by_shuffle(source: FileSource, limits: ChunkLimits) -> DataFrame:
    """Group lines into chunks with a shuffle, for sources that cannot fetch by byte offset.

    Chunk metadata is unioned in as an extra row that sorts before the chunk's lines. This avoids a
    join after grouping, which with many sections would shuffle and sort all the text again.
    """
    source = source if isinstance(source, LineSource) else source.reusable()
    lines, chunk_locations = source.ranged_lines(limits.width)
    chunk_no = f"row_number() {over_clause(['path'], _CHUNK_LOCATION[1:])} AS chunk_no"
    metadata_columns = ", ".join(
        name for name in FILE_SECTION_COLUMNS if name not in SECTION_LOCATION
    )
    metadata = checkpoint(
        chunk_locations.selectExpr("*", chunk_no)
        .join(source.sections(), list(SECTION_LOCATION))
        .selectExpr(*_CHUNK_LOCATION, f"struct({metadata_columns}, chunk_no) AS head")
    )
    size_factor = (
        f"IF({is_archive('path')}, {_SORTED_PER_ZIPPED_BYTE}, {_SORTED_PER_PLAIN_BYTE})"
    )
    files = metadata.where("head.chunk_no = 1")
    n_bytes = measure(
        files, n_bytes=f"coalesce(sum(head.size_bytes * {size_factor}), 0)"
    ).n_bytes
    rows = lines.unionByName(metadata, allowMissingColumns=True)
    return collect_in_order(
        rows, _CHUNK_LOCATION, "line_no", "line", ["head"], n_bytes
    ).selectExpr(*SECTION_LOCATION, "head.*", "slice(line, 2, size(line)) AS lines")


class ChunkSource(ReportSource):
    """Reads reports from any batch or streaming DataFrame with the 14 chunk columns.

    Each chunk is treated as a section. Its ``section_line`` comes from the ``chunk_id`` or
    ``chunk_no`` column, if present, and a row's ``line_no`` is its 1-based position in the chunk.
    """

    def __init__(self, chunks: DataFrame):
        if "section_line" not in chunks.columns:
            order_expr = next(
                (name for name in ("chunk_id", "chunk_no") if name in chunks.columns),
                "0L",
            )
            chunks = chunks.drop("path").selectExpr(
                "*", "original_filename AS path", f"{order_expr} AS section_line"
            )
        self._chunks = chunks

    @property
    def spark(self) -> SparkSession:
        return self._chunks.sparkSession

    def select_sections(self, keep: Filter) -> ChunkSource:
        return ChunkSource(keep(self._chunks))

    def sections(self) -> DataFrame:
        return self._chunks.selectExpr(*SECTION_COLUMNS)

    def rows(self, *columns: str) -> DataFrame:
        return (
            self._chunks.selectExpr(*SECTION_LOCATION, *columns, "data")
            .selectExpr("* EXCEPT (data)", "posexplode(data) AS (offset, datarow)")
            .selectExpr(
                "* EXCEPT (offset, datarow)", "offset + 1L AS line_no", "datarow"
            )
        )


def as_source(data: ReportSource | DataFrame) -> ReportSource:
    """Wrap a DataFrame of chunk rows in a ``ChunkSource``, or return an existing source as is."""
    return data if isinstance(data, ReportSource) else ChunkSource(data)
