"""Split bulk files into uncompressed, single-section files with a bounded row count.

An archive must be decompressed sequentially by a single task. The split files (pieces) can be
read in parallel by any tool, and each is a complete, standalone report file.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from gridsheaf import globs
from gridsheaf.functions.records import row_values
from gridsheaf.sources.base import REPORT_KEY
from gridsheaf.sources.chunks import ChunkLimits, chunk_lines
from gridsheaf.sources.files import open_files
from gridsheaf.sources.paths import PathSource

# Sanitised file name, plus a path hash so identical names in different folders do not collide.
_SOURCE_FOLDER = (
    r"right(regexp_replace(substring_index(path, '/', -1), r'[^\w.-]', '-'), 150)"
    " || '-' || left(md5(path), 16)"
)
_SOURCES_SCHEMA = "source string, source_path string, status string"


def split_files(
    spark: SparkSession,
    pattern: str,
    target: str,
    rows_per_piece: int = 50_000,
    base_path: str | None = None,
) -> DataFrame:
    """Split each section of the matching files into pieces and write them under a new folder.

    Each piece contains the source file's header, the I record, its unmodified data lines and a new
    footer, in UTF-8 with CRLF. It is the only file in
    ``<target>/pieces/source=<name>/piece_no=<n>``.

    Returns the ``<target>/sources`` table, with the ``source`` folder, ``source_path`` and
    ``status`` of each matched file. Corrupt archives are listed there but produce no pieces.
    """
    chunk_width = ChunkLimits(rows_per_piece, min_split_size=0).width
    files = open_files(spark, pattern, base_path).reusable()
    sources_df = files.inspect().selectExpr(
        f"{_SOURCE_FOLDER} source", "path source_path", "status"
    )
    path_sources = [part for part in files.parts() if isinstance(part, PathSource)]
    if path_sources:
        pieces_df = reduce(
            DataFrame.union,
            (part.line_ranges(chunk_width, True) for part in path_sources),
        )
        footer_expr = (
            """'C,"END OF REPORT",' || (size(lines) + 2 + int(header IS NOT NULL))"""
        )
        text_expr = rf"concat_ws('\r\n', header, opening, lines, {footer_expr})"
        text_df = pieces_df.selectExpr(
            f"{_SOURCE_FOLDER} source", "chunk_no piece_no", f"{text_expr} value"
        )
        text_df.write.partitionBy("source", "piece_no").text(
            f"{target}/pieces", lineSep="\r\n"
        )
    elif not files.paths().isEmpty():
        raise ValueError(
            f"splitting needs a file system that Arrow can open, unlike {pattern}"
        )
    sources_df.write.parquet(f"{target}/sources")
    return _read_sources(spark, target)


def describe_pieces(spark: SparkSession, target: str) -> DataFrame:
    """Read the files written by :func:`split_files` and return one row of statistics per file."""
    piece_files = open_files(spark, "pieces/*/*/part-*", target).reusable()
    sections_df = chunk_lines(
        piece_files, ChunkLimits(min_split_size=1 << 62)
    ).selectExpr(
        "path",
        *REPORT_KEY,
        "bigint(size(lines)) AS n_rows",
        f"{row_values('element_at(lines, 1)')} AS first_row",
        f"{row_values('element_at(lines, -1)')} AS last_row",
    )
    return (
        piece_files.files()
        .join(sections_df, "path")
        .selectExpr("*", "regexp_extract(path, 'source=([^/]+)') AS source")
        .join(_read_sources(spark, target), "source")
        .selectExpr(
            "source_path",
            "int(regexp_extract(path, '/piece_no=([0-9]+)/')) AS piece_no",
            "report_id",
            *sections_df.columns[1:],
            "declared_lines",
            "size_bytes",
        )
    )


def _read_sources(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(_SOURCES_SCHEMA).parquet(globs.escape(f"{target}/sources"))
