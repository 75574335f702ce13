"""Helpers for building small report files and archives. All contents are synthetic."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridsheaf import BinarySource, LineSource
from gridsheaf.sources.binary import CONTENT_SCHEMA
from gridsheaf.sources.lines import LINE_SCHEMA

HEADER = "C,GRID.LIVE,FEED,OPERATOR,OPEN,2025/03/01,04:10:59,001,,003"

Files = Mapping[str, Sequence[str]]


def make_report_lines(*body: str, header: str = HEADER) -> list[str]:
    """Return the lines of a complete report: header, body and trailer."""
    return [header, *body, f'C,"END OF REPORT",{len(body) + 2}']


def encode_lines(lines: Sequence[str], line_ending: str = "\r\n") -> bytes:
    """Encode lines as UTF-8, terminating each with ``line_ending``."""
    return "".join(line + line_ending for line in lines).encode()


def archive(*entries: tuple[str, bytes], sized: bool = True) -> bytes:
    """Build a ZIP archive. With ``sized=False`` it is streamed, so local headers omit sizes."""
    buffer = io.BytesIO() if sized else _NonSeekableStream()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for name, content in entries:
            zip_file.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def make_zip_archive(
    path: str, lines: Sequence[str], line_ending: str = "\r\n"
) -> bytes:
    """Build a ZIP archive with the lines in a CSV entry named after the ``.zip`` path."""
    return archive((Path(path).stem + ".CSV", encode_lines(lines, line_ending)))


def write_files(folder: Path, files: Mapping[str, Sequence[str] | bytes]) -> str:
    """Write files under ``folder``. Lines are zipped if their path ends in ``.zip``."""
    for path, content in files.items():
        if not isinstance(content, bytes):
            content = (
                make_zip_archive(path, content)
                if path.endswith(".zip")
                else encode_lines(content)
            )
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


def make_arrow_table(rows: Sequence[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema, treating naive timestamps as UTC."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame from rows and a DDL schema, treating naive timestamps as UTC."""
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def make_line_source(spark: SparkSession, files: Files) -> LineSource:
    """Build a ``LineSource`` with one row per line of each file."""
    rows = [
        (path, line_no, line)
        for path, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return LineSource(make_dataframe(spark, rows, LINE_SCHEMA))


def make_binary_source(
    spark: SparkSession, contents: Mapping[str, bytes]
) -> BinarySource:
    """Build a ``BinarySource`` with one row of raw bytes per file."""
    return BinarySource(make_dataframe(spark, list(contents.items()), CONTENT_SCHEMA))


class _NonSeekableStream(io.BytesIO):
    def seek(self, *args: int) -> int:
        raise io.UnsupportedOperation("a pipe cannot seek")
