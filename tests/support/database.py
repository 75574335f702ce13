"""Helpers for running the SQL definitions in DuckDB against a landing area."""

import io
import zipfile
import zlib
from functools import cache
from pathlib import Path, PurePosixPath

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from gridsheaf.sources.landing import TABLE_SCHEMAS

_LINES_SCHEMA = pa.schema(
    [("path", pa.string()), ("line_no", pa.int64()), ("line", pa.string())]
)
_LISTING_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("size_bytes", pa.int64()),
        ("n_entries", pa.int32()),
        ("has_entry", pa.bool_()),
    ]
)


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a SQL statement against the landing area tables and return the result."""
    return _connect(folder).sql(statement).to_arrow_table()


@cache
def _connect(folder: str) -> duckdb.DuckDBPyConnection:
    tables = {
        name: pq.read_table(Path(folder, f"{name}.parquet")) for name in TABLE_SCHEMAS
    }
    tables["archive_listing"], tables["archive_lines"] = _extract_archives(
        tables["report_zips"]
    )
    tables["bulk_archive_listing"], tables["bulk_archive_lines"] = _extract_archives(
        tables["bulk_zips"]
    )
    connection = duckdb.connect(config={"threads": 2})
    connection.execute("SET TimeZone = 'UTC'")
    for name, table in tables.items():
        connection.register("incoming", table)
        connection.execute(f"CREATE TABLE {name} AS FROM incoming")
    return connection


def _extract_archives(archives: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Extract archives in memory into listing and line tables, without using library code."""
    listing, lines = [], []
    for path, content in zip(
        *archives.select(["path", "content"]).to_pydict().values()
    ):
        listing.append({"path": path, "size_bytes": len(content)})
        expected_name = PurePosixPath(path).name[:-4] + ".CSV"
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            matches = [
                entry for entry in archive.infolist() if entry.filename == expected_name
            ]
            csv_bytes = archive.read(matches[0]) if matches else b""
        except (zipfile.BadZipFile, zlib.error):
            continue
        listing[-1].update(n_entries=len(archive.infolist()), has_entry=bool(matches))
        lines += [
            {"path": path, "line_no": line_no, "line": line.decode(errors="replace")}
            for line_no, line in enumerate(csv_bytes.splitlines(), 1)
        ]
    return pa.Table.from_pylist(listing, _LISTING_SCHEMA), pa.Table.from_pylist(
        lines, _LINES_SCHEMA
    )
