"""The command line: look into a download, query it, check it, convert it or load it.

Run ``python -m gridsheaf --help``. On a cluster, pass ``gridsheaf/__main__.py`` to
``spark-submit``.
"""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gridsheaf.definitions import discover_queries
from gridsheaf.loading import conversion, incremental, splitting
from gridsheaf.quality.files import audit_files, check_files
from gridsheaf.reports.flatten import ReportNotFound, get_report
from gridsheaf.reports.inventory import summarize_reports
from gridsheaf.reports.views import query_reports
from gridsheaf.session import build_session
from gridsheaf.sources.base import FileSource
from gridsheaf.sources.chunks import ChunkLimits, to_chunks
from gridsheaf.sources.files import open_files
from gridsheaf.streaming.ingest import ingest_new_files

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show or write its result, and give the exit status."""
    args = _build_parser().parse_args(argv)
    try:
        result = args.command(build_session(args.master), args)
    except ReportNotFound as error:
        print(f"gridsheaf: {error}", file=sys.stderr)
        return 1
    if args.output is None:
        result.show(args.show, truncate=args.width)
    else:
        result.write.parquet(args.output)
    return 0


def files(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the files with their header values."""
    return _build_source(spark, args).files()


def reports(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the reports in the files."""
    return summarize_reports(_build_source(spark, args))


def chunks(spark: SparkSession, args: Arguments) -> DataFrame:
    """Scan the files into chunk rows."""
    return to_chunks(
        _build_source(spark, args), ChunkLimits(args.max_rows, args.min_split_size)
    )


def report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Extract one report as a flat table."""
    table = get_report(
        _build_source(spark, args), args.type, args.subtype, args.version
    )
    return table if args.csv is None else conversion.export_csv(table, args.csv)


def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Answer a SQL statement over views named TYPE_SUBTYPE_VERSION."""
    return query_reports(_build_source(spark, args), args.statement)


def validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Check the files against their footers and the record grammar."""
    return check_files(_build_source(spark, args))


def audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Account for every file, to tell which must be fetched again."""
    return audit_files(_build_source(spark, args))


def split(spark: SparkSession, args: Arguments) -> DataFrame:
    """Cut large files into plain files of one section and bounded length."""
    return splitting.split_files(
        spark, args.path, args.target, args.rows, args.base_path
    )


def convert(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write every report to a table of its own."""
    tables = conversion.convert_reports(_build_source(spark, args), args.target)
    return conversion.summarise_converted_tables(spark, tables)


def load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add the rows of the files that no earlier run took to a table, all or none."""
    return incremental.load_new_files(_build_source(spark, args), args.target)


def follow(spark: SparkSession, args: Arguments) -> DataFrame:
    """Stream the rows of the files that have landed in a folder to a table, batch by batch."""
    return ingest_new_files(spark, args.folder, args.target, args.pattern)


def run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made query over a landing area."""
    return discover_queries()[args.query](spark, args.folder)


def _build_source(spark: SparkSession, args: Arguments) -> FileSource:
    source = open_files(spark, args.path, args.base_path)
    return source if args.where is None else source.where(args.where)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "gridsheaf", description="Multi-report CSV files on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[SparkSession, Arguments], DataFrame],
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(command.__name__, help=command.__doc__)
        sub.set_defaults(command=command, where=None)
        sub.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        sub.add_argument("--output", help="write the result to this new Parquet folder")
        sub.add_argument(
            "--show", type=int, default=50, help="rows to show without --output"
        )
        sub.add_argument(
            "--width", type=int, default=80, help="characters to show of a value"
        )
        return sub

    def add_reader(command: Callable, filters: bool = True) -> argparse.ArgumentParser:
        sub = add(command)
        sub.add_argument("path", help="a file, a folder or a glob pattern")
        sub.add_argument("--base-path", help="the folder that paths are relative to")
        if filters:
            sub.add_argument(
                "--where", help="a SQL condition on header values and report key"
            )
        return sub

    add_reader(files, filters=False)
    add_reader(reports)
    sub = add_reader(chunks)
    sub.add_argument("--max-rows", type=int, default=ChunkLimits.max_rows)
    sub.add_argument("--min-split-size", type=int, default=ChunkLimits.min_split_size)
    sub = add_reader(report)
    sub.add_argument("type")
    sub.add_argument("subtype")
    sub.add_argument("version", type=int, nargs="?", help="all versions if left out")
    sub.add_argument(
        "--csv", help="export the report as ordinary CSV to this new folder"
    )
    add_reader(sql).add_argument("statement")
    add_reader(validate, filters=False)
    add_reader(audit, filters=False)
    sub = add_reader(split, filters=False)
    sub.add_argument("target", help="the new folder for the pieces")
    sub.add_argument(
        "--rows", type=int, default=ChunkLimits.max_rows, help="most rows in a piece"
    )
    add_reader(convert).add_argument("target", help="the folder for the tables")
    add_reader(load, filters=False).add_argument(
        "target", help="the folder of the table"
    )
    sub = add(follow)
    sub.add_argument("folder", help="the download folder")
    sub.add_argument(
        "target", help="the folder for the table and the stream's progress"
    )
    sub.add_argument(
        "--pattern", default="**", help="a glob pattern for the files to take"
    )
    sub = add(run)
    sub.add_argument("query", choices=sorted(discover_queries()), metavar="query")
    sub.add_argument("folder", help="the landing area")
    return parser
