"""Read electricity market multi-report CSV files, plain or zipped, as Spark DataFrames."""

from gridsheaf.loading.tables import Table
from gridsheaf.plans.scratch import scratch_scope
from gridsheaf.reports.flatten import (
    ReportKey,
    ReportNotFound,
    discover_reports,
    get_report,
)
from gridsheaf.reports.model import ReportModel, current_rows
from gridsheaf.reports.typed import get_typed_report
from gridsheaf.reports.views import (
    query_files,
    query_reports,
    register_reports,
    register_typing_functions,
)
from gridsheaf.session import build_session
from gridsheaf.sources.announced import announce_files, watch_announced
from gridsheaf.sources.base import CombinedSource, FileSource, ReportSource
from gridsheaf.sources.binary import BinarySource
from gridsheaf.sources.chunks import ChunkLimits, ChunkSource, to_chunks
from gridsheaf.sources.files import open_files, read_chunks, watch_files
from gridsheaf.sources.landing import Landing
from gridsheaf.sources.lines import LineSource
from gridsheaf.sources.rows import RowSource

__all__ = [
    "BinarySource",
    "ChunkLimits",
    "ChunkSource",
    "CombinedSource",
    "FileSource",
    "Landing",
    "LineSource",
    "ReportKey",
    "ReportModel",
    "ReportNotFound",
    "ReportSource",
    "RowSource",
    "Table",
    "announce_files",
    "build_session",
    "current_rows",
    "discover_reports",
    "get_report",
    "get_typed_report",
    "open_files",
    "query_files",
    "query_reports",
    "read_chunks",
    "register_reports",
    "register_typing_functions",
    "scratch_scope",
    "to_chunks",
    "watch_announced",
    "watch_files",
]
