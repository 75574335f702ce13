"""Discover the built-in queries and load their reference SQL.

Each query has a ``sql/<name>.sql`` file next to its code, written in straightforward DuckDB SQL
with no regard for scalability. The library never runs these files; they specify the query's
semantics, and the tests compare the two results. Estimates and models have no reference SQL.

The statements reference landing area tables by name. SQL cannot read zip files, so statements over
archives also need ``archive_lines`` (path, line_no, line) and ``archive_listing``
(path, size_bytes, n_entries, has_entry), which must be extracted separately. The equivalent tables
for the bulk download are prefixed with ``bulk_``.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = ("reports", "quality", "loading", "market", "streaming", "learning")
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)/(\w+)\}\}")


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"gridsheaf.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_sql_definition(package: str, name: str) -> str:
    """Load a package's ``sql/<name>.sql`` and expand its ``{{shared/fragments}}`` includes."""
    sql = resources.files(package).joinpath("sql", f"{name}.sql").read_text("utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: load_sql_definition(f"gridsheaf.{match[1]}", match[2]), sql
    ).strip()


def get_query_definition(query: Query) -> str | None:
    """Return the reference SQL for a query function, or None if it has none."""
    package = query.__module__.rpartition(".")[0]
    if (
        package
        and resources.files(package).joinpath("sql", f"{query.__name__}.sql").is_file()
    ):
        return load_sql_definition(package, query.__name__)
    return None
