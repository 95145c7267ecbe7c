"""Lookup of queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from blockmill.plans import (
    analysis,
    auditing,
    decoding,
    fetching,
    indexing,
    learning,
    loading,
    repairing,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    fetching,
    decoding,
    indexing,
    loading,
    auditing,
    repairing,
    analysis,
    learning,
    streams,
)

_SQL_FOLDER = resources.files(__package__) / "sql"


def get_queries() -> dict[str, Query]:
    """Return the public functions of the query modules by name, in definition order."""
    return {
        name: value
        for module in MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def load_sql_statements() -> dict[str, str]:
    """Load each query's DuckDB SQL, if any. The SQL reads from views named after the tables."""
    paths = sorted((path for path in _SQL_FOLDER.iterdir() if path.is_file()), key=str)
    return {
        path.name.removesuffix(".sql"): _expand_includes(path.read_text("utf-8"))
        for path in paths
    }


def _expand_includes(sql: str) -> str:
    """Replace each `{{name}}` or `{{name argument}}` with the text of `sql/shared/<name>.sql`."""

    def render_include(match: re.Match) -> str:
        template = (_SQL_FOLDER / "shared" / f"{match[1]}.sql").read_text("utf-8")
        return _expand_includes(template.replace(":argument", match[2])).strip()

    return re.sub(r"\{\{(\w+) ?(.*?)}}", render_include, sql, flags=re.DOTALL)
