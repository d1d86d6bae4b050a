"""Named queries over a data directory.

Each query is a function ``(spark, data_dir) -> DataFrame`` that reads whole tables from
``<data_dir>/<table>.parquet``. The data directory is never modified: queries that write use a
copy in the session's shared directory. Each module has a companion ``<module>_sql.py`` with an
independent DuckDB SQL implementation, which the tests use as a reference.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "loading",
    "profiling",
    "quality",
    "reports",
    "geography",
    "trends",
    "learning",
    "maintenance",
    "security",
    "monitoring",
    "live",
    "steps",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the modules in ``AREAS``, keyed by query name."""
    modules = [importlib.import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
