"""Registry of built-in queries and reports, with DuckDB reference SQL for most of them.

A query is a function ``run_<name>(spark, data_dir)`` in one of the query packages. Its reference
SQL, if any, is in ``<name>.sql`` next to that module. The SQL defines the expected result as simply
as possible, is not meant to scale, and may use the shared CTEs in ``common_tables.sql``.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

import farelane

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "estimates",
    "models",
    "network",
    "plans",
    "quality",
    "reports",
    "streaming",
)


@cache
def queries() -> dict[str, Query]:
    """Discover all query functions and return them keyed by name."""
    registry = {}
    for package in (
        importlib.import_module(f"farelane.{name}") for name in QUERY_PACKAGES
    ):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            for name, function in members:
                if name.startswith("run_") and function.__module__ == module.name:
                    registry[name.removeprefix("run_")] = function
    return registry


@cache
def reports() -> dict[str, Callable[..., DataFrame]]:
    """Return the query transforms that require only clean ``trips``, or ``trips`` and ``zones``.

    These can also run on a persisted clean table, without parsing and cleaning the trips again.
    """
    registry = {}
    for name, query in queries().items():
        if function := getattr(inspect.getmodule(query), name, None):
            parameters = inspect.signature(function).parameters.values()
            required = [
                param.name for param in parameters if param.default is param.empty
            ]
            if required in (["trips"], ["trips", "zones"]):
                registry[name] = function
    return registry


def duckdb_sql(name: str) -> str | None:
    """Return the query's equivalent DuckDB SQL over the dataset tables, or None if it has none."""
    package = queries()[name].__module__.split(".")[1]
    path = f"{package}/{name}.sql"
    return read_sql(path) if (resources.files(farelane) / path).is_file() else None


def read_sql(path: str) -> str:
    """Read a packaged SQL file, such as ``reports/payment_mix.sql``, and add the shared CTEs."""
    return with_common_ctes(
        (resources.files(farelane) / path).read_text(encoding="utf-8")
    )


def with_common_ctes(statement: str) -> str:
    """Prepend the shared CTEs, such as ``clean`` and ``spring``, to a DuckDB statement."""
    common_ctes = (resources.files(farelane) / "common_tables.sql").read_text(
        encoding="utf-8"
    )
    return f"{common_ctes}\nSELECT * FROM (\n{statement}\n)"
