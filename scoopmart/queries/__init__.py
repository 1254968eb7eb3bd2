"""Query functions that each take a SparkSession and a folder of Parquet tables.

Results have flat schemas, with decimals cast to doubles. Queries that write data use a new folder
under ``spark.checkpoint.dir``; the jobs in ``plans`` and ``streaming`` take an explicit target
instead. Queries that can be expressed in plain SQL have a matching ``<NAME>_SQL`` constant in
DuckDB's dialect, which the tests use as a reference implementation.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "silver",
    "sales",
    "products",
    "customers",
    "baskets",
    "operations",
    "forecasts",
    "cards",
    "charts",
    "quality",
    "jobs",
    "live",
)


def all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in _QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
    }
