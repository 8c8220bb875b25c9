"""Entry points for running the jobs and reports on a data directory.

Every public function in this package takes `(spark, data_dir)`, where `data_dir` holds the tables
listed in `tripmill.sources.tables.INPUT_TABLES`. Queries that publish output write it to a
temporary location in the shared checkpoint folder, then read it back and return it.

A `NAME_SQL` constant next to a function `name` is the equivalent DuckDB query. It is used only as
a reference in tests, which compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions in this package, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return dict(sorted(queries.items()))
