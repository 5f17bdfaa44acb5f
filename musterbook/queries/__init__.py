"""Predefined queries. Each takes a SparkSession and a dataset directory, and returns a DataFrame.

The directory is a workspace or a set of Parquet extracts. Queries that write use their own
temporary workspace and never modify the input, so they also serve as dry runs of their jobs.
Most queries have a matching ``*_SQL`` constant with the equivalent DuckDB SQL;
the tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    module_names = [
        info.name for info in pkgutil.iter_modules(__path__, f"{__name__}.")
    ]
    return discover_queries(*map(importlib.import_module, module_names))


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``modules`` whose first parameter is ``spark``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }
