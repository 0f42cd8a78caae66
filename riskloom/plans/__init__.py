"""Predefined queries over a directory of lending tables, each a function of ``(spark, data_dir)``.

Queries that persist tables write them to a new directory under ``spark.checkpoint.dir``. Each ``*_sql``
module is the DuckDB SQL reference implementation of its sibling module, and the tests compare the two.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of this package's query modules, keyed by name."""
    module_names = (module_info.name for module_info in pkgutil.iter_modules(__path__))
    modules = (
        importlib.import_module(f"{__name__}.{n}")
        for n in module_names
        if n != "inputs" and not n.endswith("_sql")
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
