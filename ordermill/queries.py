"""Discover queries: public functions taking ``(spark, data_dir)`` in plans, reports, streaming and models."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "reports", "streaming", "models")


def all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    queries = {}
    for package in (importlib.import_module(f"ordermill.{name}") for name in _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_definition and list(
                    inspect.signature(function).parameters
                )[:2] == ["spark", "data_dir"]:
                    queries[name] = function
    return queries
