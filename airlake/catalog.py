"""Catalog of named queries: the public functions of the `queries` modules, each taking a session and a folder."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "streaming", "quality", "reports", "series", "spatial", "models")


def get_named_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = (
        importlib.import_module(f"airlake.{package}.queries") for package in _PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
