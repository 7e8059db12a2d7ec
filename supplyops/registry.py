"""Registry of query functions by name, used by the CLI."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

PACKAGES = (
    "curation",
    "sources",
    "warehouse",
    "kpis",
    "quality",
    "dashboards",
    "analytics",
    "prediction",
    "plans",
)

Query = Callable[..., DataFrame]


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module that take ``spark`` as their first parameter."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }


def get_all_queries() -> dict[str, Query]:
    modules = (import_module(f"supplyops.{package}.queries") for package in PACKAGES)
    return {
        name: query
        for module in modules
        for name, query in discover_queries(module).items()
    }
