"""Discovery of named queries."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "streetmill.plans",
    "streetmill.jobs",
    "streetmill.streaming",
    "streetmill.learning",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``QUERY_PACKAGES`` with signature ``(spark, data_dir, ...)``, keyed by name."""
    queries = {}
    for package in map(importlib.import_module, QUERY_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                parameters = list(inspect.signature(function).parameters)
                if not name.startswith("_") and parameters[:2] == ["spark", "data_dir"]:
                    queries[name] = function
    return dict(sorted(queries.items()))
