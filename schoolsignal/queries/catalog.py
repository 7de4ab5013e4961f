"""Catalog of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from schoolsignal.queries import (
    adoption,
    consistency,
    countries,
    estimates,
    predictions,
    providers,
    quality,
    schools,
    speed_tests,
    speeds,
    uptime,
)

QUERY_MODULES = (
    schools,
    speed_tests,
    speeds,
    uptime,
    adoption,
    consistency,
    countries,
    providers,
    quality,
    estimates,
    predictions,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
