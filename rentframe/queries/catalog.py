"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rentframe.queries import (
    analysis,
    cleaning,
    estimates,
    exports,
    features,
    feed,
    location,
    market,
    pricing,
    profiling,
    selection,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    exports,
    selection,
    profiling,
    cleaning,
    features,
    analysis,
    estimates,
    market,
    location,
    feed,
    streams,
    pricing,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in each query module, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
