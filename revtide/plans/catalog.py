"""Discovery of the named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from revtide.plans import (
    audits,
    collection,
    dashboard,
    extraction,
    feed,
    growth,
    market,
    modelling,
    planning,
    streams,
)

QUERY_MODULES = (
    collection,
    extraction,
    planning,
    growth,
    market,
    dashboard,
    audits,
    feed,
    streams,
    modelling,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
