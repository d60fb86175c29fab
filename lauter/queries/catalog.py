"""Look up the built-in jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lauter.queries import (
    estimates,
    formats,
    history,
    ingest,
    live,
    matching,
    predictions,
    quality,
    reload,
    reports,
    silver,
    steps,
)

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    ingest,
    reload,
    steps,
    formats,
    silver,
    reports,
    quality,
    history,
    live,
    estimates,
    matching,
    predictions,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in AREAS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
