"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wickline.queries import (
    backtests,
    charts,
    estimates,
    files,
    indicators,
    maintenance,
    market,
    models,
    options,
    periods,
    preparation,
    quality,
    signals,
    streams,
    trading,
)

_MODULES = (
    files,
    preparation,
    quality,
    indicators,
    options,
    charts,
    periods,
    signals,
    trading,
    backtests,
    market,
    maintenance,
    streams,
    estimates,
    models,
)


class Query(NamedTuple):
    """A query function and its reference SQL, if it has any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def all_queries() -> dict[str, Query]:
    """Return a ``Query`` for every public function in the query modules, keyed by name."""
    return {
        name: Query(member, getattr(module, f"{name.upper()}_SQL", None))
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
