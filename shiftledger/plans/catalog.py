"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shiftledger.plans import (
    hours,
    live,
    logbook,
    performance,
    predictions,
    production,
    quality,
    reports,
    upkeep,
)

_QUERY_MODULES = (
    reports,
    hours,
    production,
    upkeep,
    quality,
    performance,
    logbook,
    predictions,
    live,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in _QUERY_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
