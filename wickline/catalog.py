"""Registry of all runnable queries and jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wickline.plans import (
    analysis,
    dashboard,
    database,
    loads,
    market,
    modelling,
    quality,
    risk,
    routine,
    source_data,
    trends,
)
from wickline.streaming import feeds, prices

_JOB_MODULES = (loads, routine, database)
_QUERY_MODULES = (
    *_JOB_MODULES,
    analysis,
    dashboard,
    source_data,
    quality,
    trends,
    risk,
    market,
    modelling,
    feeds,
    prices,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
