"""Query lookup by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelftrace.queries import (
    allocation,
    audits,
    cleaning,
    exports,
    inventory,
    live,
    models,
    publishing,
    reconciliation,
    recovery,
    service,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    exports,
    publishing,
    cleaning,
    reconciliation,
    allocation,
    audits,
    inventory,
    recovery,
    service,
    trends,
    live,
    models,
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_description(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]
