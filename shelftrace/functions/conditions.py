"""Helpers for combining boolean column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Return the logical AND of all conditions."""
    return reduce(operator.and_, conditions, F.lit(True))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true where none of `columns` is null. Unlike `dropna`, this is pushed down to the Parquet scan."""
    return all_of(F.col(name).isNotNull() for name in columns)


def first_matching_label(otherwise: str | None = None, **cases: Column) -> Column:
    """Return the name of the first case whose condition is true, or `otherwise` if none matches."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in cases.items()),
        F.lit(otherwise)
    )
