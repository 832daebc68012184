"""Join and union helpers that handle skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrace.runtime import materialize_with_count, materialize_with_metrics

BROADCAST_ROWS = 200_000
KEY_HASH = "_key_hash"


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    A union followed by a group-by can replace a full outer join with a single, partially aggregated shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_key_hash(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add the `KEY_HASH` column. Sorting by it first avoids most comparisons of long string keys."""
    return df.withColumn(KEY_HASH, F.xxhash64(*key))


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed `df` to a `lookup` table with one row per key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle, which a freshly aggregated lookup does not. Adding a key hash to the join keys forces
    a separate shuffle on each side.
    """
    return (
        with_key_hash(df, on)
        .join(with_key_hash(lookup, on), [KEY_HASH, *on], how)
        .drop(KEY_HASH)
    )


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table, hinting a broadcast join if it is small and a sort-merge join otherwise."""
    return _broadcast_if_small(*materialize_with_count(df))


def _broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    return F.broadcast(df) if n_rows <= BROADCAST_ROWS else df.hint("merge")


@dataclass(frozen=True)
class KeySet:
    """A materialized set of keys with a known size, such as the runs that a job has to restate.

    The keys stay distributed. Only their distinct dates are collected to the driver, to prune scans by date.
    """

    keys: DataFrame
    size: int
    day_column: str | None
    days: list[date]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "KeySet":
        """Build a key set from the distinct values of `columns`, which must not contain nulls."""
        keys = df.select(*columns).distinct()
        day_column = next(
            (name for name, dtype in keys.dtypes if dtype == "date"), None
        )
        materialized, metrics = materialize_with_metrics(
            keys, **({"days": F.collect_set(day_column)} if day_column else {})
        )
        return cls(
            materialized, metrics["n_rows"], day_column, sorted(metrics.get("days", []))
        )

    def with_each(self, column: str, values: Sequence[str]) -> "KeySet":
        """Return the cross product of the keys and a short list of `values`, added as `column`."""
        keys = self.keys.withColumn(column, F.explode(F.lit(list(values))))
        return replace(self, keys=keys, size=self.size * len(values))

    def on_days(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the dates in the set, if the key has a date column."""
        return (
            df.filter(F.col(self.day_column).isin(self.days)) if self.day_column else df
        )

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi-join)."""
        return self._join(self.on_days(df), "left_semi")

    def inside_known(self, df: DataFrame, known_keys: DataFrame) -> DataFrame:
        """Like `inside`, but requires every key in `df` to be present in `known_keys`.

        A set too large to broadcast often excludes only a few known keys. Anti-joining on those avoids shuffling `df`.
        """
        if self.size > BROADCAST_ROWS:
            excluded_keys = KeySet.of(self.outside(known_keys), self.keys.columns)
            if excluded_keys.size < self.size:
                return excluded_keys.outside(df)
        return self.inside(df)

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (anti-join)."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(
            _broadcast_if_small(self.keys, self.size), self.keys.columns, how
        ).select(df.columns)
