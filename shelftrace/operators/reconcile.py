"""Reconcile expected quantities against actual quantities.

Two matching modes are supported. `net` compares totals per key. `rows` compares every expected
row with every distinct actual quantity for its key, so an expected 10 against actuals 4 and 6 gives differences
of 6 and 4. When only sums of the row differences are required, they are computed without generating the pairs.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftrace.functions.conditions import all_of, all_not_null
from shelftrace.functions.numbers import null_to_zero
from shelftrace.model import MATCHED, UNMATCHED
from shelftrace.operators.joins import lookup_join, union_all
from shelftrace.runtime import materialize

# Quantities with a 15-digit total occupy under 200,000 bands of this width, keeping both band size and count small.
BAND_UNITS = 65_536


@dataclass(frozen=True)
class Reconciliation:
    """Matching rules for two feeds. Neither feed may contain null keys or quantities.

    Attributes:
        on: the join key columns, which have the same names in both feeds.
        expected_qty: the quantity column of the expected feed.
        actual_qty: the quantity column of the actual feed; its name must differ from `expected_qty`.
        sign: 1 if fulfilment is recorded as a positive actual quantity, -1 if as a negative one.
    """

    on: Sequence[str]
    expected_qty: str
    actual_qty: str
    sign: Literal[1, -1] = -1

    def __post_init__(self) -> None:
        if self.sign not in (1, -1):
            raise ValueError(f"sign must be 1 or -1, not {self.sign!r}")
        if self.expected_qty == self.actual_qty:
            raise ValueError("the two quantity columns need different names")

    def compare(
        self,
        expected: DataFrame,
        actual: DataFrame,
        match: Literal["rows", "net"] = "rows",
        keep: Literal["nonzero", "short", "all"] = "nonzero",
    ) -> DataFrame:
        """Return the expected rows with their actual quantity, the outstanding `diff` and a `merge_tag`.

        Actuals with no matching expected row are ignored. With `match="net"`, the other columns of `expected`
        are aggregated to their minimum per key. `keep` selects nonzero, positive or all differences.
        """
        filters = {
            "nonzero": F.col("diff") != 0,
            "short": F.col("diff") > 0,
            "all": F.lit(True),
        }
        if keep not in filters:
            raise ValueError(f"keep must be one of {', '.join(filters)}, not {keep!r}")
        if match == "rows":
            matched = expected.join(
                self.distinct_actuals(actual), list(self.on), "left"
            )
        elif match == "net":
            matched = self._totals(expected, actual)
        else:
            raise ValueError(f"match must be rows or net, not {match!r}")

        diff = F.col(self.expected_qty) - null_to_zero(self._fulfilled())
        merge_tag = F.when(F.col(self.actual_qty).isNull(), UNMATCHED).otherwise(
            MATCHED
        )
        return matched.withColumns({"diff": diff, "merge_tag": merge_tag}).filter(
            filters[keep]
        )

    def sum_differences(
        self,
        expected: DataFrame,
        actual: DataFrame,
        by: Sequence[str],
        **pivot_values: Sequence[str],
    ) -> DataFrame:
        """Sum the row differences as `diff` for each `by` group with at least one nonzero difference.

        For one actual, the total difference of n expected rows is sum(expected) - n * actual, and all differences
        are 0 only if their minimum and maximum both equal the actual. Expected rows can therefore be
        pre-aggregated to one row per key and group before the join, however often the key repeats.

        `pivot_values` restricts a `by` column to a short list of values and pivots their groups into one row.
        If that leaves one row per key, the join avoids a second shuffle of the expected feed.
        """
        group_cols = [name for name in by if name not in (*self.on, *pivot_values)]
        fulfilled = null_to_zero(self._fulfilled())

        def build_group_stats(values: Sequence[str]) -> Column:
            group = dict(zip(pivot_values, values))
            quantity = F.when(
                all_of(F.col(name) == value for name, value in group.items()),
                F.col(self.expected_qty),
            )
            return F.struct(
                *(F.lit(value).alias(name) for name, value in group.items()),
                F.count(quantity).alias("_rows"),
                F.sum(quantity).alias("_total"),
                F.min(quantity).alias("_least"),
                F.max(quantity).alias("_greatest"),
            )

        return (
            expected.groupBy(*self.on, *group_cols)
            .agg(
                F.array(*map(build_group_stats, product(*pivot_values.values()))).alias(
                    "_groups"
                )
            )
            .join(self.distinct_actuals(actual), list(self.on), "left")
            .select(*self.on, *group_cols, self.actual_qty, F.inline("_groups"))
            .filter((F.col("_least") != fulfilled) | (F.col("_greatest") != fulfilled))
            .groupBy(*by)
            .agg(F.sum(F.col("_total") - F.col("_rows") * fulfilled).alias("diff"))
        )

    def split_differences(
        self, expected: DataFrame, actual: DataFrame, by: Sequence[str]
    ) -> DataFrame:
        """Like `sum_differences`, but also return the positive part `short_units` and the negative part `over_units`.

        An expected quantity outside the range of its key's actuals exceeds either all or none of them, so their
        count and sum are sufficient. Only the rare quantities within the range are sorted with the actuals.
        """
        quantity = F.col("_level")
        min_actual = F.col("_least")
        max_actual = F.col("_greatest")
        actuals = actual.filter(all_not_null(self.on)).select(
            *self.on, self._fulfilled().alias("_level")
        )
        actuals_by_key = actuals.distinct().groupBy(*self.on)
        actual_stats = actuals_by_key.agg(
            F.count("*").alias("_rows"),
            F.sum(quantity).alias("_total"),
            F.min(quantity).alias("_least"),
            F.max(quantity).alias("_greatest"),
        )
        expected_quantities = expected.select(
            *dict.fromkeys([*self.on, *by]), F.col(self.expected_qty).alias("_level")
        )
        diff = F.coalesce(quantity * F.col("_rows") - F.col("_total"), quantity).alias(
            "diff"
        )
        is_in_range = (
            ((min_actual < quantity) & (quantity < max_actual))
            .eqNullSafe(True)
            .alias("_is_within")
        )
        mismatches = materialize(
            lookup_join(expected_quantities, actual_stats, self.on, "left")
            .filter(
                (quantity != null_to_zero(min_actual))
                | (quantity != null_to_zero(max_actual))
            )
            .select(*expected_quantities.columns, diff, is_in_range)
        )

        out_of_range = mismatches.filter(~F.col("_is_within")).withColumn(
            "short_units", F.greatest("diff", F.lit(0))
        )
        return (
            union_all(
                out_of_range,
                self._short_of_lower(mismatches.filter("_is_within"), actuals),
            )
            .groupBy(*by)
            .agg(F.sum("diff").alias("diff"), F.sum("short_units").alias("short_units"))
            .withColumn("over_units", F.col("short_units") - F.col("diff"))
        )

    def distinct_actuals(self, actual: DataFrame) -> DataFrame:
        """Return the deduplicated keys and quantities used for row matching, excluding null keys."""
        return (
            actual.filter(all_not_null(self.on))
            .select(*self.on, self.actual_qty)
            .distinct()
        )

    def _short_of_lower(self, expected: DataFrame, actuals: DataFrame) -> DataFrame:
        """Add `short_units`, the total by which `expected` quantities exceed their key's distinct lower `actuals`.

        Each key's distinct quantities are sorted within bands, then offset by the totals of the lower bands.
        """
        quantity = F.col("_level")
        is_actual = F.isnull("diff")
        band_cols = [*self.on, "_band"]
        grouped_expected = expected.groupBy(expected.drop("diff").columns)
        combined = materialize(
            union_all(
                grouped_expected.agg(
                    F.sum("diff").alias("diff"), F.count("*").alias("_copies")
                ),
                lookup_join(
                    actuals, expected.select(*self.on).distinct(), self.on
                ).distinct(),
            ).withColumn("_band", F.floor(quantity / BAND_UNITS))
        )

        measures = {
            "_rows": is_actual.cast("long"),
            "_total": F.when(is_actual, quantity),
        }
        preceding_window = (
            Window.partitionBy(*self.on)
            .orderBy("_band")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = (
            combined.groupBy(*band_cols)
            .agg(*(F.sum(value).alias(name) for name, value in measures.items()))
            .withColumns(
                {name: F.sum(name).over(preceding_window) for name in measures}
            )
        )
        band_window = (
            Window.partitionBy(*band_cols)
            .orderBy(quantity)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        n_lower, lower_total = (
            null_to_zero(name) + null_to_zero(F.sum(value).over(band_window))
            for name, value in measures.items()
        )
        short_units = F.col("_copies") * (quantity * n_lower - lower_total)
        return (
            combined.join(offsets, band_cols)
            .withColumn("short_units", short_units)
            .filter(~is_actual)
        )

    def _totals(self, expected: DataFrame, actual: DataFrame) -> DataFrame:
        other_cols = [
            name
            for name in expected.columns
            if name not in (*self.on, self.expected_qty)
        ]
        sums = [
            F.sum(name).alias(name) for name in (self.expected_qty, self.actual_qty)
        ]
        return (
            union_all(expected, actual.select(*self.on, self.actual_qty))
            .groupBy(*self.on)
            .agg(*(F.min(name).alias(name) for name in other_cols), *sums)
            .filter(F.col(self.expected_qty).isNotNull())
        )

    def _fulfilled(self) -> Column:
        return F.col(self.actual_qty) if self.sign == 1 else -F.col(self.actual_qty)
