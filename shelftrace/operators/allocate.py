"""Allocate demand across a small number of supply buckets in priority order."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftrace.functions.conditions import all_of
from shelftrace.functions.numbers import null_to_zero
from shelftrace.model import MATCHED, NO_STOCK, UNMATCHED
from shelftrace.operators.joins import KEY_HASH, with_key_hash

# Values of the `section` column, in report sort order.
UNSUPPLIED, SUPPLIED, LEFT_OVER = range(3)


def allocate(
    needs: DataFrame,
    supplies: DataFrame,
    *,
    on: Sequence[str],
    need: str,
    supply: Column | str,
    bucket: str,
    priority: Sequence[Column | str],
    remainder: str = NO_STOCK,
    negative: Literal["carry", "clamp"] = "carry",
) -> DataFrame:
    """Allocate each need to the buckets that share its join key `on`, in `priority` order.

    For each bucket, `net` is the minimum of the outstanding need and the supply, and is deducted from the need.
    Any quantity outstanding after the last bucket, or the entire need if no bucket matches, is assigned to a
    bucket named `remainder`, so `net` always sums to the original need. Needs are allocated independently:
    one need does not reduce the supply available to another.

    Args:
        needs: one row per need, uniquely identified by all columns other than `need`.
        supplies: one row per key and bucket, so window size is bounded by the number of buckets.
        supply: the quantity available in a bucket, which may reference columns of `needs`. Null skips the bucket.
        negative: with "carry", a negative supply increases the outstanding need; with "clamp", negative
            needs and supplies are treated as 0.

    Returns:
        The identifying columns, `bucket`, `need` (now the quantity outstanding before this bucket), `available`,
        `merge_tag`, `net` and `section`. All quantities have the data type of `supply`.
    """
    if negative not in ("carry", "clamp"):
        raise ValueError(f"negative must be carry or clamp, not {negative!r}")
    join_keys = [KEY_HASH, *on]
    id_cols = [name for name in needs.columns if name != need]
    supply = F.col(supply) if isinstance(supply, str) else supply
    available = F.col("available")

    buckets = with_key_hash(supplies, on).withColumnsRenamed(
        {name: f"_bucket_{name}" for name in join_keys}
    )
    join_condition = (
        all_of(F.col(name) == F.col(f"_bucket_{name}") for name in join_keys)
        & supply.isNotNull()
    )
    joined = (
        with_key_hash(needs, on)
        .join(buckets, join_condition, "left")
        .withColumn("available", supply)
    )
    quantity_type = joined.schema["available"].dataType
    if negative == "clamp":
        joined = joined.withColumns(
            {name: F.greatest(name, F.lit(0)) for name in (need, "available")}
        )

    priority_window = Window.partitionBy(
        *join_keys, *(name for name in id_cols if name not in on)
    ).orderBy(*priority)
    cumulative_supply = F.sum(available).over(
        priority_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    # With S the cumulative supply, outstanding[i + 1] = max(outstanding[i] - supply[i], 0) has the closed form
    # outstanding[i] = max(need, S[1], ..., S[i - 1]) - S[i - 1], which also holds for negative values.
    prior_max_supply = F.max("_supplied").over(
        priority_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    outstanding = F.greatest(need, prior_max_supply) - null_to_zero(
        F.col("_supplied") - available
    )
    allocated = joined.withColumns(
        {
            "_supplied": cumulative_supply.cast(quantity_type),
            "_is_last": F.lead(bucket).over(priority_window).isNull(),
        }
    ).withColumn(need, outstanding.cast(quantity_type))

    sections = (
        F.when(F.col(bucket).isNull(), F.lit([UNSUPPLIED]))
        .when(
            F.col("_is_last") & (F.col(need) > available), F.lit([SUPPLIED, LEFT_OVER])
        )
        .otherwise(F.lit([SUPPLIED]))
    )
    is_supplied = F.col("section") == SUPPLIED
    bucket_need = F.when(
        F.col("section") == LEFT_OVER, F.col(need) - available
    ).otherwise(F.col(need))
    bucket_supply = F.when(is_supplied, available)
    return allocated.withColumn("section", F.explode(sections)).select(
        *id_cols,
        F.when(is_supplied, F.col(bucket)).otherwise(remainder).alias(bucket),
        bucket_need.cast(quantity_type).alias(need),
        bucket_supply.cast(quantity_type).alias("available"),
        F.when(is_supplied, MATCHED).otherwise(UNMATCHED).alias("merge_tag"),
        F.least(bucket_need, bucket_supply).cast(quantity_type).alias("net"),
        "section",
    )
