"""Match demand to supply in first-in, first-out (FIFO) order.

Running totals map the quantities in each queue to consecutive intervals. The quantity allocated from a supply
row to a demand row is the overlap of their intervals, so no iteration is required.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftrace.functions.numbers import null_to_zero
from shelftrace.operators.joins import lookup_join
from shelftrace.operators.running import with_running_totals


def allocate_fifo(
    demands: DataFrame,
    supplies: DataFrame,
    *,
    on: Sequence[str],
    order: Sequence[str],
    need: str,
    supply: str,
    bucket: str,
    priority: Sequence[str],
    remainder: str,
) -> DataFrame:
    """Allocate supply to each key's demand rows in `order`. A key may have many demand rows but only a few buckets.

    Needs and supplies must be positive. Returns the columns of `demands` plus the `bucket` and the `units`
    allocated from it. Unmet demand is assigned to the bucket named `remainder`.
    """
    quantity_type = supplies.schema[supply].dataType
    priority_window = (
        Window.partitionBy(*on)
        .orderBy(*priority)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.col("_end")
    interval = F.struct(
        F.col(bucket),
        (end - F.col(supply)).cast(quantity_type).alias("start"),
        end.alias("end"),
    )
    supply_intervals = (
        supplies.withColumn(
            "_end", F.sum(supply).over(priority_window).cast(quantity_type)
        )
        .groupBy(*on)
        .agg(F.collect_list(interval).alias("_stretches"), F.max(end).alias("_total"))
    )

    remainder_interval = F.array(
        F.struct(
            F.lit(remainder).alias(bucket),
            null_to_zero("_total").cast(quantity_type).alias("start"),
            F.lit(None).cast(quantity_type).alias("end"),
        )
    )
    cumulative_need = F.col("_reach")
    overlap = F.least(cumulative_need, "_stretch.end") - F.greatest(
        cumulative_need - F.col(need), "_stretch.start"
    )
    return (
        lookup_join(
            with_running_totals(demands, on, order, _reach=F.col(need)),
            supply_intervals,
            on,
            "left",
        )
        .withColumn(
            "_stretch",
            F.explode(
                F.coalesce(
                    F.concat("_stretches", remainder_interval), remainder_interval
                )
            ),
        )
        .filter(overlap > 0)
        .select(
            *demands.columns,
            F.col("_stretch")[bucket].alias(bucket),
            overlap.cast(quantity_type).alias("units"),
        )
    )


def settle_balances(
    balances: DataFrame, *, on: Sequence[str], party: str, balance: str
) -> DataFrame:
    """Match each key's surpluses to its deficits, largest first on both sides, breaking ties by `party`.

    `balances` has one row per key and party, so window size is bounded by the number of parties.
    Returns the key, `giver`, `taker` and `units`, with fewer transfers per key than parties.
    """
    quantity_type = balances.schema[balance].dataType
    is_surplus = F.col(balance) > 0
    amount = F.abs(balance)
    amount_window = (
        Window.partitionBy(*on)
        .orderBy(amount.desc(), party)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_amount = F.when(
        is_surplus, F.sum(F.when(is_surplus, amount)).over(amount_window)
    ).otherwise(F.sum(F.when(~is_surplus, amount)).over(amount_window))
    endpoints = (
        balances.filter(F.col(balance) != 0)
        .withColumn("_end", cumulative_amount)
        .groupBy(*on, "_end")
        .agg(
            F.max(F.when(is_surplus, F.col(party))).alias("giver"),
            F.max(F.when(~is_surplus, F.col(party))).alias("taker"),
        )
    )

    # Backfill `giver` and `taker`: each segment belongs to the next interval on each side ending at or after it.
    descending_window = Window.partitionBy(*on).orderBy(F.desc("_end"))
    fill_window = descending_window.rowsBetween(Window.unboundedPreceding, 0)
    return endpoints.select(
        *on,
        F.last("giver", ignorenulls=True).over(fill_window).alias("giver"),
        F.last("taker", ignorenulls=True).over(fill_window).alias("taker"),
        (F.col("_end") - null_to_zero(F.lead("_end").over(descending_window)))
        .cast(quantity_type)
        .alias("units"),
    ).dropna(subset=["giver", "taker"])
