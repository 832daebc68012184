"""Running totals and row numbers over groups of any size.

A standard window processes each group in a single task. These functions range-partition rows into roughly equal
partitions regardless of group size, process each independently, then add per-group offsets from earlier partitions.
Range boundaries are sampled, so the partitions are materialized once to give every consumer the same boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftrace.functions.conditions import all_of
from shelftrace.functions.numbers import null_to_zero
from shelftrace.operators.joins import materialize_lookup
from shelftrace.runtime import materialize


def with_running_totals(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], **values: Column
) -> DataFrame:
    """Add a per-group running total, including the current row, for each named expression in `values`.

    Ties in `order` are broken arbitrarily.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumn("_slice", F.spark_partition_id())
    )
    partition_cols = ["_slice", *by]

    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*partition_cols)
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(
            *(F.col(name).alias(f"_carried_{name}") for name in partition_cols),
            *(
                F.sum(name).over(preceding_window).alias(f"_carried_{name}")
                for name in values
            ),
            F.count("*").over(preceding_window).alias("_earlier_slices"),
        )
        .filter(F.col("_earlier_slices") > 0)
    )

    local_window = (
        Window.partitionBy(*reversed(partition_cols))
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    join_condition = all_of(
        F.col(name).eqNullSafe(F.col(f"_carried_{name}")) for name in partition_cols
    )
    return (
        partitioned.withColumns(
            {name: F.sum(value).over(local_window) for name, value in values.items()}
        )
        # Only a partition's first group can start in an earlier one, so this broadcasts at most one row per partition.
        .join(F.broadcast(offsets), join_condition, "left")
        .withColumns(
            {
                name: null_to_zero(name) + null_to_zero(f"_carried_{name}")
                for name in values
            }
        )
        .drop("_slice", *offsets.columns)
    )


def with_row_numbers(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group as `output_col`. Ties in `order` are broken arbitrarily.

    Rows are shuffled and sorted only once: the row number is the position in the partition plus a group offset.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order)
        .sortWithinPartitions(*by, *order)
        .withColumn("_part", F.struct(F.spark_partition_id().alias("_slice"), *by))
        .withColumn("_position", F.monotonically_increasing_id())
    )
    group_window = Window.partitionBy(*(F.col("_part")[column] for column in by))
    n_preceding = F.sum("n_rows").over(
        group_window.orderBy("_part._slice").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("_part")
        .agg(F.count("*").alias("n_rows"), F.min("_position").alias("first"))
        .select(
            "_part", (null_to_zero(n_preceding) + 1 - F.col("first")).alias("_shift")
        )
    )
    numbered = partitioned.join(materialize_lookup(offsets), "_part").withColumn(
        output_col, F.col("_position") + F.col("_shift")
    )
    return numbered.drop("_part", "_position", "_shift")
