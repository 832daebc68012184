"""Backfill the detail report over a long history in resumable steps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrace.functions.numbers import sum_quantity
from shelftrace.model import NO_STOCK, RUN_KEY
from shelftrace.operators.joins import KeySet, union_all
from shelftrace.plans.attribution import detail, trace
from shelftrace.sinks.tables import RUN_PARTITION_COLUMNS, ParquetTable, ProgressLog
from shelftrace.sources.warehouse import Warehouse

_RUN_SCHEMA = "site string, report_date date"
_DETAIL_SCHEMA = (
    f"{_RUN_SCHEMA}, dlv_ty string, material string, str_area string, row_no bigint, "
    "diff decimal(18,3), avail_st decimal(18,3), merge_tag string, net decimal(18,3)"
)


class Backfill:
    """Maintains the `detail` table and the `finished_runs` progress log under `output`.

    A run is logged only after its rows are written. After an interruption at any point, the next attempt
    therefore skips the logged runs and overwrites any partial output from the others.
    """

    def __init__(self, warehouse: Warehouse, output: str):
        self._warehouse = warehouse
        self._record = ProgressLog(
            warehouse.spark, f"{output}/finished_runs", _RUN_SCHEMA
        )
        self.table = ParquetTable(
            warehouse.spark, f"{output}/detail", _DETAIL_SCHEMA, RUN_PARTITION_COLUMNS
        )

    def run(self, steps: int = 1, stop_after: int | None = None) -> int:
        """Publish the unfinished runs, oldest dates first, and return the number published.

        Args:
            steps: the number of batches to split the dates into. Progress is logged after each.
            stop_after: the maximum number of steps to run, for example to fit a maintenance window.
        """
        demand_runs = self._warehouse["demand_lines"].select(*RUN_KEY).distinct()
        pending_runs = KeySet.of(
            demand_runs.join(self._record.read(), RUN_KEY, "left_anti"), RUN_KEY
        )
        days_per_step = max(-(-len(pending_runs.days) // steps), 1)
        n_published = 0
        for offset in range(0, len(pending_runs.days), days_per_step)[:stop_after]:
            days = pending_runs.days[offset : offset + days_per_step]
            runs = KeySet.of(
                pending_runs.keys.filter(F.col("report_date").isin(days)), RUN_KEY
            )
            self._publish(runs)
            self._record.add(runs.keys)
            n_published += runs.size
        return n_published

    def published_totals(self) -> DataFrame:
        """Return control totals for each finished run, computed from the published table."""
        return (
            union_all(self._record.read(), self.table.read())
            .groupBy(*RUN_KEY)
            .agg(
                F.count("material").alias("detail_rows"),
                F.count_distinct("material").alias("materials"),
                sum_quantity("net").alias("net"),
                sum_quantity(F.when(F.col("str_area") == NO_STOCK, F.col("net"))).alias(
                    "nostock_net"
                ),
            )
        )

    def _publish(self, runs: KeySet) -> None:
        warehouse = self._warehouse.narrowed(runs.inside)
        self.table.replace(detail(trace(warehouse), warehouse), runs)
