"""Streaming reports that accept arbitrarily late data.

No watermark could bound their state, so the queries are stateless. Each micro-batch is appended to a table
partitioned by report date, and only the affected report partitions are recomputed.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrace.functions.numbers import null_to_zero, sum_quantity, integer_divide
from shelftrace.model import ITEM_KEY, RUN_KEY
from shelftrace.operators.joins import KeySet, union_all
from shelftrace.plans.attribution import area_summary, trace
from shelftrace.plans.inventory import POSITION_KEY
from shelftrace.plans.orders import (
    DEMAND_FIELDS,
    DESPATCH_FIELDS,
    valid_demand,
    valid_movements,
)
from shelftrace.plans.shortfall import is_short
from shelftrace.plans.stock import STOCK_FIELDS, stock_position
from shelftrace.runtime import run_in_parallel, materialize_with_metrics
from shelftrace.sinks.tables import RUN_PARTITION_COLUMNS, ParquetTable
from shelftrace.sources.warehouse import Warehouse
from shelftrace.streaming.job import StreamJob


class OpenShortfall(StreamJob):
    """Maintains the items with an open shortfall. An item is removed when fulfilled and reappears after a reversal.

    Each run's items are split into `n_buckets` by delivery. Deliveries with nearby numbers are processed at about
    the same time, so they share a bucket, and a micro-batch reads and rewrites only the few buckets it affects.
    """

    feeds = ("demand_lines", "despatch_lines")
    n_buckets = 64
    neighbouring_deliveries = 10_000

    _ITEM_SCHEMA = "site string, report_date date, delivery bigint, material string, ordered bigint, shipped bigint"

    def transform(self, sources: Warehouse) -> DataFrame:
        """Union the item quantities from the demand and despatch feeds."""
        return union_all(
            valid_demand(sources).select(*ITEM_KEY, "dlv_qty"),
            valid_movements(sources).select(*ITEM_KEY, "quantity"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the micro-batch's per-item totals to `landed` and recompute the affected buckets of `report`."""
        delivery_range_id = integer_divide(
            F.col("delivery"), F.lit(self.neighbouring_deliveries)
        )
        totals_df, metrics = materialize_with_metrics(
            batch_df.groupBy(*ITEM_KEY)
            .agg(
                F.sum("dlv_qty").alias("ordered"),
                null_to_zero(-F.sum("quantity")).alias("shipped"),
            )
            .withColumn("bucket", F.pmod(delivery_range_id, F.lit(self.n_buckets))),
            buckets=F.collect_set("bucket"),
        )
        if not metrics["n_rows"]:
            return
        landing_log = self._log("landed", totals_df.schema, ["report_date", "bucket"])
        affected_keys, _ = run_in_parallel(
            self.spark,
            lambda: KeySet.of(totals_df, [*RUN_KEY, "bucket"]),
            lambda: landing_log.append(
                totals_df.hint("rebalance", "report_date", "bucket"), batch_id
            ),
        )
        # A movement has a null `diff` and stays out of the report until its order line arrives.
        items_df = (
            affected_keys.inside(
                landing_log.read(affected_keys.days).filter(
                    F.col("bucket").isin(list(metrics["buckets"]))
                )
            )
            .groupBy(*ITEM_KEY, "bucket")
            .agg(F.sum("ordered").alias("ordered"), F.sum("shipped").alias("shipped"))
            .withColumn("diff", F.col("ordered") - F.col("shipped"))
        )
        self._report.replace(items_df.filter(is_short()), affected_keys)

    def read(self) -> DataFrame:
        """Return the stored shortfall report."""
        return self._report.read().drop("bucket")

    @cached_property
    def _report(self) -> ParquetTable:
        return self._table(
            "report",
            f"{self._ITEM_SCHEMA}, diff bigint, bucket bigint",
            [*RUN_PARTITION_COLUMNS, "bucket"],
        )


class AreaReport(StreamJob):
    """Maintains undelivered units and percentages per warehouse area, matching the batch report."""

    _FIELDS = {
        "demand_lines": DEMAND_FIELDS,
        "despatch_lines": DESPATCH_FIELDS,
        "stock_bins": STOCK_FIELDS,
    }
    _SCHEMA = "site string, report_date date, dlv_ty string, str_area string, net decimal(18,3), pct decimal(4,1)"

    feeds = tuple(_FIELDS)

    def transform(self, sources: Warehouse) -> DataFrame:
        """Union all three feeds, tagging each row with its source in the `feed` column."""
        tagged_dfs = (
            sources[feed].select(*RUN_KEY, *fields, F.lit(feed).alias("feed"))
            for feed, fields in self._FIELDS.items()
        )
        return union_all(*tagged_dfs)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the micro-batch to the `landed` table and recompute the affected runs from their full history."""
        landing_log = self._log("landed", batch_df.schema, ["report_date", "feed"])
        run_keys, _ = run_in_parallel(
            self.spark,
            lambda: KeySet.of(batch_df, RUN_KEY),
            lambda: landing_log.append(batch_df, batch_id),
        )
        if not run_keys.size:
            return
        history_df = run_keys.inside(landing_log.read(run_keys.days))
        tables = {
            feed: history_df.filter(F.col("feed") == feed).select(
                *RUN_KEY, *self._FIELDS[feed]
            )
            for feed in self.feeds
        }
        warehouse = self.warehouse.having(**tables)
        self._report.replace(area_summary(trace(warehouse), warehouse), run_keys)

    def read(self) -> DataFrame:
        """Return the stored area report."""
        return self._report.read()

    @cached_property
    def _report(self) -> ParquetTable:
        return self._table("report", self._SCHEMA, RUN_PARTITION_COLUMNS)


class CurrentStock(StreamJob):
    """Maintains each site's stock position from its latest snapshot, which may span several micro-batches."""

    feeds = ("stock_bins",)

    _SCHEMA = "site string, dlv_ty string, material string, str_area string, report_date date, avail_st decimal(18,3)"

    def transform(self, sources: Warehouse) -> DataFrame:
        """Select all stock rows, since even an incomplete row indicates that a newer snapshot exists."""
        return sources["stock_bins"].select(*RUN_KEY, *STOCK_FIELDS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute each site whose latest snapshot has rows in the micro-batch, ignoring older snapshots."""
        snapshot_dates = self._table(
            "snapshot_dates", "site string, report_date date", ["site"]
        )
        latest_dates_df = (
            union_all(
                snapshot_dates.read(),
                batch_df.select(*RUN_KEY, F.col("report_date").alias("in_batch")),
            )
            .groupBy("site")
            .agg(
                F.max("report_date").alias("report_date"),
                F.max("in_batch").alias("in_batch"),
            )
        )
        run_keys = KeySet.of(
            latest_dates_df.filter(F.col("report_date") == F.col("in_batch")), RUN_KEY
        )
        if not run_keys.size:
            return

        snapshot_log = self._log("snapshot_parts", self._SCHEMA, ["report_date"])
        run_in_parallel(
            self.spark,
            lambda: snapshot_log.append(
                stock_position(
                    self.warehouse.having(stock_bins=run_keys.inside(batch_df))
                ),
                batch_id,
            ),
            lambda: snapshot_dates.overwrite(run_keys.keys),
        )
        grouped_stock = run_keys.inside(snapshot_log.read(run_keys.days)).groupBy(
            *POSITION_KEY, "report_date"
        )
        self._position.overwrite(
            grouped_stock.agg(sum_quantity("avail_st").alias("avail_st")),
            folders=run_keys.keys,
        )

    def read(self) -> DataFrame:
        """Return the stored stock position."""
        return self._position.read()

    @cached_property
    def _position(self) -> ParquetTable:
        return self._table("position", self._SCHEMA, ["site"])
