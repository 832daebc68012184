"""Stateful streaming views of the despatch feed, with state bounded by watermarks.

Each job ignores rows whose `loaded_at` exceeds its allowed lateness. The watermark delay is longer than
that limit, so Spark never drops an eligible row and results do not depend on micro-batch size.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrace.functions.dates import add_hours, timestamp_at_utc_hour, utc_date
from shelftrace.model import RUN_KEY
from shelftrace.operators.joins import KeySet, lookup_join, union_all
from shelftrace.plans.orders import DESPATCH_FIELDS, valid_demand, valid_movements
from shelftrace.runtime import run_in_parallel, materialize, staged
from shelftrace.sinks.tables import ParquetTable
from shelftrace.sources.warehouse import Warehouse
from shelftrace.streaming.job import BatchLog, StreamJob, WindowedJob

# Tolerance for files that the stream picks up out of `loaded_at` order.
_WATERMARK_DELAY_HOURS = 1


def _filter_and_watermark(
    df: DataFrame, event_time_col: str, max_delay_hours: int
) -> DataFrame:
    """Keep rows loaded 0 to `max_delay_hours` hours after their event time, and set a corresponding watermark."""
    is_on_time = F.col("loaded_at").between(
        F.col(event_time_col), add_hours(event_time_col, max_delay_hours)
    )
    return df.filter(is_on_time).withWatermark(
        event_time_col, f"{max_delay_hours + _WATERMARK_DELAY_HOURS} hours"
    )


def _get_scan_events(sources: Warehouse) -> DataFrame:
    return valid_movements(sources).withColumnRenamed("delivery", "reference")


def _rename_state_aggregates(state_df: DataFrame, *names: str) -> DataFrame:
    """Rename the trailing columns of an aggregation's state, which hold the aggregates in query plan order."""
    return state_df.toDF(*state_df.columns[: -len(names)], *names)


class DistinctDespatch(StreamJob):
    """Deduplicates goods movements within each run and quarantines rows that arrive after the run closes."""

    feeds = ("despatch_lines",)
    output_mode = "update"
    open_hours = 72

    def transform(self, sources: Warehouse) -> DataFrame:
        """Emit the first occurrence of each movement, plus every late row."""
        dedup_key = [*RUN_KEY, *DESPATCH_FIELDS]
        scans_df = _get_scan_events(sources).withColumn(
            "closes_at", timestamp_at_utc_hour("report_date", self.open_hours)
        )
        is_late = F.col("loaded_at") >= F.col("closes_at")

        # Unlike `dropDuplicates`, an aggregation collapses heavily duplicated rows before the shuffle. In a stream,
        # `current_timestamp` is the micro-batch timestamp, which stays the same if the batch is retried.
        deduplicated_df = (
            scans_df.filter(~is_late)
            .withWatermark("closes_at", "0 seconds")
            .withColumn("seen", F.current_timestamp())
            .groupBy(*dedup_key, "closes_at")
            .agg(F.min("seen").alias("first_seen"))
            .filter(F.col("first_seen") == F.current_timestamp())
        )
        # Spark uses the lower of the two watermarks, so state is evicted only once `loaded_at` passes `closes_at`.
        late_df = scans_df.withWatermark(
            "loaded_at", f"{_WATERMARK_DELAY_HOURS} hours"
        ).filter(is_late)
        return union_all(
            deduplicated_df.select(*dedup_key, F.lit("passed").alias("outcome")),
            late_df.select(*dedup_key, "loaded_at", F.lit("too_late").alias("outcome")),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the micro-batch to the `movements` table, partitioned by outcome."""
        self._movements.append(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Return the deduplicated movements."""
        return (
            self._movements.read()
            .filter(F.col("outcome") == "passed")
            .select(*RUN_KEY, *DESPATCH_FIELDS)
        )

    def too_late(self) -> DataFrame:
        """Return the quarantined late rows with their arrival times."""
        return (
            self._movements.read()
            .filter(F.col("outcome") == "too_late")
            .drop("outcome", "batch")
        )

    @cached_property
    def _movements(self) -> BatchLog:
        schema = (
            "site string, report_date date, reference bigint, material string, quantity bigint, "
            "loaded_at timestamp, outcome string"
        )
        return self._log("movements", schema, ["outcome"])


class HourlyDespatch(StreamJob):
    """Maintains movement counts, issued units and reversed units per site and UTC scan hour."""

    feeds = ("despatch_lines",)
    output_mode = "update"
    max_delay_hours = 24

    def transform(self, sources: Warehouse) -> DataFrame:
        """Emit updated aggregates for each hourly window affected by a micro-batch."""
        quantity = F.col("quantity")
        return (
            _filter_and_watermark(
                _get_scan_events(sources), "posted_at", self.max_delay_hours
            )
            .groupBy("site", F.window("posted_at", "1 hour"))
            .agg(
                F.count("*").alias("movements"),
                F.sum(F.greatest(-quantity, F.lit(0))).alias("issued"),
                F.sum(F.greatest(quantity, F.lit(0))).alias("reversed"),
            )
            .withColumns(
                {"hour_start": F.col("window.start"), "day": utc_date("window.start")}
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Log changes in `updates`, then overwrite affected day partitions of `hours` with each hour's latest values."""
        updates_df = materialize(batch_df)
        update_log = self._log("updates", self._hours.schema, ["day"])
        affected_keys, _ = run_in_parallel(
            self.spark,
            lambda: KeySet.of(updates_df, ["day"]),
            lambda: update_log.append(updates_df.repartition("day"), batch_id),
        )
        latest_aggs = (
            F.max_by(name, "batch").alias(name)
            for name in ("movements", "issued", "reversed")
        )
        self._hours.overwrite(
            update_log.read(affected_keys.days)
            .groupBy("day", "site", "hour_start")
            .agg(*latest_aggs)
        )

    def read(self) -> DataFrame:
        """Return the aggregates for all hours, including windows that are still open."""
        return self._hours.read().drop("day")

    @cached_property
    def _hours(self) -> ParquetTable:
        schema = "site string, hour_start timestamp, movements bigint, issued bigint, reversed bigint, day date"
        return self._table("hours", schema, ["day"])


class DespatchBursts(WindowedJob):
    """Sessionizes each delivery's scans into bursts separated by more than `gap_minutes` of inactivity."""

    feeds = ("despatch_lines",)
    max_delay_hours = 24
    gap_minutes = 30

    def transform(self, sources: Warehouse) -> DataFrame:
        """Emit each burst once no late scan can extend its session window or merge it with another."""
        return (
            _filter_and_watermark(
                _get_scan_events(sources), "posted_at", self.max_delay_hours
            )
            .groupBy(
                "reference",
                "site",
                F.session_window("posted_at", f"{self.gap_minutes} minutes"),
            )
            .agg(
                F.min("posted_at").alias("first_scan"),
                F.max("posted_at").alias("last_scan"),
                F.count("*").alias("movements"),
                F.sum(-F.col("quantity")).alias("shipped"),
            )
        )

    def from_state(self, state_df: DataFrame) -> DataFrame:
        """Extract the bursts that are still open from the state store."""
        return _rename_state_aggregates(
            state_df.select("value.*"),
            "first_scan",
            "last_scan",
            "movements",
            "shipped",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the micro-batch to the `bursts` table."""
        self._bursts.append(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Return the finalized bursts."""
        return self._bursts.read().drop("batch")

    @cached_property
    def _bursts(self) -> BatchLog:
        schema = (
            "site string, reference bigint, first_scan timestamp, last_scan timestamp, "
            "movements bigint, shipped bigint"
        )
        return self._log("bursts", schema, [])


class OverdueDeliveries(WindowedJob):
    """Raises an alert for each delivery with no goods issue within `due_hours` of its creation.

    Event time is bucketed into slots of `due_hours`. A delivery is on time if the last issue in its creation
    slot is at or after its creation time, or the first issue in the next slot is at or before its due time. State
    thus holds two timestamps per delivery and slot, whereas a stream-stream join would buffer and match every line.
    Each feed has its own watermark, and the lower one determines when a slot closes. An alert is therefore
    raised only once no late scan can invalidate it, however far ahead either feed is, and is never retracted.
    After a restart, slots resume closing once both feeds have received a row.
    """

    feeds = ("demand_lines", "despatch_lines")
    max_delay_hours = 48
    due_hours = 6

    def transform(self, sources: Warehouse) -> DataFrame:
        """Aggregate by delivery and two-slot window: one row per `created_at`, plus an issue summary where it is null."""
        common_cols = ["delivery", "site", "loaded_at"]
        orders_df = valid_demand(sources).select(
            *common_cols, "created_at", F.col("created_at").alias("at")
        )
        issues_df = (
            valid_movements(sources)
            .filter(F.col("quantity") < 0)
            .select(*common_cols, "posted_at", F.col("posted_at").alias("at"))
        )
        events_df = union_all(
            *(
                _filter_and_watermark(df, "at", self.max_delay_hours)
                for df in (orders_df, issues_df)
            )
        )

        sliding_window = F.window(
            "at", f"{2 * self.due_hours} hours", f"{self.due_hours} hours"
        )
        in_first_slot = F.col("at") < self._due(F.col("window.start"))
        return (
            events_df.select("*", sliding_window)
            .filter(in_first_slot | F.col("created_at").isNull())
            .groupBy("delivery", "site", "window", "created_at")
            .agg(
                F.max(F.when(in_first_slot, F.col("posted_at"))).alias("last_in_slot"),
                F.min(F.when(~in_first_slot, F.col("posted_at"))).alias(
                    "first_in_next"
                ),
            )
        )

    def from_state(self, state_df: DataFrame) -> DataFrame:
        """Extract the rows of windows that are still open from the state store."""
        return _rename_state_aggregates(
            state_df.select("key.*", "value.*"), "last_in_slot", "first_in_next"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append overdue deliveries to the `alerts` table. A window's rows always arrive in the same micro-batch."""
        join_key = ["delivery", "site", "slot"]
        created_at = F.col("created_at")
        is_on_time = (F.col("last_in_slot") >= created_at) | (
            F.col("first_in_next") <= self._due(created_at)
        )
        # AQE is disabled in a stateful stream's own session, so it could not split a skewed delivery key.
        with staged(
            batch_df.withColumn("slot", F.col("window.start")).drop("window"),
            self.spark,
        ) as closed_windows_df:
            orders_df = closed_windows_df.filter(created_at.isNotNull()).select(
                *join_key, created_at
            )
            issues_df = closed_windows_df.filter(created_at.isNull()).drop("created_at")
            overdue_df = lookup_join(orders_df, issues_df, join_key, "left").filter(
                ~is_on_time.eqNullSafe(True)
            )
            self._alerts.append(
                overdue_df.withColumn("due_at", self._due(created_at)), batch_id
            )

    def read(self) -> DataFrame:
        """Return the alerts raised so far."""
        return self._alerts.read().drop("batch")

    def _due(self, start_time: Column) -> Column:
        return add_hours(start_time, self.due_hours)

    @cached_property
    def _alerts(self) -> BatchLog:
        return self._log(
            "alerts",
            "site string, delivery bigint, created_at timestamp, due_at timestamp",
            [],
        )
