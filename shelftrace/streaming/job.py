"""Base classes for streaming jobs, covering file sources, checkpointing and the `foreachBatch` sink."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from shelftrace.runtime import exists, using_settings
from shelftrace.sinks.tables import ParquetTable
from shelftrace.sources.warehouse import SCHEMAS, Warehouse, get_table_path

BATCH_BYTES = 8 * 2**30

_STREAM_SETTINGS = {
    # Keep state on disk instead of the JVM heap, and upload only each micro-batch's changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge scans into sessions before the shuffle so that a skewed delivery key does not overload one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


class StreamJob(ABC):
    """Streams its `feeds` from Parquet files arriving in `<inbox>/<feed>.parquet/` and maintains tables in `output`.

    Static tables come from `warehouse`. Progress is checkpointed to `<output>/checkpoint`. After a restart,
    Spark retries the uncommitted micro-batch, so `store` must be idempotent.
    A backlog is processed oldest file first, in batches of about `batch_bytes` per feed, or in one batch if None.
    """

    feeds: tuple[str, ...]
    output_mode = "append"

    def __init__(
        self,
        warehouse: Warehouse,
        inbox: str,
        output: str,
        batch_bytes: int | None = BATCH_BYTES,
    ):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.inbox = inbox
        self.output = output
        self.batch_bytes = batch_bytes
        self.checkpoint = f"{output}/checkpoint"

    @abstractmethod
    def transform(self, sources: Warehouse) -> DataFrame:
        """Build the streaming plan from `sources`, whose feeds are streaming DataFrames."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch of the plan's output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the results the job has written so far."""

    def finish(self) -> None:
        """Flush any pending results once the feeds have permanently ended."""

    def start(
        self, settings: Mapping[str, str] | None = None, **trigger: Any
    ) -> StreamingQuery:
        """Start the query, resuming from the checkpoint. `settings` are Spark settings for this query only."""
        rate_limit = (
            {} if self.batch_bytes is None else {"maxBytesPerTrigger": self.batch_bytes}
        )
        streams = {
            feed: self._open_feed(self.spark.readStream.options(**rate_limit), feed)
            for feed in self.feeds
        }
        writer = (
            self.transform(self.warehouse.having(**streams))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self.store)
        )
        # A streaming query takes its own copy of the session configuration when it starts.
        with using_settings(self.spark, _STREAM_SETTINGS | dict(settings or {})):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, settings: Mapping[str, str] | None = None) -> None:
        """Process all files that have arrived since the last checkpoint, then stop."""
        self.start(settings, availableNow=True).awaitTermination()

    def _open_feed(self, reader: DataStreamReader, feed: str) -> DataFrame:
        return reader.schema(SCHEMAS[feed]).parquet(get_table_path(self.inbox, feed))

    def _table(
        self, name: str, schema: StructType | str, partition_by: list[str]
    ) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.output}/{name}", schema, partition_by)

    def _log(
        self, name: str, schema: StructType | str, partition_by: list[str]
    ) -> "BatchLog":
        return BatchLog(self.spark, f"{self.output}/{name}", schema, partition_by)


class BatchLog(ParquetTable):
    """A log table of appended micro-batches. Each batch has its own partitions, so retries are idempotent."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: list[str],
    ):
        fields = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).fields
        super().__init__(
            spark,
            path,
            StructType([*fields, StructField("batch", LongType())]),
            [*partition_by, "batch"],
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch using its existing partitioning, without a shuffle."""
        tagged_df = df.withColumn("batch", F.lit(batch_id).cast("long"))
        self._writer(tagged_df.select(self.schema.names)).parquet(self.path)


class WindowedJob(StreamJob):
    """A job that buffers rows in the state store until the watermark finalizes them.

    The watermark stops advancing when the feeds end, so `finish` flushes the remaining rows from the state store.
    """

    _LAST_BATCH = -1

    @abstractmethod
    def from_state(self, state_df: DataFrame) -> DataFrame:
        """Convert the state store's `key` and `value` rows to the plan's output schema."""

    def finish(self) -> None:
        """Flush the rows remaining in the state store. The job cannot be restarted afterwards."""
        if not exists(self.spark, f"{self.checkpoint}/state"):
            return
        self.spark.range(0, numPartitions=1).write.mode("ignore").parquet(
            self._end_marker
        )
        self.store(
            self.from_state(self.spark.read.format("statestore").load(self.checkpoint)),
            self._LAST_BATCH,
        )

    def start(
        self, settings: Mapping[str, str] | None = None, **trigger: Any
    ) -> StreamingQuery:
        """Like `StreamJob.start`, but raise if the job is finished, since restarting would duplicate the flushed rows."""
        if exists(self.spark, self._end_marker):
            raise RuntimeError(
                f"The job in {self.output} has been finished and cannot be started again"
            )
        return super().start(settings, **trigger)

    @property
    def _end_marker(self) -> str:
        return f"{self.output}/finished"
