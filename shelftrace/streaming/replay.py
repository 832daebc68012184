"""Rebuild a streaming job's tables by replaying historical feed data."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrace.functions.conditions import all_of
from shelftrace.operators.joins import union_all
from shelftrace.runtime import run_in_parallel, compute_num_tasks
from shelftrace.sources.warehouse import Warehouse, get_table_path
from shelftrace.streaming.job import StreamJob

ROWS_PER_REPLAY_BATCH = 200_000_000


def replay(
    job_class: type[StreamJob],
    warehouse: Warehouse,
    work_dir: str,
    min_batches: int = 3,
) -> DataFrame:
    """Replay the warehouse's feeds unchanged, in arrival order, through a new job in `work_dir`; return its final result.

    History is split at `loaded_at` quantiles into chunks of at most roughly `ROWS_PER_REPLAY_BATCH` rows. Files within
    a chunk are unordered, so each chunk runs as one micro-batch. The job stops after each and resumes from its
    checkpoint, just as it does when run periodically by a scheduler.
    """
    job = job_class(
        warehouse, f"{work_dir}/inbox", f"{work_dir}/output", batch_bytes=None
    )
    arrival_times_df = union_all(
        *(
            warehouse[feed].select(F.unix_micros("loaded_at").alias("micros"))
            for feed in job.feeds
        )
    )
    n_rows = arrival_times_df.count()
    n_batches = max(min_batches, -(-n_rows // ROWS_PER_REPLAY_BATCH))
    quantiles = [i / n_batches for i in range(1, n_batches + 1)]
    upper_bounds = arrival_times_df.agg(
        F.percentile_approx("micros", quantiles, 30 * n_batches)
    ).first()[0]
    split_points = sorted(set((upper_bounds or [])[:-1]))
    settings = {
        "spark.sql.shuffle.partitions": str(
            _compute_state_partitions(job.spark, n_rows // n_batches)
        ),
        # The next batch follows immediately, so a no-data micro-batch is not needed to apply the new watermark.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }

    for start_micros, end_micros in zip([None, *split_points], [*split_points, None]):
        _copy_feeds_to_inbox(job, _build_arrival_filter(start_micros, end_micros))
        job.catch_up(settings)
    job.finish()
    return job.read()


def _compute_state_partitions(spark: SparkSession, n_rows: int) -> int:
    """Round the task count up to a multiple of the core count. Tasks take equally long, so a partial wave idles cores."""
    n_cores = spark.sparkContext.defaultParallelism
    return -(-compute_num_tasks(spark, n_rows) // n_cores) * n_cores


def _build_arrival_filter(start_micros: int | None, end_micros: int | None) -> Column:
    loaded_at = F.col("loaded_at")
    start_filters = (
        []
        if start_micros is None
        else [loaded_at > F.timestamp_micros(F.lit(start_micros))]
    )
    end_filters = (
        []
        if end_micros is None
        else [loaded_at <= F.timestamp_micros(F.lit(end_micros))]
    )
    return all_of(start_filters + end_filters)


def _copy_feeds_to_inbox(job: StreamJob, arrival_filter: Column) -> None:
    def copy_feed(feed: str) -> None:
        job.warehouse[feed].filter(arrival_filter).write.mode("append").parquet(
            get_table_path(job.inbox, feed)
        )

    run_in_parallel(job.spark, *(partial(copy_feed, feed) for feed in job.feeds))
