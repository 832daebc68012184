"""Utilities for shared scratch storage, checkpointing and task sizing.

Intermediate results that must outlive a task are written under `spark.checkpoint.dir`, so they
survive executor loss.
"""

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_TASK = 2_000_000
# Approximate Parquet size of `ROWS_PER_TASK` narrow rows.
SCAN_BYTES_PER_TASK = 16 * 1024 * 1024
# When grouping keys are nearly unique, hash tables need about 20x the compressed input size.
SMALL_PARTITION_BYTES = 8 * 1024 * 1024

# Approximate ratio of shuffle size to Parquet size for the same rows.
_SHUFFLE_EXPANSION_FACTOR = 2
_MAX_PARALLEL_ACTIONS = 16
_SETTINGS_LOCK = threading.RLock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    A session on one machine may leave the setting out and gets a temporary folder, which goes when Python exits.
    A cluster may not.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and urlsplit(configured_dir).path.rstrip("/") + "/" not in (
        current_dir or ""
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        temp_dir = tempfile.mkdtemp(prefix="shelftrace-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` for reuse by downstream plans.

    Upstream shuffle files are no longer needed afterwards, so they are cleaned up immediately.
    """
    spark = rows.sparkSession
    get_checkpoint_dir(spark)
    # Spark reads this setting when a DataFrame is created, not when it is executed.
    with using_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        cleanup_enabled_df = rows.select("*")
    return cleanup_enabled_df.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows`, collecting the row count `n_rows` and any additional `metrics` in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return (
        materialize(
            rows.observe(observation, F.count("*").alias("n_rows"), *metric_cols)
        ),
        observation.get,
    )


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and count them in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows)
    return materialized_df, metrics["n_rows"]


@contextmanager
def staged(rows: DataFrame, reader: SparkSession | None = None) -> Iterator[DataFrame]:
    """Stage `rows` as a temporary Parquet table, so that reads benefit from predicate pushdown and column pruning.

    The table is read with the `reader` session, which defaults to `rows.sparkSession`.
    """
    spark = reader or rows.sparkSession
    staging_dir = scratch_folder(spark, "staged")
    try:
        rows.write.parquet(staging_dir)
        yield spark.read.schema(rows.schema).parquet(staging_dir)
    finally:
        filesystem, path = _resolve_hadoop_path(spark, staging_dir)
        filesystem.delete(path, True)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` as Spark would resolve it: an absolute path including the filesystem scheme."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def escape_glob(location: str) -> str:
    """Escape glob metacharacters in `location` so that Spark readers treat it as a literal path."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", location)


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def compute_num_tasks(
    spark: SparkSession, total_size: int, per_task: int = ROWS_PER_TASK
) -> int:
    """Return a task count that uses every core and splits `total_size` into chunks of at most `per_task`."""
    return max(spark.sparkContext.defaultParallelism, -(-total_size // per_task))


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(_MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings`. Spark configuration is session-wide, so a lock serializes concurrent callers."""
    with _SETTINGS_LOCK:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap partition discovery parallelism while opening a table. By default, Spark starts one task per directory."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return using_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def read_narrow_table(spark: SparkSession, schema: str, location: str) -> DataFrame:
    """A Parquet table of narrow rows, of which no task scans much over `SCAN_BYTES_PER_TASK`.

    A task sorts or aggregates all that it scans before the first shuffle, and Spark's usual 128 MB hold so many such
    rows that this takes gigabytes. A scan is divided by the settings of the session that opened it, so a large table
    is opened in a session of its own, which leaves the caller's settings alone.
    """
    n_tasks = -(-get_size_bytes(spark, location) // SCAN_BYTES_PER_TASK)
    conf_key = "spark.sql.files.minPartitionNum"
    if n_tasks <= int(
        spark.conf.get(conf_key, None) or spark.sparkContext.defaultParallelism
    ):
        return spark.read.schema(schema).parquet(location)
    return rebind_to_session(
        spark,
        _create_session_with_conf(spark, {conf_key: str(n_tasks)})
        .read.schema(schema)
        .parquet(location),
    )


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of the file or directory at `location`, or 0 if it does not exist."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return (
        filesystem.getContentSummary(path).getLength() if filesystem.exists(path) else 0
    )


def get_small_partition_session(spark: SparkSession, n_bytes: int) -> SparkSession:
    """Return a session that scans and shuffles `n_bytes` of Parquet in partitions of about `SMALL_PARTITION_BYTES`.

    Return `spark` itself if the input size per core is already within that limit.
    """
    n_scan_partitions = -(-n_bytes // SMALL_PARTITION_BYTES)
    if n_scan_partitions <= spark.sparkContext.defaultParallelism:
        return spark
    n_shuffle_partitions = max(
        _SHUFFLE_EXPANSION_FACTOR * n_scan_partitions,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": str(SMALL_PARTITION_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(SMALL_PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(n_shuffle_partitions),
    }
    return _create_session_with_conf(spark, settings)


def rebind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rebind a DataFrame from another session to `spark`."""
    # A union inherits the session of its left operand.
    return spark.createDataFrame([], rows.schema).limit(0).union(rows)


def _create_session_with_conf(
    spark: SparkSession, settings: dict[str, str]
) -> SparkSession:
    session = spark.newSession()
    for name, value in (
        spark.conf.getAll | settings
    ).items() - session.conf.getAll.items():
        if session.conf.isModifiable(name) or not name.startswith("spark."):
            session.conf.set(name, value)
    return session


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows, using Arrow so that the optimizer knows its size."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
