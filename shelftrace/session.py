"""SparkSession builders and the default configuration that the jobs are tuned for."""

import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Writing many partition directories is slow regardless of data size, so small writes should still use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Prefer a shuffled hash join to a sort-merge join when every partition's runtime size is within this threshold.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The reports share most of their stages, so a larger codegen cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_VFORK_JVM_OPTION = "-Djdk.lang.Process.launchMechanism=VFORK"


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start or reuse a session. Master, sizing and `spark.checkpoint.dir` are left to the cluster."""
    spark = (
        SparkSession.builder.appName("shelftrace")
        .config(map=SETTINGS | dict(settings or {}))
        .getOrCreate()
    )
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        spark.conf.set("spark.sql.shuffle.partitions", sc.defaultParallelism)
    return spark


def local_session(
    cores: int = 8, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session in local mode."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.files.openCostInBytes": "512k",
        "spark.ui.showConsoleProgress": "false",
        # Without its native library, Hadoop spawns a process per file created. vfork is the fastest launch mechanism.
        "spark.driver.defaultJavaOptions": (
            _VFORK_JVM_OPTION if sys.platform == "linux" else ""
        ),
        # Skip the .crc checksum file for each report file, which halves the number of files created.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    return build_session(local_settings | dict(settings or {}))
