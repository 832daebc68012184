"""Maintain stock position history as a type 2 slowly changing dimension (SCD) instead of storing every snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrace.model import InputError
from shelftrace.operators.joins import KeySet, materialize_lookup, union_all
from shelftrace.plans.inventory import POSITION_KEY, position_versions
from shelftrace.plans.stock import stock_position
from shelftrace.runtime import run_in_parallel, materialize
from shelftrace.sinks.tables import ParquetTable, ProgressLog
from shelftrace.sources.warehouse import Warehouse

_SCHEMA = (
    "site string, dlv_ty string, material string, str_area string, "
    "valid_from date, valid_to date, avail_st decimal(18,3)"
)


class PositionHistory:
    """SCD type 2 history under `output`, with `open` versions stored per site and `closed` versions by end date.

    Regardless of history length, a merge reads only the open versions of the sites in the snapshot, and writes the new
    versions to separate partitions. These become visible once the snapshot date is committed to the `merged` log, and
    only then are the old partitions cleared. An interrupted merge therefore loses no data and completes when rerun.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._open = ParquetTable(
            spark, f"{output}/open", f"{_SCHEMA}, as_of date", ["as_of", "site"]
        )
        self._closed = ParquetTable(
            spark, f"{output}/closed", _SCHEMA, ["valid_to", "site"]
        )
        self._merged = ProgressLog(spark, f"{output}/merged", "site string, as_of date")

    def read(self) -> DataFrame:
        """Return all stored versions as of each site's last committed merge."""
        latest_commits = self._current()
        closed_df = (
            self._closed.read()
            .join(latest_commits.keys, "site")
            .filter(F.col("valid_to") <= F.col("as_of"))
        )
        return union_all(closed_df, self._open_versions(latest_commits)).drop("as_of")

    def create(self, warehouse: Warehouse) -> None:
        """Build the initial history from all warehouse snapshots in a single pass."""
        if self._current().size:
            raise InputError(
                "This history has been created already; merge newer snapshots into it"
            )
        versions = materialize(position_versions(warehouse))
        latest_dates = materialize_lookup(
            warehouse["stock_bins"]
            .groupBy("site")
            .agg(F.max("report_date").alias("as_of"))
        )
        self._store(versions.join(latest_dates, "site"), latest_dates)

    def merge(self, warehouse: Warehouse, snapshot_date: date) -> int:
        """Close versions that are changed in or missing from the `snapshot_date` snapshots, and open the new ones.

        Sites already merged up to `snapshot_date` or later are skipped. Returns the number of sites merged.
        """
        snapshot_bins = warehouse["stock_bins"].filter(
            F.col("report_date") == snapshot_date
        )
        latest_commits = self._current()
        up_to_date_sites = latest_commits.keys.filter(F.col("as_of") >= snapshot_date)
        sites = KeySet.of(
            snapshot_bins.select("site")
            .distinct()
            .join(up_to_date_sites, "site", "left_anti"),
            ["site"],
        )
        if not sites.size:
            return 0

        snapshot = stock_position(
            warehouse.having(stock_bins=sites.inside(snapshot_bins))
        )
        versions = materialize(
            union_all(sites.inside(self._open_versions(latest_commits)), snapshot)
            .groupBy(*POSITION_KEY, "avail_st")
            .agg(
                F.coalesce(F.max("valid_from"), F.lit(snapshot_date)).alias(
                    "valid_from"
                ),
                F.when(F.count("report_date") == 0, snapshot_date).alias("valid_to"),
                F.lit(snapshot_date).alias("as_of"),
            )
        )
        self._store(versions, sites.keys.withColumn("as_of", F.lit(snapshot_date)))
        self._open.overwrite(
            versions.limit(0), folders=sites.inside(latest_commits.keys)
        )
        return sites.size

    def _store(self, versions: DataFrame, commits: DataFrame) -> None:
        is_open = F.col("valid_to").isNull()
        run_in_parallel(
            self._spark,
            lambda: self._closed.overwrite(versions.filter(~is_open)),
            lambda: self._open.overwrite(versions.filter(is_open)),
        )
        self._merged.add(commits)

    def _current(self) -> KeySet:
        return KeySet.of(
            self._merged.read().groupBy("site").agg(F.max("as_of").alias("as_of")),
            ["site", "as_of"],
        )

    def _open_versions(self, latest_commits: KeySet) -> DataFrame:
        return latest_commits.inside(self._open.read(latest_commits.days))
