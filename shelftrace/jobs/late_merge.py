"""Correct the published material shortfall for rows that arrive after the morning report."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrace.functions.conditions import first_matching_label
from shelftrace.functions.dates import timestamp_at_utc_hour
from shelftrace.model import NEED_KEY, RUN_KEY
from shelftrace.operators.joins import KeySet, union_all
from shelftrace.plans.shortfall import material_shortfall
from shelftrace.runtime import materialize
from shelftrace.sinks.tables import RUN_PARTITION_COLUMNS, ParquetTable
from shelftrace.sources.warehouse import Warehouse, build_run_filter

_SCHEMA = "site string, report_date date, dlv_ty string, material string, diff bigint"


class ShortfallTable:
    """The material shortfall table under `output`, partitioned by run.

    Args:
        sites, dates: the runs to process; defaults to all runs.
        cutoff_hour: the UTC hour, on the day after the report date, at which the report is generated.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        output: str,
        sites: Collection[str] | None = None,
        dates: Collection[date] | None = None,
        cutoff_hour: int = 6,
    ):
        self._warehouse = warehouse.only(sites, dates)
        self._chosen = build_run_filter(sites, dates)
        self._cutoff_hour = cutoff_hour
        self.table = ParquetTable(
            warehouse.spark,
            f"{output}/material_shortfall",
            _SCHEMA,
            RUN_PARTITION_COLUMNS,
        )

    def publish_on_time(self) -> DataFrame:
        """Publish the shortfall as of the morning cutoff and return a materialized copy of that version."""
        on_time_warehouse = self._warehouse.narrowed(
            lambda df: df.filter(~self._is_late())
        )
        initial_df = materialize(material_shortfall(on_time_warehouse))
        self.table.replace_where(initial_df, self._chosen)
        return initial_df

    def merge_late_rows(self) -> int:
        """Apply the inserts, updates and deletes caused by late rows and return the number of runs changed.

        A late row cannot simply be appended, as it may be a duplicate or change how other lines are matched.
        Runs with late rows are therefore recomputed and compared with the table, and only changed runs are
        overwritten. The merge is idempotent: repeating it with the same rows writes nothing.
        """
        feeds = (
            self._warehouse[name].select(*RUN_KEY, "loaded_at")
            for name in ("demand_lines", "despatch_lines")
        )
        late_runs = KeySet.of(union_all(*feeds).filter(self._is_late()), RUN_KEY)
        corrected_df = materialize(
            material_shortfall(self._warehouse.narrowed(late_runs.inside))
        )
        changes_df = compare_versions(
            late_runs.inside(self.table.read(late_runs.days)), corrected_df
        )
        changed_runs = KeySet.of(
            changes_df.filter(F.col("change_kind") != "unchanged"), RUN_KEY
        )
        if changed_runs.size:
            self.table.overwrite(
                changed_runs.inside(corrected_df), folders=changed_runs.keys
            )
        return changed_runs.size

    def _is_late(self) -> Column:
        return F.col("loaded_at") >= timestamp_at_utc_hour(
            "report_date", 24 + self._cutoff_hour
        )


def compare_versions(initial_df: DataFrame, final_df: DataFrame) -> DataFrame:
    """Compare two versions of the material shortfall, returning both `diff` values and the change kind per key."""
    before = F.col("first_diff")
    after = F.col("final_diff")
    change_kind = first_matching_label(
        inserted=before.isNull(),
        deleted=after.isNull(),
        updated=before != after,
        otherwise="unchanged",
    )
    return (
        union_all(
            initial_df.withColumnRenamed("diff", "first_diff"),
            final_df.withColumnRenamed("diff", "final_diff"),
        )
        .groupBy(*NEED_KEY)
        .agg(F.max(before).alias("first_diff"), F.max(after).alias("final_diff"))
        .withColumn("change_kind", change_kind)
    )
