"""Inventory health metrics: stock excluded by cleaning rules, stock ageing and balance reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftrace.functions.conditions import first_matching_label
from shelftrace.functions.dates import parse_dotted_date
from shelftrace.functions.numbers import null_to_zero, sum_quantity
from shelftrace.model import QUANTITY_TYPE, REPORT_KEY, RUN_KEY
from shelftrace.operators.joins import KeySet, materialize_lookup, union_all
from shelftrace.plans.orders import valid_demand, valid_movements
from shelftrace.plans.shortfall import short_items
from shelftrace.plans.stock import (
    get_valid_stock,
    is_empty_bin,
    get_mapped_stock,
    parse_stock,
    explode_by_delivery_type,
    get_snapshot_runs,
    stock_position,
    with_type_rules,
)
from shelftrace.sources.warehouse import Warehouse

# A position is the stock of a material in one area of a site that is available to one delivery type.
POSITION_KEY = ["site", "dlv_ty", "material", "str_area"]


def hidden_stock(warehouse: Warehouse) -> DataFrame:
    """Count the rows and units excluded from each report, attributed to the first matching cleaning rule."""
    stock = with_type_rules(parse_stock(warehouse).filter(~is_empty_bin()), warehouse)
    reason = first_matching_label(
        incomplete=~F.col("is_complete"),
        removed_type=F.col("is_removed"),
        excluded_bin=~F.col("bin_counts"),
        unmapped_type=F.col("str_area").isNull(),
        junk_quantity=F.col("avail_st").isNull(),
    )
    return (
        explode_by_delivery_type(stock, warehouse)
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .groupBy(*REPORT_KEY, "reason")
        .agg(F.count("*").alias("n_rows"), sum_quantity("avail_st").alias("units"))
    )


def unmapped_types(warehouse: Warehouse) -> DataFrame:
    """Find storage types in use at each site that have no area mapping, so their stock appears as `NoStock`."""
    known_types = warehouse["storage_types"].filter(
        F.col("is_removed") | F.col("str_area").isNotNull()
    )
    unmapped_stock = get_valid_stock(warehouse).join(known_types, "typ", "left_anti")

    # Grouping sets compute the per-day and per-material totals in a single pass.
    group_keys = ["site", "typ"]
    totals = unmapped_stock.groupingSets(
        [[*group_keys, "report_date"], [*group_keys, "material"]],
        *group_keys,
        "report_date",
        "material",
    ).agg(F.count("*").alias("n_rows"), sum_quantity("avail_st").alias("units"))
    return totals.groupBy(*group_keys).agg(
        F.sum(F.when(F.col("material").isNull(), F.col("n_rows"))).alias("n_rows"),
        F.count("material").alias("materials"),
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
        F.max_by("units", "report_date").alias("last_units"),
    )


def ageing(warehouse: Warehouse) -> DataFrame:
    """Group each area's stock into age bands by days from last placement to the morning of the snapshot."""
    age = F.col("age")
    age_bands = {
        f"{low}-{high}": age.between(low, high)
        for low, high in ((0, 2), (3, 7), (8, 30), (31, 180))
    }
    return (
        get_mapped_stock(warehouse)
        .filter(F.col("avail_st") > 0)
        .withColumn(
            "age", F.datediff("report_date", parse_dotted_date(F.col("lst_plcmnt"))) + 1
        )
        .withColumn(
            "age_band",
            first_matching_label(
                **age_bands, **{"181+": age > 180}, otherwise="unknown"
            ),
        )
        .groupBy(*RUN_KEY, "str_area", "age_band")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("material").alias("materials"),
            sum_quantity("avail_st").alias("units"),
        )
    )


def movement_balance(warehouse: Warehouse) -> DataFrame:
    """Reconcile opening stock, closing stock and despatches per material, for runs with both snapshots.

    A positive `unexplained` value implies receipts, and a negative value implies a loss.
    """
    previous_date = F.lag("report_date").over(
        Window.partitionBy("site").orderBy("report_date")
    )
    eligible_runs = (
        get_snapshot_runs(warehouse)
        .withColumn("gap", F.datediff("report_date", previous_date))
        .filter(F.col("gap") == 1)
    )

    # Each snapshot is the closing stock for its own date and the opening stock for the next day.
    days_later = F.col("days_later")
    stock_entries = (
        get_valid_stock(warehouse)
        .select(
            *RUN_KEY,
            "material",
            "avail_st",
            F.explode(F.lit([0, 1])).alias("days_later"),
        )
        .withColumn("report_date", F.date_add("report_date", days_later))
    )
    entries = union_all(
        stock_entries,
        valid_movements(warehouse).select(*RUN_KEY, "material", "quantity"),
    )
    return (
        KeySet.of(eligible_runs, RUN_KEY)
        .inside(entries)
        .groupBy(*RUN_KEY, "material")
        .agg(
            sum_quantity(F.when(days_later == 1, F.col("avail_st"))).alias("opening"),
            sum_quantity(F.when(days_later == 0, F.col("avail_st"))).alias("closing"),
            null_to_zero(-F.sum("quantity")).alias("shipped"),
        )
        .withColumn(
            "unexplained",
            (F.col("closing") - F.col("opening") + F.col("shipped")).cast(
                QUANTITY_TYPE
            ),
        )
    )


def position_versions(warehouse: Warehouse) -> DataFrame:
    """Build an SCD Type 2 history of positions, merging a site's consecutive snapshots with the same quantity.

    `valid_to` is the first snapshot date on which the version no longer applies, or null for the current version.
    """
    site_window = Window.partitionBy("site").orderBy("report_date")
    snapshot_calendar = materialize_lookup(
        get_snapshot_runs(warehouse).withColumns(
            {
                "snapshot_no": F.row_number().over(site_window),
                "next_date": F.lead("report_date").over(site_window),
            }
        )
    )
    version_window = Window.partitionBy(
        "material", "site", "dlv_ty", "str_area", "avail_st"
    ).orderBy("report_date")
    return (
        stock_position(warehouse)
        .join(snapshot_calendar, RUN_KEY)
        .withColumn(
            "stretch", F.col("snapshot_no") - F.row_number().over(version_window)
        )
        .groupBy(*POSITION_KEY, "avail_st", "stretch")
        .agg(
            F.min("report_date").alias("valid_from"),
            F.max_by("next_date", "report_date").alias("valid_to"),
        )
        .select(*POSITION_KEY, "valid_from", "valid_to", "avail_st")
    )


def days_of_cover(warehouse: Warehouse, lookback_days: int = 7) -> DataFrame:
    """Compute days of cover per material: stock net of shortfalls, divided by mean daily demand over `lookback_days`.

    Only runs with a snapshot are included. Days before a site's first order line are excluded from the mean.
    """
    group_keys = [*RUN_KEY, "material"]
    first_order_dates = (
        warehouse["demand_lines"]
        .groupBy("site")
        .agg(F.min("report_date").alias("first_day"))
    )
    n_days = F.least(F.datediff("report_date", "first_day") + 1, F.lit(lookback_days))
    snapshot_runs = materialize_lookup(
        get_snapshot_runs(warehouse)
        .join(first_order_dates, "site", "left")
        .select(*RUN_KEY, n_days.alias("n_days"))
    )

    entries = union_all(
        get_mapped_stock(warehouse).select(
            *group_keys, null_to_zero("avail_st").alias("avail_st")
        ),
        short_items(warehouse).select(*group_keys, "diff"),
        valid_demand(warehouse).select(*group_keys, "dlv_qty"),
    )
    daily_totals = entries.groupBy(*group_keys).agg(
        sum_quantity("avail_st").alias("on_hand"),
        F.sum("diff").alias("owed"),
        F.sum("dlv_qty").alias("ordered"),
    )
    totals = _with_recent_demand(daily_totals, lookback_days)
    daily_demand = null_to_zero(F.try_divide("recent", "n_days"))
    free_stock = F.greatest(F.col("on_hand") - F.col("owed"), F.lit(0)).cast("double")
    return totals.join(snapshot_runs, RUN_KEY).select(
        *group_keys,
        "on_hand",
        "owed",
        daily_demand.alias("daily_demand"),
        F.when(daily_demand > 0, free_stock / daily_demand).alias("cover_days"),
    )


def _with_recent_demand(daily_totals: DataFrame, lookback_days: int) -> DataFrame:
    """Add each material's rolling demand as `recent`, filling in missing dates that have demand in their window.

    Each row also computes the sums for the gap up to the material's next row, so rows are only exploded after the shuffle.
    """
    epoch_day = F.unix_date("report_date")
    day_offset = F.col("later")
    material_window = Window.partitionBy("material", "site").orderBy(epoch_day)
    rolling_sums = (
        F.sum("ordered").over(
            material_window.rangeBetween(offset + 1 - lookback_days, 0)
        )
        for offset in range(lookback_days)
    )
    gap_days = F.least(
        F.lead(epoch_day).over(material_window) - epoch_day, F.lit(lookback_days)
    )
    return (
        daily_totals.withColumn("ahead", F.slice(F.array(*rolling_sums), 1, gap_days))
        .select("*", F.posexplode("ahead").alias("later", "recent"))
        .filter((day_offset == 0) | F.col("recent").isNotNull())
        .withColumn("report_date", F.date_add("report_date", day_offset))
        .withColumns(
            {
                name: null_to_zero(F.when(day_offset == 0, F.col(name)))
                for name in ("on_hand", "owed")
            }
        )
    )
