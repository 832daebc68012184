"""Data quality audits for the report: dropped rows, distorted quantities and discrepancies between totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftrace.functions.conditions import all_not_null, first_matching_label
from shelftrace.functions.numbers import null_to_zero, sum_quantity
from shelftrace.functions.text import normal_form
from shelftrace.model import ITEM_KEY, NEED_KEY, REPORT_KEY, REPORTED_TYPES, RUN_KEY
from shelftrace.operators.allocate import LEFT_OVER, SUPPLIED
from shelftrace.operators.joins import lookup_join, materialize_lookup, union_all
from shelftrace.plans import orders, stock
from shelftrace.plans.attribution import trace
from shelftrace.plans.shortfall import DESPATCH_RECONCILIATION, material_shortfall
from shelftrace.runtime import materialize
from shelftrace.sources.warehouse import Warehouse


def stage_counts(warehouse: Warehouse, needs: DataFrame | None = None) -> DataFrame:
    """Return row counts per run after each read and cleaning stage, including zero counts.

    Pass a precomputed material shortfall as `needs` to avoid recomputing it.
    """
    has_stock = F.col("is_complete") & ~stock.is_empty_bin()
    is_usable = has_stock & ~F.col("is_removed")
    stock_with_rules = stock.with_bin_rules(
        stock.with_type_rules(stock.parse_stock(warehouse), warehouse), warehouse
    )
    needs = material_shortfall(warehouse) if needs is None else needs
    always_true = F.lit(True)
    stages = [
        (
            orders.demand_with_rejection_reason(warehouse),
            {"demand_read": always_true, "demand_kept": F.col("reason").isNull()},
        ),
        (warehouse["despatch_lines"], {"despatch_read": always_true}),
        (
            DESPATCH_RECONCILIATION.distinct_actuals(orders.valid_movements(warehouse)),
            {"despatch_distinct": always_true},
        ),
        (
            stock_with_rules,
            {
                "stock_read": always_true,
                "stock_nonzero": has_stock,
                "stock_unmapped": is_usable & F.col("str_area").isNull(),
            }
            | {
                f"stock_{dlv_ty.lower()}": is_usable & stock.is_bin_eligible(dlv_ty)
                for dlv_ty in REPORTED_TYPES
            },
        ),
        (
            needs,
            {
                f"shortfall_{dlv_ty.lower()}": F.col("dlv_ty") == dlv_ty
                for dlv_ty in REPORTED_TYPES
            },
        ),
    ]

    stage_names = [name for _, conditions in stages for name in conditions]
    flagged_dfs = (
        df.select(*RUN_KEY, *(cond.alias(name) for name, cond in conditions.items()))
        for df, conditions in stages
    )
    counts = (
        union_all(*flagged_dfs)
        .groupBy(*RUN_KEY)
        .agg(*(F.count_if(name).alias(name) for name in stage_names))
    )
    return counts.unpivot(RUN_KEY, stage_names, "stage", "n_rows")


def exclusion_impact(warehouse: Warehouse) -> DataFrame:
    """Return the demand filtered out for each excluded store and how many of its lines were still despatched."""
    exclusions = orders.excluded_stores(warehouse)
    excluded_demand = materialize_lookup(
        warehouse["demand_lines"]
        .filter(all_not_null(orders.DEMAND_FIELDS))
        .join(exclusions, exclusions.columns, "left_semi")
        .groupBy(*ITEM_KEY, "ship_to")
        .agg(F.count("*").alias("n_lines"), F.sum("dlv_qty").alias("ordered"))
    )
    goods_issues = (
        orders.valid_movements(warehouse)
        .filter(F.col("quantity") < 0)
        .join(excluded_demand, ITEM_KEY, "left_semi")
    )
    served_demand = (
        goods_issues.select(*ITEM_KEY).distinct().join(excluded_demand, ITEM_KEY)
    )
    return (
        union_all(
            exclusions,
            excluded_demand,
            served_demand.select("ship_to", F.col("n_lines").alias("served_lines")),
        )
        .groupBy("ship_to")
        .agg(
            *(
                null_to_zero(F.sum(name)).alias(name)
                for name in ("n_lines", "ordered", "served_lines")
            ),
            F.max(F.when(F.col("n_lines").isNotNull(), F.col("report_date"))).alias(
                "last_date"
            ),
        )
    )


def material_spellings(warehouse: Warehouse) -> DataFrame:
    """Find material codes with inconsistent spellings, which fail to match as join keys."""
    sources = {
        "demand_rows": "demand_lines",
        "despatch_rows": "despatch_lines",
        "stock_rows": "stock_bins",
    }
    source_dfs = (
        warehouse[table].select("material", F.lit(True).alias(name))
        for name, table in sources.items()
    )
    spellings = materialize(
        union_all(*source_dfs)
        .filter(F.col("material").isNotNull())
        .groupBy("material")
        .agg(*(F.count(name).alias(name) for name in sources))
        .withColumn("normal_form", normal_form(F.col("material")))
    )
    most_frequent_spelling = F.min(F.struct(-sum(map(F.col, sources)), "material"))[
        "material"
    ]
    inconsistent_codes = (
        spellings.groupBy("normal_form")
        .agg(
            most_frequent_spelling.alias("usual_spelling"),
            F.count("*").alias("n_spellings"),
        )
        .filter(F.col("n_spellings") > 1)
    )
    return lookup_join(spellings, inconsistent_codes, ["normal_form"]).select(
        "material", "normal_form", "usual_spelling", *sources
    )


def misspelling_impact(warehouse: Warehouse) -> DataFrame:
    """Compare each report's shortfall and `NoStock` totals before and after normalizing material codes."""
    normalized_warehouse = warehouse.narrowed(
        lambda df: df.withColumn("material", normal_form(F.col("material")))
    )
    net = F.col("net")
    nostock_qty = F.when(F.col("section") != SUPPLIED, net)
    total_columns = ("shortfall", "shortfall_respelt", "nostock", "nostock_respelt")
    return (
        union_all(
            trace(warehouse).select(
                *REPORT_KEY, net.alias("shortfall"), nostock_qty.alias("nostock")
            ),
            trace(normalized_warehouse).select(
                *REPORT_KEY,
                net.alias("shortfall_respelt"),
                nostock_qty.alias("nostock_respelt"),
            ),
        )
        .groupBy(*REPORT_KEY)
        .agg(*(sum_quantity(name).alias(name) for name in total_columns))
    )


def unmatched_despatch(warehouse: Warehouse) -> DataFrame:
    """Return goods movements that match no valid order line in the same run, with the likely `reason`."""
    demand_keys = (
        orders.demand_with_rejection_reason(warehouse)
        .filter(all_not_null(["delivery", "material"]))
        .select(*ITEM_KEY, F.col("reason").isNull().alias("is_kept"))
    )
    is_kept = F.col("is_kept")
    unmatched = (
        union_all(
            demand_keys, orders.valid_movements(warehouse).select(*ITEM_KEY, "quantity")
        )
        .groupBy(*ITEM_KEY)
        .agg(
            F.count("quantity").alias("n_rows"),
            (-F.sum("quantity")).alias("shipped"),
            F.bool_or(is_kept).alias("is_kept"),
        )
        .withColumn(
            "kept_on_any_day",
            F.bool_or(is_kept).over(Window.partitionBy("delivery", "material", "site")),
        )
        .filter((F.col("n_rows") > 0) & ~is_kept.eqNullSafe(True))
    )
    due_deliveries = (
        orders.valid_demand(warehouse)
        .select(*RUN_KEY, "delivery", F.lit(True).alias("is_due"))
        .distinct()
    )
    reason = first_matching_label(
        dropped_demand=is_kept.isNotNull(),
        other_day=F.col("kept_on_any_day"),
        other_material=F.col("is_due"),
        otherwise="unknown",
    )
    return lookup_join(
        unmatched, due_deliveries, [*RUN_KEY, "delivery"], "left"
    ).select(
        *RUN_KEY,
        F.col("delivery").alias("reference"),
        "material",
        "n_rows",
        "shipped",
        reason.alias("reason"),
    )


def split_distortion(warehouse: Warehouse) -> DataFrame:
    """Find items whose line-level shortfall differs from the net shortfall because of split or duplicate rows."""
    join_keys = list(DESPATCH_RECONCILIATION.on)
    quantity = F.col("quantity")
    ordered = F.col("ordered")
    grouped_demand = orders.valid_demand(warehouse).groupBy(*join_keys)
    grouped_despatch = (
        orders.distinct_despatch(warehouse)
        .withColumnRenamed("reference", "delivery")
        .groupBy(*join_keys)
    )
    totals = grouped_demand.agg(
        F.count("*").alias("demand_rows"), F.sum("dlv_qty").alias("ordered")
    ).join(
        grouped_despatch.agg(
            F.sum("copies").alias("despatch_rows"),
            F.sum(quantity * F.col("copies")).alias("moved"),
            F.count("*").alias("distinct_rows"),
            F.sum(quantity).alias("distinct_moved"),
        ),
        join_keys,
    )
    # The line-level join fans out: each of an item's order lines matches every distinct movement.
    reported_diff = ordered * F.col("distinct_rows") + F.col("distinct_moved") * F.col(
        "demand_rows"
    )
    net_diff = ordered + F.col("moved")
    return totals.filter(reported_diff != net_diff).select(
        *ITEM_KEY,
        reported_diff.alias("reported_diff"),
        net_diff.alias("net_diff"),
        (reported_diff - net_diff).alias("overstated"),
        "demand_rows",
        "despatch_rows",
    )


def nostock_reasons(warehouse: Warehouse) -> DataFrame:
    """Label each `NoStock` quantity with the reason it could not be found in the warehouse."""
    unallocated = trace(warehouse).filter(
        (F.col("section") != SUPPLIED) & (F.col("net") > 0)
    )
    snapshot_runs = materialize_lookup(
        stock.get_snapshot_runs(warehouse).withColumn("has_snapshot", F.lit(True))
    )
    unallocated = unallocated.join(snapshot_runs, RUN_KEY, "left")

    # A row that reaches the last condition has no stock position at its own site, so any match is at another site.
    for flag, stock_df, join_keys in (
        ("in_any_bin", stock.parse_stock(warehouse), [*RUN_KEY, "material"]),
        (
            "at_any_site",
            stock.stock_position(warehouse),
            ["report_date", "dlv_ty", "material"],
        ),
    ):
        in_stock_keys = (
            stock_df.filter(F.col("avail_st") > 0)
            .select(*join_keys)
            .distinct()
            .withColumn(flag, F.lit(True))
        )
        unallocated = lookup_join(unallocated, in_stock_keys, join_keys, "left")

    reason = first_matching_label(
        no_snapshot=F.col("has_snapshot").isNull(),
        too_little=F.col("section") == LEFT_OVER,
        filtered_out=F.col("in_any_bin"),
        other_site=F.col("at_any_site"),
        otherwise="none_anywhere",
    )
    return unallocated.select(*NEED_KEY, "net", reason.alias("reason"))


def report_balance(warehouse: Warehouse) -> DataFrame:
    """Reconcile each report's total across four stages and count the negative values that cause discrepancies."""
    shortfalls = materialize(material_shortfall(warehouse))
    net = F.col("net")
    area_totals = (
        trace(warehouse, shortfalls)
        .groupBy(*REPORT_KEY, "str_area")
        .agg(
            F.sum(net).alias("net"),
            F.sum(F.when(F.col("diff") != 0, net)).alias("in_detail"),
            F.count_if(F.col("avail_st") < 0).alias("negative_supplies"),
        )
    )
    return (
        union_all(shortfalls, area_totals)
        .groupBy(*REPORT_KEY)
        .agg(
            F.sum("diff").alias("shortfall"),
            sum_quantity(net).alias("allocated"),
            sum_quantity("in_detail").alias("in_detail"),
            sum_quantity(F.when(net > 0, net)).alias("in_summary"),
            F.count_if(F.col("diff") < 0).alias("negative_needs"),
            F.sum("negative_supplies").alias("negative_supplies"),
        )
    )
