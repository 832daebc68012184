"""Plans for making shortfalls good: what to pick, for whom, from where and in which order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrace.functions.dates import parse_dotted_date
from shelftrace.functions.numbers import sum_quantity
from shelftrace.model import (
    ITEM_KEY,
    NEED_KEY,
    NO_STOCK,
    QUANTITY_TYPE,
    REPORT_KEY,
    RUN_KEY,
)
from shelftrace.operators.admission import admit_in_order
from shelftrace.operators.allocate import SUPPLIED
from shelftrace.operators.components import connected_components
from shelftrace.operators.joins import KeySet, lookup_join, union_all
from shelftrace.operators.queues import allocate_fifo, settle_balances
from shelftrace.operators.rationing import allocate_round_robin
from shelftrace.operators.running import with_running_totals
from shelftrace.plans.attribution import trace, with_area_rank
from shelftrace.plans.orders import is_reported
from shelftrace.plans.shortfall import is_short, material_shortfall, short_items
from shelftrace.plans.stock import get_mapped_stock, stock_position, usable_stock
from shelftrace.runtime import materialize
from shelftrace.sources.warehouse import Warehouse


def pick_list(warehouse: Warehouse) -> DataFrame:
    """The bins from which to fetch each area's undelivered units, oldest placement first."""
    area = [*NEED_KEY, "str_area"]
    wanted = (
        trace(
            warehouse,
            material_shortfall(warehouse).filter(is_short()),
            negative="clamp",
        )
        .filter((F.col("section") == SUPPLIED) & (F.col("net") > 0))
        .select(*area, "net")
    )
    # Most stock is not wanted, so it is dropped before its dates are read and its bins are summed.
    bins = (
        lookup_join(usable_stock(warehouse).filter(F.col("avail_st") > 0), wanted, area)
        .groupBy(*area, "net", "typ", "storage_bin")
        .agg(
            sum_quantity("avail_st").alias("holding"),
            F.min(parse_dotted_date(F.col("lst_plcmnt"))).alias("placed_on"),
        )
    )
    holding = F.col("holding")
    visited = with_running_totals(
        bins,
        area,
        [F.asc_nulls_last("placed_on"), "typ", "storage_bin"],
        reached=holding,
    )
    pick_qty = F.least(holding, F.col("net") - (F.col("reached") - holding)).cast(
        QUANTITY_TYPE
    )
    return visited.filter(pick_qty > 0).select(
        *NEED_KEY,
        "typ",
        "storage_bin",
        "str_area",
        "placed_on",
        pick_qty.alias("pick_qty")
    )


def delivery_areas(warehouse: Warehouse) -> DataFrame:
    """The areas that hold each short item's units; lower delivery numbers get the nearer areas."""
    served = allocate_fifo(
        _reported_short_items(warehouse),
        with_area_rank(_stock_on_hand(warehouse), warehouse),
        on=NEED_KEY,
        order=["delivery"],
        need="diff",
        supply="avail_st",
        bucket="str_area",
        priority=["area_rank"],
        remainder=NO_STOCK,
    )
    return served.select(*ITEM_KEY, "str_area", "dlv_ty", "ship_to", "units")


def fair_shares(warehouse: Warehouse) -> DataFrame:
    """Each waiting store's `claim` on a material, and what it is `allotted` when stock is shared evenly."""
    claims = (
        _reported_short_items(warehouse)
        .groupBy(*NEED_KEY, "ship_to")
        .agg(F.sum("diff").alias("claim"))
    )
    return allocate_round_robin(
        claims,
        _whole_unit_supply(warehouse),
        on=NEED_KEY,
        order=["ship_to"],
        claim="claim",
        supply="supply",
    )


def delivery_releases(warehouse: Warehouse) -> DataFrame:
    """Whether each short delivery can be completed from the morning's stock, lowest number first."""
    delivery = [*REPORT_KEY, "delivery"]
    lines = materialize(_reported_short_items(warehouse).drop("ship_to"))
    released = admit_in_order(
        lines,
        _whole_unit_supply(warehouse),
        queue=REPORT_KEY,
        request="delivery",
        resource="material",
        amount="diff",
        supply="supply",
    )
    return (
        union_all(lines, released.withColumn("released", F.lit(True)))
        .groupBy(*delivery)
        .agg(
            F.count("diff").alias("short_items"),
            F.sum("diff").alias("short_units"),
            (F.count("released") > 0).alias("released"),
        )
    )


def picking_waves(warehouse: Warehouse) -> DataFrame:
    """Group each run's short deliveries so that no material is missing from two groups."""
    short = materialize(short_items(warehouse).select(*ITEM_KEY, "diff"))

    # Linking each delivery to the first one short of the same material connects them all, in one edge each.
    first = short.groupBy(*RUN_KEY, "material").agg(
        F.min("delivery").alias("neighbour")
    )
    links = lookup_join(short, first, [*RUN_KEY, "material"]).select(
        *RUN_KEY, F.col("delivery").alias("node"), "neighbour"
    )
    linked = connected_components(links, RUN_KEY).withColumnRenamed("node", "delivery")

    deliveries = materialize(
        union_all(short, linked)
        .groupBy(*RUN_KEY, "delivery")
        .agg(
            F.sum("diff").alias("units"),
            F.coalesce(F.max("component"), "delivery").alias("component"),
        )
    )
    totals = deliveries.groupBy(*RUN_KEY, "component").agg(
        F.min("delivery").alias("wave_id"),
        F.count("*").alias("wave_deliveries"),
        F.sum("units").alias("wave_units"),
    )
    return lookup_join(deliveries, totals, [*RUN_KEY, "component"]).drop(
        "component", "units"
    )


def site_transfers(warehouse: Warehouse) -> DataFrame:
    """Transfers from sites with spare stock to sites that need more than they hold, per day and material.

    A site takes part only on days for which it has a snapshot, as its stock is unknown otherwise.
    """
    held = get_mapped_stock(warehouse).select(*RUN_KEY, "material", "avail_st")
    needed = material_shortfall(warehouse).filter(is_short()).drop("dlv_ty")
    spare = F.greatest(sum_quantity("avail_st"), F.lit(0)) - sum_quantity("diff")
    balances = (
        union_all(held, KeySet.of(warehouse["stock_bins"], RUN_KEY).inside(needed))
        .groupBy(*RUN_KEY, "material")
        .agg(spare.cast(QUANTITY_TYPE).alias("spare"))
    )
    transfers = settle_balances(
        balances, on=["material", "report_date"], party="site", balance="spare"
    )
    return transfers.select(
        "report_date",
        "material",
        F.col("giver").alias("from_site"),
        F.col("taker").alias("to_site"),
        "units",
    )


def _reported_short_items(warehouse: Warehouse) -> DataFrame:
    return (
        short_items(warehouse)
        .filter(is_reported())
        .select(*NEED_KEY, "delivery", "ship_to", "diff")
    )


def _stock_on_hand(warehouse: Warehouse) -> DataFrame:
    return stock_position(warehouse).filter(F.col("avail_st") > 0)


def _whole_unit_supply(warehouse: Warehouse) -> DataFrame:
    return (
        _stock_on_hand(warehouse)
        .groupBy(*NEED_KEY)
        .agg(F.sum("avail_st").cast("long").alias("supply"))
    )
