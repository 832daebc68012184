"""Reconciliation of ordered and despatched quantities: per line, per material and net per item."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrace.functions.conditions import first_matching_label
from shelftrace.model import ITEM_KEY, NEED_KEY, REPORTED_TYPES, RUN_KEY
from shelftrace.operators.reconcile import Reconciliation
from shelftrace.plans.orders import (
    DEMAND_FIELDS,
    is_reported,
    valid_demand,
    valid_movements,
)
from shelftrace.sources.warehouse import Warehouse

# Goods issues are booked as negative quantities. The delivery number comes first in the join key because
# it alone resolves most comparisons in a sort-merge join.
DESPATCH_RECONCILIATION = Reconciliation(
    on=["delivery", "material", *RUN_KEY],
    expected_qty="dlv_qty",
    actual_qty="quantity",
    sign=-1,
)

ORDER_VALUE_RECONCILIATION = Reconciliation(
    on=["o_orderkey"], expected_qty="expected", actual_qty="actual", sign=1
)

_LINE_COLUMNS = [*RUN_KEY, *DEMAND_FIELDS, "quantity", "diff"]


def line_shortfall(warehouse: Warehouse, *carried: str) -> DataFrame:
    """Return mismatches between each order line and each distinct movement of its item, passing through `carried` columns."""
    return DESPATCH_RECONCILIATION.compare(
        valid_demand(warehouse), valid_movements(warehouse)
    ).select(*_LINE_COLUMNS, "merge_tag", *carried)


def distinct_line_shortfall(warehouse: Warehouse) -> DataFrame:
    """Like `line_shortfall`, but deduplicate order lines and record the original row count as `copies`."""
    distinct_lines = (
        valid_demand(warehouse)
        .groupBy(*RUN_KEY, *DEMAND_FIELDS)
        .agg(F.count("*").alias("copies"))
    )
    return DESPATCH_RECONCILIATION.compare(distinct_lines, valid_movements(warehouse))


def line_outcomes(warehouse: Warehouse) -> DataFrame:
    """Like `line_shortfall`, but include exact matches and label each line with its `outcome`."""
    diff = F.col("diff")
    outcome = first_matching_label(
        missing=F.col("quantity").isNull(),
        short=diff > 0,
        over=diff < 0,
        otherwise="exact",
    )
    reconciled = DESPATCH_RECONCILIATION.compare(
        valid_demand(warehouse), valid_movements(warehouse), keep="all"
    )
    return reconciled.select(*_LINE_COLUMNS, outcome.alias("outcome"))


def material_shortfall(warehouse: Warehouse) -> DataFrame:
    """Sum `line_shortfall` per report and material (`NEED_KEY`), keeping zero and negative totals."""
    reported_demand = valid_demand(warehouse).filter(is_reported())
    return DESPATCH_RECONCILIATION.sum_differences(
        reported_demand, valid_movements(warehouse), NEED_KEY, dlv_ty=REPORTED_TYPES
    )


def shortfall_and_excess(warehouse: Warehouse) -> DataFrame:
    """Return the material shortfall for all delivery types, with separate under- and over-despatch totals."""
    return DESPATCH_RECONCILIATION.split_differences(
        valid_demand(warehouse), valid_movements(warehouse), NEED_KEY
    )


def items(warehouse: Warehouse) -> DataFrame:
    """Compare total `ordered` with total `shipped` per item, netting across split and duplicate rows."""
    demand = valid_demand(warehouse).select(*RUN_KEY, *DEMAND_FIELDS)
    return DESPATCH_RECONCILIATION.compare(
        demand, valid_movements(warehouse), match="net", keep="all"
    ).select(
        *ITEM_KEY,
        "dlv_ty",
        "ship_to",
        F.col("dlv_qty").alias("ordered"),
        (F.col("dlv_qty") - F.col("diff")).alias("shipped"),
        "diff",
    )


def is_short() -> Column:
    """Return a predicate matching items or material totals where less was shipped than ordered."""
    return F.col("diff") > 0


def short_items(warehouse: Warehouse) -> DataFrame:
    """Return the items that were not despatched in full on their report date."""
    return items(warehouse).filter(is_short())


def find_order_value_mismatches(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Find orders whose total price differs from the sum of their lines, to the cent.

    Amounts that are null, non-finite or at least one trillion in magnitude are treated as invalid and ignored.
    """
    expected = orders.select(
        "o_orderkey", F.col("o_totalprice").try_cast("decimal(14,2)").alias("expected")
    )
    actual = order_lines.select(
        F.col("l_orderkey").alias("o_orderkey"),
        F.col("l_extendedprice").try_cast("decimal(14,2)").alias("actual"),
    )
    mismatches = ORDER_VALUE_RECONCILIATION.compare(
        expected.dropna(), actual.dropna(), match="net"
    )
    amounts = (
        F.col(name).cast("decimal(18,2)") for name in ("expected", "actual", "diff")
    )
    return mismatches.select("o_orderkey", *amounts, "merge_tag")
