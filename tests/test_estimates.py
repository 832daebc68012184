"""Tests that sketch estimates match the exact results within their documented error bounds."""

from collections import defaultdict

import numpy as np
import pytest

from shelftrace.plans.estimates import (
    build_affected_sketches,
    frequent_short_materials,
    estimate_weekly_affected,
)
from shelftrace.queries.cleaning import CLEAN_DEMAND_SQL, MOVEMENTS_SQL
from shelftrace.queries.reconciliation import SHORT_ITEMS_SQL
from shelftrace.sources.warehouse import Warehouse
from tests.support.tables import to_multiset, order, run_sql, write_tables

parametrize_datasets = pytest.mark.parametrize("dataset", ["larger_sample", "odd"])


def check_affected(estimates, folder):
    statement = f"""
        SELECT site, date_trunc('week', report_date)::DATE, count(*), count(DISTINCT ship_to),
               count(DISTINCT material), count(DISTINCT delivery) FROM ({SHORT_ITEMS_SQL}) GROUP BY ALL"""
    for estimated, exact in zip(
        sorted(to_multiset(estimates)),
        sorted(to_multiset(run_sql(folder, statement))),
        strict=True,
    ):
        assert estimated[:3] == exact[:3]
        assert estimated[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def check_frequent(estimates, folder):
    statement = f"""
        SELECT site, material, count(*), (sum(count(*)) OVER (PARTITION BY site))::BIGINT
        FROM ({SHORT_ITEMS_SQL}) GROUP BY site, material"""
    estimates_by_key = {row[:2]: row[2:] for row in to_multiset(estimates)}
    for site, material, count, total in to_multiset(run_sql(folder, statement)):
        if (site, material) in estimates_by_key:
            assert estimates_by_key.pop((site, material)) == (
                pytest.approx(count, abs=0.001 * total),
                total,
            )
            assert count >= 0.001 * total
        else:
            assert count < 0.002 * total
    assert not estimates_by_key


@parametrize_datasets
@pytest.mark.parametrize(
    ("query", "check"),
    [
        ("approx_affected_counts", check_affected),
        ("approx_frequent_short_materials", check_frequent),
    ],
)
def test_counts_are_within_error_bounds(result, check, dataset, datasets):
    check(result, datasets[dataset])


def test_counts_are_within_error_bounds_beyond_sketch_capacity(spark, tmp_path):
    rare_lines = [
        order(delivery, f"rare{delivery}", 1, ship_to=delivery // 3, on=delivery % 9)
        for delivery in range(60_000)
    ]
    common_lines = [
        order(delivery, f"common{count}", 1)
        for count in range(40, 240, 5)
        for delivery in range(count)
    ]
    folder = write_tables(tmp_path, demand_lines=rare_lines + common_lines)
    warehouse = Warehouse.open(spark, folder)
    check_affected(estimate_weekly_affected(build_affected_sketches(warehouse)), folder)
    check_frequent(frequent_short_materials(warehouse), folder)


@parametrize_datasets
@pytest.mark.parametrize("query", ["approx_despatch_delays"])
def test_delay_quantiles_are_within_error_bounds(result, dataset, datasets):
    statement = f"""
        SELECT site, dlv_ty, (epoch_us(min(posted_at)) - epoch_us(min(created_at))) / 1e6 AS delay
        FROM demand_lines
        SEMI JOIN ({CLEAN_DEMAND_SQL}) USING (delivery, dlv_ty, ship_to, material, dlv_qty)
        JOIN ({MOVEMENTS_SQL}) USING (site, delivery, material)
        WHERE dlv_ty IN ('ZLFA', 'ZLFS') AND quantity < 0
        GROUP BY site, dlv_ty, delivery, material HAVING delay >= 0"""
    delays = defaultdict(list)
    for row in run_sql(datasets[dataset], statement).to_pylist():
        delays[row["site"], row["dlv_ty"]].append(row["delay"])

    assert result.num_rows == len(delays)
    for row in result.to_pylist():
        exact = np.array(delays[row["site"], row["dlv_ty"]])
        assert row["n_orders"] == len(exact)
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert (
                (exact < row[column]).mean() - 0.005
                <= quantile
                <= (exact <= row[column]).mean() + 0.005
            )
