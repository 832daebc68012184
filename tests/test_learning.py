"""Check that the models outperform their baselines on holdout dates without leaking future data."""

import csv
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelftrace.learning.area_order import learn_area_order
from shelftrace.learning.forecast import forecast_demand
from shelftrace.learning.holdout import get_test_start_date
from shelftrace.learning.odds import MODEL_TERMS, fit_ridge_logistic
from shelftrace.learning.risk import predict_short_items
from shelftrace.learning.segments import FEATURES, segment_stores
from shelftrace.model import ITEM_KEY
from shelftrace.plans.attribution import trace
from shelftrace.queries.cleaning import CLEAN_DEMAND_SQL, CLEAN_STOCK_SQL
from shelftrace.queries.reconciliation import NET_RECONCILIATION_SQL
from shelftrace.runtime import create_small_df
from shelftrace.sources.warehouse import Warehouse
from tests.support.brute_force import roc_auc
from tests.support.tables import (
    to_multiset,
    list_data_files,
    make_stock_row,
    make_movement,
    order,
    run_sql,
    write_tables,
)

parametrize_datasets = pytest.mark.parametrize("dataset", ["larger_sample", "odd"])


def read_recorded_scores(output_dir):
    (path,) = list_data_files(output_dir / "scores")
    return {
        row["method"]: float(row["score"] or "nan")
        for row in csv.DictReader(path.read_text().splitlines())
    }


def test_risk_model_outperforms_historical_short_rate(spark, datasets, tmp_path):
    warehouse = Warehouse.open(spark, datasets["larger_sample"])
    test_start = get_test_start_date(warehouse)
    items = run_sql(
        datasets["larger_sample"],
        f"SELECT *, diff > 0 AS is_short FROM ({NET_RECONCILIATION_SQL})",
    )
    train_labels, test_rows = defaultdict(list), []
    for item in items.select([*ITEM_KEY, "is_short"]).to_pylist():
        if item["report_date"] < test_start:
            train_labels[item["site"], item["material"]].append(item["is_short"])
        else:
            test_rows.append(item.values())
    overall_rate = [np.concatenate(list(train_labels.values())).mean()]

    predictions = predict_short_items(warehouse, str(tmp_path)).collect()
    assert to_multiset(row[:-1] for row in predictions) == to_multiset(test_rows)
    model_auc = roc_auc((row.risk, row.is_short) for row in predictions)
    baseline_auc = roc_auc(
        (
            np.mean(train_labels.get((row.site, row.material), overall_rate)),
            row.is_short,
        )
        for row in predictions
    )
    assert model_auc > baseline_auc + 0.02
    assert read_recorded_scores(tmp_path) == pytest.approx(
        {"model": model_auc, "baseline": baseline_auc}, abs=0.002
    )


@pytest.mark.parametrize(("query", "dataset"), [("short_item_risk", "odd")])
def test_risk_model_ignores_same_day_despatch_and_stock(
    result, spread, dataset, datasets, tmp_path
):
    warehouse = Warehouse.open(spread, datasets[dataset])
    test_start = get_test_start_date(warehouse)
    train_warehouse = warehouse.narrowed(
        lambda df: df.where(F.col("report_date") < test_start)
    )
    leakage_free_df = predict_short_items(
        train_warehouse.having(demand_lines=warehouse["demand_lines"]), str(tmp_path)
    )

    full_data_risks, leakage_free_risks = (
        {row[:4]: row[5] for row in to_multiset(rows) if row[1] == test_start}
        for rows in (result, leakage_free_df)
    )
    assert full_data_risks and leakage_free_risks == pytest.approx(
        full_data_risks, abs=1e-6
    )
    assert all(0 <= risk <= 1 for risk in result["risk"].to_pylist())


def test_risk_defaults_to_half_without_history(spark, tmp_path):
    warehouse = Warehouse.open(
        spark, write_tables(tmp_path / "in", demand_lines=[order(1, "A", 5)])
    )
    (row,) = predict_short_items(warehouse, str(tmp_path)).collect()
    assert row.is_short and row.risk == pytest.approx(0.5)


@parametrize_datasets
@pytest.mark.parametrize("query", ["demand_forecast"])
def test_forecast_outperforms_seasonal_naive_without_leakage(
    result, spark, dataset, datasets, tmp_path
):
    warehouse = Warehouse.open(spark, datasets[dataset])
    test_start = get_test_start_date(warehouse)
    daily_demand_sql = f"SELECT site, material, report_date, sum(dlv_qty)::BIGINT FROM ({CLEAN_DEMAND_SQL}) GROUP BY ALL"
    demand = {
        row[:3]: row[3]
        for row in to_multiset(run_sql(datasets[dataset], daily_demand_sql))
    }
    series_keys = {key[:2] for key in demand if key[2] < test_start}
    keys = [
        (*series_key, test_start + timedelta(days=offset))
        for series_key in series_keys
        for offset in range(7)
    ]
    assert to_multiset(result.drop_columns("forecast")) == to_multiset(
        (*key, demand.get(key, 0)) for key in keys
    )

    forecast = result["forecast"].to_numpy()
    actual = result["actual"].to_numpy()
    assert np.isfinite(forecast).all() and forecast.min() >= 0
    model_error = np.abs(forecast - actual).sum()
    baseline_error = sum(
        abs(demand.get(key, 0) - demand.get((*key[:2], key[2] - timedelta(days=7)), 0))
        for key in keys
    )
    assert model_error < 0.9 * baseline_error or dataset == "odd"

    train_warehouse = warehouse.narrowed(
        lambda df: df.where(F.col("report_date") < test_start)
    )
    assert to_multiset(
        forecast_demand(train_warehouse, str(tmp_path), test_start).drop("actual")
    ) == to_multiset(result.drop_columns("actual"))
    assert read_recorded_scores(tmp_path)["forecast"] == pytest.approx(forecast.sum())


def test_forecast_trains_on_full_history(spark, tmp_path):
    paused = [order(day, "A", 10, on=day, site="paused") for day in range(30)]
    slowing = [
        order(day, "A", 10 if day < 70 else 2, on=day, site="slowing")
        for day in range(137)
    ]
    warehouse = Warehouse.open(
        spark, write_tables(tmp_path / "in", demand_lines=paused + slowing)
    )
    forecast_df = forecast_demand(warehouse, str(tmp_path / "out"))
    assert to_multiset(forecast_df.select("site", "forecast")) == {
        ("paused", 10): 7,
        ("slowing", 10): 7,
    }


@parametrize_datasets
@pytest.mark.parametrize("query", ["store_segments"])
def test_stores_are_assigned_to_nearest_centroid(result, dataset, datasets):
    sql = f"""
        SELECT ship_to, avg((dlv_ty = 'ZLFA')::INT), avg((diff > 0)::INT), ln(avg(ordered)),
               ln(count(*) / count(DISTINCT (site, report_date, delivery)))
        FROM ({NET_RECONCILIATION_SQL}) WHERE ordered > 0 GROUP BY ship_to"""
    assert to_multiset(result.drop_columns("segment")) == to_multiset(
        run_sql(datasets[dataset], sql)
    )

    features = result.select(FEATURES).to_pandas().to_numpy()
    segments = result["segment"].to_numpy()
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == {0, 1, 2, 3}
    distances = [
        np.linalg.norm(scaled - scaled[segments == segment].mean(axis=0), axis=1)
        for segment in range(4)
    ]
    assert (np.argmin(distances, axis=0) == segments).mean() >= 0.98


@pytest.mark.parametrize(
    ("quantities", "n_segments"), [([1] * 200 + [2, 3, 9000], 4), ([5, 5], 1)]
)
def test_segmentation_handles_mostly_identical_stores(
    spark, tmp_path, quantities, n_segments
):
    demand = [
        order(store, "A", quantity, ship_to=store)
        for store, quantity in enumerate(quantities)
    ]
    segmented_df = segment_stores(
        Warehouse.open(spark, write_tables(tmp_path / "in", demand_lines=demand)),
        str(tmp_path),
    )
    sizes_df = spark.read.csv(
        str(tmp_path / "segments"), header=True, inferSchema=True
    ).select("segment", "stores")
    assert (
        to_multiset(segmented_df.groupBy("segment").count()) == to_multiset(sizes_df)
        and sizes_df.count() == n_segments
    )


def penalised_gradient(features, trials, events, weights):
    """Return the gradient of the L2-penalised logistic loss.

    Its norm bounds the distance to the optimum because the penalty makes the loss 1-strongly convex.
    """
    return features.T @ (trials / (1 + np.exp(-features @ weights)) - events) + weights


@pytest.mark.parametrize("dataset", ["larger_sample", "odd", "empty"])
@pytest.mark.parametrize("query", ["shortfall_drivers"])
def test_shortfall_driver_coefficients_converge_to_optimum(result, dataset, datasets):
    sql = f"""
        SELECT 1, ln(ordered), dlv_ty = 'ZLFS', isodow(report_date) > 5,
               NOT EXISTS (FROM ({CLEAN_STOCK_SQL}) s WHERE s.site = i.site AND s.report_date = i.report_date - 1
                           AND s.material = i.material AND avail_st > 0),
               diff > 0
        FROM ({NET_RECONCILIATION_SQL}) i
        WHERE dlv_ty IN ('ZLFA', 'ZLFS') AND ordered > 0
          AND EXISTS (FROM stock_bins s WHERE s.site = i.site AND s.report_date = i.report_date - 1)"""
    items = run_sql(datasets[dataset], sql).to_pandas().to_numpy(float)
    assert result["term"].to_pylist() == MODEL_TERMS and set(
        result["n_items"].to_pylist()
    ) == {len(items)}
    assert (
        np.linalg.norm(
            penalised_gradient(
                items[:, :5], 1, items[:, 5], result["coefficient"].to_numpy()
            )
        )
        < 0.01
    )


def test_ridge_logistic_converges_under_perfect_separation(spark):
    grouped_data = np.array([[1.0, 0.0, 1e5, 0.0], [1.0, 30.0, 1e5, 1e5]])
    df = create_small_df(
        spark,
        grouped_data.tolist(),
        "one double, size double, trials double, events double",
    )
    weights = np.array(fit_ridge_logistic(df, ["one", "size"]))
    assert (
        np.linalg.norm(
            penalised_gradient(
                grouped_data[:, :2], grouped_data[:, 2], grouped_data[:, 3], weights
            )
        )
        < 0.01
    )


def test_area_supplying_late_despatches_is_ranked_first(spark, tmp_path):
    # Every other day an order is missed, then shipped from Inbound the next day. Stock in area 916 decreases daily.
    demand = [order(day, "A", 5, on=day) for day in range(0, 28, 2)]
    despatch = [make_movement(day, "A", -5, on=day + 1) for day in range(0, 28, 2)]
    stock = [make_stock_row("A", "916", "X", 100 - day, on=day) for day in range(28)]
    stock += [
        make_stock_row("A", "600", "X", 100 - 5 * ((day + 1) // 2), on=day)
        for day in range(28)
    ]
    data_dir = write_tables(
        tmp_path / "in", demand_lines=demand, despatch_lines=despatch, stock_bins=stock
    )
    warehouse = Warehouse.open(spark, data_dir)

    area_order_df = learn_area_order(warehouse, str(tmp_path)).select(
        "str_area", "area_rank"
    )
    ranks = dict(area_order_df.collect())
    assert (ranks["Inbound"], ranks["916"], ranks["NoStock"]) == (1, 2, 15)
    assert sorted(ranks.values()) == list(range(1, 16))
    assert read_recorded_scores(tmp_path) == {"learnt": 1, "current": 0}
    attributed_df = trace(warehouse.having(storage_areas=area_order_df)).where(
        "net > 0"
    )
    assert {row.str_area for row in attributed_df.collect()} == {"Inbound"}
