"""Sketch-based approximate queries and models trained on historical data."""

from pyspark.sql import DataFrame, SparkSession

from shelftrace.learning import area_order, forecast, odds, risk, segments
from shelftrace.plans import estimates
from shelftrace.runtime import scratch_folder
from shelftrace.sinks.tables import write_new_table
from shelftrace.sources.warehouse import Warehouse


def approx_affected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-run sketches and use them to estimate weekly counts of affected stores, materials and deliveries."""
    sketches = estimates.build_affected_sketches(Warehouse.open(spark, data_dir))
    return estimates.estimate_weekly_affected(
        write_new_table(sketches, scratch_folder(spark, "sketches"))
    )


def approx_despatch_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and worst-case delays from order to first despatch, per site and delivery type."""
    return estimates.despatch_delays(Warehouse.open(spark, data_dir))


def approx_frequent_short_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent materials (heavy hitters) among each site's short items, with estimated counts."""
    return estimates.frequent_short_materials(Warehouse.open(spark, data_dir))


def short_item_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk that each item in the last week is not despatched in full, training on earlier weeks."""
    return risk.predict_short_items(
        Warehouse.open(spark, data_dir), scratch_folder(spark, "risk")
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last week's daily demand per site and material, training on earlier weeks."""
    return forecast.forecast_demand(
        Warehouse.open(spark, data_dir), scratch_folder(spark, "forecast")
    )


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four segments by ordering behaviour and service level."""
    return segments.segment_stores(
        Warehouse.open(spark, data_dir), scratch_folder(spark, "segments")
    )


def shortfall_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how order size, delivery type, weekends and lack of opening stock affect the odds of a shortfall."""
    return odds.fit_shortfall_model(Warehouse.open(spark, data_dir))


def learn_area_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn an improved area search order from where stock decreased when short items were despatched."""
    return area_order.learn_area_order(
        Warehouse.open(spark, data_dir), scratch_folder(spark, "area_order")
    )
