"""Cluster stores by ordering behaviour and service level."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrace.model import RUN_KEY
from shelftrace.plans.shortfall import is_short, items
from shelftrace.runtime import materialize_with_metrics
from shelftrace.sinks.csv import write_new_csv
from shelftrace.sources.warehouse import Warehouse

FEATURES = ["zlfa_share", "short_share", "log_units", "log_items"]

_MAX_KMEANS_ATTEMPTS = 10


def build_store_features(warehouse: Warehouse) -> DataFrame:
    """Return each store's shares of ZLFA and short items, log units per item and log items per delivery."""
    deliveries = (
        items(warehouse)
        .filter(F.col("ordered") > 0)
        .groupBy(*RUN_KEY, "delivery", "ship_to")
        .agg(
            F.count("*").alias("n_items"),
            F.count_if(F.col("dlv_ty") == "ZLFA").alias("n_zlfa"),
            F.count_if(is_short()).alias("n_short"),
            F.sum("ordered").alias("units"),
        )
    )
    n_items = F.sum("n_items")
    return deliveries.groupBy("ship_to").agg(
        (F.sum("n_zlfa") / n_items).alias("zlfa_share"),
        (F.sum("n_short") / n_items).alias("short_share"),
        F.log(F.sum("units") / n_items).alias("log_units"),
        F.log(n_items / F.count("*")).alias("log_items"),
    )


def segment_stores(warehouse: Warehouse, output: str, n_segments: int = 4) -> DataFrame:
    """Return the output of `build_store_features` with a `segment` from k-means on the standardized features.

    Each segment's size and mean features are written to `<output>/segments`.
    """
    agg_funcs = {"mean": F.avg, "spread": F.stddev_pop, "low": F.min, "high": F.max}
    stores, stats = materialize_with_metrics(
        build_store_features(warehouse),
        **{
            f"{name}_{stat}": func(name)
            for name in FEATURES
            for stat, func in agg_funcs.items()
        },
    )
    non_constant_features = [
        name for name in FEATURES if stats[f"{name}_low"] != stats[f"{name}_high"]
    ]
    if non_constant_features:
        scaled = (
            (F.col(name) - stats[f"{name}_mean"]) / stats[f"{name}_spread"]
            for name in non_constant_features
        )
        clustered = _run_kmeans(
            stores.withColumn("features", array_to_vector(F.array(*scaled))), n_segments
        )
    else:
        clustered = stores.withColumn("segment", F.lit(0))
    segmented = clustered.select("ship_to", *FEATURES, "segment")

    profiles = segmented.groupBy("segment").agg(
        F.count("*").alias("stores"), *(F.avg(n).alias(n) for n in FEATURES)
    )
    write_new_csv(profiles, f"{output}/segments")
    return segmented


def _run_kmeans(points: DataFrame, n_segments: int) -> DataFrame:
    """Run k-means to convergence, retrying with a new seed if a cluster is empty but could be filled."""
    for seed in range(_MAX_KMEANS_ATTEMPTS):
        kmeans = KMeans(
            k=n_segments,
            seed=seed,
            initSteps=2 + seed,
            maxIter=200,
            tol=1e-3,
            predictionCol="segment",
        )
        model = kmeans.fit(points)
        n_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        if (
            n_non_empty == n_segments
            or n_non_empty == points.select(FEATURES).distinct().count()
        ):
            break
    return model.transform(points)
