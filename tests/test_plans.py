"""Tests for the physical plan properties that scalability depends on."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelftrace.learning import risk
from shelftrace.operators import joins
from shelftrace.plans import (
    attribution,
    audits,
    estimates,
    inventory,
    service,
    shortfall,
    trends,
)
from shelftrace.runtime import materialize, get_checkpoint_dir, staged
from shelftrace.sources.warehouse import Warehouse
from tests.support.tables import to_arrow_table, to_multiset, date_at, order


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "plan",
    [
        shortfall.line_shortfall,
        shortfall.shortfall_and_excess,
        attribution.trace,
        attribution.shared_allocation,
        audits.stage_counts,
        audits.unmatched_despatch,
        audits.split_distortion,
        inventory.hidden_stock,
        service.backlog,
        service.late_recoveries,
        service.unusual_days,
        trends.daily_area_series,
        estimates.despatch_delays,
    ],
)
def test_plans_are_distributed_and_jvm_only(spread, datasets, plan_of, plan):
    plan_text = plan_of(plan(Warehouse.open(spread, datasets["sample"])))
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition|Broadcast",
        plan_text,
    )


@pytest.mark.parametrize(
    ("plan", "n_shuffles"), [(shortfall.material_shortfall, 4), (shortfall.items, 1)]
)
def test_plan_has_expected_shuffle_count(spark, datasets, plan_of, plan, n_shuffles):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    plan_text = plan_of(plan(Warehouse.open(session, datasets["sample"])), "simple")
    assert plan_text.count("Exchange hashpartitioning") == n_shuffles


def test_detail_row_numbering_avoids_extra_shuffle(spread, datasets, plan_of):
    warehouse = Warehouse.open(spread, datasets["sample"])
    plan_text = plan_of(
        attribution.detail(attribution.trace(warehouse), warehouse), "simple"
    )
    assert not re.search("Exchange (hash|range)|Window|Sort", plan_text)


def test_risk_features_avoid_sort_merge_join(spread, datasets, plan_of):
    warehouse = Warehouse.open(spread, datasets["story"])
    labelled_df = materialize(
        shortfall.items(warehouse).withColumn(
            "label", shortfall.is_short().cast("double")
        )
    )
    features_df = risk._with_features(labelled_df, warehouse, F.lit(True), 0.5)
    assert "SortMergeJoin" not in plan_of(features_df, "simple")
    assert features_df.count() == labelled_df.count() > 0


def test_scans_use_predicate_pushdown_and_column_pruning(spark, datasets, plan_of):
    warehouse = Warehouse.open(spark, datasets["sample"]).narrowed(
        lambda df: df.where("site = 'W01'")
    )
    plan_text = plan_of(attribution.trace(warehouse))
    assert (
        plan_text.count("EqualTo(site,W01)") == 3
        and "In(dlv_ty, [ZLFA,ZLFS])" in plan_text
    )
    assert not re.search("description|loaded_at|created_at|posted_at", plan_text)


def test_run_partitioned_tables_support_partition_pruning(spark, tmp_path, plan_of):
    lines = [
        order(1, "A", 1, site=site, on=day) for site in ("007", "008") for day in (0, 1)
    ]
    pq.write_to_dataset(
        to_arrow_table("demand_lines", lines),
        tmp_path / "demand_lines.parquet",
        ["report_date", "site"],
    )

    demand_df = Warehouse.open(spark, str(tmp_path), check=["demand_lines"]).only(
        ["007"], [date_at(1)]
    )["demand_lines"]
    assert to_multiset(demand_df.select("site", "report_date")) == to_multiset(
        [("007", date_at(1))]
    )
    assert re.search(r"PartitionFilters: .*site.*report_date", plan_of(demand_df))


def test_lookup_join_splits_skewed_key_against_unmaterialized_aggregate(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "20")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(60_000, numPartitions=6).select(
        F.expr("if(id % 2 = 0, 0, id)").alias("key"), F.xxhash64("id")
    )

    joined_df = joins.lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan_of(joined_df, "simple")


@pytest.mark.parametrize(("n_rows", "is_broadcast"), [(10, True), (11, False)])
def test_lookup_is_broadcast_only_within_row_limit(
    spread, plan_of, monkeypatch, n_rows, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    keys_df = spread.range(n_rows)
    df = spread.range(100)
    for joined_df in (
        df.join(joins.materialize_lookup(keys_df), "id"),
        joins.KeySet.of(keys_df, ["id"]).inside(df),
    ):
        assert ("Broadcast" in plan_of(joined_df)) == is_broadcast
        assert joined_df.count() == n_rows


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(urlsplit(get_checkpoint_dir(spark)).path)
    assert checkpoint_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    materialized_df = materialize(spark.range(3))
    assert any(checkpoint_dir.glob("rdd-*")) and materialized_df.count() == 3

    with staged(spark.range(3)) as staged_df:
        staged_file = Path(urlsplit(staged_df.inputFiles()[0]).path)
        assert staged_file.is_relative_to(checkpoint_dir) and staged_file.exists()
    assert not staged_file.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
