"""Check that per-task memory usage stays bounded as input tables grow."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelftrace.operators import reconcile
from shelftrace.plans import inventory, recovery, shortfall
from shelftrace.queries.catalog import get_all_queries
from shelftrace.runtime import SMALL_PARTITION_BYTES, materialize
from shelftrace.sources.warehouse import Warehouse
from tests.support.tables import (
    to_arrow_table,
    to_multiset,
    date_at,
    make_stock_row,
    make_movement,
    order,
    write_tables,
)

N_ROWS = 20_000


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    """Return a warehouse in which each feed is many times larger than the per-task scan size."""
    source = write_tables(tmp_path_factory.mktemp("large"))
    rows_by_feed = {
        "demand_lines": [order(number, "A", 5) for number in range(N_ROWS)],
        "despatch_lines": [make_movement(number, "A", -3) for number in range(N_ROWS)],
        "stock_bins": [
            make_stock_row("A", "MS", f"X{number}", 1) for number in range(N_ROWS)
        ],
    }
    for name, rows in rows_by_feed.items():
        pq.write_table(
            to_arrow_table(name, rows), f"{source}/{name}.parquet", row_group_size=100
        )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("shelftrace.runtime.SCAN_BYTES_PER_TASK", 50_000)
        session = spark.newSession()
        session.conf.set("spark.sql.files.openCostInBytes", "1")
        warehouse = Warehouse.open(session, source)
        return warehouse.having(**{name: warehouse[name] for name in rows_by_feed})


def max_rows_per_partition(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_recent_demand_is_exploded_by_day_after_final_aggregation(
    spark, tmp_path, capsys
):
    demand = [order(1, "A", 14), order(2, "A", 7, on=2), order(3, "A", 21, on=12)]
    stock = [
        make_stock_row("B", "MS", "X", 1, on=day) for day in (0, 1, 6, 7, 8, 9, 12)
    ] + [make_stock_row("A", "MS", "X", 6, on=6)]
    source = write_tables(tmp_path, demand_lines=demand, stock_bins=stock)
    cover_df = inventory.days_of_cover(Warehouse.open(spark, source))
    cover_df.explain()
    assert "Aggregate" not in capsys.readouterr().out.partition("Generate")[0]
    expected = {
        0: (0, 14, 14),
        1: (0, 0, 7),
        6: (6, 0, 3),
        7: (0, 0, 1),
        8: (0, 0, 1),
        12: (0, 21, 3),
    }
    actual_df = cover_df.filter("material = 'A'").select(
        "report_date", "on_hand", "owed", "daily_demand"
    )
    assert to_multiset(actual_df) == to_multiset(
        (date_at(day), *metrics) for day, metrics in expected.items()
    )


def test_reconciliation_reads_large_feeds_in_small_partitions(large):
    for feed in ("demand_lines", "despatch_lines"):
        assert (
            max_rows_per_partition(large[feed]) < N_ROWS / 4
            and large[feed].sparkSession is large.spark
        )
    assert large.spark.conf.get("spark.sql.files.minPartitionNum", None) is None
    assert to_multiset(
        shortfall.shortfall_and_excess(large).select("short_units", "over_units")
    ) == to_multiset([(2 * N_ROWS, 0)])


def test_delivery_release_reads_stock_in_small_partitions(large):
    assert max_rows_per_partition(large["stock_bins"]) < N_ROWS / 4
    released_df = (
        recovery.delivery_releases(large).filter("released").select("delivery")
    )
    assert to_multiset(released_df) == to_multiset(
        (number,) for number in range(N_ROWS // 2)
    )


@pytest.fixture
def run_with_one_partition(spark, tmp_path, monkeypatch):
    """Provide a query runner with one shuffle partition that returns the result and the first DataFrame `module` materialized."""
    n_items, rng = 2000, random.Random(1)
    # The random descriptions only pad the input beyond SMALL_PARTITION_BYTES per core.
    n_bytes = (
        spark.sparkContext.defaultParallelism * SMALL_PARTITION_BYTES // n_items + 1000
    )
    stock = [make_stock_row("A", "MS", f"X{number}", 1) for number in range(n_items)]
    descriptions = pa.array(rng.randbytes(n_bytes).hex() for _ in stock)
    source = write_tables(
        tmp_path,
        demand_lines=[order(number, "A", 5) for number in range(n_items)],
        despatch_lines=[
            make_movement(number, "A", quantity)
            for number in range(n_items)
            for quantity in (-7, 2, 2)
        ],
    )
    padded_stock = (
        to_arrow_table("stock_bins", stock)
        .drop_columns("description")
        .append_column("description", descriptions)
    )
    pq.write_table(padded_stock, f"{source}/stock_bins.parquet")
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    session.conf.set("watched", "true")

    def run_query(query_name, module):
        captured_dfs = []
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: captured_dfs.append(materialized_df := materialize(df))
            or materialized_df,
        )
        result_df = get_all_queries()[query_name](session, source)
        assert (
            result_df.sparkSession is session
            and session.conf.get("spark.sql.shuffle.partitions") == "1"
        )
        return result_df, next(
            df for df in captured_dfs if df.sparkSession.conf.get("watched", None)
        )

    return run_query


def test_reconciliation_stays_parallel_with_one_shuffle_partition(
    run_with_one_partition,
):
    result_df, mismatches_df = run_with_one_partition(
        "material_shortfall_all_types", reconcile
    )
    assert to_multiset(
        result_df.select("diff", "short_units", "over_units")
    ) == to_multiset([(10_000, 14_000, 4000)])
    assert max_rows_per_partition(mismatches_df) < 1000


def test_delivery_release_stays_parallel_with_one_shuffle_partition(
    run_with_one_partition,
):
    result_df, lines_df = run_with_one_partition("complete_delivery_release", recovery)
    assert to_multiset(
        result_df.select("delivery", "short_units", "released")
    ) == to_multiset((n, 2, n < 1000) for n in range(2000))
    assert max_rows_per_partition(lines_df) < 1000
