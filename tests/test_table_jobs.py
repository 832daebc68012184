"""Tests for reruns, restarts and merges in the batch jobs that read warehouse tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelftrace.jobs.backfill import Backfill
from shelftrace.jobs.late_merge import ShortfallTable, compare_versions
from shelftrace.jobs.position_history import PositionHistory
from shelftrace.jobs.table_report import publish_report
from shelftrace.model import REPORT_KEY, InputError
from shelftrace.queries.publishing import (
    REPORT_BACKFILL_RESUME_SQL,
    STOCK_POSITION_HISTORY_SQL,
)
from shelftrace.sinks.tables import PartitionedTable
from shelftrace.sources.warehouse import Warehouse
from tests.support.tables import (
    timestamp_at,
    to_multiset,
    list_data_files,
    date_at,
    make_stock_row,
    make_movement,
    order,
    run_sql,
    write_tables,
)


def inject_failure_after_write(monkeypatch, table_name):
    """Make a job fail just after its next write to the named table."""
    original_overwrite = PartitionedTable.overwrite

    def overwrite_then_fail(table, *args, **kwargs):
        original_overwrite(table, *args, **kwargs)
        if table.path.endswith(f"/{table_name}"):
            monkeypatch.undo()
            raise InterruptedError

    monkeypatch.setattr(PartitionedTable, "overwrite", overwrite_then_fail)
    return pytest.raises(InterruptedError)


def test_rerun_overwrites_only_selected_runs(spark, tmp_path):
    demand = [
        order(1, "A", 5),
        order(2, "A", 7, "ZLFS"),
        order(3, "A", 6, site="W2"),
        order(4, "A", 8, on=1),
    ]
    output_dir = str(tmp_path / "out")
    publish_report(
        spark, write_tables(tmp_path / "first", demand_lines=demand), output_dir
    )
    untouched_files = {
        path
        for path in list_data_files(output_dir)
        if f"report_date={date_at(0)}/site=W1" not in str(path)
    }

    despatch = [
        make_movement(1, "A", -5),
        make_movement(2, "A", -1),
        make_movement(3, "A", -6, site="W2"),
        make_movement(4, "A", -8, on=1),
    ]
    corrected_source = write_tables(
        tmp_path / "second", demand_lines=demand, despatch_lines=despatch
    )
    tables = publish_report(
        spark, corrected_source, output_dir, sites=["W1"], dates=[date_at(0)]
    )

    expected = to_multiset(
        [
            ("W1", date_at(0), "ZLFS", 6),
            ("W2", date_at(0), "ZLFA", 6),
            ("W1", date_at(1), "ZLFA", 8),
        ]
    )
    assert tables.keys() == {
        "line_shortfall",
        "material_shortfall",
        "detail",
        "summary",
    }
    for name, table in tables.items():
        assert (
            to_multiset(
                table.read().select(*REPORT_KEY, "net" if name == "summary" else "diff")
            )
            == expected
        )
    assert len(untouched_files) == 8 and untouched_files <= list_data_files(output_dir)


def test_rerun_clears_selected_run_with_no_remaining_demand(spark, tmp_path):
    initial_source = write_tables(
        tmp_path / "first", demand_lines=[order(1, "A", 7), order(2, "A", 6, site="W2")]
    )
    empty_source = write_tables(tmp_path / "second")
    selected_runs = {"sites": ["W1"], "dates": [date_at(0)]}
    for source, run_filter in ((initial_source, {}), (empty_source, selected_runs)):
        tables = publish_report(spark, source, str(tmp_path / "report"), **run_filter)
        shortfall_table = ShortfallTable(
            Warehouse.open(spark, source), str(tmp_path / "morning"), **run_filter
        )
        shortfall_table.publish_on_time()
    for table in (*tables.values(), shortfall_table.table):
        assert to_multiset(
            spark.read.parquet(table.path).select("site")
        ) == to_multiset([("W2",)])


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        (
            {"typ": ["MS"], "is_removed": [False]},
            "storage_types lacks the column str_area",
        ),
        (
            {"typ": [916], "str_area": ["916"], "is_removed": [False]},
            "typ of .* is bigint, not string",
        ),
    ],
)
def test_invalid_input_schema_raises_descriptive_error(
    spark, tmp_path, columns, message
):
    source = write_tables(tmp_path / "in")
    pq.write_table(pa.table(columns), f"{source}/storage_types.parquet")
    with pytest.raises(InputError, match=message):
        publish_report(spark, source, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_backfill_resumes_after_interruption(spark, tmp_path, monkeypatch):
    demand = [order(1, "A", 5 + day, on=day) for day in range(3)]
    source = write_tables(
        tmp_path / "in",
        demand_lines=demand,
        despatch_lines=[make_movement(1, "A", -7, on=2)],
    )
    stale_source = write_tables(
        tmp_path / "outdated", demand_lines=[*demand, order(2, "B", 1, on=1)]
    )
    output_dir = str(tmp_path / "out")
    job = Backfill(Warehouse.open(spark, source), output_dir)

    assert job.run(steps=3, stop_after=1) == 1
    first_step_files = list_data_files(output_dir)
    with inject_failure_after_write(monkeypatch, "detail"):
        Backfill(Warehouse.open(spark, stale_source), output_dir).run()
    assert job.table.read().count() == 4

    assert job.run() == 2
    assert to_multiset(job.published_totals()) == to_multiset(
        run_sql(source, REPORT_BACKFILL_RESUME_SQL)
    )
    final_files = list_data_files(output_dir)
    assert first_step_files < final_files
    assert job.run() == 0 and list_data_files(output_dir) == final_files


def test_late_row_merge_is_idempotent(spark, tmp_path):
    late_arrival = {"loaded_at": timestamp_at(1, 6)}
    source = write_tables(
        tmp_path / "in",
        demand_lines=[
            order(1, "copied", 5, loaded_at=timestamp_at(1, 5.999)),
            order(1, "reduced", 5),
            order(1, "new", 2, **late_arrival),
            order(1, "cleared", 3, site="W2"),
            order(1, "quiet", 4, site="W3"),
        ],
        despatch_lines=[
            make_movement(1, "copied", -1),
            make_movement(1, "copied", -1, **late_arrival),
            make_movement(1, "reduced", -2, **late_arrival),
            make_movement(1, "cleared", -3, site="W2", **late_arrival),
        ],
    )
    shortfall_table = ShortfallTable(
        Warehouse.open(spark, source), str(tmp_path / "out")
    )
    initial_df = shortfall_table.publish_on_time()
    untouched_files = {
        path for path in list_data_files(tmp_path / "out") if "site=W3" in str(path)
    }

    assert shortfall_table.merge_late_rows() == 2
    changes_df = compare_versions(initial_df, shortfall_table.table.read()).select(
        "material", "first_diff", "final_diff", "change_kind"
    )
    assert to_multiset(changes_df) == to_multiset(
        [
            ("copied", 4, 4, "unchanged"),
            ("reduced", 5, 3, "updated"),
            ("new", None, 2, "inserted"),
            ("cleared", 3, None, "deleted"),
            ("quiet", 4, 4, "unchanged"),
        ]
    )
    merged_files = list_data_files(tmp_path / "out")
    assert untouched_files and untouched_files < merged_files
    assert (
        shortfall_table.merge_late_rows() == 0
        and list_data_files(tmp_path / "out") == merged_files
    )


def test_incremental_snapshot_merges_match_full_history(spark, tmp_path, monkeypatch):
    quantities = {
        "steady": {0: 1, 1: 1, 3: 1},
        "changing": {0: 1, 1: 2, 3: 2},
        "returning": {0: 5, 3: 5},
    }
    stock = [
        make_stock_row(material, "MS", "X", units, on=day)
        for material, units_by_day in quantities.items()
        for day, units in units_by_day.items()
    ]
    stock += [
        make_stock_row("gone", "MS", "X", 1, site="W2"),
        make_stock_row(None, None, None, "", site="W2", on=3),
    ]
    source = write_tables(tmp_path / "in", stock_bins=stock)
    warehouse = Warehouse.open(spark, source)
    history = PositionHistory(spark, str(tmp_path / "out"))
    history.create(
        warehouse.narrowed(lambda df: df.filter(F.col("report_date") == date_at(0)))
    )

    for day, fail_after_table, n_sites in ((1, "closed", 1), (3, "open", 2)):
        rows_before = to_multiset(history.read())
        files_before = list_data_files(tmp_path / "out")
        with inject_failure_after_write(monkeypatch, fail_after_table):
            history.merge(warehouse, date_at(day))
        assert to_multiset(
            history.read()
        ) == rows_before and files_before < list_data_files(tmp_path / "out")
        assert history.merge(warehouse, date_at(day)) == n_sites

    assert to_multiset(history.read()) == to_multiset(
        run_sql(source, STOCK_POSITION_HISTORY_SQL)
    )
    final_files = list_data_files(tmp_path / "out")
    assert (
        history.merge(warehouse, date_at(3))
        == history.merge(warehouse, date_at(1))
        == 0
    )
    assert list_data_files(tmp_path / "out") == final_files
    with pytest.raises(InputError, match="already"):
        history.create(warehouse)
