"""Tests for the side-output files written by queries, read back without Spark."""

import inspect
import threading

import pyarrow.parquet as pq
import pytest

from shelftrace.queries import allocation, audits, cleaning, exports, reconciliation
from shelftrace.runtime import scratch_folder
from tests.support.tables import (
    BASE_DATE,
    to_multiset,
    list_data_files,
    make_movement,
    order,
    write_tables,
)


@pytest.fixture
def written_by(spark, datasets, tmp_path, monkeypatch):
    """Provide a helper that runs a query and returns its output directory. Queries on other threads are not redirected."""
    output_dir = tmp_path / "written"

    def redirect_scratch_folder(*args):
        return (
            str(output_dir)
            if threading.current_thread() is threading.main_thread()
            else scratch_folder(*args)
        )

    def run_query(query, source=datasets["story"]):
        monkeypatch.setattr(
            inspect.getmodule(query), "scratch_folder", redirect_scratch_folder
        )
        query(spark, source)
        return output_dir

    return run_query


def read_csv_lines(directory):
    """Return the header shared by all CSV files, followed by their data lines in file order."""
    files = [
        path.read_text(encoding="utf-8").splitlines()
        for path in sorted(list_data_files(directory))
    ]
    (header,) = {lines[0] for lines in files}
    return [header, *(line for lines in files for line in lines[1:])]


def test_line_shortfall_writes_combined_and_per_type_files(written_by, tmp_path):
    demand = [order(1, "007", 5), order(2, "A", 6, "ZLFS"), order(3, "A", 7, "ZOTH")]
    source = write_tables(
        tmp_path / "in",
        demand_lines=demand,
        despatch_lines=[make_movement(1, "007", -1)],
    )
    output_dir = written_by(reconciliation.line_shortfall, source)
    header = "site,report_date,delivery,dlv_ty,ship_to,material,dlv_qty,quantity,diff,merge_tag"
    assert sorted(read_csv_lines(output_dir / "all")) == [
        f"W1,{BASE_DATE},1,ZLFA,100,007,5,-1,4,both",
        f"W1,{BASE_DATE},2,ZLFS,100,A,6,,6,left_only",
        f"W1,{BASE_DATE},3,ZOTH,100,A,7,,7,left_only",
        header,
    ]
    assert {
        path.name: read_csv_lines(path)[1:]
        for path in (output_dir / "by_type").glob("dlv_ty=*")
    } == {
        "dlv_ty=ZLFA": [f"W1,{BASE_DATE},1,100,007,5,-1,4,both"],
        "dlv_ty=ZLFS": [f"W1,{BASE_DATE},2,100,A,6,,6,left_only"],
    }


def test_clean_demand_writes_valid_rows_and_rejected_rows_with_reasons(written_by):
    output_dir = written_by(cleaning.clean_demand)
    assert pq.read_table(output_dir / "kept").num_rows == 11
    rejected_rows = pq.read_table(
        output_dir / "set_aside", columns=["delivery", "reason"]
    )
    assert to_multiset(rejected_rows) == to_multiset(
        [(4, "excluded_store"), (8, "incomplete")]
    )


def test_export_run_check_reports_invalid_folders(written_by):
    header, *lines = read_csv_lines(written_by(exports.export_run_check))
    assert header == "site,report_date,folder,fault,missing_columns" and len(lines) == 9
    assert {
        f"W1,{BASE_DATE},Demand,unreadable,",
        f"W1,{BASE_DATE},Despatch,missing,",
    } < set(lines)


def test_stage_counts_writes_audit_table(written_by):
    assert pq.read_table(written_by(audits.stage_counts)).num_rows == 5 * 11


@pytest.mark.parametrize(
    ("query", "subfolder", "first_fields"),
    [
        (
            allocation.allocation_detail,
            f"site=W1/report_date={BASE_DATE}/dlv_ty=ZLFA",
            "material 07 B A A A",
        ),
        (
            allocation.area_totals,
            f"site=W1/report_date={BASE_DATE}/dlv_ty=ZLFS",
            "str_area OPD Mezz Inbound",
        ),
        (
            reconciliation.material_shortfall_all_types,
            f"site=W1/report_date={BASE_DATE}",
            "dlv_ty ZLFA ZLFA ZLFA ZLFS",
        ),
        (cleaning.clean_stock, ".", "site W1 W1 W1 W1 W1 W1 W1 W1 W1 W2 W2"),
        (cleaning.usable_stock, "dlv_ty=ZLFA", "site W1 W1 W1 W1 W1 W1 W1 W2 W2"),
    ],
)
def test_report_rows_are_written_in_expected_order(
    written_by, query, subfolder, first_fields
):
    assert [
        line.split(",")[0] for line in read_csv_lines(written_by(query) / subfolder)
    ] == first_fields.split()


def test_outlier_store_with_no_despatches_is_proposed_for_exclusion(
    written_by, tmp_path
):
    n_materials = {100: 10, 200: 10, 300: 10, 777: 10, 888: 9}
    demand = [
        order(store, f"M{n}", 1, ship_to=store)
        for store, count in n_materials.items()
        for n in range(count)
    ]
    despatch = [
        make_movement(store, f"M{n}", -1)
        for store in (100, 200, 300)
        for n in range(10)
    ]
    source = write_tables(tmp_path / "in", demand_lines=demand, despatch_lines=despatch)
    # For nine materials, one of the four other stores also has a shortfall, so the expected count is 9 / 4.
    (proposal_file,) = list_data_files(written_by(audits.exclusion_candidates, source))
    assert (
        proposal_file.read_text(encoding="utf-8")
        == "777,short of 10 of 10 items where 2.3 were expected\n"
    )
