"""Check that queries over many small runs return every run's rows without per-file work on the driver.

All exports are synthetic test data.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelftrace.queries.catalog import get_all_queries
from shelftrace.sinks.run_folders import RUN_PARTITION_COLUMNS, MANY_RUNS_THRESHOLD
from shelftrace.sinks.tables import PartitionedTable
from tests.support.export_samples import make_export_bytes
from tests.support.tables import to_multiset, make_export_file, write_tables

SITES = ["", "a/b %41+é", *(f"{i:03}" for i in range(MANY_RUNS_THRESHOLD))]
LINES = {
    "Demand": [(1, "ZLFA", 100, "B", 10), (2, "ZLFS", 100, "007", 3)],
    "Despatch": [(1, "B", -4)],
    "Stock_LX03": [("B", 1, "MS", "X", 5, "01.03.2025")],
}

# Query name -> (columns to compare, expected rows for each site).
EXPECTED = {
    "depot_folder_report": (
        "dlv_ty output status n_rows units",
        [
            ("ZLFA", output, "written", n, 6)
            for output, n in {"shortfall": 1, "detail": 2, "summary": 2}.items()
        ]
        + [
            ("ZLFS", output, "written", 1, 3)
            for output in ("shortfall", "detail", "summary")
        ],
    ),
    "export_stage_files": (
        "stage n_rows",
        [
            ("demand_read", 2),
            ("despatch_read", 1),
            ("lines", 2),
            ("materials", 2),
            ("areas", 2),
            ("areas", 1),
        ]
        + [
            (stage, 1)
            for stage in ("stock_read", "stock_nonzero", "stock_usable", "needs_read")
        ]
        * 2,
    ),
    "load_and_publish": (
        "delivery quantity diff main_area",
        [(1, -4, 6, "Mezz"), (2, None, 3, "NoStock")],
    ),
    "compare_exports": ("dlv_ty material diff", [("ZLFA", "B", 6), ("ZLFS", "007", 3)]),
    "report_from_exports": (
        "dlv_ty label",
        [("ZLFA", "Mezz : 5"), ("ZLFA", "NoStock : 1"), ("ZLFS", "NoStock : 3")],
    ),
    "attribute_zlfs_exports": (
        "row_no material str_area avail_st net",
        [(0, "007", "NoStock", None, 3)],
    ),
    "attribute_zlfa_exports": (
        "row_no str_area avail_st net",
        [(0, "Mezz", 5, 5), (1, "NoStock", None, 1)],
    ),
    "read_stock_exports": ("material typ avail_st", [("B", "MS", 5)]),
    "read_despatch_exports": ("reference material quantity", LINES["Despatch"]),
    "stream_export_intake": (
        "folder n_rows units",
        [("Demand", 2, 13), ("Despatch", 1, -4), ("Stock_LX03", 1, 5)],
    ),
    "read_demand_exports": (
        "delivery dlv_ty ship_to material dlv_qty",
        LINES["Demand"],
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Run the queries concurrently in a session that forbids driver-side listing or commits of run-partitioned tables."""
    session = spark.newSession()
    site_folders = enumerate((site, folder) for site in SITES for folder in LINES)
    files = [
        make_export_file(
            file_id, folder, make_export_bytes(folder, LINES[folder]), site=site
        )
        for file_id, (site, folder) in site_folders
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("many"), export_files=files)

    def forbid_driver_io(method):
        def wrapper(table, *args):
            assert (
                table.spark is not session
                or table.partition_by[:2] != RUN_PARTITION_COLUMNS
            ), table.path
            return method(table, *args)

        return wrapper

    def run_query(name):
        return to_multiset(
            get_all_queries()[name](session, data_dir).select(
                "site", *EXPECTED[name][0].split()
            )
        )

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        for name in ("_writer", "_stored"):
            patch.setattr(
                PartitionedTable,
                name,
                forbid_driver_io(getattr(PartitionedTable, name)),
            )
        return {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_files_for_many_runs_are_processed_on_executors(outcomes, name):
    assert outcomes[name].result() == to_multiset(
        [(site, *row) for site in SITES for row in EXPECTED[name][1]]
    )
