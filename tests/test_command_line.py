"""End-to-end tests of the CLI commands on synthetic drop folders."""

import csv
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelftrace.cli import main
from shelftrace.queries.catalog import get_all_queries, get_query_description
from shelftrace.sinks.csv import CsvTable
from shelftrace.sinks.tables import PartitionedTable
from shelftrace.sources.warehouse import FEEDS
from tests.support.export_samples import make_export_bytes
from tests.support.tables import (
    BASE_DATE,
    timestamp_at,
    to_multiset,
    list_data_files,
    date_at,
    make_stock_row,
    make_movement,
    order,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")


def drop(root, site, relative_path, content):
    path = root / site / str(BASE_DATE) / "Data" / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


@pytest.fixture
def drops(tmp_path):
    """Create two valid runs (one with an exclusion list), a run with two faults and a run with no files."""
    root = tmp_path / "in"
    demand = [
        (1, "ZLFA", 100, "B", 10),
        (1, "ZLFA", 100, "007", 3),
        (2, "ZLFS", 900, "B", 99),
    ]
    for site in ("listed", "unlisted", "faulty"):
        drop(root, site, "Demand/export.txt", make_export_bytes("Demand", demand))
        drop(
            root,
            site,
            "Despatch/export.txt",
            make_export_bytes("Despatch", [(1, "B", -4)]),
        )
        drop(
            root,
            site,
            "Stock_LX03/export.txt",
            make_export_bytes("Stock_LX03", [("B", 1, "MS", "X", 5, "01.03.2025")]),
        )
    drop(root, "listed", "exclusions.csv", b"\n900,opens in spring\n")
    drop(root, "faulty", "Demand/.empty", b"")
    drop(
        root,
        "faulty",
        "Despatch/export.txt",
        make_export_bytes("Despatch", [], header=["Reference", "Material", "Qty"]),
    )
    (root / "vacant" / str(BASE_DATE)).mkdir(parents=True)
    (root / "listed" / "04.03.2025").mkdir()
    return root


def read_report_lines(output_dir, table, site, dlv_ty):
    (path,) = list_data_files(
        output_dir
        / table
        / f"report_date={BASE_DATE}"
        / f"site={site}"
        / f"dlv_ty={dlv_ty}"
    )
    return path.read_text(encoding="utf-8").splitlines()


def read_sorted_csv_rows(folder):
    return sorted(
        tuple(row)
        for path in list_data_files(folder)
        for row in csv.reader(path.read_text().splitlines()[1:])
    )


EXPECTED_DETAIL = [
    "Row,Material,Diff,Str_Area,Avail_st,_merge,Net",
    "0,007,3.000,NoStock,,left_only,3.000",
    "1,B,6.000,Mezz,5.000,both,5.000",
    "2,B,1.000,NoStock,,left_only,1.000",
]
EXPECTED_SUMMARY = [
    "Str_Area,Area_Rank,Net,Pct,Pct_Text,Label",
    "Mezz,5,5.000,55.6,55.6%,Mezz : 5",
    "NoStock,15,4.000,44.4,44.4%,NoStock : 4",
]
EXPECTED_ZLFA_LINES = [
    "Delivery,DlvTy,Ship_to,Material,Dlv_qty,Quantity,Diff,_merge",
    "1,ZLFA,100,007,3,,3,left_only",
    "1,ZLFA,100,B,10,-4,6,both",
]
EXPECTED_STAGE_FILES = {
    "lines": [*EXPECTED_ZLFA_LINES, "2,ZLFS,900,B,99,,99,left_only"],
    "lines_by_type": EXPECTED_ZLFA_LINES,
    "materials": ["DlvTy,Material,Diff", "ZLFA,007,3", "ZLFA,B,6", "ZLFS,B,99"],
    "stock_nonzero": [
        "Material,SLoc,Typ,StorageBin,Avail_st,Lst_plcmnt",
        "B,1,MS,X,5.000,01.03.2025",
    ],
    "stock_usable": [
        "Material,Typ,StorageBin,Str_Area,Avail_st,Lst_plcmnt",
        "B,MS,X,Mezz,5.000,01.03.2025",
    ],
    "areas": ["Str_Area,Area_Rank,Net", "Mezz,5,5.000", "NoStock,15,4.000"],
}


def test_report_end_to_end_with_reruns(drops, tmp_path, capsys, monkeypatch):
    output_dir = tmp_path / "out"
    command = ["report", str(drops), str(output_dir)]
    assert main(command) == 0
    stderr = capsys.readouterr().err
    assert "5 faults" in stderr and "listed/04.03.2025" in stderr
    assert read_sorted_csv_rows(output_dir / "misnamed" / "site=listed") == [
        ("04.03.2025", "not_a_date")
    ]
    assert read_report_lines(output_dir, "shortfall", "listed", "ZLFA") == [
        "DlvTy,Material,Diff",
        "ZLFA,007,3",
        "ZLFA,B,6",
    ]
    assert read_report_lines(output_dir, "shortfall", "unlisted", "ZLFS") == [
        "DlvTy,Material,Diff",
        "ZLFS,B,99",
    ]
    assert read_report_lines(output_dir, "detail", "listed", "ZLFA") == EXPECTED_DETAIL
    assert (
        read_report_lines(output_dir, "detail", "listed", "ZLFS") == EXPECTED_DETAIL[:1]
    )
    assert (
        read_report_lines(output_dir, "summary", "listed", "ZLFA") == EXPECTED_SUMMARY
    )
    assert read_sorted_csv_rows(output_dir / "ready") == [("listed",), ("unlisted",)]
    assert {("listed", "demand_read", "3"), ("listed", "demand_kept", "2")} < set(
        read_sorted_csv_rows(output_dir / "counts")
    )
    assert read_sorted_csv_rows(output_dir / "refused")[:3] == [
        ("faulty", "Demand", "several", ""),
        ("faulty", "Despatch", "missing_column", "Quantity"),
        ("vacant", "Demand", "missing", ""),
    ]

    def fail_on_summary_write(table, *args):
        if table.path == str(output_dir / "summary"):
            raise InterruptedError
        PartitionedTable.replace(table, *args)

    drop(
        drops,
        "listed",
        "Despatch/export.txt",
        make_export_bytes("Despatch", [(1, "B", -10), (1, "007", -3)]),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CsvTable, "replace", fail_on_summary_write)
        main([*command, "--site", "listed"])
    assert read_sorted_csv_rows(output_dir / "ready") == [("unlisted",)]

    drop(drops, "unlisted", "Stock_LX03/export.txt", b"")
    (drops / "listed" / "04.03.2025").rmdir()
    assert main([*command, "--date", str(BASE_DATE)]) == 0
    assert read_sorted_csv_rows(output_dir / "misnamed") == []
    assert read_sorted_csv_rows(output_dir / "ready") == [("listed",)]
    for site in ("listed", "unlisted"):
        assert (
            read_report_lines(output_dir, "detail", site, "ZLFA") == EXPECTED_DETAIL[:1]
        )


def test_compare_then_attribute(drops, tmp_path, capsys):
    output_dir = tmp_path / "out"
    path_args = [str(drops), str(output_dir)]
    assert main(["attribute", *path_args, "--type", "ZLFA"]) == 1
    assert "run the compare step first" in capsys.readouterr().err

    assert main(["compare", *path_args, "--stages"]) == 0
    assert main(["attribute", *path_args, "--type", "ZLFA", "--stages"]) == 0
    files_before = list_data_files(output_dir) - list_data_files(
        output_dir / "misnamed"
    )
    rules_dir = write_tables(tmp_path / "rules", bin_exclusions=[("ZLFS", "X")])
    assert main(["attribute", *path_args, "--type", "ZLFS", "--rules", rules_dir]) == 0

    assert (
        read_report_lines(output_dir, "detail", "unlisted", "ZLFA") == EXPECTED_DETAIL
    )
    assert (
        read_report_lines(output_dir, "summary", "unlisted", "ZLFA") == EXPECTED_SUMMARY
    )
    assert read_report_lines(output_dir, "detail", "unlisted", "ZLFS")[1:] == [
        "0,B,99.000,NoStock,,left_only,99.000"
    ]
    assert ("faulty", "shortfall", "missing", "") in read_sorted_csv_rows(
        output_dir / "refused" / "attribute_ZLFA"
    )
    assert files_before < list_data_files(output_dir)

    def read_stage_counts(step):
        return {
            stage: int(n_rows)
            for site, stage, n_rows in read_sorted_csv_rows(
                output_dir / "counts" / step
            )
            if site == "listed"
        }

    assert read_stage_counts("compare") == {
        "demand_read": 3,
        "despatch_read": 1,
        "lines": 2,
        "materials": 2,
    }
    stock_counts = {"stock_read": 1, "stock_nonzero": 1}
    assert read_stage_counts("attribute_ZLFA") == stock_counts | {
        "stock_usable": 1,
        "needs_read": 2,
        "areas": 2,
    }
    assert read_stage_counts("attribute_ZLFS") == stock_counts | {
        "stock_usable": 0,
        "needs_read": 0,
        "areas": 0,
    }
    for stage, expected in EXPECTED_STAGE_FILES.items():
        path = min(
            list_data_files(
                output_dir
                / "stages"
                / stage
                / f"report_date={BASE_DATE}"
                / "site=unlisted"
            )
        )
        assert path.read_text(encoding="utf-8").splitlines() == expected


def test_depot_processes_single_folder_and_folder_list(drops, tmp_path, capsys):
    depot_dir = drops / "listed" / str(BASE_DATE)
    assert main(["depot", str(depot_dir), "--site", "W1", "--date", "2025-01-02"]) == 0
    assert (
        "W1,2025-01-02,ZLFA,detail,written,,3,9.000"
        in capsys.readouterr().out.splitlines()
    )

    def read_output(name):
        return (
            (depot_dir / "Output" / f"{name}.csv")
            .read_text(encoding="utf-8")
            .splitlines()
        )

    assert [
        read_output(name) for name in ("detail_ZLFA", "detail_ZLFS", "summary_ZLFA")
    ] == [EXPECTED_DETAIL, EXPECTED_DETAIL[:1], EXPECTED_SUMMARY]

    drop(drops, "listed", "Stock_LX03/export.txt", b"")
    (drops / "unlisted" / str(BASE_DATE) / "Output").write_text("a file in the way")
    lines = [
        f"{depot_dir},W1,{BASE_DATE}",
        f"unlisted/{BASE_DATE},W2,{BASE_DATE}",
        f"absent,W3,{BASE_DATE}",
    ]
    (drops / "depots.csv").write_text("\n".join(["folder,site,report_date", *lines]))
    assert main(["depot", "--list", str(drops / "depots.csv")]) == 0
    assert {
        f"W1,{BASE_DATE},ZLFA,shortfall,written,,2,9.000",
        f"W1,{BASE_DATE},ZLFA,detail,unreadable,Stock_LX03,,",
        f"W2,{BASE_DATE},ZLFA,detail,unwritable,,,",
        f"W3,{BASE_DATE},ZLFA,shortfall,missing,Demand,,",
    } < set(capsys.readouterr().out.splitlines())
    assert read_output("detail_ZLFA") == [] and not (drops / "absent").exists()


def test_load_and_publish_depot_folder(drops, tmp_path, capsys):
    depot_dir = str(drops / "listed" / str(BASE_DATE))
    tables_dir = str(tmp_path / "tables")
    output_dir = str(tmp_path / "out")
    assert main(["load", depot_dir, tables_dir]) == 1
    assert "one --site and one --date" in capsys.readouterr().err
    assert (
        main(["load", depot_dir, tables_dir, "--site", "W1", "--date", str(BASE_DATE)])
        == 0
    )
    assert (
        main(["load", str(drops), tables_dir, "--site", "unlisted", "--site", "faulty"])
        == 0
    )
    assert main(["publish", tables_dir, output_dir]) == 0
    zlfa = product(["W1", "unlisted"], ["Mezz : 5", "NoStock : 4"])
    zlfs = product(["unlisted"], ["Mezz : 5", "NoStock : 94"])
    assert to_multiset(
        pq.read_table(f"{output_dir}/summary", columns=["site", "label"])
    ) == to_multiset([*zlfa, *zlfs])
    assert read_sorted_csv_rows(tmp_path / "tables" / "refused")[0] == (
        "faulty",
        "Demand",
        "several",
        "",
    )

    drop(drops, "unlisted", "Demand/export.txt", b"")
    assert (
        main(["load", str(drops), tables_dir, "--site", "unlisted"])
        == main(["publish", tables_dir, output_dir])
        == 0
    )
    assert to_multiset(
        pq.read_table(f"{output_dir}/line_shortfall", columns=["site", "diff"])
    ) == to_multiset([("W1", 6), ("W1", 3)])


@pytest.mark.parametrize(
    "command",
    [
        ["report", "out"],
        ["load", "out"],
        ["depot", "--site", "W1", "--date", str(BASE_DATE)],
    ],
)
def test_fails_when_no_runs_are_found(tmp_path, capsys, command):
    (tmp_path / "W1" / "yesterday").mkdir(parents=True)
    assert main([command[0], str(tmp_path), *command[1:]]) == 1
    assert "No run was found" in capsys.readouterr().err


def test_parse_is_idempotent(spark, drops, tmp_path):
    output_dir = tmp_path / "out"
    command = ["parse", str(drops), str(output_dir)]
    assert main(command) == main([*command, "--site", "faulty"]) == 0
    assert [spark.read.parquet(str(output_dir / name)).count() for name in FEEDS] == [
        9,
        2,
        3,
    ]
    assert read_sorted_csv_rows(output_dir / "rejected") == [
        ("faulty", ".empty", "unreadable", ""),
        ("faulty", "export.txt", "missing_column", "Quantity"),
    ]


@pytest.mark.parametrize(
    "command",
    ["report", "compare", "load", "publish", "backfill", "correct", "history"],
)
def test_fails_when_input_folder_is_missing(tmp_path, capsys, command):
    assert main([command, str(tmp_path / "absent"), str(tmp_path / "out")]) == 1
    assert "absent" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("command", "table"),
    [
        (["query", "--name", "material_shortfall"], "."),
        (["stream", "--job", "open-shortfall"], "report"),
    ],
)
def test_query_and_stream_compute_shortfall_from_tables(tmp_path, command, table):
    input_dir = write_tables(
        tmp_path / "in",
        demand_lines=[order(1, "A", 5)],
        despatch_lines=[make_movement(1, "A", -2)],
    )
    for feed in ("demand_lines", "despatch_lines"):
        pq.write_to_dataset(
            pq.read_table(f"{input_dir}/{feed}.parquet"),
            tmp_path / "inbox" / f"{feed}.parquet",
        )
    inbox_args = ["--inbox", str(tmp_path / "inbox")] if command[0] == "stream" else []
    assert main([*command, *inbox_args, input_dir, str(tmp_path / "out")]) == 0
    assert pq.read_table(tmp_path / "out" / table)["diff"].to_pylist() == [3]


def test_correct_and_history_merge_new_data(tmp_path, capsys):
    late_movement = make_movement(1, "A", -2, loaded_at=timestamp_at(2))
    initial_dir = write_tables(
        tmp_path / "first",
        demand_lines=[order(1, "A", 5)],
        despatch_lines=[late_movement],
    )
    update_dir = write_tables(
        tmp_path / "second", stock_bins=[make_stock_row("A", "MS", "X", 1, on=1)]
    )
    output_dir = str(tmp_path / "out")

    assert (
        main(["correct", initial_dir, output_dir, "--morning"])
        == main(["correct", initial_dir, output_dir])
        == 0
    )
    assert (
        main(["history", initial_dir, output_dir])
        == main(["history", update_dir, output_dir, "--merge", str(date_at(1))])
        == 0
    )
    assert capsys.readouterr().out.splitlines() == [
        "Corrected 1 runs",
        "Merged 1 snapshots",
    ]


def test_help_and_docs_list_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    for text in (capsys.readouterr().out, docs):
        assert all(
            name in text and get_query_description(query) in text
            for name, query in get_all_queries().items()
        )
