"""Compare raw export queries with a line-by-line reference parser run on the same files."""

from collections import defaultdict
from itertools import product

import pytest

from shelftrace.model import REPORTED_TYPES, RUN_KEY
from shelftrace.queries.allocation import ALLOCATION_DETAIL_SQL, AREA_TOTALS_SQL
from shelftrace.queries.cleaning import CLEAN_STOCK_SQL, USABLE_STOCK_SQL
from shelftrace.queries.publishing import SHORTFALL_REPORT_SQL
from shelftrace.queries.reconciliation import (
    LINE_SHORTFALL_SQL,
    MATERIAL_SHORTFALL_ALL_TYPES_SQL,
    MATERIAL_SHORTFALL_SQL,
)
from shelftrace.sources.layouts import DEMAND_LAYOUT, DESPATCH_LAYOUT, LAYOUTS
from tests.support.brute_force import parse_excluded_stores, parse_export
from tests.support.export_samples import HEADERS
from tests.support.tables import to_multiset, read_table, run_sql

pytestmark = pytest.mark.parametrize("dataset", ["sample", "odd"])


class ParsedDropFiles:
    """A dataset's export files and their parse results, indexed by run and folder."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.exports = []
        self.folders = defaultdict(list)
        self.excluded = defaultdict(set)
        self.runs = set()
        for file in read_table(data_dir, "export_files"):
            run = file["run"] = (file["site"], file["report_date"])
            self.runs.add(run)
            if file["folder"] in HEADERS:
                file["read"] = parse_export(file["folder"], file["file_bytes"])
                self.exports.append(file)
                self.folders[run, file["folder"]].append(file)
            elif (file["folder"], file["file_name"]) == ("Data", "exclusions.csv"):
                self.excluded[run] = parse_excluded_stores(file["file_bytes"])

    def status(self, run, folder):
        files = self.folders[run, folder]
        return (
            "missing"
            if not files
            else "several" if len(files) > 1 else files[0]["read"].status
        )

    def report(self, sql, layouts):
        """Run `sql` on the parsed rows of runs where every folder in `layouts` has status "ok"."""
        tables = {layout.table: [] for layout in layouts}
        for run in self.runs:
            if all(self.status(run, layout.folder) == "ok" for layout in layouts):
                for layout in layouts:
                    for values in self.folders[run, layout.folder][0]["read"].rows:
                        row = dict(
                            zip(["site", "report_date", *layout.headers], run + values)
                        )
                        if row.get("ship_to") not in self.excluded[run]:
                            tables[layout.table].append(
                                row | {"avail_st": str(row.get("avail_st"))}
                            )
        return run_sql(self.data_dir, sql, store_exclusions=[], **tables)


@pytest.fixture
def drops(datasets, dataset):
    return ParsedDropFiles(datasets[dataset])


@pytest.mark.parametrize(
    ("query", "folder"),
    [
        ("read_demand_exports", "Demand"),
        ("read_despatch_exports", "Despatch"),
        ("read_stock_exports", "Stock_LX03"),
    ],
)
def test_typed_rows_match_reference(result, folder, drops):
    expected = [
        file["run"] + row
        for file in drops.exports
        if file["folder"] == folder
        for row in file["read"].rows
    ]
    assert expected and to_multiset(result) == to_multiset(expected)


@pytest.mark.parametrize("query", ["read_exclusion_lists"])
def test_exclusion_lists_match_reference(result, drops):
    assert to_multiset(result) == to_multiset(
        (*run, store) for run, stores in drops.excluded.items() for store in stores
    )


@pytest.mark.parametrize("query", ["export_run_check"])
def test_run_check_reports_status_per_folder(result, drops, dataset):
    expected = [
        (*run, folder, len(drops.folders[run, folder]), drops.status(run, folder))
        for run in drops.runs
        for folder in HEADERS
    ]
    assert to_multiset(result) == to_multiset(expected)
    if dataset == "odd":
        statuses = {
            "ok",
            "missing",
            "several",
            "unreadable",
            "missing_column",
            "bad_number",
        }
        assert {row[-1] for row in expected} == statuses


@pytest.mark.parametrize("query", ["export_line_audit"])
def test_line_audit_counts_lines_by_kind(result, drops):
    line_kinds = ("frame", "blank", "repeated_header", "incomplete", "data")
    expected = [
        (
            file["file_id"],
            file["folder"],
            file["read"].lines.total(),
            *(file["read"].lines[kind] for kind in line_kinds),
        )
        for file in drops.exports
        if file["read"].status in ("ok", "bad_number")
    ]
    assert to_multiset(result) == to_multiset(expected)


@pytest.mark.parametrize("query", ["despatch_control_totals"])
def test_control_totals_match_reference(result, drops):
    expected = []
    for file in drops.exports:
        parsed = file["read"]
        if file["folder"] == "Despatch" and parsed.status == "ok":
            total = sum(row[-1] for row in parsed.rows)
            status = {None: "no_total", total: "balanced"}.get(
                parsed.stated_total, "unbalanced"
            )
            expected.append(
                (
                    file["file_id"],
                    *file["run"],
                    len(parsed.rows),
                    total,
                    parsed.stated_total,
                    status,
                )
            )
    assert to_multiset(result) == to_multiset(expected)


@pytest.mark.parametrize("query", ["compare_exports"])
def test_comparison_matches_material_shortfall_sql(result, drops):
    assert result.num_rows and to_multiset(result) == to_multiset(
        drops.report(MATERIAL_SHORTFALL_SQL, [DEMAND_LAYOUT, DESPATCH_LAYOUT])
    )


@pytest.mark.parametrize(
    ("query", "dlv_ty"),
    [("attribute_zlfa_exports", "ZLFA"), ("attribute_zlfs_exports", "ZLFS")],
)
def test_attribution_matches_allocation_detail_sql(result, dlv_ty, drops):
    sql = f"SELECT * EXCLUDE (dlv_ty) FROM ({ALLOCATION_DETAIL_SQL}) WHERE dlv_ty = '{dlv_ty}'"
    assert result.num_rows and to_multiset(result) == to_multiset(
        drops.report(sql, LAYOUTS)
    )


@pytest.mark.parametrize("query", ["report_from_exports"])
def test_end_to_end_report_matches_shortfall_report_sql(result, drops):
    assert result.num_rows and to_multiset(result) == to_multiset(
        drops.report(SHORTFALL_REPORT_SQL, LAYOUTS)
    )


def sum_by_report(table, units_col):
    totals = defaultdict(lambda: (0, 0))
    for row in table.to_pylist():
        key = row["site"], row["report_date"], row["dlv_ty"]
        totals[key] = (totals[key][0] + 1, totals[key][1] + (row[units_col] or 0))
    return totals


@pytest.mark.parametrize("query", ["depot_folder_report"])
def test_depot_folder_report_lists_status_and_totals_per_output(result, drops):
    outputs = {
        "shortfall": (MATERIAL_SHORTFALL_SQL, [DEMAND_LAYOUT, DESPATCH_LAYOUT], "diff"),
        "detail": (ALLOCATION_DETAIL_SQL, LAYOUTS, "net"),
        "summary": (SHORTFALL_REPORT_SQL, LAYOUTS, "net"),
    }
    expected = []
    for output, (sql, layouts, units_col) in outputs.items():
        totals = sum_by_report(drops.report(sql, layouts), units_col)
        for run, dlv_ty in product(drops.runs, REPORTED_TYPES):
            statuses = (
                (drops.status(run, layout.folder), layout.folder, None, None)
                for layout in layouts
            )
            written = ("written", None, *totals[*run, dlv_ty])
            expected.append(
                (
                    *run,
                    dlv_ty,
                    output,
                    *next((row for row in statuses if row[0] != "ok"), written),
                )
            )
    assert to_multiset(result) == to_multiset(expected)


@pytest.mark.parametrize("query", ["export_stage_files"])
def test_stage_row_counts_for_comparison_and_attribution(result, drops):
    def count_stage_rows(step, layouts, folder_by_stage, sql_by_stage):
        counts = {
            stage: to_multiset(drops.report(sql, layouts).select(RUN_KEY))
            for stage, sql in sql_by_stage.items()
        }
        for run in (
            run
            for run in drops.runs
            if all(drops.status(run, layout.folder) == "ok" for layout in layouts)
        ):
            yield from ((*run, step, stage, counts[stage][run]) for stage in counts)
            for stage, folder in folder_by_stage.items():
                line_counts = drops.folders[run, folder][0]["read"].lines
                yield *run, step, stage, line_counts.total() - line_counts[
                    "frame"
                ] - line_counts["blank"]

    comparison_sql = {
        "lines": LINE_SHORTFALL_SQL,
        "materials": MATERIAL_SHORTFALL_ALL_TYPES_SQL,
    }
    expected = [
        *count_stage_rows(
            "compare",
            [DEMAND_LAYOUT, DESPATCH_LAYOUT],
            {"demand_read": "Demand", "despatch_read": "Despatch"},
            comparison_sql,
        )
    ]
    for dlv_ty in REPORTED_TYPES:
        unfiltered_sql = {
            "stock_usable": USABLE_STOCK_SQL,
            "needs_read": MATERIAL_SHORTFALL_SQL,
            "areas": AREA_TOTALS_SQL,
        }
        attribution_sql = {
            stage: f"FROM ({sql}) WHERE dlv_ty = '{dlv_ty}'"
            for stage, sql in unfiltered_sql.items()
        }
        attribution_sql["stock_nonzero"] = CLEAN_STOCK_SQL
        expected += count_stage_rows(
            dlv_ty.lower(), LAYOUTS, {"stock_read": "Stock_LX03"}, attribution_sql
        )
    assert to_multiset(result) == to_multiset(expected)


@pytest.mark.parametrize("query", ["load_and_publish"])
def test_published_lines_match_reference(result, drops):
    sql = f"""
        SELECT lines.*, main_area FROM ({LINE_SHORTFALL_SQL}) lines
        LEFT JOIN (SELECT site, report_date, dlv_ty, material, first(str_area ORDER BY net DESC, area_rank) AS main_area
                   FROM ({ALLOCATION_DETAIL_SQL}) JOIN storage_areas USING (str_area) GROUP BY ALL)
        USING (site, report_date, dlv_ty, material)
    """
    lines = to_multiset(drops.report(sql, LAYOUTS)).elements()
    expected = [
        (*line[:-1], drops.folders[line[:2], "Demand"][0]["loaded_at"], line[-1])
        for line in lines
    ]
    assert expected and to_multiset(result) == to_multiset(expected)


@pytest.mark.parametrize("query", ["stream_export_intake"])
def test_intake_keeps_latest_valid_file(result, drops):
    expected = []
    for (run, folder), files in drops.folders.items():
        if valid_files := [file for file in files if file["read"].status == "ok"]:
            latest_file = max(
                valid_files, key=lambda file: (file["loaded_at"], file["file_id"])
            )
            quantities = [
                row[4 if folder == "Stock_LX03" else -1] or 0
                for row in latest_file["read"].rows
            ]
            expected.append(
                (*run, folder, latest_file["file_id"], len(quantities), sum(quantities))
            )
    assert to_multiset(result) == to_multiset(expected)
