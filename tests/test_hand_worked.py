"""Hand-calculated expected results for `make_scenario_tables`. Dates are day offsets, and "-" means null."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support.tables import BASE_DATE

# Query name -> (row filter, columns to compare, pipe-separated expected rows).
CASES = {
    "clean_demand": (
        "report_date=0",
        "delivery material",
        "1 A | 1 B | 2 A | 3 A | 5 07 | 9 7",
    ),
    "clean_despatch": ("material=B", "reference quantity copies", "99 -1 2"),
    "clean_stock": ("site=W1 material=B", "storage_bin avail_st", "H1 7 | T1 1"),
    "usable_stock": (
        "site=W1 report_date=0 dlv_ty=ZLFA",
        "storage_bin str_area",
        "X1 OPD | M1 Mezz | M2 Mezz | H1 -",
    ),
    "stock_position": (
        "site=W1 report_date=0 dlv_ty=ZLFS",
        "str_area avail_st",
        "OPD 3 | Mezz 9 | Inbound 2",
    ),
    "line_shortfall": (
        "report_date=0 ship_to=100",
        "material quantity diff merge_tag",
        "A -2 8 both | B - 4 left_only | 07 -4 6 both | 07 -6 4 both",
    ),
    "line_reconciliation_full": (
        "report_date=1",
        "material diff outcome",
        "A 3 missing | B 2 missing | C -2 over",
    ),
    "material_shortfall_all_types": (
        "report_date=1",
        "material diff short_units over_units",
        "A 3 3 0 | B 2 2 0 | C -2 0 2",
    ),
    "net_reconciliation": (
        "report_date=0 ship_to=100",
        "material ordered shipped",
        "A 10 2 | B 4 0 | 07 10 10",
    ),
    "reconcile_order_values": (
        "",
        "o_orderkey actual diff merge_tag",
        "2 5.25 0.25 both | 3 - 1 left_only",
    ),
    "stock_allocation": (
        "dlv_ty=ZLFS",
        "str_area diff avail_st net",
        "OPD 5 3 3 | Mezz 2 9 2 | Inbound 0 2 0",
    ),
    "area_totals": (
        "report_date=1",
        "str_area net materials",
        "Mezz 3 1 | FM -2 0 | NoStock 2 1",
    ),
    "allocation_clamped": (
        "report_date=1",
        "str_area diff net",
        "Mezz 3 3 | FM 0 0 | NoStock 2 2",
    ),
    "allocation_shared_stock": (
        "report_date=0 material=A",
        "dlv_ty str_area net",
        "ZLFA OPD 3 | ZLFA Mezz 9 | ZLFA NoStock 2 | ZLFS Inbound 2 | ZLFS NoStock 3",
    ),
    "allocation_latest_snapshot": (
        "report_date=2",
        "str_area snapshot_date net",
        "Mezz 1 1 | NoStock 1 1",
    ),
    "area_order_what_if": (
        "dlv_ty=ZLFS",
        "str_area net_standard net_reversed net_shift",
        "OPD 3 0 -3 | Mezz 2 3 1 | Inbound 0 2 2",
    ),
    "net_matching_what_if": (
        "site=W1 report_date=0 dlv_ty=ZLFA",
        "str_area net_by_line net_by_item overstated",
        "OPD 3 3 0 | Mezz 9 9 0 | NoStock 16 6 10",
    ),
    "stage_counts": (
        "site=W1 report_date=0",
        "stage n_rows",
        "demand_read 6 | demand_kept 5 | despatch_read 6 | despatch_distinct 5 | stock_read 7 | stock_nonzero 6 | "
        "stock_unmapped 1 | stock_zlfa 4 | stock_zlfs 5 | shortfall_zlfa 3 | shortfall_zlfs 1",
    ),
    "excluded_store_impact": (
        "",
        "ship_to n_lines ordered served_lines last_date",
        "900 1 50 1 0 | 901 0 0 0 -",
    ),
    "exclusion_candidates": (
        "",
        "ship_to short_items expected_short excess_share",
        "100 1 1 0 | 200 2 2 0",
    ),
    "material_key_variants": (
        "",
        "material normal_form usual_spelling demand_rows despatch_rows",
        "07 7 07 1 2 | 7 7 07 1 0 | 7.0 7 07 0 1",
    ),
    "misspelling_impact": (
        "report_date=0 dlv_ty=ZLFA",
        "site shortfall shortfall_respelt nostock nostock_respelt",
        "W1 28 28 16 16 | W2 2 0 2 0",
    ),
    "despatch_without_demand": (
        "",
        "reference n_rows shipped reason",
        "4 1 50 dropped_demand | 99 2 2 unknown | 1 1 8 other_day | 9 1 2 other_material",
    ),
    "split_despatch_distortion": (
        "",
        "delivery reported_diff net_diff overstated despatch_rows",
        "5 10 0 10 2",
    ),
    "nostock_reasons": (
        "site=W1",
        "report_date material net reason",
        "0 A 2 too_little | 0 B 4 filtered_out | 0 07 10 none_anywhere | 1 B 2 other_site | "
        "2 A 1 no_snapshot | 2 B 1 no_snapshot",
    ),
    "report_balance_check": (
        "report_date=1",
        "shortfall allocated in_detail in_summary negative_needs",
        "3 3 3 5 1",
    ),
    "hidden_stock": (
        "dlv_ty=ZLFA",
        "reason n_rows units",
        "excluded_bin 1 2 | unmapped_type 1 7 | removed_type 1 1",
    ),
    "unmapped_storage_types": (
        "",
        "site typ n_rows materials first_date last_date last_units",
        "W1 HP 1 1 0 0 7",
    ),
    "stock_ageing": (
        "site=W1 report_date=0",
        "str_area age_band units",
        "OPD 3-7 3 | Mezz 3-7 5 | Mezz 8-30 4 | Inbound 3-7 2",
    ),
    "stock_movement_balance": (
        "",
        "site material opening closing shipped unexplained",
        "W1 A 14 5 8 -1 | W1 B 8 0 0 -8 | W1 C 0 9 3 12 | W2 B 10 10 0 0",
    ),
    "stock_cover": (
        "report_date=1",
        "site material on_hand owed daily_demand cover_days",
        "W1 A 5 3 12 0.167 | W1 B 0 2 3 0 | W1 C 9 0 0.5 18 | W1 07 0 0 5 0 | W2 B 10 0 0 - | W2 7 0 0 1 0",
    ),
    "bin_pick_list": (
        "",
        "report_date dlv_ty storage_bin pick_qty",
        "0 ZLFA X1 3 | 0 ZLFA M2 4 | 0 ZLFA M1 5 | 0 ZLFS X1 3 | 0 ZLFS M2 2 | 1 ZLFA M2 3",
    ),
    "delivery_area_attribution": (
        "report_date=0 material=A",
        "delivery str_area units",
        "1 OPD 3 | 1 Mezz 5 | 2 Mezz 4 | 2 NoStock 2 | 3 OPD 3 | 3 Mezz 2",
    ),
    "site_transfer_plan": (
        "",
        "report_date material from_site to_site units",
        "0 B W2 W1 4 | 1 B W2 W1 2",
    ),
    "fair_share_allocation": (
        "report_date=0 material=A",
        "dlv_ty ship_to claim allotted",
        "ZLFA 100 8 6 | ZLFA 200 6 6 | ZLFS 200 5 5",
    ),
    "recovery_waves": (
        "",
        "delivery wave_id wave_deliveries wave_units",
        "1 1 3 23 | 2 1 3 23 | 3 1 3 23 | 6 6 1 5 | 8 8 1 2 | 9 9 1 2",
    ),
    "store_fill_rate": (
        "",
        "ship_to ordered filled deliveries deliveries_in_full deliveries_missed",
        "100 31 12 4 1 2 | 200 12 1 3 1 2 | 300 2 0 1 0 1",
    ),
    "unusual_shortfall_days": (
        "site=W1 dlv_ty=ZLFA",
        "report_date short_rate usual_rate spread is_unusual",
        "0 0.75 0.75 0.0833 False | 1 0.667 0.75 0.0833 False | 2 1 0.75 0.0833 False",
    ),
    "late_despatch_recovery": (
        "delivery=1",
        "material diff recovered days_to_fill",
        "A 8 8 1 | B 4 0 -",
    ),
    "backlog_carry_forward": (
        "material=A",
        "report_date ordered shipped backlog",
        "0 21 2 19 | 1 3 8 14 | 2 1 0 15",
    ),
    "top_short_materials": (
        "site=W1 report_date=0 dlv_ty=ZLFA",
        "place material diff main_area",
        "1 A 14 Mezz | 2 07 10 NoStock | 3 B 4 NoStock",
    ),
    "shortfall_pareto": (
        "",
        "place material short_units running_share abc_class",
        "1 A 23 0.548 A | 2 07 10 0.786 A | 3 B 7 0.952 A | 4 7 2 1 C",
    ),
    "shortfall_streaks": (
        "",
        "material first_date last_date short_units still_open",
        "A 0 2 18 True | B 0 2 7 True",
    ),
    "materials_short_together": (
        "",
        "material_a material_b baskets_both baskets_a baskets_b lift",
        "A B 3 5 3 1.2",
    ),
    "area_trend": (
        "dlv_ty=ZLFA str_area=Mezz",
        "report_date net net_change net_7d",
        "0 9 - 9 | 1 3 -6 12 | 2 0 -3 12",
    ),
    "area_rollup": (
        "n_keys=1",
        "str_area net materials",
        "OPD 6 1 | Mezz 14 1 | FM -2 1 | NoStock 22 4",
    ),
    "shortfall_area_moves": (
        "dlv_ty=ZLFA",
        "from_area to_area n_cases case_share",
        "Mezz Mezz 1 0.5 | Mezz NoStock 1 0.5 | NoStock NoStock 2 0.667 | NoStock Cleared 1 0.333",
    ),
    "stale_exports": ("", "file_id first_file_id first_report_date", "2 0 0"),
    "report_backfill_resume": (
        "report_date=0",
        "detail_rows materials net nostock_net",
        "7 3 33 16 | 1 1 2 2",
    ),
    "stock_position_history": (
        "site=W1 dlv_ty=ZLFA",
        "material str_area valid_from valid_to avail_st",
        "A OPD 0 1 3 | A Mezz 0 1 9 | A Mezz 1 - 5 | C FM 1 - 9",
    ),
}


def format_value(value):
    if isinstance(value, date):
        return str((value - BASE_DATE).days)
    if isinstance(value, float | Decimal):
        return f"{float(value):.3g}"
    return "-" if value is None else str(value)


@pytest.mark.parametrize("query", CASES)
@pytest.mark.parametrize("dataset", ["story"])
def test_query_matches_hand_calculated_result(result, query):
    conditions, columns, expected = CASES[query]
    rows = (
        {name: format_value(value) for name, value in row.items()}
        for row in result.to_pylist()
    )
    filtered_rows = (
        row
        for row in rows
        if set(conditions.split()) <= set(map("=".join, row.items()))
    )
    assert sorted(
        " ".join(row[name] for name in columns.split()) for row in filtered_rows
    ) == sorted(expected.split(" | "))
