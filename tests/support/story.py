"""A synthetic scenario covering three days at two sites, small enough to verify every report by hand."""

from tests.support.tables import make_export_file, make_stock_row, make_movement, order


def make_scenario_tables():
    """Build the input tables for the scenario.

    On day 0, W1 has ZLFA shortfalls of A (14 units), B (4 units) and 07 (a split despatch),
    and a ZLFS shortfall of A (5 units). Day 2 has no stock snapshot.
    """
    return {
        "demand_lines": [
            order(1, "A", 10),
            order(1, "B", 4),
            order(2, "A", 6, ship_to=200),
            order(3, "A", 5, "ZLFS", ship_to=200),
            order(4, "A", 50, ship_to=900),
            order(5, "07", 10),
            order(6, "A", 3, on=1),
            order(6, "B", 2, on=1),
            order(7, "C", 1, ship_to=200, on=1),
            order(8, "A", 1, on=2),
            order(8, "B", 1, on=2),
            order(8, None, 1, on=2),
            order(9, "7", 2, ship_to=300, site="W2"),
        ],
        "despatch_lines": [
            make_movement(1, "A", -2),
            make_movement(4, "A", -50),
            make_movement(5, "07", -4),
            make_movement(5, "07", -6),
            make_movement(99, "B", -1),
            make_movement(99, "B", -1),
            make_movement(1, "A", -8, on=1),
            make_movement(7, "C", -3, on=1),
            make_movement(9, "7.0", -2, site="W2"),
        ],
        "stock_bins": [
            make_stock_row("A", "OPD", "X1", 3),
            make_stock_row("A", "MS", "M2", 4, lst_plcmnt="20.02.2025"),
            make_stock_row("A", "MS", "M1", 5),
            make_stock_row("A", "600", "1", 2),
            make_stock_row("B", "HP", "H1", 7),
            make_stock_row("B", "TIN", "T1", 1),
            make_stock_row("B", "MS", "M3", 0),
            make_stock_row("A", "MS", "M2", 4, lst_plcmnt="20.02.2025", on=1),
            make_stock_row("A", "MS", "M1", 1, on=1),
            make_stock_row("C", "FM", "F1", 9, on=1),
            make_stock_row("B", "MS", "M1", 10, site="W2"),
            make_stock_row("B", "MS", "M1", 10, site="W2", on=1),
        ],
        "store_exclusions": [(900,), (901,)],
        "export_files": [
            make_export_file(day, "Demand", content, on=day)
            for day, content in enumerate([b"a", b"b", b"a"])
        ],
        "orders": [(1, 10.0), (2, 5.5), (3, 1.0)],
        "lineitem": [(1, 4.0), (1, 6.0), (2, 5.25), (4, 1.0)],
    }
