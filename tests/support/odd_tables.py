"""Small synthetic tables with a high proportion of edge cases.

Low-cardinality keys produce many duplicates, splits and ties, and timestamps fall exactly on boundary values.
"""

import random
from datetime import timedelta

from shelftrace.sources.rules import DEFAULT_RULES
from tests.support.export_samples import make_edge_case_export_files
from tests.support.tables import timestamp_at, date_at

SITES = ["007", "a/b %41=é", ""]
DAYS = [0, 1, 2, 3, 4, 6, 7, 12]
MATERIALS = (
    ["A"] * 6
    + ["B", "C", "D"] * 2
    + ["a", "A ", "0A.0", "", "0", '#"x",\\y', "line\r\nbreak", "📚", "ﬁ"]
)
_QUANTITIES = [
    "1",
    "3",
    "3",
    " 8 ",
    "1,2",
    "2.500",
    "0.001",
    "-3",
    "0",
    "-0.0",
    "abc",
    "5-",
    "4\n",
]
_PLACEMENTS = [
    "01.03.2025",
    "05.03.2025",
    "29.02.2024",
    "29.02.2025",
    "1.3.2025",
    "01.01.0000",
]
_DELAY_HOURS = [0, 0, 0.1, 0.1, 0.5, 1, 2, 20, 24, 24.1, 48, 48.1, 62, 100, -1, -300]


def make_edge_case_tables(seed=11):
    rng = random.Random(seed)

    def generate_rows(count, make_values, days=DAYS):
        rows = []
        for _ in range(count):
            day_offset = rng.choice(days)
            event_time = timestamp_at(
                day_offset, rng.choice([4, 4, 6, 9.5, 10, 10, 10.5, 11.1, 12, 16, 23.9])
            )
            loaded_at = event_time + timedelta(hours=rng.choice(_DELAY_HOURS))
            values = {
                name: None if rng.random() < 0.02 else value
                for name, value in make_values(event_time).items()
            }
            row = {
                "site": rng.choice(SITES),
                "report_date": date_at(day_offset),
                "loaded_at": loaded_at,
            } | values
            rows += [row] * rng.choice([1] * 8 + [2, 3])
        return rows

    def make_demand_values(event_time):
        return {
            "delivery": rng.randrange(-1, 9),
            "dlv_ty": rng.choice(["ZLFA"] * 5 + ["ZLFS"] * 4 + ["zlfa", "ZLFS ", ""]),
            "ship_to": rng.choice([100, 101, 102, 103, 104, 105, 900]),
            "material": rng.choice(MATERIALS),
            "dlv_qty": rng.choice([-2, 0, 1, 2, 2, 4, 4, 6, 10]),
            "created_at": event_time,
        }

    def make_despatch_values(event_time):
        return {
            "quantity": rng.choice([-10, -6, -4, -4, -2, -2, -1, 0, 2]),
            "reference": rng.randrange(-1, 10),
            "material": rng.choice(MATERIALS),
            "posted_at": event_time,
        }

    def make_stock_values(_):
        return {
            "material": rng.choice(MATERIALS),
            "description": rng.choice(['12" atlas', "Café", "книга", "", None]),
            "sloc": rng.choice(["0001", " 1 ", ""]),
            "typ": rng.choice(
                [
                    "916",
                    "OPD",
                    "201",
                    "MS",
                    "MS",
                    "MIX",
                    "600",
                    "999",
                    "TIN",
                    "HP",
                    "ms",
                    "OLD",
                    "NEW",
                ]
            ),
            "storage_bin": rng.choice(
                ["X1", "X2", "X3", "1", "01", "50", "CELL 201", "INBOUND"]
            ),
            "avail_st": rng.choice(_QUANTITIES),
            "lst_plcmnt": rng.choice(_PLACEMENTS),
        }

    page_break = {
        "site": "007",
        "report_date": date_at(13),
        "loaded_at": timestamp_at(13),
    }
    amounts = [
        10.0,
        10.0,
        4.996,
        5.004,
        -3.25,
        0.0,
        None,
        float("nan"),
        float("inf"),
        1e12,
        -2e15,
    ]
    return {
        "demand_lines": [
            *generate_rows(900, make_demand_values),
            page_break,
            page_break | {"site": "unused"},
        ],
        "despatch_lines": generate_rows(800, make_despatch_values, [*DAYS, 5, 8]),
        "stock_bins": [
            *generate_rows(800, make_stock_values, [1, 2, 3, 6, 7]),
            page_break | {"report_date": date_at(4)},
            page_break,
        ],
        "export_files": make_edge_case_export_files(seed),
        "store_exclusions": [(900,), (900,), (None,), (901,)],
        "storage_types": [
            *DEFAULT_RULES["storage_types"],
            ("OLD", "Mezz", True),
            ("NEW", None, False),
        ],
        "bin_exclusions": [
            *DEFAULT_RULES["bin_exclusions"],
            ("ZLFA", "1"),
            ("ZOTH", "X1"),
        ],
        "orders": [(key, rng.choice(amounts)) for key in range(60)],
        "lineitem": [(rng.randrange(70), rng.choice(amounts)) for _ in range(120)],
    }
