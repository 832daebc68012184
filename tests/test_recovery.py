"""Check complete delivery releases against a sequential reference implementation."""

from collections import Counter, defaultdict

import pytest

from shelftrace.queries.cleaning import STOCK_POSITION_SQL
from shelftrace.queries.reconciliation import SHORT_ITEMS_SQL
from tests.support.brute_force import admit_requests
from tests.support.tables import to_multiset, run_sql


@pytest.mark.parametrize("query", ["complete_delivery_release"])
@pytest.mark.parametrize("dataset", ["larger_sample", "odd"])
def test_releases_match_sequential_reference(result, dataset, datasets):
    stock_by_report = defaultdict(Counter)
    deliveries_by_report = defaultdict(lambda: defaultdict(dict))
    for row in run_sql(datasets[dataset], STOCK_POSITION_SQL).to_pylist():
        stock_by_report[row["site"], row["report_date"], row["dlv_ty"]][
            row["material"]
        ] += max(row["avail_st"], 0)
    for row in run_sql(
        datasets[dataset], f"{SHORT_ITEMS_SQL} AND dlv_ty IN ('ZLFA', 'ZLFS')"
    ).to_pylist():
        deliveries_by_report[row["site"], row["report_date"], row["dlv_ty"]][
            row["delivery"]
        ][row["material"]] = row["diff"]

    expected = []
    for report_key, deliveries in deliveries_by_report.items():
        released = admit_requests(deliveries, stock_by_report[report_key])
        for delivery_id, shortfalls in deliveries.items():
            expected.append(
                (
                    *report_key,
                    delivery_id,
                    len(shortfalls),
                    sum(shortfalls.values()),
                    delivery_id in released,
                )
            )
    assert {row[-1] for row in expected} == {True, False}
    assert to_multiset(result) == to_multiset(expected)
