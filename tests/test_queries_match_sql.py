"""Check that every query with a reference SQL statement returns the same columns and rows as that statement."""

import inspect

import pytest

from shelftrace.queries.catalog import get_all_queries
from tests.support.tables import to_multiset, run_sql

SQL_STATEMENTS = {
    name: statement
    for name, query_fn in get_all_queries().items()
    if (statement := getattr(inspect.getmodule(query_fn), f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("query", SQL_STATEMENTS)
@pytest.mark.parametrize("dataset", ["sample", "odd"])
def test_query_matches_reference_sql(result, query, dataset, datasets):
    expected = run_sql(datasets[dataset], SQL_STATEMENTS[query])
    assert result.column_names == expected.column_names
    assert to_multiset(result) == to_multiset(expected)
    assert result.num_rows or dataset != "odd"


@pytest.mark.parametrize(
    "query",
    sorted(get_all_queries().keys() - {"shortfall_drivers", "learn_area_order"}),
)
@pytest.mark.parametrize("dataset", ["empty"])
def test_empty_input_returns_no_rows(result):
    assert result.num_rows == 0
