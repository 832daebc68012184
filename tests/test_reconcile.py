"""Compare reconciliation with a brute-force reference that pairs rows individually."""

import random
from collections import defaultdict

import pytest

from shelftrace.operators.reconcile import Reconciliation
from shelftrace.runtime import create_small_df
from tests.support.tables import to_multiset

_RNG = random.Random(1)
EXPECTED = [
    (_RNG.randrange(150), _RNG.choice(["x", "y", None]), _RNG.randrange(-2, 5))
    for _ in range(400)
]
ACTUAL = [(_RNG.randrange(170), _RNG.randrange(-4, 5)) for _ in range(300)]


@pytest.fixture
def feeds(spread):
    expected_df = create_small_df(spread, EXPECTED, "key int, label string, due long")
    return expected_df, create_small_df(spread, ACTUAL, "key int, done long")


def reference_pairs(sign):
    for key, label, expected_qty in EXPECTED:
        for actual_qty in {qty for actual_key, qty in ACTUAL if actual_key == key} or [
            None
        ]:
            yield key, label, expected_qty, actual_qty, expected_qty - sign * (
                actual_qty or 0
            ), ("left_only" if actual_qty is None else "both")


@pytest.mark.parametrize(
    ("sign", "keep", "is_kept"),
    [
        (-1, "nonzero", lambda diff: diff != 0),
        (1, "short", lambda diff: diff > 0),
        (-1, "all", lambda diff: True),
    ],
)
def test_row_matching(feeds, sign, keep, is_kept):
    result_df = Reconciliation(["key"], "due", "done", sign).compare(*feeds, keep=keep)
    assert to_multiset(result_df) == to_multiset(
        pair for pair in reference_pairs(sign) if is_kept(pair[4])
    )


def test_net_matching(feeds):
    expected = []
    for key in {row[0] for row in EXPECTED}:
        _, labels, expected_qtys = zip(*(row for row in EXPECTED if row[0] == key))
        actual_qtys = [qty for actual_key, qty in ACTUAL if actual_key == key]
        label = min(filter(None, labels), default=None)
        expected.append(
            (
                key,
                label,
                sum(expected_qtys) - sum(actual_qtys),
                "both" if actual_qtys else "left_only",
            )
        )
    result_df = Reconciliation(["key"], "due", "done", 1).compare(
        *feeds, match="net", keep="all"
    )
    assert to_multiset(
        result_df.select("key", "label", "diff", "merge_tag")
    ) == to_multiset(expected)


@pytest.mark.parametrize("sign", [1, -1])
def test_aggregated_differences_match_pairwise_sums(feeds, sign):
    diffs = defaultdict(list)
    for key, label, _, _, diff, _ in reference_pairs(sign):
        if diff:
            diffs[key, label].append(diff)
    expected = [
        (
            *group,
            sum(values),
            sum(max(value, 0) for value in values),
            sum(max(-value, 0) for value in values),
        )
        for group, values in diffs.items()
    ]
    assert any(row[2] == 0 for row in expected)

    reconciliation = Reconciliation(["key"], "due", "done", sign)
    assert to_multiset(
        reconciliation.sum_differences(*feeds, ["key", "label"])
    ) == to_multiset(row[:3] for row in expected)
    assert to_multiset(
        reconciliation.split_differences(*feeds, ["key", "label"])
    ) == to_multiset(expected)


def test_handles_hot_key_with_many_distinct_quantities(spread):
    n = 30_000
    expected_df = spread.range(n).selectExpr("1 AS key", "(id - 9000) * 70 AS due")
    actual_df = spread.range(n).selectExpr("1 AS key", "(id - 9000) * 70 AS done")
    result_df = Reconciliation(["key"], "due", "done", 1).split_differences(
        expected_df, actual_df, ["key"]
    )
    total_per_sign = 70 * sum(i * (i + 1) // 2 for i in range(n))
    assert to_multiset(result_df) == to_multiset(
        [(1, 0, total_per_sign, total_per_sign)]
    )


def test_invalid_options_raise_value_error(feeds):
    with pytest.raises(ValueError, match="sign"):
        Reconciliation(["key"], "due", "done", 0)
    with pytest.raises(ValueError, match="different names"):
        Reconciliation(["key"], "due", "due")
    for option in ("match", "keep"):
        with pytest.raises(ValueError, match=option):
            Reconciliation(["key"], "due", "done").compare(*feeds, **{option: "other"})
