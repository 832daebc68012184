"""Tests comparing each allocation operator with a sequential reference implementation."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelftrace.operators import admission
from shelftrace.operators.admission import admit_in_order
from shelftrace.operators.allocate import allocate
from shelftrace.operators.queues import allocate_fifo, settle_balances
from shelftrace.operators.rationing import allocate_round_robin
from shelftrace.operators.running import with_row_numbers, with_running_totals
from shelftrace.runtime import create_small_df
from tests.support.brute_force import admit_requests
from tests.support.tables import to_multiset


@pytest.fixture
def rng():
    return random.Random(2)


def sample_skewed_key(rng, n_keys):
    return 0 if rng.random() < 0.4 else rng.randrange(n_keys)


@pytest.mark.parametrize("negative", ["carry", "clamp"])
def test_allocation_matches_reference(spread, rng, negative):
    needs = [(key, rng.randrange(-5, 25)) for key in range(500)]
    supplies = [
        (key, f"b{rank}", rank, rng.randrange(-6, 10))
        for key in range(520)
        for rank in range(5)
        if rng.random() < 0.5
    ]

    def maybe_clamp(value):
        return max(value, 0) if negative == "clamp" else value

    expected = []
    for key, need in needs:
        matching_supplies = [row for row in supplies if row[0] == key]
        remaining = maybe_clamp(need)
        for _, bucket, _, supply in matching_supplies:
            net = min(remaining, maybe_clamp(supply))
            expected.append((key, bucket, remaining, maybe_clamp(supply), "both", net))
            remaining -= net
        if remaining > 0 or not matching_supplies:
            expected.append((key, "rest", remaining, None, "left_only", remaining))

    rng.shuffle(supplies)
    result = allocate(
        create_small_df(spread, needs, "key int, need long"),
        create_small_df(
            spread, supplies, "key int, bucket string, rank int, supply long"
        ),
        on=["key"],
        need="need",
        supply="supply",
        bucket="bucket",
        priority=["rank"],
        remainder="rest",
        negative=negative,
    )
    assert to_multiset(result.drop("section")) == to_multiset(expected)


@pytest.mark.parametrize("by", [["key"], []])
def test_running_totals_accumulate_across_partitions(spread, rng, by):
    rows = [
        (sample_skewed_key(rng, 30) or None, position, rng.choice([None, -3, 1, 8]))
        for position in range(600)
    ]
    totals = Counter()
    row_counts = Counter()
    expected = []
    for key, position, value in reversed(rows):
        group = key if by else None
        totals[group] += value or 0
        row_counts[group] += 1
        expected.append((key, position, value, totals[group], row_counts[group]))

    df = create_small_df(spread, rows, "key int, position int, value long")
    assert to_multiset(
        with_running_totals(
            df, by, [F.desc("position")], total=F.col("value"), place=F.lit(1)
        )
    ) == to_multiset(expected)


def test_fifo_allocation_matches_reference(spread, rng):
    requests = [
        (sample_skewed_key(rng, 40), request_id, rng.randrange(1, 6))
        for request_id in range(300)
    ]
    supplies = [
        (key, f"b{rank}", rank, rng.randrange(1, 8 if key else 90))
        for key in range(30)
        for rank in range(3)
    ]
    units = {
        key: iter(
            [b for k, b, _, supply in supplies if k == key for _ in range(supply)]
        )
        for key in range(40)
    }
    expected = [
        (key, request_id, need, bucket, count)
        for key, request_id, need in requests
        for bucket, count in Counter(
            next(units[key], "rest") for _ in range(need)
        ).items()
    ]

    result = allocate_fifo(
        create_small_df(spread, requests, "key int, number int, need long"),
        create_small_df(
            spread, supplies, "key int, bucket string, rank int, supply long"
        ),
        on=["key"],
        order=["number"],
        need="need",
        supply="supply",
        bucket="bucket",
        priority=["rank"],
        remainder="rest",
    )
    assert to_multiset(result) == to_multiset(expected)


def test_balances_are_settled_largest_first(spread, rng):
    balances = [
        (key, party, rng.randrange(-5, 6)) for key in range(80) for party in "abcdefg"
    ]
    expected = []
    for key in range(80):
        queue = sorted(
            (row for row in balances if row[0] == key),
            key=lambda row: (-abs(row[2]), row[1]),
        )
        surplus_units = [party for _, party, balance in queue for _ in range(balance)]
        deficit_units = [party for _, party, balance in queue for _ in range(-balance)]
        expected += [
            (key, *pair, units)
            for pair, units in Counter(zip(surplus_units, deficit_units)).items()
        ]

    df = create_small_df(spread, balances, "key int, party string, balance long")
    assert to_multiset(
        settle_balances(df, on=["key"], party="party", balance="balance")
    ) == to_multiset(expected)


def test_round_robin_allocation_matches_reference(spread, rng):
    claims = [
        (sample_skewed_key(rng, 60), store, rng.randrange(1, 9)) for store in range(500)
    ]
    supply = {key: rng.randrange(35) for key in range(1, 55)} | {0: 613}
    remaining, allocated = Counter(supply), Counter()
    for _ in range(8):
        for key, store, claim in claims:
            if remaining[key] and allocated[store] < claim:
                remaining[key] -= 1
                allocated[store] += 1

    result = allocate_round_robin(
        create_small_df(spread, claims, "key int, store int, claim long"),
        create_small_df(spread, supply.items(), "key int, supply long"),
        on=["key"],
        order=["store"],
        claim="claim",
        supply="supply",
    )
    assert to_multiset(result) == to_multiset(
        (key, store, claim, allocated[store]) for key, store, claim in claims
    )


def test_admission_matches_reference_with_long_dependency_chain(spread, rng):
    requests = defaultdict(dict)
    for request_id in range(220):
        amounts = {
            f"r{sample_skewed_key(rng, 32)}": rng.randrange(1, 5)
            for _ in range(rng.randrange(1, 4))
        }
        requests[sample_skewed_key(rng, 8)][request_id] = amounts
    requests[0][-1] = {f"r{resource}": 1 for resource in range(30)}
    supply = {
        queue: {f"r{resource}": rng.randrange(1, 9) for resource in range(30)}
        | {"r0": 60}
        for queue in range(7)
    }
    # Each of these requests is admitted only if the previous one is rejected.
    requests[9] = {
        request_id: {f"r{request_id}": 1, f"r{request_id + 1}": 1}
        for request_id in range(25_000)
    }
    supply[9] = {f"r{resource}": 1 for resource in range(25_001)}

    request_lines = [
        (queue, request_id, *item)
        for queue, queued_requests in requests.items()
        for request_id, amounts in queued_requests.items()
        for item in amounts.items()
    ]
    supplies = [(queue, *stock) for queue in supply for stock in supply[queue].items()]
    result = admit_in_order(
        create_small_df(
            spread,
            request_lines,
            "queue int, number long, resource string, amount long",
        ),
        create_small_df(spread, supplies, "queue int, resource string, supply long"),
        queue=["queue"],
        request="number",
        resource="resource",
        amount="amount",
        supply="supply",
    )
    expected = [
        (queue, request_id)
        for queue in requests
        for request_id in admit_requests(requests[queue], supply.get(queue, {}))
    ]
    assert (0, -1) in expected and to_multiset(result) == to_multiset(expected)


def test_oversubscribed_hot_key_leaves_few_lines_for_sequential_pass(
    spark, monkeypatch
):
    bestseller_amounts = [5, 6, 3, 3, *[1] * 12_000]
    requests = {
        request_id: {"bestseller": amount}
        for request_id, amount in enumerate(bestseller_amounts)
    }
    requests |= {20_000 + i: {f"r{i}": 1, f"r{i + 1}": 1} for i in range(20)}
    supply = {"bestseller": 10} | {f"r{i}": 1 for i in range(21)}
    contested_counts = []
    original_refusals = admission._refusals

    def spy_on_refusals(contested, queue):
        contested_counts.append(contested.count())
        return original_refusals(contested, queue)

    monkeypatch.setattr(admission, "_refusals", spy_on_refusals)
    request_lines = [
        (0, request_id, *item)
        for request_id, amounts in requests.items()
        for item in amounts.items()
    ]
    result = admit_in_order(
        create_small_df(
            spark, request_lines, "queue int, number long, resource string, amount long"
        ),
        create_small_df(
            spark,
            [(0, *stock) for stock in supply.items()],
            "queue int, resource string, supply long",
        ),
        queue=["queue"],
        request="number",
        resource="resource",
        amount="amount",
        supply="supply",
    )
    assert to_multiset(result) == to_multiset(
        [(0, request_id) for request_id in admit_requests(requests, supply)]
    )
    assert sum(contested_counts) <= 40


def test_row_numbers_continue_across_partitions(spread, rng):
    rows = [
        (sample_skewed_key(rng, 6) or None, value)
        for value in rng.sample(range(1000), 300)
    ]
    expected = [
        (key, value, sum(k == key and v >= value for k, v in rows))
        for key, value in rows
    ]
    assert to_multiset(
        with_row_numbers(
            create_small_df(spread, rows, "key int, v int"), ["key"], [F.desc("v")], "n"
        )
    ) == to_multiset(expected)
