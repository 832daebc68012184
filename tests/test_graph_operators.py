"""Tests for connected components and frequent pairs, covering the small-group and large-group code paths."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from shelftrace.operators.components import connected_components
from shelftrace.operators.cooccurrence import find_frequent_pairs
from shelftrace.runtime import create_small_df
from tests.support.tables import to_multiset


@pytest.mark.parametrize("task_edges", [10_000, 40])
def test_connected_components_on_chain_star_and_random_graphs(spread, task_edges):
    rng = random.Random(3)
    chain = rng.sample(range(-500, 500), 300)
    edges = [("chain", *edge) for edge in zip(chain, chain[1:])]
    edges += [("star", leaf, 77) for leaf in range(100)]
    edges += [("scattered", rng.randrange(200), rng.randrange(200)) for _ in range(110)]
    edges += [("tiny", 1, 2), ("tiny", 2, 1), ("tiny", 5, 5)]

    expected = set()
    for graph, node, neighbour in edges:
        if node != neighbour:
            endpoints = frozenset([(graph, node), (graph, neighbour)])
            overlapping = {component for component in expected if component & endpoints}
            expected = expected - overlapping | {endpoints.union(*overlapping)}

    edges_df = create_small_df(spread, edges, "graph string, node long, neighbour long")
    rows = connected_components(edges_df, ["graph"], task_edges).collect()
    actual = defaultdict(set)
    for row in rows:
        actual[row.graph, row.component].add((row.graph, row.node))
    assert set(map(frozenset, actual.values())) == expected
    assert all(label in members for label, members in actual.items())
    assert len(rows) == sum(map(len, expected))


@pytest.mark.parametrize(("min_baskets", "tile_size"), [(3, 1000), (3, 4), (1, 4)])
def test_frequent_pairs_match_brute_force_counts(spread, min_baskets, tile_size):
    rng = random.Random(4)
    sizes = [1, 1, 2, 3, 3, 5, 6] * 12 + [20, 20, 45, 60]
    baskets = [sorted(rng.sample([f"m{i}" for i in range(60)], size)) for size in sizes]
    support = Counter(item for basket in baskets for item in basket)
    expected = [
        (
            a,
            b,
            pair_count,
            support[a],
            support[b],
            pair_count * len(baskets) / (support[a] * support[b]),
        )
        for (a, b), pair_count in Counter(
            pair for basket in baskets for pair in combinations(basket, 2)
        ).items()
        if pair_count >= min_baskets
    ]

    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    baskets_df = create_small_df(spread, rows, "number int, code string")
    assert to_multiset(
        find_frequent_pairs(baskets_df, ["number"], "code", min_baskets, tile_size)
    ) == to_multiset(expected)
