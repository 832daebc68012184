"""Match 64-bit values within a small Hamming distance using a self-join of their binary trie.

Pairs of nodes are traversed together while counting the bits in which their paths differ, and a pair is pruned with
all its descendants once the count exceeds the budget. A constant budget would prune nothing near the root. However, if
`k + 1` blocks of bits contain at most `k` differences, then in some rotation of the blocks, the first `j` always
contain fewer than `j` (Qin and Xiao, "Pigeonring", 2018). Each rotation therefore gets its own trie, with a budget that
starts at zero and increases by one per block. No match is missed, and the subtrees below the first block can be joined
independently.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrace.llm.batches import lengths_to_offsets, split_ranges_by_size
from shelftrace.llm.corpus import join_by_lookup_size, compute_num_shards
from shelftrace.operators.components import union_find
from shelftrace.runtime import materialize_with_metrics

TILE_VALUES = 200_000

_PAIR_BATCH_SIZE = 100_000


@dataclass(frozen=True)
class BitRotation:
    """A bit rotation that starts at block `index` out of `max_bits + 1` blocks."""

    index: int
    max_bits: int

    @property
    def budgets(self) -> np.ndarray:
        """The maximum number of differing bits allowed up to and including each depth."""
        blocks = np.arange(64) * (self.max_bits + 1) // 64
        return np.sort((blocks - self.index) % (self.max_bits + 1))

    @property
    def root_bits(self) -> int:
        """The number of leading bits that must match exactly."""
        return int((self.budgets == 0).sum())

    def root(self, value: Column) -> Column:
        """Extract the bits of the first block."""
        return F.shiftrightunsigned(
            F.shiftleft(value, self._shift), 64 - self.root_bits
        )

    def paths(self, values: np.ndarray) -> np.ndarray:
        """Rotate the bits of each value to get its trie path."""
        unsigned = values.view(np.uint64)
        return unsigned << np.uint64(self._shift) | unsigned >> np.uint64(
            -self._shift % 64
        )

    @property
    def _shift(self) -> int:
        return -(-self.index * 64 // (self.max_bits + 1))


def find_hamming_edges(
    values: DataFrame, n_values: int, max_bits: int, tile_values: int = TILE_VALUES
) -> DataFrame:
    """Return (`node`, `neighbour`) edges with the same connectivity as all pairs within Hamming distance `max_bits`.

    `values` contains `n_values` distinct numbers in the `value` column. Each subtree emits a spanning forest instead
    of all matching pairs. Subtrees larger than `tile_values` are split into tiles, and each pair of tiles is joined
    independently.
    """
    if not 0 <= max_bits < 64:
        raise ValueError(f"max_bits must be from 0 to 63, not {max_bits}")
    roots = F.array(
        *(
            BitRotation(index, max_bits).root(F.col("value"))
            for index in range(max_bits + 1)
        )
    )
    leaves = values.select("value", F.posexplode(roots).alias("rotation", "root"))

    n_tiles = F.col("n_tiles")
    tile_counts = leaves.groupBy("rotation", "root").agg(
        F.ceil(F.count("*") / tile_values).alias("n_tiles")
    )
    large_subtrees, metrics = materialize_with_metrics(
        tile_counts.filter(n_tiles > 1), tile_pairs=F.sum(n_tiles * n_tiles)
    )
    leaves = join_by_lookup_size(
        leaves, large_subtrees, ["rotation", "root"], 32 * metrics["n_rows"], "left"
    ).fillna({"n_tiles": 1})

    own_tile = F.pmod(F.xxhash64("value"), n_tiles)
    other_tile = (own_tile + F.col("step")) % n_tiles
    subtrees = leaves.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.greatest(n_tiles - 1, F.lit(1))))
    ).select(
        "rotation",
        "root",
        (
            F.least(own_tile, other_tile) * n_tiles + F.greatest(own_tile, other_tile)
        ).alias("tiles"),
        "value",
    )

    def join_shard(shard: pa.Table) -> pa.Table:
        return _join_subtrees(
            shard, BitRotation(shard["rotation"][0].as_py(), max_bits), tile_values
        )

    n_shards = compute_num_shards(
        values, n_values + (metrics["tile_pairs"] or 0) * tile_values, tile_values
    )
    return (
        subtrees.withColumn(
            "shard", F.pmod(F.xxhash64("rotation", "root", "tiles"), F.lit(n_shards))
        )
        .groupBy("rotation", "shard")
        .applyInArrow(join_shard, "node long, neighbour long")
    )


def join_tries(
    paths: np.ndarray, sizes: np.ndarray, rotation: BitRotation
) -> np.ndarray:
    """Label each leaf with the index of the first leaf in its connected component.

    `paths` contains subtrees of the given `sizes`, each sorted so that a node is a contiguous index range. A node pair
    is a column of five numbers: both ranges and the Hamming distance so far. Pairs are processed depth-first to bound
    memory, and pairs whose leaves are all already connected are skipped, which keeps dense clusters cheap.
    """

    @cache
    def bit_prefix_sums(depth: int) -> np.ndarray:
        return lengths_to_offsets(paths >> np.uint64(63 - depth) & np.uint64(1)).astype(
            np.int32
        )

    budgets = rotation.budgets
    bounds = lengths_to_offsets(sizes)
    labels = run_ids = np.arange(len(paths))
    stack = [
        (
            rotation.root_bits,
            np.stack([bounds[:-1], bounds[1:], bounds[:-1], bounds[1:], 0 * sizes]),
        )
    ]
    while stack:
        depth, pairs = stack.pop()
        left, left_end, right, right_end, _ = pairs
        has_mixed_labels = (run_ids[left] != run_ids[left_end - 1]) | (
            run_ids[right] != run_ids[right_end - 1]
        )
        is_disconnected = has_mixed_labels | (labels[left] != labels[right])
        is_leaf_pair = (left_end - left == 1) & (right_end - right == 1)
        is_match = (
            is_disconnected
            & is_leaf_pair
            & (np.bitwise_count(paths[left] ^ paths[right]) <= rotation.max_bits)
        )
        if is_match.any():
            labels = union_find(labels, left[is_match], right[is_match])
            run_ids = lengths_to_offsets(labels[1:] != labels[:-1])
        if (is_disconnected & ~is_leaf_pair).any():
            children = _expand_child_pairs(
                pairs[:, is_disconnected & ~is_leaf_pair],
                bit_prefix_sums(depth),
                budgets[depth],
            )
            starts = reversed(range(0, children.shape[1], _PAIR_BATCH_SIZE))
            stack += [
                (
                    depth + 1,
                    children[:, start : start + _PAIR_BATCH_SIZE].astype(np.int32),
                )
                for start in starts
            ]
    return labels


def _expand_child_pairs(
    pairs: np.ndarray, bit_prefix_sums: np.ndarray, budget: int
) -> np.ndarray:
    left, left_end, right, right_end, distances = pairs
    left_split = left_end - (bit_prefix_sums[left_end] - bit_prefix_sums[left])
    right_split = right_end - (bit_prefix_sums[right_end] - bit_prefix_sums[right])
    children = np.hstack(
        [
            [left, left_split, right, right_split, distances],
            [left_split, left_end, right_split, right_end, distances],
            [left, left_split, right_split, right_end, distances + 1],
            [left_split, left_end, right, right_split, distances + 1],
        ]
    )
    left, left_end, right, right_end, distances = children
    return children[
        :,
        (left < left_end)
        & (right < right_end)
        & (left <= right)
        & (distances <= budget),
    ]


def _join_subtrees(shard: pa.Table, rotation: BitRotation, batch_size: int) -> pa.Table:
    roots, tiles, values = (
        shard[name].to_numpy() for name in ("root", "tiles", "value")
    )
    order = np.lexsort([rotation.paths(values), tiles, roots])
    values = values[order]
    is_new_subtree = (np.diff(roots[order]) != 0) | (np.diff(tiles[order]) != 0)
    bounds = np.flatnonzero(np.concatenate([[True], is_new_subtree, [True]]))
    sizes, label_batches = np.diff(bounds), []
    for start, stop in split_ranges_by_size(sizes, batch_size):
        batch = values[bounds[start] : bounds[stop]]
        label_batches.append(
            batch[join_tries(rotation.paths(batch), sizes[start:stop], rotation)]
        )
    labels = np.concatenate(label_batches)
    return pa.table(
        {"node": values[labels != values], "neighbour": labels[labels != values]}
    )
