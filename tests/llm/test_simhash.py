import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from shelftrace.llm.graphs import label_components
from shelftrace.llm.simhash import find_near_duplicates
from shelftrace.llm.trie_join import find_hamming_edges
from shelftrace.runtime import create_small_df
from tests.llm.samples import id_order, ascii_lower, split_words


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(values, max_bits):
    """Label each value with the lowest index in its connected component, using all-pairs Hamming distances."""
    values = np.array(values, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_bits
    labels = np.arange(len(values))
    previous_labels = None
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            np.where(adjacency, labels, len(values)).min(axis=1),
            labels,
        )
    return labels


def generate_random_walks(seed, max_flips):
    """Generate 64-bit values from random bit-flip walks, plus a dense cluster that varies only in the low bits."""
    rng, values = random.Random(seed), {0, 2**64 - 1}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 30)):
            values.add(
                value := value
                ^ sum(
                    1 << bit for bit in rng.sample(range(64), rng.randint(1, max_flips))
                )
            )
    return sorted(values | {value ^ rng.getrandbits(20) for _ in range(300)})


def test_components_match_all_pairs_reference(docs, rows):
    rows = sorted(rows, key=id_order)
    fingerprints = [reference_fingerprint(row["text"]) for row in rows]
    expected = Counter(
        (
            row["doc_id"],
            fingerprint,
            rows[canonical_index]["doc_id"],
            row == rows[canonical_index],
        )
        for row, fingerprint, canonical_index in zip(
            rows, fingerprints, reference_connected_components(fingerprints, 4)
        )
    )
    actual = find_near_duplicates(docs).collect()
    assert (
        Counter(
            (row[0], row["fingerprint"] % 2**64, row["component_id"], row["kept"])
            for row in actual
        )
        == expected
    )
    assert {row["doc_id"] for row in actual if row["component_id"] == 9004} == {
        9004,
        9005,
        9006,
    }
    assert {row["doc_id"] for row in actual if row["fingerprint"] == 0} == {
        9001,
        9002,
        9003,
    }


@pytest.mark.parametrize(
    ("max_bits", "tile_values"), [(4, 10_000), (4, 40), (7, 100), (0, 100)]
)
def test_trie_join_preserves_connected_components(spark, max_bits, tile_values):
    values = generate_random_walks(max_bits + tile_values, max_bits + 1)
    signed_values = np.array(values, np.uint64).view(np.int64).tolist()
    values_df = create_small_df(spark, zip(signed_values), "value long")
    labels = dict(
        label_components(
            find_hamming_edges(values_df, len(values), max_bits, tile_values)
        ).collect()
    )
    first_index_by_label = {}
    actual = [
        first_index_by_label.setdefault(labels.get(value, value), index)
        for index, value in enumerate(signed_values)
    ]
    assert actual == reference_connected_components(values, max_bits).tolist()


def test_dense_cluster_produces_sparse_graph(spark):
    n_values = 2**15
    assert (
        find_hamming_edges(spark.range(n_values).toDF("value"), n_values, 4).count()
        < 5 * n_values
    )


def test_empty_input_returns_no_rows(no_docs):
    assert find_near_duplicates(no_docs).collect() == []
