from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelftrace.llm.packing import (
    BestFitConfig,
    assemble_sequences,
    tokenize_and_split,
    pack_sequences,
)
from shelftrace.runtime import materialize, create_small_df
from tests.llm.samples import to_multiset


@pytest.fixture(scope="module")
def pieces(docs):
    return materialize(tokenize_and_split(docs))


@pytest.fixture(scope="module")
def packed(pieces):
    return materialize(pack_sequences(pieces, pieces_per_shard=250))


def group_by_sequence(packed_df):
    sequences = defaultdict(list)
    for row in sorted(packed_df.collect(), key=lambda row: row["offset"]):
        sequences[row["sequence_id"]].append(row)
    return sequences


def test_chunks_match_reference_token_ids_with_remainder_first(packed, rows, encode):
    expected = Counter()
    for row in rows:
        token_ids = np.array([*encode(row["text"]), 0], "<u4")
        end_offsets = sorted(range(len(token_ids), 0, -2048))
        for chunk_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            expected[
                row["doc_id"],
                chunk_index,
                start,
                end - start,
                token_ids[start:end].tobytes(),
            ] += 1
    assert (
        to_multiset(
            packed.toArrow().to_pylist(), "doc_id", "piece", "start", "length", "ids"
        )
        == expected
    )


def test_sequences_are_contiguous_and_near_capacity(packed):
    lengths = []
    for chunks in group_by_sequence(packed).values():
        *offsets, length = accumulate((chunk["length"] for chunk in chunks), initial=0)
        assert [chunk["offset"] for chunk in chunks] == offsets
        lengths.append(length)
    assert max(lengths) <= 2048
    assert len(lengths) <= sum(lengths) / 2048 + 3


def test_assembled_sequences_preserve_chunk_order(packed):
    expected = {
        sequence_id: (
            b"".join(chunk["ids"] for chunk in chunks),
            [chunk["length"] for chunk in chunks],
        )
        for sequence_id, chunks in group_by_sequence(packed).items()
    }
    assert {
        row["sequence_id"]: (row["ids"], row["lengths"])
        for row in assemble_sequences(packed).collect()
    } == expected


def test_packing_is_independent_of_input_partitioning(packed):
    columns = ("doc_id", "piece", "length", "sequence_id", "offset")
    repacked_df = pack_sequences(packed.repartition(7), pieces_per_shard=250)
    assert to_multiset(repacked_df.select(*columns).collect(), *columns) == to_multiset(
        packed.select(*columns).collect(), *columns
    )


@pytest.mark.parametrize("rule", ["dot", "norm"])
def test_placement_uses_best_fit_not_first_fit(rule):
    sequence_ids, offsets = BestFitConfig(tokens=20, rule=rule).place(
        np.array([14, 9, 9, 2])
    )
    assert (sequence_ids.tolist(), offsets.tolist()) == ([0, 1, 1, 1], [0, 0, 9, 18])


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 32), max_size=60),
    st.integers(1, 5),
    st.integers(50, 1024),
    st.booleans(),
)
def test_placement_respects_capacity_limits(
    lengths, max_documents, attention_budget, use_norm
):
    lengths = np.array(sorted(lengths, reverse=True), np.int64)
    sequence_ids, _ = BestFitConfig(
        32, max_documents, attention_budget, rule="norm" if use_norm else "dot"
    ).place(lengths)
    for chunk_lengths in (
        lengths[sequence_ids == sequence_id] for sequence_id in set(sequence_ids)
    ):
        assert chunk_lengths.sum() <= 32 and len(chunk_lengths) <= max_documents
        assert (chunk_lengths**2).sum() <= attention_budget or len(chunk_lengths) == 1


def test_rejects_chunk_exceeding_sequence_length(spark):
    with pytest.raises(ValueError, match="3000 tokens"):
        pack_sequences(
            create_small_df(
                spark, [(1, 0, 3000)], "doc_id long, piece int, length long"
            )
        )


def test_empty_input_returns_no_rows(no_docs):
    assert (
        assemble_sequences(pack_sequences(tokenize_and_split(no_docs))).collect() == []
    )
