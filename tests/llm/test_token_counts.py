import os
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelftrace.llm.token_counts import (
    PrefixTokenCounter,
    longest_prefix_within,
    compute_prefix_token_counts,
    prefix_token_count,
    total_tokens,
)
from shelftrace.llm.tokenizing import (
    SegmentEncoder,
    Segments,
    read_tokenizer_definition,
)
from tests.llm.samples import to_multiset, make_document, to_dataframe

FRAGMENTS = [
    *"a e l r s v th ing The tion 1 23 é ß 漢 😀 , . ... ! - < | ' 's 're 'll 've <|endoftext|> <|endof".split(),
    *" \n\t\r  　\x85\x1ć",
    "  ",
    "\n\n",
]
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=14
).map("".join)


@pytest.fixture(scope="module")
def counter():
    return PrefixTokenCounter(read_tokenizer_definition())


@pytest.fixture(scope="module")
def encoder():
    return SegmentEncoder(read_tokenizer_definition())


@settings(max_examples=1000, deadline=None)
@given(texts=st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=3))
def test_segment_token_ids_and_prefix_counts_match_full_text_encoding(
    counter, encoder, encode, texts
):
    segments = Segments.of(pa.array(["skipped", *texts])[1:])
    count_deltas = pa.array(
        list(map(counter.steps, segments.distinct.to_pylist())), pa.list_(pa.int32())
    )
    token_ids = encoder.encode(segments.distinct)
    for index, text in enumerate(texts):
        assert segments.gather(token_ids, index, index + 1)[0].tolist() == encode(text)
        counts = accumulate(segments.gather(count_deltas, index, index + 1)[0].tolist())
        assert list(counts) == [
            len(encode(text[: end + 1])) for end in range(len(text))
        ]


def test_token_counts_match_reference_tokenizer(docs, rows, encode):
    counts_df = compute_prefix_token_counts(docs).select(
        "*", total_tokens().alias("total"), prefix_token_count(100).alias("head")
    )
    texts = [(row["doc_id"], row["text"] or "") for row in rows]
    expected = [
        (doc_id, len(text.encode()), len(encode(text)), len(encode(text[:100])))
        for doc_id, text in texts
    ]
    assert to_multiset(
        counts_df.drop("prefix_tokens").collect(), "doc_id", "n_bytes", "total", "head"
    ) == to_multiset(expected, 0, 1, 2, 3)


def test_longest_prefix_within_budget_handles_non_monotonic_counts(spark, encode):
    text = "We're nevertheless  understanding\n\n<|endoftext|>é😀"
    expected_counts = [len(encode(text[:end])) for end in range(len(text) + 1)]
    assert expected_counts != sorted(expected_counts)
    budgets = range(-1, max(expected_counts) + 1)
    counts_df = compute_prefix_token_counts(
        to_dataframe(spark, [make_document(1, text)])
    )
    actual_counts, *prefix_lengths = counts_df.select(
        "prefix_tokens", *map(longest_prefix_within, budgets)
    ).first()
    assert actual_counts == expected_counts
    assert prefix_lengths == [
        max((end for end, n in enumerate(expected_counts) if n <= budget), default=None)
        for budget in budgets
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert compute_prefix_token_counts(no_docs).collect() == []


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_rejects_unsupported_tokenizer_types(name):
    with pytest.raises(ValueError, match="byte-level BPE"):
        read_tokenizer_definition(os.path.join(os.environ["TOKENIZER_DIR"], name))
