import hashlib
from collections import Counter, defaultdict

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelftrace.llm.chunk_dedup import (
    split_into_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from shelftrace.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.llm.samples import to_multiset, id_order, generate_text, split_words


def reference_groups(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (-len(row["text"] or ""), id_order(row))):
        groups["".join(split_words(row["text"]))].append(row)
    return groups


@pytest.mark.parametrize(
    "settings",
    [{}, {"digest_bits": 1, "chunk_bytes": 512}],
    ids=["usual", "colliding digests"],
)
def test_duplicate_groups_match_full_text_comparison(docs, rows, settings):
    expected = Counter(
        (
            row["doc_id"],
            group[0]["doc_id"],
            len(group),
            row == group[0],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, group in reference_groups(rows).items()
        for row in group
    )
    actual = find_exact_duplicates(docs, **settings).collect()
    assert (
        to_multiset(actual, "doc_id", "keep_id", "group_size", "kept", "text_sha256")
        == expected
    )
    canonical_ids = {row["doc_id"]: row["keep_id"] for row in actual}
    assert [canonical_ids[doc_id] for doc_id in (9001, 9004, 9006, 9008)] == [
        9003,
        9005,
        9006,
        9007,
    ]


def test_deduplication_keeps_one_unmodified_row_per_group(docs, rows):
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df.collect(), "doc_id", "text") == to_multiset(
        (g[0] for g in reference_groups(rows).values()), "doc_id", "text"
    )


def test_query_matches_reference_sql(spark, datasets):
    data_dir = datasets["larger_sample"]
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(EXACT_DUPLICATES_SQL).order("doc_id").to_arrow_table()
    assert (
        exact_duplicates(spark, data_dir).toArrow().sort_by("doc_id").to_pylist()
        == expected.to_pylist()
    )


def test_empty_input_returns_no_rows(no_docs):
    assert find_exact_duplicates(no_docs).collect() == []


@given(st.binary(max_size=600), st.integers(1, 64))
def test_chunking_is_lossless_and_respects_size_bounds(content, chunk_bytes):
    chunks = split_into_chunks(content, chunk_bytes)
    assert b"".join(chunks) == content
    assert all(0 < len(chunk) <= 4 * chunk_bytes for chunk in chunks)
    assert all(len(chunk) >= chunk_bytes // 4 for chunk in chunks[:-1])


def test_insertion_changes_only_nearby_chunks():
    content = generate_text(0, 20_000).encode()
    before = set(split_into_chunks(content))
    after = set(split_into_chunks(b"inserted" + content))
    assert len(before) > 50
    assert len(after - before) <= 2
