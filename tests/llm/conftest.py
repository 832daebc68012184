"""Fixtures for the corpus operator tests, combining sample documents with edge cases."""

import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from shelftrace.llm.tokenizing import DEFAULT_TOKENIZER
from tests.llm.samples import make_edge_case_documents, to_dataframe


@pytest.fixture(scope="session")
def rows(datasets):
    """Return the sample and edge-case documents as dicts."""
    return (
        pq.read_table(os.path.join(datasets["sample"], "documents.parquet")).to_pylist()
        + make_edge_case_documents()
    )


@pytest.fixture(scope="session")
def docs(spread, rows):
    """Return `rows` as a multi-partition DataFrame with extra columns that collide with the operators' column names."""
    return to_dataframe(spread, rows)


@pytest.fixture(scope="session")
def no_docs(spark):
    return to_dataframe(spark, [])


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that gets a text's token ids directly from the tokenizer library."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
