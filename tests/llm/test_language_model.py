import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelftrace.llm.batches import lengths_to_offsets
from shelftrace.llm.language_model import (
    FREQUENCY_BUCKETS,
    fit_interpolation_weights,
    run_expectation_maximisation,
    score_corpus,
    score_documents,
)
from shelftrace.llm.ngram_counts import CountedCorpus
from shelftrace.llm.packed import decode_varints, encode_varints
from tests.llm.samples import make_document, ascii_lower, to_dataframe, split_words


def is_held_out(row):
    return row["doc_id"] is not None and row["doc_id"] % 7 == 2


def trigrams(row):
    tokens = [" start", " start", *split_words(ascii_lower(row["text"])), " end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceModel:
    """Reference trigram model that stores n-gram and context counts in dicts."""

    def __init__(self, rows):
        ngrams = [
            trigram[start:]
            for row in rows
            for trigram in trigrams(row)
            for start in range(3)
        ]
        self.ngrams = Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)
        self.words = [ngram[0] for ngram in self.ngrams if len(ngram) == 1]

    def estimates(self, trigram, excluded=None):
        probs = [1 / (len(self.words) + 1), 0, 0, 0]
        bucket = 0
        for order in (1, 2, 3):
            ngram = trigram[-order:]
            if context_count := self.contexts[ngram[:-1]] - (
                excluded.contexts[ngram[:-1]] if excluded else 0
            ):
                probs[order] = (
                    self.ngrams[ngram] - (excluded.ngrams[ngram] if excluded else 0)
                ) / context_count
                bucket = order * FREQUENCY_BUCKETS + (order > 1) * (
                    context_count.bit_length() - 1
                )
        return probs, bucket

    def probability(self, trigram, weights):
        probs, bucket = self.estimates(trigram)
        return weights[:, bucket] @ probs


@pytest.fixture(scope="module")
def plain(rows):
    return ReferenceModel([row for row in rows if not is_held_out(row)])


@pytest.fixture(scope="module")
def corpus(docs):
    return CountedCorpus.of(
        docs, F.pmod("doc_id", F.lit(7)) == 2, order=3, block_bytes=60_000
    )


@pytest.fixture(scope="module")
def weights(corpus):
    return fit_interpolation_weights(corpus)


@pytest.fixture(scope="module")
def scores(corpus, weights):
    return score_corpus(corpus, weights).collect()


def test_scores_match_reference_model(rows, plain, weights, scores):
    def build_expected_row(row):
        counts = [plain.ngrams[trigram[2:]] for trigram in trigrams(row)]
        total = plain.contexts[()]
        base_score = sum(
            math.log10((count + 1) / (total + len(plain.words) + 1)) for count in counts
        )
        score = sum(
            math.log10(plain.probability(trigram, weights)) for trigram in trigrams(row)
        )
        return (
            row["doc_id"] or 0,
            is_held_out(row),
            len(counts),
            np.count_nonzero(counts),
            total,
            base_score,
            score,
        )

    actual = sorted((row["doc_id"] or 0, *row[1:7]) for row in scores)
    np.testing.assert_allclose(actual, sorted(map(build_expected_row, rows)), rtol=1e-9)


def test_leave_one_out_likelihood_matches_unquantized_fit(rows, plain, weights):
    doc_models = ((row, ReferenceModel([row])) for row in rows if not is_held_out(row))
    events = (
        plain.estimates(trigram, doc_model)
        for row, doc_model in doc_models
        for trigram in trigrams(row)
    )
    event_counts = Counter((*probs, bucket) for probs, bucket in events)
    table = np.array(list(event_counts)).T
    n_tokens = np.array(list(event_counts.values()))
    estimates = table[:-1]
    buckets = table[-1].astype(int)

    def mean_log_likelihood(mixture):
        return np.average(
            np.log((mixture[:, buckets] * estimates).sum(axis=0)), weights=n_tokens
        )

    assert mean_log_likelihood(weights) == pytest.approx(
        mean_log_likelihood(run_expectation_maximisation(estimates, buckets, n_tokens)),
        abs=2e-3,
    )
    assert (
        mean_log_likelihood(weights)
        > mean_log_likelihood((weights > 0) / (weights > 0).sum(axis=0)) + 0.05
    )


@pytest.mark.parametrize(
    "context",
    [(" start", " start"), ("of", "the"), ("never seen", "the"), ("of", "never seen")],
)
def test_probabilities_sum_to_one(plain, weights, context):
    assert sum(
        plain.probability((*context, word), weights)
        for word in [*plain.words, " unknown"]
    ) == pytest.approx(1)


def test_model_beats_unigram_baseline_on_held_out_documents(scores):
    held_out = [row for row in scores if row["held_out"] and 0 <= row["doc_id"] < 9000]
    assert sum(row["score"] for row in held_out) > sum(
        row["base_score"] for row in held_out
    )


def test_weights_are_independent_of_held_out_documents_and_block_size(
    spark, rows, weights
):
    train_df = to_dataframe(spark, [row for row in rows if not is_held_out(row)])
    np.testing.assert_allclose(
        fit_interpolation_weights(CountedCorpus.of(train_df, F.lit(False), order=3)),
        weights,
    )


@given(
    st.lists(
        st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300), min_size=1),
        min_size=1,
    )
)
def test_varints_round_trip_with_reordered_groups(groups):
    encoded = encode_varints(
        np.concatenate(groups), lengths_to_offsets([len(group) for group in groups])
    )
    assert decode_varints(pa.chunked_array([encoded[::-1]])).tolist() == sum(
        reversed(groups), []
    )


def test_scores_are_zero_without_training_data(spark):
    [row] = score_documents(
        to_dataframe(spark, [make_document(1, "a b")]), F.lit(True), order=2
    ).collect()
    assert tuple(row) == (1, True, 3, 0, 0, 0.0, 0.0, 1.0)


def test_empty_input_returns_no_rows(no_docs):
    assert score_documents(no_docs, F.lit(False)).collect() == []
