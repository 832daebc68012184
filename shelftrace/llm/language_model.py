"""Text scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates the uniform distribution and the maximum-likelihood estimates of every order. The
weights are bucketed by the longest context seen in training and its log2 frequency. They are fitted by
expectation-maximisation on leave-one-out counts: each training document in turn is removed from the counts and
predicted from the rest. Documents held out of training affect neither the counts nor the weights.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrace.llm.ngram_counts import BLOCK_BYTES, Block, CountedCorpus, TrainingStats
from shelftrace.runtime import materialize

DEFAULT_NGRAM_ORDER = 3
MAX_NGRAM_ORDER = 4
FREQUENCY_BUCKETS = 24

# When fitting the weights, a token's estimates are quantized to half powers of two relative to the largest one.
_QUANTIZATION_LEVELS = 32
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-4


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = DEFAULT_NGRAM_ORDER,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the documents for which `held_out` is not true, then score all documents.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known`, `train_tokens`, the log10 probabilities `base_score` (add-one
    unigram model) and `score` (interpolated model), and `perplexity`. Tokens are the ASCII-lowercased words plus an
    end token; all out-of-vocabulary words share one extra vocabulary entry. A null or empty text has only the end
    token. Rows are used for training and scoring regardless of their id. Without training data all scores are 0, and
    empty input produces empty output.
    """
    if not 1 <= order <= MAX_NGRAM_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_NGRAM_ORDER}, not {order}")
    corpus = CountedCorpus.of(docs, held_out, order, block_bytes)
    return score_corpus(corpus, fit_interpolation_weights(corpus))


def fit_interpolation_weights(corpus: CountedCorpus) -> np.ndarray:
    """Fit the weight of each order in each bucket, where order 0 is the uniform distribution.

    All training tokens are used. Tokens with the same bucket and quantized estimates are aggregated into one cell, so
    the number of cells collected to the driver is bounded by the order rather than the corpus size.
    """
    cells = corpus.apply(
        partial(_count_deleted_interpolation_cells, corpus.training),
        "cell long, n long",
    )
    cells = (
        materialize(cells.groupBy("cell").agg(F.sum("n").alias("n")))
        .toArrow()
        .sort_by("cell")
    )
    buckets, *levels = np.unravel_index(
        cells["cell"].to_numpy(), _cell_shape(corpus.order)
    )
    estimates = np.append(2 ** (-np.arange(_QUANTIZATION_LEVELS - 1) / 2), 0)[
        np.array(levels)
    ]
    return run_expectation_maximisation(estimates, buckets, cells["n"].to_numpy())


def run_expectation_maximisation(
    estimates: np.ndarray, buckets: np.ndarray, n_tokens: np.ndarray
) -> np.ndarray:
    """Fit weights by expectation-maximisation, given `n_tokens` per cell and one row of `estimates` per order.

    Each bucket gets a pseudocount of one, split evenly across its usable orders, so that no weight drops to zero.
    """
    orders = np.arange(len(estimates))
    is_usable = orders[:, None] <= np.repeat(orders, FREQUENCY_BUCKETS)
    weights = prior = is_usable / is_usable.sum(axis=0)
    for _ in range(_MAX_ITERATIONS):
        responsibilities = weights[:, buckets] * estimates
        responsibilities *= n_tokens / responsibilities.sum(axis=0)
        expected_counts = prior + [
            np.bincount(buckets, row, prior.shape[1]) for row in responsibilities
        ]
        previous_weights = weights
        weights = expected_counts / expected_counts.sum(axis=0)
        if np.abs(weights - previous_weights).max() < _TOLERANCE:
            break
    return weights


def score_corpus(corpus: CountedCorpus, weights: np.ndarray) -> DataFrame:
    """Score `corpus` with the given `weights`, returning the same columns as `score_documents`."""
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    return corpus.apply(partial(_score_block, corpus.training, weights), schema).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(corpus.training.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def _estimate_token_probabilities(
    block: Block,
    counts: list[np.ndarray],
    n_docs: int,
    n_tokens: np.ndarray,
    vocab_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's per-order estimates and bucket. The context count is that of the preceding n-gram."""
    estimates = np.zeros((len(counts) + 1, len(block.tokens)))
    estimates[0] = 1 / (vocab_size + 1)
    buckets = np.zeros(len(block.tokens), np.int32)
    context_count = n_tokens
    for order, count in enumerate(counts, start=1):
        is_seen = context_count > 0
        np.divide(count, context_count, out=estimates[order], where=is_seen)
        frequency_bucket = (
            np.minimum(np.frexp(context_count)[1], FREQUENCY_BUCKETS) - 1
            if order > 1
            else 0
        )
        buckets = np.where(
            is_seen, order * FREQUENCY_BUCKETS + frequency_bucket, buckets
        )
        context_count = block.before(count, n_docs)
    return estimates, buckets


def _count_deleted_interpolation_cells(
    training: TrainingStats,
    block: Block,
    ngrams: list[np.ndarray],
    counts: list[np.ndarray],
) -> pa.Table:
    doc_index = np.repeat(np.arange(len(block.lengths)), block.lengths)
    for ngram, count in zip(ngrams, counts):
        _, index, in_doc_counts = np.unique(
            doc_index << 32 | ngram, return_inverse=True, return_counts=True
        )
        count -= in_doc_counts[index]
    n_other_tokens = training.tokens - block.lengths[doc_index]
    estimates, cells = _estimate_token_probabilities(
        block, counts, training.docs - 1, n_other_tokens, training.vocabulary
    )
    max_estimate = estimates.max(axis=0)
    for estimate in estimates:
        level = np.rint(
            -2
            * np.log2(
                np.maximum(
                    estimate / max_estimate, 2 ** ((1 - _QUANTIZATION_LEVELS) / 2)
                )
            )
        )
        cells = cells * np.int64(_QUANTIZATION_LEVELS) + level.astype(np.int64)
    return pa.table(
        list(np.unique(cells[block.is_training], return_counts=True)), ["cell", "n"]
    )


def _cell_shape(order: int) -> tuple[int, ...]:
    return ((order + 1) * FREQUENCY_BUCKETS, *[_QUANTIZATION_LEVELS] * (order + 1))


def _score_block(
    training: TrainingStats,
    weights: np.ndarray,
    block: Block,
    _: list[np.ndarray],
    counts: list[np.ndarray],
) -> pa.Table:
    n_tokens = np.full(len(block.tokens), training.tokens)
    estimates, buckets = _estimate_token_probabilities(
        block, counts, training.docs, n_tokens, training.vocabulary
    )
    per_token = {
        "n_known": (counts[0] > 0).astype(np.int64),
        "base_score": np.log10(
            (counts[0] + 1) / (training.tokens + training.vocabulary + 1)
        ),
        "score": np.log10(
            sum(
                weight[buckets] * estimate
                for weight, estimate in zip(weights, estimates)
            )
        ),
    }
    per_doc = {
        name: np.add.reduceat(values, block.starts)
        for name, values in per_token.items()
    }
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": block.held_out,
            "n_tokens": block.lengths,
            **per_doc,
        }
    )
