"""Classify document quality by combining a text model with site-level priors, using hierarchical empirical Bayes.

A logistic regression scores each text as a log likelihood ratio. The prior is the rate of good documents under its
path, shrunk towards the host rate, which is in turn shrunk towards the corpus rate. Shrinkage strength is estimated
from the variance between paths and between hosts. Every level is computed with grouped sums over all rows.
"""

import math
import operator
import zlib
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrace.functions.numbers import null_to_zero
from shelftrace.llm.batches import map_columns
from shelftrace.llm.corpus import join_by_lookup_size, null_to_empty
from shelftrace.operators.joins import lookup_join
from shelftrace.runtime import materialize, materialize_with_metrics

MAX_TRAINING_ROWS = 10_000

_WORD_BUCKETS = 256
_L2_PENALTY = 0.01
_NEWTON_STEPS = 30
# Lower and upper bounds on each level's prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTH_RANGE = (1.0, 10_000.0)


def extract_text_features(text: bytes) -> np.ndarray:
    """Return square-rooted byte and hashed-word frequencies, repetition and length features, and a bias term."""
    words = text.lower().split()
    lines = text.splitlines()
    n_words = max(len(words), 1)
    byte_frequencies = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        len(text), 1
    )
    buckets = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % _WORD_BUCKETS
    summary_features = [
        1 - len(set(words)) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        1 - len(set(lines)) / max(len(lines), 1),
        math.log(n_words) / 10,
        1,
    ]
    word_frequencies = np.bincount(buckets, minlength=_WORD_BUCKETS) / n_words
    return np.concatenate(
        [np.sqrt(byte_frequencies), np.sqrt(word_frequencies), summary_features],
        dtype=np.float32,
    )


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return `doc_id`, `text_probability`, `host_rate`, `path_rate`, the posterior `probability` and `kept` per row.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad). Null labels are ignored and duplicates are averaged.
    The regression is fitted on at most `max_training_rows` labelled rows, sampled by hash. Each document contributes
    its label, or `text_probability` if unlabelled, to the leave-one-out site rates. A null host or path forms its own
    group, and null text is treated as empty. A probability of exactly 0.5 is kept, so with no labels all rows are kept.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(host).alias("host"),
        F.xxhash64(F.xxhash64(host), path).alias("path"),
        null_to_empty().cast("binary").alias("text"),
    )
    doc_labels = labels.dropna(subset=["doc_id", "quality"]).groupBy(
        F.col("doc_id").cast("long").alias("doc_id")
    )
    doc_labels = doc_labels.agg(
        F.avg((F.col("quality") > 0).cast("double")).alias("label")
    )
    weights, prior_log_odds = _fit_classifier(texts, doc_labels, max_training_rows)

    scored = map_columns(
        texts, ["text"], "evidence double", partial(_score_text, weights)
    )
    scored = materialize(
        lookup_join(scored, doc_labels, ["doc_id"], "left")
        .withColumn("text_probability", _sigmoid(F.col("evidence") + prior_log_odds))
        .withColumn("belief", F.coalesce("label", "text_probability"))
    )
    with_rates = _with_site_rates(scored)
    posterior = _sigmoid(
        F.col("evidence") + F.ln(F.col("path_rate") / (1 - F.col("path_rate")))
    )
    return with_rates.select(
        "doc_id",
        "text_probability",
        "host_rate",
        "path_rate",
        posterior.alias("probability"),
    ).withColumn("kept", F.col("probability") >= 0.5)


def _fit_classifier(
    texts: DataFrame, doc_labels: DataFrame, max_rows: int
) -> tuple[np.ndarray, float]:
    """Fit the logistic regression by Newton's method. Return its weights and the training sample's prior log odds."""
    sampled_labels = (
        doc_labels.join(texts.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    labelled = join_by_lookup_size(
        texts, sampled_labels, ["doc_id"], 32 * max_rows
    ).select("doc_id", "label", "text")
    examples = map_columns(
        labelled,
        ["text"],
        "x binary",
        lambda text: (extract_text_features(text).tobytes(),),
    )
    sample = (
        examples.groupBy("doc_id", "label")
        .agg(F.min("x").alias("x"))
        .toArrow()
        .sort_by("doc_id")
    )

    y = sample["label"].to_numpy()
    x = np.frombuffer(b"".join(sample["x"].to_pylist()), np.float32).reshape(
        len(y), len(extract_text_features(b""))
    )
    prior_log_odds = math.log((y.sum() + 1) / (len(y) - y.sum() + 1))
    weights = np.zeros(x.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = (1 + np.tanh((x @ weights + prior_log_odds) / 2)) / 2
        hessian = (x.T * (predicted * (1 - predicted))) @ x + _L2_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, x.T @ (y - predicted) - _L2_PENALTY * weights)
        # Damp the update, since a full Newton step can overshoot far from the optimum.
        max_logit_change = np.abs(x @ step).max(initial=0)
        weights += step / max(max_logit_change / 4, 1)
        if max_logit_change < 1e-3:
            break
    return weights, prior_log_odds


def _with_site_rates(scored: DataFrame) -> DataFrame:
    soft_label = F.col("belief")
    n = F.col("n")
    n_good = F.col("good")
    aggregations = (
        F.sum(F.lit(1.0)).alias("n"),
        F.sum(soft_label).alias("good"),
        F.sum(soft_label * soft_label).alias("squares"),
    )
    explained_sum_squares = null_to_zero(F.sum(n_good * n_good / n))
    path_stats, path_metrics = materialize_with_metrics(
        scored.groupBy("host", "path").agg(*aggregations),
        explained=explained_sum_squares,
        **{name: null_to_zero(F.sum(name)) for name in ("n", "good", "squares")},
    )
    host_stats, host_metrics = materialize_with_metrics(
        path_stats.groupBy("host").agg(
            F.sum(n).alias("n"),
            F.sum(n_good).alias("good"),
            F.sum(n * n).alias("path_pairs"),
        ),
        explained=explained_sum_squares,
        path_sizes=null_to_zero(F.sum(F.col("path_pairs") / n)),
        host_pairs=null_to_zero(F.sum(n * n)),
    )

    def estimate_prior_strength(
        metrics: dict, n_parents: int, parent_sum_squares: float, size_correction: float
    ) -> float:
        """Estimate a level's ratio of within-group to between-group variance by the method of moments."""
        within_variance = (path_metrics["squares"] - metrics["explained"]) / max(
            path_metrics["n"] - metrics["n_rows"], 1
        )
        excess_sum_squares = (
            metrics["explained"]
            - parent_sum_squares
            - (metrics["n_rows"] - n_parents) * within_variance
        )
        ratio = (
            within_variance * (path_metrics["n"] - size_correction) / excess_sum_squares
            if excess_sum_squares > 1e-9
            else math.inf
        )
        return float(np.clip(ratio, *_PRIOR_STRENGTH_RANGE))

    n_docs = max(path_metrics["n"], 1)
    host_strength = estimate_prior_strength(
        host_metrics,
        1,
        path_metrics["good"] ** 2 / n_docs,
        host_metrics["host_pairs"] / n_docs,
    )
    path_strength = estimate_prior_strength(
        path_metrics,
        host_metrics["n_rows"],
        host_metrics["explained"],
        host_metrics["path_sizes"],
    )

    def add_smoothed_rate(
        df: DataFrame,
        level: str,
        group_stats: DataFrame,
        prior: Column,
        prior_strength: float,
    ) -> DataFrame:
        rate = (prior * prior_strength + n_good - soft_label) / (prior_strength + n - 1)
        joined = join_by_lookup_size(
            df,
            group_stats.select(level, n, n_good),
            [level],
            48 * path_metrics["n_rows"],
        )
        clipped_rate = F.least(F.greatest(rate, F.lit(1e-9)), F.lit(1 - 1e-9))
        return joined.withColumn(f"{level}_rate", clipped_rate).drop("n", "good")

    corpus_rate = F.lit((path_metrics["good"] + 1) / (path_metrics["n"] + 2))
    with_host_rates = add_smoothed_rate(
        scored, "host", host_stats, corpus_rate, host_strength
    )
    return add_smoothed_rate(
        with_host_rates, "path", path_stats, F.col("host_rate"), path_strength
    )


def _score_text(weights: np.ndarray, text: bytes) -> tuple[float]:
    return (float(extract_text_features(text) @ weights),)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
