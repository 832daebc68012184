from collections import Counter

import numpy as np
import pytest

from shelftrace.llm.covariance import RobustCovarianceEstimator, chi_square_quantile
from shelftrace.llm.quality_rules import evaluate_quality, compute_text_statistics
from shelftrace.llm.queries import quality_outliers, read_table
from shelftrace.runtime import create_small_df
from tests.llm.samples import (
    to_multiset,
    make_document,
    generate_text,
    uses_python_udf,
    to_dataframe,
    split_words,
)


def plain_statistics(row):
    words = split_words(row["text"])
    text = row["text"] or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols, n_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        row["doc_id"],
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_text_statistics_match_reference(docs, rows):
    quality_df = evaluate_quality(docs)
    actual = quality_df.collect()
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert to_multiset(actual, *columns) == Counter(map(plain_statistics, rows))
    assert set(to_multiset(actual, "base_failed", "kept")) == {
        (True, False),
        (False, False),
        (False, True),
    }
    assert all(
        row["kept"] for row in actual if row["lang"] is None or row["source"] is None
    )
    assert not uses_python_udf(quality_df) and not uses_python_udf(
        compute_text_statistics(docs)
    )


def test_filter_agrees_with_quality_labels(spark, datasets):
    data_dir = datasets["larger_sample"]
    labelled_df = quality_outliers(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion_matrix = to_multiset(
        labelled_df.filter("not base_failed").collect(), "quality", "kept"
    )
    assert confusion_matrix[1, True] >= 0.99 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert (
        confusion_matrix[0, False]
        >= 0.95 * (confusion_matrix[0, False] + confusion_matrix[0, True])
        > 0
    )


def test_per_source_baselines_are_robust_to_contamination(spark):
    # Synthetic uppercase texts make up a third of one source and all of another.
    web_docs = [
        make_document(
            n, generate_text(n, 100).upper() if n % 3 == 0 else generate_text(n, 100)
        )
        for n in range(90)
    ]
    uppercase_docs = [
        make_document(n, generate_text(n, 100).upper(), source="telegrams")
        for n in range(100, 160)
    ]
    duplicate_docs = [
        make_document(n, generate_text(0, 100), source="mirror")
        for n in range(200, 260)
    ]
    tiny_source_docs = [
        make_document(n, generate_text(n, 100).replace(" ", " | "), source="tiny")
        for n in range(300, 303)
    ]
    actual = evaluate_quality(
        to_dataframe(
            spark, web_docs + uppercase_docs + duplicate_docs + tiny_source_docs
        )
    ).collect()
    assert {row["doc_id"] for row in actual if not row["kept"]} == {
        *range(0, 90, 3),
        300,
        301,
        302,
    }


def test_rejects_repetitive_text_in_source_without_repetition(spark):
    # Synthetic repetition cases: many duplicate lines, a long repeated passage, and one incidental duplicate line.
    baseline_docs = [make_document(n, generate_text(n, 600)) for n in range(80)]
    lines = [f"{line}\nkilomu" for line in generate_text(100, 600).split("\n")]
    repetitive_docs = [
        make_document(100, "\n".join(lines) + "\nkilomu" * 25),
        make_document(
            101,
            generate_text(101, 480) + " " + generate_text(101, 120).replace("\n", " "),
        ),
        make_document(102, generate_text(102, 60) + "\nkilomu" * 2),
    ]
    actual = evaluate_quality(
        to_dataframe(spark, baseline_docs + repetitive_docs)
    ).collect()
    assert not any(row["base_failed"] for row in actual)
    assert {row["doc_id"] for row in actual if not row["kept"]} == {100, 101}


def test_estimator_recovers_mahalanobis_distances_despite_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[900.0, 800, 0], [800, 900, 0], [0, 0, 400]])
    inliers = rng.multivariate_normal([0, 0, 0], covariance, 3000)
    outliers = rng.multivariate_normal([70, -70, 0], covariance, 900)
    values = np.vstack([inliers, outliers])
    points_df = create_small_df(
        spark, enumerate(values.tolist()), "n int, x array<double>"
    ).selectExpr("*", "1 AS group")
    actual = np.sqrt(
        [
            row["distance"]
            for row in RobustCovarianceEstimator(3)
            .distances(points_df, points_df)
            .orderBy("n")
            .collect()
        ]
    )
    expected = np.sqrt(
        np.einsum("ij,jk,ik->i", values, np.linalg.inv(covariance), values)
    )
    np.testing.assert_allclose(actual, expected, rtol=0.1, atol=0.1)


def test_chi_square_quantiles_match_tabulated_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)


def test_distance_is_null_when_all_texts_fail_base_rules(spark):
    actual = evaluate_quality(
        to_dataframe(spark, [make_document(1, None), make_document(2, "too short")])
    ).collect()
    assert to_multiset(actual, "kept", "distance") == {(False, None): 2}
