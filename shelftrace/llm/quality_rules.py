"""Filter out documents whose text statistics are outliers for their language and source.

Two base rules reject very short and highly repetitive documents. The rest are converted to feature vectors and
scored by Mahalanobis distance from a minimum covariance determinant (MCD) estimate, which is robust to low-quality
documents in a source. Uses only DataFrame operations and scans the text once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrace.llm.corpus import (
    NON_SPACE_PATTERN,
    SPACE_PATTERN,
    WORD_PATTERN,
    join_by_lookup_size,
    row_key_columns,
    filter_by_row_keys,
    null_to_empty,
)
from shelftrace.llm.covariance import RobustCovarianceEstimator, chi_square_quantile
from shelftrace.operators.joins import lookup_join
from shelftrace.runtime import materialize_with_count, materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3

# Each feature is (numerator, denominator, unit, step). `step` is how much one occurrence adds to the numerator. `unit` is a
# floor on the transformed ratio's standard deviation, for low-variance groups (e.g. mostly duplicates or texts without repeats).
RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.018, 1),
    ("n_capitals", "word_chars", 0.012, 1),
    ("n_marks", "word_chars", 0.012, 1),
    ("n_dup_lines", "n_lines", 0.09, 1),
    ("n_repeat_words", "n_words", 0.09, 2 * WINDOW_WORDS),
)
LOG_WORD_LENGTH_UNIT = 0.024
# Coefficient of variation of individual word lengths.
WORD_LENGTH_SPREAD = 0.5

_ORIGIN_COLUMNS = ("lang", "source")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and for outlier detection.

    The outlier threshold is the distance that covers `coverage` of a normal distribution. A (language, source) group
    with fewer than `min_group_size` documents falls back to its language, or to the corpus if that is also too small.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    coverage: float = 0.9999
    min_group_size: int = 50


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `row_hash`, `lang`, `source` and the counts used by the quality rules for each row.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts words covered by any
    repeated n-gram of `WINDOW_WORDS` words. `n_marks` counts characters other than letters, digits and whitespace.
    """
    text, words, lines, unusual_chars = (
        F.col(name) for name in ("text", "words", "lines", "unusual")
    )
    return (
        docs.select(
            *row_key_columns(_ORIGIN_COLUMNS),
            *_ORIGIN_COLUMNS,
            null_to_empty().alias("text"),
        )
        .withColumns(
            {
                "words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
                "lines": F.filter(
                    F.split(text, "\n"), lambda line: line.rlike(NON_SPACE_PATTERN)
                ),
                "unusual": F.regexp_replace(text, rf"[a-z{SPACE_PATTERN}]+", ""),
            }
        )
        .withColumn("windows", _sorted_windows(words))
        .withColumn("repeat_starts", _repeated_window_starts(F.col("windows")))
        .select(
            "doc_id",
            "row_hash",
            *_ORIGIN_COLUMNS,
            F.size(words).cast("long").alias("n_words"),
            F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
            F.regexp_count(unusual_chars, F.lit(SYMBOL_PATTERN))
            .cast("long")
            .alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines)))
            .cast("long")
            .alias("n_dup_lines"),
            _count_covered_words(F.col("repeat_starts"))
            .cast("long")
            .alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            F.regexp_count(unusual_chars, F.lit(r"\p{Lu}"))
            .cast("long")
            .alias("n_capitals"),
            F.regexp_count(unusual_chars, F.lit(r"[^\p{L}\p{M}\p{N}]"))
            .cast("long")
            .alias("n_marks"),
        )
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `compute_text_statistics` plus `base_failed`, the robust Mahalanobis `distance` and a `kept` flag.

    The estimator is fitted on all rows that pass the base rules, including duplicates. Null or empty text has zero
    counts and fails those rules. A null language or source forms its own group. If all documents tie, all are kept.
    `distance` is null only if no document passes the base rules. Empty input returns no rows.
    """
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    scope_keys = {
        scope: F.xxhash64(
            F.to_json(F.struct(F.lit(scope), *_ORIGIN_COLUMNS[:n_columns]))
        )
        for n_columns, scope in enumerate(("corpus", "language", "origin"))
    }
    features = materialize(
        compute_text_statistics(docs).withColumns(
            {
                "base_failed": (F.col("n_words") < rules.min_words) | is_repetitive,
                "x": _feature_vector(),
                **scope_keys,
            }
        )
    )
    groups, n_origins = materialize_with_count(
        _assign_reference_groups(features, rules.min_group_size)
    )

    group_members = features.filter(~F.col("base_failed")).select(
        F.explode(F.array(*scope_keys)).alias("group"), "x"
    )
    training_points = join_by_lookup_size(
        group_members, groups.select("group").distinct(), ["group"], 32 * n_origins
    )
    estimator = RobustCovarianceEstimator(dimensions=len(RATIO_FEATURES) + 1)
    scored = estimator.distances(
        training_points,
        join_by_lookup_size(features, groups, ["origin"], 32 * n_origins),
        _noise_variance(),
    )

    is_inlier = F.col("distance") <= chi_square_quantile(
        rules.coverage, estimator.dimensions
    )
    flagged = scored.withColumns(
        {
            "kept": ~F.col("base_failed") & is_inlier,
            "distance": F.sqrt(F.abs("distance")),
        }
    )
    return flagged.drop("x", "group", *scope_keys)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as kept, preserving duplicates."""
    return filter_by_row_keys(
        docs, evaluate_quality(docs, rules).filter("kept"), _ORIGIN_COLUMNS
    )


def _sorted_windows(words: Column) -> Column:
    """Return (n-gram, start) structs sorted so duplicates are adjacent. Truncated trailing n-grams never match."""

    def build_window(_: Column, start: Column) -> Column:
        ngram = F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(WINDOW_WORDS))
        )
        return F.struct(ngram.alias("words"), start.alias("start"))

    return F.sort_array(F.transform(words, build_window))


def _repeated_window_starts(windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        return window["words"].isin(
            F.get(windows, index - 1)["words"], F.get(windows, index + 1)["words"]
        )

    return F.filter(windows, is_duplicate)["start"]


def _count_covered_words(starts: Column) -> Column:
    positions = F.transform(
        starts,
        lambda start: F.array(*(start + offset for offset in range(WINDOW_WORDS))),
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _feature_vector() -> Column:
    """Build the scaled feature vector. The arcsine square root transform stabilises the variance of the ratios."""

    def ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(denominator, F.lit(1))

    scaled_ratios = (
        F.asin(F.sqrt(ratio(numerator, denominator))) / unit
        for numerator, denominator, unit, _ in RATIO_FEATURES
    )
    return F.array(
        F.log1p(ratio("word_chars", "n_words")) / LOG_WORD_LENGTH_UNIT, *scaled_ratios
    )


def _noise_variance() -> Column:
    """Return unit variance plus sampling variance, so one symbol or duplicate line does not flag a short text."""

    def variance(per_item_variance: float, denominator: str, unit: float) -> Column:
        return 1 + per_item_variance / unit**2 / F.greatest(denominator, F.lit(1))

    ratio_variances = (
        variance(step / 4, denominator, unit)
        for _, denominator, unit, step in RATIO_FEATURES
    )
    return F.array(
        variance(WORD_LENGTH_SPREAD**2, "n_words", LOG_WORD_LENGTH_UNIT),
        *ratio_variances,
    )


def _assign_reference_groups(features: DataFrame, min_size: int) -> DataFrame:
    """Map each `origin` to the most specific `group` (origin, language or corpus) with enough documents to fit."""
    origin_counts = features.groupBy("corpus", "language", "origin").agg(
        F.count_if(~F.col("base_failed")).alias("in_origin")
    )
    language_counts = origin_counts.groupBy("language").agg(
        F.sum("in_origin").alias("in_language")
    )
    eligible_groups = (
        F.when(F.col(f"in_{scope}") >= min_size, F.col(scope))
        for scope in ("origin", "language")
    )
    group = F.coalesce(*eligible_groups, "corpus").alias("group")
    return lookup_join(origin_counts, language_counts, ["language"]).select(
        "origin", group
    )
