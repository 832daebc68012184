from collections import Counter
from fractions import Fraction
from itertools import cycle

from pyspark.sql import functions as F

from shelftrace.llm.mixing import MixtureConfig, mix_documents, build_mix_plan
from shelftrace.llm.queries import TRAINING_MIXTURE
from tests.llm.samples import (
    to_multiset,
    make_document,
    uses_python_udf,
    to_dataframe,
    split_words,
)


def count_words_by_source(rows):
    word_counts = Counter()
    for row in rows:
        word_counts[row["source"]] += len(split_words(row["text"]))
    return word_counts


def reference_targets(rows):
    """Allocate the word budget by weight, repeatedly capping sources at their limit and redistributing the excess."""
    word_counts = count_words_by_source(rows)
    weights = dict(
        zip(
            sorted(word_counts, key=lambda source: (source is None, source)),
            cycle([3, 1, 2]),
        )
    )
    remaining_budget, capped_targets = Fraction(3, 2) * word_counts.total(), {}
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        over_limit = [
            source
            for source, allocation in allocations.items()
            if allocation > 2 * word_counts[source]
        ]
        if not over_limit:
            return capped_targets | allocations
        for source in over_limit:
            capped_targets[source] = 2 * word_counts[source]
            remaining_budget -= capped_targets[source]
            del weights[source]


def test_plan_matches_reference_targets_and_is_deterministic(spark, docs, rows):
    plan_df = build_mix_plan(docs, TRAINING_MIXTURE)
    actual = plan_df.collect()
    targets = reference_targets(rows)
    word_counts = count_words_by_source(rows)
    assert Counter((*row[:3], round(row["target"], 4)) for row in actual) == Counter(
        (
            row["doc_id"],
            len(split_words(row["text"])),
            word_counts[row["source"]],
            round(float(targets[row["source"]]), 4),
        )
        for row in rows
    )
    assert all(0 <= row["taken"] <= 2 * row["size"] for row in actual)
    rerun_rows = build_mix_plan(
        to_dataframe(spark, rows[::-1]), TRAINING_MIXTURE
    ).collect()
    assert to_multiset(rerun_rows, "doc_id", "taken") == to_multiset(
        actual, "doc_id", "taken"
    )
    assert not uses_python_udf(plan_df)


def test_mixture_meets_source_targets_to_nearest_word(docs, rows):
    mixed_df = mix_documents(docs, TRAINING_MIXTURE)
    actual = mixed_df.collect()
    originals = to_multiset(rows, "doc_id", "text")
    assert mixed_df.dtypes == docs.dtypes
    word_counts = count_words_by_source(actual)
    assert all(
        abs(word_counts[source] - target) <= 0.5
        for source, target in reference_targets(rows).items()
    )

    truncated_rows = [
        row for row in actual if (row["doc_id"], row["text"]) not in originals
    ]
    assert max(to_multiset(truncated_rows, "source").values()) == 1
    for row in truncated_rows:
        assert any(
            doc_id == row["doc_id"] and text.startswith(row["text"])
            for doc_id, text in originals
        )
        assert row["n_chars"] == len(row["text"])


def test_named_weights_upsample_listed_sources_and_exclude_others(spark):
    texts = {"a": " one  two\nthree four", "b": "five six", "c": "left out of it"}
    docs = to_dataframe(
        spark,
        [
            make_document(n, text, source=source)
            for n, (source, text) in enumerate(texts.items())
        ],
    )
    actual = mix_documents(
        docs, MixtureConfig({"a": 1, "b": 1}, scale=1.6, max_epochs=3)
    ).collect()
    assert Counter(row["text"] for row in actual) == {
        texts["a"]: 2,
        " one  two": 1,
        texts["b"]: 3,
    }


def test_heavily_duplicated_row_is_replicated_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("shelftrace.llm.mixing.COPIES_PER_PORTION", 4)
    docs = to_dataframe(spark, [make_document(None, "one two three four")] * 51)
    actual = (
        mix_documents(docs, TRAINING_MIXTURE)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert Counter(row["text"] for row in actual) == {
        "one two three four": 76,
        "one two": 1,
    }
    assert len(to_multiset(actual, "task")) > 1


def test_null_and_blank_texts_get_zero_allocation(spark):
    actual = build_mix_plan(
        to_dataframe(
            spark, [make_document(1, None), make_document(2, " ", source=None)]
        ),
        TRAINING_MIXTURE,
    ).collect()
    assert to_multiset(actual, "size", "source_size", "target", "taken") == {
        (0, 0, 0.0, 0): 2
    }


def test_empty_input_returns_no_rows(no_docs):
    assert build_mix_plan(no_docs, TRAINING_MIXTURE).collect() == []
