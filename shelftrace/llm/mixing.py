"""Mix sources according to target weights, with exact word budgets.

Each source's documents are ordered by hash, and a running total of their sizes is computed. A source contributes as
many full epochs as its budget allows, then a prefix of that order, truncated at the word where the budget runs out.
Running totals are range-partitioned, so neither a very large source nor very many sources end up in a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrace.functions.numbers import null_to_zero, integer_divide
from shelftrace.llm.corpus import (
    NON_SPACE_PATTERN,
    SPACE_PATTERN,
    WORD_PATTERN,
    join_by_lookup_size,
    row_key_columns,
    to_keyed_rows,
    null_to_empty,
    report_row_key,
)
from shelftrace.operators.running import with_row_numbers, with_running_totals
from shelftrace.runtime import materialize, materialize_with_metrics

COPIES_PER_PORTION = 50_000

_BYTES_PER_SOURCE = 64


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for how much of each source to sample.

    `weights` is either a mapping from source to weight, which excludes unlisted sources, or a sequence that is cycled
    over the sources in code point order, nulls last. A budget of `scale` times the corpus word count is allocated by
    weight. Each source is capped at `max_epochs` times its own word count; any excess is redistributed to the others.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: int = 1
    seed: int = 0


def build_mix_plan(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute how many words to sample from each row.

    Returns `doc_id`, its `size` in words, `source_size`, the source's `target`, the words `taken` and `row_hash`.
    Within a source, `taken` sums to the rounded target. A null source is treated as a separate source. A text with no
    words has size 0 and contributes nothing. Duplicate rows are counted separately. The result is deterministic given
    the rows and the seed.
    """
    sizes = materialize(
        docs.select(
            *row_key_columns(["source"]),
            F.struct(F.col("source").cast("string").alias("name")).alias("source"),
            F.regexp_count(null_to_empty(), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
        )
    )
    targets, metrics = materialize_with_metrics(
        _compute_source_targets(sizes, config),
        name_bytes=null_to_zero(F.sum(F.octet_length("source.name"))),
    )

    hashed = sizes.withColumn(
        "draw", F.xxhash64(F.lit(config.seed), "doc_id", "row_hash")
    )
    running_totals = with_running_totals(
        hashed, ["source"], ["draw", "doc_id", "row_hash"], reach=F.col("size")
    )
    joined = join_by_lookup_size(
        running_totals,
        targets,
        ["source"],
        metrics["name_bytes"] + _BYTES_PER_SOURCE * metrics["n_rows"],
    )

    size = F.col("size")
    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    remaining_budget = F.greatest(
        budget % epoch_size - (F.col("reach") - size), F.lit(0)
    )
    sampled_words = integer_divide(budget, epoch_size) * size + F.least(
        size, remaining_budget
    )
    return joined.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "row_hash",
    )


def mix_documents(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the mixed corpus, repeating each document under its original id as specified by `build_mix_plan`.

    At most one row per source is truncated, after the last word within the budget. Its `n_chars` is updated if that
    column exists. Copies of a heavily upsampled row are generated across multiple tasks.
    """
    allocations = (
        build_mix_plan(docs, config)
        .filter(F.col("taken") > 0)
        .groupBy(report_row_key())
        .agg(F.max("size").alias("size"), F.sum("taken").alias("taken"))
    )
    portions = _split_into_portions(
        to_keyed_rows(docs, ["source"], once=True).join(allocations, "key")
    )
    copies = portions.withColumn(
        "words_left", F.explode(F.sequence("taken", F.lit(1), -F.col("size")))
    )

    truncated_text = _truncate_to_words(F.col("row.text"), F.col("words_left"))
    truncated_row = F.col("row").withField("text", truncated_text)
    if "n_chars" in docs.columns:
        truncated_row = truncated_row.withField(
            "n_chars", F.length(truncated_text).cast(docs.schema["n_chars"].dataType)
        )
    row = F.when(F.col("words_left") < F.col("size"), truncated_row).otherwise(
        F.col("row")
    )
    return copies.select(F.inline(F.array(row)))


def _split_into_portions(allocations: DataFrame) -> DataFrame:
    """Cut each share `taken` into portions of at most `COPIES_PER_PORTION` copies. Only those that are cut move."""
    sampled_words = F.col("taken")
    portion_size = F.col("size") * COPIES_PER_PORTION
    split_allocations = (
        allocations.filter(sampled_words > portion_size)
        .withColumn(
            "taken", F.explode(F.sequence(sampled_words, F.lit(1), -portion_size))
        )
        .repartition(
            allocations.sparkSession.sparkContext.defaultParallelism,
            "key",
            sampled_words,
        )
        .withColumn("taken", F.least(sampled_words, portion_size))
    )
    return allocations.filter(sampled_words <= portion_size).unionByName(
        split_allocations
    )


def _compute_source_targets(sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's `target` by water-filling: its weight times a common level, capped at its limit.

    Sources saturate in order of limit per unit weight. Assuming that the first k are saturated yields a candidate
    level for the rest. No candidate exceeds the true level and one equals it, so the maximum is correct.
    """
    sources = _with_source_weights(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), config.weights
    )
    limit = F.col("source_size") * config.max_epochs
    weight = F.col("weight")
    sources, totals = materialize_with_metrics(
        sources,
        words=null_to_zero(F.sum("source_size")),
        limit=null_to_zero(F.sum(F.when(weight > 0, limit))),
    )

    reverse_saturation_order = [F.try_divide(limit, weight).desc(), "source"]
    unsaturated = with_running_totals(
        sources.filter(weight > 0),
        [],
        reverse_saturation_order,
        free_limit=limit,
        free_weight=weight,
    )
    remaining_budget = config.scale * totals["words"] - (
        totals["limit"] - F.col("free_limit")
    )
    level = unsaturated.agg(
        null_to_zero(F.max(remaining_budget / F.col("free_weight")))
    ).first()[0]
    return sources.select(
        "source",
        "source_size",
        F.least(limit.cast("double"), weight * level).alias("target"),
    )


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    name = F.col("source.name")
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(name.eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    ranked = with_row_numbers(sources, [], [name.asc_nulls_last()], "rank")
    return ranked.withColumn(
        "weight", F.get(F.lit([float(weight) for weight in weights]), weight_index)
    )


def _truncate_to_words(text: Column, n_words: Column) -> Column:
    words_with_leading_space = F.split(
        text, f"(?<={NON_SPACE_PATTERN})(?={SPACE_PATTERN})"
    )
    return F.array_join(F.slice(words_with_leading_space, 1, n_words.cast("int")), "")
