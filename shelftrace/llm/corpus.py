"""Shared operator utilities: word patterns, row keys, and joining results back to their documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftrace.operators.joins import lookup_join

SPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_SPACE_PATTERN = r"[^\x20\x09-\x0D]"
WORD_PATTERN = f"{NON_SPACE_PATTERN}+"

BROADCAST_BYTES = 16 * 2**20


def null_to_empty(column: str = "text") -> Column:
    """Cast `column` to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def row_key_columns(columns: Sequence[str] = ()) -> list[Column]:
    """Return `doc_id` and a `row_hash` of the text and `columns` that distinguishes rows with null or duplicate ids."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(null_to_empty(), *columns).alias("row_hash"),
    ]


def to_keyed_rows(
    docs: DataFrame, columns: Sequence[str] = (), once: bool = False
) -> DataFrame:
    """Return each document as a `row` struct with its `row_key_columns` as `key`. If `once`, deduplicate by key."""
    keyed_rows = docs.select(
        F.struct(*row_key_columns(columns)).alias("key"), F.struct("*").alias("row")
    )
    if not once:
        return keyed_rows
    dedup_window = Window.partitionBy("key").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    return (
        keyed_rows.withColumn("copy", F.row_number().over(dedup_window))
        .filter(F.col("copy") == 1)
        .drop("copy")
    )


def report_row_key() -> Column:
    """Return the `key` of the document that a report row refers to."""
    return F.struct("doc_id", "row_hash").alias("key")


def filter_by_row_keys(
    docs: DataFrame,
    row_keys: DataFrame,
    columns: Sequence[str] = (),
    once: bool = False,
) -> DataFrame:
    """Return the documents whose `row_key_columns` appear in `row_keys`. Texts are shuffled at most once."""
    return (
        to_keyed_rows(docs, columns, once)
        .join(row_keys.select(report_row_key()), "key", "left_semi")
        .select("row.*")
    )


def compute_num_shards(df: DataFrame, total_size: int, max_shard_size: int) -> int:
    """Return the session's shuffle partition count, increased if needed to keep shards within `max_shard_size`."""
    return max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        -(-total_size // max_shard_size),
    )


def join_by_lookup_size(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    lookup_bytes: int,
    how: str = "inner",
) -> DataFrame:
    """Broadcast join `lookup` if `lookup_bytes` is small; otherwise use a sort-merge join that can split skewed keys."""
    if lookup_bytes <= BROADCAST_BYTES:
        return df.join(F.broadcast(lookup), list(on), how)
    return lookup_join(df, lookup.hint("merge"), on, how)
