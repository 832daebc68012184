"""Exact deduplication using content-defined chunking.

Each text is split at content-defined boundaries, every distinct chunk gets an identifier that is verified against
its bytes, and texts are compared by recipe (their ordered list of chunk identifiers). Chunk bytes are shuffled once,
after deduplication within each task. Later steps shuffle only recipes, which are about 1% of the size.
"""

import hashlib
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftrace.llm.batches import map_columns
from shelftrace.llm.corpus import (
    join_by_lookup_size,
    row_key_columns,
    filter_by_row_keys,
    null_to_empty,
)
from shelftrace.operators.joins import lookup_join
from shelftrace.runtime import materialize_with_count, materialize

CHUNK_BYTES = 1024

_ASCII_WHITESPACE = b" \t\n\v\f\r"
_WINDOW_BYTES = 8
# Fibonacci hashing: 2 ** 64 divided by the golden ratio, which distributes the window hashes evenly.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def split_into_chunks(content: bytes, chunk_bytes: int = CHUNK_BYTES) -> list[bytes]:
    """Split `content` after each eight-byte window whose hash is in the lowest `1 / chunk_bytes` of the hash range.

    Chunks are at most four times `chunk_bytes` long and, except for the last, at least a quarter of `chunk_bytes`.
    """
    min_size = max(chunk_bytes // 4, 1)
    max_size = chunk_bytes * 4
    windows = np.ndarray(
        max(len(content) - _WINDOW_BYTES, 0), "<u8", content, strides=(1,)
    )
    is_boundary = windows * np.uint64(_HASH_MULTIPLIER) <= np.uint64(
        (2**64 - 1) // chunk_bytes
    )
    chunks, start = [], 0
    for boundary in [
        *(np.flatnonzero(is_boundary) + _WINDOW_BYTES).tolist(),
        len(content),
    ]:
        while boundary - start >= min_size or start < boundary == len(content):
            stop = min(boundary, start + max_size)
            chunks.append(content[start:stop])
            start = stop
    return chunks


def build_chunk_recipes(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, digest_bits: int = 64
) -> DataFrame:
    """Return `doc_id`, `row_hash`, `n_chars`, and the `text_sha256` and `recipe` of each text with whitespace removed.

    A chunk is identified by its digest and, on a hash collision, its rank among the distinct chunks with that
    digest. Recipes are therefore equal if and only if the texts are, regardless of `digest_bits`.
    """
    texts = docs.select(
        *row_key_columns(),
        F.length(null_to_empty()).cast("long").alias("n_chars"),
        null_to_empty().cast("binary").alias("text")
    )
    chunked_docs = map_columns(
        texts,
        ["text"],
        "text_sha256 string, chunks array<binary>",
        partial(_hash_and_chunk_text, chunk_bytes),
    )

    def hash_chunk(chunk: Column) -> Column:
        return F.shiftright(F.xxhash64(chunk), 64 - digest_bits)

    chunks = chunked_docs.select(
        "text_sha256", F.posexplode("chunks").alias("position", "chunk")
    )
    chunks = chunks.withColumn("digest", hash_chunk(F.col("chunk")))
    chunks_per_digest = (
        chunks.select("digest", "chunk").distinct().groupBy("digest").count()
    )
    collisions, n_collisions = materialize_with_count(
        chunks_per_digest.filter(F.col("count") > 1).select("digest")
    )

    recipes = chunked_docs.withColumn(
        "digests", F.transform("chunks", hash_chunk)
    ).drop("chunks")
    if n_collisions:
        ranks = _rank_digest_collisions(
            join_by_lookup_size(chunks, collisions, ["digest"], 16 * n_collisions)
        )
        recipes = lookup_join(recipes, ranks, ["text_sha256"], "left")
    else:
        recipes = recipes.withColumn(
            "ranks", F.lit(None).cast("array<struct<position: int, rank: int>>")
        )
    return recipes.select(
        "doc_id",
        "row_hash",
        "n_chars",
        "text_sha256",
        F.struct("digests", "ranks").alias("recipe"),
    )


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, digest_bits: int = 64
) -> DataFrame:
    """Group texts that are identical after removing all ASCII whitespace.

    Returns `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256`, `n_chunks` and `row_hash` per row. Each group
    keeps the row with the most code points, breaking ties by smallest id, nulls last. Null, empty and blank texts
    form one group. Duplicate rows all count toward `group_size` and get the same `kept` value. Long texts simply
    produce longer recipes, and empty input produces empty output.
    """
    recipes = materialize(build_chunk_recipes(docs, chunk_bytes, digest_bits))
    sort_key = F.struct(
        (-F.col("n_chars")).alias("shortness"),
        F.isnull("doc_id").alias("no_id"),
        "doc_id",
        "row_hash",
    )
    groups = recipes.groupBy("recipe").agg(
        F.min(sort_key).alias("keeper"), F.count("*").alias("group_size")
    )
    return lookup_join(recipes, groups, ["recipe"]).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (sort_key == F.col("keeper")).alias("kept"),
        "text_sha256",
        F.size("recipe.digests").alias("n_chunks"),
        "row_hash",
    )


def drop_exact_duplicates(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Return the row that `find_exact_duplicates` keeps from each group. Duplicate rows are returned only once."""
    return filter_by_row_keys(
        docs, find_exact_duplicates(docs, chunk_bytes).filter("kept"), once=True
    )


def _hash_and_chunk_text(chunk_bytes: int, text: bytes) -> tuple[str, list[bytes]]:
    content = text.translate(None, _ASCII_WHITESPACE)
    return hashlib.sha256(content).hexdigest(), split_into_chunks(content, chunk_bytes)


def _rank_digest_collisions(chunks: DataFrame) -> DataFrame:
    """Return, per text, each colliding chunk's position and its rank among the distinct chunks with that digest."""
    rank = F.row_number().over(Window.partitionBy("digest").orderBy("chunk"))
    ranked = chunks.select("digest", "chunk").distinct().withColumn("rank", rank)
    return (
        lookup_join(chunks, ranked, ["digest", "chunk"])
        .groupBy("text_sha256")
        .agg(F.sort_array(F.collect_set(F.struct("position", "rank"))).alias("ranks"))
    )
