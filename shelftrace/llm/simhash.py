"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and a binary trie self-join."""

from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrace.llm.batches import map_columns
from shelftrace.llm.corpus import row_key_columns, filter_by_row_keys, null_to_empty
from shelftrace.llm.graphs import label_components
from shelftrace.llm.trie_join import TILE_VALUES, find_hamming_edges
from shelftrace.operators.joins import lookup_join
from shelftrace.runtime import materialize_with_count, materialize

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
SEED = 42


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in more than half of the XXH64 shingle hashes.

    Only ASCII letters are lowercased. Text shorter than a shingle is a single shingle; text with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within Hamming distance `max_bits`.

    Returns `doc_id`, `fingerprint`, `component_id` (the smallest id in the cluster), `kept` and `row_hash` per row.
    Fingerprints are deduplicated before the join. Null, empty and blank texts have fingerprint 0, which is matched like
    any other. Null ids sort last, duplicate rows get the same `kept` flag, and empty input returns no rows.
    """
    texts = docs.select(
        *row_key_columns(), null_to_empty().cast("binary").alias("text")
    )
    fingerprints = materialize(
        map_columns(
            texts, ["text"], "node long", partial(_fingerprint_row, shingle_words)
        )
    )

    sort_key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row_hash")
    nodes, n_nodes = materialize_with_count(
        fingerprints.groupBy("node").agg(F.min(sort_key).alias("claim"))
    )
    components = label_components(
        find_hamming_edges(
            nodes.select(F.col("node").alias("value")), n_nodes, max_bits, tile_values
        )
    )

    canonical_by_component = (
        nodes.join(components, "node")
        .groupBy("component")
        .agg(F.min("claim").alias("keeper"))
    )
    clustered_nodes = lookup_join(components, canonical_by_component, ["component"])
    canonical_by_node = nodes.join(clustered_nodes, "node", "left").select(
        "node", F.coalesce("keeper", "claim").alias("keeper")
    )
    return lookup_join(fingerprints, canonical_by_node, ["node"]).select(
        "doc_id",
        F.col("node").alias("fingerprint"),
        F.col("keeper.doc_id").alias("component_id"),
        (sort_key == F.col("keeper")).alias("kept"),
        "row_hash",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each `find_near_duplicates` cluster. Identical rows are deduplicated."""
    return filter_by_row_keys(
        docs,
        find_near_duplicates(docs, shingle_words, max_bits).filter("kept"),
        once=True,
    )


def _fingerprint_row(shingle_words: int, text: bytes) -> tuple[int]:
    return (compute_simhash(text, shingle_words),)
