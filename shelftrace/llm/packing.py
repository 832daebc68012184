"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents and attention cost, which is the sum of its pieces' squared
lengths. Pieces are placed longest first, each into the best-fitting sequence with enough remaining capacity in all
three (Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for Vector Bin Packing", 2011).

    sequences = assemble_sequences(pack_sequences(tokenize_and_split(docs)))
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrace.llm.batches import (
    SLICE_BYTES,
    slice_batches,
    lengths_to_offsets,
    split_ranges_by_size,
)
from shelftrace.llm.corpus import null_to_empty
from shelftrace.llm.packed import split_bytes
from shelftrace.llm.tokenizing import (
    BATCH_BYTES,
    SegmentEncoder,
    Segments,
    read_tokenizer_definition,
)
from shelftrace.operators.running import with_row_numbers
from shelftrace.runtime import materialize_with_metrics, compute_num_tasks

SEQUENCE_TOKENS = 2048
PIECES_PER_SHARD = 8192


@dataclass(frozen=True)
class BestFitConfig:
    """Sequence capacities and the heuristic used to select a sequence for each piece.

    `attention` defaults to the cost of a single piece that fills the sequence. The `norm` rule selects the sequence
    whose remaining capacity would have the smallest weighted norm; `dot` selects the one whose load has the largest
    weighted dot product with the piece. `weights` apply to tokens, documents and attention, each normalized by its
    capacity.
    """

    tokens: int = SEQUENCE_TOKENS
    documents: int = 128
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: Literal["norm", "dot"] = "dot"

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place pieces in the given order and return each one's sequence and offset. Ties go to the earliest sequence."""
        capacity = np.array(
            [self.tokens, self.documents, self.attention or self.tokens**2], np.float64
        )
        weights = np.array(self.weights) / capacity**2
        demands = np.stack(
            [lengths, np.ones_like(lengths), lengths**2], axis=1
        ).astype(np.float64)
        remaining = np.repeat(capacity[:, None], len(lengths), axis=1)
        sequences = np.empty_like(lengths)
        offsets = np.empty_like(lengths)
        n_open = 0
        for index, demand in enumerate(demands):
            candidates = np.flatnonzero(
                (remaining[:, :n_open] >= demand[:, None]).all(axis=0)
            )
            if not len(candidates):
                selected, n_open = n_open, n_open + 1
            elif self.rule == "norm":
                selected = candidates[
                    np.argmin(
                        weights @ (remaining[:, candidates] - demand[:, None]) ** 2
                    )
                ]
            else:
                selected = candidates[
                    np.argmax(
                        (weights * demand)
                        @ (capacity[:, None] - remaining[:, candidates])
                    )
                ]
            sequences[index], offsets[index] = (
                selected,
                self.tokens - remaining[0, selected],
            )
            remaining[:, selected] -= demand
        return sequences, offsets


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_tokens: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append `eos_id` and split into pieces of `max_tokens`. Only the first piece can be shorter.

    Returns `doc_id`, `piece`, `start`, `length` and `ids`, encoded as little-endian uint32. A null or empty text
    produces one piece containing `eos_id`. Rows are split independently, so duplicate rows produce duplicate pieces.
    """
    definition = read_tokenizer_definition(tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches, "text", BATCH_BYTES):
            encoder = encoder or SegmentEncoder(definition)
            segments = Segments.of(batch["text"])
            encoded = encoder.encode(segments.distinct)
            for start, stop in split_ranges_by_size(
                pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
            ):
                ids, offsets = segments.gather(encoded, start, stop)
                ids_with_eos = np.insert(ids, offsets[1:], eos_id)
                yield _split_into_pieces(
                    batch["doc_id"][start:stop],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    max_tokens,
                )

    texts = docs.select(F.col("doc_id").cast("long"), null_to_empty().alias("text"))
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_sequences(
    pieces: DataFrame,
    config: BestFitConfig = BestFitConfig(),
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence, replacing any columns with these names.

    `pieces` must have `doc_id`, `piece` and `length`; other columns are passed through. Pieces are sorted by length and
    distributed round-robin to shards of at most `pieces_per_shard`, so every shard has the same length distribution
    and packs about as well as a global pass would. A piece whose attention cost alone exceeds the capacity gets its
    own sequence. Duplicate pieces are all placed, the result is deterministic, and empty input produces empty output.
    """
    rows = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("row"))
    rows, metrics = materialize_with_metrics(rows, longest=F.max("row.length"))
    if (metrics["longest"] or 0) > config.tokens:
        raise ValueError(
            f"A piece of {metrics['longest']} tokens cannot go into sequences of {config.tokens}"
        )
    n_shards = max(-(-metrics["n_rows"] // pieces_per_shard), 1)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("rank")
        sequences, offsets = config.place(
            pc.struct_field(shard["row"], "length").to_numpy().astype(np.int64)
        )
        sequence_ids = sequences * n_shards + shard["shard"][0].as_py()
        return pa.table(
            {"row": shard["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    longest_first = [F.desc("row.length"), "row.doc_id", "row.piece", F.xxhash64("row")]
    output_template = rows.select(
        "row",
        *(F.lit(None).cast("long").alias(name) for name in ("sequence_id", "offset")),
    )
    return (
        with_row_numbers(rows, [], longest_first, "rank")
        .withColumn("shard", F.col("rank") % n_shards)
        .repartition(
            compute_num_tasks(pieces.sparkSession, n_shards, per_task=8), "shard"
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, output_template.schema)
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its concatenated `ids`, and its pieces' `doc_ids` and `lengths` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    """Split documents into pieces of at most `max_tokens`, given their concatenated token `ids` and `doc_lengths`."""
    n_pieces = -(-doc_lengths // max_tokens)
    doc_index = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_index = np.arange(len(doc_index)) - lengths_to_offsets(n_pieces)[doc_index]
    stops = (
        doc_lengths[doc_index] - (n_pieces[doc_index] - 1 - piece_index) * max_tokens
    )
    lengths = np.minimum(stops, max_tokens)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": stops - lengths,
            "length": lengths,
            "ids": split_bytes(ids.astype("<u4"), lengths_to_offsets(4 * lengths)),
        }
    )
