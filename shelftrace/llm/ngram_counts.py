"""Compute the training counts of the n-grams ending at each token of a corpus.

One row per token would shuffle many times the corpus size, so documents are stored in blocks of packed token ids. Each
block sends its distinct n-grams and their local counts to the shards that own their hash ranges, and receives the
global counts in the same order. A frequent n-gram therefore costs its shard only one entry per block, no counts are
pruned, and no task holds more than one block or shard. N-grams are identified by 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrace.functions.numbers import null_to_zero
from shelftrace.llm.batches import slice_batches, lengths_to_offsets
from shelftrace.llm.corpus import null_to_empty, compute_num_shards
from shelftrace.llm.packed import (
    compress,
    decompress,
    join_bytes,
    decode_varints,
    split_bytes,
    encode_varints,
)
from shelftrace.operators.joins import union_all
from shelftrace.runtime import materialize_with_metrics

BLOCK_BYTES = 6 * 2**20
TOKENS_PER_SHARD = 2_000_000

# These sentinels cannot be confused with a word, because words contain no whitespace.
_START, _END = (
    np.uint64(xxhash.xxh3_64_intdigest(marker)) for marker in (b" start", b" end")
)
_BLOCK_SCHEMA = (
    "doc_ids array<long>, held_out array<boolean>, lengths array<long>, words binary, tokens binary, "
    "n_tokens long, train_tokens long, train_docs long"
)


@dataclass(frozen=True)
class Block:
    """Concatenated documents. `lengths` holds their token counts, end token included; `tokens` indexes into `words`."""

    doc_ids: pa.Array
    held_out: np.ndarray
    lengths: np.ndarray
    words: np.ndarray
    tokens: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch | pa.Table, index: int = 0) -> "Block":
        """Deserialize the block stored at row `index` of `batch`."""
        doc_ids, held_out, lengths = (
            batch[name][index].values for name in ("doc_ids", "held_out", "lengths")
        )
        words = decompress(batch["words"][index], np.uint64)
        tokens = decompress(batch["tokens"][index], np.int32)
        return cls(
            doc_ids,
            held_out.to_numpy(zero_copy_only=False),
            lengths.to_numpy(),
            words,
            tokens,
        )

    @property
    def starts(self) -> np.ndarray:
        """The offset of each document's first token."""
        return lengths_to_offsets(self.lengths)[:-1]

    @property
    def is_training(self) -> np.ndarray:
        """A boolean mask of the tokens that belong to training documents."""
        return np.repeat(~self.held_out, self.lengths)

    def before(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag `values` by one token, using `fill_value` for the first token of each document."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and, for each token, the index of the n-gram ending at it."""
        if order == 1:
            distinct, index = np.unique(self.words, return_inverse=True)
            return distinct, index[self.tokens]
        hashes = word_hashes = self.words[self.tokens]
        for _ in range(order - 1):
            hashes = _mix_hashes(self.before(hashes, _START)) + word_hashes
        return np.unique(hashes, return_inverse=True)


@dataclass(frozen=True)
class TrainingStats:
    """The number of documents, tokens and distinct tokens in the training set."""

    docs: int
    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class CountedCorpus:
    """Materialized blocks and the training counts of their n-grams of up to `order` tokens."""

    blocks: DataFrame
    counts: DataFrame
    order: int
    training: TrainingStats

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        held_out: Column,
        order: int,
        block_bytes: int = BLOCK_BYTES,
    ) -> "CountedCorpus":
        """Count n-grams where `held_out` is not true. Tokens are the ASCII-lowercased words plus an end token."""
        is_held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
        texts = docs.select(
            F.col("doc_id").cast("long"), is_held_out, null_to_empty().alias("text")
        )
        blocks = texts.mapInArrow(partial(_make_blocks, block_bytes), _BLOCK_SCHEMA)
        blocks, totals = materialize_with_metrics(
            blocks.withColumn("block", F.monotonically_increasing_id()),
            **{
                name: null_to_zero(F.sum(name))
                for name in ("n_tokens", "train_tokens", "train_docs")
            },
        )
        n_shards = compute_num_shards(docs, totals["n_tokens"], TOKENS_PER_SHARD)
        # Materialize one order at a time, so that only one shuffle of hashes is on disk.
        counts, metrics = zip(
            *(
                materialize_with_metrics(
                    _totals(blocks, ngram_order, n_shards),
                    n=null_to_zero(F.sum("n_seen")),
                )
                for ngram_order in range(1, order + 1)
            )
        )
        training = TrainingStats(
            totals["train_docs"], totals["train_tokens"], metrics[0]["n"]
        )
        return cls(blocks, union_all(*counts), order, training)

    def apply(
        self,
        func: Callable[[Block, list[np.ndarray], list[np.ndarray]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each block, also passing each token's n-gram index and training count for every order."""
        orders = range(1, self.order + 1)

        def process_block(block_table: pa.Table, shard_counts: pa.Table) -> pa.Table:
            block, shard_counts = Block.read(block_table), shard_counts.sort_by("shard")
            indexes = [block.ngrams(order)[1] for order in orders]
            encoded_counts = (
                shard_counts.filter(pc.field("order") == order)["counts"]
                for order in orders
            )
            return func(
                block,
                indexes,
                [
                    decode_varints(totals)[index]
                    for totals, index in zip(encoded_counts, indexes)
                ],
            )

        return (
            self.blocks.groupBy("block")
            .cogroup(self.counts.groupBy("block"))
            .applyInArrow(process_block, schema)
        )


def _make_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", block_bytes):
        parts = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"]))
        is_word = pc.binary_length(parts.values).to_numpy() > 0
        offsets = lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
        encoded = parts.values.filter(is_word).cast(pa.binary()).dictionary_encode()
        word_hashes = np.fromiter(
            map(
                xxhash.xxh3_64_intdigest,
                encoded.dictionary.to_numpy(zero_copy_only=False),
            ),
            np.uint64,
        )
        lengths = np.diff(offsets) + 1
        is_training = ~batch["held_out"].to_numpy(zero_copy_only=False)
        list_columns = {
            "doc_ids": batch["doc_id"],
            "held_out": batch["held_out"],
            "lengths": lengths,
        }
        yield pa.record_batch(
            {
                **{
                    name: pa.ListArray.from_arrays([0, len(batch)], values)
                    for name, values in list_columns.items()
                },
                "words": [compress(np.append(word_hashes, _END))],
                "tokens": [
                    compress(
                        np.insert(
                            encoded.indices.to_numpy(), offsets[1:], len(word_hashes)
                        )
                    )
                ],
                "n_tokens": [lengths.sum()],
                "train_tokens": [lengths[is_training].sum()],
                "train_docs": [is_training.sum()],
            }
        )


def _totals(blocks: DataFrame, order: int, n_shards: int) -> DataFrame:
    """Return the global `counts` per block and shard. `n_seen` sums to the number of distinct training n-grams."""

    def emit_local_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, row in (
            (batch, row) for batch in batches for row in range(len(batch))
        ):
            block = Block.read(batch, row)
            hashes, index = block.ngrams(order)
            counts = np.bincount(index[block.is_training], minlength=len(hashes))
            shards, starts = np.unique(
                (hashes >> 32) * n_shards >> 32, return_index=True
            )
            offsets = np.append(starts, len(hashes))
            yield pa.record_batch(
                {
                    "block": pa.repeat(batch["block"][row], len(shards)),
                    "shard": shards.astype(np.int32),
                    "hashes": split_bytes(hashes, offsets * hashes.itemsize),
                    "counts": encode_varints(counts, offsets),
                }
            )

    def aggregate_shard(local_counts: pa.Table) -> pa.Table:
        hashes = join_bytes(local_counts["hashes"]).view(np.uint64)
        _, index = np.unique(hashes, return_inverse=True)
        totals = np.bincount(index, decode_varints(local_counts["counts"])).astype(
            np.int64
        )
        encoded_totals = encode_varints(
            totals[index],
            lengths_to_offsets(pc.binary_length(local_counts["hashes"]))
            // hashes.itemsize,
        )
        n_seen = np.where(
            np.arange(len(local_counts)) == 0, np.count_nonzero(totals), 0
        )
        return pa.table(
            {
                "block": local_counts["block"],
                "shard": local_counts["shard"],
                "counts": encoded_totals,
                "n_seen": n_seen,
            }
        )

    return (
        blocks.mapInArrow(
            emit_local_counts, "block long, shard int, hashes binary, counts binary"
        )
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            aggregate_shard, "block long, shard int, counts binary, n_seen long"
        )
        .withColumn("order", F.lit(order))
    )


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function so that n-gram hashes depend on word order. Uses the SplitMix64 constants."""
    hashes = (hashes ^ hashes >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ hashes >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ hashes >> np.uint64(31)
