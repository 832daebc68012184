"""Compute the exact token count of every prefix of each text using dynamic programming.

Truncating a text changes how its end is tokenised, so prefix counts cannot be derived from the full text's tokens.
However, a token sequence is a valid BPE encoding if and only if every adjacent pair is. The last token of a prefix is
therefore the unique token ending there that is compatible with the last token of the preceding prefix, and the count is
that prefix's count plus one (van Antwerpen and Neubeck, "So many tokens, so little time", 2024).

`compute_prefix_token_counts` builds the lookup table, which can be stored. The other functions query it in plain SQL.
"""

from collections.abc import Iterator
from itertools import accumulate, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrace.llm.batches import SLICE_BYTES, slice_batches, split_ranges_by_size
from shelftrace.llm.corpus import null_to_empty
from shelftrace.llm.tokenizing import (
    BATCH_BYTES,
    Segments,
    build_tokenizer,
    read_tokenizer_definition,
)

_PAIR_CACHE_SIZE = 500_000


def compute_prefix_token_counts(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `prefix_tokens`, where entry `k` is the token count of the first `k` code points.

    No special tokens are added, and one that appears literally in a text counts as one token. Null or empty text
    yields `[0]`, and the array grows with the text length. Rows are processed independently, regardless of their ids.
    """
    definition = read_tokenizer_definition(tokenizer_path)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in slice_batches(batches, "text", BATCH_BYTES):
            counter = counter or PrefixTokenCounter(definition)
            segments = Segments.of(batch["text"])
            segment_deltas = map(counter.steps, segments.distinct.to_pylist())
            deltas = pa.array(
                segment_deltas, pa.list_(pa.int32()), size=len(segments.distinct)
            )
            for start, stop in split_ranges_by_size(
                batch["n_bytes"].to_numpy(), SLICE_BYTES
            ):
                prefix_counts = _running_sums(*segments.gather(deltas, start, stop))
                yield batch.slice(start, stop - start).drop_columns(
                    ["text"]
                ).append_column("prefix_tokens", prefix_counts)

    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.octet_length(null_to_empty()).cast("long").alias("n_bytes"),
        null_to_empty().alias("text"),
    )
    return texts.mapInArrow(
        count_partition, "doc_id long, n_bytes long, prefix_tokens array<int>"
    )


def total_tokens(table: Column | str = "prefix_tokens") -> Column:
    """Return the token count of the full text."""
    return F.element_at(table, -1).cast("long")


def prefix_token_count(
    n_chars: Column | int, table: Column | str = "prefix_tokens"
) -> Column:
    """Return the token count of the text truncated to at most `n_chars` code points."""
    return F.get(table, F.least(F.lit(n_chars), F.size(table) - 1).cast("int")).cast(
        "long"
    )


def longest_prefix_within(
    budget: Column | int, table: Column | str = "prefix_tokens"
) -> Column:
    """Return the length in code points of the longest prefix with at most `budget` tokens.

    Counts are not monotonic: a longer prefix can have fewer tokens.
    """
    within_budget = F.transform(F.reverse(table), lambda count: count <= F.lit(budget))
    return F.size(table) - F.nullif(F.array_position(within_budget, True), F.lit(0))


class PrefixTokenCounter:
    """Computes prefix token counts for one tokenizer using dynamic programming."""

    def __init__(self, definition: str):
        tokenizer = build_tokenizer(definition)
        self._merge = tokenizer.model.tokenize
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._tokens = ahocorasick.Automaton()
        for token in tokenizer.get_vocab(with_added_tokens=False):
            self._tokens.add_word(token, token)
        self._tokens.make_automaton()
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._specials = (
            regex.compile(r"\L<names>", names=special_tokens)
            if special_tokens
            else regex.compile("(?!)")
        )
        self._may_follow: dict[tuple[str, str], bool] = {}

    def steps(self, text: str) -> list[int]:
        """Return the change in token count at each code point of `text`."""
        if len(self._may_follow) > _PAIR_CACHE_SIZE:
            self._may_follow.clear()
        deltas = []
        for special_match in self._specials.finditer(text):
            # A special token is treated as ordinary text until its last character.
            deltas += self._ordinary_steps(text[len(deltas) : special_match.end() - 1])
            deltas.append(1 - sum(deltas[special_match.start() :]))
        return deltas + self._ordinary_steps(text[len(deltas) :])

    def _ordinary_steps(self, text: str) -> list[int]:
        counts, resplit_spans, previous_start = [0], [], 0
        for symbols, (start, stop) in self._split(text):
            pretoken, base_count = text[start:stop], counts[-1]
            counts_by_byte = self._counts_by_byte(symbols)
            char_ends = (
                range(1, len(counts_by_byte))
                if pretoken.isascii()
                else accumulate(map(len, map(str.encode, pretoken)))
            )
            counts += [base_count + counts_by_byte[end] for end in char_ends]
            # A prefix is pre-tokenised differently from the full text in two cases: trailing whitespace
            # stays in one pre-token, and a truncated contraction is split.
            if start and text[start - 1 : start + 1].isspace():
                resplit_spans.append(
                    (previous_start, start + 1, counts[previous_start])
                )
            elif pretoken[0] == "'" and len(pretoken) == 3:
                resplit_spans.append((start, start + 2, base_count))
            previous_start = start
        for start, stop, base_count in resplit_spans:
            pretokens = self._split(text[start:stop])
            counts[stop] = base_count + sum(
                self._counts_by_byte(symbols)[-1] for symbols, _ in pretokens
            )
        return [after - before for before, after in pairwise(counts)]

    def _counts_by_byte(self, symbols: str) -> list[int]:
        """Return the token count of every prefix of a pre-token, given as one symbol per byte."""
        last_tokens = [""]
        counts = [0]
        pair_cache = self._may_follow
        for end, token in self._tokens.iter(symbols):
            if len(counts) > end + 1:
                continue
            start = end + 1 - len(token)
            pair = (last_tokens[start], token)
            is_valid_pair = pair_cache.get(pair)
            if is_valid_pair is None:
                merged = [bpe_token.value for bpe_token in self._merge("".join(pair))]
                is_valid_pair = pair_cache[pair] = merged == list(filter(None, pair))
            if is_valid_pair:
                last_tokens.append(token)
                counts.append(counts[start] + 1)
        return counts


def _running_sums(deltas: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return the cumulative sums of each text's range of `deltas`, with a leading zero."""
    sums = np.cumsum(np.insert(deltas, offsets[:-1], 0), dtype=np.int32)
    offsets = offsets + np.arange(len(offsets))
    sums -= np.repeat(sums[offsets[:-1]], np.diff(offsets))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), sums)
