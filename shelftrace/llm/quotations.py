"""Reconstruct reply threads from quoted text in email and forum messages.

Lines are grouped into quote levels by their leading `>` markers. Each level is normalised, hashed and joined to its
source message in the same conversation. Full-message matching runs first, since mail clients quote whole messages;
the remaining quotes are matched on sentences and adjacent sentence pairs. The resulting trees are traversed in preorder
so every reply follows its parent. Uses only DataFrame operations, and no step collects an entire conversation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftrace.functions.numbers import integer_divide
from shelftrace.llm.corpus import join_by_lookup_size, null_to_empty
from shelftrace.llm.graphs import compute_preorder
from shelftrace.operators.joins import lookup_join, union_all
from shelftrace.runtime import materialize_with_count, materialize

MIN_MATCH_CHARS = 20
MESSAGES_PER_PART = 256
CHAT_TEMPLATE = "<|%s|>\n%s<|end|>\n"

_QUOTE_PREFIX_CHARS = " \t>"
_ATTRIBUTION_PATTERN = r"(?i)\b(?:wrote|writes|said|schrieb|a écrit|escribió) ?:\s*$"
_PASSAGE_END_PATTERN = r"[.!?\n]"
_NOISE_PATTERN = r"[^\p{L}\p{N}]+"
_SENTENCE_NOISE_PATTERN = r"[^\p{L}\p{N}.!?\n]+"
_TRIM_CHARS = " \t\r\n"


def link_replies(
    messages: DataFrame, min_match_chars: int = MIN_MATCH_CHARS
) -> DataFrame:
    """Return each message's `conv_id`, reply-order `position`, `turn`, `parent_turn`, `depth`, `role` and `text`.

    `messages` has `conv_id`, `turn` (arrival order), `role` and `text`. Each quote level is matched to the earliest
    prior message whose full text it equals. Otherwise it is matched to the prior message with the largest overlap,
    which must cover `min_match_chars` or the whole quote. Ties are broken by the number of matching adjacent sentence
    pairs, then by the earliest message if the matched passages are identical, or the latest if not. A message's parent
    is the source of its outermost matched quote. Without one, the parent is inferred from nested quotes in other
    messages, or else the message starts a new thread. Threads and siblings are ordered by `turn`.

    Quotes and their attribution lines are stripped; text without quotes is unchanged, and null text becomes empty.
    Identical rows are deduplicated. A null `conv_id` forms its own conversation. Null turns sort first, and distinct
    messages with the same turn are all kept, in a deterministic order. Empty input returns no rows.
    """
    parsed = _parse_messages(messages)
    levels = materialize(_hash_quote_levels(parsed))
    quotes = materialize(_match_full_quotes(levels))
    unmatched_quotes = quotes.filter(F.isnull("source")).drop("source")
    parents = _resolve_parents(
        union_all(
            quotes.dropna(subset=["source"]),
            _match_partial_quotes(unmatched_quotes, messages, min_match_chars),
        )
    )

    virtual_root = (
        F.col("node")
        .withField("turn", F.lit(None).cast("long"))
        .withField("digest", F.lit(None).cast("long"))
    )
    nodes = levels.select("node").distinct().join(parents, "node", "left")
    nodes = materialize(
        nodes.select(
            "node",
            F.coalesce("parent", virtual_root).alias("parent"),
            F.isnull("parent").alias("is_top"),
        )
    )

    unquoted_lines = F.filter("lines", lambda line: line["level"] == 0)
    unquoted_text = F.btrim(
        F.array_join(unquoted_lines["content"], "\n"), F.lit(_TRIM_CHARS)
    )
    has_quotes = F.exists("lines", lambda line: line["level"] > 0)
    contents = parsed.select(
        "node",
        "role",
        F.when(has_quotes, unquoted_text).otherwise(F.col("text")).alias("text"),
    )
    duplicate_rank = F.row_number().over(Window.partitionBy("node").orderBy("role"))
    return (
        contents.withColumn("copy", duplicate_rank)
        .filter(F.col("copy") == 1)
        .join(nodes.join(compute_preorder(nodes), "node"), "node")
        .select(
            "node.conv_id",
            "position",
            "node.turn",
            F.col("parent.turn").alias("parent_turn"),
            "depth",
            "role",
            "text",
        )
    )


def build_transcripts(
    linked_messages: DataFrame,
    template: str = CHAT_TEMPLATE,
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Render `link_replies` output as one `text` per conversation, with `turns` and `parent_turns` in reply order.

    `template` is formatted with the role (`unknown` if null) and the text. Conversations longer than
    `messages_per_part` are split across multiple rows, numbered by `part`.
    """
    formatted = F.format_string(
        template, F.coalesce("role", F.lit("unknown")), "text"
    ).alias("text")
    part = integer_divide(F.col("position"), F.lit(messages_per_part)).alias("part")
    return (
        linked_messages.select(
            "conv_id",
            part,
            F.struct("position", "turn", "parent_turn", "depth", formatted).alias(
                "message"
            ),
        )
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list("message")).alias("messages"))
        .select(
            "conv_id",
            "part",
            F.size("messages").alias("n_messages"),
            F.size(F.array_remove("messages.depth", 0)).alias("n_replies"),
            F.col("messages.turn").alias("turns"),
            F.col("messages.parent_turn").alias("parent_turns"),
            F.array_join("messages.text", "").alias("text"),
        )
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message into a `node` key that sorts by arrival order and `lines` tagged with their quote levels."""

    def parse_line(line: Column) -> Column:
        content = F.ltrim(line, F.lit(_QUOTE_PREFIX_CHARS))
        prefix = F.left(line, F.octet_length(line) - F.octet_length(content))
        quoted_line = F.struct(
            F.regexp_count(prefix, F.lit(">")).alias("level"), content.alias("content")
        )
        return F.when(prefix.contains(">"), quoted_line).otherwise(
            F.struct(F.lit(0).alias("level"), line.alias("content"))
        )

    def is_content(line: Column, index: Column) -> Column:
        next_line, line_after_next = (
            F.get("lines", index + offset) for offset in (1, 2)
        )
        level_after_blank = F.when(
            F.trim(next_line["content"]) == "",
            F.greatest(next_line["level"], line_after_next["level"]),
        )
        precedes_quote = (
            F.coalesce(level_after_blank, next_line["level"], F.lit(0)) > line["level"]
        )
        return ~(precedes_quote & line["content"].rlike(_ATTRIBUTION_PATTERN))

    id_columns = (F.col(name).cast("long").alias(name) for name in ("conv_id", "turn"))
    role = F.col("role").cast("string").alias("role")
    return (
        messages.select(
            F.struct(
                *id_columns, F.xxhash64("role", null_to_empty()).alias("digest")
            ).alias("node"),
            role,
            null_to_empty().alias("text"),
        )
        .withColumn("lines", F.transform(F.split("text", r"\r?\n"), parse_line))
        .withColumn("lines", F.filter("lines", is_content))
    )


def _extract_quote_levels(parsed: DataFrame, noise_pattern: str) -> DataFrame:
    """Return one `body` per message and quote level, lowercased and with `noise_pattern` matches removed."""
    level_lines = F.transform(
        "lines", lambda line: F.when(line["level"] == F.col("level"), line["content"])
    )
    # Strip spaces first: they are by far the most common noise, and a literal replace is faster than a regex.
    body = F.regexp_replace(
        F.lower(F.replace(F.array_join(level_lines, "\n", ""), F.lit(" "))),
        noise_pattern,
        "",
    )
    levels = parsed.select(
        "node", "lines", F.explode_outer(F.array_distinct("lines.level")).alias("level")
    )
    return levels.select("node", "level", body.alias("body"))


def _hash_quote_levels(parsed: DataFrame) -> DataFrame:
    """Hash each quote level into a single `passage`, or null if it has no letters or digits."""
    passage_hash = F.when(F.col("body") != "", F.xxhash64("node.conv_id", "body"))
    return _extract_quote_levels(parsed, _NOISE_PATTERN).select(
        "node", "level", passage_hash.alias("passage")
    )


def _hash_sentences(parsed: DataFrame) -> DataFrame:
    """Hash each level's sentences into `passages`, both split at line breaks and unwrapped to match rewrapped quotes.

    Each pair of adjacent sentences adds another passage, with `n_chars` set to 0.
    """

    def hash_sentence(sentence: Column) -> Column:
        return F.struct(
            F.xxhash64("node.conv_id", sentence).alias("passage"),
            F.length(sentence).alias("n_chars"),
        )

    def split_and_hash(body: Column) -> Column:
        return F.transform(
            F.array_remove(F.split(body, _PASSAGE_END_PATTERN), ""), hash_sentence
        )

    def append_pair_hashes(column_name: str) -> Column:
        def hash_pair(sentence: Column, index: Column) -> Column:
            pair_hash = F.xxhash64(
                F.get(column_name, index - 1)["passage"], sentence["passage"]
            )
            return F.when(
                index > 0,
                F.struct(pair_hash.alias("passage"), F.lit(0).alias("n_chars")),
            )

        return F.concat(
            column_name, F.array_compact(F.transform(column_name, hash_pair))
        )

    unwrapped = F.replace(F.replace("body", F.lit("\n\n"), F.lit(".")), F.lit("\n"))
    return (
        _extract_quote_levels(parsed, _SENTENCE_NOISE_PATTERN)
        .withColumns(
            {
                "cut": split_and_hash(F.col("body")),
                "unwrapped": split_and_hash(unwrapped),
            }
        )
        .select(
            "node",
            "level",
            F.array_union(
                append_pair_hashes("cut"), append_pair_hashes("unwrapped")
            ).alias("passages"),
        )
    )


def _with_source(quoted: DataFrame, unquoted: DataFrame) -> DataFrame:
    """Add each `quoted` passage's earliest `source` message, or null if none precedes the quoting message."""
    earliest_sources = unquoted.groupBy("passage").agg(F.min("node").alias("source"))
    joined = lookup_join(quoted, earliest_sources, ["passage"], "left")
    return joined.withColumn("source", F.when(_is_source_earlier(), F.col("source")))


def _is_source_earlier() -> Column:
    return F.col("source.conv_id").eqNullSafe(F.col("node.conv_id")) & (
        F.col("source") < F.col("node")
    )


def _match_full_quotes(levels: DataFrame) -> DataFrame:
    """Match each quote level of each `node` to the `source` message it quotes in full, or null if there is none."""
    non_empty = levels.dropna(subset=["passage"])
    quoted = non_empty.filter(F.col("level") > 0).distinct()
    unquoted = non_empty.filter(F.col("level") == 0)
    return _with_source(quoted, unquoted).select("node", "level", "source")


def _match_partial_quotes(
    unmatched_quotes: DataFrame, messages: DataFrame, min_match_chars: int
) -> DataFrame:
    """Match each quote to the `source` with the most overlap. Only affected conversations are split into sentences."""
    conversation_keys, n_conversations = materialize_with_count(
        unmatched_quotes.select(
            F.xxhash64("node.conv_id").alias("conversation")
        ).distinct()
    )
    keyed_messages = messages.select("conv_id", "turn", "role", "text")
    keyed_messages = keyed_messages.withColumn(
        "conversation", F.xxhash64(F.col("conv_id").cast("long"))
    )
    filtered_messages = join_by_lookup_size(
        keyed_messages, conversation_keys, ["conversation"], 16 * n_conversations
    )
    levels = materialize(_hash_sentences(_parse_messages(filtered_messages)))

    level_chars = F.aggregate(
        "passages.n_chars", F.lit(0).cast("long"), lambda acc, n_chars: acc + n_chars
    )
    required_chars = F.least(level_chars, F.lit(min_match_chars)).alias("needed")
    quoted = (
        levels.filter(F.col("level") > 0)
        .dropDuplicates(["node", "level"])
        .join(unmatched_quotes, ["node", "level"])
    )
    quoted = materialize(quoted.select("node", "level", required_chars, "passages"))
    quoted = quoted.select("node", "level", "needed", F.inline("passages"))
    passage_sources = _find_passage_sources(levels, quoted)

    match_keys = ["node", "level", "matched", "n_pairs", "part"]
    return (
        _find_candidate_sources(quoted, passage_sources)
        .join(quoted, ["node", "level"])
        .join(passage_sources, ["source", "passage"], "left_semi")
        .groupBy("node", "level", "needed", "source")
        .agg(
            F.sum("n_chars").alias("matched"),
            F.count_if(F.col("n_chars") == 0).alias("n_pairs"),
            F.bit_xor("passage").alias("part"),
        )
        .filter(F.col("matched") >= F.col("needed"))
        .groupBy(*match_keys)
        .agg(F.min("source").alias("source"))
        .groupBy("node", "level")
        .agg(F.max(F.struct("matched", "n_pairs", "source"))["source"].alias("source"))
    )


def _find_passage_sources(levels: DataFrame, quoted: DataFrame) -> DataFrame:
    """Map each quoted `passage` to every `source` containing it, keeping the earliest source per set of passages."""
    unquoted = levels.filter(F.col("level") == 0).select(
        "node", F.explode("passages.passage").alias("passage")
    )
    passage_sets = (
        lookup_join(
            unquoted, quoted.select("passage").distinct(), ["passage"], "left_semi"
        )
        .groupBy("node")
        .agg(F.sort_array(F.collect_set("passage")).alias("passages"))
        .groupBy("passages")
        .agg(F.min("node").alias("source"))
    )
    return materialize(passage_sets).select(
        "source", F.explode("passages").alias("passage")
    )


def _find_candidate_sources(quoted: DataFrame, passage_sources: DataFrame) -> DataFrame:
    """Generate candidate `source` messages for each quote level using prefix filtering.

    The earliest source of each passage gives a lower bound on the best overlap. Any message reaching it must contain a
    rarer passage, so a frequent passage is joined to all its sources only if it could change the result.
    """
    passage_stats = passage_sources.groupBy("passage").agg(
        F.min("source").alias("source"), F.count("*").alias("n_writers")
    )
    quote_window = Window.partitionBy("node", "level")
    frequency_window = quote_window.orderBy(F.desc("n_writers"), "n_chars", "passage")
    prefix_passages = materialize(
        lookup_join(quoted, passage_stats, ["passage"])
        .filter(_is_source_earlier())
        .withColumn("with_commoner", F.sum("n_chars").over(frequency_window))
        .withColumn("place", F.row_number().over(frequency_window))
        .withColumn(
            "first_written",
            F.sum("n_chars").over(Window.partitionBy("node", "level", "source")),
        )
        .withColumn("sure", F.max("first_written").over(quote_window))
        .filter(F.col("with_commoner") >= F.greatest("sure", "needed"))
        .select("node", "level", "passage", "source", "place")
    )
    # A message matching only the most frequent passage cannot outrank that passage's earliest source.
    other_candidates = (
        prefix_passages.filter(F.col("place") > 1)
        .drop("source")
        .join(passage_sources, "passage")
        .filter(_is_source_earlier())
    )
    return (
        union_all(prefix_passages, other_candidates)
        .select("node", "level", "source")
        .distinct()
    )


def _resolve_parents(sources: DataFrame) -> DataFrame:
    """Derive each message's `parent` from quote nesting, preferring its own quotes to those nested in other messages."""
    enclosing_source = F.lag("source").over(Window.partitionBy("node").orderBy("level"))
    return (
        sources.select(
            F.coalesce(enclosing_source, "node").alias("node"),
            enclosing_source.isNotNull().alias("hearsay"),
            "source",
        )
        .filter(F.col("source") < F.col("node"))
        .groupBy("node")
        .agg(F.min(F.struct("hearsay", "source"))["source"].alias("parent"))
    )
