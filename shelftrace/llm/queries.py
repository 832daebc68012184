"""Query entry points that take `(spark, data_dir)` and run one operator over its full input table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrace.llm.chunk_dedup import find_exact_duplicates
from shelftrace.llm.language_model import score_documents
from shelftrace.llm.mixing import MixtureConfig, build_mix_plan
from shelftrace.llm.packing import tokenize_and_split, pack_sequences
from shelftrace.llm.quality_rules import evaluate_quality
from shelftrace.llm.simhash import find_near_duplicates
from shelftrace.llm.site_quality import classify_quality
from shelftrace.llm.templates import extract_articles
from shelftrace.llm.token_counts import (
    longest_prefix_within,
    compute_prefix_token_counts,
    total_tokens,
)
from shelftrace.sources.warehouse import get_table_path

TOKEN_LIMIT = 512
TRAINING_MIXTURE = MixtureConfig(weights=(3, 1, 2), scale=1.5, max_epochs=2)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from `data_dir`."""
    return spark.read.parquet(get_table_path(data_dir, name))


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Return the packed position of each document chunk, with its token ids replaced by a checksum."""
    return pack_sequences(
        tokenize_and_split(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir)).drop(
        "n_chunks", "row_hash"
    )


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, first(doc_id) OVER (PARTITION BY content ORDER BY length(coalesce(text, '')) DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, text, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content FROM documents)
"""


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the number of code points that fit within `TOKEN_LIMIT`."""
    return compute_prefix_token_counts(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        total_tokens().alias("n_tokens"),
        (total_tokens() > TOKEN_LIMIT).alias("over_limit"),
        longest_prefix_within(TOKEN_LIMIT).alias("chars_within_limit"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model, holding one in seven documents out of training."""
    return score_documents(
        read_table(spark, data_dir),
        held_out=F.crc32(F.col("doc_id").cast("string")) % 7 == 2,
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluate_quality(read_table(spark, data_dir)).select(
        "doc_id", *count_columns, "base_failed", "kept", "distance"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest document id in its near-duplicate cluster."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return find_near_duplicates(read_table(spark, data_dir)).select(
        "doc_id", fingerprint_hex, "component_id", "kept"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packed sequence and offset of every document chunk."""
    return build_packing_layout(read_table(spark, data_dir))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_articles(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def quality_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality posterior. Documents have no URL, so `source` is the host and `lang` the path."""
    docs = read_table(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    return classify_quality(docs, labels, host=F.col("source"), path=F.col("lang"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under `TRAINING_MIXTURE`."""
    return build_mix_plan(read_table(spark, data_dir), TRAINING_MIXTURE).drop(
        "row_hash"
    )
