"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last return
the columns of `docs`. Null text is treated as empty, a null id, language or source is treated as a distinct value,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from shelftrace.llm.chunk_dedup import drop_exact_duplicates
from shelftrace.llm.mixing import mix_documents
from shelftrace.llm.quality_rules import drop_low_quality
from shelftrace.llm.queries import TRAINING_MIXTURE, build_packing_layout, read_table
from shelftrace.llm.simhash import drop_near_duplicates
from shelftrace.runtime import scratch_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are too short, too repetitive or outliers for their origin. Duplicates get the same result."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop, repeat or truncate documents to meet each source's target word count. Repeated documents keep their id."""
    return mix_documents(docs, TRAINING_MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including repeated documents, and assign each chunk a position in a sequence."""
    return build_packing_layout(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the documents in `sf_dir`, keeping each result as Parquet under `spark.checkpoint.dir`."""
    docs = read_table(spark, sf_dir)
    checkpoint_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{checkpoint_dir}/{name}")
    return docs
