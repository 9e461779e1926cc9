"""Five-stage pipeline that converts raw documents into token IDs for training.

Each stage takes the Spark session, the previous stage's output, and the snapshot directory for any
additional inputs. All stages except the last return only the ``documents`` columns. Each stage's
output is written before the next starts, so losing an executor recomputes at most part of one
stage. Empty input produces empty output, and nulls pass through unless a stage documents otherwise.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from market_lake.execution import create_scratch_dir, scratch_scope
from market_lake.llm.columns import to_valid_utf8
from market_lake.llm.corpus import (
    DOCUMENT_COLUMNS,
    load_corpus_tokenizer,
    train_corpus_quality_model,
    read_table,
)
from market_lake.llm.decontamination import drop_leaks
from market_lake.llm.jaccard_join import drop_near_duplicates
from market_lake.llm.quality import score_quality
from market_lake.llm.secret_scan import redacted, scan_secrets
from market_lake.llm.sentence_pieces import round_trip


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scoring at least 0.5 on a quality model trained on the snapshot's labels."""
    scored_df = score_quality(docs, train_corpus_quality_model(spark, sf_dir))
    return scored_df.filter(col("score") >= 0.5).select(*DOCUMENT_COLUMNS)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping one row with the smallest ID in each group."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the snapshot's benchmark."""
    return drop_leaks(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` for affected documents."""
    scanned_df = scan_secrets(docs, create_scratch_dir(spark, "secret-ledger"))
    redacted_df = scanned_df.withColumn("text", redacted(col("text"), col("secrets")))
    n_chars = when(size("secrets") > 0, length("text")).otherwise(col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs and whether they decode back to its exact text."""
    return round_trip(docs, load_corpus_tokenizer()).select(
        "doc_id",
        "lang",
        "source",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded") == to_valid_utf8("text")).alias("is_lossless"),
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the snapshot's documents and return the final stage's persisted output."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = create_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
