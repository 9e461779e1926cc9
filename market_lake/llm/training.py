"""Sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from market_lake.llm.columns import to_valid_utf8


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_examples: int,
    key: str,
    text: str,
) -> DataFrame:
    """Return a deterministic sample of at most ``max_examples`` (text, label) rows.

    Labels must be 0 or 1. Other values, null keys and keys with conflicting labels are dropped. If
    a key has several texts, the first in sort order is used. Keys are sampled before the join, so
    they can be broadcast and only the sampled texts are shuffled.
    """
    sampled_labels = (
        labels.select(key, label)
        .toDF("key", "label")
        .filter(col("key").isNotNull() & col("label").isin(0, 1))
        .groupBy("key")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(col("label") == col("highest"))
        .orderBy(xxhash64("key"), "key")
        .limit(max_examples)
    )
    texts = (
        docs.select(key, to_valid_utf8(text))
        .toDF("key", "text")
        .join(broadcast(sampled_labels), "key")
    )
    return (
        texts.groupBy("key", "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label")
    )
