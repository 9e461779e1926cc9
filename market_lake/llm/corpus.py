"""Access to the corpus tables of a snapshot.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` for a subset of the
documents (doc_id, quality, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html)
and ``embeddings`` (vec_id, embedding).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession

from market_lake.llm.columns import in_fold
from market_lake.llm.quality import QualityModel, fit_quality
from market_lake.llm.sentence_pieces import PieceModel, load_piece_model

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_quality_holdout() -> Column:
    """Flag the third of documents held out from training to evaluate the quality model."""
    return in_fold("doc_id", 3, 1)


def train_corpus_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the snapshot's labelled documents, excluding the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_quality_holdout())
    return fit_quality(read_table(spark, data_dir, "documents"), train_labels)


def load_corpus_tokenizer(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece model from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    model_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return load_piece_model(os.path.join(model_dir, "piece_bpe_32k.model"))
