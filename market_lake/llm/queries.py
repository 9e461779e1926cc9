"""Report queries that run each corpus operator on a full snapshot table and flatten the result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from market_lake.execution import create_scratch_dir
from market_lake.llm.columns import in_fold
from market_lake.llm.corpus import (
    load_corpus_tokenizer,
    is_quality_holdout,
    train_corpus_quality_model,
    read_table,
)
from market_lake.llm.decontamination import find_leaks
from market_lake.llm.embedding_dedup import cluster_by_embedding
from market_lake.llm.html_extraction import extract_main_text
from market_lake.llm.jaccard_join import cluster_by_jaccard
from market_lake.llm.language_model import score_language
from market_lake.llm.licenses import NAME_TEMPLATES, scan_licenses
from market_lake.llm.quality import score_quality
from market_lake.llm.secret_scan import GENERIC_RULES, scan_secrets
from market_lake.llm.sentence_pieces import round_trip
from market_lake.llm.toxicity import fit_toxicity, score_toxicity
from market_lake.operators.relational import null_safe_join


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a quarter of the documents for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return _select_predictions(score_toxicity(docs, model), held_out, 0.3)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, holding out a third of the documents for evaluation."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"),
        train_corpus_quality_model(spark, data_dir),
    )
    return _select_predictions(scored, is_quality_holdout(), 0.5)


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a context tree and a unigram baseline."""
    held_out = in_fold("doc_id", 10, 0)
    return score_language(read_table(spark, data_dir, "documents"), ~held_out).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("unigram_score").alias("base_score"),
        "score",
        "bits_per_byte",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with matched item ids and maximum similarity."""
    docs = read_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark")).groupBy("doc_id")
    matches = leaks.agg(
        collect_set("item_id").alias("items"), F.max("similarity").alias("best")
    )
    return null_safe_join(docs.select("doc_id"), matches, ["doc_id"], "left").select(
        "doc_id",
        col("best").isNotNull().alias("contaminated"),
        sort_array(coalesce("items", array())).alias("item_ids"),
        coalesce("best", lit(0.0)).alias("similarity"),
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 0.9 Jaccard similarity on three-word shingles."""
    return cluster_by_jaccard(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches, cluster and representative flag at 0.9 cosine similarity."""
    return cluster_by_embedding(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licences. ``base`` columns cover only the four most common names."""
    template_names = [template.name for template in NAME_TEMPLATES]
    name_matches = F.filter(
        "licenses", lambda match: match.template.isin(template_names)
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _size_as_long(name_matches).alias("n_base"),
        array_min(name_matches.word).alias("first_word"),
        array_max(name_matches.word).alias("last_word"),
        _to_sorted_csv(name_matches.label).alias("base_labels"),
        _to_sorted_csv(col("licenses.label")).alias("labels"),
        coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
    )


def piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    model = load_corpus_tokenizer(tokenizer_dir)
    return round_trip(read_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        _size_as_long(col("ids")).alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(
    spark: SparkSession, data_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """Return each document's secret spans. ``base_sha256`` hashes only the generic rules' spans.

    Reuse the same ``ledger_path`` across runs to scan incrementally.
    """
    ledger_path = ledger_path or create_scratch_dir(spark, "secret-ledger")
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(spans, ",")

    return scan_secrets(read_table(spark, data_dir, "documents"), ledger_path).select(
        "doc_id",
        *[
            _size_as_long(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in generic_kinds
        ],
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def _size_as_long(values: Column) -> Column:
    return size(values).cast("long")


def _to_sorted_csv(labels: Column) -> Column:
    return array_join(array_sort(array_distinct(labels)), ",")
