"""Score texts under two language models trained on the corpus: a context tree and a unigram model.

The first pass counts all words and byte n-grams. The second sums each text's log probabilities.
Frequent words and n-grams are broadcast and looked up map-side, which also avoids shuffle skew.
The rest are joined against the full tables. Neither model is pruned.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
)

from market_lake.execution import materialize
from market_lake.llm.batches import (
    to_list_array,
    as_numpy,
    split_words,
    with_batch_columns,
)
from market_lake.llm.columns import to_valid_utf8
from market_lake.llm.context_tree import (
    DEPTHS,
    extract_byte_ngrams,
    compute_ngram_probabilities,
)
from market_lake.session import apply_job_conf

# End-of-text token. Words are never empty, so it cannot collide with one.
_END_TOKEN = ""
_BROADCAST_WORD_BYTES = 32


def score_language(
    docs: DataFrame,
    is_training: Column,
    key: str = "doc_id",
    text: str = "text",
    depth: int = 4,
    smoothing: float = 0.1,
    max_broadcast: int = 2_000_000,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true and score all texts, ignoring ASCII case.

    ``score`` is the log10 probability of a text's bytes and end marker under context-tree weighting
    with ``depth`` bytes of context. ``bits_per_byte`` expresses it as a code length.
    ``unigram_score`` is the log10 probability of the text's ``n_tokens`` tokens (its words plus the
    end token) under a unigram model with additive ``smoothing``. ``n_known`` is how many of those
    tokens appear in the training data, which has ``train_tokens`` tokens in total.

    A null or empty text is scored as the end marker alone. Duplicate rows are each counted, and a
    null ``is_training`` is treated as false. With no training rows, each byte costs eight bits. At
    most ``max_broadcast`` words and as many n-grams are broadcast; this does not affect the result.
    """
    if depth not in DEPTHS:
        raise ValueError(f"depth must be from {DEPTHS[0]} to {DEPTHS[-1]}")
    apply_job_conf(docs.sparkSession)
    texts_df = docs.select(key, to_valid_utf8(text), is_training.eqNullSafe(True))
    texts_df = texts_df.toDF("key", "text", "trains")
    counts = materialize(_counts(texts_df, depth))
    words = counts.filter(col("word").isNotNull()).select("word", "count")
    ngrams = counts.filter(col("gram").isNotNull()).select("gram", "count")
    ngrams = materialize(compute_ngram_probabilities(ngrams, depth))

    short_words = words.filter(octet_length("word") <= _BROADCAST_WORD_BYTES)
    heavy_hitters = [
        _find_heavy_hitters(table, max_broadcast).toArrow()
        for table in (short_words, ngrams)
    ]
    # Materialize so that the generated row ids stay stable when downstream stages are retried.
    partial_scores = _partial_sums(texts_df, *heavy_hitters, depth, smoothing).drop(
        "text", "trains"
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )

    rare_word_scores = (
        partial_scores.select("row", explode("rare_words").alias("word"))
        .join(words, "word")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") / smoothing + 1)).alias("rare_gain"),
        )
    )
    rare_ngram_scores = (
        partial_scores.select("row", explode("rare_grams").alias("gram"))
        .join(ngrams, "gram")
        .groupBy("row")
        .agg(F.sum("log10p").alias("rare_log10p"))
    )

    def merge_partials(name: str) -> Column:
        return col(name) + coalesce(f"rare_{name}", lit(0))

    total_tokens, vocabulary_size = words.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    oov_log_prob = math.log10(
        smoothing / (total_tokens + smoothing * (vocabulary_size + 1))
    )
    return (
        partial_scores.join(rare_word_scores, "row", "left")
        .join(rare_ngram_scores, "row", "left")
        .select(
            col("key").alias(key),
            "n_tokens",
            merge_partials("known").alias("n_known"),
            lit(total_tokens).cast("long").alias("train_tokens"),
            (col("n_tokens") * oov_log_prob + merge_partials("gain")).alias(
                "unigram_score"
            ),
            merge_partials("log10p").alias("score"),
            (merge_partials("log10p") / -math.log10(2) / col("n_bytes")).alias(
                "bits_per_byte"
            ),
        )
    )


def _encode_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, and the dictionary code and row index of each occurrence."""
    vocabulary, codes, row_indices = split_words(pc.ascii_lower(texts))
    end_codes = np.full(len(texts), len(vocabulary))
    vocabulary = pa.concat_arrays([vocabulary, pa.array([_END_TOKEN], vocabulary.type)])
    return (
        vocabulary,
        np.r_[codes, end_codes],
        np.r_[row_indices, np.arange(len(texts))],
    )


def _encode_ngrams(
    texts: pa.Array, depth: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct byte n-grams, and the dictionary code and row index of each occurrence."""
    ngrams, row_indices = extract_byte_ngrams(
        pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist(), depth
    )
    encoded = pa.array(ngrams).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), row_indices


def _counts(df: DataFrame, depth: int) -> DataFrame:
    """Count the words and n-grams in the training rows.

    N-grams seen only in held-out texts are kept with a count of 0, as they also need a probability.
    """

    def count_occurrences(
        dictionary: pa.Array,
        codes: np.ndarray,
        row_indices: np.ndarray,
        is_training: np.ndarray,
    ):
        return dictionary, np.bincount(
            codes[is_training[row_indices]], minlength=len(dictionary)
        )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ["word", "gram", "count"]
        for batch in batches:
            words, word_counts = count_occurrences(
                *_encode_tokens(batch["text"]), as_numpy(batch["trains"])
            )
            yield pa.record_batch(
                [words, pa.nulls(len(words), pa.int64()), word_counts], columns
            )
            ngrams, ngram_counts = count_occurrences(
                *_encode_ngrams(batch["text"], depth), as_numpy(batch["trains"])
            )
            yield pa.record_batch(
                [pa.nulls(len(ngrams), words.type), ngrams, ngram_counts], columns
            )

    return (
        df.select("text", "trains")
        .mapInArrow(count_batches, "word string, gram bigint, count bigint")
        .groupBy("word", "gram")
        .agg(F.sum("count").alias("count"))
        .filter(col("gram").isNotNull() | (col("count") > 0))
    )


def _find_heavy_hitters(counts: DataFrame, max_keys: int) -> DataFrame:
    """Return repeated keys with over ``1 / max_keys`` of the total count (at most ``max_keys``)."""
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.filter(col("count") > max(1, total // max_keys))


def _partial_sums(
    df: DataFrame, words: pa.Table, ngrams: pa.Table, depth: int, smoothing: float
) -> DataFrame:
    """Add each text's partial scores from the broadcast keys, and arrays of its unmatched keys.

    A word's ``gain`` is its log10 likelihood ratio against an out-of-vocabulary word.
    """
    word_gains = np.log10(as_numpy(words["count"]) / smoothing + 1)
    tables = (words["word"], word_gains), (ngrams["gram"], as_numpy(ngrams["log10p"]))
    broadcast_tables = df.sparkSession.sparkContext.broadcast(tables)

    def look_up(occurrences: tuple, keys: pa.ChunkedArray, values: np.ndarray) -> tuple:
        dictionary, codes, row_indices = occurrences
        key_indices = (
            pc.index_in(dictionary, keys.combine_chunks()).fill_null(-1).to_numpy()
        )
        unmatched = np.flatnonzero((key_indices < 0)[codes])
        unmatched = unmatched[row_indices[unmatched].argsort(kind="stable")]
        sizes = np.bincount(row_indices)
        unmatched_counts = np.bincount(row_indices[unmatched], minlength=len(sizes))
        sums = np.bincount(row_indices, np.r_[values, 0][key_indices][codes])
        return (
            sizes,
            sizes - unmatched_counts,
            sums,
            to_list_array(dictionary.take(codes[unmatched]), unmatched_counts),
        )

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        word_lookup, ngram_lookup = broadcast_tables.value
        for texts in batches:
            sizes, _, sums, rare_ngrams = look_up(
                _encode_ngrams(texts, depth), *ngram_lookup
            )
            yield *look_up(
                _encode_tokens(texts), *word_lookup
            ), sizes, sums, rare_ngrams

    schema = """n_tokens bigint, known bigint, gain double, rare_words array<string>,
        n_bytes bigint, log10p double, rare_grams array<bigint>"""
    return with_batch_columns(df, col("text"), score_batches, schema)
