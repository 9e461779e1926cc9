"""Document quality scoring with k-nearest neighbours (k-NN) over latent semantic analysis (LSA).

Each text is represented as a bag of hashed terms: its words and their word shapes, such as ``Aa,``
or ``A!!``, with a distinct shape hash for a word that repeats the previous one. A truncated SVD of
the labelled documents' TF-IDF matrix defines the latent space. The labelled vectors are broadcast
and every document is compared with all of them in blocks, so scoring needs no shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from market_lake.llm.batches import (
    to_list_array,
    as_numpy,
    hash_strings,
    split_words,
    normalize_rows,
    with_batch_columns,
)
from market_lake.llm.columns import to_valid_utf8
from market_lake.llm.training import sample_labelled_docs

_WORD_TERMS, _SHAPE_TERMS = 1536, 512
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS
_SHAPE_PATTERNS = {r"[\p{Ll}\p{Lo}\pM]+": "a", r"\p{Lu}+": "A", r"\pN+": "0"}
_BLOCK_ROWS = 256
# Cosine similarities that differ by less than this are treated as tied.
_TIE_TOLERANCE = 1e-9


class QualityModel(NamedTuple):
    """The term-to-latent-space projection, plus the training unit vectors and their labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    max_examples: int = 8000,
    dimensions: int = 48,
) -> QualityModel:
    """Fit the LSA projection and k-NN training set on at most ``max_examples`` labelled documents.

    The limit bounds how much data is collected and broadcast, regardless of text length. See
    ``sample_labelled_docs`` for how null, duplicate and conflicting labels are handled.
    """

    def extract_sparse_terms(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for texts in batches:
            dense = _term_weights(texts)
            (rows, terms), lengths = dense.nonzero(), np.count_nonzero(dense, axis=1)
            yield to_list_array(terms.astype(np.int16), lengths), to_list_array(
                dense[rows, terms], lengths
            )

    sample = sample_labelled_docs(docs, labels, label, max_examples, key, text)
    schema = "terms array<smallint>, weights array<float>"
    features = with_batch_columns(sample, col("text"), extract_sparse_terms, schema)
    examples = (
        features.withColumn("text", xxhash64("text", "label")).toArrow().sort_by("text")
    )
    matrix = np.zeros((len(examples), _NUM_TERMS), np.float32)
    for row, terms, weights in zip(matrix, examples["terms"], examples["weights"]):
        row[as_numpy(terms.values)] = as_numpy(weights.values)

    idf = 1 + np.log((1 + len(matrix)) / (1 + np.count_nonzero(matrix, axis=0)))
    matrix *= idf
    matrix /= np.sqrt(np.einsum("ij,ij->i", matrix, matrix)).clip(min=1)[:, None]
    components = _randomized_svd(matrix, dimensions)
    vectors = normalize_rows((matrix @ components).astype(np.float64))
    return QualityModel(
        idf[:, None] * components, vectors, as_numpy(examples["label"]) * 1.0
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text", neighbours: int = 9
) -> DataFrame:
    """Add ``score``, the mean label of the nearest neighbours weighted by cosine similarity ** 4.

    ``neighbours`` sets k; examples tied with the k-th neighbour are also included. A text with no
    similar example, such as a null or empty one, gets the mean training label, or 0.5 if the
    training set is empty.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        projection, vectors, labels = broadcast_model.value
        for texts in batches:
            term_weights = _term_weights(texts)
            scores = np.empty(len(texts))
            for start in range(0, len(texts), _BLOCK_ROWS):
                block = slice(start, start + _BLOCK_ROWS)
                similarities = (
                    normalize_rows(term_weights[block] @ projection) @ vectors.T
                )
                scores[block] = _knn_vote(similarities, labels, neighbours)
            yield (scores,)

    return with_batch_columns(docs, to_valid_utf8(text), score_batches, "score double")


def _term_weights(texts: pa.Array) -> np.ndarray:
    """Return a matrix of square-root term frequencies, with one row per text."""
    vocabulary, word_ids, rows = split_words(texts)
    shapes = vocabulary
    for pattern, replacement in _SHAPE_PATTERNS.items():
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    shapes = shapes.dictionary_encode()
    shape_hashes = hash_strings(shapes.dictionary)[shapes.indices.to_numpy()][word_ids]
    shape_hashes[1:] += (word_ids[1:] == word_ids[:-1]) & (rows[1:] == rows[:-1])
    word_terms = (hash_strings(vocabulary) % _WORD_TERMS)[word_ids]
    counts = np.zeros(len(texts) * _NUM_TERMS, np.int32)
    for terms in (word_terms, _WORD_TERMS + shape_hashes % _SHAPE_TERMS):
        np.add.at(
            counts, rows * np.int64(_NUM_TERMS) + terms.view(np.int64), np.int32(1)
        )
    return np.sqrt(counts, dtype=np.float32).reshape(-1, _NUM_TERMS)


def _randomized_svd(matrix: np.ndarray, num_components: int) -> np.ndarray:
    """Return the top right singular vectors by subspace iteration (Halko, Martinsson and Tropp)."""
    basis = np.random.default_rng(0).standard_normal(
        (_NUM_TERMS, num_components + 16), np.float32
    )
    for _ in range(4):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    reduced = matrix @ basis
    return basis @ np.linalg.eigh(reduced.T @ reduced).eigenvectors[:, -num_components:]


def _knn_vote(
    similarities: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    if not len(labels):
        return np.full(len(similarities), 0.5)
    kth = -min(neighbours, len(labels))
    cutoff = np.partition(similarities, kth, axis=1)[:, [kth]]
    rows, cols = np.nonzero(
        similarities > np.maximum(cutoff - _TIE_TOLERANCE, _TIE_TOLERANCE)
    )
    weights = similarities[rows, cols] ** 4
    total = np.bincount(rows, weights, len(similarities))
    votes = np.bincount(rows, weights * labels[cols], len(similarities))
    return np.divide(
        votes, total, out=np.full(len(similarities), labels.mean()), where=total > 0
    )
