"""Tests for the toxicity and quality classifiers: brute-force component checks and held-out accuracy."""

import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from market_lake.llm.columns import in_fold
from market_lake.llm.corpus import read_table
from market_lake.llm.quality import QualityModel, fit_quality, score_quality
from market_lake.llm.queries import quality_scores, toxicity_scores
from market_lake.llm.string_kernel import LandmarkIndex, SubsequenceKernel
from market_lake.llm.toxicity import fit_toxicity, score_toxicity
from market_lake.llm.training import sample_labelled_docs
from tests.compare import assert_rows_equal, get_data_dir
from tests.llm.texts import EDGE_CASE_ROWS, create_documents_df, generate_text

CLASSIFIERS = [(fit_toxicity, score_toxicity), (fit_quality, score_quality)]
SCORING_QUERIES = [
    (toxicity_scores, "toxic", 4, 2, 0.3),
    (quality_scores, "quality", 3, 1, 0.5),
]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, label int").coalesce(1)


def test_subsequence_kernel_matches_brute_force():
    def extract_features(word):
        padded, weights = f" {word} ", []
        for length in (2, 4):
            for indices in combinations(range(len(padded)), length):
                if (gaps := indices[-1] - indices[0] + 1 - length) <= 2:
                    weights.append(
                        ("".join(padded[index] for index in indices), 0.5**gaps)
                    )
        features = Counter()
        norm = sum(weight**2 for _, weight in weights) ** 0.5
        for subsequence, weight in weights:
            features[subsequence] += weight / norm
        return features

    words = ["banana", "bandana", "ana", "", "é😀", "x"]
    expected = np.array(
        [
            [
                sum(a[key] * b[key] for key in a)
                for b in map(extract_features, words[:3])
            ]
            for a in map(extract_features, words)
        ]
    )
    landmarks = LandmarkIndex(SubsequenceKernel((2, 4), 2, 0.5), pa.array(words[:3]))
    assert np.allclose(landmarks.similarities(pa.array(words)), expected)
    assert np.allclose(
        landmarks.combined(pa.array(words), np.array([1, -2, 3])), expected @ [1, -2, 3]
    )


def test_flags_obfuscated_insults_at_any_position(spark):
    # The sentences and the insults in them are synthetic test data.
    insults = ["numbskull", "blockhead", "nincompoop", "", "", ""]
    train_rows = [(n, f"{insults[n % 6]} {generate_text(n, 8)}") for n in range(600)]
    model = fit_toxicity(
        create_documents_df(spark, train_rows),
        create_labels_df(spark, [(n, int(n % 6 < 3)) for n in range(600)]),
        "label",
    )
    toxic = [
        "NUMBSKULL!",
        "b l o c k h e a d",
        "nin.com-poop",
        "numbbskull",
        "blocxkhead",
    ]
    toxic = [f"{generate_text(1000, 20)} {word}" for word in toxic] + [
        f"{generate_text(1001, 50_000)} blockhead"
    ]
    clean = [
        "number",
        "a block ahead",
        generate_text(1002, 30),
        generate_text(1001, 50_000),
    ]
    docs_df = create_documents_df(
        spark, [*enumerate(toxic + clean), *EDGE_CASE_ROWS], "score"
    )
    flagged_df = score_toxicity(docs_df, model).filter("score >= 0.3").select("doc_id")
    assert_rows_equal(flagged_df, [(n,) for n in range(len(toxic))])


def test_flags_padded_and_split_insults(spark):
    # The sentences, insults and obfuscations are synthetic test data.
    first_words = ["idiot", "blockhead", "moron", "motorization", "mentor", "option"]
    train_rows = [
        (n, f"{first_words[n % 6]} {generate_text(n, 8)}") for n in range(600)
    ]
    model = fit_toxicity(
        create_documents_df(spark, train_rows),
        create_labels_df(spark, [(n, int(n % 6 < 3)) for n in range(600)]),
        "label",
    )
    toxic = ["ixdxixoxt", "qz".join("blockhead"), "idi ot", "mo ron", "ixdi oxt"]
    toxic += [f"{'so ' * 31}idi ot"]
    clean = ["motorization", "mentor option", "a block ahead", "mo. Ron", "mo", "ron"]
    docs_df = create_documents_df(spark, list(enumerate(toxic + clean)))
    flagged_df = score_toxicity(docs_df, model).filter("score >= 0.3").select("text")
    assert_rows_equal(flagged_df, [(text,) for text in toxic])


def test_knn_weights_votes_by_similarity_and_includes_ties(spark):
    base_model = fit_quality(
        create_documents_df(spark, []),
        create_labels_df(spark, []),
        "label",
        dimensions=2,
    )
    cosines = np.array([1, 0.8, 0.8, 0.6, -1])
    model = QualityModel(
        np.ones_like(base_model.projection) * [1, 0],
        np.c_[cosines, np.sqrt(1 - cosines**2)],
        np.array([1.0, 0, 1, 0, 0]),
    )
    scored_df = score_quality(
        create_documents_df(spark, [(1, "any text"), (2, None)]), model, neighbours=2
    )
    assert_rows_equal(
        scored_df.drop("text"), [(1, (1 + 0.8**4) / (1 + 2 * 0.8**4)), (2, 0.4)]
    )


def test_sample_respects_size_limit_and_excludes_invalid_labels(spark):
    docs_df = create_documents_df(
        spark, [(1, "a"), (2, "b"), (3, "c"), (4, "d"), *EDGE_CASE_ROWS], "key", "label"
    )
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (None, 1),
        (9001, 0),
        (9004, 1),
    ]
    samples = [
        sample_labelled_docs(
            docs_df, create_labels_df(spark, label_rows), "label", n, "doc_id", "text"
        )
        for n in (9, 2)
    ]
    assert_rows_equal(samples[0], [("a", 1), ("", 0), ("the very same row", 1)])
    assert samples[1].count() == 2


@pytest.mark.parametrize("fit, score", CLASSIFIERS)
@pytest.mark.parametrize(
    "labels", [[], [(9004, 1)], [(9001, 1), (9002, 0)], [(9004, 1), (9005, 0), (1, 0)]]
)
def test_handles_edge_case_rows_with_few_or_no_labels(spark, fit, score, labels):
    docs_df = create_documents_df(
        spark,
        [*EDGE_CASE_ROWS, (1, generate_text(1, 50_000))],
        "score",
        "label",
        "terms",
    )
    model = fit(docs_df, create_labels_df(spark, labels), "label")
    scores = [row.score for row in score(docs_df, model).collect()]
    assert len(scores) == docs_df.count() and all(0 <= value <= 1 for value in scores)
    assert labels or set(scores) == {0.5}
    assert score(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize("query, label, folds, fold, threshold", SCORING_QUERIES)
def test_held_out_accuracy(spark, query, label, folds, fold, threshold):
    scored_df = query(spark, get_data_dir("sf0.1"))
    rows = scored_df.join(
        read_table(spark, get_data_dir("sf0.1"), "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold) for row in rows
    )
    assert all(row.predicted == (row.score >= threshold) for row in rows)
    for true_label, min_recall in ((0, 0.98), (1, 0.9)):
        is_correct = [
            row.predicted == true_label
            for row in rows
            if row.held_out and row[label] == true_label
        ]
        assert np.mean(is_correct) >= min_recall


@pytest.mark.parametrize("query, label, folds, fold, threshold", SCORING_QUERIES)
def test_held_out_labels_and_metadata_do_not_affect_scores(
    spark, snapshot_of, query, label, folds, fold, threshold
):
    docs_df, labels_df = (
        read_table(spark, get_data_dir("sf0.001"), name)
        for name in ("documents", "labels")
    )
    flipped_label = when(in_fold("doc_id", folds, fold), 1 - col(label)).otherwise(
        col(label)
    )
    modified_dir = snapshot_of(
        documents=docs_df.select("doc_id", "text").repartition(3),
        labels=labels_df.withColumn(label, flipped_label),
    )
    assert_rows_equal(query(spark, modified_dir), query(spark, get_data_dir("sf0.001")))
