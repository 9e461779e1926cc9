"""Tests for PartEnum's signature guarantee and the Jaccard join against brute force."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from market_lake.llm.corpus import read_table
from market_lake.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from market_lake.llm.part_enum import PartEnum
from market_lake.llm.queries import near_duplicate_texts
from tests.compare import assert_rows_equal, get_data_dir, collect_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    build_component_lookup,
    words,
)


def brute_force_clusters(rows, shingle_size, threshold_pct):
    def build_shingles(text):
        tokens = (text or "").encode().lower().split()
        return {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }

    shingle_sets = [(doc_id, build_shingles(text)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    find_component = build_component_lookup(
        (a, b)
        for (a, left), (b, right) in combinations(candidates, 2)
        if 100 * (overlap := len(left & right))
        >= threshold_pct * (len(left) + len(right) - overlap)
    )
    return [
        (doc_id, len(shingles), find_component(doc_id))
        for doc_id, shingles in shingle_sets
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]),
    st.integers(2, 4),
    st.integers(1, 400),
    st.floats(0, 1),
    st.integers(0, 2**32),
)
def test_sets_at_threshold_share_required_signatures(
    threshold, cells, overlap, left_fraction, seed
):
    hamming_distance = int(overlap / threshold) - overlap
    hashes = np.random.default_rng(seed).integers(
        0, 2**64, overlap + hamming_distance, np.uint64
    )
    left_only_count = int(left_fraction * hamming_distance)
    left = hashes[: overlap + left_only_count]
    right = hashes[left_only_count:]
    signatures, set_ids, required_matches = PartEnum(
        threshold, cells, spare=1
    ).signatures(np.r_[left, right], np.array([len(left), len(right)]))
    shared = np.intersect1d(signatures[set_ids == 0], signatures[set_ids == 1])
    for set_id in (0, 1):
        required, actual = np.unique_counts(
            required_matches[(set_ids == set_id) & np.isin(signatures, shared)]
        )
        assert required_matches.min() >= 1 and (actual >= required).any()


def build_edge_case_rows():
    rng = random.Random(1)
    base = words(1, 150)
    prefix = words(2, 60)
    word_pool = words(3, 400)
    edited = [
        [rng.choice(word_pool) if rng.random() < 0.02 else w for w in base]
        for _ in range(120)
    ]
    shared_prefix_cases = [
        prefix + words(100 + n, rng.randint(1, 25)) for n in range(60)
    ]
    sliding_windows = [word_pool[i : i + 100] for i in range(0, 200, 4)]
    threshold_cases = [
        words(seed, n)
        for seed, n in [(4, 20), (4, 22), (5, 19), (5, 21), (6, 20), (6, 24)]
    ]
    short_cases = [
        ["One"],
        ["ONE"],
        ["one", "two"],
        ["É"],
        ["é"],
        ["so"] * 9,
        ["so"] * 30,
    ]
    long_cases = [words(7, 30_000), words(7, 29_000)]
    texts = [
        " ".join(tokens)
        for tokens in edited
        + shared_prefix_cases
        + sliding_windows
        + threshold_cases
        + short_cases
        + long_cases
    ]
    texts += texts[:5] * 10
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (9006, "one text of this id"),
        (9007, "a row without an id"),
    ]


def test_small_block_size_preserves_clusters(spark):
    rows = build_edge_case_rows()
    docs_df = create_documents_df(
        spark, rows, "id", "hub", "digest", "n_shingles", "component_id"
    )
    assert_rows_equal(
        cluster_by_jaccard(docs_df, block_shingles=2000),
        brute_force_clusters(rows, 5, 80),
    )


def test_snapshot_and_edge_cases_match_brute_force_at_90_percent(spark, snapshot_of):
    snapshot_df = read_table(spark, get_data_dir("sf0.001"), "documents")
    rows = build_edge_case_rows() + collect_rows(
        snapshot_df.select(snapshot_df.doc_id + 10_000, "text")
    )
    snapshot_dir = snapshot_of(documents=create_documents_df(spark, rows))
    assert_rows_equal(
        near_duplicate_texts(spark, snapshot_dir), brute_force_clusters(rows, 3, 90)
    )


@pytest.mark.parametrize("length", [40, 60])
def test_templated_document_clusters_match_brute_force(spark, length):
    template = words(1, length)
    variants = [
        [*template[: n % 9 * 3], f"field{n}", *template[n % 9 * 3 + 1 :]]
        for n in range(90)
    ]
    rows = [
        (n, " ".join(tokens)) for n, tokens in enumerate([*variants, template[:-1]])
    ]
    rows += [(0, " ".join(words(2, 50))), (91, " ".join(words(2, 51)))]
    assert_rows_equal(
        cluster_by_jaccard(create_documents_df(spark, rows)),
        brute_force_clusters(rows, 5, 80),
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = " ".join(words(1, 100))
    rows = [
        (2, text),
        (1, f"{text} more"),
        (1, f"{text} more"),
        (3, None),
        (4, None),
        (None, text),
    ]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, rows, "count", "component_id")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "count", "component_id"]
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), rows[2:])


def test_accepts_empty_input_and_rejects_invalid_threshold(spark):
    assert cluster_by_jaccard(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        cluster_by_jaccard(create_documents_df(spark, []), threshold=0)
