"""Tests for decontamination: injected benchmark items, and reference checks of SimHash and similarity."""

import math
import random
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import bit_count, lit

from market_lake.llm.corpus import read_table
from market_lake.llm.decontamination import drop_leaks, find_leaks, simhash, hash_words
from market_lake.llm.queries import benchmark_leaks
from tests.compare import assert_rows_equal, get_data_dir
from tests.llm.texts import EDGE_CASE_ROWS, create_documents_df, words


def create_benchmark_df(spark, items):
    rows = [
        (item_id, item and " ".join(item), "other")
        for item_id, item in enumerate(items)
    ]
    return spark.createDataFrame(
        rows, "item_id bigint, text string, words string"
    ).coalesce(1)


def test_simhash_matches_bitwise_majority(spark):
    docs_df = create_documents_df(
        spark,
        [(n, " ".join(words(n, n))) for n in (0, 1, 2, 12, 127)] + [(0, "a " * 127)],
    )
    for hashes, fingerprint in docs_df.select(
        hash_words("text"), simhash(hash_words("text"))
    ).collect():
        bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
        assert [fingerprint >> bit & 1 for bit in range(64)] == [
            2 * count > len(hashes) for count in bit_counts
        ]


def test_finds_exact_matches_of_any_length_at_any_offset(spark):
    items = [
        words(500 + size, size)
        for size in (2, 4, 6, 7, 14, 15, 22, 30, 31, 62, 63, 300)
    ]
    rows, expected = list(EDGE_CASE_ROWS), []
    for item_id, item in enumerate(items):
        for start in (*range(17), 20_000 * (item_id == 5) + 17):
            text = (
                words(len(rows), start)
                + [", ".join(item).upper()]
                + words(1, start % 3)
            )
            expected.append((len(rows), item_id, start, start + len(item), 1.0))
            rows.append((len(rows), " ".join(text)))
    docs_df = create_documents_df(
        spark, rows + rows[-1:], "key", "words", "item_id", "start", "stride"
    )
    assert_rows_equal(
        find_leaks(
            docs_df,
            create_benchmark_df(spark, [*items, None, ["?"]]),
            max_index_rows=15_000,
        ),
        expected,
    )


def test_all_fingerprints_within_hamming_radius_are_candidates(spark):
    item = words(1, 6)
    rows = [(n, " ".join(item[:5] + [f"x{n}"])) for n in range(300)]
    docs_df = create_documents_df(spark, rows)
    item_fingerprint = simhash(hash_words(lit(" ".join(item))))
    within_radius_df = docs_df.filter(
        bit_count(simhash(hash_words("text")).bitwiseXOR(item_fingerprint)) <= 11
    )
    leaks_df = find_leaks(
        docs_df, create_benchmark_df(spark, [item]), radius=11, threshold=0.5
    )
    assert 0 < within_radius_df.count() < len(rows)
    assert_rows_equal(leaks_df.select("doc_id"), within_radius_df.select("doc_id"))


def test_similarity_weights_shingles_by_idf(spark):
    prefix = words(1, 24)
    items = [prefix + words(10 + n, 30) for n in range(4)]
    rare_idf = math.log(1 + 4 / 1)
    common_idf = math.log(1 + 4 / 4)
    shuffled = [word for pair in zip(items[0][1::2], items[0][::2]) for word in pair]
    texts = [
        ["changed", *items[0][1:]],
        items[1][:-2],
        prefix + words(99, 30),
        shuffled,
    ]
    leaks_df = find_leaks(
        create_documents_df(spark, list(enumerate(map(" ".join, texts)))),
        create_benchmark_df(spark, items),
    )
    total_weight = 20 * common_idf + 30 * rare_idf
    assert_rows_equal(
        leaks_df,
        [
            (0, 0, 0, 54, 1 - common_idf / total_weight),
            (1, 1, 0, 52, 1 - 2 * rare_idf / total_weight),
        ],
    )


def test_drops_only_contaminated_rows_when_keys_are_duplicated(spark):
    item = words(1, 20)
    rows = [(9005, " ".join(item)), (None, " ".join(item)), *EDGE_CASE_ROWS]
    clean_df = drop_leaks(
        create_documents_df(spark, rows, "version"),
        create_benchmark_df(spark, [item, item]),
    )
    assert_rows_equal(clean_df.select("doc_id", "text"), EDGE_CASE_ROWS)


def test_finds_no_leaks_when_either_input_is_empty(spark):
    assert (
        find_leaks(
            create_documents_df(spark, []), create_benchmark_df(spark, [words(1, 9)])
        ).collect()
        == []
    )
    assert (
        find_leaks(
            create_documents_df(spark, EDGE_CASE_ROWS), create_benchmark_df(spark, [])
        ).collect()
        == []
    )


def test_snapshot_leaks_match_substring_search(spark):
    def load_normalized_texts(table_name):
        rows = read_table(spark, get_data_dir("sf0.01"), table_name).collect()
        return {
            row[0]: " ".join(["", *re.findall(r"[^\W_]+", row.text.lower()), ""])
            for row in rows
        }

    items = load_normalized_texts("benchmark")
    matches_by_doc = {
        n: [i for i in sorted(items) if items[i] in text]
        for n, text in load_normalized_texts("documents").items()
    }
    expected = [
        (doc_id, bool(item_ids), item_ids, float(bool(item_ids)))
        for doc_id, item_ids in matches_by_doc.items()
    ]
    assert any(matches_by_doc.values())
    assert_rows_equal(benchmark_leaks(spark, get_data_dir("sf0.01")), expected)


def generate_perturbed_copies(item, seed):
    """Return copies of ``item`` with words substituted, inserted, deleted, rotated or repeated."""
    position = random.Random(seed).randrange(5, len(item) - 5)
    return [
        [*item[:position], "changed", *item[position + 1 :]],
        [*item[:position], *words(seed, 5), *item[position + 5 :]],
        [*item[:position], "added", *item[position:]],
        item[:position] + item[position + 1 :],
        [
            "changed" if index % 27 == position % 27 else word
            for index, word in enumerate(item)
        ],
        item[position:] + item[:position],
        item[:position] * 3,
    ]


def brute_force_max_similarities(texts, items):
    """Yield the maximum similarity over all sliding windows for each overlapping text and item."""

    def get_shingles(tokens):
        return set(zip(*[tokens[offset:] for offset in range(5)]))

    doc_frequencies = Counter(
        shingle for item in items for shingle in get_shingles(item)
    )
    weights = {
        shingle: math.log1p(len(items) / count)
        for shingle, count in doc_frequencies.items()
    }
    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        if (item_shingles := get_shingles(item)) & get_shingles(text):
            windows = (
                get_shingles(text[start : start + len(item)])
                for start in range(len(text))
            )
            max_overlap = max(
                sum(map(weights.get, item_shingles & window)) for window in windows
            )
            yield doc_id, item_id, round(
                max_overlap / sum(map(weights.get, item_shingles)), 9
            )


@pytest.mark.parametrize("options", [{}, {"threshold": 0.5, "max_index_rows": 200}])
def test_perturbed_copies_match_brute_force_search(spark, options):
    items = [words(700 + size, size) for size in (14, 30, 34, 38, 60, 110, 150)]
    items += [
        words(1, 12) + words(2, 30),
        words(1, 12) + words(3, 30),
        words(4, 20) * 2,
    ]
    copies = [
        copy
        for item in items
        for seed in range(8)
        for copy in generate_perturbed_copies(item, seed)
    ]
    texts = [
        words(1000 + n, n % 53) + copy + words(9, n % 7)
        for n, copy in enumerate(copies)
    ]
    threshold = options.get("threshold", 0.8)
    expected = [
        row for row in brute_force_max_similarities(texts, items) if row[2] >= threshold
    ]
    docs_df = create_documents_df(spark, list(enumerate(map(" ".join, texts))))
    leaks_df = find_leaks(docs_df, create_benchmark_df(spark, items), **options)
    assert 0 < len(expected) < len(texts)
    assert leaks_df.count() == len(expected)
    assert_rows_equal(leaks_df.select("doc_id", "item_id", "similarity"), expected)
