"""Tests for both language models against token-by-token and bit-by-bit references."""

import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from market_lake.llm.language_model import score_language
from market_lake.llm.queries import language_scores
from tests.compare import assert_rows_equal
from tests.llm.texts import EDGE_CASE_ROWS, create_documents_df, generate_text


class SequentialContextTree:
    """Reference implementation of standard context-tree weighting, updated after every bit."""

    def __init__(self, depth):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.own, self.children, self.weighted = (defaultdict(float) for _ in range(3))

    def log10p(self, text, learn):
        data = b"\xff" * self.depth + (text or "").encode().lower() + b"\xff"
        return sum(
            self._step(data[i - self.depth : i], f"{data[i]:08b}", bit_index, learn)
            for i in range(self.depth, len(data))
            for bit_index in range(8)
        ) / math.log(10)

    def _step(self, context, bits, bit_index, learn):
        bit, delta = int(bits[bit_index]), 0.0
        for suffix_start in range(self.depth + 1):
            node = context[suffix_start:], bits[:bit_index]
            node_logp = self.own[node] + math.log(
                (self.counts[node][bit] + 0.5) / (sum(self.counts[node]) + 1)
            )
            children_logp = self.children[node] + delta
            mixture_logp = max(node_logp, children_logp) + math.log(
                (1 + math.exp(-abs(node_logp - children_logp))) / 2
            )
            weighted_logp = mixture_logp if suffix_start else node_logp
            delta = weighted_logp - self.weighted[node]
            if learn:
                self.counts[node][bit] += 1
                self.own[node], self.children[node], self.weighted[node] = (
                    node_logp,
                    children_logp,
                    weighted_logp,
                )
        return delta


@pytest.mark.parametrize("depth, max_broadcast", [(2, 1), (4, 300)])
def test_scores_match_sequential_tree_regardless_of_broadcast_limit(
    spark, depth, max_broadcast
):
    rows = [
        (n, f"{generate_text(n, 20)} The same old end.") for n in range(12)
    ] + EDGE_CASE_ROWS
    tree = SequentialContextTree(depth)
    for doc_id, text in rows:
        if doc_id is not None and doc_id % 3:
            tree.log10p(text, learn=True)
    scored_df = score_language(
        create_documents_df(spark, rows),
        col("doc_id") % 3 != 0,
        depth=depth,
        max_broadcast=max_broadcast,
    )
    expected = [(doc_id, tree.log10p(text, learn=False)) for doc_id, text in rows]
    assert_rows_equal(scored_df.select("doc_id", "score"), expected)


def test_unigram_scores_match_reference_and_noise_has_higher_bits_per_byte(
    spark, snapshot_of
):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0

    def tokenize(text):
        return [*(text or "").encode().lower().split(), "end"]

    prose_id, reversed_id, long_id = [n for n in range(100, 200) if is_held_out(n)][:3]
    rows = [(n, generate_text(n, 200)) for n in range(40)] + EDGE_CASE_ROWS
    rows += [
        (prose_id, generate_text(99, 80)),
        (reversed_id, generate_text(99, 80)[::-1]),
        (long_id, generate_text(7, 50_000)),
    ]
    counts = Counter(
        token for n, text in rows if not is_held_out(n) for token in tokenize(text)
    )

    def build_expected_row(doc_id, text):
        frequencies = [counts[token] for token in tokenize(text)]
        total = counts.total()
        score = sum(
            math.log10((c + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for c in frequencies
        )
        return (
            doc_id,
            is_held_out(doc_id),
            len(frequencies),
            sum(map(bool, frequencies)),
            total,
            score,
        )

    docs_df = create_documents_df(
        spark, rows, "key", "row", "score", "count", "word", "held_out"
    )
    scored_rows = language_scores(spark, snapshot_of(documents=docs_df)).collect()
    assert_rows_equal(
        [row[:6] for row in scored_rows], [build_expected_row(*row) for row in rows]
    )
    bits_per_byte = {row.doc_id: row.bits_per_byte for row in scored_rows}
    assert 2 < bits_per_byte[prose_id] < 4 < bits_per_byte[reversed_id]


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_df = score_language(
        create_documents_df(spark, [(1, "two words")]), lit(False)
    )
    assert_rows_equal(untrained_df.drop("score"), [(1, 3, 0, 0, 0.0, 8.0)])
    assert score_language(create_documents_df(spark, []), lit(True)).collect() == []
