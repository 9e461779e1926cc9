"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) from byte n-gram counts.

Each byte is decomposed into eight binary decisions, each with its own tree over the preceding
bytes. A node's weighted probability is the mean of its Krichevsky-Trofimov (KT) estimate and the
product of its children's weighted probabilities, giving a mixture over all prunings of the tree.
The result depends only on counts, not on input order, so it can be computed from an aggregation.

The subtrees below each two-byte context are computed in separate tasks. Only the two levels above
them, at most 257 * 255 nodes, are collected to the driver.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

from market_lake.llm.batches import as_numpy, concat_ranges

# This byte never occurs in valid UTF-8. It pads the context before a text and marks its end.
_BOUNDARY_BYTE = b"\xff"
DEPTHS = range(2, 5)


class _TreeLevel(NamedTuple):
    """The nodes at one depth. ``parents`` maps each entry of the level below to its node index."""

    nodes: np.ndarray
    parents: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray


def extract_byte_ngrams(
    texts: list[bytes], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram for every byte and end-of-text marker, and the index of its source text.

    Each n-gram is packed into an integer: the context, nearest byte first, then the byte itself.
    """
    stream = np.frombuffer(
        b"".join(_BOUNDARY_BYTE * depth + text + _BOUNDARY_BYTE for text in texts),
        np.uint8,
    )
    ngrams = np.zeros((max(len(stream) - depth, 0), 8), np.uint8)
    ngrams[:, 0] = stream[depth:]
    for lag in range(1, depth + 1):
        ngrams[:, depth + 1 - lag] = stream[depth - lag : len(stream) - lag]
    lengths = np.array([len(text) + 1 for text in texts], np.int64)
    valid_idx = concat_ranges(np.cumsum(lengths + depth) - lengths - depth, lengths)
    return ngrams.view("<i8")[valid_idx, 0], np.repeat(
        np.arange(len(texts), dtype=np.int32), lengths
    )


def compute_ngram_probabilities(ngram_counts: DataFrame, depth: int) -> DataFrame:
    """Add ``log10p`` to (gram, count) rows: the log probability of each byte given its context.

    Probabilities are estimated from all counts, and a count may be zero. Each two-byte context has
    at most 256 ** (depth - 1) n-grams.
    """
    subtrees = ngram_counts.groupBy(shiftright("gram", 8 * (depth - 1)))

    def summarize_subtree(subtree: pa.Table) -> pa.Table:
        root = _build_subtree_levels(subtree, depth)[-1]
        columns = [_parent_nodes(root.nodes), *root.counts, root.log_weighted]
        return pa.table(columns, ["node", "zeros", "ones", "log_weighted"])

    schema = "node bigint, zeros double, ones double, log_weighted double"
    roots = subtrees.applyInArrow(summarize_subtree, schema)
    node_totals = roots.groupBy("node").sum("zeros", "ones", "log_weighted")
    nodes, zeros, ones, child_log_probs = map(
        as_numpy, node_totals.toArrow().sort_by("node").columns
    )
    top_levels = _aggregate_levels(nodes, np.array([zeros, ones]), child_log_probs, 2)

    def score_subtree(subtree: pa.Table) -> pa.Table:
        levels = _build_subtree_levels(subtree, depth)
        parent_level = top_levels[0]._replace(
            parents=top_levels[0].nodes.searchsorted(_parent_nodes(levels[-1].nodes))
        )
        bits = np.unpackbits(as_numpy(subtree["gram"]).astype(np.uint8))
        probs, idx = np.zeros(len(bits)), slice(None)
        for level in (*levels, parent_level, top_levels[1]):
            idx = level.parents[idx]
            estimates = (level.counts[bits, idx] + 0.5) / (
                level.counts[:, idx].sum(axis=0) + 1
            )
            probs += level.own_share[idx] * (estimates - probs)
        return subtree.append_column(
            "log10p", [np.log10(probs).reshape(-1, 8).sum(axis=1)]
        )

    return subtrees.applyInArrow(
        score_subtree, "gram bigint, count bigint, log10p double"
    )


def _build_subtree_levels(subtree: pa.Table, depth: int) -> list[_TreeLevel]:
    """Build the levels of a subtree, from the leaves up.

    A node id is its context followed by a byte holding a sentinel 1 and the bits decided so far.
    """
    ngrams = as_numpy(subtree["gram"])[:, None]
    counts = as_numpy(subtree["count"]).repeat(8)
    leaves = (ngrams & ~255) | ((ngrams & 255 | 256) >> np.arange(8, 0, -1))
    bits = np.unpackbits(ngrams.astype(np.uint8))
    return _aggregate_levels(
        leaves.ravel(), np.array([counts * (1 - bits), counts * bits]), None, depth - 1
    )


def _aggregate_levels(
    nodes: np.ndarray,
    counts: np.ndarray,
    log_weighted: np.ndarray | None,
    num_levels: int,
) -> list[_TreeLevel]:
    """Aggregate entries by node, level by level from the bottom up.

    ``log_weighted`` holds the entries' weighted log probabilities. If it is None, the first level
    consists of leaves.
    """
    levels = []
    for _ in range(num_levels):
        nodes, parents = np.unique(nodes, return_inverse=True)
        counts = np.array([np.bincount(parents, bit_counts) for bit_counts in counts])
        log_kt = _log_kt_estimate(*counts)
        if log_weighted is None:
            log_weighted = log_kt
            kt_weight = np.ones(len(nodes))
        else:
            log_sum = np.logaddexp(log_kt, np.bincount(parents, log_weighted))
            log_weighted = log_sum - math.log(2)
            kt_weight = np.exp(log_kt - log_sum)
        levels.append(_TreeLevel(nodes, parents, counts, log_weighted, kt_weight))
        nodes = _parent_nodes(nodes)
    return levels


def _parent_nodes(nodes: np.ndarray) -> np.ndarray:
    return (nodes >> 16 << 8) | (nodes & 255)


def _log_kt_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the natural log of the Krichevsky-Trofimov probability for the given bit counts."""
    unique_args, inverse = np.unique(
        [zeros + 0.5, ones + 0.5, zeros + ones + 1], return_inverse=True
    )
    log_gammas = np.array([math.lgamma(arg) for arg in unique_args.tolist()])[inverse]
    return log_gammas[0] + log_gammas[1] - log_gammas[2] - math.log(math.pi)
