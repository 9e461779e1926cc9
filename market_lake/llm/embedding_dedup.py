"""Detect near-duplicate embeddings using one navigable small-world graph per shard.

Identical vectors are deduplicated into one node, and nodes are hash-partitioned into shards of
bounded size. Each shard's graph is validated against brute-force search, doubling the beam width
until it reaches the target recall. Every vector then queries every shard. Each task takes a pair of
shards, searches each with the other's vectors, verifies cosine similarity in double precision, and
returns only link counts and enough edges to preserve the connected components.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from market_lake.execution import materialize
from market_lake.llm.batches import to_list_array, as_numpy, normalize_rows
from market_lake.llm.links import union_components, with_connected_components
from market_lake.llm.small_world import SmallWorld
from market_lake.operators.relational import join_aggregate
from market_lake.session import apply_job_conf

_LINKS, _BUILD_BEAM = 16, 40
# A beam wider than the largest of these would cost more than searching the whole shard.
_BEAM_WIDTHS = (16, 32, 64, 128, 256, 512)
_RECALL_QUERY_COUNT = 256


def cluster_by_embedding(
    embeddings: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    threshold: float = 0.9,
    min_recall: float = 0.95,
    shard_size: int = 32_768,
) -> DataFrame:
    """Return the integer key, ``n_links``, ``component_id`` and ``kept`` flag for each row.

    Two rows are linked if either one's search finds the other and their cosine similarity is at
    least ``threshold``. ``component_id`` is the smallest key in the row's connected component, and
    the row with that key is kept. Vectors that are null, empty, all zero, or contain a null or
    non-finite element are never linked, nor are vectors of different dimensions. Duplicate rows are
    linked to each other. A row with a null key has no links and a null component, and is kept.
    """
    apply_job_conf(embeddings.sparkSession)
    vector_col = col(vector).cast("array<double>")
    is_finite = forall(vector_col, lambda x: F.abs(x) < math.inf)
    is_valid = col(key).isNotNull() & is_finite & exists(vector_col, lambda x: x != 0)
    vectors_df = embeddings.select(
        col(key).cast("long"), when(is_valid, vector_col)
    ).toDF("id", "vector")
    by_vector = vectors_df.dropna().groupBy("vector")
    nodes = materialize(
        by_vector.agg(F.min("id").alias("node"), count("*").alias("rows"))
    )

    index = materialize(build_index(nodes, threshold, min_recall, shard_size))
    matches = materialize(_search_all_shards(index, threshold))
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    members = materialize(vectors_df.join(nodes, "vector", "left").drop("vector"))
    edges = members.select("id", "node").union(matches.select("node", "root"))
    return join_aggregate(
        with_connected_components(members, edges), link_counts, ["node"], "left"
    ).select(
        col("id").alias(key),
        (coalesce("links", lit(0)) + coalesce("rows", lit(1)) - 1).alias("n_links"),
        "component_id",
        col("id").eqNullSafe(col("component_id")).alias("kept"),
    )


def build_index(
    nodes: DataFrame, threshold: float, min_recall: float, shard_size: int
) -> DataFrame:
    """Index (vector, node, rows) rows, adding neighbours, shard and the shard's beam and recall."""
    with_dims = nodes.withColumn("dimensions", size("vector"))
    shard_counts = with_dims.groupBy("dimensions").agg(
        ceil(count("*") / shard_size).alias("shards")
    )
    sharded = join_aggregate(with_dims, shard_counts, ["dimensions"]).withColumns(
        {
            "shard": pmod(xxhash64("node"), "shards"),
            "place": xxhash64("node", "dimensions"),
        }
    )

    def build_shard_index(shard: pa.Table) -> pa.Table:
        shard = _sort_in_graph_order(shard)
        graph = SmallWorld.build(
            normalize_rows(_to_scaled_matrix(shard)), _LINKS, _BUILD_BEAM
        )
        beam_width, recall = _tune_beam_width(graph, threshold, min_recall)
        node_idx = np.concatenate(
            [np.arange(len(layer)) for layer in reversed(graph.layers)]
        )
        adjacency_lists = np.vstack(graph.layers[::-1])[node_idx.argsort(kind="stable")]
        index_columns = {
            "neighbours": to_list_array(
                adjacency_lists.ravel(), np.bincount(node_idx) * 2 * _LINKS
            ),
            "beam": np.full(len(shard), beam_width),
            "recall": np.full(len(shard), recall),
        }
        return pa.table(dict(zip(shard.column_names, shard.columns)) | index_columns)

    input_schema = ", ".join(map(" ".join, sharded.dtypes))
    schema = f"{input_schema}, neighbours array<int>, beam bigint, recall double"
    return sharded.groupBy("dimensions", "shard").applyInArrow(
        build_shard_index, schema
    )


class _Shard(NamedTuple):
    graph: SmallWorld
    vectors: np.ndarray
    beam: int


def _sort_in_graph_order(shards: pa.Table) -> pa.Table:
    return shards.sort_by([(name, "ascending") for name in ("shard", "place", "node")])


def _to_scaled_matrix(shard: pa.Table) -> np.ndarray:
    """Scale each vector by a power of two, so its squares stay finite without rounding error."""
    vectors = as_numpy(pc.list_flatten(shard["vector"])).reshape(len(shard), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _load_shard(shard: pa.Table) -> _Shard:
    adjacency_lists = as_numpy(pc.list_flatten(shard["neighbours"])).reshape(
        -1, 2 * _LINKS
    )
    layer_counts = as_numpy(pc.list_value_length(shard["neighbours"])) // (2 * _LINKS)
    offsets = np.cumsum(layer_counts) - layer_counts
    layers = [
        adjacency_lists[offsets[layer_counts > level] + level]
        for level in reversed(range(layer_counts[0]))
    ]
    vectors = _to_scaled_matrix(shard)
    return _Shard(
        SmallWorld(normalize_rows(vectors), layers), vectors, shard["beam"][0].as_py()
    )


def _tune_beam_width(
    graph: SmallWorld, threshold: float, min_recall: float
) -> tuple[int, float]:
    """Return the smallest beam width reaching ``min_recall`` on two query sets, and its recall.

    The reported recall is the lower of the two. One set is a random sample of the shard's vectors.
    The other is the same sample rotated almost to the similarity threshold, which exercises the
    hardest links to find even if the data contains none.
    """
    sample = graph.vectors[-_RECALL_QUERY_COUNT:]
    orthogonal = np.random.default_rng(0).standard_normal(sample.shape)
    orthogonal = normalize_rows(
        orthogonal - np.vecdot(orthogonal, sample)[:, None] * sample
    )
    angle = 0.99 * math.acos(threshold)
    rotated = normalize_rows(
        sample * math.cos(angle) + orthogonal * math.sin(angle)
    ).astype(np.float32)

    def measure_recall(queries: np.ndarray, beam_width: int) -> float:
        missed = queries @ graph.vectors.T >= threshold
        expected_counts = missed.sum(axis=1)
        for pairs in graph.within(queries, threshold, beam_width):
            missed[pairs] = False
        return 1 - np.mean(missed.sum(axis=1) / expected_counts.clip(min=1))

    for beam_width in _BEAM_WIDTHS:
        if (
            recall := min(
                measure_recall(sample, beam_width), measure_recall(rotated, beam_width)
            )
        ) >= min_recall:
            return beam_width, recall
    return len(graph.vectors), 1.0


def _search_all_shards(index: DataFrame, threshold: float) -> DataFrame:
    """For each shard pair, return every linked node with its link count and component root."""

    def search_shard_pair(shard_pair: pa.Table) -> pa.Table:
        shard_pair = _sort_in_graph_order(shard_pair)
        right_offset = as_numpy(shard_pair["shard"]).argmax()
        right = _load_shard(shard_pair[right_offset:])
        left = _load_shard(shard_pair[:right_offset]) if right_offset else right
        node_ids = as_numpy(shard_pair["node"])
        row_counts = as_numpy(shard_pair["rows"])
        link_counts = np.zeros(len(shard_pair), np.int64)
        roots = np.arange(len(shard_pair))
        for left_idx, right_idx in _verified_pairs(left, right, threshold):
            np.add.at(link_counts, left_idx, row_counts[right_offset + right_idx])
            np.add.at(link_counts, right_offset + right_idx, row_counts[left_idx])
            union_components(roots, left_idx, right_offset + right_idx)
        return pa.table(
            {"node": node_ids, "links": link_counts, "root": node_ids[roots]}
        ).filter(link_counts > 0)

    other_shard = explode(sequence(lit(0), col("shards") - 1))
    paired = index.withColumn("partner", other_shard).withColumns(
        {"low": least("shard", "partner"), "high": greatest("shard", "partner")}
    )
    by_pair = paired.groupBy("dimensions", "low", "high")
    return by_pair.applyInArrow(
        search_shard_pair, "node bigint, links bigint, root bigint"
    )


def _verified_pairs(left: _Shard, right: _Shard, threshold: float):
    """Yield index arrays of distinct linked node pairs across two shards, which may be the same."""

    def generate_candidates():
        for left_idx, right_idx in right.graph.within(
            left.graph.vectors, threshold, right.beam
        ):
            if left is right:
                yield left_idx[left_idx < right_idx], right_idx[left_idx < right_idx]
                yield right_idx[left_idx > right_idx], left_idx[left_idx > right_idx]
            else:
                yield left_idx, right_idx
        if left is not right:
            for right_idx, left_idx in left.graph.within(
                right.graph.vectors, threshold, left.beam
            ):
                yield left_idx, right_idx

    seen_bitmap = np.zeros((len(left.vectors), len(right.vectors) // 8 + 1), np.uint8)
    for left_idx, right_idx in generate_candidates():
        bit_masks = (1 << (right_idx & 7)).astype(np.uint8)
        is_new = seen_bitmap[left_idx, right_idx >> 3] & bit_masks == 0
        np.bitwise_or.at(seen_bitmap, (left_idx, right_idx >> 3), bit_masks)
        left_idx, right_idx = left_idx[is_new], right_idx[is_new]
        left_vectors = left.vectors[left_idx]
        right_vectors = right.vectors[right_idx]
        norm_products = np.sqrt(
            np.vecdot(left_vectors, left_vectors)
            * np.vecdot(right_vectors, right_vectors)
        )
        is_linked = np.vecdot(left_vectors, right_vectors) / norm_products >= threshold
        yield left_idx[is_linked], right_idx[is_linked]
