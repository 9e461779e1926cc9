"""Compute connected components from edges between ids, within a task and across the cluster."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col

from market_lake.execution import materialize
from market_lake.llm.batches import as_numpy
from market_lake.operators.lineage import connected_components

# About 100 MB as a broadcast hash table.
_MAX_BROADCAST_IDS = 3_000_000
_EDGES_PER_BATCH = 1_000_000


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of each (left, right) pair in place using vectorized union-find.

    ``roots`` maps each node to the smallest member of its component.
    """
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def with_connected_components(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``: the smallest id in each row's component, or its own ``id`` if isolated.

    Each task first contracts its local edges into star graphs, which reduces the number of
    distributed iterations.
    """
    materialized_edges = materialize(
        edges.toDF("id", "root").filter(col("id") != col("root"))
    )
    star_edges = materialized_edges.coalesce(
        1 + materialized_edges.count() // _EDGES_PER_BATCH
    ).mapInArrow(_contract_to_stars, materialized_edges.schema)
    components = connected_components(star_edges).toDF("id", "component_id")
    return df.join(components, "id", "left").withColumn(
        "component_id", coalesce("component_id", "id")
    )


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Add a broadcast hint to materialized ``ids`` if small; otherwise both join sides shuffle."""
    return broadcast(ids) if ids.count() <= _MAX_BROADCAST_IDS else ids


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        buffered = [first_batch]
        num_edges = len(first_batch)
        while (
            num_edges < _EDGES_PER_BATCH and (batch := next(batches, None)) is not None
        ):
            buffered.append(batch)
            num_edges += len(batch)
        edges = pa.concat_batches(buffered)
        ids, endpoints = np.unique(
            list(map(as_numpy, edges.columns)), return_inverse=True
        )
        roots = np.arange(len(ids))
        union_components(roots, *endpoints)
        yield pa.record_batch([ids, ids[roots]], edges.column_names)
