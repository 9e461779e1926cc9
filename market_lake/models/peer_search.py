"""Find each ticker's most correlated peers per year without an all-pairs comparison.

The correlation of two centred series is their cosine similarity, so this is an approximate
nearest-neighbour search with an inverted file (IVF) index (Jégou et al., "Product Quantization
for Nearest Neighbor Search", 2011). K-means clusters a year's n series into √n cells, large
cells are split into blocks, and each ticker probes its nearest blocks. The probe count is
calibrated per year by running an exact search on a sample of tickers. Only the cell centroids are
collected and broadcast: 3 MB for a year with a million tickers.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    asc,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    posexplode,
    row_number,
    sequence,
    sqrt,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from market_lake.execution import materialize
from market_lake.models.return_series import (
    to_matrix,
    build_trading_calendars,
    build_yearly_series,
)
from market_lake.operators.relational import join_aggregate, top_n_per_key
from market_lake.schemas import DOUBLE, INTEGER, STRING, build_schema

# A peer counts towards recall if its correlation is within TOLERANCE of the exact result at the
# same rank. The probe count is chosen to reach TARGET_RECALL on the sample.
TOLERANCE = 0.05
TARGET_RECALL = 0.97
_SAMPLE_TICKERS = 1000

# A block ID is its cell ID plus a multiple of this stride.
_BLOCK_ID_STRIDE = 1 << 32
_K_MEANS_ITERATIONS = 3
_MATMUL_BATCH_ROWS = 512

_BLOCK_KEY = ["year", "block"]
_TICKER_KEY = ["stock", "year"]
_CANDIDATES_SCHEMA = build_schema(
    stock=STRING, year=INTEGER, probe=INTEGER, peer=STRING, correlation=DOUBLE
)

ArraysByYear = dict[int, np.ndarray]


def correlated_peers(
    returns: DataFrame, peers: int = 5, block_size: int = 4096
) -> DataFrame:
    """Return the approximate top ``peers`` per liquid ticker and year, with exact correlations."""
    series = materialize(build_yearly_series(returns, build_trading_calendars(returns)))
    return find_nearest_neighbors(series, peers, block_size)


def find_nearest_neighbors(series: DataFrame, peers: int, block_size: int) -> DataFrame:
    """Run the IVF search on materialized rows of ``year``, ``stock`` and centred ``series``."""
    tickers = dict(series.groupBy("year").count().collect())
    index = _IVFIndex(series, tickers, block_size)
    sample_modulus = _lookup_by_year(
        {year: math.ceil(count / _SAMPLE_TICKERS) for year, count in tickers.items()}
    )
    sample = series.where(pmod(xxhash64("year", "stock"), sample_modulus) == 0)
    estimated_probes = _estimate_probe_counts(
        materialize(index.search(sample, index.blocks, peers)), peers
    )
    # Every block has at least one ticker, so ``peers + 1`` probes are enough to fill every rank.
    probes = {year: max(estimated_probes.get(year, 0), peers + 1) for year in tickers}
    return _select_top_peers(index.search(series, probes, peers), peers)


def _lookup_by_year(values_by_year: dict[int, int]) -> Column:
    years, values = (
        lit(list(items)).cast("array<int>")
        for items in (values_by_year, values_by_year.values())
    )
    return map_from_arrays(years, values)[col("year")]


def _select_top_peers(candidates: DataFrame, peers: int) -> DataFrame:
    ranked = top_n_per_key(
        candidates, _TICKER_KEY, [desc("correlation"), asc("peer")], peers, "place"
    )
    return ranked.select(*_TICKER_KEY, "place", "peer", "correlation")


def _estimate_probe_counts(candidates: DataFrame, peers: int) -> dict[int, int]:
    """Estimate the number of blocks to probe per year from an exhaustive search on a sample.

    Rank ``n`` is recalled once the probed blocks contain ``n`` peers within tolerance for it.
    """
    exact_peers = (
        _select_top_peers(candidates, peers)
        .drop("peer")
        .withColumnRenamed("correlation", "best")
    )
    hits = candidates.join(exact_peers, _TICKER_KEY).where(
        col("correlation") >= col("best") - TOLERANCE
    )
    hit_count = row_number().over(
        Window.partitionBy(*_TICKER_KEY, "place").orderBy("probe")
    )
    recalled = hits.withColumn("found", hit_count).where(col("found") == col("place"))
    return dict(
        recalled.groupBy("year")
        .agg(percentile_approx("probe", TARGET_RECALL) + 1)
        .collect()
    )


class _IVFIndex:
    """Inverted file index that assigns each series to a block within its year."""

    def __init__(self, series: DataFrame, tickers: dict[int, int], block_size: int):
        self._context = series.sparkSession.sparkContext
        self._block_size = block_size
        cell_counts = {
            year: math.ceil(math.sqrt(count)) for year, count in tickers.items()
        }
        self._centres = self._k_means(series, cell_counts)

        clustered = materialize(
            series.withColumn("cell", self._nearest_cell(self._centres))
        )
        splits = clustered.groupBy("year", "cell").agg(
            ceil(F.count("*") / block_size).alias("splits")
        )
        self._splits = {
            year: np.zeros(count, int) for year, count in cell_counts.items()
        }
        for year, cell, count in splits.collect():
            self._splits[year][cell] = count
        self.blocks = {year: int(counts.sum()) for year, counts in self._splits.items()}

        block_id = col("cell") + _BLOCK_ID_STRIDE * pmod(
            xxhash64("stock"), col("splits")
        )
        self._members = clustered.join(broadcast(splits), ["year", "cell"]).withColumn(
            "block", block_id
        )

    def search(
        self, queries: DataFrame, probes: dict[int, int], peers: int
    ) -> DataFrame:
        """Return each query's top candidates from each of its ``probes[year]`` nearest blocks.

        To limit skew, hot blocks are salted and replicated so that each replica receives at most
        about ``block_size`` queries.
        """
        blocks = {
            year: _collect_reachable_blocks(splits, probes[year])
            for year, splits in self._splits.items()
        }
        routed = queries.withColumn(
            "blocks", self._nearest_blocks(self._centres, blocks, probes)
        )
        block_queries = materialize(routed).select(
            "*", posexplode("blocks").alias("probe", "block")
        )
        num_replicas = ceil(F.count("*") / self._block_size).alias("copies")
        replica_counts = block_queries.groupBy(*_BLOCK_KEY).agg(num_replicas)
        salt = pmod(xxhash64("stock", "block"), col("copies"))
        all_salts = explode(sequence(lit(0), col("copies") - 1))
        salted_queries = join_aggregate(
            block_queries, replica_counts, _BLOCK_KEY
        ).withColumn("copy", salt)
        replicated_members = self._members.join(replica_counts, _BLOCK_KEY).withColumn(
            "copy", all_salts
        )
        return _score_blocks(
            salted_queries, replicated_members, [*_BLOCK_KEY, "copy"], peers
        )

    def _k_means(self, series: DataFrame, cell_counts: dict[int, int]) -> ArraysByYear:
        """Run spherical k-means for all years at once, initializing clusters by ticker hash."""
        norm = sqrt(aggregate("series", lit(0.0), lambda acc, x: acc + x * x))
        unit_vector_sum = Summarizer.sum(array_to_vector(col("series")), 1 / norm)
        cell = pmod(xxhash64("stock"), _lookup_by_year(cell_counts))
        for _ in range(_K_MEANS_ITERATIONS):
            grouped = series.withColumn("cell", cell).groupBy("year", "cell")
            sums = sorted(grouped.agg(unit_vector_sum).collect())
            centroids = {
                year: _normalize_rows(
                    np.array([row[2].toArray() for row in sums if row.year == year])
                )
                for year in cell_counts
            }
            cell = self._nearest_cell(centroids)
        return centroids

    def _nearest_cell(self, centroids: ArraysByYear) -> Column:
        cell_ids = {
            year: np.arange(len(vectors)) for year, vectors in centroids.items()
        }
        return self._nearest_blocks(centroids, cell_ids, dict.fromkeys(cell_ids, 1))[0]

    def _nearest_blocks(
        self, centroids: ArraysByYear, blocks: ArraysByYear, probes: dict[int, int]
    ) -> Column:
        broadcast_index = self._context.broadcast(
            {year: (centroids[year], blocks[year]) for year in centroids}
        )

        def find_nearest_blocks(years: pa.Array, series: pa.Array) -> pa.Array:
            years, blocks_by_row = years.to_numpy(), {}
            for year in np.unique(years):
                cell_centroids, block_ids = broadcast_index.value[year]
                rows = np.flatnonzero(years == year)
                block_centroids = cell_centroids[block_ids % _BLOCK_ID_STRIDE]
                top_indices, _ = _top_k_dot_products(
                    to_matrix(series.take(rows)), block_centroids, probes[year]
                )
                blocks_by_row.update(zip(rows, block_ids[top_indices]))
            return pa.array(
                [blocks_by_row[row] for row in range(len(years))], pa.list_(pa.int64())
            )

        return arrow_udf(find_nearest_blocks, "array<long>")("year", "series")


def _collect_reachable_blocks(splits: np.ndarray, probes: int) -> np.ndarray:
    """Return the block IDs of all cells, capped at ``probes`` per cell as no more can be probed."""
    return np.concatenate(
        [
            cell + _BLOCK_ID_STRIDE * np.arange(min(count, probes))
            for cell, count in enumerate(splits)
        ]
    )


def _score_blocks(
    queries: DataFrame, members: DataFrame, keys: list[str], peers: int
) -> DataFrame:
    """Score each block with one matrix product, emitting only the top candidates per query."""

    def score_block(query_table: pa.Table, member_table: pa.Table) -> pa.Table:
        if not (query_table.num_rows and member_table.num_rows):
            return to_arrow_schema(_CANDIDATES_SCHEMA).empty_table()
        query_matrix, member_matrix = (
            _normalize_rows(to_matrix(table["series"]))
            for table in (query_table, member_table)
        )
        # Take one extra candidate because a ticker may match itself.
        top_indices, correlations = _top_k_dot_products(
            query_matrix, member_matrix, peers + 1
        )
        return (
            query_table.select([*_TICKER_KEY, "probe"])
            .take(np.repeat(np.arange(len(top_indices)), top_indices.shape[1]))
            .append_column("peer", member_table["stock"].take(top_indices.ravel()))
            .append_column("correlation", pa.array(correlations.ravel().clip(-1, 1)))
        )

    # Both sides may come from the same scan, so re-alias the member columns to avoid ambiguity.
    members = members.select(*keys, "stock", "series").toDF(*keys, "stock", "series")
    return (
        queries.select(*keys, "stock", "series", "probe")
        .groupBy(*keys)
        .cogroup(members.groupBy(*keys))
        .applyInArrow(score_block, _CANDIDATES_SCHEMA)
        .where(col("stock") != col("peer"))
    )


def _top_k_dot_products(
    left: np.ndarray, right: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the indices and dot products of the top ``k`` right rows per left row, descending."""
    indices, scores = [], []
    for start in range(0, len(left), _MATMUL_BATCH_ROWS):
        products = left[start : start + _MATMUL_BATCH_ROWS] @ right.T
        top_k = np.sort(np.argpartition(-products, min(k, len(right)) - 1)[:, :k])
        order = np.argsort(-np.take_along_axis(products, top_k, 1), kind="stable")
        indices.append(np.take_along_axis(top_k, order, 1))
        scores.append(np.take_along_axis(products, indices[-1], 1))
    return np.concatenate(indices), np.concatenate(scores)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)
