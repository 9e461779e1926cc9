"""Extract yearly risk factors from returns using principal component analysis (PCA).

Tickers are the variables, so the covariance matrix grows quadratically with the ticker count. The
date-by-date Gram matrix is used instead: it has the same non-zero eigenvalues, is at most 366 by
366, and is a sum over tickers that can be aggregated in parallel.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    pmod,
    xxhash64,
    zip_with,
)

from market_lake.execution import materialize
from market_lake.functions.numbers import safe_divide
from market_lake.models.return_series import (
    to_matrix,
    build_trading_calendars,
    build_yearly_series,
)

# Each partial sum is about 1 MB, so this caps the input to each year's final aggregation task.
_MAX_PARTIAL_SUMS = 1024


class RiskFactors(NamedTuple):
    """PCA results per year and factor: explained variance, ticker loadings and daily values."""

    summary: DataFrame
    loadings: DataFrame
    values: DataFrame


def compute_risk_factors(
    returns: DataFrame, factors: int = 3, series_per_task: int = 100_000
) -> RiskFactors:
    """Compute the top principal components for each year with at least ``factors`` liquid tickers.

    Each factor's loadings have unit norm, and its values are the loading-weighted returns.
    """
    calendars = build_trading_calendars(returns)
    series = materialize(build_yearly_series(returns, calendars))
    num_buckets = min(
        _MAX_PARTIAL_SUMS, math.ceil(max(1, series.count()) / series_per_task)
    )

    def decompose(
        key: tuple, partial_sums: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from _compute_principal_components(key[0].as_py(), partial_sums, factors)

    components = materialize(
        series.groupBy("year", pmod(xxhash64("stock"), num_buckets))
        .applyInArrow(
            _compute_partial_gram, "year long, tickers long, gram array<double>"
        )
        .groupBy("year")
        .applyInArrow(
            decompose,
            "year long, factor_no long, tickers long, explained_share double, eigenvalue double, "
            "factor_values array<double>",
        )
        .withColumns({name: col(name).cast("int") for name in ("year", "factor_no")})
    )
    products = zip_with("series", "factor_values", lambda x, y: x * y)
    dot_product = aggregate(products, lit(0.0), lambda acc, x: acc + x)
    loading = coalesce(safe_divide(dot_product, "eigenvalue"), lit(0.0))
    daily_values = inline(arrays_zip("dates", "factor_values"))
    return RiskFactors(
        components.select("year", "factor_no", "tickers", "explained_share"),
        # Safe to broadcast: there are only a few component vectors per year.
        series.join(broadcast(components), "year").select(
            "year", "factor_no", "stock", loading.alias("loading")
        ),
        components.join(calendars, "year").select(
            "year", "factor_no", daily_values.alias("trade_date", "factor_value")
        ),
    )


def _compute_partial_gram(
    key: tuple, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    gram, ticker_count = 0.0, 0
    for batch in batches:
        series = to_matrix(batch["series"])
        gram = gram + series.T @ series
        ticker_count = ticker_count + len(series)
    yield pa.record_batch(
        {"year": [key[0].as_py()], "tickers": [ticker_count], "gram": [gram.ravel()]}
    )


def _compute_principal_components(
    year: int, partial_sums: Iterator[pa.RecordBatch], factors: int
) -> Iterator[pa.RecordBatch]:
    gram, ticker_count = 0.0, 0
    for batch in partial_sums:
        gram = gram + to_matrix(batch["gram"]).sum(axis=0)
        ticker_count += sum(batch["tickers"].to_pylist())
    if ticker_count < factors:
        return
    eigenvalues, eigenvectors = np.linalg.eigh(gram.reshape(math.isqrt(len(gram)), -1))
    # Eigenvalues this small relative to the largest are floating-point noise, so zero them.
    eigenvalues[eigenvalues < 1e-12 * eigenvalues[-1]] = 0.0
    yield pa.RecordBatch.from_pylist(
        [
            {
                "year": year,
                "factor_no": factor_no,
                "tickers": ticker_count,
                "explained_share": eigenvalues[-factor_no] / eigenvalues.sum(),
                "eigenvalue": eigenvalues[-factor_no],
                "factor_values": eigenvectors[:, -factor_no]
                * math.sqrt(eigenvalues[-factor_no]),
            }
            for factor_no in range(1, factors + 1)
        ]
    )
