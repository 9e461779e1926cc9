"""Build yearly return vectors per ticker as input to the peer search and risk factor models."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    size,
    sort_array,
    struct,
    transform,
    year,
)

MIN_RETURNS = 100


def build_trading_calendars(returns: DataFrame) -> DataFrame:
    """Collect the sorted ``dates`` on which any ticker has a return, at most 366 per ``year``."""
    trade_dates = returns.select("trade_date").distinct()
    by_year = trade_dates.groupBy(year("trade_date").alias("year"))
    return by_year.agg(sort_array(collect_list("trade_date")).alias("dates"))


def build_yearly_series(
    returns: DataFrame, calendars: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Build a mean-centred return ``series`` per ticker and year.

    Series with constant returns or fewer than ``min_returns`` observations are dropped. The rest
    are aligned to the year's trading calendar, with missing returns filled with 0 before centring.
    """
    yearly_returns = returns.groupBy("stock", year("trade_date").alias("year")).agg(
        collect_list(struct("trade_date", "daily_return")).alias("moves"),
        F.sum("daily_return").alias("total"),
        (F.min("daily_return") < F.max("daily_return")).alias("varies"),
    )
    zero_filled_days = transform(
        array_except("dates", "moves.trade_date"),
        lambda day: struct(day.alias("trade_date"), lit(0.0).alias("daily_return")),
    )
    aligned_returns = sort_array(concat("moves", zero_filled_days))["daily_return"]
    centred = transform(
        aligned_returns, lambda value: value - col("total") / size("dates")
    )
    return (
        yearly_returns.filter(col("varies") & (size("moves") >= min_returns))
        .join(broadcast(calendars), "year")
        .select("year", "stock", centred.alias("series"))
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
