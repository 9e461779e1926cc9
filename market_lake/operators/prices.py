"""Transformations from raw daily price bars to one price per ticker and quarter."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, col, collect_set, lit, struct, upper

from market_lake.functions.dates import with_next_quarter
from market_lake.functions.numbers import array_median
from market_lake.operators.relational import join_aggregate
from market_lake.schemas import PRICE_BARS

FIRST_TRUSTED_YEAR = 2010


def distinct_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate bars by ticker and trade date, assuming that duplicates are identical.

    Deduplicating first, with a map-side partial aggregate, limits later per-ticker windows to one
    row per calendar day. Unlike ``distinct``, this still allows unused columns to be pruned.
    """
    return bars.select(*PRICE_BARS.names).dropDuplicates(["stock", "trade_date"])


def with_ticker(df: DataFrame, ticker: Column | str) -> DataFrame:
    """Set ``stock`` to a ticker string or column, normalized to upper case as in the lake."""
    return df.withColumn("stock", upper(lit(ticker)))


def get_distinct_tickers(listings: DataFrame) -> DataFrame:
    """Return the distinct tickers in ``listings``, upper-cased to match the price store."""
    return with_ticker(listings, col("stock")).select("stock").distinct()


def get_company_tickers(listings: DataFrame) -> DataFrame:
    """Return distinct non-null (tax ID, ticker) pairs, with tickers normalized to upper case."""
    return (
        with_ticker(listings, col("stock")).select("cnpj", "stock").dropna().distinct()
    )


def filter_listed_bars(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Filter bars to listed tickers in a single scan. Tickers without bars are skipped."""
    return join_aggregate(bars, get_distinct_tickers(listings), ["stock"], "left_semi")


def filter_prices_since(bars: DataFrame, year: int = FIRST_TRUSTED_YEAR) -> DataFrame:
    """Keep bars from ``year`` onward. Comparing dates, not years, allows predicate pushdown."""
    return bars.filter(col("trade_date") >= date(year, 1, 1))


def trusted_prices(
    bars: DataFrame, listings: DataFrame, since: int = FIRST_TRUSTED_YEAR
) -> DataFrame:
    """Return deduplicated bars for listed tickers from ``since`` onward, with values unchanged."""
    return filter_listed_bars(distinct_bars(filter_prices_since(bars, since)), listings)


def compute_median_price(bars: DataFrame) -> DataFrame:
    """Compute the exact median adjusted close per ``stock``, ``quarter`` and ``year``.

    The aggregation deduplicates bars map-side, so a group holds at most 92 closes and raw bars
    need no separate deduplication shuffle.
    """
    closes = collect_set(struct("adjusted_close", "trade_date"))["adjusted_close"]
    median_price = array_median(array_compact(closes))
    return bars.groupBy("stock", "quarter", "year").agg(median_price.alias("price"))


def quarterly_prices(prices: DataFrame) -> DataFrame:
    """Return each quarter's median price, labelled with the following quarter."""
    return compute_median_price(with_next_quarter(prices, "trade_date"))


def build_listed_quarterly_prices(
    bars: DataFrame, listings: DataFrame, since: int = FIRST_TRUSTED_YEAR
) -> DataFrame:
    """Compute ``quarterly_prices`` of ``trusted_prices`` from raw bars in one shuffle."""
    return filter_listed_bars(
        quarterly_prices(filter_prices_since(bars, since)), listings
    )
