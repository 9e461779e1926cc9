"""The raw price table, partitioned so that each ticker can be read or overwritten independently."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, upper
from pyspark.sql.types import StructType

from market_lake.schemas import PAYLOADS, PRICE_BARS
from market_lake.sources.lake import Lake
from market_lake.sources.payloads import FETCH_ORDER, explode_payload_bars

# Price bar columns plus the fetch metadata of the source payload.
STORED_BARS_SCHEMA = StructType(
    [*PRICE_BARS, *(PAYLOADS[name] for name in FETCH_ORDER)]
)


def write_ticker_prices(bars: DataFrame, lake: Lake, gathered: bool = False) -> None:
    """Atomically overwrite the full history of every ticker in ``bars``, leaving others unchanged.

    Bars are not deduplicated. They have no fetch metadata, so any payload applied later overwrites
    them. Set ``gathered`` to skip the shuffle when ``bars`` is already partitioned by ticker.
    """
    rows = bars.select(*PRICE_BARS.names).to(STORED_BARS_SCHEMA)
    table = replace(lake.raw_prices, rebalance=not gathered)
    table.replace_keys(bars.select("stock").distinct(), rows)


def write_fetches(current: DataFrame, lake: Lake) -> None:
    """Overwrite each ticker's history with its payload, unless a newer fetch is already stored.

    ``current`` must contain one payload per ticker.
    """
    if lake.raw_prices.exists():
        fetch_version = struct(*FETCH_ORDER)
        stored_bars = lake.raw_prices.read_around(current.select("stock"))
        stored_versions = (
            stored_bars.select("stock", *FETCH_ORDER)
            .distinct()
            .select("stock", fetch_version.alias("held"))
        )
        current = current.join(stored_versions, "stock", "left").filter(
            isnull("held") | (fetch_version >= col("held"))
        )
    lake.raw_prices.replace_keys(current.select("stock"), explode_payload_bars(current))


def read_ticker_prices(lake: Lake, ticker: str) -> DataFrame:
    """Read the raw bars for a ticker (case-insensitive), scanning only its partition."""
    bars = lake.raw_prices.read().filter(col("stock") == upper(lit(ticker)))
    return bars.select(*PRICE_BARS.names)
