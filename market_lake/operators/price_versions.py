"""Track the version history of price bars (SCD Type 2) for point-in-time queries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    lag,
    row_number,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from market_lake.operators.relational import join_aggregate, union_all
from market_lake.schemas import INTEGER, PRICE_BARS, TIMESTAMP, build_schema

BAR_KEY = ["stock", "trade_date"]
VERSION_KEY = [*BAR_KEY, "version_no"]
_VALIDITY_SCHEMA = build_schema(
    version_no=INTEGER, known_from=TIMESTAMP, known_until=TIMESTAMP
)
VERSIONS_SCHEMA = StructType([*PRICE_BARS[:2], *_VALIDITY_SCHEMA, *PRICE_BARS[2:]])


def compute_version_changes(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Return the versions opened or closed by the ``fetched`` bars.

    All fetched payloads must be newer than the stored ones. A version stays open while consecutive
    payloads for its ticker contain the bar with the same values. Stored versions are treated as a
    single payload preceding the new ones, so the result doesn't depend on how payloads are batched.
    Each window partition has about one row per payload for its ticker in this batch.
    """
    payload_key = ["stock", "fetched_at", "payload_id"]
    bar_values = struct(*PRICE_BARS.names[2:])
    payload_window = Window.partitionBy("stock").orderBy(*payload_key)
    payloads = (
        fetched.select(*payload_key)
        .distinct()
        .withColumn("turn", row_number().over(payload_window))
    )

    latest_stored = (
        stored.join(payloads, "stock", "left_semi")
        .groupBy(*BAR_KEY)
        .agg(
            F.max(struct(*_VALIDITY_SCHEMA.names, bar_values.alias("values"))).alias(
                "latest"
            )
        )
        .select(*BAR_KEY, "latest.*")
        .withColumn("turn", when(isnull("known_until"), 0).otherwise(-1))
    )
    incoming = join_aggregate(fetched, payloads, payload_key).select(
        *BAR_KEY,
        "turn",
        col("fetched_at").alias("known_from"),
        bar_values.alias("values")
    )
    bar_window = Window.partitionBy(*BAR_KEY).orderBy("turn")
    payload_seq = col("turn")
    previous = lag(struct("turn", "values")).over(bar_window)
    is_new_version = (payload_seq > 0) & ~(
        (previous.turn == payload_seq - 1)
        & previous["values"].eqNullSafe(col("values"))
    )
    version_no = zeroifnull(F.max("version_no").over(bar_window)) + count_if(
        is_new_version
    ).over(bar_window)
    observation = struct("turn", "known_from", "values")
    versions = (
        union_all([latest_stored, incoming])
        .withColumn("version_no", version_no.cast("int"))
        .filter(payload_seq >= 0)
        .groupBy(*VERSION_KEY)
        .agg(F.min(observation).alias("first"), F.max(payload_seq).alias("last"))
    )
    end_times = payloads.select("stock", payload_seq - 1, "fetched_at").toDF(
        "stock", "last", "known_until"
    )
    return (
        join_aggregate(versions, end_times, ["stock", "last"], "left")
        .filter((col("first.turn") > 0) | isnotnull("known_until"))
        .select(*VERSION_KEY, "first.known_from", "known_until", "first.values.*")
    )
