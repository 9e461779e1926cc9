"""Streaming ingestion from a landing directory where each fetch overwrites its ticker's file.

Spark's file source reads each path only once, so a rate source drives this stream instead. On each
trigger, the listing is compared with a table of processed files to detect new or overwritten ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from market_lake.execution import materialize, scratch_scope
from market_lake.operators.price_versions import (
    VERSION_KEY,
    VERSIONS_SCHEMA,
    compute_version_changes,
)
from market_lake.operators.relational import join_aggregate, null_safe_anti_join
from market_lake.plans.prices import store_payloads
from market_lake.plans.screening import screen_payloads
from market_lake.schemas import PAYLOADS
from market_lake.sources.lake import Lake
from market_lake.sources.landing import FILE_STAMPS, Landing
from market_lake.sources.payloads import FETCH_ORDER, explode_payload_bars
from market_lake.streaming.jobs import start_batches

# Each stored version also records its ticker's latest fetch at write time, as a high-water mark.
_FETCH_SCHEMA = StructType([PAYLOADS[name] for name in FETCH_ORDER])
_STORED_VERSIONS_SCHEMA = StructType(
    [*VERSIONS_SCHEMA, StructField("applied", _FETCH_SCHEMA)]
)


def stream_price_versions(
    landing: Landing,
    lake: Lake,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream each bar's version history to ``trusted/price_versions`` and update the raw prices.

    A file is reprocessed when its modification time (used as the fetch time) or length changes.
    Each batch reads at most ``files_per_batch`` files (default 10,000), and each trigger runs batches
    until the backlog is empty. Zero-byte files are treated as not yet written.
    """
    processed_files = lake.table("raw", "taken_payloads")

    @scratch_scope()
    def process_next_batch() -> bool:
        pending_df = null_safe_anti_join(
            landing.payload_stamps(), processed_files.read()
        )
        batch_df = materialize(
            pending_df.orderBy("modificationTime").limit(files_per_batch or 10_000)
        )
        if paths := [row.path for row in batch_df.collect()]:
            upsert_price_versions(lake, landing.payloads_at(paths))
            processed_files.add_new(batch_df, near=["path"])
        return bool(paths)

    def process_backlog(_trigger_df: DataFrame) -> None:
        while process_next_batch():
            pass

    processed_files.create_if_missing(FILE_STAMPS)
    lake.price_versions.create_if_missing(_STORED_VERSIONS_SCHEMA)
    rate_stream = lake.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return start_batches(rate_stream, process_backlog, lake, "price_versions", interval)


def upsert_price_versions(lake: Lake, payloads_df: DataFrame) -> None:
    """Upsert the versions that the payloads open or close. Stale payloads have no effect."""
    valid_df = screen_payloads(payloads_df)
    existing_df = lake.price_versions.read_around(valid_df.select("stock"))
    fetch_order = struct(*FETCH_ORDER)
    last_applied_df = existing_df.groupBy("stock").agg(
        F.max("applied").alias("applied")
    )
    joined_df = join_aggregate(valid_df, last_applied_df, ["stock"], "left")
    new_bars_df = materialize(
        explode_payload_bars(
            joined_df.filter(isnull("applied") | (fetch_order > col("applied")))
        )
    )
    latest_fetch_df = new_bars_df.groupBy("stock").agg(
        F.max(fetch_order).alias("applied")
    )
    changes_df = materialize(
        join_aggregate(
            compute_version_changes(existing_df, new_bars_df),
            latest_fetch_df,
            ["stock"],
        )
    )
    lake.price_versions.replace_keys(changes_df.select(*VERSION_KEY), changes_df)
    store_payloads(lake, valid_df, increment=True)
