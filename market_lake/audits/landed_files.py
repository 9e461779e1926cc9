"""Audits of landing files for data quality issues that permissive parsing hides."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    count_if,
    format_string,
    isnull,
    lit,
    lower,
    size,
    sort_array,
    transform,
    when,
)

from market_lake.execution import materialize
from market_lake.functions.parsing import parse_cell
from market_lake.operators.prices import get_distinct_tickers
from market_lake.schemas import REPORTS, STRING
from market_lake.sources.archives import (
    Source,
    filter_intact_blocks,
    read_member_blocks,
)
from market_lake.sources.filings import parse_header_names, explode_records
from market_lake.sources.payloads import (
    FILE_NAME_FORMAT,
    SYMBOL_FORMAT,
    get_latest_valid_payloads,
    validate_payloads,
)


def audit_archive_members(archives: DataFrame, sources: Sequence[Source]) -> DataFrame:
    """Report ragged records, malformed cells and schema drift per archive and ingested report."""
    schemas = {source.report: REPORTS[source.report] for source in sources}
    expected_columns = coalesce(
        *[
            when(col("report") == name, lit(schema.names))
            for name, schema in schemas.items()
        ]
    )
    non_string_types = {
        f.name: f.dataType for s in schemas.values() for f in s if f.dataType != STRING
    }

    blocks = filter_intact_blocks(
        materialize(read_member_blocks(archives, sources), bulky_rows=True)
    )
    blocks = blocks.withColumns(
        {"names": parse_header_names(), "expected": expected_columns}
    ).withColumns(
        {
            "width": size("names"),
            "missing_columns": _to_sorted_csv(array_except("expected", "names")),
            "extra_columns": _to_sorted_csv(array_except("names", "expected")),
            "names": transform(
                "names", lambda n: when(array_contains("expected", n), n)
            ),
        }
    )
    records, cells = explode_records(
        blocks, list(non_string_types), keep_empty_blocks=True
    )
    malformed_flags = [
        when((cell != "") & parse_cell(cell, data_type).isNull(), 1).otherwise(0)
        for cell, data_type in zip(cells, non_string_types.values())
    ]
    counts = {
        "records": F.count("record"),
        "short_records": count_if(array_size("fields") < col("width")),
        "long_records": count_if(array_size("fields") > col("width")),
        "bad_cells": F.sum(reduce(add, malformed_flags)),
    }
    return (
        records.groupBy(
            "file_name", "doc_type", "report", "missing_columns", "extra_columns"
        )
        .agg(*[count.alias(name) for name, count in counts.items()])
        .select("file_name", "report", *counts, "missing_columns", "extra_columns")
    )


def _to_sorted_csv(names: Column) -> Column:
    return array_join(sort_array(names), ",")


def audit_payloads(payloads: DataFrame) -> DataFrame:
    """Report each price payload's status, valid and invalid bar counts, and whether it is current.

    A ticker's current payload is its latest valid one, which is the one that a load uses.
    """
    summaries = materialize(
        validate_payloads(payloads).select(
            "payload_id",
            "stock",
            "status",
            size("bars").cast("long").alias("good_bars"),
            col("bad_bars").cast("long"),
            array_min("bars.trade_date").alias("first_date"),
            array_max("bars.trade_date").alias("last_date"),
            "fetched_at",
        )
    )
    current = get_latest_valid_payloads(summaries).select(
        "payload_id", lit(True).alias("is_current")
    )
    flagged = summaries.drop("fetched_at").join(current, "payload_id", "left")
    return flagged.fillna({"is_current": False})


def price_fetch_plan(listings: DataFrame, payload_audit: DataFrame) -> DataFrame:
    """Build a download request for each listed ticker from the output of ``audit_payloads``.

    ``status`` is ``never_fetched``, ``unusable`` if no fetch returned bars, or else ``priced``,
    with the last bar's date in ``priced_until``. Prioritize requests in that order to make the
    best use of the vendor's quota.
    """
    fetch_stats = payload_audit.groupBy("stock").agg(
        count_if(col("status") != "ok").alias("failed_fetches"),
        F.max(when(col("is_current"), col("last_date"))).alias("priced_until"),
    )
    status = (
        when(isnull("failed_fetches"), "never_fetched")
        .when(isnull("priced_until"), "unusable")
        .otherwise("priced")
    )
    tickers = get_distinct_tickers(listings).join(fetch_stats, "stock", "left")
    return tickers.select(
        "stock",
        format_string(SYMBOL_FORMAT, "stock").alias("symbol"),
        format_string(FILE_NAME_FORMAT, lower("stock")).alias("file_name"),
        status.alias("status"),
        coalesce("failed_fetches", lit(0)).alias("failed_fetches"),
        "priced_until",
    )
