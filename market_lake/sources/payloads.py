"""Parse the price vendor's JSON responses. A valid payload holds a ticker's full daily history."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    from_json,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    map_entries,
    regexp_extract,
    sha2,
    size,
    struct,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import ArrayType, MapType

from market_lake.execution import repartition_small_input
from market_lake.functions.parsing import ISO_DATE_PATTERN
from market_lake.operators.prices import with_ticker, filter_listed_bars
from market_lake.operators.relational import first_per_key, desc_nulls_last
from market_lake.schemas import DATE, DOUBLE, LONG, PRICE_BARS, STRING, build_schema

# The vendor's symbol format for São Paulo tickers, and the payload file name format and regex.
SYMBOL_FORMAT = "%s.SA"
FILE_NAME_FORMAT = "stock_price_%s.json"
FILE_NAME_PATTERN = r"(?s)^stock_price_(.*)\.json\z"

# The JSON key of the time series, and the mapping from bar fields to column names.
TIME_SERIES_KEY = "Time Series (Daily)"
BAR_FIELDS = {
    "1. open": "open_price",
    "2. high": "high_price",
    "3. low": "low_price",
    "4. close": "close_price",
    "5. adjusted close": "adjusted_close",
    "6. volume": "volume",
    "7. dividend amount": "dividend_amount",
    "8. split coefficient": "split_coefficient",
}

# Sort key that orders a ticker's fetches from oldest to newest.
FETCH_ORDER = ("fetched_at", "payload_id")

# Statuses of malformed payloads, as opposed to rate-limit and error responses.
MALFORMED_STATUSES = ("corrupt", "bad_bar")

_BARS_TYPE = MapType(STRING, build_schema(**dict.fromkeys(BAR_FIELDS, STRING)))
_ENVELOPE_SCHEMA = build_schema(
    parts=ArrayType(build_schema(**{TIME_SERIES_KEY: _BARS_TYPE}, seal=STRING)),
    mismatch=STRING,
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mismatch",
}
_NUMBER_PATTERNS = {DOUBLE: r"-?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?", LONG: r"-?\d+"}


def with_stock(payloads: DataFrame) -> DataFrame:
    """Add the ticker parsed from the payload's file name, or null if the name doesn't match."""
    file_name = col("file_name")
    return with_ticker(
        payloads,
        when(
            file_name.rlike(FILE_NAME_PATTERN),
            regexp_extract(file_name, FILE_NAME_PATTERN, 1),
        ),
    )


def filter_listed_payloads(payloads: DataFrame, listings: DataFrame) -> DataFrame:
    """Keep the payloads of listed tickers, filtering by file name so no other files are opened.

    File pruning requires a filter on literal values, so the tickers are collected to the driver.
    There is at most one per file, so they use less memory than Spark's existing file listing.
    """
    stock_payloads = with_stock(payloads)
    listed_tickers = filter_listed_bars(
        stock_payloads.select("stock").distinct(), listings
    )
    return stock_payloads.filter(
        col("stock").isin([row.stock for row in listed_tickers.collect()])
    )


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each payload once, adding ``stock``, valid ``bars``, ``bad_bars`` and ``status``.

    The status is ``corrupt`` if the text is not a single complete JSON object, ``no_series`` if it
    has no bars, ``bad_bar`` if any bar has a missing or malformed field, and ``ok`` otherwise.
    """
    entries = map_entries(col("payload")[TIME_SERIES_KEY])
    status = (
        when(isnull("payload"), "corrupt")
        .when(size("entries") == 0, "no_series")
        .when(col("bad_bars") > 0, "bad_bar")
        .otherwise("ok")
    )
    return (
        _with_parsed_payload(
            with_stock(repartition_small_input(payloads, "payload_id"))
        )
        .withColumn("entries", coalesce(transform(entries, _parse_bar), array()))
        .withColumn("bars", F.filter("entries", _is_valid_bar))
        .withColumn("bad_bars", size("entries") - size("bars"))
        .withColumn("status", status)
        .drop("payload", "entries")
    )


def _with_parsed_payload(payloads: DataFrame) -> DataFrame:
    """Add the parsed ``payload``, or null if the text is not exactly one JSON object.

    Spark's parsers stop after the first value, so the text is wrapped in an array between two
    sentinels and must be the only element between them. The sentinel (``seal``) is a hash of the
    text, so the text can't forge it. ``from_json`` is faster, but abandons a series at the first
    entry that doesn't match the schema; those few payloads fall back to variant parsing.
    """
    sentinel = col("seal")
    parts = col("parts")
    envelope = col("envelope")
    sentinel_json = format_string('{"seal":"%s"}', sentinel)
    elements_json = concat_ws(",", sentinel_json, "json_text", sentinel_json)
    envelope_json = concat(lit('{"parts":['), elements_json, lit("]}"))
    fallback = try_parse_json(envelope_json).try_cast(_ENVELOPE_SCHEMA)
    prefix, payload, suffix = (get(parts, index) for index in range(3))
    is_single_object = (
        (size(parts) == 3) & (prefix.seal == sentinel) & (suffix.seal == sentinel)
    )
    return (
        payloads.withColumn("seal", sha2("json_text", 256))
        .withColumn(
            "envelope", from_json(envelope_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
        )
        .withColumn(
            "parts",
            when(envelope.mismatch.isNull(), envelope).otherwise(fallback).parts,
        )
        .withColumn("payload", when(is_single_object, payload))
        .drop("seal", "envelope", "parts")
    )


def _parse_bar(entry: Column) -> Column:
    """Parse a time series entry into a typed bar, or null if any field is missing or malformed."""
    trade_date, bar = entry["key"], entry["value"]
    cells = [(bar[key], PRICE_BARS[name]) for key, name in BAR_FIELDS.items()]
    bar_pattern = " ".join(
        [ISO_DATE_PATTERN, *(_NUMBER_PATTERNS[field.dataType] for _, field in cells)]
    )
    bar_text = array_join(
        array(trade_date, *(cell for cell, _ in cells)), " ", "missing"
    )
    typed_columns = [
        cell.try_cast(field.dataType).alias(field.name) for cell, field in cells
    ]
    return when(
        bar_text.rlike(rf"^{bar_pattern}\z"),
        struct(trade_date.try_cast(DATE).alias("trade_date"), *typed_columns),
    )


def _is_valid_bar(bar: Column) -> Column:
    """Check a parsed bar for invalid dates (e.g. 30 February) and numbers that overflow 64 bits."""
    abs_values = [
        F.abs(bar[field.name]) for field in PRICE_BARS if field.dataType == DOUBLE
    ]
    is_finite = greatest(*abs_values) < math.inf
    return bar["trade_date"].isNotNull() & bar["volume"].isNotNull() & is_finite


def get_latest_valid_payloads(validated_payloads: DataFrame) -> DataFrame:
    """Return the latest valid payload for each ticker, ignoring any newer invalid ones.

    Materialize ``validated_payloads`` first, or Spark re-parses the JSON for each filter predicate.
    """
    valid_payloads = validated_payloads.filter(
        (col("status") == "ok") & isnotnull("stock")
    )
    return first_per_key(valid_payloads, ["stock"], desc_nulls_last(*FETCH_ORDER))


def explode_payload_bars(validated_payloads: DataFrame) -> DataFrame:
    """Explode valid payloads into one row per bar, keeping the fetch metadata."""
    valid_bars = when((col("status") == "ok") & isnotnull("stock"), col("bars"))
    return validated_payloads.select("stock", inline(valid_bars), *FETCH_ORDER)


def parse_prices(payloads: DataFrame) -> DataFrame:
    """Flatten every valid payload into typed daily bars, including older fetches."""
    return explode_payload_bars(validate_payloads(payloads))
