"""Input validation, the first step of every load: reject and report invalid landed files."""

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from market_lake.execution import materialize, run_concurrently
from market_lake.sources.archives import FILING_SOURCES, Source
from market_lake.sources.filings import ExtractedFilings
from market_lake.sources.lake import Lake
from market_lake.sources.payloads import (
    MALFORMED_STATUSES,
    validate_payloads,
    with_stock,
)

log = logging.getLogger(__name__)

_MAX_ERROR_EXAMPLES = 5


class RejectedInputError(ValueError):
    """Raised in strict mode for an invalid file that would otherwise be reported and skipped."""


def _raise_on_rejects(rejects: DataFrame) -> None:
    examples = (
        rejects.select("file_name", "status").distinct().take(_MAX_ERROR_EXAMPLES)
    )
    if examples:
        details = ", ".join(f"{name} ({status})" for name, status in sorted(examples))
        raise RejectedInputError(f"landed files can't be used, among them {details}")


def screen_archives(
    archives: DataFrame,
    sources: Sequence[Source],
    year: int | str | None = None,
    strict: bool = False,
) -> ExtractedFilings:
    """Extract the selected archives.

    With ``strict``, an unreadable archive or a missing member raises ``RejectedInputError``.
    """
    filings = ExtractedFilings(archives, sources, year)
    if filings.is_empty():
        source_names = ", ".join(source.name for source in sources)
        log.warning(
            "no archive of %s has landed for %s", source_names, year or "any year"
        )
    if strict:
        _raise_on_rejects(filings.rejects())
    return filings


def report_archives(
    lake: Lake, filings: ExtractedFilings, keep_earlier: bool = False
) -> None:
    """Report unreadable archives and missing members in ``raw/rejects/<document type>``."""

    def report_rejects(doc_type: str) -> None:
        lake.report(
            doc_type,
            filings.rejects().filter(col("doc_type") == doc_type),
            keep_earlier,
        )

    doc_types = {source.doc_type for source in filings.sources}
    run_concurrently(
        lake.spark, *[partial(report_rejects, doc_type) for doc_type in doc_types]
    )


def screen_payloads(payloads: DataFrame, strict: bool = False) -> DataFrame:
    """Validate and materialize payloads that have a ticker, keeping JSON text only for rejects.

    With ``strict``, corrupt JSON or an invalid bar raises. Quota and error responses never do.
    """
    validated = validate_payloads(with_stock(payloads).filter(isnotnull("stock")))
    rejected_text = when(col("status") != "ok", col("json_text"))
    validated = materialize(
        validated.withColumn("json_text", rejected_text), bulky_rows=True
    )
    if strict:
        _raise_on_rejects(validated.filter(col("status").isin(*MALFORMED_STATUSES)))
    return validated


class ValidatedBatch(NamedTuple):
    """Extracted archives and validated payloads that are ready to be applied to a lake."""

    filings: ExtractedFilings
    payloads: DataFrame


def validate_batch(
    archives: DataFrame, payloads: DataFrame, strict: bool = False
) -> ValidatedBatch:
    """Validate the panel's source archives and the price payloads concurrently."""
    filings, validated = run_concurrently(
        archives.sparkSession,
        partial(screen_archives, archives, FILING_SOURCES, strict=strict),
        partial(screen_payloads, payloads, strict),
    )
    return ValidatedBatch(filings, validated)


def quarantine_payloads(
    lake: Lake, validated: DataFrame, keep_earlier: bool = False
) -> None:
    """Write invalid payloads, with their text and rejection reason, to ``raw/rejects/payloads``."""
    lake.report(
        "payloads", validated.filter(col("status") != "ok").drop("bars"), keep_earlier
    )
