"""Data lake layout: the three zones, and the name and partitioning of every table in them.

``raw`` holds source data, typed but otherwise unchanged. ``trusted`` holds deduplicated data, with
one version of each fact. ``refined`` holds analytics-ready tables.
"""

import logging
import re

from pyspark.sql import DataFrame, SparkSession

from market_lake.schemas import STATEMENTS
from market_lake.session import apply_job_conf
from market_lake.sources.archives import CAPITAL_SOURCE, SECURITIES_SOURCE, Source
from market_lake.sources.tables import (
    MissingTableError,
    Partitioning,
    Table,
    list_tables,
)

log = logging.getLogger(__name__)

ZONES = ("raw", "trusted", "refined")

_YEAR_PARTITIONING = Partitioning("dt_refer", by_year=True)
_TICKER_PARTITIONING = Partitioning("stock")


class Lake:
    """Catalog of the tables under a root directory on any file system that Spark can access.

    Statement lines are partitioned by year, and raw prices by ticker.
    """

    def __init__(self, spark: SparkSession, root: str):
        apply_job_conf(spark)
        self.spark = spark
        self.root = str(root).rstrip("/")

        self.raw_prices = self.table("raw", "prices", _TICKER_PARTITIONING)
        self.prices = self.table("trusted", "prices")
        self.price_versions = self.table(
            "trusted", "price_versions", _TICKER_PARTITIONING, broadcast=False
        )
        self.tickers = self.trusted_form(SECURITIES_SOURCE)
        self.latest_equity_forms = self.table("trusted", "fca/latest_equity_forms")
        self.winning_lines = self.table(
            "trusted", "itr/winning_lines", _YEAR_PARTITIONING
        )
        self.listing_history = self.table("trusted", "fca/listing_history")
        self.share_capital = self.trusted_form(CAPITAL_SOURCE)
        self.active_companies = self.table("refined", "active_companies")
        self.indicators = self.table("refined", "indicators")
        self.panel = self.table("refined", "market_panel")
        self.quarterly_prices = self.table("refined", "quarterly_prices")

    def table(
        self,
        zone: str,
        name: str,
        partitioning: Partitioning | None = None,
        broadcast: bool = True,
    ) -> Table:
        """Return a table by zone and name (case-insensitive). Names may contain ``/``."""
        zone, name = zone.lower(), name.lower()
        if zone not in ZONES:
            raise ValueError(f"unknown zone {zone!r}; use one of {', '.join(ZONES)}")
        if {"", ".", ".."} & set(name.split("/")):
            raise ValueError(f"{name!r} is not a valid table name")
        return Table(self.spark, f"{self.root}/{zone}/{name}", partitioning, broadcast)

    def raw_filings(self, source: Source) -> Table:
        """Return the raw table of a report's distinct records across all of its archives."""
        return self.table(
            "raw",
            source.name,
            _YEAR_PARTITIONING if source.report in STATEMENTS else None,
        )

    def trusted_form(self, source: Source) -> Table:
        """Return the trusted table of per-company data from the securities or capital forms."""
        return self.table("trusted", source.name)

    def trusted_statement(self, source: Source) -> Table:
        """Return a statement's trusted table, with one amount per company, date and account."""
        return self.table("trusted", source.name, _YEAR_PARTITIONING)

    def refined_statement(self, source: Source) -> Table:
        """Return a statement's refined table: the trusted rows filtered to active companies."""
        return self.table("refined", source.name, _YEAR_PARTITIONING)

    def rejects(self, name: str) -> Table:
        """Return a quarantine table for input that a job rejected."""
        return self.table("raw", f"rejects/{name}", broadcast=False)

    def report(
        self, name: str, rejected_df: DataFrame, keep_earlier: bool = False
    ) -> int:
        """Write rejected input to quarantine, log a warning if there is any, and return the count.

        A full load overwrites the previous report. Incremental loads pass ``keep_earlier`` to
        append their rejected files to it.
        """
        table = self.rejects(name)
        count = (rejected_df if keep_earlier else table.publish(rejected_df)).count()
        if keep_earlier and (count or not table.exists()):
            table.add_new(rejected_df, near=["file_name"])
        if count:
            log.warning("%d problem(s) reported in %s", count, table.path)
        return count

    def stored_tables(self) -> dict[str, Table]:
        """Return all existing tables, keyed by qualified name such as ``trusted/itr/dre``."""
        return {
            f"{zone}/{name}": self.table(zone, name)
            for zone in ZONES
            for name in list_tables(self.spark, f"{self.root}/{zone}")
        }

    def create_views(self) -> None:
        """Register each table's current version as a temp view, such as ``trusted_itr_dre``.

        Statement views include the ``year`` partition column.
        """
        for name, table in self.stored_tables().items():
            table.read(with_year=True).createOrReplaceTempView(
                re.sub(r"[^a-z0-9]", "_", name)
            )


def require_tables(stage: str, *tables: Table) -> None:
    """Raise ``MissingTableError`` if any of a stage's input tables does not exist."""
    missing_paths = [table.path for table in tables if not table.exists()]
    if missing_paths:
        raise MissingTableError(f"the {stage} stage needs {', '.join(missing_paths)}")


def read_table(lake: Lake, zone: str, name: str) -> DataFrame:
    """Read a table by zone and name, using the schema it was written with."""
    return lake.table(zone, name).read()


def write_table(
    df: DataFrame, lake: Lake, zone: str, name: str, overwrite: bool = False
) -> None:
    """Deduplicate and write ``df``. Fails if the table exists, unless ``overwrite`` is set."""
    lake.table(zone, name).write(df.distinct(), overwrite)
