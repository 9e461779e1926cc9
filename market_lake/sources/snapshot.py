"""Read snapshots, the dataset distribution format: a directory with one Parquet table per input.

A snapshot contains the parsed history (``itr_bpa``, ``itr_bpp``, ``itr_dre``, ``fca_securities``,
``fre_capital``, ``price_bars``), a later batch of landed files stored one per row
(``filing_archives``, ``price_payloads``, ``index_pages``), and the user-defined ``account_labels``
and ``indicator_rules``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from market_lake import schemas
from market_lake.execution import with_bounded_task_size
from market_lake.session import apply_job_conf
from market_lake.sources.archives import (
    CAPITAL_SOURCE,
    SECURITIES_SOURCE,
    Source,
    get_sources,
)


@dataclass(frozen=True)
class Snapshot:
    """Lazy readers for the ``<path>/<name>.parquet`` tables, using explicit schemas."""

    spark: SparkSession
    path: str

    def __post_init__(self) -> None:
        apply_job_conf(self.spark)

    def statement(self, report: str) -> DataFrame:
        """Read a quarterly statement's lines as filed, including all versions and periods."""
        return with_bounded_task_size(
            self._read(f"itr_{report}", schemas.STATEMENTS[report])
        )

    def statements(self) -> dict[str, DataFrame]:
        """Read all three quarterly statements, keyed by report name."""
        return {report: self.statement(report) for report in schemas.STATEMENTS}

    def securities(self) -> DataFrame:
        """Read the securities declared in registration forms."""
        return with_bounded_task_size(self._read("fca_securities", schemas.SECURITIES))

    def capital(self) -> DataFrame:
        """Read share capital records of all capital types."""
        return with_bounded_task_size(self._read("fre_capital", schemas.CAPITAL))

    def filings(self) -> dict[Source, DataFrame]:
        """Read the statements, securities and share capital, keyed by source."""
        statements = {
            source: self.statement(source.report) for source in get_sources("itr")
        }
        return {
            **statements,
            SECURITIES_SOURCE: self.securities(),
            CAPITAL_SOURCE: self.capital(),
        }

    def bars(self) -> DataFrame:
        """Read the daily price bars, including duplicates."""
        return self._read("price_bars", schemas.PRICE_BARS)

    def archives(self) -> DataFrame:
        """Read the landed filing archives."""
        return self._read("filing_archives", schemas.ARCHIVES)

    def payloads(self) -> DataFrame:
        """Read the landed price payloads."""
        return self._read("price_payloads", schemas.PAYLOADS)

    def index_pages(self) -> DataFrame:
        """Read the saved index pages of the download site."""
        return self._read("index_pages", schemas.INDEX_PAGES)

    def account_labels(self) -> DataFrame:
        """Read the manually labelled statement lines."""
        return self._read("account_labels", schemas.ACCOUNT_LABELS)

    def indicator_rules(self) -> DataFrame:
        """Read the user-defined indicator rules."""
        return self._read("indicator_rules", schemas.INDICATOR_RULES)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}.parquet")
