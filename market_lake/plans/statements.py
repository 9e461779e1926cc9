"""Full and incremental loads of the trusted statement tables.

Each stored row keeps its period, version and scale as merge state, so a new batch is ranked only
against the stored rows and the raw history is never rescanned. A top-ranked row with a null version
is also stored, hidden from readers, because it must still outrank longer periods for its account.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from market_lake.operators.accounts import (
    ACCOUNT_COLUMNS,
    has_null_rank_column,
    get_rank_columns,
    scale_currency,
    union_statements,
    winning_lines,
)
from market_lake.operators.relational import conform_columns
from market_lake.schemas import STATEMENTS
from market_lake.sources.archives import Source, get_sources
from market_lake.sources.lake import Lake
from market_lake.sources.tables import MERGE_STATE, SORTED_PARTITION, WITHHELD


def create_statement_table(lake: Lake, source: Source) -> None:
    """Create an empty trusted statement table if it doesn't exist."""
    empty_df = lake.spark.createDataFrame([], STATEMENTS[source.report])
    lake.trusted_statement(source).create_if_missing(_to_stored_schema(empty_df).schema)


def overwrite_statement(lake: Lake, source: Source, raw: DataFrame) -> None:
    """Overwrite a trusted statement table with the deduplicated raw lines.

    Lines are ranked in year partition order, which avoids a second sort on write.
    """
    table = lake.trusted_statement(source)
    with_partition = raw.withColumn(SORTED_PARTITION, table.partitioning.value())
    deduplicated = winning_lines(with_partition, sorted_by=[SORTED_PARTITION])
    table.write(_to_stored_schema(deduplicated, SORTED_PARTITION), overwrite=True)


def merge_statement(lake: Lake, source: Source, delivered: DataFrame) -> None:
    """Upsert raw lines, producing the same result as a full rebuild from all batches.

    Only the filings present in the batch are re-ranked and rewritten.
    """
    lake.trusted_statement(source).merge(
        _to_stored_schema(delivered),
        lambda candidates: _to_stored_schema(winning_lines(_to_raw_schema(candidates))),
        key=["cnpj", "dt_refer"],
    )


def read_trusted_accounts(lake: Lake, doc_type: str = "itr") -> DataFrame:
    """Return the union of the three trusted statement tables."""
    return union_statements(
        {
            source.report: lake.trusted_statement(source).read()
            for source in get_sources(doc_type)
        }
    )


def _to_stored_schema(raw: DataFrame, *extra_columns: str) -> DataFrame:
    merge_state = struct(*get_rank_columns(raw), "escala_moeda", "vl_conta")
    with_state = raw.withColumns(
        {MERGE_STATE: merge_state, WITHHELD: has_null_rank_column(raw)}
    )
    column_mapping = ACCOUNT_COLUMNS | {
        name: name for name in (MERGE_STATE, WITHHELD, *extra_columns)
    }
    return conform_columns(scale_currency(with_state), column_mapping)


def _to_raw_schema(stored: DataFrame) -> DataFrame:
    lines = stored.select(
        "dt_refer", "cnpj", "cd_cvm", "cd_conta", "ds_conta", f"{MERGE_STATE}.*"
    )
    return lines.withColumnRenamed("cnpj", "cnpj_cia")
