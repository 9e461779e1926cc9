"""Control totals for the stored tables, used to compare loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_distinct, explode, lit, struct

from market_lake.operators.relational import union_all
from market_lake.schemas import REPORTS
from market_lake.sources.archives import FILING_SOURCES, QUARTERLY_SOURCES
from market_lake.sources.lake import Lake, read_table

_TAX_ID_ALIASES = {"cnpj_cia": "cnpj", "cnpj_companhia": "cnpj"}


def filing_table_summary(lake: Lake) -> DataFrame:
    """Return the row count, company count and sum of absolute amounts for each filings table.

    Empty tables are included. Raw rows are deduplicated on the columns in their declared schema.
    """
    raw_tables = {
        ("raw", source.name): lake.raw_filings(source)
        .read()
        .select(*REPORTS[source.report].names)
        .distinct()
        for source in FILING_SOURCES
    }
    cleaned_table_ids = [
        *(("trusted", source.name) for source in FILING_SOURCES),
        *(("refined", source.name) for source in QUARTERLY_SOURCES),
        ("refined", "active_companies"),
    ]
    tables = raw_tables | {
        (zone, name): read_table(lake, zone, name) for zone, name in cleaned_table_ids
    }
    labels = [
        struct(lit(z).alias("zone"), lit(n).alias("table_name")) for z, n in tables
    ]
    labeled_tables = [
        table.withColumnsRenamed(_TAX_ID_ALIASES).withColumns(
            {"label": label, "counted": lit(1)}
        )
        for label, table in zip(labels, tables.values())
    ]
    # Add one uncounted placeholder row per table so that empty tables appear in the result.
    single_row = lake.spark.range(1, numPartitions=1)
    placeholder_rows = single_row.select(explode(array(labels)).alias("label"))
    return (
        union_all([*labeled_tables, placeholder_rows])
        .groupBy("label.zone", "label.table_name")
        .agg(
            count("counted").alias("row_count"),
            count_distinct("cnpj").alias("companies"),
            F.sum(F.abs("vl_conta")).alias("amount_sum"),
        )
    )
