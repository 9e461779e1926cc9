"""CSV exports that are compatible with other tools and round-trip without data loss."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, replace, when
from pyspark.sql.types import StructType

from market_lake.storage import Folder

# RFC 4180 quoting. Spark's defaults would escape with backslashes, trim values and rewrite
# embedded line breaks.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(df: DataFrame, path: str) -> None:
    """Write one CSV file per partition to a new directory.

    Nulls are written as empty fields and empty strings as ``""``.
    """
    df.write.options(**_CSV_OPTIONS).csv(path)


def quote_csv_field(text: Column) -> Column:
    """Format a string as a CSV field, quoting it only when necessary."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'^[^",\r\n]+\z'), text).otherwise(quoted)


def export_lines(
    lines: DataFrame, sort_columns: Sequence[str], path: str, file_name: str
) -> None:
    """Sort a small DataFrame and write its ``line`` column to a single file in a new directory."""
    lines.coalesce(1).sortWithinPartitions(*sort_columns).select("line").write.text(
        path
    )
    folder = Folder(lines.sparkSession, path)
    (part_file,) = (entry for entry in folder.names() if entry.startswith("part-"))
    folder.rename(part_file, file_name)


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export with an explicit schema, so that account codes remain strings."""
    # Spark only distinguishes nulls from empty strings if nullValue never occurs in the data.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, nullValue=null_sentinel, mode="FAILFAST")
