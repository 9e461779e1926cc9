"""Parse the text of archive members into typed filing records.

The schema drifts from year to year as columns are added, dropped and reordered, so columns are
resolved by header name. Parsing is permissive: surplus fields are dropped, and empty, missing or
malformed values become null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    explode_outer,
    expr,
    get,
    isnull,
    lit,
    lower,
    nullif,
    posexplode,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from market_lake.execution import (
    materialize,
    repartition_small_input,
    with_scaled_parallelism,
)
from market_lake.functions.parsing import split_fields, split_records, parse_cell
from market_lake.schemas import REPORTS, STRING
from market_lake.sources.archives import (
    BLOCK_SIZE,
    MEMBER_KEY,
    Source,
    filter_intact_blocks,
    read_member_blocks,
    select_archives,
)

# The payment term is free text that differs between otherwise identical capital records.
DROPPED_COLUMNS = {"capital_social": ("prazo_integralizacao",)}

# A first record with more fields than this indicates missing line breaks, not a valid header.
_MAX_HEADER_COLUMNS = 1000


def drop_report_columns(df: DataFrame, report: str) -> DataFrame:
    """Drop the report's columns that are excluded from storage."""
    return df.drop(*DROPPED_COLUMNS.get(report.lower(), ()))


def parse_header_names() -> Column:
    """Parse a block's header into lowercase column names, or an empty array for an empty member."""
    return coalesce(split_fields(lower("header")), array())


def _make_names_unique(names: Column) -> Column:
    """Append the column position to blank and duplicate header names to make them unique."""
    return transform(
        names,
        lambda name, index: when(
            (name != "") & (array_position(names, name) > index), name
        ).otherwise(concat(name, lit("_"), index + 1)),
    )


def _with_column_names(blocks: DataFrame) -> DataFrame:
    """Add ``names`` (all header columns) and ``further_names`` (those not in the declared schema).

    ``further_names`` is null if the first record is not a valid header, meaning that it contains
    none of the declared columns or has too many fields.
    """
    report, names = col("report"), col("names")
    declared_names = coalesce(
        *[when(report == name, lit(s.names)) for name, s in REPORTS.items()]
    )
    matches_schema = (
        isnull("header")
        | isnull(declared_names)
        | arrays_overlap(names, declared_names)
    )
    extra_names = array_except(names, coalesce(declared_names, array()))
    return (
        blocks.withColumn("names", parse_header_names())
        .withColumn("is_header", matches_schema & (size(names) <= _MAX_HEADER_COLUMNS))
        .withColumn(
            "names", when(col("is_header"), _make_names_unique(names)).otherwise(names)
        )
        .withColumn("further_names", when(col("is_header"), extra_names))
        .drop("is_header")
    )


def explode_records(
    blocks: DataFrame, column_names: Sequence[str], keep_empty_blocks: bool = False
) -> tuple[DataFrame, list[Column]]:
    """Explode blocks with a ``names`` column into one row per record, split into ``fields``.

    Also returns an expression for the raw string value of each of ``column_names``. Column
    positions are resolved once per block, not once per record.
    """
    positions = transform(
        lit(list(column_names)).cast("array<string>"),
        lambda name: array_position("names", name).cast("int") - 1,
    )
    explode = explode_outer if keep_empty_blocks else F.explode
    records = (
        blocks.withColumn("positions", positions)
        .withColumn("record", explode(split_records("text")))
        .withColumn("fields", split_fields(col("record")))
    )
    return records, [
        expr(f"get(fields, positions[{index}])") for index in range(len(column_names))
    ]


class ExtractedFilings:
    """Selected archive members, extracted once and materialized in the shared scratch directory."""

    def __init__(
        self,
        archives: DataFrame,
        sources: Sequence[Source],
        year: int | str | None = None,
        block_size: int = BLOCK_SIZE,
    ):
        self.sources = list(sources)
        # Each task sorts all the text it decompresses in order to write it partitioned by source.
        selected_archives = select_archives(
            with_scaled_parallelism(archives), sources, year
        )
        blocks = read_member_blocks(selected_archives, sources, block_size)
        source_name = concat_ws("/", "doc_type", nullif("report", lit("")))
        self._blocks = materialize(
            _with_column_names(blocks).withColumn("source", source_name),
            "source",
            bulky_rows=True,
        )

    def is_empty(self) -> bool:
        """Return whether no archives were selected. Unreadable archives count as selected."""
        return self._blocks.isEmpty()

    def rejects(self) -> DataFrame:
        """Return each archive and source with status ``unreadable``, ``no_member`` or ``no_header``.

        The first two yield no records. ``no_header`` populates only the declared columns that
        appear in the first record.
        """
        rejected = self._blocks.filter(
            (col("status") != "ok") | isnull("further_names")
        )
        status = when(col("status") == "ok", "no_header").otherwise(col("status"))
        by_member = rejected.groupBy("file_name", "doc_type", "report")
        return by_member.agg(F.max(status).alias("status"))

    def records(self, source: Source, further_columns: bool = True) -> DataFrame:
        """Return all records of a source across all years, including duplicates.

        Declared columns come first, cast to their types. With ``further_columns``, extra columns
        found in any header follow as strings, and are null for files that lack them.
        """
        blocks = filter_intact_blocks(self._blocks.filter(col("source") == source.name))
        fields = list(REPORTS.get(source.report, StructType()))
        if further_columns:
            extra_names = blocks.select(F.explode("further_names")).distinct().collect()
            fields += [StructField(name, STRING) for (name,) in sorted(extra_names)]
        blocks = repartition_small_input(blocks, "file_name", "block_no")
        records, cells = explode_records(blocks, [field.name for field in fields])
        typed_columns = [
            parse_cell(cell, f.dataType).alias(f.name) for cell, f in zip(cells, fields)
        ]
        return drop_report_columns(records.select(*typed_columns), source.report)

    def cells(self) -> DataFrame:
        """Return one row per cell with its string value, archive, record number and column."""
        blocks = filter_intact_blocks(self._blocks).withColumn(
            "records", split_records("text")
        )
        block_key = [*MEMBER_KEY, "block_no"]
        cumulative_window = Window.partitionBy(*MEMBER_KEY).orderBy("block_no")
        offsets = blocks.select(*block_key, size("records").alias("size")).select(
            *block_key,
            (F.sum("size").over(cumulative_window) - col("size")).alias(
                "earlier_records"
            ),
        )
        records = (
            blocks.join(offsets, block_key)
            .withColumn("names", parse_header_names())
            .select("*", posexplode("records").alias("record_index", "record"))
            .withColumn("fields", split_fields(col("record")))
        )
        return records.select(
            "*", posexplode("names").alias("index", "column_name")
        ).select(
            "doc_type",
            "file_name",
            (col("earlier_records") + col("record_index") + 1).alias("record_no"),
            (col("index") + 1).alias("column_no"),
            "column_name",
            parse_cell(get("fields", "index"), STRING).alias("cell"),
        )


def read_filings(
    archives: DataFrame, source: Source, year: int | str | None = None
) -> DataFrame:
    """Read a report's records from the archives, optionally limited to one year's archives."""
    return ExtractedFilings(archives, [source], year).records(source)
