"""Exact ranks and medians within groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, row_number, spark_partition_id, when

from market_lake.execution import materialize
from market_lake.operators.relational import null_safe_join


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], slices: int | None = None
) -> DataFrame:
    """Add each row's 1-based ascending ``position`` within its group, and the ``group_size``.

    A window would sort each group in a single task. Range partitioning instead produces partitions
    of similar size regardless of group skew. Rows are numbered within each partition, then offset
    by the group's row count in preceding partitions. Range bounds are sampled, so the partitions
    are materialized before counting. ``slices`` sets the partition count; by default Spark chooses.
    """
    sort_key = [*keys, *order]
    range_partitioned = df.repartitionByRange(*([slices] if slices else []), *sort_key)
    partitioned = materialize(
        range_partitioned.withColumn("slice", spark_partition_id())
    )
    partition_keys = [*keys, "slice"]
    group_window = Window.partitionBy(*keys)
    offsets = (
        partitioned.groupBy(*partition_keys)
        .count()
        .select(
            *partition_keys,
            (F.sum("count").over(group_window.orderBy("slice")) - col("count")).alias(
                "earlier"
            ),
            F.sum("count").over(group_window).alias("group_size"),
        )
    )
    local_row_number = row_number().over(
        Window.partitionBy(*partition_keys).orderBy(*order)
    )
    return null_safe_join(partitioned, offsets, partition_keys, "inner").select(
        *df.columns, (col("earlier") + local_row_number).alias("position"), "group_size"
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``median_<column>`` per group, ignoring nulls and omitting all-null groups.

    Unlike Spark's built-in ``median``, this doesn't hold an entire group in one task's memory.
    """
    values = df.unpivot(list(keys), list(columns), "measure", "value").dropna(
        subset="value"
    )
    ranked = with_row_numbers(values, [*keys, "measure"], ["value"])
    middle_rows = ranked.filter(F.abs(2 * col("position") - col("group_size") - 1) <= 1)
    return middle_rows.groupBy(*keys).agg(
        *[
            avg(when(col("measure") == name, col("value"))).alias(f"median_{name}")
            for name in columns
        ]
    )
