"""Generic DataFrame operators with no filing or price logic."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, first, last, lit, struct

from market_lake.execution import estimate_task_count

# Hot key threshold: a key with more rows than this would dominate its task.
_CROWDED_ROWS = 500_000


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark doesn't parse dots as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def desc_nulls_last(*columns: Column | str) -> list[Column]:
    """Return descending sort expressions with nulls last."""
    return [F.desc_nulls_last(column) for column in columns]


def asc_nulls_last(*columns: Column | str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column],
    n: int,
    name: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in the column ``name``.

    Spark applies the limit both before and after the shuffle, so each task shuffles at most
    ``n`` rows for a hot key. Null keys are grouped together.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, row_number).filter(col(name) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    return top_n_per_key(df, keys, order, 1, "_place").drop("_place")


def conform_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``mapping``, in mapping order."""
    return df.select(*map(quoted, mapping)).toDF(*mapping.values())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe equality on the join keys."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def join_aggregate(
    rows: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on its grouping keys, allowing Spark to split skewed partitions.

    Adaptive query execution only optimizes a skewed join if both sides come directly from a
    shuffle. A plain join would reuse the aggregate's partitioning, whereas the null-safe join
    reshuffles the small aggregate. Null keys still never match.
    """
    return null_safe_join(rows, aggregated.dropna(subset=list(keys)), keys, how)


def null_safe_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows that match a row of ``keys`` on all of its columns, using null-safe equality."""
    return null_safe_join(df, keys, keys.columns, "left_semi")


def null_safe_anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows with no match in ``keys``; the complement of ``null_safe_semi_join``."""
    return null_safe_join(df, keys, keys.columns, "left_anti")


def repartition_and_split_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with regular keys, repartitioned by key, and rows with hot keys.

    The first DataFrame needs no further shuffle for per-key aggregates and windows, and compresses
    well because adjacent rows are shuffled together. The second is not repartitioned, so callers
    can spread each hot key across tasks. Detecting hot keys takes an extra scan, so ``df`` should
    be cheap to read.
    """
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    hot_keys = broadcast(key_counts.filter(col("_rows") > _CROWDED_ROWS).select(*keys))
    spark = df.sparkSession
    estimated_tasks = estimate_task_count(df) or int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(estimated_tasks, spark.sparkContext.defaultParallelism)
    return null_safe_anti_join(df, hot_keys).repartition(
        num_partitions, *keys
    ), null_safe_semi_join(df, hot_keys)


def distinct_within_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows with a smaller shuffle than ``distinct`` when they are clustered by key.

    See ``repartition_and_split_hot_keys``.
    """
    return union_all(
        part.distinct() for part in repartition_and_split_hot_keys(df, keys)
    )


def _last_non_null(
    column: str, keys: Sequence[str], order: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return last(column, ignorenulls=True).over(window)


def forward_fill(
    df: DataFrame, column: str, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Fill nulls with the previous non-null value per key. Nulls in ``order`` sort first."""
    return df.withColumn(column, _last_non_null(column, keys, order))


def backward_fill(
    df: DataFrame, column: str, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Fill nulls with the next non-null value per key.

    Implemented as a forward fill in reverse order, because an unbounded following window frame
    would be recomputed for every row.
    """
    return df.withColumn(column, _last_non_null(column, keys, desc_nulls_last(*order)))


def fill_gaps(
    df: DataFrame, column: str, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Apply the equivalent of ``forward_fill`` then ``backward_fill`` with a single sort."""
    ordered_window = Window.partitionBy(*keys).orderBy(*order)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_non_null = first(column, ignorenulls=True).over(full_window)
    return df.withColumn(
        column, coalesce(_last_non_null(column, keys, order), first_non_null)
    )


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_date: str,
    right_date: str,
) -> DataFrame:
    """Left join each row to the latest right row with the same key dated on or before it.

    ``right`` must have one row per key and date. Both sides are unioned and the right values are
    forward-filled per key, whereas a range join would first produce every pair of rows for a key.
    """
    right_values = struct(*[name for name in right.columns if name not in keys])
    timeline = union_all(
        [
            left.withColumns({"_date": col(left_date), "_is_left": lit(True)}),
            right.select(
                *keys, col(right_date).alias("_date"), right_values.alias("_added")
            ),
        ]
    )
    filled = forward_fill(timeline, "_added", keys, ["_date", "_is_left"])
    return filled.filter("_is_left").select(*left.columns, "_added.*")


def pivot_counts(
    df: DataFrame,
    index: str,
    column: str,
    values: Sequence[str | None] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Count rows per ``index``, pivoted on ``column``. Empty cells are null.

    If ``values`` is omitted, the pivot values are inferred from the data. For pre-aggregated rows,
    ``weight`` names the count column to sum.
    """
    count = F.sum(weight) if weight else F.count(lit(1))
    return (
        df.groupBy(index)
        .pivot(column, None if values is None else list(values))
        .agg(count)
    )
