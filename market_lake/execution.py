"""Helpers to materialize intermediate results, tune parallelism and run steps concurrently."""

import math
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id

from market_lake.storage import TemporaryFolder, get_input_size_bytes

Result = TypeVar("Result")

# Rows of up to a few megabytes need small row groups, which bound reader memory and let several
# tasks split the output of one writer.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
}

# Minimum input bytes per task, and the input bytes per core above which no repartition is needed.
_REPARTITION_BYTES_RANGE = (128 << 10, 32 << 20)

# Target input bytes per task. Kept low as statement lines are 30x larger in a sort than in Parquet.
_TASK_BYTES = 4 << 20

# Lower bound on the ratio of shuffle file size to Parquet size for statement lines.
_SHUFFLE_EXPANSION_FACTOR = 4

# Maximum rows per scan task. Sorting this many lines takes about 400 MB.
_MOST_TASK_ROWS = 2_000_000

# Above that limit, rows are repartitioned in contiguous runs: rows per run, and runs per task.
_RUN_ROWS = 10_000
_RUNS_PER_TASK = 50

# Config keys for scan and shuffle parallelism, mapped to the keys that they fall back to.
_PARALLELISM_CONFS = {
    "spark.sql.files.minPartitionNum": "spark.sql.leafNodeDefaultParallelism",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "spark.sql.shuffle.partitions",
}

_ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_temp_dirs: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")
_parallelism_lock = Lock()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir``, kept until its scope or the application ends.

    Only a single-machine session may go without that setting. On a cluster, a machine's own
    temporary folder would be invisible to the other machines and lost with its executor.
    """
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    temp_dir = TemporaryFolder(spark, base_dir, f"market-lake-{purpose}")
    _scoped_temp_dirs.get([]).append(temp_dir)
    return temp_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in the ``with`` block or decorated job."""
    temp_dirs: list[TemporaryFolder] = []
    token = _scoped_temp_dirs.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_temp_dirs.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()


def materialize(
    df: DataFrame, *partition_by: str, bulky_rows: bool = False
) -> DataFrame:
    """Write ``df`` to the shared scratch directory and return a scan of the result.

    This truncates lineage, survives executor loss, and gives the optimizer accurate size
    statistics, so that a later join broadcasts the result only if it really is small.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, 'stage')}/rows"
    options = _LARGE_ROW_WRITE_OPTIONS if bulky_rows else {}
    df.write.options(**options).partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_job(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of a multi-step job and clean up its intermediate files.

    Each step's shuffle files are deleted as soon as it is materialized. Spark would otherwise keep
    them until the next garbage collection, and the job would need disk space for all its shuffles
    at once.
    """
    path = f"{create_scratch_dir(spark, 'result')}/rows"
    previous_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope():
            result = job()
            result.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_conf)
    return spark.read.schema(result.schema).parquet(path)


def repartition_small_input(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input whose rows are expensive to process across the available cores.

    Spark splits input by size on disk, and would assign a few megabytes of well-compressed text to
    one task. A large input already has enough partitions and is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = get_input_size_bytes(df)
    min_task_bytes, max_core_bytes = _REPARTITION_BYTES_RANGE
    tasks = min(cores, input_bytes // min_task_bytes)
    return (
        df.repartition(tasks, *keys)
        if tasks > 1 and input_bytes < cores * max_core_bytes
        else df
    )


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the number of tasks needed to sort ``df`` in memory; 0 if it has no input files."""
    return math.ceil(get_input_size_bytes(df) / _TASK_BYTES)


def with_scaled_parallelism(scan: DataFrame) -> DataFrame:
    """Raise the session's parallelism to ``estimate_task_count(scan)`` and return ``scan``.

    A larger table then produces more tasks instead of larger ones. The change is session-wide
    because Spark has no per-scan setting. Parallelism is never lowered, and small files and
    shuffles are still not split.
    """
    _raise_parallelism(scan.sparkSession, estimate_task_count(scan))
    return scan


def _raise_parallelism(spark: SparkSession, tasks: int) -> None:
    with _parallelism_lock:
        # By default, AQE would coalesce the shuffle partitions back to millions of lines each.
        if tasks > 1 and spark.conf.get(_ADVISORY_PARTITION_SIZE_CONF, None) is None:
            spark.conf.set(
                _ADVISORY_PARTITION_SIZE_CONF, _SHUFFLE_EXPANSION_FACTOR * _TASK_BYTES
            )
        for conf_key, fallback_key in _PARALLELISM_CONFS.items():
            current = spark.conf.get(conf_key, None) or spark.conf.get(fallback_key)
            if tasks > int(current or spark.sparkContext.defaultParallelism):
                spark.conf.set(conf_key, tasks)


def with_bounded_task_size(scan: DataFrame) -> DataFrame:
    """Apply ``with_scaled_parallelism`` to a Parquet scan whose row groups may be of any size.

    Size on disk is a poor predictor of row count, so parallelism also scales with the row count.
    Spark can't split a row group, which may hold tens of millions of rows. If the Parquet footers
    show that a task would get too many rows, the scan is repartitioned before any sort or
    aggregation. Partitioning by position in the file avoids key skew and keeps adjacent duplicates
    together.
    """
    if estimate_task_count(with_scaled_parallelism(scan)) <= 1:
        return scan
    partition_counts = scan.groupBy(spark_partition_id()).count()
    total_rows, max_partition_rows = partition_counts.agg(
        F.sum("count"), F.max("count")
    ).first()
    tasks = math.ceil((total_rows or 0) / (_RUN_ROWS * _RUNS_PER_TASK))
    _raise_parallelism(scan.sparkSession, tasks)
    if not total_rows or max_partition_rows <= _MOST_TASK_ROWS:
        return scan
    run_hash = F.hash(
        "_metadata.file_path", floor(col("_metadata.row_index") / _RUN_ROWS)
    )
    return scan.withColumn("_run", run_hash).repartition(tasks, "_run").drop("_run")


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently, so that small ones don't leave the cluster idle.

    Returns their results in order. Exceptions are raised only after all steps have finished.
    """
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
