"""Spark session setup for the CLI and the tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings the jobs rely on, regardless of who created the session.
JOB_SPARK_CONF = {
    # Join keys can be heavily skewed, so splitting skewed partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A Python worker's memory usage is many times the size of its input batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # By default, partition discovery starts one task per directory, and each ticker has its own.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}

SESSION_SPARK_CONF = JOB_SPARK_CONF | {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The landing zone has many small files. At the 4 MB default, a task would read only 32 of them.
    "spark.sql.files.openCostInBytes": "512k",
    # A load runs hundreds of stages, and a stream reruns the same stages for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("market-lake")
    builder = builder.config(map=SESSION_SPARK_CONF | dict(extra_conf or {}))
    return (builder.master(master) if master else builder).getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Apply ``JOB_SPARK_CONF`` to an existing session without overriding values already set."""
    for key, value in JOB_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
