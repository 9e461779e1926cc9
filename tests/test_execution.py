"""Tests that a job cleans up materialized intermediates and keeps only its result on disk."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from market_lake.execution import materialize, materialize_job
from tests.compare import assert_rows_equal


def make_stored_step(spark, written_files):
    step_df = materialize(
        spark.range(10).groupBy((col("id") % 2).alias("parity")).count()
    )
    written_files += [Path(urlparse(uri).path) for uri in step_df.inputFiles()]
    return step_df


def test_job_keeps_result_and_removes_intermediate_files(spark):
    files = []
    result = materialize_job(
        spark, lambda: make_stored_step(spark, files).filter("parity = 1")
    )
    assert files and not any(file.exists() for file in files)
    assert_rows_equal(result, [(1, 5)])


def test_failed_job_removes_intermediate_files_and_restores_config(spark):
    files = []
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)

    def run_failing_job():
        make_stored_step(spark, files)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        materialize_job(spark, run_failing_job)
    assert files and not any(file.exists() for file in files)
    assert spark.conf.get(config_key) == original_value
