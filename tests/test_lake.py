"""Tests for lake tables, scratch directories and CSV exports."""

import csv
import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from market_lake.execution import (
    materialize,
    run_concurrently,
    create_scratch_dir,
    scratch_scope,
)
from market_lake.plans.exports import export_account_coverage, export_company_statement
from market_lake.sources.lake import read_table, write_table
from market_lake.sources.tables import MissingTableError, Partitioning, TableExistsError
from market_lake.storage import Folder, get_input_size_bytes
from tests import builders
from tests.builders import Q1, make_df
from tests.compare import assert_rows_equal

OLD_DATE = date(2020, 1, 1)
BY_KEY = Partitioning("key")
BY_YEAR = Partitioning("day", by_year=True)


def create_facts_df(spark, *rows):
    columns = ("key", "day", "value")
    return make_df(
        spark,
        "key string, day date, value long",
        [dict(zip(columns, row)) for row in rows],
    )


def test_round_trip_deduplicates_preserves_schema_and_ignores_name_case(spark, lake):
    facts_df = create_facts_df(
        spark, ("3.10", Q1, 1), ("3.10", Q1, 1), (None, None, None), (None, None, None)
    )
    write_table(facts_df, lake, "RAW", "ITR/Facts")
    stored_df = read_table(lake, "raw", "itr/FACTS")
    assert stored_df.schema == facts_df.schema
    assert_rows_equal(stored_df, [("3.10", Q1, 1), (None, None, None)])


def test_writing_to_existing_table_requires_overwrite(spark, lake):
    write_table(create_facts_df(spark, ("a", Q1, 1)), lake, "raw", "facts")
    with pytest.raises(TableExistsError):
        write_table(create_facts_df(spark, ("b", Q1, 2)), lake, "raw", "facts")
    doubled_df = read_table(lake, "raw", "facts").withColumn("value", col("value") * 2)
    write_table(doubled_df, lake, "raw", "facts", overwrite=True)
    assert_rows_equal(read_table(lake, "raw", "facts"), [("a", Q1, 2)])


@pytest.mark.parametrize(
    "zone, name", [("landing", "facts"), ("raw", "../facts"), ("raw", "")]
)
def test_rejects_unknown_zones_and_invalid_table_names(lake, zone, name):
    with pytest.raises(ValueError):
        lake.table(zone, name)


def test_failed_write_leaves_table_unchanged(spark, lake):
    table = lake.table("raw", "numbers")
    failing_df = spark.range(9).select(
        when(col("id") < 8, 1).otherwise(raise_error("stop"))
    )
    with pytest.raises(Exception, match="stop"):
        table.write(failing_df)
    with pytest.raises(MissingTableError):
        table.read()
    table.write(spark.range(2))
    with pytest.raises(Exception, match="stop"):
        table.write(failing_df, overwrite=True)
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_two_writers_cannot_commit_same_version(spark, tmp_path):
    Folder(spark, str(tmp_path)).write_text("000001.json", "first")
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).write_text("000001.json", "second")
    assert (tmp_path / "000001.json").read_text() == "first"


@pytest.mark.parametrize("partitioning", [None, BY_YEAR])
def test_replace_keys_inserts_updates_and_deletes(spark, lake, partitioning):
    table = lake.table("trusted", "facts", partitioning)
    table.write(
        create_facts_df(
            spark,
            ("a", Q1, 1),
            ("a", OLD_DATE, 2),
            ("b", Q1, 3),
            (None, None, 4),
            ("c", Q1, 5),
        )
    )
    keys_df = create_facts_df(spark, ("a",), ("b",), (None,), ("d",)).select("key")
    for _ in range(2):
        table.replace_keys(
            keys_df, create_facts_df(spark, ("a", Q1, 6), ("d", None, 7))
        )
        assert_rows_equal(table.read(), [("a", Q1, 6), ("c", Q1, 5), ("d", None, 7)])
    table.replace_keys(table.read().select("key"), create_facts_df(spark))
    assert table.read().columns == ["key", "day", "value"] and table.read().isEmpty()


def test_update_writes_only_affected_keys_and_supports_schema_evolution(spark, lake):
    table = lake.table("raw", "facts", BY_YEAR)
    table.write(create_facts_df(spark, ("a", OLD_DATE, 1), ("b", Q1, 2), ("c", Q1, 3)))
    original_df = table.read()
    updates_df = create_facts_df(spark, ("b", Q1, 4)).withColumn("note", lit("new"))
    table.replace_keys(updates_df.select("key"), updates_df)

    on_disk_df = spark.read.parquet(table.location())
    assert (
        set(original_df.inputFiles()) < set(on_disk_df.inputFiles())
        and on_disk_df.count() == 4
    )
    expected = [("a", OLD_DATE, 1, None), ("b", Q1, 4, "new"), ("c", Q1, 3, None)]
    assert_rows_equal(table.read(), expected)
    assert_rows_equal(original_df, [("a", OLD_DATE, 1), ("b", Q1, 2), ("c", Q1, 3)])
    with pytest.raises(ValueError, match="is updated by"):
        table.replace_keys(updates_df.select("day"), updates_df)

    lake.table("raw", "facts").compact()
    assert_rows_equal(
        spark.read.parquet(table.location()).select(*updates_df.columns), expected
    )
    assert len(table.superseded_folders()) == 1


@pytest.mark.parametrize(
    "by, condition", [(BY_KEY, "key = '007'"), (BY_YEAR, "year = 2020")]
)
def test_partition_pruning_applies_after_update(spark, lake, capsys, by, condition):
    table = lake.table("raw", "facts", by)
    table.write(
        create_facts_df(spark, ("007", OLD_DATE, 1), ("", Q1, 2), ("a/b=ç", None, 3))
    )
    table.replace_keys(
        create_facts_df(spark, ("007",)).select("key"),
        create_facts_df(spark, ("007", OLD_DATE, 4)),
    )
    assert_rows_equal(
        table.read(), [("007", OLD_DATE, 4), ("", Q1, 2), ("a/b=ç", None, 3)]
    )
    assert_rows_equal(
        table.read_around(create_facts_df(spark, ("007", OLD_DATE))).filter(
            "value > 3"
        ),
        [("007", OLD_DATE, 4)],
    )
    lake.create_views()
    filtered_df = spark.sql(f"SELECT value FROM raw_facts WHERE {condition}")
    filtered_df.explain("formatted")
    assert re.search(rf"PartitionFilters: .*{by.name}#", capsys.readouterr().out)
    assert_rows_equal(filtered_df, [(4,)])


def test_update_failing_before_commit_leaves_table_unchanged(spark, lake, monkeypatch):
    table = lake.table("raw", "facts", BY_KEY)
    table.write(create_facts_df(spark, ("a", Q1, 1), ("b", Q1, 2)))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Folder, "write_text")
        table.replace_keys(
            create_facts_df(spark, ("a",)).select("key"),
            create_facts_df(spark, ("a", Q1, 3)),
        )
    table.replace_keys(
        create_facts_df(spark, ("b",)).select("key"), create_facts_df(spark)
    )
    assert_rows_equal(table.read(), [("a", Q1, 1)])


@pytest.mark.parametrize("partitioning", [None, BY_YEAR])
def test_merge_resolves_conflicts_only_for_incoming_keys(spark, lake, partitioning):
    def sum_values(candidates_df):
        return candidates_df.groupBy("key", "day").agg(F.sum("value").alias("value"))

    table = lake.table("raw", "facts", partitioning)
    table.write(
        create_facts_df(spark, ("a", Q1, 1), (None, Q1, 2), ("b", Q1, 3), ("b", Q1, 4))
    )
    table.merge(
        create_facts_df(spark, ("a", Q1, 10), (None, Q1, 20), ("c", Q1, 30)),
        sum_values,
        key=["key"],
    )
    merged_rows = [("a", Q1, 11), (None, Q1, 22), ("c", Q1, 30)]
    assert_rows_equal(table.read(), [*merged_rows, ("b", Q1, 3), ("b", Q1, 4)])


def test_input_size_matches_file_size(spark):
    materialized_df = materialize(spark.range(100, numPartitions=1))
    (file_uri,) = materialized_df.inputFiles()
    assert (
        get_input_size_bytes(materialized_df)
        == Path(file_uri.removeprefix("file://")).stat().st_size
    )


def test_cluster_requires_shared_scratch_dir():
    spark_context = SimpleNamespace(
        master="local-cluster[2,1,1024]", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context), "test")


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_csv_export_round_trip_preserves_text(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        'a,"b"',
        "a\nb",
        "a\r\nb\r",
        "\tç\xa0",
        "\\",
        '\\"',
        "#",
        "null",
    ]
    rows = [
        dict(cd_conta=f"3.{n}", ds_conta=text, vl_conta=n / 7)
        for n, text in enumerate(texts)
    ]
    rows.append(
        dict(
            dt_refer=None,
            cd_cvm=None,
            cd_conta=None,
            ds_conta="x" * 9000,
            vl_conta=None,
        )
    )
    raw_df = builders.make_statement_df(spark, [*rows, dict(cnpj_cia="B")])
    exported_df = export_company_statement(raw_df, "A", str(tmp_path / "export"))
    expected = [(row["cd_conta"], row["ds_conta"], row["vl_conta"]) for row in rows]
    assert set(exported_df.select("cd_conta", "ds_conta", "vl_conta").collect()) == set(
        expected
    )


def export_and_read_coverage(spark, rows, output_dir):
    export_account_coverage(
        builders.make_statement_df(spark, rows), "A", str(output_dir / "export")
    )
    with (output_dir / "export" / "account_coverage.csv").open(newline="") as file:
        return list(csv.reader(file))


def test_coverage_export_is_pivoted_and_sorted(spark, tmp_path):
    rows = [
        dict(cd_conta="3.10"),
        dict(cd_conta="3.10"),
        dict(cd_conta="3.10", vl_conta=None),
        dict(cd_conta="3.1", dt_refer=OLD_DATE),
        dict(cd_conta="YEAR", dt_refer=OLD_DATE),
        dict(cd_conta=None, dt_refer=None),
    ]
    assert export_and_read_coverage(spark, rows, tmp_path) == [
        ["year", "3.1", "3.10", "YEAR", "(no code)"],
        ["", "", "", "", "1"],
        ["2020", "1", "", "1", ""],
        ["2023", "", "2", "", ""],
    ]
    assert export_and_read_coverage(spark, [], tmp_path / "none") == [["year"]]


def test_coverage_export_handles_thousands_of_codes_and_special_characters(
    spark, tmp_path
):
    codes = sorted([*(f"3.{number}" for number in range(2500)), "", 'a,"b"', "c\nd"])
    csv_rows = export_and_read_coverage(
        spark, [dict(cd_conta=code) for code in codes], tmp_path
    )
    assert csv_rows == [["year", *codes], ["2023", *["1"] * len(codes)]]


@pytest.mark.parametrize("partitioning", [None, BY_YEAR])
def test_add_new_skips_existing_rows(spark, lake, partitioning):
    table = lake.table("raw", "facts", partitioning)
    table.add_new(
        create_facts_df(spark, ("a", Q1, 1), (None, None, None)), near=["key"]
    )
    initial_files = set(table.read().inputFiles())

    incoming_df = create_facts_df(
        spark, ("a", Q1, 1), ("a", Q1, 2), ("a", Q1, 2), (None, None, None)
    )
    table.add_new(
        incoming_df.withColumn("note", when(col("value") == 2, "new")), near=["key"]
    )
    expected = [("a", Q1, 1, None), ("a", Q1, 2, "new"), (None, None, None, None)]
    assert_rows_equal(table.read(), expected)
    assert initial_files < set(table.read().inputFiles())

    table.add_new(create_facts_df(spark, ("a", Q1, 1), ("a", Q1, 3)), near=["key"])
    assert_rows_equal(table.read(), [*expected, ("a", Q1, 3, None)])


def test_scratch_scope_removes_only_dirs_created_in_scope(spark):
    unscoped_dir = create_scratch_dir(spark, "test")
    with scratch_scope():
        (scoped_dir,) = run_concurrently(
            spark, lambda: create_scratch_dir(spark, "test")
        )
        assert Folder(spark, scoped_dir).exists()
    assert (
        Folder(spark, unscoped_dir).exists() and not Folder(spark, scoped_dir).exists()
    )
