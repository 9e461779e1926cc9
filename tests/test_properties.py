"""Property-based tests of invariants that hold for any input, order, partitioning or batching."""

from itertools import groupby

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from market_lake.operators.accounts import (
    conform_accounts,
    trusted_accounts,
    winning_lines,
)
from market_lake.operators.relational import backward_fill, forward_fill, join_as_of
from tests import builders
from tests.builders import APRIL, JANUARY, Q1, Q2, make_df
from tests.compare import assert_rows_equal

property_test_settings = settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow, HealthCheck.large_base_example],
)


def sampled_or_null(*values):
    return st.sampled_from([*values, None])


LINES_STRATEGY = st.lists(
    st.fixed_dictionaries(
        {
            "cnpj_cia": sampled_or_null("A"),
            "dt_refer": sampled_or_null(Q1, Q2),
            "cd_conta": sampled_or_null("3.1"),
            "dt_ini_exerc": sampled_or_null(JANUARY, APRIL),
            "versao": sampled_or_null(1, 2),
            "cd_cvm": sampled_or_null(7, 8),
            "ds_conta": sampled_or_null("a", "Z", "é"),
            "escala_moeda": sampled_or_null("MIL", "UNIDADE"),
            "vl_conta": sampled_or_null(-1.0, 2.5),
        }
    ),
    min_size=60,
    max_size=120,
)
SERIES_STRATEGY = st.dictionaries(
    st.tuples(st.sampled_from("AB"), st.integers(0, 20)),
    sampled_or_null(None, 0, 1, 2),
    min_size=8,
)


def reference_resolve_duplicates(lines):
    def dedup_key(line):
        return repr((line["cnpj_cia"], line["dt_refer"], line["cd_conta"]))

    ranking = dict.fromkeys(["dt_ini_exerc", "versao"], max)
    tiebreakers = dict.fromkeys(["cd_cvm", "ds_conta", "escala_moeda", "vl_conta"], min)
    for _, candidates in groupby(sorted(lines, key=dedup_key), dedup_key):
        candidates = list(candidates)
        for column, agg_func in (ranking | tiebreakers).items():
            best = agg_func(
                (line[column] for line in candidates if line[column] is not None),
                default=None,
            )
            candidates = [line for line in candidates if line[column] == best]
        selected = candidates[0]
        if selected["dt_ini_exerc"] and selected["versao"]:
            scale = 1000 if selected["escala_moeda"] == "MIL" else 1
            output_columns = ("dt_refer", "cnpj_cia", "cd_cvm", "cd_conta", "ds_conta")
            yield *map(selected.get, output_columns), selected["vl_conta"] and selected[
                "vl_conta"
            ] * scale


def create_series_df(spark, series):
    rows = [dict(key=key, day=day, value=value) for (key, day), value in series.items()]
    return make_df(spark, "key string, day long, value long", rows).repartition(3)


def first_non_null_value(series, key, days):
    return next(
        (series[key, day] for day in days if series.get((key, day)) is not None), None
    )


@property_test_settings
@given(
    lines=LINES_STRATEGY, partitions=st.integers(1, 5), first_batch=st.integers(0, 60)
)
def test_full_and_incremental_restatement_dedup_match_reference(
    spark, lines, partitions, first_batch
):
    expected = list(reference_resolve_duplicates(lines))
    full_df = builders.make_statement_df(spark, lines * 2).repartition(partitions)
    assert_rows_equal(trusted_accounts(full_df), expected)
    existing_df = winning_lines(builders.make_statement_df(spark, lines[:first_batch]))
    merged_df = winning_lines(
        existing_df.unionByName(builders.make_statement_df(spark, lines[first_batch:]))
    )
    assert_rows_equal(conform_accounts(merged_df), expected)


@property_test_settings
@given(series=SERIES_STRATEGY)
def test_forward_and_backward_fill_use_nearest_non_null_value_per_key(spark, series):
    for fill, step in ((forward_fill, -1), (backward_fill, 1)):
        expected = [
            (
                key,
                day,
                first_non_null_value(series, key, range(day, day + 21 * step, step)),
            )
            for key, day in series
        ]
        assert_rows_equal(
            fill(create_series_df(spark, series), "value", ["key"], ["day"]), expected
        )


@property_test_settings
@given(left=SERIES_STRATEGY, right=SERIES_STRATEGY)
def test_as_of_join_matches_latest_row_even_if_value_is_null(spark, left, right):
    expected = []
    for (key, day), value in left.items():
        matched_day = max((d for k, d in right if k == key and d <= day), default=None)
        expected.append((key, day, value, matched_day, right.get((key, matched_day))))
    right_df = create_series_df(spark, right).toDF("key", "since", "known")
    assert_rows_equal(
        join_as_of(create_series_df(spark, left), right_df, ["key"], "day", "since"),
        expected,
    )
