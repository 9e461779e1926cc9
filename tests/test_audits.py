"""Tests for cross-source reconciliation audits on synthetic rows."""

from datetime import date

from market_lake.audits import reconciliation
from market_lake.audits.listings import share_split_check, ticker_audit
from market_lake.audits.prices import price_revisions
from market_lake.audits.statements import restated_figures, rival_amounts
from tests import builders
from tests.builders import APRIL, JANUARY, Q1, Q2, Q3, Q4, make_bar, make_df
from tests.compare import assert_rows_equal


def create_listings_df(spark, *rows):
    return spark.createDataFrame(list(rows), "cnpj string, stock string")


def test_reports_conflicting_amounts_only_for_selected_period_and_version(spark):
    rows = [
        dict(vl_conta=5.0),
        dict(vl_conta=5.0, escala_moeda="MIL"),
        dict(vl_conta=None),
        dict(vl_conta=-9.0, dt_ini_exerc=JANUARY, versao=2),
        *[dict(cd_conta="3.02", vl_conta=amount) for amount in (1.0, 2.0)],
        *[dict(cd_conta="3.02", versao=2)] * 2,
        *[dict(cd_conta=None, vl_conta=amount) for amount in (1.0, 2.0)],
    ]
    conflicts_df = rival_amounts({"dre": builders.make_statement_df(spark, rows)})
    assert_rows_equal(conflicts_df, [("dre", "A", Q2, "3.01", APRIL, 1, 5.0, 5000.0)])


def test_selected_row_with_null_amount_or_version_supersedes_conflicts(spark):
    conflicting_rows = [
        dict(vl_conta=1.0, dt_ini_exerc=JANUARY),
        dict(vl_conta=2.0, dt_ini_exerc=JANUARY),
    ]
    null_amount_case = [
        *conflicting_rows,
        dict(versao=2, vl_conta=None, dt_ini_exerc=JANUARY),
    ]
    null_version_case = [
        *conflicting_rows,
        dict(versao=None, vl_conta=3.0),
        dict(versao=None, vl_conta=4.0),
    ]
    rows = null_amount_case + [row | dict(cd_conta="3.02") for row in null_version_case]
    assert_rows_equal(
        rival_amounts({"dre": builders.make_statement_df(spark, rows)}), []
    )


def test_compares_restatement_with_previous_non_null_amount(spark):
    amounts = {1: 1.0, 2: None, 4: 4.0, 5: 4.0, None: 9.0}
    rows = [
        dict(versao=version, vl_conta=amount) for version, amount in amounts.items()
    ]
    restatements_df = restated_figures(
        {"dre": builders.make_statement_df(spark, [*rows, dict(cnpj_cia="B")])}
    )
    assert_rows_equal(
        restatements_df, [("dre", "A", Q2, "3.01", APRIL, 4, 1, 1.0, 4.0)]
    )


def test_assigns_one_outcome_per_raw_line_and_reconciles_stored_counts(spark):
    selected_row = dict(versao=2, dt_receb=Q3)
    discarded_rows = [
        selected_row | dict(dt_receb=Q4),
        {},
        {},
        dict(dt_ini_exerc=JANUARY),
    ]
    rows = [*[selected_row] * 3, *discarded_rows, dict(cd_conta="3.02", versao=None)]
    outcomes_df = reconciliation.line_outcomes(
        {"dre": builders.make_statement_df(spark, rows)}
    )
    counts_df = reconciliation.reconcile(
        outcomes_df, create_listings_df(spark, ("A", "AAAA3"), ("A", "AAAA4"))
    )
    assert_rows_equal(counts_df, [("dre", "A", Q2, 8, 3, 1, 1, 1, 1, 1, 1)])
    reasons = [(reason, 1) for reason in (*reconciliation.OUTCOMES[:-1], "repeated")]
    dropped_df = reconciliation.dropped_lines(outcomes_df).select("reason", "copies")
    assert_rows_equal(dropped_df, [*reasons, ("repeated", 2)])
    stored_dfs = builders.accounts(spark, [{}]), builders.accounts(
        spark, [dict(cnpj="B")]
    )
    assert_rows_equal(
        reconciliation.count_differences(counts_df, *stored_dfs),
        [("refined", "dre", "A", Q2, 1, 0), ("refined", "dre", "B", Q2, 0, 1)],
    )


def test_ticker_audit_assigns_first_matching_status(spark):
    expected = [
        ("A", "AAAA3", "ok"),
        ("B", "bbbb3 ", "misspelt"),
        ("C", "BBBB3", "shared"),
        ("D", "NÃO HÁ", "placeholder"),
        ("E", "EEEE11", "unpriced"),
        ("F", "FFFF4", "stale"),
    ]
    listings_df = create_listings_df(
        spark, *[row[:2] for row in expected * 2], (None, "AAAA3")
    )
    bars = [
        make_bar(Q1, 1),
        make_bar(Q4, 1, "BBBB3"),
        make_bar(date(2020, 1, 2), 1, "FFFF4"),
    ]
    audit_df = ticker_audit(listings_df, builders.bars(spark, bars))
    assert_rows_equal(audit_df.select("cnpj", "stock", "status"), expected)


def test_attributes_split_to_first_share_count_on_or_after_split_date(spark):
    share_counts = {JANUARY: 100, Q1: 600, APRIL: 0, Q2: 600, Q3: 900, Q4: 900}
    rows = [
        dict(cnpj="A", dt_refer=day, total_stocks=count)
        for day, count in share_counts.items()
    ]
    shares_df = make_df(spark, "cnpj string, dt_refer date, total_stocks long", rows)
    splits = {JANUARY: 5.0, date(2023, 2, 1): 2.0, Q1: 3.0, APRIL: 0.5, Q3: 0.0}
    bars = [
        make_bar(day, 1, split_coefficient=split) for day, split in splits.items()
    ] * 2
    audit_df = share_split_check(
        shares_df, create_listings_df(spark, ("A", "aaaa3")), builders.bars(spark, bars)
    )
    assert_rows_equal(
        audit_df.drop("cnpj", "stock"),
        [
            (JANUARY, Q1, 6.0, 6.0, True),
            (Q1, Q2, 1.0, 0.5, False),
            (Q2, Q3, 1.5, 1.0, False),
        ],
    )


def test_assigns_one_revision_type_per_day_for_incoming_tickers(spark):
    stored_bars = [make_bar(day, 1) for day in (JANUARY, Q1, Q1, Q2, Q3)] + [
        make_bar(Q1, 1, "KEPT3")
    ]
    incoming_bars = [
        make_bar(JANUARY, 1),
        make_bar(Q2, 1, adjusted_close=0.5),
        make_bar(Q3, 1, adjusted_close=0.5, volume=7),
        make_bar(Q4, 1),
        make_bar(Q4, 1, "NEWW3"),
    ]
    revisions_df = price_revisions(
        builders.bars(spark, stored_bars), builders.bars(spark, incoming_bars)
    )
    assert_rows_equal(
        revisions_df, [("AAAA3", 1, 1, 1, 1, 1, Q1), ("NEWW3", 1, 0, 0, 0, 0, None)]
    )
