"""Boundary tests for audits and analytics, using synthetic rows and hand-computed results."""

from datetime import date, timedelta

from market_lake.analytics import (
    companies,
    corporate_actions,
    price_history,
    returns,
    valuation,
)
from market_lake.analytics.as_filed import as_filed_panel
from market_lake.audits import coverage, descriptions, statements
from market_lake.audits.prices import price_bar_quality
from tests import builders
from tests.builders import (
    APRIL,
    INDICATORS_SCHEMA,
    JANUARY,
    Q1,
    Q2,
    Q3,
    Q4,
    make_bar,
    bars,
    make_df,
    make_statement_df,
)
from tests.compare import assert_rows_equal

SHARES_SCHEMA = "cnpj string, dt_refer date, total_stocks long"
VALUATIONS_SCHEMA = """stock string, year int, quarter int, cnpj string, segmento string,
    earnings_yield double, price_to_earnings double, price_to_book double"""


def date_at_offset(days):
    return JANUARY + timedelta(days)


def table(spark, schema, *rows):
    column_names = [column.split()[0] for column in schema.split(",")]
    return make_df(spark, schema, [dict(zip(column_names, row)) for row in rows])


def indicators(spark, rows):
    return make_df(spark, INDICATORS_SCHEMA, rows, cnpj="A", dt_refer=Q2, cd_cvm=7)


def create_valuations_df(spark, rows):
    rows_with_ids = [
        dict(stock=f"S{n}", cnpj=f"C{n}") | row for n, row in enumerate(rows)
    ]
    return make_df(
        spark, VALUATIONS_SCHEMA, rows_with_ids, year=2023, quarter=1, price_to_book=1.0
    )


def test_balance_sheet_check_tolerates_difference_up_to_one(spark):
    rows = [
        dict(ativo_total=100.0, passivo_total=total)
        for total in (99.0, 101.0, 101.5, None)
    ]
    result_df = statements.balance_sheet_check(indicators(spark, rows))
    assert_rows_equal(
        result_df.select("difference", "status"),
        [
            (1.0, "balanced"),
            (-1.0, "balanced"),
            (-1.5, "unbalanced"),
            (None, "incomplete"),
        ],
    )


def test_year_to_date_check_tolerates_difference_up_to_one(spark):
    q1_row = dict(dt_refer=Q1, dt_ini_exerc=JANUARY, vl_conta=10.0)
    rows = [
        row | dict(cd_conta=code)
        for code, ytd_amount in {"3.01": 16.0, "3.02": 16.5}.items()
        for row in (
            q1_row,
            dict(vl_conta=5.0),
            dict(dt_ini_exerc=JANUARY, vl_conta=ytd_amount),
        )
    ]
    rows.append(dict(cd_conta="3.03", dt_ini_exerc=JANUARY))
    result_df = statements.year_to_date_check(make_statement_df(spark, rows)).drop(
        "cnpj", "dt_ini_exerc"
    )
    assert_rows_equal(
        result_df,
        [(Q2, "3.01", 16.0, 10.0, 5.0, True), (Q2, "3.02", 16.5, 10.0, 5.0, False)],
    )


def test_scale_error_requires_factor_above_100(spark):
    q2_amounts = {"A": 10_000.0, "B": 10_001.0, "C": 1.0, "D": 0.5}
    rows = [
        dict(cnpj=cnpj, dt_refer=reference_date, cd_conta="1", vl_conta=amount)
        for cnpj, q2_amount in q2_amounts.items()
        for reference_date, amount in {Q1: 100.0, Q2: q2_amount, Q3: 100.0}.items()
    ]
    suspects_df = statements.scale_error_suspects(builders.accounts(spark, rows))
    assert_rows_equal(
        suspects_df.select("cnpj", "direction"), [("B", "high"), ("D", "low")]
    )


def test_near_miss_requires_edit_distance_from_one_to_five(spark):
    rows = [
        dict(ds_conta=" Patrimônio Líquido" + "x" * distance)
        for distance in (0, 1, 5, 6)
    ]
    raw_statements = {
        "bpp": make_statement_df(spark, rows, "bpp"),
        "dre": make_statement_df(spark, rows),
    }
    near_misses_df = descriptions.near_miss_descriptions(raw_statements).select(
        "distance", "nearest_rule", "companies"
    )
    assert_rows_equal(
        near_misses_df, [(1, "patrimônio líquido", 1), (5, "patrimônio líquido", 1)]
    )


def test_frequent_description_threshold_is_one_in_200_lines(spark):
    def make_descriptions_df(report, common_count):
        texts = ["Rara", " ", None, *["Comum"] * (common_count - 1), "COMUM\t"]
        return make_statement_df(spark, [dict(ds_conta=text) for text in texts], report)

    raw_statements = {
        "bpa": make_descriptions_df("bpa", 199),
        "bpp": make_descriptions_df("bpp", 200),
    }
    assert_rows_equal(
        descriptions.frequent_descriptions(raw_statements),
        [("bpa", "rara", 1), ("bpa", "comum", 199), ("bpp", "comum", 200)],
    )


def test_filing_gap_requires_two_missing_quarters(spark):
    rows = [
        dict(dt_refer=reference_date) for reference_date in (Q1, Q3, date(2024, 6, 30))
    ]
    gaps_df = coverage.filing_gaps({"dre": make_statement_df(spark, rows)})
    assert_rows_equal(gaps_df, [("A", date(2023, 10, 1), date(2024, 3, 31), 2)])


def test_filing_is_late_after_45_days(spark):
    deadline = Q2 + timedelta(45)
    late_date = Q2 + timedelta(46)
    rows = [
        dict(dt_receb=deadline),
        dict(dt_receb=Q4, versao=3),
        dict(cnpj_cia="B", dt_receb=late_date),
    ]
    assert_rows_equal(
        coverage.filing_delays({"dre": make_statement_df(spark, rows)}),
        [
            ("A", Q2, deadline, Q4, 3, 45, False),
            ("B", Q2, late_date, late_date, 1, 46, True),
        ],
    )


def test_coverage_reports_distinct_lines_and_share_of_filers(spark):
    rows = [
        {},
        {},
        dict(versao=2),
        dict(cnpj_cia="B"),
        dict(cd_conta="3.1"),
        dict(cnpj_cia=None),
    ]
    assert_rows_equal(
        coverage.account_coverage_by_year({"dre": make_statement_df(spark, rows)}),
        [("dre", 2023, "3.01", 3, 2, 1.0), ("dre", 2023, "3.1", 1, 1, 0.5)],
    )


def test_attrition_reports_first_stage_that_drops_company(spark):
    account_rows = [dict(cnpj="A"), *(dict(cnpj=cnpj, report="bpa") for cnpj in "BCDE")]
    attrition_df = coverage.panel_attrition(
        builders.accounts(spark, account_rows),
        table(
            spark, "cnpj string, stock string", *[(cnpj, "AAAA3") for cnpj in "ACDEEF"]
        ),
        indicators(spark, [dict(cnpj=cnpj) for cnpj in "DE"]),
        indicators(spark, [dict(cnpj="E")] * 2),
    )
    assert_rows_equal(
        attrition_df,
        [
            ("A", 1, 0, 0, "no_balance_sheet"),
            ("B", 0, 0, 0, "no_live_ticker"),
            ("C", 1, 0, 0, "no_indicators"),
            ("D", 1, 1, 0, "no_prices"),
            ("E", 1, 1, 1, "in_panel"),
        ],
    )


def test_price_bar_quality_counts_each_issue_once(spark):
    invalid_bars = [
        make_bar(date_at_offset(0), 0),
        make_bar(date_at_offset(2), 5, high_price=4.9),
        *[make_bar(date_at_offset(4), 5, volume=0)] * 3,
    ]
    valid_bars = [make_bar(date_at_offset(offset), 5, "BBBB3") for offset in (1, 2)]
    assert_rows_equal(
        price_bar_quality(bars(spark, invalid_bars + valid_bars)),
        [
            ("AAAA3", date_at_offset(0), date_at_offset(4), 3, 2, 1, 1, 1, 1),
            ("BBBB3", date_at_offset(1), date_at_offset(2), 2, 0, 0, 0, 0, 0),
        ],
    )


def test_financial_ratios_require_positive_denominator(spark):
    valid_row = dict(receita=50.0, lucro=-5.0, ativo_total=200.0, ativo_circulante=30.0)
    valid_row |= dict(
        passivo_total=200.0, passivo_circulante=20.0, patrimonio_liquido=40.0
    )
    invalid_row = valid_row | dict(
        receita=0.0, patrimonio_liquido=-1.0, passivo_circulante=None
    )
    ratios_df = companies.financial_ratios(indicators(spark, [valid_row, invalid_row]))
    assert_rows_equal(
        ratios_df.drop("cnpj", "dt_refer", "cd_cvm"),
        [(-0.1, -0.125, 0.25, 1.5, 4.0), (None, None, 0.0, None, None)],
    )


def test_growth_compares_same_quarter_of_previous_year(spark):
    rows = [
        dict(dt_refer=date(2022, 6, 30), receita=100.0, lucro=-10.0, ativo_total=0.0),
        *(
            dict(dt_refer=reference_date, receita=150.0, lucro=-5.0, ativo_total=9.0)
            for reference_date in (Q1, Q2, Q3)
        ),
    ]
    growth_df = companies.year_over_year_growth(indicators(spark, rows)).filter(
        "year = 2023"
    )
    assert_rows_equal(
        growth_df.select(
            "quarter", "receita_growth", "lucro_growth", "ativo_total_growth"
        ),
        [(1, None, None, None), (2, 0.5, 0.5, None), (3, None, None, None)],
    )


def test_common_size_requires_base_amount_from_same_statement(spark):
    amounts = [
        ("dre", "3.01", 80.0),
        ("dre", "3.02", -20.0),
        ("bpa", "1", 0.0),
        ("bpp", "2.1", 5.0),
    ]
    rows = [
        dict(report=report, cd_conta=code, vl_conta=amount)
        for report, code, amount in amounts
    ]
    common_size_df = companies.common_size_statements(builders.accounts(spark, rows))
    assert_rows_equal(
        common_size_df.select("cd_conta", "base_amount", "share_of_base"),
        [
            ("3.01", 80.0, 1.0),
            ("3.02", 80.0, -0.25),
            ("1", 0.0, None),
            ("2.1", None, None),
        ],
    )


def test_point_in_time_revenue_is_available_from_receipt_date(spark):
    rows = [
        dict(dt_refer=Q1, dt_receb=Q2, vl_conta=1.0, escala_moeda="MIL"),
        dict(dt_refer=Q1, dt_receb=Q3 + timedelta(1), vl_conta=2.0, versao=2),
    ]
    assert_rows_equal(
        companies.point_in_time_revenue(make_statement_df(spark, rows)),
        [("A", Q2, Q1, 1, 1000.0), ("A", Q3, Q1, 1, 1000.0), ("A", Q4, Q1, 2, 2.0)],
    )


def test_as_filed_panel_uses_earliest_available_version_as_of_receipt_date(spark):
    rows = [
        dict(versao=2, dt_receb=Q3, vl_conta=10.0),
        dict(versao=3, dt_receb=Q4, vl_conta=11.0),
    ]
    next_day = Q3 + timedelta(1)
    panel_df = as_filed_panel(
        {"dre": make_statement_df(spark, rows)},
        builders.securities(
            spark, [{}, dict(data_referencia=next_day, data_fim_listagem=next_day)]
        ),
        table(spark, SHARES_SCHEMA, ("A", Q3, 100), ("A", next_day, 200)),
        bars(spark, [make_bar(Q3, 4), make_bar(next_day, 5)]),
    )
    result_df = panel_df.select(
        "stock", "versao", "received", "receita", "total_stocks", "close_price"
    )
    assert_rows_equal(result_df, [("AAAA3", 2, Q3, 10.0, 100, 4.0)])


def test_share_count_change_is_relative_to_last_positive_count(spark):
    shares_df = table(
        spark,
        SHARES_SCHEMA,
        ("A", Q1, 100),
        ("A", Q2, 100),
        ("A", Q3, 0),
        ("A", Q4, 101),
    )
    assert_rows_equal(
        companies.share_count_changes(shares_df), [("A", Q4, 101, Q2, 100, 1.01)]
    )


def test_valuation_ratios_annualize_quarterly_figures(spark):
    schema = f"""{INDICATORS_SCHEMA}, stock string, segmento string, year int, quarter int,
        total_stocks long, price double"""
    rows = [
        dict(stock="A"),
        dict(stock="B", lucro=-5.0),
        dict(stock="C", total_stocks=0),
    ]
    defaults = dict(
        receita=25.0, lucro=5.0, patrimonio_liquido=50.0, total_stocks=100, price=2.0
    )
    valuations_df = valuation.valuation_ratios(make_df(spark, schema, rows, **defaults))
    assert_rows_equal(
        valuations_df.drop("year", "quarter", "cnpj", "segmento", "price"),
        [
            ("A", 200.0, 0.1, 10.0, 2.0, 4.0),
            ("B", 200.0, -0.1, None, 2.0, 4.0),
            ("C", *[None] * 5),
        ],
    )


def test_segment_summary_distinguishes_null_segment_from_total(spark):
    rows = [
        dict(segmento="Novo", cnpj="A", earnings_yield=0.0, price_to_book=1.0),
        dict(segmento="Novo", cnpj="A", earnings_yield=-0.1, price_to_book=2.0),
        dict(earnings_yield=0.1, price_to_earnings=10.0, price_to_book=9.0),
    ]
    assert_rows_equal(
        valuation.segment_summary(create_valuations_df(spark, rows)).drop(
            "year", "quarter"
        ),
        [
            (False, "Novo", 2, 1, 1, None, 1.5),
            (False, None, 1, 1, 0, 10.0, 9.0),
            (True, None, 3, 2, 1, 10.0, 2.0),
        ],
    )


def test_value_screen_returns_at_most_ten_profitable_companies(spark):
    rows = [dict(earnings_yield=1 / (n + 1)) for n in range(11)]
    rows += [
        dict(cnpj="C0", earnings_yield=1.0),
        dict(earnings_yield=2.0, price_to_book=None),
    ]
    rows.append(dict(quarter=2, earnings_yield=0.0))
    screened_df = valuation.value_screen(create_valuations_df(spark, rows))
    assert_rows_equal(
        screened_df.select("place", "stock"), [(n + 1, f"S{n}") for n in range(10)]
    )


def test_fewer_than_five_tickers_leave_quintiles_empty(spark):
    rows = [dict(earnings_yield=value) for value in (0.1, 0.2, 0.3, None)]
    quarterly_prices = [
        ("S0", 2023, 2, 1.0),
        ("S0", 2023, 3, 4.0),
        ("S0", 2023, 4, 5.0),
        ("S1", 2023, 3, 1.0),
    ]
    prices_df = table(
        spark, "stock string, year int, quarter int, price double", *quarterly_prices
    )
    quintiles_df = valuation.earnings_yield_quintiles(
        create_valuations_df(spark, rows), prices_df
    )
    assert_rows_equal(
        quintiles_df.drop("year", "quarter"),
        [(1, 1, 1, 0.25), (2, 1, 0, None), (4, 1, 0, None)],
    )


def test_market_cap_applies_share_count_from_its_reference_date(spark):
    market_caps_df = valuation.daily_market_cap(
        bars(
            spark,
            [
                make_bar(date_at_offset(0), 2),
                make_bar(date_at_offset(1), 3),
                make_bar(date_at_offset(2), 0),
            ],
        ),
        table(spark, "cnpj string, stock string", ("A", "aaaa3"), ("A", "AAAA3")),
        table(spark, SHARES_SCHEMA, ("A", date_at_offset(1), 10)),
    )
    assert_rows_equal(
        market_caps_df.select("trade_date", "total_stocks", "market_cap"),
        [
            (date_at_offset(0), None, None),
            (date_at_offset(1), 10, 30.0),
            (date_at_offset(2), 10, None),
        ],
    )


def test_share_class_spread_only_uses_days_with_both_prices(spark):
    closes = {"AAAA3": (2, 2, 0, 2), "AAAA4": (1, 3, 9)}
    rows = [
        make_bar(date_at_offset(n), close, stock)
        for stock in closes
        for n, close in enumerate(closes[stock])
    ]
    tickers_df = table(
        spark, "cnpj string, stock string", ("A", "AAAA3"), ("A", "AAAA4")
    )
    spread_df = valuation.share_class_spread(bars(spark, rows * 2), tickers_df)
    assert_rows_equal(spread_df, [("A", "AAAA3", "AAAA4", 2023, 1, 2, 1.0, 0.5, 1.5)])


def test_daily_returns_skip_zero_price_bars(spark):
    rows = [
        make_bar(date_at_offset(0), 4),
        make_bar(date_at_offset(1), 0),
        make_bar(date_at_offset(9), 5),
        make_bar(date_at_offset(9), 5),
    ]
    assert_rows_equal(
        returns.daily_returns(bars(spark, rows)),
        [("AAAA3", date_at_offset(9), date_at_offset(0), 9, 0.25)],
    )


def test_monthly_return_requires_previous_month(spark):
    rows = [
        make_bar(date_at_offset(0), 2),
        make_bar(date_at_offset(30), 4),
        make_bar(date_at_offset(30), 4),
        make_bar(date_at_offset(31), 5),
        make_bar(APRIL, 6),
    ]
    assert_rows_equal(
        price_history.monthly_bars(bars(spark, rows)).drop("stock", "adjusted_close"),
        [
            (JANUARY, 2, 2.0, 4.0, 2.0, 4.0, 200, 600.0, None),
            (date_at_offset(31), 1, 5.0, 5.0, 5.0, 5.0, 100, 500.0, 0.25),
            (APRIL, 1, 6.0, 6.0, 6.0, 6.0, 100, 600.0, None),
        ],
    )


def test_dividend_yield_uses_same_day_close(spark):
    rows = [
        make_bar(date_at_offset(0), 10, dividend_amount=1.0),
        make_bar(date_at_offset(1), 5, dividend_amount=1.0, split_coefficient=2.0),
        make_bar(date_at_offset(2), 0, dividend_amount=1.0),
        make_bar(date_at_offset(3), 5, dividend_amount=-1.0, split_coefficient=0.0),
    ]
    yields_df = corporate_actions.dividend_yield(bars(spark, rows * 2))
    assert_rows_equal(yields_df, [("AAAA3", 2023, 2, 2.0, 0.3, 2.0)])


def test_close_is_adjusted_only_for_later_corporate_actions(spark):
    rows = [
        make_bar(date_at_offset(0), 20),
        make_bar(date_at_offset(1), 10, split_coefficient=2.0),
        make_bar(date_at_offset(2), 8, dividend_amount=2.0),
    ]
    rebuilt_df = corporate_actions.adjusted_close_rebuild(bars(spark, rows * 2))
    assert_rows_equal(
        rebuilt_df.select("trade_date", "rebuilt_close", "vendor_ratio"),
        [
            (date_at_offset(0), 8.0, 2.5),
            (date_at_offset(1), 8.0, 1.25),
            (date_at_offset(2), 8.0, 1.0),
        ],
    )


def test_market_index_allows_week_gaps_and_excludes_halved_or_doubled_prices(spark):
    price_moves = {"A": (1, 5), "B": (0, 5), "C": (7, 8), "D": (7, 2), "E": (7, 4)}
    rows = [
        make_bar(date_at_offset(start_offset), 4, stock)
        for stock, (start_offset, _) in price_moves.items()
    ]
    rows += [
        make_bar(date_at_offset(8), close, stock)
        for stock, (_, close) in price_moves.items()
    ]
    index_df = returns.market_index(
        returns.counted_returns(
            bars(spark, [*rows, make_bar(date_at_offset(9), 4, "A")])
        )
    )
    assert_rows_equal(
        index_df,
        [
            (date_at_offset(8), 2, 1, 0, 0.125, 112.5),
            (date_at_offset(9), 1, 0, 1, -0.2, 90.0),
        ],
    )
