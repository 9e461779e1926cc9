"""Unit tests for the core transforms, with hand-computed expected results."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import desc

from market_lake.operators import (
    accounts,
    capital,
    indicators,
    listings,
    panel,
    prices,
    relational,
)
from market_lake.operators.indicators import IndicatorRule
from market_lake.schemas import INDICATOR_RULES
from tests import builders
from tests.builders import (
    APRIL,
    INDICATORS_SCHEMA,
    JANUARY,
    NET_INCOME_DESCRIPTION,
    Q1,
    Q2,
    Q3,
    Q4,
    make_bar,
    make_df,
)
from tests.compare import assert_rows_equal, collect_rows

SHARES_SCHEMA = "cnpj string, dt_refer date, total_stocks long"


@pytest.mark.parametrize(
    "filed, amounts",
    [
        ([(JANUARY, 2, 30.0), (APRIL, 1, 14.0), (APRIL, 2, 15.0)], [15.0]),
        ([(JANUARY, 2, 30.0), (APRIL, 1, 14.0)], [14.0]),
        ([(APRIL, 1, None), (APRIL, 1, 9.0), (APRIL, 1, 8.0), (APRIL, 1, 8.0)], [8.0]),
        ([(APRIL, None, 1.0), (APRIL, 1, 2.0), (None, 5, 3.0)], [2.0]),
        ([(APRIL, 2, None), (APRIL, 1, 2.0)], [None]),
        ([(APRIL, None, 1.0), (JANUARY, 1, 2.0)], []),
        ([(None, 1, 1.0)], []),
    ],
)
def test_dedup_ranks_by_period_then_version_and_drops_top_row_if_either_is_null(
    spark, filed, amounts
):
    rows = [dict(zip(("dt_ini_exerc", "versao", "vl_conta"), line)) for line in filed]
    trusted_df = accounts.trusted_accounts(builders.make_statement_df(spark, rows))
    assert [row.vl_conta for row in trusted_df.collect()] == amounts


def test_dedup_compares_codes_as_exact_strings_and_groups_null_keys(spark):
    codes = ["3.1", "3.10", " 3.1", None, None]
    raw_df = builders.make_statement_df(
        spark, [dict(cd_conta=code, cnpj_cia=None) for code in codes], "bpa"
    )
    assert_rows_equal(
        accounts.trusted_accounts(raw_df).select("cd_conta"),
        [(code,) for code in codes[:4]],
    )


def test_custom_tiebreaker_takes_precedence_over_value_ordering(spark):
    raw_df = builders.make_statement_df(
        spark, [dict(dt_receb=Q3, vl_conta=1.0), dict(dt_receb=Q4, vl_conta=2.0)]
    )
    assert accounts.trusted_accounts(raw_df, [desc("dt_receb")]).first().vl_conta == 2.0


def test_scale_currency_requires_exact_thousands_label(spark):
    scales = ["MIL", "mil", "UNIDADE", None]
    raw_df = builders.make_statement_df(
        spark, [dict(escala_moeda=scale, vl_conta=5.0) for scale in scales]
    )
    assert [row.vl_conta for row in accounts.scale_currency(raw_df).collect()] == [
        5000,
        5,
        5,
        5,
    ]


def test_equity_filter_keeps_only_matching_security_types(spark):
    security_types = [
        "Ações Ordinárias",
        "Obrigações",
        "Unit",
        "AÇÕES",
        "Açoes",
        "Units",
        None,
    ]
    securities_df = builders.securities(
        spark, [dict(valor_mobiliario=kind) for kind in security_types]
    )
    assert [
        row.valor_mobiliario
        for row in listings.filter_equity_securities(securities_df).collect()
    ] == security_types[:3]


def test_ticker_length_is_validated_without_trimming(spark):
    tickers = ["ABCD3", "ABCD11", "ABCD ", None, "ABCD", "ABCD111"]
    securities_df = builders.securities(
        spark, [dict(codigo_negociacao=ticker) for ticker in tickers]
    )
    assert [
        row.codigo_negociacao
        for row in listings.filter_valid_tickers(securities_df).collect()
    ] == tickers[:3]


@pytest.mark.parametrize(
    "newer, expected",
    [
        (dict(data_fim_negociacao=Q3), []),
        (dict(codigo_negociacao="X"), []),
        (dict(mercado="Balcão", data_fim_listagem=Q3), [("A", Q1, "Novo", "AAAA3")]),
        (dict(codigo_negociacao="bbbb3"), [("A", Q2, "Novo", "bbbb3")]),
    ],
)
def test_trusted_tickers_use_latest_exchange_filing(spark, newer, expected):
    securities_df = builders.securities(spark, [{}, dict(data_referencia=Q2, **newer)])
    assert_rows_equal(listings.trusted_tickers(securities_df), expected)


def test_recurring_listing_state_starts_new_validity_interval(spark):
    segments = {Q1: None, Q2: None, Q3: "Novo", Q4: None}
    rows = [
        dict(data_referencia=day, segmento=segment) for day, segment in segments.items()
    ]
    history_df = listings.listing_history(builders.securities(spark, rows))
    assert_rows_equal(
        history_df.select("valid_from", "valid_to"), [(Q1, Q3), (Q3, Q4), (Q4, None)]
    )


def test_active_company_filter_does_not_duplicate_rows_for_multiple_tickers(spark):
    accounts_df = builders.accounts(
        spark, [dict(cnpj=cnpj) for cnpj in ("A", "B", None)]
    )
    security_rows = [
        {},
        dict(valor_mobiliario="Unit", codigo_negociacao="AAAA11"),
        dict(cnpj_companhia=None),
    ]
    tickers_df = listings.trusted_tickers(builders.securities(spark, security_rows))
    active_df = listings.active_companies(accounts_df, tickers_df)
    assert_rows_equal(
        active_df.select("cnpj", "stock"), [("A", "AAAA3"), ("A", "AAAA11")]
    )
    assert_rows_equal(
        listings.filter_active_companies(accounts_df, active_df),
        accounts_df.filter("cnpj = 'A'"),
    )


def test_share_capital_ignores_other_capital_types(spark):
    rows = [
        dict(data_referencia=date(2023, 1, 10), quantidade_total_acoes=100),
        dict(data_referencia=date(2023, 3, 1), quantidade_total_acoes=120),
        dict(
            data_referencia=date(2023, 3, 20),
            quantidade_total_acoes=999,
            tipo_capital="Emitido",
        ),
        dict(data_referencia=None, quantidade_total_acoes=5),
    ]
    trusted_df = capital.trusted_share_capital(builders.capital(spark, rows))
    assert_rows_equal(trusted_df, [("A", date(2023, 3, 1), None, None, 120)])


def test_rules_match_on_statement_type_and_full_normalized_text(spark):
    rows = [
        dict(report="bpp", cd_conta="a", ds_conta="\xa0 PATRIMÔNIO LÍQUIDO\t\n"),
        dict(report="dre", cd_conta="b", ds_conta="Patrimônio Líquido"),
        dict(report="bpp", cd_conta="c", ds_conta="Patrimonio Liquido"),
        dict(
            report="bpp",
            cd_conta="d",
            ds_conta="Patr\N{LATIN SMALL LETTER DOTLESS I}mônio Líquido",
        ),
        dict(report="dre", cd_conta=" 3.01", ds_conta=NET_INCOME_DESCRIPTION),
        dict(report="dre", cd_conta="3.01.01"),
        dict(report="dre", cd_conta="3x01"),
    ]
    classified_df = indicators.classify_accounts(builders.accounts(spark, rows))
    expected = [("a", "PATRIMONIO_LIQUIDO"), (" 3.01", "RECEITA"), (" 3.01", "LUCRO")]
    assert_rows_equal(classified_df.select("cd_conta", "conta"), expected)


def test_indicator_conflict_uses_smallest_code_or_raises(spark):
    amounts = {None: 1.0, "3.09": None, "3.11": 3.0}
    rows = [
        dict(cd_conta=code, ds_conta=NET_INCOME_DESCRIPTION, vl_conta=v)
        for code, v in amounts.items()
    ]
    accounts_df = builders.accounts(spark, rows)
    assert_rows_equal(
        indicators.consolidate_indicators(accounts_df), [(Q2, "A", 7, *[None] * 7)]
    )
    conflicts_df = indicators.find_indicator_conflicts(
        indicators.classify_accounts(accounts_df)
    )
    assert_rows_equal(conflicts_df, [("A", Q2, 7, "LUCRO", 3, "3.09", 1.0, 3.0)])
    with pytest.raises(
        PySparkException, match="LUCRO on 2023-06-30 for company A, code 7"
    ):
        indicators.consolidate_indicators(accounts_df, on_duplicate="error").collect()


def test_custom_rules_define_output_columns(spark):
    rules = [
        IndicatorRule("CAIXA", "bpa", "cd_conta", ("1.01.01",)),
        IndicatorRule("CAIXA", "bpa", "ds_conta", ("caixa (r$)",)),
        IndicatorRule("NADA", "dre", "cd_conta", ()),
    ]
    line = dict(report="bpa", cd_conta="1.01.01", ds_conta="Caixa (R$)", vl_conta=4.0)
    accounts_df = builders.accounts(spark, [line])
    wide_df = indicators.consolidate_indicators(
        accounts_df, rules, on_duplicate="error"
    )
    assert_rows_equal(wide_df.select("caixa", "nada"), [(4.0, None)])
    with pytest.raises(ValueError, match="unknown statement or column"):
        indicators.classify_accounts(
            accounts_df, [IndicatorRule("X", "dfc", "cd_conta", ("6",))]
        )


def test_code_prefilter_respects_restatements_that_no_longer_match(spark):
    rows = [
        dict(cd_conta="3.11", ds_conta=NET_INCOME_DESCRIPTION, vl_conta=1.0),
        dict(cd_conta="3.11", ds_conta="Outra", versao=2),
        dict(cd_conta=None, ds_conta=NET_INCOME_DESCRIPTION, vl_conta=2.0),
        dict(cd_conta="3.02"),
    ]
    statements = {"dre": builders.make_statement_df(spark, rows)}
    filtered_df = indicators.indicator_accounts(statements)
    assert_rows_equal(
        indicators.consolidate_indicators(filtered_df).select("lucro"), [(2.0,)]
    )

    rule = dict(
        conta="X",
        report="dre",
        match_column="ds_conta",
        match_value=NET_INCOME_DESCRIPTION.lower(),
    )
    rules_df = make_df(spark, INDICATOR_RULES, [rule])
    filtered_df = indicators.build_rule_table_accounts(statements, rules_df)
    assert_rows_equal(
        indicators.classify_by_rule_table(filtered_df, rules_df).select("vl_conta"),
        [(2.0,)],
    )


def test_rule_table_classification_and_validation(spark):
    rules = [
        dict(conta="X", match_column="cd_conta", match_value="3.03"),
        dict(conta="X", match_column="ds_conta", match_value="margem"),
        dict(conta="Y", match_column="ds_conta", match_value="margem"),
        dict(conta="Y", match_column="ds_conta", match_value="margem"),
        dict(conta="Z", match_column="ds_conta", match_value="Margem"),
        dict(conta="Z", match_column="ds_conta", match_value=None),
        dict(conta="Z", match_column="vl_conta", match_value="margem"),
        dict(conta="Z", match_column="cd_conta", match_value="3.03", report="dfc"),
    ]
    rules_df = make_df(spark, INDICATOR_RULES, rules, report="dre")
    accounts_df = builders.accounts(
        spark, [dict(cd_conta="3.03", ds_conta=" Margem"), {}]
    )
    assert_rows_equal(
        indicators.classify_by_rule_table(accounts_df, rules_df).select("conta"),
        [("X",), ("Y",)],
    )
    problems_df = indicators.find_invalid_rules(rules_df).select("problem")
    assert_rows_equal(problems_df, [("unknown_column",), ("unknown_report",)])


def test_share_counts_are_filled_per_company_from_statement_quarters_only(spark):
    days = [date(2022, 3, 31), date(2022, 9, 30), Q1, Q2, Q3, None]
    filings = [dict(cnpj="A", dt_refer=day) for day in days] + [
        dict(cnpj="B", dt_refer=Q2)
    ]
    counts = {date(2022, 8, 1): 100, date(2022, 11, 1): 150, APRIL: 0}
    shares = [
        dict(cnpj="A", dt_refer=day, total_stocks=count)
        for day, count in counts.items()
    ]
    filled_df = panel.fundamentals(
        make_df(spark, INDICATORS_SCHEMA, filings),
        make_df(spark, SHARES_SCHEMA, shares),
    )
    expected = [*zip("AAAAAA", days, [100, 100, 100, 0, 0, 100]), ("B", Q2, None)]
    assert_rows_equal(filled_df.select("cnpj", "dt_refer", "total_stocks"), expected)


def test_trusted_prices_start_in_2010_and_ignore_listed_ticker_case(spark):
    first_bar = make_bar(date(2010, 1, 1), 0)
    raw_df = builders.bars(
        spark,
        [
            make_bar(date(2009, 12, 31), 1),
            first_bar,
            first_bar,
            make_bar(Q1, 1, "BBBB3"),
        ],
    )
    tickers_df = make_df(
        spark, "stock string", [dict(stock=s) for s in ("aaaa3", "AAAA3", "CCCC3")]
    )
    assert_rows_equal(
        prices.trusted_prices(raw_df, tickers_df), [tuple(first_bar.values())]
    )


def test_q4_median_price_is_assigned_to_q1_of_next_year(spark):
    bar_rows = [
        make_bar(date(2022, 12, day), close)
        for day, close in zip((1, 2, 3, 31), (10, 20, 30, 100))
    ]
    assert_rows_equal(
        prices.quarterly_prices(builders.bars(spark, bar_rows)),
        [("AAAA3", 1, 2023, 25.0)],
    )


def test_median_deduplicates_bars_but_keeps_equal_closes_on_different_days(spark):
    bar_rows = [
        make_bar(date(2023, 1, day), close)
        for day, close in enumerate((10, 10, 30, 90), 1)
    ]
    raw_df = builders.bars(
        spark, [*bar_rows, *bar_rows[3:] * 9, make_bar(date(2009, 1, 2), 1)]
    )
    tickers_df = make_df(spark, "stock string", [dict(stock="aaaa3")])
    assert_rows_equal(
        prices.build_listed_quarterly_prices(raw_df, tickers_df),
        [("AAAA3", 2, 2023, 20.0)],
    )


def test_panel_keeps_duplicates_and_drops_quarters_without_prices(spark):
    tickers = [dict(stock="AAAA3"), dict(stock="AAAA3"), dict(stock="aaaa3")]
    active_df = make_df(
        spark, "cnpj string, stock string, segmento string", tickers, cnpj="A"
    )
    filings_df = make_df(
        spark, INDICATORS_SCHEMA, [dict(dt_refer=Q2), dict(dt_refer=Q3)], cnpj="A"
    )
    fundamentals_df = panel.fundamentals(filings_df, make_df(spark, SHARES_SCHEMA, []))
    prices_df = prices.quarterly_prices(builders.bars(spark, [make_bar(Q1, 8)]))
    panel_df = panel.market_panel(active_df, fundamentals_df, prices_df)
    assert_rows_equal(
        panel_df.select("stock", "dt_refer", "price"), [("AAAA3", Q2, 8.0)] * 2
    )


def test_join_aggregate_does_not_match_null_keys(spark):
    df = make_df(spark, "key string", [dict(key="a"), dict(key="a"), dict(key=""), {}])
    joined_df = relational.join_aggregate(
        df, df.groupBy("key").count(), ["key"], "left"
    )
    assert_rows_equal(joined_df, [("a", 2), ("a", 2), ("", 1), (None, None)])


def test_pivot_counts_keeps_dotted_column_names_and_leaves_empty_cells_null(spark):
    rows = [dict(year=2022, code="3.01")] * 2 + [dict(year=2023, code="3.02")]
    wide_df = relational.pivot_counts(
        make_df(spark, "year int, code string", rows), "year", "code"
    )
    assert wide_df.columns == ["year", "3.01", "3.02"]
    assert collect_rows(wide_df.orderBy("year")) == [(2022, 2, None), (2023, None, 1)]
