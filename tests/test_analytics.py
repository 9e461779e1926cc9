"""Brute-force checks for analytics with no SQL definition, plus edge cases not in snapshots."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from market_lake.analytics import companies, corporate_actions, price_history, returns
from market_lake.audits import statements
from market_lake.operators.lineage import connected_components, build_issuer_lineage
from market_lake.operators.ranking import compute_exact_medians, with_row_numbers
from market_lake.queries import audits, markets
from market_lake.queries.definitions import load_sql_definition
from tests import builders
from tests.builders import make_bar, bars, make_df
from tests.compare import assert_rows_equal, connect_duckdb, get_data_dir

START_DATE = date(2020, 1, 1)


def date_at_offset(offset):
    return START_DATE + timedelta(offset)


def build_price_history(closes, stock="AAAA3"):
    return [
        make_bar(date_at_offset(offset), close, stock)
        for offset, close in enumerate(closes)
    ]


def test_row_numbers_and_medians_across_multiple_slices(spark):
    rng = random.Random(1)
    rows = [
        dict(
            key=rng.choice(["hot"] * 5 + ["a", None]),
            value=rng.choice([0, n, None]),
            id=n,
        )
        for n in range(300)
    ]
    df = make_df(
        spark,
        "key string, value double, id long",
        [*rows, dict(key="no values", id=300)],
    )
    groups = defaultdict(list)
    for row in rows:
        if row["value"] is not None:
            groups[row["key"]].append((row["value"], row["id"]))
    assert_rows_equal(
        with_row_numbers(df.dropna(subset="value"), ["key"], ["value", "id"], slices=7),
        [
            (key, float(value), row_id, row_number, len(members))
            for key, members in groups.items()
            for row_number, (value, row_id) in enumerate(sorted(members), 1)
        ],
    )
    medians = [
        (key, float(statistics.median(v for v, _ in group)))
        for key, group in groups.items()
    ]
    assert_rows_equal(compute_exact_medians(df, ["key"], ["value"]), medians)


def test_connected_components_on_shuffled_chain_star_and_cycle(spark):
    chain = random.Random(2).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((299, n) for n in range(200, 299))]
    edges += [(300, 301), (301, 302), (302, 300), (400, 400)]
    edges_df = make_df(spark, "a long, b long", [dict(a=a, b=b) for a, b in edges])
    expected = [
        (n, n // 100 * 100) for n in [*range(1, 100), *range(201, 300), 301, 302]
    ]
    assert_rows_equal(connected_components(edges_df), expected)


def test_lineage_links_issuers_only_by_cvm_code_and_valid_ticker(spark):
    cvm_codes = {"A": 1, "B": 1, "D": None, "E": None, None: 1}
    assets_df = builders.make_statement_df(
        spark, [dict(cnpj_cia=c, cd_cvm=n) for c, n in cvm_codes.items()], "bpa"
    )
    tickers = {"B": " abcd3 ", "C": "ABCD3", "D": "NÃO HÁ", "E": "NÃO HÁ"}
    security_rows = [
        dict(cnpj_companhia=c, codigo_negociacao=t) for c, t in tickers.items()
    ]
    assert_rows_equal(
        build_issuer_lineage(assets_df, builders.securities(spark, security_rows)),
        [("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("D", "D", 1), ("E", "E", 1)],
    )


def test_account_tree_handles_missing_parents_and_malformed_codes(spark):
    amounts = {
        "3.1": 9.0,
        "3.1.1.1": 2.0,
        "3.1.2": None,
        "3.10": 5.0,
        "3.": 1.0,
        ".7": 4.0,
        "8": 8.0,
    }
    accounts_df = builders.accounts(
        spark, [dict(cd_conta=c, vl_conta=v) for c, v in amounts.items()]
    )
    assert_rows_equal(
        companies.account_tree_rollup(accounts_df).drop("report", "cnpj", "dt_refer"),
        [
            ("3", 1, 4, 8.0, None),
            ("3.1", 2, 2, 2.0, 9.0),
            ("3.1.1", 3, 1, 2.0, None),
            ("", 1, 1, 4.0, None),
        ],
    )
    audit_df = statements.account_tree_check(accounts_df).drop(
        "report", "cnpj", "dt_refer"
    )
    assert_rows_equal(audit_df, [("3.1", 9.0, 1, None, None)])


def test_rolling_stats_handle_date_gaps_and_extreme_price_drop(spark):
    rng = random.Random(3)
    offsets = sorted(
        [*rng.sample(range(-19_000, -18_000), 700), 0, 364, 365, 729, 1500]
    )
    closes = [
        rng.uniform(1, 2) * (1e12 if n < 50 else 1.0) for n in range(len(offsets))
    ]
    rows = [
        make_bar(date_at_offset(offset), close)
        for offset, close in zip(offsets, closes)
    ]
    expected = []
    for n, (offset, close) in enumerate(zip(offsets, closes), 1):
        moving_averages = [
            statistics.fmean(closes[n - k : n]) if n >= k else None for k in (20, 200)
        ]
        trailing_closes = [
            c for d, c in zip(offsets, closes) if offset - 364 <= d <= offset
        ]
        expected.append(
            (
                "AAAA3",
                date_at_offset(offset),
                close,
                *moving_averages,
                max(trailing_closes),
                min(trailing_closes),
            )
        )
    stats_df = price_history.rolling_price_stats(
        bars(spark, [*rows, rows[5], make_bar(date_at_offset(1), 0)])
    )
    assert_rows_equal(stats_df, expected)


def test_max_drawdown_handles_ties_and_non_decreasing_prices(spark):
    rows = (
        build_price_history([8, 8, 4, 0, 4, 8, 16, 8])
        + build_price_history([1, 1, 2], "UP")
        + build_price_history([2, 1], "DOWN")
    )
    assert_rows_equal(
        price_history.max_drawdown(bars(spark, rows)),
        [
            ("AAAA3", 0.5, date_at_offset(0), date_at_offset(2), date_at_offset(5)),
            ("UP", 0.0, None, None, None),
            ("DOWN", 0.5, date_at_offset(0), date_at_offset(1), None),
        ],
    )


def test_constant_price_yields_null_correlation_and_shock(spark):
    returns_df = returns.counted_returns(
        bars(
            spark, build_price_history([5] * 31) + build_price_history([5, 6] * 16, "B")
        )
    )
    assert_rows_equal(
        returns.ticker_beta(returns_df).filter("stock = 'AAAA3'"),
        [("AAAA3", 2020, 30, 0.0, 0.0, None)],
    )
    zero_returns_df = returns_df.filter("stock = 'AAAA3'")
    assert_rows_equal(
        returns.ticker_beta(zero_returns_df).select("beta", "correlation"),
        [(None, None)],
    )
    assert_rows_equal(
        returns.ewma_volatility(zero_returns_df).select("volatility", "shock"),
        [(0.0, None)] * 30,
    )


def test_ewma_volatility_matches_recurrence_over_long_history(spark):
    rng = random.Random(4)
    daily_returns = [rng.gauss(0, 0.02) for _ in range(20_000)]
    rows = [
        dict(stock="A", trade_date=date_at_offset(n), daily_return=r)
        for n, r in enumerate(daily_returns)
    ]
    expected, variance = [], None
    for offset, daily_return in enumerate(daily_returns):
        shock = variance and daily_return / math.sqrt(variance)
        variance = (
            daily_return**2
            if variance is None
            else 0.94 * variance + 0.06 * daily_return**2
        )
        expected.append(("A", date_at_offset(offset), math.sqrt(252 * variance), shock))
    returns_df = make_df(
        spark, "stock string, trade_date date, daily_return double", rows[::-1]
    )
    assert_rows_equal(returns.ewma_volatility(returns_df), expected)


def test_rate_of_return_matches_hand_calculated_values(spark):
    rows = [
        make_bar(date_at_offset(0), 100, dividend_amount=50.0, split_coefficient=3.0),
        make_bar(date_at_offset(365), 1, dividend_amount=5.0, split_coefficient=2.0),
        make_bar(date_at_offset(400), 1, dividend_amount=-1.0, split_coefficient=9.0),
        make_bar(date_at_offset(730), 50, dividend_amount=5.0),
        make_bar(date_at_offset(0), 1000, "CRASH"),
        make_bar(date_at_offset(1), 1, "CRASH", dividend_amount=1e-9),
        make_bar(date_at_offset(365), 1, "CRASH"),
        make_bar(date_at_offset(0), 1, "YOUNG"),
        make_bar(date_at_offset(364), 2, "YOUNG"),
    ]
    assert_rows_equal(
        corporate_actions.holding_rate_of_return(bars(spark, rows * 2)),
        [
            ("AAAA3", date_at_offset(0), date_at_offset(730), 2.0, 1.1),
            ("CRASH", date_at_offset(0), date_at_offset(365), 1.0, 0.001),
        ],
    )


def test_cash_flows_discounted_at_rate_of_return_equal_initial_cost(spark):
    snapshot_dir = get_data_dir("sf0.01")
    histories = defaultdict(list)
    for row in sorted(
        connect_duckdb(snapshot_dir)
        .sql(load_sql_definition("consistent_bars"))
        .fetchall()
    ):
        histories[row[0]].append((row[1], row[5], row[8], row[9]))
    rates = markets.holding_rate_of_return(spark, snapshot_dir).collect()
    assert (
        len(rates)
        == sum((h[-1][0] - h[0][0]).days >= 365 for h in histories.values())
        > 0
    )
    for rate in rates:
        (first_date, cost, *_), *later_bars = histories[rate.stock]
        shares, present_value = 1.0, 0.0
        for trade_date, close, dividend, split in later_bars:
            shares *= split
            cash_flow = shares * (
                dividend + (close if trade_date == rate.last_date else 0)
            )
            present_value += cash_flow / rate.growth_factor ** (
                (trade_date - first_date).days / 365
            )
        assert (present_value, shares) == pytest.approx(
            (cost, rate.final_shares), rel=1e-9
        )


def test_turnover_quantile_rank_error_is_within_half_a_percent(spark):
    snapshot_dir = get_data_dir("sf0.1")
    exact = connect_duckdb(snapshot_dir).sql(
        """SELECT (year(trade_date), quarter(trade_date)), list_sort(list(close_price * volume))
        FROM (SELECT DISTINCT * FROM price_bars WHERE close_price > 0 AND volume > 0) GROUP BY 1"""
    )
    exact = dict(exact.fetchall())
    approx_rows = markets.approx_turnover_quantiles(spark, snapshot_dir).collect()
    assert len(approx_rows) == len(exact)
    for year, quarter, count, *estimates in approx_rows:
        values = exact[year, quarter]
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = min(count, math.ceil((quantile + 0.005) * count) + 1)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_approx_filing_counts_are_within_five_percent(spark):
    snapshot_dir = get_data_dir("sf0.1")
    exact = connect_duckdb(snapshot_dir).sql(
        f"""SELECT report, year(dt_refer) AS year, count(*), count(DISTINCT cnpj_cia),
            count(DISTINCT (cnpj_cia, dt_refer, versao)),
            count(DISTINCT (cnpj_cia, dt_refer, cd_conta))
        FROM ({load_sql_definition("statement_lines")})
        WHERE cnpj_cia || dt_refer || versao || cd_conta IS NOT NULL
        GROUP BY report, ROLLUP (year)"""
    )
    exact = {row[:2]: row[2:] for row in exact.fetchall()}
    approx_rows = audits.approx_filing_counts(spark, snapshot_dir).collect()
    assert Counter(row[:2] for row in approx_rows) == Counter(exact.keys())
    for report, year, line_count, *estimates in approx_rows:
        assert line_count == exact[report, year][0]
        assert estimates == pytest.approx(exact[report, year][1:], rel=0.05, abs=2)
