"""Validate the models against held-out data, brute-force baselines and synthetic data."""

import math
import random
import statistics
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from market_lake.analytics.returns import counted_returns
from market_lake.execution import materialize
from market_lake.models import forecasts, peer_groups, peer_search
from market_lake.models.account_labels import predict_labels, train_label_model
from market_lake.models.anomalies import filing_anomaly_scores
from market_lake.models.chart_alignment import align_sub_accounts
from market_lake.models.risk_factors import compute_risk_factors
from market_lake.operators.indicators import DEFAULT_RULES
from market_lake.queries import models
from market_lake.queries.definitions import load_sql_definition
from market_lake.queries.views import SnapshotViews
from market_lake.schemas import ACCOUNT_LABELS
from tests import builders
from tests.builders import INDICATORS_SCHEMA, Q1, Q2, make_df
from tests.compare import assert_rows_equal, connect_duckdb, get_data_dir

PROFILES_SCHEMA = "cnpj string, margin double, turnover double, current_share double, equity_share double"


@pytest.fixture(scope="module")
def snapshot():
    return get_data_dir("sf0.1")


@pytest.fixture(scope="module")
def indicators(spark, snapshot):
    return materialize(SnapshotViews(spark, snapshot).indicators())


@pytest.fixture(scope="module")
def quarters(snapshot):
    """Revenue and net income, keyed by company and sequential quarter index."""
    rows = (
        connect_duckdb(snapshot).sql(load_sql_definition("company_quarters")).fetchall()
    )
    return {(row[1], row[-2] * 4 + row[-1]): row[3:5] for row in rows}


@pytest.fixture(scope="module")
def yearly_returns(snapshot):
    """Daily returns of liquid tickers, pivoted into one date-by-ticker table per year."""
    returns_pdf = (
        connect_duckdb(snapshot).sql(load_sql_definition("counted_returns")).df()
    )
    returns_by_year = {}
    for year, group in returns_pdf.groupby(returns_pdf.trade_date.dt.year):
        wide = group.pivot(index="trade_date", columns="stock", values="daily_return")
        returns_by_year[year] = wide.loc[
            :, (wide.count() >= 100) & (wide.nunique() > 1)
        ].fillna(0)
    return returns_by_year


def compute_roc_auc(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores, float)
    return (1 + np.sign(scores[labels][:, None] - scores[~labels]).mean()) / 2


def test_label_model_is_accurate_on_held_out_lines(spark, snapshot):
    rows = models.account_label_model(spark, snapshot).collect()
    expected_sql = "SELECT label_id, conta FROM account_labels WHERE label_id % 5 = 0 OR conta IS NULL"
    assert_rows_equal(
        [row[:2] for row in rows], connect_duckdb(snapshot).sql(expected_sql).fetchall()
    )
    assert (
        statistics.fmean(row.predicted == row.conta for row in rows if row.conta)
        >= 0.93
    )
    assert all(0 <= row.confidence <= 1 for row in rows)


@pytest.mark.parametrize("labels", [["RECEITA"], ["RECEITA", "OUTRO"]])
def test_predictions_ignore_case_whitespace_and_existing_label(spark, tmp_path, labels):
    def make_labels_df(rows):
        return make_df(spark, ACCOUNT_LABELS, rows, report="dre")

    path = str(tmp_path / "model")
    assert not train_label_model(make_labels_df([dict(ds_conta="Vendas")]), path)
    assert train_label_model(
        make_labels_df([dict(ds_conta=name, conta=name) for name in labels]), path
    )
    texts = ["receita", "\xa0RECEITA\t", None, ""]
    lines_df = make_labels_df([dict(ds_conta=text, conta=text) for text in texts])
    plain, padded, missing, empty = (
        row[-2:] for row in predict_labels(lines_df, path).collect()
    )
    assert plain == padded and missing == empty and plain[0] == "RECEITA"


def test_recovered_indicators_match_manual_labels(spark, snapshot, tmp_path):
    model_path = str(tmp_path / "model")
    output_path = str(tmp_path / "recovered")
    models.recovered_indicators(spark, snapshot, model_path, output_path)
    recovered_codes = {
        row[:3]: row.cd_conta for row in spark.read.parquet(output_path).collect()
    }
    assert (tmp_path / "model" / "stages").is_dir()

    def normalize_line(report, code, text):
        return report, (code or "").strip().lower(), (text or "").strip().lower()

    conn = connect_duckdb(snapshot)
    votes = defaultdict(list)
    filings = defaultdict(dict)
    labels_sql = "SELECT conta, report, cd_conta, ds_conta FROM account_labels WHERE conta IS NOT NULL"
    for label, *line in conn.sql(labels_sql).fetchall():
        votes[normalize_line(*line)].append(label)
    rules = {rule.report: rule for rule in DEFAULT_RULES if rule.column == "ds_conta"}
    trusted_rows = conn.sql(load_sql_definition("trusted_accounts")).fetchall()
    for report, day, cnpj, _, code, text, _ in trusted_rows:
        if report in rules and None not in (day, cnpj, code):
            filings[cnpj, day, rules[report]][code] = normalize_line(report, code, text)
    expected_codes = {
        (cnpj, day, rule.indicator): [
            code
            for code, line in lines.items()
            if votes[line].count(rule.indicator) > max(1, len(votes[line]) / 2)
        ]
        for (cnpj, day, rule), lines in filings.items()
        if not any(line[2] in rule.values for line in lines.values())
    }
    assert recovered_codes.keys() == expected_codes.keys()
    matches = [
        recovered_codes[key] == codes[0]
        for key, codes in expected_codes.items()
        if len(codes) == 1
    ]
    assert len(matches) >= 100 and statistics.fmean(matches) >= 0.85


def test_loss_prediction_beats_persistence_baseline(indicators, quarters):
    rows = forecasts.loss_prediction(indicators, 2022).collect()
    expected = []
    for (cnpj, quarter_index), (_, profit) in quarters.items():
        next_quarter = [
            n for n in (quarter_index + 1, quarter_index + 2) if (cnpj, n) in quarters
        ][:1]
        if next_quarter and next_quarter[0] > 2022 * 4 and profit is not None:
            if (next_profit := quarters[cnpj, next_quarter[0]][1]) is not None:
                expected.append((cnpj, quarter_index, next_profit < 0))
    assert_rows_equal(
        [(r.cnpj, r.year * 4 + r.quarter, r.next_loss) for r in rows], expected
    )
    labels = [row.next_loss for row in rows]
    baseline = [quarters[row.cnpj, row.year * 4 + row.quarter][1] < 0 for row in rows]
    predicted = [row.loss_probability for row in rows]
    assert compute_roc_auc(labels, predicted) > compute_roc_auc(labels, baseline) + 0.05


def test_revenue_forecast_beats_seasonal_naive_baseline(indicators, quarters):
    rows = forecasts.revenue_forecast(indicators, 2023).collect()
    revenue = {
        key: amount for key, (amount, _) in quarters.items() if amount and amount > 0
    }
    assert_rows_equal(
        [row[:5] for row in rows],
        [
            (
                cnpj,
                2023,
                quarter_index - 2023 * 4,
                amount,
                revenue[cnpj, quarter_index - 4],
            )
            for (cnpj, quarter_index), amount in revenue.items()
            if (quarter_index - 1) // 4 == 2023 and (cnpj, quarter_index - 4) in revenue
        ],
    )
    model_error, naive_error = (
        statistics.median(abs(math.log(row[column] / row.receita)) for row in rows)
        for column in ("forecast", "naive_forecast")
    )
    assert model_error < 0.8 * naive_error


def test_forecasts_do_not_leak_future_data(indicators):
    factor = when(F.year("dt_refer") >= 2023, 3).otherwise(1)
    perturbed_df = indicators.withColumn("receita", col("receita") * factor)
    assert_rows_equal(
        *(
            forecasts.revenue_forecast(df, 2023).drop("receita")
            for df in (indicators, perturbed_df)
        )
    )
    assert_rows_equal(
        *(
            forecasts.loss_prediction(df, 2022).filter("year < 2023")
            for df in (indicators, perturbed_df)
        )
    )


def test_forecasts_fall_back_without_training_data(spark):
    days = [date(2022, 3, 31), Q1, Q2, None]
    indicators_df = make_df(
        spark,
        INDICATORS_SCHEMA,
        [dict(dt_refer=day) for day in days],
        cnpj="A",
        receita=5.0,
        lucro=-1.0,
    )
    assert_rows_equal(
        forecasts.loss_prediction(indicators_df, 2022), [("A", 2023, 1, True, 0.5)]
    )
    assert_rows_equal(
        forecasts.revenue_forecast(indicators_df, 2023), [("A", 2023, 1, 5.0, 5.0, 5.0)]
    )


def test_loss_model_fits_small_training_set(spark):
    net_incomes = {"A": -1.0, "B": 1.0}
    days = [date(2022, 6, 30), date(2022, 9, 30), Q1]
    rows = [
        dict(cnpj=cnpj, dt_refer=day, lucro=net)
        for cnpj, net in net_incomes.items()
        for day in days
    ]
    predictions_df = forecasts.loss_prediction(
        make_df(spark, INDICATORS_SCHEMA, rows, receita=5.0), 2023
    )
    unprofitable, profitable = predictions_df.orderBy("cnpj").collect()
    assert unprofitable.loss_probability > 0.5 > profitable.loss_probability


def within_cluster_sum_of_squares(points, groups):
    return sum(
        points[groups == g].var(axis=0).sum() * (groups == g).sum() for g in set(groups)
    )


def test_peer_group_inertia_is_close_to_best_kmeans_restart(snapshot, indicators):
    peer_groups_df = peer_groups.peer_groups(peer_groups.company_profiles(indicators))
    rows = peer_groups_df.orderBy("cnpj").collect()
    median_exprs = ", ".join(
        f"greatest(-1, least(1, median({numerator} / {denominator})))"
        for numerator, denominator in peer_groups.FEATURES.values()
    )
    profiles_sql = f"""SELECT cnpj, {median_exprs} FROM ({load_sql_definition("consolidated_indicators")})
        WHERE cnpj IS NOT NULL AND receita > 0 AND ativo_total > 0
          AND lucro + ativo_circulante + patrimonio_liquido IS NOT NULL GROUP BY cnpj"""
    assert_rows_equal(
        [row[:5] for row in rows], connect_duckdb(snapshot).sql(profiles_sql).fetchall()
    )
    groups = np.array([row.peer_group for row in rows])
    assert list(dict.fromkeys(groups)) == [1, 2, 3, 4, 5, 6]

    points = np.array([row[1:5] for row in rows])
    points /= points.std(axis=0)
    rng, inertias = np.random.default_rng(5), []
    for _ in range(100):
        centroids = rng.choice(points, 6, replace=False)
        for _ in range(20):
            assignments = (
                ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            )
            centroids = np.array(
                [points[assignments == g].mean(axis=0) for g in set(assignments)]
            )
        inertias.append(within_cluster_sum_of_squares(points, assignments))
    assert within_cluster_sum_of_squares(points, groups) <= 1.2 * min(inertias)


@pytest.mark.parametrize("distinct, expected", [(1, 1), (3, 3), (7, 6)])
def test_identical_profiles_share_a_group_and_no_group_is_empty(
    spark, distinct, expected
):
    margins = [0.0] * 300 + [i / 10 for i in range(distinct)]
    rows = [dict(cnpj=f"{i:03}", margin=margin) for i, margin in enumerate(margins)]
    profiles_df = make_df(
        spark, PROFILES_SCHEMA, rows, turnover=0.1, current_share=0.1, equity_share=0.1
    )
    assignments = {
        (row.margin, row.peer_group)
        for row in peer_groups.peer_groups(profiles_df).collect()
    }
    assert len(assignments) == distinct
    assert {group for _, group in assignments} == set(range(1, expected + 1))


def test_correlated_peers_approximate_exact_search_for_each_year(
    spark, snapshot, yearly_returns
):
    exact_corr = {year: table.corr() for year, table in yearly_returns.items()}
    top_corr = {
        (stock, year, rank): correlation
        for year, table in exact_corr.items()
        for stock, correlations in table.items()
        for rank, correlation in enumerate(correlations.drop(stock).nlargest(5), 1)
    }
    peers = models.correlated_peers(spark, snapshot).collect()
    assert_rows_equal([row[:3] for row in peers], top_corr)
    assert all(
        abs(row.correlation - exact_corr[row.year][row.stock][row.peer]) < 1e-9
        for row in peers
    )
    for year in {row.year for row in peers}:
        within_tolerance = [
            top_corr[row[:3]] - row.correlation <= 0.05
            for row in peers
            if row.year == year
        ]
        assert statistics.fmean(within_tolerance) >= 0.95


def test_nearest_neighbor_search_handles_clustered_and_duplicate_series(spark):
    rng = np.random.default_rng(6)
    sectors = rng.normal(size=(12, 120))
    matrix = sectors[rng.integers(12, size=1500)] + 1.5 * rng.normal(size=(1500, 120))
    matrix[:500] = matrix[0]
    matrix -= matrix.mean(axis=1, keepdims=True)
    rows = [
        dict(year=2023, stock=str(n), series=list(series))
        for n, series in enumerate(matrix)
    ]
    rows += [row | dict(year=2022) for row in rows[-3:]] + [rows[0] | dict(year=2021)]
    series_df = materialize(
        make_df(spark, "year int, stock string, series array<double>", rows)
    )

    peers = peer_search.find_nearest_neighbors(
        series_df, peers=5, block_size=64
    ).collect()

    assert (
        len({row[:2] + (row.peer,) for row in peers}) == len(peers) == 1500 * 5 + 3 * 2
    )
    exact_corr = np.corrcoef(matrix)
    np.fill_diagonal(exact_corr, -2)
    sorted_corr = -np.sort(-exact_corr, axis=1)
    assert all(
        abs(r.correlation - exact_corr[int(r.stock), int(r.peer)]) < 1e-9 for r in peers
    )
    errors = [
        sorted_corr[int(r.stock), r.place - 1] - r.correlation
        for r in peers
        if r.year == 2023
    ]
    assert statistics.fmean(error <= 0.05 for error in errors) >= 0.9


def test_risk_factors_match_svd(spark, snapshot, yearly_returns):
    factors = compute_risk_factors(
        counted_returns(SnapshotViews(spark, snapshot).bars()), series_per_task=300
    )
    expected = []
    for year, table in yearly_returns.items():
        if table.shape[1] >= 3:
            variances = np.linalg.svd(table - table.mean(), compute_uv=False) ** 2
            variance_ratios = (variances / variances.sum()).tolist()
            expected += [
                (year, n + 1, table.shape[1], variance_ratios[n]) for n in range(3)
            ]
    assert_rows_equal(factors.summary, expected)

    centered_returns = yearly_returns[2023] - yearly_returns[2023].mean()
    factor_filter = "year = 2023 AND factor_no = 2"
    loadings = [
        row.loading
        for row in factors.loadings.filter(factor_filter).orderBy("stock").collect()
    ]
    values = [
        row.factor_value
        for row in factors.values.filter(factor_filter).orderBy("trade_date").collect()
    ]
    assert np.linalg.norm(loadings) == pytest.approx(1)
    assert centered_returns.to_numpy() @ loadings == pytest.approx(values)


def test_filing_with_mistyped_amount_has_highest_anomaly_score(spark):
    rng = random.Random(8)
    rows = [
        dict(
            cnpj=cnpj,
            dt_refer=date(year, 3, 31),
            cd_conta=code,
            vl_conta=amount * noise,
        )
        for size, cnpj in enumerate("ABCDE", 1)
        for year in range(2015, 2023)
        for code, amount in {"3.01": 100.0, "3.02": -9.0 * size, "3.04": -9.0}.items()
        for noise in [rng.gauss(1, 0.03)]
    ]
    rows[32]["vl_conta"] *= 10
    for row in rows[:3]:
        row["vl_conta"] *= 1000
    rows += [
        dict(cnpj="F", cd_conta="3.01", vl_conta=0.0),
        dict(cnpj=None, cd_conta="3.01"),
    ]

    scores_df = filing_anomaly_scores(builders.accounts(spark, rows))
    top, second, *rest = scores_df.orderBy(desc("anomaly_score")).collect()

    assert (top.cnpj, top.dt_refer, top.cd_conta) == ("B", rows[32]["dt_refer"], "3.04")
    assert top.anomaly_score > 5 * second.anomaly_score
    assert len(rest) == 39 and (rest[-1].cnpj, rest[-1].accounts) == ("F", 0)
    assert (rest[-1].scored, rest[-1].anomaly_score) == (False, None)


@pytest.mark.parametrize("mistyped", ["1", "1.1.1.2", "1.1.1.1.1.2"])
def test_mistyped_amount_is_detected_at_any_account_depth(spark, mistyped):
    rng = random.Random(9)
    anomaly_date = date(2019, 3, 31)
    amounts = {"1": 64.0} | {
        f"{'1.' * depth}{n}": 64 / 2**depth for depth in range(1, 6) for n in (1, 2)
    }
    rows = [
        dict(
            cnpj=cnpj,
            dt_refer=day,
            cd_conta=code,
            vl_conta=amount * rng.gauss(1, 0.03) * error_factor,
        )
        for cnpj in "AB"
        for day in (date(year, 3, 31) for year in range(2015, 2023))
        for code, amount in amounts.items()
        for error_factor in [
            1000 if (cnpj, day, code) == ("B", anomaly_date, mistyped) else 1
        ]
    ]
    scores_df = filing_anomaly_scores(builders.accounts(spark, rows))
    top, second = scores_df.orderBy(desc("anomaly_score")).take(2)
    assert (top.cnpj, top.dt_refer, top.cd_conta) == ("B", anomaly_date, mistyped)
    assert top.anomaly_score > 10 * second.anomaly_score


def test_typos_are_corrected_only_from_same_company_history(spark):
    # Synthetic descriptions, some intentionally misspelled.
    income, sales, typo = (
        f"Imposto sobre {word}" for word in ("Renda", "Venda", "Vedna")
    )
    histories = {
        **{f"sales {i}": [sales] * 3 for i in range(12)},
        **{f"income {i}": [income] * 3 for i in range(2)},
        "renamed": [sales, sales, income],
        "slipped": [sales, sales, typo],
        "unsupported": [typo],
        **{f"abroad {i}": [f"{sales} (exterior)"] for i in range(6)},
    }
    rows = [
        dict(
            cnpj_cia=cnpj,
            dt_refer=date(2020 + year, 3, 31),
            cd_conta=f"3.04.{code}",
            ds_conta=text,
        )
        for code, (cnpj, texts) in enumerate(histories.items())
        for year, text in enumerate(texts)
    ]
    aligned = align_sub_accounts(
        {"dre": builders.make_statement_df(spark, rows)}
    ).collect()
    assert {
        (row.ds_conta, row.topic) for row in aligned if row.cnpj != "unsupported"
    } == {
        (income, "imposto sobre renda"),
        (sales, "imposto sobre venda"),
        (typo, "imposto sobre venda"),
        (f"{sales} (exterior)", "imposto sobre venda exterior"),
    }
    assert [row.method for row in aligned if row.cnpj == "unsupported"] == ["own_topic"]


def test_sub_accounts_align_across_codes_spellings_and_synonyms(spark):
    # Synthetic descriptions, some intentionally misspelled.
    freight = ["Fretes de Exportação"] * 3 + [
        " FRETES DE EXPORTACAO\t",
        "Fretes de ExportaÃ§Ã£o",
        'Fretes da Exportação "Projeto Azul"',
        "Fretes de Exportação, líquido; ver nota 3",
        "Fretes de Exportação\n(reapresentado)",
    ]
    selling = [("3.04.01", "Gastos Comerciais"), ("3.04.01 ", "Esforço de Vendas €")]
    expected = {
        ("3.04/fretes-exportacao", "shared_topic"): [
            (f"3.04.09.{i}", text) for i, text in enumerate(freight)
        ],
        ("3.04.01", "standard_code"): selling * 3,
        ("3.04.01", "code_only"): [("3.04.01", None), ("3.04.01", "GastosComerciais")],
        ("3.04.01/fretes-exportacao", "own_topic"): [("3.04.01.07", freight[0])],
        ("3.02/fretes-exportacao", "own_topic"): [("3.02.01", freight[0])],
        (None, "undescribed"): [("3.02.02", None), ("3.02.03", " - ")],
    }
    rows = [
        dict(cnpj_cia=str(company), cd_conta=code, ds_conta=text)
        for group in [*expected.values(), [("3.04", "Seção"), (None, "Sem código")]]
        for company, (code, text) in enumerate(group)
    ]
    aligned = defaultdict(list)
    statements = {"dre": builders.make_statement_df(spark, rows * 2)}
    for row in align_sub_accounts(statements).orderBy("cnpj").collect():
        aligned[row.shared_code, row.method].append((row.cd_conta, row.ds_conta))
    assert aligned == expected
