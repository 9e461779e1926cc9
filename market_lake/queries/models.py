"""Statistical models, each trained and applied on a single snapshot."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from market_lake.analytics.returns import counted_returns
from market_lake.execution import run_concurrently
from market_lake.models import anomalies, forecasts, peer_search
from market_lake.models.account_labels import (
    predict_labels,
    recover_indicators,
    train_label_model,
)
from market_lake.models.chart_alignment import align_sub_accounts
from market_lake.models.peer_groups import company_profiles, peer_groups
from market_lake.models.risk_factors import compute_risk_factors
from market_lake.operators.accounts import trusted_accounts, union_statements
from market_lake.queries.views import SnapshotViews, create_temp_output_path


def account_label_model(
    spark: SparkSession, data_dir: str, folds: int = 5, output: str | None = None
) -> DataFrame:
    """Train on manual labels, save to ``output``, and score unlabeled rows and one holdout fold."""
    labels_df = SnapshotViews(spark, data_dir).account_labels()
    model_path = output or create_temp_output_path(spark)
    is_trained = train_label_model(
        labels_df.filter(_is_training_row(folds)), model_path
    )
    predictions_df = predict_labels(
        labels_df.filter(~_is_training_row(folds)), model_path if is_trained else None
    )
    return predictions_df.select("label_id", "conta", "predicted", "confidence")


def recovered_indicators(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Recover net income and equity the rules miss, saving to ``model`` and ``output`` paths."""
    snapshot = SnapshotViews(spark, data_dir)
    model = model or create_temp_output_path(spark)
    output = output or create_temp_output_path(spark)
    is_trained = train_label_model(
        snapshot.account_labels().filter(_is_training_row(5)), model
    )
    raw_df = union_statements(
        {report: snapshot.statement(report) for report in ("bpp", "dre")}
    )
    recovered_df = recover_indicators(
        trusted_accounts(raw_df), model if is_trained else None
    )
    recovered_df.write.parquet(output)
    return spark.read.parquet(output)


def _is_training_row(folds: int) -> Column:
    return isnotnull("conta") & (col("label_id") % folds != 0)


def loss_prediction(
    spark: SparkSession, data_dir: str, first_test_year: int = 2022
) -> DataFrame:
    """Predict the probability that each company reports a loss in its next quarterly filing."""
    return forecasts.loss_prediction(
        SnapshotViews(spark, data_dir).indicators(), first_test_year
    )


def revenue_forecast(
    spark: SparkSession, data_dir: str, held_out_year: int = 2023
) -> DataFrame:
    """Forecast quarterly revenue for a holdout year, alongside actuals and a naive baseline."""
    return forecasts.revenue_forecast(
        SnapshotViews(spark, data_dir).indicators(), held_out_year
    )


def company_peer_clusters(
    spark: SparkSession, data_dir: str, groups: int = 6
) -> DataFrame:
    """Cluster companies into peer groups by margin, turnover, liquidity and equity."""
    return peer_groups(
        company_profiles(SnapshotViews(spark, data_dir).indicators()), groups
    )


def correlated_peers(spark: SparkSession, data_dir: str, peers: int = 5) -> DataFrame:
    """Find the tickers with the most correlated returns for each liquid ticker and year."""
    return peer_search.correlated_peers(
        counted_returns(SnapshotViews(spark, data_dir).bars()), peers
    )


def return_risk_factors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each year's top three return factors; write loadings and values to ``output``."""
    output = output or create_temp_output_path(spark)
    factors = compute_risk_factors(
        counted_returns(SnapshotViews(spark, data_dir).bars())
    )
    run_concurrently(
        spark,
        partial(factors.loadings.write.parquet, f"{output}/loadings"),
        partial(factors.values.write.parquet, f"{output}/values"),
    )
    return factors.summary


def filing_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each filing's account mix for anomalies against the company's history and peers."""
    return anomalies.filing_anomaly_scores(SnapshotViews(spark, data_dir).accounts())


def sub_account_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map companies' free-form sub-accounts to a shared chart of accounts."""
    return align_sub_accounts(SnapshotViews(spark, data_dir).statements())
