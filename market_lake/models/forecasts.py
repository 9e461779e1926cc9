"""Next-filing and next-year forecasts. Features use no data from after the forecast origin."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    first,
    lead,
    lit,
    log,
    max_by,
    when,
)

from market_lake.analytics.companies import company_quarters, trailing_quarters_window
from market_lake.execution import materialize
from market_lake.functions.numbers import clip, safe_divide

# A larger change in log revenue (about a doubling) is treated as a data entry or scale error.
_MAX_PLAUSIBLE_CHANGE = 0.7

# Shrinkage prior: with this many year-on-year changes, company and market trends get equal weight.
_TREND_PRIOR = 8


def _to_feature_array(*values: Column) -> Column:
    return array(*[coalesce(value.cast("double"), lit(0.0)) for value in values])


def _vectorize_features(examples: DataFrame) -> DataFrame:
    return materialize(examples).withColumn(
        "features", array_to_vector(col("features"))
    )


def loss_prediction(indicators: DataFrame, first_test_year: int) -> DataFrame:
    """Predict the probability that a company's next filing, within two quarters, reports a loss.

    Trains a logistic regression on recent and long-run margins, using outcomes before
    ``first_test_year``. Returns all later examples, with the actual outcome as ``next_loss``.
    Unless both classes occur in training, no model is fitted and every row gets the base rate.
    """
    history_window = Window.partitionBy("cnpj").orderBy("number")
    is_loss = (col("lucro") < 0).cast("int")
    margin = clip(safe_divide("lucro", "receita"), -0.5, 0.5)
    features = _to_feature_array(
        is_loss,
        margin,
        clip(safe_divide("lucro", "ativo_total"), -0.1, 0.1),
        avg(margin).over(history_window.rowsBetween(-3, 0)),
        avg(margin).over(history_window),
        avg(is_loss).over(history_window),
    )
    quarters = company_quarters(indicators).withColumns(
        {
            "features": features,
            "next_loss": lead("lucro").over(history_window) < 0,
            "wait": lead("number").over(history_window) - col("number"),
            "is_test": lead("year").over(history_window) >= first_test_year,
        }
    )
    valid_quarters = quarters.filter(col("wait") <= 2).dropna(
        subset=["lucro", "next_loss"]
    )
    output_cols = ["cnpj", "year", "quarter", "next_loss"]
    examples = _vectorize_features(
        valid_quarters.select(*output_cols, "is_test", "features")
    )
    training = examples.filter(~col("is_test")).withColumn(
        "label", col("next_loss").cast("int")
    )
    test = examples.filter("is_test")

    count, loss_count = training.agg(F.count("*"), count_if("next_loss")).first()
    if loss_count in (0, count):
        return test.select(
            *output_cols, lit((loss_count + 1) / (count + 2)).alias("loss_probability")
        )
    scored = LogisticRegression(regParam=1e-3, tol=1e-4).fit(training).transform(test)
    return scored.select(
        *output_cols, vector_to_array(col("probability"))[1].alias("loss_probability")
    )


def revenue_forecast(indicators: DataFrame, held_out_year: int) -> DataFrame:
    """Forecast the held-out year's quarterly revenue from earlier years, alongside the actuals.

    The seasonal naive baseline repeats the same quarter of the previous year. A regression pooled
    over all companies adjusts it for market growth, the company's own trend, and the revenue change
    between that quarter and the end of its year. If the training labels have no variance, no model
    is fitted and their mean is used.
    """

    def null_if_outlier(change: Column) -> Column:
        return when(F.abs(change) < _MAX_PLAUSIBLE_CHANGE, change)

    log_revenue = log("receita")
    year_window = Window.partitionBy("cnpj", "year")
    changes = (
        company_quarters(indicators)
        .filter(col("receita") > 0)
        .repartition("cnpj")
        .withColumns(
            {
                "growth": null_if_outlier(
                    log_revenue
                    - first(log_revenue).over(trailing_quarters_window(4, 4))
                ),
                "later_move": null_if_outlier(
                    max_by(log_revenue, "quarter").over(year_window) - log_revenue
                ),
                "outcome": first("receita").over(trailing_quarters_window(-4, -4)),
            }
        )
    )
    history_window = Window.partitionBy("cnpj").orderBy("year")
    seasonal_window = Window.partitionBy("cnpj", "quarter").orderBy("year")
    growth_count = F.count("growth").over(history_window)
    features = _to_feature_array(
        growth_count / (growth_count + _TREND_PRIOR),
        F.sum("growth").over(history_window) / (growth_count + _TREND_PRIOR),
        col("later_move"),
        col("later_move") - avg("later_move").over(seasonal_window),
    )
    base_quarters = changes.select(
        "cnpj", "year", "quarter", "receita", "outcome", features.alias("features")
    )
    examples = _vectorize_features(
        base_quarters.dropna(subset="outcome").withColumn("year", col("year") + 1)
    )
    training = (
        examples.filter(col("year") < held_out_year)
        .withColumn("label", null_if_outlier(log("outcome") - log_revenue))
        .dropna(subset="label")
    )
    test = examples.filter(col("year") == held_out_year)

    count, mean, stddev = training.agg(
        F.count("*"), avg("label"), F.stddev("label")
    ).first()
    if count < 2 or stddev < 1e-6:
        scored = test.withColumn("prediction", lit(mean or 0.0))
    else:
        scored = (
            LinearRegression(regParam=1e-4, solver="normal")
            .fit(training)
            .transform(test)
        )
    change = clip("prediction", -_MAX_PLAUSIBLE_CHANGE, _MAX_PLAUSIBLE_CHANGE)
    return scored.select(
        "cnpj",
        "year",
        "quarter",
        col("outcome").alias("receita"),
        col("receita").alias("naive_forecast"),
        (col("receita") * exp(change)).alias("forecast"),
    )
