"""Anomaly scores for each filing's account mix, used to prioritise manual audits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    percentile,
    percentile_approx,
    posexplode,
    sinh,
    struct,
    when,
    year,
)

from market_lake.execution import materialize
from market_lake.functions.account_codes import code_depth, parent_code
from market_lake.functions.numbers import safe_divide
from market_lake.operators.accounts import ACCOUNT_KEY, FILING_KEY
from market_lake.operators.relational import join_aggregate

# The standard chart of accounts defines codes down to this depth. Deeper codes are
# company-specific, so they can be compared with the company's history but not with peers.
_STANDARD_DEPTH = 3

# History outweighs peers: companies legitimately differ from peers more often than from their past.
_HISTORY_WEIGHT = 0.75

# Shares are compared on a log scale, but linearly below this threshold, where they may cross zero.
_SMALL_SHARE = 0.001
# Floor on the spread, so that a tiny change in a constant share doesn't produce a huge z-score.
_MIN_SPREAD = 0.1
_MIN_OBSERVATIONS = 4

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_QUARTILES = [0.25, 0.5, 0.75]


def account_mix(accounts: DataFrame) -> DataFrame:
    """Compute each account's signed ``share`` of its parent, at every depth.

    If the parent is missing or zero, the sum of its children's absolute values is used instead. A
    top-level account is divided by that sum over its own children. Shares are independent of
    company size and of the filing's currency scale.
    """
    family_key = [*FILING_KEY, "family"]
    parent = parent_code("cd_conta")
    abs_amount = F.abs("vl_conta")
    lines = accounts.dropna(subset=[*ACCOUNT_KEY, "vl_conta"])
    exploded = lines.select(
        "*", posexplode(array("cd_conta", parent)).alias("level", "family")
    )
    totals = exploded.groupBy(*family_key).agg(
        F.max(when((col("level") == 0) & (abs_amount > 0), abs_amount)).alias("head"),
        F.sum(when(col("level") == 1, abs_amount)).alias("children"),
    )
    keyed_lines = lines.withColumn("family", coalesce(parent, "cd_conta"))
    denominator = coalesce(when(parent.isNotNull(), col("head")), "children")
    shares = join_aggregate(
        keyed_lines, totals.dropna(subset="children"), family_key
    ).select(*ACCOUNT_KEY, safe_divide("vl_conta", denominator).alias("share"))
    return shares.dropna(subset="share")


def filing_anomaly_scores(accounts: DataFrame) -> DataFrame:
    """Score each company and date in the unioned trusted accounts by its most anomalous account.

    Each share gets a robust z-score against the same account in the company's filing history and,
    for standard codes, in all companies' filings for that year. ``history_score`` and ``peer_score``
    are the maximum of each, and ``anomaly_score`` is the maximum of their weighted average, so one
    wrong amount isn't diluted by thousands of correct ones. The last four columns describe that
    account. A filing with no baseline to compare against has ``scored`` false and null scores.
    """
    accounts = materialize(accounts.select(*ACCOUNT_KEY, "vl_conta"))
    mix = materialize(account_mix(accounts)).withColumns(
        {"year": year("dt_refer"), "level": asinh(col("share") / _SMALL_SHARE)}
    )

    def null_if_undersampled(quartiles: Column, observations: Column) -> Column:
        return when(observations >= _MIN_OBSERVATIONS, quartiles)

    # Each window partition has only one row per filing date, so exact percentiles are affordable.
    history_window = Window.partitionBy("report", "cnpj", "cd_conta")
    history_quartiles = percentile("level", _QUARTILES).over(history_window)
    peer_key = ["report", "year", "cd_conta"]
    peer_stats = (
        mix.filter(code_depth("cd_conta") <= _STANDARD_DEPTH)
        .groupBy(*peer_key)
        .agg(
            null_if_undersampled(
                percentile_approx("level", _QUARTILES), count("*")
            ).alias("peers")
        )
    )
    with_history = mix.withColumn(
        "own", null_if_undersampled(history_quartiles, count("*").over(history_window))
    )

    history_z = _robust_z_score(col("own"))
    peer_z = _robust_z_score(col("peers"))
    weighted_z = _HISTORY_WEIGHT * history_z + (1 - _HISTORY_WEIGHT) * peer_z
    score = coalesce(weighted_z, history_z, peer_z)
    median_share = sinh(coalesce(col("own")[1], col("peers")[1])) * _SMALL_SHARE
    scored_account = struct(
        score.alias("anomaly_score"),
        "report",
        "cd_conta",
        "share",
        median_share.alias("usual_share"),
    )
    scores = (
        join_aggregate(with_history, peer_stats, peer_key, "left")
        .groupBy("cnpj", "dt_refer")
        .agg(
            count(score).alias("accounts"),
            F.max(history_z).alias("history_score"),
            F.max(peer_z).alias("peer_score"),
            F.max(when(score.isNotNull(), scored_account)).alias("suspect"),
        )
    )
    filings = accounts.select("cnpj", "dt_refer").dropna().distinct()
    return filings.join(scores, ["cnpj", "dt_refer"], "left").select(
        "cnpj",
        "dt_refer",
        isnotnull("suspect").alias("scored"),
        coalesce("accounts", lit(0)).alias("accounts"),
        "history_score",
        "peer_score",
        "suspect.*",
    )


def _robust_z_score(quartiles: Column) -> Column:
    spread = greatest((quartiles[2] - quartiles[0]) / _NORMAL_IQR, lit(_MIN_SPREAD))
    return F.abs(col("level") - quartiles[1]) / spread
