"""Classify statement lines by indicator, to catch descriptions that the exact-match rules miss."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    asc,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    lit,
    transform,
    when,
)

from market_lake.execution import materialize
from market_lake.functions.account_codes import code_depth
from market_lake.functions.text import normalize_text, tokenize_words
from market_lake.operators.accounts import ACCOUNT_KEY
from market_lake.operators.indicators import (
    DEFAULT_RULES,
    IndicatorRule,
    classify_accounts,
)
from market_lake.operators.relational import first_per_key, null_safe_join

_NUM_HASHED_FEATURES = 1 << 13


def with_tokens(lines: DataFrame) -> DataFrame:
    """Add ``tokens``, the model's only input: code, depth and words, prefixed with the statement.

    Words are also prefixed with the depth, since a total and its sub-accounts share most words.
    """
    code = normalize_text(coalesce("cd_conta", lit("")))
    level = concat_ws(" ", "report", code_depth(code))
    words = tokenize_words(coalesce("ds_conta", lit("")))
    tokens = concat(
        array("level", concat_ws(" code ", "report", code)),
        transform(words, lambda word: concat_ws(" ", "level", word)),
    )
    return lines.withColumn("level", level).withColumn("tokens", tokens).drop("level")


def train_label_model(labelled_lines: DataFrame, path: str) -> bool:
    """Train a ``conta`` classifier and save it to a new directory. Return False if there are no labels.

    Duplicate lines are collapsed into a single training example, weighted by their count.
    """
    tokenized = with_tokens(labelled_lines.dropna(subset="conta"))
    examples = materialize(tokenized.groupBy("tokens", "conta").count())
    if examples.isEmpty():
        return False
    indexer = StringIndexer(
        inputCol="conta", outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(examples)
    stages = [
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
            binary=True,
        ),
        LogisticRegression(
            family="multinomial",
            weightCol="count",
            regParam=1e-3,
            standardization=False,
            maxIter=30,
        ),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=indexer_model.labels
        ),
    ]
    Pipeline(stages=stages).fit(indexer_model.transform(examples)).save(path)
    return True


def predict_labels(lines: DataFrame, path: str | None) -> DataFrame:
    """Add the saved model's ``predicted`` label and ``confidence``, or nulls if ``path`` is None."""
    if path is None:
        dtypes = {"predicted": "string", "confidence": "double"}
        return lines.withColumns(
            {name: lit(None).cast(dtype) for name, dtype in dtypes.items()}
        )
    scored = PipelineModel.load(path).transform(with_tokens(lines))
    confidence = array_max(vector_to_array(col("probability")))
    return scored.select(*lines.columns, "predicted", confidence.alias("confidence"))


def recover_indicators(
    accounts: DataFrame,
    path: str | None,
    rules: Sequence[IndicatorRule] = DEFAULT_RULES,
) -> DataFrame:
    """Return the model's best line for each filing in which a description rule has no match.

    Lines predicted as the indicator (``conta``) are ranked by highest ``confidence``, then lowest
    code. If there are none, the line columns are null. Each distinct line is scored only once.
    """
    description_rules = [rule for rule in rules if rule.column == "ds_conta"]
    indicator_key = ["cnpj", "dt_refer", "conta"]
    line_key = ["report", "cd_conta", "ds_conta"]
    lines = materialize(accounts.dropna(subset=ACCOUNT_KEY))
    indicators = array(
        *[
            when(col("report") == rule.report, rule.indicator)
            for rule in description_rules
        ]
    )
    candidates = lines.withColumn(
        "conta", explode(array_distinct(array_compact(indicators)))
    )
    unmatched = materialize(
        candidates.join(
            classify_accounts(lines, description_rules).select(*indicator_key),
            indicator_key,
            "left_anti",
        )
    )

    predictions = materialize(
        predict_labels(unmatched.select(*line_key).distinct(), path)
    )
    matches = null_safe_join(unmatched, predictions, line_key, "inner").filter(
        "predicted = conta"
    )
    best_matches = first_per_key(
        matches, indicator_key, [desc("confidence"), asc("cd_conta")]
    )
    recovered = best_matches.select(
        *indicator_key, "cd_conta", "ds_conta", "vl_conta", "confidence"
    )
    return (
        unmatched.select(*indicator_key)
        .distinct()
        .join(recovered, indicator_key, "left")
    )
