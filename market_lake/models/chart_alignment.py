"""Map company-specific sub-account codes and descriptions to a shared chart of accounts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    isnull,
    length,
    levenshtein,
    lit,
    nullif,
    regexp_extract,
    size,
    split,
    struct,
    substr,
    substring_index,
    translate,
    when,
)

from market_lake.execution import materialize
from market_lake.functions.account_codes import code_depth
from market_lake.functions.text import normalize_text, tokenize_words, fix_mojibake
from market_lake.operators.accounts import union_statements
from market_lake.operators.relational import join_aggregate

# Codes down to this depth, such as 3.04, are the sections that all companies share.
SECTION_DEPTH = 2

# A description's prefix (the ``lead`` column) ends at the first bracket, quote or clause separator.
_PREFIX_PATTERN = r'^[^\p{L}\p{N}]*[^(\["“,;:]*'
_STOP_WORDS = [
    "a",
    "com",
    "da",
    "das",
    "de",
    "do",
    "dos",
    "e",
    "em",
    "o",
    "para",
    "por",
]

# The suffix is dropped if at least this many times as many companies use the prefix alone.
_PREFIX_USAGE_RATIO = 3
# A typo is within this edit distance of the company's most frequent description. A word is valid
# if it appears in the most frequent descriptions of at least this many companies.
_MAX_TYPO_EDITS = 2
_MIN_STABLE_COMPANIES = 2

# A topic has a standard code if enough companies agree on it: a minimum count, a minimum share of
# those using the topic and, to rule out coincidence, a minimum share of those using the code.
_MIN_STANDARD_COMPANIES = 3
_MIN_TOPIC_SHARE = 0.8
_MIN_CODE_SHARE = 0.2

_TOPIC_KEY = ["report", "section", "depth", "topic"]


def align_sub_accounts(raw_statements: Mapping[str, DataFrame]) -> DataFrame:
    """Assign a ``shared_code`` to each company's codes and descriptions below the section level.

    ``topic`` is the description with accents and stop words removed. Typos are corrected only
    against the same company's most frequent description for that code, and never if the word is in
    established use. A suffix is dropped only if most companies use the description without it.
    ``companies`` counts the companies using the shared code, and ``method`` says how it was derived:

    - ``standard_code``: companies agree on the topic's code at this section and depth, so that code
      is used. This also merges different descriptions of the same standard account.
    - ``code_only``: the description is missing or unusual, but the code is a standard one.
    - ``shared_topic``: several companies use the topic under their own codes. The shared code
      combines the parent standard account (falling back to the section) with the topic.
    - ``own_topic``: as above, but only one company uses the topic under that parent.
    - ``undescribed``: the description has no usable words, so the shared code is null.
    """
    lines = materialize(
        _correct_typos(materialize(_extract_sub_accounts(raw_statements)))
    )
    topic_lines = materialize(_with_topics(lines))
    standard_codes = materialize(_infer_standard_codes(topic_lines))

    headings = standard_codes.select(
        "report", col("standard_code").alias("heading")
    ).distinct()
    has_standard_heading = isnotnull("is_standard")
    is_standard_heading = has_standard_heading & (col("heading") == col("code"))
    code_prefix = when(has_standard_heading, col("heading")).otherwise(col("section"))
    shared_code = coalesce(
        "standard_code",
        when(is_standard_heading, col("code")),
        concat(code_prefix, lit("/"), translate("topic", " ", "-")),
    )
    aligned = join_aggregate(
        topic_lines.join(standard_codes, _TOPIC_KEY, "left"),
        headings.withColumn("is_standard", lit(True)),
        ["report", "heading"],
        "left",
    ).withColumn("shared_code", shared_code)
    company_counts = aligned.groupBy("report", "shared_code").agg(
        count_distinct("cnpj").alias("companies")
    )
    method = (
        when(isnotnull("standard_code"), "standard_code")
        .when(is_standard_heading, "code_only")
        .when(isnull("topic"), "undescribed")
        .when(col("companies") > 1, "shared_topic")
        .otherwise("own_topic")
    )
    return join_aggregate(
        aligned, company_counts, ["report", "shared_code"], "left"
    ).select(
        "report",
        "cnpj",
        "cd_conta",
        "ds_conta",
        "first_date",
        "last_date",
        "shared_code",
        "topic",
        method.alias("method"),
        "companies",
    )


def _extract_sub_accounts(raw_statements: Mapping[str, DataFrame]) -> DataFrame:
    lines = union_statements(raw_statements).filter(
        code_depth("cd_conta") > SECTION_DEPTH
    )
    sub_accounts = (
        lines.dropna(subset="cnpj_cia")
        .groupBy("report", col("cnpj_cia").alias("cnpj"), "cd_conta", "ds_conta")
        .agg(collect_set("dt_refer").alias("dates"))
    )
    text = fix_mojibake(col("ds_conta"))
    return sub_accounts.withColumns(
        {
            "first_date": array_min("dates"),
            "last_date": array_max("dates"),
            "filings": size("dates"),
            "code": normalize_text("cd_conta"),
            "depth": code_depth("cd_conta"),
            "section": substring_index(normalize_text("cd_conta"), ".", SECTION_DEPTH),
            "heading": substring_index(
                normalize_text("cd_conta"), ".", SECTION_DEPTH + 1
            ),
            "wording": _normalize_description(text),
            "lead": _normalize_description(regexp_extract(text, _PREFIX_PATTERN, 0)),
        }
    ).drop("dates")


def _normalize_description(text: Column) -> Column:
    words = array_except(tokenize_words(text), lit(_STOP_WORDS))
    return nullif(array_join(words, " "), lit(""))


def _correct_typos(lines: DataFrame) -> DataFrame:
    """Replace a misspelled description prefix with the company's most frequent one for the code."""
    account_key = ["report", "cnpj", "code"]
    prefixes = lines.dropna(subset="lead").groupBy(*account_key, "lead")
    prefixes = prefixes.agg(F.sum("filings").alias("filings"))
    top_prefixes = prefixes.groupBy(*account_key).agg(
        F.max(struct("filings", "lead")).alias("usual")
    )
    top_prefix_words = split("usual.lead", " ")
    known_words = (
        top_prefixes.select("cnpj", explode(top_prefix_words).alias("word"))
        .groupBy("word")
        .agg(count_distinct("cnpj").alias("users"))
        .filter(col("users") >= _MIN_STABLE_COMPANIES)
    )
    fuzzy_matches = (
        prefixes.join(top_prefixes, account_key)
        .filter(col("filings") < col("usual.filings"))
        .filter(levenshtein("lead", "usual.lead", _MAX_TYPO_EDITS) > 0)
        .withColumn(
            "word", explode_outer(array_except(split("lead", " "), top_prefix_words))
        )
    )
    is_valid_word = isnotnull("users") | col("word").rlike(r"\d")
    typos = (
        join_aggregate(fuzzy_matches, known_words, ["word"], "left")
        .groupBy(*account_key, "lead", col("usual.lead").alias("meant"))
        .agg(count_if(is_valid_word).alias("real_words"))
        .filter(col("real_words") == 0)
    )
    suffix = substr("wording", length("lead") + 1)
    corrected_cols = {
        "wording": coalesce(concat("meant", suffix), "wording"),
        "lead": coalesce("meant", "lead"),
    }
    joined = lines.join(typos, [*account_key, "lead"], "left")
    return joined.withColumns(corrected_cols).select(lines.columns)


def _with_topics(lines: DataFrame) -> DataFrame:
    """Add ``topic``: the full description, or its prefix if far more companies use that alone."""
    company_counts = lines.groupBy("wording").agg(
        count_distinct("cnpj").alias("whole_users")
    )
    with_counts = join_aggregate(lines, company_counts, ["wording"], "left")
    with_counts = join_aggregate(
        with_counts, company_counts.toDF("lead", "lead_users"), ["lead"], "left"
    )
    use_prefix = col("lead_users") >= _PREFIX_USAGE_RATIO * col("whole_users")
    topic = when(use_prefix, col("lead")).otherwise(col("wording"))
    return with_counts.select(*lines.columns, topic.alias("topic"))


def _infer_standard_codes(topic_lines: DataFrame) -> DataFrame:
    """Return the topics for which companies agree on a code, with that ``standard_code``."""
    company_count = count_distinct("cnpj").alias("users")
    topic_code_counts = topic_lines.groupBy(*_TOPIC_KEY, "code").agg(company_count)
    top_codes = topic_code_counts.groupBy(*_TOPIC_KEY).agg(
        F.max(struct("users", "code")).alias("top")
    )
    code_counts = topic_lines.groupBy("report", "code").agg(
        company_count.alias("code_users")
    )
    min_companies = greatest(
        lit(_MIN_STANDARD_COMPANIES),
        _MIN_TOPIC_SHARE * col("topic_users"),
        _MIN_CODE_SHARE * col("code_users"),
    )
    return (
        topic_lines.groupBy(*_TOPIC_KEY)
        .agg(company_count.alias("topic_users"))
        .join(top_codes.select(*_TOPIC_KEY, "top.*"), _TOPIC_KEY)
        .join(code_counts, ["report", "code"])
        .filter(col("users") >= min_companies)
        .select(*_TOPIC_KEY, col("code").alias("standard_code"))
    )
