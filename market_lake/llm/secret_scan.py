"""Incremental secret scanning across all versions of all files, backed by a scan ledger.

Each text is a *blob*, content-addressed by its SHA-256, and each rule is versioned by a hash of its
definition. The ledger is an append-only Parquet table whose rows record a blob, the rule versions
run on it, and all of their findings. A scan processes only the (blob, rule version) pairs missing
from the ledger, then joins the findings back to every row with that blob. The ledger stores
offsets, never the secrets. Its rows are self-contained, so an interrupted scan is safe to rerun.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    inline,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from market_lake.execution import materialize
from market_lake.llm.columns import let, to_valid_utf8, slice_array
from market_lake.operators.relational import first_per_key, join_aggregate, quoted
from market_lake.session import apply_job_conf
from market_lake.storage import Folder

_FINDINGS_SCHEMA = "array<struct<start: bigint, end: bigint, rule_version: string>>"
_LEDGER_SCHEMA = (
    f"blob binary, rule_versions array<string>, findings {_FINDINGS_SCHEMA}"
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule based on a Java regex, which must not match the empty string.

    A match is reported only if capture group ``group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of the rule definition, so that editing a rule reruns it on all blobs."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Documented formats of well-known credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]*KEY-----)?",
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)


def scan_secrets(
    docs: DataFrame,
    ledger_path: str,
    rules: Sequence[SecretRule] = GENERIC_RULES + FORMAT_RULES,
    path: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Add ``secrets``, an array of (start, end, kind) sorted by start and then by rule order.

    Offsets are zero-based code points, with an exclusive end. Matches of one rule are leftmost and
    non-overlapping; matches of different rules may overlap. Null text is treated as the empty blob
    and has no secrets.

    The ``path`` columns, such as file name and commit, are used only to choose which copy of a blob
    to scan; they may be null or non-unique. The ledger is updated eagerly, before this returns.
    """
    if not rules:
        raise ValueError("at least one rule is needed")
    spark = docs.sparkSession
    rules = list(dict.fromkeys(rules))
    apply_job_conf(spark)
    copies = docs.select(_content_hash(text), xxhash64(*path), to_valid_utf8(text))
    unscanned = _find_unscanned_blobs(
        copies.toDF("blob", "copy", "text"), read_ledger(spark, ledger_path), rules
    )
    _scan(unscanned, rules).write.mode("append").parquet(ledger_path)

    findings = _current_findings(read_ledger(spark, ledger_path), rules)
    # Keep the content hash in its own column so the text isn't shuffled if the caller drops it.
    passthrough_cols = [
        quoted(name) for name in docs.columns if name.lower() != "secrets"
    ]
    hashed = docs.select(struct(*passthrough_cols), _content_hash(text)).toDF(
        "row", "blob"
    )
    joined = join_aggregate(hashed, findings, ["blob"], "left")
    return joined.select("row.*", coalesce("secrets", array()).alias("secrets"))


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the recorded scans, returning an empty DataFrame for a new ledger."""
    Folder(spark, ledger_path).create()
    return spark.read.schema(_LEDGER_SCHEMA).parquet(ledger_path)


def redacted(text: Column, secrets: Column, placeholder: str = "[SECRET]") -> Column:
    """Replace each secret with ``placeholder``, merging overlapping or adjacent spans."""

    def extract_gaps(chars: Column) -> Column:
        # With starts and ends sorted independently, no secret covers the range from an end to
        # the next start.
        gap_starts = array_prepend(sort_array(secrets["end"]), -1)
        gap_ends = array_append(sort_array(secrets["start"]), size(chars) + 1)
        bounds = arrays_zip(gap_starts.alias("begin"), gap_ends.alias("stop"))
        return transform(
            F.filter(bounds, lambda gap: gap.begin < gap.stop),
            lambda gap: array_join(slice_array(chars, gap.begin, gap.stop), ""),
        )

    redacted_text = array_join(let(split(text, ""), extract_gaps), placeholder)
    return when(size(secrets) > 0, redacted_text).otherwise(text)


def _content_hash(text: Column | str) -> Column:
    return unhex(sha2(to_valid_utf8(text), 256))


def _find_unscanned_blobs(
    copies: DataFrame, ledger: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return one copy of each blob that still needs scanning, with its missing rule versions.

    The copy is chosen before any text is shuffled. Materializing the pending blobs tells Spark
    their size, so it can use a broadcast join when few blobs are new.
    """
    scanned = ledger.groupBy("blob").agg(
        flatten(collect_set("rule_versions")).alias("seen")
    )
    missing = array_except(
        lit([rule.version for rule in rules]), coalesce("seen", array())
    )
    pending = (
        copies.groupBy("blob")
        .agg(F.min("copy").alias("copy"))
        .join(scanned, "blob", "left")
        .select("blob", "copy", missing.alias("rule_versions"))
        .filter(size("rule_versions") > 0)
    )
    return copies.join(materialize(pending), ["blob", "copy"])


def _scan(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan blobs into new ledger rows. End offsets are cumulative sums of gap and match lengths."""
    matched = blobs.select(
        "blob", "rule_versions", concat(*map(_match_rule, rules)).alias("matches")
    )
    deduplicated = first_per_key(matched, ["blob"], [col("blob")])
    window = Window.partitionBy("blob", "rule_version").orderBy("number")
    end = F.sum(col("gap") + col("length")).over(window)
    finding = struct(
        (end - col("length")).alias("start"), end.alias("end"), "rule_version"
    )
    return (
        deduplicated.select("blob", "rule_versions", inline_outer("matches"))
        .select("blob", "rule_versions", when(col("counts"), finding).alias("finding"))
        .groupBy("blob", "rule_versions")
        .agg(collect_list("finding").alias("findings"))
    )


def _match_rule(rule: SecretRule) -> Column:
    """Return the length of each match and its preceding gap, if ``rule`` is pending on the blob."""

    def build_match_struct(segment: Column, index: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule_version"),
            index.alias("number"),
            length(segment.gap).alias("gap"),
            length(segment.whole).alias("length"),
            (length(segment.value) >= rule.min_length).alias("counts"),
        )

    def build_match_array(matches: Column) -> Column:
        segments = arrays_zip(
            matches.alias("whole"),
            regexp_extract_all("text", lit(rule.pattern), rule.group).alias("value"),
            F.slice(split("text", rule.pattern), 1, size(matches)).alias("gap"),
        )
        return when(size(matches) > 0, transform(segments, build_match_struct))

    is_pending = array_contains("rule_versions", rule.version)
    matches = regexp_extract_all("text", lit(rule.pattern), 0)
    return coalesce(when(is_pending, let(matches, build_match_array)), array())


def _current_findings(ledger: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Aggregate the findings of the given rule versions by blob, omitting blobs with none."""
    rank = array_position(lit([rule.version for rule in rules]), col("rule_version"))
    kinds = lit([rule.kind for rule in rules])
    secrets = transform(
        sort_array(collect_set(struct("start", "rank", "end"))),
        lambda span: struct(
            span.start.alias("start"),
            span.end.alias("end"),
            kinds[span.rank - 1].alias("kind"),
        ),
    )
    ranked = ledger.select("blob", inline("findings")).withColumn("rank", rank)
    return ranked.filter(col("rank") > 0).groupBy("blob").agg(secrets.alias("secrets"))
