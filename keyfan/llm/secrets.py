"""Incrementally scan all file versions for secrets, deduplicating by content. Runs entirely in the JVM.

Each version's content is a blob identified by its SHA-256 hash. A ledger table records which rule versions have scanned
each blob, along with their findings. It stores only offsets, never the secrets themselves.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    first,
    flatten,
    inline,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from keyfan.arguments import as_schema
from keyfan.cluster import stage_to_parquet
from keyfan.llm.frames import salted_join, row_hash, temp_column_names, text_or_empty
from keyfan.sinks.stored_table import StoredTable

_LEDGER_SCHEMA = "blob string, rule_versions array<string>, findings array<struct<rule_version: string, start: int, end: int>>"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule based on a Java regex. Matches are leftmost and non-overlapping, and must not be empty.

    Capture group ``group`` contains the secret and must end where the match ends. Secrets shorter than ``min_length``
    are ignored. A finding spans the secret, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """Hash of the rule definition. Changing a rule triggers a rescan of every blob with that rule only."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        whole_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Credentials with a publicly documented format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([A-Za-z0-9+/=\r\n]*[A-Za-z0-9+/=])",
        1,
        32,
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]++\.eyJ[\w-]++\.[\w-]++"),
    SecretRule(
        "prefixed_token", r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}"
    ),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", 1, 3),
)


def scan_history(
    versions: DataFrame,
    ledger: StoredTable,
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Find secrets in every row, scanning only the (blob, rule version) pairs not yet recorded in ``ledger``.

    Each row is one file version, identified by its other columns, such as path and commit. Returns every row with the
    text column dropped and ``blob`` and ``findings`` added, overwriting input columns of the same name. Each finding
    has a ``kind``, ``start`` and exclusive ``end`` in code points. Findings are sorted by start, then by rule order.

    Scan results are appended to the ledger in one atomic commit, so an interrupted run is safe to retry. Null text is
    treated as empty, texts are never truncated, and nulls in other columns are preserved. Duplicate content and
    duplicate rows are scanned once and reported for every occurrence. Empty input produces empty output.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("give at least one rule, and each a kind of its own")
    blob_col, location_col, findings_col = temp_column_names(
        versions, "blob", "place", "found"
    )
    text = text_or_empty(text_column)
    hashed_df = versions.withColumns(
        {blob_col: sha2(text, 256), location_col: row_hash(versions.drop(text_column))}
    )
    metadata_df = stage_to_parquet(hashed_df.drop(text_column))

    ledger.create_if_missing(as_schema(_LEDGER_SCHEMA))
    unscanned_df = stage_to_parquet(
        _find_unscanned_blobs(
            metadata_df.select(blob_col, location_col).toDF("blob", "place"),
            ledger.read(),
            rules,
        )
    )
    if not unscanned_df.isEmpty():
        # Join on a single location per blob to filter out all other copies, however many there are.
        texts = (
            hashed_df.select(blob_col, location_col, text)
            .toDF("blob", "place", "text")
            .join(unscanned_df, ["blob", "place"])
        )
        ledger.append(_scan(texts.dropDuplicates(["blob", "place"]), rules))

    joined = salted_join(
        metadata_df,
        _current_findings(ledger.read(), rules).toDF(blob_col, findings_col),
        blob_col,
    )
    output_columns = {
        "blob": col(blob_col),
        "findings": coalesce(findings_col, array()),
    }
    return joined.withColumns(output_columns).drop(blob_col, location_col, findings_col)


def _find_unscanned_blobs(
    locations: DataFrame, ledger_df: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return the blobs to scan, with their pending ``rule_versions`` and one location (``place``) to read from."""
    scanned_df = ledger_df.groupBy("blob").agg(
        flatten(collect_list("rule_versions")).alias("seen")
    )
    pending_versions = array_except(
        lit([rule.version for rule in rules]), coalesce("seen", array())
    )
    blobs = (
        locations.groupBy("blob")
        .agg(F.min("place").alias("place"))
        .join(scanned_df, "blob", "left")
    )
    return blobs.select(
        "blob", "place", pending_versions.alias("rule_versions")
    ).filter(size("rule_versions") > 0)


def _scan(texts: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan the texts and return one ledger entry per blob, including blobs with no findings."""
    matches = posexplode_outer(concat(*map(_extract_rule_matches, rules))).alias(
        "order", "match"
    )
    running_window = Window.partitionBy("blob", "place", "match.rule_version").orderBy(
        "order"
    )
    matches_df = texts.select("blob", "place", "rule_versions", matches)
    matches_df = matches_df.withColumn(
        "end", F.sum("match.advance").over(running_window).cast("int")
    )
    finding = struct(
        "match.rule_version", (col("end") - col("match.length")).alias("start"), "end"
    )
    findings = collect_list(when(col("match.counts"), finding)).alias("findings")
    return (
        matches_df.groupBy("blob", "place")
        .agg(first("rule_versions").alias("rule_versions"), findings)
        .drop("place")
    )


def _extract_rule_matches(rule: SecretRule) -> Column:
    """Extract a rule's matches if it is pending for the blob.

    Spark does not return match offsets, so each match records its end relative to the end of the previous match.
    """
    pattern = lit(rule.pattern)
    raw_matches = arrays_zip(
        split("text", rule.pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("whole"),
        regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )

    def build_match_struct(match: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule_version"),
            (length(match["gap"]) + length(match["whole"])).alias("advance"),
            length(match["whole" if rule.whole_match else "secret"]).alias("length"),
            (length(match["secret"]) >= rule.min_length).alias("counts"),
        )

    should_extract = array_contains("rule_versions", rule.version) & col("text").rlike(
        rule.pattern
    )
    return when(should_extract, transform(raw_matches, build_match_struct)).otherwise(
        array()
    )


def _current_findings(ledger_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return each blob's findings for the current rule versions."""
    rule_rank = array_position(
        lit([rule.version for rule in rules]), col("rule_version")
    ).cast("int")
    current_df = (
        ledger_df.select("blob", inline("findings"))
        .withColumn("rank", rule_rank)
        .filter(col("rank") > 0)
    )
    kinds = lit([rule.kind for rule in rules])

    def build_finding(span: Column) -> Column:
        kind = element_at(kinds, span["rank"])
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    sorted_spans = sort_array(collect_list(struct("start", "rank", "end")))
    return current_df.groupBy("blob").agg(transform(sorted_spans, build_finding))
