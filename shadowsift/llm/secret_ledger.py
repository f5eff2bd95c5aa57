"""Incremental secret scanning across all revisions of a set of texts.

Each text is keyed by its SHA-256 content hash (`blob`), and each rule by a hash of its definition (`version`).
A ledger in shared storage records the result for every (blob, rule version) pair, including those with no
findings. A scan processes only the pairs missing from the ledger, then joins the findings back to all rows
with the same blob. Only built-in DataFrame functions are used.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shadowsift.functions.names import quote_identifiers, make_unique_names
from shadowsift.operators.joins import join_group_values
from shadowsift.sources.journal import Journal, resolve_output_folder

REDACTED = "[REDACTED]"

_FINDINGS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"
_LEDGER_SCHEMA = "blob binary, versions array<string>, found array<struct<version: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class SecretRule:
    """Detects leftmost, non-overlapping matches of the Java regex `pattern` whose `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Return a fingerprint that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Password and token assignments, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Credentials with a published format: PEM private keys, JSON web tokens, passwords in URLs, and prefixed tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{11,31}-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s/@]{6,128}@"),
    SecretRule(
        "vendor_token",
        r"(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}|sk_live_[A-Za-z0-9]{24,})",
    ),
)
DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


class SecretLedger:
    """The scans recorded in `folder`, by default a new one under `spark.checkpoint.dir`.

    The ledger holds places, never the secrets. A scan that stops halfway leaves it as it was.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ) -> None:
        self._journal = Journal(resolve_output_folder(spark, folder, "secret-ledger"))
        self._rules = tuple(dict.fromkeys(rules))
        self._versions = F.lit([rule.version for rule in self._rules])

    def records(self) -> DataFrame:
        """Return one row per scan of a `blob`, with the rule `versions` applied and their findings in `found`."""
        return self._journal.read("records", _LEDGER_SCHEMA)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return each distinct `blob` and `text` in `df` that still needs scanning, with its pending rule `versions`."""
        blobs_df = df.select(_content_hash().alias("blob"), "text").dropDuplicates(
            ["blob"]
        )
        scanned_df = (
            self.records()
            .groupBy("blob")
            .agg(F.flatten(F.collect_list("versions")).alias("seen"))
        )
        pending_versions = F.coalesce(
            F.array_except(self._versions, "seen"), self._versions
        )
        pending_df = blobs_df.join(scanned_df, "blob", "left").select(
            "blob", "text", pending_versions.alias("versions")
        )
        return pending_df.where(F.size("versions") > 0)

    def scan(self, df: DataFrame, column: str = "findings") -> DataFrame:
        """Incrementally scan the `text` column of `df`, update the ledger, and add the findings to each row.

        Other columns, such as a path or revision, pass through, and nulls and duplicate rows are preserved.
        An existing column named `column` is overwritten. Each finding has a `kind`, a `start` and an
        exclusive `end` in code points. Findings are sorted by start, then by rule. Null or empty text has
        no findings, and empty input returns no rows.
        """
        with self._journal.append("scan") as entry:
            entry.write("records", self._run_rules(self.unseen(df)))

        rule_index = F.array_position(self._versions, F.col("version")).cast("int")
        findings_df = (
            self.records()
            .select("blob", F.inline("found"))
            .withColumn("rule", rule_index)
            .where("rule > 0")
        )
        kinds = F.lit([rule.kind for rule in self._rules])
        findings = F.transform(
            F.sort_array(F.collect_list(F.struct("start", "rule", "end"))),
            lambda finding: F.struct(
                F.element_at(kinds, finding.rule), finding.start, finding.end
            ),
        )
        blob_col, findings_col = make_unique_names(
            ["blob", "listed"], reserved=[*df.columns, column]
        )
        blob_findings_df = findings_df.groupBy(F.col("blob").alias(blob_col)).agg(
            findings.cast(_FINDINGS_SCHEMA).alias(findings_col)
        )
        joined_df = join_group_values(
            df.withColumn(blob_col, _content_hash()), blob_findings_df, [blob_col]
        )
        return joined_df.withColumn(
            column, F.coalesce(findings_col, F.array().cast(_FINDINGS_SCHEMA))
        ).drop(blob_col, findings_col)

    def redact(self, df: DataFrame, marker: str = REDACTED) -> DataFrame:
        """Replace the findings in `text` with `marker`, merging those that overlap or are adjacent."""
        (findings_col,) = make_unique_names(["findings"], reserved=df.columns)
        redacted_text = F.when(
            F.size(findings_col) > 0,
            _redact_findings(F.col("text"), F.col(findings_col), marker),
        ).otherwise(F.col("text"))
        return (
            self.scan(df, findings_col)
            .withColumn("text", redacted_text)
            .select(quote_identifiers(df.columns))
        )

    def _run_rules(self, blobs_df: DataFrame) -> DataFrame:
        """Return the new ledger records. A match's end offset is the running total of gap and match lengths."""
        matches = F.flatten(
            F.array_compact(F.array(*map(_find_rule_matches, self._rules)))
        )
        matches_df = blobs_df.select(
            "blob", "versions", F.posexplode_outer(matches).alias("number", "match")
        )
        cumulative_window = (
            Window.partitionBy("blob", "match.version")
            .orderBy("number")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        matches_df = matches_df.withColumn(
            "end",
            F.sum(F.col("match.gap") + F.col("match.length")).over(cumulative_window),
        )
        finding = F.struct(
            "match.version",
            (F.col("end") - F.col("match.length")).alias("start"),
            "end",
        )
        valid_findings = F.collect_list(F.when(F.col("match.valid"), finding))
        return matches_df.groupBy("blob", "versions").agg(valid_findings.alias("found"))


def _content_hash() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def _find_rule_matches(rule: SecretRule) -> Column:
    """Return each match's preceding `gap`, `length` and `valid` flag, or null if the rule is not pending or has no match."""
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(
        F.split("text", pattern).alias("before"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, rule.group).alias("value"),
    )
    match_metadata = F.transform(
        matches,
        lambda match: F.struct(
            F.lit(rule.version).alias("version"),
            F.length(match.before).alias("gap"),
            F.length(match.whole).alias("length"),
            (F.length(match.value) >= rule.min_length).alias("valid"),
        ),
    )
    return F.when(
        F.array_contains("versions", rule.version) & F.regexp_like("text", pattern),
        match_metadata,
    )


def _redact_findings(text: Column, findings: Column, marker: str) -> Column:
    """Replace findings with `marker`. With starts and ends sorted independently, no finding covers the gap from an end to the next start."""
    gaps = F.arrays_zip(
        F.array_prepend(F.sort_array(findings.end), 0).alias("start"),
        F.array_append(F.sort_array(findings.start), F.length(text)).alias("end"),
    )
    unredacted_gaps = F.filter(
        gaps,
        lambda gap, index: (gap.start < gap.end)
        | (index == 0)
        | (index == F.size(findings)),
    )

    def join_gaps(characters: Column) -> Column:
        slices = F.transform(
            unredacted_gaps,
            lambda gap: F.slice(characters, gap.start + 1, gap.end - gap.start),
        )
        return F.array_join(
            F.transform(slices, lambda gap_chars: F.array_join(gap_chars, "")), marker
        )

    # Bind the character array to a lambda argument so the text is split once rather than once per gap.
    return F.transform(F.array(F.split(text, "")), join_gaps)[0]
