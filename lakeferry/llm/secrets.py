"""Incremental secret scanning that applies each rule to the same content only once.

Each file version is a blob, identified by the SHA-256 of its text. A ledger records every
scanned (blob, rule version) pair with its findings, so later runs can reuse the results. New
content is scanned with all rules, and a new or modified rule is applied to all content. The
ledger stores only offsets, never the secrets themselves.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.llm.documents import content_hash, join_on_derived_key, text_or_empty
from lakeferry.llm.spans import (
    SPANS_TYPE,
    find_spans,
    sort_spans,
    spans_or_empty,
    placeholder,
    replace_spans,
    replace_text,
)
from lakeferry.operators.joins import fits_in_broadcast
from lakeferry.sources.files import Folder
from lakeferry.workspace import checkpoint_eagerly, unique_name

_LEDGER_SCHEMA = f"blob binary, rule_version string, spans {SPANS_TYPE}"


@dataclass(frozen=True)
class SecretRule:
    """A Java regex whose matches count if capture ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        digest = hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()
        return f"{self.kind}-{digest[:16]}"

    def find(self, text: Column) -> Column:
        """Return the spans of the full matches in ``text``."""

        def meets_min_length(match: Column) -> Column:
            return (
                F.length(F.regexp_extract(match, self.pattern, self.group))
                >= self.min_length
            )

        return find_spans(
            text, self.kind, self.pattern, meets_min_length if self.min_length else None
        )


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Adds standard formats: PEM private keys, JSON web tokens, passwords in URLs and bearer headers.
RULES = (
    *GENERIC_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,31}-----",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
    SecretRule("bearer", r"Bearer [\w.~+/-]{20,}=*"),
)


class SecretLedger:
    """A record of completed scans, stored as Parquet in ``folder``, which need not exist yet.

    The ledger is append-only, and each row holds a (blob, rule version) pair with its findings.
    An interrupted run therefore loses only unwritten pairs, which the next run scans.

    The input ``docs`` can be any DataFrame with a ``text`` column, e.g. one row per path and
    commit. Null text is treated as the empty blob, which has no secrets. Duplicate rows each
    receive their blob's findings.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Sequence[SecretRule] = RULES
    ) -> None:
        if not rules:
            raise ValueError("give at least one rule")
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._rules = {rule.version: rule for rule in rules}

    def entries(self) -> DataFrame:
        """Return ``blob``, ``rule_version`` and ``spans`` for each scan made with a current rule."""
        if self._is_empty():
            return self._spark.createDataFrame([], _LEDGER_SCHEMA).limit(0)
        ledger_df = self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._folder.uri)
        return ledger_df.filter(F.col("rule_version").isin(*self._rules))

    def update(self, docs: DataFrame) -> None:
        """Scan and record the (blob, rule version) pairs missing from the ledger."""

        def apply_rule(version: str, rule: SecretRule) -> Column:
            spans = rule.find(F.col("text"))
            entry = F.struct(F.lit(version).alias("rule_version"), spans.alias("spans"))
            return F.when(F.array_contains("unseen", version), entry)

        scan_results = F.array_compact(
            F.array(*(apply_rule(*item) for item in self._rules.items()))
        )
        entries_df = self._unseen_blobs(docs).select("blob", F.inline(scan_results))
        entries_df.write.mode("append").parquet(self._folder.uri)

    def scan(self, docs: DataFrame, output_col: str = "secrets") -> DataFrame:
        """Update the ledger and add each row's secret spans, sorted by start offset, then rule."""
        self.update(docs)
        kinds = [rule.kind for rule in self._rules.values()]
        findings_df = checkpoint_eagerly(
            self.entries()
            .filter(F.size("spans") > 0)
            .groupBy("blob")
            .agg(sort_spans(F.flatten(F.collect_set("spans")), kinds).alias(output_col))
        )
        joined_df = join_on_derived_key(docs, findings_df, {"blob": content_hash()})
        return joined_df.withColumn(output_col, spans_or_empty(output_col))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each secret in the text with a placeholder, keeping all rows and columns."""
        secrets_col = unique_name("secrets")
        redacted_text = replace_spans(F.col("text"), F.col(secrets_col), placeholder)
        return replace_text(self.scan(docs, secrets_col), redacted_text).drop(
            secrets_col
        )

    def _is_empty(self) -> bool:
        return not self._folder.count_data_files(at_most=1)

    def _unseen_blobs(self, docs: DataFrame) -> DataFrame:
        """Return one ``text`` per ``blob`` that still has ``unseen`` rule versions to apply."""
        blobs_df = docs.select(
            content_hash().alias("blob"), text_or_empty().alias("text")
        )
        rule_versions = F.lit(list(self._rules))
        if self._is_empty():
            return blobs_df.dropDuplicates(["blob"]).withColumn("unseen", rule_versions)

        hashes_df = checkpoint_eagerly(blobs_df.select("blob").distinct())
        ledger_df = self.entries()
        # A daily batch is small relative to the ledger, so shuffle only its matching entries.
        if fits_in_broadcast(hashes_df):
            ledger_df = ledger_df.join(F.broadcast(hashes_df), "blob", "semi")
        seen_df = ledger_df.groupBy("blob").agg(
            F.collect_set("rule_version").alias("seen")
        )
        pending_df = checkpoint_eagerly(
            hashes_df.join(seen_df, "blob", "left")
            .select(
                "blob",
                F.array_except(rule_versions, F.coalesce("seen", F.array())).alias(
                    "unseen"
                ),
            )
            .filter(F.size("unseen") > 0)
        )
        # Broadcast a small increment to filter during the scan, so only its texts are shuffled.
        if fits_in_broadcast(pending_df):
            return blobs_df.join(F.broadcast(pending_df), "blob").dropDuplicates(
                ["blob"]
            )
        return blobs_df.dropDuplicates(["blob"]).join(pending_df, "blob")
