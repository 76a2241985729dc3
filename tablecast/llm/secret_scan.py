"""Detect credentials across all file versions, scanning each distinct blob once per rule.

Uses only built-in Spark functions, so text is never sent to a Python worker.
"""

import codecs
import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    decode,
    element_at,
    encode,
    expr,
    flatten,
    inline,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    rlike,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    unhex,
    when,
)

from tablecast.llm.frames import (
    join_sparse_lookup,
    column,
    possibly_in,
    text_or_empty,
    temp_column_name,
)
from tablecast.operators.skew import attach
from tablecast.runtime import materialize_lookup, scratch_tables, create_local_dataframe
from tablecast.sources.folders import glob_paths

PLACEHOLDER = "[REDACTED]"
_FINDING_TYPE = "struct<rule: string, start: long, end: long, match_start: long>"
_LEDGER_SCHEMA = f"blob binary, rules array<string>, findings array<{_FINDING_TYPE}>"
_SECRETS_TYPE = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class Rule:
    """A detection rule applied to the leftmost, non-overlapping matches of the Java regex ``pattern``.

    Capture group ``group`` holds the secret and is reported as a finding if it has at least ``min_length`` characters.
    The group must end where the match ends, and the pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of the rule and the finding schema. Changing either triggers a full rescan for this rule."""
        return hashlib.sha256(
            repr((*astuple(self), _FINDING_TYPE)).encode()
        ).hexdigest()[:16]


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
)
# Rules for the published formats of common credentials.
FORMAT_RULES = (
    Rule(
        "private_key",
        "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    Rule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("bearer", r"Bearer ([\w.~+/-]{32,}=*)", group=1),
    Rule("url_login", r"://[^\s/:@]++:([^\s/@]++)(?=@)", group=1),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


class BlobLedger:
    """An append-only ledger, stored at ``ledger_path``, of the rules run on each blob and their findings.

    Blobs are keyed by SHA-256, so copied, renamed or reverted files are not rescanned, and only new or changed rules
    run on previously scanned content. The ledger stores offsets, never the secrets themselves. Each row is
    self-contained, so updates are safe to interrupt or retry.

    The ``versions_df`` argument has one row per path and revision, identified by any columns. Null text is treated as
    empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        ledger_path: str,
        rules: Sequence[Rule] = DEFAULT_RULES,
    ):
        self._spark = spark
        self._folder = ledger_path
        self._rules = list(dict.fromkeys(rules))
        self._versions = lit([rule.version for rule in self._rules])

    def entries(self) -> DataFrame:
        """Return one row per ``blob`` scan, with the versions of the ``rules`` that ran and their ``findings``."""
        if any(glob_paths(self._spark, self._folder, "*.parquet")):
            return self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._folder)
        return create_local_dataframe(self._spark, [], _LEDGER_SCHEMA)

    def update(self, versions_df: DataFrame, text_col: str = "text") -> None:
        """Scan the (blob, rule) pairs missing from the ledger. Only hashes and unscanned content are shuffled."""
        blobs = versions_df.select(
            _content_hash(text_col).alias("blob"), text_or_empty(text_col).alias("text")
        )
        scanned = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_set("rules")).alias("seen"))
        )
        pending_rules = coalesce(array_except(self._versions, "seen"), self._versions)
        pending = (
            blobs.select("blob")
            .distinct()
            .join(scanned, "blob", "left")
            .select("blob", pending_rules.alias("rules"))
        )
        with scratch_tables(self._spark) as materialize:
            pending = materialize(pending.filter(size("rules") > 0))
            if not pending.isEmpty():
                unscanned = (
                    possibly_in(blobs, pending, "blob")
                    .dropDuplicates(["blob"])
                    .join(pending, "blob")
                )
                self._scan(unscanned).write.mode("append").parquet(self._folder)

    def find_secrets(
        self,
        versions_df: DataFrame,
        path_cols: Sequence[str],
        text_col: str = "text",
        whole_matches: bool = False,
    ) -> DataFrame:
        """Update the ledger and return each row's ``path_cols`` with a ``secrets`` array of ``(kind, start, end)``.

        Offsets are in code points, zero-based and end-exclusive. Findings are sorted by start, then by rule order;
        findings from different rules may overlap. Duplicate rows are preserved. With ``whole_matches``, each span also
        includes the matched prefix, such as ``password=``.
        """
        self.update(versions_df, text_col)
        blob_col = temp_column_name()
        secrets_col = temp_column_name()
        kinds = lit([rule.kind for rule in self._rules])
        secrets = transform(
            sort_array(collect_set(struct("start", "rank", "end"))),
            lambda span: struct(
                element_at(kinds, span["rank"]), span["start"], span["end"]
            ),
        )
        findings = self._findings().withColumn(
            "start", col("match_start" if whole_matches else "start")
        )
        lookup = findings.groupBy(col("blob").alias(blob_col)).agg(
            secrets.cast(_SECRETS_TYPE).alias(secrets_col)
        )
        hashed = versions_df.select(
            *map(column, path_cols), _content_hash(text_col).alias(blob_col)
        )
        joined = attach(hashed, materialize_lookup(lookup), [blob_col])
        return joined.withColumn(
            "secrets", coalesce(secrets_col, array().cast(_SECRETS_TYPE))
        ).drop(blob_col, secrets_col)

    def redact(
        self,
        versions_df: DataFrame,
        text_col: str = "text",
        placeholder: str = PLACEHOLDER,
    ) -> DataFrame:
        """Update the ledger and replace secrets with ``placeholder``.

        Overlapping or adjacent findings are merged into one replacement. Null text stays null.
        """
        self.update(versions_df, text_col)
        blob_col = temp_column_name()
        gaps_col = temp_column_name()
        tail_col = temp_column_name()
        preceding_window = (
            Window.partitionBy("blob")
            .orderBy("start", "end")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        spans = self._findings().withColumn(
            "covered", F.max("end").over(preceding_window)
        )
        gap = expr(
            "IF(covered >= start, NULL, struct(coalesce(covered, 0) AS start, start AS end))"
        )
        lookup = spans.groupBy(col("blob").alias(blob_col)).agg(
            sort_array(collect_list(gap)).alias(gaps_col), F.max("end").alias(tail_col)
        )
        joined = join_sparse_lookup(
            versions_df.withColumn(blob_col, _content_hash(text_col)),
            materialize_lookup(lookup),
            blob_col,
        )
        clean_parts = concat(
            _extract_substrings(text_or_empty(text_col), col(gaps_col)),
            array(substr(text_or_empty(text_col), col(tail_col) + 1)),
        )
        redacted = when(col(tail_col).isNull(), column(text_col)).otherwise(
            array_join(clean_parts, placeholder)
        )
        return joined.withColumn(text_col, redacted).drop(blob_col, gaps_col, tail_col)

    def _findings(self) -> DataFrame:
        """Return findings for the current rules, with each rule's one-based position as ``rank``."""
        findings = self.entries().select("blob", inline("findings"))
        rank = array_position(self._versions, col("rule")).cast("int")
        return findings.withColumn("rank", rank).filter("rank > 0")

    def _scan(self, unscanned: DataFrame) -> DataFrame:
        """Run pending rules on each blob, computing offsets in one pass as a running sum of match and gap lengths."""
        matches = flatten(
            array_compact(array(*map(_match_and_gap_lengths, self._rules)))
        )
        running_window = (
            Window.partitionBy("blob", "rule")
            .orderBy("index")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        matches_df = unscanned.select("blob", "rules", inline_outer(matches))
        matches_df = matches_df.withColumn("end", F.sum("advance").over(running_window))
        finding = expr(
            "IF(long_enough, struct(rule, end - length AS start, end, end - whole AS match_start), NULL)"
        )
        return matches_df.groupBy("blob", "rules").agg(
            collect_list(finding).alias("findings")
        )


def _content_hash(text_col: str) -> Column:
    return unhex(sha2(text_or_empty(text_col), 256))


def _match_and_gap_lengths(rule: Rule) -> Column:
    """Return the lengths of each match and its preceding gap, or null if the rule is not pending or has no matches."""
    pattern = lit(rule.pattern)
    parts = arrays_zip(
        split("text", pattern, -1).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )

    def compute_lengths(part: Column, index: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule"),
            index.alias("index"),
            (length(part["gap"]) + length(part["match"])).alias("advance"),
            length(part["match"]).alias("whole"),
            length(part["secret"]).alias("length"),
            (length(part["secret"]) >= rule.min_length).alias("long_enough"),
        )

    return when(
        array_contains("rules", rule.version) & rlike("text", pattern),
        transform(parts, compute_lengths),
    )


def _extract_substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each span, using fixed-width UTF-32 for constant-time offset lookups."""

    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = substr(
            utf32, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
        )
        return decode(concat(lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")

    encoded_once = array(encode(text, "UTF-32"))
    return transform(
        encoded_once,
        lambda utf32: transform(spans, lambda span: extract_span(utf32, span)),
    )[0]
