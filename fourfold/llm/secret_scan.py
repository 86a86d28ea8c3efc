"""Incremental secret scanning across all text versions, without rescanning identical content.

Texts are content-addressed by SHA-256. A ledger table records the rule versions applied to each
blob and their findings. Each run scans only the (blob, rule version) pairs missing from the ledger,
appends the results, and joins the findings back to every path that references the blob. A Bloom
filter drops texts that need no scan at read time, so a run shuffles little more than the new data.
Everything runs in the JVM, and the ledger stores only offsets, never secret values.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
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
    collect_set,
    concat,
    element_at,
    flatten,
    inline,
    isnull,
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
    unhex,
    when,
    xxhash64,
)

from fourfold.execution import create_small_df, materialize_parquet
from fourfold.llm.documents import pack_rows_with_key, row_key, text_or_empty
from fourfold.llm.hash_sieve import bloom_prefilter
from fourfold.llm.spans import redacted
from fourfold.operators.lookup import lookup_join, salted_join
from fourfold.sources import folders

_LEDGER_SCHEMA = (
    "blob binary, rule_versions array<string>, "
    "findings array<struct<rule_version: string, start: int, end: int>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex.

    The pattern must not match the empty string. A match is reported only if its capture ``group``
    has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Hash of the rule definition, so editing a rule triggers a rescan of every blob."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Assignments to common credential names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus PEM private keys, JSON Web Tokens and passwords embedded in URLs.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++(-----END [A-Z ]{1,40}-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    SecretRule("url_password", r"://[^\s:/@]{1,100}+:[^\s/@]{3,200}+@"),
)


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the ledger: one row per blob scan, with the rule versions applied and their findings.

    Each row is self-contained, so partial or repeated appends are safe.
    """
    if not folders.exists(spark, ledger_path):
        return create_small_df(spark, [], _LEDGER_SCHEMA)
    return spark.read.schema(_LEDGER_SCHEMA).parquet(ledger_path)


def scan_secrets(
    docs: DataFrame,
    ledger_path: str,
    keys: Sequence[str | Column] = ("doc_id",),
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Return each row's ``keys`` (e.g. path and revision), ``blob`` hash and secret ``spans``.

    Spans have a ``kind`` and ``start``/``end`` code point offsets, and are sorted by start, then by
    rule order. ``ledger_path`` is a directory shared across runs; it is created or appended to.

    Null text is treated as empty and has no spans. Null keys and duplicate rows are preserved, and
    empty input returns no rows. Columns other than the keys and ``text`` are ignored.
    """
    rules = list(dict.fromkeys(rules))
    hashed_docs = docs.select(
        struct(*keys).alias("path"),
        unhex(sha2(text_or_empty(), 256)).alias("blob"),
        text_or_empty().alias("text"),
    ).withColumn("holder", xxhash64("path"))
    paths = materialize_parquet(hashed_docs.drop("text"), "blob-paths")

    unscanned = materialize_parquet(
        _find_unscanned_blobs(
            paths, read_ledger(docs.sparkSession, ledger_path), rules
        ),
        "unseen",
    )
    if not unscanned.isEmpty():
        # Only one path per blob matches the join, so duplicates cause no extra scans or skew.
        docs_to_scan = bloom_prefilter(hashed_docs, unscanned, "holder").join(
            unscanned, ["blob", "holder"]
        )
        _scan_blobs(docs_to_scan, rules).write.parquet(ledger_path, "append")

    blob_spans = _spans_by_blob(read_ledger(docs.sparkSession, ledger_path), rules)
    joined = salted_join(paths, blob_spans, ["blob"], "left")
    return joined.select("path.*", "blob", coalesce("spans", array()).alias("spans"))


def _find_unscanned_blobs(
    paths: DataFrame, ledger: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return blobs to scan, each with its missing rule versions and one path hash (``holder``)."""
    blobs = paths.groupBy("blob").agg(F.min("holder").alias("holder"))
    scanned = ledger.groupBy("blob").agg(
        flatten(collect_set("rule_versions")).alias("seen")
    )
    missing = array_except(
        lit([rule.version for rule in rules]), coalesce("seen", array())
    )
    return (
        blobs.join(scanned, "blob", "left")
        .select("blob", "holder", missing.alias("rule_versions"))
        .filter(size("rule_versions") > 0)
    )


def _extract_matches(rule: SecretRule) -> Column:
    """Return each match's length, preceding gap length, and whether it satisfies ``min_length``."""
    pattern = lit(rule.pattern)
    full_matches = regexp_extract_all("text", pattern, 0)
    parts = arrays_zip(
        split("text", pattern).alias("before"),
        full_matches.alias("whole"),
        regexp_extract_all("text", pattern, rule.group).alias("value"),
    )
    matches = transform(
        parts,
        lambda part: struct(
            lit(rule.version).alias("rule_version"),
            length(part["before"]).alias("gap"),
            length(part["whole"]).alias("length"),
            (length(part["value"]) >= rule.min_length).alias("counts"),
        ),
    )
    should_extract = array_contains("rule_versions", rule.version) & col("text").rlike(
        rule.pattern
    )
    return when(should_extract, matches).otherwise(array())


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Build ledger rows. Offsets are running sums of lengths, computed in one shuffle by blob."""
    scanned = blobs.select(
        "blob", "rule_versions", concat(*map(_extract_matches, rules)).alias("all")
    )
    matches = scanned.dropDuplicates(["blob"]).select(
        "blob", "rule_versions", posexplode_outer("all").alias("place", "match")
    )
    window = Window.partitionBy("blob", "match.rule_version").orderBy("place")
    end = F.sum(col("match.gap") + col("match.length")).over(window).cast("int")
    finding = struct(
        "match.rule_version", (col("end") - col("match.length")).alias("start"), "end"
    )
    return (
        matches.withColumn("end", end)
        .groupBy("blob", "rule_versions")
        .agg(collect_list(when(col("match.counts"), finding)).alias("findings"))
    )


def _spans_by_blob(ledger: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Collect the spans found by ``rules`` for each blob, omitting blobs with no findings."""
    rank = array_position(lit([rule.version for rule in rules]), col("rule_version"))
    findings = ledger.select("blob", inline("findings")).withColumn(
        "rank", rank.cast("int")
    )
    kinds = lit([rule.kind for rule in rules])
    spans = transform(
        sort_array(collect_set(struct("start", "rank", "end"))),
        lambda span: struct(
            element_at(kinds, span["rank"]).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return findings.filter("rank > 0").groupBy("blob").agg(spans.alias("spans"))


def redact_secrets(
    docs: DataFrame,
    ledger_path: str,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = "<SECRET>",
) -> DataFrame:
    """Replace every secret in ``text`` with ``placeholder``, preserving all rows and columns.

    ``n_chars``, if present, is recomputed for redacted rows. Other rows are unchanged.
    """
    scanned = scan_secrets(docs, ledger_path, [row_key()], rules).filter(
        size("spans") > 0
    )
    findings = materialize_parquet(
        scanned.select("row_key", "spans").distinct(), "leaks"
    )
    joined = lookup_join(
        pack_rows_with_key(docs), findings, ["row_key"], "left", reread=True
    )
    redacted_docs = joined.withColumn(
        "clean", redacted(col("row.text"), col("spans"), placeholder)
    )
    row = col("row").withField("text", col("clean"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("clean").cast(docs.schema["n_chars"].dataType)
        )
    output_row = when(isnull("spans"), col("row")).otherwise(row)
    return redacted_docs.select(inline(array(output_row)))
