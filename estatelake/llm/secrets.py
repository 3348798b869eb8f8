"""Scan every version of every file for secrets, each distinct content once.

A version's content is addressed by its SHA-256.  The ledger holds, per content,
which rule versions have scanned it and what they found.  A run takes one copy of
each content, applies the rules whose current version the ledger lacks, and joins
the findings back to all paths that hold the content, so copies and old versions
cost no second scan and a changed rule is the only one that runs again.

NULL content counts as empty.  Rows with a NULL path, and repeated rows, are
reported like any others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm.storage import stored


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret; ``hints`` are small-letter texts of which a match contains one.

    If the pattern has a group named ``secret``, that group must have ``least`` characters.
    """

    kind: str
    pattern: str
    hints: tuple[str, ...] = ()
    least: int = 0
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"(?P<secret>[A-Z0-9+/_.=-]+)", ("passw", "secret", "token", "key"), least=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}", ("akia",)),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", ("private key",)),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", ("eyj",)),
    Rule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_")),
)
BASE_KINDS = ("assign", "access", "hex")
SPANS = "array<struct<start:int,rank:int,end:int,kind:string,rule:string>>"


def find_secrets(text: str, rules: list[tuple[int, Rule]]) -> list[dict]:
    """Leftmost non-overlapping matches per rule, as code points; the end is exclusive."""
    small, found = text.lower(), []
    for rank, rule in rules:
        if rule.hints and not any(hint in small for hint in rule.hints):
            continue
        for match in re.finditer(rule.pattern, text):
            if not rule.least or len(match["secret"]) >= rule.least:
                found.append({"start": match.start(), "rank": rank, "end": match.end(), "kind": rule.kind,
                              "rule": rule.name})
    return found


def content_address(content: str | Column) -> Column:
    return F.sha2(F.coalesce(F.col(content) if isinstance(content, str) else content, F.lit("")), 256)


def scan_new_content(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES,
                     content: str = "content") -> DataFrame:
    """New ledger entries (``blob``, ``rules``, ``spans``) for contents that some current rule has not scanned.

    Append them to the ledger; a content may have several entries, one per run that scanned it.
    """
    new = (versions.select(content_address(f"`{content}`").alias("blob"), F.col(f"`{content}`").alias("text"))
           .dropDuplicates(["blob"]))
    names = [r.name for r in rules]
    due = F.array(*map(F.lit, names))
    if ledger is not None:
        done = ledger.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("done"))
        new = new.join(done, "blob", "left")
        due = F.array_except(due, F.coalesce("done", F.array().cast("array<string>")))
    by_name = {r.name: (i, r) for i, r in enumerate(rules)}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blob, text, rules = (batch.column(c) for c in ("blob", "text", "rules"))
            spans = [find_secrets(t or "", [by_name[n] for n in r])
                     for t, r in zip(text.to_pylist(), rules.to_pylist(), strict=True)]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()),
                                       ("kind", pa.string()), ("rule", pa.string())]))
            yield pa.RecordBatch.from_arrays([blob, rules, pa.array(spans, kind)], ["blob", "rules", "spans"])

    return (new.select("blob", "text", due.alias("rules")).where(F.size("rules") > 0)
            .mapInArrow(scan, f"blob string, rules array<string>, spans {SPANS}"))


def findings_by_path(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES,
                     content: str = "content") -> DataFrame:
    """All rows of ``versions``, with ``spans`` in place of the content: what the current rules found, by start."""
    current = [r.name for r in rules]
    found = stored(ledger.select("blob", F.explode("spans").alias("span")).where(F.col("span.rule").isin(current))
                   .groupBy("blob").agg(F.array_sort(F.collect_set("span")).alias("spans")))
    others = [F.col(f"`{c}`") for c in versions.columns if c not in (content, "spans")]
    rows = versions.select(F.struct(*others).alias("row"), content_address(f"`{content}`").alias("blob"))
    return (rows.join(found, "blob", "left")
            .select("row.*", F.coalesce("spans", F.array().cast(SPANS)).alias("spans")))


def _joined(spans: str) -> Column:
    return F.expr(f"concat_ws(',', transform({spans}, s -> concat(s.kind, ':', s.start, ':', s.end)))")


def secret_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: counts per kind, a digest of the basic kinds, and all spans."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", F.col("text").alias("content"))
    found = findings_by_path(docs, stored(scan_new_content(docs)))
    basic = ", ".join(f"'{k}'" for k in BASE_KINDS)
    return found.select(
        "doc_id",
        *(F.expr(f"CAST(size(filter(spans, s -> s.kind = '{k}')) AS bigint)").alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(_joined(f"filter(spans, s -> s.kind IN ({basic}))"), 256).alias("base_sha256"),
        _joined("spans").alias("spans"))
