"""Secret scanning over every version of every file, with a ledger of scanned content.

A version's text is addressed by its SHA-256. Only content that the ledger has not seen under the current
rules is scanned, once, however many paths hold it; findings are joined back to all paths.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import scratch_folder

# Kind, pattern, and the least length of the match (of its second group for assignments). The first
# three kinds are the base set.
RULES = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 16),
    ("hex", re.compile("[0-9a-f]+"), 32),
    ("pem", re.compile("-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"), 1),
    ("forge", re.compile("gh[oprsu]_[A-Za-z0-9]+"), 40),
]
BASE = ("assign", "access", "hex")
# What a text holds if any rule matches. Other new texts enter the ledger without a search for each rule.
HINT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|AKIA[A-Z0-9]{12}|[0-9a-f]{32}|PRIVATE KEY-----|gh[oprsu]_[A-Za-z0-9]{36}"""
_FINDINGS = "blob string, rules string, spans array<struct<start:int,stop:int,kind:string>>"


def rules_version(rules: Sequence[tuple[str, re.Pattern, int]]) -> str:
    """Names a set of rules by all that they say, so that an edited rule never reuses old findings."""
    said = [(kind, pattern.pattern, int(pattern.flags), least) for kind, pattern, least in rules]
    return hashlib.sha256(repr((said, HINT)).encode()).hexdigest()[:16]


def find_secrets(text: str, rules: Sequence[tuple[str, re.Pattern, int]] = RULES) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` in code points, ordered by start, then by kind as listed."""
    found = []
    for order, (kind, pattern, least) in enumerate(rules):
        for match in pattern.finditer(text):
            if len(match[2] if kind == "assign" else match[0]) >= least:
                found.append((match.start(), order, match.end(), kind))
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def _scan(rules: Sequence[tuple[str, re.Pattern, int]]):
    version = rules_version(rules)  # of the very rules that the tasks apply
    kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("kind", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                spans = [[dict(zip(("start", "stop", "kind"), s)) for s in find_secrets(t or "", rules)] for t in part.column("text").to_pylist()]
                yield pa.record_batch([part.column("blob"), pa.array([version] * len(spans)), pa.array(spans, kind)], ["blob", "rules", "spans"])

    return run


def scan_versions(versions: DataFrame, ledger: str) -> DataFrame:
    """``doc_id, spans`` for each row of ``versions`` (``doc_id`` names a path's version, ``text`` its content).

    ``ledger`` is a folder of findings by content and rule version; it is created if missing and gets a row
    for all content that it lacks, clean content included. NULL texts are empty; repeated rows come back as often as they came.
    """
    spark, version = versions.sparkSession, rules_version(RULES)
    text = F.coalesce("text", F.lit(""))
    addressed = versions.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.sha2(text, 256).alias("blob"), text.alias("text"))
    spark.createDataFrame([], _FINDINGS).write.mode("append").parquet(ledger)  # so that a new ledger can be read
    known = spark.read.schema(_FINDINGS).parquet(ledger).where(F.col("rules") == version)
    # Only the content's address is shuffled for texts without a hint.
    new = addressed.join(known.select("blob"), "blob", "left_anti").select("blob", F.when(F.col("text").rlike(HINT), F.col("text")).alias("text"))
    new.groupBy("blob").agg(F.first("text").alias("text")).mapInArrow(_scan(RULES), _FINDINGS).write.mode("append").parquet(ledger)
    findings = spark.read.schema(_FINDINGS).parquet(ledger).where((F.col("rules") == version) & (F.size("spans") > 0))
    return addressed.select("doc_id", "blob").join(findings.select("blob", "spans").dropDuplicates(["blob"]), "blob", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(findings.schema["spans"].dataType)).alias("spans"))


def report_secrets(versions: DataFrame, ledger: str | None = None) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans`` per version; ``spans`` lists
    ``kind:start:end`` of every finding, and the digest covers those of the three base kinds."""
    scanned = scan_versions(versions, ledger or scratch_folder(versions.sparkSession, "secret-ledger"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    base = listed(F.filter("spans", lambda s: s["kind"].isin(*BASE)))
    return scanned.select("doc_id", *map(count, BASE), F.sha2(base, 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
