"""Scanning texts for secrets through a ledger, so that no content is scanned twice.

Every version of every text is addressed by the SHA-256 of its content (a blob). The ledger
records each pair of blob and rule version that was scanned, with its findings. A scan reads
only the blobs that some rule version has not seen, appends to the ledger, and joins the
findings back to every version that holds the blob. New versions, copies and a changed rule
so cost only what is really new.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.session import path_exists, run_folder
from riffle.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count when its ``group`` has ``least`` characters or more.
    Raise ``version`` with every change, so that known texts are scanned again."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 12),
    Rule("access", 1, "AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", 1, "[0-9a-f]+", 0, 16),
)
LEDGER_SCHEMA = "blob binary, kind string, version int, spans array<struct<start: int, end: int>>"
_SEEN = "array<struct<kind: string, version: int>>"


def find_secrets(text: str, rule: Rule) -> list[tuple[int, int]]:
    """Spans (start, end) in code points of the rule's matches, leftmost first, none
    overlapping; matches that are too short are dropped after matching."""
    pattern = re.compile(rule.pattern, re.ASCII)
    return [m.span() for m in pattern.finditer(text) if m.end(rule.group) - m.start(rule.group) >= rule.least]


def _scan(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Ledger rows for blobs (blob, text, seen), one for each rule that is not in ``seen``."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for blob, text, seen in zip(*(batch.column(c) for c in ("blob", "text", "seen"))):
                known = {(s["kind"], s["version"]) for s in seen.as_py() or ()}
                content = text.as_py()
                for rule in rules:
                    if (rule.kind, rule.version) not in known:
                        spans = [{"start": a, "end": b} for a, b in find_secrets(content, rule)]
                        out.append((blob.as_py(), rule.kind, rule.version, spans))
            if out:
                blob, name, version, spans = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(blob, pa.binary()), pa.array(name), pa.array(version, pa.int32()), pa.array(spans, kind)],
                    names=["blob", "kind", "version", "spans"],
                )

    return blobs.mapInArrow(scan, LEDGER_SCHEMA)


def scan_versions(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``versions`` without ``text``, with ``findings``: array of (start, rank, end, kind).

    ``versions`` has a ``text`` and any other columns that say which path and version it is.
    Findings are sorted by start and then by the rule's place in ``rules`` (``rank``); a text
    without secrets has an empty array, and a null text counts as empty. Every row of
    ``versions`` comes back once, repeated rows too. ``ledger`` is a folder that the scan
    creates or appends to. If a run is lost before its append, its blobs are scanned again;
    a pair that two runs scanned counts once.
    """
    spark = versions.sparkSession
    others = [c for c in versions.columns if c != "text"]
    rows = versions.select(
        F.struct(*others).alias("_version"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("blob", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))
    content = rows.select("blob", "text")
    if path_exists(spark, ledger):
        wanted = F.struct(F.col("kind"), F.col("version")).isin(
            *[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules]
        )
        past = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(wanted)
        seen = past.groupBy("blob").agg(F.collect_set(F.struct("kind", "version")).alias("seen"))
        content = content.join(seen, "blob", "left").where(F.coalesce(F.size("seen"), F.lit(0)) < len(rules))
    else:
        content = content.withColumn("seen", F.lit(None).cast(_SEEN))
    _scan(content.dropDuplicates(["blob"]), rules).write.mode("append").parquet(ledger)

    rank = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(f"{r.kind}:{r.version}"), F.lit(i))])
    found = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.size("spans") > 0).withColumn(
        "rank", rank[F.concat_ws(":", "kind", "version")]
    ).where("rank IS NOT NULL")
    spans = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), F.col("rank"), s["end"].alias("end"),
                                                    F.col("kind")))
    by_blob = found.groupBy("blob").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(spans)))).alias("findings")
    )
    none = F.array().cast("array<struct<start: int, rank: int, end: int, kind: string>>")
    return rows.select("_version", "blob").join(by_blob, "blob", "left").select(
        *[F.col(f"_version.{c}").alias(c) for c in others], F.coalesce("findings", none).alias("findings")
    )


def secrets_in_documents(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Per document of ``data_dir`` the number of secrets of each kind, all spans as
    ``kind:start:end`` and their SHA-256. Without a ``ledger`` from earlier scans, a new one
    is begun in a run folder."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = scan_versions(documents, ledger or f"{run_folder(spark, 'secret_scan')}/ledger")
    count = [
        (F.size("findings") - F.size(F.array_remove("findings.kind", r.kind))).cast("long").alias(f"n_{r.kind}")
        for r in RULES
    ]
    spans = F.array_join(F.transform("findings", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *count, spans.alias("spans")).select(
        "doc_id", *[f"n_{r.kind}" for r in RULES], F.sha2("spans", 256).alias("base_sha256"), "spans"
    )
