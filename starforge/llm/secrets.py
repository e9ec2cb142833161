"""Secrets in texts, found once per distinct text and rule version.

Every version of a text is known by its SHA-256.  A ledger keeps the findings of
each (text, rule version) pair that was ever scanned; a run scans only pairs the
ledger lacks, appends them as one committed batch, and joins findings back to
every row that carries the text: every path and every version of it.
"""

from __future__ import annotations

import hashlib
import re
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame

from starforge.llm.words import add_columns
from starforge.session import scratch_dir
from starforge.sources.storage import read_batches, write_once

RULES_VERSION = "1"
# Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_ASSIGNED = 6

SPANS = "array<struct<start: int, kind: int, end: int, secret: string>>"


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every secret, in order; ends are exclusive, positions are code points."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end() - m.start(1) >= LEAST_ASSIGNED]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _digest(text: str, start: int, kind: int, end: int) -> str:
    """SHA-256 of a secret itself; for an assignment that is its value, however it is written."""
    value = ASSIGN.fullmatch(text, start, end).group(1) if kind == 0 else text[start:end]
    return hashlib.sha256(value.encode()).hexdigest()


def _scan(column: pa.Array) -> list[pa.Array]:
    found = []
    for value in column:
        text = value.as_py() or ""
        found.append([{"start": start, "kind": kind, "end": end, "secret": _digest(text, start, kind, end)}
                      for start, kind, end in find_secrets(text)])
    return [pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()),
                                                ("secret", pa.string())])))]


def scan_secrets(docs: DataFrame, ledger: str | None = None, text: str = "text",
                 rules: str = RULES_VERSION) -> DataFrame:
    """``docs`` with ``blob`` (the text's SHA-256) and ``secrets`` for every row.

    Secrets are spans in order, each with the SHA-256 of what it holds, so that one
    secret can be followed through many texts without being shown.

    ``ledger`` is a folder that all executors share; findings stay there for
    later runs, and a run that repeats one changes nothing.  Without it the run
    keeps a ledger of its own below the checkpoint folder.  A null text counts
    as empty.  Columns named ``blob`` or ``secrets`` are replaced.
    """
    spark = docs.sparkSession
    ledger = ledger or scratch_dir(spark, "secrets-ledger")
    kept = docs.select(*[f"`{c}`" for c in docs.columns if c.lower() not in ("blob", "secrets")])
    named = kept.selectExpr("*", f"sha2(coalesce(`{text}`, ''), 256) AS blob")
    blobs = spark.sql(f"SELECT blob, first(`{text}`) AS text FROM {{n}} GROUP BY blob", n=named.select("blob", text))
    known = read_batches(spark, ledger)
    if known is not None:
        seen = known.where(known.rules == rules).select("blob")
        blobs = blobs.join(seen, "blob", "left_anti")
    found = add_columns(blobs, "text", f"secrets {SPANS}", _scan, keep=["blob"])
    write_once(found.selectExpr("blob", f"'{rules}' AS rules", "secrets"),
               f"{ledger.rstrip('/')}/batch={uuid.uuid4().hex}")
    findings = read_batches(spark, ledger)
    # Two runs at the same time may both have scanned a text.
    findings = findings.where(findings.rules == rules).where("size(secrets) > 0").dropDuplicates(["blob"])
    return spark.sql(
        f"""SELECT n.*, coalesce(f.secrets, CAST(array() AS {SPANS})) AS secrets
            FROM {{n}} n LEFT JOIN {{f}} f ON n.blob = f.blob""", n=named, f=findings)


def secret_history(versions: DataFrame, ledger: str | None = None, path: str = "path", version: str = "version",
                   text: str = "text", rules: str = RULES_VERSION) -> DataFrame:
    """Where each secret was and still is: one row per path, kind and secret.

    ``versions`` holds the text of each version of each path; versions of a path
    are ordered by ``version``, and a removed file is a version with a null text.
    Returns ``path``, ``kind``, ``secret`` (its SHA-256), ``first_version`` and
    ``last_version`` that hold it, ``n_versions`` (different ones), and ``present``:
    whether the path's newest version still holds it.  A null path counts as a
    path of its own; rows with a null version are left out.
    """
    rows = versions.selectExpr(f"`{path}` AS path", f"`{version}` AS version", f"`{text}` AS text").where("version IS NOT NULL")
    names = ", ".join(f"'{k}'" for k in KINDS)
    return versions.sparkSession.sql(
        f"""WITH found AS (SELECT path, version, explode(secrets) AS s FROM {{scanned}}),
                 newest AS (SELECT path, max(version) AS version FROM {{rows}} GROUP BY path),
                 held AS (SELECT path, s.kind AS kind, s.secret AS secret, min(version) AS first_version,
                            max(version) AS last_version, count(DISTINCT version) AS n_versions
                          FROM found GROUP BY 1, 2, 3)
            SELECT h.path, array({names})[h.kind] AS kind, h.secret, h.first_version, h.last_version, h.n_versions,
              h.last_version = n.version AS present
            FROM held h JOIN newest n ON h.path <=> n.path""", scanned=scan_secrets(rows, ledger, rules=rules), rows=rows)
