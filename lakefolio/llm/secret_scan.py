"""Secrets in every version of every file, each distinct content scanned once per rule set.

Contents are addressed by their SHA-256. A ledger table holds, for each digest and version of
the rules, what a scan found (also when it found nothing). A run scans only contents whose
digest and rule version the ledger lacks, appends them, and joins the ledger back to all rows
that carry the content. A changed pattern changes the rule version, which makes all contents
due again. The ledger grows by one small row per distinct content.

A null text counts as empty. Repeated rows and copies get equal results, an empty table leaves
the ledger as it is. Columns of the input that have the name of a result column are replaced.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakefolio.llm import spans as sp

KINDS = ("assign", "access", "hex", "private_key")

#: The value is group 1. A match always has a colon or an equals sign.
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
PRIVATE_KEY = re.compile(r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----")
MARK = re.compile(r"[:=]")
SHORTEST_VALUE, SHORTEST_ACCESS = 12, 18

RULE_VERSION = hashlib.sha256("\n".join(
    [ASSIGN.pattern, ACCESS.pattern, HEX.pattern, PRIVATE_KEY.pattern, f"{SHORTEST_VALUE} {SHORTEST_ACCESS}"]
).encode()).hexdigest()[:16]

LEDGER_SCHEMA = T.StructType([
    T.StructField("digest", T.BinaryType()), T.StructField("rule_version", T.StringType()), T.StructField("spans", sp.SPANS)])


def find_secrets(text: str) -> list[sp.Span]:
    """Assigned credentials, access key ids, long hexadecimal strings and private-key headers."""
    found = [("hex", *m.span(), False) for m in HEX.finditer(text)]
    if MARK.search(text):
        found += [("assign", *m.span(), False) for m in ASSIGN.finditer(text) if len(m[1]) >= SHORTEST_VALUE]
    if "AKIA" in text:
        found += [("access", *m.span(), False) for m in ACCESS.finditer(text) if len(m[0]) >= SHORTEST_ACCESS]
    if "-----BEGIN" in text:
        found += [("private_key", *m.span(), True) for m in PRIVATE_KEY.finditer(text)]
    return sp.ordered(found, KINDS)


secret_spans = sp.detector(find_secrets)


def read_ledger(spark, ledger: str) -> DataFrame:
    """The ledger table; empty before its first run."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def scan_new_contents(versions: DataFrame, ledger: str, text: str = "text") -> None:
    """Scan each distinct content that the ledger lacks under the current rules, and append the results."""
    spark = versions.sparkSession
    seen = read_ledger(spark, ledger).where(F.col("rule_version") == RULE_VERSION).select("digest")
    content = F.coalesce(F.col(text), F.lit(""))
    due = (versions.select(F.unhex(F.sha2(content, 256)).alias("digest"), content.alias("content"))
           .join(seen, "digest", "left_anti").dropDuplicates(["digest"]))
    (due.select("digest", F.lit(RULE_VERSION).alias("rule_version"), secret_spans("content").alias("spans"))
     .write.mode("append").parquet(ledger))


def scan_versions(versions: DataFrame, ledger: str, text: str = "text") -> DataFrame:
    """Bring the ledger up to date, then add ``secret_spans`` to every row of ``versions``."""
    scan_new_contents(versions, ledger, text)
    findings = (read_ledger(versions.sparkSession, ledger)
                .where((F.col("rule_version") == RULE_VERSION) & (F.size("spans") > 0))
                .dropDuplicates(["digest"]).select(F.col("digest").alias("__digest"), F.col("spans").alias("__spans")))
    carried = [F.col(f"`{c}`") for c in versions.columns if c.lower() != "secret_spans"]
    digest = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    return (versions.withColumn("__key", digest).join(findings, F.col("__key") == F.col("__digest"), "left")
            .select(*carried, F.coalesce("__spans", F.array().cast(sp.SPANS)).alias("secret_spans")))
