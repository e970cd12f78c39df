"""Bronze stamping and silver typing.

One generic ``conform`` driven by the table specs in ``lakefolio.schemas``
replaces a hand-written caster per table. It is a single projection plus a
NULL-key filter, so it stays inside one codegen stage next to the scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakefolio.functions.dates import ts_literal
from lakefolio.functions.numbers import safe_double
from lakefolio.schemas import AUDIT_COLUMNS, TABLE_SPECS, TableSpec


def add_audit_columns(df: DataFrame, source_value: str = "landing",
                      now: _dt.datetime | None = None) -> DataFrame:
    """Add ``_ingestion_ts`` (one value for the whole run) and ``_bronze_source``."""
    ts = F.current_timestamp() if now is None else ts_literal(now)
    return df.withColumns({"_ingestion_ts": ts, "_bronze_source": F.lit(source_value)})


def _typed(name: str, kind: str, strict: bool) -> Column:
    if kind == "number":
        return safe_double(name, strict=strict).alias(name)
    if kind == "date_text":
        return F.date_format(F.col(name), "yyyy-MM-dd").alias(name)
    return F.col(name).cast(kind).alias(name)


def conform(df: DataFrame, spec: TableSpec | str, strict: bool = False) -> DataFrame:
    """Type a landing or bronze table into its silver layout.

    Rows with a NULL key part are dropped; empty strings are kept and nothing
    is trimmed. Audit columns, when present, stay last. Columns outside the
    silver layout (``load_ts``/``source_sys`` of trades) are kept at the end
    until ``finish_silver`` drops them, so deduplication can still order by them.
    """
    spec = TABLE_SPECS[spec] if isinstance(spec, str) else spec
    renamed = {v: k for k, v in spec.renames.items()}
    cols: list[Column] = []
    for out in spec.silver_order:
        src = renamed.get(out, out)
        kind = spec.casts.get(src)
        c = _typed(src, kind, strict) if kind else F.col(src)
        cols.append(c.alias(out))
    extra = [c for c in (spec.order_col, "source_sys")
             if c in df.columns and c not in spec.silver_order]
    audit = [c for c in AUDIT_COLUMNS if c in df.columns]
    key_ok = None
    for k in spec.keys:
        cond = F.col(k).isNotNull()
        key_ok = cond if key_ok is None else key_ok & cond
    return df.where(key_ok).select(*cols, *[F.col(c) for c in extra], *[F.col(c) for c in audit])


def finish_silver(df: DataFrame, spec: TableSpec | str) -> DataFrame:
    """Project to the silver layout: silver columns, then the audit columns."""
    spec = TABLE_SPECS[spec] if isinstance(spec, str) else spec
    audit = [c for c in AUDIT_COLUMNS if c in df.columns]
    return df.select(*spec.silver_order, *audit)
