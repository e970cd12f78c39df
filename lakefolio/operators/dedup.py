"""Keep one row per key: the newest first, NULL last, ties to the greatest other columns.

Implemented as one ``max`` over a struct per key instead of a ``row_number``
window. Struct ordering compares fields left to right with NULL lowest, so
``max(struct(load_ts, c1, c2, ...))`` is exactly "newest load_ts, NULL last,
then the greatest remaining columns in column order". Rows are dealt by key
first: an aggregate over a struct with strings sorts its input, and before the
shuffle that would be all the rows that a task reads, while a partition of
keys stays small however large the files are. Dealing by a part of the key,
such as the customer, also spares the shuffles of later steps per customer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_latest(df: DataFrame, keys: Sequence[str], order_col: str | None = "load_ts",
                 tie_cols: Sequence[str] | None = None, deal_by: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: greatest ``order_col`` (NULL lowest), ties by ``tie_cols``.

    ``tie_cols`` defaults to every other column in column order. If
    ``order_col`` is absent, ``bas_dd`` (when not a key) leads the ordering.
    ``deal_by`` names the keys whose equal values share a partition, all by
    default. Column order of the result matches ``df``.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    if order_col is None or order_col not in df.columns:
        order_col = "bas_dd" if "bas_dd" in others else None
    lead = [order_col] if order_col else []
    ties = list(tie_cols) if tie_cols is not None else [c for c in others if c not in lead]
    rest = [c for c in others if c not in lead and c not in ties]
    ordering = [*lead, *ties, *rest]
    if not ordering:
        return df.dropDuplicates(keys)
    packed = F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(ordering)])
    best = df.repartition(*(deal_by or keys)).groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(k) if k in keys else F.col(f"_best._{ordering.index(k)}").alias(k)
                         for k in df.columns])
