"""Spans of a text as ``array<struct<kind, start, end, added>>``, in code points, end exclusive.

``added`` marks what a detector finds beyond its plain patterns. Detectors return spans in
order of start, then of kind as they list their kinds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()), T.StructField("added", T.BooleanType())]))
Span = tuple[str, int, int, bool]


def ordered(found: Iterable[Span], kinds: tuple[str, ...]) -> list[Span]:
    return sorted(found, key=lambda s: (s[1], kinds.index(s[0]), s[2]))


def detector(find: Callable[[str], list[Span]]) -> Callable[[Column], Column]:
    """A column function that applies ``find`` to whole texts; a null text counts as empty."""
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "added"), s)) for s in find(t or "")] for t in texts],
                         dtype=object)
    return spans


def count_kind(spans: Column, kind: str) -> Column:
    """How many spans of a kind the plain patterns found."""
    return F.size(F.filter(spans, lambda s: (s["kind"] == kind) & ~s["added"])).cast("long")


def listing(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def plain(spans: Column) -> Column:
    """The spans of the plain patterns alone."""
    return F.filter(spans, lambda s: ~s["added"])
