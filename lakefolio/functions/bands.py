"""Labelling by ordered bounds and the fixed customer lookups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Asset bands by total assets in KRW: strict upper bounds, in ascending order.
ASSET_BANDS = [(10_000_000, "under_10m"), (100_000_000, "10m_100m"),
               (1_000_000_000, "100m_1b")]
ASSET_BAND_TOP = "1b_plus"

# Risk profile level -> Korean profile name.
RISK_NAMES = {1: "공격투자형", 2: "적극투자형", 3: "위험중립형", 4: "안정추구형", 5: "안정형"}

DEFAULT_GRADE = "일반"
DEFAULT_RISK_LEVEL = 3

# Limits by grade: (min_cash, max_cash, min_etf, max_etf, min_qty, max_qty).
GRADE_LIMITS = {
    "VVIP": (50_000_000, 800_000_000, 7, 10, 50, 300),
    "VIP": (20_000_000, 300_000_000, 5, 7, 30, 200),
    "GOLD": (5_000_000, 120_000_000, 3, 5, 10, 120),
    "일반": (100_000, 30_000_000, 1, 3, 1, 50),
}


def band(value: str | Column, bounds: list[tuple[float, str]], top: str) -> Column:
    """First label whose strict upper bound exceeds ``value``, else ``top``; NULL stays NULL."""
    v = F.col(value) if isinstance(value, str) else value
    expr = None
    for bound, label in bounds:
        expr = F.when(v < bound, label) if expr is None else expr.when(v < bound, label)
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(top))


def asset_band(value: str | Column) -> Column:
    return band(value, ASSET_BANDS, ASSET_BAND_TOP)


def risk_name(level: str | Column) -> Column:
    lv = F.col(level) if isinstance(level, str) else level
    expr = None
    for k, name in RISK_NAMES.items():
        expr = F.when(lv == k, name) if expr is None else expr.when(lv == k, name)
    return expr.otherwise(F.lit(None).cast("string"))
