"""Corrections that an insert-only merge left out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakefolio.functions.dates import utc_day
from lakefolio.operators.conform import conform
from lakefolio.operators.dedup import dedup_latest
from lakefolio.schemas import TABLE_SPECS

#: Columns whose values are reviewed, for each table of daily snapshots.
VALUE_COLUMNS = {
    "customer_master": ("birth_year", "risk_profile_level", "risk_profile_name", "join_date", "customer_grade"),
    "customer_cash_portfolio": ("cash_amt",),
    "customer_etf_portfolio": ("qty",),
}


def _text(table: str, name: str) -> Column:
    """A silver value as text; whole amounts without a decimal point."""
    value = F.col(name)
    return (value.cast("decimal(38,0)") if TABLE_SPECS[table].casts.get(name) == "double" else value).cast("string")


def ignored_corrections(landing: DataFrame, table: str) -> DataFrame:
    """Values that runs on later days brought for a key that silver already had, beside those that it kept.

    A run merges the rows loaded on its day, the newest for each key, and inserts only new keys. So the
    newest row of a key's first day is in silver, and that of each later day is not. Windows hold one row
    for each day on which a key was loaded.
    """
    spec, values = TABLE_SPECS[table], VALUE_COLUMNS[table]
    daily = dedup_latest(conform(landing, spec).withColumn("load_day", utc_day("load_ts")), [*spec.keys, "load_day"], deal_by=spec.keys[:1])
    kept = Window.partitionBy(*spec.keys).orderBy("load_day")
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.first(_text(table, c)).over(kept).alias("silver_value"),
                               _text(table, c).alias("ignored_value")) for c in values])
    code = F.col("etf_code") if "etf_code" in spec.keys else F.lit(None).cast("string")
    each = daily.select(F.lit(table).alias("table_name"), "customer_id", "bas_dd", code.alias("etf_code"), "load_day", pairs.alias("pairs"))
    return each.withColumn("v", F.explode("pairs")).select("table_name", "customer_id", "bas_dd", "etf_code", "load_day", "v.*").where(
        ~F.col("silver_value").eqNullSafe(F.col("ignored_value")))
