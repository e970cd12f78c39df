"""Landing, bronze and silver as DataFrames.

``silver_tables`` gives the silver state that one pipeline run from empty
layers produces, as a lazy plan: landing -> audit columns -> conform ->
newest row per key. Gold queries can run on it directly, or on silver tables
the medallion run has written (``Silver`` over ``spark.read``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from lakefolio.operators.conform import add_audit_columns, conform, finish_silver
from lakefolio.operators.dedup import dedup_latest
from lakefolio.operators.gold import Silver
from lakefolio.schemas import TABLE_SPECS
from lakefolio.sources.feed import daily_trades, monthly_master
from lakefolio.sources.landing import read_landing

SNAPSHOT_TABLES = ("customer_master", "customer_cash_portfolio", "customer_etf_portfolio")
LANDING_TABLES = (*SNAPSHOT_TABLES, "etf_master", "etf_trades")


def feed_responses(spark: SparkSession, raw_root: str, fmt: str = "parquet") -> DataFrame:
    return read_landing(spark, raw_root, "etf_feed_responses", fmt)


def landing_tables(spark: SparkSession, raw_root: str, now: _dt.datetime | None = None,
                   fmt: str = "parquet") -> dict[str, DataFrame]:
    """The five landing tables: snapshots as stored, trades and master from the feed."""
    out = {name: read_landing(spark, raw_root, name, fmt) for name in SNAPSHOT_TABLES}
    responses = feed_responses(spark, raw_root, fmt)
    out["etf_trades"] = daily_trades(responses, now=now)
    out["etf_master"] = monthly_master(responses, now=now)
    return out


def bronze_tables(landing: dict[str, DataFrame], now: _dt.datetime | None = None,
                  source_value: str = "landing") -> dict[str, DataFrame]:
    return {name: add_audit_columns(df, source_value, now) for name, df in landing.items()}


def silver_table(bronze: DataFrame, name: str, strict: bool = False) -> DataFrame:
    """Conform one bronze table and keep the newest row per key; a customer's or fund's rows share a partition."""
    spec = TABLE_SPECS[name]
    typed = conform(bronze, spec, strict=strict)
    return finish_silver(dedup_latest(typed, spec.keys, spec.order_col, deal_by=spec.keys[:1]), spec)


def silver_from_bronze(bronze: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: silver_table(df, name) for name, df in bronze.items()}


def as_silver(tables: dict[str, DataFrame]) -> Silver:
    return Silver(customers=tables["customer_master"], cash=tables["customer_cash_portfolio"],
                  holdings=tables["customer_etf_portfolio"], etf_master=tables["etf_master"],
                  trades=tables["etf_trades"])


def silver_tables(spark: SparkSession, raw_root: str, now: _dt.datetime | None = None,
                  fmt: str = "parquet") -> Silver:
    """Silver after one run from empty layers, as a lazy plan over the raw inputs."""
    landing = landing_tables(spark, raw_root, now, fmt)
    return as_silver(silver_from_bronze(bronze_tables(landing, now)))
