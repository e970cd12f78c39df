"""Daily snapshot jobs: profile defaults, shortfall, roll-forward and top-up picks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefolio.functions.dates import ts_literal
from lakefolio.operators import snapshots as snap
from lakefolio.operators.conform import add_audit_columns as stamp
from lakefolio.operators.recommend import latest_master
from lakefolio.plans.layers import feed_responses, silver_tables
from lakefolio.schemas import CUSTOMER_CASH
from lakefolio.session import new_run_dir, run_clock
from lakefolio.sources.feed import monthly_master
from lakefolio.sources.landing import read_landing, read_snapshot, table_path
from lakefolio.sources.sinks import overwrite_table, replace_partitions


def customer_profile_defaults(spark: SparkSession, raw_root: str) -> DataFrame:
    """Silver customer master with defaulted grade and risk level and the grade's limits."""
    return snap.customer_profile_defaults(silver_tables(spark, raw_root).customers)


def holding_shortfall(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per customer and date, ETFs needed to reach the grade minimum (and when buying)."""
    silver = silver_tables(spark, raw_root)
    return snap.holding_shortfall(snap.customer_profile_defaults(silver.customers), silver.holdings)


def roll_forward_snapshot(spark: SparkSession, raw_root: str, run_date: str = "2026-02-02",
                          ratio: float = 0.1) -> DataFrame:
    """Yesterday's holdings carried to ``run_date`` with a change ratio, clamped to limits."""
    silver = silver_tables(spark, raw_root)
    return snap.roll_forward_snapshot(silver.holdings, snap.customer_profile_defaults(silver.customers),
                                      run_date, ratio)


def etf_universe(spark: SparkSession, raw_root: str, master_date: str = "2026-02-01") -> DataFrame:
    """The ETF universe of a master date, capped at 5,000 codes."""
    master = monthly_master(feed_responses(spark, raw_root))
    return snap.etf_universe(master, master_date)


def _candidates(spark: SparkSession, raw_root: str, run_date: str) -> DataFrame:
    silver = silver_tables(spark, raw_root)
    shortfall = snap.holding_shortfall(snap.customer_profile_defaults(silver.customers),
                                       silver.holdings)
    master = monthly_master(feed_responses(spark, raw_root))
    universe = snap.universe_as_of(master, run_date)
    return snap.candidate_sets(shortfall, silver.holdings, universe, run_date)


def unowned_candidates(spark: SparkSession, raw_root: str, run_date: str = "2026-02-01") -> DataFrame:
    """For needy customers of ``run_date``, every universe ETF they do not hold."""
    return snap.unowned_candidates(_candidates(spark, raw_root, run_date))


def sample_per_group(spark: SparkSession, raw_root: str, run_date: str = "2026-02-01",
                     seed: int = 42) -> DataFrame:
    """Seeded pick of new ETFs per needy customer, as many as the customer needs."""
    return snap.sample_per_group(_candidates(spark, raw_root, run_date), seed)


def top_up_holdings(spark: SparkSession, raw_root: str, run_date: str = "2026-02-02", seed: int = 42) -> DataFrame:
    """The holdings of ``run_date``: carried positions and new ones, also written to the holdings landing table."""
    silver, root = silver_tables(spark, raw_root), new_run_dir(spark, "top_up_holdings")
    profiles = snap.customer_profile_defaults(silver.customers)
    overwrite_table(snap.roll_forward_snapshot(silver.holdings, profiles, run_date), f"{root}/carried")
    overwrite_table(latest_master(silver.etf_master, run_date).select("isu_cd").distinct(), f"{root}/universe")
    overwrite_table(snap.top_up_holdings(spark.read.parquet(f"{root}/carried"), profiles, spark.read.parquet(f"{root}/universe"),
                                         run_date, seed), f"{root}/snapshot")
    snapshot = spark.read.parquet(f"{root}/snapshot")
    landing = snapshot.select("customer_id", "bas_dd", ts_literal(run_clock()).alias("load_ts"), F.lit("daily_step").alias("source_sys"),
                              "etf_code", F.col("qty").cast("int").alias("qty"))
    replace_partitions(landing, table_path(f"{root}/landing", "customer_etf_portfolio"), "bas_dd", [run_date])
    return snapshot


def previous_day_snapshot(spark: SparkSession, raw_root: str, run_date: str = "2026-02-02") -> DataFrame:
    """The cash snapshot of the day before ``run_date``."""
    return read_snapshot(spark, table_path(raw_root, "customer_cash_portfolio"), CUSTOMER_CASH, run_date)


def read_landing_holdings(spark: SparkSession, raw_root: str) -> DataFrame:
    """The holdings landing table read with its declared schema."""
    return read_landing(spark, raw_root, "customer_etf_portfolio")


def add_audit_columns(spark: SparkSession, raw_root: str, source_value: str = "landing") -> DataFrame:
    """Cash landing rows stamped with the run's ingestion time and source label."""
    return stamp(read_landing(spark, raw_root, "customer_cash_portfolio"), source_value, run_clock())

