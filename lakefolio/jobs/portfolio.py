"""Portfolio jobs over silver: valuation, allocation, holder counts, market view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefolio.operators import analytics, gold, prices, suitability
from lakefolio.operators.corrections import VALUE_COLUMNS, ignored_corrections
from lakefolio.operators.recommend import recommend
from lakefolio.plans.layers import silver_tables
from lakefolio.session import shared_root
from lakefolio.sources.landing import read_landing


def customer_portfolio_daily(spark: SparkSession, raw_root: str) -> DataFrame:
    """Positions valued on each master date with same-date cash, names and closes."""
    return gold.customer_portfolio_daily(silver_tables(spark, raw_root))


def customer_portfolio_asof(spark: SparkSession, raw_root: str) -> DataFrame:
    """Positions valued on every snapshot date with the latest master and price."""
    return gold.customer_portfolio_asof(silver_tables(spark, raw_root))


def asset_allocation_daily(spark: SparkSession, raw_root: str) -> DataFrame:
    """Cash, ETF value and total per customer and date, cash counted per position row."""
    return gold.asset_allocation_daily(customer_portfolio_daily(spark, raw_root))


def asset_allocation_cash_once(spark: SparkSession, raw_root: str) -> DataFrame:
    """Cash (counted once), ETF value and total per customer and date."""
    return gold.asset_allocation_daily(customer_portfolio_daily(spark, raw_root), cash_once=True)


def etf_market_daily(spark: SparkSession, raw_root: str) -> DataFrame:
    """Daily market view per ETF from silver trades."""
    return gold.etf_market_daily(silver_tables(spark, raw_root).trades)


def etf_holder_counts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Distinct holders of each named ETF per date."""
    return gold.etf_holder_counts(customer_portfolio_daily(spark, raw_root))


def top_held_etfs(spark: SparkSession, raw_root: str) -> DataFrame:
    """The ten most widely held ETFs across all dates."""
    return gold.top_held_etfs(etf_holder_counts(spark, raw_root))


def _allocation_once(spark: SparkSession, raw_root: str) -> DataFrame:
    return asset_allocation_cash_once(spark, raw_root)


def portfolio_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per customer and date: profile, position count, largest position, weights."""
    return analytics.portfolio_summary(customer_portfolio_daily(spark, raw_root))


def asset_distribution(spark: SparkSession, raw_root: str) -> DataFrame:
    """Customers and assets per date and asset band."""
    return analytics.asset_distribution(_allocation_once(spark, raw_root))


def investment_by_risk(spark: SparkSession, raw_root: str) -> DataFrame:
    """Customers, cash, ETF value and ETF share per date and risk profile."""
    return analytics.investment_by_risk(_allocation_once(spark, raw_root))


def investment_by_age_and_assets(spark: SparkSession, raw_root: str) -> DataFrame:
    """ETF share and mean position count per date, age decade and asset band."""
    silver = silver_tables(spark, raw_root)
    summary = analytics.portfolio_summary(gold.customer_portfolio_daily(silver))
    return analytics.investment_by_age_and_assets(summary, silver.customers)


def etf_holding_weights(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each ETF's share of all valued positions per date."""
    return analytics.etf_holding_weights(customer_portfolio_daily(spark, raw_root))


def popular_etfs_for_segment(spark: SparkSession, raw_root: str) -> DataFrame:
    """The five most held ETFs per grade and risk-profile segment."""
    return analytics.popular_etfs_for_segment(customer_portfolio_daily(spark, raw_root))


def approx_etf_holder_counts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Estimated distinct holders per ETF and date, from mergeable sketches."""
    return analytics.approx_etf_holder_counts(customer_portfolio_daily(spark, raw_root))


def approx_asset_quantiles(spark: SparkSession, raw_root: str) -> DataFrame:
    """Approximate total-asset quartiles and 90th percentile per date and grade."""
    return analytics.approx_asset_quantiles(_allocation_once(spark, raw_root))


def etf_trades_asof_prices(spark: SparkSession, raw_root: str, start: str = "2026-01-01", end: str = "2026-02-28") -> DataFrame:
    """The latest known close of each ETF for every calendar date."""
    return prices.asof_prices(silver_tables(spark, raw_root).trades, start, end)


def etf_risk_profile(spark: SparkSession, raw_root: str) -> DataFrame:
    """Return, volatility and largest loss per ETF."""
    return prices.risk_profile(silver_tables(spark, raw_root).trades)


def _holdings_and_prices(spark: SparkSession, raw_root: str) -> tuple[DataFrame, DataFrame]:
    """Silver holdings, and as-of prices for all their dates."""
    silver = silver_tables(spark, raw_root)
    raw = read_landing(spark, raw_root, "customer_etf_portfolio")
    first, last = raw.agg(F.min("bas_dd"), F.max("bas_dd")).first()
    return silver.holdings, prices.asof_prices(silver.trades, first or "1970-01-01", last or "1970-01-01")


def portfolio_value_change(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each customer's change in ETF value between snapshots, split into market movement and trading."""
    return prices.portfolio_value_change(*_holdings_and_prices(spark, raw_root))


def etf_net_flows(spark: SparkSession, raw_root: str) -> DataFrame:
    """What customers bought and sold of each ETF per date."""
    return prices.net_flows(*_holdings_and_prices(spark, raw_root))


def etf_recommendations(spark: SparkSession, raw_root: str, run_date: str = "2026-02-28", k: int = 5) -> DataFrame:
    """Funds that others hold together with a customer's own."""
    silver = silver_tables(spark, raw_root)
    return recommend(silver.holdings, silver.etf_master, run_date, k)


def portfolio_suitability(spark: SparkSession, raw_root: str, start: str = "2026-01-01", run_date: str = "2026-02-28") -> DataFrame:
    """How the present holdings of each customer would have fared day by day, beside others of the same risk profile."""
    shared_root(spark)
    silver = silver_tables(spark, raw_root)
    return suitability.portfolio_suitability(silver.holdings, prices.asof_prices(silver.trades, start, run_date), silver.customers, run_date)


def etf_steadier_alternatives(spark: SparkSession, raw_root: str, k: int = 5, min_days: int = 20) -> DataFrame:
    """Less volatile funds that move most like each one."""
    shared_root(spark)
    silver = silver_tables(spark, raw_root)
    return suitability.steadier_alternatives(silver.trades, silver.etf_master, k, min_days)


def silver_change_audit(spark: SparkSession, raw_root: str) -> DataFrame:
    """Late corrections that daily insert-only merges ignored, for all three snapshot tables."""
    found = [ignored_corrections(read_landing(spark, raw_root, name), name) for name in VALUE_COLUMNS]
    return found[0].unionByName(found[1]).unionByName(found[2])
