"""Portfolio jobs against independent DuckDB statements of the same rules."""

import pytest

from lakefolio.jobs import portfolio as jobs
from lakefolio.jobs import portfolio_sql as sql
from tests.conftest import duck, rows_equal

CASES = [
    ("customer_portfolio_daily", sql.CUSTOMER_PORTFOLIO_DAILY_SQL),
    ("asset_allocation_daily", sql.ASSET_ALLOCATION_DAILY_SQL),
    ("asset_allocation_cash_once", sql.ASSET_ALLOCATION_CASH_ONCE_SQL),
    ("etf_market_daily", sql.ETF_MARKET_DAILY_SQL),
    ("etf_holder_counts", sql.ETF_HOLDER_COUNTS_SQL),
    ("top_held_etfs", sql.TOP_HELD_ETFS_SQL),
    ("portfolio_summary", sql.PORTFOLIO_SUMMARY_SQL),
    ("asset_distribution", sql.ASSET_DISTRIBUTION_SQL),
    ("investment_by_risk", sql.INVESTMENT_BY_RISK_SQL),
    ("etf_holding_weights", sql.ETF_HOLDING_WEIGHTS_SQL),
    ("popular_etfs_for_segment", sql.POPULAR_ETFS_FOR_SEGMENT_SQL),
    ("investment_by_age_and_assets", sql.INVESTMENT_BY_AGE_AND_ASSETS_SQL),
    ("etf_trades_asof_prices", sql.ETF_TRADES_ASOF_PRICES_SQL),
    ("etf_risk_profile", sql.ETF_RISK_PROFILE_SQL),
    ("portfolio_value_change", sql.PORTFOLIO_VALUE_CHANGE_SQL),
    ("etf_net_flows", sql.ETF_NET_FLOWS_SQL),
    ("etf_recommendations", sql.ETF_RECOMMENDATIONS_SQL),
    ("portfolio_suitability", sql.PORTFOLIO_SUITABILITY_SQL),
    ("etf_steadier_alternatives", sql.ETF_STEADIER_ALTERNATIVES_SQL),
]

SNAPSHOT_CASES = [
    ("customer_profile_defaults", sql.CUSTOMER_PROFILE_DEFAULTS_SQL),
    ("holding_shortfall", sql.HOLDING_SHORTFALL_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, query):
    root = request.getfixturevalue(folder)
    got = getattr(jobs, name)(spark, root).collect()
    want = duck(root, query)
    rows_equal(got, want)


@pytest.mark.parametrize("name,query", SNAPSHOT_CASES, ids=[c[0] for c in SNAPSHOT_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_snapshot_steps_match_reference_sql(spark, request, folder, name, query):
    from lakefolio.jobs import snapshots
    root = request.getfixturevalue(folder)
    rows_equal(getattr(snapshots, name)(spark, root).collect(), duck(root, query))
