"""Steps over a customer's dates work on rows that are dealt by customer once."""

import datetime as dt

import pytest

from lakefolio.operators import gold, prices
from lakefolio.operators.corrections import ignored_corrections
from lakefolio.plans import medallion
from lakefolio.plans.layers import silver_table
from lakefolio.schemas import CUSTOMER_CASH, CUSTOMER_HOLDINGS, CUSTOMER_MASTER

MORNING = dt.datetime(2026, 1, 5, 9)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def landing(spark):
    held = [("c1", "2026-01-01", "A", 5), ("c1", "2026-01-01", "B", None), ("c1", "2026-01-03", "A", 7), ("c1", "2026-01-03", "C", 1),
            ("c2", "2026-01-02", "A", 4), ("c2", "2026-01-03", "B", 4), ("c3", "2026-01-01", "A", 9)]
    return spark.createDataFrame([(c, d, MORNING, "t", e, q) for c, d, e, q in held], CUSTOMER_HOLDINGS)


@pytest.fixture(scope="module")
def closes(spark):
    rows = [(d, e, p) for d in ("2026-01-01", "2026-01-02", "2026-01-03") for e, p in (("A", 10.0), ("B", 20.0))]
    return spark.createDataFrame(rows, "bas_dd string, isu_cd string, tdd_clsprc double")


def test_net_flows_shuffle_holdings_once(landing, closes):
    flows = prices.net_flows(silver_table(landing, "customer_etf_portfolio"), closes)
    assert plan(flows).count("hashpartitioning(customer_id") == 1
    assert {tuple(r) for r in flows.collect()} == {
        ("2026-01-03", "A", 1, 1, 2.0, 4.0, -20.0), ("2026-01-03", "C", 1, 0, 1.0, 0.0, None), ("2026-01-03", "B", 1, 0, 4.0, 0.0, 80.0)}


def test_value_change_finds_the_next_snapshot_without_a_shuffle(landing, closes):
    change = prices.portfolio_value_change(silver_table(landing, "customer_etf_portfolio"), closes)
    assert plan(change).count("hashpartitioning(customer_id") <= 3  # holdings, sums per snapshot, their order per customer
    assert {tuple(r) for r in change.collect()} == {
        ("c1", "2026-01-03", "2026-01-01", 50.0, 70.0, 0.0, 20.0), ("c2", "2026-01-03", "2026-01-02", 40.0, 80.0, 0.0, 40.0)}


def test_late_corrections_shuffle_once(landing):
    assert plan(ignored_corrections(landing, "customer_etf_portfolio")).count("hashpartitioning(") == 1


def test_asof_reads_each_customer_table_once(spark, landing, closes):
    masters = spark.createDataFrame([("2026-01-02", "c1", 1990, 1, "low", None, "A", MORNING, "t"),
                                     ("2026-01-01", "c3", 1990, None, None, None, None, MORNING, "t")], CUSTOMER_MASTER)
    cash = spark.createDataFrame([("c1", "2026-01-04", MORNING, "t", 3), ("c2", "2026-01-04", MORNING, "t", 3)], CUSTOMER_CASH)
    names = closes.selectExpr("bas_dd", "isu_cd", "isu_cd AS isu_nm", "'x' AS idx_ind_nm").where("bas_dd = '2026-01-01'")
    silver = gold.Silver(*[silver_table(df, name) for df, name in (
        (masters, "customer_master"), (cash, "customer_cash_portfolio"), (landing, "customer_etf_portfolio"))], names, closes)
    valued = gold.customer_portfolio_asof(silver)
    # the fourth is for the dates on which each fund is held, the fifth joins the dates of a customer
    assert plan(valued).count("hashpartitioning(customer_id") <= 5
    got = {(r.customer_id, r.bas_dd, r.etf_code, r.etf_name, r.risk_profile_name, r.est_total_asset) for r in valued.collect()}
    assert got == {("c1", "2026-01-02", None, None, "low", 0.0), ("c1", "2026-01-03", "A", "A", "low", 70.0),
                   ("c1", "2026-01-03", "C", None, "low", 0.0), ("c1", "2026-01-04", None, None, "low", 3.0),
                   ("c3", "2026-01-01", "A", "A", None, 90.0)}


def test_stored_positions_are_not_valued_again(spark, landing):
    stored = spark.createDataFrame([], ", ".join(f"{c} string" for c in gold.PORTFOLIO_COLUMNS))
    silver = gold.Silver(None, None, None, None, landing.selectExpr(*[f"'' AS {c}" for c in (
        "bas_dd", "isu_cd", "isu_nm", "idx_ind_nm", "tdd_clsprc", "nav", "fluc_rt", "acc_trdvol", "acc_trdval", "mktcap")]))
    assert "Join" not in plan(medallion.gold_results(silver, stored)["vw_customer_asset_allocation_daily"])
