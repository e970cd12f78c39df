"""Gold results over silver: position valuation, allocation, market view, holder counts.

Join plan: the customer master, cash and holdings all join on
``(customer_id, bas_dd)``, so one hash partitioning serves the whole chain.
The ETF master and trades are keyed by ``(isu_cd, bas_dd)`` and grow with the
ETF universe times the calendar, not with customers; adaptive execution
broadcasts them once their real size is known and falls back to a shuffle
join (with skew splitting for a hot fund) when they are too large.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PORTFOLIO_COLUMNS = [
    "bas_dd", "customer_id", "customer_grade", "risk_profile_level", "risk_profile_name",
    "cash_amt", "etf_code", "etf_name", "idx_ind_nm", "qty", "tdd_clsprc", "etf_eval_amt",
    "est_total_asset",
]


@dataclass
class Silver:
    """The five silver tables."""
    customers: DataFrame
    cash: DataFrame
    holdings: DataFrame
    etf_master: DataFrame
    trades: DataFrame


def _valued(df: DataFrame) -> DataFrame:
    eval_amt = F.col("qty") * F.col("tdd_clsprc")
    return (df.withColumn("etf_eval_amt", eval_amt)
              .withColumn("est_total_asset",
                          F.coalesce(F.col("cash_amt"), F.lit(0.0))
                          + F.coalesce(F.col("etf_eval_amt"), F.lit(0.0)))
              .select(*PORTFOLIO_COLUMNS))


def customer_portfolio_daily(silver: Silver) -> DataFrame:
    """Each customer's positions valued on each master date.

    One row per silver master row and holding of that customer and date (a
    customer without holdings keeps one row). Cash, the ETF name and the close
    come from the same date; cash repeats on every position row.
    """
    m = silver.customers.select("bas_dd", "customer_id", "customer_grade",
                                "risk_profile_level", "risk_profile_name")
    cash = silver.cash.select("customer_id", "bas_dd", "cash_amt")
    # Only master dates can match; the distinct master dates (one row per calendar
    # date, so bounded) prune holdings and cash before the big shuffles, and the
    # semi-join is pushed below the silver dedup aggregate.
    dates = F.broadcast(m.select("bas_dd").distinct())
    cash = cash.join(dates, "bas_dd", "left_semi")
    hold = (silver.holdings.select("customer_id", "bas_dd", "etf_code", "qty")
            .join(dates, "bas_dd", "left_semi"))
    names = silver.etf_master.select(F.col("isu_cd").alias("etf_code"), "bas_dd",
                                     F.col("isu_nm").alias("etf_name"), "idx_ind_nm")
    px = silver.trades.select(F.col("isu_cd").alias("etf_code"), "bas_dd", "tdd_clsprc")
    df = (m.join(cash, ["customer_id", "bas_dd"], "left")
           .join(hold, ["customer_id", "bas_dd"], "left")
           .join(names, ["etf_code", "bas_dd"], "left")
           .join(px, ["etf_code", "bas_dd"], "left"))
    return _valued(df)


def _latest_on_or_before(events: DataFrame, keys: list[str], value_cols: list[str],
                         present: str) -> DataFrame:
    """Carry ``value_cols`` forward in date order within ``keys``.

    ``events`` holds one row per (keys, bas_dd); rows with ``present`` true
    carry a value. The window runs at (key, date) grain, so a partition holds
    at most one row per calendar date however many positions a key has.
    """
    w = (Window.partitionBy(*keys).orderBy("bas_dd")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    packed = F.when(F.col(present), F.struct(*value_cols))
    carried = events.withColumn("_v", F.last(packed, ignorenulls=True).over(w))
    return carried.select(*keys, "bas_dd", F.col("_v").isNotNull().alias("_found"),
                          *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def customer_portfolio_asof(silver: Silver) -> DataFrame:
    """Positions valued on every snapshot date with the latest master and price.

    Rows: every (customer, date) with a master, cash or holding row, when the
    customer has a master row on or before that date. The as-of lookups are
    turned into equi-joins: the latest customer master is carried forward over
    the customer's (customer, date) pairs, and the latest name and non-NULL
    close over the (code, date) pairs that holdings use, which is bounded by
    the ETF universe times the calendar.
    """
    prof_cols = ["customer_grade", "risk_profile_level", "risk_profile_name"]
    m = silver.customers.select("customer_id", "bas_dd", *prof_cols)
    cash = silver.cash.select("customer_id", "bas_dd", "cash_amt")
    hold = silver.holdings.select("customer_id", "bas_dd", "etf_code", "qty")

    # One row per customer and date, with the positions as a list: the window below
    # and the tables it is made of are all dealt by customer.
    parts = [m.select("customer_id", "bas_dd", F.struct(*prof_cols).alias("profile")), cash,
             hold.groupBy("customer_id", "bas_dd").agg(
                 F.collect_list(F.struct("etf_code", "qty")).alias("positions"))]
    days = (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
            .groupBy("customer_id", "bas_dd")
            .agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("profile", "cash_amt", "positions")]))
    # A date belongs to the result once some master row precedes it.
    so_far = Window.partitionBy("customer_id").orderBy("bas_dd").rowsBetween(Window.unboundedPreceding, 0)
    known = (days.withColumn("profile", F.last("profile", ignorenulls=True).over(so_far))
             .where(F.col("profile").isNotNull())
             .select("customer_id", "bas_dd", "profile.*", "cash_amt", F.inline_outer("positions")))

    code_dates = hold.select("etf_code", "bas_dd").distinct()
    names = silver.etf_master.select(F.col("isu_cd").alias("etf_code"), "bas_dd",
                                     F.col("isu_nm").alias("etf_name"), "idx_ind_nm")
    px = (silver.trades.where(F.col("tdd_clsprc").isNotNull())
          .select(F.col("isu_cd").alias("etf_code"), "bas_dd", "tdd_clsprc"))
    name_events = (code_dates.unionByName(names.select("etf_code", "bas_dd")).distinct()
                   .join(names.withColumn("_n", F.lit(True)), ["etf_code", "bas_dd"], "left")
                   .withColumn("_n", F.coalesce("_n", F.lit(False))))
    name_asof = _latest_on_or_before(name_events, ["etf_code"], ["etf_name", "idx_ind_nm"],
                                     "_n").drop("_found")
    px_events = (code_dates.unionByName(px.select("etf_code", "bas_dd")).distinct()
                 .join(px.withColumn("_p", F.lit(True)), ["etf_code", "bas_dd"], "left")
                 .withColumn("_p", F.coalesce("_p", F.lit(False))))
    px_asof = _latest_on_or_before(px_events, ["etf_code"], ["tdd_clsprc"], "_p").drop("_found")

    df = (known.join(name_asof, ["etf_code", "bas_dd"], "left")
               .join(px_asof, ["etf_code", "bas_dd"], "left"))
    return _valued(df)


def asset_allocation_daily(portfolio: DataFrame, cash_once: bool = False) -> DataFrame:
    """Cash, ETF value and total assets per customer and date.

    By default cash is summed over position rows, so it counts once per
    position (the published gold view's definition). ``cash_once=True`` counts
    the customer's cash once.
    """
    keys = ["bas_dd", "customer_id", "customer_grade", "risk_profile_name"]
    zero = F.lit(0.0)
    if cash_once:
        agg = portfolio.groupBy(*keys).agg(
            F.coalesce(F.max("cash_amt"), zero).alias("cash_amt"),
            F.coalesce(F.sum(F.coalesce("etf_eval_amt", zero)), zero).alias("etf_eval_amt"))
        return agg.withColumn("total_asset", F.col("cash_amt") + F.col("etf_eval_amt"))
    return portfolio.groupBy(*keys).agg(
        F.sum(F.coalesce("cash_amt", zero)).alias("cash_amt"),
        F.sum(F.coalesce("etf_eval_amt", zero)).alias("etf_eval_amt"),
        F.sum(F.coalesce("est_total_asset", zero)).alias("total_asset"))


def etf_market_daily(trades: DataFrame) -> DataFrame:
    """The daily market view: one row per silver trade row, projected."""
    return trades.select("bas_dd", "isu_cd", "isu_nm", "idx_ind_nm", "tdd_clsprc", "nav",
                         "fluc_rt", "acc_trdvol", "acc_trdval", "mktcap")


def etf_holder_counts(portfolio: DataFrame) -> DataFrame:
    """Distinct holders of each named ETF per date (positions with ``qty > 0``).

    Silver holdings are unique per (customer, date, code) and every join after
    them is on a unique key, so each holder contributes exactly one row to its
    group: a plain count is the exact distinct count without a second
    aggregation pass over customer ids.
    """
    held = portfolio.where((F.col("qty") > 0) & F.col("etf_name").isNotNull())
    return (held.groupBy("bas_dd", "etf_code", "etf_name", "idx_ind_nm")
            .agg(F.count("customer_id").alias("holder_cnt")))


def top_held_etfs(holder_counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest holder counts over all dates; ties by date, then code."""
    return (holder_counts.orderBy(F.col("holder_cnt").desc(), F.col("bas_dd").asc(),
                                  F.col("etf_code").asc())
            .limit(k))
