"""Closing prices over the calendar: the latest known one, risk figures, and what moves a portfolio."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _iso(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM-dd")


def asof_prices(trades: DataFrame, start: str, end: str) -> DataFrame:
    """``bas_dd, isu_cd, tdd_clsprc, price_dd``: each code's latest close for every date of ``start..end``.

    A close holds until the day before the code's next one, so each price row becomes the days that it
    covers: the result is as large as the funds times the calendar, and no date is joined by range.
    """
    known = trades.where(F.col("tdd_clsprc").isNotNull() & (F.col("bas_dd") <= end)).select(
        "isu_cd", F.to_date("bas_dd").alias("day"), "tdd_clsprc")
    following = F.lead("day").over(Window.partitionBy("isu_cd").orderBy("day"))
    held = known.withColumn("last", F.coalesce(F.date_sub(following, 1), F.lit(end).cast("date")))
    first = F.greatest("day", F.lit(start).cast("date"))
    days = F.when(first <= F.col("last"), F.sequence(first, F.col("last")))
    return held.select("isu_cd", "tdd_clsprc", "day", F.explode(days).alias("on")).select(
        _iso(F.col("on")).alias("bas_dd"), "isu_cd", "tdd_clsprc", _iso(F.col("day")).alias("price_dd"))


def risk_profile(trades: DataFrame) -> DataFrame:
    """Total return, volatility of the returns from price to price, and largest loss from a peak, per code."""
    dates = Window.partitionBy("isu_cd").orderBy("bas_dd")
    close = F.col("tdd_clsprc")
    steps = trades.where(close > 0).select(
        "isu_cd", "bas_dd", "isu_nm", "idx_ind_nm", "tdd_clsprc", (close / F.lag(close).over(dates) - 1).alias("step"),
        (1 - close / F.max(close).over(dates)).alias("loss"))
    return steps.groupBy("isu_cd").agg(
        F.max_by("isu_nm", "bas_dd").alias("isu_nm"), F.max_by("idx_ind_nm", "bas_dd").alias("idx_ind_nm"),
        F.count("*").alias("price_cnt"), F.min("bas_dd").alias("first_dd"), F.max("bas_dd").alias("last_dd"),
        (F.max_by(close, "bas_dd") / F.min_by(close, "bas_dd") - 1).alias("total_return"),
        F.when(F.count("step") > 1, F.stddev_samp("step")).alias("volatility"), F.max("loss").alias("max_drawdown"))


def _snapshots(holdings: DataFrame) -> DataFrame:
    """``customer_id, bas_dd, positions``: one row per snapshot, so that windows over a customer's dates hold no more.

    Silver holdings are dealt by customer already; then neither this nor such a window shuffles them.
    """
    return holdings.groupBy("customer_id", "bas_dd").agg(F.collect_list(F.struct("etf_code", "qty")).alias("positions"))


def portfolio_value_change(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """How each customer's ETF value moved since their previous snapshot, split into market and trading.

    ``prices`` are those of :func:`asof_prices` for all dates of ``holdings``. Every position is valued on
    its own date and on the customer's next one; the sums per snapshot are then set beside those of the
    snapshot before. A position without a quantity or a price counts as nothing.
    """
    dates = Window.partitionBy("customer_id").orderBy("bas_dd")
    held = _snapshots(holdings).withColumn("next_dd", F.lead("bas_dd").over(dates)).select(
        "customer_id", "bas_dd", "next_dd", F.inline("positions"))
    now = prices.select(F.col("isu_cd").alias("etf_code"), "bas_dd", F.col("tdd_clsprc").alias("price"))
    later = prices.select(F.col("isu_cd").alias("etf_code"), F.col("bas_dd").alias("next_dd"), F.col("tdd_clsprc").alias("next_price"))
    valued = held.join(now, ["etf_code", "bas_dd"], "left").join(later, ["etf_code", "next_dd"], "left")
    totals = valued.groupBy("customer_id", "bas_dd").agg(
        F.coalesce(F.sum(F.col("qty") * F.col("price")), F.lit(0.0)).alias("end_value"),
        F.coalesce(F.sum(F.col("qty") * (F.col("next_price") - F.col("price"))), F.lit(0.0)).alias("moved"))
    both = totals.select("customer_id", "bas_dd", F.lag("bas_dd").over(dates).alias("prev_dd"),
                         F.lag("end_value").over(dates).alias("start_value"), "end_value", F.lag("moved").over(dates).alias("market_effect"))
    return both.where("prev_dd IS NOT NULL").withColumn("trade_effect", F.col("end_value") - F.col("start_value") - F.col("market_effect"))


def net_flows(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """What customers bought and sold of each ETF on each date, from one of their snapshots to the next.

    A position is set against the same code in the customer's previous snapshot, where its absence counts
    as none; a code without a quantity in either is left out there. ``prices`` as in
    :func:`portfolio_value_change`.
    """
    dates = Window.partitionBy("customer_id").orderBy("bas_dd")
    both = _snapshots(holdings).withColumn("before", F.lag("positions").over(dates)).where("before IS NOT NULL")

    def signed(positions: str, sign: int) -> Column:
        return F.transform(positions, lambda p: F.struct(p["etf_code"].alias("etf_code"), p["qty"].alias("qty"), F.lit(sign).alias("sign")))

    moves = both.select("customer_id", "bas_dd", F.inline(F.concat(signed("positions", 1), signed("before", -1))))
    change = moves.groupBy("customer_id", "bas_dd", "etf_code").agg(
        F.when(F.count("qty") == F.count("*"), F.sum(F.col("qty") * F.col("sign"))).alias("change"))
    bought, sold = F.when(F.col("change") > 0, F.col("change")), F.when(F.col("change") < 0, -F.col("change"))
    flows = change.where("change != 0").groupBy("bas_dd", "etf_code").agg(
        F.count(bought).alias("buyer_cnt"), F.count(sold).alias("seller_cnt"),
        F.coalesce(F.sum(bought), F.lit(0.0)).alias("bought_qty"), F.coalesce(F.sum(sold), F.lit(0.0)).alias("sold_qty"))
    priced = flows.join(prices.select("bas_dd", F.col("isu_cd").alias("etf_code"), "tdd_clsprc"), ["bas_dd", "etf_code"], "left")
    return priced.select("bas_dd", "etf_code", "buyer_cnt", "seller_cnt", "bought_qty", "sold_qty",
                         ((F.col("bought_qty") - F.col("sold_qty")) * F.col("tdd_clsprc")).alias("net_amt"))
