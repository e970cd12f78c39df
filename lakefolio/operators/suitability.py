"""How risky a customer's funds are, and which steadier funds move like a given one."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakefolio.operators.ordering import group_medians

#: Funds that one task compares with as many others at once.
BLOCK = 500


def portfolio_suitability(holdings: DataFrame, prices: DataFrame, customers: DataFrame, run_date: str) -> DataFrame:
    """Daily returns that each customer's holdings of ``run_date`` would have had, summed up, beside the usual ones.

    ``prices`` has a row for every fund and calendar date up to ``run_date``. A day's return covers the holdings
    that have a price on it and on the day before. Customers with fewer than two returns are left out.
    ``profile_median`` is the median volatility of all customers of the same risk profile.
    """
    dates = Window.partitionBy("isu_cd").orderBy("bas_dd")
    price, before = F.col("tdd_clsprc"), F.col("before")
    steps = prices.select(F.col("isu_cd").alias("etf_code"), "bas_dd", "tdd_clsprc", F.lag("tdd_clsprc").over(dates).alias("before"))
    held = holdings.where((F.col("bas_dd") == run_date) & (F.col("qty") > 0)).select("customer_id", "etf_code", "qty")
    daily = held.join(steps, "etf_code").groupBy("customer_id", "bas_dd").agg(
        F.sum(F.col("qty") * price).alias("value"), F.sum(F.col("qty") * before).alias("base"),
        F.sum(F.col("qty") * (price - before)).alias("gain"))
    gained = F.when(F.col("base") != 0, F.col("gain") / F.col("base"))
    risks = (daily.withColumn("gained", gained).groupBy("customer_id").agg(
        F.max(F.when(F.col("bas_dd") == run_date, F.col("value"))).alias("etf_value"), F.count("gained").alias("days"),
        F.stddev_samp("gained").alias("volatility"),
        F.min(F.when(F.col("gained").isNotNull(), F.struct("gained", "bas_dd"))).alias("worst")).where("days >= 2"))
    levels = customers.where(F.col("bas_dd") <= run_date).groupBy("customer_id").agg(
        F.max_by("risk_profile_level", "bas_dd").alias("risk_profile_level"))
    found = risks.join(levels, "customer_id", "left").select(
        "customer_id", "risk_profile_level", "etf_value", "volatility", F.col("worst.gained").alias("worst_return"),
        F.col("worst.bas_dd").alias("worst_dd")).checkpoint()
    usual = group_medians(found, "risk_profile_level", "volatility", "profile_median").withColumnRenamed("risk_profile_level", "__level")
    return found.join(F.broadcast(usual), F.col("risk_profile_level").eqNullSafe(F.col("__level"))).drop("__level")


def daily_returns(trades: DataFrame) -> DataFrame:
    """``isu_cd, day, gained`` for every close above 0 that follows one of the day before."""
    dates = Window.partitionBy("isu_cd").orderBy("day")
    closes = trades.where("tdd_clsprc > 0").select("isu_cd", F.to_date("bas_dd").alias("day"), "tdd_clsprc")
    follows = F.lag("day").over(dates) == F.date_sub("day", 1)
    return closes.select("isu_cd", "day", F.when(follows, F.col("tdd_clsprc") / F.lag("tdd_clsprc").over(dates) - 1).alias("gained")).where(
        "gained IS NOT NULL")


def _matrix(funds: pd.DataFrame, days: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Returns by fund and day, 0 where there is none, and where there are any."""
    values, known = np.zeros((len(funds), len(days))), np.zeros((len(funds), len(days)))
    for i, (on, gained) in enumerate(zip(funds["days"], funds["gains"])):
        at = [days[d] for d in on]
        values[i, at], known[i, at] = gained, 1.0
    return values, known


def correlations(one: pd.DataFrame, other: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation of each fund of ``one`` with each of ``other`` over their common days, and how many these are.

    It is NaN where either does not vary on the common days.
    """
    days = {d: i for i, d in enumerate(sorted({d for side in (one, other) for on in side["days"] for d in on}))}
    (x, has_x), (y, has_y) = _matrix(one, days), _matrix(other, days)
    n, sum_x, sum_y = has_x @ has_y.T, x @ has_y.T, has_x @ y.T
    squares_x, squares_y = n * (x**2 @ has_y.T), n * (has_x @ (y**2).T)
    vary_x, vary_y = squares_x - sum_x**2, squares_y - sum_y**2
    varies = (vary_x > 1e-12 * squares_x) & (vary_y > 1e-12 * squares_y)
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(varies, (n * (x @ y.T) - sum_x * sum_y) / np.sqrt(vary_x * vary_y), np.nan), n


def steadier_alternatives(trades: DataFrame, master: DataFrame, k: int = 5, min_days: int = 20) -> DataFrame:
    """For each fund the ``k`` less volatile ones, of those listed last, whose daily returns correlate most with its own.

    Funds are compared in blocks: a task gets the returns of two blocks and keeps the ``k`` best of each fund.
    """
    returns = daily_returns(trades)
    funds = returns.groupBy("isu_cd").agg(
        F.round(F.stddev_samp("gained"), 9).alias("volatility"), F.avg("gained").alias("mean"),
        F.sort_array(F.collect_list(F.struct(F.unix_date("day").alias("day"), "gained"))).alias("steps")).where("volatility IS NOT NULL").select(
        "isu_cd", "volatility", F.col("steps.day").alias("days"),
        F.transform("steps", lambda s: s["gained"] - F.col("mean")).alias("gains")).checkpoint()
    blocks = max(math.ceil(funds.count() / BLOCK), 1)
    own = F.pmod(F.xxhash64("isu_cd"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    last = master.agg(F.max("bas_dd").alias("bas_dd"))
    listed = master.join(F.broadcast(last), "bas_dd").select("isu_cd", "isu_nm")
    left = funds.select("*", own.alias("one"), every.alias("other"))
    # both sides come from one table, so the second gets columns of its own
    again = funds.select(*[F.col(c).alias(c) for c in funds.columns])
    right = again.join(listed, "isu_cd").select("*", every.alias("one"), own.alias("other"))

    def best(one: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        other = other.sort_values("isu_cd", ignore_index=True)
        alike, common = correlations(one, other)
        alike = np.round(alike, 9)
        fits = (alike > 0) & (common >= min_days) & (other["volatility"].to_numpy() < one["volatility"].to_numpy()[:, None])
        order = np.argsort(-np.where(fits, alike, -1), axis=1, kind="stable")[:, :k]
        i, j = np.repeat(np.arange(len(one)), order.shape[1]), order.ravel()
        i, j = i[fits[i, j]], j[fits[i, j]]
        return pd.DataFrame({"isu_cd": one["isu_cd"].to_numpy()[i], "alt_cd": other["isu_cd"].to_numpy()[j],
                             "alt_nm": other["isu_nm"].to_numpy()[j], "correlation": alike[i, j],
                             "volatility": one["volatility"].to_numpy()[i], "alt_volatility": other["volatility"].to_numpy()[j]})

    found = left.groupBy("one", "other").cogroup(right.groupBy("one", "other")).applyInPandas(
        best, "isu_cd string, alt_cd string, alt_nm string, correlation double, volatility double, alt_volatility double")
    rank = F.row_number().over(Window.partitionBy("isu_cd").orderBy(F.desc("correlation"), "alt_cd"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "isu_cd", "rank", "alt_cd", "alt_nm", "correlation", "volatility", "alt_volatility")
