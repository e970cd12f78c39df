"""Dashboard and question-driven analytics over the gold portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakefolio.functions.bands import asset_band


def _ratio(num, den):
    return F.when(den != 0, num / den)


def portfolio_summary(portfolio: DataFrame) -> DataFrame:
    """Per customer and date: profile, position count, largest position, cash and ETF weights."""
    ev = F.col("etf_eval_amt")
    agg = portfolio.groupBy("bas_dd", "customer_id").agg(
        F.max("customer_grade").alias("customer_grade"),
        F.max("risk_profile_name").alias("risk_profile_name"),
        F.count(F.when(F.col("etf_code").isNotNull() & (F.col("qty") > 0), 1)).alias("position_cnt"),
        # Greatest value first, ties to the smaller code: min over (-value, code).
        F.min(F.when(ev.isNotNull(), F.struct((-ev).alias("v"), F.col("etf_code").alias("c"))))
         .alias("_largest"),
        F.coalesce(F.max("cash_amt"), F.lit(0.0)).alias("cash_amt"),
        F.coalesce(F.sum(ev), F.lit(0.0)).alias("etf_eval_amt"))
    total = F.col("cash_amt") + F.col("etf_eval_amt")
    return agg.select(
        "bas_dd", "customer_id", "customer_grade", "risk_profile_name", "position_cnt",
        F.col("_largest.c").alias("largest_etf_code"), "cash_amt", "etf_eval_amt",
        total.alias("total_asset"),
        _ratio(F.col("cash_amt"), total).alias("cash_weight"),
        _ratio(F.col("etf_eval_amt"), total).alias("etf_weight"))


def asset_distribution(allocation_once: DataFrame) -> DataFrame:
    """Customers, total assets and ETF value per date and asset band."""
    return (allocation_once.withColumn("asset_band", asset_band("total_asset"))
            .groupBy("bas_dd", "asset_band")
            .agg(F.count(F.lit(1)).alias("customer_cnt"),
                 F.sum("total_asset").alias("total_asset"),
                 F.sum("etf_eval_amt").alias("etf_eval_amt")))


def investment_by_risk(allocation_once: DataFrame) -> DataFrame:
    """Customers, cash, ETF value and ETF share per date and risk profile."""
    agg = allocation_once.groupBy("bas_dd", "risk_profile_name").agg(
        F.count(F.lit(1)).alias("customer_cnt"),
        F.sum("cash_amt").alias("cash_amt"),
        F.sum("etf_eval_amt").alias("etf_eval_amt"))
    return agg.withColumn("etf_share", _ratio(F.col("etf_eval_amt"),
                                              F.col("cash_amt") + F.col("etf_eval_amt")))


def investment_by_age_and_assets(summary: DataFrame, customers: DataFrame) -> DataFrame:
    """ETF share and mean position count per date, age decade and asset band."""
    births = customers.select("customer_id", "bas_dd", "birth_year")
    df = summary.join(births, ["customer_id", "bas_dd"], "left")
    age = F.substring("bas_dd", 1, 4).cast("int") - F.col("birth_year")
    df = (df.withColumn("age_decade", (F.floor(age / 10) * 10).cast("int"))
            .withColumn("asset_band", asset_band("total_asset")))
    agg = df.groupBy("bas_dd", "age_decade", "asset_band").agg(
        F.count(F.lit(1)).alias("customer_cnt"),
        F.sum("etf_eval_amt").alias("_etf"), F.sum("total_asset").alias("_total"),
        F.avg("position_cnt").alias("avg_position_cnt"))
    return agg.select("bas_dd", "age_decade", "asset_band", "customer_cnt",
                      _ratio(F.col("_etf"), F.col("_total")).alias("etf_share"),
                      "avg_position_cnt")


def etf_holding_weights(portfolio: DataFrame) -> DataFrame:
    """Each ETF's share of all valued positions per date; weights of a date sum to 1.

    The per-date total is a window over the already aggregated (date, code)
    rows, so it holds at most one row per fund of the universe.
    """
    valued = portfolio.where(F.col("etf_eval_amt").isNotNull())
    per_code = valued.groupBy("bas_dd", "etf_code").agg(
        F.sum("etf_eval_amt").alias("etf_eval_amt"), F.max("etf_name").alias("etf_name"))
    day_total = F.sum("etf_eval_amt").over(Window.partitionBy("bas_dd"))
    return per_code.select("bas_dd", "etf_code", "etf_name", "etf_eval_amt",
                           _ratio(F.col("etf_eval_amt"), day_total).alias("weight"))


def popular_etfs_for_segment(portfolio: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most held ETFs per (grade, risk profile) segment over all dates.

    Holders are distinct customers across dates: a first aggregate dedupes
    (segment, code, customer), combining map-side, before counting.
    """
    seg = ["customer_grade", "risk_profile_name"]
    held = portfolio.where((F.col("qty") > 0) & F.col("etf_name").isNotNull()
                           & F.col("customer_grade").isNotNull()
                           & F.col("risk_profile_name").isNotNull())
    holders = held.groupBy(*seg, "etf_code", "customer_id").agg(
        F.max(F.struct("bas_dd", "etf_name")).alias("_last"))
    per_code = holders.groupBy(*seg, "etf_code").agg(
        F.count(F.lit(1)).alias("holder_cnt"),
        F.max("_last").alias("_last"))
    w = Window.partitionBy(*seg).orderBy(F.col("holder_cnt").desc(), F.col("etf_code").asc())
    ranked = per_code.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(*seg, F.col("rank").cast("int"), "etf_code",
                         F.col("_last.etf_name").alias("etf_name"), "holder_cnt")


def approx_etf_holder_counts(portfolio: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct holders per named ETF and date (HyperLogLog++ sketches).

    Sketches merge map-side, so the shuffle carries one small sketch per group
    and task whatever the number of holders.
    """
    held = portfolio.where((F.col("qty") > 0) & F.col("etf_name").isNotNull())
    return (held.groupBy("bas_dd", "etf_code", "etf_name", "idx_ind_nm")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("holder_cnt_est")))


def approx_asset_quantiles(allocation_once: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and 90th percentile of total assets per date and grade (GK sketches)."""
    q = F.percentile_approx("total_asset", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = allocation_once.groupBy("bas_dd", "customer_grade").agg(
        F.count(F.lit(1)).alias("customer_cnt"), q.alias("_q"))
    return agg.select("bas_dd", "customer_grade", "customer_cnt",
                      *[F.col("_q")[i].cast("double").alias(n)
                        for i, n in enumerate(["p25", "p50", "p75", "p90"])])
