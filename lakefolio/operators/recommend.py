"""Funds to suggest to a customer, from what other customers hold together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakefolio.operators.set_scores import best_items
from lakefolio.session import new_run_dir
from lakefolio.sources.sinks import overwrite_table


def latest_master(master: DataFrame, run_date: str) -> DataFrame:
    """The ETF master rows of its latest date on or before ``run_date``."""
    dated = master.where(F.col("bas_dd") <= run_date)
    return dated.join(dated.select(F.max("bas_dd").alias("bas_dd")), "bas_dd", "left_semi")


def co_holding_similarity(held: DataFrame) -> DataFrame:
    """``etf_code, other, similarity`` for any two codes that a customer of ``held`` (``customer_id, etf_code``) has.

    The cosine of the two sets of holders. Pairs arise within a customer's own holdings only, a handful
    each, and are counted before they are shuffled: a fund in every portfolio adds no more than any other.
    """
    baskets = held.groupBy("customer_id").agg(F.collect_set("etf_code").alias("codes"))
    pairs = (baskets.select("codes", F.explode("codes").alias("etf_code")).select("etf_code", F.explode("codes").alias("other"))
             .groupBy("etf_code", "other").agg(F.count("*").alias("both")))
    holders = pairs.where("etf_code = other").select("etf_code", F.col("both").alias("holders"))
    return (pairs.where("etf_code != other").join(holders, "etf_code")
            .join(holders.select(F.col("etf_code").alias("other"), F.col("holders").alias("other_holders")), "other")
            .select("etf_code", "other", (F.col("both") / F.sqrt(F.col("holders") * F.col("other_holders"))).alias("similarity")))


def recommend(holdings: DataFrame, master: DataFrame, run_date: str, k: int = 5) -> DataFrame:
    """The ``k`` funds of the latest master most similar to what each customer holds on ``run_date``, but does not have.

    Customers with the same holdings get the same list, so lists are made once for each distinct set of codes.
    """
    work = new_run_dir(holdings.sparkSession, "recommend")

    def stored(name: str, rows: DataFrame) -> DataFrame:
        overwrite_table(rows, f"{work}/{name}")
        return rows.sparkSession.read.parquet(f"{work}/{name}")

    held = stored("held", holdings.where((F.col("bas_dd") == run_date) & (F.col("qty") > 0)).select("customer_id", "etf_code"))
    baskets = stored("baskets", held.groupBy("customer_id").agg(F.array_sort(F.collect_set("etf_code")).alias("keys"))
                     .withColumn("set_id", F.md5(F.to_json("keys"))))
    listed = stored("listed", latest_master(master, run_date).select(F.col("isu_cd").alias("etf_code"), F.col("isu_nm").alias("etf_name")))
    similar = stored("similar", co_holding_similarity(held).join(listed.select(F.col("etf_code").alias("other")), "other").select(
        F.col("etf_code").alias("key"), F.col("other").alias("item"), F.col("similarity").alias("weight")))
    ranked = best_items(stored("sets", baskets.select("set_id", "keys").dropDuplicates(["set_id"])), similar, k, skip_own=True)
    lists = (ranked.withColumnRenamed("item", "etf_code").join(listed, "etf_code").groupBy("set_id")
             .agg(F.collect_list(F.struct("rank", "etf_code", "etf_name", "score")).alias("list")))
    return baskets.select("customer_id", "set_id").join(lists, "set_id").select("customer_id", F.explode("list").alias("r")).select("customer_id", "r.*")
