"""Joins in which a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_join(many: DataFrame, one: DataFrame, key: str, by: str, share: int = 1000) -> DataFrame:
    """Inner join of ``many`` with ``one``, which has a row for each key, in parts of even size.

    A key with more than one in ``share`` of the rows of ``many`` is split by a hash of the column ``by``,
    and its row of ``one`` goes to each part. There are at most ``share`` such keys, so their list is
    small whatever the tables hold. ``many`` is read twice and should be stored.
    """
    most = max(many.count() // share, 1)
    hot = (many.groupBy(key).count().where(F.col("count") > most)
           .select(key, F.ceil(F.col("count") / most).cast("int").alias("__parts")))
    parts = F.coalesce("__parts", F.lit(1))
    left = many.join(F.broadcast(hot), key, "left").withColumn("__part", F.pmod(F.xxhash64(by), parts).cast("int")).drop("__parts")
    right = one.join(F.broadcast(hot), key, "left").withColumn("__part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("__parts")
    # a merge join at every size: a table just small enough to broadcast today is not tomorrow
    return left.join(right.hint("merge"), [key, "__part"]).drop("__part")
