"""Row numbers and medians over whole tables, without one task that sees all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, keys: Sequence[str], name: str = "row_no") -> DataFrame:
    """Add the place of each row in the order of ``keys``, from 0.

    A range-partitioned sort gives each task a stretch of the order, and the sizes of the earlier stretches
    are added: one small row per partition. The sorted frame is checkpointed, so that both steps see the
    same partitions.
    """
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumns(
        {"__part": F.spark_partition_id(), "__at": F.monotonically_increasing_id()}).checkpoint()
    parts = ordered.groupBy("__part").agg(F.count("*").alias("__n"), F.min("__at").alias("__first"))
    earlier = F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select("__part", (F.coalesce(earlier, F.lit(0)) - F.col("__first")).alias("__shift"))
    return ordered.join(F.broadcast(starts), "__part").withColumn(name, F.col("__at") + F.col("__shift")).drop("__part", "__at", "__shift")


def group_medians(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """``group, name``: the exact median of ``value`` for each group, NULL being one.

    A group may be of any size, but there should be few of them, such as the levels of a code: their bounds are broadcast.
    """
    numbered = number_rows(df.select(group, value), [group, value])
    spans = numbered.groupBy(group).agg(F.min("row_no").alias("first"), F.count("*").alias("n")).withColumnRenamed(group, "__group")
    place = F.col("row_no") - F.col("first")
    middle = numbered.join(F.broadcast(spans), F.col(group).eqNullSafe(F.col("__group"))).where(
        (place == F.floor((F.col("n") - 1) / 2)) | (place == F.floor(F.col("n") / 2)))
    return middle.groupBy(group).agg(F.avg(value).alias(name))
