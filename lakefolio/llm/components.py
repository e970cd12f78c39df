"""Connected components of an edge list, by alternating star contraction.

Each round links the neighbours of every node to their smallest member, first the larger ones,
then the smaller ones, until every component is a star around its smallest node. The number of
rounds grows with the logarithm of a component's size. Each round is written below ``work``, so
that the loss of an executor costs one round at most. Nothing but a count and a checksum
reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Edges from the nodes ``b`` of each ``a``, and from ``a``, to the smallest of them all."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    return edges.join(smallest, "a")


def components(edges: DataFrame, work: str) -> DataFrame:
    """``node, root`` for every node of the edges ``a, b``; ``root`` is the smallest node it is linked with."""
    spark, known, turn = edges.sparkSession, None, 0
    edges = edges.select("a", "b").where("a != b")
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
        near = _to_smallest(down)
        stars = (near.select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(near.select("a", F.col("m").alias("b"))).where("a != b").distinct())
        stars.write.parquet(f"{work}/{turn}")
        edges = spark.read.parquet(f"{work}/{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == known:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b"), F.col("b")).distinct())
        known, turn = now, turn + 1
