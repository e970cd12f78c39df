"""An append-only log of the chunks that each day's extractions added and removed.

A search index reads the changes after the last day it knows, instead of comparing whole chunk
tables. The log is partitioned by day, so that such a reader touches only the days it needs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakefolio.functions.dates import utc_day
from lakefolio.operators import documents as docs
from lakefolio.sources.sinks import append_table, existing_table

CHANGE_COLUMNS = ["change_day", "change_type", "chunk_id", "source_path", "page_num", "chunk_seq", "chunk_text"]


def chunk_changes(pages: DataFrame, extraction_window: _dt.timedelta = docs.EXTRACTION_WINDOW) -> DataFrame:
    """Chunks inserted and deleted on each day, from the first extraction in ``pages`` on.

    A file changes only on days on which it is extracted, so each of these is a version of it, made of the
    pages that count at the end of that day. Neighbouring versions of a file are set against each other.
    """
    stamped = pages.withColumn("change_day", utc_day("extracted_at"))
    order = Window.partitionBy("source_path").orderBy("change_day")
    versions = stamped.groupBy("source_path", "change_day").agg(F.max("extracted_at").alias("latest")).select(
        "source_path", "change_day", "latest", F.lead("change_day").over(order).alias("next_day"))
    window = F.make_dt_interval(secs=F.lit(extraction_window.total_seconds()))
    current = pages.join(versions, "source_path").where(
        (F.col("extracted_at") <= F.col("latest")) & (F.col("extracted_at") >= F.col("latest") - window))
    newest = current.groupBy("source_path", "change_day", "next_day", "page_num").agg(
        F.max(F.struct("extracted_at", "source_file", "text")).alias("p"))
    text = newest.select("source_path", "change_day", "next_day", "page_num", "p.source_file", docs.unicode_strip("p.text").alias("text"))
    chunks = docs.chunk_pages(text, keep=["change_day", "next_day"]).withColumn("chunk_id", docs.chunk_id())
    before = chunks.where("next_day IS NOT NULL").withColumn("change_day", F.col("next_day")).withColumn("side", F.lit("delete"))
    sides = chunks.withColumn("side", F.lit("insert")).unionByName(before)
    # a chunk in both versions has two rows, any other one
    return sides.groupBy("change_day", "chunk_id").agg(
        F.count("*").alias("n"), *[F.first(c).alias(c) for c in ("source_path", "page_num", "chunk_seq", "chunk_text", "side")]).where(
            "n = 1").withColumnRenamed("side", "change_type").select(*CHANGE_COLUMNS)


def changes_after(log: DataFrame, day: _dt.date) -> DataFrame:
    """What a reader that has seen all changes up to ``day`` still lacks."""
    return log.where(F.col("change_day") > F.lit(day))


def extend_chunk_log(spark: SparkSession, pages: DataFrame, log_path: str) -> DataFrame:
    """Append the changes of days after the last one in the log; return the log.

    Only files extracted since then are chunked. A day that is already there, or brought no change, adds nothing.
    """
    log = existing_table(spark, log_path)
    last = log.agg(F.max("change_day")).first()[0] if log is not None else None
    if last is not None:
        recent = pages.where(utc_day("extracted_at") > F.lit(last)).select("source_path").distinct()
        pages = pages.join(recent, "source_path", "left_semi")
    changes = chunk_changes(pages)
    append_table(changes if last is None else changes_after(changes, last), log_path, ["change_day"])
    log = existing_table(spark, log_path)
    return changes if log is None else log.select(*CHANGE_COLUMNS)
