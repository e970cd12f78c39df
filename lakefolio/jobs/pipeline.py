"""Pipeline jobs that write layer tables below ``spark.checkpoint.dir`` and report counts.

Each call works in a fresh workspace folder, so runs never read or overwrite
one another's tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefolio.functions.dates import ts_literal
from lakefolio.jobs.documents import DEFAULT_CUTOFF
from lakefolio.operators import documents as docs
from lakefolio.operators.dedup import dedup_latest
from lakefolio.operators.conform import conform
from lakefolio.plans import feed_loads, medallion
from lakefolio.plans.layers import SNAPSHOT_TABLES, feed_responses
from lakefolio.plans.reconciliation import reconcile_layers
from lakefolio.schemas import TABLE_SPECS
from lakefolio.session import new_run_dir, run_clock
from lakefolio.sources.landing import read_landing
from lakefolio.sources.sinks import merge_insert_only, overwrite_table


def stage_landing(spark: SparkSession, raw_root: str, landing_root: str,
                  now: _dt.datetime | None = None) -> dict[str, DataFrame]:
    """Load the feed into landing trades and master, and return the five landing tables."""
    responses = feed_responses(spark, raw_root)
    feed_loads.load_market_feed(spark, responses, landing_root, now=now)
    feed_loads.load_monthly_master(spark, responses, landing_root, now=now)
    out = {name: read_landing(spark, raw_root, name) for name in SNAPSHOT_TABLES}
    out["etf_trades"] = feed_loads.read_landing_trades(spark, landing_root)
    out["etf_master"] = feed_loads.read_landing_master(spark, landing_root)
    return out


def market_feed_daily_load(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load every feed date into the date-partitioned landing trades table."""
    landing = new_run_dir(spark, "market_feed_daily_load")
    feed_loads.load_market_feed(spark, feed_responses(spark, raw_root), landing)
    return feed_loads.read_landing_trades(spark, landing)


def etf_master_monthly_load(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load the monthly ETF master of every month's first day."""
    landing = new_run_dir(spark, "etf_master_monthly_load")
    feed_loads.load_monthly_master(spark, feed_responses(spark, raw_root), landing)
    return feed_loads.read_landing_master(spark, landing)


def market_feed_backfill(spark: SparkSession, raw_root: str, start: str = "2026-01-01",
                         end: str = "2026-02-28") -> DataFrame:
    """Load the feed date by date over ``start..end`` with a resumable progress cursor."""
    landing = new_run_dir(spark, "market_feed_backfill")
    feed_loads.backfill(spark, feed_responses(spark, raw_root), landing, start, end)
    return feed_loads.backfill_report(spark, landing)


def bronze_build(spark: SparkSession, raw_root: str) -> DataFrame:
    """One bronze run into empty bronze: rows appended per landing table."""
    layers = medallion.Layers(new_run_dir(spark, "bronze_build"))
    now = run_clock()
    landing = stage_landing(spark, raw_root, layers.path("landing", ""), now)
    return medallion.build_bronze(spark, landing, layers, now)


def silver_build(spark: SparkSession, raw_root: str) -> DataFrame:
    """Bronze then silver from empty layers: silver rows per table."""
    layers = medallion.Layers(new_run_dir(spark, "silver_build"))
    now = run_clock()
    landing = stage_landing(spark, raw_root, layers.path("landing", ""), now)
    medallion.build_bronze(spark, landing, layers, now)
    return medallion.build_silver(spark, layers)


def layer_reconciliation(spark: SparkSession, raw_root: str) -> DataFrame:
    """What became of every landing row after one run from empty layers, by table and date."""
    layers = medallion.Layers(new_run_dir(spark, "layer_reconciliation"))
    now = run_clock()
    medallion.build_bronze(spark, stage_landing(spark, raw_root, layers.path("landing", ""), now), layers, now)
    medallion.build_silver(spark, layers)
    return reconcile_layers(spark, layers, layers.path("ops", "silver_review"))


def gold_publish(spark: SparkSession, raw_root: str) -> DataFrame:
    """Bronze, silver, then the three published gold views: rows per view."""
    layers = medallion.Layers(new_run_dir(spark, "gold_publish"))
    now = run_clock()
    landing = stage_landing(spark, raw_root, layers.path("landing", ""), now)
    medallion.build_bronze(spark, landing, layers, now)
    medallion.build_silver(spark, layers)
    return medallion.publish_gold(spark, layers)


def _run_layers(spark: SparkSession, raw_root: str, layers: medallion.Layers, materialize: bool = False) -> DataFrame:
    now = run_clock()
    landing = stage_landing(spark, raw_root, layers.path("landing", ""), now)
    log = medallion.RunLog(spark, layers.path("ops", "job_run_log"), "daily_medallion")
    b = medallion.build_bronze(spark, landing, layers, now, log=log)
    s = medallion.build_silver(spark, layers, log)
    g = medallion.publish_gold(spark, layers, materialize, log=log)
    log.flush()
    return (b.select(F.lit("bronze").alias("layer"), "table_name", "row_cnt")
            .unionByName(s.select(F.lit("silver").alias("layer"), "table_name", "row_cnt"))
            .unionByName(g.select(F.lit("gold").alias("layer"), F.col("view_name").alias("table_name"),
                                  "row_cnt")))


def medallion_run(spark: SparkSession, raw_root: str) -> DataFrame:
    """Bronze, silver and gold in order with a run log: rows per written table or view."""
    return _run_layers(spark, raw_root, medallion.Layers(new_run_dir(spark, "medallion_run")))


def lakehouse_catalog(spark: SparkSession, raw_root: str, usernumber: str = "1") -> DataFrame:
    """What a later session finds by name after a run of all layers for one user."""
    layers = medallion.Layers(new_run_dir(spark, "lakehouse_catalog"), f"sch_user{usernumber}")
    _run_layers(spark, raw_root, layers, materialize=True)
    return medallion.describe_tables(spark, [layers.schema_name(layer) for layer in ("bronze", "silver", "gold")])


def top_held_etfs_published(spark: SparkSession, raw_root: str) -> DataFrame:
    """The flagship question answered from the published gold view."""
    gold_publish(spark, raw_root)
    return medallion.top_held_etfs_published(spark)


def document_tables_build(spark: SparkSession, raw_root: str) -> DataFrame:
    """Write ``pdf_text`` and ``pdf_chunks`` (overwritten per run); rows per table.

    Pages and empty pages of each file are reported in ``pdf_page_report`` beside them.
    """
    root = new_run_dir(spark, "document_tables_build")
    now = run_clock()
    text_path, chunk_path = f"{root}/pdf_text", f"{root}/pdf_chunks"
    overwrite_table(docs.page_doc_ids(read_landing(spark, raw_root, "prospectus_pages"), now), text_path)
    pdf_text = spark.read.parquet(text_path)
    overwrite_table(docs.page_quality(pdf_text), f"{root}/pdf_page_report")
    overwrite_table(docs.chunk_ids(pdf_text, now), chunk_path)
    counts = [("pdf_text", pdf_text.count()), ("pdf_chunks", spark.read.parquet(chunk_path).count())]
    return spark.createDataFrame(counts, "table_name string, row_cnt bigint")


def merge_insert_only_holdings(spark: SparkSession, raw_root: str,
                               cutoff: _dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Merge a full holdings load into a silver table built from rows before ``cutoff``."""
    spec = TABLE_SPECS["customer_etf_portfolio"]
    raw = conform(read_landing(spark, raw_root, "customer_etf_portfolio"), spec)
    target_path = f"{new_run_dir(spark, 'merge_insert_only')}/silver_holdings"
    first = dedup_latest(raw.where(F.col("load_ts") < ts_literal(cutoff)), spec.keys, spec.order_col)
    merge_insert_only(spark, first, target_path, list(spec.keys))
    merge_insert_only(spark, dedup_latest(raw, spec.keys, spec.order_col), target_path, list(spec.keys))
    return spark.read.parquet(target_path)
