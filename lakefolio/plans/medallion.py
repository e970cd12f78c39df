"""The medallion run: landing -> bronze (append + audit) -> silver (typed, newest per key,
insert-only merge) -> gold (published views or tables), with a run log per task.

Layers are folders below one workspace root, each also created as a catalog
schema. Tables are processed one after another; each write is one Spark job
whose files are published only on success.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakefolio.operators import gold
from lakefolio.operators.conform import add_audit_columns
from lakefolio.plans.layers import LANDING_TABLES, as_silver, silver_table
from lakefolio.schemas import JOB_RUN_LOG, TABLE_SPECS
from lakefolio.session import run_clock
from lakefolio.sources.sinks import append_table, existing_table, merge_insert_only, overwrite_table

GOLD_VIEWS = ("vw_customer_portfolio_daily", "vw_customer_asset_allocation_daily",
              "vw_etf_market_daily")


@dataclass(frozen=True)
class Layers:
    """Folder layout of one workspace: ``{root}/{layer}/{table}``."""
    root: str
    prefix: str = "lake"

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def schema_name(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"


def ensure_layer(spark: SparkSession, layers: Layers, layer: str) -> str:
    """Create the layer's catalog schema (located in its folder) if absent; return its name."""
    name = layers.schema_name(layer)
    location = f"{layers.root.rstrip('/')}/{layer}"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def register_tables(spark: SparkSession, layers: Layers, layer: str, tables: Sequence[str]) -> None:
    """Make written tables of a layer known by name to every session, in place of earlier ones of these names.

    The catalog refers to the files where they are; dropping such a table leaves them alone.
    """
    schema = ensure_layer(spark, layers, layer)
    for table in tables:
        spark.sql(f"DROP TABLE IF EXISTS `{schema}`.`{table}`")
        spark.catalog.createTable(f"`{schema}`.`{table}`", path=layers.path(layer, table), source="parquet")


def describe_tables(spark: SparkSession, schemas: Sequence[str]) -> DataFrame:
    """Every column of every table of ``schemas`` with its type, the table's rows and how many of them are NULL.

    Looked up by name in a new session, which sees no temporary views. Each table is scanned once, and one
    row of counts for it reaches the driver.
    """
    session, rows = spark.newSession(), []
    for schema in schemas:
        for table in sorted(t.name for t in session.catalog.listTables(schema) if not t.isTemporary):
            df = session.table(f"`{schema}`.`{table}`")
            counts = df.agg(F.count(F.lit(1)), *[F.count_if(F.col(f"`{c}`").isNull()) for c in df.columns]).first()
            rows += [(schema, table, name, kind, counts[0], nulls) for (name, kind), nulls in zip(df.dtypes, counts[1:])]
    return spark.createDataFrame(rows, "schema_name string, table_name string, column_name string, data_type string, "
                                       "row_cnt bigint, null_cnt bigint")


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def build_bronze(spark: SparkSession, landing: dict[str, DataFrame], layers: Layers,
                 now: _dt.datetime | None = None, source_value: str = "landing",
                 log: RunLog | None = None) -> DataFrame:
    """Append every landing table to bronze with audit columns; one run time for all.

    Returns ``table_name, row_cnt`` with the rows appended by this run, counted
    during the write itself (``observe``), not by a second scan.
    """
    ensure_layer(spark, layers, "bronze")
    now, log = run_clock(now), log or RunLog(spark)
    counts = []
    for name in LANDING_TABLES:
        with log.task("bronze", name) as rows:
            if name not in landing:
                raise ValueError(f"unknown landing table '{name}'")
            df, obs = _counted(add_audit_columns(landing[name], source_value, now), f"bronze_{name}")
            append_table(df, layers.path("bronze", name))
            rows.read = rows.written = int(obs.get["rows"])
        counts.append((name, rows.written))
    register_tables(spark, layers, "bronze", LANDING_TABLES)
    return spark.createDataFrame(counts, "table_name string, row_cnt bigint")


def build_silver(spark: SparkSession, layers: Layers, log: RunLog | None = None) -> DataFrame:
    """Conform each bronze table, keep its newest row per key, merge insert-only into silver.

    Returns ``table_name, row_cnt``: the silver row count (distinct non-NULL keys).
    The log gets the rows that this run inserted.
    """
    ensure_layer(spark, layers, "silver")
    log = log or RunLog(spark)
    counts = []
    for name in LANDING_TABLES:
        path = layers.path("silver", name)
        with log.task("silver", name) as rows:
            bronze = spark.read.parquet(layers.path("bronze", name))
            before = existing_table(spark, path)
            known = before.count() if before is not None else 0
            merge_insert_only(spark, silver_table(bronze, name), path, list(TABLE_SPECS[name].keys))
            total = spark.read.parquet(path).count()
            rows.read, rows.written = bronze.count(), total - known
        counts.append((name, total))
    register_tables(spark, layers, "silver", LANDING_TABLES)
    return spark.createDataFrame(counts, "table_name string, row_cnt bigint")


def read_silver(spark: SparkSession, layers: Layers) -> gold.Silver:
    return as_silver({n: spark.read.parquet(layers.path("silver", n)) for n in LANDING_TABLES})


def gold_results(silver: gold.Silver, portfolio: DataFrame | None = None) -> dict[str, DataFrame]:
    """The gold results by name. The allocation is summed over ``portfolio``, if the positions are stored already."""
    portfolio = gold.customer_portfolio_daily(silver) if portfolio is None else portfolio
    return {
        "vw_customer_portfolio_daily": portfolio,
        "vw_customer_asset_allocation_daily": gold.asset_allocation_daily(portfolio),
        "vw_etf_market_daily": gold.etf_market_daily(silver.trades),
    }


def refresh_gold_views(spark: SparkSession, layers: Layers) -> None:
    """Define the gold views anew over the silver files of now, without computing them."""
    for name, df in gold_results(read_silver(spark, layers)).items():
        df.createOrReplaceTempView(name)


def publish_gold(spark: SparkSession, layers: Layers, materialize: bool = False,
                 log: RunLog | None = None) -> DataFrame:
    """Register the three gold results as named views, for this session, or write them as tables for all.

    Publishing again replaces the earlier definitions. Returns ``view_name, row_cnt``.
    The log counts a view's rows as read, and as written only if it is materialized.
    """
    ensure_layer(spark, layers, "gold")
    log = log or RunLog(spark)
    counts, silver, portfolio = [], read_silver(spark, layers), None
    for name in GOLD_VIEWS:
        with log.task("gold", name) as rows:
            df = gold_results(silver, portfolio)[name]
            if materialize:
                overwrite_table(df, layers.path("gold", name))
                df = spark.read.parquet(layers.path("gold", name))
                portfolio = df if portfolio is None else portfolio  # it comes first
            df.createOrReplaceTempView(name)
            rows.read = spark.table(name).count()
            rows.written = rows.read if materialize else 0
        counts.append((name, rows.read))
    if materialize:
        register_tables(spark, layers, "gold", GOLD_VIEWS)
    return spark.createDataFrame(counts, "view_name string, row_cnt bigint")


def top_held_etfs_published(spark: SparkSession, k: int = 10) -> DataFrame:
    """The most held ETFs, read from the published portfolio view."""
    return gold.top_held_etfs(gold.etf_holder_counts(spark.table("vw_customer_portfolio_daily")), k)


@dataclass
class TaskRows:
    """What a task reports: rows read and rows written, unknown until it sets them."""
    read: int | None = None
    written: int | None = None


class RunLog:
    """Task rows of one job run, appended to a run-log table in the job-run-log layout.

    Without a ``path`` the rows are dropped, so a layer can be built without a log.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, job_name: str = ""):
        self.spark, self.path, self.job_name = spark, path, job_name
        self.job_run_id = int(time.time() * 1000)
        self.rows: list[tuple] = []

    @contextmanager
    def task(self, task_name: str, table: str) -> Iterator[TaskRows]:
        """Log the work of a ``with`` block. A failure is logged, written and raised again."""
        started, rows = run_clock(), TaskRows()
        try:
            yield rows
        except Exception as exc:
            self._add(task_name, table, started, "FAILED", rows, str(exc))
            self.flush()
            raise
        self._add(task_name, table, started, "SUCCESS", rows, None)

    def _add(self, task: str, table: str, started: _dt.datetime, status: str, rows: TaskRows,
             error: str | None) -> None:
        run_id = uuid.uuid4().int >> 65
        self.rows.append((run_id, self.job_run_id, self.job_name, task, table, started.date().isoformat(),
                          started, run_clock(), status, rows.read, rows.written, error))

    def flush(self) -> None:
        if self.rows and self.path:
            append_table(self.spark.createDataFrame(self.rows, JOB_RUN_LOG), self.path)
        self.rows = []
