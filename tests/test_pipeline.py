"""Medallion, feed loads and merges: reruns, resume and insert-only semantics."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakefolio.functions.numbers import safe_double
from lakefolio.jobs import pipeline
from lakefolio.jobs import portfolio
from lakefolio.plans import medallion
from lakefolio.session import new_run_dir
from lakefolio.sources.sinks import merge_insert_only

NOW = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_medallion_rerun_doubles_bronze_keeps_silver(spark, sf0001):
    layers = medallion.Layers(new_run_dir(spark, "test_medallion"))
    landing = pipeline.stage_landing(spark, sf0001, layers.path("landing", ""), NOW)
    first = {r.table_name: r.row_cnt for r in medallion.build_bronze(spark, landing, layers, NOW).collect()}
    s1 = {r.table_name: r.row_cnt for r in medallion.build_silver(spark, layers).collect()}
    medallion.build_bronze(spark, landing, layers, NOW + dt.timedelta(hours=1))
    s2 = {r.table_name: r.row_cnt for r in medallion.build_silver(spark, layers).collect()}
    for name, n in first.items():
        assert spark.read.parquet(layers.path("bronze", name)).count() == 2 * n
    assert s1 == s2
    g = {r.view_name: r.row_cnt for r in medallion.publish_gold(spark, layers).collect()}
    want = portfolio.customer_portfolio_daily(spark, sf0001).count()
    assert g["vw_customer_portfolio_daily"] == want
    top = medallion.top_held_etfs_published(spark).collect()
    assert [tuple(r) for r in top] == [tuple(r) for r in portfolio.top_held_etfs(spark, sf0001).collect()]


def test_run_log_has_true_rows_and_stops_at_a_failure(spark, sf0001):
    layers = medallion.Layers(new_run_dir(spark, "test_run_log"))
    landing = pipeline.stage_landing(spark, sf0001, layers.path("landing", ""), NOW)
    log = medallion.RunLog(spark, layers.path("ops", "job_run_log"), "daily_medallion")
    for _ in range(2):
        medallion.build_bronze(spark, landing, layers, NOW, log=log)
        silver = {r.table_name: r.row_cnt for r in medallion.build_silver(spark, layers, log).collect()}
    with pytest.raises(ValueError, match="unknown landing table"):
        medallion.build_bronze(spark, {}, layers, NOW, log=log)
    rows = spark.read.parquet(layers.path("ops", "job_run_log")).orderBy("started_at").collect()
    written = [{r.table_name: r.rows_written for r in part} for part in (rows[5:10], rows[15:20])]
    assert written == [silver, dict.fromkeys(silver, 0)]
    assert all(a.ended_at <= b.started_at for a, b in zip(rows, rows[1:]))
    assert [r.status for r in rows] == ["SUCCESS"] * 20 + ["FAILED"] and "unknown" in rows[-1].error_message


def test_merge_insert_only_keeps_target(spark):
    target = f"{new_run_dir(spark, 'test_merge')}/t"
    merge_insert_only(spark, spark.createDataFrame([("k1", 1)], "k string, v int"), target, ["k"])
    src = spark.createDataFrame([("k1", 2), ("k2", 3)], "k string, v int")
    merge_insert_only(spark, src, target, ["k"])
    merge_insert_only(spark, src, target, ["k"])
    assert sorted(map(tuple, spark.read.parquet(target).collect())) == [("k1", 1), ("k2", 3)]


def test_merge_after_a_first_write_that_died(spark):
    target = f"{new_run_dir(spark, 'test_merge')}/t"
    src = spark.createDataFrame([("k1", 1)], "k string, v int")
    empty = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{target}/_temporary/0")
    empty.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(empty)
    merge_insert_only(spark, src, target, ["k"])
    assert [tuple(r) for r in spark.read.parquet(target).collect()] == [("k1", 1)]


def test_numbers_before_a_line_terminator_are_malformed(spark):
    texts = ["12.5", " 1e3 ", "12.5\u0085", "12.5\u2028", "7\u2029", "-", "1,234", "\t", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "v string")
    assert [r[0] for r in rows.select(safe_double("v")).collect()] == [12.5, 1000.0] + [None] * 8
    with pytest.raises(Exception, match="not a number"):
        rows.where(F.col("v") == "12.5\u0085").select(safe_double("v", strict=True)).collect()
