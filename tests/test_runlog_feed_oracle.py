"""Run-log and feed jobs against independent DuckDB statements."""

import pytest

from lakefolio.jobs import runlog
from lakefolio.jobs import runlog_sql
from tests.conftest import duck, rows_equal

CASES = [
    ("job_run_metrics", runlog_sql.JOB_RUN_METRICS_SQL),
    ("failed_task_log", runlog_sql.FAILED_TASK_LOG_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_runlog_matches_reference_sql(spark, request, folder, name, query):
    root = request.getfixturevalue(folder)
    rows_equal(getattr(runlog, name)(spark, root).collect(), duck(root, query))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_run_durations_laws(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows = runlog.job_run_durations(spark, root).collect()
    assert len({r.job_run_id for r in rows}) == len(rows)
    for r in rows:
        assert r.outcome in ("RUNNING", "FAILED", "SUCCESS")
        assert r.failed_cnt <= r.task_run_cnt
        if r.ended_at is not None:
            assert r.duration_seconds >= 0


def test_previous_day_snapshot(spark, sf001):
    from lakefolio.jobs import feed_sql, snapshots
    got = snapshots.previous_day_snapshot(spark, sf001)
    rows_equal(got.collect(), duck(sf001, feed_sql.PREVIOUS_DAY_SNAPSHOT_SQL))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "bas_dd" in plan


def test_previous_day_missing_table_is_empty(spark, tmp_path):
    from lakefolio.schemas import CUSTOMER_CASH
    from lakefolio.sources.landing import read_snapshot
    assert read_snapshot(spark, str(tmp_path / "absent"), CUSTOMER_CASH, "2026-02-02").count() == 0


def test_read_landing_rejects_unknown_and_retyped(spark, sf001, tmp_path):
    from lakefolio.sources.landing import read_landing
    with pytest.raises(ValueError, match="nope"):
        read_landing(spark, sf001, "nope")
    bad = spark.read.parquet(f"{sf001}/customer_etf_portfolio.parquet").selectExpr(
        "customer_id", "bas_dd", "load_ts", "source_sys", "etf_code", "CAST(qty AS string) AS qty")
    bad.write.parquet(str(tmp_path / "customer_etf_portfolio.parquet"))
    with pytest.raises(TypeError, match="qty"):
        read_landing(spark, str(tmp_path), "customer_etf_portfolio")


def test_safe_double_cases(spark):
    from lakefolio.functions.numbers import safe_double
    vals = ["", "  ", None, " 12.5 ", "1e3", "-", "1,234", "\t"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(safe_double("s")).collect()]
    assert got == [None, None, None, 12.5, 1000.0, None, None, None]
    with pytest.raises(Exception, match="not a number"):
        spark.createDataFrame([("-",)], "s string").select(safe_double("s", strict=True)).collect()
