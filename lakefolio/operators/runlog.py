"""Operations metrics over the job run log.

The log may repeat rows exactly and keeps an earlier ``RUNNING`` row beside a
run's final row. Exact repeats are removed with ``distinct`` (combined
map-side), and every metric is an aggregate keyed by run, task or job run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakefolio.functions.dates import seconds_between
from lakefolio.functions.text import first_line

FINISHED = ("SUCCESS", "FAILED", "CANCELED")


def job_run_metrics(log: DataFrame) -> DataFrame:
    """Per (job, task, table): runs, successes, failures, run time, rows and last success."""
    done = log.distinct().where(F.col("status").isin(*FINISHED))
    ok = F.col("status") == "SUCCESS"
    secs = F.when(F.col("ended_at").isNotNull(), seconds_between("started_at", "ended_at"))
    return done.groupBy("job_name", "task_name", "table_name").agg(
        F.count(F.lit(1)).alias("run_cnt"),
        F.count(F.when(ok, 1)).alias("success_cnt"),
        F.count(F.when(F.col("status") == "FAILED", 1)).alias("failed_cnt"),
        F.sum(secs).alias("total_seconds"),
        F.sum("rows_written").alias("rows_written"),
        F.max(F.when(ok, F.col("ended_at"))).alias("last_success_at"),
        F.max(F.when(ok, F.col("bas_dd"))).alias("last_bas_dd"))


def failed_task_log(log: DataFrame) -> DataFrame:
    """Failed task runs, their first error line, and whether a later retry succeeded.

    The retry check joins each failed run to one aggregated row per
    (job run, task, table) holding the latest start of a successful run, so
    no run is paired with every other run of its job.
    """
    rows = log.distinct()
    failed = (rows.where(F.col("status") == "FAILED")
              .groupBy("run_id")
              .agg(F.min(F.struct("job_run_id", "job_name", "task_name", "table_name", "bas_dd",
                                  "started_at", "ended_at", "error_message")).alias("r"))
              .select("run_id", "r.*"))
    succ = (rows.where(F.col("status") == "SUCCESS")
            .groupBy("job_run_id", "task_name", "table_name")
            .agg(F.max("started_at").alias("last_ok_start")))
    f, s = failed.alias("f"), succ.alias("s")
    cond = ((F.col("f.job_run_id") == F.col("s.job_run_id"))
            & (F.col("f.task_name") == F.col("s.task_name"))
            & F.col("f.table_name").eqNullSafe(F.col("s.table_name")))
    joined = f.join(s, cond, "left")
    return joined.select(
        "f.run_id", "f.job_run_id", "f.job_name", "f.task_name", "f.table_name", "f.bas_dd",
        "f.started_at", "f.ended_at", first_line("f.error_message").alias("error_head"),
        F.coalesce(F.col("s.last_ok_start") > F.col("f.started_at"), F.lit(False)).alias("retried_ok"))


def job_run_durations(log: DataFrame) -> DataFrame:
    """Per job run: start, end, duration, task runs, failed runs and outcome.

    Outcome: RUNNING if some run has only a RUNNING row; else FAILED if the
    last-started run of some (task, table) failed or was cancelled; else SUCCESS.
    """
    rows = log.distinct()
    final = F.when(F.col("status") != "RUNNING", F.col("status"))
    runs = rows.groupBy("run_id").agg(
        F.max("job_run_id").alias("job_run_id"), F.max("job_name").alias("job_name"),
        F.max("task_name").alias("task_name"), F.max("table_name").alias("table_name"),
        F.min("bas_dd").alias("bas_dd"), F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"), F.max(final).alias("final_status"),
        F.max((F.col("status") == "FAILED").cast("int")).alias("has_failed"))
    last = (runs.groupBy("job_run_id", "task_name", "table_name")
            .agg(F.max_by("final_status", F.struct("started_at", "run_id")).alias("last_status"),
                 F.max(F.struct("started_at", "run_id")).alias("_last")))
    task_bad = last.groupBy("job_run_id").agg(
        F.max(F.col("last_status").isin("FAILED", "CANCELED").cast("int")).alias("any_bad"))
    per_job = runs.groupBy("job_run_id").agg(
        F.max("job_name").alias("job_name"),
        F.min_by("bas_dd", F.struct("started_at", "run_id")).alias("bas_dd"),
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.count(F.lit(1)).alias("task_run_cnt"), F.sum("has_failed").cast("bigint").alias("failed_cnt"),
        F.max(F.col("final_status").isNull().cast("int")).alias("any_running"))
    df = per_job.join(task_bad, "job_run_id", "left")
    outcome = (F.when(F.col("any_running") == 1, "RUNNING")
               .when(F.coalesce(F.col("any_bad"), F.lit(0)) == 1, "FAILED").otherwise("SUCCESS"))
    return df.select("job_run_id", "job_name", "bas_dd", "started_at", "ended_at",
                     seconds_between("started_at", "ended_at").alias("duration_seconds"),
                     "task_run_cnt", "failed_cnt", outcome.alias("outcome"))
