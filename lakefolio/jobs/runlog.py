"""Operations jobs over the scheduled-job run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakefolio.operators import runlog
from lakefolio.sources.landing import read_landing


def _log(spark: SparkSession, raw_root: str) -> DataFrame:
    return read_landing(spark, raw_root, "job_run_log")


def job_run_metrics(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per job task and table: runs, outcomes, run time, rows and last success."""
    return runlog.job_run_metrics(_log(spark, raw_root))


def failed_task_log(spark: SparkSession, raw_root: str) -> DataFrame:
    """Failed task runs with their first error line and whether a retry succeeded."""
    return runlog.failed_task_log(_log(spark, raw_root))


def job_run_durations(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per job run: start, end, duration, task runs, failures and outcome."""
    return runlog.job_run_durations(_log(spark, raw_root))
