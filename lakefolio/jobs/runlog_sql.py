"""Reference SQL (DuckDB dialect) for the run-log jobs, used as independent checks."""

JOB_RUN_METRICS_SQL = """
WITH done AS (SELECT DISTINCT * FROM job_run_log WHERE status IN ('SUCCESS', 'FAILED', 'CANCELED'))
SELECT job_name, task_name, table_name, count(*) AS run_cnt,
       count(*) FILTER (WHERE status = 'SUCCESS') AS success_cnt,
       count(*) FILTER (WHERE status = 'FAILED') AS failed_cnt,
       sum(epoch_us(ended_at) - epoch_us(started_at)) FILTER (WHERE ended_at IS NOT NULL) / 1e6 AS total_seconds,
       sum(rows_written) AS rows_written,
       max(ended_at) FILTER (WHERE status = 'SUCCESS') AS last_success_at,
       max(bas_dd) FILTER (WHERE status = 'SUCCESS') AS last_bas_dd
FROM done GROUP BY ALL"""

FAILED_TASK_LOG_SQL = """
WITH rows AS (SELECT DISTINCT * FROM job_run_log),
failed AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY job_run_id, job_name, task_name,
                 table_name, bas_dd, started_at, ended_at, error_message) AS rn
                 FROM rows WHERE status = 'FAILED') WHERE rn = 1
)
SELECT f.run_id, f.job_run_id, f.job_name, f.task_name, f.table_name, f.bas_dd, f.started_at, f.ended_at,
       CASE WHEN f.error_message IS NULL THEN NULL
            WHEN strpos(f.error_message, chr(10)) > 0 THEN substr(f.error_message, 1, strpos(f.error_message, chr(10)) - 1)
            ELSE f.error_message END AS error_head,
       EXISTS (SELECT 1 FROM rows s WHERE s.status = 'SUCCESS' AND s.job_run_id = f.job_run_id
               AND s.task_name = f.task_name AND s.table_name IS NOT DISTINCT FROM f.table_name
               AND s.started_at > f.started_at) AS retried_ok
FROM failed f"""
