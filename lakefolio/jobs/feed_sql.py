"""Reference SQL (DuckDB dialect) for the per-table conform and dedup steps."""

CONFORM_CASH_SQL = """
SELECT customer_id, bas_dd, load_ts, source_sys, CAST(cash_amt AS DOUBLE) AS cash_amt
FROM customer_cash_portfolio WHERE customer_id IS NOT NULL AND bas_dd IS NOT NULL"""

CONFORM_HOLDINGS_SQL = """
SELECT customer_id, bas_dd, load_ts, source_sys, etf_code, CAST(qty AS DOUBLE) AS qty
FROM customer_etf_portfolio WHERE customer_id IS NOT NULL AND bas_dd IS NOT NULL AND etf_code IS NOT NULL"""

CONFORM_CUSTOMERS_SQL = """
SELECT bas_dd, customer_id, birth_year, risk_profile_level, risk_profile_name,
       strftime(join_date, '%Y-%m-%d') AS join_date, customer_grade, load_ts, source_sys
FROM customer_master WHERE customer_id IS NOT NULL AND bas_dd IS NOT NULL"""

DEDUP_LATEST_HOLDINGS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id, bas_dd, etf_code
                               ORDER BY load_ts DESC NULLS LAST, source_sys DESC NULLS LAST, qty DESC NULLS LAST) AS rn
  FROM (""" + CONFORM_HOLDINGS_SQL + """)) WHERE rn = 1"""

PREVIOUS_DAY_SNAPSHOT_SQL = """
SELECT * FROM customer_cash_portfolio WHERE bas_dd = '2026-02-01'"""
