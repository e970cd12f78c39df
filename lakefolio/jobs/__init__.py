"""Runnable jobs: each takes a session and the folder holding the raw input tables.

These are the entry points a scheduler calls. Each reads whole tables from
``raw_root`` (a folder of ``{table}.parquet``), runs the operators and returns
the result as a DataFrame; jobs that write layer tables write below
``spark.checkpoint.dir``.
"""
