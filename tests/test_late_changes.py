"""Corrections that silver ignored, the chunk change log, and the next day's holdings."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from lakefolio.functions.dates import utc_day
from lakefolio.jobs import documents as jobs
from lakefolio.jobs import snapshots
from lakefolio.operators import documents as docs
from lakefolio.operators.corrections import ignored_corrections
from lakefolio.operators.snapshots import LIMIT_COLUMNS, top_up_holdings
from lakefolio.plans.chunk_log import changes_after, extend_chunk_log
from lakefolio.schemas import CUSTOMER_HOLDINGS
from lakefolio.session import new_run_dir


def at(day, hour=1):
    return dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)


def test_only_corrections_of_later_days_are_listed(spark):
    rows = [("C1", "2026-01-01", at(1), "s", "Q1", 5), ("C1", "2026-01-01", at(1, 9), "s", "Q1", 6),  # same day: reaches silver
            ("C1", "2026-01-01", at(2), "s", "Q1", 6), ("C1", "2026-01-01", at(3), "s", "Q1", 7),
            ("C1", "2026-01-01", at(3, 5), "s", "Q1", None), ("C1", "2026-01-01", at(4, 23), "s", "Q1", 12_000_000),
            ("C1", "2026-01-01", at(2), "s", "q1", 1), (None, "2026-01-01", at(1), "s", "Q1", 1), (None, "2026-01-01", at(2), "s", "Q1", 2)]
    found = ignored_corrections(spark.createDataFrame(rows, CUSTOMER_HOLDINGS), "customer_etf_portfolio").collect()
    assert sorted(map(tuple, found), key=str) == [
        ("customer_etf_portfolio", "C1", "2026-01-01", "Q1", dt.date(2026, 1, 3), "qty", "6", None),
        ("customer_etf_portfolio", "C1", "2026-01-01", "Q1", dt.date(2026, 1, 4), "qty", "6", "12000000")]


def test_change_log_replays_to_the_chunk_table(spark, sf001):
    pages, root = jobs.pages(spark, sf001), new_run_dir(spark, "test_change_log")
    days = sorted(r[0] for r in pages.select(utc_day("extracted_at")).distinct().collect())
    for day in days:
        extend_chunk_log(spark, pages.where(utc_day("extracted_at") <= F.lit(day)), f"{root}/daily")
    daily = extend_chunk_log(spark, pages, f"{root}/daily")  # nothing new
    at_once = extend_chunk_log(spark, pages, f"{root}/once")
    log = Counter(map(tuple, daily.collect()))
    assert log == Counter(map(tuple, at_once.collect())) and max(log.values()) == 1

    for day in (days[0], days[len(days) // 2], days[-1]):
        present = set()
        for r in sorted(log, key=lambda r: (r[0], r[1])):
            if r[0] <= day:
                present.add(r[2]) if r[1] == "insert" else present.remove(r[2])
        known = docs.page_doc_ids(pages.where(utc_day("extracted_at") <= F.lit(day)))
        assert present == {r.chunk_id for r in docs.chunk_ids(known).collect()}
    assert {r.change_day for r in changes_after(daily, days[1]).collect()} <= set(days[2:])


def test_deleted_and_returning_chunks(spark):
    rows = [("/a", "a", 1, text, at(day)) for day, text in enumerate(["one text", "one text", "another", "one text"], 1)]
    pages = spark.createDataFrame([*rows, ("/a", "a", 2, "gone", at(1))], "source_path string, source_file string, page_num long, text string, extracted_at timestamp")
    log = extend_chunk_log(spark, pages, f"{new_run_dir(spark, 'test_change_log')}/log").collect()
    assert sorted((r.change_day.day, r.change_type, r.chunk_text) for r in log) == [
        (1, "insert", "gone"), (1, "insert", "one text"), (2, "delete", "gone"), (3, "delete", "one text"), (3, "insert", "another"),
        (4, "delete", "another"), (4, "insert", "one text")]


def test_top_up_to_the_limits(spark):
    limits = {"min_cash": 0, "max_cash": 0, "min_etf": 3, "max_etf": 5, "min_qty": 10, "max_qty": 12}
    held = {"C1": 1, "C4": 4, "C5": 5, "C2": 2}
    profiles = spark.createDataFrame([(c, "2026-02-01", *limits.values()) for c in held], "customer_id string, bas_dd string, " + ", ".join(
        f"{name} {kind}" for name, kind in LIMIT_COLUMNS))
    carried = spark.createDataFrame([(c, "2026-02-02", f"Q{i}", 1) for c, n in held.items() for i in range(n)],
                                    "customer_id string, bas_dd string, etf_code string, qty bigint")

    def picks(codes, parts=1, seed=42):
        universe = spark.createDataFrame([(f"Q{i}",) for i in range(codes)], "isu_cd string").repartition(parts)
        rows = top_up_holdings(carried.repartition(parts), profiles, universe, "2026-02-02", seed).collect()
        assert len({(r.customer_id, r.etf_code) for r in rows}) == len(rows) and sum(not r.is_new for r in rows) == 12
        assert all(10 <= r.qty <= 12 for r in rows if r.is_new)
        return sorted((r.customer_id, r.etf_code, r.qty) for r in rows if r.is_new)

    assert Counter(c for c, _, _ in picks(30)) == {"C1": 2, "C4": 1, "C2": 1}
    assert picks(30) == picks(30, parts=7) and picks(30) != picks(30, seed=1)
    assert Counter(c for c, _, _ in picks(2)) == {"C1": 1} and picks(0) == []
    assert {code for seed in range(12) for c, code, _ in picks(6, seed=seed) if c == "C4"} == {"Q4", "Q5"}


def test_top_up_writes_the_snapshot(spark, sf0001):
    rows = snapshots.top_up_holdings(spark, sf0001)
    carried = snapshots.roll_forward_snapshot(spark, sf0001)
    assert sorted(map(tuple, rows.where("NOT is_new").drop("is_new").collect())) == sorted(map(tuple, carried.collect()))
    written = spark.read.parquet(rows.inputFiles()[0].rsplit("/snapshot/", 1)[0] + "/landing/customer_etf_portfolio.parquet")
    assert written.count() == rows.count() and {f.name for f in CUSTOMER_HOLDINGS} == set(written.columns)
