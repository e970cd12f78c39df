"""The newest row of each key: which one it is, and that rows are sorted only once they are dealt by key."""

from lakefolio.operators.dedup import dedup_latest


def test_rows_are_dealt_by_key_before_they_are_sorted(spark):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("a", 2, "z"), ("b", None, "x"), (None, 1, "x")],
                                 "k string, load_ts long, v string")
    newest = dedup_latest(rows, ["k"])
    assert {tuple(r) for r in newest.collect()} == {("a", 2, "z"), ("b", None, "x"), (None, 1, "x")}
    plan = dedup_latest(rows, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort" not in plan.split("Exchange")[1]
