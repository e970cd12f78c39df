"""Periodic runs against a search of every period, on small made-up texts with odd rows."""

import random
import re

from lakefolio.llm.periodic_runs import collapse_runs


def direct_runs(w, exponent=4, min_length=6):
    found = []
    for q in range(1, len(w)):
        start = 0
        while start + q < len(w):
            end = start
            while end + q < len(w) and w[end] == w[end + q]:
                end += 1
            part = w[start:end + q]
            if len(part) >= max(min_length, exponent * q) and not any(
                    all(x == y for x, y in zip(part, part[p:])) for p in range(1, q)):
                found.append((start, len(part), q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping(draw):
    w = []
    while len(w) < draw.randrange(80):
        w += [draw.choice("abc"[:draw.randrange(1, 4)]) for _ in range(draw.randrange(1, 7))] * draw.randrange(1, 8)
    return " ".join(w)


def test_runs_match_a_search_of_every_period(spark):
    draw = random.Random(5)
    texts = [None, "", " \n\t", "one", "a a a a a a", "a a a a a", "a a a a a a", "x" * 50_000, "the end of it\n" * 3000,
             " ".join(map(str, range(900))) + " z" * 400, *[looping(draw) for _ in range(600)]]
    docs = spark.createDataFrame([(i, t, [i], "old") for i, t in enumerate(texts)], "key long, text string, more array<long>, Runs string")
    found = {r.key: r for r in collapse_runs(docs).collect()}
    assert len(found) == len(texts)
    for key, text in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = direct_runs(w) if len(w) < 2000 else [(0, 12_000, 4)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        row = found[key]
        assert (row.text, row.more, row.n_words) == (text, [key], len(w))
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed_text == " ".join(x for i, x in enumerate(w) if i not in dropped)


def test_no_rows(spark):
    assert collapse_runs(spark.createDataFrame([], "key long, text string")).collect() == []


def test_fewer_periods(spark):
    docs = spark.createDataFrame([("a b c a b c d d d",)], "text string")
    assert [tuple(r) for r in collapse_runs(docs, exponent=2, min_length=3).first().runs] == [(0, 6, 3), (6, 3, 1)]
