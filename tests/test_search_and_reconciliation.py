"""Keyword search against a direct computation, and the account of rows that silver lacks."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakefolio.jobs import documents, pipeline
from lakefolio.operators.keyword_search import keyword_top_k
from lakefolio.operators import set_scores
from lakefolio.operators.ordering import group_medians
from lakefolio.session import shared_root
from lakefolio.sources.landing import read_landing


def _terms(text):
    return [w.lower() for w in re.findall("[A-Za-z0-9]+", text)] + re.findall("(?=([가-힣]{2}))", text)


def _best_chunks(questions, chunks, k=5):
    bags = {c: Counter(_terms(t)) for c, t in chunks}
    mean = sum(sum(b.values()) for b in bags.values()) / len(bags)
    spread = Counter(t for b in bags.values() for t in b)
    found = set()
    for question, text in questions:
        scores = []
        for chunk, bag in bags.items():
            score = sum(math.log(1 + (len(bags) - spread[t] + 0.5) / (spread[t] + 0.5)) * 2.2 * bag[t]
                        / (bag[t] + 1.2 * (0.25 + 0.75 * sum(bag.values()) / mean)) for t in set(_terms(text)) if t in bag)
            scores.append((-round(score, 9), chunk))
        found |= {(question, i + 1, c, round(-s, 6)) for i, (s, c) in enumerate(sorted(scores)[:k]) if s < 0}
    return found


def _found(rows):
    return {(r.question_id, r.rank, r.chunk_id, round(r.score, 6)) for r in rows.collect()}


def test_keyword_search_on_codes_and_hangul(spark):
    chunks = [("a", "Q10001의 위험도는 높다"), ("b", "q10001 Q10001 fund"), ("c", "위험 fund"), ("d", ""), ("e", "Q100")]
    questions = [(1, "Q10001의 위험도"), (2, " q10001  Q10001 의"), (3, "?!"), (4, "없는말 fund")]
    table = spark.createDataFrame([(c, "f", 1, t) for c, t in chunks], "chunk_id string, source_file string, page_num long, chunk_text string")
    got = keyword_top_k(spark.createDataFrame(questions, "question_id long, question string"), table)
    assert _found(got) == _best_chunks(questions, chunks)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_keyword_search_over_all_chunks(spark, request, folder):
    root = request.getfixturevalue(folder)
    chunks = [(r.chunk_id, r.chunk_text) for r in documents.chunk_ids(spark, root).collect()]
    questions = [(r.question_id, r.question) for r in read_landing(spark, root, "search_questions").collect()]
    assert _found(documents.question_keyword_search(spark, root)) == _best_chunks(questions, chunks)


@pytest.mark.parametrize("skip_own", [False, True])
def test_best_items_over_many_blocks(spark, monkeypatch, skip_own):
    monkeypatch.setattr(set_scores, "SET_ROWS", 3)
    monkeypatch.setattr(set_scores, "WEIGHT_ROWS", 20)
    weights = {(a, b): (3 * i + 5 * j) % 7 / 3 for i, a in enumerate("abcdef") for j, b in enumerate("abcdefghijklmno") if (i + j) % 4}
    sets = {f"s{i}": sorted({"abcdefz"[i % 7], "abcdefz"[i * i % 7], "f"}) for i in range(12)}
    got = set_scores.best_items(spark.createDataFrame(list(sets.items()), "set_id string, keys array<string>"),
                                spark.createDataFrame([(*at, w) for at, w in weights.items()], "key string, item string, weight double"), 4, skip_own)
    want = set()
    for name, keys in sets.items():
        scores = [(-round(sum(weights.get((a, b), 0.0) for a in keys), 9), b) for b in "abcdefghijklmno" if not (skip_own and b in keys)]
        want |= {(name, i + 1, b, -x) for i, (x, b) in enumerate(sorted(scores)[:4]) if x < 0}
    assert set(map(tuple, got.collect())) == want


def test_every_landing_row_is_accounted_for(spark, odd):
    rows = pipeline.layer_reconciliation(spark, odd).collect()
    assert {r.table_name for r in rows} == {"customer_master", "customer_cash_portfolio", "customer_etf_portfolio", "etf_master", "etf_trades"}
    assert all(r.bronze_cnt == r.null_key_cnt + r.repeat_cnt + r.superseded_cnt + r.silver_cnt for r in rows)
    assert sum(r.repeat_cnt for r in rows) > 0
    landed = read_landing(spark, odd, "customer_etf_portfolio").count()
    assert sum(r.bronze_cnt for r in rows if r.table_name == "customer_etf_portfolio") == landed


def test_group_medians(spark):
    shared_root(spark)
    rows = [(1, 4.0), (1, 1.0), (1, 3.0), (2, 1.0), (2, 2.0), (None, 7.0), (None, 7.0)]
    got = group_medians(spark.createDataFrame(rows, "level int, v double"), "level", "v", "m")
    assert {r.level: r.m for r in got.select("level", F.col("m")).collect()} == {1: 3.0, 2: 1.5, None: 7.0}
