"""Tables found by name, funds named in documents, and the stored vector index."""

import re

import numpy as np
import pytest

from lakefolio.jobs import pipeline
from lakefolio.operators.document_links import document_links
from lakefolio.plans.medallion import GOLD_VIEWS, describe_tables


def test_a_new_session_finds_all_layers_by_name(spark, sf0001):
    found = pipeline.lakehouse_catalog(spark, sf0001, "7").collect()
    tables = {(r.schema_name, r.table_name) for r in found}
    assert len(tables) == 13 and {t for s, t in tables if s == "sch_user7_gold"} == set(GOLD_VIEWS)
    kinds = {(r.schema_name, r.column_name): r.data_type for r in found if r.table_name == "customer_cash_portfolio"}
    assert (kinds["sch_user7_bronze", "cash_amt"], kinds["sch_user7_silver", "cash_amt"]) == ("bigint", "double")
    assert kinds["sch_user7_silver", "_ingestion_ts"] == "timestamp"
    pipeline.lakehouse_catalog(spark, sf0001, "8")
    again = pipeline.lakehouse_catalog(spark, sf0001, "7").collect()  # a new run takes the names over
    assert sorted(map(tuple, again)) == sorted(map(tuple, found))
    assert {r.schema_name for r in describe_tables(spark, ["sch_user8_gold"]).collect()} == {"sch_user8_gold"}


def test_codes_are_found_where_nothing_touches_them(spark):
    codes = ["Q10001", "q10001 ", "A B-1", " X9", "가나", "+", "a\\Eb", ""]
    texts = ["Q10001의", "see q10001 now", "Q100012 xQ10001", "a  b-1, A B-1!", "X9 x9", "- x9", "1가나2 가나", "가나다", "c++ d", "a\\eb", "", "Q10001 a b-12"]
    pages = [(f"/{i}", f"file_{t}.pdf", n, t if n == 2 else "") for i, t in enumerate(texts) for n in (1, 2)] + [("/q", "r.pdf", n, "Q10001 Q10001") for n in (3, 4)]
    found = document_links(spark.createDataFrame(pages, "source_path string, source_file string, page_num long, text string"),
                           spark.createDataFrame([(c, f"name of {c}") for c in codes], "isu_cd string, isu_nm string")).collect()

    def names(text, code):
        return re.search(rf"(?<![a-z0-9]){re.escape(code.lower())}(?![a-z0-9])", text.lower()) is not None

    want = []
    for code in filter(None, codes):
        for path, file in sorted({(p, f) for p, f, _, _ in pages}):
            at = [n for p, _, n, t in pages if p == path and names(t, code)]
            if at or names(file, code):
                want.append((code, f"name of {code}", path, file, names(file, code), len(at), min(at, default=None)))
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_texts_are_never_broadcast_to_find_codes(spark):
    pages = spark.createDataFrame([("/a", "a.pdf", 1, "Q10001 and more")], "source_path string, source_file string, page_num long, text string")
    links = document_links(pages, spark.createDataFrame([("Q10001", "fund")], "isu_cd string, isu_nm string"))
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()
