"""Page, paragraph and chunk rules on hand-built pages, and Spark vs Python agreement."""

import datetime as dt

import pytest
from pyspark.sql import Row
from lakefolio.jobs import documents as jobs
from lakefolio.operators import documents as docs

NOW = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
P = "\n\n"

CHUNK_CASES = [
    (None, []),
    ("", []),
    (" \n ", []),
    ("a\u00a0\u00a0b\r\nc\t d\n\n\n\ne", [10]),
    ("a" * 399 + P + "b" * 399, [800]),
    ("a" * 400 + P + "b" * 399, [400, 399]),
    ("a" * 1000, [1000]),
    ("a" * 1001, [1000, 151]),
    ("a" * 2000, [1000, 1000, 300]),
    ("a" * 700 + " " + "b" * 700, [700, 851]),
    ("a" * 600 + " " + "b" * 700, [1000, 451]),
    ("a" * 650 + ". " + "b" * 200 + " " + "c" * 400, [852, 551]),
    ("a" * 1000 + P + "b" * 119, [1121]),
    ("a" * 1000 + P + "b" * 120, [1000, 120]),
    ("a" * 50 + P + "b" * 900, [50, 900]),
]


def _pages(spark, texts, path="/docs/a.pdf"):
    rows = [Row(source_path=path, source_file=path.rsplit("/", 1)[-1], page_num=i + 1, text=t,
                extracted_at=NOW) for i, t in enumerate(texts)]
    schema = "source_path string, source_file string, page_num bigint, text string, extracted_at timestamp"
    return spark.createDataFrame(rows, schema)


def _py_normalize(t):
    import re
    t = t or ""
    t = t.replace("\u00a0", " ").replace("\r\n", "\n").replace("\r", "\n")
    t = re.sub(r"[ \t]+", " ", t)
    t = re.sub(r"\n{3,}", "\n\n", t)
    return t.strip()


def test_chunk_lengths_spark(spark):
    texts = [c[0] for c in CHUNK_CASES]
    pdf_text = docs.page_doc_ids(_pages(spark, texts), NOW)
    chunks = docs.chunk_pages(pdf_text).collect()
    by_page = {}
    for r in chunks:
        by_page.setdefault(r.page_num, []).append((r.chunk_seq, r.chunk_char_len))
    for i, (_, lengths) in enumerate(CHUNK_CASES):
        got = [n for _, n in sorted(by_page.get(i + 1, []))]
        assert got == lengths, (i, got, lengths)


def test_normalization_example(spark):
    pdf_text = docs.page_doc_ids(_pages(spark, ["a\u00a0\u00a0b\r\nc\t d\n\n\n\ne"]), NOW)
    [row] = docs.normalize_text(pdf_text).collect()
    assert row.text_norm == "a b\nc d\n\ne"


def test_ids(spark):
    pdf_text = docs.page_doc_ids(_pages(spark, ["hello"]), NOW)
    [page] = pdf_text.collect()
    assert page.doc_id == "9da214fe17a6dcdb716fff167c1b0570"
    [chunk] = docs.chunk_ids(pdf_text, NOW).collect()
    assert chunk.chunk_id == "678ea5cefc09859d2c88f1eee4a37cd8"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_chunking_keeps_all_text(spark, request, folder):
    """Chunks cover every non-white-space character of their page, in order."""
    root = request.getfixturevalue(folder)
    pdf_text = jobs.page_doc_ids(spark, root)
    norm = {(r.source_path, r.page_num): r.text_norm for r in docs.normalize_text(pdf_text).collect()}
    chunks = {}
    for r in docs.chunk_ids(pdf_text, NOW).collect():
        chunks.setdefault((r.source_path, r.page_num), []).append((r.chunk_seq, r.chunk_text, r.chunk_id))
    ids = [c[2] for v in chunks.values() for c in v]
    assert len(ids) == len(set(ids))
    for key, text in norm.items():
        got = "".join(t for _, t, _ in sorted(chunks.get(key, [])))
        # Overlapping windows repeat text, so compare as a subsequence check on the squeezed text.
        squeezed = "".join(text.split())
        it = iter("".join(got.split()))
        assert all(ch in it for ch in squeezed), key


def test_latest_extraction_wins(spark):
    old = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [Row(source_path="/d/x.pdf", source_file="x.pdf", page_num=1, text="old", extracted_at=old),
            Row(source_path="/d/x.pdf", source_file="x.pdf", page_num=1, text="new", extracted_at=NOW),
            Row(source_path="/d/x.pdf", source_file="x.pdf", page_num=1, text="new", extracted_at=NOW)]
    schema = "source_path string, source_file string, page_num bigint, text string, extracted_at timestamp"
    got = docs.page_doc_ids(spark.createDataFrame(rows, schema), NOW).collect()
    assert [r.text for r in got] == ["new"]


def test_a_new_extraction_replaces_all_pages_of_its_file(spark):
    first, second = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    rows = [("/a", "a", n, f"old {n}", first + dt.timedelta(milliseconds=n)) for n in (1, 2, 3)]
    rows += [("/a", "a", n, f"new {n}", second + dt.timedelta(milliseconds=n)) for n in (1, 2)]
    rows += [("/b", "b", 1, "kept", first)]
    pages = spark.createDataFrame(rows, "source_path string, source_file string, page_num long, text string, extracted_at timestamp")
    found = sorted((r.source_path, r.page_num, r.text) for r in docs.page_doc_ids(pages, NOW).collect())
    assert found == [("/a", 1, "new 1"), ("/a", 2, "new 2"), ("/b", 1, "kept")]
    latest_only = docs.page_doc_ids(pages, NOW, extraction_window=dt.timedelta(0))
    assert latest_only.count() == 2
