"""Fund documents: extracted pages -> page table -> paragraphs -> chunks -> ids and profiles.

Whitespace canonicalization, paragraph splitting, ids and profiles are Spark
expressions. Only the chunk packing, whose every cut depends on the previous
one, runs as an Arrow-batched pandas UDF over the page text column; the UDF
receives one column and returns an array, and ``posexplode`` turns it into
rows without a shuffle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakefolio.functions import chunking
from lakefolio.functions.dates import ts_literal
from lakefolio.functions.text import WS_CLASS, normalize_whitespace, unicode_strip

PAGE_COLUMNS = ["source_file", "source_path", "page_num", "text", "doc_id", "parsed_at"]
CHUNK_COLUMNS = ["chunk_id", "source_file", "source_path", "page_num", "chunk_seq", "chunk_text",
                 "chunk_char_len", "chunked_at"]


#: How far apart the pages of one extraction may be stamped.
EXTRACTION_WINDOW = _dt.timedelta(hours=1)


def _clock(now: _dt.datetime | None):
    return F.current_timestamp() if now is None else ts_literal(now)


def latest_pages(pages: DataFrame, extraction_window: _dt.timedelta = EXTRACTION_WINDOW) -> DataFrame:
    """The pages of each file's latest extraction, one row per (source_path, page_num).

    Pages of one extraction are stamped one after another, so rows up to
    ``extraction_window`` before a file's latest stamp belong to it. Pages that
    only an earlier extraction had are gone. A page found twice keeps its newest
    row; exact copies collapse.
    """
    latest = pages.groupBy("source_path").agg(F.max("extracted_at").alias("_latest"))
    window = F.make_dt_interval(secs=F.lit(extraction_window.total_seconds()))
    pages = pages.join(latest, "source_path").where(F.col("extracted_at") >= F.col("_latest") - window)
    best = pages.groupBy("source_path", "page_num").agg(
        F.max(F.struct("extracted_at", "source_file", "text")).alias("_p"))
    return best.select(F.col("_p.source_file").alias("source_file"), "source_path", "page_num",
                       F.col("_p.text").alias("text"), F.col("_p.extracted_at").alias("extracted_at"))


def page_doc_ids(pages: DataFrame, now: _dt.datetime | None = None,
                 extraction_window: _dt.timedelta = EXTRACTION_WINDOW) -> DataFrame:
    """The page table: stripped text ('' for NULL), ``doc_id = md5(source_path)``, parse time."""
    latest = latest_pages(pages, extraction_window)
    return latest.select(
        "source_file", "source_path", "page_num",
        F.coalesce(unicode_strip("text"), F.lit("")).alias("text"),
        F.md5(F.col("source_path")).alias("doc_id"),
        _clock(now).alias("parsed_at"))


def normalize_text(pdf_text: DataFrame) -> DataFrame:
    """Canonical white space per page: ``source_path, page_num, text_norm``."""
    return pdf_text.select("source_path", "page_num", normalize_whitespace("text").alias("text_norm"))


def split_paragraphs(pdf_text: DataFrame) -> DataFrame:
    """Paragraphs of each page's normalized text, split at blank lines, 1-based."""
    norm = normalize_text(pdf_text)
    parts = F.split(F.col("text_norm"), rf"(?U)\n{WS_CLASS}*\n")
    kept = F.filter(F.transform(parts, lambda p: unicode_strip(p)), lambda p: F.length(p) > 0)
    return (norm.select("source_path", "page_num", F.posexplode(kept).alias("pos", "paragraph"))
            .select("source_path", "page_num", (F.col("pos") + 1).cast("int").alias("para_seq"),
                    "paragraph"))


@F.pandas_udf(T.ArrayType(T.StringType()))
def _long_windows(text: pd.Series) -> pd.Series:
    return text.map(lambda t: chunking.split_long_text(t or ""))


@F.pandas_udf(T.ArrayType(T.StringType()))
def _chunks(text: pd.Series) -> pd.Series:
    return text.map(lambda t: chunking.chunk_text(t or ""))


def split_long_text(pdf_text: DataFrame) -> DataFrame:
    """Overlapping windows of at most 1,000 characters of each page's normalized text."""
    norm = normalize_text(pdf_text)
    return (norm.select("source_path", "page_num",
                        F.posexplode(_long_windows("text_norm")).alias("pos", "piece"))
            .select("source_path", "page_num", (F.col("pos") + 1).cast("int").alias("piece_seq"),
                    "piece", F.length("piece").cast("int").alias("piece_len")))


def chunk_pages(pdf_text: DataFrame, keep_file: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Chunks of each page: paragraphs packed near 800 characters, long ones windowed,
    short chunks merged into their predecessor. Empty pages give no chunks. ``keep`` names
    further columns to carry along."""
    norm = pdf_text.select(*keep, "source_file", "source_path", "page_num",
                           normalize_whitespace("text").alias("text_norm"))
    rows = norm.where(F.length("text_norm") > 0).select(
        *keep, "source_file", "source_path", "page_num",
        F.posexplode(_chunks("text_norm")).alias("pos", "chunk_text"))
    out = rows.select(*keep, "source_file", "source_path", "page_num",
                      (F.col("pos") + 1).cast("bigint").alias("chunk_seq"), "chunk_text",
                      F.length("chunk_text").cast("bigint").alias("chunk_char_len"))
    return out if keep_file else out.drop("source_file")


def chunk_id(path="source_path", page="page_num", seq="chunk_seq", text="chunk_text"):
    """MD5 of path, page, sequence and text joined by '||', NULL parts as ''."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (path, page, seq, text)]
    return F.md5(F.concat_ws("||", *parts))


def chunk_ids(pdf_text: DataFrame, now: _dt.datetime | None = None) -> DataFrame:
    """The chunk table: content-based ``chunk_id`` and the chunking time."""
    chunks = chunk_pages(pdf_text, keep_file=True)
    return chunks.select(chunk_id().alias("chunk_id"), "source_file", "source_path", "page_num",
                         "chunk_seq", "chunk_text", "chunk_char_len",
                         _clock(now).alias("chunked_at"))


def page_quality(pdf_text: DataFrame) -> DataFrame:
    """Per file name: pages, empty pages and mean text length (empty pages count as 0)."""
    n = F.length("text")
    return pdf_text.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("page_cnt"),
        F.count(F.when(n == 0, 1)).alias("empty_page_cnt"),
        F.avg(n).cast("double").alias("avg_char_len"))


def chunk_length_profile(chunks: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of chunk lengths.

    Exact quartiles use ``percentile``, which keeps one counter per distinct
    length (bounded by the maximum chunk size), merged across tasks.
    """
    n = F.col("chunk_char_len").cast("double")
    q = F.percentile(n, [0.25, 0.5, 0.75])
    agg = chunks.agg(F.count(n).alias("chunk_cnt"), F.avg(n).alias("mean_len"),
                     F.stddev_samp(n).alias("std_len"), F.min(n).alias("min_len"),
                     q.alias("_q"), F.max(n).alias("max_len"))
    return agg.select("chunk_cnt", "mean_len", "std_len", "min_len",
                      F.col("_q")[0].alias("p25_len"), F.col("_q")[1].alias("p50_len"),
                      F.col("_q")[2].alias("p75_len"), "max_len")


def first_page_preview(pdf_text: DataFrame) -> DataFrame:
    """Each document's page-1 text ('' when it has no page 1)."""
    return pdf_text.groupBy("source_path").agg(
        F.max("source_file").alias("source_file"),
        F.coalesce(F.max(F.when(F.col("page_num") == 1, F.col("text"))), F.lit("")).alias("first_page_text"))


def table_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Inserted, updated and deleted chunk positions between two chunk tables."""
    pos = ["source_path", "page_num", "chunk_seq"]
    b = before.select(*pos, F.col("chunk_id").alias("old_chunk_id"))
    a = after.select(*pos, F.col("chunk_id").alias("new_chunk_id"))
    j = b.join(a, pos, "full_outer")
    kind = (F.when(F.col("old_chunk_id").isNull(), "insert")
            .when(F.col("new_chunk_id").isNull(), "delete").otherwise("update"))
    return (j.where(~F.col("old_chunk_id").eqNullSafe(F.col("new_chunk_id")))
            .select(*pos, kind.alias("change_type"), "old_chunk_id", "new_chunk_id"))
