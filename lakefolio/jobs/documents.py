"""Document jobs over the extracted prospectus pages."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefolio.functions.dates import ts_literal
from lakefolio.operators import documents as docs
from lakefolio.operators.document_links import document_links
from lakefolio.operators.keyword_search import keyword_top_k
from lakefolio.plans.chunk_log import extend_chunk_log
from lakefolio.plans.layers import silver_tables
from lakefolio.session import new_run_dir, run_clock
from lakefolio.sources.landing import read_landing
from lakefolio.sources.sinks import overwrite_table

DEFAULT_CUTOFF = _dt.datetime(2026, 2, 1, tzinfo=_dt.timezone.utc)


def pages(spark: SparkSession, raw_root: str) -> DataFrame:
    return read_landing(spark, raw_root, "prospectus_pages")


def pdf_text(spark: SparkSession, raw_root: str, before: _dt.datetime | None = None) -> DataFrame:
    """The page table; with ``before``, as extracted before that instant."""
    p = pages(spark, raw_root)
    if before is not None:
        p = p.where(F.col("extracted_at") < ts_literal(before))
    return docs.page_doc_ids(p, run_clock())


def written_pages(spark: SparkSession, raw_root: str, root: str) -> DataFrame:
    """Write ``pdf_text`` below ``root``, overwriting it, and read it back."""
    overwrite_table(pdf_text(spark, raw_root), f"{root}/pdf_text")
    return spark.read.parquet(f"{root}/pdf_text")


def page_doc_ids(spark: SparkSession, raw_root: str) -> DataFrame:
    """The page table, as written: latest extraction per page, stripped text, document id."""
    return written_pages(spark, raw_root, new_run_dir(spark, "page_doc_ids"))


def normalize_text(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each page's text with canonical white space."""
    return docs.normalize_text(pdf_text(spark, raw_root))


def split_paragraphs(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each page's paragraphs, split at blank lines."""
    return docs.split_paragraphs(pdf_text(spark, raw_root))


def split_long_text(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each page's text cut into overlapping windows of at most 1,000 characters."""
    return docs.split_long_text(pdf_text(spark, raw_root))


def chunk_pages(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each page's chunks near 800 characters."""
    return docs.chunk_pages(pdf_text(spark, raw_root))


def chunk_ids(spark: SparkSession, raw_root: str) -> DataFrame:
    """The chunk table with content-based ids, as written, with its change log ``pdf_chunk_changes`` beside it."""
    root = new_run_dir(spark, "chunk_ids")
    overwrite_table(docs.chunk_ids(written_pages(spark, raw_root, root), run_clock()), f"{root}/pdf_chunks")
    extend_chunk_log(spark, pages(spark, raw_root), f"{root}/pdf_chunk_changes")
    return spark.read.parquet(f"{root}/pdf_chunks")


def question_keyword_search(spark: SparkSession, raw_root: str, k: int = 5) -> DataFrame:
    """The five chunks that match each search question's words best."""
    root = new_run_dir(spark, "question_keyword_search")
    overwrite_table(docs.chunk_ids(pdf_text(spark, raw_root), run_clock()), f"{root}/pdf_chunks")
    return keyword_top_k(read_landing(spark, raw_root, "search_questions"), spark.read.parquet(f"{root}/pdf_chunks"), k)


def chunk_change_log(spark: SparkSession, raw_root: str) -> DataFrame:
    """Chunks added and removed by each day's extractions, in an append-only log."""
    return extend_chunk_log(spark, pages(spark, raw_root), f"{new_run_dir(spark, 'chunk_change_log')}/pdf_chunk_changes")


def etf_document_links(spark: SparkSession, raw_root: str) -> DataFrame:
    """The documents and pages that name each ETF's code."""
    master = silver_tables(spark, raw_root).etf_master
    funds = master.groupBy("isu_cd").agg(F.max_by("isu_nm", "bas_dd").alias("isu_nm"))
    return document_links(pdf_text(spark, raw_root), funds)


def page_quality(spark: SparkSession, raw_root: str) -> DataFrame:
    """Pages, empty pages and mean text length per file name."""
    return docs.page_quality(pdf_text(spark, raw_root))


def chunk_length_profile(spark: SparkSession, raw_root: str) -> DataFrame:
    """Summary statistics of chunk lengths."""
    return docs.chunk_length_profile(docs.chunk_ids(pdf_text(spark, raw_root), run_clock()))


def first_page_preview(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each document's first page text."""
    return docs.first_page_preview(pdf_text(spark, raw_root))


def table_changes(spark: SparkSession, raw_root: str,
                  cutoff: _dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Chunk positions inserted, updated or deleted by extractions at or after ``cutoff``."""
    now = run_clock()
    before = docs.chunk_ids(pdf_text(spark, raw_root, before=cutoff), now)
    after = docs.chunk_ids(pdf_text(spark, raw_root), now)
    return docs.table_changes(before, after)
