"""The corpus operators applied to whole tables: one job per operator, ``job(spark, raw_root)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefolio.llm import (
    decontaminate, language, line_quality, personal_data, quality_rank, secret_scan, subwords, url_filter,
    warc)
from lakefolio.llm import spans as sp
from lakefolio.llm.near_duplicates import near_duplicate_groups
from lakefolio.llm.packing import cut_documents, pack
from lakefolio.llm.periodic_runs import collapse_runs
from lakefolio.llm.whitening import whiten
from lakefolio.session import new_run_dir

#: Host, path and verdict of the rules that the page table is judged by.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def documents(spark: SparkSession, raw_root: str) -> DataFrame:
    return spark.read.parquet(f"{raw_root}/documents.parquet")


def clean_lines(spark: SparkSession, raw_root: str) -> DataFrame:
    """Counts and verdict of line-first cleaning for every document."""
    return (line_quality.clean_lines(documents(spark, raw_root).select("doc_id", "text"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "lost_share"))


def url_verdicts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Host, path, deciding rule and verdict for every page's URL."""
    pages = spark.read.parquet(f"{raw_root}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.url_verdicts(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def _span_report(found: DataFrame, spans: str, kinds: tuple[str, ...]) -> DataFrame:
    """Per document: spans counted by kind, the digest of the plain ones, and all of them."""
    column = F.col(spans)
    return found.select("doc_id", *[sp.count_kind(column, k).alias(f"n_{k}") for k in kinds],
                        F.sha2(sp.listing(sp.plain(column)), 256).alias("base_sha256"), sp.listing(column).alias("spans"))


def personal_data_spans(spark: SparkSession, raw_root: str) -> DataFrame:
    """Personal data in every document: counts, digest and places."""
    found = personal_data.find_personal_data(documents(spark, raw_root).select("doc_id", "text"))
    return _span_report(found.select("doc_id", "pii_spans"), "pii_spans", personal_data.KINDS)


def secret_spans(spark: SparkSession, raw_root: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document. Without a ``ledger`` path the run starts a new one below the shared folder."""
    found = secret_scan.scan_versions(documents(spark, raw_root).select("doc_id", "text"),
                                      ledger or new_run_dir(spark, "secret-ledger"))
    return _span_report(found.drop("text"), "secret_spans", ("assign", "access", "hex"))


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def quality_scores(spark: SparkSession, raw_root: str) -> DataFrame:
    """A quality score for every document, learned from the labels outside the held-out third."""
    docs = documents(spark, raw_root).select("doc_id", "text")
    labels = spark.read.parquet(f"{raw_root}/labels.parquet").where(~_held_out(3, 1))
    model = quality_rank.learn_quality(docs, labels)
    return (quality_rank.rank_quality(docs, model)
            .select("doc_id", _held_out(3, 1).alias("held_out"), "score", "predicted"))


def languages(spark: SparkSession, raw_root: str) -> DataFrame:
    """The language of every document, learned outside the held-out quarter."""
    docs = documents(spark, raw_root)
    model = language.learn_languages(docs.where(~_held_out(4, 2)))
    return (language.identify_language(docs.select("doc_id", "text"), model)
            .select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score", "accepted"))


def archived_pages(spark: SparkSession, raw_root: str) -> DataFrame:
    """Write every page to web archives, normalise them, and report each record as read back."""
    folder = new_run_dir(spark, "archives")
    pages = spark.read.parquet(f"{raw_root}/pages.parquet").select("page_id", "url", "html")
    warc.write_archives(warc.plan_revisits(pages, "page_id", "html"), f"{folder}/streams", "page_id", "url", "html")
    warc.normalise_archives(spark, f"{folder}/streams", f"{folder}/archives")
    return warc.read_archives(spark, f"{folder}/archives").select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def benchmark_leaks(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds."""
    benchmark = spark.read.parquet(f"{raw_root}/benchmark.parquet")
    found = decontaminate.mark_leaks(documents(spark, raw_root).select("doc_id", "text"), benchmark)
    return found.select("doc_id", F.explode("leaks").alias("leak")).select(
        "doc_id", F.col("leak.item").alias("item_id"), F.col("leak.coverage").alias("coverage"))


def near_duplicates(spark: SparkSession, raw_root: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest id."""
    return near_duplicate_groups(documents(spark, raw_root).select("doc_id", "text"))


def subword_ids(spark: SparkSession, raw_root: str, model_path: str | None = None) -> DataFrame:
    """Subword ids of every document, and whether they decode to its text."""
    model = model_path or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    return (subwords.encode_texts(documents(spark, raw_root), model, keep=["doc_id"])
            .select("doc_id", "n_tokens", "token_ids", "round_trip"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: its words, its runs, the run with most periods, and digests of all runs and the collapsed text."""
    found = collapse_runs(docs, keep=["doc_id"])
    # most periods first, ties to the earlier start, then to the shorter period
    best = F.array_min(F.transform("runs", lambda r: F.struct(
        (-(r["length"] / r["period"])).alias("periods"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    listing = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id", "n_words", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(listing, 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))


def periodic_runs(spark: SparkSession, raw_root: str) -> DataFrame:
    """The periodic runs of every document."""
    return run_report(documents(spark, raw_root))


def packed_documents(spark: SparkSession, raw_root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document in pieces of at most 2,048 token ids, with the sequence that each is packed into and its place."""
    tokenizer = tokenizer_path or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    return pack(cut_documents(documents(spark, raw_root), tokenizer)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def whitened_embeddings(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every usable embedding on the first four whitened components."""
    found = whiten(spark.read.parquet(f"{raw_root}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))
