"""From raw documents to token ids, in five stages.

Each stage takes what the one before kept, as ``(spark, docs, raw_root)``, and returns it with the
columns of the document table; the last one returns token ids. ``run`` writes every stage as
Parquet below the shared folder and reads it again for the next, so a lost executor costs work of
one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefolio.llm import decontaminate, language, near_duplicates, personal_data, subwords
from lakefolio.session import new_run_dir


def keep_known_language(spark: SparkSession, docs: DataFrame, raw_root: str) -> DataFrame:
    """Drop documents without letters and those whose language stays undecided."""
    found = language.identify_language(docs, language.learn_languages(docs))
    return found.where("accepted").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, raw_root: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, raw_root: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return decontaminate.drop_leaked(docs, spark.read.parquet(f"{raw_root}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, raw_root: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count their characters anew."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode_subwords(spark: SparkSession, docs: DataFrame, raw_root: str) -> DataFrame:
    """Token ids of every document, with whether they decode to its text."""
    model = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    return (subwords.encode_texts(docs, model, keep=["doc_id", "lang", "source"])
            .select("doc_id", "lang", "source", "n_tokens", "token_ids", "round_trip"))


STAGES = [
    ("language", keep_known_language),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("subwords", encode_subwords),
]


def run(spark: SparkSession, raw_root: str) -> DataFrame:
    """All stages over the document table; the token ids of what remains."""
    work = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{raw_root}/documents.parquet")
    for name, stage in STAGES:
        path = f"{work}/{name.replace(' ', '-')}"
        stage(spark, docs, raw_root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
