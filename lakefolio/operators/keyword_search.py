"""Search by words: the BM25 score over ASCII words and pairs of Hangul syllables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakefolio.operators.set_scores import best_items
from lakefolio.session import new_run_dir
from lakefolio.sources.sinks import overwrite_table

#: How soon repeats of a term stop counting, and how much long texts are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def terms(text: Column) -> Column:
    """Runs of ASCII letters and digits in lower case, and each two adjacent Hangul syllables, repeats included."""
    words = F.transform(F.regexp_extract_all(text, F.lit("([A-Za-z0-9]+)"), 1), lambda w: F.lower(w))
    return F.concat(words, F.regexp_extract_all(text, F.lit("(?=([가-힣]{2}))"), 1))


def keyword_top_k(questions: DataFrame, chunks: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` chunks that match each question's words best; fewer if fewer match at all.

    ``chunks`` is read three times and should be a written table. Only terms that a question has are counted, and each
    chunk's repeats are added up before anything is shuffled by term. Questions with the same terms are searched once.
    """
    work = new_run_dir(questions.sparkSession, "keyword_search")

    def stored(name: str, rows: DataFrame) -> DataFrame:
        overwrite_table(rows, f"{work}/{name}")
        return rows.sparkSession.read.parquet(f"{work}/{name}")

    own = F.array_sort(F.array_distinct(terms(F.col("question"))))
    asked = stored("asked", questions.select("question_id", own.alias("keys")).where(F.size("keys") > 0)
                   .withColumn("set_id", F.md5(F.array_join("keys", " "))))
    sets = asked.select("set_id", "keys").dropDuplicates(["set_id"])
    sized = chunks.select("chunk_id", terms(F.coalesce("chunk_text", F.lit(""))).alias("terms"))
    total, mean = sized.agg(F.count("*"), F.avg(F.size("terms"))).first()
    wanted = sets.select(F.explode("keys").alias("term")).distinct()
    postings = stored("postings", sized.select("chunk_id", F.size("terms").alias("length"), F.explode("terms").alias("term"))
                      .groupBy("term", "chunk_id", "length").agg(F.count("*").alias("f")).join(wanted, "term", "left_semi"))
    spread = postings.groupBy("term").agg(F.count("*").alias("n"))
    rarity = F.log(1 + (F.lit(total) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    held_back = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(mean or 1.0))
    weight = rarity * (SATURATION + 1) * F.col("f") / (F.col("f") + held_back)
    weights = stored("weights", postings.join(spread, "term").select(F.col("term").alias("key"), F.col("chunk_id").alias("item"), weight.alias("weight")))
    best = best_items(sets, weights, k).withColumnRenamed("item", "chunk_id")
    return asked.join(best, "set_id").join(chunks.hint("merge"), "chunk_id").select(
        "question_id", "rank", "chunk_id", "source_file", "page_num", "chunk_text", "score")
