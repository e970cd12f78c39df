"""Which documents name which funds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _folded(text: str) -> Column:
    return F.translate(text, UPPER, LOWER)


def _keys(text: Column) -> Column:
    """Each run of ASCII letters and digits in a folded text, and each other character."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("([a-z0-9]+|(?s:.))"), 1))


def document_links(pages: DataFrame, funds: DataFrame) -> DataFrame:
    """One row per fund (``isu_cd, isu_nm``) and document that names its code in the file name or on a page.

    A code counts where no ASCII letter or digit touches it, in any case of ASCII letters. Its first run of
    letters and digits then stands alone in the text as well, so codes and texts meet by an equality of
    such runs, and only where they meet is the text searched for the whole code. The runs are listed without
    their text, which would multiply it by its number of words, and merge joins keep all texts off the driver.
    """
    code = F.concat(F.lit(r"(?<![a-z0-9])\Q"), F.replace(_folded("isu_cd"), F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![a-z0-9])"))
    # a run where the code has one, as it is rarer than a single mark
    first = F.coalesce(F.nullif(F.regexp_extract(_folded("isu_cd"), "[a-z0-9]+", 0), F.lit("")), F.substring(_folded("isu_cd"), 1, 1))
    wanted = funds.where("isu_cd != ''").select("isu_cd", "isu_nm", first.alias("key"), code.alias("pattern"))
    texts = pages.select("source_path", "source_file", "page_num", _folded("text").alias("text")).unionByName(
        pages.groupBy("source_path").agg(F.max("source_file").alias("source_file")).select(
            "source_path", "source_file", F.lit(None).cast("long").alias("page_num"), _folded("source_file").alias("text")))
    place = F.struct("source_path", "page_num")
    met = (texts.select(place.alias("place"), F.explode(_keys(F.col("text"))).alias("key")).join(wanted.hint("merge"), "key")
           .groupBy("place").agg(F.collect_list(F.struct("isu_cd", "isu_nm", "pattern")).alias("funds")))
    named = (texts.withColumn("place", place).join(met.hint("merge"), "place").withColumn("fund", F.explode("funds"))
             .where(F.regexp_like("text", F.col("fund.pattern"))).select("source_path", "source_file", "page_num", "fund.*"))
    return named.groupBy("isu_cd", "source_path").agg(
        F.first("isu_nm").alias("isu_nm"), F.max("source_file").alias("source_file"),
        F.bool_or(F.col("page_num").isNull()).alias("in_file_name"), F.count("page_num").alias("page_cnt"),
        F.min("page_num").alias("first_page")).select(
            "isu_cd", "isu_nm", "source_path", "source_file", "in_file_name", "page_cnt", "first_page")
