"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, return.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where lambdas in ``body`` use it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The words of a text; an empty array for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def total(numbers: Column) -> Column:
    """Sum of an integer array as a long; 0 for an empty one."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, x: a + x)


def bound_batches(spark: SparkSession, size: str = "4m") -> None:
    """Hand Python functions at most ``size`` bytes of rows at a time, beside one row that is longer by itself.

    Spark counts rows, up to 64 MB of them, and a worker holds several copies of what it gets and keeps
    that memory for later stages. The setting is one of the session and stays, as queries run later.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)
