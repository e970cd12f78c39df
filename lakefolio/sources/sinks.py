"""Writers for layer tables: append, overwrite, one-partition replace and insert-only merge.

Tables are plain Parquet folders. Spark's file commit protocol publishes a
job's files only when the job succeeds, so a retried task or a failed job
leaves no partial output behind.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                 fmt: str = "parquet") -> None:
    """Append rows; with ``partition_by`` each date lands in its own folder.

    Rows are rebalanced by the partition columns first, so each folder gets a
    few large files instead of one small file per task.
    """
    writer_df = df.hint("rebalance", *partition_by) if partition_by else df
    w = writer_df.write.mode("append").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                    fmt: str = "parquet") -> None:
    """Replace the whole table, schema included."""
    writer_df = df.hint("rebalance", *partition_by) if partition_by else df
    w = writer_df.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def replace_partitions(df: DataFrame, path: str, column: str, values: Iterable[str],
                       fmt: str = "parquet") -> None:
    """Idempotently rewrite the partitions ``column in values`` and leave the others.

    A row whose partition value is not in ``values`` fails the write instead of
    silently replacing another partition. A value without rows keeps its
    partition as it is (dynamic overwrite only touches partitions it writes).
    """
    values = sorted(set(values))
    guarded = df.withColumn(
        column,
        F.when(F.col(column).isin(values), F.col(column)).otherwise(
            F.raise_error(F.concat(F.lit(f"row outside the partitions being replaced: {column}="),
                                   F.coalesce(F.col(column), F.lit("NULL"))))))
    (guarded.hint("rebalance", column).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).format(fmt).save(path))


def existing_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or None without one; a folder that a first write left without data counts as none."""
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def merge_insert_only(spark: SparkSession, source: DataFrame, target_path: str,
                      keys: Sequence[str], fmt: str = "parquet") -> DataFrame:
    """Insert the source rows whose key the target lacks; create the target if absent.

    Existing keys keep their row (a late correction is ignored). The source is
    taken as is, so it should already hold one row per key. Keys with a NULL
    part never match. Returns the rows that were inserted.
    """
    target = existing_table(spark, target_path, fmt)
    if target is None:
        overwrite_table(source, target_path, fmt=fmt)
        return spark.read.format(fmt).load(target_path)
    new_rows = source.join(target.select(*keys), list(keys), "left_anti").select(*source.columns)
    append_table(new_rows, target_path, fmt=fmt)
    return new_rows
