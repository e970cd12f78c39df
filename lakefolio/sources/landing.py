"""Readers for landing tables, layer tables and dated snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from lakefolio.functions.dates import day_before
from lakefolio.schemas import LANDING_SCHEMAS, RAW_SCHEMAS


def table_path(root: str, table_name: str, fmt: str = "parquet") -> str:
    """Where a named table lives under ``root``: ``{root}/{name}.{fmt}``."""
    return f"{root.rstrip('/')}/{table_name}.{fmt}"


def declared_schema(table_name: str) -> T.StructType:
    """The declared schema of a landing or raw table; unknown names raise ``ValueError``."""
    if table_name in LANDING_SCHEMAS:
        return LANDING_SCHEMAS[table_name]
    if table_name in RAW_SCHEMAS:
        return RAW_SCHEMAS[table_name]
    known = ", ".join(sorted([*LANDING_SCHEMAS, *RAW_SCHEMAS]))
    raise ValueError(f"unknown landing table '{table_name}'; known tables: {known}")


def _check_stored_types(stored: T.StructType, declared: T.StructType, where: str) -> None:
    found = {f.name: f.dataType for f in stored.fields}
    for f in declared.fields:
        t = found.get(f.name)
        if t is not None and t != f.dataType:
            raise TypeError(
                f"{where}: column '{f.name}' is stored as {t.simpleString()}, "
                f"declared {f.dataType.simpleString()}")


def read_declared(spark: SparkSession, path: str, schema: T.StructType,
                  fmt: str = "parquet", check_types: bool = True) -> DataFrame:
    """Read ``path`` with ``schema``; a stored column of another type is an error.

    The stored types come from file metadata only (no data is scanned). The
    declared schema is then imposed, so nothing is inferred or re-typed.
    """
    if check_types and fmt in ("parquet", "orc"):
        stored = spark.read.format(fmt).load(path).schema
        _check_stored_types(stored, schema, path)
    return spark.read.schema(schema).format(fmt).load(path).select(*schema.fieldNames())


def read_landing(spark: SparkSession, root: str, table_name: str,
                 fmt: str = "parquet") -> DataFrame:
    """Read one named landing (or raw) table below ``root`` with its declared schema."""
    schema = declared_schema(table_name)
    return read_declared(spark, table_path(root, table_name, fmt), schema, fmt)


def read_table(spark: SparkSession, path_or_name: str, fmt: str = "parquet") -> DataFrame:
    """Read a layer table by catalog name, or by path when it contains a slash."""
    if "/" in path_or_name:
        return spark.read.format(fmt).load(path_or_name)
    return spark.table(path_or_name)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder or file exists at ``path`` (through the Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType, run_date: str,
                  fmt: str = "parquet") -> DataFrame:
    """Rows of the day before ``run_date``: the prior state a daily step starts from.

    A missing table means no prior state (an empty frame); any other read
    failure propagates. The date filter reaches the scan, and prunes partitions
    when the table is partitioned by ``bas_dd``.
    """
    prev = day_before(run_date)
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    try:
        df = read_declared(spark, path, schema, fmt)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    return df.where(F.col("bas_dd") == F.lit(prev))
