"""Embeddings projected on their principal components, each scaled to unit variance.

Vectors that point mostly the same way compare poorly by cosine. Whitening takes that away: it centres
the vectors and scales the directions in which they vary most. Entries are first rounded down to steps
of ``1 / 256``, so that sums over them are exact whatever the order in which Spark adds them up.

The centred vectors become the row blocks of a distributed matrix (MLlib's ``BlockMatrix``). Its
transpose times itself gives the scatter, a small square matrix, whose eigenvectors are found on the
driver. The matrix times these, scaled, gives the whitened rows. Each distinct vector counts once for
the scatter, so copies do not pull the components their way.

Rows whose vector is null, empty, or holds null or non-finite entries are left out, and so are those
of another length than most. Rows with equal keys are each whitened. A component without variance has
null instead of whitened values. An empty table gives an empty result.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakefolio.session import new_run_dir

STEPS = 256
#: Vectors in a block of the distributed matrix.
BLOCK_ROWS = 1024


def rounded_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """The usable rows, with a column ``x``: their entries in steps of ``1 / STEPS``, as longs."""
    v = F.col(f"`{vector}`").cast("array<double>")
    finite = F.forall(v, lambda c: F.coalesce(F.abs(c) < math.inf, F.lit(False)) & ~F.isnan(c))
    usable = rows.where((F.size(v) > 0) & finite)
    common = usable.groupBy(F.size(v).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return usable.where(F.size(v) == (common.n if common else 0)).withColumn(
        "x", F.transform(v, lambda c: F.floor(STEPS * c).cast("long")))


def _in_blocks(rows: DataFrame, names: list[str]) -> DataFrame:
    """``part, turn`` and the columns ``names`` as lists: the rows of each partition in blocks of ``BLOCK_ROWS``."""
    fields = [rows.schema[n] for n in names]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, turn, waiting = TaskContext.get().partitionId(), 0, []
        for batch in itertools.chain(batches, [None]):
            waiting += [] if batch is None else [batch]
            while waiting and (batch is None or sum(b.num_rows for b in waiting) >= BLOCK_ROWS):
                table = pa.Table.from_batches(waiting).combine_chunks()
                block, waiting = table.slice(0, BLOCK_ROWS), table.slice(BLOCK_ROWS).to_batches()
                if block.num_rows:
                    lists = [pa.ListArray.from_arrays([0, block.num_rows], block.column(n).combine_chunks()) for n in names]
                    yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([turn], pa.int32()), *lists], ["part", "turn", *names])
                    turn += 1

    return rows.select(*names).mapInArrow(cut, T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("turn", T.IntegerType()),
        *[T.StructField(f.name, T.ArrayType(f.dataType)) for f in fields]]))


def _matrix(blocks: DataFrame, mean: np.ndarray) -> BlockMatrix:
    """The vectors ``x`` of ``blocks`` less their mean, as a distributed matrix; rows that a block lacks are zero."""
    parts, turns = (n or 0 for n in blocks.agg(F.max("part") + 1, F.max("turn") + 1).first())

    def block(row: Row) -> tuple[tuple[int, int], DenseMatrix]:
        values = np.zeros((BLOCK_ROWS, len(mean)))
        values[:len(row.x)] = np.array(row.x, float) - mean
        return (row.turn * parts + row.part, 0), DenseMatrix(*values.shape, values.ravel("F"))

    return BlockMatrix(blocks.select("part", "turn", "x").rdd.map(block), BLOCK_ROWS, len(mean), parts * turns * BLOCK_ROWS, len(mean))


def _scatter(matrix: BlockMatrix, splits: int) -> np.ndarray:
    """The transpose of ``matrix`` times itself. Its single block is summed up from ``splits`` tasks."""
    left, right = matrix.transpose(), matrix
    # the Python method has no argument for the number of splits
    product = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock).toLocalMatrix().toArray()


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 4) -> DataFrame:
    """``key``, ``component`` from 1, ``whitened`` and the figures of the fit, for each usable row and component.

    ``n`` is the number of distinct vectors and ``explained`` the share of their variance that the
    component has. ``deviation`` is the squared distance of a rounded vector from their mean, in steps and
    times ``n`` squared, exactly. ``identity_error`` is the largest entry by which the covariance of the
    whitened distinct vectors differs from the identity.
    """
    spark = rows.sparkSession
    work = new_run_dir(spark, "whitening")

    def stored(name: str, made: DataFrame) -> DataFrame:
        made.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    kind = rows.schema[key].dataType.simpleString()
    blocks = stored("blocks", _in_blocks(rounded_vectors(rows.select(F.col(f"`{key}`").alias("key"), F.col(f"`{vector}`").alias("vector")), "vector"), ["key", "x"]))
    placed = blocks.select("part", "turn", F.posexplode("x").alias("place", "x"))
    # copies are counted before they are shuffled, so a vector in most rows lands in no task whole
    distinct = stored("distinct", placed.groupBy("x").agg(F.min(F.struct("part", "turn", "place")).alias("first")))
    sums = [r[0] for r in distinct.select(F.posexplode("x").alias("i", "c")).groupBy("i").agg(F.sum("c")).orderBy("i").select("sum(c)").collect()]
    n = distinct.count()
    if not n:
        return spark.createDataFrame([], f"{key} {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    mean = np.array([s / n for s in sums])
    splits = int(spark.conf.get("spark.sql.shuffle.partitions"))
    variances, vectors = np.linalg.eigh(_scatter(_matrix(stored("fit", _in_blocks(distinct, ["x"])), mean), splits) / n)
    total, top = variances.sum(), np.argsort(-variances, kind="stable")[:components]
    found = [i for i in top if variances[i] > 1e-12 * total]
    scaled = vectors[:, found] / np.sqrt(variances[found]) if found else np.zeros((len(mean), 1))

    matrix = _matrix(blocks, mean)
    weights = spark.sparkContext.parallelize([((0, 0), DenseMatrix(*scaled.shape, scaled.ravel("F")))], 1)
    projected = matrix.multiply(BlockMatrix(weights, *scaled.shape, *scaled.shape)).blocks.map(
        lambda block: (block[0][0], block[1].toArray().tolist()))
    parts = matrix.numRows() // BLOCK_ROWS // (blocks.agg(F.max("turn")).first()[0] + 1)
    fits = F.array(*[F.lit(int(s)).cast("long") for s in sums])
    # the square of n * x - sums, as three exact sums
    squared = F.transform("x", lambda x: (
        F.lit(n).cast("decimal(19,0)") * n * F.aggregate(x, F.lit(0).cast("long"), lambda a, c: a + c * c)
        - F.lit(2 * n).cast("decimal(19,0)") * F.aggregate(F.zip_with(x, fits, lambda c, s: c * s), F.lit(0).cast("long"), lambda a, c: a + c)
        + F.lit(sum(int(s) ** 2 for s in sums)).cast("decimal(38,0)")).cast("decimal(38,0)"))
    known = blocks.select((F.col("turn") * parts + F.col("part")).alias("block"), "part", "turn", "key", squared.alias("deviation"))
    whitened = (known.join(spark.createDataFrame(projected, "block int, w array<array<double>>"), "block")
                .select("part", "turn", F.posexplode(F.arrays_zip("key", "deviation", F.slice("w", F.lit(1), F.size("key")).alias("w"))).alias("place", "row"))
                .select("part", "turn", "place", "row.*"))
    firsts = distinct.select("first.*", F.lit(True).alias("first"))
    whitened = stored("whitened", whitened.join(firsts, ["part", "turn", "place"], "left").select("key", "deviation", "w", "first"))

    pairs = [(i, j) for i in range(len(found)) for j in range(i, len(found))]
    w = [F.get("w", i) for i in range(len(found))]
    means = whitened.where("first").agg(F.lit(0.0), *[F.avg(c) for c in w], *[F.avg(w[i] * w[j]) for i, j in pairs]).first()
    errors = [abs(means[1 + len(w) + k] - means[1 + i] * means[1 + j] - (i == j)) for k, (i, j) in enumerate(pairs)]
    explained = F.array(*[F.lit(float(variances[i] / total) if total else None).cast("double") for i in top])
    each = F.transform(explained, lambda e, i: F.struct((i + 1).alias("component"), F.when(i < len(found), F.get("w", i)).alias("whitened"), e.alias("explained")))
    return whitened.select(F.col("key").alias(key), F.lit(n).cast("long").alias("n"), "deviation", F.explode(each).alias("each")).select(
        key, "each.component", "n", "deviation", "each.whitened", "each.explained", F.lit(max(errors, default=0.0)).alias("identity_error"))
