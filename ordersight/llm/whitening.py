"""Whitening of embeddings with distributed block matrices.

Vectors are rounded to whole steps, so equal ones can be told exactly. The distinct ones, centred,
form a tall block matrix; its transpose times itself is the scatter matrix, whose eigenvectors
fit on one machine. A second block matrix of all vectors times the whitening matrix projects them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StructField, StructType

from ordersight.llm.saved import saved

STEPS = 256
COMPONENTS = 4
#: Rows of a block, and blocks that are multiplied in one task; they bound a task's memory.
ROWS = 512
TOGETHER = 16

_PLACE = StructType([StructField("row", LongType()), StructField("column", LongType())])
_BLOCKS = StructType([StructField("place", _PLACE), StructField("matrix", MatrixUDT())])
_MATRIX = to_arrow_type(MatrixUDT())
_RESULT = "vec_id {id}, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _numbered(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written once, with numbers from 0 without gaps in ``number``."""
    kept = saved(rows.withColumn("seat", F.monotonically_increasing_id()), name)
    task = F.shiftright("seat", 33)
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = kept.groupBy(task.alias("task")).agg(F.count(F.lit(1)).alias("rows")) \
        .select("task", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    return kept.withColumn("task", task).join(offsets, "task") \
        .withColumn("number", F.col("offset") + F.expr("seat & 8589934591")).drop("task", "seat", "offset")


def _block_matrix(rows: DataFrame, mean: np.ndarray, columns: int) -> BlockMatrix:
    """Blocks of centred vectors, dealt over ``columns`` block columns."""
    width = len(mean)

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        block, table = key[0].as_py(), table.sort_by("number").combine_chunks()
        x = table["x"].combine_chunks().flatten().to_numpy().reshape(-1, width)
        matrix = pa.StructArray.from_arrays(
            [pa.array([1], pa.int8()), pa.array([len(x)], pa.int32()), pa.array([width], pa.int32()),
             pa.array([None], _MATRIX.field("colPtrs").type), pa.array([None], _MATRIX.field("rowIndices").type),
             pa.array([(x - mean).ravel(order="F")], _MATRIX.field("values").type), pa.array([False])], fields=list(_MATRIX))
        place = pa.StructArray.from_arrays([pa.array([block // columns]), pa.array([block % columns])], ["row", "column"])
        return pa.table({"place": place, "matrix": matrix})

    blocks = rows.select(F.expr(f"number div {ROWS}").alias("block"), "number", "x").groupBy("block").applyInArrow(pack, _BLOCKS)
    return BlockMatrix(callMLlibFunc("createBlockMatrix", blocks, ROWS, width, 0, 0), ROWS, width)


def _scatter(fit: DataFrame, mean: np.ndarray, size: int) -> np.ndarray:
    """Transpose times matrix. The tall dimension is split, so no task meets all its blocks."""
    tall = _block_matrix(fit, mean, 1)
    parts = -(-size // (ROWS * TOGETHER))
    product = tall.transpose()._java_matrix_wrapper.call("multiply", tall._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, len(mean), len(mean)).toLocalMatrix().toArray()


def _projected(rows: DataFrame, mean: np.ndarray, whitening: np.ndarray, size: int) -> DataFrame:
    """``number`` and the list of whitened values of every row.

    Blocks lie in a square grid and meet a copy of the whitening matrix in each column, because
    Spark deals the blocks of a product to tasks by rows and columns alike.
    """
    blocks = -(-size // ROWS)
    side = int(np.ceil(np.sqrt(blocks)))
    dealt = rows.repartition(max(1, -(-blocks // TOGETHER)), F.expr(f"number div {ROWS}"))
    small = DenseMatrix(*whitening.shape, whitening.ravel(order="F"))
    copies = rows.sparkSession.sparkContext.parallelize([((i, i), small) for i in range(side)], 1)
    product = _block_matrix(dealt, mean, side).multiply(BlockMatrix(copies, *whitening.shape))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, block in zip(batch.column(0), batch.column(1)):
                row, column = (x.as_py() for x in place.values())
                values = block["values"].values.to_numpy().reshape(whitening.shape[1], -1)
                first = (row * side + column) * ROWS
                yield pa.RecordBatch.from_pydict({
                    "number": pa.array(np.arange(first, first + values.shape[1])),
                    "whitened": pa.FixedSizeListArray.from_arrays(pa.array(values.ravel(order="F")), len(values))
                    .cast(pa.list_(pa.float64()))})

    return callMLlibFunc("getMatrixBlocks", product._java_matrix_wrapper._java_model) \
        .mapInArrow(unpack, "number long, whitened array<double>")


def _deviation(size: int, sums: np.ndarray) -> Column:
    """Sum over dimensions of (n x - S)^2, exact; null where a long can't hold it."""

    @F.arrow_udf(LongType())
    def deviation(x: pa.Array) -> pa.Array:
        gap = size * x.flatten().to_numpy().reshape(-1, len(sums)) - sums
        fits = (gap.astype(np.float64) ** 2).sum(axis=1) < 2.0**63
        return pa.array((gap * gap).sum(axis=1), mask=~fits)

    return deviation("x")


def _identity_error(whitened: DataFrame, components: int) -> float:
    """Largest entry, signs aside, of the rows' covariance minus the identity."""
    w = [F.col("whitened")[i] for i in range(components)]
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    means = whitened.agg(*(F.avg(x) for x in w), *(F.avg(w[i] * w[j]) for i, j in pairs)).first()
    return max(abs(means[components + k] - means[i] * means[j] - (i == j)) for k, (i, j) in enumerate(pairs))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened values of every vector on the first principal components, one row for each.

    Reads ``vec_id`` and ``embedding``, a list of numbers; other columns are ignored. Left out are
    null vectors, those with a null or non-finite entry, and those shorter than the longest. Every
    distinct vector counts once in the fit, however often it occurs; repeated rows stay. Directions
    without any variance have no component, so an empty table or one distinct vector gives no rows.
    """
    spark = vectors.sparkSession
    schema = _RESULT.format(id=vectors.schema["vec_id"].dataType.simpleString())
    entry = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.select("vec_id", entry.alias("entry")).filter(F.col("entry").isNotNull() & finite) \
        .select("vec_id", F.transform("entry", lambda c: F.floor(c * STEPS)).alias("x"))
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    rows = _numbered(rows.filter(F.size("x") == width), "whole_vectors")
    fit = _numbered(rows.groupBy("x").agg(F.min("number").alias("first")), "distinct_vectors")
    sums = fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("sum"), F.count(F.lit(1)).alias("n")).orderBy("pos").collect()
    if not sums:
        return spark.createDataFrame([], schema)
    size, total = sums[0]["n"], np.array([r["sum"] for r in sums], dtype=np.int64)
    values, axes = np.linalg.eigh(_scatter(fit, total / size, size) / size)
    values, axes = values[::-1], axes[:, ::-1]
    used = min(components, int((values > values[0] * width * np.finfo(float).eps).sum())) if values[0] > 0 else 0
    if not used:
        return spark.createDataFrame([], schema)
    whitening = axes[:, :used] / np.sqrt(values[:used])
    projected = _projected(rows, total / size, whitening, rows.count())
    whole = saved(rows.select("number", "vec_id", _deviation(size, total).alias("deviation")).join(projected, "number"), "whitened_vectors")
    error = _identity_error(whole.join(fit.select(F.col("first").alias("number")), "number", "left_semi"), used)
    shares = F.array(*(F.lit(float(v)) for v in values[:used] / values.sum()))
    return whole.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(size).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(float(error)).alias("identity_error"))
