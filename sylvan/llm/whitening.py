"""Whitening of embeddings: uncorrelated components of equal variance.

Embeddings repeat, as texts do.  Entries are cut to a grid, equal vectors are joined into one
row with their number, and the fit and the projection work on these distinct vectors.
The results then go back to all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .store import stored, table

#: Steps of the grid in one unit.
STEPS = 64
COMPONENTS = 16
#: A vector with an entry beyond this is left out, like one with an infinite entry.
LARGEST = float(1 << 24)
#: Directions with less than this share of the greatest variance hold rounding errors only.
LEAST_VARIANCE = 1e-12

RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def on_grid(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", steps: int = STEPS) -> DataFrame:
    """Identifier and grid vector ``x`` of each row whose entries are all finite numbers."""
    entries = F.transform(embedding, lambda c: c.cast("double"))
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), entries.alias("entries"))
    # NaN is greater than any number here
    usable = F.forall("entries", lambda c: c.isNotNull() & (F.abs(c) < LARGEST))
    return rows.where((F.size("entries") > 0) & usable).select(
        "vec_id", F.transform("entries", lambda c: F.floor(steps * c).cast("int")).alias("x"))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def totals(vectors: DataFrame, column: str, size: int, kind: str = "long") -> tuple[int, np.ndarray]:
    """Sum of the weights, and the weighted sum of each entry of ``column``; exact for whole numbers."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, weight = np.zeros(size, np.int64 if kind == "long" else np.float64), 0
        for batch in batches:
            weights = batch.column(1).to_numpy()
            total += (weights[:, None] * _matrix(batch.column(0), size)).sum(axis=0)
            weight += int(weights.sum())
        yield pa.RecordBatch.from_pydict({"i": pa.array(range(size), pa.int32()), "total": total, "weight": [weight] * size})

    found = (vectors.select(column, "weight").mapInArrow(add, f"i int, total {kind}, weight long")
             .groupBy("i").agg(F.sum("total").alias("total"), F.sum("weight").alias("weight")).orderBy("i").toArrow())
    return (found["weight"][0].as_py() if len(found) else 0), found["total"].to_numpy()


def differences(x: np.ndarray, n: int, total: np.ndarray) -> np.ndarray:
    """``n * x - total`` without rounding: n times each vector's distance from the mean."""
    if x.dtype.kind == "f":
        return n * x - total
    if n * int(np.abs(x).max(initial=1)) + int(np.abs(total).max(initial=0)) < 1 << 62:
        return n * x.astype(np.int64) - total
    return n * x.astype(object) - total.astype(object)


def covariance(vectors: DataFrame, column: str, n: int, total: np.ndarray) -> np.ndarray:
    """Weighted covariance of ``column`` with divisor ``n``, from products of centred vectors."""
    size = len(total)
    upper = np.triu_indices(size)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            centred = (differences(_matrix(batch.column(0), size), n, total) / n).astype(np.float64)
            products += centred.T @ (batch.column(1).to_numpy()[:, None] * centred)
        yield pa.RecordBatch.from_pydict({"i": upper[0].astype(np.int32), "j": upper[1].astype(np.int32), "v": products[upper]})

    found = (vectors.select(column, "weight").mapInArrow(multiply, "i int, j int, v double")
             .groupBy("i", "j").agg(F.sum("v").alias("v")).toArrow())  # half a matrix, whatever the number of vectors
    matrix = np.zeros((size, size))
    i, j, values = (found[name].to_numpy() for name in ("i", "j", "v"))
    matrix[i, j] = matrix[j, i] = values / n
    return matrix


def principal_axes(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest variances in falling order, at most ``most``, and their unit directions as columns."""
    variances, axes = np.linalg.eigh(matrix)
    variances, axes = variances[::-1][:most], axes[:, ::-1][:, :most]
    used = variances > LEAST_VARIANCE * max(variances[0], 0)
    return variances[used], axes[:, used]


def squared_lengths(rows: np.ndarray) -> pa.Array:
    """Exact squared lengths of whole-number rows; missing where a 64-bit integer can't hold one."""
    if rows.dtype != object and int(np.abs(rows).max(initial=0)) ** 2 * rows.shape[1] < 1 << 63:
        return pa.array((rows * rows).sum(axis=1), pa.int64())
    exact = (rows.astype(object) ** 2).sum(axis=1)
    return pa.array([int(v) if v < 1 << 63 else None for v in exact], pa.int64())


def whiten(vectors: DataFrame, components: int = COMPONENTS, by_copies: bool = False, steps: int = STEPS,
           vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """One row per usable vector and component: its whitened value, and how good the fit is.

    Each distinct grid vector counts once in the fit, or as often as it occurs with
    ``by_copies``.  ``n`` is the sum of these weights, ``deviation`` the squared distance
    from the mean in units of a grid step divided by ``n`` (missing beyond 64 bits),
    ``explained`` the component's share of the variance, and ``identity_error`` how far the
    covariance of the whitened vectors is from the identity.

    Left out are vectors that are missing or hold a missing, infinite or very large entry,
    and those of another length than most.  Directions without variance give no component,
    so that equal vectors alone give no rows, and neither does an empty table.  Repeated
    rows and missing identifiers are kept.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = on_grid(vectors, vec_id, embedding, steps)
    distinct = stored(rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("size")).agg(F.sum("copies").alias("copies"))
    common = lengths.orderBy(F.desc("copies"), F.desc("size")).first()
    if common is None:
        return spark.createDataFrame([], RESULT)
    size = common["size"]
    distinct = distinct.where(F.size("x") == size).withColumn("weight", F.col("copies") if by_copies else F.lit(1).cast("long"))
    n, total = totals(distinct, "x", size)
    matrix = covariance(distinct, "x", n, total)
    variances, axes = principal_axes(matrix, components)
    if not len(variances):
        return spark.createDataFrame([], RESULT)
    projection = axes / np.sqrt(variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = differences(_matrix(batch.column(0), size), n, total)
            values = (away / n).astype(np.float64) @ projection
            places = pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), squared_lengths(away), pa.ListArray.from_arrays(places, values.ravel())],
                ["x", "weight", "deviation", "whitened"])

    whitened = stored(distinct.select("x", "weight").mapInArrow(
        project, "x array<int>, weight long, deviation long, whitened array<double>"), "whitened-vectors")
    back = covariance(whitened, "whitened", n, totals(whitened, "whitened", len(variances), "double")[1])
    error = float(np.abs(back - np.eye(len(variances))).max())
    explained = F.lit((variances / np.trace(matrix)).tolist())
    found = rows.join(whitened, "x").select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return found.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The whitened components of all embeddings."""
    return whiten(table(spark, root, "embeddings"))
