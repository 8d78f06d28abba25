"""Near-duplicate vectors: binary codes of randomly rotated vectors decide which pairs are computed exactly."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .blocks import LINKS, by_group, compare, linked_groups, meetings, samples_needed
from .store import stored, table

COSINE = 0.98
#: Bits of a code; shorter vectors are padded with zeros before the rotation.
CODE_BITS = 256
#: An estimate lies within so many standard errors of the true cosine in all but one of about 10^7 pairs.
ERRORS = 5.5
#: Chance that two vectors at the lowest linked cosine share one of the tables' buckets.
RECALL = 0.999
#: Vectors wanted in a bucket, and the most compared with each other at once.
BLOCK = 2048


@lru_cache(maxsize=4)
def rotation(size: int, bits: int) -> np.ndarray:
    """The first ``size`` rows of a random orthogonal matrix, always the same one."""
    square = np.random.default_rng(20).standard_normal((bits, bits))
    q, r = np.linalg.qr(square)
    return (q * np.sign(np.diag(r)))[:size]


@lru_cache(maxsize=64)
def tables_needed(bits: int, cosine: float) -> int:
    """Number of tables whose buckets are made up of so many code bits."""
    return samples_needed(1 - math.acos(cosine) / math.pi, CODE_BITS, bits, RECALL)


def encoded(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rotated vectors, their signs, and the correction factors: each code's inner product with its own vector."""
    rotated = unit @ rotation(unit.shape[1], max(CODE_BITS, unit.shape[1]))
    signs = np.where(rotated >= 0, 1.0, -1.0)
    return rotated, signs, np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])


def close_pairs(unit: np.ndarray, other: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of a row of ``unit`` and one of ``other`` with at least this cosine.

    The code of one vector and the other vector give an unbiased estimate of their inner
    product.  Pairs whose confidence interval reaches ``cosine`` are computed exactly.
    """
    _, signs, factor = encoded(unit)
    rotated, _, _ = encoded(other)
    root = math.sqrt(rotated.shape[1])
    error = ERRORS * np.sqrt(1 - np.minimum(factor, 1) ** 2) / factor / math.sqrt(rotated.shape[1] - 1)
    left, right = [], []
    for at in range(0, len(unit), 256):
        part = slice(at, at + 256)
        estimate = signs[part].astype(np.float32) @ rotated.T.astype(np.float32) / (root * factor[part, None])
        a, b = np.nonzero(estimate + error[part, None] >= cosine)
        for cut in range(0, len(a), 1 << 16):
            x, y = a[cut : cut + (1 << 16)] + at, b[cut : cut + (1 << 16)]
            exact = np.einsum("ij,ij->i", unit[x], other[y]) >= cosine
            left.append(x[exact])
            right.append(y[exact])
    return (np.concatenate(left), np.concatenate(right)) if left else (np.empty(0, int), np.empty(0, int))


def near_vectors(vectors: DataFrame, cosine: float = COSINE, vec_id: str = "vec_id", embedding: str = "embedding",
                 label: str = "label") -> DataFrame:
    """For each vector, how many others of its label it is linked to and the smallest identifier it reaches.

    Two vectors are linked if their cosine in double precision is at least ``cosine``.
    Vectors that are missing, zero, or hold a missing or non-finite number are linked to
    nothing, as are those without a label and those of another length.  Equal vectors are
    compared once and counted as often as they occur.  Repeated rows are vectors of their
    own.  A row without identifier reaches the smallest identifier that its group has.
    All pairs of a label with up to ``BLOCK`` distinct vectors are compared; in a larger one,
    those that share a bucket, which ``RECALL`` of the pairs at the lowest linked cosine do.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"),
                          F.transform(F.col(embedding), lambda x: x.cast("double")).alias("vector"))
    usable = (F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    distinct = stored(rows.where("vector is not null").groupBy("label", "vector").agg(
        F.min("vec_id").alias("least"), F.count(F.lit(1)).alias("copies"))
        .withColumn("row", F.monotonically_increasing_id()), "distinct-vectors")
    sized = distinct.select("row", "vector", "label", F.size("vector").alias("size"))
    # few labels can be this large, whatever the number of vectors
    large = sized.groupBy("label", "size").count().where(F.col("count") > BLOCK).select(
        "label", "size", F.ceil(F.log2(F.col("count") / BLOCK)).cast("int").alias("bits"))
    sized = sized.join(F.broadcast(large), ["label", "size"], "left").select("row", "vector", F.coalesce("bits", F.lit(0)).alias("bits"))

    def with_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors_, codes = batch.column(1).to_pylist(), [np.zeros(1, np.int64)] * batch.num_rows
            kinds = np.array([(len(v), bits) for v, bits in zip(vectors_, batch.column(2).to_pylist())]).reshape(-1, 2)
            for size, bits in np.unique(kinds[kinds[:, 1] > 0], axis=0).tolist():
                same = np.flatnonzero((kinds == (size, bits)).all(axis=1))
                found = bucket_codes(normalised([vectors_[k] for k in same]), bits, tables_needed(bits, cosine))
                for k, own in zip(same, found):
                    codes[k] = own
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.list_(pa.int64()))], ["row", "codes"])

    codes = stored(sized.mapInArrow(with_codes, "row long, codes array<long>"), "vector-codes")
    keys = codes.join(distinct.select("row", "label", F.size("vector").alias("size")), "row").select(
        "row", "label", "size", F.posexplode("codes").alias("table", "code"))
    keys = keys.select("row", F.struct("label", "size", "table", "code").alias("bucket"))
    met = meetings(keys, "bucket", "row", BLOCK).select(
        "row", F.xxhash64("bucket").alias("key"), F.col("bucket.table").alias("table"), "block", "i", "j")

    def links(group: pa.Table) -> pa.RecordBatch | None:
        unit, own = normalised(group.column("vector").to_pylist()), np.array(group.column("codes").to_pylist())
        before = own[:, : group.column("table")[0].as_py()]

        def pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            x, y = close_pairs(unit[a], unit[b], cosine)
            return a[x], b[y]

        return compare(group, pairs, lambda a, b: ~(before[a] == before[b]).any(axis=1))

    found = by_group(met.join(codes, "row").join(distinct.select("row", "vector", "copies"), "row"),
                     ["key", "i", "j"], links, LINKS)
    groups = linked_groups(distinct.select("row", "least", "copies"), found).join(distinct.select("row", "label", "vector"), "row")
    return rows.join(groups, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def normalised(vectors: list[list[float]]) -> np.ndarray:
    """Vectors of length one; scaled first, so that very large and very small numbers keep their direction."""
    array = np.array(vectors, np.float64)
    array /= np.abs(array).max(axis=1, keepdims=True)
    return array / np.linalg.norm(array, axis=1, keepdims=True)


def bucket_codes(unit: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """For each vector and table, ``bits`` of its code as a number."""
    positive, draw = encoded(unit)[1] > 0, np.random.default_rng(21)
    picks = [draw.choice(positive.shape[1], bits, replace=False) for _ in range(tables)]
    return np.stack([positive[:, p] @ (1 << np.arange(bits)) for p in picks], axis=1)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links of every vector of ``embeddings``, and whether it stays as the first of its group."""
    found = near_vectors(table(spark, root, "embeddings"))
    return found.select("vec_id", "n_links", "component_id", F.expr("vec_id <=> component_id").alias("kept"))
