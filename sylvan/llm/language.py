"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .store import table

UNDETERMINED = "und"
#: Lengths of the character n-grams, and the number of buckets that they are hashed to.
LENGTHS = (1, 2, 3)
BUCKETS = 1 << 15
#: About how many labelled documents a model is fitted on, drawn at random beyond that.
TRAINING_ROWS = 20_000
#: Most different labels; the model has a row of log-probabilities for each.
MOST_LABELS = 500
SMOOTHING = 0.5
#: Characters scored at a time, so that a very long text needs no more memory than others.
SLICE = 1 << 20
#: Texts scored together, and the most products of a count and a log-probability held at once.
BATCH = 64
PRODUCTS = 1 << 21


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """For each code point its lower-case letter, itself if it is a mark, and a space for everything else."""
    table = np.full(0x110000, 32, np.uint32)
    for point in range(0x110000):
        kind = unicodedata.category(chr(point))[0]
        if kind == "L":
            lower = chr(point).lower()
            table[point] = ord(lower) if len(lower) == 1 else point
        elif kind == "M":
            table[point] = point
    return table


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(p).isalpha() for p in range(0x110000)), bool, 0x110000)


def _normalised(text: str) -> np.ndarray:
    """Code points of the text in lower case, each run of other characters as one space; empty without a letter."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if not _is_letter()[points].any():
        return points[:0]
    points = np.concatenate([[32], _folded()[points], [32]]).astype(np.uint32)
    return points[(points != 32) | (np.roll(points, 1) != 32) | (np.arange(len(points)) == 0)]


def ngram_buckets(points: np.ndarray) -> np.ndarray:
    """The bucket of every n-gram that starts in the first ``SLICE`` characters of a normalised text."""
    found = []
    for n in LENGTHS:
        size = min(len(points) - n + 1, SLICE)
        if size > 0:
            code = np.full(size, n, np.uint64)
            for k in range(n):
                code = (code ^ points[k : k + size]) * np.uint64(0x9E3779B97F4A7C15)
                code ^= code >> np.uint64(29)
            found.append((code >> np.uint64(20)) % np.uint64(BUCKETS))
    return np.concatenate(found).astype(np.int64) if found else np.empty(0, np.int64)


def _slices(points: np.ndarray) -> Iterator[np.ndarray]:
    for at in range(0, len(points), SLICE):
        yield ngram_buckets(points[at : at + SLICE + max(LENGTHS) - 1])


def bucket_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that hold n-grams of a whole text, and how many each holds; none for a text without a letter."""
    total = np.zeros(BUCKETS, np.int64)
    for buckets in _slices(_normalised(text)):
        total += np.bincount(buckets, minlength=BUCKETS)
    used = np.flatnonzero(total)
    return used, total[used]


def log_likelihoods(rows: list[tuple[np.ndarray, np.ndarray]], log_probability: np.ndarray) -> np.ndarray:
    """The product of a sparse matrix, given as ``bucket_counts`` of each text, and the matrix of bucket by label."""
    row = np.repeat(np.arange(len(rows)), [len(used) for used, _ in rows])
    bucket, n = (np.concatenate(column) for column in zip(*rows))
    total, step = np.zeros((len(rows), log_probability.shape[1])), max(1, PRODUCTS // log_probability.shape[1])
    for at in range(0, len(row), step):
        part = slice(at, at + step)
        owner, first = np.unique(row[part], return_index=True)
        total[owner] += np.add.reduceat(log_probability[bucket[part]] * n[part, None], first)
    return total


def fit(labelled: DataFrame, text: str = "text", label: str = "lang") -> tuple[list[str], np.ndarray]:
    """Labels in order, and the matrix of log-probabilities (label by bucket).

    Rows without a text or label teach nothing.  Beyond ``TRAINING_ROWS`` rows, the model is
    fitted on a random share of them, read whole.  Every label counts as equally likely
    beforehand.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("string").alias("label")).dropna()
    size = rows.count()
    if size > TRAINING_ROWS:
        rows = rows.sample(TRAINING_ROWS / size, seed=1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for one, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total = sums.setdefault(name, np.zeros(BUCKETS, np.int64))
                for buckets in _slices(_normalised(one)):
                    total += np.bincount(buckets, minlength=BUCKETS)
        for name, total in sums.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"label": [name] * len(used), "bucket": used, "n": total[used]})

    counts = rows.mapInArrow(count, "label string, bucket long, n long").groupBy("label", "bucket").agg(F.sum("n").alias("n"))
    found = counts.groupBy("label").agg(F.collect_list(F.struct("bucket", "n")).alias("counts")).limit(MOST_LABELS + 1).collect()
    if len(found) > MOST_LABELS:
        raise ValueError(f"more than {MOST_LABELS} different labels")
    found.sort(key=lambda r: r["label"])
    matrix = np.full((len(found), BUCKETS), SMOOTHING)
    for k, row in enumerate(found):
        pairs = np.array(row["counts"], np.int64)
        matrix[k, pairs[:, 0]] += pairs[:, 1]
    return [r["label"] for r in found], np.log(matrix / matrix.sum(axis=1, keepdims=True)).astype(np.float32)


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray], text: str = "text",
            lang_pred: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with the most likely label of each whole text and its posterior probability.

    A text that is missing or has no letter is ``und`` with score 0, and so is every text
    when the model knows no label.  Ties go to the first label in text order.  The two new
    columns replace any of the same name.
    """
    labels, matrix = model
    shared = docs.sparkSession.sparkContext.broadcast(np.ascontiguousarray(matrix.T))
    kept = [c for c in docs.columns if c not in (lang_pred, score)]
    result = docs.select(*[F.col(f"`{c}`") for c in kept], F.struct(F.col(text).alias("text")).alias("__scored"))

    @F.pandas_udf("lang string, score double")
    def scored(texts):
        import pandas as pd

        out = []
        for at in range(0, len(texts) if labels else 0, BATCH):
            rows = [bucket_counts(one or "") for one in texts.iloc[at : at + BATCH]]
            total = log_likelihoods(rows, shared.value)
            best = total.argmax(axis=1)
            score_ = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            out += [(labels[k], float(s)) if len(used) else (UNDETERMINED, 0.0) for (used, _), k, s in zip(rows, best, score_)]
        return pd.DataFrame(out if labels else [(UNDETERMINED, 0.0)] * len(texts), columns=["lang", "score"])

    result = result.withColumn("__scored", scored(F.col("__scored.text")))
    return result.select(*[F.col(f"`{c}`") for c in kept], F.col("__scored.lang").alias(lang_pred),
                         F.col("__scored.score").alias(score))


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document is kept from training, by a checksum of its identifier."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, by a model that learns only from documents not held out."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang", held_out().alias("held_out"))
    model = fit(docs.where(~F.col("held_out")))
    return predict(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")
