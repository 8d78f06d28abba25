"""Jaccard join of texts on word n-grams, with candidates from chosen paths.

A text's set of n-grams is reduced to min-hash tokens, two sets sharing each with a chance
equal to their similarity.  A run splits all sets on one sampled token after another until
a bucket is small, and compares what is left in it; runs are repeated until two sets of the
lowest linked similarity have met with the wanted chance.  Groups of likely duplicates are
then compared exactly, on their whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .blocks import LINKS, by_group, compare, components, linked_groups, meetings, samples_needed
from .store import stored, table
from .suffixes import compressed

WORDS = 5
JACCARD = 0.8
#: Chance that two texts at the lowest linked similarity meet in some run.
RECALL = 0.999
#: Min-hash tokens of a text, and how far their share may lie below the similarity (over three standard errors).
TOKENS = 128
SLACK = 0.12
#: A bucket with more texts is split again, at most to this depth.
BUCKET = 200
DEPTH = 4
#: Most texts in a block that is compared with another one.
BLOCK = 500

_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> Column:
    """The words of a text, cut at white space; none if it is missing."""
    return F.filter(F.split(F.coalesce(F.col(text), F.lit("")), r"\s+"), lambda w: w != "")


def runs_needed(jaccard: float) -> int:
    return samples_needed(jaccard, TOKENS, DEPTH, RECALL)


def shingle_hashes(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``size``-word n-grams of texts laid end to end, and where each text's begin.

    A text of fewer words has one n-gram, made of all of them.
    """
    lengths = np.diff(starts)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    counts = np.maximum(lengths - size + 1, 1)
    begins = np.concatenate([[0], np.cumsum(counts)])
    at = np.repeat(starts[:-1] - begins[:-1], counts) + np.arange(begins[-1])
    end = np.repeat(starts[1:], counts)
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total = (total ^ np.where(at + k < end, padded[at + k], np.uint64(k))) * _MIX
        total ^= total >> np.uint64(32)
    return total, begins


def minhash_tokens(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """``TOKENS`` 16-bit tokens for each text."""
    factors = np.random.default_rng(5).integers(0, 1 << 63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((len(begins) - 1, TOKENS), np.uint16)
    for k, factor in enumerate(factors):
        out[:, k] = (np.minimum.reduceat(hashes * factor, begins[:-1]) * _MIX) >> np.uint64(48)
    return out


def _signed(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, digest, tokens, content) of each text that has words.

    Equal word sequences have equal digests, and only equal texts the same ``content``.
    """
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                words = part.column(2)
                starts = words.offsets.to_numpy().astype(np.int64)
                flat = words.values.to_numpy()[starts[0] : starts[-1]].view(np.uint64)
                signed = minhash_tokens(*shingle_hashes(flat, starts - starts[0], size))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([s.tobytes() for s in signed], pa.binary()), part.column(3)],
                    ["doc_id", "digest", "tokens", "content"])

    rows = docs.select("doc_id", words_of("text").alias("words"), F.sha2("text", 256).alias("content")).where("size(words) > 0")
    rows = rows.select("doc_id", F.sha2(F.array_join("words", " "), 256).alias("digest"),
                       F.transform("words", lambda w: F.xxhash64(w)).alias("words"), "content")
    return rows.mapInArrow(tokens, "doc_id long, digest string, tokens binary, content string")


def _leaves(classes: DataFrame, runs: int) -> DataFrame:
    """(row, bucket) for the bucket in which each run leaves a text."""
    order = np.random.default_rng(6).permuted(np.tile(np.arange(TOKENS), (runs, 1)), axis=1)[:, :DEPTH]

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, TOKENS)
            for run, picks in enumerate(order):
                node, nodes = np.full(len(tokens), run + 1, np.uint64) * _MIX, []
                for pick in picks:
                    node = (node ^ tokens[:, pick]) * _MIX
                    node ^= node >> np.uint64(29)
                    nodes.append(node.view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0), *nodes], ["row", *(f"node{d}" for d in range(DEPTH))])

    columns = [f"node{d}" for d in range(DEPTH)]
    open_ = stored(classes.select("row", "tokens").mapInArrow(paths, "row long, " + ", ".join(f"{c} long" for c in columns)),
                   "paths")
    left = []
    for depth, node in enumerate(columns):
        sizes = open_.groupBy(node).agg(F.count(F.lit(1)).alias("texts"))
        if depth == DEPTH - 1:
            left.append(open_.select("row", F.col(node).alias("bucket")))
            break
        small = sizes.where(F.col("texts").between(2, BUCKET))
        left.append(open_.join(small, node).select("row", F.col(node).alias("bucket")))
        open_ = stored(open_.join(sizes.where(F.col("texts") > BUCKET).select(node), node), "paths")
    return reduce(DataFrame.union, left)


def _short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One byte of each token: equal tokens stay equal, and few others become so."""
    for batch in batches:
        tokens = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint16).reshape(-1, TOKENS).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([t.tobytes() for t in tokens], pa.binary())],
                                         ["row", "copies", "tokens"])


def _likely(jaccard: float, group: pa.Table) -> pa.RecordBatch | None:
    tokens = np.frombuffer(b"".join(group.column("tokens").to_pylist()), np.uint8).reshape(-1, TOKENS)

    def pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        step, found = max(1, (1 << 23) // (TOKENS * max(len(b), 1))), []
        for at in range(0, len(a), step):
            same = (tokens[a[at : at + step], None] == tokens[b]).sum(axis=2)
            x, y = np.nonzero(same >= (jaccard - SLACK) * TOKENS)
            found.append((a[x + at], b[y]))
        return (np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])) if found else (a[:0], b[:0])

    return compare(group, pairs)


def _exact(jaccard: float, size: int, group: pa.Table) -> pa.RecordBatch | None:
    """Links between whole texts, by counting the n-grams that they share."""
    number: dict[bytes, int] = {}
    whole = map(zstandard.ZstdDecompressor().decompress, group.column("words").to_pylist())
    texts = [[number.setdefault(w, len(number) + 1) for w in text.split(b"\x00")] for text in whole]
    starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    hashes, begins = shingle_hashes(np.concatenate([np.array(t, np.uint64) for t in texts]), starts, size)
    owner = np.repeat(np.arange(len(texts)), np.diff(begins))
    _, gram = np.unique(hashes, return_inverse=True)
    member = np.unique(gram * len(texts) + owner)  # each text once for each n-gram
    gram, owner = member // len(texts), member % len(texts)
    sizes, shared = np.bincount(owner, minlength=len(texts)), np.bincount(gram)[gram] > 1
    gram, owner = np.unique(gram[shared], return_inverse=True)[1], owner[shared]

    def pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        both = np.zeros((len(a), len(b)), np.float32)
        for first in range(0, int(gram[-1]) + 1 if len(gram) else 0, 4096):
            part = slice(*np.searchsorted(gram, [first, first + 4096]))
            has = np.zeros((len(texts), 4096), np.float32)
            has[owner[part], gram[part] - first] = 1
            both += has[a] @ has[b].T
        union = sizes[a][:, None] + sizes[b] - both
        x, y = np.nonzero(both >= jaccard * union - 1e-6)
        return a[x], b[y]

    return compare(group, pairs)


def near_texts(docs: DataFrame, jaccard: float = JACCARD, size: int = WORDS, doc_id: str = "doc_id",
               text: str = "text") -> DataFrame:
    """(doc_id, content, n_links, class_id, kept) for each document.

    Two documents are linked if the sets of their ``size``-word n-grams have at least this
    Jaccard similarity.  ``class_id`` is the smallest identifier that links reach.  The text
    that has it is ``kept``; if several have, or all identifiers are missing, it is the one
    with the smallest digest ``content``.  Texts with the same words are compared once and
    counted as often as they occur.  A text of fewer words has one n-gram.  Texts without
    words, or missing ones, are linked to nothing and kept.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = stored(_signed(docs, size), "min-hashes")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "content")
    classes = stored(signed.groupBy("digest").agg(F.min(place).alias("least"), F.count(F.lit(1)).alias("copies"),
                                                  F.first("tokens").alias("tokens"))
                     .withColumn("row", F.monotonically_increasing_id()), "word-sequences")
    met = meetings(_leaves(classes, runs_needed(jaccard)), "bucket", "row", BLOCK)
    # a text travels once for each bucket, so it takes only what the estimate needs
    short = classes.select("row", "copies", "tokens").mapInArrow(_short, "row long, copies long, tokens binary")
    met = met.join(short, "row")
    likely = by_group(met, ["bucket", "i", "j"], lambda group: _likely(jaccard, group), LINKS)
    groups = stored(components(likely.select(F.col("row").alias("a"), F.col("root").alias("b"))), "likely-duplicates")

    wanted = groups.join(classes.select("row", "digest", "least", "copies"), "row")
    texts = docs.withColumn("words", words_of("text")).where("size(words) > 0").select(
        "doc_id", F.sha2(F.array_join("words", " "), 256).alias("digest"), compressed(F.array_join("words", "\x00").cast("binary")).alias("words"))
    # repeated rows have the same identifier; one of them stands for all
    texts = texts.join(wanted, "digest").where("doc_id <=> least.doc_id").dropDuplicates(["digest"]).select("row", "copies", "words")
    met = meetings(groups, "root", "row", BLOCK).withColumnRenamed("root", "bucket").join(texts, "row")
    found = by_group(met, ["bucket", "i", "j"], lambda group: _exact(jaccard, size, group), LINKS)
    linked = linked_groups(classes.select("row", "least", "copies"), found)
    linked = classes.select("row", "digest").join(linked, "row").select("digest", "n_links", F.col("component_id").alias("first"))
    with_words = signed.select("doc_id", "digest", "content").join(linked, "digest").select(
        "doc_id", "content", "n_links", F.col("first.doc_id").alias("class_id"),
        F.expr("doc_id <=> first.doc_id and content = first.content").alias("kept"))
    without = docs.where(F.size(words_of("text")) == 0).select(
        "doc_id", F.sha2("text", 256).alias("content"), F.lit(0).cast("long").alias("n_links"), F.col("doc_id").alias("class_id"),
        F.lit(True).alias("kept"))
    return with_words.union(without)


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one text of each group of linked ones, as ``near_texts`` keeps it; texts without words all stay.

    Repeated rows count as one document and stay together.  Other texts that share an
    identifier, or have none, are told apart.
    """
    dropped = near_texts(docs, doc_id=doc_id, text=text).where("not kept").select(
        F.col("doc_id").alias("__dropped"), F.col("content").alias("__content")).distinct()
    same = F.col(doc_id).cast("long").eqNullSafe(F.col("__dropped")) & (F.sha2(F.col(text), 256) == F.col("__content"))
    return docs.join(dropped, same, "left_anti")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document, the number of others it is linked to, and whether it stays."""
    near = near_texts(table(spark, root, "documents"))
    return near.select("doc_id", "class_id", "n_links", "kept")
