"""A stored table of token ids, packed to the fewest bits that the vocabulary needs.

The documents lie in ascending order of their identifiers, cut into shards (one per
writing task) and blocks.  A row holds one block: where it starts in its shard, the
documents in it with their lengths, and their ids as one little-endian bit string of fixed
width.  The id at position ``i`` of a block lies in bits ``i * bits`` to ``(i + 1) * bits``,
so any range is read without what comes before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .store import fresh_folder, table
from .tokens import library_encoder, tokenizer_file

END_ID = 1
#: A block ends with the document that reaches this many ids.
BLOCK_TOKENS = 1 << 18

BLOCKS = ("shard int, first long, n_tokens long, bits int, doc_ids array<long>, lengths array<long>, packed binary")


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` as one bit string, each in ``bits`` bits; eight ids fill ``bits`` whole bytes."""
    rows = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    rows.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(rows), bits), np.uint64)
    for k in range(8):
        for byte in range(k * bits // 8, -(-(k + 1) * bits // 8)):
            shift = 8 * byte - k * bits
            out[:, byte] |= rows[:, k] >> np.uint64(shift) if shift > 0 else rows[:, k] << np.uint64(-shift)
    return out.astype(np.uint8).tobytes()


def unpack_bits(packed: bytes, bits: int, first: int, count: int) -> np.ndarray:
    """``count`` ids from position ``first`` on, as uint32."""
    place = (first + np.arange(count, dtype=np.int64)) * bits
    start = int(place[0]) >> 3 if count else 0
    part = packed[start : (int(place[-1]) + bits + 7 >> 3)] + bytes(8) if count else bytes(8)
    words = np.ndarray(len(part) - 7, "<u8", part, 0, (1,))  # eight bytes from each byte on
    return (words[(place >> 3) - start] >> (place & 7).astype(np.uint64) & np.uint64((1 << bits) - 1)).astype("<u4")


def write_tokens(docs: DataFrame, folder: str, model: str, end_id: int = END_ID, doc_id: str = "doc_id",
                 text: str = "text") -> None:
    """Encode whole texts with a ``tokenizers`` file and write their ids, each document closed by ``end_id``.

    ``model`` is the contents of the file.  A missing text counts as empty.  Missing
    identifiers come first, and repeated ones lie side by side.
    """
    from tokenizers import Tokenizer

    bits = max(Tokenizer.from_str(model).get_vocab_size() - 1, end_id).bit_length()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, shard = library_encoder(model), np.array([end_id], np.uint32), TaskContext.get().partitionId()
        names, held, size, first = [], [], 0, 0

        def block() -> pa.RecordBatch:
            lengths = [len(ids) for ids in held]
            return pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "first": [first], "n_tokens": [size],
                "bits": pa.array([bits], pa.int32()), "doc_ids": pa.array([names], pa.list_(pa.int64())),
                "lengths": pa.array([lengths], pa.list_(pa.int64())),
                "packed": [pack_bits(np.concatenate(held), bits)]})

        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                for name, ids in zip(part.column(0).to_pylist(), encoder.ids(part.column(1).to_pylist())):
                    names.append(name)
                    held.append(np.concatenate([ids, end]))
                    size += len(ids) + 1
                    if size >= BLOCK_TOKENS:
                        yield block()
                        names, held, size, first = [], [], 0, first + size
        if names:
            yield block()

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(folder)


def _with_start(spark: SparkSession, folder: str) -> DataFrame:
    """The stored blocks with ``start``, the number of ids before them in the whole table."""
    blocks = spark.read.schema(BLOCKS).parquet(folder)
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("size"))  # one row per writing task
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("shard_start"))
    # one small row for each writing task, so that the blocks stay where they are
    return blocks.join(F.broadcast(starts), "shard").withColumn("start", F.col("shard_start") + F.col("first"))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with ``start`` (ids of all documents before it) and its ids as little-endian 32-bit integers."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                ids = unpack_bits(row["packed"], row["bits"], 0, int(row["n_tokens"]))
                for at in range(0, len(lengths), 1000):
                    part = slice(at, at + 1000)
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(row["doc_ids"][part], pa.int64()),
                        "start": row["start"] + ends[part] - lengths[part], "n_tokens": lengths[part],
                        "ids": [ids[e - n : e].tobytes() for e, n in zip(ends[part], lengths[part])]})

    blocks = _with_start(spark, folder).select("start", "n_tokens", "bits", "doc_ids", "lengths", "packed")
    return blocks.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def read_range(spark: SparkSession, folder: str, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start`` of the whole table on; only blocks that hold some of them are read."""
    blocks = _with_start(spark, folder).where((F.col("start") < start + count) & (F.col("start") + F.col("n_tokens") > start))
    found = []
    for row in blocks.orderBy("start").select("start", "n_tokens", "bits", "packed").toLocalIterator():
        first = max(start - row["start"], 0)
        found.append(unpack_bits(bytes(row["packed"]), row["bits"], first,
                                 min(row["n_tokens"], start + count - row["start"]) - first))
    return np.concatenate(found) if found else np.empty(0, np.uint32)


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of all documents to a fresh token table, and report each document as read back from it."""
    folder = fresh_folder(spark, "token-table")
    write_tokens(table(spark, root, "documents"), folder, tokenizer_file("word_bpe_49k.json"))
    return read_documents(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
