"""Packing of documents into training sequences of a fixed window, by best-fit decreasing."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .store import table
from .tokens import library_encoder, rank_encoder, tokenizer_file

WINDOW = 2048
END_ID = 1
#: Tokens packed together; bounds a task's memory and leaves about one part-filled window per block.
BLOCK_TOKENS = 1 << 21

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


class OpenWindows:
    """Part-filled windows in a segment tree indexed by their remaining capacity."""

    def __init__(self, window: int) -> None:
        self.leaves = 1 << window.bit_length()
        self.filled = [0] * (2 * self.leaves)  # open windows below each node
        self.by_room: dict[int, list[int]] = defaultdict(list)

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.filled[node] += change
            node >>= 1

    def put(self, room: int, sequence: int) -> None:
        self.by_room[room].append(sequence)
        self._count(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """The remaining capacity and number of the fullest window with room for ``length``, removed from the tree."""
        node = length + self.leaves
        while not self.filled[node]:
            while node & 1:  # a right child has nothing to its right below the same parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.filled[2 * node])
        room = node - self.leaves
        self._count(room, -1)
        return room, self.by_room[room].pop()


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Window number and offset of each piece of at most ``window`` tokens, and the number of windows."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    windows, used = OpenWindows(window), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = windows.take_tightest(length)
        if not found:
            found, used = (window, used), used + 1
        room, sequence[i] = found
        offset[i] = window - room
        if room > length:
            windows.put(room - length, int(sequence[i]))
    return sequence, offset, used


def pack(docs: DataFrame, model: str, window: int = WINDOW, end_id: int = END_ID, doc_id: str = "doc_id",
         text: str = "text", by_ranks: bool = False) -> DataFrame:
    """Pieces of all documents with their place in sequences of ``window`` tokens.

    ``model`` is the contents of a ``tokenizers`` file.  A document's tokens are its ids
    followed by ``end_id``; ``by_ranks`` finds the same ids without the library, in less time.
    Overlong documents are first cut into full windows; what is left of each goes to the
    tightest window that has room.  ``ids`` holds a piece's tokens as little-endian unsigned
    32-bit integers.

    Each task packs the documents it reads, so nothing is shuffled.  A sequence number
    holds the task's partition in its upper bits.  A missing text counts as empty and
    gives one token.  Repeated rows and missing ids are packed like any other row, other
    columns are ignored, and an empty table gives no pieces.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def packed(names: list, sizes: list[int], held: list[np.ndarray], first: int) -> Iterator[pa.RecordBatch | int]:
        sizes_ = np.array(sizes, np.int64)
        cuts = -(-sizes_ // window)
        doc = np.repeat(np.arange(len(sizes_)), cuts)
        start = (np.arange(len(doc)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * window
        length = np.minimum(sizes_[doc] - start, window)
        sequence, offset, used = best_fit_decreasing(length, window)
        for at in range(0, len(doc), 512):
            part = slice(at, at + 512)
            ids = [held[d][s : s + n].tobytes() for d, s, n in zip(doc[part], start[part], length[part])]
            yield pa.record_batch([pa.array([names[d] for d in doc[part]], pa.int64()), start[part], length[part],
                                   pa.array(ids, pa.binary()), sizes_[doc[part]], sequence[part] + first,
                                   offset[part]], schema=schema)
        yield used

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = (rank_encoder if by_ranks else library_encoder)(model), np.array([end_id], "<u4")
        first = TaskContext.get().partitionId() << 40
        names, sizes, held, total = [], [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal first
            for out in packed(names, sizes, held, first):
                if isinstance(out, int):
                    first += out
                else:
                    yield out

        for batch in batches:
            ids_of, texts = batch.column(0).to_pylist(), batch.column(1)
            for at in range(0, len(texts), 250):
                for name, ids in zip(ids_of[at : at + 250], encoder.ids(texts[at : at + 250].to_pylist())):
                    names.append(name)
                    held.append(np.concatenate([ids.astype("<u4", copy=False), end]))
                    sizes.append(len(ids) + 1)
                    total += len(ids) + 1
                if total >= BLOCK_TOKENS:
                    yield from flush()
                    names, sizes, held, total = [], [], [], 0
        if names:
            yield from flush()

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(task, PIECES)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its tokens."""
    pieces = pack(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
