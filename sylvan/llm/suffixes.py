"""Removal of long byte strings that occur more than once in a corpus, by sorting suffixes.

Suffixes are taken only at anchors: places whose next bytes have the lowest hash for some
stretch of ``LENGTH`` bytes.  Every string of that length holds an anchor, and equal strings
hold it in the same place.  Anchors whose whole surroundings repeat are settled by hashes.
For the others, the texts to the right of equal anchors are sorted, and the reversed texts
to the left; the common prefixes of neighbours then tell how far each match reaches.
Comparing all places of a very common anchor would take time with the square of their
number, so the strings around such an anchor are matched by hashes, in ever smaller ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from .blocks import by_group
from .store import stored, table

#: Bytes of a string that is removed when it repeats.
LENGTH = 400
#: Bytes of an anchor, and how far a string that holds it may reach to its left.
ANCHOR = 40
REACH = LENGTH - ANCHOR
#: A match reaches this far right of the anchor's start, or at least the rest to its left.
RIGHT = 220
#: Bytes by which suffixes are split in turn before tries order what is still equal.
SHALLOW = 32
#: Equal anchors that are sorted together; where there are more, hashes find the repeated strings.
BLOCK = 500
#: Ranges into which the possible starts around a common anchor are split, twice: its square is REACH + 1.
RANGES = 19
#: Bytes of a text whose anchors are found at a time, so that memory does not grow with its length.
PART = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, kept between texts."""
    if len(_powers[0]) < size:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            _powers[k] = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(2 * size, base, np.uint64)]))
    return _powers


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of every ``width`` values in a row."""
    rows = -(-len(values) // width)
    padded = np.concatenate([values, np.full(rows * width - len(values), values[-1])]).reshape(rows, width)
    ahead = best.accumulate(padded, axis=1).ravel()
    back = best.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(back[: len(values) - width + 1], ahead[width - 1 : len(values)])


def part_hashes(text: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes the parts of ``text`` from ``start`` to ``end``; equal parts have equal hashes."""
    size = len(text)
    power, inverse = _power_tables(size + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((text.astype(np.uint64) + np.uint64(1)) * power[:size])])

    def hashed(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (sums[end] - sums[start]) * inverse[start]
        value = (value ^ value >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
        return value ^ value >> np.uint64(29)

    return hashed


def anchors(text: np.ndarray) -> tuple[np.ndarray, ...]:
    """Positions of a text's anchors, with hashes of the anchor, its surroundings, and the parts right and left of it."""
    size, hashed = len(text), part_hashes(text)
    starts = np.arange(size - ANCHOR + 1)
    own, width = hashed(starts, starts + ANCHOR), REACH + 1
    edge = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, _sliding(np.minimum, own, width), edge]), width) == own)
    around = hashed(np.maximum(at - REACH, 0), np.minimum(at + LENGTH, size))
    # where the text ends too soon, the number is one that no other anchor has
    alone = np.random.default_rng(int(own[at].sum() & np.uint64(0xFFFFFFFF))).integers(0, 1 << 63, (2, len(at)), np.uint64)
    right = np.where(at + RIGHT <= size, hashed(at, np.minimum(at + RIGHT, size)), alone[0])
    left = np.where(at >= LENGTH - RIGHT, hashed(np.maximum(at - LENGTH + RIGHT, 0), at), alone[1])
    return at, own[at], around, right, left


def anchors_by_part(text: np.ndarray, size: int = PART) -> Iterator[tuple[np.ndarray, ...]]:
    """What ``anchors`` returns, for ``size`` bytes of the text after another."""
    for first in range(0, len(text), size):
        start = max(first - LENGTH, 0)  # an anchor depends on no byte further away
        at, *hashes = anchors(text[start : first + size + LENGTH])
        here = (at + start >= first) & (at + start < first + size)
        yield (at[here] + start, *(h[here] for h in hashes))


def common_prefix(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b))
    different = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (different.bit_length() + 7) // 8


class BlindTrie:
    """Strings in a trie that holds only the places where they branch, not what lies between."""

    def __init__(self, texts: list[bytes]) -> None:
        self.texts = texts
        self.root: list = []  # a leaf is a list of equal strings, an inner node a pair (depth, children by next byte)

    def _next(self, text: bytes, depth: int) -> int:
        return text[depth] if depth < len(text) else -1

    def add(self, member: int) -> None:
        if not self.root:
            self.root = [member]
            return
        text, node = self.texts[member], self.root
        while isinstance(node, tuple):
            node = node[1].get(self._next(text, node[0])) or next(iter(node[1].values()))
        other = self.texts[node[0]]
        depth = common_prefix(text, other)
        if depth == len(text) == len(other):
            node.append(member)
            return
        above, node = None, self.root
        while isinstance(node, tuple) and node[0] < depth:
            above, node = node, node[1][self._next(text, node[0])]
        if isinstance(node, tuple) and node[0] == depth:
            node[1][self._next(text, depth)] = [member]
            return
        branch = (depth, {self._next(text, depth): [member], self._next(other, depth): node})
        if above:
            above[1][self._next(text, above[0])] = branch
        else:
            self.root = branch

    def ordered(self) -> Iterator[tuple[int, int]]:
        """Members in order, each with its common prefix with the one before."""
        waiting = [(0, self.root)]
        while waiting:
            shared, node = waiting.pop()
            if isinstance(node, tuple):
                children = [child for _, child in sorted(node[1].items(), key=lambda item: item[0])]
                waiting += [(node[0], child) for child in children[:0:-1]] + [(shared, children[0])]
            else:
                yield node[0], shared
                for member in node[1:]:
                    yield member, len(self.texts[member])


def deep_shallow_sort(texts: list[bytes], equal: int = 0) -> tuple[list[int], list[int]]:
    """Order of the strings, and each one's common prefix with the one before it.

    Multikey quicksort splits them by eight bytes at a time down to ``SHALLOW`` bytes; tries
    order the groups that are still equal.  The first ``equal`` bytes are known to be.
    """
    order: list[int] = []
    waiting = [(list(range(len(texts))), equal)]
    while waiting:
        members, depth = waiting.pop()
        if len(members) == 1:
            order += members
        elif depth >= equal + SHALLOW or min(len(texts[m]) for m in members) < depth + 8:
            trie = BlindTrie(texts)
            for member in members:
                trie.add(member)
            order += [member for member, _ in trie.ordered()]
        else:
            pivot = texts[members[len(members) // 2]][depth : depth + 8]
            parts: tuple[list[int], ...] = ([], [], [])
            for member in members:
                key = texts[member][depth : depth + 8]
                parts[(key >= pivot) + (key > pivot)].append(member)
            waiting += [(part, depth + 8 * (k == 1)) for k, part in reversed(list(enumerate(parts))) if part]
    return order, [0] + [common_prefix(texts[a], texts[b]) for a, b in zip(order, order[1:])]


def shared_lengths(texts: list[bytes], equal: int) -> np.ndarray:
    """The common prefix of every two strings: the least between neighbours from one to the other in order."""
    order, prefix = deep_shallow_sort(texts, equal)
    sorted_ = np.zeros((len(texts), len(texts)), np.int16)
    steps = np.array(prefix, np.int16)
    for k in range(len(texts) - 1):
        sorted_[k, k + 1 :] = np.minimum.accumulate(steps[k + 1 :])
    place = np.argsort(order)
    return np.maximum(sorted_, sorted_.T)[np.ix_(place, place)]


SPANS = "doc long, content long, first int, last int"


def _matches(group: pa.Table) -> pa.RecordBatch | None:
    """For each anchor of a group, the bytes around it that lie in a repeated string."""
    right = shared_lengths(group.column("right").to_pylist(), ANCHOR).astype(np.int32)
    left = shared_lengths([text[::-1] for text in group.column("left").to_pylist()], 0).astype(np.int32)
    repeated = left + right >= LENGTH
    np.fill_diagonal(repeated, False)
    hit = repeated.any(axis=1)
    at = group.column("at").to_numpy()[hit]
    return pa.RecordBatch.from_arrays(
        [group.column("doc").combine_chunks().filter(pa.array(hit)), group.column("content").combine_chunks().filter(pa.array(hit)),
         pa.array(at - np.where(repeated, left, 0).max(axis=1)[hit], pa.int32()),
         pa.array(at + np.where(repeated, right, 0).max(axis=1)[hit], pa.int32())], ["doc", "content", "first", "last"])


def _keyed(docs: DataFrame, doc_id: str, text: str) -> tuple[Column, Column, Column]:
    """Two numbers that only rows with the same identifier and text share, and the text's bytes."""
    return (F.coalesce(F.col(doc_id).cast("long"), F.lit(0)).alias("doc"), F.xxhash64(doc_id, text).alias("content"),
            F.coalesce(F.col(text), F.lit("")).cast("binary").alias("bytes"))


@F.pandas_udf(BinaryType())
def compressed(texts):
    """Whole texts, made smaller before a shuffle."""
    return texts.map(zstandard.ZstdCompressor(level=1).compress)


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes right and left of each wanted place, as far as strings that hold its anchor can reach."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for k in range(0, batch.num_rows, 100):
            docs, contents, texts, places = (column.to_pylist() for column in batch.slice(k, 100).columns)
            rows = []
            for doc, content, text, wanted in zip(docs, contents, map(unpack, texts), places):
                rows += [(doc, content, *p.values(), text[p["at"] : p["at"] + LENGTH], text[max(p["at"] - REACH, 0) : p["at"]]) for p in wanted]
            types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)],
                                             ["doc", "content", "at", "anchor", "places", "right", "left"])


def _ranges(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Hashes for ``RANGES`` ranges of ``width`` starts around each anchor, the first ``low`` bytes left of it.

    ``core`` is what all strings of a range have in common, ``hull`` what they cover
    together.  Both also tell where the anchor lies in them.  Ranges without a whole string
    are left out.
    """
    place, low, left = (batch.column(k).to_numpy().astype(np.int64) for k in range(3))
    texts = batch.column(3).to_pylist()
    ends = np.cumsum([len(text) for text in texts])
    row = np.repeat(np.arange(len(texts)), RANGES)
    low = (low[:, None] + np.arange(RANGES) * width).ravel()
    begin, end = np.concatenate([[0], ends[:-1]])[row], ends[row]
    start = begin + left[row] - low
    whole = (start >= begin) & (start + LENGTH - width + 1 <= end)
    row, low, begin, end, start = (values[whole] for values in (row, low, begin, end, start))
    hashed, mix = part_hashes(np.frombuffer(b"".join(texts), np.uint8)), np.uint64(_BASE)
    core = (hashed(start, start + LENGTH - width + 1) ^ low.astype(np.uint64)) * mix
    first = start - width + 1
    cut = np.maximum(begin - first, 0) * (REACH + 1) + low
    hull = (hashed(np.maximum(first, begin), np.minimum(start + LENGTH, end)) ^ cut.astype(np.uint64)) * mix
    return pa.RecordBatch.from_arrays(
        [pa.array(place[row]), pa.array(low, pa.int32()), pa.array(core.view(np.int64)), pa.array(hull.view(np.int64))],
        ["place", "low", "core", "hull"])


def _common_spans(around: DataFrame) -> DataFrame:
    """(doc, content, first, last) for anchors that are too common to be sorted, given the bytes ``around`` them.

    A range of starts is settled if its hull occurs twice, and given up if its core occurs
    once.  Only ranges between the two are split, down to single strings, and equal hulls
    are split once.  So the work grows with the number of anchors, not with its square.
    """
    def hashes(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        return lambda batches: (_ranges(batch.slice(k, 1000), width) for batch in batches for k in range(0, batch.num_rows, 1000))

    bytes_ = around.select("place", F.length("left").alias("before"), F.concat("left", "right").alias("bytes"))
    open_, spans = bytes_.withColumn("low", F.lit(0)), []
    for width in (RANGES, 1):
        ranges = stored(open_.select("place", "low", "before", "bytes").mapInArrow(
            hashes(width), "place long, low int, core long, hull long"), "ranges")
        # equal hulls have equal cores
        hulls = ranges.groupBy("hull").agg(F.count(F.lit(1)).alias("copies"), *(F.first(c).alias(c) for c in ("core", "place", "low")))
        spans.append(ranges.join(hulls.where("copies > 1").select("hull"), "hull", "left_semi").groupBy("place").agg(
            (F.max("low") + width - 1).alias("left"), (LENGTH - F.min("low")).alias("right")))
        several = hulls.groupBy("core").agg(F.count(F.lit(1)).alias("hulls")).where("hulls > 1")
        open_ = hulls.join(several, "core", "left_semi").select("place", "low").join(bytes_, "place")
    reach = reduce(DataFrame.union, spans)
    return around.select("place", "doc", "content", "at").join(reach, "place").select(
        "doc", "content", (F.col("at") - F.col("left")).alias("first"), (F.col("at") + F.col("right")).alias("last"))


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, content, first, last): stretches of bytes in repeated strings; they may overlap and pass a text's end."""
    texts = docs.select(*_keyed(docs, doc_id, text)).where(F.length("bytes") >= LENGTH)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, content, raw in zip(*(batch.column(k).to_pylist() for k in range(3))):
                for at, *hashes in anchors_by_part(np.frombuffer(raw, np.uint8)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), doc, np.int64)), pa.array(np.full(len(at), content, np.int64)),
                         pa.array(at.astype(np.int32)), *(pa.array(h.view(np.int64)) for h in hashes)],
                        ["doc", "content", "at", "anchor", "around", "after", "before"])

    rows = texts.mapInArrow(found, "doc long, content long, at int, anchor long, around long, after long, before long")
    same = Window.partitionBy("anchor", "around", "after", "before")
    rows = (rows.repartition("anchor").withColumn("copies", F.count(F.lit(1)).over(same))
            .withColumn("first", (F.row_number().over(same.orderBy("doc", "content", "at")) == 1).cast("int"))
            .withColumn("right", F.sum("first").over(Window.partitionBy("anchor", "after")))
            .withColumn("left", F.sum("first").over(Window.partitionBy("anchor", "before")))
            .withColumn("open", F.expr("first = 1 and (right > 1 or left > 1)")))
    rows = stored(rows.where("copies > 1 or open").select("doc", "content", "at", "anchor", "copies", "open"), "anchors")
    settled = rows.where("copies > 1").select("doc", "content", (F.col("at") - REACH).alias("first"), (F.col("at") + LENGTH).alias("last"))

    sizes = rows.where("open").groupBy("anchor").agg(F.count(F.lit(1)).alias("places")).where("places > 1")
    places = rows.where("open").join(sizes, "anchor")
    wanted = places.groupBy("doc", "content").agg(F.collect_list(F.struct("at", "anchor", "places")).alias("places"))
    around = texts.withColumn("bytes", compressed("bytes")).join(wanted, ["doc", "content"]).select("doc", "content", "bytes", "places")
    around = around.mapInArrow(_surroundings, "doc long, content long, at int, anchor long, places long, right binary, left binary")
    around = stored(around.withColumn("place", F.monotonically_increasing_id()), "surroundings")
    compared = by_group(around.where(F.col("places") <= BLOCK).drop("places", "place"), ["anchor"], _matches, SPANS)
    return settled.union(compared).union(_common_spans(around.where(F.col("places") > BLOCK)))


def merged(spans: list[tuple[int, int]], size: int) -> list[tuple[int, int]]:
    """Spans cut at the text's ends, in order, with those that touch made one."""
    out: list[tuple[int, int]] = []
    for first, last in sorted((max(a, 0), min(b, size)) for a, b in spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc`` (the row but for its text), ``missing`` (whether it had none), ``kept`` (the remaining bytes) and ``spans``.

    ``spans`` are start and end of each removed run.  A byte goes if it lies in a string of
    ``LENGTH`` bytes that also starts anywhere else, in the same text or another, so of
    repeated rows and copies nothing of that length stays.  Texts are taken as UTF-8; a
    missing one counts as empty.
    """
    spans = repeated_spans(docs, doc_id, text).groupBy("doc", "content").agg(
        F.collect_set(F.struct("first", "last")).alias("spans"))
    doc, content, raw = _keyed(docs, doc_id, text)
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text])
    rows = docs.select(others.alias("row"), F.col(text).isNull().alias("missing"), doc, content, raw)
    rows = rows.withColumn("bytes", compressed("bytes")).join(spans, ["doc", "content"], "left")

    @F.pandas_udf("kept binary, spans array<struct<first: int, last: int>>")
    def cut(texts, found):
        import pandas as pd

        out = []
        for one, spans_ in zip(map(zstandard.ZstdDecompressor().decompress, texts), found):
            runs = merged([(s["first"], s["last"]) for s in spans_], len(one)) if spans_ is not None else []
            edges = [0, *(edge for run in runs for edge in run), len(one)]
            out.append((b"".join(one[a:b] for a, b in zip(edges[::2], edges[1::2])), [{"first": a, "last": b} for a, b in runs]))
        return pd.DataFrame(out, columns=["kept", "spans"])

    return rows.withColumn("cut", cut("bytes", "spans")).select(F.col("row").alias("doc"), "missing", "cut.kept", "cut.spans")


def drop_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without repeated strings; characters that a cut splits go, and so do texts of which nothing stays.

    Texts that were empty or missing before stay as they are.
    """
    cut = without_repeats(docs, doc_id, text)

    @F.pandas_udf("string")
    def decoded(kept):
        return kept.map(lambda raw: raw.decode("utf-8", "ignore"))

    rest = cut.where("size(spans) = 0 or length(kept) > 0").select(
        "doc", F.when(~F.col("missing"), F.when(F.size("spans") == 0, F.col("kept").cast("string")).otherwise(decoded("kept"))).alias("text"))
    return rest.select(*[F.col("text").alias(c) if c == text else F.col(f"doc.`{c}`").alias(c) for c in docs.columns])


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document lies in repeated strings, and a digest of what remains."""
    cut = without_repeats(table(spark, root, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["last"] - s["first"])
    return cut.select("doc.doc_id", (F.length("kept") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
