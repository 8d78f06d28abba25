"""Byte-pair encoding and decoding of whole texts, with part boundaries and ranks in short arrays.

This encodes for the word tokenizers that lower the case, drop white space and mark the end
of each word.  A word's parts lie side by side in an array, next to the ranks of their
adjacent pairs.  The lowest rank is looked up, its boundary deleted and the two ranks beside
it renewed, until no pair can merge.  Words of equal length are encoded together, one per
row.
"""

from __future__ import annotations

import json
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .store import table
from .tokens import PieceEncoder, laid_out, tokenizer_file

NEVER = np.iinfo(np.int32).max
#: Words with more parts merge all pairs of the lowest rank at once instead.
SHORT = 64


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the others follow from code point 256 on.
    """
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class WordBPE:
    """Encoder and decoder made from the contents of a ``tokenizers`` file of this kind."""

    def __init__(self, model: str) -> None:
        spec = json.loads(model)
        bpe, self.special = spec["model"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab, end = bpe["vocab"], bpe["end_of_word_suffix"]
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        # \s in the tokenizer's patterns leaves out the four separators that Python's takes in
        self.words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.text_of = {i: t for t, i in (vocab | self.special).items()}
        letters = byte_letters()
        self.inner = np.array([vocab[letters[b]] for b in range(256)], np.int64)
        self.last = np.array([vocab[letters[b] + end] for b in range(256)], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in bpe["merges"]]
        self.size = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs])
        merged = np.array([vocab[a + b] for a, b in pairs])
        order = np.argsort(keys)
        self.keys, self.rank_of_key, self.merged = keys[order], order.astype(np.int32), merged

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each adjacent pair of parts, or ``NEVER``."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank_of_key[at], NEVER)

    def _merge_rows(self, parts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge words of equal length, one per row; yields row numbers with their final parts."""
        rows, ranks = np.arange(len(parts)), self.ranks(parts[:, :-1], parts[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            lowest = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NEVER)
            if (over := lowest == NEVER).any():
                yield rows[over], parts[over]
                rows, parts, ranks, at, lowest = (x[~over] for x in (rows, parts, ranks, at, lowest))
            if not len(rows):
                return
            every, width = np.arange(len(rows)), parts.shape[1] - 1
            parts[every, at] = self.merged[lowest]
            moved = np.arange(width) + (np.arange(width) > at[:, None])
            parts = np.take_along_axis(parts, moved, axis=1)
            ranks = np.take_along_axis(ranks, np.minimum(moved[:, : width - 1] + (moved[:, : width - 1] == at[:, None]),
                                                         width - 1), axis=1)
            before, after = at > 0, at < width - 1
            ranks[every[before], at[before] - 1] = self.ranks(parts[every[before], at[before] - 1], parts[every[before], at[before]])
            ranks[every[after], at[after]] = self.ranks(parts[every[after], at[after]], parts[every[after], at[after] + 1])

    def _merge_long(self, parts: np.ndarray) -> np.ndarray:
        """Merge one long word: pairs made by a merge rank after it, so all pairs of the lowest rank merge at once."""
        while len(parts) > 1 and (lowest := (ranks := self.ranks(parts[:-1], parts[1:])).min()) != NEVER:
            hits = np.flatnonzero(ranks == lowest)
            run = np.concatenate([[0], np.cumsum(np.diff(hits) != 1)])  # of overlapping pairs, every other one
            hits = hits[(hits - hits[np.searchsorted(run, run)]) % 2 == 0]
            parts[hits] = self.merged[lowest]
            parts = np.delete(parts, hits + 1)
        return parts

    def encode_words(self, words: Sequence[str]) -> list[np.ndarray]:
        """The ids of each normalised word."""
        out: list[np.ndarray] = [np.empty(0, np.int64)] * len(words)
        by_length = defaultdict(list)
        coded = [w.encode("utf-8", "replace") for w in words]
        for k, word in enumerate(coded):
            by_length[len(word)].append(k)
        for length, members in by_length.items():
            raw = np.frombuffer(b"".join(coded[k] for k in members), np.uint8).reshape(len(members), length)
            parts = self.inner[raw]
            parts[:, -1] = self.last[raw[:, -1]]
            if length > SHORT:
                for k, row in zip(members, parts):
                    out[k] = self._merge_long(row)
                continue
            for rows, final in self._merge_rows(parts):
                for row, ids in zip(rows.tolist(), final):
                    out[members[row]] = ids
        return out

    def encode_pieces(self, pieces: Sequence[str]) -> list[np.ndarray]:
        """The ids of each piece of text, which may hold several words and special tokens."""
        cut = [[(part in self.special, part) for part in self.split.split(piece) if part] for piece in pieces]
        found = [[[part] if special else self.words.findall(_normalised(part)) for special, part in parts] for parts in cut]
        distinct = list({w for parts, lists in zip(cut, found) for (special, _), ws in zip(parts, lists) if not special for w in ws})
        known = dict(zip(distinct, self.encode_words(distinct)))
        out = []
        for parts, lists in zip(cut, found):
            ids = [np.array([self.special[w]]) if special else known[w] for (special, _), ws in zip(parts, lists) for w in ws]
            out.append(np.concatenate(ids) if ids else np.empty(0, np.int64))
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The parts' texts with a space between each two, special tokens included."""
        return " ".join(map(self.text_of.__getitem__, ids.tolist()))


def _normalised(text: str) -> str:
    """Composed characters in lower case, each lowered by itself: a final sigma isn't special."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


@lru_cache(maxsize=1)
def word_encoder(model: str) -> tuple[WordBPE, PieceEncoder]:
    """Kept for the next task of the same Python worker."""
    bpe = WordBPE(model)
    return bpe, PieceEncoder(lambda pieces: laid_out(bpe.encode_pieces(pieces)), list(bpe.special))


def encode_and_decode(docs: DataFrame, model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Ids of every whole text (little-endian unsigned 32-bit integers) and the text decoded from them.

    ``model`` is the contents of the tokenizer file.  A missing text counts as empty and
    gives no ids and an empty decoded text.  Repeated rows and missing identifiers stay.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, encoder = word_encoder(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = encoder.ids(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(i) for i in ids], pa.int64()),
                     pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
                     pa.array([bpe.decode(i) for i in ids], pa.string())], ["doc_id", "n_tokens", "ids", "decoded"])

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(
        task, "doc_id long, n_tokens long, ids binary, decoded string")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    coded = encode_and_decode(table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
