"""Token ids of whole texts, by the ``tokenizers`` library or equal to its ids.

Running text repeats its words, so a text is cut where both supported kinds of tokenizer
always cut it (before a space or line feed that precedes a word), and the library encodes
only pieces not seen before.  It gets those of common characters as words, many in one
call, which saves most of its work around the merging.  ``rank_encoder`` gives the same ids in a third of the time: most
texts hold only Latin letters, common punctuation, spaces and line feeds, and these are
merged by the ranks of the vocabulary.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import regex

#: Pieces longer than this are encoded each time, not remembered.
LONGEST_KEPT = 64
#: Distinct pieces remembered by one Python worker (about 200 bytes each).
MOST_KEPT = 400_000

_PIECES = re.compile(r"[ \n]?[^ \n]+|[ \n]+(?![^ \n])|[ \n]")
#: White space that may take part in a longer run, which must stay in one piece.
_OTHER_SPACE = r"\t\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0  -     　"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file in ``folder``, by default the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class Ragged:
    """Rows of ids of different length, appended to one growing array."""

    def __init__(self) -> None:
        self.flat = np.empty(1 << 16, np.uint32)
        self.starts = np.zeros(1 << 12, np.int64)
        self.rows = 0

    def append(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Add rows of the given lengths, whose ids lie one after the other."""
        first, rows = int(self.starts[self.rows]), self.rows + len(lengths)
        self.starts = _room(self.starts, rows + 1)
        self.starts[self.rows + 1 : rows + 1] = first + np.cumsum(lengths)
        self.flat = _room(self.flat, first + len(ids))
        self.flat[first : first + len(ids)] = ids
        self.rows = rows

    def take(self, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the rows in ``index`` one after the other, and the length of each row."""
        lengths = self.starts[index + 1] - self.starts[index]
        before = np.cumsum(lengths) - lengths
        return self.flat[np.repeat(self.starts[index] - before, lengths) + np.arange(lengths.sum())], lengths


def _room(array: np.ndarray, size: int) -> np.ndarray:
    if size <= len(array):
        return array
    return np.concatenate([array, np.empty(max(size, 2 * len(array)) - len(array), array.dtype)])


def laid_out(rows: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all rows one after the other, and the length of each row."""
    return np.fromiter(chain.from_iterable(rows), np.uint32), np.fromiter(map(len, rows), np.int64, len(rows))


class PieceEncoder:
    """Encodes texts through ``encode``, which turns a list of pieces into their ids and the number of ids of each.

    ``special`` are strings that the tokenizer looks for before it cuts a text.  Texts that
    hold one, or white space other than spaces and line feeds, are encoded whole.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], special: Sequence[str] = ()) -> None:
        self.encode = encode
        self.whole = re.compile("|".join([f"[{_OTHER_SPACE}]", *map(re.escape, special)]))
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = defaultdict(count().__next__)  # a new piece gets the next number when it is looked up
        self.known = Ragged()

    def ids(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Ids of each text as uint32; a missing text counts as empty."""
        if len(self.index) > MOST_KEPT:
            self._forget()
        cut = [[t] if self.whole.search(t) else _PIECES.findall(t) for t in (t or "" for t in texts)]
        index, before = self.index, len(self.index)
        numbers = [np.fromiter(map(index.__getitem__, p), np.int64, len(p)) for p in cut]
        new = list(islice(reversed(index), len(index) - before))[::-1]
        for at in range(0, len(new), 10_000):
            self.known.append(*self.encode(new[at : at + 10_000]))
        out = [self.known.take(n)[0] for n in numbers]
        for piece in new:
            if len(piece) > LONGEST_KEPT:
                del index[piece]
        if self.known.starts[self.known.rows] > 20 * MOST_KEPT:
            self._forget()
        return out


#: Characters whose letter case, composition and class are the same in every version of Unicode; no white space but these two.
_COMMON = re.compile("[\n -~\xa1-\u02ff\u2010-\u2027\u2030-\u205e]*")
#: A longer run of white space is left to the library.
_LONG_SPACE = re.compile("[ \n]{1000}")
_WORD_END = "</w>"


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for their own code; the other bytes follow from 256 on.
    """
    printable = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


#: The part of a word splitter that matches words.
LETTERS = r"[\p{L}]+|"


def _splitter(parts: dict) -> str:
    return parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]


class RankEncoder:
    """Encodes texts of common characters by the ranks of merged strings, and others through what ``rest`` returns.

    In a vocabulary with word ends, these are bytes of value 0, which such texts don't hold.
    """

    def __init__(self, parts: dict, rest: Callable[[], PieceEncoder]) -> None:
        import tiktoken

        self.rest, self.special = rest, re.compile("|".join(re.escape(t["content"]) for t in parts["added_tokens"]) or "(?!)")
        byte, special = byte_characters(), {t["content"] for t in parts["added_tokens"]}
        self.between, pattern = None, BYTE_LEVEL_PATTERN
        if parts["model"]["end_of_word_suffix"]:
            # runs of letters are what the other alternatives and white space leave over
            self.between = regex.compile(_splitter(parts).replace(LETTERS, ""))
            pattern = r"[^\x00]+\x00"
        ranks = {}
        for text, rank in parts["model"]["vocab"].items():
            ends = bool(self.between) and text.endswith(_WORD_END) and text != _WORD_END
            if text not in special:
                ranks[bytes(map(byte.__getitem__, text.removesuffix(_WORD_END) if ends else text)) + b"\0" * ends] = rank
        self.ranked = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    @staticmethod
    def fits(parts: dict) -> bool:
        """Whether the vocabulary is of a supported kind and in the order of merging."""
        model, splitter = parts["model"], parts["pre_tokenizer"] or {}
        if model["type"] != "BPE" or not model["merges"] or model.get("ignore_merges") or model.get("byte_fallback"):
            return False
        ids = [model["vocab"]["".join(merge)] for merge in model["merges"]]
        kinds = [part["type"] for part in splitter.get("pretokenizers", [splitter])]
        plain = kinds == ["ByteLevel"] and not parts["normalizer"] and not splitter["add_prefix_space"] and not model["end_of_word_suffix"]
        worded = kinds == ["Split", "ByteLevel"] and model["end_of_word_suffix"] == _WORD_END and "Lowercase" in str(parts["normalizer"]) and LETTERS in _splitter(parts)
        return (plain or worded) and ids == sorted(ids) and ids[0] == (512 if worded else 256)

    def ids(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Ids of each text as uint32; a missing text counts as empty."""
        texts = [t or "" for t in texts]
        common = [bool(_COMMON.fullmatch(t)) and not self.special.search(t) and not _LONG_SPACE.search(t) for t in texts]
        rest = iter(() if all(common) else self.rest().ids([t for t, c in zip(texts, common) if not c]))
        ranked = [t for t, c in zip(texts, common) if c]
        if self.between:
            ranked = [self.between.sub("\0\\g<0>\0", t.lower()).replace(" ", "\0").replace("\n", "\0") + "\0" for t in ranked]
        found = iter(ranked)
        return [np.array(self.ranked.encode_ordinary(next(found)), np.uint32) if c else next(rest) for c in common]


#: How byte-level vocabularies of this kind cut a text before they merge.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=2)
def library_encoder(model: str) -> PieceEncoder:
    """The encoder of a ``tokenizers`` file, given its contents; kept for the next task of the same worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; further threads only wait for work
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def whole(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return laid_out([e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)])

    parts = json.loads(model)
    if not RankEncoder.fits(parts):
        return PieceEncoder(whole, special_strings(model))
    in_words, special = word_merger(parts), re.compile("|".join(map(re.escape, special_strings(model))) or "(?!)")

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        together = "".join(pieces)
        if _COMMON.fullmatch(together) and not special.search(together):
            return in_words(pieces)
        common = np.array([bool(_COMMON.fullmatch(p)) and not special.search(p) for p in pieces])
        found = Ragged()
        found.append(*in_words([p for p, c in zip(pieces, common) if c]))
        found.append(*whole([p for p, c in zip(pieces, common) if not c]))
        return found.take(np.where(common, np.cumsum(common), common.sum() + np.cumsum(~common)) - 1)

    return PieceEncoder(encode, special_strings(model))


def _named(text: str, names: dict[int, str]) -> list[str]:
    """The parts of a text between zero bytes, with a character for each byte."""
    return text.encode().decode("latin-1").translate(names).split("\0")


def word_merger(parts: dict) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """Encodes pieces of common characters, cut into words here and merged by the library's model.

    A token covers as many bytes as its name has characters, so the ids of one long list of
    words can be told apart again.
    """
    from tokenizers import Tokenizer

    worded = bool(parts["model"]["end_of_word_suffix"])
    # a zero byte ends each piece; the two patterns leave it out, so no word reaches over it
    words_of = regex.compile(_splitter(parts).replace(r"[^\s", r"[^\s\x00") if worded else
                             BYTE_LEVEL_PATTERN.replace(r"[^\s", r"[^\s\x00").replace(r"(?!\S)", r"(?![^\s\x00])")).findall
    names = {byte: character for character, byte in byte_characters().items() if byte}
    sizes = np.zeros(max(parts["model"]["vocab"].values()) + 1, np.int64)
    for name, number in parts["model"]["vocab"].items():
        sizes[number] = len(name.removesuffix(_WORD_END) if worded and name != _WORD_END else name)
    merger = Tokenizer.from_str(json.dumps(parts | dict.fromkeys(("normalizer", "pre_tokenizer", "post_processor", "truncation", "padding"))
                                           | {"added_tokens": []}))

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        text = "\0".join(pieces)
        if worded:
            text = text.lower()
        words = _named("\0".join(words_of(text)), names)
        if words == [""]:
            return np.empty(0, np.uint32), np.zeros(len(pieces), np.int64)
        ids = np.array(merger.encode_batch_fast([words], is_pretokenized=True, add_special_tokens=False)[0].ids, np.uint32)
        covered = _named(text.replace(" ", "").replace("\n", "") if worded else text, names)
        ends = np.cumsum(np.fromiter(map(len, covered), np.int64, len(pieces)))
        return ids, np.diff(np.searchsorted(np.cumsum(sizes[ids]), ends, "right"), prepend=0)

    return encode


@lru_cache(maxsize=2)
def rank_encoder(model: str) -> RankEncoder | PieceEncoder:
    """The fastest encoder of a ``tokenizers`` file with the library's ids; kept for the next task of the same worker."""
    parts = json.loads(model)
    return RankEncoder(parts, lambda: library_encoder(model)) if RankEncoder.fits(parts) else library_encoder(model)


def special_strings(model: str) -> list[str]:
    return [t["content"] for t in json.loads(model)["added_tokens"]]
