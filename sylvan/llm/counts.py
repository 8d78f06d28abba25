"""Token counts under a unigram vocabulary, with scores shared by all words that begin alike."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .store import table

#: Stands for the white space before a word.
WORD_START = "▁"
#: Score of each byte of a character that no piece covers.
BYTE_SCORE = -25.0
#: Distinct words remembered by one Python worker.
MOST_KEPT = 500_000

def ranked_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces of a ``sentencepiece`` file with scores from their ranks.

    Such a file holds the order of the pieces by frequency, not their frequencies.  By
    Zipf's law the one at rank r is taken to have a share in proportion to 1 / r.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    usable = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = sum(1 / rank for rank in range(1, len(usable) + 1))
    return [(model.id_to_piece(i), -float(np.log(rank * total))) for rank, i in enumerate(usable, 1)]


class PieceTrie:
    """The vocabulary as a trie in arrays: sorted edges, and the score of the piece that ends at each node."""

    def __init__(self, pieces: Sequence[tuple[str, float]]) -> None:
        nodes: dict[tuple[int, str], int] = {}
        scores = {}
        for piece, score in pieces:
            node = 0
            for letter in piece:
                node = nodes.setdefault((node, letter), len(nodes) + 1)
            scores[node] = score
        self.score = np.full(len(nodes) + 1, -np.inf)
        self.score[list(scores)] = list(scores.values())
        keys = np.array([node << 21 | ord(letter) for node, letter in nodes], np.int64)
        order = np.argsort(keys)
        self.keys, self.to = keys[order], np.array(list(nodes.values()), np.int64)[order]

    def step(self, nodes: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The node reached from each node by a letter, or -1."""
        keys = nodes << 21 | letters
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.to[at], -1)


def count_words(trie: PieceTrie, words: Sequence[str]) -> list[int]:
    """Number of tokens in the most likely split of each of the distinct ``words``.

    The words are laid into a trie of their own, level by level.  The best score up to a
    node is computed once for all words that pass it: it is the best over all pieces that
    end there of the piece's score and the best score where it starts.  Ties go to fewer
    tokens.
    """
    given, words = words, sorted(words)
    sizes = np.array([len(w) for w in words], np.int64)
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    starts, counts = np.cumsum(sizes) - sizes, np.zeros(len(words), np.int64)
    active, node_of = np.arange(len(words)), np.zeros(len(words), np.int64)  # words that go on, and their node
    best, tokens = np.zeros(1), np.zeros(1, np.int64)
    # pieces begun but not ended: the word node they have reached, their place in the vocabulary, what came before
    at, place, score, before = np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(1), np.zeros(1, np.int64)
    for depth in range(int(sizes.max(initial=0))):
        going = sizes[active] > depth
        active, node_of = active[going], node_of[going]
        letter = letters[starts[active] + depth]
        new = np.ones(len(active), bool)
        new[1:] = (node_of[1:] != node_of[:-1]) | (letter[1:] != letter[:-1])
        parent, edge = node_of[new], letter[new]
        node_of = np.cumsum(new) - 1
        # carry every begun piece of a node on to each of the node's children
        first = np.searchsorted(at, parent)
        many = np.searchsorted(at, parent, side="right") - first
        child = np.repeat(np.arange(len(parent)), many)
        source = np.repeat(first - np.cumsum(many) + many, many) + np.arange(len(child))
        reached = trie.step(place[source], edge[child])
        alive = reached >= 0
        at, place, score, before = child[alive], reached[alive], score[source[alive]], before[source[alive]]
        width = 1 + (edge >= 0x80) + (edge >= 0x800) + (edge >= 0x10000)
        lone = trie.step(np.zeros(len(edge), np.int64), edge)
        unknown = (lone < 0) | ~np.isfinite(trie.score[lone])
        ends = np.isfinite(trie.score[place])
        where = np.concatenate([at[ends], np.flatnonzero(unknown)])
        total = np.concatenate([score[ends] + trie.score[place[ends]], (best[parent] + BYTE_SCORE * width)[unknown]])
        number = np.concatenate([before[ends] + 1, (tokens[parent] + width)[unknown]])
        order = np.lexsort((number, -total, where))
        chosen = order[np.concatenate([[True], np.diff(where[order]) > 0])]
        best, tokens = total[chosen], number[chosen]
        last = sizes[active] == depth + 1
        counts[active[last]] = tokens[node_of[last]]
        at, place = np.concatenate([at, np.arange(len(best))]), np.concatenate([place, np.zeros(len(best), np.int64)])
        score, before = np.concatenate([score, best]), np.concatenate([before, tokens])
        order = np.argsort(at, kind="stable")
        at, place, score, before = at[order], place[order], score[order], before[order]
    found = dict(zip(words, counts.tolist()))
    return [found[word] for word in given]


@lru_cache(maxsize=1)
def _known(pieces: tuple[tuple[str, float], ...]) -> tuple[PieceTrie, dict[str, int]]:
    """The vocabulary and the counts found so far, kept for the next task of the same Python worker."""
    return PieceTrie(pieces), {}


def count_tokens(docs: DataFrame, pieces: Sequence[tuple[str, float]], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_tokens) of every whole text under a unigram vocabulary of (piece, score).

    A text is cut at white space, and each word begins with ``WORD_START``.  A character
    that no piece covers counts as its UTF-8 bytes.  A missing or empty text has no tokens.
    Repeated rows and missing identifiers are counted like any other.
    """
    pieces = tuple(pieces)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, known = _known(pieces)
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                texts = [(text or "").split() for text in part.column(1).to_pylist()]
                if len(known) > MOST_KEPT:
                    known.clear()
                new = list({word for words in texts for word in words if word not in known})
                known |= zip(new, count_words(trie, [WORD_START + word for word in new]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(w) for w in texts], pa.int64()),
                     pa.array([sum(map(known.__getitem__, w)) for w in texts], pa.int64())], ["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(task, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and tokens of every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(table(spark, root, "documents"), ranked_pieces(path))
