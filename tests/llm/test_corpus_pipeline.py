"""The whole pipeline on documents made up here: copies, near copies, a shared passage, and missing texts."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from sylvan.llm.tokens import tokenizer_file


def test_pipeline(spark, scratch):
    rng = random.Random(8)

    def text(letters: str, words: int) -> str:
        return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(3, 8))) for _ in range(words))

    alphabets = {"aa": "abcdefg", "bb": "tuvwxyz"}
    plain = [(text(letters, 60), lang) for _ in range(20) for lang, letters in alphabets.items()]
    passage = text("abcdefg", 90)
    begins = [text("abcdefg", 60) + last for last in "abc"]  # so that what they share starts with the passage
    copies = [(plain[0][0].replace(" ", "  ", 1), "aa"), (plain[1][0], "bb")]
    near = [(plain[2][0] + " end", None)]
    odd = [(None, "aa"), ("", None), ("123 456", "bb")]
    rows = [*plain, *[(f"{begin} {passage}", "aa") for begin in begins], *copies, *near, *odd]
    docs = [(k, one, lang, "s", len(one or "")) for k, (one, lang) in enumerate(rows)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(
        f"{scratch}/documents.parquet")

    pieces = corpus_pipeline.run(spark, scratch).toPandas().sort_values(["doc_id", "start"])
    library = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json"))
    packed = {doc: library.decode(np.frombuffer(b"".join(group.ids), "<u4")[:-1].tolist()) for doc, group in pieces.groupby("doc_id")}
    first = len(plain)
    for k in range(3, first):
        assert packed[k] == plain[k][0]
    assert [len({a, b} & set(packed)) for a, b in ((0, first + 3), (1, first + 4), (2, first + 5))] == [1, 1, 1]
    for k, begin in enumerate(begins):
        assert packed[first + k].strip() == begin
    assert len(packed) == first + 3
