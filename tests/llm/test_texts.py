"""Operators on texts against brute force, an exact round trip or the tokenizer library, on rows made up here."""

from __future__ import annotations

import hashlib
import json
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from sylvan.llm import bpe, counts, exact, language, packing, shingles, suffixes, tokenstore
from sylvan.llm.tokens import RankEncoder, library_encoder, rank_encoder, tokenizer_file, word_merger

SCHEMA = "doc_id long, text string, lang string, digest string, row int, tokens string"
ODD = ["", " ", "Hello  World's don't ΑΣ ΣΑΣ. İstanbul \x1c x\x1dy \x85 \u2003 a\tb\r\nc", "a \n b", "  x  y\n\n z  ", "a \tb",
       "x  <|endoftext|>  y<|startoftext|>z", "é e\u0301 \u0301x", "a" * 3000, "ab" * 3000 + " 12345 ½ ²", "日本語 한국어 \U0001F600"]


def word(rng: random.Random) -> str:
    return "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7)))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Texts with exact copies, near copies, a shared passage, repeated rows, and missing values."""
    rng = random.Random(4)
    base = [" ".join(word(rng) for _ in range(rng.randint(1, 200))) for _ in range(40)]
    passage = " ".join(word(rng) for _ in range(130))
    near = []
    for text in base[:15]:
        words = text.split()
        words[len(words) // 2] = "changed"
        near.append(" ".join(words))
    shared = [f"{word(rng)} {passage} {word(rng)}" for _ in range(5)]
    rows = [*enumerate([*base, *near, *shared, *base[:5], base[3].replace(" ", "\n"), *ODD])]
    return [*rows, rows[2], (500, None), (501, ""), (None, None), (None, base[7])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # the further columns have names that the operators use themselves
    return spark.createDataFrame([(i, t, None, "x", 1, "y") for i, t in texts], SCHEMA).repartition(3)


def test_encoders_equal_the_library():
    for name, encoder in (("byte_bpe_50k.json", library_encoder), ("word_bpe_49k.json", library_encoder),
                          ("byte_bpe_50k.json", rank_encoder), ("word_bpe_49k.json", rank_encoder),
                          ("word_bpe_49k.json", lambda model: bpe.word_encoder(model)[1])):
        model = tokenizer_file(name)
        library = Tokenizer.from_str(model)
        for text, ids in zip(ODD, encoder(model).ids(ODD)):
            assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_by_ranks_equal_the_library(name):
    model, rng = tokenizer_file(name), random.Random(9)
    library, encoder = Tokenizer.from_str(model), rank_encoder(model)
    assert isinstance(encoder, RankEncoder)
    common = [chr(c) for c in [10, *range(32, 127), *range(0xA1, 0x300), *range(0x2010, 0x2028), *range(0x2030, 0x205F)]]
    parts = [*common, *" \n eeettaaoinshr", "'s", "'LL", " the", "1234", "Straße", "İI", "--", "  ", "\n\n", "</w>"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 80))) for _ in range(3000)]
    texts += [" " * 5000 + "b", "\n" * 999 + "b ", "a" * 20000, "x <|endoftext|> y", " lead", "trail "]
    for text, ids in zip(texts, encoder.ids(texts), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_merged_together_equal_the_library(name):
    model, rng = tokenizer_file(name), random.Random(10)
    library, merge = Tokenizer.from_str(model), word_merger(json.loads(model))
    parts = [*map(chr, [*range(33, 127), *range(0xA1, 0x300)]), *"eettaaoinshr", "'s", "'LL", "1234", "Straße", "İI", "</w>"]
    pieces = [rng.choice(["", " ", "\n"]) + "".join(rng.choice(parts) for _ in range(rng.randint(1, 9))) for _ in range(3000)]
    pieces += [" ", "\n", "  \n ", "a" * 5000]
    ids, lengths = merge(pieces)
    for piece, end, length in zip(pieces, np.cumsum(lengths), lengths, strict=True):
        assert ids[end - length : end].tolist() == library.encode(piece, add_special_tokens=False).ids, piece


def test_decoding_equals_the_library(docs, texts):
    model = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(model)
    expected = Counter((i, library.decode(library.encode(t or "", add_special_tokens=False).ids, skip_special_tokens=False))
                       for i, t in texts)
    assert Counter((r.doc_id, r.decoded) for r in bpe.encode_and_decode(docs, model).collect()) == expected


@pytest.mark.parametrize("by_ranks", [False, True])
def test_packing_keeps_every_token_once(docs, texts, by_ranks):
    model = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(model)
    pieces = packing.pack(docs, model, window=64, by_ranks=by_ranks).toPandas()
    assert pieces.length.sum() == sum(len(library.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in texts)
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.length.sum() <= 64
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
    one = pieces[pieces.doc_id == 1].sort_values("start")
    assert np.frombuffer(b"".join(one.ids), "<u4").tolist() == [*library.encode(texts[1][1], add_special_tokens=False).ids, 1]


def test_token_table_round_trip(spark, docs, texts, scratch):
    model, folder = tokenizer_file("word_bpe_49k.json"), os.path.join(scratch, "tokens")
    library = Tokenizer.from_str(model)
    tokenstore.write_tokens(docs, folder, model)
    back = tokenstore.read_documents(spark, folder).toPandas().sort_values("start")
    assert (back.start == back.n_tokens.cumsum() - back.n_tokens).all()
    assert back.doc_id.dropna().is_monotonic_increasing and len(back) == len(texts)
    expected = Counter(zlib.crc32(np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes()) for _, t in texts)
    assert Counter(map(zlib.crc32, back.ids)) == expected
    stream = np.frombuffer(b"".join(back.ids), "<u4")
    assert (tokenstore.read_range(spark, folder, 100, 900) == stream[100:1000]).all()


@pytest.mark.parametrize("bits", [1, 7, 8, 16, 17, 32])
def test_bit_packing(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001, dtype=np.uint64)
    packed = tokenstore.pack_bits(ids, bits)
    assert len(packed) == -(-1001 // 8) * bits
    assert (tokenstore.unpack_bits(packed, bits, 13, 900) == ids[13:913]).all()


def test_unigram_counts_equal_the_library():
    rng = random.Random(1)
    pieces = {counts.WORD_START: -6.0} | {letter: -5.0 - k / 7 for k, letter in enumerate("abcdefg")}
    pieces |= {counts.WORD_START * rng.randint(0, 1) + word(rng): -rng.uniform(2, 12) for _ in range(400)}
    library = Tokenizer(models.Unigram([("<unk>", -50.0), *pieces.items()], 0, False))
    words = sorted({counts.WORD_START + word(rng).replace("h", "g") * 2 for _ in range(500)})
    assert counts.count_words(counts.PieceTrie(list(pieces.items())), words) == [len(library.encode(w).ids) for w in words]


def test_exact_copies(docs, texts):
    bare = [(t or "").translate({ord(c): None for c in " \t\n\x0b\x0c\r"}) for _, t in texts]
    kept = exact.drop_copies(docs)
    assert kept.columns == docs.columns
    left = kept.collect()
    assert len(left) == len(set(bare))
    best = {b: min((-len(t or ""), i is None, i or 0) for (i, t), c in zip(texts, bare) if c == b) for b in set(bare)}
    assert {(r.doc_id or 0) for r in left} == {i for _, _, i in best.values()}


def test_near_copies(docs, texts):
    sets = []
    for i, text in texts:
        words = (text or "").split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    linked = [[a and b and len(a & b) >= 0.8 * len(a | b) for b in sets] for a in sets]
    expected = Counter((texts[k][0], sum(map(bool, row)) - bool(sets[k])) for k, row in enumerate(linked))
    assert Counter((r.doc_id, r.n_links) for r in shingles.near_texts(docs).collect()) == expected


def test_compared_texts_take_a_byte_for_each_token():
    tokens = np.random.default_rng(3).integers(0, 1 << 16, (5, shingles.TOKENS), dtype=np.uint16)
    batch = pa.RecordBatch.from_pydict({"row": range(5), "copies": [1] * 5, "tokens": [t.tobytes() for t in tokens]})
    (short,) = shingles._short(iter([batch]))
    assert short.column("tokens").to_pylist() == [(t & 255).astype(np.uint8).tobytes() for t in tokens]


def test_runs_reach_the_stated_recall():
    rng, missed = np.random.default_rng(4), 0
    picks = [rng.choice(shingles.TOKENS, shingles.DEPTH, replace=False) for _ in range(shingles.runs_needed(0.8))]
    for _ in range(20):
        equal = rng.random((20000, shingles.TOKENS)) < 0.8
        missed += (~np.any([equal[:, p].all(axis=1) for p in picks], axis=0)).sum()
    assert missed <= (1 - shingles.RECALL) * 400000


def test_near_copies_with_missing_and_repeated_ids(spark):
    first, second, third, fourth = (" ".join(f"{name}{k}" for k in range(60)) for name in "abcd")
    stay = [(1, first), (None, second), (None, ""), (None, None), (7, third), (7, third), (7, "")]
    go = [(None, first + " x"), (7, first + " y")]
    unnamed = [(None, fourth), (None, fourth + " x"), (None, fourth.replace(" ", "  "))]
    shared = [(8, "e " + fourth[::-1]), (8, fourth[::-1])]
    rows = spark.createDataFrame(stay + go + unnamed + shared, "doc_id long, text string")
    left = Counter((r.doc_id, r.text) for r in shingles.drop_near_copies(rows).collect())
    assert [sum(left[row] for row in group) for group in (unnamed, shared)] == [1, 1]
    assert left - Counter(unnamed + shared) == Counter(stay)


@pytest.mark.parametrize("sorted_together", [suffixes.BLOCK, 1])
def test_repeated_strings(docs, texts, monkeypatch, sorted_together):
    monkeypatch.setattr(suffixes, "BLOCK", sorted_together)  # with 1, every open anchor counts as common
    raw = [(t or "").encode() for _, t in texts]
    seen = Counter(t[k : k + 400] for t in raw for k in range(len(t) - 399))
    expected = Counter()
    for (i, _), text in zip(texts, raw):
        gone = {b for k in range(len(text) - 399) if seen[text[k : k + 400]] > 1 for b in range(k, k + 400)}
        expected[i, bytes(b for k, b in enumerate(text) if k not in gone)] += 1
    cut = suffixes.without_repeats(docs).select("doc.doc_id", "kept").collect()
    assert Counter((r.doc_id, bytes(r.kept)) for r in cut) == expected


def test_anchors_of_long_texts():
    for letters in (2, 26):
        text = np.random.default_rng(letters).integers(97, 97 + letters, 9001).astype(np.uint8)
        whole = suffixes.anchors(text)
        for size in (1000, 9000):
            parts = [np.concatenate(column) for column in zip(*suffixes.anchors_by_part(text, size))]
            assert all((a == b).all() for a, b in zip(parts[:3], whole[:3], strict=True))


def test_suffix_order():
    rng = random.Random(3)
    for _ in range(100):
        texts = [bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 80))) for _ in range(30)]
        order, shared = suffixes.deep_shallow_sort(texts)
        assert [texts[k] for k in order] == sorted(texts)
        assert shared[1:] == [len(os.path.commonprefix([texts[a], texts[b]])) for a, b in zip(order, order[1:])]


def test_language_of_unseen_texts(spark):
    rng = random.Random(2)
    letters = {"aa": "abcde ", "bb": "cdefg "}
    rows = [(k, "".join(rng.choice(letters[lang]) for _ in range(200)), lang) for k in range(200) for lang in letters]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id >= 50"))
    found = language.predict(docs.where("doc_id < 50"), model).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)
    odd = spark.createDataFrame([(1, None, "aa"), (2, "", None), (3, "123 !?", "bb")], docs.schema)
    assert {(r.lang_pred, r.score) for r in language.predict(odd, model).collect()} == {("und", 0.0)}


def test_scores_equal_plain_naive_bayes(spark, texts, monkeypatch):
    monkeypatch.setattr(language, "PRODUCTS", 500)
    rng = random.Random(3)
    labelled = [(k, "".join(rng.choice(letters) for _ in range(50)), lang) for k in range(30)
                for lang, letters in (("aa", "abcdef "), ("bb", "cdefgh "), ("cc", "aceg "))]
    labels, matrix = language.fit(spark.createDataFrame(labelled, "doc_id long, text string, lang string"))
    rows = [language.bucket_counts(text or "") for _, text in texts]
    assert len(labels) == 3
    for (_, text), total in zip(texts, language.log_likelihoods(rows, matrix.T), strict=True):
        plain = [sum(float(of_label[b]) for b in language.ngram_buckets(language._normalised(text or ""))) for of_label in matrix]
        assert np.allclose(total, plain)


def test_empty_table(docs):
    none, model = docs.where("doc_id < 0"), tokenizer_file("word_bpe_49k.json")
    for result in (exact.drop_copies(none), shingles.drop_near_copies(none), suffixes.drop_repeats(none), packing.pack(none, model),
                   bpe.encode_and_decode(none, model), counts.count_tokens(none, [("a", -1.0)]),
                   language.predict(none, language.fit(none))):
        assert result.count() == 0
