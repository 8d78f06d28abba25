"""Vector links against brute force, and verdicts on addresses, on rows made up here."""

from __future__ import annotations

import numpy as np

from sylvan.llm import urls, vectors


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 40)  # several buckets, tables and blocks
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((20, 32))
    data = np.concatenate([c + 0.12 * rng.standard_normal((20, 32)) for c in centres])
    rows = [(k, v.tolist(), k % 2) for k, v in enumerate(data)]
    rows += [(400, rows[0][1], 0), (401, None, 0), (402, [0.0] * 32, 0), (403, [float("nan")] * 32, 0), (404, rows[0][1], None),
             (405, [None] * 32, 0), (406, [1.0], 0)]
    found = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    data = np.concatenate([data, data[:1]])
    unit, label = data / np.linalg.norm(data, axis=1, keepdims=True), np.array([k % 2 for k in range(400)] + [0])
    linked = (unit @ unit.T >= vectors.COSINE) & (label[:, None] == label)
    expected = linked.sum(axis=1) - 1
    assert expected.sum() > 200
    assert sum(found[k].n_links for k in range(401)) >= 0.99 * expected.sum()
    assert all(found[k].n_links <= expected[k] for k in range(401))
    assert found[400].component_id == 0
    assert all((found[k].n_links, found[k].component_id) == (0, k) for k in range(401, 407))


def test_small_labels_are_exact_beside_a_large_one(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 40)
    rng = np.random.default_rng(3)
    small = rng.standard_normal((60, 1, 32)) + 0.13 * rng.standard_normal((60, 40, 32))
    rows = [(v.tolist(), label) for label, group in enumerate(small) for v in group]
    rows += [(v.tolist(), 60) for v in rng.standard_normal((2000, 32))]
    table = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    unit = small / np.linalg.norm(small, axis=2, keepdims=True)
    expected = (unit @ unit.transpose(0, 2, 1) >= vectors.COSINE).sum(axis=2).ravel() - 1
    found = {r.vec_id: r.n_links for r in vectors.near_vectors(table).collect()}
    assert expected.sum() > 20000
    assert [found[k] for k in range(len(expected))] == expected.tolist()


def test_rules_and_odd_addresses(spark):
    rows = [(1, None), (2, "a?b://X.Example.COM/en/x?y#z"), (3, "http://net/es/"), (4, "HTTP://www.EXAMPLE.com/en/a"),
            (5, "x://xexample.com/en/"), (6, "//a"), (7, "http://a.org#/b"), (7, "http://a.org#/b")]
    judged = urls.judge(spark.createDataFrame(rows, "page_id long, url string")).collect()
    found = {r.page_id: (r.host, r.path, r.rule) for r in judged}
    assert len(judged) == len(rows) and all(r.verdict in ("allow", "block") for r in judged)
    assert found == {1: ("", "", None), 2: ("x.example.com", "/en/x", "example.com/en/"), 3: ("net", "/es/", "net/es/"),
                     4: ("www.example.com", "/en/a", "www.example.com/en/"), 5: ("xexample.com", "/en/", "com/"), 6: ("", "", None),
                     7: ("a.org", "", None)}


def test_names_are_split_into_words():
    cost = {"free": 1.0, "bets": 1.0, "now": 1.0}
    assert urls.segment("freebetsnow", cost, 100.0) == ["free", "bets", "now"]


def test_classifier_follows_the_rules(spark):
    rules = (("block", "bets.com", "/"), ("allow", "books.com", "/"))
    pages = [(k, f"http://free-bets.com/{k}") for k in range(20)] + [(k, f"http://old-books.com/{k}") for k in range(20, 40)]
    pages += [(k, f"http://x.{'bets' if k % 2 else 'books'}.com/a") for k in range(40, 60)] + [(99, "http://freebets.org/a"), (98, "http://oldbooks.org/a")]
    found = {r.page_id: r.verdict for r in urls.judge(spark.createDataFrame(pages, "page_id long, url string"), rules).collect()}
    assert (found[99], found[98]) == ("block", "allow")


def test_joined_names_with_many_pages_are_split(spark):
    rules = (("block", "bets.com", "/"), ("allow", "books.com", "/"))
    pages = [f"http://free-bets.com/{k}" for k in range(20)] + [f"http://old-books.com/{k}" for k in range(20)]
    pages += [f"http://x.{'bets' if k % 2 else 'books'}.com/rare-maps" for k in range(20)]
    joined = {"freebets.org": "block", "m.freebets.org": "block", "freebets.net": "block", "oldbooks.org": "allow"}
    pages += [f"http://{host}/freebets/{k}" for host in joined for k in range(50) if "bets" in host] + ["http://oldbooks.org/a"] * 50
    rows = spark.createDataFrame([(k, url) for k, url in enumerate(pages)], "page_id long, url string")
    assert {(r.host, r.verdict) for r in urls.judge(rows, rules).collect() if r.host in joined} == set(joined.items())


def test_words_of_paths_split_names(spark):
    hosts = spark.createDataFrame([("raremaps", "raremaps"), ("old-maps", "old"), ("old-maps", "maps")], "label string, name string")
    paths = spark.createDataFrame([("a.org", "rare"), ("b.org", "rare")], "host string, word string")
    found = urls.name_words(hosts.select("name").distinct(), urls.word_list(hosts, paths)).collect()
    assert {r.name: r.words for r in found} == {"raremaps": ["rare", "maps"], "old": ["old"], "maps": ["maps"]}
