"""Verdicts on web addresses: rules on host and path, and a classifier on the words in them for the rest."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .store import table

#: (verdict, host, path): fits a host and its subdomains, and paths that start like this; the longest wins.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
#: Longest piece of a name that is looked up as a word.
LONGEST_WORD = 20
#: Words in paths count from this length on; shorter ones are mostly language codes.
SHORTEST_PATH_WORD = 3
#: The word list counts as at least this large, so that an unknown word is not cut into its letters.
LEAST_TOTAL = 100
SMOOTHING = 1.0


def host_of(url: str) -> Column:
    """The host with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str) -> Column:
    """The path from its slash up to a query or fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def first_rule(rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of its text and verdict, or NULL."""
    fitting = [F.when((F.concat(F.lit("."), F.col("host")).endswith("." + host)) & F.col("path").startswith(path),
                      F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")))
               for verdict, host, path in sorted(rules, key=lambda r: -len(r[1] + r[2]))]
    return F.coalesce(*fitting)


def segment(name: str, cost: dict[str, float], total: float) -> list[str]:
    """The most likely words that ``name`` is joined from, by their frequencies.

    An unknown word of n letters counts as ten times less likely with each letter.
    """
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(min((best[start][0] + cost.get(name[start:end], math.log(total) + (end - start - 1) * math.log(10)), start)
                        for start in range(max(0, end - LONGEST_WORD), end)))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def split_name(name: str, count: dict[str, int], elsewhere: dict[str, int], total: float) -> list[str]:
    """The words of ``name``, whose own frequency is the one ``elsewhere``.

    Its parts are split in the same way, so a word has the same parts alone and in a longer name.
    """
    cost = {word: math.log(total / n) for word, n in (count | {name: elsewhere.get(name, 0)}).items() if n}
    words = segment(name, cost, total)
    return words if len(words) == 1 else [part for word in words for part in split_name(word, count, elsewhere, total)]


def word_list(hosts: DataFrame, paths: DataFrame) -> DataFrame:
    """(word, n, elsewhere) from ``hosts`` (label, name) and ``paths`` (host, word), however many pages these have.

    A name counts once for each label that holds it, and a path's word once for each host.
    ``elsewhere`` leaves out one label: what a name says of itself does not show that it is
    a word, on however many subdomains it stands.
    """
    named = hosts.distinct().groupBy(F.col("name").alias("word")).agg(F.count(F.lit(1)).alias("n"), F.lit(1).alias("own"))
    used = paths.distinct().groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.lit(0).alias("own"))
    return named.union(used).where(F.length("word") > 1).groupBy("word").agg(
        F.sum("n").alias("n"), (F.sum("n") - F.sum("own")).alias("elsewhere"))


def name_words(names: DataFrame, words: DataFrame) -> DataFrame:
    """(name, words) for each distinct ``name``, given ``words`` (word, n, elsewhere).

    Only the frequencies of a name's own parts are brought to it, so the word list may have
    any size.
    """
    total = float(max(words.agg(F.sum("n")).first()[0] or 0, LEAST_TOTAL))
    spots = F.expr(f"""flatten(transform(sequence(1, length(name)), a ->
        transform(sequence(1, least({LONGEST_WORD}, length(name) - a + 1)), n -> substring(name, a, n))))""")
    parts = names.where("name != ''").select("name", F.explode(F.array_distinct(spots)).alias("word"))
    known = parts.join(words, "word").groupBy("name").agg(F.collect_list(F.struct("word", "n", "elsewhere")).alias("known"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [split_name(row["name"], {k["word"]: k["n"] for k in row["known"] or ()},
                                {k["word"]: k["elsewhere"] for k in row["known"] or ()}, total) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))], ["name", "words"])

    return names.where("name != ''").join(known, "name", "left").select("name", "known").mapInArrow(task, "name string, words array<string>")


def judge(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict, block_score) for every address.

    Where no rule fits, multinomial naive Bayes decides on the words of host and path.  It
    learns from the addresses that the rules judge, and words that other names and paths hold
    teach how to split names that are joined.  ``block_score`` is its log-odds for
    blocking; a tie, or an address without words, is allowed.  A missing address has empty
    host and path.  Repeated rows are judged alike.
    """
    parsed = pages.select(F.col(page_id).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"))
    parsed = parsed.withColumn("found", first_rule(rules)).select("*", "found.rule", F.col("found.verdict").alias("ruled")).drop("found")
    # identical hosts are split once; the last part of a host is its public suffix
    labels = F.regexp_replace("host", r"\.?[^.]*$", "")
    names = F.filter(F.split(labels, r"[^\p{L}]+"), lambda w: w != "")
    tokens = F.filter(F.split(F.lower("path"), r"[^\p{L}]+"), lambda w: w != "")
    hosts = parsed.select("host").distinct()
    pieces = hosts.select("host", F.explode(names).alias("name"))
    apart = hosts.select(F.explode(F.split(labels, r"\.")).alias("label")).select(
        "label", F.explode(F.split("label", r"[^\p{L}]+")).alias("name"))
    # a site's paths often repeat its own name
    used = parsed.select("host", F.explode(F.array_except(tokens, names)).alias("word")).where(F.length("word") >= SHORTEST_PATH_WORD)
    split = name_words(pieces.select("name").distinct(), word_list(apart, used))
    host_words = pieces.join(split, "name").groupBy("host").agg(F.flatten(F.collect_list("words")).alias("words"))
    # a path's words count per distinct combination of host, words and verdict, not per page
    kinds = parsed.select("host", F.array_sort(tokens).alias("tokens"), "ruled").groupBy("host", "tokens", "ruled").agg(
        F.count(F.lit(1)).alias("pages")).join(host_words, "host", "left")
    features = F.concat(F.transform(F.coalesce("words", F.array().cast("array<string>")), lambda w: F.concat(F.lit("host:"), w)),
                        F.transform("tokens", lambda w: F.concat(F.lit("path:"), w)))
    kinds = kinds.select("host", "tokens", "ruled", "pages", F.explode_outer(features).alias("feature"))
    learned = kinds.where("ruled is not null and feature is not null").groupBy("feature").agg(
        F.sum(F.when(F.col("ruled") == "block", F.col("pages")).otherwise(0)).alias("block"),
        F.sum(F.when(F.col("ruled") == "allow", F.col("pages")).otherwise(0)).alias("allow"))
    totals = learned.agg(F.sum("block"), F.sum("allow"), F.count(F.lit(1))).first()
    block, allow, size = ((totals[0] or 0), (totals[1] or 0), totals[2] * SMOOTHING)
    odds = learned.select("feature", (F.log((F.col("block") + SMOOTHING) / (block + size + 1))
                                      - F.log((F.col("allow") + SMOOTHING) / (allow + size + 1))).alias("odds"))
    scores = kinds.select("host", "tokens", "feature").where("feature is not null").join(odds, "feature").groupBy("host", "tokens").agg(
        F.sum("odds").alias("block_score"))
    return parsed.withColumn("tokens", F.array_sort(tokens)).join(scores, ["host", "tokens"], "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("block_score") > 0, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("block_score", F.lit(0.0)).alias("block_score"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return judge(table(spark, root, "pages").select("page_id", "url"))
