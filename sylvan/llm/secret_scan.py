"""Search for secrets: by form, and by tests of whether a string looks random.

Passwords, access keys and hash-like strings are found by their form.  Other keys have no
form, but their characters are drawn evenly and independently.  Every long run of characters
that encodings use is tested for that: evenness by chi-squared, the number of runs of
characters of the same half of the alphabet, and the correlation of neighbours.  Words,
names and paths fail, and what passes is a likely key.

All of this is SQL expressions on the rows as they are read, so texts are never moved.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylvan.operators.panel import let

from .store import table

#: The pattern of each kind.
FORMS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}
#: Least length of an assigned value.  A shorter one is passed over with its name, as the name of another may be.
LEAST_VALUE = 6
RANDOM = "random"
#: Runs of characters that may be an encoded key; shorter ones can't be told from words.
CANDIDATE = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}"
_HEX, _CAPITALS, _ALL = "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
#: Encodings from the smallest alphabet to the largest: the strings that can be of it, its alphabet, and their least length.
ENCODINGS = {
    "base16": ("^([0-9a-f]+|[0-9A-F]+)$", _HEX, 32),
    "base32": ("^[A-Z2-7]+$", _CAPITALS, 32),
    "base64": ("", _ALL, 24),
}
#: Most random strings among those that are dismissed as not random, as a share.
FALSE_DISMISSALS = 0.05
#: Classes of the strength of evidence against randomness: quarters of a power of ten, up to this number.
CLASSES = 80
#: Running totals are formed in blocks of this size, as every append copies an array.
BLOCK = 1000


def running_totals(values: Column) -> Column:
    """The sum of an array of numbers up to each element, that element included."""
    def totals(values: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")),
                             lambda k: F.slice(values, k * BLOCK + 1, F.lit(BLOCK)))
        return let(blocks, lambda blocks: let(F.transform(blocks, _total), lambda sums: F.flatten(F.transform(
            blocks, lambda block, k: _append_totals(block, F.when(k == 0, F.lit(0).cast("long")).otherwise(
                _total(F.slice(sums, F.lit(1), F.greatest(k, F.lit(1))))))))))

    return F.when(F.size(values) == 0, F.array().cast("array<bigint>")).otherwise(let(values, totals))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, value: total + value)


def _append_totals(values: Column, start: Column) -> Column:
    state = F.struct(start.alias("sum"), F.array().cast("array<bigint>").alias("sums"))
    return F.aggregate(values, state, lambda s, value: let(s["sum"] + value, lambda total: F.struct(
        total.alias("sum"), F.array_append(s["sums"], total).alias("sums"))), lambda s: s["sums"])


def places(text: Column, pattern: str) -> Column:
    """``start``, ``end`` (exclusive) and ``found`` of the matches of a pattern, leftmost first and without overlap.

    They are counted in code points, from the lengths of the matches and of what lies between.
    """
    def located(found: Column) -> Column:
        steps = F.transform(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)),
                            lambda gap, k: (F.length(gap) + F.coalesce(F.length(F.get(found, k - 1)), F.lit(0))).cast("long"))
        return F.zip_with(running_totals(steps), found, lambda start, match: F.struct(
            start.alias("start"), (start + F.length(match)).alias("end"), match.alias("found")))

    none = F.array().cast("array<struct<start:bigint,end:bigint,found:string>>")
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) == 0, none).otherwise(located(found)))


def secrets_by_form(text: Column, kind: str) -> Column:
    """The spans of one of ``FORMS`` in a text."""
    found = places(text, FORMS[kind])
    if kind != "assign":
        return found
    return F.filter(found, lambda m: F.length(F.regexp_extract(m["found"], FORMS[kind], 2)) >= LEAST_VALUE)


def beyond(z: Column) -> Column:
    """Chance that a normal variable exceeds ``z``."""
    def tail(z: Column) -> Column:
        # the usual polynomial for the tail of the normal distribution, good to seven digits
        series = let(1 / (1 + 0.2316419 * F.abs(z)), lambda t: t * (0.319381530 + t * (
            -0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429)))))
        return let(F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * series, lambda p: F.when(z < 0, 1 - p).otherwise(p))

    return let(z, tail)


def randomness(string: Column, alphabet: str) -> Column:
    """Chance that a random string of the alphabet looks as uneven, or its order as regular, as this one."""
    size, n = len(alphabet), F.length(string)
    squares = F.aggregate(F.lit(list(alphabet)), F.lit(0.0), lambda total, c: total + F.pow(n - F.length(F.replace(string, c, F.lit(""))), F.lit(2)))
    free = size - 1
    uneven = (F.cbrt((size * squares / n - n) / free) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free))
    halves = F.translate(string, alphabet, "a" * (size // 2) + "b" * (size - size // 2))
    runs = (F.regexp_count(halves, F.lit("a+|b+")) - 1 - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    centred = F.transform(F.split(string, ""), lambda c: F.position(c, F.lit(alphabet)) - (size + 1) / 2)
    products = F.aggregate(centred, F.struct(F.lit(0.0).alias("last"), F.lit(0.0).alias("sum")), lambda s, v: F.struct(
        v.alias("last"), (s["sum"] + s["last"] * v).alias("sum")), lambda s: s["sum"])
    serial = products / ((size * size - 1) / 12) / F.sqrt(n - 1)
    # three tests give three chances to fail
    return F.least(F.lit(1.0), 3 * F.least(beyond(uneven), 2 * beyond(F.abs(runs)), 2 * beyond(F.abs(serial))))


def evidence(string: Column) -> Column:
    """``group`` (encoding and length class) of a string and ``against`` its randomness; missing if it is too short."""
    result = F.lit(None).cast("struct<group:string,against:int>")
    for name, (form, alphabet, least) in reversed(ENCODINGS.items()):
        plain = F.upper(string) if alphabet == _HEX else F.translate(string, "-_", "+/")
        chance = let(plain, lambda s: randomness(s, alphabet))
        against = F.least(F.lit(CLASSES), F.floor(-4 * F.log10(F.greatest(chance, F.lit(1e-300)))).cast("int"))
        tested = F.when(F.length(string) >= least, F.struct(
            F.concat(F.lit(f"{name}-"), F.floor(F.log2(F.length(string))).cast("string")).alias("group"), against.alias("against")))
        result = tested if not form else F.when(string.rlike(form), tested).otherwise(result)
    return result


def dismissal_levels(docs: DataFrame, text: str, share: float = FALSE_DISMISSALS) -> dict[str, int]:
    """Per encoding and length class, the evidence from which on strings are dismissed as not random.

    It is the least for which random strings are expected to be at most ``share`` of what is
    dismissed.  Short strings give little evidence, so each length class has its own level.
    Every different string of all texts counts once.
    """
    strings = docs.select(F.explode(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))).alias("string")).distinct()
    counts = strings.select(evidence(F.col("string")).alias("e")).where("e is not null").groupBy("e.group", "e.against").count()
    stronger = Window.partitionBy("group").orderBy(F.desc("against"))
    expected = F.pow(F.lit(10.0), -F.col("against") / 4) * F.sum("count").over(Window.partitionBy("group"))
    levels = (counts.withColumn("false_share", expected / F.sum("count").over(stronger))
              .where(F.col("false_share") <= share).groupBy("group").agg(F.min("against").alias("level")))
    return {row["group"]: row["level"] for row in levels.collect()}  # one row for each encoding and length class


def random_strings(text: Column, levels: dict[str, int]) -> Column:
    """The spans of strings in a text that no test shows to be anything but random; ``levels`` as above."""
    known = F.create_map(*[F.lit(x) for item in {"": 0, **levels}.items() for x in item])
    return F.filter(places(text, CANDIDATE), lambda m: let(evidence(m["found"]), lambda e: e.isNotNull() & (
        e["against"] < F.coalesce(F.try_element_at(known, e["group"]), F.lit(CLASSES + 1)))))


def scan(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """``docs`` with the likely secrets of each text: an array of ``start``, ``order``, ``kind`` and ``end``.

    Spans are in order of their start, then as ``FORMS`` lists their kinds, random strings
    last; places are code points, ends exclusive.  Spans of different kinds can overlap: a
    random key in an assignment is reported as both.  A missing or empty text has no spans.
    Repeated rows are kept, a column called like ``spans`` is replaced, and an empty table
    stays empty.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    levels = dismissal_levels(docs, text)
    found = {kind: secrets_by_form(whole, kind) for kind in FORMS} | {RANDOM: random_strings(whole, levels)}
    return docs.withColumn(spans, F.array_sort(F.concat(*[_named(m, k, kind) for k, (kind, m) in enumerate(found.items())])))


def _named(matches: Column, order: int, kind: str) -> Column:
    return F.transform(matches, lambda m: F.struct(
        m["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), m["end"].alias("end")))


def of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Number of secrets of each form in every document, a digest of their places, and all places."""
    spans = F.col("spans")
    by_form = F.filter(spans, lambda s: s["kind"] != RANDOM)
    return scan(table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", *[F.size(of_kind(spans, kind)).cast("long").alias(f"n_{kind}") for kind in FORMS],
        F.sha2(listed(by_form), 256).alias("base_sha256"), listed(spans).alias("spans"))
