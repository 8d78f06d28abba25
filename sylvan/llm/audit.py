"""How text filters interact: what each one removes in every order in which they can run.

Every document is reduced to the set of filters that it fails.  Documents of a source that
fail the same set form one cell, so at most 32 cells a source are left of any number of
documents.  Each cell is folded across all orders, and the cells of a source are added up
element by element.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylvan.operators.panel import let

from .store import table

#: A: few words, B: repeated words, C: many capitals, D: symbols of code or markup, E: copy of an earlier document.
FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
SYMBOLS = "[#$%&*|]"

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
_STEP = "struct<filter:string," + ",".join(f"{name}:bigint" for name in COUNTS) + ">"
_TOTALS = ("n", "good", "toxic")


def failed_by_text(text: str) -> Column:
    """The letters of the filters A to D that a text fails, in that order."""
    words = F.array_remove(F.split(F.col(text), r"[\x20\x09-\x0D]+"), "")
    few = F.size(words) < LEAST_WORDS
    repeated = 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * F.size(words)
    capitals = 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > MOST_CAPITALS_PERCENT * F.length(text)
    tests = zip("ABCD", (few, repeated, capitals, F.col(text).rlike(SYMBOLS)))
    return F.concat(*[F.when(fails, letter).otherwise("") for letter, fails in tests])


def cells(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """Documents, good ones and toxic ones per part and set of failed filters.

    Copies are counted before they meet: one row for each text, part and identifier, then
    one for each text and part.  No task sees the single copies of a common text.
    """
    tested = (docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                          F.coalesce(text, F.lit("")).alias("text"))
              .select("id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), failed_by_text("text").alias("failed"))
              .groupBy("id", "part", "digest", "failed").agg(F.count(F.lit(1)).alias("n")))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("is_good"), F.max((F.col("toxic") == 1).cast("long")).alias("is_toxic"))
    marked = tested.join(marks, "id", "left").select(
        "*", *[(F.col("n") * F.coalesce(f"is_{name}", F.lit(0))).alias(name) for name in ("good", "toxic")])
    texts = marked.groupBy("digest", "part", "failed", F.col("id").isNull().alias("unnamed")).agg(
        *[F.sum(name).alias(name) for name in _TOTALS], F.min(F.struct("id", *_TOTALS)).alias("first"))
    earliest = F.min("first.id").over(Window.partitionBy("digest"))
    original = texts.withColumn("earliest", earliest).select("part", "failed", *_TOTALS, *[
        F.when(F.col("unnamed"), F.col(name)).when(F.col("first.id") == F.col("earliest"), F.col(f"first.{name}"))
        .otherwise(0).alias(f"first_{name}") for name in _TOTALS])
    split = original.select("part", F.inline(F.array(
        F.struct("failed", *[F.col(f"first_{name}").alias(name) for name in _TOTALS]),
        F.struct(F.concat("failed", F.lit("E")).alias("failed"), *[(F.col(name) - F.col(f"first_{name}")).alias(name) for name in _TOTALS]))))
    return split.where("n > 0").groupBy("part", "failed").agg(*[F.sum(name).alias(name) for name in _TOTALS])


def fold_cell(order: Column) -> Column:
    """The five steps of one order as a cell sees them; ``order`` is an array of filter letters."""
    def step(state: Column, letter: Column) -> Column:
        return let(F.contains(F.col("failed"), letter), lambda fails: after(state, letter, fails))

    def after(state: Column, letter: Column, fails: Column) -> Column:
        here = fails & ~state["gone"]
        counted = [("n", ~fails & ~state["gone"]), ("n", here), ("n", fails & state["gone"]), ("n", F.col("failed") == letter),
                   ("good", here), ("toxic", here)]
        values = [F.when(counts, F.col(name)).otherwise(0).alias(out) for out, (name, counts) in zip(COUNTS, counted)]
        return F.struct((state["gone"] | fails).alias("gone"),
                        F.array_append(state["steps"], F.struct(letter.alias("filter"), *values)).alias("steps"))

    start = F.struct(F.lit(False).alias("gone"), F.array().cast(f"array<{_STEP}>").alias("steps"))
    return F.aggregate(order, start, step, lambda state: state["steps"])


def _added(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: F.struct(x["filter"].alias("filter"), *[(x[name] + y[name]).alias(name) for name in COUNTS]))


def _removed_by(letter: str) -> Column:
    return F.aggregate("steps", F.lit(0).cast("long"), lambda total, step: total + F.when(
        step["filter"] == letter, step["removed"]).otherwise(0))


def filter_orders(cells: DataFrame) -> DataFrame:
    """What each filter does in each order, per part, from the rows of ``cells``.

    ``shapley`` is the number of documents that the step's filter removes, summed over all
    orders; divided by their number, it is the filter's fair share of all removed documents.
    """
    orders = F.lit([list(order) for order in permutations(FILTERS)])
    # few small rows become many, so they go to as many tasks as a shuffle may have
    spread = cells.repartition(int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions")), "part")
    folded = spread.select("part", F.flatten(F.transform(orders, fold_cell)).alias("steps"))
    merged = folded.groupBy("part").agg(F.collect_list("steps").alias("cells")).select("part", F.aggregate(
        F.slice("cells", 2, F.size("cells")), F.get("cells", F.lit(0)), _added).alias("steps"))
    shares = F.create_map(*[x for letter in FILTERS for x in (F.lit(letter), _removed_by(letter))])
    steps = merged.select("part", shares.alias("shares"), F.posexplode("steps").alias("at", "step"))
    size = len(FILTERS)
    return steps.select("part", F.concat_ws("", F.get(orders, F.floor(F.col("at") / size).cast("int"))).alias("filter_order"),
                        (F.col("at") % size + 1).cast("int").alias("step"), *[F.col(f"step.{name}").alias(name) for name in COUNTS],
                        F.col("shares")[F.col("step.filter")].alias("shapley"))


def audit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """What each of the five filters does in each of their 120 orders, for each value of ``part``.

    ``labels`` says which documents are good (``quality`` 1) or toxic (``toxic`` 1), so that
    the audit shows what a filter costs and gains; several rows for one document are joined
    by "or".  A missing text counts as empty, and a missing part as the empty one.  A copy
    fails E if any row with a smaller identifier has the same text; rows without an
    identifier neither fail E nor make others fail it.  Repeated rows count each time, and
    an empty table gives no rows.
    """
    return filter_orders(cells(docs, labels, doc_id, text, part))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """The audit of all documents, by source."""
    return audit(table(spark, root, "documents"), table(spark, root, "labels"))
