"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root), where ``root`` is the folder of the input tables,
and returns what it keeps of ``docs``.  All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.llm import exact, language, packing, shingles, suffixes
from sylvan.llm.store import stored, table
from sylvan.llm.tokens import tokenizer_file

#: A document goes if no language is more likely than this.
LEAST_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language is recognised, by a model fitted on the labelled ones."""
    judged = language.predict(docs, language.fit(docs), lang_pred="__lang", score="__score")
    return judged.where((F.col("__lang") != language.UNDETERMINED) & (F.col("__score") >= LEAST_SCORE)).drop("__lang", "__score")


def without_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of texts that share most of their five-word n-grams."""
    return shingles.drop_near_copies(docs)


def without_repeated_strings(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Texts without long passages that occur more than once; ``n_chars`` follows the text."""
    return suffixes.drop_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The texts' tokens, packed into sequences."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), by_ranks=True)


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("repeated strings", without_repeated_strings),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder and read by the next."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"stage-{name.replace(' ', '-')}")
    return docs
