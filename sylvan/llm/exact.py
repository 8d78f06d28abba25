"""Exact deduplication through the keyed state of a stream.

Every row is reduced to a SHA-256 digest of its text without white space.  A stream keeps
one entry per digest for good, on the executors' disks: the identifier of the copy that
stays, a locator of its stored content, and the number of copies.  The texts of digests
that occur more than once are then compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .store import fresh_folder, stored, table

#: State lies on disk, and its many small files take no more room than they fill.  Each store is
#: closed when its task ends, so an executor's memory does not grow with the number of partitions.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
_SPACE = " \t\n\x0b\x0c\r"


def without_space(text: str) -> Column:
    """The text without ASCII white space; a missing text counts as empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), _SPACE, "")


def number_rows(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Store ``docs`` under ``doc`` with the row's locator, digest and place in the order of preference.

    ``rank`` is greatest for the longest text, then the smallest identifier (a missing one
    comes last), then the first row.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
    rank = F.struct(F.coalesce(F.length(f"doc.{text}"), F.lit(0)).alias("length"),
                    F.col(f"doc.{doc_id}").isNotNull().alias("named"),
                    F.bitwise_not(F.col(f"doc.{doc_id}").cast("long")).alias("not_id"),
                    F.bitwise_not("row").alias("not_row"))
    return stored(rows.select("doc", "row", F.sha2(without_space(f"doc.{text}"), 256).alias("digest"),
                              rank.alias("rank")), "numbered-documents")


def update_state(spark: SparkSession, arriving: DataFrame, checkpoint: str) -> DataFrame:
    """Run a stream of (digest, rank) through the state kept at ``checkpoint``.

    Returns ``best`` rank and number of ``copies`` of every digest that the new rows touch,
    counting all rows ever seen.  A later call with the same checkpoint goes on from there.
    """
    out = fresh_folder(spark, "digest-updates")
    state = arriving.groupBy("digest").agg(F.max("rank").alias("best"), F.count(F.lit(1)).alias("copies"))
    before = {name: spark.conf.get(name, None) for name in STATE_CONF}
    for name, value in STATE_CONF.items():
        spark.conf.set(name, value)
    try:
        (state.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(lambda batch, number: batch.write.mode("overwrite").parquet(f"{out}/batch={number}"))
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    updates = spark.read.schema(state.schema).option("recursiveFileLookup", True).parquet(out)
    return updates.groupBy("digest").agg(F.max("best").alias("best"), F.max("copies").alias("copies"))


def groups_of_copies(numbered: DataFrame, text: str = "text") -> DataFrame:
    """For each row of ``number_rows``: its locator, that of the copy that stays, and the size of the group.

    Fails if two different texts share a digest.
    """
    spark = numbered.sparkSession
    folder = fresh_folder(spark, "digests")
    numbered.select("row", "digest", "rank", F.col("rank.length").alias("length")).write.parquet(folder)
    digests = spark.read.parquet(folder)
    arriving = spark.readStream.schema(digests.schema).option("maxFileAge", "36500d").parquet(folder)
    state = update_state(spark, arriving, fresh_folder(spark, "digest-state"))
    groups = stored(digests.select("row", "digest").join(state, "digest").select(
        "row", "digest", "copies", F.bitwise_not("best.not_row").alias("kept_row"),
        F.bitwise_not("best.not_id").alias("keep_id")), "groups-of-copies")
    texts = (numbered.select("row", without_space(f"doc.{text}").alias("text"))
             .join(groups.where("copies > 1").select("row", "digest"), "row"))
    different = texts.groupBy("digest").agg(F.min("text").alias("least"), F.max("text").alias("most")).where("least != most")
    if not different.isEmpty():
        raise ValueError("two different texts have the same SHA-256 digest")
    return groups


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of texts that are equal but for white space.

    The longest text stays, then the one with the smallest identifier.  Missing texts
    count as empty and are copies of each other; of repeated rows one stays.
    """
    numbered = number_rows(docs, doc_id, text)
    kept = groups_of_copies(numbered, text).where("row = kept_row").select("row")
    return numbered.join(kept, "row", "left_semi").select("doc.*")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that stays for it, and the digest of its text without white space."""
    numbered = number_rows(table(spark, root, "documents").select("doc_id", "text"))
    groups = groups_of_copies(numbered)
    return numbered.select("row", F.col("doc.doc_id").alias("doc_id")).join(groups, "row").select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"), (F.col("row") == F.col("kept_row")).alias("kept"),
        F.col("digest").alias("text_sha256"))
