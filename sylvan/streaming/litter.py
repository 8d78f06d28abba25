"""Trap interval litter rates kept current while litter collections arrive as a stream.

An interval's rate is a strict sum over its mass rows, and rows of one interval can
arrive in any batch, late ones included, so no watermark can close an interval.  Rather
than keeping every interval in the streaming state store, each micro-batch writes its
partial sums per interval (sum of terms, count of present terms, count of rows) to a
folder named after the batch; the current rates are the partials combined.  Writing a
batch's folder is an overwrite, so a batch replayed after a restart replaces its own
partials instead of adding them twice.

Batches come in generations.  The first batch of a generation merges all earlier sums into
one table and then notes that it is complete, so a reader opens that table and the batches
of one generation, however long the stream has run.  A merge that was stopped is not noted,
and is done again by the replayed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.litter import RATE_KEYS, litter_terms
from ..sources.schemas import SCHEMAS
from ..sources.tables import is_stored
from .ingest import ANY_AGE

#: Batches whose partial sums lie side by side before they are merged.
GENERATION = 50
PARTIALS = ("siteID string, trapID string, setDate timestamp_ntz, collectDate timestamp_ntz, trapType string, "
            "term_sum double, n_terms long, n_rows long")


def partial_rates(terms: DataFrame) -> DataFrame:
    """Per interval: sum of present terms, number of present terms, number of rows."""
    return terms.groupBy(*RATE_KEYS).agg(
        F.sum("term").alias("term_sum"), F.count("term").alias("n_terms"), F.count(F.lit(1)).alias("n_rows"))


def combine_partials(partials: DataFrame) -> DataFrame:
    """Strict interval sums from partial sums: NULL if any row's term was missing."""
    complete = F.sum("n_terms") == F.sum("n_rows")
    return (partials.groupBy(*RATE_KEYS)
            .agg(F.when(complete, F.coalesce(F.sum("term_sum"), F.lit(0.0))).alias("total_litter")))


def merged_generation(spark: SparkSession, partials: str) -> int:
    """The last generation before which all sums are merged; 0 if none are."""
    if not is_stored(spark, f"{partials}/merges"):
        return 0
    return spark.read.schema("generation long").parquet(f"{partials}/merges").agg(F.max("generation")).first()[0]


def stored_partials(spark: SparkSession, partials: str, generation: int) -> DataFrame:
    """All partial sums, given the last merged generation."""
    folders = [f"{partials}/merged/{generation}", f"{partials}/batches/{generation}/*"]
    if not generation:
        folders.append(f"{partials}/batch_id=*")  # of streams that began before batches had generations
    return spark.read.schema(PARTIALS).parquet(*[f for f in folders if is_stored(spark, f)])


def merge_partials(spark: SparkSession, partials: str, generation: int) -> None:
    """Merge all sums from before ``generation`` into one table, then note that it is complete."""
    sums = stored_partials(spark, partials, merged_generation(spark, partials)).groupBy(*RATE_KEYS).agg(
        *[F.sum(name).alias(name) for name in ("term_sum", "n_terms", "n_rows")])
    sums.write.mode("overwrite").parquet(f"{partials}/merged/{generation}")
    spark.range(1).select(F.lit(generation).cast("long").alias("generation")).write.mode("append").parquet(f"{partials}/merges")


def start_litter_rates(spark: SparkSession, source: str, traps: DataFrame, partials: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None,
                       name_filter: str | None = None) -> StreamingQuery:
    """Stream litter mass files from ``source`` and keep per-batch partial rates in ``partials``."""
    reader = spark.readStream.schema(SCHEMAS["litter_mass"]).format("parquet").option("maxFileAge", ANY_AGE)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    terms = litter_terms(reader.load(source), traps)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        generation = batch_id // GENERATION
        if generation > merged_generation(spark, partials):
            merge_partials(spark, partials, generation)
        partial_rates(batch).write.mode("overwrite").parquet(f"{partials}/batches/{generation}/{batch_id}")

    writer = terms.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_rates(spark: SparkSession, partials: str) -> DataFrame:
    """The trap interval rates over every batch committed so far."""
    found = stored_partials(spark, partials, merged_generation(spark, partials))
    return combine_partials(found).select(*RATE_KEYS, "total_litter")
