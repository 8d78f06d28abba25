"""Continuous ingest of arriving raw files into a stored table partitioned by site.

New files in the source folder are picked up as they arrive, in any order, with the
table's fixed schema.  The file sink records each committed micro-batch in its own log
next to the data, and the checkpoint records which source files each batch read, so a
job stopped at any point and started again neither loses nor repeats rows.  Readers of
the stored table see committed batches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..sources.schemas import SCHEMAS
from ..sources.tables import csv_records, from_csv_text, read_stored

#: Field data can arrive years late.  Spark would otherwise skip files a week older than the newest.
ANY_AGE = "36500d"


def start_ingest(spark: SparkSession, source: str, name: str, target: str, checkpoint: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None,
                 name_filter: str | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Start streaming raw ``name`` files from ``source`` into ``target`` (by ``siteID``).

    With ``available_now`` the query processes every file present at start, in one or
    more batches, and then stops; otherwise it keeps watching the folder.
    """
    schema = SCHEMAS[name]
    reader = spark.readStream.option("maxFileAge", ANY_AGE)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        rows = from_csv_text(csv_records(reader, source, schema), schema)
    else:
        rows = reader.schema(schema).format(fmt).load(source)
    writer = (rows.writeStream.format("parquet")
              .option("checkpointLocation", checkpoint)
              .partitionBy("siteID").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(target)


def read_ingested(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The committed rows of a stream-ingested table, in the table's column order."""
    return read_stored(spark, target, SCHEMAS[name])
