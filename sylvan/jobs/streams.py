"""Streaming jobs over a folder of raw tables: continuous ingest and live litter rates.

Both run until every file present has been processed (a restart resumes from the
checkpoint) and return the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import job_folder
from ..sources.tables import read_source, table_path
from ..streaming.ingest import read_ingested, start_ingest
from ..streaming.litter import current_rates, start_litter_rates


def stream_source(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """Folder to watch and file-name filter for raw table ``name`` below ``root``.

    A table stored as a folder of files is watched as it is; a table stored as one file
    is watched through its parent folder, filtered to that file name.
    """
    path = table_path(root, name)
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").rsplit("/", 1)[-1]):
        return root, path.rstrip("/").rsplit("/", 1)[-1]
    return path, None


def tree_measurements_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the tree census files into the stored table partitioned by site."""
    folder = job_folder(spark, "stream_ingest", root)
    target = f"{folder}/tree_measurements"
    source, name_filter = stream_source(spark, root, "tree_measurements")
    query = start_ingest(spark, source, "tree_measurements", target, f"{folder}/_checkpoint",
                         name_filter=name_filter)
    query.awaitTermination()
    return read_ingested(spark, target, "tree_measurements")


def litter_rates_streaming(spark: SparkSession, root: str) -> DataFrame:
    """Stream litter collections and return the trap interval rates over all of them."""
    folder = job_folder(spark, "litter_rates_stream", root)
    source, name_filter = stream_source(spark, root, "litter_mass")
    query = start_litter_rates(spark, source, read_source(spark, root, "litter_traps"),
                               f"{folder}/partials", f"{folder}/_checkpoint", name_filter=name_filter)
    query.awaitTermination()
    return current_rates(spark, f"{folder}/partials")
