"""Reading raw field tables, storing them partitioned by site, and scanning site slices.

``read_table`` applies a fixed schema to raw files (Parquet, or CSV as field data is
delivered), ``ingest_table`` writes a table partitioned by ``siteID`` so that a rerun
replaces exactly the sites it rewrites, and ``load_sites`` scans a stored table for a
list of sites with partition pruning.
"""

from __future__ import annotations

import time
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampNTZType

from ..functions.columns import micros_to_timestamp
from .schemas import SCHEMAS

# Time layouts seen in field CSV files.  A time without a zone marker is read as if it had that of UTC.
# With the fewest characters that such a text can have: a failed attempt takes longer than reading a row.
CSV_TIME_FORMATS = {"yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X": 20, "yyyy-MM-dd'T'HH:mmX": 17, "yyyy-MM-dd HH:mm:ss[.SSSSSS]X": 20, "yyyy-MM-ddX": 11}
# Events in the record of a stored table.
STARTED, FINISHED = "started", "finished"
#: Columns that a CSV file may have besides those of its table.
FURTHER_COLUMNS = 100


class UnfinishedTable(RuntimeError):
    """A stored table lacks rows, because its ingest was stopped."""


def table_path(root: str, name: str) -> str:
    """Location of a raw table below ``root``: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name with its types; absent columns become NULL."""
    present = set(df.columns)
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _csv_column(name: str, dtype) -> Column:
    raw = F.col(name)
    if isinstance(dtype, (TimestampNTZType, DateType)):
        parsed = F.coalesce(*[F.when(F.length(text) >= least, F.try_to_timestamp(text, F.lit(fmt)))
                              for text in (raw, F.concat(raw, F.lit("Z"))) for fmt, least in CSV_TIME_FORMATS.items()])
        # the clock in UTC, whatever the session's time zone
        return micros_to_timestamp(F.unix_micros(parsed)).cast(dtype)
    return F.expr(f"try_cast(`{name}` AS {dtype.simpleString()})")


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
    """Read raw files of table ``name`` with its fixed schema, or with ``schema`` if it is given.

    Parquet is read with the schema directly (columns by name, others pruned).  CSV is
    read as text and converted; see ``csv_records``.
    """
    schema = schema or SCHEMAS[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return from_csv_text(csv_records(spark.read, path, schema), schema)
    raise ValueError(f"unsupported format {fmt!r}")


def csv_records(reader: DataFrameReader | DataStreamReader, path: str, schema: StructType) -> DataFrame:
    """The records of all CSV files at ``path`` as text columns named as in ``schema``.

    Each file is read once, by its own header: files may differ in the order and number of
    their columns.  Columns that a file lacks are NULL, and unknown ones are left out.  Text
    comes back as it was written, with outer spaces, quotes, backslashes and line breaks; an
    empty cell is NULL, and ``""`` an empty text.  As a record may span lines, a file is not
    split between tasks.
    """
    width = len(schema) + FURTHER_COLUMNS
    names = schema.fieldNames()
    # one column more than is read: short records are then filled up by the parser, and not at the price of an error for each missing cell
    cells = (reader.schema(", ".join(f"c{k} string" for k in range(width + 1))).option("columnPruning", True)
             .option("multiLine", True).option("escape", '"').option("nullValue", "\0").option("maxCharsPerColumn", -1)
             .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))

    def by_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, place = None, {}
        for batch in batches:
            files = batch.column(width).to_numpy()
            starts = [0, *(np.flatnonzero(files[1:] != files[:-1]) + 1), len(files)]
            for first, end in pairwise(starts if len(files) else []):
                records = batch.slice(first, end - first)
                if files[first] != file:  # the first record of a file
                    file, header = files[first], [column[0].as_py() for column in records.columns[:width]]
                    if header[-1] is not None:
                        raise ValueError(f"a CSV file has more than {width - 1} columns")
                    place = {column: k for k, column in reversed([*enumerate(header)]) if column is not None}
                    records = records.slice(1)
                yield pa.RecordBatch.from_arrays(
                    [records.column(place[name]) if name in place else pa.nulls(len(records), pa.string()) for name in names], names)

    return cells.select(*[f"c{k}" for k in range(width)], F.xxhash64("_metadata.file_path").alias("file")).mapInArrow(
        by_header, StructType([StructField(name, StringType()) for name in names]))


def from_csv_text(raw: DataFrame, schema: StructType) -> DataFrame:
    """Convert CSV text columns to the types of ``schema``."""
    return raw.select(*[_csv_column(f.name, f.dataType).alias(f.name) for f in schema.fields])


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of raw Parquet tables with its fixed schema."""
    return read_table(spark, table_path(root, name), name)


def write_by_site(df: DataFrame, path: str, only_present_sites: bool = True) -> None:
    """Write ``df`` to ``path`` partitioned by ``siteID``.

    With ``only_present_sites`` (ingest), the sites present in ``df`` replace their own
    folders and other sites' folders stay.  Without it (derived results), the whole table
    is replaced, so a site that no longer has rows does not keep stale ones.  The commit
    moves whole site folders at the end of the job, so a job stopped part-way leaves the
    previous state of those sites.

    With adaptive execution on (the default), rows are rebalanced by site before the
    write: each site's rows go to few tasks, a site holding a large share of the rows is
    split over several, and small ones are merged, so a site folder gets a few files of
    reasonable size instead of one small file from every task.  Without it, rows stay
    where they are, as a plain partitioning by site would send a large site to one task.
    """
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true":
        df = df.hint("rebalance", "siteID")
    (df.sortWithinPartitions("siteID")
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic" if only_present_sites else "static")
       .partitionBy("siteID")
       .parquet(path))


def ingest_table(spark: SparkSession, source: str, name: str, store: str, fmt: str = "parquet") -> str:
    """Ingest raw files of table ``name`` into ``<store>/<name>`` partitioned by site.

    Returns the stored table's path.  Rerunning on the same files gives the same rows.  The
    sites are noted in the table's record before and after the write, so that readers can
    tell if it was stopped.
    """
    target = f"{store.rstrip('/')}/{name}"
    rows = read_table(spark, source, name, fmt)
    sites = rows.select("siteID").distinct()
    note_ingest(sites, target, STARTED)
    write_by_site(rows, target)
    note_ingest(sites, target, FINISHED)
    return target


def record_path(path: str) -> str:
    return f"{path.rstrip('/')}-record"


def note_ingest(sites: DataFrame, path: str, event: str) -> None:
    """Add a line for each site to the record of the stored table at ``path``; nothing is ever taken out."""
    sites.select("siteID", F.lit(event).alias("event"), F.lit(time.time_ns()).alias("at")).coalesce(1).write.mode("append").parquet(record_path(path))


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether anything lies at ``path``."""
    try:
        spark.read.schema("value string").text(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def unfinished_sites(spark: SparkSession, path: str) -> DataFrame | None:
    """The sites of a stored table whose last ingest did not end; None if no ingest was ever noted."""
    if not is_stored(spark, record_path(path)):
        return None
    record = spark.read.schema("siteID string, event string, at long").parquet(record_path(path))
    last = record.groupBy("siteID").agg(F.max_by("event", "at").alias("event"))
    return last.where(F.col("event") == STARTED).select("siteID")


def site_counts(rows: DataFrame) -> DataFrame:
    """Number of rows and a checksum of them per site."""
    return rows.groupBy("siteID").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("*").cast("decimal(38,0)")).alias("checksum"))


def finish_ingest(spark: SparkSession, source: str, name: str, store: str, fmt: str = "parquet") -> DataFrame:
    """Complete the stored table ``<store>/<name>`` from its delivered files after a stopped ingest.

    Every delivered site is compared with what is stored, and only those that differ are
    written again, whole.  One row per delivered site: ``found`` is ``complete``, ``partial``
    or ``missing`` by the number of rows, with the rows delivered, found and stored in the end.
    """
    target = f"{store.rstrip('/')}/{name}"
    delivered = read_table(spark, source, name, fmt)
    stored = read_stored(spark, target, SCHEMAS[name]) if is_stored(spark, target) else delivered.limit(0)
    before = site_counts(stored).select("siteID", F.col("n").alias("n_found"), F.col("checksum").alias("found_checksum"))
    wanted = site_counts(delivered).withColumnsRenamed({"siteID": "site", "n": "n_delivered"})
    compared = wanted.join(before, F.col("site").eqNullSafe(F.col("siteID")), "left").select(
        F.col("site").alias("siteID"), "n_delivered", F.coalesce("n_found", F.lit(0)).alias("n_found"),
        F.coalesce(F.col("checksum") == F.col("found_checksum"), F.lit(False)).alias("same"))
    comparison = f"{record_path(target)}-comparison-{time.time_ns()}"
    compared.write.parquet(comparison)  # kept, as the table compared is about to change
    compared = spark.read.schema(compared.schema).parquet(comparison)
    rewritten = compared.where(~F.col("same")).select("siteID")
    note_ingest(rewritten, target, STARTED)
    write_by_site(delivered.join(rewritten.withColumnRenamed("siteID", "site"), F.col("siteID").eqNullSafe(F.col("site")), "left_semi"), target)
    note_ingest(compared.select("siteID"), target, FINISHED)
    after = read_stored(spark, target, SCHEMAS[name]).groupBy(F.col("siteID").alias("site")).agg(F.count(F.lit(1)).alias("n_stored"))
    found = F.when(F.col("n_found") == F.col("n_delivered"), "complete").when(F.col("n_found") == 0, "missing").otherwise("partial")
    return compared.join(after, F.col("siteID").eqNullSafe(F.col("site")), "left").select(
        "siteID", found.alias("found"), "n_delivered", "n_found", F.coalesce("n_stored", F.lit(0)).alias("n_stored"))


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored table with its schema, so that a site code such as ``0371`` stays text."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def load_sites(spark: SparkSession, path: str, name: str, sites: Iterable[str] | None = None) -> DataFrame:
    """Scan a stored table for ``sites`` (all when None); the site filter prunes folders.

    Fails if one of them was not stored to the end, see ``finish_ingest``.
    """
    df, unfinished = read_stored(spark, path, SCHEMAS[name]), unfinished_sites(spark, path)
    if sites is not None:
        chosen = F.col("siteID").isin(list(sites))  # an empty list holds nothing
        df, unfinished = df.where(chosen), unfinished if unfinished is None else unfinished.where(chosen)
    if unfinished is None or not unfinished.isEmpty():
        raise UnfinishedTable(f"the ingest of {path} did not end; run it again, or finish it")
    return df
