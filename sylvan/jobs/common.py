"""Shared pieces of the job entry points."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import ensure_shared_root
from ..sources.tables import read_source, read_stored, table_path, write_by_site

#: Folders and schemas of the results stored so far, by session, result, parameters and state of the input files.
_stored: dict[tuple, tuple[str, StructType]] = {}


def tables(spark: SparkSession, root: str, *names: str, sites: Iterable[str] | None = None,
           plots: Iterable[str] | None = None) -> list[DataFrame]:
    """Read the named raw tables below ``root`` with their fixed schemas.

    ``sites`` and ``plots`` (exact ``siteID`` and ``plotID``, default all) restrict every
    table that has such a column, right at the scan.
    """
    scope = [(column, list(chosen)) for column, chosen in (("siteID", sites), ("plotID", plots)) if chosen is not None]
    found = []
    for name in names:
        df = read_source(spark, root, name)
        for column, chosen in scope:
            if column in df.columns:
                df = df.where(F.col(column).isin(chosen))
        found.append(df)
    return found


def input_state(spark: SparkSession, root: str, names: Iterable[str]) -> tuple:
    """A number that changes when files of the named tables do: in name, size or time."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load([table_path(root, name) for name in names]).select("path", "length", "modificationTime"))
    return tuple(files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first())


def store_result(spark: SparkSession, build: Callable[[], DataFrame], name: str, root: str, inputs: Iterable[str],
                 **parameters: object) -> DataFrame:
    """The result ``name`` of the tables ``inputs`` below ``root``, written per site once in a session.

    The first call writes what ``build`` returns to a new folder below the shared one.  Later
    calls with the same parameters read it, as long as the input files stay the same.  No
    folder is written twice, so a result stays readable whatever runs after it.  Reading the
    written table also cuts the lineage: a lost executor does not recompute the job.
    """
    key = (spark.sparkContext.applicationId, name, root, repr(sorted(parameters.items())), *input_state(spark, root, inputs))
    if key not in _stored:
        df, path = build(), f"{ensure_shared_root(spark)}/sylvan/{name}/{uuid.uuid4().hex}"
        write_by_site(df, path, only_present_sites=False)
        _stored[key] = path, df.schema
    return read_stored(spark, *_stored[key])
