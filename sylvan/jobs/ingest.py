"""Ingest jobs: raw field tables stored partitioned by site, and site slices of them.

Each ingest job applies the table's fixed schema to the raw files and writes the stored
table below the shared folder, one folder per site.  A rerun over the same files
replaces the same site folders with the same rows; a rerun over one site's files
replaces only that site.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ..session import job_folder
from ..sources.schemas import DELIVERED_TREE_MEASUREMENTS
from ..sources.tables import finish_ingest, ingest_table, load_sites, read_table, table_path, unfinished_sites


def store_folder(spark: SparkSession, root: str) -> str:
    """The shared folder holding the stored field tables ingested from ``root``."""
    return job_folder(spark, "store", root)


def ingest(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Ingest raw table ``name`` found below ``root`` and read the stored table back."""
    path = ingest_table(spark, table_path(root, name), name, store_folder(spark, root), fmt)
    return load_sites(spark, path, name)


def ingest_tree_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Store the raw tree census partitioned by site."""
    return ingest(spark, root, "tree_measurements")


def ingest_litter_mass(spark: SparkSession, root: str) -> DataFrame:
    """Store the raw litter collections partitioned by site."""
    return ingest(spark, root, "litter_mass")


def ingest_root_masses(spark: SparkSession, root: str) -> DataFrame:
    """Store the raw root masses partitioned by site."""
    return ingest(spark, root, "root_masses")


def ingest_soil_samples(spark: SparkSession, root: str) -> DataFrame:
    """Store the raw soil chemistry samples partitioned by site."""
    return ingest(spark, root, "soil_samples")


def load_site_slice(spark: SparkSession, root: str, sites: Iterable[str] | None = None) -> DataFrame:
    """The stored tree census rows of ``sites`` (all when None).

    The table is stored first if that was never done or was stopped.  The site filter is a
    partition filter, so only the chosen sites' folders are read.
    """
    path = f"{store_folder(spark, root)}/tree_measurements"
    unfinished = unfinished_sites(spark, path)
    if unfinished is None or not unfinished.isEmpty():
        ingest_tree_measurements(spark, root)
    return load_sites(spark, path, "tree_measurements", sites)


def finish_tree_ingest(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Complete a stopped ingest of the tree census in ``store``; one row per site with what was found."""
    return finish_ingest(spark, table_path(root, "tree_measurements"), "tree_measurements", store)


def stack_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """All delivered census files (CSV) of a folder as one table, whatever the order and number of their columns."""
    return read_table(spark, folder, "tree_measurements", "csv", DELIVERED_TREE_MEASUREMENTS)
