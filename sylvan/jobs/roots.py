"""Root jobs over a folder of raw tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ..plans import roots
from .common import store_result, tables


def root_core_lookup(spark: SparkSession, root: str) -> DataFrame:
    """First core record's area per root sample."""
    (cores,) = tables(spark, root, "root_cores")
    return roots.root_core_lookup(cores)


def root_samples(spark: SparkSession, root: str) -> DataFrame:
    """Root mass rows with year, core area and class masses."""
    masses, cores = tables(spark, root, "root_masses", "root_cores")
    return roots.root_samples(masses, cores)


def root_carbon(spark: SparkSession, root: str, plots: Iterable[str] | None = None) -> DataFrame:
    """The root job: yearly root carbon per site, written per site and read back."""
    masses, cores = tables(spark, root, "root_masses", "root_cores")
    plots = None if plots is None else sorted(plots)
    return store_result(spark, lambda: roots.root_carbon(roots.root_samples(masses, cores), plots), "root_carbon", root,
                        ("root_masses", "root_cores"), plots=plots)


def root_carbon_by_plot(spark: SparkSession, root: str, plots: Iterable[str] | None = None) -> DataFrame:
    """Yearly root carbon per plot."""
    masses, cores = tables(spark, root, "root_masses", "root_cores")
    return roots.root_carbon_by_plot(roots.root_samples(masses, cores), plots)
