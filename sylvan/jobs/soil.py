"""Soil jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import soil
from .common import store_result, tables


def soil_horizons(spark: SparkSession, root: str) -> DataFrame:
    """Carbon per area of each matched soil horizon."""
    samples, bulk = tables(spark, root, "soil_samples", "soil_bulk")
    return soil.soil_horizons(samples, bulk)


def soil_carbon(spark: SparkSession, root: str) -> DataFrame:
    """The soil job: pit carbon stocks, written per site and read back."""
    samples, bulk = tables(spark, root, "soil_samples", "soil_bulk")
    return store_result(spark, lambda: soil.soil_carbon(samples, bulk), "soil_carbon", root, ("soil_samples", "soil_bulk"))


def soil_carbon_by_depth(spark: SparkSession, root: str) -> DataFrame:
    """Pit carbon stocks within 0-30 cm and 30-100 cm."""
    samples, bulk = tables(spark, root, "soil_samples", "soil_bulk")
    return soil.soil_carbon_by_depth(samples, bulk)
