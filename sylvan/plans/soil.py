"""Soil carbon of megapits: horizon carbon per area, summed per pit.

A horizon's soil mass per area is its thickness times its bulk density (g/cm2); its
carbon is that mass times the carbon content (g/kg), converted to kg per m2.  A pit's
stock is the strict sum over its horizons and is reported once per collection date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.aggregates import strict_sum

REGULAR = "Regular"
PIT_KEYS = ["siteID", "pitID"]
# Default depth bands (cm from the surface) for fixed-depth stocks.
DEPTH_BANDS = ((0.0, 30.0), (30.0, 100.0))


def soil_horizons(samples: DataFrame, bulk: DataFrame) -> DataFrame:
    """Regular chemistry samples matched to Regular bulk samples of the same pit horizon.

    Inner join on (siteID, pitID, horizonName), exact text: repeated names multiply rows and
    unmatched horizons drop out.  ``horizon_soil_g_per_cm2 = thickness * bulk density`` and
    ``horizon_C_kg_per_m2 = carbonTot / 1000 * horizon_soil_g_per_cm2 * 10``.
    """
    s = samples.where(F.col("biogeoSampleType") == REGULAR).select(
        F.col("row_id").alias("sample_row_id"), *PIT_KEYS, "horizonName",
        "biogeoTopDepth", "biogeoBottomDepth", "carbonTot")
    b = bulk.where(F.col("bulkDensSampleType") == REGULAR).select(
        F.col("row_id").alias("bulk_row_id"), *PIT_KEYS, "horizonName", "bulkDensExclCoarseFrag")
    joined = s.join(b, on=[*PIT_KEYS, "horizonName"], how="inner")
    soil_mass = (F.col("biogeoBottomDepth") - F.col("biogeoTopDepth")) * F.col("bulkDensExclCoarseFrag")
    return joined.select(
        "sample_row_id", "bulk_row_id", *PIT_KEYS, "horizonName", "biogeoTopDepth", "biogeoBottomDepth",
        "carbonTot", "bulkDensExclCoarseFrag",
        soil_mass.alias("horizon_soil_g_per_cm2"),
        (F.col("carbonTot") / F.lit(1000.0) * soil_mass * F.lit(10.0)).alias("horizon_C_kg_per_m2"),
    )


def soil_carbon(samples: DataFrame, bulk: DataFrame) -> DataFrame:
    """Carbon stock per pit (kg/m2, in column ``soilC_gC_m2``), once per distinct collectDate.

    The total is NULL if any horizon's carbon is NULL and 0 for a pit with no matched
    horizon.  Dates come from all of the pit's chemistry samples, of any sample type,
    a NULL date included.
    """
    totals = (soil_horizons(samples, bulk).groupBy(*PIT_KEYS)
              .agg(strict_sum("horizon_C_kg_per_m2").alias("soilC_gC_m2"), F.lit(True).alias("_has")))
    dates = samples.select(*PIT_KEYS, "collectDate").distinct()
    return (dates.join(totals, on=PIT_KEYS, how="left")
            .select(*PIT_KEYS, "collectDate",
                    F.when(F.col("_has").isNull(), F.lit(0.0)).otherwise(F.col("soilC_gC_m2")).alias("soilC_gC_m2")))


def soil_carbon_by_depth(samples: DataFrame, bulk: DataFrame,
                         bands: tuple[tuple[float, float], ...] = DEPTH_BANDS) -> DataFrame:
    """Carbon stock per pit (kg/m2) within fixed depth bands.

    Each matched horizon adds its carbon in proportion to the part of its depth range that
    lies inside the band.  A horizon that starts below the band adds nothing; one with an
    unknown bottom depth, or unknown carbon, that reaches into the band makes the band's
    stock NULL.  Every pit of the chemistry samples gets every band, 0 without horizons.
    """
    band_rows = F.explode(F.array(*[F.struct(F.lit(float(a)).alias("top_cm"), F.lit(float(b)).alias("bottom_cm"))
                                    for a, b in bands])).alias("band")
    pits = samples.select(*PIT_KEYS).distinct().select(*PIT_KEYS, band_rows).select(*PIT_KEYS, "band.*")
    top, bottom = F.col("biogeoTopDepth"), F.col("biogeoBottomDepth")
    lo, hi = F.col("top_cm"), F.col("bottom_cm")
    overlap = F.when(bottom.isNull(), F.lit(None)).otherwise(
        F.greatest(F.lit(0.0), F.least(bottom, hi) - F.greatest(top, lo)))
    share = (F.when((top >= hi) | (overlap == 0), F.lit(0.0))
             .otherwise(F.col("horizon_C_kg_per_m2") * overlap / (bottom - top)))
    horizons = soil_horizons(samples, bulk).select(*PIT_KEYS, "biogeoTopDepth", "biogeoBottomDepth",
                                                    "horizon_C_kg_per_m2")
    parts = pits.join(horizons, on=PIT_KEYS, how="left").withColumn(
        "_share", F.when(F.col("horizon_C_kg_per_m2").isNull() & top.isNull(), F.lit(0.0)).otherwise(share))
    total = F.when(F.count(F.lit(1)) == F.count("_share"), F.coalesce(F.sum("_share"), F.lit(0.0)))
    return (parts.groupBy(*PIT_KEYS, "top_cm", "bottom_cm").agg(total.alias("soilC_kg_m2"))
            .select(*PIT_KEYS, "top_cm", "bottom_cm", "soilC_kg_m2"))
