"""Soil horizons and pit stocks on hand-built pits, and fixed-depth stocks against the pit total."""

from __future__ import annotations

from pyspark.sql import functions as F

from sylvan.plans import soil
from sylvan.sources.tables import read_source

from .conftest import table_folder

SAMPLES = ("row_id long, siteID string, pitID string, horizonName string, biogeoSampleType string, "
           "biogeoTopDepth double, biogeoBottomDepth double, carbonTot double, collectDate date")
BULK = ("row_id long, siteID string, pitID string, horizonName string, bulkDensSampleType string, "
        "bulkDensExclCoarseFrag double, collectDate date")


def test_depth_bands_split_horizons(spark):
    # pits and horizons made up for the test
    samples = spark.createDataFrame([
        (1, "S", "P1", "A", "Regular", 0.0, 10.0, 50.0, None),      # 5.0 kg/m2, all in 0-30
        (2, "S", "P1", "B", "Regular", 10.0, 50.0, 10.0, None),     # 4.0 kg/m2, half in each band
        (3, "S", "P2", "A", "Regular", 0.0, None, 10.0, None),      # unknown bottom: 0-30 unknown
        (4, "S", "P3", "A", "Regular", 0.0, 10.0, 10.0, None),      # no bulk sample: no horizon
    ], SAMPLES)
    bulk = spark.createDataFrame([(1, "S", "P1", "A", "Regular", 1.0, None), (2, "S", "P1", "B", "Regular", 1.0, None),
                                  (3, "S", "P2", "A", "Regular", 1.0, None)], BULK)
    got = {(r.pitID, r.top_cm): r.soilC_kg_m2 for r in soil.soil_carbon_by_depth(samples, bulk).collect()}
    assert abs(got[("P1", 0.0)] - 7.0) < 1e-12 and abs(got[("P1", 30.0)] - 2.0) < 1e-12
    assert got[("P2", 0.0)] is None and got[("P2", 30.0)] is None
    assert got[("P3", 0.0)] == 0.0 and got[("P3", 30.0)] == 0.0


def test_one_open_band_equals_pit_total(spark):
    root = table_folder("odd")
    samples, bulk = read_source(spark, root, "soil_samples"), read_source(spark, root, "soil_bulk")
    banded = soil.soil_carbon_by_depth(samples, bulk, bands=((0.0, 1e9),)).select("siteID", "pitID", "soilC_kg_m2")
    totals = soil.soil_carbon(samples, bulk).select("siteID", "pitID", "soilC_gC_m2").distinct()
    joined = totals.join(banded, on=["siteID", "pitID"], how="full").collect()
    assert len(joined) == totals.count()
    for r in joined:
        a, b = r.soilC_gC_m2, r.soilC_kg_m2
        assert (a is None and b is None) or abs(a - b) <= 1e-9 * max(1.0, abs(a)), r
