"""Root masses and their cores."""

from __future__ import annotations

import pytest

from sylvan.plans import roots
from sylvan.sources.schemas import SCHEMAS


def test_a_mass_without_a_core_fails_every_use(spark):
    masses = spark.createDataFrame([(1, "S", "s1", "S_1", None, "2-10", "live", 1.0)], "row_id long, siteID string, sampleID string, "
                                   "plotID string, collectDate timestamp_ntz, sizeCategory string, rootStatus string, dryMass double")
    cores = spark.createDataFrame([], SCHEMAS["root_cores"])
    samples = roots.root_samples(masses, cores)
    for use in (samples.count, samples.select("row_id").collect, samples.select("liveDryMass").collect):
        with pytest.raises(Exception, match="without a core record"):
            use()
