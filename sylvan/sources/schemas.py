"""Fixed input schemas: the columns every pipeline reads, with their types.

Identifiers and plot codes are text (``037`` keeps its zeros), times are
``TIMESTAMP_NTZ`` holding UTC wall-clock values, measures are doubles.
Readers select these columns by name, ignore any others and fill missing ones with NULL.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, L, DT, TS = StringType(), DoubleType(), LongType(), DateType(), TimestampNTZType()

SCHEMAS: dict[str, StructType] = {
    # repeated tree census, one row per stem measurement
    "tree_measurements": _schema(
        ("row_id", L), ("siteID", S), ("plotID", S), ("individualID", S), ("eventID", S),
        ("date", DT), ("stemDiameter", D), ("plantStatus", S), ("measurementHeight", D),
    ),
    # tagging records with the scientific name of each tree
    "tree_tags": _schema(("row_id", L), ("siteID", S), ("individualID", S), ("scientificName", S)),
    # plot records per survey year: plot type and sampled area (m2)
    "plot_years": _schema(
        ("row_id", L), ("siteID", S), ("plotID", S), ("eventID", S), ("plotType", S),
        ("totalSampledAreaTrees", D),
    ),
    # biomass coefficients per site and taxon: biomass kg = a * diameter_cm ^ b
    "allometry": _schema(("siteID", S), ("GENUS", S), ("SPECIES", S), ("a", D), ("b", D)),
    # known stem diameter corrections
    "diameter_fixes": _schema(("individualID", S), ("eventID", S), ("stemDiameter", D)),
    # litter traps: type and size (m2)
    "litter_traps": _schema(
        ("trapID", S), ("siteID", S), ("plotID", S), ("trapType", S), ("trapSize", D), ("plotType", S),
    ),
    # litter collections: one row per trap interval and functional group, dry mass in g
    "litter_mass": _schema(
        ("row_id", L), ("siteID", S), ("trapID", S), ("setDate", TS), ("collectDate", TS),
        ("functionalGroup", S), ("dryMass", D),
    ),
    # root cores with their sampled area (m2)
    "root_cores": _schema(
        ("row_id", L), ("siteID", S), ("plotID", S), ("sampleID", S), ("collectDate", TS),
        ("rootSampleArea", D),
    ),
    # sorted root fractions, dry mass in g
    "root_masses": _schema(
        ("row_id", L), ("siteID", S), ("sampleID", S), ("plotID", S), ("collectDate", TS),
        ("rootStatus", S), ("dryMass", D),
    ),
    # soil pit horizon chemistry: depths in cm, carbon in g/kg
    "soil_samples": _schema(
        ("row_id", L), ("siteID", S), ("pitID", S), ("horizonName", S), ("biogeoSampleType", S),
        ("biogeoTopDepth", D), ("biogeoBottomDepth", D), ("carbonTot", D), ("collectDate", DT),
    ),
    # soil pit bulk density, g/cm3 without coarse fragments
    "soil_bulk": _schema(
        ("row_id", L), ("siteID", S), ("pitID", S), ("horizonName", S), ("bulkDensSampleType", S),
        ("bulkDensExclCoarseFrag", D), ("collectDate", DT),
    ),
}

# the columns that census deliveries have besides those that the carbon jobs read
DELIVERED_TREE_MEASUREMENTS = StructType([*SCHEMAS["tree_measurements"].fields, *_schema(("remarks", S), ("publicationDate", TS)).fields])
