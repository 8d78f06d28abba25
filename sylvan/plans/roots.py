"""Root carbon from sorted root-core fractions.

Each mass row takes the area of its core (the core record of lowest ``row_id``) and is
routed to a live, dead or unknown class.  Yearly sums of carbon per area are reported
per site, and per plot.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import carbon_per_area
from ..operators.aggregates import asc_nulls_last, first_by, median_times, skip_sum

SAMPLE_KEYS = ["siteID", "sampleID"]
# Root status labels routed to their own class; anything else (NULL, 'mixed', 'Live') is unknown.
LIVE_ROOTS, DEAD_ROOTS = "live", "dead"
GRAMS_PER_KG = 1000.0


def root_core_lookup(cores: DataFrame) -> DataFrame:
    """One core area per (siteID, sampleID): the record of lowest row_id; NULL or 0 areas kept."""
    return first_by(cores, SAMPLE_KEYS, asc_nulls_last("row_id"), ["row_id", "rootSampleArea"])


def root_samples(masses: DataFrame, cores: DataFrame) -> DataFrame:
    """Mass rows with year, core area and the mass split into live, dead and unknown columns.

    The class matching the status gets ``dryMass`` (NULL stays NULL), the other two 0.
    A mass row without a core record fails the job, whatever is read of the result.
    """
    lookup = root_core_lookup(cores).select(
        *SAMPLE_KEYS, F.lit(True).alias("_has_core"), F.col("rootSampleArea").alias("_area"))
    status, mass = F.col("rootStatus"), F.col("dryMass")
    cls = F.when(status == LIVE_ROOTS, F.lit("live")).when(status == DEAD_ROOTS, F.lit("dead")).otherwise(F.lit("unk"))
    # a filter, as an unread column would be pruned with its check
    missing = F.raise_error(F.concat(F.lit("root mass row without a core record: sample "), F.coalesce(F.col("sampleID"), F.lit("NULL"))))
    checked = F.when(F.col("_has_core"), F.lit(True)).otherwise(missing.cast("boolean"))
    return (masses.join(lookup, on=SAMPLE_KEYS, how="left").where(checked)
            .select("row_id", "siteID", "sampleID", "plotID", "collectDate",
                    F.year("collectDate").alias("year"), F.col("_area").cast("double").alias("area"),
                    *[F.when(cls == c, mass).otherwise(F.lit(0.0)).alias(f"{c}DryMass") for c in ("live", "dead", "unk")]))


def _select_plots(samples: DataFrame, plots: Iterable[str] | None) -> DataFrame:
    return samples if plots is None else samples.where(F.col("plotID").isin(list(plots)))


def _class_carbon(c: str):
    return skip_sum(carbon_per_area(f"{c}DryMass", "area") / F.lit(GRAMS_PER_KG))


def _with_median(samples: DataFrame, sums: DataFrame, keys: list[str]) -> DataFrame:
    """``sums`` with the median collection time of each group of ``samples``, NULL where no time is known."""
    medians = median_times(samples, keys, "collectDate", "med_date").withColumnsRenamed({k: f"_{k}" for k in keys})
    return sums.join(medians, reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]), "left")


def root_carbon(samples: DataFrame, plots: Iterable[str] | None = None) -> DataFrame:
    """Yearly root carbon per site (kg C/m2).

    ``mean_kgCperm2_*`` are sums over cores of half the class mass over core area, in kg
    (NULL terms skipped); ``year_total`` is their sum over the number of distinct plots;
    ``med_date`` the exact median collection time.
    """
    live, dead, unk = (_class_carbon(c) for c in ("live", "dead", "unk"))
    chosen = _select_plots(samples, plots)
    return (_with_median(chosen, chosen.groupBy("siteID", "year")
            .agg(live.alias("mean_kgCperm2_live"), dead.alias("mean_kgCperm2_dead"), unk.alias("mean_kgCperm2_unk"),
                 F.count_distinct(F.struct("plotID")).alias("_plots")), ["siteID", "year"])
            .select("siteID", "year", "mean_kgCperm2_live", "mean_kgCperm2_dead", "mean_kgCperm2_unk",
                    ((F.col("mean_kgCperm2_live") + F.col("mean_kgCperm2_dead") + F.col("mean_kgCperm2_unk"))
                     / F.col("_plots")).alias("year_total"),
                    "med_date"))


def root_carbon_by_plot(samples: DataFrame, plots: Iterable[str] | None = None) -> DataFrame:
    """Yearly root carbon per plot (kg C/m2): class sums, their total and the median time."""
    live, dead, unk = (_class_carbon(c) for c in ("live", "dead", "unk"))
    chosen = _select_plots(samples, plots)
    return (_with_median(chosen, chosen.groupBy("siteID", "plotID", "year")
            .agg(live.alias("live_kgCm2"), dead.alias("dead_kgCm2"), unk.alias("unk_kgCm2")), ["siteID", "plotID", "year"])
            .select("siteID", "plotID", "year", "live_kgCm2", "dead_kgCm2", "unk_kgCm2",
                    (F.col("live_kgCm2") + F.col("dead_kgCm2") + F.col("unk_kgCm2")).alias("total_kgCm2"),
                    "med_date"))
