"""Yearly carbon per site across pools: live trees, litterfall, roots and soil."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import event_year

COMPONENTS = ("live_tree", "litter", "roots", "soil")


def _component(df: DataFrame, year, value, name: str) -> DataFrame:
    nulls = [F.lit(None).cast("double").alias(c) for c in COMPONENTS if c != name]
    return df.select("siteID", year.alias("year"), value.cast("double").alias(name), *nulls).select(
        "siteID", "year", *COMPONENTS)


def site_carbon_summary(tree_report: DataFrame, annual_litter: DataFrame, roots: DataFrame,
                        soil: DataFrame) -> DataFrame:
    """One row per (siteID, year) found in any pool, each pool's value or NULL.

    live_tree is the mean over plots of live tree carbon for events of that year; litter
    the yearly litterfall; roots the yearly root total; soil the mean pit stock sampled
    that year.  The pools are stacked and reduced in one aggregation; means skip NULLs.
    """
    parts = [
        _component(tree_report, event_year("eventID"), F.col("live"), "live_tree"),
        _component(annual_litter, F.col("year").cast("int"), F.col("litter_C"), "litter"),
        _component(roots, F.col("year").cast("int"), F.col("year_total"), "roots"),
        _component(soil, F.year("collectDate"), F.col("soilC_gC_m2"), "soil"),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return (stacked.where(F.col("year").isNotNull()).groupBy("siteID", "year")
            .agg(*[F.avg(c).alias(c) for c in COMPONENTS]))


def site_carbon_change(summary: DataFrame) -> DataFrame:
    """Change of each pool against the site's previous year in the summary, however long ago it is.

    A change is NULL if either year lacks the pool; no earlier year is searched for a value.
    """
    before = Window.partitionBy("siteID").orderBy("year")
    return summary.select("siteID", "year", F.lag("year").over(before).alias("previous_year"),
                          *[(F.col(c) - F.lag(c).over(before)).alias(f"{c}_change") for c in COMPONENTS])
