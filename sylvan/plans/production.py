"""Tree growth beside litterfall: production per survey interval, and daily fluxes per site.

Surveys are years apart and traps are emptied every few weeks.  Both results match these
two time axes without a row for every tree and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import CARBON_FRACTION, interval_days, plot_code
from .trees import DAYS_PER_YEAR, PLOT, PLOT_EVENT, daily_rates, with_previous

GRAMS_PER_KG = 1000.0


def plot_production(report: DataFrame, medians: DataFrame, plot_daily: DataFrame) -> DataFrame:
    """Above-ground production per plot and survey interval, in kg carbon per m2 and year.

    ``wood`` is the interval's growth and ingrowth by years between the two median dates, and
    NULL unless that is above 0.  ``litter`` is the mean litterfall of the days after the
    first date up to the second one.  Only plots with litter traps have rows.

    A plot's intervals travel to its litter days as one array, so a day meets only the
    intervals that hold it.
    """
    before = Window.partitionBy(*PLOT).orderBy("eventID")
    start = F.lag("median_date").over(before)
    years = interval_days(start, "median_date") / F.lit(DAYS_PER_YEAR)
    wood = F.coalesce("growth", F.lit(0.0)) + F.coalesce("ingrowth", F.lit(0.0))
    steps = (report.join(medians.select(*PLOT_EVENT, "median_date"), PLOT_EVENT, "left")
             .select(*PLOT_EVENT, F.lag("eventID").over(before).alias("start_eventID"), years.alias("years"),
                     F.when(years > 0, wood / years).alias("wood"), start.alias("after"), F.col("median_date").alias("until"))
             .where(F.col("start_eventID").isNotNull()))
    plots = steps.groupBy(*PLOT, plot_code("plotID").alias("plotCode")).agg(F.collect_list(F.struct(
        "eventID", "start_eventID", "years", "wood", "after", "until")).alias("steps"))
    # day 0 of the axis is never covered by a trap; there every interval appears once, with or without litter
    met = F.filter("steps", lambda s: (F.col("k") == 0) | (s["after"] < F.col("day")) & (F.col("day") <= s["until"]))
    days = plot_daily.join(plots, ["siteID", "plotCode"]).select(*PLOT, "k", "value", F.inline(met))
    litter = F.lit(CARBON_FRACTION * DAYS_PER_YEAR / GRAMS_PER_KG) * F.avg(F.when(F.col("k") > 0, F.col("value")))
    return (days.groupBy(*PLOT_EVENT, "start_eventID", "years", "wood").agg(litter.alias("litter"))
            .withColumn("production", F.col("wood") + F.col("litter")))


FLUXES = ("growth", "ingrowth", "turnover", "removal")


def flux_changes(panel: DataFrame) -> DataFrame:
    """How each plot's daily fluxes change, and on which dates: two changes per panel row at most.

    A row adds its daily rates on the first date after the previous event, and takes them
    back on the date after its own.  ``<flux>_terms`` counts rates and ``rows`` rows likewise.
    """
    rates = daily_rates()
    rows = with_previous(panel).select(
        *PLOT, F.date_add(F.to_date("last_date"), 1).alias("first"), F.date_add(F.to_date("date"), 1).alias("end"),
        *[F.when(qualify, rates[name][1]).alias(name) for name, qualify in ((n, rates[n][0]) for n in FLUXES)])
    ends = rows.where(F.col("first") < F.col("end")).select(*PLOT, *FLUXES, F.inline(F.array(
        F.struct(F.col("first").alias("date"), F.lit(1).alias("sign")), F.struct(F.col("end").alias("date"), F.lit(-1).alias("sign")))))
    return ends.groupBy(*PLOT, "date").agg(
        *[F.coalesce(F.sum(F.col("sign") * F.col(name)), F.lit(0.0)).alias(name) for name in FLUXES],
        *[F.coalesce(F.sum(F.when(F.col(name).isNotNull(), F.col("sign"))), F.lit(0)).alias(f"{name}_terms") for name in FLUXES],
        F.sum("sign").alias("rows"))


def site_daily_fluxes(panel: DataFrame, litterfall: DataFrame) -> DataFrame:
    """Daily carbon fluxes of each site, in kg carbon per m2: growth, ingrowth, turnover, removal and litterfall.

    Tree fluxes are means over the plots with a survey interval on that date.  They change
    only where an interval starts or ends, so running totals over these changes give them;
    single days appear at the end, once per site.
    """
    along_plot = Window.partitionBy(*PLOT).orderBy("date")
    covered = (F.sum("rows").over(along_plot) > 0).cast("long")
    plots = flux_changes(panel).withColumn("covered", covered)
    plots = plots.withColumn("plots", F.col("covered") - F.lag("covered", 1, 0).over(along_plot))
    numbers = [*FLUXES, *[f"{name}_terms" for name in FLUXES], "plots"]
    changes = plots.groupBy("siteID", "date").agg(*[F.sum(name).alias(name) for name in numbers])
    along_site = Window.partitionBy("siteID").orderBy("date")
    totals = changes.select("siteID", "date", F.lead("date").over(along_site).alias("next"),
                            *[F.sum(name).over(along_site).alias(name) for name in numbers])
    # without terms the sum is exactly 0, whatever rounding has left
    means = [F.when(F.col(f"{name}_terms") == 0, 0.0).otherwise(F.col(name) / F.col("plots")).alias(name) for name in FLUXES]
    trees = totals.where("plots > 0").select(
        "siteID", F.explode(F.sequence("date", F.date_sub("next", 1))).alias("date"), *means, F.lit(None).cast("double").alias("litter"))
    none = [F.lit(None).cast("double").alias(name) for name in FLUXES]
    litter = litterfall.select("siteID", F.to_date("day").alias("date"), *none, (F.col("kgCm2d") / GRAMS_PER_KG).alias("litter"))
    return trees.unionByName(litter).groupBy("siteID", "date").agg(*[F.max(name).alias(name) for name in (*FLUXES, "litter")])
