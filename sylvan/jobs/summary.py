"""The cross-pool site summary job."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ..plans import production, summary
from ..plans import trees as tree_plans
from . import litter, roots, soil, trees


def site_carbon_summary(spark: SparkSession, root: str) -> DataFrame:
    """Yearly tree, litter, root and soil carbon per site, from the stored results of the four jobs."""
    return summary.site_carbon_summary(trees.tree_carbon_report(spark, root), litter.annual_litterfall(spark, root),
                                       roots.root_carbon(spark, root), soil.soil_carbon(spark, root))


def site_carbon_change(spark: SparkSession, root: str) -> DataFrame:
    """Change of each carbon pool of a site against its previous year."""
    return summary.site_carbon_change(site_carbon_summary(spark, root))


def plot_production(spark: SparkSession, root: str, sites: Iterable[str] | None = None,
                    plots: Iterable[str] | None = None) -> DataFrame:
    """Wood and litter production per plot and survey interval, for all or for chosen sites and plots.

    The choice limits the tree job as well as the litter job.
    """
    scope = {name: list(chosen) for name, chosen in (("sites", sites), ("plots", plots)) if chosen is not None}
    codes = [plot.split("_")[1] for plot in scope["plots"] if "_" in plot] if plots is not None else None
    return production.plot_production(
        trees.tree_carbon_report(spark, root, **scope), tree_plans.plot_event_median_date(trees.stored_census(spark, root, **scope)),
        litter.litter_plot_daily(spark, root, codes, scope.get("sites")))


def site_daily_fluxes(spark: SparkSession, root: str) -> DataFrame:
    """Daily tree and litter carbon fluxes per site, for comparison with ecosystem models."""
    return production.site_daily_fluxes(trees.stored_panel(spark, root), litter.litterfall_daily(spark, root))
