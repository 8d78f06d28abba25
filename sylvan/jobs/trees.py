"""Tree jobs over a folder of raw tables.

Jobs with ``**scope`` take lists ``sites`` and ``plots`` (exact ``siteID`` and ``plotID``) and then
read and repair only those, with the same rows for them as over the whole network.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ..plans import trees, variants
from ..sources.schemas import DELIVERED_TREE_MEASUREMENTS
from ..sources.tables import read_table, table_path
from .common import store_result, tables

CENSUS_TABLES = ("tree_measurements", "tree_tags", "plot_years", "diameter_fixes")
TREE_TABLES = (*CENSUS_TABLES, "allometry")


def _census(spark: SparkSession, root: str, sites: Iterable[str] | None = None, plots: Iterable[str] | None = None) -> DataFrame:
    measurements, tags, plot_years, fixes = tables(spark, root, *CENSUS_TABLES, sites=sites, plots=plots)
    if plots is not None:  # tags name no plot
        tags = tags.join(measurements, ["siteID", "individualID"], "left_semi")
    return trees.tree_census(measurements, tags, plot_years, fixes)


def _sorted(scope: dict[str, Iterable[str] | None]) -> dict[str, list[str]]:
    return {name: sorted(chosen) for name, chosen in scope.items() if chosen is not None}


def stored_census(spark: SparkSession, root: str, **scope: Iterable[str] | None) -> DataFrame:
    """The census joined once; the panel reads it three times (selection, plot events, median dates)."""
    scope = _sorted(scope)
    return store_result(spark, lambda: _census(spark, root, **scope), "census", root, CENSUS_TABLES, **scope)


def _panel(spark: SparkSession, root: str, scope: dict | None = None, **kw) -> DataFrame:
    (allometry,) = tables(spark, root, "allometry")
    return trees.tree_panel(stored_census(spark, root, **scope or {}), allometry, **kw)


def tree_census(spark: SparkSession, root: str, **scope: Iterable[str] | None) -> DataFrame:
    """Tower-plot measurements with taxon, first plot record and corrections."""
    return _census(spark, root, **scope)


def status_classes(spark: SparkSession, root: str, null_is_live: bool = False) -> DataFrame:
    """Live / dead class of every measurement status."""
    (m,) = tables(spark, root, "tree_measurements")
    return trees.status_classes(m, null_is_live)


def eligible_stems(spark: SparkSession, root: str, min_height: float = trees.MIN_HEIGHT) -> DataFrame:
    """Measurements at breast height or above, plus dead-status rows."""
    (m,) = tables(spark, root, "tree_measurements")
    return trees.eligible_stems(m, min_height)


def best_measurement(spark: SparkSession, root: str) -> DataFrame:
    """One measurement per tree and event."""
    (m,) = tables(spark, root, "tree_measurements")
    return trees.best_measurement(m)


def plot_event_median_date(spark: SparkSession, root: str) -> DataFrame:
    """Median measurement date per tower plot and event."""
    return trees.plot_event_median_date(_census(spark, root))


def tree_taxa(spark: SparkSession, root: str) -> DataFrame:
    """Genus and species words of each tag."""
    (tags,) = tables(spark, root, "tree_tags")
    return trees.tree_taxa(tags)


def plot_area_first(spark: SparkSession, root: str) -> DataFrame:
    """Area and type per plot from its first record."""
    (plots,) = tables(spark, root, "plot_years")
    return trees.plot_area_first(plots)


def apply_diameter_fixes(spark: SparkSession, root: str) -> DataFrame:
    """Measurements with known diameter corrections applied."""
    m, fixes = tables(spark, root, "tree_measurements", "diameter_fixes")
    return trees.apply_diameter_fixes(m, fixes).select("row_id", "individualID", "eventID", "stemDiameter", "corrected")


def tree_event_grid(spark: SparkSession, root: str) -> DataFrame:
    """Dense tree-by-event grid with observed values."""
    (m,) = tables(spark, root, "tree_measurements")
    return trees.tree_event_grid(m)


def status_grid_wide(spark: SparkSession, root: str) -> DataFrame:
    """Wide tree-by-event status table."""
    (m,) = tables(spark, root, "tree_measurements")
    return trees.status_grid_wide(m)


def sparse_diameter_repair(spark: SparkSession, root: str) -> DataFrame:
    """Observed diameters after one smoothing pass."""
    return trees.sparse_diameter_repair(_census(spark, root))


def zombie_audit(spark: SparkSession, root: str) -> DataFrame:
    """Trees recorded live after a dead record, before repair."""
    (m,) = tables(spark, root, "tree_measurements")
    return trees.zombie_audit(m)


def visit_duration(spark: SparkSession, root: str, **scope: Iterable[str] | None) -> DataFrame:
    """Filled visit dates and days since the previous event."""
    return trees.visit_durations(stored_census(spark, root, **scope))


def allometric_biomass(spark: SparkSession, root: str) -> DataFrame:
    """Biomass of each best measurement from site taxon coefficients."""
    m, tags, allometry = tables(spark, root, "tree_measurements", "tree_tags", "allometry")
    return trees.allometric_biomass(m, tags, allometry)


def panel_single_pass(spark: SparkSession, root: str, **scope: Iterable[str] | None) -> DataFrame:
    """The dense panel after exactly one repair pass, without biomass."""
    return trees.repaired_panel(stored_census(spark, root, **scope), passes=1)


def tree_panel(spark: SparkSession, root: str, **scope: Iterable[str] | None) -> DataFrame:
    """Dense, repaired, flagged panel with biomass, stored per site for the carbon reports."""
    return stored_panel(spark, root, **scope).select(*trees.PANEL_COLUMNS, "biomass")


def tree_panel_fixed_passes(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """The panel after exactly ``k`` repair passes."""
    return _panel(spark, root, passes=k)


def tree_panel_reference_live(spark: SparkSession, root: str) -> DataFrame:
    """The panel with a missing status counted as live."""
    return _panel(spark, root, null_is_live=True)


def tree_counts_per_event(spark: SparkSession, root: str, **scope: Iterable[str] | None) -> DataFrame:
    """Tree counts per plot and event."""
    return trees.tree_counts_per_event(stored_panel(spark, root, **scope))


def live_tree_carbon(spark: SparkSession, root: str, **scope: Iterable[str] | None) -> DataFrame:
    """Live tree carbon per plot and event (kg C/m2)."""
    return trees.carbon_flux(stored_panel(spark, root, **scope), "live")


def standing_dead_carbon(spark: SparkSession, root: str, **scope: Iterable[str] | None) -> DataFrame:
    """Standing dead tree carbon per plot and event (kg C/m2)."""
    return trees.carbon_flux(stored_panel(spark, root, **scope), "standing_dead")


def growth_carbon(spark: SparkSession, root: str, **scope: Iterable[str] | None) -> DataFrame:
    """Carbon gained by surviving live trees per plot and event (kg C/m2)."""
    return trees.carbon_flux(stored_panel(spark, root, **scope), "growth")


def ingrowth_carbon(spark: SparkSession, root: str, **scope: Iterable[str] | None) -> DataFrame:
    """Carbon entering the live pool through new trees per plot and event (kg C/m2)."""
    return trees.carbon_flux(stored_panel(spark, root, **scope), "ingrowth")


def turnover_carbon(spark: SparkSession, root: str, **scope: Iterable[str] | None) -> DataFrame:
    """Carbon lost from the live pool through death or disappearance per plot and event (kg C/m2)."""
    return trees.carbon_flux(stored_panel(spark, root, **scope), "turnover")


def removal_carbon(spark: SparkSession, root: str, **scope: Iterable[str] | None) -> DataFrame:
    """Daily carbon removal rate per plot and event (kg C/m2 per day)."""
    return trees.carbon_flux(stored_panel(spark, root, **scope), "removal")


def live_tree_carbon_by_genus(spark: SparkSession, root: str, **scope: Iterable[str] | None) -> DataFrame:
    """Live tree carbon per plot, event and genus."""
    return trees.live_carbon_by_genus(stored_panel(spark, root, **scope))


def live_carbon_evidence(spark: SparkSession, root: str, **scope: Iterable[str] | None) -> DataFrame:
    """How much of each plot's live tree carbon rests on measured diameters."""
    return trees.live_carbon_evidence(stored_panel(spark, root, **scope))


def live_tree_carbon_yearly_area(spark: SparkSession, root: str, **scope: Iterable[str] | None) -> DataFrame:
    """Live tree carbon per plot and event over the area sampled in that year."""
    (plots,) = tables(spark, root, "plot_years")
    return trees.live_carbon_yearly_area(stored_panel(spark, root, **scope), plots)


def turnover_detail(spark: SparkSession, root: str, **scope: Iterable[str] | None) -> DataFrame:
    """Per-tree turnover detail."""
    return trees.turnover_detail(stored_panel(spark, root, **scope))


def growth_detail(spark: SparkSession, root: str, **scope: Iterable[str] | None) -> DataFrame:
    """Per-tree growth detail."""
    return trees.growth_detail(stored_panel(spark, root, **scope))


def ingrowth_detail(spark: SparkSession, root: str, **scope: Iterable[str] | None) -> DataFrame:
    """Per-tree ingrowth detail."""
    return trees.ingrowth_detail(stored_panel(spark, root, **scope))


def tree_growth_rates(spark: SparkSession, root: str, **scope: Iterable[str] | None) -> DataFrame:
    """Per-tree diameter growth in cm per year between successive live events."""
    return trees.tree_growth_rates(stored_panel(spark, root, **scope))


def tree_mortality_rates(spark: SparkSession, root: str, **scope: Iterable[str] | None) -> DataFrame:
    """Annual tree mortality per plot and survey interval."""
    return trees.tree_mortality_rates(stored_panel(spark, root, **scope), trees.plot_event_median_date(stored_census(spark, root, **scope)))


def diameter_error_candidates(spark: SparkSession, root: str, limit: float = 0.2, **scope: Iterable[str] | None) -> DataFrame:
    """Stem diameters that are likely entry errors."""
    return trees.diameter_error_candidates(stored_census(spark, root, **scope), limit)


def removal_detail(spark: SparkSession, root: str, **scope: Iterable[str] | None) -> DataFrame:
    """Per-tree removal detail."""
    return trees.removal_detail(stored_panel(spark, root, **scope))


def stored_panel(spark: SparkSession, root: str, **scope: Iterable[str] | None) -> DataFrame:
    """The repaired panel, computed once and read by every carbon report."""
    scope = _sorted(scope)
    return store_result(spark, lambda: trees.panel_for_reports(_panel(spark, root, scope, observed=True)), "panel", root, TREE_TABLES, **scope)


def tree_carbon_balance(spark: SparkSession, root: str, **scope: Iterable[str] | None) -> DataFrame:
    """Per-plot carbon balance check."""
    return trees.tree_carbon_balance(trees.plot_event_fluxes(stored_panel(spark, root, **scope)))


def tree_carbon_report(spark: SparkSession, root: str, **scope: Iterable[str] | None) -> DataFrame:
    """The tree job: stored panel, then per-plot and per-event stocks and fluxes, stored too."""
    return store_result(spark, lambda: trees.tree_carbon_report(stored_panel(spark, root, **scope)), "tree_carbon_report", root,
                        TREE_TABLES, **_sorted(scope))


def tree_carbon_release_changes(spark: SparkSession, root: str, cutoff: datetime = datetime(2022, 1, 1)) -> DataFrame:
    """How the tree carbon of past surveys shifts between the data published before ``cutoff`` and all data."""
    measurements = read_table(spark, table_path(root, "tree_measurements"), "tree_measurements", schema=DELIVERED_TREE_MEASUREMENTS)
    tags, plots, fixes, allometry = tables(spark, root, "tree_tags", "plot_years", "diameter_fixes", "allometry")
    return variants.release_changes(measurements, trees.tree_census(measurements, tags, plots, fixes), allometry, cutoff)


def tree_carbon_assumptions(spark: SparkSession, root: str, sets: Sequence[variants.Variant] = variants.ASSUMPTIONS) -> DataFrame:
    """The tree report under several carbon fractions and readings of the statuses."""
    (allometry,) = tables(spark, root, "allometry")
    return variants.variant_fluxes(stored_census(spark, root), allometry, sets).withColumnRenamed("variant", "assumption")
