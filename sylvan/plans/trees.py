"""Tree carbon: a repeated census repaired into a dense panel, then stocks and fluxes.

Flow (``tree_carbon_report``):

1. ``tree_census``: measurements with taxon words, the plot's first record (tower plots
   only) and known diameter corrections.
2. ``plot_event_median_date``: exact median date per plot and event, used to date
   unrecorded visits.
3. ``eligible_stems`` and ``best_measurement``: one stem per tree and event.
4. ``tree_histories`` and ``densify``: one sorted array per tree holding every event of
   its plot; observed diameters are smoothed once before gaps are added.
5. ``repaired_panel``: status and diameter repairs folded until stable, then the carried
   taxon and area, transition flags, filled dates and days between events.
6. ``with_biomass``: biomass from site taxon coefficients.
7. ``panel_for_reports``: the previous event's values, added while the panel is still
   partitioned by tree.
8. Reports per plot and event: live and standing-dead stocks, growth, ingrowth, turnover
   and removal, all as kg carbon per m2.

The jobs store the census and the panel (with step 7) below the shared folder, so the
census joins run once and reports start from stored files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import (
    CARBON_FRACTION,
    DEAD_STATUSES,
    FIELD_LABELS,
    StatusLabels,
    as_timestamp,
    interval_days,
    is_dead,
    is_live,
    nan_to_null,
    safe_div,
    taxon_word,
)
from ..operators.aggregates import asc_nulls_last, desc_nulls_last, first_by, median_timestamp
from ..operators.intervals import dealt, dealt_for_join
from ..operators.panel import (
    FLAGS,
    days_since_previous,
    explode_repaired,
    field,
    filled_dates,
    let,
    repair_fixed,
    repair_until_stable,
    smooth_diameters,
)

TREE = ["siteID", "plotID", "individualID"]
TREE_EVENT = TREE + ["eventID"]
PLOT = ["siteID", "plotID"]
PLOT_EVENT = PLOT + ["eventID"]
TOWER = "tower"
MIN_HEIGHT = 130.0
# Survey events shown as columns of the wide status grid.
GRID_EVENTS = tuple(f"vst_{y}" for y in range(2015, 2025))

PANEL_COLUMNS = [
    "siteID", "plotID", "individualID", "eventID", "date", "plantStatus", "stemDiameter", "GENUS", "SPECIES",
    "totalSampledAreaTrees", *FLAGS, "duration",
]
# What was measured and recorded at an event, beside the repaired values.
OBSERVED = ["measured_diameter", "recorded_status"]


# Census ------------------------------------------------------------------------------

def status_classes(measurements: DataFrame, null_is_live: bool = False) -> DataFrame:
    """Each measurement's status classified as live and/or dead (never NULL)."""
    return measurements.select("row_id", "plantStatus",
                               is_live("plantStatus", StatusLabels(null_is_live=null_is_live)).alias("is_live"),
                               is_dead("plantStatus").alias("is_dead"))


def tree_taxa(tags: DataFrame) -> DataFrame:
    """Genus and species words of each tag's scientific name."""
    return tags.select("row_id", "siteID", "individualID", "scientificName",
                       taxon_word("scientificName", 1).alias("GENUS"), taxon_word("scientificName", 2).alias("SPECIES"))


def plot_area_first(plots: DataFrame) -> DataFrame:
    """Area and plot type per plot from its record of lowest row_id, whatever the year."""
    return first_by(plots, PLOT, asc_nulls_last("row_id"), ["row_id", "totalSampledAreaTrees", "plotType"])


def apply_diameter_fixes(measurements: DataFrame, fixes: DataFrame) -> DataFrame:
    """Override stem diameters that have a known correction (largest fix if several match).

    Adds ``corrected``; a fix applies also when the measured diameter is NULL.
    """
    f = (fixes.where(F.col("individualID").isNotNull() & F.col("eventID").isNotNull())
         .groupBy("individualID", "eventID").agg(F.max("stemDiameter").alias("_fix"), F.lit(True).alias("_hit")))
    joined = measurements.join(f, on=["individualID", "eventID"], how="left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    cols = [F.when(hit, F.col("_fix")).otherwise(F.col("stemDiameter")).alias("stemDiameter") if c == "stemDiameter"
            else F.col(c) for c in measurements.columns]
    return joined.select(*cols, hit.alias("corrected"))


def tree_census(measurements: DataFrame, tags: DataFrame, plots: DataFrame, fixes: DataFrame) -> DataFrame:
    """Measurements of tower plots with taxon, first plot record and corrections.

    Inner join to tags on (siteID, individualID) (repeated tags multiply rows) and to the
    plot's first record, keeping plotType exactly 'tower'.
    """
    taxa = tree_taxa(tags).select(F.col("row_id").alias("tag_row_id"), "siteID", "individualID", "GENUS", "SPECIES")
    towers = plot_area_first(plots).where(F.col("plotType") == TOWER).drop("row_id")
    published = [c for c in measurements.columns if c == "publicationDate"]  # only where releases are compared
    m = measurements.select("row_id", "siteID", "plotID", "individualID", "eventID", "date", "stemDiameter",
                            "plantStatus", "measurementHeight", *published)
    joined = dealt_for_join(m, ["siteID", "individualID"]).join(taxa, on=["siteID", "individualID"], how="inner").join(towers, on=PLOT, how="inner")
    fixed = apply_diameter_fixes(joined, fixes).drop("corrected")
    return fixed.select("row_id", "tag_row_id", "siteID", "plotID", "individualID", "eventID", "date",
                        "stemDiameter", "plantStatus", "measurementHeight", "GENUS", "SPECIES",
                        "totalSampledAreaTrees", "plotType", F.year("date").alias("year"), *published)


def plot_event_median_date(census: DataFrame) -> DataFrame:
    """Exact median of the non-NULL dates per plot and event (midpoint for even counts)."""
    return (census.groupBy(*PLOT_EVENT)
            .agg(median_timestamp("date").alias("median_date"), F.count("date").alias("n_dates")))


# Selection ---------------------------------------------------------------------------

def eligible_stems(df: DataFrame, min_height: float = MIN_HEIGHT) -> DataFrame:
    """Rows measured at ``min_height`` cm or above, plus every dead-status row.

    Written as a plain disjunction (a NULL test drops the row just as false does), so the
    Parquet scan receives it as a pushed filter and can skip row groups.
    """
    return df.where((F.col("measurementHeight") >= F.lit(float(min_height)))
                    | F.col("plantStatus").isin(*DEAD_STATUSES))


def best_measurement(df: DataFrame, keys: Sequence[str] = tuple(TREE_EVENT), min_height: float = MIN_HEIGHT) -> DataFrame:
    """One eligible row per key: greatest height, then smallest diameter (NULLs last), then row ids."""
    order = [*desc_nulls_last("measurementHeight"), *asc_nulls_last("stemDiameter"), F.col("row_id")]
    if "tag_row_id" in df.columns:
        order.append(F.col("tag_row_id"))
    payload = [c for c in df.columns if c not in keys]
    return first_by(eligible_stems(df, min_height), list(keys), order, payload).select(*df.columns)


def selected_stems(df: DataFrame, min_height: float = MIN_HEIGHT) -> DataFrame:
    """Best measurement per tree and event, for rows with a tree and an event identifier."""
    ids = df.where(F.col("individualID").isNotNull() & F.col("eventID").isNotNull())
    return best_measurement(ids, TREE_EVENT, min_height)


# Histories ---------------------------------------------------------------------------

def _element(src: Column, med_date: Column, event: Column, fields: Sequence[str]) -> Column:
    def get(f: str, dtype: str) -> Column:
        return src[f].cast(dtype)
    parts = [event.alias("eventID"), get("plantStatus", "string").alias("plantStatus"),
             get("stemDiameter", "double").alias("stemDiameter")]
    parts += [get(f, "string").alias(f) for f in ("GENUS", "SPECIES") if f in fields]
    if "totalSampledAreaTrees" in fields:
        parts.append(get("totalSampledAreaTrees", "double").alias("totalSampledAreaTrees"))
    if "measured" in fields:
        parts.append(src["measured"].alias("measured"))
    parts += [get("measurementHeight", "double").alias("measurementHeight"),
              as_timestamp(get("date", "date")).alias("date"),
              med_date.cast("timestamp_ntz").alias("med_date"),
              src.isNotNull().alias("observed")]
    return F.struct(*parts)


def tree_histories(selected: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per tree (and ``by``) with ``obs``: its selected rows as structs sorted by eventID."""
    fields = [c for c in ("plantStatus", "stemDiameter", "GENUS", "SPECIES", "totalSampledAreaTrees",
                          "measurementHeight", "date") if c in selected.columns]
    return (selected.groupBy(*TREE, *by)
            .agg(F.array_sort(F.collect_list(F.struct("eventID", *fields))).alias("obs")))


def plot_events(selected: DataFrame, medians: DataFrame | None = None, by: Sequence[str] = ()) -> DataFrame:
    """One row per plot with ``events``: its distinct selected events (and median dates), sorted."""
    ev = selected.select(*PLOT_EVENT, *by).distinct()
    if medians is not None:
        ev = ev.join(medians.select(*PLOT_EVENT, "median_date"), on=PLOT_EVENT, how="left")
    else:
        ev = ev.withColumn("median_date", F.lit(None).cast("timestamp_ntz"))
    return ev.groupBy(*PLOT, *by).agg(F.array_sort(F.collect_list(F.struct("eventID", "median_date"))).alias("events"))


def densify(histories: DataFrame, events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every tree gets one element per event of its plot, sorted by eventID.

    Unobserved events get NULL measures and ``observed = false``; each element carries
    the plot-event median date in ``med_date``.  The join is per plot (one row per tree
    against one row per plot), so histories that are dealt by plot stay where they are.
    """
    fields = histories.schema["obs"].dataType.elementType.names
    if by:
        events = events.groupBy(*PLOT).agg(F.map_from_entries(F.collect_list(F.struct(F.struct(*by), "events"))).alias("events"))
    joined = histories.join(events, on=PLOT, how="inner")
    if by:
        joined = joined.withColumn("events", F.try_element_at("events", F.struct(*by)))

    def dense(obs_map: Column) -> Column:
        return F.transform("events", lambda e: _element(
            F.try_element_at(obs_map, e["eventID"]), e["median_date"], e["eventID"], fields))

    return joined.select(*TREE, *by, let(F.map_from_entries(F.transform("obs", lambda o: F.struct(o["eventID"], o))),
                                    dense).alias("hist"))


def smooth_observed(histories: DataFrame) -> DataFrame:
    """One pass of diameter smoothing over each tree's observed events (before densifying); ``measured`` keeps the values."""
    obs = F.col("obs")
    smoothed = let(smooth_diameters(field(obs, "stemDiameter")),
                   lambda d: F.transform(obs, lambda o, i: o.withField("measured", o["stemDiameter"])
                                         .withField("stemDiameter", F.get(d, i))))
    return histories.withColumn("obs", smoothed)


def explode_history(df: DataFrame, col: str = "hist") -> DataFrame:
    """Back to one row per tree and event."""
    return df.select(*TREE, F.inline(col))


def sparse_diameter_repair(census: DataFrame, min_height: float = MIN_HEIGHT) -> DataFrame:
    """Observed diameters of each tree after one smoothing pass over observed events only."""
    hist = smooth_observed(tree_histories(selected_stems(census, min_height)))
    return explode_history(hist, "obs").select(*TREE_EVENT, "stemDiameter")


def dense_histories(census: DataFrame, min_height: float = MIN_HEIGHT) -> DataFrame:
    """Smoothed, densified histories of the census, ready for repair.

    Measurements are dealt by plot once; all that follows per tree happens there.
    """
    rows = dealt(census.drop("plotType", "year", "publicationDate"), PLOT, census)
    events = plot_events(selected_stems(census, min_height), plot_event_median_date(census))
    return densify(smooth_observed(tree_histories(selected_stems(rows, min_height))), events)


def tree_event_grid(measurements: DataFrame, min_height: float = MIN_HEIGHT) -> DataFrame:
    """Dense grid of every tree by every selected event of its plot, with the observed values."""
    selected = selected_stems(measurements, min_height)
    grid = densify(tree_histories(selected), plot_events(selected))
    return explode_history(grid).select(*TREE_EVENT, "observed", "plantStatus", "stemDiameter",
                                        "measurementHeight", F.col("date").cast("date").alias("date"))


def status_grid_wide(measurements: DataFrame, events: Sequence[str] = GRID_EVENTS,
                     min_height: float = MIN_HEIGHT) -> DataFrame:
    """One row per tree, one status column per listed event (NULL where not selected)."""
    selected = selected_stems(measurements, min_height)
    return (selected.groupBy(*TREE)
            .agg(*[F.max(F.when(F.col("eventID") == e, F.col("plantStatus"))).alias(e) for e in events]))


def zombie_audit(measurements: DataFrame, min_height: float = MIN_HEIGHT) -> DataFrame:
    """Trees whose observed status turns live right after a dead one, before any repair."""
    hist = tree_histories(selected_stems(measurements, min_height))
    zombies = F.filter(
        F.transform("obs", lambda x, i: F.when(
            is_live(x["plantStatus"]) & is_dead(F.get(F.col("obs"), i - 1)["plantStatus"]), x["eventID"])),
        lambda e: e.isNotNull())
    return (hist.select(*TREE, zombies.alias("z"))
            .where(F.size("z") > 0)
            .select(*TREE, F.size("z").cast("long").alias("n_zombie_events"),
                    F.array_min("z").alias("first_zombie_event")))


def visit_durations(census: DataFrame, min_height: float = MIN_HEIGHT) -> DataFrame:
    """Dense census grid with dates filled from the plot-event median and days since the last event."""
    hist = dense_histories(census, min_height)
    timed = let(filled_dates(F.col("hist")), lambda dates: let(days_since_previous(dates), lambda durations: F.transform(
        F.col("hist"), lambda h, i: F.struct(h["eventID"].alias("eventID"), F.get(dates, i).alias("date"),
                                             F.get(durations, i).alias("duration")))))
    return explode_history(hist.select(*TREE, timed.alias("hist"))).select(*TREE_EVENT, "date", "duration")


# Panel -------------------------------------------------------------------------------

def converged(result: Column) -> Column:
    """The repaired arrays, or a failure naming the tree when repair did not settle."""
    failure = F.raise_error(F.concat(F.lit("tree panel repair did not converge for tree "),
                                     F.coalesce(F.col("individualID"), F.lit("NULL"))))
    return let(result, lambda r: F.when(r["done"], r).otherwise(failure))


def repaired_panel(census: DataFrame, null_is_live: bool = False, passes: int | None = None,
                   min_height: float = MIN_HEIGHT, passes_per_event: int = 4, observed: bool = False) -> DataFrame:
    """Dense, repaired, flagged panel without biomass; ``observed`` adds the values before the repair.

    ``passes=None`` repeats the repair until a pass changes nothing and fails for a tree
    still changing after ``passes_per_event`` passes per event; ``passes=k`` applies
    exactly k passes.
    """
    labels, hist = StatusLabels(null_is_live=null_is_live), F.col("hist")
    status, diameter = field(hist, "plantStatus"), field(hist, "stemDiameter")
    repaired = (converged(repair_until_stable(status, diameter, labels, passes_per_event)) if passes is None
                else repair_fixed(status, diameter, passes, labels))
    dense = dense_histories(census, min_height)
    return explode_repaired(dense, TREE, repaired, passes, labels).select(*PANEL_COLUMNS, *(OBSERVED if observed else []))


def coefficients(allometry: DataFrame) -> DataFrame:
    """Allometry rows de-duplicated on (siteID, GENUS, SPECIES)."""
    return allometry.dropDuplicates(["siteID", "GENUS", "SPECIES"])


def with_biomass(df: DataFrame, allometry: DataFrame, diameter: str = "stemDiameter") -> DataFrame:
    """Add ``coef_level`` and ``biomass = a * diameter ^ b`` (kg).

    The coefficient is the site's row for the genus and species, else for the genus with
    NULL species, else the site's row with both NULL; text matches exactly.
    """
    coef = F.broadcast(coefficients(allometry))  # a few rows per site, however many trees there are
    sp = coef.where(F.col("GENUS").isNotNull() & F.col("SPECIES").isNotNull()).select(
        "siteID", "GENUS", "SPECIES", F.col("a").alias("_a1"), F.col("b").alias("_b1"))
    ge = coef.where(F.col("GENUS").isNotNull() & F.col("SPECIES").isNull()).select(
        "siteID", "GENUS", F.col("a").alias("_a2"), F.col("b").alias("_b2"))
    si = coef.where(F.col("GENUS").isNull() & F.col("SPECIES").isNull()).select(
        "siteID", F.col("a").alias("_a3"), F.col("b").alias("_b3"))
    j = (df.join(sp, on=["siteID", "GENUS", "SPECIES"], how="left")
           .join(ge, on=["siteID", "GENUS"], how="left")
           .join(si, on=["siteID"], how="left"))
    level = (F.when(F.col("_a1").isNotNull(), F.lit("species")).when(F.col("_a2").isNotNull(), F.lit("genus"))
             .when(F.col("_a3").isNotNull(), F.lit("site")))
    a = F.coalesce("_a1", "_a2", "_a3")
    b = F.when(F.col("_a1").isNotNull(), F.col("_b1")).when(F.col("_a2").isNotNull(), F.col("_b2")).otherwise(F.col("_b3"))
    return (j.withColumn("coef_level", level)
             .withColumn("biomass", a * F.pow(F.col(diameter), b))
             .drop("_a1", "_b1", "_a2", "_b2", "_a3", "_b3"))


def allometric_biomass(measurements: DataFrame, tags: DataFrame, allometry: DataFrame,
                       min_height: float = MIN_HEIGHT) -> DataFrame:
    """Biomass of each best measurement per (siteID, individualID, eventID), tag of lowest row_id.

    Measurements without an ``individualID`` have no tag, and so no taxon, and are left out.
    """
    best = best_measurement(measurements, ["siteID", "individualID", "eventID"], min_height)
    tag = first_by(tree_taxa(tags), ["siteID", "individualID"], [F.col("row_id")], ["GENUS", "SPECIES"])
    return (with_biomass(best.join(tag, on=["siteID", "individualID"], how="inner"), allometry)
            .select("siteID", "individualID", "eventID", "GENUS", "SPECIES", "stemDiameter", "coef_level", "biomass"))


def tree_panel(census: DataFrame, allometry: DataFrame, null_is_live: bool = False, passes: int | None = None,
               min_height: float = MIN_HEIGHT, passes_per_event: int = 4, observed: bool = False) -> DataFrame:
    """The repaired panel with above-ground biomass per tree and event."""
    panel = repaired_panel(census, null_is_live, passes, min_height, passes_per_event, observed)
    return with_biomass(panel, allometry).select(*panel.columns, "biomass")


# Reports -----------------------------------------------------------------------------

PREVIOUS = ("prev_biomass", "prev_area", "last_date", "prev_diameter")
DAYS_PER_YEAR = 365.25


def with_previous(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the previous event's biomass, area and date per tree (and ``by``), over the whole panel.

    A panel that already carries them (see ``panel_for_reports``) is returned as it is.
    """
    if all(c in panel.columns for c in PREVIOUS):
        return panel
    w = Window.partitionBy(*TREE, *by).orderBy("eventID")
    return (panel.withColumn("prev_biomass", F.lag("biomass").over(w))
                 .withColumn("prev_area", F.lag("totalSampledAreaTrees").over(w))
                 .withColumn("last_date", F.lag("date").over(w))
                 .withColumn("prev_diameter", F.lag("stemDiameter").over(w)))


def panel_for_reports(panel: DataFrame) -> DataFrame:
    """The panel with the previous event's biomass, area and date, ready to be stored.

    Right after the repair the panel is still partitioned by tree, so this window needs no
    shuffle; reports over the stored panel then need none either.
    """
    return with_previous(panel)


def flux_terms(labels: StatusLabels = FIELD_LABELS) -> dict[str, tuple[Column, Column]]:
    """Per flux: (qualifying rows, biomass-per-area term)."""
    b, a, pb, pa = F.col("biomass"), F.col("totalSampledAreaTrees"), F.col("prev_biomass"), F.col("prev_area")
    return {
        "live": (is_live("plantStatus", labels), safe_div(b, a)),
        "standing_dead": (F.col("standing_dead_flag"), safe_div(b, a)),
        "growth": (F.col("growth_status"), safe_div(b - pb, a)),
        "ingrowth": (F.col("ingrowth_status"), safe_div(b, a)),
        "turnover": (F.col("turnover_flag"), safe_div(pb, pa)),
        "removal": (F.col("removal_flag"), safe_div(safe_div(pb, F.col("duration")), pa)),
    }


def daily_rates() -> dict[str, tuple[Column, Column]]:
    """Per flux between two events: (qualifying rows, kg carbon per m2 and day)."""
    found = {}
    for name in ("growth", "ingrowth", "turnover", "removal"):
        qualify, term = flux_terms()[name]
        rate = term if name == "removal" else safe_div(term, "duration")
        found[name] = not_zombie() & F.coalesce(qualify, F.lit(False)), F.lit(CARBON_FRACTION) * rate
    return found


def not_zombie() -> Column:
    return F.col("zombie_flag") == F.lit(False)


def carbon_flux(panel: DataFrame, metric: str) -> DataFrame:
    """kg C per m2 per plot and event for one flux, over non-zombie qualifying rows.

    ``0.5 * sum(term)`` with NULL terms skipped; an event without qualifying rows is absent.
    """
    qualify, term = flux_terms()[metric]
    rows = with_previous(panel).where(not_zombie() & F.coalesce(qualify, F.lit(False)))
    return rows.groupBy(*PLOT_EVENT).agg(
        (F.lit(CARBON_FRACTION) * F.coalesce(F.sum(term), F.lit(0.0))).alias("kgCm2"))


def live_carbon_by_genus(panel: DataFrame) -> DataFrame:
    """Live tree carbon (kg C per m2) and live tree count per plot, event and genus.

    The same rows and terms as the live stock, split by the panel's carried genus; a NULL
    genus is its own group.  The genus parts of a plot and event add up to its live stock.
    """
    qualify, term = flux_terms()["live"]
    rows = panel.where(not_zombie() & F.coalesce(qualify, F.lit(False)))
    return rows.groupBy(*PLOT_EVENT, "GENUS").agg(
        (F.lit(CARBON_FRACTION) * F.coalesce(F.sum(term), F.lit(0.0))).alias("kgCm2"),
        F.count(F.lit(1)).alias("n_trees"))


def live_carbon_evidence(panel: DataFrame) -> DataFrame:
    """Live tree carbon (kg C per m2) per plot and event, by what its diameters rest on.

    ``measured`` diameters are as they were taken, ``adjusted`` ones were changed by the
    repair, and ``filled`` ones had no value; the three add up to the live stock.
    ``n_status_repaired`` of the ``n_live`` trees are live only through the repair.
    """
    qualify, term = flux_terms()["live"]
    found = F.col("measured_diameter")
    kind = F.when(found.isNull(), "filled").when(found.eqNullSafe(F.col("stemDiameter")), "measured").otherwise("adjusted")
    rows = panel.where(not_zombie() & F.coalesce(qualify, F.lit(False))).withColumn("kind", kind)
    return rows.groupBy(*PLOT_EVENT).agg(
        *[(F.lit(CARBON_FRACTION) * F.coalesce(F.sum(F.when(F.col("kind") == k, term)), F.lit(0.0))).alias(k)
          for k in ("measured", "adjusted", "filled")],
        F.count(F.lit(1)).alias("n_live"), F.count_if(~is_live("recorded_status")).alias("n_status_repaired"))


def plot_area_per_event(plots: DataFrame) -> DataFrame:
    """Sampled area per plot and survey event: that year's plot record of lowest row_id."""
    return first_by(plots, PLOT_EVENT, asc_nulls_last("row_id"), ["totalSampledAreaTrees"])


def live_carbon_yearly_area(panel: DataFrame, plots: DataFrame) -> DataFrame:
    """Live tree carbon per plot and event over the area sampled in that event's year.

    The same rows as the live stock, but each term is divided by the plot's area recorded
    for the event (``plot_years`` of the same eventID) instead of its first record; a
    missing, NULL or zero area makes the terms NULL, and they are skipped.  ``area`` is the
    area used.
    """
    qualify, _ = flux_terms()["live"]
    area = plot_area_per_event(plots).withColumnRenamed("totalSampledAreaTrees", "area")
    rows = (panel.where(not_zombie() & F.coalesce(qualify, F.lit(False)))
            .join(area, on=PLOT_EVENT, how="left"))
    return rows.groupBy(*PLOT_EVENT).agg(
        (F.lit(CARBON_FRACTION) * F.coalesce(F.sum(safe_div("biomass", "area")), F.lit(0.0))).alias("kgCm2"),
        F.first("area").alias("area"))


def plot_event_fluxes(panel: DataFrame) -> DataFrame:
    """All stocks and fluxes per plot and event in one aggregation, plus the removed stock.

    A flux is NULL for an event without qualifying rows.  ``removed_stock`` is half the
    previous biomass over previous area of removal rows (not divided by duration).
    """
    rows = with_previous(panel)
    nz = not_zombie()
    aggs = []
    for name, (qualify, term) in flux_terms().items():
        q = nz & F.coalesce(qualify, F.lit(False))
        value = F.lit(CARBON_FRACTION) * F.coalesce(F.sum(F.when(q, term)), F.lit(0.0))
        aggs.append(F.when(F.max(q), value).alias(name))
    rq = nz & F.coalesce(F.col("removal_flag"), F.lit(False))
    aggs.append((F.lit(CARBON_FRACTION) * F.coalesce(
        F.sum(F.when(rq, safe_div("prev_biomass", "prev_area"))), F.lit(0.0))).alias("removed_stock"))
    return rows.groupBy(*PLOT_EVENT).agg(*aggs)


def tree_carbon_report(panel: DataFrame) -> DataFrame:
    """Per plot and event of the panel: live, standing_dead, growth, ingrowth, turnover, removal."""
    return plot_event_fluxes(panel).select(*PLOT_EVENT, "live", "standing_dead", "growth", "ingrowth",
                                           "turnover", "removal")


def tree_carbon_balance(fluxes: DataFrame) -> DataFrame:
    """Per plot: live change from first to last live event against ingrowth + growth - turnover.

    ``residual = live_change - net_flux + removed`` is 0 on consistent data.
    """
    live_event = F.when(F.col("live").isNotNull(), F.col("eventID"))
    net = F.coalesce("ingrowth", F.lit(0.0)) + F.coalesce("growth", F.lit(0.0)) - F.coalesce("turnover", F.lit(0.0))
    per_plot = fluxes.groupBy(*PLOT).agg(
        F.min(live_event).alias("first_eventID"), F.max(live_event).alias("last_eventID"),
        (F.max_by("live", live_event) - F.min_by("live", live_event)).alias("live_change"),
        F.sum(net).alias("net_flux"), F.sum("removed_stock").alias("removed"))
    return (per_plot.where(F.col("first_eventID").isNotNull())
            .select(*PLOT, "first_eventID", "last_eventID", "live_change", "net_flux", "removed",
                    (F.col("live_change") - F.col("net_flux") + F.col("removed")).alias("residual")))


def _detail(panel: DataFrame, flag: str, extra: list[Column]) -> DataFrame:
    rows = with_previous(panel).where(not_zombie() & F.coalesce(F.col(flag), F.lit(False)))
    return rows.select(*TREE_EVENT, "date", "last_date", "duration", *extra)


def turnover_detail(panel: DataFrame) -> DataFrame:
    """Live trees that died or went unrecorded: the previous biomass lost and its daily rate."""
    rate = safe_div("prev_biomass", "duration")
    return _detail(panel, "turnover_flag", [
        F.col("prev_biomass").alias("t_biomass"), rate.alias("t_biomass_rate"),
        F.col("prev_area").alias("totalSampledAreaTrees"),
        (F.lit(CARBON_FRACTION) * safe_div(rate, "prev_area")).alias("t_biomass_rate_kgCm2d")])


def growth_detail(panel: DataFrame) -> DataFrame:
    """Trees live at two successive events: biomass increment and its daily rate."""
    inc = F.col("biomass") - F.col("prev_biomass")
    rate = safe_div(inc, "duration")
    return _detail(panel, "growth_status", [
        inc.alias("growth_biomass"), rate.alias("growth_biomass_rate"), "totalSampledAreaTrees",
        (F.lit(CARBON_FRACTION) * safe_div(rate, "totalSampledAreaTrees")).alias("growth_biomass_rate_kgCm2d")])


def ingrowth_detail(panel: DataFrame) -> DataFrame:
    """Trees newly entering the live census: their whole biomass and its daily rate."""
    rate = safe_div("biomass", "duration")
    return _detail(panel, "ingrowth_status", [
        F.col("biomass").alias("ingrowth_biomass"), rate.alias("ingrowth_biomass_rate"), "totalSampledAreaTrees",
        (F.lit(CARBON_FRACTION) * safe_div(rate, "totalSampledAreaTrees")).alias("ingrowth_biomass_rate_kgCm2d")])


def tree_growth_rates(panel: DataFrame) -> DataFrame:
    """Diameter growth of trees live at two successive events, in cm per year.

    One row per non-zombie growth row of the panel: previous and current diameter, the
    increment, the days between the two visits and ``increment / days * 365.25``; NULL
    where the days are 0 or unknown.
    """
    inc = F.col("stemDiameter") - F.col("prev_diameter")
    return _detail(panel, "growth_status", [
        F.col("prev_diameter"), "stemDiameter", inc.alias("diameter_increment"),
        (safe_div(inc, "duration") * F.lit(DAYS_PER_YEAR)).alias("cm_per_year")])


def tree_mortality_rates(panel: DataFrame, medians: DataFrame) -> DataFrame:
    """Annual mortality per plot and survey interval, for comparing plots surveyed at different intervals.

    ``1 - (survivors / live at start) ** (1 / years)`` over two successive panel events of a
    plot, ``years`` apart by their median dates.  Trees that died or went unrecorded are the
    turnover; a removed tree stays among the survivors.  The rate is NULL without live trees
    at the start, or where ``years`` is unknown or not above 0.
    """
    counts = panel.groupBy(*PLOT_EVENT).agg(
        F.count_if(is_live("plantStatus")).alias("n_live"),
        F.count_if(F.coalesce("turnover_flag", F.lit(False))).alias("n_turnover"))
    before = Window.partitionBy(*PLOT).orderBy("eventID")
    steps = (counts.join(medians.select(*PLOT_EVENT, "median_date"), on=PLOT_EVENT, how="left")
             .select(*PLOT_EVENT, F.lag("eventID").over(before).alias("start_eventID"),
                     (interval_days(F.lag("median_date").over(before), "median_date") / F.lit(DAYS_PER_YEAR)).alias("years"),
                     F.lag("n_live").over(before).alias("n_start"), "n_turnover")
             .where(F.col("start_eventID").isNotNull())
             .withColumn("n_survivors", F.col("n_start") - F.col("n_turnover")))
    rate = 1 - F.pow(F.col("n_survivors") / F.col("n_start"), 1 / F.col("years"))
    return steps.withColumn("mortality_rate", F.when((F.col("n_start") > 0) & (F.col("years") > 0), rate))


def diameter_error_candidates(census: DataFrame, limit: float = 0.2) -> DataFrame:
    """Diameters that differ from the midpoint of their neighbours by more than ``limit`` of it.

    Neighbours are the tree's nearest earlier and later known diameters among its best
    measurements, so its first and last ones are never listed.  The rows are meant for
    checking, and for adding to the table of corrections before the repair spreads an error.
    """
    along = Window.partitionBy(*TREE).orderBy("eventID")
    known = (selected_stems(census).where(nan_to_null("stemDiameter").isNotNull())
             .select(*TREE_EVENT, "row_id", "stemDiameter",
                     F.lag("stemDiameter").over(along).alias("previous_diameter"),
                     F.lead("stemDiameter").over(along).alias("next_diameter"))
             .withColumn("expected", (F.col("previous_diameter") + F.col("next_diameter")) / 2)
             .where("expected > 0"))
    deviation = F.round(F.abs(F.col("stemDiameter") - F.col("expected")) / F.col("expected"), 6)
    return known.withColumn("deviation", deviation).where(F.col("deviation") > F.lit(float(limit)))


def removal_detail(panel: DataFrame) -> DataFrame:
    """Removed trees: previous biomass per day since the previous event, with the previous area."""
    return _detail(panel, "removal_flag", [
        safe_div("prev_biomass", "duration").alias("rem_biomass"), F.col("prev_area").alias("totalSampledAreaTrees")])


def tree_counts_per_event(panel: DataFrame) -> DataFrame:
    """Trees with a status, live non-zombie trees and standing-dead trees per plot and event.

    The panel has one row per tree and event, so counting rows counts distinct trees.
    """
    return panel.groupBy(*PLOT_EVENT).agg(
        F.count(F.when(F.col("plantStatus").isNotNull(), F.col("individualID"))).alias("n_trees"),
        F.count(F.when(is_live("plantStatus") & not_zombie(), F.col("individualID"))).alias("n_live"),
        F.count(F.when(F.col("standing_dead_flag") == F.lit(True), F.col("individualID"))).alias("n_standing_dead"))
