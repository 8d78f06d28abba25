"""Small made-up surveys whose results were worked out by hand: ten trees, six trap collections and four cores."""

from __future__ import annotations

from datetime import datetime

import pytest

from sylvan.plans import roots, trees
from sylvan.sources.schemas import SCHEMAS

from .test_panel_rules import census, history

L, D, SD, R = "Live", "Dead", "Standing dead", "Removed"
TREES = {
    "steady": [(L, 10.0), (L, 11.0), (L, 12.0), (L, 13.0)], "one gap": [(L, 10.0), None, (L, 14.0), (L, 15.0)],
    "false death": [(L, 20.0), (D, None), (D, None), (L, 22.0)], "dies in a gap": [(L, 30.0), (L, 31.0), None, (SD, 30.0)],
    "recruit": [None, (L, None), (L, 12.0), (L, 13.0)], "removed": [(L, 16.0), (L, 17.0), (R, None), None],
    "shrinks": [(L, 20.0), (L, 18.0), (L, 17.0), (L, 21.0)], "long gap": [(L, 10.0), None, None, (L, 16.0)],
    "first seen dead": [None, None, (SD, 25.0), ("Downed", None)], "vanishes": [(L, 12.0), (L, 13.0), None, None],
}
REPAIRED = {
    "one gap": [(L, 10.0), (L, 12.0), (L, 14.0), (L, 15.0)], "false death": [(L, 20.0), (L, 20.0), (L, 21.0), (L, 22.0)],
    "dies in a gap": [(L, 30.0), (L, 31.0), (SD, 31.0), (SD, 31.0)], "recruit": [(None, None), (L, 12.0), (L, 12.0), (L, 13.0)],
    "removed": [(L, 16.0), (L, 17.0), (R, 17.0), (None, 17.0)], "shrinks": [(L, 20.0), (L, 20.0), (L, 20.0), (L, 21.0)],
    "first seen dead": [(SD, None), (SD, None), (SD, 25.0), ("Downed", 25.0)],
}
#: Per event: live, standing dead, growth, ingrowth, turnover, removal, in kg carbon per m2 (removal per day).
FLUXES = {
    2015: (0.3, 0, None, None, None, None), 2016: (0.3285, 0, 0.023, 0.018, 0.0125, None),
    2017: (0.165625, 0.19825, 0.0145, None, 0.14125, 0.036125 / 365), 2018: (0.218, 0.120125, 0.020375, 0.032, None, None),
}


@pytest.fixture(scope="module")
def panel(spark):
    allometry = spark.createDataFrame([("SITE", None, None, 0.1, 2.0)], SCHEMAS["allometry"])
    return trees.panel_for_reports(trees.tree_panel(census(spark, TREES), allometry, observed=True)).cache()


def test_repaired_trees(panel):
    for tree, expected in REPAIRED.items():
        assert history(panel, tree) == expected, tree


def test_tree_fluxes(panel):
    found = {int(r.eventID[-4:]): tuple(r[3:]) for r in trees.tree_carbon_report(panel).collect()}
    assert found.keys() == FLUXES.keys()
    for year, expected in FLUXES.items():
        assert [v is None for v in found[year]] == [v is None for v in expected], year
        assert [v or 0 for v in found[year]] == pytest.approx([v or 0 for v in expected], abs=1e-7 if year == 2017 else 1e-12), year


def test_single_fluxes_and_details(panel):
    for k, name in enumerate(("live", "standing_dead", "growth", "ingrowth", "turnover")):
        found = {int(r.eventID[-4:]): r.kgCm2 for r in trees.carbon_flux(panel, name).collect()}
        assert found == pytest.approx({year: v[k] for year, v in FLUXES.items() if v[k] is not None and (v[k] or year in found)}), name
    turnover = {(r.individualID, r.t_biomass) for r in trees.turnover_detail(panel).collect()}
    assert {(tree, round(mass, 9)) for tree, mass in turnover} == {("dies in a gap", 96.1), ("long gap", 10.0), ("vanishes", 16.9)}
    ingrowth = {(r.individualID, round(r.ingrowth_biomass, 9)) for r in trees.ingrowth_detail(panel).collect()}
    assert ingrowth == {("recruit", 14.4), ("long gap", 25.6)}
    (removed,) = trees.removal_detail(panel).collect()
    assert (removed.individualID, removed.rem_biomass, removed.totalSampledAreaTrees) == ("removed", pytest.approx(28.9 / 365), 400.0)
    grown = {r.eventID: r.growth_biomass for r in trees.growth_detail(panel).collect() if r.individualID == "steady"}
    assert grown == pytest.approx({"vst_2016": 2.1, "vst_2017": 2.3, "vst_2018": 2.5})


def test_tree_balance(panel):
    (balance,) = trees.tree_carbon_balance(trees.plot_event_fluxes(panel)).collect()
    assert (balance.live_change, balance.net_flux, balance.removed) == pytest.approx((-0.082, -0.045875, 0.036125))
    assert balance.residual == pytest.approx(0, abs=1e-12)


def test_evidence_of_live_carbon(panel):
    found = {int(r.eventID[-4:]): r for r in trees.live_carbon_evidence(panel).collect()}
    for year, (live, *_) in FLUXES.items():
        assert found[year].measured + found[year].adjusted + found[year].filled == pytest.approx(live)
    # in 2017 only 'steady', 'one gap' and 'recruit' keep what was measured; 'shrinks' is adjusted
    assert (found[2017].measured, found[2017].adjusted, found[2017].filled) == pytest.approx(
        tuple(0.5 * 0.1 * x / 400 for x in (12**2 + 14**2 + 12**2, 20**2, 21**2)))
    assert (found[2017].n_live, found[2017].n_status_repaired) == (5, 1)


def test_coefficient_levels(spark):
    stems = spark.createDataFrame([("S", g, s, 10.0) for g, s in (("Acer", "rubrum"), ("Acer", "x"), ("Betula", ""), (None, None))] + [("T", "Acer", "x", 10.0)],
                                  "siteID string, GENUS string, SPECIES string, stemDiameter double")
    allometry = spark.createDataFrame([("S", "Acer", "rubrum", 1.0, 1.0), ("S", "Acer", None, 2.0, 1.0), ("S", None, None, 3.0, 1.0)], SCHEMAS["allometry"])
    found = {(r.siteID, r.GENUS, r.SPECIES): (r.coef_level, r.biomass) for r in trees.with_biomass(stems, allometry).collect()}
    assert found == {("S", "Acer", "rubrum"): ("species", 10.0), ("S", "Acer", "x"): ("genus", 20.0), ("S", "Betula", ""): ("site", 30.0),
                     ("S", None, None): ("site", 30.0), ("T", "Acer", "x"): (None, None)}


def test_biomass_needs_a_tree(spark):
    stems = spark.createDataFrame([(1, "S", "S_1", "a", "vst_2020", None, 10.0, "Live", 130.0), (2, "S", "S_1", None, "vst_2020", None, 20.0, "Live", 130.0)],
                                  SCHEMAS["tree_measurements"])
    tags = spark.createDataFrame([(1, "S", "a", "Acer rubrum L."), (2, "S", None, "Acer rubrum L.")], SCHEMAS["tree_tags"])
    allometry = spark.createDataFrame([("S", None, None, 0.1, 2.0)], SCHEMAS["allometry"])
    assert [(r.individualID, r.biomass) for r in trees.allometric_biomass(stems, tags, allometry).collect()] == [("a", pytest.approx(10.0))]


def test_roots_of_two_plots(spark):
    areas = {"c1": 0.005, "c2": 0.005, "c3": 0.004, "c4": 0.005}
    sorted_roots = [("c1", "UNDE_037", 1, "live", 2.0), ("c1", "UNDE_037", 1, "dead", 1.0), ("c2", "UNDE_037", 2, None, 0.5), ("c3", "UNDE_043", 3, "live", 4.0),
                    ("c3", "UNDE_043", 3, "mixed", 2.0), ("c3", "UNDE_043", 3, "live", None), ("c4", "UNDE_099", 9, "live", 9.0)]
    cores = spark.createDataFrame([(k, "S", None, c, None, area) for k, (c, area) in enumerate(areas.items())], SCHEMAS["root_cores"])
    masses = spark.createDataFrame([(k, "S", c, plot, datetime(2019, 7, day), "2-10", status, mass) for k, (c, plot, day, status, mass) in enumerate(sorted_roots)],
                                   "row_id long, siteID string, sampleID string, plotID string, collectDate timestamp_ntz, sizeCategory string, "
                                   "rootStatus string, dryMass double")
    (found,) = roots.root_carbon(roots.root_samples(masses, cores), ["UNDE_037", "UNDE_043"]).collect()
    assert tuple(found[2:6]) == pytest.approx((0.7, 0.1, 0.3, 0.55))
    assert found.med_date == datetime(2019, 7, 2, 12)
