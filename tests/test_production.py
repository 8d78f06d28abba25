"""Production and daily fluxes on a made-up plot, and the choice of sites and plots."""

from __future__ import annotations

from datetime import datetime

import pytest

from sylvan.jobs import summary, trees
from sylvan.plans import production
from sylvan.plans.trees import panel_for_reports

from .compare import rows
from .conftest import table_folder
from .test_plans import plan

PANEL = ("siteID string, plotID string, individualID string, eventID string, date timestamp_ntz, plantStatus string, "
         "stemDiameter double, totalSampledAreaTrees double, turnover_flag boolean, growth_status boolean, ingrowth_status boolean, "
         "removal_flag boolean, zombie_flag boolean, duration double, biomass double")


def visit(plot: str, tree: str, year: int, when: datetime, days: float | None, biomass: float | None, **flags: bool) -> tuple:
    names = ("turnover_flag", "growth_status", "ingrowth_status", "removal_flag", "zombie_flag")
    return ("S", plot, tree, f"vst_{year}", when, "Live", 10.0, 100.0, *[flags.get(n, False) for n in names], days, biomass)


def test_daily_fluxes_of_two_plots(spark):
    first, second = datetime(2020, 1, 1, 12), datetime(2020, 1, 5)
    panel = spark.createDataFrame([
        visit("S_1", "a", 2020, first, None, 100.0), visit("S_1", "a", 2021, second, 3.5, 170.0, growth_status=True),
        visit("S_1", "b", 2020, first, None, 50.0), visit("S_1", "b", 2021, datetime(2020, 1, 3), 1.5, None, turnover_flag=True),
        visit("S_2", "c", 2020, first, None, None), visit("S_2", "c", 2021, datetime(2020, 1, 3), 1.5, None)], PANEL)
    litter = spark.createDataFrame([("S", datetime(2020, 1, 4, 9), 2.0), ("S", datetime(2020, 1, 6, 9), None)],
                                   "siteID string, day timestamp_ntz, kgCm2d double")
    found = {r.date.day: tuple(r[2:]) for r in production.site_daily_fluxes(panel_for_reports(panel), litter).collect()}
    growth, turnover = 0.5 * 70 / 3.5 / 100, 0.5 * 50 / 1.5 / 100
    expected = {2: (growth / 2, 0, turnover / 2, 0, None), 3: (growth / 2, 0, turnover / 2, 0, None), 4: (growth, 0, 0, 0, 0.002),
                5: (growth, 0, 0, 0, None), 6: (None, None, None, None, None)}
    assert found.keys() == expected.keys()
    for day, values in expected.items():
        assert found[day] == pytest.approx(values, abs=1e-15)


def test_changes_do_not_grow_with_the_interval(spark):
    def changes(years: int) -> int:
        panel = spark.createDataFrame([visit("S_1", str(k), 2020, datetime(2000, 1, 1), None, 1.0) for k in range(5)] + [
            visit("S_1", str(k), 2021, datetime(2000 + years, 1, 1), years * 365.25, 2.0, growth_status=True) for k in range(5)], PANEL)
        return production.flux_changes(panel_for_reports(panel)).count()

    assert changes(1) == changes(20) == 2


def test_production_of_one_interval(spark):
    report = spark.createDataFrame([("S", "S_1", "vst_2020", None, 0.5), ("S", "S_1", "vst_2021", 2.0, None), ("S", "S_2", "vst_2020", 1.0, 1.0),
                                    ("S", "S_2", "vst_2021", 1.0, 1.0)], "siteID string, plotID string, eventID string, growth double, ingrowth double")
    medians = spark.createDataFrame([("S", "S_1", "vst_2020", datetime(2020, 1, 1)), ("S", "S_1", "vst_2021", datetime(2021, 12, 31, 12))],
                                    "siteID string, plotID string, eventID string, median_date timestamp_ntz")
    daily = spark.createDataFrame([("S", "1", k, datetime(2020, 1, 1 + k), v) for k, v in enumerate([None, 1.0, None, 3.0])],
                                  "siteID string, plotCode string, k int, day timestamp_ntz, value double")
    (found,) = production.plot_production(report, medians, daily).collect()
    assert (found.plotID, found.start_eventID, found.years) == ("S_1", "vst_2020", 2.0)
    assert (found.wood, found.litter, found.production) == pytest.approx((1.0, 0.36525, 1.36525))


def test_chosen_plots_get_their_rows_of_the_full_result(spark):
    root = table_folder("sf0.001")
    full = summary.plot_production(spark, root).toPandas()
    site, plot = full.siteID[0], full.plotID[0]
    one = summary.plot_production(spark, root, sites=[site], plots=[plot]).toPandas()
    assert len(one) and rows(one) == rows(full[full.plotID == plot])
    assert rows(summary.plot_production(spark, root, sites=[site]).toPandas()) == rows(full[full.siteID == site])
    report = trees.tree_carbon_report(spark, root).toPandas()
    assert rows(trees.tree_carbon_report(spark, root, plots=[plot]).toPandas()) == rows(report[report.plotID == plot])
    text = plan(trees.tree_census(spark, root, plots=[plot]))
    assert f"EqualTo(plotID,{plot})" in text.split("PushedFilters", 1)[1]
