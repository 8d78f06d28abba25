"""Reports over a repaired panel or census, on small made-up tables with values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from sylvan.plans import summary, trees

PLACE = "siteID string, plotID string, "


def test_mortality_between_surveys(spark):
    # four live trees; two years later one has died and one was removed
    rows = [("S", "P", tree, "vst_2018", "Live", False) for tree in "abcd"]
    rows += [("S", "P", "a", "vst_2020", "Live", False), ("S", "P", "b", "vst_2020", "Live", False),
             ("S", "P", "c", "vst_2020", "Removed", False), ("S", "P", "d", "vst_2020", "Dead", True)]
    panel = spark.createDataFrame(rows, PLACE + "individualID string, eventID string, plantStatus string, turnover_flag boolean")
    start = dt.datetime(2018, 7, 1)
    medians = spark.createDataFrame([("S", "P", "vst_2018", start), ("S", "P", "vst_2020", start + dt.timedelta(days=730.5))],
                                    PLACE + "eventID string, median_date timestamp_ntz")
    (row,) = trees.tree_mortality_rates(panel, medians).collect()
    assert (row.start_eventID, row.eventID, row.years, row.n_start, row.n_survivors) == ("vst_2018", "vst_2020", 2.0, 4, 3)
    assert row.mortality_rate == pytest.approx(1 - 0.75**0.5)


def test_misplaced_decimal_point_is_found(spark):
    rows = [(k, "S", "P", "a", f"vst_{2015 + k}", d, "Live", 130.0) for k, d in enumerate([15.0, None, 154.0, 15.8])]
    census = spark.createDataFrame(rows, "row_id long, " + PLACE + "individualID string, eventID string, stemDiameter double, "
                                   "plantStatus string, measurementHeight double")
    (row,) = trees.diameter_error_candidates(census).collect()
    assert (row.row_id, row.previous_diameter, row.next_diameter, row.expected, row.deviation) == (2, 15.0, 15.8, 15.4, 9.0)


def test_change_against_the_previous_year_present(spark):
    years = spark.createDataFrame([("S", 2015, 1.0, None, 2.0, None), ("S", 2018, 4.0, 5.0, 1.5, None)],
                                  "siteID string, year int, live_tree double, litter double, roots double, soil double")
    first, last = summary.site_carbon_change(years).orderBy("year").collect()
    assert tuple(first) == ("S", 2015, None, None, None, None, None)
    assert tuple(last) == ("S", 2018, 2015, 3.0, None, -0.5, None)
