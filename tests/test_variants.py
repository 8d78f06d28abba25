"""Several variants of the tree job at once, against separate runs of the whole job."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sylvan.jobs import trees
from sylvan.plans import variants
from sylvan.plans.trees import TREE, panel_for_reports, tree_carbon_report, tree_census, tree_panel
from sylvan.sources.schemas import DELIVERED_TREE_MEASUREMENTS
from sylvan.sources.tables import read_source, read_table, table_path

from .compare import rows
from .conftest import table_folder

EVENT = ["siteID", "plotID", "eventID"]


def parts(spark, folder):
    root = table_folder(folder)
    measurements = read_table(spark, table_path(root, "tree_measurements"), "tree_measurements", schema=DELIVERED_TREE_MEASUREMENTS)
    return root, measurements, *[read_source(spark, root, n) for n in ("tree_tags", "plot_years", "diameter_fixes", "allometry")]


def whole_job(measurements, tags, plots, fixes, allometry):
    return tree_carbon_report(panel_for_reports(tree_panel(tree_census(measurements, tags, plots, fixes), allometry)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_assumptions_equal_separate_runs(spark, folder):
    root, measurements, *others = parts(spark, folder)
    found = trees.tree_carbon_assumptions(spark, root).drop("removal").toPandas()
    columns = [*EVENT, *variants.FLUXES]
    report = whole_job(measurements, *others)[columns].toPandas()
    # a label that is neither live nor dead has the same effect as any other text
    other = measurements.replace("No longer qualifies", "Other", ["plantStatus"])
    expected = {"reference": report, "narrow_dead": whole_job(other, *others)[columns].toPandas(),
                "fraction_47": report.assign(**{name: report[name] * 0.94 for name in variants.FLUXES})}
    for name, frame in expected.items():
        assert rows(found[found.assumption == name][columns]) == rows(frame), name


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_release_changes_equal_two_runs(spark, folder):
    root, measurements, *others = parts(spark, folder)
    cutoff = datetime(2022, 1, 1)
    found = trees.tree_carbon_release_changes(spark, root, cutoff).toPandas()
    after = whole_job(measurements, *others)[*EVENT, "live", "standing_dead"].toPandas()
    before = whole_job(measurements.where(F.col("publicationDate") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")), *others)[
        *EVENT, "live", "standing_dead"].toPandas()
    both = after.merge(before, on=EVENT, how="left", suffixes=("_after", "_before"))
    names = [*EVENT, "live_before", "live_after", "standing_dead_before", "standing_dead_after"]
    assert rows(found[names]) == rows(both[names])
    changed = both.live_after - both.live_before
    assert (found.live_change.abs() > 1e-9).sum() == (changed.abs() > 1e-9).sum() > 0
    assert found.live_change.isna().sum() == changed.isna().sum()


def test_a_late_cutoff_repairs_no_tree_twice(spark):
    _, measurements, *others = parts(spark, "sf0.001")
    census = tree_census(measurements, *others[:3])
    for early, same in (("true", True), ("year(publicationDate) < 2022", False)):
        found = variants.histories(census, [variants.Variant("before", early), variants.Variant("after")])
        trees_, count = found.select(*TREE).distinct().count(), found.count()
        assert count == trees_ if same else trees_ < count < 2 * trees_


def test_carbon_fractions_share_a_run():
    runs = variants.distinct_runs(variants.ASSUMPTIONS)
    assert [[v.name for v in run] for run in runs.values()] == [["reference", "fraction_47"], ["narrow_dead"]]
