"""Plan shapes that matter at scale: no Python evaluation, no nested-loop joins, pushed-down scans."""

from __future__ import annotations

import re

from sylvan.jobs import trees
from sylvan.jobs.common import tables
from sylvan.operators import intervals
from sylvan.operators.intervals import dealt
from sylvan.plans.trees import panel_for_reports, tree_panel
from sylvan.plans.variants import ASSUMPTIONS, variant_fluxes

from .conftest import table_folder

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
NESTED_LOOPS = ("BroadcastNestedLoopJoin", "CartesianProduct")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_runs_in_the_jvm(spark):
    text = plan(trees.tree_panel(spark, table_folder("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)
    assert not any(node in text for node in NESTED_LOOPS)


def exchange_above_days(text: str) -> bool:
    """Whether rows are shuffled after single days appear in them."""
    above, days, _ = text.partition("Generate explode(")
    assert days
    return "Exchange" in above


def cuts_are_held_by_no_operator(text: str) -> bool:
    """Whether one window adds all cuts of a group, and no sort or other window gets rows that carry them."""
    above, cuts, _ = text.rpartition("Window [collect_set(")
    assert cuts
    return "Window [" not in above and "Sort [" not in above


def test_measurements_are_dealt_by_plot_once(spark):
    """Steps per tree run where a plot's rows are, and coefficients travel to the trees, also when no table is small enough to be sent everywhere."""
    root = table_folder("sf0.001")
    (allometry,) = tables(spark, root, "allometry")
    census = trees.stored_census(spark, root)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for df in (panel_for_reports(tree_panel(census, allometry)), variant_fluxes(census, allometry, ASSUMPTIONS)):
            assert not re.search(r"Exchange hashpartitioning\([^)]*individualID", plan(df))
            assert not re.search(r"SortMergeJoin \[siteID#\d+, GENUS", plan(df))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_parts_grow_in_number_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(intervals, "ROWS_IN_PART", 10)
    assert dealt(spark.range(1000), ["id"]).rdd.getNumPartitions() == 100
    assert dealt(spark.range(1000), ["id"], times=3).rdd.getNumPartitions() == 300
    assert dealt(spark.range(20), ["id"]).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_scan_reads_only_needed_columns(spark):
    text = plan(trees.status_classes(spark, table_folder("sf0.001")))
    assert "ReadSchema: struct<row_id:bigint,plantStatus:string>" in text


def test_site_slice_prunes_partitions(spark, scratch):
    from sylvan.sources.tables import ingest_table, load_sites, table_path
    path = ingest_table(spark, table_path(table_folder("sf0.001"), "tree_measurements"), "tree_measurements",
                        scratch)
    df = load_sites(spark, path, "tree_measurements", ["KOVA"])
    text = plan(df)
    assert "PartitionFilters: [isnotnull(siteID" in text and "KOVA" in text.split("PartitionFilters")[1]
    assert {r.siteID for r in df.select("siteID").distinct().collect()} == {"KOVA"}


def test_filters_reach_the_scan(spark):
    text = plan(trees.eligible_stems(spark, table_folder("sf0.001")))
    assert "PushedFilters: [Or(GreaterThanOrEqual(measurementHeight,130.0)" in text
