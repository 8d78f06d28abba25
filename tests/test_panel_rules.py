"""The tree panel repair on small hand-built histories, and against a plain Python model of its rules."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Row

from sylvan.plans import trees

DEAD = ("Standing dead", "Downed", "Dead, broken bole", "No longer qualifies", "Dead")
CENSUS_FIELDS = ("row_id", "tag_row_id", "siteID", "plotID", "individualID", "eventID", "date", "stemDiameter",
                 "plantStatus", "measurementHeight", "GENUS", "SPECIES", "totalSampledAreaTrees", "plotType", "year")
CENSUS_SCHEMA = ("row_id long, tag_row_id long, siteID string, plotID string, individualID string, eventID string, "
                 "date date, stemDiameter double, plantStatus string, measurementHeight double, GENUS string, "
                 "SPECIES string, totalSampledAreaTrees double, plotType string, year int")


def census(spark, histories: dict[str, list[tuple[str | None, float | None]]], events: int | None = None,
           area: float = 400.0):
    """Census rows for trees of one plot; ``(status, diameter)`` per event, ``None`` pairs are gaps.

    The site, plot, trees and taxon are made up for the tests.
    """
    rows = []
    n = events or max(len(h) for h in histories.values())
    for tree, hist in histories.items():
        for i, obs in enumerate(hist):
            if obs is None:
                continue
            status, diameter = obs
            year = 2015 + i
            rows.append(Row(len(rows), 1, "SITE", "SITE_001", tree, f"vst_{year}", dt.date(year, 7, 1), diameter,
                            status, 130.0, "Genus", "species", area, "tower", year))
    if events:
        # a filler tree seen at every event, so that the plot has all events
        for i in range(n):
            rows.append(Row(len(rows), 1, "SITE", "SITE_001", "filler", f"vst_{2015 + i}",
                            dt.date(2015 + i, 7, 1), 50.0, "Live", 130.0, "Genus", "species", area, "tower", 2015 + i))
    return spark.createDataFrame(rows, CENSUS_SCHEMA)


def history(panel, tree: str) -> list[tuple]:
    rows = panel.where(panel.individualID == tree).orderBy("eventID").collect()
    return [(r.plantStatus, r.stemDiameter) for r in rows]


def test_diameter_path_is_kept(spark):
    c = census(spark, {"t": [("Live", 20.0), ("Live", 10.0), ("Live", 10.0), ("Live", None), ("Live", 30.0)]})
    got = [d for _, d in history(trees.repaired_panel(c), "t")]
    assert got == [20.0, 20.0, 20.0, 20.0, 30.0]


def test_standing_dead_back_fill_and_revival(spark):
    c = census(spark, {"a": [None, ("Standing dead", 10.0), ("Live", 10.0)],
                       "b": [None, ("Standing dead", 10.0), ("Dead", 10.0), ("Live", 10.0)]}, events=4)
    panel = trees.repaired_panel(c)
    assert [s for s, _ in history(panel, "a")] == [None, "Live", "Live", None]
    assert [s for s, _ in history(panel, "b")] == ["Live", "Live", "Live", "Live"]


def test_fixed_passes_stop_early(spark):
    c = census(spark, {"t": [("Live", 10.0)] + [("Live", None)] * 5})
    got = [d for _, d in history(trees.repaired_panel(c, passes=2), "t")]
    assert got == [10.0, 10.0, 10.0, None, None, None]


def test_live_carbon_example(spark):
    diameters = [10, 10, 20, 30, 16, 20, 10, 12]
    c = census(spark, {f"t{i}": [("Live", float(d))] * 4 for i, d in enumerate(diameters)})
    allometry = spark.createDataFrame([("SITE", "Genus", "species", 0.1, 2.0)],
                                      "siteID string, GENUS string, SPECIES string, a double, b double")
    live = trees.carbon_flux(trees.tree_panel(c, allometry), "live").where("eventID = 'vst_2015'").collect()
    assert len(live) == 1 and abs(live[0].kgCm2 - 0.3) < 1e-12


def test_null_status_counts_as_live_only_on_request(spark):
    c = census(spark, {"t": [("Live", 10.0), ("Dead", 10.0), None]}, events=3)
    assert [s for s, _ in history(trees.repaired_panel(c), "t")] == ["Live", "Dead", None]
    assert [s for s, _ in history(trees.repaired_panel(c, null_is_live=True), "t")] == ["Live", "Live", None]


# A plain model of one repair pass over one tree's (status, diameter) list, rule by rule.

def live(s, null_live=False):
    return null_live if s is None else "Live" in s


def dead(s):
    return s in DEAD


def model_pass(st: list, d: list) -> tuple[list, list, list, list]:
    n = len(st)

    def rewrite(values, f):
        return [f(i, values) for i in range(n)]

    def prev(v, i):
        return v[i - 1] if i > 0 else None

    def nxt(v, i):
        return v[i + 1] if i < n - 1 else None

    st = rewrite(st, lambda i, v: "Live" if i < n - 1 and dead(v[i]) and live(nxt(v, i)) else v[i])
    st = rewrite(st, lambda i, v: "Live" if v[i] is None and prev(v, i) is not None and nxt(v, i) is not None
                 and live(prev(v, i)) and live(nxt(v, i)) else v[i])
    st = rewrite(st, lambda i, v: "Dead" if v[i] is None and prev(v, i) is not None and nxt(v, i) is not None
                 and live(prev(v, i)) and dead(nxt(v, i)) else v[i])
    st = rewrite(st, lambda i, v: "Standing dead" if nxt(v, i) == "Standing dead" and (v[i] is None or dead(v[i]))
                 else v[i])
    d = rewrite(d, lambda i, v: v[i - 1] if i > 0 and v[i] is not None and v[i - 1] is not None
                and v[i] < v[i - 1] else v[i])
    d = rewrite(d, lambda i, v: 0.5 * (v[i - 1] + v[i + 1]) if v[i] is None and 0 < i < n - 1
                and v[i - 1] is not None and v[i + 1] is not None else v[i])
    d = rewrite(d, lambda i, v: v[i - 1] if i == n - 1 and i > 0 and v[i] is None else v[i])
    growth = [i > 0 and live(st[i - 1]) and live(st[i]) for i in range(n)]
    ingrowth = [i > 0 and st[i - 1] is None and live(st[i]) for i in range(n)]
    d = rewrite(d, lambda i, v: v[i + 1] if ingrowth[i] and v[i] is None and i < n - 1 else v[i])
    d = rewrite(d, lambda i, v: v[i - 1] if growth[i] and v[i] is None else v[i])
    return st, d, growth, ingrowth


def model_repair(st: list, d: list) -> tuple[list, list]:
    for _ in range(4 * len(st) + 1):
        new_st, new_d, _, _ = model_pass(st, d)
        if (new_st, new_d) == (st, d):
            return st, d
        st, d = new_st, new_d
    raise AssertionError("model did not converge")


def model_smooth(d: list) -> list:
    n = len(d)
    d = [d[i - 1] if i > 0 and d[i] is not None and d[i - 1] is not None and d[i] < d[i - 1] else d[i]
         for i in range(n)]
    d = [0.5 * (d[i - 1] + d[i + 1]) if d[i] is None and 0 < i < n - 1 and d[i - 1] is not None
         and d[i + 1] is not None else d[i] for i in range(n)]
    return [d[i - 1] if i == n - 1 and i > 0 and d[i] is None else d[i] for i in range(n)]


def test_matches_python_model_on_random_histories(spark):
    rng = random.Random(7)
    statuses = ["Live", "Live, damaged", "Dead", "Standing dead", "Downed", "Removed", "Lost, fate unknown", None]
    histories = {}
    for t in range(150):
        n = rng.randint(2, 8)
        hist = []
        for _ in range(n):
            if rng.random() < 0.25:
                hist.append(None)
            else:
                hist.append((rng.choice(statuses), rng.choice([None, float(rng.randint(5, 40))])))
        histories[f"t{t:03d}"] = hist
    c = census(spark, histories, events=8)
    panel = trees.repaired_panel(c)
    got = {}
    for r in panel.orderBy("individualID", "eventID").collect():
        got.setdefault(r.individualID, []).append((r.plantStatus, r.stemDiameter))
    for tree, hist in histories.items():
        if all(o is None for o in hist):
            assert tree not in got
            continue
        full = hist + [None] * (8 - len(hist))
        observed = [i for i, o in enumerate(full) if o is not None]
        smoothed = model_smooth([full[i][1] for i in observed])
        st = [None] * 8
        d = [None] * 8
        for j, i in enumerate(observed):
            st[i], d[i] = full[i][0], smoothed[j]
        assert list(zip(*model_repair(st, d))) == got[tree], tree


def test_genus_parts_add_up_to_live_stock(spark):
    c = census(spark, {"t1": [("Live", 10.0), ("Live", 12.0)], "t2": [("Live", 20.0), ("Dead", 20.0)]})
    allometry = spark.createDataFrame([("SITE", "Genus", "species", 0.1, 2.0)],
                                      "siteID string, GENUS string, SPECIES string, a double, b double")
    panel = trees.tree_panel(c, allometry)
    by_genus = {r.eventID: r.kgCm2 for r in trees.live_carbon_by_genus(panel).collect()}
    live = {r.eventID: r.kgCm2 for r in trees.carbon_flux(panel, "live").collect()}
    assert by_genus.keys() == live.keys()
    assert all(abs(by_genus[k] - live[k]) < 1e-12 for k in live)


def test_panel_ignores_row_order_and_other_plots(spark):
    from pyspark.sql import functions as F

    from sylvan.sources.tables import read_source

    from .compare import rows
    from .conftest import table_folder

    root = table_folder("odd")
    census = trees.tree_census(*[read_source(spark, root, t)
                                 for t in ("tree_measurements", "tree_tags", "plot_years", "diameter_fixes")])
    whole = trees.repaired_panel(census)
    shuffled = trees.repaired_panel(census.orderBy(F.rand(3)).repartition(7))
    assert rows(whole.toPandas()) == rows(shuffled.toPandas())
    plots = [r.plotID for r in census.select("plotID").distinct().orderBy("plotID").limit(2).collect()]
    together = whole.where(F.col("plotID").isin(plots))
    alone = [trees.repaired_panel(census.where(F.col("plotID") == p)) for p in plots]
    assert rows(together.toPandas()) == rows(alone[0].unionByName(alone[1]).toPandas())


def test_repair_that_does_not_settle_fails_the_job(spark):
    import pytest
    from pyspark.errors import PySparkException

    c = census(spark, {"b": [None, ("Standing dead", 10.0), ("Dead", 10.0), ("Live", 10.0)]}, events=4)
    with pytest.raises(PySparkException, match="did not converge for tree b"):
        trees.repaired_panel(c, passes_per_event=0).collect()
    assert len(trees.repaired_panel(c, passes_per_event=1).where("individualID = 'b'").collect()) == 4
