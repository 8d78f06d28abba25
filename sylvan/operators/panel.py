"""Per-tree histories and the ordered repair rules of the tree panel.

A tree's history (one element per survey event, ordered by event name) is small and
independent of every other tree, so the panel keeps it as arrays on one row per tree.
Each rule rewrites one whole array at once, reading it as the previous rule left it;
neighbours beyond either end are NULL.  A pass applies the rules in order, and passes are
folded with ``aggregate`` until one changes nothing.  That is a plan of constant size with
no driver loop and no Python worker.

Only statuses and diameters feed back into later passes, so the fold carries just those
two arrays.  Everything else is a function of the converged arrays or of the number of
passes and is derived once afterwards: the transition flags (computed from the statuses a
pass ends with), the carried genus, species and plot area (each pass carries them one
event further), the filled dates and the days between events.

Each rule's output is bound to a lambda variable with ``let`` so that it is computed once
per tree, not once per element that reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import FIELD_LABELS, REMOVED, STANDING_DEAD, StatusLabels, interval_days, is_dead, is_live

Rule = Callable[[Column, Column, Column], Column]

FLAGS = ("turnover_flag", "growth_status", "ingrowth_status", "removal_flag", "standing_dead_flag", "zombie_flag")
CARRIED = ("GENUS", "SPECIES", "totalSampledAreaTrees")
LIVE_LABEL, DEAD_LABEL = "Live", "Dead"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable."""
    return F.get(F.transform(F.array(value), body), 0)


def rewrite(arr: Column, rule: Rule) -> Column:
    """A new array with ``rule(arr, element, index)`` for every element of ``arr``."""
    return F.transform(arr, lambda x, i: rule(arr, x, i))


def field(arr: Column, name: str) -> Column:
    """One field of an array of structs, as an array."""
    return F.transform(arr, lambda x: x[name])


def _prev(a: Column, i: Column) -> Column:
    return F.get(a, i - 1)


def _next(a: Column, i: Column) -> Column:
    return F.get(a, i + 1)


def _last(a: Column, i: Column) -> Column:
    return i == F.size(a) - 1


# Diameter rules ---------------------------------------------------------------------

def clamp_decrease(d: Column, x: Column, i: Column) -> Column:
    """A diameter below the previous one takes the previous value (one step, not a running max)."""
    p = _prev(d, i)
    return F.when(x < p, p).otherwise(x)


def interpolate_gap(d: Column, x: Column, i: Column) -> Column:
    """A missing diameter with both neighbours present becomes their midpoint (dates ignored)."""
    p, n = _prev(d, i), _next(d, i)
    return F.when(x.isNull() & p.isNotNull() & n.isNotNull(), F.lit(0.5) * (p + n)).otherwise(x)


def carry_last(d: Column, x: Column, i: Column) -> Column:
    """A missing final diameter takes the previous one."""
    return F.when(_last(d, i) & x.isNull(), _prev(d, i)).otherwise(x)


def smooth_diameters(d: Column) -> Column:
    """One pass of the three diameter rules over a diameter array."""
    return let(rewrite(d, clamp_decrease), lambda d1: let(rewrite(d1, interpolate_gap),
                                                          lambda d2: rewrite(d2, carry_last)))


# Status rules -----------------------------------------------------------------------

def revive_false_deaths(labels: StatusLabels) -> Rule:
    """Dead followed by live becomes 'Live'."""
    def rule(s, x, i):
        return F.when(~_last(s, i) & is_dead(x, labels) & is_live(_next(s, i), labels), F.lit(LIVE_LABEL)).otherwise(x)
    return rule


def fill_status_gap(labels: StatusLabels, next_test: Callable[[Column], Column], label: str) -> Rule:
    """A missing status between a live row and a row passing ``next_test`` becomes ``label``."""
    def rule(s, x, i):
        p, n = _prev(s, i), _next(s, i)
        cond = x.isNull() & p.isNotNull() & n.isNotNull() & is_live(p, labels) & next_test(n)
        return F.when(cond, F.lit(label)).otherwise(x)
    return rule


def backfill_standing_dead(labels: StatusLabels) -> Rule:
    """A missing or dead status before 'Standing dead' becomes 'Standing dead'."""
    def rule(s, x, i):
        cond = F.coalesce(_next(s, i) == STANDING_DEAD, F.lit(False)) & (x.isNull() | is_dead(x, labels))
        return F.when(cond, F.lit(STANDING_DEAD)).otherwise(x)
    return rule


def status_rules(labels: StatusLabels) -> tuple[Rule, ...]:
    """Revive false deaths; fill a gap between live rows with 'Live', between live and dead with
    'Dead'; back-fill 'Standing dead'."""
    return (revive_false_deaths(labels),
            fill_status_gap(labels, lambda n: is_live(n, labels), LIVE_LABEL),
            fill_status_gap(labels, lambda n: is_dead(n, labels), DEAD_LABEL),
            backfill_standing_dead(labels))


# Transition flags -------------------------------------------------------------------

def growth(s: Column, i: Column, labels: StatusLabels) -> Column:
    """Live at the previous event and at this one."""
    return (i > 0) & is_live(_prev(s, i), labels) & is_live(F.get(s, i), labels)


def ingrowth(s: Column, i: Column, labels: StatusLabels) -> Column:
    """No status at the previous event, live at this one."""
    return (i > 0) & _prev(s, i).isNull() & is_live(F.get(s, i), labels)


def turnover(s: Column, i: Column, labels: StatusLabels) -> Column:
    """Live at the previous event, dead or unrecorded at this one."""
    x = F.get(s, i)
    return (i > 0) & is_live(_prev(s, i), labels) & (is_dead(x, labels) | x.isNull())


def removal(s: Column, i: Column, labels: StatusLabels) -> Column:
    """Live at the previous event and 'Removed' now; NULL when the status is missing."""
    return F.when((i == 0) | ~is_live(_prev(s, i), labels), F.lit(False)).otherwise(F.get(s, i) == REMOVED)


def zombie(s: Column, i: Column, labels: StatusLabels) -> Column:
    """Live right after a dead status."""
    return is_live(F.get(s, i), labels) & is_dead(_prev(s, i), labels)


# Passes -----------------------------------------------------------------------------

def _chain(arr: Column, rules: tuple[Rule, ...], body: Callable[[Column], Column]) -> Column:
    if not rules:
        return body(arr)
    return let(rewrite(arr, rules[0]), lambda out: _chain(out, rules[1:], body))


def repair_pass(s: Column, d: Column, labels: StatusLabels = FIELD_LABELS) -> Column:
    """One ordered pass over status and diameter arrays; returns ``struct(s, d)``.

    Statuses first, then the three diameter rules, then a missing diameter takes the next
    one on ingrowth (not at the end) and the previous one on growth, with both transitions
    read from the statuses of this pass.
    """
    def diameters(s4: Column) -> Column:
        def from_next(d3, x, i):
            return F.when(ingrowth(s4, i, labels) & x.isNull() & ~_last(d3, i), _next(d3, i)).otherwise(x)

        def from_prev(d4, x, i):
            return F.when(growth(s4, i, labels) & x.isNull(), _prev(d4, i)).otherwise(x)

        d_fill = _chain(d, (clamp_decrease, interpolate_gap, carry_last, from_next, from_prev), lambda out: out)
        return F.struct(s4.alias("s"), d_fill.alias("d"))

    return _chain(s, status_rules(labels), diameters)


def repair_fixed(s: Column, d: Column, passes: int, labels: StatusLabels = FIELD_LABELS) -> Column:
    """``struct(s, d)`` after exactly ``passes`` passes, changed or not."""
    if passes < 0:
        raise ValueError("passes must be >= 0")
    start = F.struct(s.alias("s"), d.alias("d"))
    if passes == 0:
        return start
    return F.aggregate(F.sequence(F.lit(1), F.lit(passes)), start,
                       lambda acc, _: repair_pass(acc["s"], acc["d"], labels))


def repair_until_stable(s: Column, d: Column, labels: StatusLabels = FIELD_LABELS, passes_per_event: int = 4) -> Column:
    """Repeat the pass until it changes nothing; returns ``struct(s, d, done)``.

    At most ``passes_per_event * events + 1`` passes run; ``done`` is false when the last of
    them still changed something, which callers turn into a failure.
    """
    start = F.struct(s.alias("s"), d.alias("d"), F.lit(False).alias("done"))
    limit = F.lit(passes_per_event) * F.size(s) + F.lit(1)

    def step(acc: Column, _: Column) -> Column:
        advanced = let(repair_pass(acc["s"], acc["d"], labels), lambda new: F.struct(
            new["s"].alias("s"), new["d"].alias("d"),
            (new["s"].eqNullSafe(acc["s"]) & new["d"].eqNullSafe(acc["d"])).alias("done")))
        return F.when(acc["done"], acc).otherwise(advanced)

    return F.aggregate(F.sequence(F.lit(1), limit), start, step)


def carry_forward(values: Column, passes: int | None) -> Column:
    """Missing values take the nearest earlier value, looking back at most ``passes`` events.

    This is what ``passes`` applications of "a missing value takes the previous one" give;
    ``None`` looks back without limit (the fixpoint).
    """
    def nearest(x: Column, i: Column) -> Column:
        start = F.lit(1) if passes is None else F.greatest(F.lit(1), i + 1 - passes)
        window = F.slice(values, start, i + 2 - start)
        return F.coalesce(x, F.try_element_at(F.filter(window, lambda v: v.isNotNull()), F.lit(-1)))
    return F.transform(values, nearest)


def filled_dates(hist: Column) -> Column:
    """Each event's date, or the plot-event median date where it is missing."""
    return F.transform(hist, lambda h: F.coalesce(h["date"], h["med_date"]))


def days_since_previous(dates: Column) -> Column:
    """Signed fractional days since the previous event's date; NULL on the first event."""
    return F.transform(dates, lambda x, i: interval_days(F.get(dates, i - 1), x))


def explode_repaired(df: DataFrame, keys: list[str], repaired: Column, passes: int | None,
                     labels: StatusLabels = FIELD_LABELS, hist: str = "hist") -> DataFrame:
    """One row per tree and event from the histories and their repaired arrays.

    ``repaired`` is a ``struct(s, d)`` column over ``df``'s history column.  Adds the carried
    genus, species and area, the six flags of the final statuses, the filled date and the
    days since the previous event, and beside the repaired values what was measured and
    recorded.  The arrays are computed once per tree; after
    ``posexplode`` every field is a plain array lookup at the event's position.
    """
    h = F.col(hist)
    arrays = df.select(*keys, h.alias("_hist"), repaired.alias("_r"))
    arrays = arrays.select(
        *keys, "_hist", F.col("_r.s").alias("_s"), F.col("_r.d").alias("_d"),
        *[carry_forward(field(F.col("_hist"), name), passes).alias(f"_{name}") for name in CARRIED],
        filled_dates(F.col("_hist")).alias("_dates"))
    rows = arrays.select(*keys, "_s", "_d", "_dates", *[f"_{name}" for name in CARRIED],
                         F.posexplode("_hist").alias("_i", "_e"))
    i, st, dates = F.col("_i"), F.col("_s"), F.col("_dates")
    return rows.select(
        *keys, F.col("_e.eventID").alias("eventID"),
        F.get(dates, i).alias("date"),
        F.get(st, i).alias("plantStatus"),
        F.get("_d", i).alias("stemDiameter"),
        *[F.get(f"_{name}", i).alias(name) for name in CARRIED],
        turnover(st, i, labels).alias("turnover_flag"),
        growth(st, i, labels).alias("growth_status"),
        ingrowth(st, i, labels).alias("ingrowth_status"),
        removal(st, i, labels).alias("removal_flag"),
        (F.get(st, i) == STANDING_DEAD).alias("standing_dead_flag"),
        zombie(st, i, labels).alias("zombie_flag"),
        F.col("_e.measured").alias("measured_diameter"), F.col("_e.plantStatus").alias("recorded_status"),
        interval_days(F.get(dates, i - 1), F.get(dates, i)).alias("duration"))
