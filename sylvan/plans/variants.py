"""The tree job under several variants at once: other releases of the data, or other assumptions.

Most trees look the same in all variants.  A tree's history is therefore repaired once for
all variants that share it, found by a digest of the history and of how its statuses are
read, and only the sums per plot are formed for each variant.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import CARBON_FRACTION, DEAD_STATUSES, FIELD_LABELS, STANDING_DEAD, StatusLabels, is_dead, is_live
from ..operators import panel as rules
from ..operators.aggregates import asc_nulls_last, desc_nulls_last, first_by
from ..operators.intervals import dealt
from . import trees

FLUXES = ("live", "standing_dead", "growth", "ingrowth", "turnover")
NEGLIGIBLE = 1e-9


@dataclass(frozen=True)
class Variant:
    """A run of the tree job: which census rows it sees (an SQL condition), how it reads statuses, and its carbon fraction."""

    name: str
    rows: str = "true"
    labels: StatusLabels = FIELD_LABELS
    carbon_fraction: float = CARBON_FRACTION


#: Sets that show how far the results rest on the carbon fraction and on one doubtful status.
ASSUMPTIONS = (
    Variant("reference"),
    Variant("fraction_47", carbon_fraction=0.47),
    Variant("narrow_dead", labels=StatusLabels(dead=tuple(s for s in DEAD_STATUSES if s != "No longer qualifies"))),
)


def histories(census: DataFrame, variants: Sequence[Variant], min_height: float = trees.MIN_HEIGHT,
              measurements: DataFrame | None = None) -> DataFrame:
    """Each distinct dense history of a tree, with the positions of the ``variants`` that share it.

    The census is read once: a row goes into the choice of stems of every variant that sees it.
    Dates are left out, as no stock or change between surveys depends on them.  The rows are
    dealt by plot once, in parts sized by the number of ``measurements`` (by default of the census).
    """
    seen = [F.when(F.expr(v.rows) & ((F.col("measurementHeight") >= min_height) | is_dead("plantStatus", v.labels)), k) for k, v in enumerate(variants)]
    found = (census.where(F.col("individualID").isNotNull() & F.col("eventID").isNotNull())
             .withColumn("variants", F.array_compact(F.array(*seen))).where(F.size("variants") > 0))
    rows = dealt(found, trees.PLOT, measurements or census, len(variants)).withColumn("variant", F.explode("variants"))
    order = [*desc_nulls_last("measurementHeight"), *asc_nulls_last("stemDiameter"), F.col("row_id"), F.col("tag_row_id")]
    stems = first_by(rows, [*trees.TREE_EVENT, "variant"], order, ["plantStatus", "stemDiameter", "GENUS", "SPECIES", "totalSampledAreaTrees"])
    undated = stems.withColumns({"date": F.lit(None).cast("date"), "measurementHeight": F.lit(None).cast("double")})
    by = ["variant"]
    events = trees.plot_events(found.withColumn("variant", F.explode("variants")), by=by)
    dense = trees.densify(trees.smooth_observed(trees.tree_histories(undated, by)), events, by)
    # variants that read all statuses of a tree alike, and those that a repair writes, repair it alike
    statuses = F.concat(rules.field(F.col("hist"), "plantStatus"), F.array(*map(F.lit, (rules.LIVE_LABEL, rules.DEAD_LABEL, STANDING_DEAD))))
    reading = reduce(lambda other, kv: F.when(F.col("variant") == kv[0], F.transform(
        statuses, lambda s: F.struct(is_live(s, kv[1].labels).alias("live"), is_dead(s, kv[1].labels).alias("dead")))).otherwise(other),
        enumerate(variants), F.lit(None))
    return (dense.groupBy(*trees.TREE, F.xxhash64("hist", reading).alias("digest"))
            .agg(F.first("hist").alias("hist"), F.collect_set("variant").alias("variants")))


def distinct_runs(variants: Sequence[Variant]) -> dict[tuple[str, StatusLabels], list[Variant]]:
    """The variants by what their trees depend on; those of one run differ only in the carbon fraction."""
    runs: dict[tuple[str, StatusLabels], list[Variant]] = {}
    for v in variants:
        runs.setdefault((v.rows, v.labels), []).append(v)
    return runs


def variant_fluxes(census: DataFrame, allometry: DataFrame, variants: Sequence[Variant],
                   measurements: DataFrame | None = None) -> DataFrame:
    """Stocks and changes per variant, plot and event, as the tree report has them for a single run."""
    members = list(distinct_runs(variants).values())
    variants = [run[0] for run in members]
    shared = histories(census, variants, measurements=measurements)
    keys = [*trees.TREE, "digest", "variants"]
    status, diameter = rules.field(F.col("hist"), "plantStatus"), rules.field(F.col("hist"), "stemDiameter")
    parts = []
    for labels in dict.fromkeys(v.labels for v in variants):
        # a history is repaired under the labels of the first variant that has it
        own = [k for k, v in enumerate(variants) if v.labels == labels]
        repaired = trees.converged(rules.repair_until_stable(status, diameter, labels))
        panel = rules.explode_repaired(shared.where(F.array_min("variants").isin(own)), keys, repaired, None, labels)
        panel = trees.with_previous(trees.with_biomass(panel, allometry), ["digest"])
        terms = trees.flux_terms(labels)
        counted = {name: trees.not_zombie() & F.coalesce(terms[name][0], F.lit(False)) for name in FLUXES}
        parts.append(panel.select(*trees.PLOT_EVENT, "variants", *[counted[name].alias(f"has_{name}") for name in FLUXES],
                                  *[F.when(counted[name], terms[name][1]).alias(name) for name in FLUXES]))
    rows = reduce(DataFrame.unionAll, parts).withColumn("variant", F.explode("variants"))
    sums = rows.groupBy("variant", *trees.PLOT_EVENT).agg(*[
        F.when(F.max(f"has_{name}"), F.coalesce(F.sum(name), F.lit(0.0))).alias(name) for name in FLUXES])
    named = F.array(*[F.array(*[F.struct(F.lit(v.name).alias("name"), F.lit(float(v.carbon_fraction)).alias("fraction")) for v in run])
                      for run in members])
    return (sums.withColumn("member", F.explode(F.get(named, F.col("variant"))))
            .select(F.col("member.name").alias("variant"), *trees.PLOT_EVENT, *[(F.col("member.fraction") * F.col(name)).alias(name) for name in FLUXES]))


def release_changes(measurements: DataFrame, census: DataFrame, allometry: DataFrame, cutoff: datetime) -> DataFrame:
    """How stocks differ between an earlier release, the rows published before ``cutoff``, and all rows.

    Later records can change what was repaired at earlier surveys, so stocks can shift where
    ``n_new_rows`` is 0.  A row without a ``publicationDate`` is only in the later release.
    """
    time = f"TIMESTAMP_NTZ'{cutoff.isoformat(' ')}'"
    fluxes = variant_fluxes(census, allometry, [Variant("before", f"publicationDate < {time}"), Variant("after")], measurements)
    before, after = F.col("variant") == "before", F.col("variant") == "after"
    both = fluxes.groupBy(*trees.PLOT_EVENT).agg(F.max(after).alias("known"), *[
        F.max(F.when(run, F.col(name))).alias(f"{name}_{when}") for name in ("live", "standing_dead")
        for when, run in (("before", before), ("after", after))]).where("known")
    new = (measurements.where(f"publicationDate >= {time}").groupBy(*trees.PLOT_EVENT).agg(F.count_distinct("row_id").alias("n_new_rows")))
    columns = []
    for name in ("live", "standing_dead"):
        change = F.col(f"{name}_after") - F.col(f"{name}_before")
        columns += [F.col(f"{name}_before"), F.col(f"{name}_after"), F.when(F.abs(change) < NEGLIGIBLE, 0.0).otherwise(change).alias(f"{name}_change")]
    return both.join(new, trees.PLOT_EVENT, "left").select(*trees.PLOT_EVENT, *columns, F.coalesce("n_new_rows", F.lit(0)).alias("n_new_rows"))
