"""Aggregates with explicit missing-value rules, first row per key, and exact medians.

Every operator here is an aggregate with a partial (map-side) phase, so a key that
holds a large share of the rows is combined inside each task before the shuffle and
never funnels raw rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import MICROS_PER_DAY, col, epoch_micros, micros_to_timestamp


def skip_sum(x: Column | str) -> Column:
    """Sum ignoring NULL terms; 0 when every term is NULL or there are none."""
    return F.coalesce(F.sum(col(x)), F.lit(0.0))


def strict_sum(x: Column | str) -> Column:
    """Sum that is NULL if any term is NULL; 0 over no rows."""
    return F.when(F.count(col(x)) == F.count(F.lit(1)), F.coalesce(F.sum(col(x)), F.lit(0.0)))


def strict_mean(x: Column | str) -> Column:
    """Mean that is NULL if any term is NULL (or there are none)."""
    return F.when(F.count(col(x)) == F.count(F.lit(1)), F.avg(col(x)))


def asc_nulls_last(c: Column | str) -> list[Column]:
    """Sort-key fields for ascending order with NULLs last (for ``first_by``)."""
    return [col(c).isNull(), col(c)]


def desc_nulls_last(c: Column | str) -> list[Column]:
    """Sort-key fields for descending numeric order with NULLs last (for ``first_by``)."""
    return [col(c).isNull(), -col(c)]


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column], payload: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the payload of the row that sorts first by ``order``.

    ``order`` lists ascending sort-key fields (see ``asc_nulls_last``); end it with a
    unique tie-breaker such as ``row_id`` so the choice does not depend on input order.
    Implemented as ``min(struct(order..., payload))``, an aggregate with a map-side phase.
    """
    sort_fields = [o.alias(f"_k{i}") for i, o in enumerate(order)]
    best = F.min(F.struct(*sort_fields, F.struct(*[F.col(p) for p in payload]).alias("_v"))).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best._v.*")


def median_timestamp(x: Column | str) -> Column:
    """Exact median of a DATE or TIMESTAMP_NTZ column as TIMESTAMP_NTZ, NULLs skipped.

    For an even count it is the midpoint of the two middle values (a date median can
    fall at 12:00).  Spark's exact percentile keeps one counter per distinct value in
    its partial buffers; dates and survey times repeat heavily within a group.
    """
    return micros_to_timestamp(F.percentile(epoch_micros(x).cast("double"), F.lit(0.5)))


def median_times(df: DataFrame, keys: Sequence[str], time: str, name: str) -> DataFrame:
    """The exact median of ``time`` per ``keys``, for groups of any size; as ``median_timestamp`` else.

    Times are counted per day first.  Only those of the day (or two days) that holds the
    middle are then put in order, so no task gets all times of a group.
    """
    times = (df.where(F.col(time).isNotNull()).groupBy(*keys, epoch_micros(time).alias("_at")).agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_day", F.floor(F.col("_at") / MICROS_PER_DAY)))
    days = times.groupBy(*keys, "_day").agg(F.sum("_n").alias("_in_day"))
    group, before = Window.partitionBy(*keys), Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    total, earlier = F.sum("_in_day").over(group), F.coalesce(F.sum("_in_day").over(before), F.lit(0))
    # positions of the two middle values in the whole group, the same one for an odd number
    middle = (days.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_day").alias("__day"), "_in_day", earlier.alias("_earlier"),
                          F.floor((total + 1) / 2).alias("_low"), (F.floor(total / 2) + 1).alias("_high"))
              .where((F.col("_earlier") < F.col("_high")) & (F.col("_earlier") + F.col("_in_day") >= F.col("_low"))))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], F.col("_day") == F.col("__day"))
    in_day = Window.partitionBy(*keys, "_day").orderBy("_at")
    last = F.col("_earlier") + F.sum("_n").over(in_day)
    ranked = times.join(middle, same).select(*keys, "_at", "_n", "_low", "_high", last.alias("_last"))

    def at(position: str) -> Column:
        return F.max(F.when((F.col("_last") >= F.col(position)) & (F.col("_last") - F.col("_n") < F.col(position)), F.col("_at")))

    return ranked.groupBy(*keys).agg(micros_to_timestamp((at("_low") + at("_high")) / 2).alias(name))
