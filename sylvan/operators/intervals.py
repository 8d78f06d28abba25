"""Daily time axes and the expansion of intervals into the days they cover.

A point-in-interval join of days against intervals plans as a nested loop in Spark.
Instead each interval is turned into its range of day numbers on the axis and exploded,
which is linear in the output and needs no join at all.  Where days are only aggregated,
intervals are cut into stretches of equal days first, and single days appear at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import add_days, interval_days

#: Rows dealt to one task that keeps them in memory.
ROWS_IN_PART = 100_000
#: Rows dealt to one task that only sorts them for a join.
ROWS_IN_SORT = 1_000_000


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread a small table evenly over many tasks before an explode multiplies its rows.

    Adaptive execution sizes a stage by its input, so a few thousand intervals or traps
    would otherwise be exploded into millions of day rows by one or two tasks.  An
    explicit partition count (the session's shuffle partitions by default) is kept as is.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n)


def dealt(df: DataFrame, keys: Sequence[str], like: DataFrame | None = None, times: int = 1) -> DataFrame:
    """Deal ``df`` by ``keys`` into parts of about ``ROWS_IN_PART`` rows, for steps that hold all rows of their part.

    Adaptive execution sizes a part by its compressed bytes.  Sorted rows and arrays take many
    times that in memory, and larger inputs would be written to disk and read again.  The
    number of rows is that of ``like`` (a stored table is counted without reading it), by
    default of ``df`` itself, ``times`` the rows that each becomes.  There are never fewer
    parts than the session's shuffle partitions, or a join would deal the rows again.
    """
    return df.repartition(parts_needed(like or df, ROWS_IN_PART, times), *keys)


def parts_needed(df: DataFrame, rows: int, times: int = 1) -> int:
    """Parts of about ``rows`` rows for ``times`` the rows of ``df``, at least the session's shuffle partitions."""
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-df.count() * times // rows))


def dealt_for_join(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df``, dealt by ``keys`` if the session's shuffle partitions are too few to sort its rows in memory."""
    parts = parts_needed(df, ROWS_IN_SORT)
    return df.repartition(parts, *keys) if parts > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df


def spine_bounds(df: DataFrame, keys: Sequence[str], start: str) -> DataFrame:
    """Per key: origin ``t0`` (earliest non-NULL ``start``) and last day number ``K``.

    The axis runs daily from ``t0`` at its time of day while ``t0 + k days`` does not pass
    the latest ``start``, so ``K = floor(days(t0, latest))``.
    """
    return (df.where(F.col(start).isNotNull()).groupBy(*keys)
            .agg(F.min(start).alias("t0"), F.max(start).alias("_t_last"))
            .select(*keys, "t0", F.floor(interval_days("t0", "_t_last")).cast("int").alias("last_k")))


def date_spine(bounds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key and day number ``k = 0..K`` with ``day = t0 + k days``."""
    return (spread(bounds).select(*keys, "t0", F.explode(F.sequence(F.lit(0), F.col("last_k"))).alias("k"))
            .select(*keys, F.col("k").cast("int").alias("k"), add_days("t0", "k").alias("day")))


def covered_day_range(t0: Column, last_k: Column, start: Column, end: Column) -> tuple[Column, Column]:
    """First and last day number covered by ``(start, end]`` on an axis from ``t0`` to day ``K``.

    Day ``k`` is covered when ``start < t0 + k days <= end``: from ``floor(days(t0, start)) + 1``
    to ``min(floor(days(t0, end)), K)``.  NULL bounds cover nothing.
    """
    lo = (F.floor(interval_days(t0, start)) + 1).cast("int")
    # ``least`` skips NULL arguments, so a NULL end must be kept NULL explicitly.
    hi = F.when(end.isNotNull(), F.least(F.floor(interval_days(t0, end)).cast("int"), last_k))
    return lo, hi


def with_day_range(intervals: DataFrame, bounds: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Intervals with their axis (``t0``, ``last_k``) and the first and last day number they cover, ``_lo`` and ``_hi``."""
    lo, hi = covered_day_range(F.col("t0"), F.col("last_k"), F.col(start), F.col(end))
    axes = F.broadcast(bounds.select(*keys, "t0", "last_k"))  # a row per axis
    return intervals.join(axes, on=list(keys), how="inner").withColumn("_lo", lo).withColumn("_hi", hi)


def expand_intervals(intervals: DataFrame, bounds: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Each interval row once per axis day it covers, with ``k`` and ``day`` added.

    ``bounds`` has one row per axis key (see ``spine_bounds``).
    """
    ranged = with_day_range(intervals, bounds, keys, start, end).where(F.col("_lo") <= F.col("_hi"))
    return (spread(ranged).withColumn("k", F.explode(F.sequence("_lo", "_hi"))).withColumn("day", add_days("t0", "k"))
            .drop("_lo", "_hi", "t0", "last_k"))


def cut_intervals(intervals: DataFrame, bounds: DataFrame, keys: Sequence[str], start: str, end: str, within: Sequence[str],
                  all_days: Sequence[str] | None = None, like: DataFrame | None = None) -> DataFrame:
    """Each interval row once per stretch of days it covers: ``n_days`` days from day number ``k``, which is ``day``.

    Within a group ``within`` (which holds the axis ``keys``), stretches end wherever an
    interval of the group starts or ends.  So its intervals can be aggregated by stretch
    instead of by day, and a group's rows stay in one partition for that.  Groups follow each
    other in order, so few axes meet in a partition.  A partition gets about ``ROWS_IN_PART``
    rows by the number of those in ``like`` (by default the intervals), so that more intervals
    make more partitions, not larger ones.

    With ``all_days``, the first row of each such key in the group also stands for the whole
    axis, with ``covered`` false.
    """
    ranged = with_day_range(intervals, bounds, keys, start, end)
    covers = F.col("_lo") <= F.col("_hi")
    if all_days is None:
        ranged = ranged.where(covers)
    group = Window.partitionBy(*within)
    ranged = ranged.repartitionByRange(parts_needed(like or intervals, ROWS_IN_PART), *within)
    if all_days is not None:
        # before the cuts are added, so that rows are sorted without them
        first = F.row_number().over(Window.partitionBy(*dict.fromkeys([*within, *all_days])).orderBy("_lo")) == 1
        ranged = ranged.withColumn("_first", first)
    # in one step, as rows that wait for the end of their group must not hold cuts
    ranged = ranged.select("*", F.collect_set(F.when(covers, F.col("_lo"))).over(group).alias("_starts"),
                           F.collect_set(F.when(covers, F.col("_hi") + 1)).over(group).alias("_ends"))

    def stretches(first: Column, end: Column) -> Column:
        """Stretches from day number ``first`` to before ``end``; only the cuts between them are put in order."""
        cuts = [F.filter(name, lambda cut: (cut > first) & (cut < end)) for name in ("_starts", "_ends")]
        inner = F.sort_array(F.array_union(*cuts))
        return F.arrays_zip(F.concat(F.array(first), inner).alias("k"), F.concat(inner, F.array(end)).alias("end"))

    own = F.when(covers, F.transform(stretches(F.col("_lo"), F.col("_hi") + 1), lambda s: _stretch(s, True)))
    if all_days is not None:
        axis = F.when(F.col("_first"), F.transform(stretches(F.lit(0), F.col("last_k") + 1), lambda s: _stretch(s, False)))
        own = F.concat(F.coalesce(own, F.array()), F.coalesce(axis, F.array()))
    return (ranged.select(*intervals.columns, "t0", F.inline(own)).withColumn("day", add_days("t0", "k")).drop("t0"))


def _stretch(s: Column, covered: bool) -> Column:
    return F.struct(s["k"].alias("k"), (s["end"] - s["k"]).alias("n_days"), F.lit(covered).alias("covered"))


def each_day(stretches: DataFrame) -> DataFrame:
    """The rows of ``cut_intervals``, or aggregates of them by stretch, once for each day."""
    return (stretches.withColumn("_step", F.explode(F.sequence(F.lit(0), F.col("n_days") - 1)))
            .withColumn("k", F.col("k") + F.col("_step")).withColumn("day", add_days("day", "_step")).drop("_step", "n_days"))
