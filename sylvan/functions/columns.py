"""Column expressions shared by the pipelines.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
Missing-value rules follow the field protocols: set membership is never NULL, a
division by zero or by NULL is NULL, and NaN is treated as a missing value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status labels that mean a tree is dead (exact, case-sensitive text).
DEAD_STATUSES = ("Standing dead", "Downed", "Dead, broken bole", "No longer qualifies", "Dead")
# A status is live when it contains this text (case-sensitive): 'Live', 'Live, disease damaged', ...
LIVE_MARKER = "Live"
STANDING_DEAD = "Standing dead"
REMOVED = "Removed"
# Carbon is half of dry biomass.
CARBON_FRACTION = 0.5

MICROS_PER_DAY = 86400e6


def epoch() -> Column:
    """1970-01-01 00:00:00 as TIMESTAMP_NTZ."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class StatusLabels:
    """Which statuses count as live or dead: those that contain ``live``, and those equal to one of ``dead``."""

    live: str = LIVE_MARKER
    dead: tuple[str, ...] = DEAD_STATUSES
    null_is_live: bool = False


FIELD_LABELS = StatusLabels()


def is_live(status: Column | str, labels: StatusLabels = FIELD_LABELS) -> Column:
    """True when the status contains the live text; a NULL status is live only if ``labels`` say so."""
    return F.coalesce(col(status).contains(labels.live), F.lit(labels.null_is_live))


def is_dead(status: Column | str, labels: StatusLabels = FIELD_LABELS) -> Column:
    """True when the status is exactly one of the dead labels; never NULL."""
    return F.coalesce(col(status).isin(*labels.dead), F.lit(False))


def taxon_word(name: Column | str, position: int) -> Column:
    """Word ``position`` (1-based) of a scientific name split on single spaces.

    A missing word is '' rather than NULL; a NULL name gives NULL.  No trimming or
    case change, so a leading space gives an empty genus.
    """
    return F.split_part(col(name), F.lit(" "), F.lit(position))


def plot_code(trap_id: Column | str) -> Column:
    """Second '_'-separated token of a trap identifier, as text ('037'); NULL without a '_'."""
    return F.when(col(trap_id).contains("_"), F.split_part(col(trap_id), F.lit("_"), F.lit(2)))


def as_timestamp(c: Column | str) -> Column:
    """DATE or TIMESTAMP_NTZ as TIMESTAMP_NTZ, independent of the session time zone."""
    return col(c).cast("timestamp_ntz")


def interval_days(start: Column | str, end: Column | str) -> Column:
    """Signed, fractional days from ``start`` to ``end``; NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", as_timestamp(start), as_timestamp(end)) / F.lit(MICROS_PER_DAY)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a DATE or TIMESTAMP_NTZ."""
    return F.timestamp_diff("MICROSECOND", epoch(), as_timestamp(ts))


def micros_to_timestamp(micros: Column) -> Column:
    """Inverse of ``epoch_micros``; fractional microseconds are dropped."""
    return F.timestamp_add("MICROSECOND", F.floor(micros).cast("long"), epoch())


def add_days(ts: Column | str, days: Column | str | int) -> Column:
    """``ts`` plus a whole number of days, keeping the time of day."""
    return F.timestamp_add("DAY", col(days) if not isinstance(days, int) else F.lit(days), as_timestamp(ts))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; infinities stay."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def safe_div(a: Column | str, b: Column | str) -> Column:
    """``a / b`` as a double; NULL when either side is NULL or NaN, or ``b`` is 0."""
    return nan_to_null(F.try_divide(col(a).cast("double"), col(b).cast("double")))


def carbon_per_area(mass: Column | str, area: Column | str, scale: float = 1.0) -> Column:
    """Carbon per area: half the dry mass over the area, times a unit ``scale``."""
    return F.lit(CARBON_FRACTION * scale) * safe_div(mass, area)


def event_year(event_id: Column | str) -> Column:
    """Calendar year of a survey event named ``vst_YYYY``; NULL when it ends in no year."""
    return F.try_to_number(F.regexp_extract(col(event_id), r"(\d{4})$", 1), F.lit("9999")).cast("int")
