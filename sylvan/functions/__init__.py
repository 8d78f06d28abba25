"""Column expressions: status classes, taxon words, plot codes, fractional days, safe division."""

from .columns import (
    CARBON_FRACTION,
    DEAD_STATUSES,
    LIVE_MARKER,
    REMOVED,
    STANDING_DEAD,
    add_days,
    as_timestamp,
    carbon_per_area,
    epoch_micros,
    event_year,
    interval_days,
    is_dead,
    is_live,
    micros_to_timestamp,
    nan_to_null,
    plot_code,
    safe_div,
    taxon_word,
)

__all__ = [
    "CARBON_FRACTION", "DEAD_STATUSES", "LIVE_MARKER", "REMOVED", "STANDING_DEAD", "add_days", "as_timestamp",
    "carbon_per_area", "epoch_micros", "event_year", "interval_days", "is_dead", "is_live",
    "micros_to_timestamp", "nan_to_null", "plot_code", "safe_div", "taxon_word",
]
