"""Column expressions shared by the jobs; all are Spark built-ins."""

from ledgerloom.functions.expressions import (
    EPOCH,
    changed_since,
    unchanged_since,
    date_lit,
    month_start,
    null_safe_differs,
    ntz_lit,
    window_start_days,
    window_start_years,
)

__all__ = [
    "EPOCH", "changed_since", "unchanged_since", "date_lit", "month_start",
    "null_safe_differs", "ntz_lit", "window_start_days", "window_start_years",
]
