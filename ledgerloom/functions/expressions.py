"""Scalar expressions of the warehouse jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen
and compare bare columns with typed literals, which lets Parquet and JDBC
scans receive them as pushed filters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1)


def _as_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime(value.year, value.month, value.day)


def ntz_lit(value: dt.datetime | dt.date | str) -> Column:
    """A TIMESTAMP_NTZ literal; the session time zone cannot move it."""
    return F.expr(f"TIMESTAMP_NTZ '{_as_datetime(value).isoformat(sep=' ')}'")


def date_lit(value: dt.datetime | dt.date | str) -> Column:
    return F.expr(f"DATE '{_as_datetime(value).date().isoformat()}'")


def changed_since(bookmark: dt.datetime | str, cols: Sequence[str] = ("created_at", "updated_at")) -> Column:
    """At or after the bookmark on any audit column (inclusive), as a filter.

    Three-valued: NULL when no stamp qualifies and one is NULL, so a filter
    drops rows whose stamps are all NULL. Kept as a bare OR of comparisons
    with a literal, so the scan receives it as a pushed filter.
    """
    b = ntz_lit(bookmark)
    cond = None
    for c in cols:
        term = F.col(c) >= b
        cond = term if cond is None else (cond | term)
    return cond


def unchanged_since(bookmark: dt.datetime | str, cols: Sequence[str] = ("created_at", "updated_at")) -> Column:
    """Rows that ``changed_since`` does not keep (NULL stamps count as unchanged)."""
    return ~F.coalesce(changed_since(bookmark, cols), F.lit(False))


def arrived_at() -> Column:
    """When a row reached its source: the later of its stamps, NULL if it has none."""
    return F.greatest("created_at", "updated_at")


def window_start_days(as_of: dt.datetime | str, days: int) -> dt.datetime:
    """Midnight of ``as_of``'s date minus ``days`` days."""
    d = _as_datetime(as_of).date() - dt.timedelta(days=days)
    return dt.datetime(d.year, d.month, d.day)


def window_start_years(as_of: dt.datetime | str, years: int) -> dt.datetime:
    """Midnight of ``as_of``'s date minus calendar years (29 Feb becomes 28 Feb)."""
    d = _as_datetime(as_of).date()
    y = d.year - years
    day = d.day
    if d.month == 2 and day == 29:
        import calendar

        if not calendar.isleap(y):
            day = 28
    return dt.datetime(y, d.month, day)


def month_start(col: str | Column) -> Column:
    """First day of the month of a date or timestamp column, as a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c.cast("date"), "month")


def null_safe_differs(cols: Iterable[str], prev_suffix: str = "_prev") -> Column:
    """True when any column differs from its previous value, NULL equal to NULL."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(c).eqNullSafe(F.col(c + prev_suffix))
    return cond
