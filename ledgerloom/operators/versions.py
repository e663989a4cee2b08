"""What was known when: versions of postings over the instants at which a warehouse was loaded.

A posting has two times. Its dates say when it happened; its stamps say when a version of it
arrived. Everything that a series of loads saw follows from one pass over the versions, each
labelled with the first load that saw it, instead of one run for each load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import arrived_at, date_lit, ntz_lit
from ledgerloom.operators.relational import latest_per_key

# The label of versions that no load saw: those that arrive later, or have no stamp at all.
NEVER = dt.date(9999, 12, 31)


def month_starts(first: dt.date, last: dt.date) -> list[dt.datetime]:
    """Midnight of the first of each month from ``first`` to ``last``, both included."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [dt.datetime(m // 12, m % 12 + 1, 1) for m in months]


def first_load(loads: Sequence[dt.datetime]) -> Column:
    """Date of the first load at or after a row's arrival, or ``NEVER``."""
    later = F.filter(F.array(*[ntz_lit(x) for x in loads]), lambda x: x >= arrived_at())
    return F.coalesce(F.get(later, F.lit(0)).cast("date"), date_lit(NEVER))


def known_versions(rows: DataFrame, key: str, order: Sequence[str], loads: Sequence[dt.datetime]) -> DataFrame:
    """The version of each key that counted as its latest, load by load.

    Adds ``known_from`` (date of the first load that saw the version as the latest) and
    ``known_until`` (date of the load that saw a later one, NULL for the latest of all rows).
    ``order`` is that of :func:`latest_per_key`; a version that arrives after a greater one
    never counts.
    """
    newest = latest_per_key(rows.withColumn("known_from", first_load(loads)), [key, "known_from"], order)
    by_load = Window.partitionBy(key).orderBy("known_from")
    # Structs compare field by field, NULL lowest, like the order of the latest row.
    version = F.struct(*order)
    greatest = F.max(version).over(by_load.rowsBetween(Window.unboundedPreceding, -1))
    counted = newest.withColumn("_before", greatest).filter(F.col("_before").isNull() | (version > F.col("_before"))).drop("_before")
    return counted.withColumn("known_until", F.lead("known_from").over(by_load))
