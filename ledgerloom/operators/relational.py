"""Relational building blocks of the warehouse loads.

Each operator is a pure function from DataFrames to a DataFrame, so Catalyst
sees one plan per job and can push filters and prune columns into the scans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest row count a side may have to be sent whole to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is proven small.

    Above the bound the join is left to the planner (sort-merge with adaptive
    skew handling), so nothing unbounded is ever copied to every executor.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], tiebreak_all: bool = True
) -> DataFrame:
    """Keep one row per key: greatest ``order`` columns first, NULL lowest.

    Remaining columns break any further tie, so the choice is repeatable.
    The ``row_number() == 1`` shape lets Spark apply a partial group limit
    before the shuffle, so a hot key is cut to one row per map task.
    """
    extra = [c for c in df.columns if c not in keys and c not in order] if tiebreak_all else []
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in [*order, *extra]])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def trailing_window(df: DataFrame, col: str, as_of, days: int | None = None, years: int | None = None) -> DataFrame:
    """Rows at or after midnight of ``as_of`` minus ``days`` days or ``years``
    calendar years; inclusive, with no upper bound."""
    from ledgerloom.functions.expressions import date_lit, ntz_lit, window_start_days, window_start_years

    start = window_start_days(as_of, days) if days is not None else window_start_years(as_of, years or 0)
    bound = date_lit(start) if dict(df.dtypes)[col] == "date" else ntz_lit(start)
    return df.filter(F.col(col) >= bound)


def not_in(src: DataFrame, target: DataFrame, key: str | Sequence[str], null_aware: bool = False) -> DataFrame:
    """Rows of ``src`` whose key is absent from ``target``.

    The default is an anti-join that rejects NULL keys. ``null_aware`` gives
    SQL ``NOT IN`` semantics: one NULL in the target blocks every row.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if not null_aware:
        return src.filter(_all_not_null(keys)).join(target.select(*keys), keys, "left_anti")
    k = keys[0]
    tgt = target.select(F.col(k).alias("_nk"))
    has_null = tgt.filter(F.col("_nk").isNull()).limit(1).count() > 0
    if has_null:
        return src.limit(0)
    return src.join(tgt, src[k] == tgt["_nk"], "left_anti")


def _all_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def delete_using(target: DataFrame, src: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Target rows that no source key matches (``DELETE ... USING``)."""
    keys = [key] if isinstance(key, str) else list(key)
    return target.join(src.select(*keys).distinct(), keys, "left_anti")


def upsert(target: DataFrame, changes: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keyed merge: changed keys take the change row, others keep theirs."""
    return delete_using(target, changes, key).unionByName(changes.select(*target.columns))


def update_from(
    target: DataFrame, changes: DataFrame, key: str, assign: Sequence[str]
) -> DataFrame:
    """Overwrite ``assign`` columns of target rows matching a change key.

    A match flag decides, so an update to NULL is kept. Inserts nothing.
    ``changes`` must hold at most one row per key.
    """
    ch = changes.select(F.col(key), *[F.col(c).alias(f"_new_{c}") for c in assign]).withColumn(
        "_matched", F.lit(True)
    )
    joined = target.join(ch, key, "left")
    out = [
        F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
        if c in assign
        else F.col(c)
        for c in target.columns
    ]
    return joined.select(*out, F.coalesce(F.col("_matched"), F.lit(False)).alias("_updated"))


def sum_by_key(df: DataFrame, keys: Sequence[str], measure: str, alias: str) -> DataFrame:
    """Exact sum per key; NULLs are skipped and an all-NULL group gives NULL."""
    return df.groupBy(*keys).agg(F.sum(measure).alias(alias))


def project_fact(df: DataFrame) -> DataFrame:
    """Raw posting rows in the fact's shape: posting time truncated to a date."""
    return df.select(
        "transaction_id",
        "analytic_account_number",
        F.col("transaction_date").cast("date").alias("transaction_date"),
        "transaction_type",
        "amount",
        F.lit(1).cast("int").alias("transaction_count"),
        "created_at",
        "updated_at",
    )


def limit_rows(df: DataFrame, n: int, order: Sequence[Column] | None = None) -> DataFrame:
    """A sample of ``n`` rows; with an order it is repeatable (top-k)."""
    return (df.orderBy(*order) if order else df).limit(n)
