"""Type-2 history: versions with half-open validity intervals [valid_from, valid_to).

A history is always rebuilt per touched key from all of that key's rows, so
a late row can split an interval or revive a collapsed change, and arrival
order never matters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import null_safe_differs, ntz_lit
from ledgerloom.operators.relational import latest_per_key


def timed_rows(
    rows: DataFrame, key: str, tracked: Sequence[str], time_cols: Sequence[str],
    prefer: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key and instant: the first non-NULL of ``time_cols`` is the
    instant; among rows sharing it the greatest ``prefer`` values win
    (default: the tracked columns in order)."""
    t = F.coalesce(*[F.col(c) for c in time_cols])
    timed = rows.filter(F.col(key).isNotNull()).withColumn("_t", t).filter(F.col("_t").isNotNull())
    return latest_per_key(timed.select(key, "_t", *tracked), [key, "_t"], list(prefer or tracked))


def _chunked(df: DataFrame, key: str, order: str, partitions: int | None = None) -> DataFrame:
    """Tag rows with a chunk: a range partition of (key, order).

    A hot key spreads over many chunks, so no later window sorts more than
    one chunk. The tagged frame is checkpointed, fixing the chunks.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(max(1, n), F.col(key), F.col(order))
    return ranged.withColumn("_chunk", F.spark_partition_id()).checkpoint(eager=True)


def _with_previous(df: DataFrame, key: str, order: str, cols: Sequence[str]) -> DataFrame:
    """Each row with the previous row's ``cols`` (by ``order`` within ``key``)
    and whether it is the key's first row.

    Inside a chunk this is a plain ``lag``; a chunk's first row takes the
    last row of the key's nearest earlier chunk, found over one summary row
    per (key, chunk).
    """
    w = Window.partitionBy(key, "_chunk").orderBy(order)
    inner = df.select("*", F.row_number().over(w).alias("_pos"),
                      *[F.lag(c).over(w).alias(f"_lag_{c}") for c in cols])
    last = df.groupBy(key, "_chunk").agg(F.max(F.struct(order, *cols)).alias("_last"))
    bridge = last.select(key, "_chunk", F.lag("_last").over(Window.partitionBy(key).orderBy("_chunk")).alias("_bridge"))
    j = inner.join(bridge, [key, "_chunk"], "left")
    first_in_chunk = F.col("_pos") == 1
    out = j.select(
        *df.columns,
        *[F.when(first_in_chunk, F.col(f"_bridge.{c}")).otherwise(F.col(f"_lag_{c}")).alias(c + "_prev")
          for c in cols],
        (first_in_chunk & F.col("_bridge").isNull()).alias("_first"),
    )
    return out


def _next_order(df: DataFrame, key: str, order: str) -> DataFrame:
    """Each row with the next row's ``order`` value within its key (NULL for the last)."""
    w = Window.partitionBy(key, "_chunk").orderBy(order)
    inner = df.select("*", F.lead(order).over(w).alias("_lead"))
    first = df.groupBy(key, "_chunk").agg(F.min(order).alias("_chunk_first"))
    bridge = first.select(key, "_chunk", F.lead("_chunk_first").over(
        Window.partitionBy(key).orderBy("_chunk")).alias("_bridge"))
    j = inner.join(bridge, [key, "_chunk"], "left")
    return j.select(*df.columns, F.coalesce(F.col("_lead"), F.col("_bridge")).alias("_next"))


def versions(timed: DataFrame, key: str, tracked: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Collapse consecutive equal rows into versions and chain their intervals.

    Skew-safe: ordering work is done per
    (key, chunk) of a range partitioning on (key, time), with chunk
    boundaries bridged through per-chunk summaries, so even a key holding a
    large share of all rows is split across tasks.
    """
    prev = _with_previous(_chunked(timed, key, "_t", partitions), key, "_t", tracked)
    opened = prev.filter(F.col("_first") | null_safe_differs(tracked)).select(
        key, "_t", "_chunk", *tracked).checkpoint(eager=True)
    nxt = _next_order(opened, key, "_t")
    return nxt.select(
        key, *tracked, F.col("_t").alias("valid_from"), F.col("_next").alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
    )


def build_history(
    rows: DataFrame, key: str, tracked: Sequence[str], time_cols: Sequence[str],
    prefer: Sequence[str] | None = None,
) -> DataFrame:
    return versions(timed_rows(rows, key, tracked, time_cols, prefer), key, tracked)


def valid_at(history: DataFrame, at) -> DataFrame:
    """Versions in force at instant ``at`` (a version starting at ``at`` counts)."""
    a = ntz_lit(at)
    return history.filter((F.col("valid_from") <= a) & (F.col("valid_to").isNull() | (a < F.col("valid_to"))))


def attach_versions(
    probes: DataFrame, history: DataFrame, key: str, time_col: str, cols: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Each probe row with ``cols`` and ``valid_from`` of the version of its
    key valid at its own time (NULL before the key's first version).

    A history's intervals are chained (each ``valid_to`` is the next
    ``valid_from``), so the valid version is the latest one starting at or
    before the probe time. Probes and versions are merged into one stream
    ordered by (key, time), versions first on equal times, and the last
    version seen is carried forward: an as-of merge that never pairs a probe
    with more than one version. The stream
    is range-chunked like ``versions`` and the version carried into a chunk
    comes from one summary row per earlier (key, chunk), so a key with many
    probes or versions is split across tasks.
    """
    version = F.struct(F.col("valid_from"), *[F.col(c) for c in cols])
    probe = F.struct(*[F.col(c) for c in probes.columns])
    vs = history.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("_k"), F.col("valid_from").alias("_t"), F.lit(0).alias("_kind"), version.alias("_v"))
    ps = probes.select(
        F.col(key).alias("_k"), F.col(time_col).cast("timestamp_ntz").alias("_t"), F.lit(1).alias("_kind"),
        probe.alias("_p"))
    vs = vs.withColumn("_p", F.lit(None).cast(ps.schema["_p"].dataType))
    ps = ps.withColumn("_v", F.lit(None).cast(vs.schema["_v"].dataType))
    stream = vs.unionByName(ps)
    order = [F.col("_t").asc_nulls_first(), F.col("_kind")]
    chunked = _chunked(stream, "_k", "_t", partitions)
    w = Window.partitionBy("_k", "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    last = chunked.groupBy("_k", "_chunk").agg(F.max("_v").alias("_last"))
    earlier = Window.partitionBy("_k").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    bridge = last.select("_k", "_chunk", F.last("_last", ignorenulls=True).over(earlier).alias("_bridge"))
    walked = (chunked.select("*", F.last("_v", ignorenulls=True).over(w).alias("_cur"))
              .filter(F.col("_kind") == 1)
              .join(bridge, ["_k", "_chunk"], "left")
              .withColumn("_cur", F.coalesce("_cur", "_bridge")))
    return walked.select(*[F.col(f"_p.{c}").alias(c) for c in probes.columns],
                         *[F.col(f"_cur.{c}").alias(c) for c in [*cols, "valid_from"]])
