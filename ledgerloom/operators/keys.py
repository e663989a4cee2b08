"""Surrogate keys: dense integers by natural-key order, never renumbered.

An unpartitioned ``row_number()`` would run in a single task. Instead the
members are range-partitioned on the natural key, numbered inside each
range, and shifted by the running row count of the ranges before it. The
result equals a global ``row_number`` in key order. Only one count per range
reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_keys(
    members: DataFrame,
    order: Sequence[str],
    key_name: str,
    offset: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Number distinct ``members`` 1..n (plus ``offset``) in ascending ``order``.

    ``members`` must already be unique on ``order``, so the numbering is
    repeatable. The numbered ranges are checkpointed, so that their bounds and
    numbers are fixed once computed.
    """
    spark = members.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = members.repartitionByRange(max(1, n), *[F.col(c).asc() for c in order])
    ranged = ranged.withColumn("_range", F.spark_partition_id())
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    ).checkpoint(eager=True)
    sizes = local.groupBy("_range").agg(F.count(F.lit(1)).alias("_size")).collect()
    starts, running = [], offset
    for r in sorted(sizes, key=lambda r: r["_range"]):
        starts.append((r["_range"], running))
        running += r["_size"]
    if not starts:
        return members.withColumn(key_name, F.lit(None).cast("int")).limit(0)
    offsets = spark.createDataFrame(starts, "_range int, _start long")
    keyed = local.join(F.broadcast(offsets), "_range").withColumn(
        key_name, (F.col("_start") + F.col("_local")).cast("int")
    )
    return keyed.drop("_range", "_local", "_start")


def continue_keys(
    new_members: DataFrame, existing: DataFrame, natural_key: str, key_name: str
) -> DataFrame:
    """Key members absent from ``existing``, continuing after its largest key."""
    fresh = new_members.join(existing.select(natural_key), natural_key, "left_anti")
    top = existing.agg(F.max(key_name)).first()[0] or 0
    return dense_keys(fresh, [natural_key], key_name, offset=int(top))
