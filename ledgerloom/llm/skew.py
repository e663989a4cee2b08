"""Joins that stay even when a few keys hold many of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot from this part of all rows on, so there are never more hot keys than this.
HOT_PART = 1000


def join_hot(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """Left join of ``rows`` with ``values``, which has one row for each key.

    At most 1000 keys can hold a thousandth of the rows each. Their values are broadcast, so
    that their rows stay where they are; the rest is shuffled by key. ``rows`` is read several
    times and should be stored.
    """
    total = rows.count()
    hot = rows.groupBy(key).count().where(F.col("count") * HOT_PART >= total).select(key)
    hot_values = values.join(F.broadcast(hot), key).withColumn("_hot", F.lit(True))
    marked = rows.join(F.broadcast(hot_values), key, "left")
    rest = marked.where("_hot is null").select(rows.columns).join(values, key, "left")
    return marked.where("_hot").drop("_hot").unionByName(rest)
