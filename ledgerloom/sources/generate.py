"""Generated batch rows for the file pipeline: ids 1..n with digest values.

The value of row ``id`` is the lower-case MD5 hex digest of a prefix plus an
integer in [0, distinct) derived from the id and a seed, so a run is
repeatable (the seed replaces an unseeded random draw).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def generate_rows(spark: SparkSession, n: int = 100, distinct: int = 1000, prefix: str = "", seed: int = 0) -> DataFrame:
    ids = spark.range(1, n + 1).select(F.col("id").cast("int").alias("id"))
    draw = F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(distinct))
    return ids.select("id", F.md5(F.concat(F.lit(prefix), draw.cast("string"))).alias("value"))
