"""Streaming current-loans table.

A streaming aggregation keeps, per loan, the greatest (updated_at,
created_at, status, ...) version seen so far in the state store; a version
arriving late can therefore never replace a newer one. Each micro-batch's
updated loans are upserted into the current table, rewriting only the hash
buckets they fall in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans.transforms import OPEN_STATUS
from pyspark.sql import types as T

from ledgerloom.schemas import SOURCES, extended
from ledgerloom.storage import Warehouse
from ledgerloom.streaming.common import arrivals, run_available

CURRENT = "loans_current"
BUCKETS = 16
_ORDER = ["updated_at", "created_at", "status"]
_COLS = [f.name for f in SOURCES["loans"].fields]
CURRENT_STORED = extended(SOURCES["loans"], ("is_open", T.BooleanType()), ("_bucket", T.IntegerType()))


def latest_loan_versions(loans: DataFrame) -> DataFrame:
    """Per loan the greatest version by the loan ordering (NULL lowest), as a
    plain aggregation usable in a streaming query."""
    rest = [c for c in _COLS if c not in ("loan_id", *_ORDER)]
    best = F.max(F.struct(*[F.col(c) for c in (*_ORDER, *rest)])).alias("_v")
    agg = loans.filter(F.col("loan_id").isNotNull()).groupBy("loan_id").agg(best)
    return agg.select("loan_id", *[F.col(f"_v.{c}").alias(c) for c in _COLS if c != "loan_id"]).select(*_COLS)


def upsert_current(wh: Warehouse, updated: DataFrame, buckets: int = BUCKETS) -> int:
    rows = updated.withColumn("is_open", F.coalesce(F.col("status") == F.lit(OPEN_STATUS), F.lit(False)))
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64("loan_id"), F.lit(buckets)).cast("int")).checkpoint(eager=True)
    touched = [r[0] for r in rows.select("_bucket").distinct().collect()]
    if not touched:
        return 0
    if wh.exists(CURRENT):
        current = wh.spark.read.schema(CURRENT_STORED).parquet(wh.path(CURRENT)).filter(
            F.col("_bucket").isin(touched)).select(*rows.columns)
        merged = current.join(rows.select("loan_id"), "loan_id", "left_anti").unionByName(rows)
    else:
        merged = rows
    return wh.replace_partitions(merged, CURRENT, "_bucket", touched)


def stream_current_loans(spark: SparkSession, arrivals_dir: str, wh: Warehouse, checkpoint: str,
                         files_per_batch: int | None = None, buckets: int = BUCKETS) -> None:
    stream = latest_loan_versions(arrivals(spark, arrivals_dir, SOURCES["loans"], files_per_batch))

    def batch(df: DataFrame, batch_id: int) -> None:
        upsert_current(wh, df, buckets)

    run_available(stream.writeStream.outputMode("update").foreachBatch(batch)
                  .option("checkpointLocation", checkpoint))


def read_current(wh: Warehouse) -> DataFrame:
    return wh.spark.read.schema(CURRENT_STORED).parquet(wh.path(CURRENT)).select(*_COLS, "is_open")
