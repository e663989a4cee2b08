"""Streaming type-2 account history.

Each micro-batch appends its account versions to a version store, then
rebuilds the history of the accounts it touched from all their stored
versions, so late versions split intervals or revive collapsed changes.
The history is stored in hash buckets of the account number and only the
buckets holding touched accounts are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans.history import ACCOUNT_KEY, account_history
from pyspark.sql import types as T

from ledgerloom.schemas import SCD2_ACCOUNTS, SOURCES, extended
from ledgerloom.storage import Warehouse
from ledgerloom.streaming.common import arrivals, run_available

VERSIONS = "stg_account_versions"
HISTORY = "dim_analytic_accounts_history"
BUCKETS = 16
VERSIONS_STORED = extended(SOURCES["analytic_accounts"], ("_bucket", T.IntegerType()))
HISTORY_STORED = extended(SCD2_ACCOUNTS, ("_bucket", T.IntegerType()))


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(ACCOUNT_KEY)), F.lit(buckets)).cast("int")


def merge_account_versions(wh: Warehouse, batch: DataFrame, buckets: int = BUCKETS) -> int:
    """Add a batch of account versions and rebuild the touched accounts.

    A batch rewrites the buckets it touches. A large table needs more of them; their
    number stays the same for the life of the table.
    """
    rows = batch.filter(F.col(ACCOUNT_KEY).isNotNull()).withColumn("_bucket", _bucket(buckets))
    wh.write(rows, VERSIONS, mode="append", partition_by=["_bucket"])
    touched_keys = rows.select(ACCOUNT_KEY).distinct()
    touched_buckets = [r[0] for r in rows.select("_bucket").distinct().collect()]
    if not touched_buckets:
        return 0
    store = wh.spark.read.schema(VERSIONS_STORED).parquet(wh.path(VERSIONS)).filter(F.col("_bucket").isin(touched_buckets))
    fresh = account_history(store.join(touched_keys, ACCOUNT_KEY, "left_semi").select(
        *[f.name for f in SOURCES["analytic_accounts"].fields])).withColumn("_bucket", _bucket(buckets))
    if wh.exists(HISTORY):
        current = wh.spark.read.schema(HISTORY_STORED).parquet(wh.path(HISTORY)).filter(
            F.col("_bucket").isin(touched_buckets))
        kept = current.join(touched_keys, ACCOUNT_KEY, "left_anti")
        merged = kept.unionByName(fresh)
    else:
        merged = fresh
    return wh.replace_partitions(merged, HISTORY, "_bucket", touched_buckets)


def stream_account_history(spark: SparkSession, arrivals_dir: str, wh: Warehouse, checkpoint: str,
                           files_per_batch: int | None = None, buckets: int = BUCKETS) -> None:
    stream = arrivals(spark, arrivals_dir, SOURCES["analytic_accounts"], files_per_batch)

    def batch(df: DataFrame, batch_id: int) -> None:
        merge_account_versions(wh, df, buckets)

    run_available(stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint))


def read_history(wh: Warehouse) -> DataFrame:
    if not wh.exists(HISTORY):
        return wh.spark.createDataFrame([], SCD2_ACCOUNTS)
    return wh.spark.read.schema(HISTORY_STORED).parquet(wh.path(HISTORY)).select(*SCD2_ACCOUNTS.names)
