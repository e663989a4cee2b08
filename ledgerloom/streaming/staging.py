"""Streaming staging: every distinct whole row appended exactly once.

Each micro-batch is compared with the staged rows of the months it holds, so no state grows
with the stream, and a batch that runs again after a stop adds nothing. The staged content
depends neither on batch boundaries, arrival order nor restarts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.expressions import date_lit, month_start
from ledgerloom.schemas import extended
from ledgerloom.storage import Warehouse
from ledgerloom.streaming.common import arrivals, run_available

MONTH = "created_month"


def not_staged(rows: DataFrame, staged: DataFrame) -> DataFrame:
    """The distinct rows that ``staged`` lacks; NULL equals NULL.

    Both sides meet in one aggregation, which folds copies before it shuffles them once.
    """
    both = rows.withColumn("_staged", F.lit(False)).unionByName(staged.withColumn("_staged", F.lit(True)))
    return both.groupBy(*rows.columns).agg(F.bool_or("_staged").alias("_staged")).filter(~F.col("_staged")).drop("_staged")


def stage_new_rows(wh: Warehouse, batch: DataFrame, table: str) -> int:
    """Append the distinct rows of ``batch`` that the table lacks; rows without ``created_at``
    are kept under January 1970."""
    rows = batch.withColumn(MONTH, F.coalesce(month_start("created_at"), date_lit(dt.date(1970, 1, 1))))
    months = [r[0] for r in rows.select(MONTH).distinct().collect()]
    staged = wh.read(table, extended(batch.schema, (MONTH, T.DateType()))).filter(F.col(MONTH).isin(months))
    return wh.write(not_staged(rows, staged), table, partition_by=[MONTH])


def stream_to_staging(wh: Warehouse, arrivals_dir: str, schema: T.StructType, table: str,
                      checkpoint: str, files_per_batch: int | None = None) -> None:
    """Stage all files available now; ``schema`` has a ``created_at`` column."""
    stream = arrivals(wh.spark, arrivals_dir, schema, files_per_batch)
    run_available(stream.writeStream.foreachBatch(lambda batch, _: stage_new_rows(wh, batch, table) and None)
                  .option("checkpointLocation", checkpoint))
