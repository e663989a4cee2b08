"""Remove postings that were deleted at the source, which loads never do."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import month_start
from ledgerloom.operators.relational import broadcast_if_small
from ledgerloom.plans import DEFAULT_AS_OF
from ledgerloom.plans.facts import FACT_TABLE, PURGED_TABLE, full_fact, read_fact, with_fact_month
from ledgerloom.plans.marts import MONTHLY, TOUCHED_GROUPS, load_monthly_mart, refresh_monthly_mart
from ledgerloom.schemas import FACT, MART_MONTHLY, WIDE_MONEY
from ledgerloom.sources.tables import Sources
from ledgerloom.storage import Warehouse

GROUP = ["analytic_account_key", "transaction_month"]


def purge_postings(wh: Warehouse, deletions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Move deleted postings from the fact to an archive and correct the monthly mart.

    Loads skip archived ids, so a purged posting does not come back. The archive is written
    first and names what leaves the fact, and touched groups are stored until the mart is
    corrected, so a run that stopped is completed by the next one. Returns the groups that
    lose postings, with what is gone and what remains.
    """
    deleted = broadcast_if_small(deletions.select("transaction_id").distinct())
    doomed = read_fact(wh).join(deleted, "transaction_id", "left_semi").checkpoint(eager=True)
    archived = wh.read(PURGED_TABLE, FACT).select("transaction_id")
    wh.write(doomed.join(archived, "transaction_id", "left_anti"), PURGED_TABLE)
    lost = doomed.groupBy("analytic_account_key", month_start("transaction_date").alias("transaction_month")).agg(
        F.count(F.lit(1)).alias("purged_count"), F.sum("amount").cast(WIDE_MONEY).alias("purged_amount")).checkpoint(eager=True)
    groups = lost.select(*GROUP)
    wh.write(groups.unionByName(wh.read(TOUCHED_GROUPS, groups.schema)).distinct(), TOUCHED_GROUPS, mode="overwrite")
    months = [r[0] for r in lost.select("transaction_month").distinct().collect()]
    if months:
        kept = read_fact(wh, months=months).join(broadcast_if_small(doomed.select("transaction_id")), "transaction_id", "left_anti")
        wh.replace_partitions(with_fact_month(kept), FACT_TABLE, "transaction_month", months)
    refresh_monthly_mart(wh, wh.read(TOUCHED_GROUPS), as_of)
    wh.write(groups.limit(0), TOUCHED_GROUPS, mode="overwrite")
    left = wh.read(MONTHLY, MART_MONTHLY).filter(F.col("transaction_month").isin(months)).select(*GROUP, "transaction_count", "total_amount")
    return lost.join(left, GROUP, "left").select(
        *GROUP, "purged_count", "purged_amount", F.coalesce("transaction_count", F.lit(0)).cast("long").alias("transaction_count"),
        F.coalesce("total_amount", F.lit(0)).cast(WIDE_MONEY).alias("total_amount"))


def purge_deleted_postings(spark: SparkSession, source_root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    wh = full_fact(spark, source_root)
    load_monthly_mart(wh, as_of)
    return purge_postings(wh, Sources(spark, source_root).ledger_deletions, as_of)
