"""Fact loads in which rejected postings wait for their account or a missing value.

A posting that a load cannot place stays pending, with its row. The next load judges it again
together with what has arrived since, so no earlier posting is read twice. Every load writes
one partition of the fact and one of the pending postings, from those that the load before
left. A load that is repeated after a stop therefore writes the same partitions again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import arrived_at, changed_since, date_lit, ntz_lit
from ledgerloom.operators.relational import broadcast_if_small, latest_per_key
from ledgerloom.operators.versions import month_starts
from ledgerloom.plans.dimensions import POSTING_ORDER
from ledgerloom.plans.facts import FACT_TABLE
from ledgerloom.schemas import SOURCES, extended
from ledgerloom.sources.tables import Sources
from ledgerloom.storage import Warehouse

PENDING = "pending/fact_transactions"
REPORT = "ops/fact_loads"
LOADS = month_starts(dt.date(2024, 1, 1), dt.date(2026, 1, 1))

_DATE, _TEXT = SOURCES["payments"]["payment_date"].dataType, SOURCES["ledger_transactions"]["description"].dataType
_ROW = [f for f in SOURCES["ledger_transactions"].fields if f.name != "description"]
WAITING = extended(type(SOURCES["ledger_transactions"])(_ROW), ("first_seen", _DATE), ("first_reason", _TEXT))
LOADED_STORED = extended(WAITING, ("loaded_at", _DATE))
PENDING_STORED = extended(WAITING, ("pending_at", _DATE))


def known_accounts(accounts: DataFrame) -> DataFrame:
    """Account numbers with the instant at which the first row of each arrived."""
    known = accounts.filter("analytic_account_number is not null").groupBy("analytic_account_number").agg(F.min(arrived_at()).alias("known_at"))
    return broadcast_if_small(known.checkpoint(eager=True))


def load_with_retries(wh: Warehouse, postings: DataFrame, accounts: DataFrame, as_of: dt.datetime) -> dict[str, int]:
    """Load postings that arrived since the core bookmark, and those that wait, if they can be placed now.

    ``accounts`` comes from :func:`known_accounts`. A posting is judged by its latest row; once
    loaded, it never changes. Returns the rows loaded and the rows pending.
    """
    since = wh.bookmark("core", FACT_TABLE)
    arrived = postings.filter(arrived_at() <= ntz_lit(as_of))
    if since:  # the first test reaches the scan
        arrived = arrived.filter(changed_since(since)).filter(arrived_at() > ntz_lit(since))
    arrived = arrived.select(*[f.name for f in _ROW], F.lit(None).cast("date").alias("first_seen"), F.lit(None).cast("string").alias("first_reason"))
    if since:
        # Partitions that a stopped run of this same load wrote do not count.
        loaded = wh.read(FACT_TABLE, LOADED_STORED).filter(F.col("loaded_at") <= date_lit(since)).select("transaction_id")
        ids = broadcast_if_small(arrived.select("transaction_id").distinct())
        arrived = arrived.join(loaded.join(ids, "transaction_id", "left_semi"), "transaction_id", "left_anti")
        waiting = wh.read(PENDING, PENDING_STORED).filter(F.col("pending_at") == date_lit(since)).drop("pending_at")
        arrived = arrived.unionByName(waiting)
    # What a posting was first rejected for stays with it, whichever row is its latest.
    first = arrived.filter("first_seen is not null").select("transaction_id", F.col("first_seen").alias("_seen"), F.col("first_reason").alias("_reason"))
    latest = latest_per_key(arrived.drop("first_seen", "first_reason"), ["transaction_id"], POSTING_ORDER).join(first, "transaction_id", "left")
    members = accounts.filter(F.col("known_at") <= ntz_lit(as_of))
    reason = F.when(F.col("known_at").isNull(), "unknown_account").when(F.col("transaction_type").isNull(), "unknown_type").when(F.col("transaction_date").isNull(), "missing_date")
    judged = latest.join(members, "analytic_account_number", "left").select(
        *[f.name for f in _ROW], F.coalesce("_seen", date_lit(as_of)).alias("first_seen"),
        F.when(F.col("_seen").isNull(), reason).otherwise(F.col("_reason")).alias("first_reason"), reason.isNull().alias("_placed")).checkpoint(eager=True)
    day = as_of.date()
    facts = judged.filter("_placed").drop("_placed").withColumn("loaded_at", date_lit(day))
    pending = judged.filter("not _placed").drop("_placed").withColumn("pending_at", date_lit(day))
    report = {"loaded": wh.replace_partitions(facts, FACT_TABLE, "loaded_at", [day], grouped=True), "pending": wh.replace_partitions(pending, PENDING, "pending_at", [day], grouped=True)}
    wh.set_bookmark("core", FACT_TABLE, as_of)
    return report


def fact_load_with_retries(spark: SparkSession, source_root: str, loads: Sequence[dt.datetime] = LOADS) -> DataFrame:
    """Monthly loads from an empty fact: when each posting was seen, why it waited, and when it was loaded."""
    src, wh = Sources(spark, source_root), Warehouse(spark, label="fact_retries")
    accounts = known_accounts(src.analytic_accounts)
    report = [(as_of, *load_with_retries(wh, src.ledger_transactions, accounts, as_of).values()) for as_of in loads]
    wh.write(spark.createDataFrame(report, "as_of timestamp_ntz, rows_loaded long, rows_pending long"), REPORT, mode="append")
    return postings_by_load(wh, loads[-1])


def postings_by_load(wh: Warehouse, last: dt.datetime) -> DataFrame:
    """Every posting known by the load ``last``, loaded or pending."""
    pending = wh.read(PENDING, PENDING_STORED).filter(F.col("pending_at") == date_lit(last)).drop("pending_at")
    every = wh.read(FACT_TABLE, LOADED_STORED).unionByName(pending.withColumn("loaded_at", F.lit(None).cast("date")))
    return every.select("transaction_id", "first_seen", "loaded_at", "first_reason", "analytic_account_number", F.col("transaction_date").cast("date").alias("transaction_date"), "amount")
