"""Account history jobs: type-2 versions, state at an instant, postings with state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import scd2
from ledgerloom.plans.facts import full_fact, latest_postings, read_fact
from ledgerloom.schemas import SCD2_ACCOUNTS
from ledgerloom.sources.tables import Sources
from ledgerloom.storage import Warehouse

ACCOUNT_KEY = "analytic_account_number"
TRACKED = ["organization_id", "synthetic_account_number", "balance"]
TIME_COLS = ["updated_at", "created_at"]
# Among versions stamped at the same instant, the greatest of these wins.
SAME_INSTANT_ORDER = ["balance", "organization_id", "synthetic_account_number"]
HISTORY_TABLE = "dim_analytic_accounts_history"


def account_history(accounts: DataFrame) -> DataFrame:
    """Type-2 history of accounts, one version per change of tracked values."""
    return scd2.build_history(accounts, ACCOUNT_KEY, TRACKED, TIME_COLS, SAME_INSTANT_ORDER).select(
        *[f.name for f in SCD2_ACCOUNTS.fields])


def account_scd2_history(spark: SparkSession, source_root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Versioned account dimension rebuilt from all account versions."""
    wh = warehouse or Warehouse(spark, label="account_scd2_history")
    wh.write(account_history(Sources(spark, source_root).analytic_accounts), HISTORY_TABLE, mode="overwrite")
    return wh.read(HISTORY_TABLE, SCD2_ACCOUNTS)


def account_state_as_of(
    spark: SparkSession, source_root: str, at: dt.datetime = dt.datetime(2024, 7, 1)
) -> DataFrame:
    """Every account's owner, ledger code and balance as they stood at ``at``."""
    hist = account_scd2_history(spark, source_root)
    return scd2.valid_at(hist, at).select(ACCOUNT_KEY, *TRACKED, "valid_from")


def transactions_with_account_state(spark: SparkSession, source_root: str) -> DataFrame:
    """Each fact posting with the account version valid at its posting time."""
    wh = full_fact(spark, source_root)
    src = Sources(spark, source_root)
    wh.write(account_history(src.analytic_accounts), HISTORY_TABLE, mode="overwrite")
    hist = wh.read(HISTORY_TABLE, SCD2_ACCOUNTS)
    ids = read_fact(wh).select("transaction_id")
    probes = latest_postings(src.ledger_transactions).join(ids, "transaction_id", "left_semi").select(
        "transaction_id", ACCOUNT_KEY, "transaction_date")
    out = scd2.attach_versions(probes, hist, ACCOUNT_KEY, "transaction_date", ["organization_id", "balance"])
    out = out.select("transaction_id", ACCOUNT_KEY, "transaction_date", "organization_id", "balance", "valid_from")
    wh.write(out, "reports/transactions_with_account_state", mode="overwrite")
    return wh.read("reports/transactions_with_account_state")


def history_in_batches(wh: Warehouse, accounts: DataFrame) -> DataFrame:
    """Merge monthly batches of account versions one after another (month of
    updated_at, else created_at); after every merge the stored history equals
    a full rebuild over the rows merged so far."""
    from ledgerloom.streaming.history import merge_account_versions, read_history

    month = F.trunc(F.coalesce("updated_at", "created_at").cast("date"), "month")
    tagged = accounts.withColumn("_batch", month).filter(F.col("_batch").isNotNull()).checkpoint(eager=True)
    for (value,) in sorted(tagged.select("_batch").distinct().collect()):
        merge_account_versions(wh, tagged.filter(F.col("_batch") == F.lit(value)).drop("_batch"))
    return read_history(wh)


def scd2_incremental_batches(spark: SparkSession, source_root: str) -> DataFrame:
    """Account history built by merging monthly batches in order."""
    wh = Warehouse(spark, label="scd2_batches")
    return history_in_batches(wh, Sources(spark, source_root).analytic_accounts)
