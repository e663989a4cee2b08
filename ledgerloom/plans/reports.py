"""Reports over the star: balances, turnover, distributions, wide rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import date_lit, month_start
from ledgerloom.operators import balances
from ledgerloom.operators.relational import broadcast_if_small
from ledgerloom.plans import DEFAULT_AS_OF
from ledgerloom.plans.dimensions import save_dimension
from ledgerloom.plans.facts import build_dimensions, full_fact, read_fact
from ledgerloom.plans.history import account_scd2_history
from ledgerloom.schemas import WIDE_MONEY
from ledgerloom.sources.files import csv_export, csv_load
from ledgerloom.sources.tables import Sources
from ledgerloom.storage import Warehouse

DIMENSION_TABLES = {"accounts": "dim_analytic_accounts", "organizations": "dim_organizations",
                    "ledger": "dim_synthetic_accounts", "types": "dim_transaction_types"}


def _fact_and_dims(spark, source_root):
    wh = full_fact(spark, source_root)
    dims = {n: wh.read(t) for n, t in DIMENSION_TABLES.items()}
    return wh, read_fact(wh), dims


def _save(wh: Warehouse, df: DataFrame, name: str) -> DataFrame:
    wh.write(df, f"reports/{name}", mode="overwrite")
    return wh.read(f"reports/{name}")


def end_of_day_balances(spark: SparkSession, source_root: str) -> DataFrame:
    """Closing balance per account at the end of each posting day."""
    wh, fact, _ = _fact_and_dims(spark, source_root)
    return _save(wh, balances.end_of_day_balances(fact), "end_of_day_balances")


def end_of_day_balances_dense(spark: SparkSession, source_root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Closing balance per account for every day through the day before ``as_of``."""
    wh, fact, _ = _fact_and_dims(spark, source_root)
    through = as_of.date() - dt.timedelta(days=1)
    return _save(wh, balances.dense_end_of_day_balances(fact, through), "end_of_day_balances_dense")


def account_turnover(spark: SparkSession, source_root: str) -> DataFrame:
    """Monthly turnover statement per account."""
    wh, fact, _ = _fact_and_dims(spark, source_root)
    return _save(wh, balances.turnover(fact), "account_turnover")


def trial_balance(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Opening balance, inflow, outflow and closing balance of the ledger by month.

    Lines of owners add up to those of their ledger account, and these to the total. Postings
    are summed by owner and month first; only those sums are rolled up and run through.
    """
    named = broadcast_if_small(accounts.select("analytic_account_key", "synthetic_account_number", "organization_id"))
    flow = lambda sign: F.coalesce(F.sum(F.when(F.col("amount") * sign > 0, F.col("amount") * sign)), F.lit(0)).cast(WIDE_MONEY)
    line, month = ["level", "synthetic_account_number", "organization_id"], month_start("transaction_date").alias("period_month")
    by_owner = fact.join(named, "analytic_account_key", "left").groupBy("synthetic_account_number", "organization_id", month).agg(
        flow(1).alias("inflow"), flow(-1).alias("outflow"))
    code, owner = F.col("synthetic_account_number"), F.col("organization_id")
    no_code, no_owner = F.lit(None).cast("string"), F.lit(None).cast("long")
    levels = F.explode(F.array(*[
        F.struct(F.lit(name).alias("level"), c.alias("synthetic_account_number"), o.alias("organization_id"))
        for name, c, o in (("organization", code, owner), ("ledger_account", code, no_owner), ("total", no_code, no_owner))]))
    sums = [F.sum(c).cast(WIDE_MONEY).alias(c) for c in ("inflow", "outflow")]
    lines = by_owner.select(levels.alias("l"), "period_month", "inflow", "outflow").groupBy("l.level", "l.synthetic_account_number", "l.organization_id", "period_month").agg(*sums)
    last = fact.agg(F.max(month)).first()[0] or dt.date(1970, 1, 1)
    w = Window.partitionBy(*line).orderBy("period_month")
    closing = F.sum(F.col("inflow") - F.col("outflow")).over(w).cast(WIDE_MONEY)
    stop = F.lead("period_month", 1, last + dt.timedelta(days=1)).over(w)
    held = lines.select(*line, "period_month", "inflow", "outflow", closing.alias("closing_balance"), F.date_sub(stop, 1).alias("_until"))
    # Months without postings carry the balance on.
    months = held.withColumn("_month", F.explode(F.sequence("period_month", "_until", F.expr("INTERVAL 1 MONTH"))))
    moved = F.col("_month") == F.col("period_month")
    inflow, outflow = (F.when(moved, F.col(c)).otherwise(0).cast(WIDE_MONEY) for c in ("inflow", "outflow"))
    return months.select(*line, F.col("_month").alias("period_month"), (F.col("closing_balance") - inflow + outflow).cast(WIDE_MONEY).alias("opening_balance"),
                         inflow.alias("inflow"), outflow.alias("outflow"), "closing_balance")


def monthly_trial_balance(spark: SparkSession, source_root: str) -> DataFrame:
    wh, fact, dims = _fact_and_dims(spark, source_root)
    return _save(wh, trial_balance(fact, dims["accounts"]), "monthly_trial_balance")


def _with_owner(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    acc = broadcast_if_small(dims["accounts"].select("analytic_account_key", "organization_id"))
    org = broadcast_if_small(dims["organizations"].select("organization_id", "organization_key"))
    return fact.join(acc, "analytic_account_key", "left").join(org, "organization_id", "left")


def _shares_of_organization(owned: DataFrame, by: str) -> DataFrame:
    """Amount, count and shares per ``by`` within each known organization."""
    groups = owned.filter(F.col("organization_key").isNotNull()).groupBy("organization_key", by).agg(
        F.sum("amount").cast(WIDE_MONEY).alias("total_amount"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum(F.abs("amount")).alias("_abs"),
    )
    w = Window.partitionBy("organization_key")
    return groups.select(
        "organization_key", by, "total_amount", "transaction_count",
        (F.col("transaction_count") / F.sum("transaction_count").over(w)).alias("count_share"),
        F.try_divide(F.col("_abs").cast("double"), F.sum("_abs").over(w).cast("double")).alias("amount_share"),
    )


def distribution_by_type(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Amount, count and shares by transaction type within each organization."""
    return _shares_of_organization(_with_owner(fact, dims), "transaction_type_key")


def distribution_by_ledger(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The same by ledger account; unknown ledger accounts form the NULL group."""
    codes = broadcast_if_small(dims["accounts"].select("analytic_account_key", "synthetic_account_number"))
    ledger = broadcast_if_small(dims["ledger"].select("synthetic_account_number", "synthetic_account_key"))
    coded = _with_owner(fact, dims).join(codes, "analytic_account_key", "left").join(
        ledger, "synthetic_account_number", "left")
    return _shares_of_organization(coded, "synthetic_account_key")


def distribution_by_ledger_account(spark: SparkSession, source_root: str) -> DataFrame:
    wh, fact, dims = _fact_and_dims(spark, source_root)
    return _save(wh, distribution_by_ledger(fact, dims), "distribution_by_ledger_account")


def distribution_by_transaction_type(spark: SparkSession, source_root: str) -> DataFrame:
    wh, fact, dims = _fact_and_dims(spark, source_root)
    return _save(wh, distribution_by_type(fact, dims), "distribution_by_transaction_type")


def organization_monthly(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Monthly totals per current owner; unknown owners form the NULL group."""
    owned = _with_owner(fact, dims)
    return owned.groupBy("organization_key", month_start("transaction_date").alias("transaction_month")).agg(
        F.sum("amount").cast(WIDE_MONEY).alias("total_amount"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_distinct("analytic_account_key").alias("accounts"),
    )


def organization_monthly_totals(spark: SparkSession, source_root: str) -> DataFrame:
    wh, fact, dims = _fact_and_dims(spark, source_root)
    return _save(wh, organization_monthly(fact, dims), "organization_monthly_totals")


def enriched_facts(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Star join of the fact with all four dimensions."""
    acc = broadcast_if_small(dims["accounts"].select(
        "analytic_account_key", "analytic_account_number", "organization_id", "synthetic_account_number"))
    typ = broadcast_if_small(dims["types"].select("transaction_type_key", "transaction_type"))
    org = broadcast_if_small(dims["organizations"].select("organization_id", F.col("name").alias("organization_name")))
    led = broadcast_if_small(dims["ledger"].select("synthetic_account_number", "account_type"))
    j = (fact.join(acc, "analytic_account_key", "left").join(typ, "transaction_type_key", "left")
         .join(org, "organization_id", "left").join(led, "synthetic_account_number", "left"))
    return j.select("transaction_id", "transaction_date", "amount", "analytic_account_number", "organization_id",
                    "synthetic_account_number", "transaction_type", "organization_name", "account_type")


def enriched_fact_transactions(spark: SparkSession, source_root: str) -> DataFrame:
    wh, fact, dims = _fact_and_dims(spark, source_root)
    return _save(wh, enriched_facts(fact, dims), "enriched_fact_transactions")


def postings_csv_export(spark: SparkSession, source_root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Export the wide postings report as CSV with headers, replacing an earlier
    export in the same warehouse; returns the export as read back."""
    wh = full_fact(spark, source_root, warehouse)
    dims = {n: wh.read(t) for n, t in DIMENSION_TABLES.items()}
    report, path = enriched_facts(read_fact(wh), dims), wh.path("exports/postings")
    csv_export(report, path)
    return csv_load(spark, path, report.schema)


def deleted_postings(fact: DataFrame, deletions: DataFrame) -> DataFrame:
    """Fact rows whose posting was deleted at the source, with the first deletion."""
    first = deletions.groupBy("transaction_id").agg(F.min("deleted_at").alias("deleted_at"))
    return fact.join(first, "transaction_id").select(
        "transaction_id", "analytic_account_key", "transaction_date", "amount", "deleted_at")


def deleted_postings_audit(spark: SparkSession, source_root: str) -> DataFrame:
    """Incremental loads never remove rows: which postings should the fact no longer hold?"""
    wh = full_fact(spark, source_root)
    return deleted_postings(read_fact(wh), Sources(spark, source_root).ledger_deletions)


def organization_balances_by_day(history: DataFrame, organizations: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Accounts and total balance of each organization at the end of each day.

    A version counts from the day it begins to the day before the one on which it ends.
    It adds to its owner's total on the first day and subtracts on the day it ends, so a
    running sum over one row per organization and day of change replaces a join of
    versions with days; days without change are filled in last.
    """
    first = F.greatest(F.col("valid_from").cast("date"), date_lit(start))
    stop = F.coalesce(F.col("valid_to").cast("date"), date_lit(end + dt.timedelta(days=1)))
    owners = broadcast_if_small(organizations.select("organization_id", "organization_key"))
    held = history.join(owners, "organization_id").select("organization_key", "balance", first.alias("_first"), stop.alias("_stop"))
    held = held.filter((F.col("_first") < F.col("_stop")) & (F.col("_first") <= date_lit(end)))
    changes = held.select("organization_key", "balance", F.explode(F.array(
        F.struct(F.col("_first").alias("day"), F.lit(1).alias("sign")),
        F.struct(F.col("_stop").alias("day"), F.lit(-1).alias("sign")))).alias("_c"))
    daily = changes.groupBy("organization_key", F.col("_c.day").alias("_day")).agg(
        F.sum("_c.sign").alias("_accounts"),
        F.sum(F.when(F.col("balance").isNotNull(), F.col("_c.sign")).otherwise(0)).alias("_known"),
        F.sum(F.when(F.col("_c.sign") > 0, F.col("balance")).otherwise(-F.col("balance"))).alias("_balance"))
    w = Window.partitionBy("organization_key").orderBy("_day")
    total = F.coalesce(F.sum("_balance").over(w), F.lit(0)).cast(WIDE_MONEY)
    states = daily.select(
        "organization_key", "_day", F.sum("_accounts").over(w).alias("accounts"),
        F.when(F.sum("_known").over(w) > 0, total).alias("total_balance"),
        F.date_sub(F.lead("_day", 1, end + dt.timedelta(days=1)).over(w), 1).alias("_last"))
    days = F.explode(F.sequence("_day", F.least("_last", date_lit(end))))
    return states.filter((F.col("accounts") > 0) & (F.col("_day") <= date_lit(end))).select(
        "organization_key", days.alias("balance_date"), "accounts", "total_balance")


def organization_daily_balances(spark: SparkSession, source_root: str, start: dt.date = dt.date(2022, 1, 1),
                                end: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Each account counted for the owner and balance it had on the day."""
    wh, src = Warehouse(spark, label="organization_daily_balances"), Sources(spark, source_root)
    organizations = save_dimension(wh, "dim_organizations", src.organizations)
    history = account_scd2_history(spark, source_root, wh)
    return _save(wh, organization_balances_by_day(history, organizations, start, end), "organization_daily_balances")


def denormalize_accounts(dims: dict[str, DataFrame]) -> DataFrame:
    """One wide row per account with owner and ledger attributes."""
    org = broadcast_if_small(dims["organizations"].select(
        "organization_id", "organization_key", F.col("name").alias("organization_name"), "registration_number"))
    led = broadcast_if_small(dims["ledger"].select(
        "synthetic_account_number", "synthetic_account_key", F.col("description").alias("ledger_description"),
        "account_type"))
    acc = dims["accounts"]
    return acc.join(org, "organization_id", "left").join(led, "synthetic_account_number", "left").select(
        "analytic_account_key", "analytic_account_number", "balance", "organization_id", "synthetic_account_number",
        "organization_key", "organization_name", "registration_number", "synthetic_account_key",
        "ledger_description", "account_type")


def denormalized_accounts(spark: SparkSession, source_root: str) -> DataFrame:
    wh = Warehouse(spark, label="denormalized_accounts")
    dims = build_dimensions(spark, Sources(spark, source_root), wh)
    return _save(wh, denormalize_accounts(dims), "denormalized_accounts")
