"""Marts: organization balances, transaction history, monthly account totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import EPOCH, changed_since, date_lit, month_start, ntz_lit
from ledgerloom.operators.relational import broadcast_if_small, sum_by_key
from ledgerloom.plans import DEFAULT_AS_OF
from ledgerloom.plans.facts import (
    FACT_TABLE,
    _core,
    classify_postings,
    fact_rows,
    facts_with_ids,
    full_fact,
    latest_postings,
    read_fact,
    replace_facts,
    save_rejects,
    valid_batch,
)
from ledgerloom.schemas import MART_HISTORY, MART_MONTHLY, MART_ORG_BALANCES, MONEY, extended
from ledgerloom.sources.tables import Sources
from ledgerloom.storage import Warehouse, bookmark_from

ORG_BALANCES = "mart_organization_balances"
HISTORY = "mart_transactions_history"
MONTHLY = "mart_monthly_transactions"
TOUCHED_GROUPS = "_control/monthly_groups"
HISTORY_STORED = extended(MART_HISTORY, ("load_month", MART_HISTORY["load_date"].dataType))


# ----------------------------------------------------------- organization totals
def organization_totals(accounts: DataFrame, organizations: DataFrame) -> DataFrame:
    """Total balance per organization over its current accounts (inner join)."""
    orgs = broadcast_if_small(organizations.select("organization_id", "organization_key"))
    per_org = sum_by_key(accounts, ["organization_id"], "balance", "total_balance")
    return per_org.join(orgs, "organization_id").select(
        "organization_key", "organization_id", F.col("total_balance").cast(MONEY).alias("total_balance")
    )


def organization_total_balances(spark: SparkSession, source_root: str) -> DataFrame:
    """What is each organization's total balance? Accounts and owners are
    first built into keyed dimensions, then joined and summed."""
    from ledgerloom.plans.dimensions import account_dimension, organization_dimension

    wh = Warehouse(spark, label="organization_total_balances")
    src = Sources(spark, source_root)
    acc, _ = account_dimension(src.analytic_accounts)
    org, _ = organization_dimension(src.organizations)
    wh.write(acc, "dim_analytic_accounts", mode="overwrite")
    wh.write(org, "dim_organizations", mode="overwrite")
    return organization_totals(wh.read("dim_analytic_accounts"), wh.read("dim_organizations"))


def affected_organizations(account_rows: DataFrame, bookmark) -> DataFrame:
    """Owners named by any account version changed since the bookmark, so a
    moved account's old owner is re-summed too."""
    return (
        account_rows.filter(changed_since(bookmark))
        .select("organization_id")
        .filter(F.col("organization_id").isNotNull())
        .distinct()
    )


def refresh_organization_balances(
    wh: Warehouse, account_rows: DataFrame, accounts: DataFrame, organizations: DataFrame,
    as_of: dt.datetime, bookmark: dt.datetime | None = None,
) -> dict[str, int]:
    """Upsert the balance mart for organizations whose accounts changed.

    Each affected organization is re-summed over all its current accounts,
    changed or not. The mart bookmark advances after the write.
    """
    b = bookmark if bookmark is not None else (wh.bookmark("mart", ORG_BALANCES) or EPOCH)
    hit = affected_organizations(account_rows, b)
    orgs = organizations.select("organization_id", "organization_key").join(hit, "organization_id", "left_semi")
    members = accounts.join(hit, "organization_id", "left_semi")
    totals = sum_by_key(members, ["organization_id"], "balance", "total_balance")
    fresh = orgs.join(totals, "organization_id", "left").select(
        "organization_key",
        F.col("total_balance").cast(MONEY).alias("total_balance"),
        ntz_lit(as_of).alias("last_updated"),
    ).checkpoint(eager=True)
    current = wh.read(ORG_BALANCES, MART_ORG_BALANCES)
    updated = current.join(fresh.select("organization_key"), "organization_key", "left_semi").count()
    merged = current.join(fresh.select("organization_key"), "organization_key", "left_anti").unionByName(fresh)
    total = wh.write(merged, ORG_BALANCES, mode="overwrite")
    wh.set_bookmark("mart", ORG_BALANCES, as_of)
    return {"updated": updated, "inserted": fresh.count() - updated, "rows": total}


def organization_balances_mart(
    spark: SparkSession, source_root: str, as_of: dt.datetime = DEFAULT_AS_OF,
    bookmark: dt.datetime | None = None, warehouse: Warehouse | None = None,
) -> DataFrame:
    """Balance mart refresh for organizations with changed accounts."""
    wh, src, dims = _core(spark, source_root, warehouse, ORG_BALANCES)
    b = bookmark or bookmark_from(src.load_bookmarks, "mart", ORG_BALANCES) or EPOCH
    refresh_organization_balances(wh, src.analytic_accounts, dims["accounts"], dims["organizations"], as_of, b)
    return wh.read(ORG_BALANCES, MART_ORG_BALANCES)


# ------------------------------------------------------------ transaction history
def refresh_transactions_history(
    wh: Warehouse, postings: DataFrame, dims: dict[str, DataFrame], as_of: dt.datetime
) -> dict[str, int]:
    """Stamp today's load of postings changed since the last load date.

    The bookmark is the mart's greatest ``load_date`` (inclusive, at
    midnight). Rows are upserted on (transaction_id, load_date). The first load
    of a day replaces nothing and is appended; only a repeated one rewrites the
    month partition of today's load date.
    """
    today = as_of.date()
    current = wh.read(HISTORY, MART_HISTORY)
    m = current.agg(F.max("load_date")).first()[0] or EPOCH.date()
    since = dt.datetime(m.year, m.month, m.day)
    classified = classify_postings(latest_postings(postings.filter(changed_since(since))),
                                   dims["accounts"], dims["types"])
    rows = fact_rows(classified).select(
        "transaction_id", "analytic_account_key", "transaction_date", "transaction_type_key", "amount",
        date_lit(today).alias("load_date"), date_lit(today).alias("update_date"),
    ).withColumn("load_month", month_start("load_date")).checkpoint(eager=True)
    month = dt.date(today.year, today.month, 1)
    in_month = wh.read(HISTORY, HISTORY_STORED).filter(F.col("load_month") == date_lit(month))
    if in_month.filter(F.col("load_date") == date_lit(today)).isEmpty():
        n = wh.write(rows, HISTORY, mode="append", partition_by=["load_month"])
        wh._schemas[HISTORY] = MART_HISTORY
        return {"inserted": n, "updated": 0}
    keys = ["transaction_id", "load_date"]
    updated = in_month.join(rows.select(*keys), keys, "left_semi").count()
    merged = in_month.join(rows.select(*keys), keys, "left_anti").unionByName(rows)
    n = rows.count()
    wh.replace_partitions(merged, HISTORY, "load_month", [month])
    wh._schemas[HISTORY] = MART_HISTORY
    return {"inserted": n - updated, "updated": updated}


def read_history(wh: Warehouse) -> DataFrame:
    return wh.read(HISTORY, HISTORY_STORED).select(*MART_HISTORY.names)


def transactions_history_mart(
    spark: SparkSession, source_root: str, as_of: dt.datetime = DEFAULT_AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Accumulating history mart, one row per transaction and load day."""
    wh, src, dims = _core(spark, source_root, warehouse, HISTORY)
    refresh_transactions_history(wh, src.ledger_transactions, dims, as_of)
    return read_history(wh)


# --------------------------------------------------------------- monthly mart
def monthly_totals(fact: DataFrame) -> DataFrame:
    """Amount and posting count per account and calendar month."""
    return fact.groupBy(
        "analytic_account_key", month_start("transaction_date").alias("transaction_month")
    ).agg(
        F.sum("amount").cast(MONEY).alias("total_amount"),
        F.count(F.lit(1)).cast("int").alias("transaction_count"),
    )


def merge_monthly_mart(mart: DataFrame, fresh: DataFrame, as_of: dt.datetime) -> DataFrame:
    """New totals with the dates of the mart: a group keeps its first ``load_date``, and
    its ``update_date`` as long as its totals stay the same."""
    keys, d = ["analytic_account_key", "transaction_month"], date_lit(as_of.date())
    before = mart.select(*keys, *[F.col(c).alias(f"_{c}") for c in ("total_amount", "transaction_count", "load_date", "update_date")])
    same = F.col("total_amount").eqNullSafe(F.col("_total_amount")) & F.col("transaction_count").eqNullSafe(F.col("_transaction_count"))
    return fresh.join(before, keys, "left").select(
        *keys, "total_amount", "transaction_count", F.coalesce("_load_date", d).alias("load_date"),
        F.when(same, F.col("_update_date")).otherwise(d).alias("update_date"),
    ).select(*MART_MONTHLY.names)


def load_monthly_mart(wh: Warehouse, as_of: dt.datetime) -> int:
    """Bring the monthly mart in line with the fact; returns its rows.

    Only months with a group that differs from the fact's totals are written: all of them
    on the first load, none when nothing has changed.
    """
    fresh = monthly_totals(read_fact(wh))
    if not wh.exists(MONTHLY):
        return wh.write(merge_monthly_mart(wh.read(MONTHLY, MART_MONTHLY), fresh, as_of), MONTHLY, mode="overwrite", partition_by=["transaction_month"])
    mart, fresh = wh.read(MONTHLY, MART_MONTHLY), fresh.checkpoint(eager=True)
    totals = mart.select(fresh.columns)
    months = [r[0] for r in fresh.exceptAll(totals).unionByName(totals.exceptAll(fresh)).select("transaction_month").distinct().collect()]
    if months:
        touched = F.col("transaction_month").isin(months)
        wh.replace_partitions(merge_monthly_mart(mart.filter(touched), fresh.filter(touched), as_of), MONTHLY, "transaction_month", months)
    return fresh.count()


def refresh_monthly_mart(wh: Warehouse, touched: DataFrame, as_of: dt.datetime) -> None:
    """Recompute only touched (account, month) groups from the fact.

    Touched groups keep their first ``load_date`` and take today's ``update_date``; groups
    left without facts disappear. Only the months of touched groups are read and rewritten.
    """
    keys, d = ["analytic_account_key", "transaction_month"], date_lit(as_of.date())
    months = [r[0] for r in touched.select("transaction_month").distinct().collect()]
    mart = wh.read(MONTHLY, MART_MONTHLY).filter(F.col("transaction_month").isin(months))
    fresh = monthly_totals(read_fact(wh, months=months)).join(touched, keys, "left_semi")
    recomputed = merge_monthly_mart(mart, fresh, as_of).withColumn("update_date", d)
    merged = mart.join(touched, keys, "left_anti").unionByName(recomputed)
    wh.replace_partitions(merged, MONTHLY, "transaction_month", months)


def monthly_account_transactions_mart(
    spark: SparkSession, source_root: str, as_of: dt.datetime = DEFAULT_AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Monthly account mart built from the full fact."""
    wh = full_fact(spark, source_root, warehouse)
    load_monthly_mart(wh, as_of)
    return wh.read(MONTHLY, MART_MONTHLY)


def reconcile_mart(fact: DataFrame, mart: DataFrame) -> DataFrame:
    """Per-month amounts and counts from fact and mart, and their difference."""
    f = fact.groupBy(month_start("transaction_date").alias("transaction_month")).agg(
        F.sum("amount").alias("fact_amount"), F.count(F.lit(1)).alias("fact_count"))
    m = mart.groupBy("transaction_month").agg(
        F.sum("total_amount").alias("mart_amount"), F.sum("transaction_count").cast("long").alias("mart_count"))
    zero = F.lit(0).cast("decimal(25,2)")
    j = f.join(m, "transaction_month", "full")
    fa = F.coalesce(F.col("fact_amount").cast("decimal(25,2)"), zero)
    ma = F.coalesce(F.col("mart_amount").cast("decimal(25,2)"), zero)
    fc = F.coalesce(F.col("fact_count"), F.lit(0)).cast("long")
    mc = F.coalesce(F.col("mart_count"), F.lit(0)).cast("long")
    return j.select(
        "transaction_month", fa.alias("fact_amount"), ma.alias("mart_amount"),
        fc.alias("fact_count"), mc.alias("mart_count"),
        (fa - ma).cast("decimal(25,2)").alias("amount_difference"), (fc - mc).alias("count_difference"),
    )


def mart_fact_reconciliation(spark: SparkSession, source_root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Reconcile the monthly mart with the fact; fails when they disagree."""
    wh = full_fact(spark, source_root)
    load_monthly_mart(wh, as_of)
    recon = reconcile_mart(read_fact(wh), wh.read(MONTHLY, MART_MONTHLY))
    wh.write(recon, "checks/mart_fact_reconciliation", mode="overwrite")
    out = wh.read("checks/mart_fact_reconciliation")
    bad = out.filter((F.col("amount_difference") != 0) | (F.col("count_difference") != 0)).count()
    if bad:
        raise AssertionError(f"monthly mart disagrees with the fact in {bad} months")
    return out


def upsert_facts_and_refresh_monthly(
    wh: Warehouse, postings: DataFrame, dims: dict[str, DataFrame], as_of: dt.datetime
) -> dict[str, int]:
    """Replace-mode fact load, then recompute only the monthly groups it touched.

    Touched groups are the (account, month) of every valid batch row and of every fact
    row it replaces. They are stored before the fact is rewritten and cleared after the
    mart is, so the next run also refreshes what a stopped one left undone.
    """
    b = wh.bookmark("core", FACT_TABLE) or EPOCH
    facts, rejects = valid_batch(postings.filter(changed_since(b)), dims)
    groups = facts.unionByName(facts_with_ids(read_fact(wh), facts)).select(
        "analytic_account_key", month_start("transaction_date").alias("transaction_month"))
    left = wh.read(TOUCHED_GROUPS, groups.schema)
    n_groups = wh.write(groups.unionByName(left).distinct(), TOUCHED_GROUPS, mode="overwrite")
    report = replace_facts(wh, facts)
    save_rejects(wh, rejects)
    wh.set_bookmark("core", FACT_TABLE, as_of)
    refresh_monthly_mart(wh, wh.read(TOUCHED_GROUPS), as_of)
    wh.set_bookmark("mart", MONTHLY, as_of)
    wh.write(groups.limit(0), TOUCHED_GROUPS, mode="overwrite")
    report["groups_touched"] = n_groups
    return report
