"""Balance arithmetic over signed postings.

Every running total is taken over pre-aggregated rows (one per account and
day or month), so a hot account contributes at most one row per period to
the window and no task has to sort its raw postings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import date_lit, month_start
from ledgerloom.schemas import WIDE_MONEY

_running = Window.unboundedPreceding


def daily_amounts(fact: DataFrame, key: str = "analytic_account_key") -> DataFrame:
    return fact.groupBy(key, F.col("transaction_date").alias("balance_date")).agg(
        F.sum("amount").cast(WIDE_MONEY).alias("day_amount"))


def end_of_day_balances(fact: DataFrame, key: str = "analytic_account_key") -> DataFrame:
    """Closing balance per account on each day with postings (opening 0)."""
    daily = daily_amounts(fact, key)
    w = Window.partitionBy(key).orderBy("balance_date").rowsBetween(_running, 0)
    return daily.withColumn("closing_balance", F.sum("day_amount").over(w).cast(WIDE_MONEY))


def dense_end_of_day_balances(fact: DataFrame, through: dt.date, key: str = "analytic_account_key") -> DataFrame:
    """Closing balance for every day from an account's first posting through
    ``through``, carried over idle days; later postings are ignored.

    Totals run over posting days only. Each of these then yields its idle days up to the
    next one, so the many dense rows are never shuffled, sorted or joined.
    """
    zero = F.lit(0).cast(WIDE_MONEY)
    daily = daily_amounts(fact.filter(F.col("transaction_date") <= date_lit(through)), key)
    by_day = Window.partitionBy(key).orderBy("balance_date")
    posted = daily.select(
        key, F.col("balance_date").alias("_posted"), F.coalesce("day_amount", zero).alias("_amount"),
        F.coalesce(F.sum("day_amount").over(by_day.rowsBetween(_running, 0)), zero).cast(WIDE_MONEY).alias("closing_balance"),
        F.coalesce(F.date_sub(F.lead("balance_date").over(by_day), 1), date_lit(through)).alias("_last"))
    days = posted.withColumn("balance_date", F.explode(F.sequence("_posted", "_last")))
    return days.select(
        key, "balance_date", F.when(F.col("balance_date") == F.col("_posted"), F.col("_amount")).otherwise(zero).alias("day_amount"),
        "closing_balance")


def turnover(fact: DataFrame, key: str = "analytic_account_key") -> DataFrame:
    """Monthly opening balance, inflow, outflow and closing balance."""
    zero = F.lit(0).cast(WIDE_MONEY)
    monthly = fact.groupBy(key, month_start("transaction_date").alias("period_month")).agg(
        F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), zero).cast(WIDE_MONEY).alias("inflow"),
        F.coalesce(F.sum(F.when(F.col("amount") < 0, -F.col("amount"))), zero).cast(WIDE_MONEY).alias("outflow"),
    )
    w = Window.partitionBy(key).orderBy("period_month").rowsBetween(_running, -1)
    opening = F.coalesce(F.sum(F.col("inflow") - F.col("outflow")).over(w), zero).cast(WIDE_MONEY)
    return monthly.withColumn("opening_balance", opening).select(
        key, "period_month", "opening_balance", "inflow", "outflow",
        (F.col("opening_balance") + F.col("inflow") - F.col("outflow")).cast(WIDE_MONEY).alias("closing_balance"),
    )
