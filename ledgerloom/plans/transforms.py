"""Row-level transforms and small reports over single sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import ntz_lit
from ledgerloom.operators.relational import latest_per_key, limit_rows, project_fact
from ledgerloom.sources.tables import Sources
from ledgerloom.storage import Warehouse

OPEN_STATUS = "Открыт"  # the exact status text of an open loan


def project_fact_rows(spark: SparkSession, source_root: str) -> DataFrame:
    """Raw postings in the fact's shape."""
    return project_fact(Sources(spark, source_root).ledger_transactions)


def warehouse_expressions(postings: DataFrame, changed_after: str = "2024-10-01 00:00:00") -> DataFrame:
    """The warehouse's scalar expressions applied to every posting row."""
    d = F.col("transaction_date").cast("date")
    since = ntz_lit(changed_after)
    return postings.select(
        "transaction_id",
        d.alias("txn_day"),
        F.date_sub(d, 14).alias("day_minus_14"),
        F.add_months(d, -24).alias("day_minus_2y"),
        (F.col("transaction_date") + F.expr("INTERVAL 2 YEARS")).alias("ts_plus_2y"),
        F.coalesce("updated_at", "created_at").alias("last_change"),
        F.md5(F.col("transaction_id").cast("string")).alias("id_md5"),
        ((F.col("created_at") >= since) | (F.col("updated_at") >= since)).alias("changed"),
        F.concat(F.lit("Rows inserted: "), F.col("transaction_id").cast("string")).alias("status_text"),
    )


def scalar_functions(spark: SparkSession, source_root: str) -> DataFrame:
    return warehouse_expressions(Sources(spark, source_root).ledger_transactions)


def first_window_bounds(spark: SparkSession, source_root: str, years: int = 2) -> DataFrame:
    """First and last posting dates within ``years`` of the earliest posting."""
    lt = Sources(spark, source_root).ledger_transactions.filter(F.col("transaction_date").isNotNull())
    m = lt.agg(F.min("transaction_date")).first()[0]
    if m is None:
        return spark.createDataFrame([], "first_date date, last_date date, transactions long")
    end = ntz_lit(m) + F.expr(f"INTERVAL {years} YEARS")
    return lt.filter(F.col("transaction_date") <= end).agg(
        F.lit(m.date()).alias("first_date"),
        F.max("transaction_date").cast("date").alias("last_date"),
        F.count_distinct("transaction_id").alias("transactions"),
    )


def current_loans(loans: DataFrame, ties: Sequence[str] = ()) -> DataFrame:
    """Latest version of every loan, with an exact open flag; ``ties`` are compared after its stamps and status."""
    latest = latest_per_key(loans.filter(F.col("loan_id").isNotNull()), ["loan_id"],
                            ["updated_at", "created_at", "status", *ties])
    return latest.withColumn("is_open", F.coalesce(F.col("status") == F.lit(OPEN_STATUS), F.lit(False)))


def current_loans_snapshot(spark: SparkSession, source_root: str) -> DataFrame:
    return current_loans(Sources(spark, source_root).loans)


def ordered_sample_rows(spark: SparkSession, source_root: str, n: int = 1000) -> DataFrame:
    """A repeatable ``n``-row sample of loans, saved as ``loans_n``."""
    loans = Sources(spark, source_root).loans
    order = [F.col(c).asc_nulls_first() for c in ("loan_id", "updated_at", "created_at", "status")]
    order += [F.col(c).asc_nulls_first() for c in loans.columns if c not in ("loan_id", "updated_at", "created_at", "status")]
    wh = Warehouse(spark, label="loans_n")
    wh.write(limit_rows(loans, n, order), "loans_n", mode="overwrite")
    return wh.read("loans_n")
