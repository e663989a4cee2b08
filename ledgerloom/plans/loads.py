"""Whole loads of the warehouse with a log, its stored size, and rejects that a later cycle loads."""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import arrived_at, ntz_lit
from ledgerloom.plans import DEFAULT_AS_OF
from ledgerloom.plans.dimensions import save_dimension, save_type_dimension
from ledgerloom.plans.facts import FACT_TABLE, REJECTS_TABLE, latest_postings, load_facts, read_fact
from ledgerloom.plans.marts import (
    HISTORY,
    MONTHLY,
    ORG_BALANCES,
    load_monthly_mart,
    refresh_organization_balances,
    refresh_transactions_history,
)
from ledgerloom.plans.payments import refresh_payments
from ledgerloom.plans.staging import stage_incremental
from ledgerloom.schemas import STAGING_SOURCES
from ledgerloom.sources.tables import Sources
from ledgerloom.storage import Warehouse

LOG_TABLE = "ops/load_log"
LOG_SCHEMA = "load_name string, layer string, rows_inserted long, rows_updated long, elapsed_ms long"
STORAGE_TABLE = "ops/warehouse_storage"
DIMENSION_SOURCES = {"dim_synthetic_accounts": "synthetic_accounts", "dim_organizations": "organizations",
                     "dim_analytic_accounts": "analytic_accounts"}
# Layer of each loaded table, and the partition column of those measured by month.
TABLES = {
    **{f"stg_{t}": "staging" for t in STAGING_SOURCES},
    **{t: "core" for t in [*DIMENSION_SOURCES, "dim_transaction_types", FACT_TABLE]},
    **{t: "mart" for t in (ORG_BALANCES, HISTORY, MONTHLY)},
}
MONTH_COLUMNS = {FACT_TABLE: "transaction_month", HISTORY: "load_month"}


class LoadLog:
    """Runs loads and keeps what each did and how long it took."""

    def __init__(self, wh: Warehouse):
        self.wh, self.rows = wh, []

    def run(self, name: str, layer: str, load: Callable[[], tuple[int, int]]) -> None:
        """Run a load that returns rows inserted and updated."""
        started = time.monotonic()
        inserted, updated = load()
        self.rows.append((name, layer, inserted, updated, int(1000 * (time.monotonic() - started))))

    def save(self) -> DataFrame:
        """Append this run to the log table; returns the rows of this run."""
        run = self.wh.spark.createDataFrame(self.rows, LOG_SCHEMA)
        self.wh.write(run.withColumn("logged_at", F.current_timestamp()), LOG_TABLE, mode="append")
        return run


def load_warehouse(wh: Warehouse, src: Sources, as_of: dt.datetime, log: LoadLog) -> None:
    """Fill an empty warehouse: staging, dimensions, fact and marts, each load logged."""
    dims: dict[str, DataFrame] = {}

    def dimension(table: str, build: Callable[[], DataFrame]) -> tuple[int, int]:
        dims[table] = build()
        return dims[table].count(), 0

    def counts(report: dict[str, int]) -> tuple[int, int]:
        return report["inserted"], report["updated"]

    for table, source in STAGING_SOURCES.items():
        log.run(f"stg_{table}", "staging", lambda t=table, s=source: (stage_incremental(wh, t, src.table(s), as_of)["rows_staged"], 0))
    for table, source in DIMENSION_SOURCES.items():
        log.run(table, "core", lambda t=table, s=source: dimension(t, lambda: save_dimension(wh, t, src.table(s))))
    log.run("dim_transaction_types", "core", lambda: dimension("dim_transaction_types", lambda: save_type_dimension(wh, src.ledger_transactions)))
    named = {"accounts": dims["dim_analytic_accounts"], "types": dims["dim_transaction_types"]}
    log.run(FACT_TABLE, "core", lambda: (load_facts(wh.spark, src.ledger_transactions, named, wh)[0], 0))
    log.run(ORG_BALANCES, "mart", lambda: counts(refresh_organization_balances(
        wh, src.analytic_accounts, named["accounts"], dims["dim_organizations"], as_of)))
    log.run(HISTORY, "mart", lambda: counts(refresh_transactions_history(wh, src.ledger_transactions, named, as_of)))
    log.run(MONTHLY, "mart", lambda: (load_monthly_mart(wh, as_of), 0))


def load_payments(wh: Warehouse, table: str, src: Sources, as_of: dt.datetime, log: LoadLog) -> None:
    """The rolling refresh of an existing payments table, logged."""
    def load() -> tuple[int, int]:
        report = refresh_payments(wh, table, src.payments, src.loans, as_of)
        return report["inserted"], report["replaced"]

    log.run("payments", "core", load)


# ------------------------------------------------------------------ stored size
def stored_size(wh: Warehouse) -> DataFrame:
    """Files, rows and bytes of the loaded tables: by month where stored so, by
    table, by layer and in total. Files without rows are not counted."""
    files, tables = None, []
    for table, layer in TABLES.items():
        tables.append((layer, table))
        if not wh.exists(table):
            continue
        month = F.col(MONTH_COLUMNS[table]).cast("date") if table in MONTH_COLUMNS else F.lit(None).cast("date")
        part = wh.spark.read.parquet(wh.path(table)).select(
            F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), month.alias("partition_month"),
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
        part = part.groupBy("layer", "table_name", "partition_month", "file").agg(F.count(F.lit(1)).alias("rows"), F.max("size").alias("bytes"))
        files = part if files is None else files.unionByName(part)
    every = wh.spark.createDataFrame(tables, "layer string, table_name string")
    if files is None:
        files = every.limit(0).select("*", F.lit(None).cast("date").alias("partition_month"), F.lit("").alias("file"),
                                      F.lit(0).alias("rows"), F.lit(0).alias("bytes"))
    sums = [F.count("file").alias("files"), F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes")]
    parts = files.groupBy("layer", "table_name", "partition_month").agg(*sums)
    levels = every.join(files, ["layer", "table_name"], "left").rollup("layer", "table_name").agg(*sums, F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "table").when(F.col("_g") == 1, "layer").otherwise("total")
    out = ["level", "layer", "table_name", "partition_month", "files", "rows", "bytes"]
    upper = levels.select("*", level.alias("level"), F.lit(None).cast("date").alias("partition_month")).select(out)
    return parts.filter(F.col("partition_month").isNotNull()).withColumn("level", F.lit("partition")).select(out).unionByName(upper)


def warehouse_storage_profile(spark: SparkSession, source_root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Load a warehouse and measure what it stores; each snapshot joins a history table."""
    wh = Warehouse(spark, label="storage")
    log = LoadLog(wh)
    load_warehouse(wh, Sources(spark, source_root), as_of, log)
    log.save()
    wh.write(stored_size(wh).withColumn("snapshot_at", ntz_lit(as_of)), STORAGE_TABLE)
    return wh.read(STORAGE_TABLE).filter(F.col("snapshot_at") == ntz_lit(as_of)).drop("snapshot_at")


# ------------------------------------------------------------------ later cycles
def recover_rejects(wh: Warehouse, postings: DataFrame, accounts: DataFrame, first_cycle: dt.datetime) -> DataFrame:
    """Load what had arrived by ``first_cycle``, then everything; postings that the first
    cycle rejected and the second loaded, with the first reason."""
    def cycle(seen: Callable[[DataFrame], DataFrame]) -> None:
        dims = {"accounts": save_dimension(wh, "dim_analytic_accounts", seen(accounts)), "types": save_type_dimension(wh, seen(postings))}
        load_facts(wh.spark, seen(postings), dims, wh)

    cycle(lambda rows: rows.filter(arrived_at() <= ntz_lit(first_cycle)))
    wh.write(wh.read(REJECTS_TABLE).select("transaction_id", F.col("reason").alias("first_reason")), "rejects/first_cycle")
    cycle(lambda rows: rows)
    loaded = wh.read("rejects/first_cycle").join(read_fact(wh).select("transaction_id"), "transaction_id", "left_semi")
    return latest_postings(postings).join(loaded, "transaction_id").select(
        "transaction_id", "first_reason", "analytic_account_number", "transaction_type",
        F.col("transaction_date").cast("date").alias("transaction_date"), "amount")


def recovered_lookup_rejects(spark: SparkSession, source_root: str, first_cycle: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    src = Sources(spark, source_root)
    return recover_rejects(Warehouse(spark, label="recovered_rejects"), src.ledger_transactions, src.analytic_accounts, first_cycle)
