"""One warehouse cycle: staging, dimensions, fact, balance and history marts.

Every step is idempotent (rows equal to staged rows are skipped, members and
facts are added by anti-join, marts are keyed upserts) and each bookmark is
saved after its data write, so a cycle stopped at any point can simply be
run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import ntz_lit
from ledgerloom.plans import DEFAULT_AS_OF
from ledgerloom.plans.dimensions import (
    ACCOUNT_ORDER,
    LEDGER_ORDER,
    ORGANIZATION_ORDER,
    infer_type_dimension,
    load_members,
)
from ledgerloom.plans.facts import (
    FACT_TABLE,
    REJECTS_TABLE,
    append_new_facts,
    classify_postings,
    fact_rows,
    latest_postings,
    postings_to_place,
    reject_rows,
)
from ledgerloom.plans.marts import refresh_organization_balances, refresh_transactions_history
from ledgerloom.plans.staging import stage_incremental
from ledgerloom.schemas import (
    DIM_ANALYTIC_ACCOUNTS,
    DIM_ORGANIZATIONS,
    DIM_SYNTHETIC_ACCOUNTS,
    DIM_TRANSACTION_TYPES,
    SOURCES,
    STAGING_SOURCES,
)
from ledgerloom.sources.tables import Sources
from ledgerloom.storage import Warehouse

REPORT_SCHEMA = "cycle_as_of timestamp_ntz, step string, table_name string, rows_inserted long, rows_updated long"


def run_cycle(wh: Warehouse, sources: dict[str, DataFrame], bookmarks: DataFrame | None, as_of: dt.datetime) -> list[tuple]:
    """Run one cycle at ``as_of`` over source extracts keyed by source name.

    Delivered bookmarks tell what an earlier warehouse had loaded. They count only where
    ``wh`` holds staged postings already; an empty warehouse loads the whole history.
    """
    if not wh.exists("_control/load_bookmarks") and bookmarks is not None and wh.exists("stg_transactions"):
        wh.seed_bookmarks(bookmarks)
    report = []
    for table, source in STAGING_SOURCES.items():
        r = stage_incremental(wh, table, sources[source], as_of)
        report.append(("staging", f"stg_{table}", r["rows_staged"], 0))

    def staged(table: str) -> DataFrame:
        return wh.read(f"stg_{table}", SOURCES[STAGING_SOURCES[table]])

    for table, schema, src, key, order, key_name, mode in (
        ("dim_synthetic_accounts", DIM_SYNTHETIC_ACCOUNTS, "synthetic_accounts", "synthetic_account_number",
         LEDGER_ORDER, "synthetic_account_key", "ignore"),
        ("dim_organizations", DIM_ORGANIZATIONS, "organizations", "organization_id", ORGANIZATION_ORDER,
         "organization_key", "ignore"),
        ("dim_analytic_accounts", DIM_ANALYTIC_ACCOUNTS, "analytic_accounts", "analytic_account_number",
         ACCOUNT_ORDER, "analytic_account_key", "overwrite"),
    ):
        r = load_members(wh, table, schema, staged(src), key, order, key_name, mode)
        report.append(("dimension", table, r["inserted"], r["updated"]))
    types = wh.read("dim_transaction_types", DIM_TRANSACTION_TYPES)
    new_types = infer_type_dimension(staged("transactions"), types if wh.exists("dim_transaction_types") else None)
    report.append(("dimension", "dim_transaction_types", wh.write(new_types, "dim_transaction_types", mode="append"), 0))

    dims = {
        "accounts": wh.read("dim_analytic_accounts", DIM_ANALYTIC_ACCOUNTS),
        "organizations": wh.read("dim_organizations", DIM_ORGANIZATIONS),
        "types": wh.read("dim_transaction_types", DIM_TRANSACTION_TYPES),
    }
    judged = latest_postings(postings_to_place(wh, staged("transactions")))
    classified = classify_postings(judged, dims["accounts"], dims["types"])
    classified = classified.checkpoint(eager=True)
    inserted = append_new_facts(wh, fact_rows(classified))
    wh.write(reject_rows(classified), REJECTS_TABLE, mode="overwrite")
    wh.set_bookmark("core", FACT_TABLE, as_of)
    report.append(("fact", FACT_TABLE, inserted, 0))

    r = refresh_organization_balances(wh, staged("analytic_accounts"), dims["accounts"], dims["organizations"], as_of)
    report.append(("mart", "mart_organization_balances", r["inserted"], r["updated"]))
    r = refresh_transactions_history(wh, staged("transactions"), dims, as_of)
    wh.set_bookmark("mart", "mart_transactions_history", as_of)
    report.append(("mart", "mart_transactions_history", r["inserted"], r["updated"]))
    return [(as_of, *row) for row in report]


def warehouse_full_cycle(spark: SparkSession, source_root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                         warehouse: Warehouse | None = None) -> DataFrame:
    """One full cycle from the delivered extracts and bookmarks; returns the
    rows inserted and updated per step."""
    src = Sources(spark, source_root)
    wh = warehouse or Warehouse(spark, label="warehouse_cycle")
    rows = run_cycle(wh, {name: src.table(name) for name in SOURCES}, src.load_bookmarks, as_of)
    wh.write(spark.createDataFrame(rows, REPORT_SCHEMA), "ops/cycle_runs", mode="append")
    return wh.read("ops/cycle_runs").filter(F.col("cycle_as_of") == ntz_lit(as_of))
