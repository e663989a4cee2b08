"""Worked cases for reports, exports and lookups, on small rows built here."""

import datetime as dt
from decimal import Decimal as D

from ledgerloom.plans import  loads, quality, reports
from ledgerloom.schemas import LOGS, SCD2_ACCOUNTS, SOURCES
from ledgerloom.sources.tables import Sources
from ledgerloom.storage import Warehouse

T, DAY = dt.datetime, dt.date


def test_moved_account_changes_totals_on_one_day(spark):
    versions = [
        ("A", 1, "x", D("10.00"), T(2024, 1, 2, 9), T(2024, 1, 4, 9), False),
        ("A", 2, "x", D("10.00"), T(2024, 1, 4, 9), None, True),
        ("B", 2, "x", None, T(2024, 1, 3), None, True),
        ("C", 9, "x", D("5.00"), T(2024, 1, 1), None, True),  # of an unknown organization
    ]
    owners = spark.createDataFrame([(1, 101), (2, 102)], "organization_id long, organization_key int")
    out = reports.organization_balances_by_day(spark.createDataFrame(versions, SCD2_ACCOUNTS), owners, DAY(2024, 1, 1), DAY(2024, 1, 5))
    assert sorted(tuple(r) for r in out.collect()) == [
        (101, DAY(2024, 1, 2), 1, D("10.00")), (101, DAY(2024, 1, 3), 1, D("10.00")),
        (102, DAY(2024, 1, 3), 1, None), (102, DAY(2024, 1, 4), 2, D("10.00")), (102, DAY(2024, 1, 5), 2, D("10.00"))]


def test_storage_growth_counts_dropped_and_new_tables(spark):
    mb = 1024 * 1024
    old, new = T(2024, 11, 30), T(2024, 12, 31)
    rows = [("core", "fact", "p1", old, 2, 10, 10), ("core", "gone", "p1", old, 1, 5, 5),
            ("core", "fact", "p1", new, 9, 30, 129 * mb), ("core", "fact", "p2", new, 1, 1, 1),
            ("core", "fact", "p2", new, 1, 1, 1), ("mart", "fresh", "p", new, 3, 0, 0), ("core", "fact", "p1", T(2025, 2, 1), 1, 1, 1)]
    out = quality.storage_growth(spark.createDataFrame(rows, LOGS["storage_snapshots"]), T(2024, 12, 1), T(2025, 1, 1))
    assert sorted(tuple(r) for r in out.collect()) == [
        ("core", "fact", 10, 31, 129 * mb + 1, 8, 21, 129 * mb - 9, 7), ("core", "gone", 0, 0, 0, -1, -5, -5, 0),
        ("mart", "fresh", 3, 0, 0, 3, 0, 0, 2)]


def test_rejects_are_loaded_once_their_account_arrives(spark):
    early, late = T(2024, 1, 1), T(2024, 8, 1)
    postings = [
        (1, "A", D("1.00"), early, "x", None, early, None),  # loaded at once
        (2, "B", D("2.00"), early, "x", None, early, None),  # its account comes later
        (3, "C", D("3.00"), early, "x", None, early, None),  # its account never comes
        (4, "A", D("4.00"), None, "x", None, early, None),
        (4, "A", D("5.00"), late, "x", None, early, late),  # dated by a later version
        (5, "B", D("6.00"), late, "x", None, late, None),  # only seen in the second cycle
    ]
    accounts = [("A", 1, "x", D(0), early, None), ("B", 1, "x", D(0), late, None)]
    wh = Warehouse(spark, label="test")
    out = loads.recover_rejects(wh, spark.createDataFrame(postings, SOURCES["ledger_transactions"]),
                                spark.createDataFrame(accounts, SOURCES["analytic_accounts"]), T(2024, 7, 1))
    assert sorted(tuple(r) for r in out.collect()) == [
        (2, "unknown_account", "B", "x", DAY(2024, 1, 1), D("2.00")), (4, "missing_date", "A", "x", DAY(2024, 8, 1), D("5.00"))]


def test_log_and_stored_size_agree(spark, odd):
    wh = Warehouse(spark, label="test")
    log = loads.LoadLog(wh)
    loads.load_warehouse(wh, Sources(spark, odd), T(2025, 1, 1), log)
    logged = {r["load_name"]: r["rows_inserted"] for r in log.save().collect()}
    size = loads.stored_size(wh).collect()
    assert {r["table_name"]: r["rows"] for r in size if r["level"] == "table"} == logged
    assert all(r["elapsed_ms"] >= 0 for r in wh.read(loads.LOG_TABLE).collect())
    for c in ("files", "rows", "bytes"):
        by = {level: sum(r[c] for r in size if r["level"] == level) for level in ("table", "layer", "total")}
        assert by["table"] == by["layer"] == by["total"] > 0
        months = sum(r[c] for r in size if r["level"] == "partition")
        assert months == sum(r[c] for r in size if r["level"] == "table" and r["table_name"] in ("fact_transactions", "mart_transactions_history"))


def test_months_are_reported_for_two_tables_only(spark, odd):
    wh = Warehouse(spark, label="test")
    loads.load_warehouse(wh, Sources(spark, odd), T(2025, 1, 1), loads.LoadLog(wh))
    months = loads.stored_size(wh).filter("level = 'partition'").select("table_name").distinct().collect()
    assert {r[0] for r in months} == {"fact_transactions", "mart_transactions_history"}


def test_empty_table_has_a_storage_row(spark, tmp_path):
    for name, schema in SOURCES.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    size = {r["table_name"]: (r["files"] > 0, r["rows"], r["bytes"] > 0) for r in quality.storage_profile(spark, str(tmp_path)).collect()}
    assert size == {name: (True, 0, True) for name in [*SOURCES, None]}


def test_estimated_distinct_counts_are_close(spark, small):
    exact = {r["column_name"]: r for r in quality.column_statistics(spark, small).collect()}
    for r in quality.approx_column_statistics(spark, small).collect():
        same = exact[r["column_name"]]
        assert abs(r["distinct_estimate"] - same["distinct_count"]) <= 0.05 * same["distinct_count"]
        assert (r["row_count"], r["null_count"], r["min_value"], r["max_value"]) == (same["row_count"], same["null_count"], same["min_value"], same["max_value"])
