"""Staging over many cycles, and fact loads in which rejects wait."""

import datetime as dt
from decimal import Decimal as D

from ledgerloom.plans import oracles, retries, staging
from ledgerloom.plans.facts import FACT_TABLE
from ledgerloom.schemas import SOURCES
from ledgerloom.storage import Warehouse
from tests.compare import assert_same

T = dt.datetime


def test_staging_loses_nothing(spark, odd, small):
    for root in (odd, small):
        assert_same(staging.staging_reconciliation(spark, root), oracles.STAGING_RECONCILIATION, root)


def test_row_that_arrives_at_a_cycle_is_extracted_twice_and_staged_once(spark):
    jan, feb, mar = T(2024, 1, 1), T(2024, 2, 1), T(2024, 3, 1)
    rows = [("1", "x", "active", jan, None)] * 2 + [("2", "x", "active", None, feb), ("3", None, None, None, None), ("4", "x", "x", T(2024, 4, 1), None)]
    wh = Warehouse(spark, label="test")
    for _ in range(2):  # a repeated run stages the same
        counts = staging.stage_cycles(wh, "chart", spark.createDataFrame(rows, SOURCES["synthetic_accounts"]), [jan, feb, mar])
        assert sorted(tuple(r)[1:] for r in counts.collect()) == [(jan, 2, 1, 1), (feb, 3, 1, 2), (mar, 1, 0, 1)]
        assert sorted((r[0], r["staged_at"]) for r in wh.read("stg_chart").collect()) == [("1", jan.date()), ("2", feb.date())]


def test_monthly_loads_with_retries(spark, odd):
    assert_same(retries.fact_load_with_retries(spark, odd), oracles.FACT_LOAD_WITH_RETRIES, odd)


def test_repeated_load_adds_nothing_twice(spark):
    jan, feb = T(2024, 1, 1), T(2024, 2, 1)
    posting = lambda i, account, created, day=jan: (i, account, D(i), day, "x", None, created, None)
    postings = spark.createDataFrame([posting(1, "A", jan), posting(2, "B", jan), posting(3, "A", jan, None), posting(4, "B", T(2024, 1, 20))], SOURCES["ledger_transactions"])
    accounts = spark.createDataFrame([("A", jan), ("B", T(2024, 1, 15))], "analytic_account_number string, known_at timestamp_ntz")
    wh = Warehouse(spark, label="test")
    assert retries.load_with_retries(wh, postings, accounts, jan) == {"loaded": 1, "pending": 2}
    for _ in range(2):
        assert retries.load_with_retries(wh, postings, accounts, feb) == {"loaded": 2, "pending": 1}
        wh.set_bookmark("core", FACT_TABLE, jan)  # as if the run had stopped before it moved the bookmark
    got = sorted((r["transaction_id"], r["first_seen"], r["loaded_at"], r["first_reason"]) for r in retries.postings_by_load(wh, feb).collect())
    assert got == [(1, jan.date(), jan.date(), None), (2, jan.date(), feb.date(), "unknown_account"), (3, jan.date(), None, "missing_date"), (4, feb.date(), feb.date(), None)]
