"""Statistics that merge, hot keys, balances, purges, repayment curves, and lookups from one copy."""

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.profiling import hot_values
from ledgerloom.plans import activity, facts, purge, quality
from ledgerloom.sources.tables import Sources


def test_periods_come_from_stored_months(spark, small):
    wh = facts.full_fact(spark, small)
    fact = facts.read_fact(wh).filter("transaction_date between '2023-01-01' and '2023-12-31'")
    for month in range(1, 13):  # each month is added from its own postings
        day = dt.date(2023, month, 1)
        activity.store_months(wh, fact.filter(F.trunc("transaction_date", "month") == day), [day])
    groups = defaultdict(list)
    for r in fact.collect():
        for period, month in (("month", r.transaction_date.month), ("quarter", (r.transaction_date.month - 1) // 3 * 3 + 1), ("year", 1)):
            groups[period, dt.date(2023, month, 1), r.transaction_type_key].append((r.analytic_account_key, float(abs(r.amount))))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in activity.activity(wh).collect()}
    assert set(got) == set(groups)
    for key, rows in groups.items():
        n, accounts, median, p95 = got[key]
        exact, amounts = len({a for a, _ in rows}), [x for _, x in rows]
        assert n == len(rows) and abs(accounts - exact) <= max(1, 0.05 * exact)
        for value, below, above in ((median, 0.48, 0.48), (p95, 0.93, 0.03)):
            assert value in amounts and sum(x <= value for x in amounts) >= below * n and sum(x >= value for x in amounts) >= above * n


def test_hot_values_are_found_without_grouping_all(spark, small):
    rows = spark.range(200_000).select(F.when(F.col("id") % 50 == 0, -1).when(F.col("id") % 90 == 1, None).when(F.col("id") % 125 == 2, -2).otherwise(F.col("id")).alias("k"))
    assert [tuple(r) for r in hot_values(rows, "t", ["k"]).collect()] == [("t.k", "-1", 4000, 200_000)]
    src, expected = Sources(spark, small), {}
    for table, columns in quality.JOIN_COLUMNS.items():
        for c in columns:
            values = Counter(r[0] for r in src.table(table).select(c).collect())
            n = sum(values.values())
            expected |= {(f"{table}.{c}", str(v)): k / n for v, k in values.items() if v is not None and k >= 0.008 * n}
    got = {(r.column_name, r.key_value): r.row_count / r.table_rows for r in quality.hot_join_keys(spark, small).collect()}
    assert {k for k, share in expected.items() if share >= 0.01} <= set(got) <= set(expected)
    assert all(abs(share - expected[k]) <= 0.002 for k, share in got.items())


def test_purged_postings_stay_away(spark, small):
    wh = facts.full_fact(spark, small)
    src, when = Sources(spark, small), dt.datetime(2025, 1, 1)
    before = facts.read_fact(wh).count()
    purge.load_monthly_mart(wh, when)
    gone = purge.purge_postings(wh, src.ledger_deletions, when).agg(F.sum("purged_count")).first()[0]
    assert gone > 0 and facts.read_fact(wh).count() == before - gone
    assert purge.purge_postings(wh, src.ledger_deletions, when).count() == 0
    dims = {"accounts": wh.read("dim_analytic_accounts"), "types": wh.read("dim_transaction_types")}
    assert facts.load_facts(spark, src.ledger_transactions, dims, wh)[0] == 0
    assert wh.read(facts.PURGED_TABLE).count() == gone
