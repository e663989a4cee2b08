"""What earlier loads knew: all loads at once against one statement for each load."""

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerloom.plans import oracles, restatement
from ledgerloom.plans.marts import MONTHLY
from ledgerloom.schemas import SOURCES
from ledgerloom.storage import Warehouse
from tests.compare import assert_same

T = dt.datetime


@pytest.mark.parametrize("job,sql", [
    (restatement.late_change_impact, oracles.LATE_CHANGE_IMPACT),
    (restatement.monthly_mart_change_feed, oracles.MONTHLY_MART_CHANGE_FEED),
    (restatement.restated_month_end_balances, oracles.RESTATED_MONTH_END_BALANCES),
], ids=["late changes", "change feed", "restated balances"])
@pytest.mark.parametrize("folder", ["odd", "small"])
def test_all_loads_at_once_equal_each_alone(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), sql, root)


def test_feed_goes_on_where_it_stopped(spark):
    jan, feb, mar = T(2024, 1, 1), T(2024, 2, 1), T(2024, 3, 1)
    posting = lambda i, account, amount, day, created, updated=None: (i, account, D(amount), day, "x", None, created, updated)
    rows = [
        posting(1, "A", "5.00", T(2023, 12, 5), T(2023, 12, 5)),
        posting(1, "B", "7.00", T(2023, 11, 5), T(2023, 12, 5), T(2024, 1, 9)),  # moves to another account and month
        posting(2, "A", "1.00", T(2024, 1, 5), T(2024, 2, 20)),  # comes late
        posting(3, "C", "1.00", T(2024, 1, 5), T(2024, 1, 5)),  # of an unknown account
        posting(4, "A", "3.00", T(2023, 12, 6), None),  # never arrives
    ]
    postings = spark.createDataFrame(rows, SOURCES["ledger_transactions"])
    dims = {"accounts": spark.createDataFrame([("A", 1), ("B", 2)], "analytic_account_number string, analytic_account_key int"),
            "types": spark.createDataFrame([("x", 1)], "transaction_type string, transaction_type_key int")}
    wh = Warehouse(spark, label="test")
    mart = lambda: sorted(tuple(r) for r in wh.read(MONTHLY).select("analytic_account_key", "transaction_month", "total_amount", "transaction_count").collect())
    assert restatement.extend_change_feed(wh, postings, dims, [jan]) == 1
    assert mart() == [(1, dt.date(2023, 12, 1), D("5.00"), 1)]
    for fed in (2, 0):  # a repeated load changes nothing
        assert restatement.extend_change_feed(wh, postings, dims, [jan, feb, mar]) == fed
        assert mart() == [(1, dt.date(2024, 1, 1), D("1.00"), 1), (2, dt.date(2023, 11, 1), D("7.00"), 1)]
        assert restatement.read_feed(wh).count() == 4
