"""Loads that run again into the same warehouse."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.plans.cycle import run_cycle
from ledgerloom.plans.dimensions import save_dimension, save_type_dimension
from ledgerloom.plans.facts import REJECTS_TABLE, postings_to_place, read_fact
from ledgerloom.schemas import SOURCES
from ledgerloom.sources.tables import Sources
from ledgerloom.storage import Warehouse

T = dt.datetime(2024, 1, 1)


def test_keys_stay_when_a_member_sorts_first(spark):
    wh = Warehouse(spark, label="t_rerun_keys")
    rows = lambda *numbers: spark.createDataFrame([(n, 1, "40702", None, T, None) for n in numbers], SOURCES["analytic_accounts"])
    keys = lambda df: {r["analytic_account_number"]: r["analytic_account_key"] for r in df.collect()}
    assert keys(save_dimension(wh, "dim_analytic_accounts", rows("B", "C"))) == {"B": 1, "C": 2}
    assert keys(save_dimension(wh, "dim_analytic_accounts", rows("A", "B", "C"))) == {"A": 3, "B": 1, "C": 2}


def test_types_are_added_once(spark):
    wh = Warehouse(spark, label="t_rerun_types")
    for types in (["FEE"], ["FEE", "CASH"], ["FEE", "CASH"]):
        out = save_type_dimension(wh, spark.createDataFrame([(t,) for t in types], "transaction_type string"))
    assert sorted((r[0], r[1]) for r in out.collect()) == [(1, "FEE"), (2, "CASH")]


def test_an_empty_warehouse_loads_the_whole_history_once(spark, small):
    src = Sources(spark, small)
    tables = {name: src.table(name) for name in SOURCES}
    wh = Warehouse(spark, label="t_full_history")
    at = dt.datetime(2025, 6, 1)
    first = {r[2]: r[3] for r in run_cycle(wh, tables, src.load_bookmarks, at)}
    assert first["stg_transactions"] == (
        src.ledger_transactions.where("coalesce(updated_at, created_at) is not null").distinct().count())
    dims = {n: wh.read(f"dim_{n}") for n in ("analytic_accounts", "transaction_types")}
    valid = (src.ledger_transactions.join(dims["analytic_accounts"], "analytic_account_number", "left_semi")
             .join(dims["transaction_types"], "transaction_type", "left_semi").where("transaction_date is not null"))
    assert 0.9 * valid.select("transaction_id").distinct().count() < read_fact(wh).count() == first["fact_transactions"]
    assert first["mart_organization_balances"] > 0
    before = sorted(map(tuple, read_fact(wh).collect()), key=str)
    again = {r[2]: r[3] for r in run_cycle(wh, tables, src.load_bookmarks, at)}
    assert not any(again.values())
    assert sorted(map(tuple, read_fact(wh).collect()), key=str) == before


def test_a_cycle_judges_changed_and_rejected_postings_only(spark):
    # Postings made up for the test; B gets its account after the first cycle.
    wh, day = Warehouse(spark, label="t_cycle_changes"), lambda d: dt.datetime(2024, 1, d)
    posting = lambda n, account, at: {"transaction_id": n, "analytic_account_number": account, "transaction_type": "FEE", "transaction_date": T, "amount": None, "created_at": at}
    account = lambda number, at: {"analytic_account_number": number, "organization_id": 1, "created_at": at}
    frame = lambda name, rows: spark.createDataFrame([tuple(r.get(c) for c in SOURCES[name].names) for r in rows], SOURCES[name])
    postings = [posting(1, "A", day(1)), posting(2, "B", day(1))]
    accounts = [account("A", day(1))]

    def cycle(at):
        tables = {name: frame(name, {"ledger_transactions": postings, "analytic_accounts": accounts}.get(name, [])) for name in SOURCES}
        report = {r[2]: r[3] for r in run_cycle(wh, tables, None, at)}
        return report["fact_transactions"], sorted(r[0] for r in wh.read(REJECTS_TABLE).select("transaction_id").collect())

    assert cycle(day(2)) == (1, [2])
    postings.append(posting(3, "A", day(3)))
    judged = lambda: sorted(r["transaction_id"] for r in postings_to_place(wh, frame("ledger_transactions", postings)).collect())
    assert judged() == [2, 3]
    assert cycle(day(4)) == (1, [2])
    accounts.append(account("B", day(5)))
    assert judged() == [2]
    assert cycle(day(6)) == (1, [])
    assert sorted(r["transaction_id"] for r in read_fact(wh).collect()) == [1, 2, 3]


def test_a_repeated_batch_of_deliveries_loads_nothing_twice(spark):
    from ledgerloom.streaming.landing import handle_deliveries, loaded_rows

    wh = Warehouse(spark, label="t_landing_batches")
    lines = lambda *files: spark.createDataFrame([(f, T + dt.timedelta(days=d), n, t) for f, d, text in files for n, t in enumerate(text.split("|"), 1)],
                                                 "file_name string, landed_at timestamp_ntz, line_number int, line string")
    first = lines(("a", 0, "id,value|1,x|2,"), ("a", 1, "id,value|9,late"), ("bad", 0, "id,value|one,x"))
    second = lines(("a", 2, "id,value|8,again"), ("bad", 2, "id,value|7,x"), ("b", 2, "id,value|3,z"))
    want = [("a", 1, "x"), ("a", 2, None)]
    for _ in range(2):  # the second time, as after a stop
        assert handle_deliveries(wh, first, "s-0") == 2
        assert sorted(map(tuple, loaded_rows(wh).collect())) == want
    for _ in range(2):
        assert handle_deliveries(wh, second, "s-1") == 1
        assert sorted(map(tuple, loaded_rows(wh).collect())) == [*want, ("b", 3, "z")]
