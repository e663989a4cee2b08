"""A stop at any step of a rewrite loses nothing, and running the load again mends the rest."""

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerloom.plans import facts, marts
from ledgerloom.schemas import FACT, MART_MONTHLY, SOURCES
from ledgerloom.storage import Warehouse
from ledgerloom.streaming.staging import not_staged, stage_new_rows

T = dt.datetime
JAN, FEB, MAR = (dt.date(2024, m, 1) for m in (1, 2, 3))


class Stop(Exception):
    pass


def stop(*args, **kwargs):
    raise Stop()


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_a_stopped_overwrite_leaves_the_table_and_bookmarks(spark):
    wh = Warehouse(spark, label="t_versions")
    wh.set_bookmark("core", "a", T(2024, 1, 1))
    wh.write(spark.createDataFrame([(1,)], "id int"), "t", mode="overwrite")
    with pytest.raises(Exception, match="made to fail"):
        wh.write(wh.read("t").selectExpr("if(id > 0, raise_error('made to fail'), id) as id"), "t", mode="overwrite")
    assert rows_of(wh.read("t")) == [(1,)]
    # A new version may be made from the one that it replaces.
    wh.write(wh.read("t").selectExpr("id + 1 as id"), "t", mode="overwrite")
    wh.write(wh.read("t").selectExpr("id + 1 as id"), "t", mode="overwrite")
    assert rows_of(wh.read("t")) == [(3,)]
    wh.set_bookmark("core", "b", T(2024, 1, 2))
    again = Warehouse(spark, wh.root)
    assert (again.bookmark("core", "a"), again.bookmark("core", "b")) == (T(2024, 1, 1), T(2024, 1, 2))


@pytest.mark.parametrize("moves", range(5))
def test_partition_moves_are_finished_after_a_stop(spark, monkeypatch, moves):
    wh = Warehouse(spark, label="t_moves")
    frame = lambda *rows: spark.createDataFrame(rows, "id int, m date")
    wh.write(frame((1, JAN), (2, FEB), (3, MAR)), "t", partition_by=["m"])
    done, move = [], wh._move

    def some(source, target):
        if len(done) == moves:
            raise Stop()
        done.append(source)
        move(source, target)

    monkeypatch.setattr(wh, "_move", some)
    new = frame((10, JAN), (40, dt.date(2024, 4, 1)))
    try:
        assert wh.replace_partitions(new, "t", "m", [JAN, FEB, dt.date(2024, 4, 1)]) == 2
        assert moves == 4
    except Stop:
        assert moves < 4
    again = Warehouse(spark, wh.root)
    assert rows_of(again.read("t", frame().schema)) == [(10, JAN), (3, MAR), (40, dt.date(2024, 4, 1))]


POSTINGS = SOURCES["ledger_transactions"]


def posting(number, account, amount, date, at):
    values = dict(transaction_id=number, analytic_account_number=account, amount=D(amount), transaction_date=date,
                  transaction_type="FEE", created_at=at, updated_at=at)
    return tuple(values.get(f.name) for f in POSTINGS.fields)


@pytest.mark.parametrize("step", ["replace_partitions", "set_bookmark", "refresh"])
def test_monthly_mart_after_a_stopped_load(spark, monkeypatch, step):
    wh = Warehouse(spark, label="t_monthly_stop")
    dims = {"accounts": spark.createDataFrame([("A", 1)], "analytic_account_number string, analytic_account_key int"),
            "types": spark.createDataFrame([("FEE", 1)], "transaction_type string, transaction_type_key int")}
    first = [posting(1, "A", "5.00", T(2024, 1, 5), T(2024, 1, 5)), posting(2, "A", "7.00", T(2024, 1, 6), T(2024, 1, 6)),
             posting(3, "A", "1.00", T(2024, 2, 6), T(2024, 2, 6))]
    marts.upsert_facts_and_refresh_monthly(wh, spark.createDataFrame(first, POSTINGS), dims, T(2024, 3, 1))
    # Posting 1 moves from January to March.
    postings = spark.createDataFrame([*first, posting(1, "A", "5.00", T(2024, 3, 2), T(2024, 3, 2))], POSTINGS)
    with monkeypatch.context() as m:
        if step == "refresh":
            m.setattr(marts, "refresh_monthly_mart", stop)
        else:
            m.setattr(wh, step, stop)
        with pytest.raises(Stop):
            marts.upsert_facts_and_refresh_monthly(wh, postings, dims, T(2024, 3, 3))
    again = Warehouse(spark, wh.root)
    marts.upsert_facts_and_refresh_monthly(again, postings, dims, T(2024, 3, 4))
    got = again.read(marts.MONTHLY, MART_MONTHLY).select("transaction_month", "total_amount", "transaction_count", "load_date", "update_date")
    assert rows_of(got) == [
        (JAN, D("7.00"), 1, MAR, dt.date(2024, 3, 4)), (FEB, D("1.00"), 1, MAR, MAR),
        (MAR, D("5.00"), 1, dt.date(2024, 3, 4), dt.date(2024, 3, 4))]


def test_a_full_monthly_load_keeps_dates_of_unchanged_groups(spark):
    wh = Warehouse(spark, label="t_monthly_dates")
    fact = lambda number, day, amount: (number, 1, day, 1, D(amount), 1, None, None)
    facts.append_new_facts(wh, spark.createDataFrame([fact(1, JAN, "1.00"), fact(2, FEB, "2.00")], FACT))
    marts.load_monthly_mart(wh, T(2024, 3, 1))
    facts.append_new_facts(wh, spark.createDataFrame([fact(2, FEB, "9.00"), fact(3, FEB, "3.00")], FACT))
    marts.load_monthly_mart(wh, T(2024, 3, 2))
    got = wh.read(marts.MONTHLY).select("transaction_month", "total_amount", "load_date", "update_date")
    assert rows_of(got) == [(JAN, D("1.00"), MAR, MAR), (FEB, D("5.00"), MAR, dt.date(2024, 3, 2))]


def test_streamed_rows_are_staged_once(spark):
    wh = Warehouse(spark, label="t_stream_rows")
    batch = lambda *rows: spark.createDataFrame(rows, "id int, created_at timestamp_ntz")
    a, b, c = (1, T(2024, 1, 5)), (2, None), (3, T(2024, 2, 5))
    assert [stage_new_rows(wh, batch(*rows), "t") for rows in ([a, a, b], [a, a, b], [b, c])] == [2, 0, 1]
    assert rows_of(wh.read("t").select("id", "created_at")) == rows_of(batch(a, b, c))


def test_new_rows_are_found_with_one_shuffle(spark, capsys):
    schema = "id long, text string"
    rows = spark.createDataFrame([(1, None), (1, None), (2, "a"), (2, "b"), (None, "c"), (None, "c")], schema)
    staged = spark.createDataFrame([(1, None), (2, "a"), (3, "d")], schema)
    new = not_staged(rows, staged)
    assert sorted(new.collect(), key=lambda r: r["text"]) == [(2, "b"), (None, "c")]
    capsys.readouterr()
    new.explain()
    initial = capsys.readouterr().out.split("== Initial Plan ==")[-1]
    assert initial.count("Exchange hashpartitioning") == 1
