"""Worked cases for the load rules, on small rows built here."""

import datetime as dt
import zlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import changed_since, unchanged_since, window_start_years
from ledgerloom.operators import balances, profiling, scd2
from ledgerloom.operators.keys import continue_keys, dense_keys
from ledgerloom.operators.relational import latest_per_key, not_in, update_from, upsert
from ledgerloom.plans import dimensions, facts, marts, quality, staging
from ledgerloom.schemas import FACT, SOURCES
from ledgerloom.storage import Warehouse

T = dt.datetime
D = Decimal


def rows_of(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_watermark_without_bookmark_takes_everything(spark):
    src = spark.createDataFrame(
        [(1, T(2020, 1, 1), None), (2, T(2021, 1, 1), T(2021, 2, 1)), (3, None, T(2019, 5, 5))],
        "id long, created_at timestamp_ntz, updated_at timestamp_ntz")
    assert staging.watermarked_extract(src, None).count() == 3
    # Inclusive at the bookmark; a row with both stamps NULL never qualifies.
    src2 = src.union(spark.createDataFrame([(4, None, None)], src.schema))
    assert rows_of(staging.watermarked_extract(src2, T(2021, 1, 1)), "id") == [(2,)]


def test_two_year_window_edge_on_leap_day():
    assert window_start_years(T(2024, 2, 29, 15, 30), 2) == T(2022, 2, 28)
    assert window_start_years(T(2024, 3, 1), 2) == T(2022, 3, 1)


def test_two_versions_of_a_new_account_make_one_member(spark):
    acc = spark.createDataFrame(
        [("A", 1, "40211", D("10.00"), T(2024, 1, 1), T(2024, 1, 1)),
         ("A", 1, "40211", D("20.00"), T(2024, 1, 1), T(2024, 1, 2)),
         (None, 2, "40211", D("5.00"), T(2024, 1, 1), None)], SOURCES["analytic_accounts"])
    dim, rejects = dimensions.account_dimension(acc)
    assert rows_of(dim, "analytic_account_key", "balance") == [(1, D("20.00"))]
    assert rejects.count() == 1


def test_not_in_rejects_null_keys_and_literal_null_aware_form(spark):
    target = spark.createDataFrame([("A",), (None,)], "k string")
    src = spark.createDataFrame([("A",), ("B",), (None,)], "k string")
    assert rows_of(not_in(src, target, "k"), "k") == [("B",)]
    assert not_in(src, target, "k", null_aware=True).count() == 0
    empty = spark.createDataFrame([], "k string")
    assert rows_of(not_in(spark.createDataFrame([("A",), (None,)], "k string"), empty, "k"), "k") == [("A",)]


def test_balance_mart_resums_all_accounts_of_an_affected_owner(spark):
    wh = Warehouse(spark, label="t_balances")
    rows = spark.createDataFrame(
        [("A", 7, "40211", D("100.00"), T(2024, 1, 1), T(2024, 1, 1)),
         ("B", 7, "40211", D("50.00"), T(2024, 1, 1), T(2024, 6, 1))], SOURCES["analytic_accounts"])
    accounts, _ = dimensions.account_dimension(rows)
    orgs, _ = dimensions.organization_dimension(spark.createDataFrame(
        [(7, "Org", None, None, None, T(2024, 1, 1), None)], SOURCES["organizations"]))
    marts.refresh_organization_balances(wh, rows, accounts, orgs, T(2024, 7, 1), bookmark=T(2024, 5, 1))
    out = wh.read(marts.ORG_BALANCES)
    assert rows_of(out, "organization_key", "total_balance") == [(1, D("150.00"))]
    # A rerun with the same bookmark updates the same row, it adds none.
    r = marts.refresh_organization_balances(wh, rows, accounts, orgs, T(2024, 7, 1), bookmark=T(2024, 5, 1))
    assert r == {"updated": 1, "inserted": 0, "rows": 1}


def _fact_dims(spark, accounts, types):
    acc = spark.createDataFrame([(i + 1, a) for i, a in enumerate(accounts)],
                                "analytic_account_key int, analytic_account_number string")
    typ = spark.createDataFrame([(i + 1, t) for i, t in enumerate(types)],
                                "transaction_type_key int, transaction_type string")
    return {"accounts": acc, "types": typ}


def _posting(i, acc, amount, ttype="FEE", date=T(2024, 1, 10), created=T(2024, 1, 10), updated=None):
    return (i, acc, D(amount), date, ttype, "x", created, updated)


def test_orphan_is_rejected_then_loaded_once_member_exists(spark):
    wh = Warehouse(spark, label="t_orphan")
    postings = spark.createDataFrame(
        [_posting(1, "A", "1.00"), _posting(2, "Z", "2.00"), _posting(3, "A", "3.00", ttype=None),
         _posting(4, "A", "4.00", date=None)], SOURCES["ledger_transactions"])
    inserted, rejected = facts.load_facts(spark, postings, _fact_dims(spark, ["A"], ["FEE"]), wh)
    assert (inserted, rejected) == (1, 3)
    reasons = rows_of(wh.read(facts.REJECTS_TABLE), "transaction_id", "reason")
    assert reasons == [(2, "unknown_account"), (3, "unknown_type"), (4, "missing_date")]
    inserted, _ = facts.load_facts(spark, postings, _fact_dims(spark, ["A", "Z"], ["FEE"]), wh)
    assert inserted == 1
    assert rows_of(facts.read_fact(wh), "transaction_id") == [(1,), (2,)]


def test_history_mart_same_day_rerun_keeps_one_row(spark):
    wh = Warehouse(spark, label="t_history")
    dims = _fact_dims(spark, ["A"], ["FEE"])
    day1 = spark.createDataFrame([_posting(1, "A", "10.00", created=T(2024, 1, 1))], SOURCES["ledger_transactions"])
    marts.refresh_transactions_history(wh, day1, dims, T(2024, 1, 1, 9))
    marts.refresh_transactions_history(wh, day1, dims, T(2024, 1, 1, 18))
    assert rows_of(marts.read_history(wh), "transaction_id", "amount", "load_date") == [
        (1, D("10.00"), dt.date(2024, 1, 1))]
    day2 = day1.union(spark.createDataFrame(
        [_posting(1, "A", "12.00", created=T(2024, 1, 1), updated=T(2024, 1, 2, 8))], day1.schema))
    marts.refresh_transactions_history(wh, day2, dims, T(2024, 1, 2, 9))
    assert rows_of(marts.read_history(wh), "transaction_id", "amount", "load_date") == [
        (1, D("10.00"), dt.date(2024, 1, 1)), (1, D("12.00"), dt.date(2024, 1, 2))]


def test_first_history_load_of_a_day_leaves_earlier_files(spark):
    wh = Warehouse(spark, label="t_history_append")
    dims = {
        "accounts": spark.createDataFrame([("A", 1)], "analytic_account_number string, analytic_account_key int"),
        "types": spark.createDataFrame([("IN", 1)], "transaction_type string, transaction_type_key int")}
    files = []
    for day in (1, 2):
        posting = (day, "A", D("10.00"), T(2024, 1, day), "IN", None, T(2024, 1, day), None)
        rows = spark.createDataFrame([posting], SOURCES["ledger_transactions"])
        assert marts.refresh_transactions_history(wh, rows, dims, T(2024, 1, day, 9)) == {"inserted": 1, "updated": 0}
        stored = spark.read.parquet(wh.path(marts.HISTORY)).select(F.input_file_name())
        files.append({r[0] for r in stored.collect()})
    assert files[0] < files[1]


def test_upsert_moving_a_row_to_another_month_empties_the_old_one(spark):
    wh = Warehouse(spark, label="t_move")
    jan = spark.createDataFrame([(1, 1, dt.date(2024, 1, 5), 1, D("5.00"), 1, None, None)], FACT)
    facts.append_new_facts(wh, jan)
    feb = spark.createDataFrame([(1, 1, dt.date(2024, 2, 5), 1, D("6.00"), 1, None, None)], FACT)
    assert facts.replace_facts(wh, feb) == {"inserted": 0, "updated": 1}
    assert rows_of(facts.read_fact(wh), "transaction_id", "transaction_date") == [(1, dt.date(2024, 2, 5))]
    import os
    folders = sorted(os.listdir(wh.path(facts.FACT_TABLE).replace("file:", "")))
    assert [f for f in folders if f.startswith("transaction_month")] == ["transaction_month=2024-02-01"]


def test_constraint_violations_block_the_write(spark):
    wh = Warehouse(spark, label="t_constraints")
    rows = spark.createDataFrame([
        (1, "A", D("1.00"), None, "FEE", "ok", None, None),
        (1, "A", D("1.00"), None, "FEE", "ok", None, None),
        (2, "A", None, None, "FEE", "x" * 256, None, None),
        (3, "A", D("10000000000000.00"), None, "FEE", "ok", None, None)],
        "transaction_id long, analytic_account_number string, amount decimal(16,2), transaction_date timestamp_ntz,"
        " transaction_type string, description string, created_at timestamp_ntz, updated_at timestamp_ntz")
    report = quality.check_then_write(wh, rows, "stg_transactions", quality.STAGING_TRANSACTIONS_CONTRACT)
    counts = {(r["rule"], r["column_name"]): r["violations"] for r in report.collect()}
    assert counts[("primary_key", "transaction_id")] == 1
    assert counts[("not_null", "amount")] == 1
    assert counts[("max_length", "description")] == 1
    assert counts[("precision", "amount")] == 1
    assert len(counts) == 7 and not wh.exists("stg_transactions")


def test_scd2_collapses_repeats_and_as_of_boundary(spark):
    rows = spark.createDataFrame([
        ("A", 1, "x", D("1.00"), None, T(2024, 1, 1)),
        ("A", 1, "x", D("1.00"), None, T(2024, 1, 2)),
        ("A", 1, "y", D("1.00"), None, T(2024, 1, 3))], SOURCES["analytic_accounts"])
    tracked = ["organization_id", "synthetic_account_number", "balance"]
    hist = scd2.build_history(rows, "analytic_account_number", tracked, ["updated_at", "created_at"])
    assert rows_of(hist, "synthetic_account_number", "valid_from", "valid_to") == [
        ("x", T(2024, 1, 1), T(2024, 1, 3)), ("y", T(2024, 1, 3), None)]
    assert rows_of(scd2.valid_at(hist, T(2024, 1, 3)), "synthetic_account_number") == [("y",)]
    assert scd2.valid_at(hist, T(2023, 12, 31)).count() == 0


def test_dense_balances_add_idle_days_after_all_shuffles(spark, capsys):
    fact = spark.createDataFrame([
        (1, 1, dt.date(2024, 1, 1), 1, D("7.00"), 1, None, None),
        (2, 1, dt.date(2024, 1, 4), 1, D("2.00"), 1, None, None),
        (3, 2, dt.date(2024, 1, 5), 1, D("1.00"), 1, None, None)], FACT)
    dense = balances.dense_end_of_day_balances(fact, dt.date(2024, 1, 5))
    assert [(k, day.day, int(a), int(c)) for k, day, a, c in rows_of(dense, *dense.columns)] == [
        (1, 1, 7, 7), (1, 2, 0, 7), (1, 3, 0, 7), (1, 4, 2, 9), (1, 5, 0, 9), (2, 5, 1, 1)]
    dense.explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and plan.index("Generate") < plan.index("Exchange")


def test_balances_turnover_and_dense_fill(spark):
    fact = spark.createDataFrame([
        (1, 1, dt.date(2024, 1, 1), 1, D("100.00"), 1, None, None),
        (2, 1, dt.date(2024, 1, 1), 1, D("-30.00"), 1, None, None),
        (3, 1, dt.date(2024, 1, 3), 1, D("5.00"), 1, None, None)], FACT)
    assert [r[-1] for r in rows_of(balances.end_of_day_balances(fact), "balance_date", "closing_balance")] == [
        D("70.00"), D("75.00")]
    dense = rows_of(balances.dense_end_of_day_balances(fact, dt.date(2024, 1, 3)), "balance_date", "closing_balance")
    assert [r[1] for r in dense] == [D("70.00"), D("70.00"), D("75.00")]
    t = balances.turnover(fact).first()
    assert (t["opening_balance"], t["inflow"], t["outflow"], t["closing_balance"]) == (
        D("0.00"), D("105.00"), D("30.00"), D("75.00"))


def test_skew_profile_worked_case_and_crc32_buckets(spark):
    df = spark.createDataFrame([("k",)] * 4 + [(None,)], "key string")
    out = profiling.skew_profile(df, "key", 4).collect()
    assert sorted(r["rows"] for r in out) == [0, 0, 0, 4]
    assert {round(r["skew_coefficient"], 9) for r in out} == {200.0}
    assert {r["idle_fraction"] for r in out} == {0.75} and {r["null_rows"] for r in out} == {1}
    keys = ["40211810000010000001", "Счёт", " 4021", "abc"]
    got = profiling.skew_profile(spark.createDataFrame([(k,) for k in keys], "key string"), "key", 64)
    expect = {}
    for k in keys:
        b = zlib.crc32(k.encode("utf-8")) % 64
        expect[b] = expect.get(b, 0) + 1
    assert {r["bucket"]: r["rows"] for r in got.collect() if r["rows"]} == expect


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_dense_keys_equal_global_numbering(spark, parts):
    import random

    rnd = random.Random(parts)
    keys = sorted({f"{rnd.randint(0, 10**6):07d}" for _ in range(500)})
    df = spark.createDataFrame([(k,) for k in reversed(keys)], "k string")
    got = rows_of(dense_keys(df, ["k"], "key", partitions=parts), "k", "key")
    assert got == [(k, i + 1) for i, k in enumerate(keys)]
    existing = spark.createDataFrame([(k, i + 1) for i, k in enumerate(keys[:100])], "k string, key int")
    more = spark.createDataFrame([(k,) for k in keys] + [("zzz",)], "k string")
    new = rows_of(continue_keys(more, existing, "k", "key"), "k", "key")
    assert new == [(k, i + 101) for i, k in enumerate(keys[100:] + ["zzz"])]


def test_latest_per_key_nulls_lowest_and_update_to_null(spark):
    df = spark.createDataFrame([(1, None, 5), (1, 2, 1), (2, None, 3)], "k int, u int, v int")
    assert rows_of(latest_per_key(df, ["k"], ["u"]), "k", "v") == [(1, 1), (2, 3)]
    target = spark.createDataFrame([(1, 10), (2, 20)], "k int, v int")
    changes = spark.createDataFrame([(1, None), (3, 30)], "k int, v int")
    assert rows_of(update_from(target, changes, "k", ["v"]), "k", "v", "_updated") == [
        (1, None, True), (2, 20, False)]
    assert rows_of(upsert(target, changes, "k"), "k", "v") == [(1, None), (2, 20), (3, 30)]


def test_changed_since_three_valued(spark):
    df = spark.createDataFrame([(None, None), (T(2024, 1, 1), None)], "created_at timestamp_ntz, updated_at timestamp_ntz")
    assert [r[0] for r in df.select(changed_since(T(2023, 1, 1))).collect()] == [None, True]
    assert [r[0] for r in df.select(unchanged_since(T(2023, 1, 1))).collect()] == [True, False]


def test_generated_rows_are_repeatable_digests(spark):
    from ledgerloom.sources.generate import generate_rows

    a = rows_of(generate_rows(spark, 100, 1000, "p", seed=7), "id", "value")
    b = rows_of(generate_rows(spark, 100, 1000, "p", seed=7), "id", "value")
    assert a == b and [r[0] for r in a] == list(range(1, 101))
    assert all(len(v) == 32 for _, v in a)


def test_trailing_window_is_inclusive(spark):
    from ledgerloom.operators.relational import trailing_window

    df = spark.createDataFrame([(T(2022, 2, 27, 23, 59, 59),), (T(2022, 2, 28),), (T(2025, 1, 1),)], "ts timestamp_ntz")
    assert trailing_window(df, "ts", T(2024, 2, 29), years=2).count() == 2
    d = spark.createDataFrame([(dt.date(2024, 12, 18),), (dt.date(2024, 12, 17),)], "d date")
    assert trailing_window(d, "d", T(2025, 1, 1, 10), days=14).count() == 1


@pytest.mark.parametrize("parts", [1, 4, 16])
def test_scd2_chunk_boundaries_do_not_change_versions(spark, parts):
    import random

    rnd = random.Random(parts)
    # Made-up version stream: one hot account with many versions, a few small ones.
    data = []
    for k, n in (("HOT", 400), ("B", 5), ("C", 1)):
        for i in range(n):
            data.append((k, rnd.choice([1, 2]), rnd.choice(["x", None]), None, T(2024, 1, 1) + dt.timedelta(hours=i)))
    df = spark.createDataFrame(data, "k string, o int, s string, b decimal(15,2), _t timestamp_ntz")
    got = rows_of(scd2.versions(df, "k", ["o", "s", "b"], partitions=parts), "k", "valid_from", "valid_to", "o", "s")
    expect = []
    by_key = {}
    for row in sorted(data, key=lambda r: (r[0], r[4])):
        by_key.setdefault(row[0], []).append(row)
    for k, rows in by_key.items():
        opened = [r for i, r in enumerate(rows) if i == 0 or r[1:4] != rows[i - 1][1:4]]
        for i, r in enumerate(opened):
            expect.append((k, r[4], opened[i + 1][4] if i + 1 < len(opened) else None, r[1], r[2]))
    assert got == sorted(expect)


def test_cleanse_keeps_every_copy_and_splits_large_copy_groups(spark):
    from ledgerloom.plans.quality import cleanse, expand_copies

    df = spark.createDataFrame([("a", 5), ("b", 1)], "k string, n long")
    out = expand_copies(df, "n", chunk_rows=2)
    assert sorted(r[0] for r in out.collect()) == ["a"] * 5 + ["b"]
    numbered = expand_copies(df, "n", chunk_rows=2, ordinal_col="i").collect()
    assert sorted((r["k"], r["i"]) for r in numbered) == [("a", i) for i in range(1, 6)] + [("b", 1)]
    # Made-up postings: three copies of the latest version, an older version and a bad number.
    p = _posting(1, "40211810000010000001 ", "1.00", updated=T(2024, 1, 2))
    rows = [p, p, p, _posting(1, "40211810000010000001", "9.00", updated=T(2024, 1, 1)),
            _posting(2, "12", "2.00")]
    res = cleanse(spark.createDataFrame(rows, SOURCES["ledger_transactions"]))
    got = sorted((r["transaction_id"], r["reject_reason"] or "", str(r["amount"])) for r in res.collect())
    assert got == [(1, "", "1.00"), (1, "superseded", "1.00"), (1, "superseded", "1.00"),
                   (1, "superseded", "9.00"), (2, "bad_account", "2.00")]


def test_partitioned_write_counts_rows_and_groups_files(spark):
    import os

    wh = Warehouse(spark, label="t_partitioned")
    schema = "id long, m date"
    empty = spark.createDataFrame([], schema)
    assert wh.write(empty.filter(F.col("id") > 0), "t", partition_by=["m"]) == 0
    rows = [(i, dt.date(2024, 1 + i % 3, 1)) for i in range(300)]
    df = spark.createDataFrame(rows, schema).repartition(8)
    assert wh.write(df, "t", partition_by=["m"]) == 300
    assert sorted(tuple(r) for r in wh.read("t").select("id", "m").collect()) == sorted(rows)
    local = wh.path("t").replace("file:", "")
    if os.path.isdir(local):
        for month in os.listdir(local):
            if month.startswith("m="):
                files = [f for f in os.listdir(os.path.join(local, month)) if f.endswith(".parquet")]
                assert len(files) == 1, (month, files)


@pytest.mark.parametrize("parts", [1, 4, 16])
def test_attach_versions_equals_interval_lookup(spark, parts):
    import random

    rnd = random.Random(7 + parts)
    # Made-up histories: one hot account with many versions and probes, a small one, and probes
    # before the first version, exactly on a boundary, with NULL time and with an unknown account.
    hist, probes = [], []
    for k, n in (("HOT", 60), ("B", 2)):
        starts = sorted(rnd.sample(range(1, 1000), n))
        for i, st in enumerate(starts):
            nxt = starts[i + 1] if i + 1 < n else None
            hist.append((k, i, T(2024, 1, 1) + dt.timedelta(hours=st),
                         T(2024, 1, 1) + dt.timedelta(hours=nxt) if nxt else None))
        probes.append((len(probes), k, T(2024, 1, 1) + dt.timedelta(hours=starts[-1])))
    for _ in range(300):
        probes.append((len(probes), rnd.choice(["HOT", "HOT", "B", "X"]), T(2024, 1, 1) + dt.timedelta(hours=rnd.randrange(1100))))
    probes += [(len(probes), "HOT", None), (len(probes) + 1, None, T(2024, 1, 5))]
    h = spark.createDataFrame(hist, "k string, v int, valid_from timestamp_ntz, valid_to timestamp_ntz")
    p = spark.createDataFrame(probes, "id int, k string, t timestamp_ntz")
    got = sorted(tuple(r) for r in scd2.attach_versions(p, h, "k", "t", ["v"], partitions=parts).collect())
    expect = []
    for pid, k, t in probes:
        hit = [(v, vf) for hk, v, vf, vt in hist if hk == k and t is not None and vf <= t and (vt is None or t < vt)]
        expect.append((pid, k, t, *(hit[0] if hit else (None, None))))
    assert got == sorted(expect)
