"""How late and corrected postings change what earlier loads reported."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import EPOCH, arrived_at, date_lit, month_start, ntz_lit
from ledgerloom.operators.relational import broadcast_if_small, latest_per_key
from ledgerloom.operators.versions import NEVER, known_versions, month_starts
from ledgerloom.plans.dimensions import POSTING_ORDER, save_dimension, save_type_dimension
from ledgerloom.plans.facts import classify_postings, latest_postings
from ledgerloom.plans.marts import MONTHLY
from ledgerloom.schemas import MONEY, WIDE_MONEY
from ledgerloom.sources.tables import Sources
from ledgerloom.storage import Warehouse

GROUP = ["analytic_account_key", "transaction_month"]
FEED = "feeds/monthly_transactions"
FEED_SCHEMA = "analytic_account_key int, transaction_month date, amount_change decimal(25,2), count_change long, load_date date"
CLOSED_BALANCES = "closes/account_balances"
LOADS = month_starts(dt.date(2024, 1, 1), dt.date(2026, 1, 1))
CLOSES = month_starts(dt.date(2022, 2, 1), dt.date(2025, 1, 1))


def _narrow(postings: DataFrame) -> DataFrame:
    return postings.select("transaction_id", *POSTING_ORDER)


def _dimensions(wh: Warehouse, src: Sources) -> dict[str, DataFrame]:
    return {"accounts": save_dimension(wh, "dim_analytic_accounts", src.analytic_accounts), "types": save_type_dimension(wh, src.ledger_transactions)}


# --------------------------------------------------------------- history mart
def late_changes(postings: DataFrame, dims: dict[str, DataFrame], days: Sequence[dt.datetime]) -> DataFrame:
    """Per load day of the history mart: rows stamped, and those that a later version changes.

    A day stamps the latest of the rows that arrived since the last day that stamped any. So
    one pass places every row on its days. Only if a day turns out to stamp nothing, the days
    after it reach back further, and the pass is repeated.
    """
    rows = _narrow(postings).withColumn("arrived", arrived_at())
    newest_first = Window.partitionBy("transaction_id").orderBy(*[F.col(c).desc_nulls_last() for c in POSTING_ORDER])
    since = dict(zip(days, [EPOCH, *days], strict=False))
    while True:
        spans = F.array(*[F.struct(ntz_lit(d).alias("day"), ntz_lit(b).alias("since")) for d, b in since.items()])
        seen = F.filter(spans, lambda s: (s["since"] <= F.col("arrived")) & (F.col("arrived") <= s["day"]))
        placed = rows.withColumn("day", F.explode_outer(F.transform(seen, lambda s: s["day"])))
        newest = latest_per_key(placed, ["transaction_id", "day"], POSTING_ORDER)
        newest = newest.withColumn("final", F.first(F.struct("amount", "arrived")).over(newest_first))
        stamped = classify_postings(newest.filter(F.col("day").isNotNull()), dims["accounts"], dims["types"]).filter(F.col("reason").isNull())
        later = F.col("final.arrived") > F.col("day")
        impact = stamped.groupBy("day").agg(
            F.count(F.lit(1)).alias("stamped_postings"), F.count_if(later).alias("changed_later"),
            F.coalesce(F.sum(F.when(later, F.col("final.amount") - F.col("amount"))), F.lit(0)).cast(WIDE_MONEY).alias("amount_difference"))
        found = {r["day"] for r in impact.select("day").collect()}
        reached, last = {}, EPOCH
        for day in days:
            reached[day], last = last, day if day in found else last
        if reached == since:
            break
        since = reached
    every = postings.sparkSession.createDataFrame([(d,) for d in days], "day timestamp_ntz")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("stamped_postings", "changed_later")]
    return every.join(impact, "day", "left").select(
        F.col("day").cast("date").alias("load_date"), *counts, F.coalesce("amount_difference", F.lit(0)).cast(WIDE_MONEY).alias("amount_difference"))


def late_change_impact(spark: SparkSession, source_root: str, days: Sequence[dt.datetime] = LOADS) -> DataFrame:
    """How far each load day of the history mart is off, now that later versions are known."""
    wh, src = Warehouse(spark, label="late_changes"), Sources(spark, source_root)
    wh.write(late_changes(src.ledger_transactions, _dimensions(wh, src), days), "checks/late_change_impact", mode="overwrite")
    return wh.read("checks/late_change_impact")


# --------------------------------------------------------------- monthly mart
def signed_changes(postings: DataFrame, dims: dict[str, DataFrame], loads: Sequence[dt.datetime]) -> DataFrame:
    """What each load changes in the monthly totals of an account.

    A version adds its posting to its group when it becomes known, and takes it out when a
    later one replaces it. So a corrected posting changes a total by the difference, and one
    that moves leaves one group and enters another.
    """
    versions = known_versions(_narrow(postings), "transaction_id", POSTING_ORDER, loads)
    valid = classify_postings(versions, dims["accounts"], dims["types"]).filter(F.col("reason").isNull())
    change = F.explode(F.array(F.struct(F.col("known_from").alias("load_date"), F.lit(1).alias("sign")), F.struct(F.col("known_until").alias("load_date"), F.lit(-1).alias("sign"))))
    signed = valid.select("analytic_account_key", month_start("transaction_date").alias("transaction_month"), "amount", change.alias("c"))
    changes = signed.filter(F.col("c.load_date") < date_lit(NEVER)).groupBy(*GROUP, F.col("c.load_date").alias("load_date")).agg(
        F.sum(F.col("amount") * F.col("c.sign")).cast(WIDE_MONEY).alias("amount_change"), F.sum("c.sign").cast("long").alias("count_change"))
    return changes.filter("amount_change <> 0 or count_change <> 0").select(*GROUP, "amount_change", "count_change", "load_date")


def extend_change_feed(wh: Warehouse, postings: DataFrame, dims: dict[str, DataFrame], loads: Sequence[dt.datetime]) -> int:
    """Feed the changes of loads after the last one fed, and apply them to the monthly mart.

    Only postings with a version that arrived since are looked at, and only groups that
    change are written to the mart; emptied ones leave it. Each load is one partition of the
    feed, and a group's total is the sum of its changes. So a load that is repeated, also
    after a stop, changes nothing. Returns the number of loads fed.
    """
    done = wh.bookmark("mart", FEED)
    new = [x for x in loads if done is None or x > done]
    if not new:
        return 0
    if done is not None:
        late = postings.filter(arrived_at() > ntz_lit(done)).select("transaction_id").distinct()
        postings = postings.join(broadcast_if_small(late), "transaction_id", "left_semi")
    changes = signed_changes(postings, dims, loads).filter(F.col("load_date") >= date_lit(new[0]))
    wh.replace_partitions(changes, FEED, "load_date", [x.date() for x in new])
    feed = read_feed(wh)
    touched = feed.filter(F.col("load_date") >= date_lit(new[0])).select(*GROUP).distinct().checkpoint(eager=True)
    months = [r[0] for r in touched.select("transaction_month").distinct().collect()]
    totals = feed.filter(F.col("transaction_month").isin(months)).join(broadcast_if_small(touched), GROUP, "left_semi").groupBy(*GROUP).agg(
        F.sum("amount_change").cast(MONEY).alias("total_amount"), F.sum("count_change").cast("int").alias("transaction_count"))
    if months:
        mart = wh.read(MONTHLY, totals.schema).filter(F.col("transaction_month").isin(months))
        merged = mart.join(broadcast_if_small(touched), GROUP, "left_anti").unionByName(totals.filter("transaction_count > 0"))
        wh.replace_partitions(merged, MONTHLY, "transaction_month", months)
    wh.set_bookmark("mart", FEED, new[-1])
    return len(new)


def read_feed(wh: Warehouse) -> DataFrame:
    return wh.spark.read.schema(FEED_SCHEMA).parquet(wh.path(FEED))


def monthly_mart_change_feed(spark: SparkSession, source_root: str, loads: Sequence[dt.datetime] = LOADS) -> DataFrame:
    """Changes of the monthly mart, load by load, for systems that follow it."""
    wh, src = Warehouse(spark, label="change_feed"), Sources(spark, source_root)
    extend_change_feed(wh, src.ledger_transactions, _dimensions(wh, src), loads)
    return read_feed(wh).select("load_date", *GROUP, "amount_change", "count_change")


# --------------------------------------------------------------- closed months
def _restatements(postings: DataFrame, dims: dict[str, DataFrame], closes: Sequence[dt.datetime]) -> DataFrame:
    """By close and account, what the postings that were unknown or different then add up to:
    as ``reported``, as ``restated`` by today's versions, and the part of it that is ``late``."""
    versions = classify_postings(known_versions(_narrow(postings), "transaction_id", POSTING_ORDER, closes), dims["accounts"], dims["types"])
    valid = F.col("reason").isNull()
    facts = versions.select("transaction_id", "known_from", "known_until", F.when(valid, F.struct(
        F.col("analytic_account_key").alias("account"), F.col("transaction_date").cast("date").alias("day"), "amount")).alias("fact"))
    by_load = Window.partitionBy("transaction_id").orderBy("known_from")
    whole = by_load.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # A null fact must not be skipped, so it travels inside another struct.
    facts = facts.withColumn("final", F.last(F.struct("fact")).over(whole)["fact"]).withColumn("first", F.row_number().over(by_load) == 1)
    span = lambda start, stop, fact: F.struct(start.alias("start"), stop.alias("stop"), fact.alias("was"))
    before = F.when(F.col("first"), span(date_lit(dt.date(1, 1, 1)), F.col("known_from"), F.lit(None).cast(facts.schema["fact"].dataType)))
    own = F.when(F.col("known_until").isNotNull(), span(F.col("known_from"), F.col("known_until"), F.col("fact")))
    spans = facts.select("final", F.explode(F.array_compact(F.array(before, own))).alias("s")).select("final", "s.*")
    # Closes in which either version counts, and today's was not known yet.
    days = F.array(*[date_lit(c) for c in closes])
    counts = F.filter(days, lambda d: (d >= F.col("start")) & (d < F.col("stop")) & (d > F.least("was.day", "final.day")))
    pairs = spans.withColumn("close_date", F.explode(counts))
    reported = F.when(F.col("was.day") < F.col("close_date"), F.col("was"))
    restated = F.when(F.col("final.day") < F.col("close_date"), F.col("final"))
    pairs = pairs.select("close_date", reported.alias("was"), restated.alias("is"))
    late = ~F.coalesce(F.col("was.account") == F.col("is.account"), F.lit(False))
    zero = F.lit(0).cast(MONEY)
    side = lambda fact, reported, restated, late: F.when(F.col(fact).isNotNull(), F.struct(
        F.col(f"{fact}.account").alias("analytic_account_key"), reported.alias("reported"), restated.alias("restated"), late.alias("late")))
    both = F.explode(F.array_compact(F.array(
        side("was", F.col("was.amount"), zero, zero), side("is", zero, F.col("is.amount"), F.when(late, F.col("is.amount")).otherwise(zero)))))
    return pairs.select("close_date", both.alias("x")).groupBy("close_date", "x.analytic_account_key").agg(
        *[F.sum(f"x.{c}").cast(WIDE_MONEY).alias(c) for c in ("reported", "restated", "late")])


def _balances_at(facts: DataFrame, closes: Sequence[dt.datetime]) -> DataFrame:
    """Balance of each account at each close after its first posting."""
    days = [date_lit(c) for c in closes]
    # Postings count from the first close after them on.
    counted = facts.withColumn("close_date", F.get(F.filter(F.array(*days), lambda d: d > F.col("transaction_date")), F.lit(0))).filter("close_date is not null")
    moved = counted.groupBy("analytic_account_key", "close_date").agg(F.sum("amount").alias("amount"))
    by_close = Window.partitionBy("analytic_account_key").orderBy("close_date")
    balance = F.sum("amount").over(by_close).cast(WIDE_MONEY)
    stop = F.lead("close_date", 1, closes[-1].date() + dt.timedelta(days=1)).over(by_close)
    held = moved.select("analytic_account_key", "close_date", balance.alias("balance"), stop.alias("_stop"))
    until = F.filter(F.array(*days), lambda d: (d >= F.col("close_date")) & (d < F.col("_stop")))
    return held.select("analytic_account_key", "balance", F.explode(until).alias("close_date"))


def close_months(wh: Warehouse, postings: DataFrame, dims: dict[str, DataFrame], closes: Sequence[dt.datetime]) -> DataFrame:
    """Store the balance of every account at every close, as reported then and as restated now.

    Today's balances are summed once. What was reported differs from them only by postings
    that came or changed after the close, and only those are followed through the closes.
    """
    latest = classify_postings(latest_postings(_narrow(postings)), dims["accounts"], dims["types"]).filter(F.col("reason").isNull())
    today = _balances_at(latest.select("analytic_account_key", F.col("transaction_date").cast("date").alias("transaction_date"), "amount"), closes)
    changed = _restatements(postings, dims, closes)
    zero = F.lit(0).cast(WIDE_MONEY)
    balance, reported, restated, late = (F.coalesce(c, zero) for c in ("balance", "reported", "restated", "late"))
    balances = today.join(changed, ["close_date", "analytic_account_key"], "full").select(
        "analytic_account_key", (balance - restated + reported).cast(WIDE_MONEY).alias("reported_balance"), balance.alias("restated_balance"),
        late.alias("late_amount"), (restated - reported - late).cast(WIDE_MONEY).alias("corrected_amount"), "close_date")
    wh.write(balances, CLOSED_BALANCES, mode="overwrite", partition_by=["close_date"])
    return wh.read(CLOSED_BALANCES)


def restated_month_end_balances(spark: SparkSession, source_root: str, closes: Sequence[dt.datetime] = CLOSES) -> DataFrame:
    """Balances that have changed since their month was closed, and whether postings came late or were corrected."""
    wh, src = Warehouse(spark, label="restated_balances"), Sources(spark, source_root)
    balances = close_months(wh, src.ledger_transactions, _dimensions(wh, src), closes)
    return balances.filter("reported_balance <> restated_balance").select(
        "close_date", "analytic_account_key", "reported_balance", "restated_balance", "late_amount", "corrected_amount")
