"""Activity of the warehouse by month, quarter and year, from statistics that merge.

Each month stores, for each transaction type, a count and two sketches: one of the accounts
(HyperLogLog), one of the amounts (KLL quantiles). Longer periods merge the sketches of their
months, so a new month is added without reading the postings of any other.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import month_start
from ledgerloom.plans.facts import full_fact, read_fact
from ledgerloom.storage import Warehouse

MONTHLY_STATISTICS = "stats/activity_by_month"
STORED = "transaction_type_key int, transaction_count long, accounts binary, amounts binary, month date"
# Accounts are off by 0.8 % on average with 2**14 registers, ranks of amounts by 0.4 % with k = 800.
LOG_REGISTERS, K = 14, 800


def store_months(wh: Warehouse, fact: DataFrame, months: Sequence[dt.date]) -> int:
    """Store the statistics of the given months, in place of earlier ones; ``fact`` holds their postings."""
    cents = (F.abs("amount") * 100).cast("long")
    statistics = fact.groupBy(month_start("transaction_date").alias("month"), "transaction_type_key").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.hll_sketch_agg("analytic_account_key", LOG_REGISTERS).alias("accounts"),
        F.kll_sketch_agg_bigint(cents, K).alias("amounts"))
    return wh.replace_partitions(statistics.filter(F.col("month").isin(list(months))), MONTHLY_STATISTICS, "month", months)


def activity(wh: Warehouse) -> DataFrame:
    """Postings, active accounts, median and 95th percentile of amounts by type and period."""
    months = wh.spark.read.schema(STORED).parquet(wh.path(MONTHLY_STATISTICS))
    period = F.explode(F.array(*[F.struct(F.lit(p).alias("period_type"), F.trunc("month", p).alias("period_start")) for p in ("month", "quarter", "year")]))
    merged = months.withColumn("p", period).groupBy("p.period_type", "p.period_start", "transaction_type_key").agg(
        F.sum("transaction_count").alias("transaction_count"), F.hll_union_agg("accounts").alias("accounts"), F.kll_merge_agg_bigint("amounts", K).alias("amounts"))
    amount = lambda rank: (F.kll_sketch_get_quantile_bigint("amounts", F.lit(rank)).cast("decimal(20,0)") / 100).cast("double")
    return merged.select("period_type", "period_start", "transaction_type_key", "transaction_count", F.hll_sketch_estimate("accounts").alias("active_accounts"),
                         amount(0.5).alias("median_amount"), amount(0.95).alias("p95_amount"))


def activity_by_period(spark: SparkSession, source_root: str) -> DataFrame:
    wh = full_fact(spark, source_root)
    fact = read_fact(wh)
    store_months(wh, fact, [r[0] for r in fact.select(month_start("transaction_date")).distinct().collect()])
    return activity(wh)
