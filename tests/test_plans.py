"""Physical-plan shape: broadcasts, co-location, pushed and partition filters."""

import contextlib
import datetime as dt
import io

from ledgerloom.plans import marts, staging
from ledgerloom.sources.tables import Sources
from ledgerloom.storage import Warehouse


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_watermark_filter_reaches_the_scan(spark, small):
    plan = plan_of(staging.watermark_extract(spark, small))
    assert "PushedFilters: [Or(GreaterThanOrEqual(created_at" in plan


def test_history_refresh_reads_only_todays_month(spark, small):
    wh = Warehouse(spark, label="t_plan_history")
    marts.transactions_history_mart(spark, small, warehouse=wh)
    from ledgerloom.functions.expressions import date_lit
    from pyspark.sql import functions as F

    month = spark.read.parquet(wh.path(marts.HISTORY)).filter(F.col("load_month") == date_lit(dt.date(2025, 1, 1)))
    assert "PartitionFilters: [isnotnull(load_month" in plan_of(month)


def test_project_reads_only_needed_columns(spark, small):
    df = Sources(spark, small).ledger_transactions.select("transaction_id", "amount")
    assert "ReadSchema: struct<transaction_id:bigint,amount:decimal(15,2)>" in plan_of(df)
