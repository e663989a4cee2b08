"""Staging loads: watermark extracts appended unmodified to ``stg_<table>``.

The bookmark is read before the source is read and saved only after the
data write, so a change made during a load is picked up by the next one.
Rows equal to rows already staged are skipped, which makes a replay after a
stop between the data write and the bookmark write stage nothing twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import EPOCH, arrived_at, changed_since, ntz_lit
from ledgerloom.operators.versions import month_starts
from ledgerloom.plans import DEFAULT_AS_OF
from ledgerloom.schemas import SOURCES, STAGING_SOURCES
from ledgerloom.sources.tables import Sources
from ledgerloom.storage import Warehouse, bookmark_from


def watermarked_extract(src: DataFrame, bookmark: dt.datetime | None) -> DataFrame:
    """Source rows created or updated at or after the bookmark (epoch if none)."""
    return src.filter(changed_since(bookmark or EPOCH))


def stage_incremental(wh: Warehouse, table: str, src: DataFrame, as_of: dt.datetime) -> dict:
    """Append the table's changed rows not yet staged, then advance its bookmark.

    A staged row that equals a changed one passes the same bookmark test, so older
    staged rows are neither read nor shuffled.
    """
    b = wh.bookmark("staging", table) or EPOCH
    stg_name = f"stg_{table}"
    staged = wh.read(stg_name, SOURCES[STAGING_SOURCES[table]])
    new = watermarked_extract(src, b).subtract(watermarked_extract(staged, b))
    n = wh.write(new, stg_name, mode="append")
    wh.set_bookmark("staging", table, as_of)
    return {"table_name": table, "bookmark_used": b, "rows_staged": n, "new_bookmark": as_of}


def stage_all(wh: Warehouse, sources: Sources, as_of: dt.datetime) -> list[dict]:
    return [stage_incremental(wh, t, sources.table(s), as_of) for t, s in STAGING_SOURCES.items()]


def staging_report(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        [(r["table_name"], r["bookmark_used"], r["rows_staged"], r["new_bookmark"]) for r in rows],
        "table_name string, bookmark_used timestamp_ntz, rows_staged long, new_bookmark timestamp_ntz")


def staging_incremental_load(
    spark: SparkSession, source_root: str, as_of: dt.datetime = DEFAULT_AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Stage the four sources incrementally from the delivered bookmarks."""
    src = Sources(spark, source_root)
    wh = warehouse or Warehouse(spark, label="staging")
    if not wh.exists("_control/load_bookmarks"):
        wh.seed_bookmarks(src.load_bookmarks)
    rows = stage_all(wh, src, as_of)
    wh.write(staging_report(spark, rows), "ops/staging_runs", mode="append")
    return staging_report(spark, rows)


def watermark_extract(spark: SparkSession, source_root: str, table: str = "transactions") -> DataFrame:
    """Source rows changed since the table's staging bookmark."""
    src = Sources(spark, source_root)
    b = bookmark_from(src.load_bookmarks, "staging", table)
    return watermarked_extract(src.table(STAGING_SOURCES[table]), b)


# ------------------------------------------------------------------ many cycles at once
STAGED_AT = "staged_at"
CYCLES = month_starts(dt.date(2024, 1, 1), dt.date(2026, 1, 1))


def stage_cycles(wh: Warehouse, table: str, src: DataFrame, cycles: Sequence[dt.datetime]) -> DataFrame:
    """Stage what a series of incremental loads would, reading the source once.

    A cycle extracts the rows that arrived from the cycle before up to itself, both included.
    So equal rows are extracted in the same one or two cycles, and staged by the first. They
    are counted before they are placed. New rows go to one partition for each cycle, and a
    repeated run puts them there again. Returns rows extracted, staged and skipped by cycle.
    """
    since = [EPOCH, *cycles]
    spans = F.array(*[F.struct(ntz_lit(c).alias("as_of"), ntz_lit(b).alias("since")) for c, b in zip(cycles, since, strict=False)])
    extracted = F.filter(spans, lambda s: (s["since"] <= arrived_at()) & (arrived_at() <= s["as_of"]))
    copies = src.groupBy(*src.columns).agg(F.count(F.lit(1)).alias("_copies")).withColumn("_in", F.transform(extracted, lambda s: s["as_of"]))
    copies = copies.filter(F.size("_in") > 0).withColumn(STAGED_AT, F.col("_in")[0].cast("date")).checkpoint(eager=True)
    wh.replace_partitions(copies.drop("_copies", "_in"), f"stg_{table}", STAGED_AT, [c.date() for c in cycles])
    # Only the first cycle of a row stages it.
    counted = copies.select("_copies", F.posexplode("_in").alias("_place", "as_of")).groupBy("as_of").agg(
        F.sum("_copies").alias("rows_extracted"), F.count_if(F.col("_place") == 0).alias("rows_staged"))
    every = wh.spark.createDataFrame([(c,) for c in cycles], "as_of timestamp_ntz")
    extracted, staged = (F.coalesce(c, F.lit(0)).cast("long") for c in ("rows_extracted", "rows_staged"))
    return every.join(counted, "as_of", "left").select(
        F.lit(table).alias("table_name"), "as_of", extracted.alias("rows_extracted"), staged.alias("rows_staged"), (extracted - staged).alias("rows_skipped"))


def staging_reconciliation(spark: SparkSession, source_root: str, cycles: Sequence[dt.datetime] = CYCLES) -> DataFrame:
    """Does staging lose anything? Rows extracted, staged and skipped, by source and cycle."""
    src, wh = Sources(spark, source_root), Warehouse(spark, label="staging_reconciliation")
    for table, source in STAGING_SOURCES.items():
        wh.write(stage_cycles(wh, table, src.table(source), cycles), "ops/staging_cycles", mode="append")
    return wh.read("ops/staging_cycles")
