"""Streaming ingest of landing CSV deliveries: each file name handled once.

A file name is handled at its first delivery: a good one is loaded, a bad
one is quarantined with its lines. Later deliveries of a handled name are
skipped, across micro-batches and restarts. Every micro-batch has a
partition of its own in the target, the quarantine and the table of handled
names. A batch that is repeated after a stop replaces what it wrote before,
so nothing is loaded twice, and no batch reads the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.plans.landing import DELIVERY, TARGET_SCHEMA, judge_deliveries, parse_lines
from ledgerloom.schemas import SOURCES
from ledgerloom.storage import Warehouse
from ledgerloom.streaming.common import arrivals, run_available

TARGET = "landing_stream_rows"
HANDLED = "landing_stream_handled"
QUARANTINE = "quarantine/landing_stream_lines"
BATCH = T.StructField("batch", T.StringType())
ROWS_STORED = T.StructType([SOURCES["landing_lines"]["file_name"], *TARGET_SCHEMA, BATCH])
HANDLED_STORED = T.StructType([*(SOURCES["landing_lines"][c] for c in DELIVERY), T.StructField("rows_loaded", T.LongType()),
                               T.StructField("first_bad_line", T.IntegerType()), BATCH])


def handle_deliveries(wh: Warehouse, lines: DataFrame, batch: str) -> int:
    """Load or quarantine the first delivery of every name that no other batch handled.

    ``batch`` names this batch for good. Returns the rows loaded.
    """
    firsts = lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    others = wh.read(HANDLED, HANDLED_STORED).filter(F.col("batch") != batch).select("file_name")
    firsts = firsts.join(others, "file_name", "left_anti")
    first_lines = lines.join(firsts, DELIVERY, "left_semi").checkpoint(eager=True)
    parsed = parse_lines(first_lines)
    verdicts = judge_deliveries(first_lines, parsed).checkpoint(eager=True)
    good = verdicts.filter(F.col("first_bad_line").isNull()).select(*DELIVERY)
    bad = verdicts.filter(F.col("first_bad_line").isNotNull()).select(*DELIVERY)
    rows = parsed.join(good, DELIVERY, "left_semi").select("file_name", "id", "value")
    report = verdicts.select(*DELIVERY, F.when(F.col("first_bad_line").isNull(), F.col("lines")).otherwise(0).alias("rows_loaded"), "first_bad_line")

    def put(df: DataFrame, table: str) -> int:
        return wh.replace_partitions(df.withColumn("batch", F.lit(batch)), table, "batch", [batch])

    loaded = put(rows, TARGET)
    put(first_lines.join(bad, DELIVERY, "left_semi"), QUARANTINE)
    put(report, HANDLED)
    return loaded


def _handle_batches(wh: Warehouse, stream: DataFrame, checkpoint: str) -> None:
    """Handle each micro-batch under the name of its stream, which its checkpoint keeps, and its number."""

    def handle(df: DataFrame, batch_id: int) -> None:
        stream_id = df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        handle_deliveries(wh, df, f"{stream_id}-{batch_id}")

    run_available(stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint))


def ingest_landing(spark: SparkSession, landing_dir: str, wh: Warehouse, checkpoint: str,
                   files_per_batch: int | None = None) -> None:
    """Run the landing stream over all files available now."""
    stream = arrivals(spark, landing_dir, SOURCES["landing_lines"], files_per_batch)
    _handle_batches(wh, stream, checkpoint)


def loaded_rows(wh: Warehouse) -> DataFrame:
    return wh.read(TARGET, ROWS_STORED).drop("batch")


def ingest_landing_files(spark: SparkSession, landing_dir: str, wh: Warehouse, checkpoint: str,
                         files_per_batch: int | None = None) -> None:
    """The same ingest over landing CSV files themselves: each new file is
    read whole, split into numbered lines and handled like a delivery."""
    stream = spark.readStream.option("maxFilesPerTrigger", files_per_batch or 1000).text(
        landing_dir, wholetext=True)
    stream = stream.select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.posexplode(F.split("value", "\n", -1)).alias("pos", "line"),
    ).select("file_name", (F.col("pos") + 1).cast("int").alias("line_number"), "line", "landed_at")
    _handle_batches(wh, stream, checkpoint)
