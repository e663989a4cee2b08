"""Table profiles: column statistics, key skew, duplicates, orphans, lateness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def render(col: Column, dtype: T.DataType) -> Column:
    """Text form of a value: plain digits, fixed decimals, ISO timestamps
    with trailing fraction zeros dropped, strings unchanged."""
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        text = F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        return F.regexp_replace(F.regexp_replace(text, "0+$", ""), "\\.$", "")
    return col.cast("string")


def column_profile(df: DataFrame, approx_rsd: float | None = None) -> DataFrame:
    """One row per column: rows, NULLs, distinct (exact or estimated), min, max.

    Counts, NULLs, minima and maxima come from one aggregation pass. Exact
    distinct counts are one single-column ``distinct`` per column, so each
    reads only its own column and pre-aggregates map-side, instead of
    expanding every row once per column; estimated counts are HyperLogLog++
    sketches in the same pass.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        aggs += [
            F.count_if(c.isNull()).alias(f"_n{i}"),
            render(F.min(c), f.dataType).alias(f"_lo{i}"),
            render(F.max(c), f.dataType).alias(f"_hi{i}"),
        ]
        if approx_rsd:
            aggs.append(F.approx_count_distinct(c, approx_rsd).cast("double").alias(f"_d{i}"))
    wide = df.agg(*aggs)
    per_col = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"_n{i}").alias("null_count"),
                 F.col(f"_lo{i}").alias("min_value"), F.col(f"_hi{i}").alias("max_value"),
                 *([F.col(f"_d{i}").alias("distinct")] if approx_rsd else []))
        for i, f in enumerate(df.schema.fields)
    ])
    long = wide.select(F.col("_rows").alias("row_count"), F.inline(per_col))
    if not approx_rsd:
        counts = None
        for f in df.schema.fields:
            one = df.select(f.name).filter(F.col(f.name).isNotNull()).distinct().agg(
                F.lit(f.name).alias("column_name"), F.count(F.lit(1)).alias("distinct"))
            counts = one if counts is None else counts.unionByName(one)
        long = long.join(counts, "column_name")
    return long.select("column_name", "row_count", "null_count", "distinct", "min_value", "max_value")


def hash_bucket_counts(df: DataFrame, key: str, n: int) -> DataFrame:
    """Rows per CRC-32 bucket of a key's UTF-8 bytes, every bucket 0..n-1 present."""
    bucket = F.pmod(F.crc32(F.col(key).cast("binary")), F.lit(n)).cast("int")
    counted = df.groupBy(F.when(F.col(key).isNotNull(), bucket).alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"))
    nulls = counted.filter(F.col("bucket").isNull()).select(F.col("rows").alias("null_rows"))
    buckets = df.sparkSession.range(n).select(F.col("id").cast("int").alias("bucket"))
    full = buckets.join(counted.filter(F.col("bucket").isNotNull()), "bucket", "left").select(
        "bucket", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
    return full, nulls


def skew_profile(df: DataFrame, key: str, n: int) -> DataFrame:
    """Bucket counts with skew coefficient 100*stddev/mean and idle fraction (max-mean)/max."""
    full, nulls = hash_bucket_counts(df, key, n)
    stats = full.agg(
        F.stddev_samp("rows").alias("_sd"), F.avg("rows").alias("_mean"), F.max("rows").alias("_max"))
    null_rows = nulls.agg(F.coalesce(F.sum("null_rows"), F.lit(0)).cast("long").alias("null_rows"))
    s = stats.first()
    z = null_rows.first()[0]
    sd, mean, mx = s["_sd"], s["_mean"], s["_max"]
    coef = 100.0 * sd / mean if mean else None
    idle = (mx - mean) / mx if mx else None
    return full.select(
        "bucket", "rows", F.lit(z).cast("long").alias("null_rows"),
        F.lit(coef).cast("double").alias("skew_coefficient"), F.lit(idle).cast("double").alias("idle_fraction"),
    )


def hot_values(df: DataFrame, table: str, columns: Sequence[str], share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Values that hold at least ``share`` of all rows in any of the columns, in one pass.

    A frequent-items sketch keeps ``tracked`` values a column instead of a group for each. Its
    counts are off by less than 4 / ``tracked`` of the rows, so values are listed from a tenth
    below the share on: none above the share is missed. NULL is not a value.
    """
    most = int(1.25 / share)
    found = df.agg(F.count(F.lit(1)).alias("table_rows"), *[
        F.expr(f"approx_top_k(CAST({c} AS STRING), {most}, {tracked}) FILTER (WHERE {c} IS NOT NULL)").alias(c) for c in columns])
    lists = F.explode(F.array(*[F.struct(F.lit(f"{table}.{c}").alias("column_name"), F.transform(
        c, lambda x: F.struct(x["item"].alias("key_value"), x["count"].alias("row_count"))).alias("values")) for c in columns]))
    values = found.select("table_rows", lists.alias("l")).select("l.column_name", "table_rows", F.inline("l.values"))
    return values.filter(F.col("row_count") >= 0.9 * share * F.col("table_rows")).select("column_name", "key_value", "row_count", "table_rows")


def duplicate_profile(df: DataFrame, table: str, key: str) -> DataFrame:
    """Exact repeats, NULL keys and multi-version keys of one table."""
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = whole.groupBy(key).agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_versions"))
    k = F.col(key).isNotNull()
    return per_key.agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.sum("_versions").cast("long").alias("distinct_rows"),
        F.coalesce(F.sum(F.when(~k, F.col("_rows"))), F.lit(0)).cast("long").alias("null_keys"),
        F.count_if(k).alias("keys"),
        F.count_if(k & (F.col("_versions") >= 2)).alias("keys_with_versions"),
    ).select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "*")


def orphan_profile(child: DataFrame, ref: str, parent: DataFrame, parent_col: str, relation: str) -> DataFrame:
    """Child rows whose reference matches no parent value exactly."""
    from ledgerloom.operators.relational import broadcast_if_small

    parents = broadcast_if_small(
        parent.select(F.col(parent_col).alias("_pv")).filter(F.col("_pv").isNotNull()).distinct()
        .withColumn("_hit", F.lit(True)))
    j = child.select(ref).join(parents, F.col(ref) == F.col("_pv"), "left")
    orphan = F.col(ref).isNotNull() & F.col("_hit").isNull()
    return j.agg(
        F.count(F.lit(1)).alias("child_rows"),
        F.count_if(F.col(ref).isNull()).alias("null_refs"),
        F.count_if(orphan).alias("orphan_rows"),
        F.count_distinct(F.when(orphan, F.col(ref))).alias("orphan_keys"),
    ).select(F.lit(relation).alias("relation"), "*")


LAG_BUCKETS = ["negative", "under_1_day", "1_to_14_days", "15_to_60_days", "over_60_days", "unknown"]


def lag_bucket(arrived: Column, business: Column) -> Column:
    """Bucket of how late a row arrived after its business time."""
    def after(days: int) -> Column:
        return business + F.expr(f"INTERVAL {days} DAYS")

    return (
        F.when(arrived.isNull() | business.isNull(), "unknown")
        .when(arrived < business, "negative")
        .when(arrived < after(1), "under_1_day")
        .when(arrived < after(15), "1_to_14_days")
        .when(arrived < after(61), "15_to_60_days")
        .otherwise("over_60_days")
    )


def lag_profile(sources: Sequence[tuple[str, DataFrame, Column, Column]]) -> DataFrame:
    """Rows per table and lag bucket, all buckets present."""
    spark = sources[0][1].sparkSession
    counted = None
    for name, df, arrived, business in sources:
        part = df.select(F.lit(name).alias("table_name"), lag_bucket(arrived, business).alias("lag_bucket"))
        counted = part if counted is None else counted.unionByName(part)
    counts = counted.groupBy("table_name", "lag_bucket").agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.createDataFrame([(n, b) for n, *_ in sources for b in LAG_BUCKETS], "table_name string, lag_bucket string")
    return grid.join(counts, ["table_name", "lag_bucket"], "left").select(
        "table_name", "lag_bucket", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
