"""Data-quality jobs: constraints, profiles, duplicates, orphans, cleansing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import ntz_lit
from ledgerloom.operators import profiling
from ledgerloom.operators.relational import broadcast_if_small, latest_per_key
from ledgerloom.plans import DEFAULT_AS_OF
from ledgerloom.plans.dimensions import POSTING_ORDER
from ledgerloom.sources.tables import Sources
from ledgerloom.storage import Warehouse

# Declared constraints of the posting staging table.
STAGING_TRANSACTIONS_CONTRACT = {
    "primary_key": "transaction_id",
    "not_null": ["transaction_id", "amount"],
    "max_length": {"analytic_account_number": 255, "transaction_type": 255, "description": 255},
    "precision": {"amount": (15, 2)},
}


def constraint_violations(df: DataFrame, contract: dict) -> DataFrame:
    """Violations per rule in one aggregation pass (repeated rows count each time)."""
    aggs, labels = [], []
    pk = contract["primary_key"]
    aggs.append((F.count(F.lit(1)) - F.count_distinct(pk)).alias("_v0"))
    labels.append(("primary_key", pk))
    for c in contract["not_null"]:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_v{len(labels)}"))
        labels.append(("not_null", c))
    for c, n in contract["max_length"].items():
        aggs.append(F.count_if(F.char_length(c) > n).alias(f"_v{len(labels)}"))
        labels.append(("max_length", c))
    for c, (p, s) in contract["precision"].items():
        col = F.col(c)
        too_big = F.abs(col) >= F.lit(10 ** (p - s))
        too_fine = col.cast(f"decimal(38,{s})") != col.cast("decimal(38,18)")
        aggs.append(F.count_if(too_big | too_fine).alias(f"_v{len(labels)}"))
        labels.append(("precision", c))
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(c).alias("column_name"),
                              F.col(f"_v{i}").cast("long").alias("violations"))
                     for i, (r, c) in enumerate(labels)])
    return wide.select(F.inline(rows))


def check_then_write(wh: Warehouse, df: DataFrame, table: str, contract: dict) -> DataFrame:
    """Write ``df`` only when it violates none of the contract's rules."""
    report = constraint_violations(df, contract)
    wh.write(report, f"checks/{table}", mode="overwrite")
    report = wh.read(f"checks/{table}")
    if report.filter(F.col("violations") > 0).count() == 0:
        wh.write(df, table, mode="append")
    return report


def constraint_check(spark: SparkSession, source_root: str) -> DataFrame:
    """Check staged postings against the staging table's constraints before writing."""
    wh = Warehouse(spark, label="constraint_check")
    return check_then_write(wh, Sources(spark, source_root).ledger_transactions, "stg_transactions",
                            STAGING_TRANSACTIONS_CONTRACT)


def _statistics(spark, source_root, approx_rsd):
    src = Sources(spark, source_root)
    prof = profiling.column_profile(src.ledger_transactions, approx_rsd)
    name = "distinct_estimate" if approx_rsd else "distinct_count"
    return prof.withColumnRenamed("distinct", name).select(
        "column_name", "row_count", "null_count", name, "min_value", "max_value")


def column_statistics(spark: SparkSession, source_root: str) -> DataFrame:
    """Exact column profile of the posting extract; also stored for the optimizer."""
    wh = Warehouse(spark, label="column_statistics")
    db = f"stats_{wh.root.rsplit('-', 1)[-1]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{wh.path('catalog')}'")
    spark.sql(f"CREATE TABLE {db}.ledger_transactions USING parquet LOCATION "
              f"'{Sources(spark, source_root).path('ledger_transactions')}'")
    spark.sql(f"ANALYZE TABLE {db}.ledger_transactions COMPUTE STATISTICS FOR ALL COLUMNS")
    prof = _statistics(spark, source_root, None)
    wh.write(prof, "stats/ledger_transactions", mode="overwrite")
    return wh.read("stats/ledger_transactions")


def approx_column_statistics(spark: SparkSession, source_root: str, rsd: float = 0.01) -> DataFrame:
    """Column profile with estimated distinct counts (HyperLogLog++, standard error ``rsd``)."""
    return _statistics(spark, source_root, rsd)


NATURAL_KEYS = {
    "ledger_transactions": "transaction_id",
    "analytic_accounts": "analytic_account_number",
    "organizations": "organization_id",
    "synthetic_accounts": "synthetic_account_number",
    "loans": "loan_id",
    "payments": "payment_id",
}


def duplicate_version_audit(spark: SparkSession, source_root: str) -> DataFrame:
    """Exact repeats, NULL keys and multi-version keys per source table."""
    src = Sources(spark, source_root)
    parts = [profiling.duplicate_profile(src.table(t), t, k) for t, k in NATURAL_KEYS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


RELATIONS = [
    ("ledger_transactions", "analytic_account_number", "analytic_accounts", "analytic_account_number"),
    ("analytic_accounts", "organization_id", "organizations", "organization_id"),
    ("analytic_accounts", "synthetic_account_number", "synthetic_accounts", "synthetic_account_number"),
    ("payments", "loan_id", "loans", "loan_id"),
]


def referential_integrity_check(spark: SparkSession, source_root: str) -> DataFrame:
    """References between sources that point nowhere (no foreign keys are declared)."""
    src = Sources(spark, source_root)
    out = None
    for child, ref, parent, pcol in RELATIONS:
        rel = f"{child}.{ref} -> {parent}.{pcol}"
        part = profiling.orphan_profile(src.table(child), ref, src.table(parent), pcol, rel)
        out = part if out is None else out.unionByName(part)
    return out


def late_arrival_profile(spark: SparkSession, source_root: str) -> DataFrame:
    """How late rows arrive after their business date, per source."""
    src = Sources(spark, source_root)
    return profiling.lag_profile([
        ("ledger_transactions", src.ledger_transactions, F.col("created_at"), F.col("transaction_date")),
        ("payments", src.payments, F.col("created_at"), F.col("payment_date").cast("timestamp_ntz")),
    ])


def key_skew_profile(spark: SparkSession, source_root: str, key: str = "analytic_account_number",
                     n: int = 64) -> DataFrame:
    """Rows per hash bucket of a candidate distribution key of the postings."""
    return profiling.skew_profile(Sources(spark, source_root).ledger_transactions, key, n)


JOIN_COLUMNS = {
    "ledger_transactions": ["analytic_account_number", "transaction_type"],
    "analytic_accounts": ["organization_id", "synthetic_account_number"],
    "payments": ["loan_id"],
}


def hot_join_keys(spark: SparkSession, source_root: str, share: float = 0.01) -> DataFrame:
    """Values that dominate the join columns of the sources, to treat before large joins."""
    src, out = Sources(spark, source_root), None
    for table, columns in JOIN_COLUMNS.items():
        part = profiling.hot_values(src.table(table), table, columns, share)
        out = part if out is None else out.unionByName(part)
    return out


def top_accounts_by_postings(spark: SparkSession, source_root: str, k: int = 20) -> DataFrame:
    """The busiest account numbers by distinct transactions, with their share."""
    lt = Sources(spark, source_root).ledger_transactions
    total = lt.agg(F.count_distinct("transaction_id")).first()[0]
    per = (lt.filter(F.col("analytic_account_number").isNotNull())
           .groupBy("analytic_account_number").agg(F.count_distinct("transaction_id").alias("postings")))
    top = per.orderBy(F.col("postings").desc(), F.col("analytic_account_number").asc()).limit(k)
    w = Window.orderBy(F.col("postings").desc(), F.col("analytic_account_number").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "analytic_account_number", "postings",
        (F.col("postings") / F.lit(total)).cast("double").alias("share"))


# White space trimmed by cleansing: space, tab, non-breaking space.
_WS = "[ \\t\\u00A0]"


def _trim_ws(c) -> F.Column:
    return F.regexp_replace(c, f"^{_WS}+|{_WS}+\\z", "")


# Copies of one row are re-emitted in chunks of at most this many rows per task.
COPY_CHUNK_ROWS = 100_000


def expand_copies(df: DataFrame, count_col: str, chunk_rows: int = COPY_CHUNK_ROWS,
                  ordinal_col: str | None = None) -> DataFrame:
    """Emit each row ``count_col`` times.

    Rows with at most ``chunk_rows`` copies expand where they are; a larger
    count is cut into chunks that are shuffled apart before they expand, so
    only oversized copy groups move and none is emitted by a single task.
    With ``ordinal_col`` each copy carries its number, 1 to ``count_col``.
    """
    n = F.col(count_col)
    small = df.filter(n <= F.lit(chunk_rows)).withColumn("_chunk", F.lit(0).cast("long")).withColumn("_size", n)
    large = df.filter(n > F.lit(chunk_rows)).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), ((n - 1) / F.lit(chunk_rows)).cast("long"))))
    large = large.withColumn("_size", F.least(F.lit(chunk_rows).cast("long"), n - F.col("_chunk") * F.lit(chunk_rows)))
    large = large.repartition(F.xxhash64(*df.columns, "_chunk"))
    out = small.unionByName(large)
    out = out.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_size").cast("long"))))
    if ordinal_col:
        out = out.withColumn(ordinal_col, F.col("_chunk") * F.lit(chunk_rows) + F.col("_copy"))
    return out.drop("_chunk", "_size", "_copy")


def cleanse(postings: DataFrame) -> DataFrame:
    """Every input row once: the latest row per transaction cleaned, the rest
    rejected with the first failing reason, raw values kept on rejects.

    Exact copies are first collapsed with their count (partial aggregation),
    the latest distinct row per transaction is picked with a map-side group
    limit and joined back on (id, row hash), and copies are re-emitted in
    bounded chunks, so neither a busy transaction nor a large group of copies
    lands whole in one task. The postings are scanned once.
    """
    cols = postings.columns
    copies = postings.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).withColumn("_h", F.xxhash64(*cols))
    # Both join sides keep every column of ``copies`` so the aggregation is
    # computed once and its exchange reused; rows are distinct, so the count
    # never decides a tie.
    best = latest_per_key(copies, ["transaction_id"], POSTING_ORDER)
    chosen = best.select(*[F.col(c).alias(f"_b_{c}") for c in [*cols, "_h"]])
    # Equi-join on (id, row hash); the residual equality makes it exact.
    same = [F.col("transaction_id").eqNullSafe(F.col("_b_transaction_id")), F.col("_h") == F.col("_b__h")]
    same += [F.col(c).eqNullSafe(F.col(f"_b_{c}")) for c in cols if c != "transaction_id"]
    marked = copies.join(chosen, same, "left").select(
        *cols, "_copies", F.col("_b__h").isNotNull().alias("_chosen"))
    rows = expand_copies(marked, "_copies", ordinal_col="_copy_no")
    num = F.col("analytic_account_number")
    reason = (
        F.when(~F.col("_chosen") | (F.col("_copy_no") > 1), "superseded")
        .when(num.isNull(), "null_account")
        .when(~_trim_ws(num).rlike(r"^[0-9]{20}\z"), "bad_account")
        .when(F.col("transaction_type").isNull(), "null_type")
        .when(F.col("transaction_date").isNull(), "null_date")
    )
    r = rows.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    desc = F.regexp_replace(_trim_ws(F.col("description")), "\u00A0", " ")
    return r.select(
        "transaction_id",
        F.when(ok, _trim_ws(num)).otherwise(num).alias("analytic_account_number"),
        "amount", "transaction_date",
        F.when(ok, F.upper(_trim_ws(F.col("transaction_type")))).otherwise(F.col("transaction_type"))
        .alias("transaction_type"),
        F.when(ok, F.when(desc == "", None).otherwise(desc)).otherwise(F.col("description")).alias("description"),
        "created_at", "updated_at", "reject_reason",
    )


def cleanse_transactions(spark: SparkSession, source_root: str) -> DataFrame:
    """Split raw postings into cleaned current rows and quarantined rejects."""
    wh = Warehouse(spark, label="cleanse_transactions")
    out = cleanse(Sources(spark, source_root).ledger_transactions).checkpoint(eager=True)
    wh.write(out.filter(F.col("reject_reason").isNull()).drop("reject_reason"), "core/transactions_clean",
             mode="overwrite")
    wh.write(out.filter(F.col("reject_reason").isNotNull()), "quarantine/transactions", mode="overwrite")
    return wh.read("core/transactions_clean").withColumn("reject_reason", F.lit(None).cast("string")).unionByName(
        wh.read("quarantine/transactions"))


def data_files(spark: SparkSession, path: str) -> tuple[int, int]:
    """Number and total size of the data files of a stored table, from the listing of its folder."""
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(context._jsc.hadoopConfiguration()).listFiles(folder, True)
    files = size = 0
    while found.hasNext():
        file = found.next()
        if not file.getPath().getName().startswith(("_", ".")):
            files, size = files + 1, size + file.getLen()
    return files, size


def storage_profile(spark: SparkSession, source_root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                    warehouse: Warehouse | None = None) -> DataFrame:
    """Files, rows and bytes per source table and in total, appended to a history."""
    from ledgerloom.schemas import SOURCES

    src = Sources(spark, source_root)
    counted, listed = None, []
    for name in SOURCES:
        part = src.table(name).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
        counted = part if counted is None else counted.unionByName(part)
        listed.append((name, *data_files(spark, src.path(name))))
    # A table without rows has files too, which no scan of its rows would show.
    tables = spark.createDataFrame(listed, "table_name string, files long, bytes long").join(counted, "table_name")
    total = tables.agg(F.lit(None).cast("string").alias("table_name"), F.sum("files").alias("files"),
                       F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes"))
    snap = tables.unionByName(total).select(
        "table_name", *[F.col(c).cast("long").alias(c) for c in ("files", "rows", "bytes")],
        ntz_lit(as_of).alias("snapshot_at"))
    wh = warehouse or Warehouse(spark, label="storage_profile")
    wh.write(snap, "ops/storage_history", mode="append")
    return wh.read("ops/storage_history").filter(F.col("snapshot_at") == ntz_lit(as_of))


def storage_growth(snapshots: DataFrame, start: dt.datetime, end: dt.datetime, file_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Size of every table in the last snapshot up to ``end``, its growth since the last
    one up to ``start``, and the files that compaction to ``file_bytes`` would save."""
    at = F.col("snapshot_at")
    first, second = snapshots.agg(F.max(F.when(at <= ntz_lit(start), at)), F.max(F.when(at <= ntz_lit(end), at))).first()
    in_first, in_second = (F.lit(False) if t is None else at == ntz_lit(t) for t in (first, second))
    needed = F.greatest(F.expr(f"(bytes + {file_bytes - 1}) div {file_bytes}"), F.lit(1))
    sums = [F.sum(F.when(in_second, F.col(c)).otherwise(0)).alias(c) for c in ("files", "rows", "bytes")]
    sums += [F.sum(F.when(in_second, F.col(c)).otherwise(0) - F.when(in_first, F.col(c)).otherwise(0)).alias(f"{c}_growth")
             for c in ("files", "rows", "bytes")]
    excess = F.when(in_second, F.greatest(F.col("files") - needed, F.lit(0))).otherwise(0)
    return snapshots.filter(in_first | in_second).distinct().groupBy("layer", "table_name").agg(
        *sums, F.sum(excess).alias("excess_files"))


def storage_profile_history(spark: SparkSession, source_root: str, start: dt.datetime = dt.datetime(2024, 12, 1),
                            end: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return storage_growth(Sources(spark, source_root).storage_snapshots, start, end)
