"""Posting fact loads: latest version per transaction, surrogate-key lookups.

The fact is stored partitioned by ``transaction_month`` (first day of the
month of ``transaction_date``), so loads and refreshes touch only the months
they change and date-bounded reports prune partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import changed_since, month_start, window_start_years
from ledgerloom.operators.relational import broadcast_if_small, latest_per_key
from ledgerloom.plans import DEFAULT_AS_OF
from ledgerloom.plans.dimensions import (
    POSTING_ORDER,
    save_dimension,
    save_type_dimension,
)
from ledgerloom.schemas import FACT, extended
from ledgerloom.sources.tables import Sources
from ledgerloom.storage import Warehouse

FACT_COLUMNS = [f.name for f in FACT.fields]
FACT_STORED = extended(FACT, ("transaction_month", FACT["transaction_date"].dataType))
FACT_TABLE = "fact_transactions"
REJECTS_TABLE = "rejects/fact_transactions"
PURGED_TABLE = "archive/purged_transactions"


def latest_postings(postings: DataFrame) -> DataFrame:
    """One row per transaction id: its latest version."""
    return latest_per_key(postings, ["transaction_id"], POSTING_ORDER)


def classify_postings(latest: DataFrame, accounts: DataFrame, types: DataFrame) -> DataFrame:
    """Swap natural keys for surrogate keys; unmatched rows get a reject reason.

    Natural keys match exactly (a padded number is a different account).
    """
    acc = broadcast_if_small(accounts.select("analytic_account_number", "analytic_account_key"))
    typ = broadcast_if_small(types.select("transaction_type", "transaction_type_key"))
    j = latest.join(acc, "analytic_account_number", "left").join(typ, "transaction_type", "left")
    reason = (
        F.when(F.col("analytic_account_key").isNull(), "unknown_account")
        .when(F.col("transaction_type_key").isNull(), "unknown_type")
        .when(F.col("transaction_date").isNull(), "missing_date")
    )
    return j.withColumn("reason", reason)


def fact_rows(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).select(
        "transaction_id",
        "analytic_account_key",
        F.col("transaction_date").cast("date").alias("transaction_date"),
        "transaction_type_key",
        "amount",
        F.lit(1).cast("int").alias("transaction_count"),
        "created_at",
        "updated_at",
    )


def reject_rows(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select(
        "transaction_id", "analytic_account_number", "transaction_type", "transaction_date", "reason"
    )


def with_fact_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn("transaction_month", month_start("transaction_date"))


def build_dimensions(spark: SparkSession, sources: Sources, wh: Warehouse) -> dict[str, DataFrame]:
    """Build and save the four dimensions from all source rows; keys are saved
    before any fact uses them."""
    return {
        "accounts": save_dimension(wh, "dim_analytic_accounts", sources.analytic_accounts),
        "organizations": save_dimension(wh, "dim_organizations", sources.organizations),
        "ledger": save_dimension(wh, "dim_synthetic_accounts", sources.synthetic_accounts),
        "types": save_type_dimension(wh, sources.ledger_transactions),
    }


def read_fact(wh: Warehouse, table: str = FACT_TABLE, months: list[dt.date] | None = None) -> DataFrame:
    """The fact, or only the partitions of the given months."""
    stored = wh.read(table, FACT_STORED)
    if months is not None:
        stored = stored.filter(F.col("transaction_month").isin(months))
    return stored.select(*FACT_COLUMNS)


def facts_with_ids(fact: DataFrame, rows: DataFrame) -> DataFrame:
    """Fact rows whose transaction id is among ``rows``.

    The ids of a batch of checked size go to the fact, which is then scanned where it lies.
    """
    return fact.join(broadcast_if_small(rows.select("transaction_id")), "transaction_id", "left_semi")


def not_purged(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Fact rows without those of postings that were purged, which must not come back."""
    return rows.join(wh.read(PURGED_TABLE).select("transaction_id"), "transaction_id", "left_anti") if wh.exists(PURGED_TABLE) else rows


def append_new_facts(wh: Warehouse, rows: DataFrame, table: str = FACT_TABLE) -> int:
    """Append fact rows whose transaction id the fact does not hold yet."""
    held = facts_with_ids(read_fact(wh, table).select("transaction_id"), rows)
    new = not_purged(wh, rows).join(held, "transaction_id", "left_anti")
    return wh.write(with_fact_month(new), table, mode="append", partition_by=["transaction_month"])


def postings_to_place(wh: Warehouse, staged: DataFrame) -> DataFrame:
    """Staged rows of the postings that a fact load has to judge.

    These are the postings that changed since the last load, and those it rejected, whose
    account may be known by now. All others are in the fact and stay as they are.
    """
    since = wh.bookmark("core", FACT_TABLE)
    if since is None or not (wh.exists(FACT_TABLE) and wh.exists(REJECTS_TABLE)):
        return staged
    changed = staged.filter(changed_since(since)).select("transaction_id")
    rejected = wh.read(REJECTS_TABLE).select("transaction_id")
    return staged.join(broadcast_if_small(changed.unionByName(rejected).distinct()), "transaction_id", "left_semi")


def load_facts(
    spark: SparkSession,
    postings: DataFrame,
    dims: dict[str, DataFrame],
    wh: Warehouse,
    since: dt.datetime | None = None,
) -> tuple[int, int]:
    """Classify the latest postings, append new facts, save rejects.

    ``since`` keeps only transactions dated at or after it (checked on the
    latest version). Returns (rows inserted, rows rejected).
    """
    classified = classify_postings(latest_postings(postings), dims["accounts"], dims["types"])
    classified = classified.checkpoint(eager=True)
    facts = fact_rows(classified)
    if since is not None:
        facts = facts.filter(F.col("transaction_date") >= F.lit(since.date()))
    inserted = append_new_facts(wh, facts)
    rejected = wh.write(reject_rows(classified), REJECTS_TABLE, mode="overwrite")
    return inserted, rejected


# --------------------------------------------------------------------------- jobs
def _core(spark, source_root, warehouse, label):
    wh = warehouse or Warehouse(spark, label=label)
    src = Sources(spark, source_root)
    return wh, src, build_dimensions(spark, src, wh)


def full_fact(spark: SparkSession, source_root: str, warehouse: Warehouse | None = None) -> Warehouse:
    """Load the whole fact from an empty fact; returns the warehouse holding it."""
    wh, src, dims = _core(spark, source_root, warehouse, "full_fact")
    load_facts(spark, src.ledger_transactions, dims, wh)
    return wh


def fact_load_new_from_staging(spark: SparkSession, source_root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load staged postings not yet in the fact (from empty: the full fact)."""
    wh = full_fact(spark, source_root, warehouse)
    return read_fact(wh)


def fact_lookup_rejects(spark: SparkSession, source_root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Postings the fact load drops, with the first failing lookup as reason."""
    wh = full_fact(spark, source_root, warehouse)
    return wh.read(REJECTS_TABLE)


def initial_load(
    spark: SparkSession, postings: DataFrame, dims: dict[str, DataFrame], wh: Warehouse,
    as_of: dt.datetime, years: int = 2,
) -> int:
    """Trailing-window fact load; sets the core bookmark to ``as_of``."""
    start = window_start_years(as_of, years)
    inserted, _ = load_facts(spark, postings, dims, wh, since=start)
    wh.set_bookmark("core", FACT_TABLE, as_of)
    return inserted


def fact_initial_load(
    spark: SparkSession, source_root: str, as_of: dt.datetime = DEFAULT_AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Initial load of the trailing two years of postings."""
    wh, src, dims = _core(spark, source_root, warehouse, "fact_initial_load")
    initial_load(spark, src.ledger_transactions, dims, wh, as_of)
    return read_fact(wh)


def valid_batch(batch_rows: DataFrame, dims: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Latest batch row per id, split into fact rows and lookup rejects."""
    classified = classify_postings(latest_postings(batch_rows), dims["accounts"], dims["types"])
    classified = classified.checkpoint(eager=True)
    return fact_rows(classified), reject_rows(classified)


def save_rejects(wh: Warehouse, rejects: DataFrame) -> int:
    """Store the rejects of a batch in place of earlier ones of the same postings."""
    kept = wh.read(REJECTS_TABLE, rejects.schema).join(rejects.select("transaction_id"), "transaction_id", "left_anti")
    wh.write(kept.unionByName(rejects), REJECTS_TABLE, mode="overwrite")
    return rejects.count()


def incremental_load(
    wh: Warehouse, postings: DataFrame, dims: dict[str, DataFrame], as_of: dt.datetime,
    on_existing: str = "skip",
) -> dict[str, int]:
    """Load postings created or updated since the core bookmark.

    ``on_existing``: ``"skip"`` appends only ids the fact lacks; ``"replace"``
    upserts changed ids, rewriting only the months they touch (a moved row's
    old month included); ``"append"`` adds every batch row.
    """
    from ledgerloom.functions.expressions import EPOCH

    b = wh.bookmark("core", FACT_TABLE) or EPOCH
    batch = postings.filter(changed_since(b))
    facts, rejects = valid_batch(batch, dims)
    report = {"rejected": save_rejects(wh, rejects), "updated": 0}
    if on_existing == "skip":
        report["inserted"] = append_new_facts(wh, facts)
    elif on_existing == "append":
        report["inserted"] = wh.write(with_fact_month(facts), FACT_TABLE, mode="append",
                                      partition_by=["transaction_month"])
    elif on_existing == "replace":
        report.update(replace_facts(wh, facts))
    else:
        raise ValueError(on_existing)
    wh.set_bookmark("core", FACT_TABLE, as_of)
    return report


def replace_facts(wh: Warehouse, facts: DataFrame, table: str = FACT_TABLE) -> dict[str, int]:
    """Upsert fact rows by transaction id, rewriting only touched months."""
    current = with_fact_month(read_fact(wh, table))
    batch = with_fact_month(not_purged(wh, facts)).checkpoint(eager=True)
    replaced = facts_with_ids(current, batch).select("transaction_id", "transaction_month").checkpoint(eager=True)
    touched_rows = batch.select("transaction_month").unionByName(replaced.select("transaction_month"))
    touched = [r[0] for r in touched_rows.distinct().collect()]
    in_touched = current.filter(F.col("transaction_month").isin(touched)) if touched else current.limit(0)
    merged = in_touched.join(batch.select("transaction_id"), "transaction_id", "left_anti").unionByName(batch)
    n_replaced = replaced.count()
    n_batch = batch.count()
    wh.replace_partitions(merged, table, "transaction_month", touched)
    return {"inserted": n_batch - n_replaced, "updated": n_replaced}
