"""Dimension loads: one member per natural key, latest attributes, stable keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.keys import continue_keys, dense_keys
from ledgerloom.operators.relational import latest_per_key
from ledgerloom.schemas import (
    DIM_ANALYTIC_ACCOUNTS,
    DIM_ORGANIZATIONS,
    DIM_SYNTHETIC_ACCOUNTS,
    DIM_TRANSACTION_TYPES,
    SOURCES,
)
from ledgerloom.sources.tables import Sources
from ledgerloom.storage import Warehouse

# "Latest row" orderings per source: each column descending, NULL lowest.
ACCOUNT_ORDER = ["updated_at", "balance", "organization_id", "synthetic_account_number"]
ORGANIZATION_ORDER = ["updated_at", "created_at", "name", "registration_number", "address", "contact_info"]
LEDGER_ORDER = ["updated_at", "created_at", "description", "account_type"]
POSTING_ORDER = ["updated_at", "created_at", "amount", "analytic_account_number", "transaction_type", "transaction_date"]

AUTO_TYPE_DESCRIPTION = "Auto-added from staging"


def build_dimension(
    rows: DataFrame, natural_key: str, order: Sequence[str], key_name: str
) -> tuple[DataFrame, DataFrame]:
    """Members keyed 1..n by ascending natural key, and the rejected NULL-key rows."""
    rejects = rows.filter(F.col(natural_key).isNull())
    members = latest_per_key(rows.filter(F.col(natural_key).isNotNull()), [natural_key], order)
    keyed = dense_keys(members, [natural_key], key_name)
    return keyed.select(key_name, *rows.columns), rejects


def account_dimension(accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    return build_dimension(accounts, "analytic_account_number", ACCOUNT_ORDER, "analytic_account_key")


def organization_dimension(orgs: DataFrame) -> tuple[DataFrame, DataFrame]:
    return build_dimension(orgs, "organization_id", ORGANIZATION_ORDER, "organization_key")


def ledger_dimension(chart: DataFrame) -> tuple[DataFrame, DataFrame]:
    return build_dimension(chart, "synthetic_account_number", LEDGER_ORDER, "synthetic_account_key")


def infer_type_dimension(postings: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Transaction types first seen in postings, described as auto-added."""
    types = postings.select("transaction_type").filter(F.col("transaction_type").isNotNull()).distinct()
    if existing is None:
        keyed = dense_keys(types, ["transaction_type"], "transaction_type_key")
    else:
        keyed = continue_keys(types, existing, "transaction_type", "transaction_type_key")
    return keyed.select(
        "transaction_type_key", "transaction_type", F.lit(AUTO_TYPE_DESCRIPTION).alias("description")
    )


def append_new_members(
    existing: DataFrame, batch: DataFrame, natural_key: str, order: Sequence[str], key_name: str
) -> DataFrame:
    """Members first seen in ``batch``, keyed after the existing largest key."""
    candidates = latest_per_key(batch.filter(F.col(natural_key).isNotNull()), [natural_key], order)
    fresh = continue_keys(candidates, existing, natural_key, key_name)
    return fresh.select(*existing.columns)


def refresh_members(
    existing: DataFrame, batch: DataFrame, natural_key: str, order: Sequence[str], key_name: str
) -> DataFrame:
    """Existing members that occur in ``batch``, with their newest attributes and old keys.

    ``existing`` holds each member's latest row so far, so the latest of it
    and the member's batch rows is the latest over all rows.
    """
    attrs = [c for c in existing.columns if c != key_name]
    keys = existing.select(natural_key, key_name)
    in_batch = batch.filter(F.col(natural_key).isNotNull()).join(keys.select(natural_key), natural_key, "left_semi")
    touched_old = existing.join(in_batch.select(natural_key).distinct(), natural_key, "left_semi")
    newest = latest_per_key(touched_old.select(*attrs).unionByName(in_batch.select(*attrs)), [natural_key], order)
    return newest.join(keys, natural_key).select(*existing.columns)


# Schema, natural key, version order and surrogate key of each dimension.
DIMENSIONS = {
    "dim_analytic_accounts": (DIM_ANALYTIC_ACCOUNTS, "analytic_account_number", ACCOUNT_ORDER, "analytic_account_key"),
    "dim_organizations": (DIM_ORGANIZATIONS, "organization_id", ORGANIZATION_ORDER, "organization_key"),
    "dim_synthetic_accounts": (DIM_SYNTHETIC_ACCOUNTS, "synthetic_account_number", LEDGER_ORDER, "synthetic_account_key"),
}


def save_dimension(wh: Warehouse, table: str, versions: DataFrame) -> DataFrame:
    """Bring a dimension up to date with all versions; keys once given stay for good."""
    schema, natural_key, order, key_name = DIMENSIONS[table]
    if wh.exists(table):
        load_members(wh, table, schema, versions, natural_key, order, key_name, "overwrite")
    else:
        dim, rejects = build_dimension(versions, natural_key, order, key_name)
        wh.write(dim, table, mode="overwrite")
        wh.write(rejects, f"rejects/{table}", mode="overwrite")
    return wh.read(table)


def save_type_dimension(wh: Warehouse, postings: DataFrame) -> DataFrame:
    """Add the transaction types that the dimension does not hold yet."""
    table = "dim_transaction_types"
    existing = wh.read(table, DIM_TRANSACTION_TYPES).checkpoint(eager=True) if wh.exists(table) else None
    wh.write(infer_type_dimension(postings, existing), table, mode="append")
    return wh.read(table)


# --------------------------------------------------------------------------- jobs
def _dimension_job(spark, source_root, source, table, warehouse) -> DataFrame:
    return save_dimension(warehouse or Warehouse(spark, label=table), table, Sources(spark, source_root).table(source))


def load_synthetic_account_dim(spark: SparkSession, source_root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Ledger-account dimension from the chart extract."""
    return _dimension_job(spark, source_root, "synthetic_accounts",
                          "dim_synthetic_accounts", warehouse)


def load_organization_dim(spark: SparkSession, source_root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Organization dimension from all organization versions."""
    return _dimension_job(spark, source_root, "organizations",
                          "dim_organizations", warehouse)


def load_analytic_account_dim(spark: SparkSession, source_root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Analytic-account dimension from all account versions."""
    return _dimension_job(spark, source_root, "analytic_accounts",
                          "dim_analytic_accounts", warehouse)


def infer_transaction_type_dim(spark: SparkSession, source_root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Type dimension inferred from the posting extract."""
    wh = warehouse or Warehouse(spark, label="dim_transaction_types")
    return save_type_dimension(wh, Sources(spark, source_root).ledger_transactions)


def assign_surrogate_keys(
    spark: SparkSession, source_root: str, existing_before: str = "2023-01-01 00:00:00"
) -> DataFrame:
    """Continue an organization key map: ids first created before a cut-off
    form the existing map; all other ids get new keys after its largest key."""
    from ledgerloom.functions.expressions import ntz_lit

    orgs = Sources(spark, source_root).organizations.filter(F.col("organization_id").isNotNull())
    first = orgs.groupBy("organization_id").agg(F.min("created_at").alias("first_created"))
    old_ids = first.filter(F.col("first_created") < ntz_lit(existing_before)).select("organization_id")
    existing = dense_keys(old_ids, ["organization_id"], "organization_key")
    new = continue_keys(first.select("organization_id"), existing, "organization_id", "organization_key")
    return existing.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))


ACCOUNT_COLUMNS = [f.name for f in SOURCES["analytic_accounts"].fields]


def load_members(
    wh: Warehouse, table: str, schema, batch: DataFrame, natural_key: str, order: Sequence[str],
    key_name: str, on_change: str = "ignore",
) -> dict[str, int]:
    """Load a batch of versions into a dimension table.

    ``on_change="ignore"`` appends only members first seen in the batch;
    ``"overwrite"`` also gives existing members their newest attributes.
    Surrogate keys never change; NULL keys are rejected; a rerun changes nothing.
    """
    existing = wh.read(table, schema).checkpoint(eager=True)
    wh.write(batch.filter(F.col(natural_key).isNull()), f"rejects/{table}", mode="append")
    fresh = append_new_members(existing, batch, natural_key, order, key_name).checkpoint(eager=True)
    report = {"updated": 0}
    if on_change == "overwrite":
        refreshed = refresh_members(existing, batch, natural_key, order, key_name)
        merged = existing.join(refreshed.select(natural_key), natural_key, "left_anti").unionByName(refreshed)
        merged = merged.unionByName(fresh)
        report["updated"] = refreshed.exceptAll(existing).count()
        report["inserted"] = fresh.count()
        wh.write(merged, table, mode="overwrite")
    elif on_change == "ignore":
        report["inserted"] = wh.write(fresh, table, mode="append")
    else:
        raise ValueError(on_change)
    return report


def load_account_members(wh: Warehouse, batch: DataFrame, on_change: str = "ignore",
                         table: str = "dim_analytic_accounts") -> dict[str, int]:
    """Second-cycle account dimension load from a batch of account versions."""
    return load_members(wh, table, DIM_ANALYTIC_ACCOUNTS, batch, "analytic_account_number", ACCOUNT_ORDER,
                        "analytic_account_key", on_change)


def keys_in_batches(
    wh: Warehouse, members: DataFrame, batch_col: str, natural_key: str, key_name: str, table: str
) -> DataFrame:
    """Key members batch by batch in ascending batch order (NULL batch last).

    Each batch keys the members not keyed yet, continuing from the largest
    key so far, and the key map is saved before the next batch starts.
    """
    batches = sorted((r[0] for r in members.select(batch_col).distinct().collect()),
                     key=lambda v: (v is None, v))
    for value in batches:
        cond = F.col(batch_col).isNull() if value is None else F.col(batch_col) == F.lit(value)
        batch = members.filter(cond)
        existing = wh.read(table, None) if wh.exists(table) else batch.limit(0).withColumn(
            key_name, F.lit(None).cast("int"))
        fresh = continue_keys(batch, existing.select(natural_key, key_name), natural_key, key_name)
        wh.write(fresh.select(natural_key, key_name, batch_col), table, mode="append")
    return wh.read(table)


def surrogate_keys_by_batches(spark: SparkSession, source_root: str) -> DataFrame:
    """Account keys assigned over monthly arrival batches (month of each
    account's first creation; accounts never stamped come last)."""
    accounts = Sources(spark, source_root).analytic_accounts.filter(F.col("analytic_account_number").isNotNull())
    members = accounts.groupBy("analytic_account_number").agg(
        F.trunc(F.min("created_at").cast("date"), "month").alias("batch_month"))
    wh = Warehouse(spark, label="keys_by_batches")
    out = keys_in_batches(wh, members.checkpoint(eager=True), "batch_month", "analytic_account_number",
                          "analytic_account_key", "key_map_analytic_accounts")
    return out.select("analytic_account_number", F.col("analytic_account_key").cast("int"),
                      F.col("batch_month").cast("date"))
