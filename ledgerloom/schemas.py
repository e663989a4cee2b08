"""Declared schemas of the source extracts and the warehouse tables.

Schemas are fixed and declared; no job infers one. Money is exact decimal,
timestamps are zone-less (TIMESTAMP_NTZ).
"""

from __future__ import annotations

from pyspark.sql import types as T

_ts = T.TimestampNTZType()
_str = T.StringType()
_long = T.LongType()
_int = T.IntegerType()
_date = T.DateType()
MONEY = T.DecimalType(15, 2)
WIDE_MONEY = T.DecimalType(25, 2)
LOAN_MONEY = T.DecimalType(38, 18)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


AUDIT = (("created_at", _ts), ("updated_at", _ts))

SOURCES: dict[str, T.StructType] = {
    "ledger_transactions": _schema(
        ("transaction_id", _long), ("analytic_account_number", _str), ("amount", MONEY),
        ("transaction_date", _ts), ("transaction_type", _str), ("description", _str), *AUDIT),
    "analytic_accounts": _schema(
        ("analytic_account_number", _str), ("organization_id", _long),
        ("synthetic_account_number", _str), ("balance", MONEY), *AUDIT),
    "organizations": _schema(
        ("organization_id", _long), ("name", _str), ("registration_number", _str),
        ("address", _str), ("contact_info", _str), *AUDIT),
    "synthetic_accounts": _schema(
        ("synthetic_account_number", _str), ("description", _str), ("account_type", _str), *AUDIT),
    "loans": _schema(
        ("loan_id", _long), ("customer_id", _long), ("product_id", _int), ("amount", LOAN_MONEY),
        ("start_date", _date), ("end_date", _date), ("status", _str), *AUDIT),
    "payments": _schema(
        ("payment_id", _long), ("loan_id", _long), ("payment_date", _date),
        ("amount", LOAN_MONEY), *AUDIT),
    "landing_lines": _schema(
        ("file_name", _str), ("line_number", _int), ("line", _str), ("landed_at", _ts)),
    "load_bookmarks": _schema(("layer", _str), ("table_name", _str), ("last_load_date", _ts)),
}

# Logs that operations keep beside the sources.
LOGS: dict[str, T.StructType] = {
    "ledger_deletions": _schema(("transaction_id", _long), ("deleted_at", _ts)),
    "storage_snapshots": _schema(
        ("layer", _str), ("table_name", _str), ("partition_name", _str), ("snapshot_at", _ts),
        ("files", _long), ("rows", _long), ("bytes", _long)),
}

# The staging layer names a source by its business name; postings arrive as
# ``ledger_transactions``.
STAGING_SOURCES: dict[str, str] = {
    "transactions": "ledger_transactions",
    "analytic_accounts": "analytic_accounts",
    "organizations": "organizations",
    "synthetic_accounts": "synthetic_accounts",
}

FACT = _schema(
    ("transaction_id", _long), ("analytic_account_key", _int), ("transaction_date", _date),
    ("transaction_type_key", _int), ("amount", MONEY), ("transaction_count", _int), *AUDIT)

DIM_ANALYTIC_ACCOUNTS = _schema(("analytic_account_key", _int), *[
    (f.name, f.dataType) for f in SOURCES["analytic_accounts"].fields])
DIM_ORGANIZATIONS = _schema(("organization_key", _int), *[
    (f.name, f.dataType) for f in SOURCES["organizations"].fields])
DIM_SYNTHETIC_ACCOUNTS = _schema(("synthetic_account_key", _int), *[
    (f.name, f.dataType) for f in SOURCES["synthetic_accounts"].fields])
DIM_TRANSACTION_TYPES = _schema(
    ("transaction_type_key", _int), ("transaction_type", _str), ("description", _str))

MART_MONTHLY = _schema(
    ("analytic_account_key", _int), ("transaction_month", _date), ("total_amount", MONEY),
    ("transaction_count", _int), ("load_date", _date), ("update_date", _date))
MART_ORG_BALANCES = _schema(
    ("organization_key", _int), ("total_balance", MONEY), ("last_updated", _ts))
MART_HISTORY = _schema(
    ("transaction_id", _long), ("analytic_account_key", _int), ("transaction_date", _date),
    ("transaction_type_key", _int), ("amount", MONEY), ("load_date", _date), ("update_date", _date))

SCD2_ACCOUNTS = _schema(
    ("analytic_account_number", _str), ("organization_id", _long),
    ("synthetic_account_number", _str), ("balance", MONEY), ("valid_from", _ts),
    ("valid_to", _ts), ("is_current", T.BooleanType()))

BOOKMARKS = SOURCES["load_bookmarks"]


def extended(schema: T.StructType, *fields: tuple[str, T.DataType]) -> T.StructType:
    """``schema`` plus extra columns, such as a partition column."""
    return T.StructType([*schema.fields, *[T.StructField(n, t, True) for n, t in fields]])


def ddl(schema: T.StructType) -> str:
    """Schema as a DDL string, for readers that take one."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
