"""Declared schemas of the input tables and the reader that applies them.

Inputs are read with an explicit schema rather than inferred, so a drifting
file fails loudly instead of changing a column's type, and the Parquet scan
gets the column list up front for pruning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw ledger rows as synced from the wallet service: 72 columns, file order.
WALLET_TXNS = _schema([
    ("txn_key", L), ("issuer", S), ("updated_by_id", S), ("updated_by_type", S),
    ("account_id", L), ("booking_date_time", TS), ("creditor_account_identification", S),
    ("creditor_name", S), ("debtor_account_identification", S), ("debtor_name", S),
    ("local_instrument", S), ("mcc", S), ("transaction_reference", S), ("value_date_time", TS),
    ("balance_transaction_id", S), ("reference_transaction_id", S), ("amount_currency", S),
    ("amount_amount", MONEY), ("amount_lc_currency", S), ("amount_lc_amount", MONEY),
    ("creation_datetime", TS), ("type", S), ("status_reason", S), ("card_auth_type", S),
    ("other_account_id", S), ("other_account_type", S), ("wallet_account_id", S),
    ("other_wallet_account_id", S), ("exchange_id", L), ("debtor_account_id", S),
    ("creditor_account_id", S), ("external_transaction_tracking_id", S), ("transaction_id", L),
    ("updation_datetime", TS), ("transaction_link_id", S), ("credit_debit_indicator", S),
    ("transaction_information", S), ("status", S), ("migration_date_time", TS),
    ("additional_data", S), ("card_identification", S), ("card_serial_no", S),
    ("creditor_agent_identification", S), ("creditor_agent_scheme_name", S),
    ("creditor_scheme_name", S), ("debtor_agent_identification", S), ("debtor_scheme_name", S),
    ("fee_amount_amount", MONEY), ("fee_amount_currency", S), ("instrument_sub_type", S),
    ("merchant_name", S), ("modification_completed_on", TS), ("original_transaction_reference", S),
    ("txn_alert_seq_number", S), ("card_int_no", S), ("event_json", S),
    ("transaction_loaded_at", TS), ("balance", S), ("balance_changed_on", TS), ("card_id", S),
    ("company_id", L), ("debtor_agent_scheme_name", S), ("issuer_institution", S),
    ("merchant_location", S), ("merchant_identifier", S), ("reservation_balance", S),
    ("approval_info", S), ("initiation_info", S), ("platform_fee_amount_amount", MONEY),
    ("platform_fee_amount_currency", S), ("platform_fee_external_tracking_id", S),
    ("synced_at", TS),
])

TXN_TYPES = _schema([("transaction_id", L), ("tis_transaction_type", S)])
ACCOUNTS = _schema([("account_id", L), ("account_number", S), ("sort_code", S), ("external_account_number", S)])
CARDS = _schema([("account_id", L), ("serial_number", S), ("card_status", S), ("card_activation_date", TS)])
CARD_CLEARING = _schema([
    ("txn_id", S), ("wallet_service_provider", S), ("amt_interchange_val", T.DecimalType(18, 6)),
    ("mer_name", S), ("mer_cat", S), ("mer_cntry", S), ("mer_num", S), ("mer_post_code", S),
])
EXCHANGE_RATES = _schema([
    ("id", L), ("instructed_amount_amount", MONEY), ("instructed_amount_currency", S), ("synced_at", TS),
])
COMPANY_PLANS = _schema([
    ("company_id", L), ("plan_id", I), ("plan_name", S), ("plan_start_at", TS), ("plan_end_at", TS),
])
TXN_CATEGORIES = _schema([("transaction_id", L), ("name", S)])
COMPANY_MEMBERS = _schema([("company_id", L), ("member_id", L), ("last_name", S)])

TABLE_SHEET = _schema([
    ("row_no", L), ("database_name", S), ("schema_name", S), ("table_name", S), ("ddl", S),
    ("clustered_by_column", S), ("partition_by_column", S),
])
COLUMN_DOCS = _schema([
    ("doc_id", S), ("model", S), ("ordinal", I), ("name", S), ("description", S),
    ("tags", T.ArrayType(S)), ("policy_tag", S), ("other_meta", S), ("tests", T.ArrayType(S)),
])
MODEL_SQL = _schema([("path", S), ("model", S), ("sql", S)])

SCHEMAS: dict[str, T.StructType] = {
    "wallet_txns": WALLET_TXNS,
    "txn_types": TXN_TYPES,
    "accounts": ACCOUNTS,
    "cards": CARDS,
    "card_clearing": CARD_CLEARING,
    "exchange_rates": EXCHANGE_RATES,
    "company_plans": COMPANY_PLANS,
    "txn_categories": TXN_CATEGORIES,
    "company_members": COMPANY_MEMBERS,
    "table_sheet": TABLE_SHEET,
    "column_docs": COLUMN_DOCS,
    "model_sql": MODEL_SQL,
}

LEDGER_LOOKUPS = ("txn_types", "accounts")
CLEARED_LOOKUPS = ("cards", "card_clearing", "exchange_rates", "company_plans", "txn_categories", "company_members")


def table_path(root: str, name: str) -> str:
    """Location of input table ``name`` under folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def load_many(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    """Read several input tables; returns a name -> DataFrame dict."""
    return {name: load(spark, root, name) for name in names}
