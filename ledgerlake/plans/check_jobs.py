"""Data-check jobs over the raw sources, the ledger and the cleared table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import checks as CK
from ledgerlake.operators.cleared import build_cleared
from ledgerlake.plans.common import AS_OF, hot_keys, inputs, ledger_table, materialize
from ledgerlake.session import run_dir
from ledgerlake.sources import load

# Natural keys of the input tables.
NATURAL_KEYS = [
    ("wallet_txns", "txn_key"), ("txn_types", "transaction_id"), ("accounts", "account_id"),
    ("card_clearing", "txn_id"), ("exchange_rates", "id"), ("txn_categories", "transaction_id"),
    ("company_members", "company_id"),
]


def recent_null_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """NULL count of every raw column among rows loaded in the three days before the run."""
    raw = load(spark, root, "wallet_txns")
    return CK.null_profile(CK.recent(raw, "transaction_loaded_at", AS_OF, 3))


def unique_key_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Repeated and NULL values of each input table's natural key."""
    return CK.union_all([CK.unique_check(load(spark, root, table), table, col) for table, col in NATURAL_KEYS])


def volume_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily loaded row counts of the raw rows, scored against the trailing two weeks."""
    return CK.volume_anomalies(load(spark, root, "wallet_txns"), "transaction_loaded_at")


def source_freshness_job(spark: SparkSession, root: str) -> DataFrame:
    """Age of the newest synced row of each synced source at the run time."""
    return CK.union_all([CK.freshness(load(spark, root, name), name, "synced_at", AS_OF)
                         for name in ("wallet_txns", "exchange_rates")])


def declared_checks(ledger: DataFrame, cleared: DataFrame, txn_types: DataFrame, as_of) -> DataFrame:
    """The seven declared checks: recent not-null keys, unique keys, daily volume."""
    return CK.union_all([
        CK.not_null_check(CK.recent(ledger, "inserted_at", as_of, 3), "ledger", "txn_key"),
        CK.not_null_check(CK.recent(cleared, "loaded_at", as_of, 3), "cleared", "cleared_transaction_id"),
        CK.not_null_check(txn_types, "txn_types", "transaction_id"),
        CK.unique_value_check(ledger, "ledger", "txn_key"),
        CK.unique_value_check(txn_types, "txn_types", "transaction_id"),
        CK.volume_check(ledger, "ledger", "transaction_loaded_at"),
        CK.volume_check(cleared, "cleared", "loaded_at"),
    ])


def ledger_checks_job(spark: SparkSession, root: str) -> DataFrame:
    """Declared checks on a ledger and cleared table built one hour before the check time."""
    t = inputs(spark, root)
    work = run_dir(spark, "ledger_checks")
    built_at = AS_OF - dt.timedelta(hours=1)
    hot = hot_keys(t["wallet_txns"])
    ledger = ledger_table(spark, t, work, built_at, hot=hot)
    cleared = materialize(build_cleared(ledger, ledger, t, built_at, hot=hot), f"{work}/cleared")
    return declared_checks(ledger, cleared, t["txn_types"], AS_OF)
