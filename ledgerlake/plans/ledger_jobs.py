"""Ledger jobs: full build, its parts, and the incremental refresh.

Each job takes ``(spark, root)`` and returns a DataFrame; jobs that build a
table write it under a fresh run folder of the shared folder and return the
table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.balance import with_cleared_balance
from ledgerlake.operators import incremental as INC
from ledgerlake.operators import lookups as LK
from ledgerlake.operators.ledger import build_ledger, description, enrich_ledger, latest_txns
from ledgerlake.plans.common import AS_OF, SPLIT, hot_keys, inputs, ledger_rows, ledger_table, until_split
from ledgerlake.session import run_dir
from ledgerlake.sources import load
from ledgerlake.sources.filetable import create_table, upsert_table
from ledgerlake.sources.sinks import write_table

LEDGER_OUT = ["txn_key", "account_id", "amount_amount", "transaction_id", "status", "transaction_loaded_at",
              "tis_transaction_type", "account_number", "sort_code", "external_account_number", "inserted_at",
              "new_balance_amount"]
RAW_OUT = ["txn_key", "account_id", "amount_amount", "transaction_id", "status", "transaction_loaded_at"]


def latest_txns_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of each ledger key (all 72 raw columns kept)."""
    return latest_txns(load(spark, root, "wallet_txns")).select(*RAW_OUT, "balance", "synced_at")


def cleared_balance_job(spark: SparkSession, root: str) -> DataFrame:
    """Interim cleared balance per latest raw row, one row per cleared element (or one with 0)."""
    latest = latest_txns(load(spark, root, "wallet_txns")).select("txn_key", "balance")
    return with_cleared_balance(latest)


def ledger_enrich_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest raw rows with the upstream type label and the account's bank numbers."""
    t = inputs(spark, root, ("wallet_txns", "txn_types", "accounts"))
    latest = latest_txns(t["wallet_txns"]).select("txn_key", "transaction_id", "account_id")
    hot = hot_keys(t["wallet_txns"]).account
    return enrich_ledger(latest, t["txn_types"], t["accounts"], hot).select(
        "txn_key", "transaction_id", "account_id", "tis_transaction_type", "account_number", "sort_code",
        "external_account_number")


def transaction_description_job(spark: SparkSession, root: str) -> DataFrame:
    """Readable description of every latest ledger row with the fields it is built from."""
    latest = latest_txns(load(spark, root, "wallet_txns"))
    return latest.select(
        "txn_key", "type", "credit_debit_indicator", "creditor_name", "debtor_name", "merchant_name",
        "transaction_information", "local_instrument", description().alias("description"))


def ledger_build_job(spark: SparkSession, root: str) -> DataFrame:
    """Full ledger build at the run time; writes the ledger table and returns it."""
    t = inputs(spark, root, ("wallet_txns", "txn_types", "accounts"))
    return ledger_table(spark, t, run_dir(spark, "ledger_build"), AS_OF).select(*LEDGER_OUT)


def split_runs(spark: SparkSession, root: str, job: str, as_of1=SPLIT, as_of2=AS_OF):
    """(target, batch, work): ledger of rows loaded at or before the split, and of rows after it."""
    t = inputs(spark, root, ("wallet_txns", "txn_types", "accounts"))
    work = run_dir(spark, job)
    hot = hot_keys(t["wallet_txns"])
    raw = t["wallet_txns"]
    target = ledger_table(spark, t, work, as_of1, raw=raw.where(F.col("transaction_loaded_at") <= SPLIT),
                          hot=hot, name="target_v1")
    batch = ledger_table(spark, t, work, as_of2, raw=raw.where(F.col("transaction_loaded_at") > SPLIT),
                         hot=hot, name="batch")
    return target, batch, work


def keyed_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge the post-split ledger batch into the pre-split ledger by txn_key, rewriting only files that hold its keys."""
    target, batch, work = split_runs(spark, root, "keyed_upsert")
    create_table(target, f"{work}/ledger", "txn_key")
    return upsert_table(f"{work}/ledger", batch, "txn_key", 1).select(*LEDGER_OUT)


def high_water_mark_job(spark: SparkSession, root: str) -> DataFrame:
    """Newest load time in a ledger built from rows loaded up to the split."""
    t = inputs(spark, root, ("wallet_txns", "txn_types", "accounts"))
    return INC.high_water_mark(ledger_rows(until_split(t), SPLIT))


def new_rows_since_mark_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows loaded strictly after that ledger's high-water mark (repeats kept)."""
    t = inputs(spark, root, ("wallet_txns", "txn_types", "accounts"))
    return INC.new_rows(t["wallet_txns"], ledger_rows(until_split(t), SPLIT)).select(*RAW_OUT, "synced_at")


def clearing_lookback_job(spark: SparkSession, root: str) -> DataFrame:
    """Positive card debits loaded within seven days before the run: the incremental clearing input."""
    t = inputs(spark, root, ("wallet_txns", "txn_types", "accounts"))
    since = INC.lookback_start(AS_OF, 7)
    return LK.clearing_debits(ledger_rows(t, AS_OF), since).select("txn_key", "transaction_reference", "transaction_loaded_at")


def ledger_incremental_job(spark: SparkSession, root: str) -> DataFrame:
    """Two runs: a full build up to the split, then an incremental refresh of everything after it."""
    t = inputs(spark, root, ("wallet_txns", "txn_types", "accounts"))
    work = run_dir(spark, "ledger_incremental")
    hot = hot_keys(t["wallet_txns"])
    raw = t["wallet_txns"]
    target = ledger_table(spark, t, work, SPLIT, raw=raw.where(F.col("transaction_loaded_at") <= SPLIT),
                          hot=hot, name="v1")
    refreshed = refresh_ledger(spark, t, target, f"{work}/v2", AS_OF, hot=hot)
    return refreshed.select(*LEDGER_OUT)


def refresh_ledger(spark: SparkSession, t: dict, target: DataFrame, out_path: str, as_of, hot=None) -> DataFrame:
    """Incremental ledger run: new raw rows since the target's mark, built and upserted by key.

    Writes the refreshed table to ``out_path`` (a new folder: Spark cannot
    overwrite the folder it reads) and returns it read back.
    """
    batch_raw = INC.new_rows(t["wallet_txns"], target)
    hot = hot or hot_keys(t["wallet_txns"])
    batch = build_ledger(batch_raw, t["txn_types"], t["accounts"], as_of, hot_accounts=hot.account)
    merged = INC.upsert(target, batch, "txn_key")
    write_table(merged, out_path)
    return spark.read.parquet(out_path)
