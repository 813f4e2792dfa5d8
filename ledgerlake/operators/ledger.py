"""The ledger model: latest raw row per key, enriched, described and balanced.

``build_ledger`` is the full build; the incremental and streaming refreshes
in :mod:`ledgerlake.operators.incremental` and :mod:`ledgerlake.streaming`
apply the same function to a batch of raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.balance import with_cleared_balance
from ledgerlake.functions.text import capitalised
from ledgerlake.functions.times import ntz
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.settings import DEFAULT_SETTINGS, HouseSettings

KEY = "txn_key"
LOADED_AT = "transaction_loaded_at"

# Ledger columns in table order: raw columns (without synced_at), the
# description, insert time, lookup columns and the cleared balance.
LEDGER_COLUMNS = [
    "txn_key", "issuer", "updated_by_id", "updated_by_type", "account_id", "booking_date_time",
    "creditor_account_identification", "creditor_name", "debtor_account_identification", "debtor_name",
    "local_instrument", "mcc", "transaction_reference", "value_date_time", "balance_transaction_id",
    "reference_transaction_id", "amount_currency", "amount_amount", "amount_lc_currency", "amount_lc_amount",
    "creation_datetime", "type", "status_reason", "card_auth_type", "other_account_id", "other_account_type",
    "wallet_account_id", "other_wallet_account_id", "exchange_id", "debtor_account_id", "creditor_account_id",
    "external_transaction_tracking_id", "transaction_id", "updation_datetime", "transaction_link_id",
    "credit_debit_indicator", "transaction_information", "description", "status", "migration_date_time",
    "additional_data", "card_identification", "card_serial_no", "creditor_agent_identification",
    "creditor_agent_scheme_name", "creditor_scheme_name", "debtor_agent_identification", "debtor_scheme_name",
    "fee_amount_amount", "fee_amount_currency", "instrument_sub_type", "merchant_name",
    "modification_completed_on", "original_transaction_reference", "txn_alert_seq_number", "card_int_no",
    "event_json", "transaction_loaded_at", "balance", "balance_changed_on", "card_id", "company_id",
    "debtor_agent_scheme_name", "issuer_institution", "merchant_location", "merchant_identifier",
    "reservation_balance", "inserted_at", "tis_transaction_type", "account_number", "sort_code",
    "external_account_number", "approval_info", "initiation_info", "platform_fee_amount_amount",
    "platform_fee_amount_currency", "platform_fee_external_tracking_id", "new_balance_amount",
]


def latest_txns(raw: DataFrame, key: str | list[str] = KEY, loaded_at: str = LOADED_AT) -> DataFrame:
    """Keep, per key, the row with the greatest load time.

    Rows equal in key and load time are identical copies, so any one of them
    is the answer. One shuffle on the key; Spark's window group limit trims
    each map partition to its top row per key before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(F.col(loaded_at).desc())
    return raw.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def ledger_lookups(narrow: DataFrame, txn_types: DataFrame, accounts: DataFrame, hot_accounts=()) -> DataFrame:
    """``narrow`` rows with the upstream type label and the account's bank numbers, once for each match."""
    types = txn_types.select("transaction_id", "tis_transaction_type")
    accts = accounts.select("account_id", "account_number", "sort_code", "external_account_number")
    return lookup_join(lookup_join(narrow, types, ["transaction_id"]), accts, ["account_id"], hot=hot_accounts)


def enrich_ledger(txns: DataFrame, txn_types: DataFrame, accounts: DataFrame, hot_accounts=()) -> DataFrame:
    """Add the upstream type label and the account's bank numbers.

    Left joins: a key listed twice in a lookup doubles the row, and a NULL or
    unmatched key keeps one row with NULL lookup columns. ``txns`` has one row
    per ``txn_key`` (the latest version), so the lookups run on a narrow
    (key, transaction id, account id) projection and the result is joined
    back on the key; after the latest-version window the wide rows are
    already partitioned by that key, so they are not shuffled again. Hot
    accounts are salted (see :func:`ledgerlake.operators.joins.lookup_join`).
    """
    looked_up = ledger_lookups(txns.select("txn_key", "transaction_id", "account_id"), txn_types, accounts, hot_accounts)
    return txns.join(looked_up.drop("transaction_id", "account_id"), "txn_key", "left")


# Transaction types by who stands in the description. Bank transfers name the other party of a debit or a credit.
PAID_OUT = ["DOMESTIC_TRANSFER", "OWN_ACCOUNT_TRANSFER", "DIRECT_DEBIT", "CROSSBORDER_TRANSFER"]
PAID_IN = [*PAID_OUT, "DOMESTIC_TRANSFER_REFUND", "INTERNAL_BOOK_TRANSFER", "REWARD"]
# Card corrections name the merchant with the reference.
CARD_CORRECTIONS = ["CASH_WITHDRAWAL_REVERSAL", "CARD_TRANSACTION_REVERSAL", "CARD_TRANSACTION_REFUND"]
# All of these have the merchant's name only.
MERCHANT_ONLY = [
    "DOMESTIC_TRANSFER_REVERSAL", "DIRECT_DEBIT_REFUND", "DIRECT_DEBIT_REFUND_REVERSAL", "CARD_TO_CARD_TRANSFER",
    "CARD_TRANSACTION", "CARD_TRANSACTION_REFUND_REVERSAL", "CASH_DEPOSIT_REVERSAL", "CASH_WITHDRAWAL", "CASH_ADVANCE",
    "DIRECT_DEBIT_REVERSAL", "BRANCH_DEPOSIT", "BRANCH_WITHDRAWAL", "CHEQUE_DEPOSIT", "CHEQUE_REVERSAL",
    "SEPA_DIRECT_DEBIT", "SEPA_TRANSFER", "CROSSBORDER_DIRECT_DEBIT", "FEE_REVERSAL",
]


def labelled(party: Column, info: Column, alone: str) -> Column:
    """``party ref: info``; one of them if the other is missing, with ``alone`` before a mere ``info``."""
    return F.coalesce(F.concat(party, F.coalesce(F.concat(F.lit(" ref: "), info), F.lit(""))), F.concat(F.lit(alone), info))


def description(settings: HouseSettings = DEFAULT_SETTINGS) -> Column:
    """Readable description of a ledger row; NULL where nothing is known.

    Transfers and card corrections tell the other party and the reference. Fees
    and adjustments have a text of their own. Everything else tells the merchant.
    """
    kind, info = F.col("type"), F.col("transaction_information")
    debit, credit = F.col("credit_debit_indicator") == "DEBIT", F.col("credit_debit_indicator") == "CREDIT"
    creditor, debtor, merchant = F.col("creditor_name"), F.col("debtor_name"), F.col("merchant_name")

    # Between a customer's accounts: fee texts speak for themselves, and the reference is required.
    booked = F.when(info.contains(settings.fee_marker), info).when(info.isNotNull(), labelled(creditor, info, "ref:"))
    party = (F.when(kind.isin(PAID_OUT) & debit, labelled(creditor, info, "ref:"))
             .when(kind.isin(PAID_IN) & credit, labelled(debtor, info, "ref:"))
             .when((kind == "ACQUIRER_SETTLEMENT") & credit & debtor.isNull(), F.concat(F.lit("ref:"), info))
             .when((kind == "INTERNAL_BOOK_TRANSFER") & debit, booked)
             .when(kind.isin(CARD_CORRECTIONS) | (kind == "CARD_TRANSACTION_CHARGE") & debit, labelled(merchant, info, " ref: "))
             .when(kind.isin(MERCHANT_ONLY), merchant))
    held = info == "MIGRATION_CHAPS_HELD_ADJUSTMENT"
    adjusted = (F.when(debit, F.when(held, "CHAPS payment held").when(~held, f"{settings.brand_title} debit"))
                .when(credit, F.when(held, "CHAPS payment released").when(~held, f"{settings.brand_title} credit")))
    own = (F.when(kind == "DOMESTIC_TRANSFER_REFUND", "Faster payment refund")
           .when(kind == "FEE", "Fees: Bank transfer AND Direct Debit for last month (20p per transaction)")
           .when(kind == "ADJUSTMENT", adjusted)
           .when((kind == "CASH_DEPOSIT") & credit, capitalised(F.replace(F.col("local_instrument"), F.lit("_"), F.lit(" "))))
           .when(kind.isin("INTEREST", "INTEREST_REVERSAL"), info))
    return F.coalesce(party, own)


def described(enriched: DataFrame, as_of=None, settings: HouseSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Enriched rows with their description, the insert time and the cleared balance."""
    return with_cleared_balance(enriched.withColumn("description", description(settings)).withColumn("inserted_at", ntz(as_of)))


def build_ledger(raw: DataFrame, txn_types: DataFrame, accounts: DataFrame, as_of=None,
                 settings: HouseSettings = DEFAULT_SETTINGS, latest: bool = True, hot_accounts=()) -> DataFrame:
    """Ledger rows: latest version per key, enriched, described and balanced.

    ``as_of`` (a timestamp Column or value) is the run's insert time; by
    default the query's current local time. With
    ``latest=False`` the input is taken as already reduced to one version per key.
    """
    txns = latest_txns(raw) if latest else raw
    return described(enrich_ledger(txns, txn_types, accounts, hot_accounts), as_of, settings).select(*LEDGER_COLUMNS)
