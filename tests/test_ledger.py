"""Ledger model: latest version, lookups, cleared balance and description."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from helpers import T0, raw_rows
from ledgerlake.functions.balance import with_cleared_balance
from ledgerlake.operators.ledger import LEDGER_COLUMNS, build_ledger, description, enrich_ledger, latest_txns


def _balance(amount, indicator="DEBIT", kind="InterimCleared"):
    return ('{"balances":[{"type":"%s","creditDebitIndicator":"%s","amount":{"amount":%s}}]}'
            % (kind, indicator, amount))


def test_cleared_balance_cases(spark):
    cases = {
        1: _balance('"12345"'),
        2: _balance('"12345"', "CREDIT"),
        3: None,
        4: '{"balances":[{"type":"InterimCleared"',          # truncated text
        5: '{"balances":[]}',
        6: _balance('"500"', kind="InterimAvailable"),
        7: _balance('"x"'),
        8: ('{"balances":[{"type":"InterimCleared","creditDebitIndicator":"DEBIT","amount":{"amount":"100"}},'
            '{"type":"InterimCleared","creditDebitIndicator":"CREDIT","amount":{"amount":"250"}}]}'),
        9: _balance("777", "CREDIT"),                          # a JSON number
        10: "x",
        11: _balance('"5"', kind="interimcleared"),           # lower-case type does not count
    }
    df = spark.createDataFrame(list(cases.items()), "txn_key long, balance string")
    got = sorted((r.txn_key, r.new_balance_amount) for r in with_cleared_balance(df).collect())
    assert got == sorted([
        (1, Decimal("-123.45")), (2, Decimal("123.45")), (3, 0), (4, 0), (5, 0), (6, 0), (7, 0),
        (8, Decimal("-1.00")), (8, Decimal("2.50")), (9, Decimal("7.77")), (10, 0), (11, 0),
    ])
    assert with_cleared_balance(df).schema["new_balance_amount"].dataType.simpleString() == "decimal(38,9)"


def test_latest_version_per_key(spark):
    later = T0 + dt.timedelta(hours=3)
    raw = raw_rows(spark, [
        {"txn_key": 1, "status": "PENDING"},
        {"txn_key": 1, "status": "CLEARED", "transaction_loaded_at": later},
        {"txn_key": 2, "status": "CLEARED"},
        {"txn_key": 2, "status": "CLEARED"},  # an exact repeat
    ])
    got = sorted((r.txn_key, r.status) for r in latest_txns(raw).collect())
    assert got == [(1, "CLEARED"), (2, "CLEARED")]


def test_enrich_multiplies_on_repeated_lookup_keys(spark):
    txns = raw_rows(spark, [{"txn_key": 1, "transaction_id": 10, "account_id": 5},
                            {"txn_key": 2, "transaction_id": None, "account_id": None}])
    types = spark.createDataFrame([(10, "a"), (10, "b")], "transaction_id long, tis_transaction_type string")
    accounts = spark.createDataFrame([(5, "1", "11-22-33", "x")],
                                     "account_id long, account_number string, sort_code string, "
                                     "external_account_number string")
    out = enrich_ledger(txns, types, accounts, hot_accounts=[(5,)])
    got = sorted((r.txn_key, r.tis_transaction_type, r.sort_code) for r in out.collect())
    assert got == [(1, "a", "11-22-33"), (1, "b", "11-22-33"), (2, None, None)]


def _describe(spark, rows):
    df = raw_rows(spark, rows)
    return [r.d for r in df.orderBy("txn_key").select(description().alias("d")).collect()]


def test_description_arms(spark):
    dd = dict(type="DOMESTIC_TRANSFER", credit_debit_indicator="DEBIT")
    got = _describe(spark, [
        {**dd, "creditor_name": "Acme", "transaction_information": "42"},
        {**dd, "creditor_name": "Acme"},
        {**dd, "transaction_information": "42"},
        {**dd},
        {"type": "CARD_TRANSACTION_REFUND", "transaction_information": "42"},
        {"type": "INTERNAL_BOOK_TRANSFER", "credit_debit_indicator": "DEBIT", "creditor_name": "Acme"},
        {"type": "ACQUIRER_SETTLEMENT", "credit_debit_indicator": "CREDIT", "debtor_name": "Shop"},
        {"type": "ACQUIRER_SETTLEMENT", "credit_debit_indicator": "CREDIT", "transaction_information": "7"},
        {"type": "CASH_DEPOSIT", "credit_debit_indicator": "CREDIT", "local_instrument": "POST_OFFICE"},
        {"type": "INTERNAL_BOOK_TRANSFER", "credit_debit_indicator": "DEBIT",
         "transaction_information": "house fees 12"},
        {"type": "ADJUSTMENT", "credit_debit_indicator": "DEBIT",
         "transaction_information": "MIGRATION_CHAPS_HELD_ADJUSTMENT"},
        {"type": "ADJUSTMENT", "credit_debit_indicator": "CREDIT"},
        {"type": "DOMESTIC_TRANSFER_REFUND", "credit_debit_indicator": "DEBIT"},
        {"type": "FX_TRANSFER", "credit_debit_indicator": "DEBIT", "merchant_name": "m"},
        {"type": "CARD_TRANSACTION", "credit_debit_indicator": "DEBIT", "merchant_name": "Cafe"},
        {"type": "CASH_DEPOSIT", "credit_debit_indicator": "CREDIT", "local_instrument": "UK.OBIE.FPS"},
        {"type": "REWARD", "credit_debit_indicator": "CREDIT", "debtor_name": "House", "transaction_information": "May"},
        {"type": "INTERNAL_BOOK_TRANSFER", "credit_debit_indicator": "DEBIT", "creditor_name": "Pot", "transaction_information": "May"},
        {"type": "FEE"}, {"type": "INTEREST", "transaction_information": "2 %"},
        {"type": "ADJUSTMENT", "credit_debit_indicator": "CREDIT", "transaction_information": "x"},
        {"type": "CARD_TRANSACTION_CHARGE", "credit_debit_indicator": "DEBIT", "merchant_name": "Shop", "transaction_information": "9"},
        {"type": "CARD_TRANSACTION_CHARGE", "credit_debit_indicator": "CREDIT", "merchant_name": "Shop"},
        {"type": "DOMESTIC_TRANSFER_REFUND", "credit_debit_indicator": "CREDIT", "debtor_name": "Acme"},
    ])
    assert got == ["Acme ref: 42", "Acme", "ref:42", None, " ref: 42", None, None, "ref:7", "Post Office",
                   "house fees 12", "CHAPS payment held", None, "Faster payment refund", None, "Cafe",
                   "Uk.Obie.Fps", "House ref: May", "Pot ref: May", "Fees: Bank transfer AND Direct Debit for last month (20p per transaction)",
                   "2 %", "House credit", "Shop ref: 9", None, "Acme"]


def test_build_ledger_columns_and_balance_rows(spark):
    raw = raw_rows(spark, [
        {"txn_key": 1, "balance": '{"balances":[{"type":"InterimCleared","amount":{"amount":"1"}},'
                                  '{"type":"InterimCleared","amount":{"amount":"2"}}]}'},
        {"txn_key": 2},
    ])
    types = spark.createDataFrame([], "transaction_id long, tis_transaction_type string")
    accounts = spark.createDataFrame([], "account_id long, account_number string, sort_code string, "
                                         "external_account_number string")
    ledger = build_ledger(raw, types, accounts, dt.datetime(2025, 7, 1))
    assert ledger.columns == LEDGER_COLUMNS and len(LEDGER_COLUMNS) == 78
    got = sorted((r.txn_key, r.new_balance_amount) for r in ledger.collect())
    assert got == [(1, Decimal("0.01")), (1, Decimal("0.02")), (2, 0)]
    assert {r.inserted_at for r in ledger.collect()} == {dt.datetime(2025, 7, 1)}


def test_insert_time_defaults_to_now(spark):
    raw = raw_rows(spark, [{"txn_key": 1}])
    types = spark.createDataFrame([], "transaction_id long, tis_transaction_type string")
    accounts = spark.createDataFrame([], "account_id long, account_number string, sort_code string, "
                                         "external_account_number string")
    stamped = build_ledger(raw, types, accounts).first().inserted_at
    assert stamped.year >= 2025
