"""Builders of small hand-made inputs for the unit tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from ledgerlake.sources.tables import WALLET_TXNS

T0 = dt.datetime(2024, 1, 10, 12, 0)


def raw_rows(spark, rows: list[dict]):
    """wallet_txns rows: unspecified columns are NULL; keys default to the row index."""
    full = []
    for i, row in enumerate(rows):
        base = {"txn_key": i + 1, "transaction_loaded_at": T0, "synced_at": T0, "status": "CLEARED",
                "issuer": "HOUSE", "amount_currency": "GBP", "amount_amount": Decimal("10.00")}
        base.update(row)
        full.append(tuple(base.get(f.name) for f in WALLET_TXNS.fields))
    return spark.createDataFrame(full, WALLET_TXNS)


# Columns the classification reads, with their types.
CLASSIFY_SCHEMA = T.StructType([
    T.StructField("txn_key", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("credit_debit_indicator", T.StringType()),
    T.StructField("amount_currency", T.StringType()),
    T.StructField("amount_amount", T.DecimalType(18, 2)),
    T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("status_reason", T.StringType()),
    T.StructField("new_balance_amount", T.DecimalType(38, 9)),
    T.StructField("last_name", T.StringType()),
    T.StructField("mcc", T.StringType()),
    T.StructField("card_auth_type", T.StringType()),
    T.StructField("local_instrument", T.StringType()),
    T.StructField("amt_interchange_val", T.DecimalType(18, 6)),
    T.StructField("plan_name", T.StringType()),
    T.StructField("value_date_time", T.TimestampNTZType()),
])


def classify_rows(spark, rows: list[dict]):
    """Rows with the classification inputs; defaults are a GBP DOMESTIC_TRANSFER credit."""
    full = []
    for i, row in enumerate(rows):
        base = {"txn_key": i + 1, "type": "DOMESTIC_TRANSFER", "credit_debit_indicator": "CREDIT",
                "amount_currency": "GBP", "amount_amount": Decimal("100.00"),
                "new_balance_amount": Decimal("0"), "value_date_time": T0}
        base.update(row)
        full.append(tuple(base.get(f.name) for f in CLASSIFY_SCHEMA.fields))
    return spark.createDataFrame(full, CLASSIFY_SCHEMA)
