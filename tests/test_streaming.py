"""Streamed refreshes: out-of-order batches, restarts and replays end where a full build does."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from ledgerlake.sources.sinks import latest_version, read_version, version_path, write_version

AS_OF = dt.datetime(2025, 7, 1)
KEY_COLS = ["txn_key", "transaction_loaded_at", "status", "tis_transaction_type", "account_number",
            "new_balance_amount", "description"]


def _split_by_load_time(raw, folder):
    """Write raw rows as three files, newest load times first, so batches arrive out of order."""
    bounds = [dt.datetime(2024, 3, 1), dt.datetime(2024, 11, 1)]
    parts = [raw.where(F.col("transaction_loaded_at") >= bounds[1]),
             raw.where((F.col("transaction_loaded_at") >= bounds[0]) & (F.col("transaction_loaded_at") < bounds[1])),
             raw.where(F.col("transaction_loaded_at") < bounds[0])]
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(3)]


def test_versions_commit_and_replace(spark, tmp_path):
    table = str(tmp_path / "t")
    df = spark.createDataFrame([(1,)], "k int")
    write_version(df, table, 3)
    write_version(df.union(df), table, 3)
    assert latest_version(spark, table) == 3 and read_version(spark, table).count() == 2
    assert latest_version(spark, table, below=3) is None
    assert version_path(table, 3).endswith("v=0000000003")
