"""Incremental refresh: mark, new rows, keyed upsert, schema alignment, newest-version merge."""

from __future__ import annotations

import datetime as dt
import itertools
from decimal import Decimal
from ledgerlake.sources.filetable import create_table, read_table, table_files, upsert_table

T = dt.datetime(2024, 1, 1, 12)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_upsert_rewrites_only_files_that_hold_keys_of_the_batch(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = spark.createDataFrame([(i, "old") for i in range(400)] + [(None, "no key")], "k long, v string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        create_table(rows, table, "k")
        batch = spark.createDataFrame([(5, "new"), (5, "new2"), (7, "new"), (None, "more")], "k long, v string")
        merged = upsert_table(table, batch, "k", 1)
        before, after = set(table_files(spark, table, 0)), set(table_files(spark, table, 1))
        assert len(before) > 2 and len(before - after) == 1
        expected = sorted([(i, "old") for i in range(400) if i not in (5, 7)] + [(5, "new"), (5, "new2"), (7, "new"), (-1, "no key"), (-1, "more")])
        values = lambda df: sorted((-1 if r.k is None else r.k, r.v) for r in df.collect())
        assert values(merged) == expected
        # Repeated calls and empty batches change nothing; old versions stay.
        assert set(upsert_table(table, batch, "k", 1).inputFiles()) == after
        assert values(upsert_table(table, batch.limit(0), "k", 2)) == expected
        assert after <= set(table_files(spark, table, 2)) and read_table(spark, table, 0).count() == 401
        # Other columns: all files follow the batch.
        wider = upsert_table(table, spark.createDataFrame([(5, 1)], "k long, n int"), "k", 3)
        assert wider.columns == ["k", "n"] and wider.count() == len(expected) - 1 and not after & set(table_files(spark, table, 3))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
