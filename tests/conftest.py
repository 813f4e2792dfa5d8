"""Shared fixtures: one local Spark session, the test-data folder, a DuckDB helper."""

from __future__ import annotations

import collections
import datetime
import decimal
import math
import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from pyspark.sql import SparkSession

    from ledgerlake.session import RECOMMENDED_CONF

    builder = (SparkSession.builder.master("local[4]").appName("ledgerlake-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared"))))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def normalise(value):
    """Comparable form of a collected value (exact decimals, rounded doubles)."""
    if value is None:
        return None
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return "0" if value == 0 else str(value.normalize())
    if hasattr(value, "asDict"):
        return normalise(value.asDict())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if isinstance(value, (datetime.datetime, datetime.date)):
        return value.isoformat()
    return value


def rows_of(df) -> collections.Counter:
    cols = df.columns
    return collections.Counter(tuple(normalise(r[c]) for c in cols) for r in df.collect())


def duck_rows(con, sql: str):
    rel = con.sql(sql)
    return rel.columns, collections.Counter(tuple(normalise(v) for v in r) for r in rel.fetchall())


def duck_over(folder: str):
    """A DuckDB connection with every input table of ``folder`` as a view."""
    import duckdb

    from ledgerlake.sources.tables import SCHEMAS

    con = duckdb.connect()
    for name in SCHEMAS:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con
