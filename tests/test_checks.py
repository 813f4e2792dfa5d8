"""Data checks detect planted faults."""

from __future__ import annotations

import datetime as dt

from ledgerlake.operators import checks as CK

NOW = dt.datetime(2025, 7, 1)


def test_freshness_thresholds(spark):
    statuses = []
    for hours in (12, 24, 36, 48, 60, -5):
        df = spark.createDataFrame([(NOW - dt.timedelta(hours=hours),)], "synced_at timestamp_ntz")
        statuses.append(CK.freshness(df, "t", "synced_at", NOW).first().status)
    assert statuses == ["pass", "pass", "warn", "warn", "error", "pass"]
    empty = spark.createDataFrame([], "synced_at timestamp_ntz")
    row = CK.freshness(empty, "t", "synced_at", NOW).first()
    assert row.status == "error" and row.newest_synced_at is None


def test_unique_and_null_counts(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,), (3,), (3,)], "k long")
    row = CK.unique_check(df, "t", "k").first()
    assert (row.duplicated_values, row.duplicate_rows, row.null_rows, row.status) == (2, 5, 2, "fail")
    profile = {r.column_name: (r.rows_in_window, r.null_count)
               for r in CK.null_profile(spark.createDataFrame([("", None), (None, 1)], "a string, b int")).collect()}
    assert profile == {"a": (2, 1), "b": (2, 1)}


def test_volume_anomaly_flags_planted_spike(spark):
    start = dt.datetime(2024, 1, 1)
    rows = []
    for day in range(30):
        n = 10 + (day % 3)
        if day == 25:
            n = 200
        if day in (10, 11):
            n = 0  # days without rows count as 0
        rows += [(start + dt.timedelta(days=day, hours=1),)] * n
    df = spark.createDataFrame(rows, "transaction_loaded_at timestamp_ntz")
    out = {r.day: r for r in CK.volume_anomalies(df, "transaction_loaded_at").collect()}
    assert len(out) == 30
    assert out[dt.date(2024, 1, 1)].is_anomaly is None and out[dt.date(2024, 1, 7)].is_anomaly is None
    assert out[dt.date(2024, 1, 8)].mean is not None
    assert out[dt.date(2024, 1, 26)].is_anomaly is True
    assert out[dt.date(2024, 1, 11)].row_count == 0
    flat = spark.createDataFrame([(start + dt.timedelta(days=d),) for d in range(9)] + [(start,)] * 0,
                                 "transaction_loaded_at timestamp_ntz")
    assert [r.is_anomaly for r in CK.volume_anomalies(flat, "transaction_loaded_at").orderBy("day").collect()][7:] \
        == [False, False]


def test_times_do_not_depend_on_the_session_zone(spark):
    from pyspark.sql import functions as F

    from ledgerlake.functions.times import ntz

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        df = spark.createDataFrame([(dt.datetime(2025, 3, 29, 12),)], "synced_at timestamp_ntz")
        row = CK.freshness(df, "t", "synced_at", dt.datetime(2025, 3, 31, 12)).first()
        assert (row.age_hours, row.status) == (48.0, "warn")
        assert df.select(ntz(dt.datetime(2025, 7, 1)).alias("x")).first().x == dt.datetime(2025, 7, 1)
        assert df.select(ntz(F.col("synced_at")).alias("x")).first().x == dt.datetime(2025, 3, 29, 12)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
