"""Data checks: not-null, unique keys, source freshness and daily volume anomalies.

Each check is one aggregation that returns small result rows; several checks
on one table share a single scan where they can (:func:`null_profile`
counts NULLs of every column in one ``agg``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.times import hours_between, ntz
from ledgerlake.operators.incremental import lookback_start

RESULT_COLUMNS = ["check_name", "table_name", "column_name", "observed", "status"]


def null_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row: ``rows`` and one NULL count per column, in a single aggregation."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])


def null_profile(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows ``(column_name, rows_in_window, null_count)``, one per column."""
    cols = cols or df.columns
    wide = null_counts(df, cols)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("null_count")) for c in cols
    ]))
    return (wide.select(F.col("rows").alias("rows_in_window"), stacked.alias("p"))
            .select("p.column_name", "rows_in_window", F.col("p.null_count").cast("bigint").alias("null_count")))


def recent(df: DataFrame, col: str, as_of, days: int) -> DataFrame:
    """Rows whose ``col`` is strictly after ``as_of`` minus ``days`` days."""
    return df.where(F.col(col) > lookback_start(as_of, days))


def duplicate_stats(df: DataFrame, col: str) -> DataFrame:
    """One row: distinct non-NULL values seen more than once, rows carrying them, NULL rows.

    Partial aggregation per key, then a tiny global aggregate: the hot key
    costs one partial row per task.
    """
    per_key = df.groupBy(col).count()
    return per_key.agg(
        F.count_if(F.col(col).isNotNull() & (F.col("count") > 1)).cast("bigint").alias("duplicated_values"),
        F.coalesce(F.sum(F.when(F.col(col).isNotNull() & (F.col("count") > 1), F.col("count"))), F.lit(0))
        .cast("bigint").alias("duplicate_rows"),
        F.coalesce(F.sum(F.when(F.col(col).isNull(), F.col("count"))), F.lit(0)).cast("bigint").alias("null_rows"),
    )


def unique_check(df: DataFrame, table: str, col: str) -> DataFrame:
    stats = duplicate_stats(df, col)
    return stats.select(
        F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "duplicated_values", "duplicate_rows",
        "null_rows", F.when(F.col("duplicated_values") == 0, "pass").otherwise("fail").alias("status"))


def freshness(df: DataFrame, table: str, col: str, as_of, warn_hours: float = 24, error_hours: float = 48) -> DataFrame:
    """Age of the newest row: 'error' beyond ``error_hours``, 'warn' beyond ``warn_hours``.

    Exactly at a threshold the milder status applies; an empty table is 'error'.
    """
    newest = df.agg(F.max(col).alias("newest_synced_at"))
    age = hours_between(F.col("newest_synced_at"), ntz(as_of))
    return newest.select(
        F.lit(table).alias("table_name"), "newest_synced_at", age.cast("double").alias("age_hours"),
    ).withColumn("status", F.when(F.col("age_hours").isNull(), "error")
                 .when(F.col("age_hours") > error_hours, "error")
                 .when(F.col("age_hours") > warn_hours, "warn").otherwise("pass"))


def volume_anomalies(df: DataFrame, col: str, trailing: int = 14, z: float = 3.0, min_history: int = 7) -> DataFrame:
    """Daily row counts against the trailing window of preceding days.

    Days without rows count 0 (the day range is generated with ``sequence``
    between the first and last day, a bounded array of days). Unscored with
    fewer than ``min_history`` preceding days; flagged when the count is more
    than ``z`` sample standard deviations from the mean, or differs from the
    mean when the deviation is 0. The window is over days, a series whose
    length is the number of days, not rows.
    """
    daily = df.select(F.to_date(col).alias("day")).where(F.col("day").isNotNull()).groupBy("day").count()
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = days.join(daily, "day", "left").select("day", F.coalesce("count", F.lit(0)).cast("bigint").alias("row_count"))
    w = Window.orderBy("day").rowsBetween(-trailing, -1)
    scored = filled.withColumns({
        "_n": F.count("row_count").over(w),
        "_mean": F.avg("row_count").over(w),
        "_sd": F.stddev_samp("row_count").over(w),
    })
    enough = F.col("_n") >= min_history
    anomaly = F.when(F.col("_sd") == 0, F.col("row_count") != F.col("_mean")).otherwise(
        F.abs(F.col("row_count") - F.col("_mean")) > z * F.col("_sd"))
    return scored.select(
        "day", "row_count",
        F.when(enough, F.col("_mean")).cast("double").alias("mean"),
        F.when(enough, F.col("_sd")).cast("double").alias("stddev"),
        F.when(enough, anomaly).alias("is_anomaly"),
    )


def check_row(check: str, table: str, column: str, observed: Column, fail_status: str = "fail") -> list[Column]:
    return [F.lit(check).alias("check_name"), F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            observed.cast("bigint").alias("observed"),
            F.when(observed == 0, F.lit("pass")).otherwise(F.lit(fail_status)).alias("status")]


def not_null_check(df: DataFrame, table: str, col: str) -> DataFrame:
    return df.agg(F.count_if(F.col(col).isNull()).alias("n")).select(*check_row("not_null", table, col, F.col("n")))


def unique_value_check(df: DataFrame, table: str, col: str) -> DataFrame:
    return duplicate_stats(df, col).select(*check_row("unique", table, col, F.col("duplicated_values")))


def volume_check(df: DataFrame, table: str, col: str) -> DataFrame:
    flagged = volume_anomalies(df, col).agg(F.count_if(F.coalesce("is_anomaly", F.lit(False))).alias("n"))
    return flagged.select(*check_row("volume_anomalies", table, col, F.col("n"), fail_status="warn"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
