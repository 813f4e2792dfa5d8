"""Monthly company revenue as a table of sums that follows refreshes by what changed, and what that restates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.times import ntz
from ledgerlake.operators.cleared import CLEARED_KEY

GROUP = ["company_id", "month", "revenue_category"]
#: Sum of revenue, rows with revenue, and all rows: figures that can be added and taken away.
FIGURES = ["revenue", "n_priced", "n_rows"]


def monthly_revenue(cleared: DataFrame) -> DataFrame:
    """``FIGURES`` per company, month and revenue line of cleared rows."""
    return cleared.groupBy("company_id", F.trunc("transaction_at", "month").alias("month"), "revenue_category").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,6)").alias("revenue"), F.count("revenue").alias("n_priced"), F.count("*").alias("n_rows"))


def report_changes(before: DataFrame, after: DataFrame, since: dt.datetime) -> DataFrame:
    """What a refresh of the cleared table adds to each group's figures, or takes away.

    Rows inserted after ``since`` came with the refresh; rows that had their key
    before were replaced. No other row of the two tables is added up.
    """
    came = after.where(F.col("inserted_at") > ntz(since))
    went = before.join(came.select(CLEARED_KEY).distinct(), CLEARED_KEY, "left_semi")
    return added(monthly_revenue(came), monthly_revenue(went).select(*GROUP, *[(-F.col(c)).alias(c) for c in FIGURES]))


def added(report: DataFrame, changes: DataFrame) -> DataFrame:
    """The report with the changes; groups without rows go, unless their figures changed."""
    total = report.unionByName(changes).groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in FIGURES]).withColumn("revenue", F.col("revenue").cast("decimal(38,6)"))
    return total.where(" or ".join(f"{c} <> 0" for c in FIGURES))


def restatements(reported: DataFrame, current: DataFrame, closed_before: dt.date) -> DataFrame:
    """Groups of closed months whose revenue or number of rows is no longer what was reported. Revenue is null where no row has any."""
    sides = [report.where(F.col("month") < F.lit(closed_before)).select(*GROUP, F.when(F.col("n_priced") > 0, F.col("revenue")).alias(revenue), F.col("n_rows").alias(rows))
             for report, revenue, rows in ((reported, "reported_revenue", "reported_rows"), (current, "revenue", "n_rows"))]
    # A group has at most one row on each side, so these sums only bring the two together.
    both = sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy(*GROUP).agg(
        *[F.max(c).alias(c) for c in ("reported_revenue", "revenue")], *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("reported_rows", "n_rows")])
    change = F.coalesce("revenue", F.lit(0)).cast("decimal(37,6)") - F.coalesce("reported_revenue", F.lit(0)).cast("decimal(37,6)")
    return both.where(~F.col("revenue").eqNullSafe(F.col("reported_revenue")) | (F.col("n_rows") != F.col("reported_rows"))).select(
        *GROUP, "reported_revenue", "revenue", change.alias("revenue_change"), "reported_rows", "n_rows")
