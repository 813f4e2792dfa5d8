"""Reading the training-data tables and writing intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.sinks import written


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def unused(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has a column of that name."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name
