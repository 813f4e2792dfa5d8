"""Writing tables: full rebuilds, laid-out writes and committed versions.

Spark cannot overwrite a Parquet folder it is reading from, so every rewrite
of a table goes to a new folder. A table that is refreshed in place (the
ledger, the cleared table) is a folder of numbered versions ``v=<n>``; a
version is committed when Spark's ``_SUCCESS`` marker is present, and readers
take the highest committed one. Writing a version again with the same number
replaces it, which makes a retried or replayed step harmless.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.session import run_dir

#: Number of the file that a row goes to.
FILE = "_file"
#: Rows, their time column, the columns that spread a day's rows -> the rows with ``FILE``, shuffled by it.
Dealer = Callable[[DataFrame, str, list[str]], DataFrame]


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster file system."""
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` completed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = file_system(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def write_table(df: DataFrame, path: str) -> None:
    """Full build: write ``df`` as Parquet at ``path``, replacing what is there."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def written(df: DataFrame, job: str, group_rows: int | None = None) -> DataFrame:
    """``df`` written once under the session's shared folder and read back.

    Cuts lineage: a lost executor costs no recomputation of what came before.
    A task holds a row group of a file in memory, when it writes and when it
    reads. Rows of several megabytes need ``group_rows``, the most rows of one.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    writer = df.write.option("compression", "zstd")
    if group_rows:
        writer = writer.option("parquet.block.row.count.limit", group_rows)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _file_ranges(times: DataFrame, rows_per_file: int) -> DataFrame:
    """Per day of ``times`` (one timestamp column), the numbers of the first and last file that its rows go to."""
    days = times.groupBy(F.to_date(times.columns[0]).alias("_day")).agg(F.count(F.lit(1)).alias("n"))
    # One row per day, so the running total fits one task whatever the table's size.
    after = F.sum("n").over(Window.orderBy("_day"))
    return days.select("_day", F.floor((after - F.col("n")) / rows_per_file).cast("int").alias("_first"),
                       F.floor((after - 1) / rows_per_file).cast("int").alias("_last"))


def file_dealer(times: DataFrame, rows_per_file: int = 250_000) -> Dealer:
    """A function that deals rows to the files of a table laid out by time: it adds their file's number, ``FILE``, and shuffles by it.

    ``times``, one column of a written table, has (about) the times of the
    rows. They are counted by day; a day gets as many files as its rows fill,
    and neighbouring small days share one. The function takes the rows, their
    time column and the columns that spread the rows of a day with several
    files. Rows of different tables with equal values there meet in one task,
    so they can be joined on ``FILE`` and a key without another shuffle.
    """
    ranges = written(_file_ranges(times, rows_per_file), "file_ranges")
    files = (ranges.agg(F.max("_last")).first()[0] or 0) + 1
    # Rows in one partition would be dealt anew for a join, so there are at least two, of which one may be empty.
    partitions = max(files, 2)

    def deal(df: DataFrame, time: str, spread: list[str]) -> DataFrame:
        within = F.pmod(F.xxhash64(*spread), F.col("_last") - F.col("_first") + 1)
        anywhere = F.pmod(F.xxhash64(*spread), F.lit(files))
        # Broadcast: at most one row for each day of the calendar.
        placed = df.join(F.broadcast(ranges), F.to_date(df[time]).eqNullSafe(ranges["_day"]), "left")
        number = F.coalesce(F.col("_first") + within, anywhere).cast("int")
        return placed.withColumn(FILE, number).drop("_day", "_first", "_last").repartitionById(partitions, FILE)

    return deal


def laid_out(df: DataFrame, partition_by: str | None, cluster_by: list[str], times: DataFrame | None = None,
             rows_per_file: int = 250_000) -> DataFrame:
    """``df`` dealt to tasks in the order of the partition and cluster columns, and sorted within each task.

    Spark's own range partitioning computes ``df`` twice, once to sample its
    sort columns. A ``df`` that is costly to compute avoids that with
    ``times``: one column with (about) the same times as the first cluster
    column, read from a written table (see :func:`file_dealer`).
    """
    order = ([partition_by] if partition_by else []) + list(cluster_by)
    if times is None:
        return df.repartitionByRange(*order).sortWithinPartitions(*order) if order else df
    return file_dealer(times, rows_per_file)(df, cluster_by[0], cluster_by).drop(FILE).sortWithinPartitions(*order)


def write_layout(df: DataFrame, path: str, partition_by: str | None, cluster_by: list[str], times: DataFrame | None = None,
                 dealt: bool = False) -> None:
    """Write partitioned by one column with rows ordered by the cluster columns.

    Each task writes a contiguous slice (see :func:`laid_out`), so every file
    holds rows of few partition values in cluster order, which keeps Parquet
    min/max statistics tight for pruning on those columns. Rows that a
    :func:`file_dealer` has ``dealt`` already are only sorted.
    """
    order = ([partition_by] if partition_by else []) + list(cluster_by)
    rows = df.sortWithinPartitions(*order) if dealt else laid_out(df, partition_by, cluster_by, times)
    writer = rows.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/v={version:010d}"


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Committed version numbers of a versioned table, ascending."""
    out = []
    for name in list_dirs(spark, table_dir):
        if name.startswith("v=") and name[2:].isdigit():
            if is_committed(spark, version_path(table_dir, int(name[2:]))):
                out.append(int(name[2:]))
    return sorted(out)


def latest_version(spark: SparkSession, table_dir: str, below: int | None = None) -> int | None:
    """Highest committed version (optionally strictly below ``below``)."""
    versions = [v for v in committed_versions(spark, table_dir) if below is None or v < below]
    return versions[-1] if versions else None


def write_version(df: DataFrame, table_dir: str, version: int) -> str:
    """Write ``df`` as version ``version`` of the table; returns its folder."""
    path = version_path(table_dir, version)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return path


def read_version(spark: SparkSession, table_dir: str, version: int | None = None) -> DataFrame | None:
    """Read a committed version (the latest when ``version`` is None)."""
    if version is None:
        version = latest_version(spark, table_dir)
    if version is None:
        return None
    return spark.read.parquet(version_path(table_dir, version))
