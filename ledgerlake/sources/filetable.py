"""Keyed tables whose upserts rewrite only the files that hold keys of the batch.

The table is a set of Parquet files. Each version lists its files; an upsert
takes over those that hold no key of the batch. Files hold ranges of keys, so a
batch of neighbouring keys touches few. Old files stay, so older versions can
still be read. The driver holds the list of files, never rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.incremental import sync_columns
from ledgerlake.sources.sinks import is_committed, latest_version, read_version, version_path, write_version


def table_files(spark: SparkSession, table_dir: str, version: int | None = None) -> list[str]:
    """Files of a version, by default of the newest one."""
    listed = read_version(spark, f"{table_dir}/files", version)
    return [] if listed is None else sorted(r.file for r in listed.collect())


def read_table(spark: SparkSession, table_dir: str, version: int | None = None) -> DataFrame:
    """A version of the table, by default the newest one."""
    return spark.read.parquet(*table_files(spark, table_dir, version))


def _add_version(rows: DataFrame, table_dir: str, key: str, version: int, kept: list[str]) -> DataFrame:
    """Write ``rows`` in ranges of ``key`` and commit a version of these files and the ``kept`` ones."""
    spark, data = rows.sparkSession, f"{table_dir}/data/{uuid.uuid4().hex}"
    rows.repartitionByRange(key).sortWithinPartitions(key).write.option("compression", "zstd").parquet(data)
    files = [*kept, *spark.read.parquet(data).inputFiles()]
    write_version(spark.createDataFrame([(f,) for f in files], "file string").coalesce(1), f"{table_dir}/files", version)
    return read_table(spark, table_dir, version)


def create_table(rows: DataFrame, table_dir: str, key: str, version: int = 0) -> DataFrame:
    """Write ``rows`` as the table's first version. They are read twice: pass a stored table, not a costly plan."""
    return _add_version(rows, table_dir, key, version, [])


def upsert_table(table_dir: str, batch: DataFrame, key: str, version: int) -> DataFrame:
    """Replace every row whose key occurs in the batch, insert all batch rows, and commit that as ``version``.

    The same as :func:`ledgerlake.operators.incremental.upsert`, file by file.
    A version that is committed already stays, so a repeated call changes
    nothing. A batch with other columns rewrites all files. Rows with a null
    key are inserted and replace none. ``batch`` is read several times: pass a
    stored table.
    """
    spark = batch.sparkSession
    if is_committed(spark, version_path(f"{table_dir}/files", version)):
        return read_table(spark, table_dir, version)
    before = latest_version(spark, f"{table_dir}/files", below=version)
    files, table = table_files(spark, table_dir, before), read_table(spark, table_dir, before)
    keys = batch.select(key).where(F.col(key).isNotNull()).distinct()
    least, most = keys.agg(F.min(key), F.max(key)).first()
    if [(f.name, f.dataType) for f in table.schema] != [(f.name, f.dataType) for f in batch.schema]:
        touched = set(files)
    elif least is None:
        touched = set()
    else:
        # The bounds reach the scan, which skips parts of files by their statistics.
        held = table.select(key, F.col("_metadata.file_name").alias("file")).where(F.col(key).between(least, most))
        names = {r.file for r in held.join(keys, key, "left_semi").select("file").distinct().collect()}
        touched = {f for f in files if f.rsplit("/", 1)[1] in names}
    rows = batch
    if touched:
        rows = sync_columns(spark.read.parquet(*sorted(touched)), batch.schema).join(keys, key, "left_anti").unionByName(batch)
    return _add_version(rows.select(*batch.columns), table_dir, key, version, [f for f in files if f not in touched])
