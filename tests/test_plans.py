"""Physical plans have the intended shape: no Python, no nested loops, pruned scans, partial limits."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlake.operators import lookups as LK
from ledgerlake.operators.cleared import build_cleared
from ledgerlake.operators.ledger import build_ledger, latest_txns
from ledgerlake.plans.common import card_history, hot_keys, inputs

AS_OF = dt.datetime(2025, 7, 1)


def executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def built(spark, data_dir, tmp_path_factory):
    t = inputs(spark, f"{data_dir}/sf0.001")
    path = str(tmp_path_factory.mktemp("plans") / "ledger")
    build_ledger(t["wallet_txns"], t["txn_types"], t["accounts"], AS_OF).write.parquet(path)
    return t, spark.read.parquet(path)


def test_cleared_build_has_no_python_or_nested_loops(built):
    t, ledger = built
    cleared = build_cleared(ledger, ledger, t, AS_OF, hot=hot_keys(t["wallet_txns"]))
    plan = executed(cleared)
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_first_card_use_reads_only_its_columns(built):
    _, ledger = built
    plan = LK.first_card_use(ledger)._jdf.queryExecution().executedPlan().toString()
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "booking_date_time" in schema and "description" not in schema and "balance" not in schema


def test_latest_version_limits_before_the_shuffle(spark, data_dir):
    raw = inputs(spark, f"{data_dir}/sf0.001", ("wallet_txns",))["wallet_txns"]
    plan = latest_txns(raw)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_layout_write_partitions_by_day_and_sorts_files(spark, built, tmp_path):
    import glob
    import os

    import pyarrow.parquet as pq

    from ledgerlake.sources.sinks import write_layout
    from pyspark.sql import functions as F

    t, ledger = built
    cleared = build_cleared(ledger, ledger, t, AS_OF).withColumn("transaction_date", F.to_date("transaction_at"))
    path = str(tmp_path / "laid")
    write_layout(cleared, path, "transaction_date", ["transaction_at", "scheme_code", "transaction_type", "account_id"])
    folders = [os.path.basename(p) for p in glob.glob(f"{path}/transaction_date=*")]
    assert folders and all(f.startswith("transaction_date=") for f in folders)
    for f in glob.glob(f"{path}/transaction_date=*/*.parquet"):
        times = pq.read_table(f, columns=["transaction_at"]).column(0).to_pylist()
        present = [x for x in times if x is not None]
        assert present == sorted(present)
    assert spark.read.parquet(path).count() == cleared.count()


def test_first_card_use_needs_no_lookup(spark, data_dir):
    raw = inputs(spark, f"{data_dir}/sf0.001", ("wallet_txns",))
    plan = LK.first_card_use(card_history(raw))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "event_json" not in plan and "creditor_name" not in plan


def test_layout_computes_costly_rows_once_and_fills_files_evenly(spark, tmp_path):
    from pyspark.sql import functions as F

    from ledgerlake.sources.sinks import laid_out

    # 600 rows on one busy day, 10 on each of 40 quiet days, 100 without a time.
    start = F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz")
    rows = spark.range(0, 1100, 1, 3).select("id", F.when(F.col("id") < 600, start + F.make_dt_interval(secs=F.col("id")))
                                             .when(F.col("id") < 1000, start + F.make_dt_interval(F.col("id").cast("int") % 40 + 1)).alias("at"))
    path, computed = str(tmp_path / "times"), spark.sparkContext.accumulator(0)
    rows.select("at").write.parquet(path)

    def counted(x):
        computed.add(1)
        return x

    costly = rows.withColumn("id", F.udf(counted, "long")("id"))
    out = laid_out(costly, None, ["at", "id"], spark.read.parquet(path), rows_per_file=100).withColumn("file", F.spark_partition_id()).collect()
    assert computed.value == 1100 and sorted(r["id"] for r in out) == list(range(1100))
    files = {}
    for r in out:
        files.setdefault(r["file"], []).append(r["at"])
    assert len(files) == 11 and max(map(len, files.values())) < 200
    spans = [(min(x), max(x)) for x in ([t.date() for t in f if t] for _, f in sorted(files.items())) if x]
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_layout_of_an_empty_table_and_of_days_without_a_count(spark):
    from ledgerlake.sources.sinks import laid_out

    rows = spark.sql("SELECT id, timestamp_ntz'2025-01-01 10:00:00' AS at FROM range(5)")
    nothing = rows.select("at").where("false")
    assert laid_out(rows.where("false"), None, ["at"], nothing).count() == 0
    assert laid_out(rows, None, ["at"], nothing).count() == 5


def test_written_tables_are_compressed_with_zstd(spark, tmp_path):
    import pyarrow.parquet as pq

    from ledgerlake.sources.filetable import create_table
    from ledgerlake.sources.sinks import write_layout, write_table

    rows = spark.range(100).withColumnRenamed("id", "txn_key")
    write_table(rows, f"{tmp_path}/plain")
    write_layout(rows, f"{tmp_path}/laid_out", None, ["txn_key"])
    create_table(spark.read.parquet(f"{tmp_path}/plain"), f"{tmp_path}/keyed", "txn_key")
    for folder in ("plain", "laid_out", "keyed/data"):
        files = list((tmp_path / folder).rglob("*.parquet"))
        assert files and {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files if pq.ParquetFile(f).metadata.num_rows} == {"ZSTD"}


def _own_tables(spark):
    """60 transactions over 30 days, some without a time, loaded twice a day; every third has two categories."""
    from helpers import raw_rows
    from ledgerlake.sources.tables import SCHEMAS

    day = dt.timedelta(days=1)
    start = dt.datetime(2025, 3, 1, 9)
    raw = raw_rows(spark, [{"txn_key": i % 50, "transaction_id": i % 50, "booking_date_time": None if i % 7 == 0 else start + day * (i % 30),
                            "transaction_loaded_at": start + day * i, "event_json": "{}"} for i in range(60)])
    t = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    t["txn_categories"] = spark.createDataFrame([(i, c) for i in range(0, 50, 3) for c in ("food", "travel")], SCHEMAS["txn_categories"])
    return t | {"wallet_txns": raw}


def test_wide_cleared_rows_are_shuffled_once_for_lookups_and_files(spark, tmp_path):
    from conftest import rows_of
    from ledgerlake.plans.common import cleared_times, materialize
    from ledgerlake.sources.sinks import file_dealer

    t = _own_tables(spark)
    ledger = materialize(build_ledger(t["wallet_txns"], t["txn_types"], t["accounts"], AS_OF), str(tmp_path / "ledger"))
    dealt = build_cleared(ledger, ledger, t, AS_OF, deal=file_dealer(cleared_times(ledger), rows_per_file=10))
    assert rows_of(dealt) == rows_of(build_cleared(ledger, ledger, t, AS_OF)) and dealt.where("category = 'travel'").count() == 17
    fields = spark.conf.get("spark.sql.debug.maxToStringFields")
    spark.conf.set("spark.sql.debug.maxToStringFields", 1000)
    try:
        plan = spark._jvm.PythonSQLUtils.explainString(dealt.sortWithinPartitions("transaction_at")._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.set("spark.sql.debug.maxToStringFields", fields)
    assert sum(") Exchange" in node.split("\n")[0] and "event_json#" in node for node in plan.split("\n\n")) == 1


def test_cleared_table_comes_straight_from_raw_rows_in_one_shuffle(spark):
    from conftest import rows_of
    from ledgerlake.plans.common import cleared_rebuild

    t = _own_tables(spark)
    t["wallet_txns"] = t["wallet_txns"].unionByName(t["wallet_txns"].where("txn_key < 5"))
    t["txn_types"] = spark.createDataFrame([(3, "a"), (3, "b"), (4, "c")], "transaction_id long, tis_transaction_type string")
    cleared = cleared_rebuild(t, AS_OF)
    ledger = build_ledger(t["wallet_txns"], t["txn_types"], t["accounts"], AS_OF)
    assert rows_of(cleared) == rows_of(build_cleared(ledger, ledger, t, AS_OF)) and cleared.count() == 69
    fields = spark.conf.get("spark.sql.debug.maxToStringFields")
    spark.conf.set("spark.sql.debug.maxToStringFields", 1000)
    try:
        plan = spark._jvm.PythonSQLUtils.explainString(cleared.sortWithinPartitions("transaction_at")._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.set("spark.sql.debug.maxToStringFields", fields)
    assert sum(") Exchange" in node.split("\n")[0] and "event_json#" in node for node in plan.split("\n\n")) == 1
