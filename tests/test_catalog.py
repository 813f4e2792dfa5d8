"""Catalog and layout jobs on small hand-made catalogs."""

from __future__ import annotations

from pyspark.sql import functions as F
from ledgerlake.operators import layout as LY
from ledgerlake.sources.tables import COLUMN_DOCS, MODEL_SQL, TABLE_SHEET

# A DDL text in the warehouse's shape; the last line has a NOT NULL modifier
# and one column name is quoted.
DDL = """create or replace TABLE PAYMENTS (
\tID NUMBER(38,0) WITH TAG (GOV.TAGS.AMBER='AMBER') COMMENT 'Row key',
\tPAYEE VARCHAR(200) WITH TAG (GOV.TAGS.RED='RED'),
\tMEMO VARCHAR(200) WITH TAG (GOV.TAGS.AMBER='AMBER', GOV.TAGS.RED='RED'),
\t"type" VARCHAR(40),
\tBOOKED DATE NOT NULL
);"""


def _sheet(spark, rows):
    full = [tuple(r.get(f.name) for f in TABLE_SHEET.fields) for r in rows]
    return spark.createDataFrame(full, TABLE_SHEET)


def _docs(spark, rows):
    full = [tuple(r.get(f.name) for f in COLUMN_DOCS.fields) for r in rows]
    return spark.createDataFrame(full, COLUMN_DOCS)


def test_layout_match_rank_and_plan(spark):
    sheet = _sheet(spark, [
        {"row_no": 1, "table_name": "r1", "partition_by_column": "value_date_time", "clustered_by_column": "id"},
        {"row_no": 2, "table_name": "r2", "partition_by_column": "order_date",
         "clustered_by_column": "account_id, id,  ,nan"},
        {"row_no": 3, "table_name": "r3", "clustered_by_column": "x_only"},
        {"row_no": 4, "table_name": "r4", "partition_by_column": "nan"},
    ])
    texts = [
        ("m/a.sql", "a", "{{ config(materialized='table') }} select t.id, value_date_time from x"),
        ("m/b.sql", "b", "select account_id, order_date from x"),
        ("m/c.sql", "c", "{{ config(materialized=\"VIEW\") }} select id, value_date_time, order_date, account_id"),
        ("m/d.sql", "d", "{{ config(partition_by={'field': 'value_date_time'}, cluster_by=['id']) }} "
                         "select id, value_date_time"),
    ]
    sql = spark.createDataFrame(texts, MODEL_SQL)
    rules = LY.parse_layout_rules(sheet)
    parsed = {r.row_no: (r.cluster, r.partition) for r in rules.collect()}
    assert parsed[2] == (["account_id", "id"], ["order_date"]) and parsed[4] == ([], [])
    matches = {(r.path, r.row_no): r.score for r in LY.match_layout_rules(sql, rules).collect()}
    assert matches == {("m/a.sql", 1): 2, ("m/c.sql", 1): 2, ("m/c.sql", 2): 3, ("m/d.sql", 1): 2}
    best = {r.path: (r.status, r.row_no) for r in LY.best_layout_rule(sql, LY.match_layout_rules(sql, rules), rules).collect()}
    assert best == {"m/a.sql": ("ok", 1), "m/b.sql": ("no-match", None), "m/c.sql": ("ok", 2),
                    "m/d.sql": ("ok", 1)}
    models = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), ("e",)], "model string")
    plan = LY.plan_layout(models, sql, rules)
    counts = LY.plan_counts(plan)
    got = {r.model: (r.status, r.add_partition, r.partition_type, r.add_cluster) for r in plan.collect()}
    assert got == {
        "a": ("updated", "value_date_time", "TIMESTAMP", ["id"]),
        "b": ("no-match", None, None, []),
        "c": ("is-view", None, None, []),
        "d": ("no-op", None, None, []),
        "e": ("no-sql", None, None, []),
    }
    assert tuple(counts.first()) == (5, 1)


def test_layout_rules_with_the_same_columns(spark):
    sheet = _sheet(spark, [
        {"row_no": 1, "table_name": "r1", "partition_by_column": "day", "clustered_by_column": "id"},
        {"row_no": 2, "table_name": "r2", "clustered_by_column": "ID, day, id"},
        {"row_no": 3, "table_name": "r3", "partition_by_column": "id", "clustered_by_column": "day"},
    ])
    sql = spark.createDataFrame([("m/a.sql", "a", "select id, day from x"), ("m/b.sql", "b", "select id from x")], MODEL_SQL)
    rules = LY.parse_layout_rules(sheet)
    matches = LY.match_layout_rules(sql, rules)
    assert {(r.path, r.row_no): r.score for r in matches.collect()} == {("m/a.sql", 1): 2, ("m/a.sql", 2): 3, ("m/a.sql", 3): 2}
    tied = rules.where("row_no <> 2")
    best = LY.best_layout_rule(sql, LY.match_layout_rules(sql, tied), tied).collect()
    assert {r.path: r.status for r in best} == {"m/a.sql": "ambiguous", "m/b.sql": "no-match"}


def test_partition_type_rule(spark):
    names = ["order_date", "updated_at", "payments_date", "value_date_time", "booked_on"]
    df = spark.createDataFrame([(n,) for n in names], "column_name string")
    got = [r.t for r in df.select(LY.infer_partition_type(df.column_name).alias("t")).collect()]
    assert got == ["DATE", "DATE", "TIMESTAMP", "TIMESTAMP", "TIMESTAMP"]


def test_matches_of_a_common_column_are_spread_over_tasks(spark):
    sql = spark.range(300).select(F.format_string("m/%03d.sql", "id").alias("path"), F.format_string("t%03d", "id").alias("model"),
                                  F.lit("select created_at from source").alias("sql"))
    rules = spark.range(40).select(F.col("id").alias("row_no"), F.array(F.lit("created_at")).alias("partition"),
                                   F.array().cast("array<string>").alias("cluster"))
    matches = LY.match_layout_rules(sql, rules, task_pairs=500)
    per_task = [r["count"] for r in matches.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == matches.distinct().count() == 300 * 40
    assert max(per_task) < 300 * 40 / 4
    assert {r.status for r in LY.best_layout_rule(sql, matches, rules).collect()} == {"ambiguous"}


def test_rules_with_equal_columns_add_no_matches_to_the_best_rule(spark):
    sql = spark.range(50).select(F.format_string("m/%03d.sql", "id").alias("path"), F.format_string("t%03d", "id").alias("model"),
                                 F.when(F.col("id") % 2 == 0, "select created_at, id from source").otherwise("select id from source").alias("sql"))
    rules = spark.createDataFrame(
        [(i, ["ID"], []) for i in range(40)] + [(40, ["created_at"], ["id"]), (41, ["id"], ["created_at", "ID"]), (42, ["Created_At"], ["id"])],
        "row_no long, partition array<string>, cluster array<string>")
    few, every = LY.top_layout_matches(sql, rules), LY.match_layout_rules(sql, rules)
    assert every.count() == 50 * 40 + 25 * 3 and few.count() == 50 + 25
    best = {tuple(r)[:3] for r in LY.best_layout_rule(sql, few, rules).collect()}
    assert best == {tuple(r)[:3] for r in LY.best_layout_rule(sql, every, rules).collect()}
    assert {r[1:] for r in best} == {("ok", 41), ("ambiguous", None)}
