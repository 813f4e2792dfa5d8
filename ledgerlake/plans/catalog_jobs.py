"""Catalog and layout jobs over the table sheet, column docs and model SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import catalog as CT
from ledgerlake.operators import layout as LY
from ledgerlake.plans.common import materialize
from ledgerlake.session import run_dir
from ledgerlake.sources import load


def _docs_sheet(spark: SparkSession, root: str):
    return load(spark, root, "column_docs"), load(spark, root, "table_sheet")


def inventory_resolve_job(spark: SparkSession, root: str) -> DataFrame:
    docs, sheet = _docs_sheet(spark, root)
    return CT.resolve_inventory(docs, sheet).drop("ddl")


def ddl_columns_job(spark: SparkSession, root: str) -> DataFrame:
    return CT.ddl_columns(load(spark, root, "table_sheet"))


def tag_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return CT.tag_pairs(CT.ddl_columns(load(spark, root, "table_sheet"))).select("row_no", "ordinal", "pairs",
                                                                                  "values")


def sensitivity_classify_job(spark: SparkSession, root: str) -> DataFrame:
    return CT.harvest(load(spark, root, "table_sheet")).select("row_no", "ordinal", "sensitivity", "policy_tag")


def column_docs_merge_job(spark: SparkSession, root: str) -> DataFrame:
    docs, sheet = _docs_sheet(spark, root)
    return CT.merge_column_docs(docs, sheet)


def column_docs_append_job(spark: SparkSession, root: str) -> DataFrame:
    docs, sheet = _docs_sheet(spark, root)
    return CT.append_column_docs(docs, sheet)


def column_docs_dedupe_job(spark: SparkSession, root: str) -> DataFrame:
    return CT.dedupe_docs(load(spark, root, "column_docs"))


def catalog_doc_sync_job(spark: SparkSession, root: str) -> DataFrame:
    """Resolve, harvest, classify and fill-merge; writes docs, outcomes and change counts."""
    docs, sheet = _docs_sheet(spark, root)
    merged, outcome, counts = CT.sync_docs(docs, sheet)
    work = run_dir(spark, "catalog_doc_sync")
    materialize(outcome, f"{work}/outcome")
    materialize(counts, f"{work}/counts")
    written = work + "/docs"
    # One file per document, and document ids stay strings when they look like numbers.
    merged.repartition("doc_id").write.mode("overwrite").partitionBy("doc_id").parquet(written)
    return spark.read.schema(merged.schema).parquet(written).select(*CT.DOC_COLUMNS, "change")


def model_assignment_job(spark: SparkSession, root: str) -> DataFrame:
    docs, sheet = _docs_sheet(spark, root)
    return CT.assign_models(sheet, docs)


def new_model_docs_job(spark: SparkSession, root: str) -> DataFrame:
    """Docs of tables that no document lists; writes the default document with them and the models it already has."""
    docs, sheet = _docs_sheet(spark, root)
    work = run_dir(spark, "new_model_docs")
    new = materialize(CT.new_model_docs(sheet, docs), f"{work}/new_models")
    materialize(docs.where(F.col("doc_id") == CT.DEFAULT_DOC).select(*CT.DOC_COLUMNS).unionByName(new), f"{work}/document")
    return new


def unprotected_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """Sensitive columns that are still without a policy tag after the doc sync."""
    docs, sheet = _docs_sheet(spark, root)
    synced = materialize(CT.sync_docs(docs, sheet)[0].select("model", "name", "policy_tag"),
                         f"{run_dir(spark, 'unprotected_columns')}/docs")
    return CT.unprotected_columns(sheet, synced)


def schema_documents_job(spark: SparkSession, root: str) -> DataFrame:
    return CT.schema_documents(load(spark, root, "column_docs"))


def column_tags_join_job(spark: SparkSession, root: str) -> DataFrame:
    return CT.column_tags(load(spark, root, "table_sheet"))


def catalog_tag_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return CT.tag_counts(load(spark, root, "table_sheet"))


def doc_drift_report_job(spark: SparkSession, root: str) -> DataFrame:
    docs, sheet = _docs_sheet(spark, root)
    return CT.doc_drift(docs, sheet)


def layout_rules_parse_job(spark: SparkSession, root: str) -> DataFrame:
    return LY.parse_layout_rules(load(spark, root, "table_sheet"))


def model_sql_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    docs = load(spark, root, "column_docs")
    return LY.lookup_model_sql(LY.documented_model_names(docs), load(spark, root, "model_sql"))


def layout_rule_match_job(spark: SparkSession, root: str) -> DataFrame:
    rules = LY.parse_layout_rules(load(spark, root, "table_sheet"))
    return LY.match_layout_rules(load(spark, root, "model_sql"), rules)


def best_layout_rule_job(spark: SparkSession, root: str) -> DataFrame:
    rules = LY.parse_layout_rules(load(spark, root, "table_sheet"))
    sql = load(spark, root, "model_sql")
    return LY.best_layout_rule(sql, LY.top_layout_matches(sql, rules), rules)


def partition_type_infer_job(spark: SparkSession, root: str) -> DataFrame:
    return LY.partition_types(LY.parse_layout_rules(load(spark, root, "table_sheet")))


def layout_plan_job(spark: SparkSession, root: str) -> DataFrame:
    """Per documented model, the partition and cluster settings its SQL lacks; counts written aside."""
    docs = load(spark, root, "column_docs")
    rules = LY.parse_layout_rules(load(spark, root, "table_sheet"))
    work = run_dir(spark, "layout_plan")
    plan = materialize(LY.plan_layout(LY.documented_model_names(docs), load(spark, root, "model_sql"), rules), f"{work}/plan")
    materialize(LY.plan_counts(plan), f"{work}/counts")
    return plan
