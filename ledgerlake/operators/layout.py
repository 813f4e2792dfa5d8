"""Layout advice: parse partition/cluster rules, match them to model SQL, plan config changes.

Matching every rule against every SQL text is a nested loop. Instead, each text
is reduced to the listed columns that occur in it, and each set of columns that
rules require meets only the texts with its *rarest* column (the anchor). There
it is compared within the row. Rules of common columns match a large share of
all texts, so the matches can grow with rules times texts. They are therefore
dealt to tasks by their estimated number.

A required column occurs in a text when it appears, ignoring case, with no
letter, digit or underscore directly before or after it. For a name made of
such characters that is exactly "equals one maximal identifier token"; names
with other characters (rare) are checked with a regular expression on the
candidate texts only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import strip_ws
from ledgerlake.sources.sinks import written

# Identifiers of any script.
_WORD = r"\p{L}\p{N}_"
_WORD_TOKEN = rf"[{_WORD}]+"

# Pairs of a text and a rule that one task compares, about.
TASK_PAIRS = 4_000_000


def _split_list(cell: Column) -> Column:
    """Comma list -> trimmed, non-empty parts, order and repeats kept; no part named 'nan'."""
    parts = F.transform(F.split(F.coalesce(cell, F.lit("")), ","), lambda p: strip_ws(p))
    return F.filter(parts, lambda p: (p != "") & (F.lower(p) != "nan"))


def parse_layout_rules(sheet: DataFrame) -> DataFrame:
    """One row per sheet row: trimmed names and clean cluster / partition lists."""
    return sheet.select(
        "row_no",
        strip_ws(F.col("database_name")).alias("database_name"),
        strip_ws(F.col("schema_name")).alias("schema_name"),
        strip_ws(F.col("table_name")).alias("table_name"),
        _split_list(F.col("clustered_by_column")).alias("cluster"),
        _split_list(F.col("partition_by_column")).alias("partition"),
    )


def lookup_model_sql(models: DataFrame, sql_texts: DataFrame) -> DataFrame:
    """Each model (normalised name) with the SQL file of the same name; smallest path wins."""
    keyed = sql_texts.select(F.lower(strip_ws(F.col("model"))).alias("model"), F.struct("path", "sql").alias("f"))
    chosen = keyed.groupBy("model").agg(F.min("f").alias("f"))
    return models.join(chosen, "model", "left").select("model", F.col("f.path").alias("path"),
                                                       F.col("f.sql").alias("sql"))


def documented_model_names(docs: DataFrame) -> DataFrame:
    """Distinct model names of the docs, trimmed and lower-cased, blanks skipped."""
    names = docs.select(F.lower(strip_ws(F.col("model"))).alias("model"))
    return names.where(F.col("model").isNotNull() & (F.col("model") != "")).distinct()


def text_tokens(sql_texts: DataFrame) -> DataFrame:
    """Distinct lower-cased identifier tokens per SQL path."""
    tokens = F.array_distinct(F.regexp_extract_all(F.lower(F.col("sql")), F.lit(_WORD_TOKEN), 0))
    return sql_texts.select("path", F.explode(tokens).alias("token"))


def held_columns(sql_texts: DataFrame, columns: DataFrame) -> DataFrame:
    """(path, held): the names of ``columns`` (one column ``col``, lower-cased) that occur in each text with any."""
    tokens = text_tokens(sql_texts)
    is_word = F.col("col").rlike(rf"^[{_WORD}]+$")
    words = tokens.withColumnRenamed("token", "col").join(columns.where(is_word), "col", "left_semi").select("path", "col")
    # Other names are looked for only in texts with their longest word part.
    parts = F.regexp_extract_all(F.col("col"), F.lit(_WORD_TOKEN), 0)
    longest = F.try_element_at(F.array_sort(F.transform(parts, lambda p: F.struct((-F.length(p)).alias("k"), p.alias("p")))),
                               F.lit(1))["p"]
    texts = sql_texts.select("path", F.lower(F.col("sql")).alias("_text"))
    pattern = F.concat(F.lit(rf"(?<![{_WORD}])\Q"), F.col("col"), F.lit(rf"\E(?![{_WORD}])"))
    others = (columns.where(~is_word).withColumn("token", longest).join(tokens, "token").join(texts, "path")
              .withColumn("_pattern", pattern).where(F.expr("_text rlike _pattern")).select("path", "col"))
    return words.unionByName(others).groupBy("path").agg(F.collect_set("col").alias("held"))


def _rule_sets(rules: DataFrame) -> DataFrame:
    """(columns, row_no, score): the distinct lower-cased columns each rule requires; the score counts repeats."""
    required = rules.select("row_no", F.concat("partition", "cluster").alias("required")).where(F.size("required") > 0)
    columns = F.array_sort(F.array_distinct(F.transform("required", lambda c: F.lower(c))))
    return required.select(columns.alias("columns"), "row_no", F.size("required").cast("int").alias("score"))


def match_layout_rules(sql_texts: DataFrame, rules: DataFrame, task_pairs: int = TASK_PAIRS) -> DataFrame:
    """(path, model, row_no, score) for every rule all of whose columns occur in the text.

    Rules that list the same columns, in any order or case, are matched as one set.
    """
    sets = _rule_sets(rules).groupBy("columns").agg(F.collect_list(F.struct("row_no", "score")).alias("rules"))
    return _matched_sets(sql_texts, sets, task_pairs)


def top_layout_matches(sql_texts: DataFrame, rules: DataFrame, task_pairs: int = TASK_PAIRS) -> DataFrame:
    """(path, model, row_no, score, n): what :func:`best_layout_rule` needs of the matches, without listing them all.

    A text that matches a rule matches every rule with the same columns. Of
    these only the highest score can win, so they count as one match of ``n``
    rules, of which ``row_no`` is the last. Rules that repeat columns of others
    add no matches.
    """
    scores = _rule_sets(rules).groupBy("columns", "score").agg(F.count(F.lit(1)).alias("n"), F.max("row_no").alias("row_no"))
    sets = scores.groupBy("columns").agg(F.max(F.struct("score", "n", "row_no")).alias("top"))
    return _matched_sets(sql_texts, sets.select("columns", F.array(F.struct("top.row_no", "top.score", "top.n")).alias("rules")), task_pairs)


def _matched_sets(sql_texts: DataFrame, sets: DataFrame, task_pairs: int) -> DataFrame:
    """path, model and the fields of ``rules`` for each set of ``columns`` that occurs in a text."""
    listed = sets.select("columns", F.explode("columns").alias("col"))
    held = written(held_columns(sql_texts, listed.select("col").distinct())
                   .join(sql_texts.select("path", "model").distinct(), "path"), "held_columns")
    texts = held.select("path", "model", "held", F.explode("held").alias("anchor"))

    # A set with a column that no text has is left out here.
    frequency = texts.groupBy(F.col("anchor").alias("col")).agg(F.count(F.lit(1)).alias("n"))
    rarest = (listed.join(frequency, "col").groupBy("columns").agg(F.min(F.struct("n", "col")).alias("rarest"), F.count(F.lit(1)).alias("known"))
              .where(F.col("known") == F.size("columns")).select("columns", F.col("rarest.col").alias("anchor"), F.col("rarest.n").alias("n")))
    anchored = written(sets.join(rarest, "columns"), "anchored_rules")

    # Texts with a common anchor are dealt to several parts, each of which gets all rules of the anchor.
    pairs = anchored.groupBy("anchor").agg((F.max("n") * F.sum(F.size("rules") + 1)).alias("pairs"))
    tasks = (pairs.agg(F.sum("pairs")).first()[0] or 0) // task_pairs + 1
    parts = pairs.select("anchor", F.ceil(F.col("pairs") * 4 / task_pairs).alias("parts"))
    dealt = texts.join(parts, "anchor").withColumn("part", F.pmod(F.xxhash64("path"), F.col("parts"))).drop("parts")
    copied = anchored.join(parts, "anchor").select("anchor", "columns", "rules", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    met = dealt.repartition(tasks, "anchor", "part").join(copied.repartition(tasks, "anchor", "part"), ["anchor", "part"])
    return (met.where(F.size(F.array_except("columns", "held")) == 0)
            .select("path", "model", F.inline("rules")))


def best_layout_rule(sql_texts: DataFrame, matches: DataFrame, rules: DataFrame) -> DataFrame:
    """Per SQL path: the single highest-scoring rule, 'ambiguous' on a tie, 'no-match' without any.

    ``matches`` come from :func:`match_layout_rules` or, in fewer rows, from :func:`top_layout_matches`.
    """
    # Matches are read once, and counted before they are shuffled.
    number = F.sum("n") if "n" in matches.columns else F.count(F.lit(1))
    scores = matches.groupBy("path", "score").agg(number.alias("n"), F.max("row_no").alias("row_no"))
    best = scores.groupBy("path").agg(F.max(F.struct("score", "n", "row_no")).alias("best"))
    per_path = sql_texts.select("path").join(best, "path", "left")
    status = F.when(F.col("best").isNull(), "no-match").when(F.col("best.n") > 1, "ambiguous").otherwise("ok")
    chosen = per_path.select("path", status.alias("status"),
                             F.when(status == "ok", F.col("best.row_no")).alias("row_no"))
    with_rule = chosen.join(rules.select(F.col("row_no"), "partition", "cluster"), "row_no", "left")
    return with_rule.select(
        "path", "status", "row_no",
        F.try_element_at(F.coalesce("partition", F.array().cast("array<string>")), F.lit(1)).alias("partition_column"),
        F.coalesce("cluster", F.array().cast("array<string>")).alias("cluster_columns"),
    )


def infer_partition_type(name: Column) -> Column:
    """'DATE' when the lower-cased name contains 'date' and none of 'time', 'ts', 'stamp'."""
    n = F.lower(name)
    is_date = n.contains("date") & ~n.contains("time") & ~n.contains("ts") & ~n.contains("stamp")
    return F.when(is_date, "DATE").otherwise("TIMESTAMP")


def partition_types(rules: DataFrame) -> DataFrame:
    names = rules.select(F.explode("partition").alias("column_name")).distinct()
    return names.select("column_name", infer_partition_type(F.col("column_name")).alias("partition_type"))


_CONFIG = r"(?s)\{\{\s*config\s*\((.*?)\)\s*\}\}"


def _setting(name: str) -> str:
    return rf"(?<![A-Za-z0-9_]){name}\s*="


def plan_layout(models: DataFrame, sql_texts: DataFrame, rules: DataFrame) -> DataFrame:
    """Per-model decision for adding partition/cluster settings.

    Status in order: no-sql, no-match, ambiguous, no-config, is-view, no-op,
    updated. Only settings the config block lacks are listed.
    """
    files = lookup_model_sql(models, sql_texts)
    best = best_layout_rule(sql_texts, top_layout_matches(sql_texts, rules), rules)
    joined = files.join(best, "path", "left")
    has_config = F.col("sql").rlike(_CONFIG)
    block = F.regexp_extract(F.col("sql"), _CONFIG, 1)
    is_view = block.rlike(r"(?<![A-Za-z0-9_])materialized\s*=\s*['\"](?i:view)['\"]")
    has_partition = block.rlike(_setting("partition_by"))
    has_cluster = block.rlike(_setting("cluster_by")) | block.rlike(_setting("clustered_by"))
    add_partition = F.when(~has_partition, F.col("partition_column"))
    add_cluster = F.when(~has_cluster, F.col("cluster_columns")).otherwise(F.array().cast("array<string>"))
    nothing = add_partition.isNull() & (F.size(add_cluster) == 0)
    status = (F.when(F.col("path").isNull(), "no-sql")
              .when(F.col("status") == "no-match", "no-match")
              .when(F.col("status") == "ambiguous", "ambiguous")
              .when(~has_config, "no-config")
              .when(is_view, "is-view")
              .when(nothing, "no-op")
              .otherwise("updated"))
    decided = joined.withColumn("plan_status", status)
    active = F.col("plan_status").isin("no-op", "updated")
    return decided.select(
        "model", "path", F.col("plan_status").alias("status"),
        F.when(F.col("plan_status").isin("no-config", "is-view", "no-op", "updated"), F.col("row_no"))
        .alias("row_no"),
        F.when(active, add_partition).alias("add_partition"),
        F.when(active & add_partition.isNotNull(), infer_partition_type(add_partition)).alias("partition_type"),
        F.when(active, add_cluster).otherwise(F.array().cast("array<string>")).alias("add_cluster"),
    )


def plan_counts(plan: DataFrame) -> DataFrame:
    """One row: models in the plan, and those it updates."""
    return plan.agg(F.count(F.lit(1)).alias("targeted"), F.count_if(F.col("status") == "updated").alias("updated"))
