"""Reference SQL (DuckDB dialect) for the catalog and layout jobs, used by the tests.

Layout matching is stated by brute force: every rule is tested against every
SQL text with a regular expression, the plain definition that the token join
of the DataFrame job must agree with.
"""

from __future__ import annotations

# Surrounding white space, Unicode spaces included.
_WS = r"[\s\x0B\x{85}\p{Z}]"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def blank(expr: str) -> str:
    return f"({expr} IS NULL OR {strip(expr)} = '')"


def no_location(expr: str) -> str:
    return f"({blank(expr)} OR lower({strip(expr)}) = 'nan')"


_TAG = r"(?i)\bWITH\s+TAG\s*\(((?:'[^']*'|[^')])*)\)".replace("'", "''")
_COMMENT = r"(?i)\bCOMMENT\s+'((?:[^']|'')*)'".replace("'", "''")
_PAIR = r"([A-Za-z0-9_.]+)\s*=\s*'([^']*)'".replace("'", "''")

# DDL column lines with tag pairs and sensitivity, as CTE ``ddl_cols``.
DDL_COLUMNS_CTE = f"""
ddl_parts AS (SELECT row_no, string_split_regex(ddl, '\\r?\\n') AS ls FROM table_sheet WHERE ddl IS NOT NULL),
ddl_lines AS (SELECT row_no, unnest(ls) AS line, generate_subscripts(ls, 1) AS pos FROM ddl_parts),
ddl_kept AS (
  SELECT row_no, line, row_number() OVER (PARTITION BY row_no ORDER BY pos) AS ordinal FROM ddl_lines
  WHERE NOT regexp_matches(line, '(?is)^\\s*create\\b.*\\(\\s*$') AND NOT regexp_matches(line, '^\\s*\\)\\s*;?\\s*$')
    AND NOT regexp_matches(line, '^{_WS}*$')
),
ddl_cols AS (
  SELECT row_no, CAST(ordinal AS INTEGER) AS ordinal,
         CASE WHEN regexp_matches(line, '^\\s*"') THEN regexp_extract(line, '^\\s*"([^"]*)"', 1)
              ELSE regexp_extract(line, '^\\s*([^\\s",()]+)', 1) END AS column_name,
         CASE WHEN regexp_matches(line, '{_TAG}') THEN regexp_extract(line, '{_TAG}', 1) END AS tag_clause,
         regexp_extract(line, '{_COMMENT}', 1) AS comment,
         regexp_extract_all(coalesce(tag_clause, ''), '{_PAIR}', 1) AS tag_names,
         regexp_extract_all(coalesce(tag_clause, ''), '{_PAIR}', 2) AS tag_values,
         list_transform(tag_values, lambda v: lower(v)) AS vals,
         list_transform(generate_series(1, len(tag_names)), lambda i: tag_names[i] || ': ' || tag_values[i])
           AS pairs,
         CASE WHEN list_contains(vals, 'amber') THEN 'amber' WHEN list_contains(vals, 'red') THEN 'red' END
           AS sensitivity,
         CASE WHEN list_contains(vals, 'amber') THEN 'policy/amber' WHEN list_contains(vals, 'red') THEN 'policy/red'
              END AS policy_tag
  FROM ddl_kept
)"""

RESOLVED_CTE = f"""
doc_models AS (SELECT DISTINCT doc_id, model FROM column_docs WHERE NOT {blank('model')}),
sheet_latest AS (
  SELECT *, lower({strip('table_name')}) AS table_key FROM table_sheet
  QUALIFY row_number() OVER (PARTITION BY lower({strip('table_name')}) ORDER BY row_no DESC) = 1
),
resolved AS (
  SELECT m.doc_id, m.model,
         CASE WHEN s.row_no IS NULL THEN 'not_in_inventory'
              WHEN {no_location('s.database_name')} OR {no_location('s.schema_name')} THEN 'missing_location'
              WHEN {blank('s.ddl')} THEN 'no_ddl' ELSE 'ok' END AS status,
         s.row_no, s.database_name, s.schema_name
  FROM doc_models m LEFT JOIN sheet_latest s ON s.table_key = lower({strip('m.model')})
),
ok_models AS (SELECT doc_id, model, row_no FROM resolved WHERE status = 'ok'),
harvested AS (
  SELECT * FROM ddl_cols
  QUALIFY row_number() OVER (PARTITION BY row_no, lower(column_name) ORDER BY ordinal) = 1
)"""


def _split_list(col: str) -> str:
    return (f"list_filter(list_transform(string_split(coalesce({col}, ''), ','), lambda p: {strip('p')}), "
            f"lambda p: p <> '' AND lower(p) <> 'nan')")


RULES_CTE = f"""
rules AS (
  SELECT row_no, {strip('database_name')} AS database_name, {strip('schema_name')} AS schema_name,
         {strip('table_name')} AS table_name, {_split_list('clustered_by_column')} AS cluster,
         {_split_list('partition_by_column')} AS partition
  FROM table_sheet
)"""

_ESCAPED = r"regexp_replace(lower(c), '([.^$*+?()\[\]{}|\\-])', '\\\1', 'g')"

MATCHES_CTE = f"""
{RULES_CTE},
required AS (SELECT row_no, partition || cluster AS required FROM rules WHERE len(partition || cluster) > 0),
matches AS (
  SELECT s.path, s.model, r.row_no, CAST(len(r.required) AS INTEGER) AS score
  FROM model_sql s CROSS JOIN required r
  WHERE list_aggregate(list_transform(r.required, lambda c: regexp_matches(lower(s.sql),
          '(^|[^a-z0-9_])' || {_ESCAPED} || '($|[^a-z0-9_])')), 'bool_and')
)"""

BEST_CTE = f"""
{MATCHES_CTE},
best AS (
  SELECT s.path,
         CASE WHEN NOT EXISTS (SELECT 1 FROM matches m WHERE m.path = s.path) THEN 'no-match'
              WHEN (SELECT count(*) FROM matches m WHERE m.path = s.path
                    AND m.score = (SELECT max(score) FROM matches x WHERE x.path = s.path)) > 1 THEN 'ambiguous'
              ELSE 'ok' END AS status
  FROM model_sql s
),
best_rule AS (
  SELECT b.path, b.status,
         CASE WHEN b.status = 'ok' THEN (SELECT m.row_no FROM matches m WHERE m.path = b.path
                                          ORDER BY m.score DESC LIMIT 1) END AS row_no
  FROM best b
),
best_full AS (
  SELECT b.path, b.status, b.row_no, r.partition[1] AS partition_column,
         coalesce(r.cluster, []::VARCHAR[]) AS cluster_columns
  FROM best_rule b LEFT JOIN rules r ON r.row_no = b.row_no
)"""

MODEL_FILES_CTE = f"""
doc_names AS (SELECT DISTINCT lower({strip('model')}) AS model FROM column_docs WHERE NOT {blank('model')}),
files AS (
  SELECT lower({strip('model')}) AS model, path, sql FROM model_sql
  QUALIFY row_number() OVER (PARTITION BY lower({strip('model')}) ORDER BY path) = 1
),
model_files AS (SELECT d.model, f.path, f.sql FROM doc_names d LEFT JOIN files f ON f.model = d.model)"""


def _ptype(expr: str) -> str:
    e = f"lower({expr})"
    return (f"CASE WHEN contains({e}, 'date') AND NOT contains({e}, 'time') AND NOT contains({e}, 'ts') "
            f"AND NOT contains({e}, 'stamp') THEN 'DATE' ELSE 'TIMESTAMP' END")


_BLOCK = r"regexp_extract(f.sql, '(?s)\{\{\s*config\s*\((.*?)\)\s*\}\}', 1)"
_HAS_BLOCK = r"regexp_matches(f.sql, '(?s)\{\{\s*config\s*\((.*?)\)\s*\}\}')"

LAYOUT_PLAN_SQL = f"""WITH {MODEL_FILES_CTE},
{BEST_CTE},
joined AS (
  SELECT f.model, f.path, b.status AS match_status, b.row_no, b.partition_column, b.cluster_columns,
         {_HAS_BLOCK} AS has_block, {_BLOCK} AS block
  FROM model_files f LEFT JOIN best_full b ON b.path = f.path
),
decided AS (
  SELECT *,
         CASE WHEN NOT regexp_matches(block, '(^|[^A-Za-z0-9_])partition_by\\s*=') THEN partition_column END
           AS add_p,
         CASE WHEN regexp_matches(block, '(^|[^A-Za-z0-9_])(cluster_by|clustered_by)\\s*=') THEN []::VARCHAR[]
              ELSE cluster_columns END AS add_c
  FROM joined
),
status AS (
  SELECT *,
         CASE WHEN path IS NULL THEN 'no-sql'
              WHEN match_status IN ('no-match', 'ambiguous') THEN match_status
              WHEN NOT has_block THEN 'no-config'
              WHEN regexp_matches(block, '(^|[^A-Za-z0-9_])materialized\\s*=\\s*[''"](?i:view)[''"]') THEN 'is-view'
              WHEN add_p IS NULL AND len(add_c) = 0 THEN 'no-op'
              ELSE 'updated' END AS plan_status
  FROM decided
)
SELECT model, path, plan_status AS status,
       CASE WHEN plan_status IN ('no-config', 'is-view', 'no-op', 'updated') THEN row_no END AS row_no,
       CASE WHEN plan_status IN ('no-op', 'updated') THEN add_p END AS add_partition,
       CASE WHEN plan_status IN ('no-op', 'updated') AND add_p IS NOT NULL THEN {_ptype('add_p')} END
         AS partition_type,
       CASE WHEN plan_status IN ('no-op', 'updated') THEN add_c ELSE []::VARCHAR[] END AS add_cluster
FROM status"""

_DOC_COLS = "doc_id, model, ordinal, name, description, tags, policy_tag, other_meta, tests"

MERGE_CTE = f"""
model_docs AS (SELECT d.* FROM column_docs d WHERE (d.doc_id, d.model) IN (SELECT doc_id, model FROM ok_models)),
existing AS (
  SELECT *, lower(name) AS lname,
         row_number() OVER (PARTITION BY doc_id, model, lower(name) ORDER BY ordinal DESC NULLS LAST, name,
                            description NULLS LAST) = 1 AS is_match
  FROM model_docs WHERE name IS NOT NULL
),
h AS (SELECT o.doc_id, o.model, lower(c.column_name) AS lname, c.column_name, c.ordinal, c.comment, c.policy_tag,
             c.vals FROM ok_models o JOIN harvested c ON c.row_no = o.row_no),
matched AS (
  SELECT e.*, h.comment AS h_comment, h.policy_tag AS h_policy,
         e.is_match AND (e.description IS NULL OR e.description = '') AND coalesce(h.comment <> '', false)
           AS fill_desc,
         e.is_match AND (e.policy_tag IS NULL OR e.policy_tag = '')
           AND (e.other_meta IS NULL OR trim(e.other_meta) IN ('', '{{}}')) AND h.policy_tag IS NOT NULL
           AS fill_policy
  FROM existing e LEFT JOIN h ON h.doc_id = e.doc_id AND h.model = e.model AND h.lname = e.lname
),
updated AS (
  SELECT doc_id, model, ordinal, name, CASE WHEN fill_desc THEN h_comment ELSE description END AS description, tags,
         CASE WHEN fill_policy THEN h_policy ELSE policy_tag END AS policy_tag, other_meta, tests,
         CASE WHEN fill_desc OR fill_policy THEN 'updated' ELSE 'unchanged' END AS change
  FROM matched
),
tops AS (SELECT doc_id, model, max(ordinal) AS top FROM model_docs GROUP BY doc_id, model),
added AS (
  SELECT h.doc_id, h.model,
         CAST(coalesce(t.top, 0) + row_number() OVER (PARTITION BY h.doc_id, h.model ORDER BY h.ordinal) AS INTEGER)
           AS ordinal,
         h.column_name AS name, h.comment AS description, NULL::VARCHAR[] AS tags, h.policy_tag,
         NULL::VARCHAR AS other_meta, NULL::VARCHAR[] AS tests, 'added' AS change
  FROM h LEFT JOIN tops t ON t.doc_id = h.doc_id AND t.model = h.model
  WHERE NOT EXISTS (SELECT 1 FROM existing e WHERE e.doc_id = h.doc_id AND e.model = h.model AND e.lname = h.lname)
),
merged AS (SELECT * FROM updated UNION ALL SELECT * FROM added)"""

CATALOG_REFERENCE_SQL: dict[str, str] = {
    "ddl_columns": f"WITH {DDL_COLUMNS_CTE}\nSELECT row_no, ordinal, column_name, tag_clause, comment FROM ddl_cols",
    "tag_pairs": f"WITH {DDL_COLUMNS_CTE}\nSELECT row_no, ordinal, pairs, vals AS \"values\" FROM ddl_cols",
    "sensitivity_classify": (f"WITH {DDL_COLUMNS_CTE}\nSELECT row_no, ordinal, sensitivity, policy_tag "
                             "FROM ddl_cols"),
    "catalog_tag_counts": (f"WITH {DDL_COLUMNS_CTE}\n"
                           "SELECT t.row_no, count(c.row_no) AS n_columns,"
                           " count(*) FILTER (WHERE list_contains(vals, 'amber') AND NOT list_contains(vals, 'red'))"
                           " AS amber_only,"
                           " count(*) FILTER (WHERE list_contains(vals, 'red') AND NOT list_contains(vals, 'amber'))"
                           " AS red_only,"
                           " count(*) FILTER (WHERE list_contains(vals, 'amber') AND list_contains(vals, 'red'))"
                           " AS both,"
                           " count(*) FILTER (WHERE c.row_no IS NOT NULL AND NOT list_contains(vals, 'amber')"
                           " AND NOT list_contains(vals, 'red')) AS untagged "
                           "FROM table_sheet t LEFT JOIN ddl_cols c ON c.row_no = t.row_no "
                           "WHERE t.ddl IS NOT NULL GROUP BY t.row_no"),
    "column_tags_join": (f"WITH {DDL_COLUMNS_CTE},\n"
                         "cols AS (SELECT c.*, t.database_name, t.schema_name, t.table_name FROM ddl_cols c "
                         "JOIN table_sheet t ON t.row_no = c.row_no),\n"
                         "refs AS (SELECT database_name AS r_db, schema_name AS r_schema, table_name AS r_table, "
                         "column_name AS r_column, unnest(tag_names) AS n, unnest(tag_values) AS v FROM cols)\n"
                         "SELECT c.row_no, c.ordinal, c.column_name, "
                         "coalesce(list_sort(list(r.n || ': ' || r.v) FILTER (WHERE r.n <> '' AND r.v <> '')), "
                         "[]::VARCHAR[]) AS tags "
                         "FROM cols c LEFT JOIN refs r ON r.r_db = c.database_name AND r.r_schema = c.schema_name "
                         "AND r.r_table = c.table_name AND r.r_column = c.column_name "
                         "GROUP BY c.row_no, c.ordinal, c.column_name"),
    "inventory_resolve": (f"WITH {DDL_COLUMNS_CTE},\n{RESOLVED_CTE}\n"
                          "SELECT doc_id, model, status, row_no, database_name, schema_name FROM resolved"),
    "layout_rules_parse": f"WITH {RULES_CTE}\nSELECT * FROM rules",
    "partition_type_infer": (f"WITH {RULES_CTE}\nSELECT DISTINCT p AS column_name, {_ptype('p')} AS partition_type "
                             "FROM (SELECT unnest(partition) AS p FROM rules)"),
    "model_sql_lookup": f"WITH {MODEL_FILES_CTE}\nSELECT model, path, sql FROM model_files",
    "model_assignment": (f"WITH tables AS (SELECT DISTINCT lower({strip('table_name')}) AS table_name "
                         "FROM table_sheet),\n"
                         f"listed AS (SELECT lower({strip('model')}) AS table_name, min(doc_id) AS doc_id "
                         "FROM column_docs GROUP BY 1)\n"
                         "SELECT t.table_name, coalesce(l.doc_id, 'models/new/schema.yml') AS doc_id, "
                         "l.doc_id IS NULL AS is_new FROM tables t LEFT JOIN listed l ON l.table_name = t.table_name"),
    "column_docs_dedupe": (f"SELECT {_DOC_COLS} FROM column_docs WHERE name IS NOT NULL "
                           "QUALIFY row_number() OVER (PARTITION BY doc_id, model, lower(name) "
                           "ORDER BY ordinal NULLS LAST, name, description NULLS LAST, policy_tag NULLS LAST, "
                           "other_meta NULLS LAST) = 1\n"
                           f"UNION ALL SELECT {_DOC_COLS} FROM column_docs WHERE name IS NULL"),
    "schema_documents": ("WITH per_model AS (SELECT doc_id, model, list(struct_pack(name := name, "
                         "description := description, tags := tags, policy_tag := policy_tag) "
                         "ORDER BY ordinal NULLS FIRST, name NULLS FIRST, description NULLS FIRST, "
                         "tags NULLS FIRST, policy_tag NULLS FIRST) FILTER (WHERE name IS NOT NULL) AS columns "
                         "FROM column_docs GROUP BY doc_id, model)\n"
                         "SELECT doc_id, 2 AS version, list(struct_pack(name := model, columns := "
                         "coalesce(columns, [])) ORDER BY model) AS models FROM per_model GROUP BY doc_id"),
    "doc_drift_report": (f"WITH {DDL_COLUMNS_CTE},\n{RESOLVED_CTE},\n"
                         "docs_ok AS (SELECT d.doc_id, d.model, d.name FROM column_docs d JOIN ok_models o "
                         "ON o.doc_id = d.doc_id AND o.model = d.model WHERE d.name IS NOT NULL),\n"
                         "ddl_ok AS (SELECT o.doc_id, o.model, c.column_name AS name FROM ok_models o "
                         "JOIN ddl_cols c ON c.row_no = o.row_no)\n"
                         "SELECT DISTINCT doc_id, model, 'stale' AS kind, name FROM docs_ok d WHERE NOT EXISTS "
                         "(SELECT 1 FROM ddl_ok x WHERE x.doc_id = d.doc_id AND x.model = d.model "
                         "AND lower(x.name) = lower(d.name))\n"
                         "UNION SELECT DISTINCT doc_id, model, 'undocumented' AS kind, name FROM ddl_ok x "
                         "WHERE NOT EXISTS (SELECT 1 FROM docs_ok d WHERE x.doc_id = d.doc_id AND x.model = d.model "
                         "AND lower(x.name) = lower(d.name))"),
    "layout_rule_match": f"WITH {MATCHES_CTE}\nSELECT path, model, row_no, score FROM matches",
    "best_layout_rule": f"WITH {BEST_CTE}\nSELECT * FROM best_full",
    "layout_plan": LAYOUT_PLAN_SQL,
    "column_docs_merge": (f"WITH {DDL_COLUMNS_CTE},\n{RESOLVED_CTE},\n{MERGE_CTE}\n"
                          f"SELECT {_DOC_COLS}, change FROM merged"),
    "column_docs_append": (f"WITH {DDL_COLUMNS_CTE},\n{RESOLVED_CTE},\n"
                           "model_docs AS (SELECT d.* FROM column_docs d WHERE (d.doc_id, d.model) IN "
                           "(SELECT doc_id, model FROM ok_models)),\n"
                           "h AS (SELECT o.doc_id, o.model, c.* EXCLUDE (row_no) FROM ok_models o "
                           "JOIN harvested c ON c.row_no = o.row_no),\n"
                           "tops AS (SELECT doc_id, model, max(ordinal) AS top FROM model_docs GROUP BY ALL),\n"
                           "added AS (SELECT h.doc_id, h.model, CAST(coalesce(t.top, 0) + row_number() OVER "
                           "(PARTITION BY h.doc_id, h.model ORDER BY h.ordinal) AS INTEGER) AS ordinal, "
                           "h.column_name AS name, h.comment AS description, h.vals AS tags, NULL::VARCHAR AS "
                           "policy_tag, NULL::VARCHAR AS other_meta, NULL::VARCHAR[] AS tests, 'added' AS change "
                           "FROM h LEFT JOIN tops t ON t.doc_id = h.doc_id AND t.model = h.model "
                           "WHERE NOT EXISTS (SELECT 1 FROM model_docs e WHERE e.doc_id = h.doc_id "
                           "AND e.model = h.model AND e.name = h.column_name))\n"
                           f"SELECT {_DOC_COLS}, 'unchanged' AS change FROM model_docs WHERE name IS NOT NULL\n"
                           f"UNION ALL SELECT {_DOC_COLS}, change FROM added"),
    "catalog_doc_sync": (f"WITH {DDL_COLUMNS_CTE},\n{RESOLVED_CTE},\n{MERGE_CTE}\n"
                         f"SELECT {_DOC_COLS}, change FROM merged\n"
                         f"UNION ALL SELECT {_DOC_COLS}, NULL AS change FROM column_docs d "
                         "WHERE (d.doc_id, d.model) NOT IN (SELECT doc_id, model FROM ok_models) "
                         "OR d.name IS NULL"),
}
