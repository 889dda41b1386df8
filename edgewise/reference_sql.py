"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each constant computes one query's result over the raw tables registered as
views under their names (``object_dependencies``, ``stages``,
``access_history``, ``catalog_entities``). They are written the plain way:
the declared branch as the full product of dependencies and stages, the
observed branch as the self-join of access history. The Spark jobs compute the
same results without either, and the tests hold them to these.
"""

from __future__ import annotations

HOST = "wh01.eu-central.example.net"
FOCUS = "REFERENTIAL_VIDEO"
PURGE_TERM = "https://bi.example.org"
SCOPE = "('PRD_RAW', 'PRD_INT', 'PRD_PDT')"
NOISE = ('%"%', "%_EVENTS_%", "%_AVSESSIONS_%", "%_VISITS_%", "%TEMP_%")


def _clean(col: str) -> str:
    return " AND ".join(f"{col} NOT LIKE '{p}'" for p in NOISE)


def _qualified(db: str, sch: str, nm: str, dom: str) -> str:
    return (
        f"('snowflake://{HOST}/databases/' || coalesce({db}, 'None') || '/schemas/' || coalesce({sch}, 'None')"
        f" || '/' || lower({dom}) || 's/' || CASE WHEN {dom} = 'STAGE' THEN '@' ELSE '' END || {nm})"
    )


def _type(dom: str) -> str:
    return f"replace(replace(lower('snowflake_' || {dom}), ' ', '_'), 'materialized_', '')"


def _display(db: str, sch: str, nm: str) -> str:
    return f"lower(coalesce({db}, 'None') || '.' || coalesce({sch}, 'None') || '.' || {nm})"


DECLARED_EDGES_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT coalesce(d.referenced_database, s.stage_catalog) AS referenced_database,
         coalesce(d.referenced_schema, s.stage_schema) AS referenced_schema,
         CASE WHEN s.stage_name = d.referencing_object_name THEN s.stage_name ELSE d.referenced_object_name END
           AS referenced_object_name,
         CASE WHEN d.referenced_object_domain = 'INTEGRATION' THEN 'STAGE' ELSE d.referenced_object_domain END
           AS referenced_object_domain,
         d.referencing_database, d.referencing_schema, d.referencing_object_name,
         CASE WHEN d.referencing_object_domain = 'STAGE' THEN 'TABLE' ELSE d.referencing_object_domain END
           AS referencing_object_domain,
         CASE WHEN s.stage_name = d.referencing_object_name THEN s.stage_url END AS stage_url,
         d.dependency_type
  FROM object_dependencies d CROSS JOIN stages s
  WHERE trim(d.referencing_database) IN {SCOPE} AND trim(s.stage_catalog) IN {SCOPE}
) x
WHERE referenced_object_name IS NOT NULL AND referenced_object_name NOT LIKE '%_SI_STO%'
"""

_OBSERVED_SELECT = """
  split_part({a}, '.', 1) AS referenced_database, split_part({a}, '.', 2) AS referenced_schema,
  split_part({a}, '.', 3) AS referenced_object_name, 'TABLE' AS referenced_object_domain,
  split_part({b}, '.', 1) AS referencing_database, split_part({b}, '.', 2) AS referencing_schema,
  split_part({b}, '.', 3) AS referencing_object_name, 'TABLE' AS referencing_object_domain,
  'NULL' AS stage_url, 'BY_NAME' AS dependency_type
"""

OBSERVED_EDGES_SQL = f"""
SELECT DISTINCT {_OBSERVED_SELECT.format(a="a.source_object_name", b="b.modified_object_name")}
FROM access_history a
JOIN access_history b
  ON a.source_object_name = b.source_object_name AND a.source_object_name <> b.modified_object_name
WHERE a.source_object_name LIKE 'PRD_%' AND {_clean("a.source_object_name")}
  AND b.modified_object_name IS NOT NULL AND {_clean("b.modified_object_name")}
"""

# The observed branch as one scan, for the queries built on top of the view.
_OBSERVED_SCAN = f"""
SELECT {_OBSERVED_SELECT.format(a="source_object_name", b="modified_object_name")}
FROM access_history
WHERE source_object_name LIKE 'PRD_%' AND modified_object_name IS NOT NULL
  AND source_object_name <> modified_object_name
  AND {_clean("source_object_name")} AND {_clean("modified_object_name")}
"""

LINEAGE_VIEW_SQL = f"({DECLARED_EDGES_SQL}) UNION ({_OBSERVED_SCAN})"

_VIEW = f"v AS ({LINEAGE_VIEW_SQL})"

EXTRACT_DEPENDENCIES_SQL = f"""
WITH {_VIEW}
SELECT *, '{HOST}' AS host FROM v
WHERE referencing_object_name LIKE '{FOCUS}' OR referenced_object_name LIKE '{FOCUS}'
"""

_NULLABLE = ("referenced_database", "referenced_schema", "stage_url")
_VIEW_COLUMNS = (
    "referenced_database",
    "referenced_schema",
    "referenced_object_name",
    "referenced_object_domain",
    "referencing_database",
    "referencing_schema",
    "referencing_object_name",
    "referencing_object_domain",
    "stage_url",
    "dependency_type",
)

VALIDATE_EDGES_SQL = f"WITH {_VIEW}, t AS (SELECT *, '{HOST}' AS host FROM v)\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows, "
    f"{'true' if c in _NULLABLE else 'false'} AS nullable, "
    f"{'false' if c in _NULLABLE else f'count(*) FILTER (WHERE {c} IS NULL) > 0'} AS violation FROM t"
    for c in _VIEW_COLUMNS + ("host",)
)

_ENDPOINTS = """
e AS (
  SELECT referenced_database AS db, referenced_schema AS sch, referenced_object_name AS nm,
         referenced_object_domain AS dom FROM v
  UNION
  SELECT referencing_database, referencing_schema, referencing_object_name, referencing_object_domain FROM v
)"""

ENDPOINT_NAMES_SQL = f"""
WITH {_VIEW}, {_ENDPOINTS}
SELECT db AS database, sch AS schema, nm AS name, dom AS domain,
       {_qualified("db", "sch", "nm", "dom")} AS qualified_name,
       {_type("dom")} AS type_name,
       {_display("db", "sch", "nm")} AS display_name
FROM e
"""

_NAMED = f"""
n AS (
  SELECT v.*,
    {_qualified("referenced_database", "referenced_schema", "referenced_object_name", "referenced_object_domain")}
      AS sq,
    {_type("referenced_object_domain")} AS st,
    {_qualified("referencing_database", "referencing_schema", "referencing_object_name", "referencing_object_domain")}
      AS tq,
    {_type("referencing_object_domain")} AS tt,
    'snowflake_query_from_' || sq || '_to_' || tq AS pq,
    'Snowflake custom ingestion from '
      || {_display("referenced_database", "referenced_schema", "referenced_object_name")} || ' to '
      || {_display("referencing_database", "referencing_schema", "referencing_object_name")} AS pn,
    CASE WHEN referenced_object_domain = 'STAGE' OR referencing_object_domain = 'STAGE'
         THEN 'SnowflakeStageLoadProcess' ELSE 'Process' END AS pt
  FROM v
)"""

PROCESS_NAMES_SQL = f"""
WITH {_VIEW}, {_NAMED}
SELECT DISTINCT sq AS source_qualified_name, tq AS target_qualified_name, pq AS process_qualified_name,
       pn AS process_name, pt AS process_type
FROM n
"""

_KEYS = "k AS (SELECT DISTINCT type_name, qualified_name FROM catalog_entities)"

RECONCILIATION_REPORT_SQL = f"""
WITH {_VIEW}, {_NAMED}, {_KEYS},
s AS (
  SELECT CASE
    WHEN NOT EXISTS (SELECT 1 FROM k WHERE k.type_name = n.st AND k.qualified_name = n.sq) THEN 'missing_source'
    WHEN NOT EXISTS (SELECT 1 FROM k WHERE k.type_name = n.tt AND k.qualified_name = n.tq) THEN 'missing_target'
    WHEN EXISTS (SELECT 1 FROM k WHERE k.type_name = n.pt AND k.qualified_name = n.pq) THEN 'exists'
    ELSE 'new' END AS status
  FROM n
)
SELECT status, count(*) AS edges FROM s GROUP BY status
"""

MISSING_ENDPOINTS_SQL = f"""
WITH {_VIEW}, {_NAMED}, {_KEYS},
ends AS (
  SELECT st AS type_name, sq AS qualified_name, 1 AS s, 0 AS t, n.* FROM n
  UNION ALL
  SELECT tt, tq, 0, 1, n.* FROM n
),
per_row AS (
  SELECT type_name, qualified_name, max(s) AS s, max(t) AS t
  FROM ends
  GROUP BY type_name, qualified_name, referenced_database, referenced_schema, referenced_object_name,
    referenced_object_domain, referencing_database, referencing_schema, referencing_object_name,
    referencing_object_domain, stage_url, dependency_type
)
SELECT type_name, qualified_name, count(*) AS edges, sum(s)::BIGINT AS as_source, sum(t)::BIGINT AS as_target
FROM per_row
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.type_name = per_row.type_name AND k.qualified_name = per_row.qualified_name)
GROUP BY type_name, qualified_name
"""

EXISTING_PROCESSES_SQL = f"""
WITH {_VIEW}, {_NAMED},
g AS (SELECT type_name, qualified_name, min(guid) AS guid FROM catalog_entities GROUP BY type_name, qualified_name)
SELECT n.pt AS type_name, n.pq AS qualified_name, g.guid, count(*) AS edges
FROM n JOIN g ON g.type_name = n.pt AND g.qualified_name = n.pq
GROUP BY n.pt, n.pq, g.guid
"""

_CANDIDATES = f"""
c AS (
  SELECT * FROM catalog_entities
  WHERE type_name IN ('Process', 'SnowflakeStageLoadProcess')
    AND starts_with(qualified_name, 'snowflake_query_from_snowflake://{HOST}/')
)"""

STALE_CATALOG_PROCESSES_SQL = f"""
WITH {_VIEW}, {_NAMED}, {_CANDIDATES}
SELECT DISTINCT guid, type_name, qualified_name, name, create_time
FROM c
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.pt = c.type_name AND n.pq = c.qualified_name)
"""

LINEAGE_DRIFT_SQL = f"""
WITH {_VIEW}, {_NAMED}, {_KEYS}, {_CANDIDATES},
w AS (
  SELECT DISTINCT pt AS type_name, pq AS qualified_name FROM n
  WHERE EXISTS (SELECT 1 FROM k WHERE k.type_name = n.st AND k.qualified_name = n.sq)
    AND EXISTS (SELECT 1 FROM k WHERE k.type_name = n.tt AND k.qualified_name = n.tq)
),
cat AS (SELECT DISTINCT type_name, qualified_name FROM c)
SELECT coalesce(w.type_name, cat.type_name) AS type_name, coalesce(w.qualified_name, cat.qualified_name) AS qualified_name,
  CASE WHEN w.type_name IS NOT NULL AND cat.type_name IS NOT NULL THEN 'in_both'
       WHEN w.type_name IS NOT NULL THEN 'only_warehouse' ELSE 'only_catalog' END AS status
FROM w FULL OUTER JOIN cat ON w.type_name = cat.type_name AND w.qualified_name = cat.qualified_name
"""

DUPLICATE_PROCESS_KEYS_SQL = f"""
WITH {_VIEW}, {_NAMED}
SELECT pt AS process_type, pq AS process_qualified_name, count(*) AS edges,
  (count(DISTINCT stage_url) + max(CASE WHEN stage_url IS NULL THEN 1 ELSE 0 END))::BIGINT AS urls,
  (count(DISTINCT dependency_type) + max(CASE WHEN dependency_type IS NULL THEN 1 ELSE 0 END))::BIGINT
    AS dependency_types
FROM n GROUP BY pt, pq HAVING count(*) > 1
"""

CATALOG_COVERAGE_SQL = f"""
WITH {_VIEW}, {_ENDPOINTS}, {_KEYS},
f AS (
  SELECT db, EXISTS (SELECT 1 FROM k WHERE k.type_name = {_type("dom")}
                     AND k.qualified_name = {_qualified("db", "sch", "nm", "dom")}) AS present
  FROM e
)
SELECT db AS database, count(*) AS endpoints, count(*) FILTER (WHERE present) AS present,
  count(*) FILTER (WHERE present) / count(*) AS coverage
FROM f GROUP BY db
"""

ORPHAN_CATALOG_ENTITIES_SQL = f"""
WITH {_VIEW}, {_ENDPOINTS},
used AS (SELECT {_type("dom")} AS type_name, {_qualified("db", "sch", "nm", "dom")} AS qualified_name FROM e)
SELECT DISTINCT guid, type_name, qualified_name FROM catalog_entities c
WHERE starts_with(qualified_name, 'snowflake://{HOST}/') AND starts_with(type_name, 'snowflake_')
  AND type_name NOT IN ('snowflake_database', 'snowflake_schema')
  AND NOT EXISTS (SELECT 1 FROM used u WHERE u.type_name = c.type_name AND u.qualified_name = c.qualified_name)
"""

DEDUP_CATALOG_SQL = "SELECT DISTINCT * FROM catalog_entities"

CATALOG_PROCESS_LINKS_SQL = """
WITH c AS (SELECT DISTINCT * FROM catalog_entities WHERE inputs IS NOT NULL OR outputs IS NOT NULL),
l AS (
  SELECT guid, type_name, 'input' AS role, inputs AS links FROM c
  UNION ALL
  SELECT guid, type_name, 'output', outputs FROM c
),
x AS (SELECT guid, type_name, role, links, generate_subscripts(links, 1) AS i FROM l)
SELECT guid AS process_guid, type_name AS process_type_name, role, CAST(i - 1 AS INTEGER) AS position,
  links[i].guid AS entity_guid, links[i].type_name AS entity_type_name, links[i].qualified_name AS entity_qualified_name
FROM x
"""

DANGLING_PROCESS_LINKS_SQL = f"""
WITH l AS ({CATALOG_PROCESS_LINKS_SQL})
SELECT *, 'unknown_guid' AS reason FROM l
WHERE entity_guid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalog_entities c WHERE c.guid = l.entity_guid)
UNION ALL
SELECT *, 'unknown_name' FROM l
WHERE entity_guid IS NULL AND entity_type_name IS NOT NULL AND entity_qualified_name IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM catalog_entities c
    WHERE c.type_name = l.entity_type_name AND c.qualified_name = l.entity_qualified_name)
UNION ALL
SELECT *, 'incomplete_reference' FROM l
WHERE entity_guid IS NULL AND (entity_type_name IS NULL OR entity_qualified_name IS NULL)
"""

PURGE_HITS_SQL = f"""
SELECT DISTINCT guid, type_name, qualified_name FROM catalog_entities
WHERE contains(qualified_name, '{PURGE_TERM}')
"""

PURGE_HOST_ENTITIES_SQL = f"""
SELECT * FROM catalog_entities
WHERE guid NOT IN (SELECT guid FROM catalog_entities WHERE contains(qualified_name, '{PURGE_TERM}'))
"""

PURGE_REPORT_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM catalog_entities WHERE contains(qualified_name, '{PURGE_TERM}'))
SELECT type_name, count(DISTINCT guid) AS entities,
  count(DISTINCT guid) FILTER (WHERE inputs IS NOT NULL OR outputs IS NOT NULL) AS processes
FROM h GROUP BY type_name
"""

CATALOG_INVENTORY_SQL = """
WITH h AS (
  SELECT DISTINCT CASE WHEN strpos(qualified_name, '://') > 0
    THEN split_part(substr(qualified_name, strpos(qualified_name, '://') + 3), '/', 1) END AS host,
    type_name, guid
  FROM catalog_entities
)
SELECT host, type_name, count(*) AS entities FROM h GROUP BY host, type_name
"""

CATALOG_CASE_COLLISIONS_SQL = """
SELECT type_name, lower(qualified_name) AS lowered_name, list_sort(list(DISTINCT qualified_name)) AS spellings,
  count(DISTINCT guid) AS entities
FROM catalog_entities GROUP BY type_name, lower(qualified_name)
HAVING count(DISTINCT qualified_name) >= 2
"""

_NAMES = """
names AS (
  SELECT source_object_name AS object_name FROM access_history WHERE source_object_name IS NOT NULL
  UNION
  SELECT modified_object_name FROM access_history WHERE modified_object_name IS NOT NULL
)"""

_PIECES = "(length(object_name) - length(replace(object_name, '.', '')) + 1)"

OBJECT_NAME_PARTS_SQL = f"""
WITH {_NAMES}
SELECT object_name, split_part(object_name, '.', 1) AS database, split_part(object_name, '.', 2) AS schema,
  split_part(object_name, '.', 3) AS name, CAST({_PIECES} AS INTEGER) AS part_count
FROM names
"""


def _noisy(col: str) -> str:
    return "(" + " OR ".join(f"{col} LIKE '{p}'" for p in NOISE) + ")"


HISTORY_FILTER_REPORT_SQL = f"""
WITH r AS (
  SELECT source_object_name AS s, modified_object_name AS m, CASE
    WHEN source_object_name IS NULL THEN 'null_source'
    WHEN source_object_name NOT LIKE 'PRD_%' THEN 'out_of_scope'
    WHEN modified_object_name IS NULL THEN 'null_target'
    WHEN source_object_name = modified_object_name THEN 'self_loop'
    WHEN {_noisy("source_object_name")} THEN 'noise_source'
    WHEN {_noisy("modified_object_name")} THEN 'noise_target'
    ELSE 'kept' END AS rule
  FROM access_history
)
SELECT rule, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT s, m FROM r r2 WHERE r2.rule = r.rule)) AS pairs
FROM r GROUP BY rule
"""

MALFORMED_HISTORY_NAMES_SQL = f"""
WITH h AS (SELECT row_number() OVER () AS rid, * FROM access_history),
per_row AS (
  SELECT DISTINCT rid, object_name FROM (
    SELECT rid, source_object_name AS object_name FROM h
    UNION ALL
    SELECT rid, modified_object_name FROM h
  ) WHERE object_name IS NOT NULL
)
SELECT object_name, CAST({_PIECES} AS INTEGER) AS part_count, count(*) AS rows
FROM per_row
WHERE {_PIECES} <> 3 OR list_contains(string_split(object_name, '.'), '')
   OR regexp_matches(object_name, '^\\s|\\s$')
GROUP BY object_name
"""

OBJECT_LAST_ACCESS_SQL = """
WITH r AS (
  SELECT source_object_name AS object_name, true AS is_read, query_start_time AS ts FROM access_history
  UNION ALL
  SELECT modified_object_name, false, query_start_time FROM access_history
)
SELECT object_name, count(*) FILTER (WHERE is_read) AS reads, count(*) FILTER (WHERE NOT is_read) AS writes,
  max(ts) FILTER (WHERE is_read) AS last_read, max(ts) FILTER (WHERE NOT is_read) AS last_write
FROM r WHERE object_name IS NOT NULL GROUP BY object_name
"""

WRITER_ACTIVITY_SQL = """
WITH w AS (SELECT * FROM access_history WHERE modified_object_name IS NOT NULL),
u AS (
  SELECT modified_object_name AS object_name, user_name, count(DISTINCT query_id) AS q
  FROM w GROUP BY modified_object_name, user_name
),
top AS (SELECT object_name, arg_min(user_name, (-q, user_name)) AS top_writer FROM u GROUP BY object_name)
SELECT w.modified_object_name AS object_name, count(*) AS writes, count(DISTINCT query_id) AS write_queries,
  count(DISTINCT user_name) AS writers, any_value(top.top_writer) AS top_writer,
  min(query_start_time) AS first_write, max(query_start_time) AS last_write
FROM w JOIN top ON top.object_name = w.modified_object_name
GROUP BY w.modified_object_name
"""

_EDGE_ROWS = f"""
r AS (
  SELECT split_part(source_object_name, '.', 1) AS referenced_database,
    split_part(source_object_name, '.', 2) AS referenced_schema,
    split_part(source_object_name, '.', 3) AS referenced_object_name,
    split_part(modified_object_name, '.', 1) AS referencing_database,
    split_part(modified_object_name, '.', 2) AS referencing_schema,
    split_part(modified_object_name, '.', 3) AS referencing_object_name,
    query_id, user_name, query_start_time
  FROM access_history
  WHERE source_object_name LIKE 'PRD_%' AND modified_object_name IS NOT NULL
    AND source_object_name <> modified_object_name
    AND {_clean("source_object_name")} AND {_clean("modified_object_name")}
)"""

_EDGE_KEY = (
    "referenced_database, referenced_schema, referenced_object_name, "
    "referencing_database, referencing_schema, referencing_object_name"
)

EDGE_ACCESS_COUNTS_SQL = f"""
WITH {_EDGE_ROWS}
SELECT {_EDGE_KEY}, count(*) AS rows, count(DISTINCT query_id) AS queries, count(DISTINCT user_name) AS users,
  min(query_start_time) AS first_seen, max(query_start_time) AS last_seen
FROM r GROUP BY {_EDGE_KEY}
"""

EDGES_BY_USER_SQL = f"""
WITH {_EDGE_ROWS}
SELECT user_name, {_EDGE_KEY}, count(*) AS rows, count(DISTINCT query_id) AS queries,
  max(query_start_time) AS last_seen
FROM r GROUP BY user_name, {_EDGE_KEY}
"""

DAILY_EDGE_ACTIVITY_SQL = f"""
WITH {_EDGE_ROWS}
SELECT {_EDGE_KEY}, DATE '1970-01-01' + CAST(floor(epoch(query_start_time) / 86400) AS INTEGER) AS day,
  count(*) AS rows, count(DISTINCT query_id) AS queries
FROM r GROUP BY ALL
"""

HOURLY_WRITE_VOLUME_SQL = """
SELECT to_timestamp(floor(epoch(query_start_time) / 3600) * 3600) AS hour,
  split_part(modified_object_name, '.', 1) AS database, count(*) AS rows, count(DISTINCT query_id) AS queries
FROM access_history WHERE modified_object_name IS NOT NULL GROUP BY ALL
"""

STAGE_INGESTION_MAP_SQL = f"""
SELECT DISTINCT stage_url, referenced_database AS stage_database, referenced_schema AS stage_schema,
  referenced_object_name AS stage_name, referencing_database AS target_database,
  referencing_schema AS target_schema, referencing_object_name AS target_name
FROM ({DECLARED_EDGES_SQL}) d WHERE stage_url IS NOT NULL
"""

DROPPED_STAGE_EDGES_SQL = f"""
WITH d AS ({DECLARED_EDGES_SQL})
SELECT d.*, (SELECT max(s.deleted) FROM stages s WHERE trim(s.stage_catalog) IN {SCOPE}
             AND s.stage_name = d.referencing_object_name AND s.stage_url = d.stage_url) AS dropped_at
FROM d
WHERE d.stage_url IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stages s WHERE trim(s.stage_catalog) IN {SCOPE}
                  AND s.stage_name = d.referencing_object_name AND s.stage_url = d.stage_url AND s.deleted IS NULL)
"""

UNRESOLVED_STAGE_REFERENCES_SQL = """
WITH c AS (
  SELECT referenced_database AS database, referenced_schema AS schema, referenced_object_name AS name
  FROM object_dependencies WHERE referenced_object_domain = 'STAGE'
  UNION ALL
  SELECT referencing_database, referencing_schema, referencing_object_name
  FROM object_dependencies WHERE referencing_object_domain = 'STAGE'
),
g AS (SELECT database, schema, name, count(*) AS dependencies FROM c GROUP BY ALL)
SELECT database, schema, name,
  CASE WHEN EXISTS (SELECT 1 FROM stages s WHERE s.stage_catalog = g.database AND s.stage_schema = g.schema
                    AND s.stage_name = g.name) THEN 'dropped' ELSE 'missing' END AS status,
  dependencies
FROM g
WHERE NOT EXISTS (SELECT 1 FROM stages s WHERE s.stage_catalog = g.database AND s.stage_schema = g.schema
                  AND s.stage_name = g.name AND s.deleted IS NULL)
"""

INTEGRATION_STAGE_COVERAGE_SQL = f"""
WITH d AS (
  SELECT * FROM object_dependencies
  WHERE trim(referencing_database) IN {SCOPE} AND referenced_object_domain = 'INTEGRATION'
),
s AS (
  SELECT DISTINCT stage_catalog, stage_schema, stage_name, stage_url FROM stages
  WHERE trim(stage_catalog) IN {SCOPE} AND stage_name NOT LIKE '%_SI_STO%'
),
m AS (
  SELECT d.referenced_object_name AS integration_name, d.referencing_database AS stage_database,
    d.referencing_schema AS stage_schema, d.referencing_object_name AS stage_name,
    s.stage_name IS NOT NULL AS loads_stage,
    coalesce(d.referenced_database, s.stage_catalog) AS sdb, coalesce(d.referenced_schema, s.stage_schema) AS ssch,
    s.stage_name AS sname, s.stage_url,
    CASE WHEN d.referencing_object_domain = 'STAGE' THEN 'TABLE' ELSE d.referencing_object_domain END AS tdom
  FROM d LEFT JOIN s ON s.stage_name = d.referencing_object_name
),
p AS (
  SELECT DISTINCT integration_name, stage_database, stage_schema, stage_name, loads_stage,
    CASE WHEN loads_stage THEN sdb END AS source_database,
    CASE WHEN loads_stage THEN ssch END AS source_schema,
    stage_url,
    CASE WHEN loads_stage THEN 'SnowflakeStageLoadProcess' END AS process_type,
    CASE WHEN loads_stage THEN 'snowflake_query_from_' || {_qualified("sdb", "ssch", "sname", "'STAGE'")}
      || '_to_' || {_qualified("stage_database", "stage_schema", "stage_name", "tdom")} END AS process_qualified_name
  FROM m
)
SELECT p.*, EXISTS (
  SELECT 1 FROM catalog_entities c WHERE c.type_name = p.process_type AND c.qualified_name = p.process_qualified_name
) AS published
FROM p
"""

SPURIOUS_INTEGRATION_EDGES_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT coalesce(d.referenced_database, s.stage_catalog) AS referenced_database,
         coalesce(d.referenced_schema, s.stage_schema) AS referenced_schema,
         d.referenced_object_name, 'STAGE' AS referenced_object_domain,
         d.referencing_database, d.referencing_schema, d.referencing_object_name,
         CASE WHEN d.referencing_object_domain = 'STAGE' THEN 'TABLE' ELSE d.referencing_object_domain END
           AS referencing_object_domain,
         CAST(NULL AS VARCHAR) AS stage_url, d.dependency_type
  FROM object_dependencies d CROSS JOIN stages s
  WHERE trim(d.referencing_database) IN {SCOPE} AND trim(s.stage_catalog) IN {SCOPE}
    AND d.referenced_object_domain = 'INTEGRATION'
    AND (s.stage_name <> d.referencing_object_name OR s.stage_name IS NULL OR d.referencing_object_name IS NULL)
) x
WHERE referenced_object_name IS NOT NULL AND referenced_object_name NOT LIKE '%_SI_STO%'
"""

LINEAGE_SUMMARY_SQL = f"""
WITH d AS ({DECLARED_EDGES_SQL}), o AS ({_OBSERVED_SCAN}),
v AS (
  SELECT *, 'declared' AS branch FROM d
  UNION
  SELECT *, 'observed' AS branch FROM o WHERE NOT EXISTS (
    SELECT 1 FROM d WHERE d.referenced_database IS NOT DISTINCT FROM o.referenced_database
      AND d.referenced_schema IS NOT DISTINCT FROM o.referenced_schema
      AND d.referenced_object_name IS NOT DISTINCT FROM o.referenced_object_name
      AND d.referenced_object_domain IS NOT DISTINCT FROM o.referenced_object_domain
      AND d.referencing_database IS NOT DISTINCT FROM o.referencing_database
      AND d.referencing_schema IS NOT DISTINCT FROM o.referencing_schema
      AND d.referencing_object_name IS NOT DISTINCT FROM o.referencing_object_name
      AND d.referencing_object_domain IS NOT DISTINCT FROM o.referencing_object_domain
      AND d.stage_url IS NOT DISTINCT FROM o.stage_url
      AND d.dependency_type IS NOT DISTINCT FROM o.dependency_type)
)
SELECT branch, referenced_object_domain, referencing_object_domain, count(*) AS edges FROM v GROUP BY ALL
"""

DATABASE_FLOW_MATRIX_SQL = f"""
WITH {_VIEW}
SELECT referenced_database AS source_database, referencing_database AS target_database, count(*) AS edges,
  count(DISTINCT (referenced_database, referenced_schema, referenced_object_name, referenced_object_domain))
    AS sources,
  count(DISTINCT (referencing_database, referencing_schema, referencing_object_name, referencing_object_domain))
    AS targets
FROM v GROUP BY ALL
"""

DOWNSTREAM_FANOUT_SQL = f"""
WITH {_VIEW}
SELECT referenced_database AS database, referenced_schema AS schema, referenced_object_name AS name,
  referenced_object_domain AS domain,
  count(DISTINCT (referencing_database, referencing_schema, referencing_object_name, referencing_object_domain))
    AS targets,
  count(*) AS edges
FROM v GROUP BY ALL
"""

UPSTREAM_FANIN_SQL = f"""
WITH {_VIEW}
SELECT referencing_database AS database, referencing_schema AS schema, referencing_object_name AS name,
  referencing_object_domain AS domain,
  count(DISTINCT (referenced_database, referenced_schema, referenced_object_name, referenced_object_domain))
    AS sources,
  count(*) AS edges
FROM v GROUP BY ALL
"""

DOMAIN_CONFLICTS_SQL = f"""
WITH {_VIEW}, {_ENDPOINTS}
SELECT db AS database, sch AS schema, nm AS name, list_sort(list(DISTINCT dom)) AS domains,
  CAST(count(DISTINCT dom) AS INTEGER) AS domain_count
FROM e GROUP BY db, sch, nm HAVING count(DISTINCT dom) >= 2
"""

EDGE_QUARANTINE_SQL = f"""
WITH {_VIEW}, t AS (SELECT *, '{HOST}' AS host FROM v)
SELECT DISTINCT *, concat_ws(',', {", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in _VIEW_COLUMNS + ("host",) if c not in _NULLABLE)}) AS reason
FROM t WHERE {" OR ".join(f"{c} IS NULL" for c in _VIEW_COLUMNS + ("host",) if c not in _NULLABLE)}
"""

STAGE_URL_CONFLICTS_SQL = f"""
SELECT stage_name, list_sort(list(DISTINCT stage_url)) AS urls, CAST(count(DISTINCT coalesce(stage_url, '')) AS INTEGER) AS url_count,
  count(*) AS stages, count(*) FILTER (WHERE deleted IS NULL) AS live_stages
FROM stages WHERE trim(stage_catalog) IN {SCOPE}
GROUP BY stage_name HAVING count(DISTINCT coalesce(stage_url, '')) >= 2
"""

NEW_LINEAGE_ALERTS_SQL = f"""
WITH {_EDGE_ROWS}
SELECT {_EDGE_KEY}, min(query_start_time) AS first_seen
FROM r GROUP BY {_EDGE_KEY}
HAVING min(query_start_time) >= TIMESTAMPTZ '2026-12-01 00:00:00+00'
"""

ENDPOINT_MATCHES_SQL = f"""
WITH {_VIEW}, {_ENDPOINTS}, {_KEYS},
m AS (
  SELECT * FROM e WHERE NOT EXISTS (
    SELECT 1 FROM k WHERE k.type_name = {_type("dom")} AND k.qualified_name = {_qualified("db", "sch", "nm", "dom")})
),
p AS (
  SELECT DISTINCT guid, type_name, qualified_name,
    regexp_extract(qualified_name, '^snowflake://{HOST}/databases/([^/]*)/schemas/([^/]*)/([^/]*)/(.*)$',
      ['d', 's', 'kind', 'n'], 's') AS x
  FROM catalog_entities
  WHERE regexp_matches(qualified_name, '^snowflake://{HOST}/databases/[^/]*/schemas/[^/]*/[^/]*/')
),
c AS (
  SELECT guid, type_name, qualified_name, x.d AS d, x.s AS s,
    CASE WHEN x.kind = 'stages' AND starts_with(x.n, '@') THEN substr(x.n, 2) ELSE x.n END AS n
  FROM p
)
SELECT db AS database, sch AS schema, nm AS name, dom AS domain,
  CASE WHEN db = d AND sch = s AND nm = n THEN 'kind' ELSE 'spelling' END AS reason, guid, type_name, qualified_name
FROM m JOIN c ON lower(trim(db, ' ')) = lower(trim(d, ' ')) AND lower(trim(sch, ' ')) = lower(trim(s, ' '))
  AND lower(trim(nm, ' ')) = lower(trim(n, ' '))
"""

FLATTEN_ACCESS_HISTORY_SQL = """
WITH r AS (
  SELECT DISTINCT query_id, query_start_time, user_name,
    source_object_id AS ri, source_object_name AS rn, source_object_domain AS rd
  FROM access_history WHERE coalesce(source_object_id::VARCHAR, source_object_name, source_object_domain) IS NOT NULL
),
w AS (
  SELECT DISTINCT query_id, query_start_time, user_name,
    modified_object_id AS wi, modified_object_name AS wn, modified_object_domain AS wd
  FROM access_history
  WHERE coalesce(modified_object_id::VARCHAR, modified_object_name, modified_object_domain) IS NOT NULL
)
SELECT query_id, query_start_time, user_name, ri, rn, rd, wi, wn, wd
FROM r FULL JOIN w USING (query_id, query_start_time, user_name)
"""

LATE_ACCESS_ROWS_SQL = """
WITH a AS (SELECT query_id, min(arrived_at) AS arrived_at FROM access_arrivals GROUP BY query_id),
h AS (SELECT * FROM access_history JOIN a USING (query_id)),
peaks AS (SELECT arrived_at, max(query_start_time) AS newest FROM h GROUP BY arrived_at),
seen AS (
  SELECT arrived_at, max(newest) OVER (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
  FROM peaks
)
SELECT query_id, query_start_time, user_name, source_object_name, modified_object_name, newest_seen,
  (epoch_us(newest_seen) - epoch_us(query_start_time)) / 1e6 AS behind_seconds
FROM h JOIN seen USING (arrived_at) WHERE newest_seen - query_start_time > INTERVAL 1 HOUR
"""

STORAGE_PROVENANCE_SQL = f"""
WITH RECURSIVE {_VIEW},
l AS (
  SELECT DISTINCT struct_pack(d := referenced_database, s := referenced_schema, n := referenced_object_name) AS a,
    struct_pack(d := referencing_database, s := referencing_schema, n := referencing_object_name) AS b
  FROM v
),
walk AS (
  SELECT DISTINCT stage_url,
    struct_pack(d := referencing_database, s := referencing_schema, n := referencing_object_name) AS o, 1 AS hops
  FROM v WHERE stage_url <> 'NULL'
  UNION
  SELECT stage_url, l.b, hops + 1 FROM walk JOIN l ON l.a = walk.o WHERE hops < 20
)
SELECT stage_url, o.d AS database, o.s AS schema, o.n AS name, min(hops) AS hops FROM walk GROUP BY stage_url, o
"""

STORAGE_LOAD_HISTORY_SQL = """
SELECT split_part(h.modified_object_name, '.', 1) AS database, split_part(h.modified_object_name, '.', 2) AS schema,
       split_part(h.modified_object_name, '.', 3) AS name, s.stage_url, count(DISTINCT h.query_id) AS loads,
       min(h.query_start_time) AS first_load, max(h.query_start_time) AS last_load
FROM access_history h JOIN stages s ON s.stage_id = h.source_object_id
WHERE s.stage_url IS NOT NULL AND h.modified_object_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stages t WHERE t.stage_id = h.modified_object_id)
GROUP BY ALL
"""

UNREAD_REFRESHES_SQL = """
WITH refreshes AS (
  SELECT object_id, written_at, lead(written_at) OVER (PARTITION BY object_id ORDER BY written_at) AS next_at
  FROM (SELECT DISTINCT modified_object_id AS object_id, query_start_time AS written_at FROM access_history
        WHERE modified_object_id IS NOT NULL)
), used AS (
  SELECT DISTINCT r.object_id, r.written_at FROM refreshes r JOIN access_history h
    ON h.source_object_id = r.object_id AND h.modified_object_id IS DISTINCT FROM h.source_object_id
   AND h.query_start_time > r.written_at AND h.query_start_time <= r.next_at
)
SELECT r.object_id, any_value(n.name) AS name, count(*) AS refreshes,
       count(*) FILTER (r.next_at IS NOT NULL AND u.written_at IS NULL) AS unread
FROM refreshes r LEFT JOIN used u USING (object_id, written_at)
LEFT JOIN (SELECT modified_object_id AS object_id, max(modified_object_name) AS name FROM access_history GROUP BY 1) n
  USING (object_id)
GROUP BY r.object_id
"""


# Query name -> reference SQL, for the queries SQL states exactly.
REFERENCE_SQL = {
    "endpoint_matches": ENDPOINT_MATCHES_SQL,
    "observed_edges": OBSERVED_EDGES_SQL,
    "ordered_observed_edges": OBSERVED_EDGES_SQL,
    "declared_edges": DECLARED_EDGES_SQL,
    "lineage_view": LINEAGE_VIEW_SQL,
    "extract_dependencies": EXTRACT_DEPENDENCIES_SQL,
    "validate_edges": VALIDATE_EDGES_SQL,
    "edge_quarantine": EDGE_QUARANTINE_SQL,
    "endpoint_names": ENDPOINT_NAMES_SQL,
    "process_names": PROCESS_NAMES_SQL,
    "reconciliation_report": RECONCILIATION_REPORT_SQL,
    "missing_endpoints": MISSING_ENDPOINTS_SQL,
    "existing_processes": EXISTING_PROCESSES_SQL,
    "stale_catalog_processes": STALE_CATALOG_PROCESSES_SQL,
    "lineage_drift": LINEAGE_DRIFT_SQL,
    "duplicate_process_keys": DUPLICATE_PROCESS_KEYS_SQL,
    "catalog_coverage": CATALOG_COVERAGE_SQL,
    "orphan_catalog_entities": ORPHAN_CATALOG_ENTITIES_SQL,
    "dedup_catalog": DEDUP_CATALOG_SQL,
    "catalog_process_links": CATALOG_PROCESS_LINKS_SQL,
    "dangling_process_links": DANGLING_PROCESS_LINKS_SQL,
    "purge_hits": PURGE_HITS_SQL,
    "purge_host_entities": PURGE_HOST_ENTITIES_SQL,
    "purge_report": PURGE_REPORT_SQL,
    "catalog_inventory": CATALOG_INVENTORY_SQL,
    "catalog_case_collisions": CATALOG_CASE_COLLISIONS_SQL,
    "object_name_parts": OBJECT_NAME_PARTS_SQL,
    "history_filter_report": HISTORY_FILTER_REPORT_SQL,
    "malformed_history_names": MALFORMED_HISTORY_NAMES_SQL,
    "object_last_access": OBJECT_LAST_ACCESS_SQL,
    "writer_activity": WRITER_ACTIVITY_SQL,
    "edge_access_counts": EDGE_ACCESS_COUNTS_SQL,
    "edges_by_user": EDGES_BY_USER_SQL,
    "stage_ingestion_map": STAGE_INGESTION_MAP_SQL,
    "storage_load_history": STORAGE_LOAD_HISTORY_SQL,
    "unread_refreshes": UNREAD_REFRESHES_SQL,
    "stage_url_conflicts": STAGE_URL_CONFLICTS_SQL,
    "dropped_stage_edges": DROPPED_STAGE_EDGES_SQL,
    "unresolved_stage_references": UNRESOLVED_STAGE_REFERENCES_SQL,
    "spurious_integration_edges": SPURIOUS_INTEGRATION_EDGES_SQL,
    "integration_stage_coverage": INTEGRATION_STAGE_COVERAGE_SQL,
    "lineage_summary": LINEAGE_SUMMARY_SQL,
    "database_flow_matrix": DATABASE_FLOW_MATRIX_SQL,
    "downstream_fanout": DOWNSTREAM_FANOUT_SQL,
    "upstream_fanin": UPSTREAM_FANIN_SQL,
    "domain_conflicts": DOMAIN_CONFLICTS_SQL,
}
