"""DuckDB statements of the warehouse jobs (see :mod:`queuelens.plans.warehouse`)."""

from __future__ import annotations

from queuelens.plans.agents_sql import agent_cte
from queuelens.plans.sql_parts import BATCH_WINDOWS_CTE, VOLUME_CTE

_KEY = ["operation", "day", "agent_id", "team"]
_BLANKS = "('', 'nan', 'NaN', 'None', '<NA>')"


def _k(alias: str) -> str:
    return ", ".join(f"coalesce(upper(trim({alias}.{c})), '') AS k_{c}" for c in _KEY)


def _join_on(a: str, b: str) -> str:
    return " AND ".join(f"{a}.k_{c} = {b}.k_{c}" for c in _KEY)


# Incoming agent-day rows: built only from deliveries labelled after
# 2026-06-14, every value as text (dates ISO, null as '').
_INCOMING = (
    "WITH " + BATCH_WINDOWS_CTE + ","
    + agent_cte(
        "(SELECT r.* FROM report_row r JOIN batch_win w USING (batch_id)"
        " WHERE w.batch_date > DATE '2026-06-14')"
    )
    + """,
incoming AS (
  SELECT coalesce(operation, '') AS operation, coalesce(strftime(day, '%Y-%m-%d'), '') AS day,
    coalesce(agent_id, '') AS agent_id, coalesce(agent, '') AS agent, coalesce(team, '') AS team,
    coalesce(CAST(queues AS VARCHAR), '') AS queues, coalesce(CAST(calls AS VARCHAR), '') AS calls,
    coalesce(CAST(avg_handle_s AS VARCHAR), '') AS avg_handle_s,
    coalesce(CAST(max_handle_s AS VARCHAR), '') AS max_handle_s,
    coalesce(CAST(total_handle_s AS VARCHAR), '') AS total_handle_s,
    coalesce(CAST(wrap_avg_s AS VARCHAR), '') AS wrap_avg_s,
    coalesce(CAST(wrap_max_s AS VARCHAR), '') AS wrap_max_s,
    coalesce(CAST(wrap_total_s AS VARCHAR), '') AS wrap_total_s
  FROM agent_day
),
""" + f"""
ik AS (SELECT *, {_k("incoming")} FROM incoming),
sk AS (SELECT *, {_k("stored_agent_day")} FROM stored_agent_day)"""
)

MERGE_KEEP_EXISTING_SQL = _INCOMING + f"""
SELECT operation, day, agent_id, team, calls, total_handle_s, 'stored' AS origin FROM stored_agent_day
UNION ALL
SELECT i.operation, i.day, i.agent_id, i.team, i.calls, i.total_handle_s, 'new'
FROM ik i WHERE NOT EXISTS (SELECT 1 FROM sk s WHERE {_join_on("s", "i")})"""

MERGE_REPLACE_KEYS_SQL = _INCOMING + f"""
SELECT s.operation, s.day, s.agent_id, s.team, s.calls, s.total_handle_s, 'stored' AS origin
FROM sk s WHERE NOT EXISTS (SELECT 1 FROM ik i WHERE {_join_on("s", "i")})
UNION ALL
SELECT operation, day, agent_id, team, calls, total_handle_s, 'incoming' FROM incoming"""

LOAD_NEW_KEYS_SQL = _INCOMING + f"""
SELECT i.operation, i.day, i.agent_id, i.team, i.calls
FROM ik i WHERE NOT EXISTS (SELECT 1 FROM sk s WHERE {_join_on("s", "i")})"""

LOAD_UPSERT_SQL = _INCOMING + f"""
SELECT coalesce(i.operation, s.operation) AS operation, coalesce(i.day, s.day) AS day,
  coalesce(i.agent_id, s.agent_id) AS agent_id, coalesce(i.team, s.team) AS team,
  CASE WHEN i.k_operation IS NOT NULL THEN i.calls ELSE s.calls END AS calls,
  CASE WHEN i.k_operation IS NOT NULL THEN i.total_handle_s ELSE s.total_handle_s END AS total_handle_s,
  s.load_id
FROM sk s FULL OUTER JOIN ik i ON {_join_on("s", "i")}"""

UNION_DISTINCT_SQL = _INCOMING + """
SELECT operation, day, agent_id, team, calls, load_id FROM (
  SELECT * FROM stored_agent_day UNION BY NAME SELECT * FROM incoming)"""

LOAD_APPEND_REPLACE_SQL = _INCOMING + """
SELECT operation, day, agent_id, team, calls, load_id FROM (
  SELECT * FROM stored_agent_day UNION ALL BY NAME SELECT * FROM incoming)"""

MERGE_STATISTICS_SQL = _INCOMING + f""",
s_keys AS (SELECT k_operation, k_day, k_agent_id, k_team, count(*) AS n FROM sk GROUP BY ALL),
i_keys AS (SELECT k_operation, k_day, k_agent_id, k_team, count(*) AS n FROM ik GROUP BY ALL),
t AS (
  SELECT (SELECT count(*) FROM stored_agent_day) AS existing,
    (SELECT count(*) FROM incoming) AS processed,
    (SELECT count(*) FROM i_keys) AS incoming_keys,
    (SELECT count(*) FROM i_keys i WHERE NOT EXISTS (
       SELECT 1 FROM s_keys s WHERE {_join_on("s", "i")})) AS new_keys
)
SELECT 'keep' AS mode, existing, processed, new_keys AS new, incoming_keys - new_keys AS ignored,
  0 AS replaced, processed - incoming_keys AS duplicates_removed FROM t
UNION ALL
SELECT 'replace', existing, processed, incoming_keys, 0, incoming_keys - new_keys,
  processed - incoming_keys FROM t"""

STAMP_LOAD_SQL = "WITH " + BATCH_WINDOWS_CTE + "," + agent_cte() + """
SELECT coalesce(operation, '') AS operation, coalesce(strftime(day, '%Y-%m-%d'), '') AS day,
  coalesce(agent_id, '') AS agent_id, coalesce(CAST(calls AS VARCHAR), '') AS calls,
  'manual' AS load_id, '2026-07-01 06:00:00' AS loaded_at,
  'f_agent_contact_diario.csv' AS source_file, '' AS file_hash
FROM agent_day"""

BUSINESS_KEY_SQL = """
SELECT operation, day, agent_id, team,
  coalesce(upper(trim(operation)), '') || '|' || coalesce(upper(trim(day)), '') || '|' ||
  coalesce(upper(trim(agent_id)), '') || '|' || coalesce(upper(trim(team)), '') AS business_key
FROM stored_agent_day"""

SCAN_WAREHOUSE_TABLE_SQL = """
SELECT DISTINCT coalesce(upper(trim(operation)), '') AS operation,
  coalesce(upper(trim(day)), '') AS day, coalesce(upper(trim(agent_id)), '') AS agent_id,
  coalesce(upper(trim(team)), '') AS team
FROM stored_agent_day"""

AUDIT_DUPLICATE_KEYS_SQL = """
SELECT coalesce(upper(trim(operation)), '') AS operation, coalesce(upper(trim(day)), '') AS day,
  coalesce(upper(trim(agent_id)), '') AS agent_id, coalesce(upper(trim(team)), '') AS team,
  count(*) AS rows
FROM stored_agent_day GROUP BY ALL HAVING count(*) > 1"""

TYPED_KPI_VIEW_SQL = """
SELECT CASE WHEN trim(operation) <> '' THEN operation END AS operation, TRY_CAST(nullif(trim(day), '') AS DATE) AS day,
  CASE WHEN trim(agent_id) <> '' THEN agent_id END AS agent_id,
  CASE WHEN trim(team) <> '' THEN team END AS team,
  TRY_CAST(nullif(trim(calls), '') AS BIGINT) AS calls,
  TRY_CAST(nullif(trim(total_handle_s), '') AS BIGINT) AS total_handle_s,
  CAST(TRY_CAST(nullif(trim(total_handle_s), '') AS BIGINT) AS DOUBLE)
    / nullif(CAST(TRY_CAST(nullif(trim(calls), '') AS BIGINT) AS DOUBLE), 0) AS avg_handle_s
FROM stored_agent_day"""

INFER_NUMERIC_COLUMNS_SQL = f"""
WITH cells AS (
  SELECT col, v FROM stored_agent_day UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS(*)))
),
counted AS (
  SELECT col AS "column",
    count(*) FILTER (WHERE v IS NOT NULL AND trim(v) NOT IN {_BLANKS}) AS nonblank,
    count(*) FILTER (WHERE v IS NOT NULL AND trim(v) NOT IN {_BLANKS}
      AND regexp_full_match(replace(v, ',', '.'),
        '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*')) AS parsed
  FROM cells GROUP BY col
)
SELECT "column", nonblank, parsed, nonblank > 0 AND parsed >= 0.8 * nonblank AS "numeric" FROM counted"""

TABLE_INVENTORY_SQL = """
SELECT operation, table_name, count(DISTINCT load_id) AS loads,
  CAST(coalesce(sum(rows_written), 0) AS BIGINT) AS rows_written, max(loaded_at) AS last_loaded_at,
  arg_max(status, (loaded_at, log_id)) AS last_status
FROM load_log GROUP BY operation, table_name"""

RECENT_LOADS_SQL = """
SELECT log_id, operation, table_name, status, loaded_at FROM load_log
ORDER BY loaded_at DESC NULLS LAST, log_id DESC LIMIT 100"""

EXPORT_LOCALE_CSV_SQL = "WITH " + BATCH_WINDOWS_CTE + "," + VOLUME_CTE + """,
fmt AS (
  SELECT operation, strftime(day, '%Y-%m-%d') AS day, CAST(received AS VARCHAR) AS received,
    round_even(answer_rate * 10000, 0) / 10000 AS ar, round_even(abandon_rate * 10000, 0) / 10000 AS br
  FROM volume_day
)
SELECT operation, day, received,
  coalesce(replace(CASE WHEN ar = trunc(ar) THEN printf('%.1f', ar)
    ELSE rtrim(printf('%.4f', ar), '0') END, '.', ','), '') AS answer_rate,
  coalesce(replace(CASE WHEN br = trunc(br) THEN printf('%.1f', br)
    ELSE rtrim(printf('%.4f', br), '0') END, '.', ','), '') AS abandon_rate
FROM fmt"""

__all__ = [name for name in dir() if name.endswith("_SQL")]
