"""DuckDB statements of the agent jobs (see :mod:`queuelens.plans.agents`)."""

from __future__ import annotations

from queuelens.plans.sql_parts import (
    BATCH_WINDOWS_CTE,
    VOLUME_CTE,
    cell,
    duration,
    identity,
    integer,
    key,
    label,
    window_filter_cte,
)


def agent_cte(source: str = "report_row") -> str:
    """Agent rows of each delivery of ``source`` inside its window, identical
    rows collapsed, then the latest delivery per normalised
    (operation, day, agent_id, team, queue), and the agent-day sums."""
    return f"""
arows AS (
  SELECT operation, batch_id, path, row_no,
    CASE WHEN regexp_full_match(trim(coalesce({cell(28)}, '')), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
      THEN TRY_CAST(trim({cell(28)}) AS DATE) END AS day,
    {label(cell(20))} AS agent, {identity(cell(20))} AS agent_id,
    {label(cell(12))} AS team, {label(cell(36))} AS queue,
    {integer(cell(37))} AS calls, {duration(cell(38))} AS avg_handle_s,
    {duration(cell(39))} AS max_handle_s, {duration(cell(40))} AS total_handle_s,
    {duration(cell(41))} AS wrap_avg_s, {duration(cell(42))} AS wrap_max_s,
    {duration(cell(43))} AS wrap_total_s,
    {integer(cell(29))} AS day_calls, {duration(cell(32))} AS day_total_handle_s,
    {duration(cell(35))} AS day_wrap_total_s
  FROM {source} WHERE family = 'agent' AND len(cells) >= 44
),
agent_ok AS (
  SELECT * FROM arows
  WHERE day IS NOT NULL AND agent <> '' AND lower(agent) NOT IN ('agent_name_1', 'agente', 'agent')
),
aq_rows AS (SELECT * FROM agent_ok WHERE queue <> ''),
{window_filter_cte("aq_windowed", "aq_rows")},
aq_collapsed AS (
  SELECT operation, batch_id, path, day, agent, agent_id, team, queue, calls, avg_handle_s,
    max_handle_s, total_handle_s, wrap_avg_s, wrap_max_s, wrap_total_s, max(row_no) AS row_no
  FROM aq_windowed GROUP BY ALL
),
aq_latest AS (
  SELECT a.*, w.batch_date FROM aq_collapsed a JOIN batch_win w USING (batch_id)
  QUALIFY row_number() OVER (
    PARTITION BY {key("a.operation")}, a.day, {key("a.agent_id")}, {key("a.team")}, {key("a.queue")}
    ORDER BY w.batch_date IS NOT NULL DESC, w.batch_date DESC, a.batch_id DESC, a.path DESC,
      a.row_no DESC) = 1
),
agent_queue_day AS (
  SELECT operation, day, agent_id, agent, team, queue, calls, avg_handle_s, max_handle_s,
    total_handle_s, wrap_avg_s, wrap_max_s, wrap_total_s
  FROM aq_latest
),
agent_day AS (
  SELECT operation, day, agent_id, min(agent) AS agent, team,
    count(DISTINCT queue) AS queues, CAST(sum(calls) AS BIGINT) AS calls,
    CAST(CASE WHEN sum(calls) = 0 THEN 0
      ELSE round_even(sum(total_handle_s) / sum(calls), 0) END AS BIGINT) AS avg_handle_s,
    max(max_handle_s) AS max_handle_s, CAST(sum(total_handle_s) AS BIGINT) AS total_handle_s,
    CAST(CASE WHEN sum(calls) = 0 THEN 0
      ELSE round_even(sum(wrap_total_s) / sum(calls), 0) END AS BIGINT) AS wrap_avg_s,
    max(wrap_max_s) AS wrap_max_s, CAST(sum(wrap_total_s) AS BIGINT) AS wrap_total_s
  FROM agent_queue_day GROUP BY operation, day, agent_id, team
)"""


AGENT_CTE = agent_cte()

_WITH_AGENT = "WITH " + BATCH_WINDOWS_CTE + "," + AGENT_CTE

AGENT_QUEUE_DAY_SQL = _WITH_AGENT + " SELECT * FROM agent_queue_day"

AGENT_DAY_SQL = _WITH_AGENT + " SELECT * FROM agent_day"

DEDUP_LATEST_SQL = _WITH_AGENT + """
SELECT operation, day, agent_id, team, queue, calls, batch_id FROM aq_latest"""

AGENT_DAY_REPORTED_SQL = _WITH_AGENT + f""",
per_batch AS (
  SELECT batch_id, operation, day, agent_id, team,
    max(day_calls) AS calls, max(day_total_handle_s) AS total_handle_s,
    max(day_wrap_total_s) AS wrap_total_s, count(DISTINCT queue) AS queues,
    max(path) AS path, max_by(row_no, (path, row_no)) AS row_no
  FROM agent_ok GROUP BY batch_id, operation, day, agent_id, team
)
SELECT p.operation, p.day, p.agent_id, p.team, p.calls, p.total_handle_s, p.wrap_total_s, p.queues
FROM per_batch p JOIN batch_win w USING (batch_id)
QUALIFY row_number() OVER (
  PARTITION BY {key("p.operation")}, p.day, {key("p.agent_id")}, {key("p.team")}
  ORDER BY w.batch_date IS NOT NULL DESC, w.batch_date DESC, p.batch_id DESC, p.path DESC,
    p.row_no DESC) = 1"""

WORKFORCE_DAY_SQL = _WITH_AGENT + """
SELECT operation, day, CAST(sum(calls) AS BIGINT) AS calls, count(DISTINCT agent_id) AS agents,
  CAST(sum(avg_handle_s * calls) AS DOUBLE) / nullif(CAST(sum(calls) AS DOUBLE), 0) AS avg_handle_s
FROM agent_day GROUP BY operation, day"""

FORMAT_DURATIONS_SQL = _WITH_AGENT + """
SELECT operation, day, agent_id, team,
  lpad(CAST(coalesce(avg_handle_s, 0) // 3600 AS VARCHAR), 2, '0') || ':' ||
  lpad(CAST((coalesce(avg_handle_s, 0) % 3600) // 60 AS VARCHAR), 2, '0') || ':' ||
  lpad(CAST(coalesce(avg_handle_s, 0) % 60 AS VARCHAR), 2, '0') AS avg_handle_hms
FROM agent_day"""

CONFORM_TABLE_SQL = _WITH_AGENT + """
SELECT operation, day, agent_id, agent, team, queues, calls, avg_handle_s,
  lpad(CAST(avg_handle_s // 3600 AS VARCHAR), 2, '0') || ':' ||
  lpad(CAST((avg_handle_s % 3600) // 60 AS VARCHAR), 2, '0') || ':' ||
  lpad(CAST(avg_handle_s % 60 AS VARCHAR), 2, '0') AS avg_handle_hms,
  wrap_total_s, CAST(NULL AS VARCHAR) AS survey_note
FROM agent_day"""

ORDERED_PREVIEW_SQL = _WITH_AGENT + """
SELECT operation, day, team, agent_id, calls FROM agent_day
ORDER BY operation NULLS LAST, day NULLS LAST, team NULLS LAST, agent_id NULLS LAST
LIMIT 500"""

REBUILD_TABLE_SQL = _WITH_AGENT + " SELECT operation, day, agent_id, team, calls FROM agent_day"

CHECK_KEY_CONTRACT_SQL = _WITH_AGENT + """,
batch_days AS (
  SELECT batch_id, operation, day, agent_id, team FROM aq_collapsed
  GROUP BY batch_id, operation, day, agent_id, team
),
keyed AS (
  SELECT operation,
    coalesce(strftime(day, '%Y-%m-%d'), '') || '|' || coalesce(upper(trim(agent_id)), '') || '|'
      || coalesce(upper(trim(team)), '') AS k,
    (day IS NULL AND trim(coalesce(agent_id, '')) = '' AND trim(coalesce(team, '')) = '') AS blank
  FROM batch_days
),
per_op AS (
  SELECT operation,
    (SELECT count(*) FROM (SELECT k FROM keyed k2 WHERE k2.operation = k1.operation
       GROUP BY k HAVING count(*) > 1)) AS duplicate_keys,
    count(*) FILTER (WHERE blank) AS blank_keys
  FROM keyed k1 GROUP BY operation
)
SELECT operation, duplicate_keys, blank_keys, (duplicate_keys = 0 AND blank_keys = 0) AS ok
FROM per_op"""

AUDIT_DATES_SQL = (
    "WITH " + BATCH_WINDOWS_CTE + "," + VOLUME_CTE + "," + AGENT_CTE + """,
both_tables AS (
  SELECT 'volume_day' AS table_name, operation, day FROM volume_day
  UNION ALL SELECT 'agent_day', operation, day FROM agent_day
)
SELECT table_name, operation, count(*) FILTER (WHERE day IS NULL) AS invalid,
  count(*) FILTER (WHERE day > DATE '2026-06-20') AS late,
  string_agg(DISTINCT CASE WHEN day > DATE '2026-06-20' THEN strftime(day, '%Y-%m-%d') END, ','
    ORDER BY CASE WHEN day > DATE '2026-06-20' THEN strftime(day, '%Y-%m-%d') END) AS late_days
FROM both_tables GROUP BY table_name, operation
HAVING count(*) FILTER (WHERE day IS NULL) > 0 OR count(*) FILTER (WHERE day > DATE '2026-06-20') > 0"""
)

RECONCILE_VOLUME_AGENT_SQL = (
    "WITH " + BATCH_WINDOWS_CTE + "," + VOLUME_CTE + "," + AGENT_CTE + """,
calls AS (
  SELECT operation, day, sum(calls) AS agent_calls FROM agent_queue_day GROUP BY operation, day
)
SELECT v.operation, v.day, CAST(coalesce(v.answered, 0) AS BIGINT) AS answered,
  CAST(coalesce(c.agent_calls, 0) AS BIGINT) AS agent_calls
FROM volume_day v JOIN calls c ON v.operation = c.operation AND v.day = c.day
WHERE abs(coalesce(v.answered, 0) - coalesce(c.agent_calls, 0)) > 0.001"""
)

__all__ = [name for name in dir() if name.endswith("_SQL")]
