"""DuckDB statements of the staffing, overview and reload jobs, written another way than the jobs."""

from __future__ import annotations

from queuelens.plans.agents_sql import AGENT_CTE
from queuelens.plans.csat_sql import CSAT_CTE
from queuelens.plans.sql_parts import BATCH_WINDOWS_CTE, VOLUME_CTE, key

_WITH_AGENT = "WITH " + BATCH_WINDOWS_CTE + "," + AGENT_CTE
_WITH_ALL = "WITH " + ",".join((BATCH_WINDOWS_CTE, VOLUME_CTE, AGENT_CTE, CSAT_CTE))

AGENT_HANDLING_INDEX_SQL = _WITH_AGENT + f""",
served AS (
  SELECT operation, strftime(day, '%Y-%m') AS month, agent_id, {key("queue")} AS queue, calls,
    coalesce(total_handle_s, 0) AS handled
  FROM agent_queue_day WHERE calls > 0
),
usual AS (SELECT operation, month, queue, sum(handled) / sum(calls) AS usual FROM served GROUP BY ALL),
agent AS (
  SELECT operation, month, agent_id, CAST(sum(calls) AS BIGINT) AS calls, sum(handled) / sum(calls) AS avg_handle_s,
    sum(calls * usual) / sum(calls) AS expected_handle_s
  FROM served JOIN usual USING (operation, month, queue) GROUP BY ALL
)
SELECT *, avg_handle_s / nullif(expected_handle_s, 0) AS handling_index FROM agent"""

AGENT_TEAM_HISTORY_SQL = _WITH_AGENT + f""",
teams AS (
  SELECT operation, agent_id, day, {key("team")} AS team, sum(coalesce(calls, 0)) AS calls FROM agent_day GROUP BY ALL
),
main AS (
  SELECT * FROM teams
  QUALIFY row_number() OVER (PARTITION BY operation, agent_id, day ORDER BY calls DESC, team) = 1
),
islands AS (
  SELECT *, row_number() OVER (PARTITION BY operation, agent_id ORDER BY day)
    - row_number() OVER (PARTITION BY operation, agent_id, team ORDER BY day) AS island
  FROM main
)
SELECT operation, agent_id, min(day) AS first_day, max(day) AS last_day, team, count(*) AS days,
  CAST(sum(calls) AS BIGINT) AS calls,
  max(day) = max(max(day)) OVER (PARTITION BY operation, agent_id) AS current
FROM islands GROUP BY operation, agent_id, team, island"""

MISSING_REPORT_PERIODS_SQL = _WITH_ALL + """,
covered AS (
  SELECT operation, 'volume' AS family, day FROM volume_day
  UNION SELECT operation, 'agent', day FROM agent_day
  UNION SELECT operation, 'queue_survey', day FROM csat_queue_detail
  UNION SELECT operation, 'agent_survey', CAST(unnest(generate_series(period_start, period_end, INTERVAL 1 DAY)) AS DATE)
    FROM csat_agent_detail
),
calendar AS (
  SELECT operation, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM covered GROUP BY operation
),
missing AS (
  SELECT operation, family, day FROM calendar, (VALUES ('volume'), ('agent'), ('queue_survey'), ('agent_survey')) f(family)
  EXCEPT SELECT operation, family, day FROM covered
),
islands AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY operation, family ORDER BY day) AS INT) AS island FROM missing)
SELECT operation, family, min(day) AS first_day, max(day) AS last_day, count(*) AS days
FROM islands GROUP BY operation, family, island"""

_COMPARED = f"trim(operation) AS o, trim(CAST(day AS VARCHAR)) AS d, {key('agent_id')} AS a, {key('team')} AS t"
RELOAD_STALE_DAYS_SQL = _WITH_AGENT + f""",
new AS (SELECT {_COMPARED}, min(calls) AS calls FROM agent_day GROUP BY ALL),
old AS (
  SELECT {_COMPARED}, list(DISTINCT coalesce(TRY_CAST(trim(calls) AS DOUBLE), -1)) AS held FROM stored_agent_day GROUP BY o, d, a, t
),
stale AS (
  SELECT DISTINCT o, d FROM new FULL JOIN old USING (o, d, a, t)
  WHERE held IS NULL OR new.calls IS NULL OR held <> [CAST(new.calls AS DOUBLE)]
),
reloaded AS (SELECT o, d FROM stale INTERSECT SELECT o, d FROM new)
SELECT operation, day, agent_id, team, calls, total_handle_s, false AS reloaded FROM stored_agent_day
WHERE (trim(operation), trim(day)) NOT IN (SELECT (o, d) FROM reloaded)
UNION ALL
SELECT operation, CAST(day AS VARCHAR), agent_id, team, CAST(calls AS VARCHAR), CAST(total_handle_s AS VARCHAR), true
FROM agent_day WHERE (trim(operation), CAST(day AS VARCHAR)) IN (SELECT (o, d) FROM reloaded)"""
