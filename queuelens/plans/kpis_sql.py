"""DuckDB statements of the indicator and dimension jobs (see :mod:`queuelens.plans.kpis`)."""

from __future__ import annotations

from queuelens.plans.agents_sql import AGENT_CTE
from queuelens.plans.csat_sql import CSAT_CTE
from queuelens.plans.sql_parts import BATCH_WINDOWS_CTE, VOLUME_CTE, key

_WITH_ALL = "WITH " + ",".join((BATCH_WINDOWS_CTE, VOLUME_CTE, AGENT_CTE, CSAT_CTE))

KPI_AGENT_DAY_SQL = _WITH_ALL + """
SELECT a.operation, a.day, a.agent_id, a.team, a.calls, a.avg_handle_s, c.responses,
  c.mean_score, c.attainment
FROM agent_day a LEFT JOIN (SELECT * FROM csat_agent WHERE day IS NOT NULL) c
  ON a.operation = c.operation AND a.day = c.day AND a.agent_id = c.agent_id"""

DIM_AGENT_SQL = _WITH_ALL + """,
both_sides AS (
  SELECT operation, agent_id, agent, team FROM agent_queue_day
  UNION ALL SELECT operation, agent_id, agent, CAST(NULL AS VARCHAR) FROM csat_agent_detail
)
SELECT operation, agent_id, min(agent) AS agent,
  coalesce(min(CASE WHEN trim(team) <> '' THEN team END), '') AS team
FROM both_sides GROUP BY operation, agent_id"""

KPI_DAY_SQL = _WITH_ALL + """,
wf AS (
  SELECT operation, day, count(DISTINCT agent_id) AS agents, CAST(sum(calls) AS BIGINT) AS agent_calls,
    CAST(sum(avg_handle_s * calls) AS DOUBLE) / nullif(CAST(sum(calls) AS DOUBLE), 0) AS avg_handle_s
  FROM agent_day GROUP BY operation, day
),
qs AS (
  SELECT operation, day, CAST(sum(responses) AS BIGINT) AS qr, sum(score_sum) AS qsum
  FROM csat_queue_day GROUP BY operation, day
),
ag AS (
  SELECT operation, day, CAST(sum(responses) AS BIGINT) AS ar, sum(score_sum) AS asum
  FROM csat_agent WHERE day IS NOT NULL GROUP BY operation, day
),
j AS (
  SELECT v.operation, v.day, v.received, v.answered, v.abandoned, v.answer_rate, v.abandon_rate,
    wf.agents, wf.agent_calls, wf.avg_handle_s, qs.qr, qs.qsum, ag.ar, ag.asum
  FROM volume_day v
  LEFT JOIN wf ON v.operation = wf.operation AND v.day = wf.day
  LEFT JOIN qs ON v.operation = qs.operation AND v.day = qs.day
  LEFT JOIN ag ON v.operation = ag.operation AND v.day = ag.day
),
m AS (SELECT operation, bool_or(qr IS NOT NULL) AS uq FROM j GROUP BY operation),
s AS (
  SELECT j.*, m.uq, CASE WHEN m.uq THEN qr ELSE ar END AS responses,
    CASE WHEN m.uq THEN qsum ELSE asum END AS ssum
  FROM j JOIN m USING (operation)
)
SELECT operation, day, received, answered, abandoned, answer_rate, abandon_rate, agents,
  agent_calls, avg_handle_s, responses, ssum / nullif(CAST(responses AS DOUBLE), 0) AS csat_mean,
  responses IS NOT NULL AS has_csat,
  CASE WHEN responses IS NOT NULL THEN CASE WHEN uq THEN 'queue' ELSE 'agent' END END AS csat_source
FROM s"""

KPI_PERIOD_SQL = _WITH_ALL + f""",
vol AS (
  SELECT operation, batch_id, min(day) AS period_start, max(day) AS period_end,
    CAST(coalesce(sum(received), 0) AS BIGINT) AS received,
    CAST(coalesce(sum(answered), 0) AS BIGINT) AS answered,
    CAST(coalesce(sum(coalesce(cancelled, 0)), 0) AS BIGINT) AS abandoned,
    CAST(sum(avg_wait_s * answered) AS DOUBLE) / nullif(CAST(sum(answered) AS DOUBLE), 0) AS avg_wait_s
  FROM vwindowed GROUP BY operation, batch_id
),
calls AS (SELECT batch_id, CAST(sum(calls) AS BIGINT) AS agent_calls FROM aq_collapsed GROUP BY batch_id),
qb AS (
  SELECT batch_id, CAST(sum(quantity) AS BIGINT) AS qr,
    sum(CASE WHEN score BETWEEN 1 AND 5 THEN score * quantity ELSE 0 END) AS qsum
  FROM (SELECT * FROM qv_scored QUALIFY row_number() OVER (
          PARTITION BY batch_id, {key("operation")}, day, {key("queue")}, {key("script")},
            {key("question")}, {key("answer")} ORDER BY path DESC, row_no DESC) = 1)
  WHERE score BETWEEN 1 AND 5 GROUP BY batch_id
),
ab AS (
  SELECT batch_id, CAST(sum(quantity) AS BIGINT) AS ar,
    sum(CASE WHEN score BETWEEN 1 AND 5 THEN score * quantity ELSE 0 END) AS asum
  FROM (SELECT * FROM sv_scored QUALIFY row_number() OVER (
          PARTITION BY batch_id, {key("operation")}, day, period_start, period_end,
            {key("agent_id")}, {key("script")}, {key("question")}, {key("answer")}
          ORDER BY path DESC, row_no DESC) = 1)
  WHERE score BETWEEN 1 AND 5 GROUP BY batch_id
),
j AS (
  SELECT vol.*, calls.agent_calls, qb.qr, qb.qsum, ab.ar, ab.asum,
    coalesce(qb.qr, 0) > 0 AS hq, coalesce(ab.ar, 0) > 0 AS ha
  FROM vol LEFT JOIN calls USING (batch_id) LEFT JOIN qb USING (batch_id) LEFT JOIN ab USING (batch_id)
)
SELECT operation, batch_id, period_start, period_end, received, answered, abandoned,
  CAST(answered AS DOUBLE) / nullif(CAST(received AS DOUBLE), 0) AS answer_rate,
  CAST(abandoned AS DOUBLE) / nullif(CAST(received AS DOUBLE), 0) AS abandon_rate,
  avg_wait_s, agent_calls,
  CASE WHEN hq THEN qr WHEN ha THEN ar END AS responses,
  CASE WHEN hq THEN qsum / nullif(CAST(qr AS DOUBLE), 0)
       WHEN ha THEN asum / nullif(CAST(ar AS DOUBLE), 0) END AS csat_mean,
  CASE WHEN hq THEN 'queue' WHEN ha THEN 'agent' END AS csat_source
FROM j"""

__all__ = [name for name in dir() if name.endswith("_SQL")]
