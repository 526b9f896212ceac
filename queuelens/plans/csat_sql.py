"""DuckDB statements of the survey jobs (see :mod:`queuelens.plans.csat`)."""

from __future__ import annotations

from queuelens.plans.sql_parts import (
    BATCH_WINDOWS_CTE,
    cell,
    identity,
    integer,
    iso_date,
    key,
    label,
    score,
    score_class,
)

# Survey period of every report file: min and max valid ISO date in rows 0-7.
PERIOD_CTE = """
period_dates AS (
  SELECT path, TRY_CAST(d AS DATE) AS d
  FROM (SELECT path, unnest(regexp_extract_all(array_to_string(cells, ' | '),
          '(\\d{4}-\\d{2}-\\d{2})', 1)) AS d
        FROM report_row WHERE row_no < 8)
),
periods AS (
  SELECT path, min(d) AS period_start, max(d) AS period_end, min(d) = max(d) AS single_day
  FROM period_dates WHERE d IS NOT NULL GROUP BY path
)"""

_MEASURES = """
    CAST(sum(quantity) AS BIGINT) AS responses,
    CAST(sum(CASE WHEN score_class = 'positive' THEN quantity ELSE 0 END) AS BIGINT) AS positive,
    CAST(sum(CASE WHEN score_class = 'neutral' THEN quantity ELSE 0 END) AS BIGINT) AS neutral,
    CAST(sum(CASE WHEN score_class = 'negative' THEN quantity ELSE 0 END) AS BIGINT) AS negative,
    CAST(sum(weighted_score) AS DOUBLE) AS score_sum"""

_RATIOS = """
    score_sum / nullif(CAST(responses AS DOUBLE), 0) AS mean_score,
    score_sum / nullif(CAST(responses AS DOUBLE), 0) / 5.0 AS attainment"""

CSAT_CTE = f"""
{PERIOD_CTE},
sv AS (
  SELECT operation, batch_id, path, row_no, {label(cell(7))} AS agent,
    {identity(cell(7))} AS agent_id, {label(cell(10))} AS script, {label(cell(13))} AS question,
    {label(cell(16))} AS answer, {integer(cell(17))} AS quantity
  FROM report_row WHERE family = 'agent_survey' AND len(cells) >= 18
),
sv_ok AS (
  SELECT * FROM sv WHERE agent <> '' AND lower(agent) NOT IN ('agent_name_1', 'agente', 'agent')
    AND question <> '' AND answer <> '' AND quantity > 0
),
survey_files AS (
  SELECT f.path, p.period_start, p.period_end, p.single_day
  FROM (SELECT DISTINCT batch_id, path FROM report_row WHERE family = 'agent_survey') f
  JOIN periods p USING (path) JOIN batch_win w USING (batch_id)
  WHERE w.window_start IS NULL OR w.window_end IS NULL
     OR (p.period_start >= w.window_start AND p.period_end <= w.window_end)
),
sv_scored AS (
  SELECT s.*, f.period_start, f.period_end,
    CASE WHEN f.single_day THEN f.period_start END AS day,
    {score("s.answer")} AS score, w.batch_date
  FROM sv_ok s JOIN survey_files f USING (path) JOIN batch_win w USING (batch_id)
),
csat_agent_detail AS (
  SELECT operation, day, period_start, period_end, agent_id, agent, script, question, answer,
    quantity, score, {score_class("score")} AS score_class,
    CASE WHEN {score_class("score")} = 'invalid' THEN 0.0 ELSE score * quantity END AS weighted_score
  FROM sv_scored
  QUALIFY row_number() OVER (
    PARTITION BY {key("operation")}, day, period_start, period_end, {key("agent_id")},
      {key("script")}, {key("question")}, {key("answer")}
    ORDER BY batch_date IS NOT NULL DESC, batch_date DESC, batch_id DESC, path DESC,
      row_no DESC) = 1
),
csat_agent AS (
  SELECT *, {_RATIOS},
    positive / nullif(CAST(responses AS DOUBLE), 0) AS positive_share,
    neutral / nullif(CAST(responses AS DOUBLE), 0) AS neutral_share,
    negative / nullif(CAST(responses AS DOUBLE), 0) AS negative_share
  FROM (SELECT operation, day, period_start, period_end, agent_id, {_MEASURES}
        FROM csat_agent_detail WHERE score_class <> 'invalid'
        GROUP BY operation, day, period_start, period_end, agent_id)
),
qv AS (
  SELECT operation, batch_id, path, row_no, {iso_date(cell(10))} AS day,
    {label(cell(11))} AS queue, {label(cell(15))} AS script, {label(cell(18))} AS question,
    {label(cell(21))} AS answer, {integer(cell(22))} AS quantity
  FROM report_row WHERE family = 'queue_survey' AND len(cells) >= 25
),
qv_scored AS (
  SELECT q.*, {score("q.answer")} AS score, w.batch_date
  FROM qv q JOIN batch_win w USING (batch_id)
  WHERE q.day IS NOT NULL AND q.queue <> '' AND q.question <> '' AND q.answer <> ''
    AND q.quantity > 0
),
csat_queue_detail AS (
  SELECT operation, day, queue, script, question, answer, quantity, score,
    {score_class("score")} AS score_class,
    CASE WHEN {score_class("score")} = 'invalid' THEN 0.0 ELSE score * quantity END AS weighted_score
  FROM qv_scored
  QUALIFY row_number() OVER (
    PARTITION BY {key("operation")}, day, {key("queue")}, {key("script")}, {key("question")},
      {key("answer")}
    ORDER BY batch_date IS NOT NULL DESC, batch_date DESC, batch_id DESC, path DESC,
      row_no DESC) = 1
),
csat_queue_day AS (
  SELECT operation, day, queue, responses, positive, neutral, negative, score_sum, {_RATIOS}
  FROM (SELECT operation, day, upper(trim(queue)) AS qk, min(queue) AS queue, {_MEASURES}
        FROM csat_queue_detail WHERE score_class <> 'invalid' GROUP BY operation, day, qk)
)"""

_WITH_CSAT = "WITH " + BATCH_WINDOWS_CTE + "," + CSAT_CTE

REPORT_PERIOD_SQL = "WITH " + PERIOD_CTE + " SELECT * FROM periods"

FILTER_CSAT_PERIOD_SQL = _WITH_CSAT + " SELECT path, period_start, period_end FROM survey_files"

CSAT_AGENT_DETAIL_SQL = _WITH_CSAT + " SELECT * FROM csat_agent_detail"

CSAT_AGENT_SQL = _WITH_CSAT + " SELECT * FROM csat_agent"

CSAT_AGENT_PERIOD_SQL = _WITH_CSAT + f"""
SELECT *, {_RATIOS} FROM (
  SELECT operation, period_start, period_end, agent_id, {_MEASURES}
  FROM csat_agent_detail WHERE score_class <> 'invalid'
  GROUP BY operation, period_start, period_end, agent_id)"""

KPI_AGENT_PERIOD_SQL = _WITH_CSAT + f"""
SELECT *, {_RATIOS} FROM (
  SELECT operation, period_start, period_end, agent_id,
    CAST(sum(responses) AS BIGINT) AS responses, CAST(sum(positive) AS BIGINT) AS positive,
    CAST(sum(neutral) AS BIGINT) AS neutral, CAST(sum(negative) AS BIGINT) AS negative,
    CAST(sum(score_sum) AS DOUBLE) AS score_sum
  FROM csat_agent GROUP BY operation, period_start, period_end, agent_id)"""

CSAT_PERIOD_SQL = _WITH_CSAT + f"""
SELECT *, {_RATIOS} FROM (
  SELECT operation, period_start, period_end, {_MEASURES}
  FROM csat_agent_detail WHERE score_class <> 'invalid'
  GROUP BY operation, period_start, period_end)"""

CSAT_QUEUE_DETAIL_SQL = _WITH_CSAT + " SELECT * FROM csat_queue_detail"

CSAT_QUEUE_DAY_SQL = _WITH_CSAT + " SELECT * FROM csat_queue_day"

CSAT_DAY_SQL = _WITH_CSAT + f"""
SELECT *, {_RATIOS} FROM (
  SELECT operation, day, {_MEASURES}
  FROM csat_queue_detail WHERE score_class <> 'invalid' GROUP BY operation, day)"""

SCORE_RESPONSES_SQL = f"""
WITH answers AS (
  SELECT DISTINCT trim({cell(16)}) AS answer FROM report_row
  WHERE family = 'agent_survey' AND {cell(16)} IS NOT NULL
  UNION
  SELECT DISTINCT trim({cell(21)}) FROM report_row
  WHERE family = 'queue_survey' AND {cell(21)} IS NOT NULL
)
SELECT answer, {score("answer")} AS score, {score_class(score("answer"))} AS score_class,
  {score_class(score("answer"))} <> 'invalid' AS valid
FROM answers"""

__all__ = [name for name in dir() if name.endswith("_SQL")]
