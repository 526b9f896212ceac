"""DuckDB statements of the daily volume jobs (see :mod:`queuelens.plans.volume`)."""

from __future__ import annotations

from queuelens.plans.sql_parts import (
    BATCH_WINDOWS_CTE,
    VOLUME_CTE,
    cell,
    duration,
    integer,
    key,
    label,
    ratio,
    window_filter_cte,
)

_WITH_VOLUME = "WITH " + BATCH_WINDOWS_CTE + "," + VOLUME_CTE

BATCH_WINDOWS_SQL = (
    "WITH " + BATCH_WINDOWS_CTE
    + " SELECT batch_id, batch_date, granularity, window_start, window_end FROM batch_win"
)

VOLUME_DAY_SQL = _WITH_VOLUME + " SELECT * FROM volume_day"

OVERLAY_STATUS_SQL = _WITH_VOLUME + """
SELECT batch_id, day, answered, cancelled, false_attempts, service_closed FROM voverlay
QUALIFY row_number() OVER (PARTITION BY batch_id, day ORDER BY path DESC, row_no DESC) = 1"""

TRIM_IDLE_TAIL_SQL = _WITH_VOLUME + " SELECT DISTINCT batch_id, day FROM vtrimmed"

FILTER_BATCH_WINDOW_SQL = _WITH_VOLUME + "," + window_filter_cte(
    "raw_kept", "(SELECT DISTINCT batch_id, day FROM vdetail WHERE day IS NOT NULL)"
) + " SELECT batch_id, day FROM raw_kept"

BATCH_LINEAGE_SQL = _WITH_VOLUME + """,
per_day AS (SELECT DISTINCT batch_id, day, batch_date FROM vbatch),
first_month AS (SELECT batch_id, min(strftime(day, '%Y-%m')) AS m FROM per_day GROUP BY batch_id)
SELECT batch_id, day, batch_date, coalesce(strftime(batch_date, '%Y-%m'), m) AS ref_month
FROM per_day JOIN first_month USING (batch_id)"""

DATE_COVERAGE_SQL = _WITH_VOLUME + """
SELECT operation, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS days
FROM volume_day GROUP BY operation"""

CALENDAR_COLUMNS_SQL = _WITH_VOLUME + """
SELECT operation, day, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
  CAST(dayofmonth(day) AS INTEGER) AS day_of_month, strftime(day, '%Y-%m') AS month_key
FROM volume_day"""

FILTER_CLOSED_DAYS_SQL = _WITH_VOLUME + """
SELECT operation, day FROM volume_day WHERE day <= DATE '2026-06-20'"""

_QUEUE_CTE = f""",
qrows AS (
  SELECT operation, batch_id, path, day, {label(cell(96))} AS queue,
    {integer(cell(97))} AS received, {integer(cell(98))} AS completed,
    {integer(cell(101))} AS answered, {integer(cell(103))} AS transfers,
    {integer(cell(105))} AS overflow, {integer(cell(115))} AS false_attempts,
    {integer(cell(117))} AS cancelled, {integer(cell(122))} AS service_closed,
    {duration(cell(109))} AS avg_wait_s, {duration(cell(114))} AS total_handle_s,
    max(row_no) AS row_no
  FROM vdetail
  WHERE day IS NOT NULL AND {label(cell(96))} <> '' AND trim(coalesce({cell(97)}, '')) <> ''
  GROUP BY ALL
),
{window_filter_cte("qwindowed", "qrows")},
volume_queue_day AS (
  SELECT q.operation, q.day, q.queue, q.received, q.answered, q.completed, q.transfers,
    q.overflow, q.false_attempts, q.cancelled, q.service_closed, q.avg_wait_s, q.total_handle_s,
    {ratio("q.answered", "q.received")} AS answer_rate,
    {ratio("q.cancelled", "q.received")} AS abandon_rate
  FROM qwindowed q JOIN batch_win w USING (batch_id)
  QUALIFY row_number() OVER (PARTITION BY {key("q.operation")}, q.day, {key("q.queue")}
    ORDER BY w.batch_date IS NOT NULL DESC, w.batch_date DESC, q.batch_id DESC, q.path DESC,
    q.row_no DESC) = 1
)"""

VOLUME_QUEUE_DAY_SQL = _WITH_VOLUME + _QUEUE_CTE + " SELECT * FROM volume_queue_day"

RECONCILE_VOLUME_QUEUE_SQL = _WITH_VOLUME + _QUEUE_CTE + """,
qsum AS (
  SELECT operation, day, sum(received) AS received, sum(answered) AS answered,
    sum(completed) AS completed, sum(transfers) AS transfers, sum(overflow) AS overflow
  FROM volume_queue_day GROUP BY operation, day
),
pairs AS (
  SELECT v.operation, v.day, m.measure, m.day_total, m.queue_sum
  FROM volume_day v JOIN qsum q ON v.operation = q.operation AND v.day = q.day,
  LATERAL (VALUES
    ('received', coalesce(v.received, 0), coalesce(q.received, 0)),
    ('answered', coalesce(v.answered, 0), coalesce(q.answered, 0)),
    ('completed', coalesce(v.completed, 0), coalesce(q.completed, 0)),
    ('transfers', coalesce(v.transfers, 0), coalesce(q.transfers, 0)),
    ('overflow', coalesce(v.overflow, 0), coalesce(q.overflow, 0))
  ) AS m(measure, day_total, queue_sum)
)
SELECT operation, day, measure, CAST(day_total AS BIGINT) AS day_total,
  CAST(queue_sum AS BIGINT) AS queue_sum
FROM pairs WHERE abs(day_total - queue_sum) > 0.001"""

__all__ = [name for name in dir() if name.endswith("_SQL")]
