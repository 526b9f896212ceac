"""DuckDB statements of the cleansing, file and ledger jobs
(see :mod:`queuelens.plans.cleansing` and :mod:`queuelens.plans.deliveries`)."""

from __future__ import annotations

from queuelens.plans.agents_sql import AGENT_CTE
from queuelens.plans.csat_sql import CSAT_CTE
from queuelens.plans.sql_parts import (
    BATCH_WINDOWS_CTE,
    VOLUME_CTE,
    cell,
    duration,
    identity,
    label,
    number,
    integer,
)


def _distinct_cells(family: str, width: int, positions: tuple[int, ...]) -> str:
    picks = ", ".join(cell(i) for i in positions)
    return (
        f"SELECT DISTINCT raw FROM (SELECT unnest([{picks}]) AS raw FROM report_row"
        f" WHERE family = '{family}' AND len(cells) >= {width}) WHERE raw IS NOT NULL"
    )


CLEAN_LABELS_SQL = f"""
SELECT raw, {label("raw")} AS clean FROM ({_distinct_cells("agent", 44, (12, 20, 36))})"""

AGENT_IDENTITY_SQL = f"""
SELECT raw, {identity("raw")} AS agent_id FROM (
  {_distinct_cells("agent", 44, (20,))} UNION {_distinct_cells("agent_survey", 18, (7,))})"""

CLEAN_LOCALE_NUMBERS_SQL = f"""
SELECT raw, {number("raw")} AS number, {integer("raw")} AS integer
FROM ({_distinct_cells("volume", 126, (37, 38, 41, 43, 45, 97, 98, 101, 103, 105))})"""

CLEAN_DURATIONS_SQL = f"""
SELECT raw, {duration("raw")} AS seconds
FROM ({_distinct_cells("agent", 44, (30, 31, 32, 33, 34, 35, 38, 39, 40, 41, 42, 43))})"""

# Report family of a file name: the lower-cased stem equals the export name
# or continues it with '_', ' (' or ' -'; first family in this order wins.
_STEM = "lower(regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\\.[cC][sS][vV]$', ''))"


def _match(base: str) -> str:
    return (
        f"({_STEM} = '{base}' OR starts_with({_STEM}, '{base}_')"
        f" OR starts_with({_STEM}, '{base} (') OR starts_with({_STEM}, '{base} -'))"
    )


CLASSIFY_REPORT_FILES_SQL = f"""
SELECT path, CASE WHEN lower(path) LIKE '%.csv' AND coalesce(octet_length(content), 0) > 0 THEN
  CASE WHEN {_match("volume 4 - daily")} THEN 'volume'
       WHEN {_match("agent - contact handling time 4 - daily")} THEN 'agent'
       WHEN {_match("script result 5 - agent volume")} THEN 'agent_survey'
       WHEN {_match("script result 3 - queue volume per day")} THEN 'queue_survey' END
  END AS family
FROM drop_file"""

FILE_MANIFEST_SQL = """
SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
  regexp_extract(path, '([^/]*)$', 1) AS name, CAST(coalesce(octet_length(content), 0) AS BIGINT) AS size_bytes,
  sha256(coalesce(content, ''::BLOB)) AS sha256, modified_at
FROM (SELECT path, content, modified_at FROM drop_file
      UNION ALL SELECT path, content, modified_at FROM ticket_file)"""

_ALL = "WITH " + ",".join((BATCH_WINDOWS_CTE, VOLUME_CTE, AGENT_CTE, CSAT_CTE))

QUARANTINE_BATCHES_SQL = _ALL + """,
batches AS (SELECT DISTINCT batch_id FROM report_row)
SELECT batch_id, 'volume_empty' AS reason FROM batches
  WHERE batch_id NOT IN (SELECT batch_id FROM vbatch)
UNION ALL SELECT batch_id, 'agent_empty' FROM batches
  WHERE batch_id NOT IN (SELECT batch_id FROM aq_windowed)
UNION ALL SELECT batch_id, 'survey_empty' FROM batches
  WHERE batch_id NOT IN (SELECT batch_id FROM sv_scored)"""

IMPORTED_DAYS_SQL = _ALL + """,
ledger AS (
  SELECT operation, day, 'ledger' AS source, max(imported_at) AS imported_at
  FROM imported_day WHERE status = 'ok' GROUP BY operation, day
),
survey AS (SELECT DISTINCT operation, day FROM csat_agent_detail WHERE day IS NOT NULL)
SELECT * FROM ledger
UNION ALL
SELECT s.operation, s.day, 'survey', CAST(NULL AS TIMESTAMP) FROM survey s
WHERE NOT EXISTS (SELECT 1 FROM ledger l WHERE l.operation = s.operation AND l.day = s.day)"""

__all__ = [name for name in dir() if name.endswith("_SQL")]

# Day parameter of each report: the text after '- Dias:' (else '- Day:') in the
# first 30 rows, up to the next line that starts with '- ' or the end.
_PARAM = "(?is)- {name}:(.*?)(?:\\n- |\\z)"
DAY_PARAMETER_CTE = f"""
head_text AS (
  SELECT path, string_agg(array_to_string(cells, ' | '), chr(10) ORDER BY row_no) AS t
  FROM report_row WHERE row_no < 30 GROUP BY path
),
param_value AS (
  SELECT path,
    regexp_matches(t, '(?i)- (Dias|Day):') AS found,
    trim(regexp_extract(t, CASE WHEN regexp_matches(t, '(?i)- Dias:')
      THEN '{_PARAM.format(name="Dias")}' ELSE '{_PARAM.format(name="Day")}' END, 1), ' ' || chr(9) || chr(10) || chr(13)) AS value
  FROM head_text
),
param_dates AS (
  SELECT path, found, value, list_distinct(list_filter(list_transform(
      regexp_extract_all(value, '\\b(\\d{{4}}-\\d{{2}}-\\d{{2}})\\b', 1),
      lambda d: TRY_CAST(d AS DATE)), lambda d: d IS NOT NULL)) AS dates
  FROM param_value
),
day_parameter AS (
  SELECT path, value,
    CASE WHEN NOT found THEN 'not_found'
         WHEN regexp_matches(value, '(?i)\\ball\\b') THEN 'accumulated'
         WHEN len(dates) = 1 THEN 'explicit_day'
         WHEN len(dates) > 1 THEN 'multi_day'
         ELSE 'no_date' END AS status,
    CASE WHEN value <> '' AND NOT regexp_matches(value, '(?i)\\ball\\b') AND len(dates) = 1
         THEN dates[1] END AS day
  FROM param_dates
)"""

REPORT_DAY_PARAMETER_SQL = "WITH " + DAY_PARAMETER_CTE + " SELECT * FROM day_parameter"

RESOLVE_BATCH_DATE_SQL = "WITH " + DAY_PARAMETER_CTE + """,
files AS (SELECT DISTINCT batch_id, path, family FROM report_row),
explicit AS (
  SELECT f.batch_id,
    max(CASE WHEN f.family = 'agent_survey' THEN p.day END) AS s_day,
    max(CASE WHEN f.family = 'agent' THEN p.day END) AS a_day,
    max(p.day) AS any_day
  FROM files f JOIN day_parameter p USING (path) WHERE p.status = 'explicit_day'
  GROUP BY f.batch_id
),
content AS (
  SELECT batch_id, max(TRY_CAST(d AS DATE)) AS c_day
  FROM (SELECT batch_id, unnest(regexp_extract_all(array_to_string(cells, ' | '),
          '(\\d{4}-\\d{2}-\\d{2})', 1)) AS d FROM report_row)
  GROUP BY batch_id
),
batches AS (SELECT DISTINCT batch_id FROM report_row)
SELECT b.batch_id, coalesce(e.s_day, e.a_day, e.any_day, c.c_day) AS batch_date,
  CASE WHEN e.s_day IS NOT NULL THEN 'agent_survey' WHEN e.a_day IS NOT NULL THEN 'agent'
       WHEN e.any_day IS NOT NULL THEN 'any' WHEN c.c_day IS NOT NULL THEN 'content' END AS source
FROM batches b LEFT JOIN explicit e USING (batch_id) LEFT JOIN content c USING (batch_id)"""

DISCOVER_BATCHES_SQL = "WITH " + BATCH_WINDOWS_CTE + """,
files AS (
  SELECT DISTINCT operation, batch_id, family, path FROM report_row WHERE family IS NOT NULL
),
chosen AS (
  SELECT operation, batch_id, family,
    arg_min(path, (lower(regexp_extract(path, '([^/]*)$', 1)) <> CASE family
        WHEN 'volume' THEN 'volume 4 - daily.csv'
        WHEN 'agent' THEN 'agent - contact handling time 4 - daily.csv'
        WHEN 'agent_survey' THEN 'script result 5 - agent volume.csv'
        WHEN 'queue_survey' THEN 'script result 3 - queue volume per day.csv' END, path)) AS path
  FROM files GROUP BY operation, batch_id, family
),
wide AS (
  SELECT operation, batch_id,
    max(CASE WHEN family = 'volume' THEN path END) AS volume_path,
    max(CASE WHEN family = 'agent' THEN path END) AS agent_path,
    max(CASE WHEN family = 'agent_survey' THEN path END) AS agent_survey_path,
    max(CASE WHEN family = 'queue_survey' THEN path END) AS queue_survey_path
  FROM chosen GROUP BY operation, batch_id
)
SELECT w.operation, w.batch_id, b.batch_date, w.volume_path, w.agent_path, w.agent_survey_path,
  w.queue_survey_path,
  row_number() OVER (PARTITION BY w.operation ORDER BY b.batch_date IS NULL, b.batch_date, w.batch_id) AS rank
FROM wide w JOIN batch_win b USING (batch_id)
WHERE w.volume_path IS NOT NULL AND w.agent_path IS NOT NULL AND w.agent_survey_path IS NOT NULL"""

ASSEMBLE_BATCHES_SQL = "WITH classified AS (" + CLASSIFY_REPORT_FILES_SQL + """),
loose AS (
  SELECT regexp_extract(path, '^([^/]*)/', 1) AS operation, family FROM classified
  WHERE family IS NOT NULL AND regexp_extract(path, '^(.*)/[^/]*$', 1) LIKE '%/entrada'
),
counts AS (SELECT operation, family, count(*) AS files FROM loose GROUP BY operation, family),
deliveries AS (
  SELECT operation,
    CASE WHEN count(*) = 3 THEN min(files) ELSE 0 END AS deliveries
  FROM counts WHERE family IN ('volume', 'agent', 'agent_survey') GROUP BY operation
)
SELECT c.operation, c.family, c.files, least(c.files, coalesce(d.deliveries, 0)) AS paired,
  c.files - least(c.files, coalesce(d.deliveries, 0)) AS pending
FROM counts c LEFT JOIN deliveries d USING (operation)"""
