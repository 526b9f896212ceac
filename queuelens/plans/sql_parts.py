"""DuckDB SQL building blocks that state what the report jobs compute.

The Spark jobs are checked against plain SQL over the same Parquet tables
(registered as views named after the tables).  The SQL is written
independently of the DataFrame code: these helpers return SQL text for the
cell parsers and the shared common-table expressions (batch windows, record
layouts, latest-delivery ranking), which the per-job statements compose.

DuckDB lists are 1-based, so cell ``i`` of the 0-based layouts is
``cells[i + 1]``.
"""

from __future__ import annotations


def cell(i: int) -> str:
    """SQL for 0-based cell ``i`` of ``cells``."""
    return f"cells[{i + 1}]"


def number(x: str) -> str:
    """pt-BR count text to double: '%' and '.' dropped, ',' as point, 0 on failure."""
    t = (
        f"regexp_replace(replace(replace(replace({x}, '%', ''), '.', ''), ',', '.'),"
        " '[^0-9.\\-]', '', 'g')"
    )
    return (
        f"coalesce(CASE WHEN regexp_full_match({t}, '-?(\\d+\\.?\\d*|\\.\\d+)')"
        f" THEN TRY_CAST({t} AS DOUBLE) END, 0.0)"
    )


def integer(x: str) -> str:
    """pt-BR count text rounded half to even (bigint)."""
    return f"CAST(round_even({number(x)}, 0) AS BIGINT)"


def duration(x: str) -> str:
    """``S``, ``M:S`` or ``H:M:S`` text to whole seconds; 0 when malformed."""
    parts = f"string_split(trim(coalesce({x}, '')), ':')"
    part_ok = "'\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*'"
    return (
        f"CASE WHEN trim(coalesce({x}, '')) <> '' AND len({parts}) <= 3"
        f" AND len(list_filter({parts}, lambda p: NOT regexp_full_match(p, {part_ok}))) = 0"
        f" THEN list_reduce(list_transform({parts},"
        f" lambda p: CAST(trunc(CAST(trim(p) AS DOUBLE)) AS BIGINT)), lambda a, b: a * 60 + b)"
        f" ELSE 0 END"
    )


def label(x: str) -> str:
    """Accent-free label with white space runs collapsed and trimmed; null as ''."""
    return (
        f"trim(regexp_replace(strip_accents(coalesce({x}, '')),"
        " '[\\s\\x{00A0}\\x{2000}-\\x{200B}\\x{3000}]+', ' ', 'g'))"
    )


def identity(x: str) -> str:
    """Agent id: clean label upper-cased, only A-Z, 0-9 and '_' for spaces."""
    kept = f"regexp_replace(upper({label(x)}), '[^A-Z0-9 ]', '', 'g')"
    return f"trim(regexp_replace({kept}, ' +', '_', 'g'), '_')"


def iso_date(x: str) -> str:
    """Trimmed text that is exactly a valid ISO date, else null."""
    return (
        f"CASE WHEN regexp_full_match(trim(coalesce({x}, '')), '\\d{{4}}-\\d{{2}}-\\d{{2}}')"
        f" THEN TRY_CAST(trim({x}) AS DATE) END"
    )


def score(x: str) -> str:
    """Survey answer score: the trimmed text as a plain decimal, else null."""
    return (
        f"CASE WHEN regexp_full_match(trim(coalesce({x}, '')), '[+-]?(\\d+\\.?\\d*|\\.\\d+)')"
        f" THEN TRY_CAST(trim({x}) AS DOUBLE) END"
    )


def score_class(s: str) -> str:
    return (
        f"CASE WHEN {s} IS NULL OR {s} < 1 OR {s} > 5 THEN 'invalid'"
        f" WHEN {s} >= 4 THEN 'positive' WHEN {s} = 3 THEN 'neutral' ELSE 'negative' END"
    )


def ratio(num: str, den: str) -> str:
    return f"CAST({num} AS DOUBLE) / nullif(CAST({den} AS DOUBLE), 0)"


def key(x: str) -> str:
    """Normalised text key part: trimmed, upper-cased, null as ''."""
    return f"coalesce(upper(trim({x})), '')"


# Label window of every batch: date, granularity and inclusive window.
_LABEL = "trim(regexp_extract(batch_id, '([^/]*)$', 1))"
_DMY = "'(\\d{2})[_-](\\d{2})[_-](\\d{4})'"
_YMD = "'(\\d{4})[_-](\\d{2})[_-](\\d{2})'"
_MY = "'(\\d{2})[_-](\\d{4})'"
_YM = "'(\\d{4})[_-](\\d{2})'"


def _ymd(y: str, m: str, d: str) -> str:
    return f"TRY_CAST({y} || '-' || {m} || '-' || {d} AS DATE)"


BATCH_WINDOWS_CTE = f"""
batch_labels AS (
  SELECT DISTINCT batch_id, {_LABEL} AS lbl FROM report_row
),
batch_win0 AS (
  SELECT batch_id,
    CASE
      WHEN regexp_full_match(lbl, {_DMY}) THEN {_ymd(f"regexp_extract(lbl, {_DMY}, 3)", f"regexp_extract(lbl, {_DMY}, 2)", f"regexp_extract(lbl, {_DMY}, 1)")}
      WHEN regexp_full_match(lbl, {_YMD}) THEN {_ymd(f"regexp_extract(lbl, {_YMD}, 1)", f"regexp_extract(lbl, {_YMD}, 2)", f"regexp_extract(lbl, {_YMD}, 3)")}
      WHEN regexp_full_match(lbl, {_MY}) THEN {_ymd(f"regexp_extract(lbl, {_MY}, 2)", f"regexp_extract(lbl, {_MY}, 1)", "'01'")}
      WHEN regexp_full_match(lbl, {_YM}) THEN {_ymd(f"regexp_extract(lbl, {_YM}, 1)", f"regexp_extract(lbl, {_YM}, 2)", "'01'")}
    END AS batch_date,
    CASE
      WHEN regexp_full_match(lbl, {_DMY}) OR regexp_full_match(lbl, {_YMD}) THEN 'day'
      WHEN regexp_full_match(lbl, {_MY}) OR regexp_full_match(lbl, {_YM}) THEN 'month'
    END AS granularity
  FROM batch_labels
),
batch_win AS (
  SELECT batch_id, batch_date, granularity,
    CAST(date_trunc('month', batch_date) AS DATE) AS window_start,
    CASE WHEN granularity = 'day' THEN batch_date
         WHEN granularity = 'month' THEN last_day(batch_date) END AS window_end
  FROM batch_win0
)"""


def window_filter_cte(name: str, source: str) -> str:
    """CTE ``name`` keeping rows of ``source`` (batch_id, day, ...) inside
    their batch window, with the history bypass, null days dropped."""
    return f"""
{name}_bounds AS (
  SELECT s.batch_id, min(s.day) AS first_day, max(s.day) AS last_day
  FROM {source} s WHERE s.day IS NOT NULL GROUP BY s.batch_id
),
{name}_flags AS (
  SELECT b.batch_id, w.window_start, w.window_end,
    (w.window_start IS NULL OR w.window_end IS NULL
      OR (w.granularity = 'day' AND (b.first_day < w.window_start
          OR date_diff('day', b.first_day, b.last_day) > 45))) AS bypass
  FROM {name}_bounds b JOIN batch_win w USING (batch_id)
),
{name} AS (
  SELECT s.* FROM {source} s JOIN {name}_flags f USING (batch_id)
  WHERE s.day IS NOT NULL AND (f.bypass OR s.day BETWEEN f.window_start AND f.window_end)
)"""


def latest_order(alias: str = "") -> str:
    """ORDER BY of the latest-delivery ranking (winner first)."""
    a = f"{alias}." if alias else ""
    return (
        f"{a}batch_date IS NOT NULL DESC, {a}batch_date DESC, {a}batch_id DESC,"
        f" {a}path DESC, {a}row_no DESC"
    )


# Volume report: detail rows typed, status lines, overlay, idle-tail trim,
# window filter.
VOLUME_CTE = f"""
vdetail AS (
  SELECT operation, batch_id, path, row_no, cells, {iso_date(cell(36))} AS day
  FROM report_row WHERE family = 'volume' AND len(cells) >= 126
),
vday_raw AS (
  SELECT operation, batch_id, path, day,
    {integer(cell(37))} AS received, {integer(cell(38))} AS completed,
    {integer(cell(41))} AS answered_cells, {integer(cell(43))} AS transfers,
    {integer(cell(45))} AS overflow, {duration(cell(49))} AS avg_wait_s,
    {duration(cell(52))} AS avg_handle_s, max(row_no) AS row_no
  FROM vdetail WHERE day IS NOT NULL
  GROUP BY ALL
),
vstatus_all AS (
  SELECT batch_id, path, row_no, {iso_date(cell(1))} AS day,
    {integer(cell(2))} AS st_answered, {integer(cell(4))} AS st_treated,
    {integer(cell(6))} AS st_false, {integer(cell(8))} AS st_cancelled,
    {integer(cell(10))} AS st_closed
  FROM report_row
  WHERE family = 'volume' AND len(cells) = 11 AND lower({label(cell(0))}) = 'atendidas'
),
vstatus AS (
  SELECT * FROM vstatus_all WHERE day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY batch_id, path, day ORDER BY row_no DESC) = 1
),
vstatus_files AS (SELECT DISTINCT batch_id, path FROM vstatus),
voverlay AS (
  SELECT d.*,
    CAST(CASE WHEN coalesce(s.st_answered, 0) + coalesce(s.st_treated, 0) > 0
         THEN coalesce(s.st_answered, 0) + coalesce(s.st_treated, 0)
         ELSE d.answered_cells END AS BIGINT) AS answered,
    CASE WHEN f.path IS NOT NULL THEN coalesce(s.st_cancelled, 0) END AS cancelled,
    CASE WHEN f.path IS NOT NULL THEN coalesce(s.st_false, 0) END AS false_attempts,
    CASE WHEN f.path IS NOT NULL THEN coalesce(s.st_closed, 0) END AS service_closed
  FROM vday_raw d
  LEFT JOIN vstatus s USING (batch_id, path, day)
  LEFT JOIN vstatus_files f USING (batch_id, path)
),
vactive AS (
  SELECT batch_id, max(CASE WHEN received + answered_cells + completed + coalesce(cancelled, 0)
      + coalesce(false_attempts, 0) + coalesce(service_closed, 0) > 0 THEN day END) AS last_active
  FROM voverlay GROUP BY batch_id
),
vtrimmed AS (
  SELECT o.* FROM voverlay o JOIN vactive a USING (batch_id)
  WHERE a.last_active IS NULL OR o.day <= a.last_active
),
{window_filter_cte("vwindowed", "vtrimmed")},
vbatch AS (
  SELECT v.*, w.batch_date FROM vwindowed v JOIN batch_win w USING (batch_id)
),
volume_day AS (
  SELECT operation, day, received, answered, completed, cancelled,
    coalesce(cancelled, 0) AS abandoned, false_attempts, service_closed, transfers, overflow,
    {ratio("answered", "received")} AS answer_rate,
    {ratio("coalesce(cancelled, 0)", "received")} AS abandon_rate, batch_id
  FROM vbatch
  QUALIFY row_number() OVER (PARTITION BY {key("operation")}, day ORDER BY {latest_order()}) = 1
)"""
