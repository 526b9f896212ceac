"""Deliveries ("batches"): label windows, header parameters and batch filters.

A batch is one delivery folder (``operation/label``).  Its label encodes a day
(``DD_MM_YYYY`` / ``YYYY_MM_DD``) or a month (``MM_YYYY`` / ``YYYY_MM``), with
``_`` or ``-`` as separator.  Exports are cumulative month-to-date, so a day
label accepts the days from the first of its month to the label day, and a
month label the whole month.

The label window is a pure expression of ``batch_id`` and is evaluated on each
row, so it needs no join.  Conditions that depend on a whole batch (history
bypass, last active day) are computed with one partial aggregate per batch,
whose result has one row per batch, and joined back on ``batch_id``; adaptive
execution broadcasts that side when its measured size is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.functions.dates import iso_dates_in
from queuelens.functions.sqltext import literal
from queuelens.functions.text import strip_spaces

DAY, MONTH = "day", "month"
HISTORY_SPAN_DAYS = 45

_DMY = r"^(\d{2})[_\-](\d{2})[_\-](\d{4})$"
_YMD = r"^(\d{4})[_\-](\d{2})[_\-](\d{2})$"
_MY = r"^(\d{2})[_\-](\d{4})$"
_YM = r"^(\d{4})[_\-](\d{2})$"


def batch_label(batch_id: Column) -> Column:
    """The folder label: ``batch_id`` after its last ``/``, trimmed."""
    return F.trim(F.substring_index(batch_id, "/", -1))


def _make_date(y: Column, m: Column, d: Column) -> Column:
    return F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-MM-dd")


def label_granularity(batch_id: Column) -> Column:
    label = batch_label(batch_id)
    return (
        F.when(label.rlike(_DMY) | label.rlike(_YMD), F.lit(DAY))
        .when(label.rlike(_MY) | label.rlike(_YM), F.lit(MONTH))
    )


def label_date(batch_id: Column) -> Column:
    """Date of the label (first of month for a month label); null when the
    label has no pattern or names an impossible date."""
    label = batch_label(batch_id)

    def g(pattern: str, i: int) -> Column:
        return F.regexp_extract(label, pattern, i)

    return (
        F.when(label.rlike(_DMY), _make_date(g(_DMY, 3), g(_DMY, 2), g(_DMY, 1)))
        .when(label.rlike(_YMD), _make_date(g(_YMD, 1), g(_YMD, 2), g(_YMD, 3)))
        .when(label.rlike(_MY), _make_date(g(_MY, 2), g(_MY, 1), F.lit("01")))
        .when(label.rlike(_YM), _make_date(g(_YM, 1), g(_YM, 2), F.lit("01")))
    )


def _window_sql(batch_id: str) -> dict[str, str]:
    """SQL text of the window columns for SQL text ``batch_id``."""
    label = f"trim(substring_index({batch_id}, '/', -1))"

    def g(pattern: str, i: int) -> str:
        return f"regexp_extract({label}, {literal(pattern)}, {i})"

    def make(y: str, m: str, d: str) -> str:
        return f"try_to_date(concat_ws('-', {y}, {m}, {d}), 'yyyy-MM-dd')"

    def like(pattern: str) -> str:
        return f"{label} RLIKE {literal(pattern)}"

    date = (
        f"CASE WHEN {like(_DMY)} THEN {make(g(_DMY, 3), g(_DMY, 2), g(_DMY, 1))}"
        f" WHEN {like(_YMD)} THEN {make(g(_YMD, 1), g(_YMD, 2), g(_YMD, 3))}"
        f" WHEN {like(_MY)} THEN {make(g(_MY, 2), g(_MY, 1), chr(39) + '01' + chr(39))}"
        f" WHEN {like(_YM)} THEN {make(g(_YM, 1), g(_YM, 2), chr(39) + '01' + chr(39))} END"
    )
    gran = (
        f"CASE WHEN {like(_DMY)} OR {like(_YMD)} THEN '{DAY}'"
        f" WHEN {like(_MY)} OR {like(_YM)} THEN '{MONTH}' END"
    )
    return {
        "batch_date": date,
        "granularity": gran,
        "window_start": f"trunc({date}, 'month')",
        "window_end": f"CASE WHEN {gran} = '{DAY}' THEN {date} WHEN {gran} = '{MONTH}' THEN last_day({date}) END",
    }


def window_columns(batch_id: Column | str) -> dict[str, Column]:
    """``batch_date, granularity, window_start, window_end`` of a batch id.

    A string argument is SQL text (a column name is SQL text too).
    """
    if isinstance(batch_id, str):
        return {k: F.expr(v) for k, v in _window_sql(batch_id).items()}
    date = label_date(batch_id)
    gran = label_granularity(batch_id)
    start = F.trunc(date, "month")
    end = F.when(gran == DAY, date).when(gran == MONTH, F.last_day(date))
    return {
        "batch_date": date,
        "granularity": gran,
        "window_start": start,
        "window_end": end,
    }


def with_batch_window(df: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Add the label window columns of each row's batch."""
    return df.withColumns(window_columns(batch_col))


def batch_windows(batch_ids: DataFrame) -> DataFrame:
    """One row per distinct batch id with its date, granularity and window."""
    return with_batch_window(batch_ids.select("batch_id").distinct()).select(
        "batch_id", "batch_date", "granularity", "window_start", "window_end"
    )


def filter_batch_window(df: DataFrame, day_col: str = "day", batch_col: str = "batch_id") -> DataFrame:
    """Keep each batch's rows whose day lies in its label window.

    The whole batch is kept (history bypass) when its label has no valid
    window, or when a day label's batch starts before its month or spans more
    than 45 days.  Rows with a null day always drop.
    """
    dated = df.where(F.col(day_col).isNotNull())
    bounds = dated.groupBy(batch_col).agg(
        F.min(day_col).alias("_first_day"), F.max(day_col).alias("_last_day")
    )
    bounds = bounds.withColumns(window_columns(batch_col))
    bypass = (
        F.col("window_start").isNull()
        | F.col("window_end").isNull()
        | (
            (F.col("granularity") == DAY)
            & (
                (F.col("_first_day") < F.col("window_start"))
                | (F.datediff(F.col("_last_day"), F.col("_first_day")) > HISTORY_SPAN_DAYS)
            )
        )
    )
    flags = bounds.select(
        batch_col,
        bypass.alias("_bypass"),
        F.col("window_start").alias("_ws"),
        F.col("window_end").alias("_we"),
    )
    joined = dated.join(flags, batch_col, "inner")
    keep = F.col("_bypass") | F.col(day_col).between(F.col("_ws"), F.col("_we"))
    return joined.where(keep).drop("_bypass", "_ws", "_we")


def trim_idle_tail(df: DataFrame, activity: Column, day_col: str = "day", batch_col: str = "batch_id") -> DataFrame:
    """Drop each batch's days after its last day with positive activity.

    Interior idle days stay; a batch with no active day keeps every day.
    """
    last_active = df.groupBy(batch_col).agg(
        F.max(F.when(activity > 0, F.col(day_col))).alias("_last_active")
    )
    joined = df.join(last_active, batch_col, "left")
    keep = F.col("_last_active").isNull() | (F.col(day_col) <= F.col("_last_active"))
    return joined.where(keep).drop("_last_active")


# ---------------------------------------------------------------------------
# Header parameters


def report_period(rows: DataFrame, header_rows: int = 8) -> DataFrame:
    """Survey period per file: min and max ISO date in its first rows.

    ``rows`` are raw report rows (``path, row_no, cells``).  Only rows
    ``0 .. header_rows-1`` are read (the filter reaches the Parquet scan).
    Files with no date are absent.
    """
    head = rows.where(F.col("row_no") < header_rows)
    dates = head.select("path", F.explode(iso_dates_in(F.array_join("cells", " | "))).alias("d"))
    return dates.groupBy("path").agg(
        F.min("d").alias("period_start"), F.max("d").alias("period_end")
    ).withColumn("single_day", F.col("period_start") == F.col("period_end"))


ACCUMULATED, EXPLICIT_DAY, MULTI_DAY, NO_DATE, NOT_FOUND = (
    "accumulated", "explicit_day", "multi_day", "no_date", "not_found",
)


def report_day_parameter(rows: DataFrame, header_rows: int = 30) -> DataFrame:
    """The ``- Dias:`` (else ``- Day:``) parameter of each file and its kind.

    The first ``header_rows`` rows of a file are joined by line (cells by
    `` | ``); the value runs to the next line that starts with ``- `` or to the
    end, and is trimmed. ``status`` is ``not_found`` without the parameter,
    ``accumulated`` if the value holds the word *all*, ``explicit_day`` for
    exactly one distinct ISO date (then ``day`` is set), ``multi_day`` for
    several, and ``no_date`` otherwise, as for a blank value.
    """
    head = rows.where(F.col("row_no") < header_rows).select(
        "path", F.struct("row_no", F.array_join("cells", " | ").alias("line")).alias("numbered")
    )
    files = head.groupBy("path").agg(F.array_sort(F.collect_list("numbered")).alias("lines"))
    text = F.array_join(F.col("lines.line"), "\n")
    after = F.coalesce(*(F.get(F.split(text, f"(?i)- {name}:", 2), F.lit(1)) for name in ("Dias", "Day")))
    value = strip_spaces(F.get(F.split(after, "\n- ", 2), F.lit(0)))
    found = files.select("path", value.alias("value"))
    days = F.array_distinct(iso_dates_in(F.col("value")))
    status = (
        F.when(F.col("value").isNull(), NOT_FOUND)
        .when(F.col("value").rlike(r"(?i)\ball\b"), ACCUMULATED)
        .when(F.size(days) == 1, EXPLICIT_DAY)
        .when(F.size(days) > 1, MULTI_DAY)
        .otherwise(NO_DATE)
    )
    return found.select(
        "path",
        F.coalesce("value", F.lit("")).alias("value"),
        status.alias("status"),
        F.when(status == EXPLICIT_DAY, F.get(days, F.lit(0))).alias("day"),
    )


def resolve_batch_date(rows: DataFrame) -> DataFrame:
    """Date of each batch from its files' explicit day parameters.

    Priority: the agent-survey file's explicit day, then the agent file's,
    then the latest explicit day of any file, then the latest ISO date found
    anywhere in the batch's rows.  ``source`` names the rule used.
    """
    params = report_day_parameter(rows)
    files = rows.select("batch_id", "path", "family").distinct()
    explicit = files.join(params.where(F.col("status") == EXPLICIT_DAY), "path")
    per_batch = explicit.groupBy("batch_id").agg(
        F.max(F.when(F.col("family") == "agent_survey", F.col("day"))).alias("_survey"),
        F.max(F.when(F.col("family") == "agent", F.col("day"))).alias("_agent"),
        F.max("day").alias("_any"),
    )
    # Only batches without any explicit day need their content scanned.
    undated = rows.join(per_batch.select("batch_id"), "batch_id", "left_anti")
    content = undated.groupBy("batch_id").agg(
        F.max(F.array_max(iso_dates_in(F.array_join("cells", " | ")))).alias("_content")
    )
    batches = rows.select("batch_id").distinct()
    joined = batches.join(per_batch, "batch_id", "left").join(content, "batch_id", "left")
    return joined.select(
        "batch_id",
        F.coalesce("_survey", "_agent", "_any", "_content").alias("batch_date"),
        F.when(F.col("_survey").isNotNull(), F.lit("agent_survey"))
        .when(F.col("_agent").isNotNull(), F.lit("agent"))
        .when(F.col("_any").isNotNull(), F.lit("any"))
        .when(F.col("_content").isNotNull(), F.lit("content"))
        .alias("source"),
    )
