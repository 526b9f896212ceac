"""Date parsing and calendar columns as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from queuelens.functions.sqltext import literal
from queuelens.functions.text import strip_spaces, strip_spaces_sql

ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
# ISO dates anywhere inside a cell (used on header rows).
ISO_DATE_ANYWHERE = r"(\d{4}-\d{2}-\d{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: Column | str) -> Column:
    """Trimmed text that is exactly a valid ``yyyy-MM-dd`` date, else null.

    A string argument is SQL text (a column name is SQL text too).
    """
    if isinstance(c, str):
        t = strip_spaces_sql(c)
        return F.expr(f"CASE WHEN {t} RLIKE {literal(ISO_DATE)} THEN try_to_date({t}, 'yyyy-MM-dd') END")
    text = strip_spaces(c)
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def iso_dates_in(c: Column | str) -> Column:
    """Array of every valid ISO date occurring anywhere in a text."""
    found = F.regexp_extract_all(_col(c), F.lit(ISO_DATE_ANYWHERE), 1)
    parsed = F.transform(found, lambda t: F.try_to_date(t, "yyyy-MM-dd"))
    return F.filter(parsed, lambda d: d.isNotNull())


# Time of day accepted after a date: " H:mm" or " H:mm:ss", fraction dropped.
_TIME = r"(?:[ T]+(\d{1,2}):(\d{1,2})(?::(\d{1,2}))?(?:[.,]\d+)?)?"
_YEAR_FIRST = r"^(\d{4})[-/](\d{1,2})[-/](\d{1,2})" + _TIME + r"$"
_DAY_FIRST = r"^(\d{1,2})[-/.](\d{1,2})[-/.](\d{4})" + _TIME + r"$"


def _assemble(text: Column, pattern: str, y: int, m: int, d: int) -> Column:
    def part(i: int) -> Column:
        return F.regexp_extract(text, pattern, i)

    hour = F.when(part(4) == "", F.lit("0")).otherwise(part(4))
    minute = F.when(part(5) == "", F.lit("0")).otherwise(part(5))
    second = F.when(part(6) == "", F.lit("0")).otherwise(part(6))
    stamp = F.concat_ws(
        " ",
        F.concat_ws("-", F.lpad(part(y), 4, "0"), F.lpad(part(m), 2, "0"), F.lpad(part(d), 2, "0")),
        F.concat_ws(":", F.lpad(hour, 2, "0"), F.lpad(minute, 2, "0"), F.lpad(second, 2, "0")),
    )
    return F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")


def mixed_timestamp(c: Column | str) -> Column:
    """Ticket time text to ``timestamp_ntz``.

    Text starting with a four-digit year is read year first (``y-M-d`` or
    ``y/M/d``); anything else day first (``d/M/y``, also with ``-`` or ``.``).
    An optional `` H:mm[:ss[.fraction]]`` follows; the fraction is ignored.
    Impossible dates or other text give null.
    """
    text = strip_spaces(_col(c))
    return (
        F.when(text.rlike(_YEAR_FIRST), _assemble(text, _YEAR_FIRST, 1, 2, 3))
        .when(text.rlike(_DAY_FIRST), _assemble(text, _DAY_FIRST, 3, 2, 1))
    )


def calendar_columns(df, day_col: str = "day"):
    """Add ``year``, ``month``, ``day_of_month`` and ``month_key`` (``yyyy-MM``)."""
    d = F.col(day_col)
    return df.withColumns(
        {
            "year": F.year(d),
            "month": F.month(d),
            "day_of_month": F.dayofmonth(d),
            "month_key": F.date_format(d, "yyyy-MM"),
        }
    )
