"""pt-BR counts, percentages and durations as native Spark expressions.

The exporter writes counts as ``1.234``, percents as ``93,33%`` and
durations as ``HH:MM:SS`` with hours that may pass 24.  Every dot is a
thousands separator (so ``1.5`` reads as 15) and text that does not parse
reads as 0, which is how the reports have always been interpreted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from queuelens.functions.sqltext import literal
from queuelens.functions.text import strip_spaces, strip_spaces_sql

# A decimal number made only of digits, one optional point and a leading minus.
_PLAIN_NUMBER = r"^-?(\d+\.?\d*|\.\d+)$"
# One duration part: a decimal number, optionally signed, with an exponent.
_DURATION_PART = r"\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*"
# One to three parts separated by ':'.
_DURATION = r"(?U)^" + _DURATION_PART + r"(?::" + _DURATION_PART + r"){0,2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def locale_number_sql(x: str) -> str:
    """SQL text of :func:`locale_number` for SQL text ``x``."""
    t = f"regexp_replace(regexp_replace(translate({x}, '%.', ''), ',', '.'), {literal('[^0-9.\\-]')}, '')"
    return (
        f"coalesce(CASE WHEN {t} RLIKE {literal(_PLAIN_NUMBER)} THEN try_cast({t} AS DOUBLE) END,"
        " CAST(0 AS DOUBLE))"
    )


def locale_integer_sql(x: str) -> str:
    """SQL text of :func:`locale_integer` for SQL text ``x``."""
    return f"CAST(coalesce(try_cast(bround({locale_number_sql(x)}, 0) AS BIGINT), 0) AS BIGINT)"


def duration_seconds_sql(x: str) -> str:
    """SQL text of :func:`duration_seconds` for SQL text ``x``.

    The trimmed text and its parts are named by lambda functions, so each is
    computed once. Written out at every use, a report line's durations fill a
    generated method that is too long for the JVM to compile.
    """

    def part(i: int) -> str:
        return f"try_cast(try_cast(trim(get(parts, {i})) AS DOUBLE) AS BIGINT)"

    total = (
        f"CASE size(parts) WHEN 1 THEN {part(0)} WHEN 2 THEN {part(0)} * 60 + {part(1)}"
        f" WHEN 3 THEN {part(0)} * 3600 + {part(1)} * 60 + {part(2)} END"
    )
    split = f"transform(array({strip_spaces_sql(x)}), t -> CASE WHEN t RLIKE {literal(_DURATION)} THEN split(t, ':') END)"
    return f"CAST(coalesce(get(transform({split}, parts -> {total}), 0), 0) AS BIGINT)"


def locale_number(c: Column | str) -> Column:
    """pt-BR number as double: drop ``%`` and dots, comma to point; 0 on failure.

    A string argument is SQL text (a column name is SQL text too).
    """
    if isinstance(c, str):
        return F.expr(locale_number_sql(c))
    text = F.regexp_replace(F.translate(c, "%.", ""), ",", ".")
    text = F.regexp_replace(text, r"[^0-9.\-]", "")
    parsed = F.when(text.rlike(_PLAIN_NUMBER), text.try_cast("double"))
    return F.coalesce(parsed, F.lit(0.0))


def locale_integer(c: Column | str) -> Column:
    """pt-BR number rounded half to even to a whole count (bigint)."""
    if isinstance(c, str):
        return F.expr(locale_integer_sql(c))
    return F.coalesce(F.bround(locale_number(c), 0).try_cast("bigint"), F.lit(0)).cast("bigint")


def locale_percent(c: Column | str) -> Column:
    """pt-BR percentage as a fraction (``93,33%`` gives 0.9333)."""
    return locale_number(c) / F.lit(100.0)


def duration_seconds(c: Column | str) -> Column:
    """``S``, ``M:S`` or ``H:M:S`` to whole seconds; each part is truncated.

    Four or more parts, or any part that is not a number, give 0.  One regex
    test and positional picks, so the expression stays in generated code.
    """
    if isinstance(c, str):
        return F.expr(duration_seconds_sql(c))
    text = strip_spaces(c)
    parts = F.split(text, ":")
    n = F.size(parts)

    def part(i: int) -> Column:
        return F.trim(F.get(parts, i)).try_cast("double").try_cast("bigint")

    total = (
        F.when(n == 1, part(0))
        .when(n == 2, part(0) * 60 + part(1))
        .when(n == 3, part(0) * 3600 + part(1) * 60 + part(2))
    )
    return F.coalesce(F.when(text.rlike(_DURATION), total), F.lit(0)).cast("bigint")


def format_hms(c: Column | str) -> Column:
    """Seconds (null as 0, rounded half to even) as ``HH:MM:SS``, hours unbounded."""
    secs = F.bround(F.coalesce(_col(c).cast("double"), F.lit(0.0)), 0).cast("bigint")
    hours = F.floor(secs / 3600)
    minutes = F.floor(F.pmod(secs, F.lit(3600)) / 60)
    seconds = F.pmod(secs, F.lit(60))
    return F.format_string("%02d:%02d:%02d", hours, minutes, seconds)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, null when the denominator is 0 or null."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))


def export_round(c: Column, places: int) -> Column:
    """Round half to even at ``places`` decimals the way NumPy does (``rint``)."""
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)
