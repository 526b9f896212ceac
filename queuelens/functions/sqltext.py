"""Column expressions written as Spark SQL text.

The cell parsers are nested trees of string, regex and cast functions.
Building such a tree call by call through the Python API costs one JVM round
trip per node, which dominates planning when a job types dozens of cells.
The same expression written as SQL text is parsed by the JVM in one call.
Helpers here quote regex and string literals for that text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def name(column: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + column.replace("`", "``") + "`"


def expr(sql: str) -> Column:
    return F.expr(sql)
