"""Column-cleansing jobs: every distinct raw text of a report column and its
cleansed value.

These expose the value rules (labels, agent identity, pt-BR numbers,
durations, calendar columns) as tables, so a data team can review how each raw
spelling in the archive is read.  All of them are one projection, a
``distinct`` (partial aggregate) and native expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.dates import calendar_columns
from queuelens.functions.numbers import duration_seconds, locale_integer, locale_number
from queuelens.functions.text import agent_identity, clean_label
from queuelens.plans import volume
from queuelens.plans.layouts import cell
from queuelens.sources.tables import report_rows

# Count cells of volume detail rows (day measures, then queue measures).
VOLUME_COUNT_CELLS = (37, 38, 41, 43, 45, 97, 98, 101, 103, 105)
# Duration cells of agent rows (agent-day totals, then queue measures).
AGENT_DURATION_CELLS = (30, 31, 32, 33, 34, 35, 38, 39, 40, 41, 42, 43)
# Label cells of agent rows: team, agent, queue.
AGENT_LABEL_CELLS = (12, 20, 36)


def _distinct_cells(rows: DataFrame, family: str, min_width: int, positions: tuple[int, ...]) -> DataFrame:
    picked = rows.where((F.col("family") == family) & (F.size("cells") >= min_width))
    texts = picked.select(F.explode(F.array(*[cell(i) for i in positions])).alias("raw"))
    return texts.where(F.col("raw").isNotNull()).distinct()


def clean_labels(rows: DataFrame) -> DataFrame:
    raw = _distinct_cells(rows, "agent", 44, AGENT_LABEL_CELLS)
    return raw.select("raw", clean_label(F.col("raw")).alias("clean"))


def agent_identities(rows: DataFrame) -> DataFrame:
    agent = rows.where((F.col("family") == "agent") & (F.size("cells") >= 44)).select(cell(20).alias("raw"))
    survey = rows.where((F.col("family") == "agent_survey") & (F.size("cells") >= 18)).select(
        cell(7).alias("raw")
    )
    raw = agent.unionByName(survey).where(F.col("raw").isNotNull()).distinct()
    return raw.select("raw", agent_identity(F.col("raw")).alias("agent_id"))


def locale_numbers(rows: DataFrame) -> DataFrame:
    raw = _distinct_cells(rows, "volume", 126, VOLUME_COUNT_CELLS)
    return raw.select("raw", locale_number(F.col("raw")).alias("number"), locale_integer(F.col("raw")).alias("integer"))


def durations(rows: DataFrame) -> DataFrame:
    raw = _distinct_cells(rows, "agent", 44, AGENT_DURATION_CELLS)
    return raw.select("raw", duration_seconds(F.col("raw")).alias("seconds"))


# ---------------------------------------------------------------------------
# Jobs over a data folder


def clean_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct agent, team and queue text of the agent reports, cleaned."""
    return clean_labels(report_rows(spark, data_dir))


def agent_identity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agent id of every distinct display name in agent and survey reports."""
    return agent_identities(report_rows(spark, data_dir))


def clean_locale_numbers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct count text of volume rows read as a pt-BR number."""
    return locale_numbers(report_rows(spark, data_dir))


def clean_durations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct duration text of agent rows in whole seconds."""
    return durations(report_rows(spark, data_dir))


def calendar_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, day of month and year-month of every volume day."""
    days = volume.volume_day(report_rows(spark, data_dir)).select("operation", "day")
    return calendar_columns(days)
