"""Satisfaction surveys by agent and by queue.

The agent survey has no date column: its period comes from the ISO dates in
the file's first eight rows, and its day is set only for a one-day period
(so ``day`` may be null and a null day is a key value of its own).  A file
without a period, or whose period leaves the delivery's label window, is
dropped whole.  The queue survey carries its day in cell 10.

Detail rows keep invalid answers (class ``invalid``); the measures count valid
scores only: responses, positive, neutral, negative, the score sum, mean score,
attainment (mean / 5) and, at agent grain, the class shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.scores import (
    INVALID,
    answer_score,
    resummed_measures,
    score_class,
    survey_measures,
    survey_ratios,
)
from queuelens.operators.batches import report_period, window_columns
from queuelens.operators.dedup import keep_latest
from queuelens.operators.releases import new_table
from queuelens.plans.layouts import agent_survey_rows, queue_survey_rows, with_batch_date
from queuelens.sources.tables import report_rows

CSAT_AGENT_DETAIL_COLUMNS = (
    "operation", "day", "period_start", "period_end", "agent_id", "agent", "script",
    "question", "answer", "quantity", "score", "score_class", "weighted_score",
)
CSAT_AGENT_DETAIL_KEY = [
    "operation", "day", "period_start", "period_end", "agent_id", "script", "question", "answer",
]
CSAT_QUEUE_DETAIL_COLUMNS = (
    "operation", "day", "queue", "script", "question", "answer", "quantity", "score",
    "score_class", "weighted_score",
)
CSAT_QUEUE_DETAIL_KEY = ["operation", "day", "queue", "script", "question", "answer"]
CSAT_AGENT_KEY = ["operation", "day", "period_start", "period_end", "agent_id"]
CSAT_QUEUE_DAY_KEY = ["operation", "day", "queue"]
MEASURES = ("responses", "positive", "neutral", "negative", "score_sum", "mean_score", "attainment")
SHARES = ("positive_share", "neutral_share", "negative_share")


def scored(df: DataFrame) -> DataFrame:
    """Add ``score``, ``score_class`` and ``weighted_score`` (0 when invalid)."""
    df = df.withColumn("score", answer_score("answer"))
    df = df.withColumn("score_class", score_class("score"))
    weighted = F.when(F.col("score_class") == INVALID, F.lit(0.0)).otherwise(
        F.col("score") * F.col("quantity")
    )
    return df.withColumn("weighted_score", weighted.cast("double"))


def survey_files_in_window(rows: DataFrame) -> DataFrame:
    """Agent-survey files with a period inside their delivery window.

    ``path, batch_id, period_start, period_end, single_day``.  A delivery
    without a label window accepts any period; there is no history bypass.
    """
    files = rows.where(F.col("family") == "agent_survey").select("batch_id", "path").distinct()
    # The period comes from every header row of the file, whatever its family tag.
    periods = report_period(rows)
    joined = files.join(periods, "path", "inner").withColumns(window_columns("batch_id"))
    has_window = F.col("window_start").isNotNull() & F.col("window_end").isNotNull()
    inside = (F.col("period_start") >= F.col("window_start")) & (F.col("period_end") <= F.col("window_end"))
    return joined.where(~has_window | inside).select(
        "path", "batch_id", "period_start", "period_end", "single_day"
    )


def batch_agent_survey(rows: DataFrame) -> DataFrame:
    """Scored agent-survey answers of each delivery (before the merge)."""
    answers = agent_survey_rows(rows)
    files = survey_files_in_window(rows).drop("batch_id")
    joined = answers.join(files, "path", "inner")
    joined = joined.withColumn("day", F.when(F.col("single_day"), F.col("period_start")))
    return scored(joined).drop("single_day")


def csat_agent_detail(rows: DataFrame) -> DataFrame:
    """Agent-survey detail, latest delivery winning per key."""
    return merged_agent_answers(batch_agent_survey(rows))


def merged_agent_answers(answers: DataFrame) -> DataFrame:
    """The merged table of each delivery's agent-survey answers."""
    return keep_latest(with_batch_date(answers), CSAT_AGENT_DETAIL_KEY).select(*CSAT_AGENT_DETAIL_COLUMNS)


def _valid(df: DataFrame) -> DataFrame:
    return df.where(F.col("score_class") != INVALID)


def csat_agent(detail: DataFrame) -> DataFrame:
    """Survey measures per (operation, day, period, agent); null day groups apart."""
    agg = _valid(detail).groupBy(*CSAT_AGENT_KEY).agg(*survey_measures())
    return survey_ratios(agg, with_shares=True).select(*CSAT_AGENT_KEY, *MEASURES[:5], *MEASURES[5:], *SHARES)


def csat_agent_period(detail: DataFrame) -> DataFrame:
    keys = ["operation", "period_start", "period_end", "agent_id"]
    agg = _valid(detail).groupBy(*keys).agg(*survey_measures())
    return survey_ratios(agg).select(*keys, *MEASURES)


def csat_period(detail: DataFrame) -> DataFrame:
    keys = ["operation", "period_start", "period_end"]
    agg = _valid(detail).groupBy(*keys).agg(*survey_measures())
    return survey_ratios(agg).select(*keys, *MEASURES)


def batch_queue_survey(rows: DataFrame) -> DataFrame:
    """Scored queue-survey answers of each delivery (before the merge)."""
    return scored(queue_survey_rows(rows))


def csat_queue_detail(rows: DataFrame) -> DataFrame:
    """Queue-survey detail, latest delivery winning per key."""
    return merged_queue_answers(batch_queue_survey(rows))


def merged_queue_answers(answers: DataFrame) -> DataFrame:
    """The merged table of each delivery's queue-survey answers."""
    return keep_latest(with_batch_date(answers), CSAT_QUEUE_DETAIL_KEY).select(*CSAT_QUEUE_DETAIL_COLUMNS)


def csat_queue_day(detail: DataFrame) -> DataFrame:
    """Survey measures per (operation, day, queue)."""
    keys = ["operation", "day", "queue"]
    # Queues are compared trimmed and case-insensitively; the display text is
    # the smallest spelling of the group.
    valid = _valid(detail).withColumn("_queue_key", F.upper(F.trim(F.col("queue"))))
    agg = valid.groupBy("operation", "day", "_queue_key").agg(
        F.min("queue").alias("queue"), *survey_measures()
    )
    return survey_ratios(agg).select(*keys, *MEASURES)


def csat_day(detail: DataFrame) -> DataFrame:
    """Queue-survey measures per (operation, day)."""
    keys = ["operation", "day"]
    agg = _valid(detail).groupBy(*keys).agg(*survey_measures())
    return survey_ratios(agg).select(*keys, *MEASURES)


def kpi_agent_period(csat_agent_rows: DataFrame) -> DataFrame:
    """Agent survey sums re-summed to (operation, period, agent)."""
    keys = ["operation", "period_start", "period_end", "agent_id"]
    agg = csat_agent_rows.groupBy(*keys).agg(*resummed_measures())
    return survey_ratios(agg).select(*keys, *MEASURES)


# ---------------------------------------------------------------------------
# Jobs over a data folder


def build_csat_agent_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_table(csat_agent_detail(report_rows(spark, data_dir)), "csat_agent_detail", CSAT_AGENT_DETAIL_KEY)


def build_csat_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_table(csat_agent(csat_agent_detail(report_rows(spark, data_dir))), "csat_agent", CSAT_AGENT_KEY)


def build_csat_agent_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return csat_agent_period(csat_agent_detail(report_rows(spark, data_dir)))


def build_csat_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return csat_period(csat_agent_detail(report_rows(spark, data_dir)))


def build_csat_queue_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return csat_queue_detail(report_rows(spark, data_dir))


def build_csat_queue_day(spark: SparkSession, data_dir: str) -> DataFrame:
    days = csat_queue_day(csat_queue_detail(report_rows(spark, data_dir)))
    return new_table(days, "csat_queue_day", CSAT_QUEUE_DAY_KEY)


def build_csat_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return csat_day(csat_queue_detail(report_rows(spark, data_dir)))


def build_kpi_agent_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi_agent_period(csat_agent(csat_agent_detail(report_rows(spark, data_dir))))


def filter_csat_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agent-survey files kept by the period check, with their period."""
    return survey_files_in_window(report_rows(spark, data_dir)).select(
        "path", "period_start", "period_end"
    )


def report_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period of every report file from the ISO dates in its first eight rows."""
    return report_period(report_rows(spark, data_dir))


def score_responses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and class of every distinct survey answer text."""
    from queuelens.functions.text import strip_spaces
    from queuelens.plans.layouts import cell

    rows = report_rows(spark, data_dir)
    agent_answers = rows.where((F.col("family") == "agent_survey") & (F.size("cells") >= 18)).select(
        cell(16).alias("a")
    )
    queue_answers = rows.where((F.col("family") == "queue_survey") & (F.size("cells") >= 25)).select(
        cell(21).alias("a")
    )
    answers = agent_answers.unionByName(queue_answers).select(
        strip_spaces(F.col("a")).alias("answer")
    ).where(F.col("answer").isNotNull()).distinct()
    out = answers.withColumn("score", answer_score(F.col("answer")))
    out = out.withColumn("score_class", score_class(F.col("score")))
    return out.withColumn("valid", F.col("score_class") != INVALID)
