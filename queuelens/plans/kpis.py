"""Indicators: agent-day with survey, daily KPIs, per-delivery period KPIs and
the agent dimension.

Satisfaction for the day indicators comes from the queue survey.  Only when no
volume day of an operation matches any queue-survey day are the dated agent
surveys rolled up to the day instead (the source is named either way).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from queuelens.functions.numbers import safe_ratio
from queuelens.functions.scores import INVALID
from queuelens.operators.dedup import keep_latest
from queuelens.operators.releases import new_table
from queuelens.plans import agents, csat, volume
from queuelens.plans.layouts import with_batch_date
from queuelens.sources.tables import dealt_report_rows

KPI_DAY_COLUMNS = (
    "operation", "day", "received", "answered", "abandoned", "answer_rate", "abandon_rate",
    "agents", "agent_calls", "avg_handle_s", "responses", "csat_mean", "has_csat", "csat_source",
)
KPI_PERIOD_COLUMNS = (
    "operation", "batch_id", "period_start", "period_end", "received", "answered", "abandoned",
    "answer_rate", "abandon_rate", "avg_wait_s", "agent_calls", "responses", "csat_mean",
    "csat_source",
)


def kpi_agent_day(agent_days: DataFrame, csat_agent_rows: DataFrame) -> DataFrame:
    """Agent-day rows with the agent's same-day survey measures (left join)."""
    dated = csat_agent_rows.where(F.col("day").isNotNull()).select(
        "operation", "day", "agent_id", "responses", "mean_score", "attainment"
    )
    joined = agent_days.join(dated, ["operation", "day", "agent_id"], "left")
    return joined.select(
        "operation", "day", "agent_id", "team", "calls", "avg_handle_s", "responses",
        "mean_score", "attainment",
    )


def kpi_day(volume_days: DataFrame, agent_days: DataFrame, csat_queue_days: DataFrame, csat_agent_rows: DataFrame) -> DataFrame:
    """Daily indicator row per operation: volume, workforce and satisfaction."""
    workforce = agents.workforce_day(agent_days).select(
        "operation", "day", F.col("agents"), F.col("calls").alias("agent_calls"), "avg_handle_s"
    )
    queue_sat = csat_queue_days.groupBy("operation", "day").agg(
        F.sum("responses").cast("bigint").alias("q_responses"),
        F.sum("score_sum").alias("q_score_sum"),
    )
    agent_sat = csat_agent_rows.where(F.col("day").isNotNull()).groupBy("operation", "day").agg(
        F.sum("responses").cast("bigint").alias("a_responses"),
        F.sum("score_sum").alias("a_score_sum"),
    )
    spine = volume_days.select(
        "operation", "day", "received", "answered", "abandoned", "answer_rate", "abandon_rate"
    )
    joined = (
        spine.join(workforce, ["operation", "day"], "left")
        .join(queue_sat, ["operation", "day"], "left")
        .join(agent_sat, ["operation", "day"], "left")
    )
    # Whether any day of the operation has queue-survey measures.  The spine
    # has one row per (operation, day), so a window over the operation holds
    # at most a few hundred rows and avoids re-running the joins.
    per_operation = Window.partitionBy("operation")
    joined = joined.withColumn("_queue_matches", F.max(F.col("q_responses").isNotNull()).over(per_operation))
    use_queue = F.col("_queue_matches")
    responses = F.when(use_queue, F.col("q_responses")).otherwise(F.col("a_responses"))
    score_sum = F.when(use_queue, F.col("q_score_sum")).otherwise(F.col("a_score_sum"))
    out = joined.withColumns({"responses": responses, "_score_sum": score_sum})
    out = out.withColumns(
        {
            "csat_mean": safe_ratio(F.col("_score_sum"), F.col("responses")),
            "has_csat": F.col("responses").isNotNull(),
            "csat_source": F.when(
                F.col("responses").isNotNull(),
                F.when(use_queue, F.lit("queue")).otherwise(F.lit("agent")),
            ),
        }
    )
    return out.select(*KPI_DAY_COLUMNS)


def kpi_period(rows: DataFrame) -> DataFrame:
    """One indicator row per delivery with volume days (after its window).

    Deliveries are not merged here: cumulative exports give overlapping
    periods, each kept as its own row.
    """
    return delivery_indicators(
        volume.batch_volume_days(rows), agents.windowed_agent_rows(rows), csat.batch_queue_survey(rows), csat.batch_agent_survey(rows)
    )


def delivery_indicators(days: DataFrame, agent_rows: DataFrame, queue_answers: DataFrame, agent_answers: DataFrame) -> DataFrame:
    """The indicators of :func:`kpi_period` from the parsed rows of each delivery."""
    vol = days.groupBy("operation", "batch_id").agg(
        F.min("day").alias("period_start"),
        F.max("day").alias("period_end"),
        F.coalesce(F.sum("received"), F.lit(0)).cast("bigint").alias("received"),
        F.coalesce(F.sum("answered"), F.lit(0)).cast("bigint").alias("answered"),
        F.coalesce(F.sum("abandoned"), F.lit(0)).cast("bigint").alias("abandoned"),
        F.sum(F.col("avg_wait_s") * F.col("answered")).alias("_wait_weighted"),
        F.sum("answered").alias("_answered_weight"),
    )
    vol = vol.withColumns(
        {
            "answer_rate": safe_ratio(F.col("answered"), F.col("received")),
            "abandon_rate": safe_ratio(F.col("abandoned"), F.col("received")),
            "avg_wait_s": safe_ratio(F.col("_wait_weighted"), F.col("_answered_weight")),
        }
    )
    calls = agents.collapsed_agent_rows(agent_rows).groupBy("batch_id").agg(
        F.sum("calls").cast("bigint").alias("agent_calls")
    )

    def batch_survey(detail: DataFrame, key: list[str], prefix: str) -> DataFrame:
        one = keep_latest(with_batch_date(detail), ["batch_id", *key])
        return one.where(F.col("score_class") != INVALID).groupBy("batch_id").agg(
            F.sum("quantity").cast("bigint").alias(f"{prefix}_responses"),
            F.sum("weighted_score").alias(f"{prefix}_score_sum"),
        )

    q = batch_survey(queue_answers, csat.CSAT_QUEUE_DETAIL_KEY, "q")
    a = batch_survey(agent_answers, csat.CSAT_AGENT_DETAIL_KEY, "a")
    out = vol.join(calls, "batch_id", "left").join(q, "batch_id", "left").join(a, "batch_id", "left")
    has_q = F.col("q_responses").isNotNull() & (F.col("q_responses") > 0)
    has_a = F.col("a_responses").isNotNull() & (F.col("a_responses") > 0)
    responses = F.when(has_q, F.col("q_responses")).when(has_a, F.col("a_responses"))
    score_sum = F.when(has_q, F.col("q_score_sum")).when(has_a, F.col("a_score_sum"))
    out = out.withColumns(
        {
            "responses": responses,
            "csat_mean": safe_ratio(score_sum, responses),
            "csat_source": F.when(has_q, F.lit("queue")).when(has_a, F.lit("agent")),
        }
    )
    return out.select(*KPI_PERIOD_COLUMNS)


def dim_agent(agent_queue_days: DataFrame, csat_details: DataFrame) -> DataFrame:
    """One row per (operation, agent_id) from handling and survey history."""
    handling = agent_queue_days.select("operation", "agent_id", "agent", "team")
    surveyed = csat_details.select("operation", "agent_id", "agent", F.lit(None).cast("string").alias("team"))
    both = handling.unionByName(surveyed)
    nonblank_team = F.when(F.trim(F.col("team")) != "", F.col("team"))
    out = both.groupBy("operation", "agent_id").agg(
        F.min("agent").alias("agent"), F.min(nonblank_team).alias("team")
    )
    return out.withColumn("team", F.coalesce(F.col("team"), F.lit("")))


# ---------------------------------------------------------------------------
# Jobs over a data folder


def build_kpi_agent_day(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = dealt_report_rows(spark, data_dir)
    return kpi_agent_day(agents.agent_day(rows), csat.csat_agent(csat.csat_agent_detail(rows)))


def build_kpi_day(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = dealt_report_rows(spark, data_dir)
    days = kpi_day(
        volume.volume_day(rows),
        agents.agent_day(rows),
        csat.csat_queue_day(csat.csat_queue_detail(rows)),
        csat.csat_agent(csat.csat_agent_detail(rows)),
    )
    return new_table(days, "kpi_day", ["operation", "day"])


def build_kpi_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi_period(dealt_report_rows(spark, data_dir))


def build_dim_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = dealt_report_rows(spark, data_dir)
    return new_table(dim_agent(agents.agent_queue_day(rows), csat.csat_agent_detail(rows)), "dim_agent", ["operation", "agent_id"])
