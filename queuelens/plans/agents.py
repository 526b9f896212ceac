"""Agent handling time per queue and per day.

``agent_queue_day`` takes each queue row's own measures (cells 37-43) after
the batch window, and the latest delivery wins per
``(operation, day, agent_id, team, queue)``.  ``agent_day`` sums the merged
queue rows per agent, team and day; its means are recomputed from the totals
and rounded half to even to whole seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.numbers import format_hms
from queuelens.operators.batches import filter_batch_window
from queuelens.operators.dedup import keep_latest
from queuelens.operators.releases import new_table
from queuelens.plans.layouts import agent_rows, with_batch_date
from queuelens.session import cut_lineage
from queuelens.sources.tables import dealt_report_rows, report_rows

AGENT_QUEUE_DAY_COLUMNS = (
    "operation", "day", "agent_id", "agent", "team", "queue", "calls", "avg_handle_s",
    "max_handle_s", "total_handle_s", "wrap_avg_s", "wrap_max_s", "wrap_total_s",
)
AGENT_DAY_COLUMNS = (
    "operation", "day", "agent_id", "agent", "team", "queues", "calls", "avg_handle_s",
    "max_handle_s", "total_handle_s", "wrap_avg_s", "wrap_max_s", "wrap_total_s",
)
AGENT_KEY = ["operation", "day", "agent_id", "team"]
AGENT_QUEUE_KEY = ["operation", "day", "agent_id", "team", "queue"]


def batch_agent_rows(rows: DataFrame) -> DataFrame:
    """Agent queue rows of each delivery inside its window, identical rows collapsed."""
    return collapsed_agent_rows(windowed_agent_rows(rows))


def collapsed_agent_rows(ag: DataFrame) -> DataFrame:
    """One row for identical agent rows of a file, the last.

    Hardly any row repeats, so collapsing before the shuffle would only fill a
    task's memory with most of its input. The rows are dealt by key first.
    """
    keys = [c for c in ag.columns if c != "row_no"]
    return ag.repartition(*AGENT_QUEUE_KEY).groupBy(*keys).agg(F.max("row_no").alias("row_no"))


def agent_queue_day(rows: DataFrame) -> DataFrame:
    """Merged agent-queue-day rows, latest delivery winning per key."""
    return merged_queue_days(windowed_agent_rows(rows))


def merged_queue_days(ag: DataFrame) -> DataFrame:
    """The merged table of each delivery's agent queue rows."""
    return keep_latest(with_batch_date(ag), AGENT_QUEUE_KEY).select(*AGENT_QUEUE_DAY_COLUMNS)


def windowed_agent_rows(rows: DataFrame) -> DataFrame:
    """Agent queue rows of each delivery inside its window.

    The window needs each delivery's first and last day, so the parsed rows are
    written once and read twice, instead of being parsed twice.
    """
    return filter_batch_window(cut_lineage(agent_rows(rows).drop("agent_raw")))


def sum_agent_day(queue_rows: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Agent-day rows from agent-queue rows: sums, maxima, distinct queues and
    whole-second means (0 when there are no calls)."""
    keys = [*extra_keys, *AGENT_KEY]
    agg = queue_rows.groupBy(*keys).agg(
        F.min("agent").alias("agent"),
        F.count_distinct("queue").alias("queues"),
        F.sum("calls").cast("bigint").alias("calls"),
        F.max("max_handle_s").cast("bigint").alias("max_handle_s"),
        F.sum("total_handle_s").cast("bigint").alias("total_handle_s"),
        F.max("wrap_max_s").cast("bigint").alias("wrap_max_s"),
        F.sum("wrap_total_s").cast("bigint").alias("wrap_total_s"),
    )

    def mean(total: str):
        return F.coalesce(
            F.bround(F.try_divide(F.col(total).cast("double"), F.when(F.col("calls") != 0, F.col("calls"))), 0),
            F.lit(0.0),
        ).cast("bigint")

    out = agg.withColumns({"avg_handle_s": mean("total_handle_s"), "wrap_avg_s": mean("wrap_total_s")})
    return out.select(*extra_keys, *AGENT_DAY_COLUMNS)


def agent_day(rows: DataFrame) -> DataFrame:
    """Agent workload per day from the merged agent-queue-day rows."""
    return sum_agent_day(agent_queue_day(rows))


def agent_day_reported(rows: DataFrame) -> DataFrame:
    """Agent-day totals as the agent report states them (cells 29-35).

    Blank queues are allowed, no batch window applies, and the latest delivery
    wins per ``(operation, day, agent_id, team)``.
    """
    ag = agent_rows(rows, allow_blank_queue=True, with_day_totals=True)
    per_batch = ag.groupBy("batch_id", *AGENT_KEY).agg(
        F.max("day_calls").cast("bigint").alias("calls"),
        F.max("day_total_handle_s").cast("bigint").alias("total_handle_s"),
        F.max("day_wrap_total_s").cast("bigint").alias("wrap_total_s"),
        F.count_distinct("queue").alias("queues"),
        F.max(F.struct("path", "row_no")).alias("_pos"),
    )
    per_batch = per_batch.select("*", "_pos.path", "_pos.row_no").drop("_pos")
    latest = keep_latest(with_batch_date(per_batch), AGENT_KEY)
    return latest.select(
        "operation", "day", "agent_id", "team", "calls", "total_handle_s", "wrap_total_s", "queues"
    )


def workforce_day(agent_days: DataFrame) -> DataFrame:
    """Per operation and day: calls, distinct agents, call-weighted mean handling."""
    agg = agent_days.groupBy("operation", "day").agg(
        F.sum("calls").cast("bigint").alias("calls"),
        F.count_distinct("agent_id").alias("agents"),
        F.sum(F.col("avg_handle_s") * F.col("calls")).alias("_weighted"),
    )
    avg = F.try_divide(F.col("_weighted").cast("double"), F.when(F.col("calls") != 0, F.col("calls")))
    return agg.select("operation", "day", "calls", "agents", avg.alias("avg_handle_s"))


# ---------------------------------------------------------------------------
# Jobs over a data folder


def build_agent_queue_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls, handling and wrap-up per agent, team, queue and day."""
    return new_table(agent_queue_day(dealt_report_rows(spark, data_dir)), "agent_queue_day", AGENT_QUEUE_KEY)


def build_agent_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agent workload per day, summed over the agent's queues."""
    return new_table(agent_day(dealt_report_rows(spark, data_dir)), "agent_day", AGENT_KEY)


def build_agent_day_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agent-day totals as reported, not summed from queues."""
    return agent_day_reported(report_rows(spark, data_dir))


def workforce_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agent calls, distinct agents and call-weighted mean handling per day."""
    return workforce_day(agent_day(report_rows(spark, data_dir)))


def format_durations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agent-day mean handling time printed as ``HH:MM:SS``."""
    days = agent_day(report_rows(spark, data_dir))
    return days.select(*AGENT_KEY, format_hms(F.col("avg_handle_s")).alias("avg_handle_hms"))


def dedup_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One agent-queue-day row per business key across all deliveries."""
    latest = keep_latest(with_batch_date(batch_agent_rows(report_rows(spark, data_dir))), AGENT_QUEUE_KEY)
    return latest.select("operation", "day", "agent_id", "team", "queue", "calls", "batch_id")
