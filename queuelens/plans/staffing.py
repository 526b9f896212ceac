"""Agents and queues over time: fair handling times, team history, and the contacts to staff for."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuelens.functions.keys import key_part
from queuelens.functions.numbers import safe_ratio
from queuelens.plans import agents, volume
from queuelens.sources.tables import dealt_report_rows, report_rows

HISTORY_DAYS = 28
FORECAST_DAYS = 14
FORECAST_AS_OF = dt.date(2026, 6, 7)


def agent_handling_index(queue_rows: DataFrame) -> DataFrame:
    """Each agent's monthly mean handling time against the time usual for the queues served.

    ``queue_rows`` are agent-queue days. A queue's usual time is that of all its
    calls in the operation and month; the agent expects the mean of these times
    by own calls. An index above 1 means slower than usual. Rows without calls
    don't count.
    """
    month = ["operation", "month"]
    served = (
        queue_rows.where("calls > 0")
        .groupBy("operation", F.date_format("day", "yyyy-MM").alias("month"), "agent_id", key_part(F.col("queue")).alias("queue"))
        .agg(F.sum("calls").alias("calls"), F.coalesce(F.sum("total_handle_s"), F.lit(0)).alias("handled"))
    )
    whole_queue = Window.partitionBy(*month, "queue")
    usual = F.sum("handled").over(whole_queue) / F.sum("calls").over(whole_queue)
    sums = served.withColumn("expected", F.col("calls") * usual).groupBy(*month, "agent_id").agg(
        F.sum("calls").alias("calls"), F.sum("handled").alias("handled"), F.sum("expected").alias("expected")
    )
    return sums.select(
        *month,
        "agent_id",
        "calls",
        safe_ratio(F.col("handled"), F.col("calls")).alias("avg_handle_s"),
        safe_ratio(F.col("expected"), F.col("calls")).alias("expected_handle_s"),
        safe_ratio(F.col("handled"), F.col("expected")).alias("handling_index"),
    )


def agent_team_history(agent_days: DataFrame) -> DataFrame:
    """When each agent worked in which team, one row per unbroken stint.

    The team of a day is the one with the most calls, the first by name on a tie.
    Days without a row don't interrupt a stint, and a blank team is a team too.
    """
    teams = agent_days.groupBy("operation", "agent_id", "day", key_part(F.col("team")).alias("team")).agg(
        F.coalesce(F.sum("calls"), F.lit(0)).alias("calls")
    )
    main = teams.groupBy("operation", "agent_id", "day").agg(
        F.min_by(F.struct("team", "calls"), F.struct(-F.col("calls"), F.col("team"))).alias("main")
    )
    agent = Window.partitionBy("operation", "agent_id")
    by_day = agent.orderBy("day")
    moved = F.coalesce(F.col("team") != F.lag("team").over(by_day), F.lit(False)).cast("int")
    stints = (
        main.select("operation", "agent_id", "day", "main.*")
        .withColumn("moved", moved)
        .withColumn("stint", F.sum("moved").over(by_day))
        .groupBy("operation", "agent_id", "stint", "team")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("days"),
            F.sum("calls").alias("calls"),
        )
    )
    return stints.withColumn("current", F.col("stint") == F.max("stint").over(agent)).select(
        "operation", "agent_id", "first_day", "last_day", "team", "days", "calls", "current"
    )


def forecast_queue_day(queue_days: DataFrame, as_of: dt.date) -> DataFrame:
    """Contacts expected in each queue on each of the 14 days after ``as_of``.

    ``queue_days`` is the daily volume per queue; only the 28 days up to ``as_of``
    are read. Four weeks hold just four days of each weekday, so the queue's own
    mean on a weekday is averaged with its level times the weekday's share in the
    whole operation. That share alone serves weekdays without figures of the queue.
    """
    last = F.lit(as_of)
    queue = ["operation", "queue"]
    history = (
        queue_days.where(F.col("day").between(F.date_sub(last, HISTORY_DAYS - 1), last))
        .groupBy("operation", key_part(F.col("queue")).alias("queue"), "day")
        .agg(F.sum("received").alias("received"))
        .withColumn("weekday", F.weekday("day"))
    )
    known = history.where("received is not null")
    overall = known.groupBy("operation").agg(F.avg("received").alias("overall"))
    weekdays = known.groupBy("operation", "weekday").agg(F.avg("received").alias("mean")).join(overall, "operation")
    weekdays = weekdays.select("operation", "weekday", safe_ratio(F.col("mean"), F.col("overall")).alias("share"))
    own = known.groupBy(*queue, "weekday").agg(
        F.avg("received").alias("own"), F.sum("received").alias("received"), F.count("*").alias("days")
    )
    levels = own.join(weekdays, ["operation", "weekday"]).groupBy(*queue).agg(
        safe_ratio(F.sum("received"), F.sum(F.col("share") * F.col("days"))).alias("level")
    )
    ahead = F.sequence(F.date_add(last, 1), F.date_add(last, FORECAST_DAYS))
    days = history.select(*queue).distinct().withColumn("day", F.explode(ahead)).withColumn("weekday", F.weekday("day"))
    shared = F.coalesce(F.col("level") * F.col("share"), F.lit(0.0))
    return (
        days.join(levels, queue, "left")
        .join(weekdays, ["operation", "weekday"], "left")
        .join(own, [*queue, "weekday"], "left")
        .select(*queue, "day", ((F.coalesce("own", shared) + shared) / 2).alias("expected_received"))
    )


# ---------------------------------------------------------------------------
# Jobs over a data folder


def agent_handling_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly handling index of every agent."""
    return agent_handling_index(agents.agent_queue_day(dealt_report_rows(spark, data_dir)))


def agent_team_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team stints of every agent."""
    return agent_team_history(agents.agent_day(dealt_report_rows(spark, data_dir)))


def forecast_queue_day_job(spark: SparkSession, data_dir: str, as_of: dt.date = FORECAST_AS_OF) -> DataFrame:
    """Contacts expected per queue in the two weeks after ``as_of``."""
    return forecast_queue_day(volume.volume_queue_day(report_rows(spark, data_dir)), as_of)
