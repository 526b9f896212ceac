"""Overviews for managers: the monthly report, and the periods that reports are missing for."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuelens.functions.numbers import safe_ratio
from queuelens.plans import agents, csat, tickets, volume
from queuelens.session import cut_lineage, side_by_side
from queuelens.sources.tables import TICKET_FILE, dealt_report_rows, read_table


def missing_report_periods(covered: dict[str, DataFrame]) -> DataFrame:
    """The longest runs of days for which a report family of an operation has no figures.

    ``covered`` maps each family to ``operation, first_day, last_day`` ranges with
    figures. An operation's calendar runs from the first to the last day that any
    of its families covers; a family without any figure misses all of it.
    """
    ranges = reduce(
        DataFrame.unionByName,
        (df.where("first_day <= last_day").distinct().withColumn("family", F.lit(name)) for name, df in covered.items()),
    )
    calendar = ranges.groupBy("operation").agg(F.min("first_day").alias("start"), F.max("last_day").alias("end"))
    # The days before and after the calendar count as covered, so gaps at its ends lie between two ranges too.
    edges = calendar.withColumn("family", F.explode(F.array(*map(F.lit, covered)))).withColumn(
        "edge", F.explode(F.array(F.date_sub("start", 1), F.date_add("end", 1)))
    )
    known = ranges.unionByName(edges.select("operation", "family", F.col("edge").alias("first_day"), F.col("edge").alias("last_day")))
    earlier = Window.partitionBy("operation", "family").orderBy("first_day", "last_day").rowsBetween(Window.unboundedPreceding, -1)
    gaps = known.select(
        "operation",
        "family",
        F.date_add(F.max("last_day").over(earlier), 1).alias("first_day"),
        F.date_sub("first_day", 1).alias("last_day"),
    )
    days = F.date_diff("last_day", "first_day").cast("bigint") + 1
    return gaps.where("first_day <= last_day").withColumn("days", days)


def covered_periods(rows: DataFrame) -> dict[str, DataFrame]:
    """Ranges of days with figures of each report family, in the merged tables."""

    def single(days: DataFrame) -> DataFrame:
        return days.select("operation", F.col("day").alias("first_day"), F.col("day").alias("last_day"))

    surveyed = csat.csat_agent_detail(rows)
    return {
        "volume": single(volume.volume_day(rows)),
        "agent": single(agents.agent_day(rows)),
        "queue_survey": single(csat.csat_queue_detail(rows)),
        "agent_survey": surveyed.select(
            "operation", F.col("period_start").alias("first_day"), F.col("period_end").alias("last_day")
        ),
    }


def monthly_report(volume_days: DataFrame, agent_days: DataFrame, queue_survey: DataFrame, ticket_rows: DataFrame) -> DataFrame:
    """Contacts, workload, satisfaction and tickets of each operation's month side by side.

    Takes merged tables, in which overlapping deliveries count once. Ratios come
    from the month's sums. Columns of a source without rows in a month are null.
    """
    month = ["operation", "month"]

    def monthly(df: DataFrame, day: str, *sums) -> DataFrame:
        return df.where(F.col(day).isNotNull()).groupBy("operation", F.date_format(day, "yyyy-MM").alias("month")).agg(*sums)

    parts = [
        monthly(volume_days, "day", F.count_distinct("day").alias("days"), *(F.sum(c).alias(c) for c in ("received", "answered", "abandoned"))),
        monthly(
            agent_days, "day", F.count_distinct("agent_id").alias("agents"),
            F.sum("calls").alias("agent_calls"), F.sum("total_handle_s").alias("handled"),
        ),
        monthly(queue_survey, "day", F.sum("responses").alias("responses"), F.sum("score_sum").alias("score_sum")),
        monthly(
            ticket_rows.withColumn("operation", tickets.operation_of(F.col("source_file"))), "created_day",
            F.count("*").alias("tickets"), F.count_if("same_day_close").alias("same_day"),
        ),
    ]
    both = reduce(lambda left, right: left.join(right, month, "full_outer"), parts)

    def ratio(part: str, whole: str, name: str):
        return safe_ratio(F.col(part), F.col(whole)).alias(name)

    return both.select(
        *month, "days", "received", "answered", "abandoned",
        ratio("answered", "received", "answer_rate"), ratio("abandoned", "received", "abandon_rate"),
        "agents", "agent_calls", ratio("handled", "agent_calls", "avg_handle_s"),
        "responses", ratio("score_sum", "responses", "csat_mean"),
        "tickets", ratio("same_day", "tickets", "same_day_rate"),
    )


# ---------------------------------------------------------------------------
# Jobs over a data folder


def missing_report_periods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date ranges that each operation must export again, per report family."""
    covered = covered_periods(dealt_report_rows(spark, data_dir))
    # The ranges are read for the calendar and for the gaps, but the reports are parsed once.
    held = side_by_side(lambda df: cut_lineage(df.distinct()), covered.values())
    return missing_report_periods(dict(zip(covered, held)))


def monthly_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly management report of every operation."""
    rows = dealt_report_rows(spark, data_dir)
    return monthly_report(
        volume.volume_day(rows),
        agents.agent_day(rows),
        csat.csat_queue_day(csat.csat_queue_detail(rows)),
        tickets.ticket_history(read_table(spark, data_dir, TICKET_FILE)),
    )
