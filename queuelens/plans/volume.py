"""Daily contact volume, overall and per queue.

Built from the archived volume reports of every delivery in one plan:
status overlay and batch filters per delivery, then the latest delivery wins
per ``(operation, day)`` (or ``(operation, day, queue)``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.numbers import safe_ratio
from queuelens.operators.batches import filter_batch_window, trim_idle_tail
from queuelens.operators.dedup import keep_latest
from queuelens.operators.releases import new_table
from queuelens.plans.layouts import (
    day_activity,
    overlay_status,
    status_lines,
    volume_day_rows,
    volume_queue_rows,
    with_batch_date,
)
from queuelens.session import cut_lineage
from queuelens.sources.tables import report_rows

VOLUME_DAY_COLUMNS = (
    "operation", "day", "received", "answered", "completed", "cancelled", "abandoned",
    "false_attempts", "service_closed", "transfers", "overflow", "answer_rate",
    "abandon_rate", "batch_id",
)
VOLUME_DAY_KEY = ["operation", "day"]
VOLUME_QUEUE_KEY = ["operation", "day", "queue"]
VOLUME_QUEUE_COLUMNS = (
    "operation", "day", "queue", "received", "answered", "completed", "transfers",
    "overflow", "false_attempts", "cancelled", "service_closed", "avg_wait_s",
    "total_handle_s", "answer_rate", "abandon_rate",
)


def overlaid_days(rows: DataFrame) -> DataFrame:
    """Per delivery file and day: day counts after the status overlay."""
    return overlay_status(volume_day_rows(rows), status_lines(rows))


def batch_volume_days(rows: DataFrame) -> DataFrame:
    """Per-delivery volume days after the idle-tail trim and the batch window.

    This is the volume day table *before* the keyed merge. Trim and window each
    need the days of a whole delivery, so the parsed days are written once
    instead of being parsed for every use.
    """
    days = cut_lineage(overlaid_days(rows))
    days = trim_idle_tail(days, day_activity())
    return filter_batch_window(days)


def volume_day(rows: DataFrame) -> DataFrame:
    """Merged daily volume: one row per (operation, day), latest delivery winning."""
    return merged_days(batch_volume_days(rows))


def merged_days(batch_days: DataFrame) -> DataFrame:
    """The merged table of per-delivery volume days."""
    return with_day_rates(keep_latest(with_batch_date(batch_days), VOLUME_DAY_KEY))


def with_day_rates(latest: DataFrame) -> DataFrame:
    """The published columns of merged volume days."""
    out = latest.withColumns(
        {
            "answer_rate": safe_ratio(F.col("answered"), F.col("received")),
            "abandon_rate": safe_ratio(F.col("abandoned"), F.col("received")),
        }
    )
    return out.select(*VOLUME_DAY_COLUMNS)


def batch_queue_days(rows: DataFrame) -> DataFrame:
    """Per-delivery queue days inside the batch window (before the merge), parsed once."""
    return filter_batch_window(cut_lineage(volume_queue_rows(rows)))


def volume_queue_day(rows: DataFrame) -> DataFrame:
    """Merged daily volume per queue, latest delivery winning per key."""
    return with_queue_rates(keep_latest(with_batch_date(batch_queue_days(rows)), VOLUME_QUEUE_KEY))


def with_queue_rates(latest: DataFrame) -> DataFrame:
    """The published columns of merged volume days per queue."""
    out = latest.withColumns(
        {
            "answer_rate": safe_ratio(F.col("answered"), F.col("received")),
            "abandon_rate": safe_ratio(F.col("cancelled"), F.col("received")),
        }
    )
    return out.select(*VOLUME_QUEUE_COLUMNS)


# ---------------------------------------------------------------------------
# Jobs over a data folder


def build_volume_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume per operation with answer and abandon rates."""
    return new_table(volume_day(report_rows(spark, data_dir)), "volume_day", VOLUME_DAY_KEY)


def build_volume_queue_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume per queue per operation."""
    return new_table(volume_queue_day(report_rows(spark, data_dir)), "volume_queue_day", VOLUME_QUEUE_KEY)


def overlay_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery and day, counts after the status overlay (no window, no merge)."""
    days = overlaid_days(report_rows(spark, data_dir))
    latest = days.groupBy("batch_id", "day").agg(
        F.max(F.struct("path", "row_no", "answered", "cancelled", "false_attempts", "service_closed")).alias("_w")
    )
    return latest.select(
        "batch_id", "day",
        *[F.col(f"_w.{c}").alias(c) for c in ("answered", "cancelled", "false_attempts", "service_closed")],
    )


def trim_idle_tail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery, volume days up to its last day with activity."""
    days = trim_idle_tail(overlaid_days(report_rows(spark, data_dir)), day_activity())
    return days.select("batch_id", "day").distinct()


def filter_batch_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery, the volume days kept by its label window (history bypass applies)."""
    days = volume_day_rows(report_rows(spark, data_dir)).select("batch_id", "day").distinct()
    return filter_batch_window(days).select("batch_id", "day")


def batch_lineage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extracted volume day row with its batch date and reference month."""
    days = with_batch_date(batch_volume_days(report_rows(spark, data_dir)))
    per_day = days.select("batch_id", "day", "batch_date").distinct()
    first_month = per_day.groupBy("batch_id").agg(
        F.min(F.date_format("day", "yyyy-MM")).alias("_first_month")
    )
    out = per_day.join(first_month, "batch_id", "left")
    ref = F.coalesce(F.date_format("batch_date", "yyyy-MM"), F.col("_first_month"))
    return out.select("batch_id", "day", "batch_date", ref.alias("ref_month"))
