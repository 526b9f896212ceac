"""Streaming ingest of drop-folder files into the agent-day warehouse table.

Which files belong together depends on the order of their modification times,
and the stream may offer them in any other order. So a run has two steps:

1. The stream registers every new report file with its content, one folder per
   micro-batch. A micro-batch that is run again replaces its own folder.
2. When the run has read all files that are there, every position in the order is
   final, and the complete deliveries are released: their rows are archived, their
   agent days upserted into the table, and their files recorded as consumed.

Only deliveries that were not released before, or that a late file has moved, are
released, together with the later ones of their operation, so newer deliveries
win. Files of incomplete deliveries wait for a later run. A run that breaks off
can be repeated: what it had written is written again with the same values.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.operators.batches import EXPLICIT_DAY, report_day_parameter
from queuelens.operators.dedup import keep_latest
from queuelens.operators.loads import create_loaded, read_loaded, table_exists, upsert_loaded
from queuelens.operators.sinks import as_text
from queuelens.plans import agents
from queuelens.plans.deliveries import loose_report_files, paired_reports
from queuelens.session import checkpoint_dir, cut_lineage
from queuelens.sources.reports import scan_csv_rows
from queuelens.sources.tables import DROP_FILE, STORED_AGENT_DAY, read_table, table_path

FILE_SCHEMA = "path string, modified_at timestamp, size_bytes bigint, content binary"
REGISTERED = "path string, modified_at timestamp, operation string, family string, content binary, epoch bigint"
CONSUMED = "path string, delivery int, released_at timestamp"


def drop_file_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored drop-file table of ``data_dir`` read as a stream of files.

    A stream's plain path must be a folder. The braces make it a pattern, which
    fits a table stored as one file as well.
    """
    return (
        spark.readStream.schema(FILE_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(table_path(data_dir, f"{{{DROP_FILE}}}"))
    )


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The state table at ``path``, empty before its first write."""
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def register_files(files: DataFrame, epoch: int, state_dir: str) -> None:
    """Keep the new loose report files of one micro-batch; known paths are left out."""
    registered = os.path.join(state_dir, "files")
    known = _read(files.sparkSession, registered, REGISTERED).where(F.col("epoch") != epoch).select("path")
    reports = loose_report_files(files).join(files.select("path", "content"), "path")
    fresh = reports.dropDuplicates(["path"]).join(known, "path", "left_anti")
    fresh.write.mode("overwrite").parquet(os.path.join(registered, f"epoch={epoch}"))


def moved_deliveries(files: DataFrame, consumed: DataFrame) -> DataFrame:
    """Files of the complete deliveries to release: ``path, operation, family, delivery``.

    These are the deliveries whose files were not consumed in the same place
    before, and all later ones of their operation.
    """
    paired = paired_reports(files).where("delivery is not null").select("path", "operation", "family", "delivery")
    last = consumed.groupBy("path").agg(F.max_by("delivery", "released_at").alias("delivery"))
    first = paired.join(last, ["path", "delivery"], "left_anti").groupBy("operation").agg(F.min("delivery").alias("first"))
    return paired.join(first, "operation").where("delivery >= first").drop("first")


def delivery_rows(contents: DataFrame) -> DataFrame:
    """Raw rows of deliveries (``path, operation, family, delivery, content``).

    Each delivery is a batch, labelled by the one day that its agent survey names,
    so the usual window of days applies. Without such a day no window does.
    """
    placed = contents.drop("content")
    rows = scan_csv_rows(contents).where(F.col("error").isNull()).join(placed, "path")
    params = report_day_parameter(rows.where(F.col("family") == "agent_survey")).where(F.col("status") == EXPLICIT_DAY)
    label = params.join(placed, "path").groupBy("operation", "delivery").agg(F.max("day").alias("label"))
    number = F.lpad(F.col("delivery").cast("string"), 9, "0")
    batch_id = F.concat_ws("/", "operation", number, F.coalesce(F.date_format("label", "yyyy-MM-dd"), F.lit("undated")))
    labelled = rows.join(label, ["operation", "delivery"], "left").withColumn("batch_id", batch_id)
    return labelled.select("operation", "batch_id", "family", "path", "row_no", "cells")


def release_deliveries(spark: SparkSession, state_dir: str) -> None:
    """Load the complete deliveries among the registered files into the agent-day table."""
    consumed, archive = os.path.join(state_dir, "consumed"), os.path.join(state_dir, "archive")
    files = _read(spark, os.path.join(state_dir, "files"), REGISTERED)
    due = cut_lineage(moved_deliveries(files.drop("content", "epoch"), _read(spark, consumed, CONSUMED)))
    if due.isEmpty():
        return
    rows = cut_lineage(delivery_rows(files.select("path", "content").join(due, "path")))
    archived = _read(spark, archive, "path string").distinct()
    rows.join(archived, "path", "left_anti").write.mode("append").parquet(archive)
    days = keep_latest(agents.agent_day(rows), agents.AGENT_KEY, ("calls", "team", "agent"))
    upsert_loaded(as_text(days), os.path.join(state_dir, "stored"), agents.AGENT_KEY, "day")
    due.select("path", "delivery", F.current_timestamp().alias("released_at")).write.mode("append").parquet(consumed)


def typed_result(stored: DataFrame) -> DataFrame:
    """The stored text table with typed day and counts."""
    return stored.select(
        "operation",
        F.try_to_date(F.col("day"), "yyyy-MM-dd").alias("day"),
        "agent_id",
        "team",
        F.col("calls").try_cast("bigint").alias("calls"),
        F.col("total_handle_s").try_cast("bigint").alias("total_handle_s"),
    )


def run_drop_folder_ingest(spark: SparkSession, files: DataFrame, stored: DataFrame, state_dir: str) -> DataFrame:
    """Ingest all files that the stream ``files`` offers now and return the agent-day table.

    The first run starts the table from ``stored``. Running again with the same
    ``state_dir`` resumes from its checkpoint and adds nothing twice.
    """
    table = os.path.join(state_dir, "stored")
    if not table_exists(spark, table):
        create_loaded(stored, table, "day")
    query = (
        files.writeStream.foreachBatch(lambda batch, epoch: register_files(batch, epoch, state_dir))
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    release_deliveries(spark, state_dir)
    return typed_result(read_loaded(spark, table))


def drop_folder_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the drop files of ``data_dir`` into its stored agent-day table.

    The stream's state lives in a new folder under the session's checkpoint
    folder.
    """
    state_dir = os.path.join(checkpoint_dir(spark), f"drop-folder-{uuid.uuid4().hex}")
    stored = read_table(spark, data_dir, STORED_AGENT_DAY)
    return run_drop_folder_ingest(spark, drop_file_stream(spark, data_dir), stored, state_dir)
