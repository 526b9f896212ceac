"""Delivered files and deliveries: scans, classification, pairing and checks.

The drop folders hold loose report exports.  These jobs fingerprint and
classify the files, split them into raw rows, pair them into deliveries by
modification order, check each delivery before import and archive the raw
rows so history can be replayed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuelens.operators.batches import (
    EXPLICIT_DAY,
    batch_windows,
    report_day_parameter,
    resolve_batch_date,
)
from queuelens.operators.loads import table_exists
from queuelens.plans import csat
from queuelens.session import checkpoint_dir, cut_lineage
from queuelens.sources.files import (
    FAMILY_FILE_NAMES,
    REQUIRED_FAMILIES,
    classify_report_files,
    family_of,
    file_manifest,
    file_name,
    folder_of,
    is_csv,
)
from queuelens.sources.reports import TICKET_SHEET, scan_csv_rows, scan_workbook_rows
from queuelens.sources.tables import DROP_FILE, IMPORTED_DAY, TICKET_FILE, read_table, report_rows

DROP_FOLDER = "entrada"


def operation_of(path_col: Column) -> Column:
    """The operation is the first folder of a path."""
    return F.regexp_extract(path_col, r"^([^/]*)/", 1)


def drop_rows(files: DataFrame) -> DataFrame:
    """Raw rows of classified report files: ``path, row_no, cells, error, family``."""
    classified = classify_report_files(files).where(F.col("family").isNotNull())
    rows = scan_csv_rows(files.join(classified.select("path"), "path", "left_semi"))
    return rows.join(classified, "path", "inner")


def loose_report_files(files: DataFrame) -> DataFrame:
    """Classified report files lying loose in an operation's drop folder."""
    loose = files.where(folder_of(F.col("path")).endswith("/" + DROP_FOLDER)).select(
        "path",
        "modified_at",
        operation_of(F.col("path")).alias("operation"),
        family_of(F.col("path"), F.col("content")).alias("family"),
    )
    return loose.where(F.col("family").isNotNull())


def paired_files(files: DataFrame) -> DataFrame:
    """Loose report files with their delivery number, or null while pending."""
    return paired_reports(loose_report_files(files))


def paired_reports(loose: DataFrame) -> DataFrame:
    """Add ``delivery`` to report files (``path, modified_at, operation, family``).

    Per operation and family, files are ranked by (modification time,
    lower-cased name); the i-th files of all families form delivery i, and
    there are as many deliveries as the smallest required family has files.
    The ranking window is per (operation, family): its size is the number of
    files waiting in one folder, not the number of report rows.
    """
    rank = F.row_number().over(
        Window.partitionBy("operation", "family").orderBy("modified_at", F.lower(file_name(F.col("path"))))
    )
    ranked = loose.withColumn("position", rank)
    counts = ranked.groupBy("operation", "family").agg(F.count(F.lit(1)).alias("files"))
    required = counts.where(F.col("family").isin(*REQUIRED_FAMILIES)).groupBy("operation").agg(
        F.min("files").alias("_min"), F.count(F.lit(1)).alias("_present")
    )
    deliveries = required.select(
        "operation",
        F.when(F.col("_present") == len(REQUIRED_FAMILIES), F.col("_min")).otherwise(F.lit(0)).alias("deliveries"),
    )
    out = ranked.join(deliveries, "operation", "left").withColumn(
        "deliveries", F.coalesce(F.col("deliveries"), F.lit(0))
    )
    return out.withColumn(
        "delivery", F.when(F.col("position") <= F.col("deliveries"), F.col("position"))
    ).drop("deliveries")


def assemble_batches(files: DataFrame) -> DataFrame:
    """Per (operation, family): files waiting, files paired into deliveries, pending."""
    paired = paired_files(files)
    out = paired.groupBy("operation", "family").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.count("delivery").cast("bigint").alias("paired"),
    )
    return out.withColumn("pending", (F.col("files") - F.col("paired")).cast("bigint"))


def discover_batches(rows: DataFrame) -> DataFrame:
    """Complete deliveries among archived folders, with one chosen file per family.

    Per (batch, family) the exact export file name wins, else the smallest
    path.  A batch is complete with volume, agent and agent-survey files; the
    queue survey is optional.  ``rank`` orders an operation's batches by batch
    date (unknown last) then batch id.
    """
    files = rows.where(F.col("family").isNotNull()).select("operation", "batch_id", "family", "path").distinct()
    exact = F.lit(False)
    for family, name in FAMILY_FILE_NAMES.items():
        exact = exact | ((F.col("family") == family) & (F.lower(file_name(F.col("path"))) == name.lower()))
    chosen = files.groupBy("operation", "batch_id", "family").agg(
        F.min(F.struct((~exact).alias("_not_exact"), F.col("path"))).alias("_c")
    )
    wide = chosen.groupBy("operation", "batch_id").agg(
        *[
            F.max(F.when(F.col("family") == fam, F.col("_c.path"))).alias(f"{fam}_path")
            for fam in ("volume", "agent", "agent_survey", "queue_survey")
        ]
    )
    complete = wide.where(
        F.col("volume_path").isNotNull() & F.col("agent_path").isNotNull() & F.col("agent_survey_path").isNotNull()
    )
    dated = complete.join(batch_windows(complete).select("batch_id", "batch_date"), "batch_id")
    order = Window.partitionBy("operation").orderBy(
        F.col("batch_date").isNull(), F.col("batch_date"), F.col("batch_id")
    )
    return dated.select(
        "operation", "batch_id", "batch_date", "volume_path", "agent_path", "agent_survey_path",
        "queue_survey_path", F.row_number().over(order).cast("bigint").alias("rank"),
    )


def audit_delivery(files: DataFrame) -> DataFrame:
    """Pre-import checks of every delivery folder.

    Errors: an unidentified ``.csv`` file; a required family with no file or
    several; several queue-survey files; an agent survey whose day parameter
    is not one explicit day.  A folder without errors gives one ``ok`` row
    carrying that day.
    """
    listed = files.select(
        "path",
        folder_of(F.col("path")).alias("folder"),
        family_of(F.col("path"), F.col("content")).alias("family"),
        is_csv(F.col("path")).alias("_csv"),
    )
    unidentified = listed.where(F.col("_csv") & F.col("family").isNull()).select(
        "folder", F.lit("unidentified_file").alias("rule"), "path"
    )
    per_family = listed.where(F.col("family").isNotNull()).groupBy("folder", "family").agg(
        F.count(F.lit(1)).alias("n")
    )
    folders = listed.select("folder").distinct()
    missing = None
    for fam in REQUIRED_FAMILIES:
        present = per_family.where(F.col("family") == fam).select("folder")
        m = folders.join(present, "folder", "left_anti").select(
            "folder", F.lit("missing_family").alias("rule"), F.lit(FAMILY_FILE_NAMES[fam]).alias("path")
        )
        missing = m if missing is None else missing.unionByName(m)
    repeated = listed.join(per_family.where(F.col("n") > 1), ["folder", "family"]).select(
        "folder", F.lit("repeated_family").alias("rule"), "path"
    )
    survey_files = listed.where(F.col("family") == "agent_survey")
    params = report_day_parameter(scan_csv_rows(files.join(survey_files.select("path"), "path", "left_semi")))
    survey = survey_files.join(params, "path", "left")
    not_explicit = survey.where(F.coalesce(F.col("status"), F.lit("")) != EXPLICIT_DAY).select(
        "folder", F.lit("day_not_explicit").alias("rule"), "path"
    )
    errors = unidentified.unionByName(missing).unionByName(repeated).unionByName(not_explicit)
    errors = errors.withColumn("day", F.lit(None).cast("date"))
    days = survey.where(F.col("status") == EXPLICIT_DAY).groupBy("folder").agg(F.max("day").alias("day"))
    ok = folders.join(errors.select("folder").distinct(), "folder", "left_anti").join(days, "folder", "left")
    ok = ok.select("folder", F.lit("ok").alias("rule"), F.lit(None).cast("string").alias("path"), "day")
    return errors.unionByName(ok)


def imported_days(ledger: DataFrame, survey_detail: DataFrame) -> DataFrame:
    """Days already imported per operation: the import ledger (status ok,
    latest import) preferred over dated agent surveys."""
    from_ledger = ledger.where(F.col("status") == "ok").groupBy("operation", "day").agg(
        F.max("imported_at").alias("imported_at")
    ).withColumn("source", F.lit("ledger"))
    from_survey = survey_detail.where(F.col("day").isNotNull()).select("operation", "day").distinct()
    only_survey = from_survey.join(from_ledger, ["operation", "day"], "left_anti").select(
        "operation", "day", F.lit("survey").alias("source"), F.lit(None).cast("timestamp").alias("imported_at")
    )
    return from_ledger.select("operation", "day", "source", "imported_at").unionByName(only_survey)


def block_reimport(files: DataFrame, already: DataFrame) -> DataFrame:
    """Deliveries with an explicit day, blocked when that day was imported."""
    ready = audit_delivery(files).where((F.col("rule") == "ok") & F.col("day").isNotNull())
    ready = ready.select("folder", operation_of(F.col("folder")).alias("operation"), "day")
    seen = already.select("operation", "day").distinct().withColumn("_seen", F.lit(True))
    out = ready.join(seen, ["operation", "day"], "left")
    return out.select("folder", "operation", "day", F.coalesce(F.col("_seen"), F.lit(False)).alias("blocked"))


ARCHIVE_SCHEMA = "path string, row_no bigint, family string, batch_date date, sha256 string, cells array<string>"


def archive_rows(files: DataFrame) -> DataFrame:
    """Raw rows of classified drop files, dated and fingerprinted for the archive.

    ``batch_date`` is the file's explicit day parameter, else the day before
    its modification time.
    """
    rows = drop_rows(files).where(F.col("error").isNull())
    params = report_day_parameter(rows).where(F.col("status") == EXPLICIT_DAY).select("path", "day")
    meta = files.select(
        "path", F.sha2(F.coalesce(F.col("content"), F.lit(b"").cast("binary")), 256).alias("sha256"),
        F.date_sub(F.to_date("modified_at"), 1).alias("_fallback"),
    )
    out = rows.join(meta, "path").join(params, "path", "left")
    return out.select(
        "path", "row_no", "family", F.coalesce("day", "_fallback").alias("batch_date"), "sha256", "cells"
    )


def append_archive(rows: DataFrame, archive: str) -> int:
    """Append rows of files whose content is not archived yet and return their number.

    The archive is a Parquet folder partitioned by ``batch_date``. Files are
    known by their SHA-256, so archiving the same content again adds nothing.
    """
    fresh = cut_lineage(rows)
    if table_exists(rows.sparkSession, archive):
        known = read_archive(rows.sparkSession, archive).select("sha256").distinct()
        fresh = cut_lineage(fresh.join(known, "sha256", "left_anti"))
    fresh.write.mode("append").partitionBy("batch_date").parquet(archive)
    return fresh.count()


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archived rows."""
    rows = spark.read.schema(ARCHIVE_SCHEMA).parquet(archive)
    return rows.select("path", "row_no", "family", "batch_date", "sha256", "cells")


# ---------------------------------------------------------------------------
# Jobs over a data folder


def _drop_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DROP_FILE)


def scan_report_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report file in the drop folders split into ordered rows of cells."""
    return scan_csv_rows(_drop_files(spark, data_dir))


def scan_workbook_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report and ticket workbooks as rows of text cells."""
    reports = scan_workbook_rows(_drop_files(spark, data_dir))
    tickets = scan_workbook_rows(read_table(spark, data_dir, TICKET_FILE), prefer_sheet=TICKET_SHEET)
    return reports.unionByName(tickets)


def file_manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, size, SHA-256 and modification time of every delivered file."""
    cols = ["path", "modified_at", "size_bytes", "content"]
    files = _drop_files(spark, data_dir).select(*cols).unionByName(
        read_table(spark, data_dir, TICKET_FILE).select(*cols)
    )
    return file_manifest(files)


def classify_report_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report family of every drop-folder file (null when unidentified)."""
    return classify_report_files(_drop_files(spark, data_dir))


def assemble_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return assemble_batches(_drop_files(spark, data_dir))


def audit_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_delivery(_drop_files(spark, data_dir))


def block_reimport_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries waiting in the drop folders whose day was already imported."""
    ledger = read_table(spark, data_dir, IMPORTED_DAY)
    detail = csat.csat_agent_detail(report_rows(spark, data_dir))
    return block_reimport(_drop_files(spark, data_dir), imported_days(ledger, detail))


def imported_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = read_table(spark, data_dir, IMPORTED_DAY)
    detail = csat.csat_agent_detail(report_rows(spark, data_dir))
    return imported_days(ledger, detail)


def archive_raw_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the report rows of the drop folders in a new archive and read it back."""
    archive = f"{checkpoint_dir(spark)}/archive-{uuid.uuid4().hex}"
    append_archive(archive_rows(_drop_files(spark, data_dir)), archive)
    return read_archive(spark, archive)


def discover_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return discover_batches(report_rows(spark, data_dir))


def batch_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_windows(report_rows(spark, data_dir))


def resolve_batch_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_batch_date(report_rows(spark, data_dir))


def report_day_parameter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_day_parameter(report_rows(spark, data_dir))
