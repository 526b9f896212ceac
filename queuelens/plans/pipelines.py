"""Whole pipelines: the audited daily package, the history model and the
preview-then-import flow.

Each pipeline composes the table builders into one set of lazy plans, audits
them, and publishes only when the audit has no error.  Publishing writes a new
version of each table, so a blocked or failed run leaves the previous version
in place.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.operators.batches import EXPLICIT_DAY, batch_windows, report_day_parameter
from queuelens.operators.dedup import keep_latest
from queuelens.operators.merge import merge_replace_keys
from queuelens.operators.releases import month_part, read_release, release_tables
from queuelens.operators.sinks import publish
from queuelens.plans import agents, audits, csat, deliveries, history, kpis, volume
from queuelens.plans.history import newest_deliveries
from queuelens.plans.imports import IMPORTED, delivery_status, import_record
from queuelens.session import checkpoint_dir, cut_lineage, side_by_side
from queuelens.sources.files import file_manifest, file_name
from queuelens.sources.tables import DROP_FILE, IMPORTED_DAY, read_table, report_rows

EMPTY_REPORT = "empty_report"
PERIOD = ["period_start", "period_end"]
HISTORY_KEYS = {
    "volume_day": volume.VOLUME_DAY_KEY,
    "volume_queue_day": volume.VOLUME_QUEUE_KEY,
    "agent_queue_day": agents.AGENT_QUEUE_KEY,
    "agent_day": agents.AGENT_KEY,
    "csat_agent_detail": csat.CSAT_AGENT_DETAIL_KEY,
    "csat_agent": csat.CSAT_AGENT_KEY,
    "csat_agent_period": ["operation", *PERIOD, "agent_id"],
    "csat_period": ["operation", *PERIOD],
    "csat_queue_detail": csat.CSAT_QUEUE_DETAIL_KEY,
    "csat_queue_day": csat.CSAT_QUEUE_DAY_KEY,
    "csat_day": ["operation", "day"],
    "kpi_agent_day": agents.AGENT_KEY,
    "kpi_agent_period": ["operation", *PERIOD, "agent_id"],
    "kpi_day": ["operation", "day"],
    "kpi_period": ["operation", "batch_id"],
    "dim_agent": ["operation", "agent_id"],
}

def history_tables(rows: DataFrame, failed: DataFrame | None = None) -> dict[str, DataFrame]:
    """The fifteen fact tables and the agent dimension over every delivery.

    Deliveries that yield no volume, agent or survey rows are left out of
    every table. They are looked up, and it is an error if all are such,
    unless given as ``failed``.
    """
    if failed is None:
        failed = cut_lineage(audits.quarantine_batches(rows).select("batch_id").distinct())
        if rows.join(failed, "batch_id", "left_anti").isEmpty():
            raise ValueError("no delivery has volume, agent and survey rows")
    good = rows.join(failed, "batch_id", "left_anti")
    # The merged tables and the indicators of each delivery start from the same rows, parsed once.
    agent_rows = agents.windowed_agent_rows(good)
    days, answers, queue_answers = side_by_side(
        lambda parse: cut_lineage(parse(good)), [volume.batch_volume_days, csat.batch_agent_survey, csat.batch_queue_survey]
    )
    tables = materialise({
        "volume_day": volume.merged_days(days),
        "volume_queue_day": volume.volume_queue_day(good),
        "agent_queue_day": agents.merged_queue_days(agent_rows),
        "csat_agent_detail": csat.merged_agent_answers(answers),
        "csat_queue_detail": csat.merged_queue_answers(queue_answers),
        "kpi_period": kpis.delivery_indicators(days, agent_rows, queue_answers, answers),
    })
    aq, detail, qdetail = (tables[name] for name in ("agent_queue_day", "csat_agent_detail", "csat_queue_detail"))
    tables |= materialise({
        "agent_day": agents.sum_agent_day(aq),
        "csat_agent": csat.csat_agent(detail),
        "csat_agent_period": csat.csat_agent_period(detail),
        "csat_period": csat.csat_period(detail),
        "csat_queue_day": csat.csat_queue_day(qdetail),
        "csat_day": csat.csat_day(qdetail),
        "dim_agent": kpis.dim_agent(aq, detail),
    })
    ad, ca = tables["agent_day"], tables["csat_agent"]
    tables |= materialise({
        "kpi_agent_day": kpis.kpi_agent_day(ad, ca),
        "kpi_agent_period": csat.kpi_agent_period(ca),
        "kpi_day": kpis.kpi_day(tables["volume_day"], ad, tables["csat_queue_day"], ca),
    })
    return {name: tables[name] for name in HISTORY_KEYS}


def materialise(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Compute every table once into the shared checkpoint folder.

    The audit, the row counts and the publish then read the materialised
    tables instead of re-running their plans, and a lost executor costs only
    the table being computed.
    """
    return dict(zip(tables, side_by_side(cut_lineage, tables.values())))


def run_and_publish(
    tables: dict[str, DataFrame],
    findings: DataFrame | None,
    out_dir: str | None,
) -> DataFrame:
    """Publish every table under ``out_dir`` unless a finding is an error.

    ``tables`` should be materialised (see :func:`materialise`).  Returns one
    summary row per table (rows and status ``published``, ``blocked`` or
    ``preview``).  Only the audit verdict and one row count per table reach
    the driver.
    """
    spark = next(iter(tables.values())).sparkSession
    blocked = findings is not None and not findings.where(F.col("severity") == "error").isEmpty()
    status = "preview" if out_dir is None else "blocked" if blocked else "published"

    def published(name: str) -> tuple[str, int, str]:
        if status == "published":
            publish(tables[name], os.path.join(out_dir, name))
        return name, tables[name].count(), status

    rows = side_by_side(published, tables)
    return spark.createDataFrame(rows, "table_name string, rows bigint, status string")


def audited_package(rows: DataFrame, manifest: DataFrame, warehouse: str, cutoff: dt.date | None = None) -> DataFrame:
    """Audit each operation's newest delivery and publish those without an error.

    A delivery's tables are built from it alone and audited; days after
    ``cutoff`` are open and count as errors (by default those after the latest
    delivery's date). Deliveries without errors are merged into the tables of
    ``warehouse``, which appear in one release with the ``manifest`` of files.
    Deliveries that lack volume, agent or survey rows are left out; it is an
    error if all do. Returns one row per operation: ``operation, batch_id,
    status, errors``.
    """
    newest = cut_lineage(newest_deliveries(rows))
    own = cut_lineage(rows.join(newest, ["operation", "batch_id"], "left_semi"))
    failed = cut_lineage(audits.quarantine_batches(own).select("batch_id").distinct())
    sound = own.join(failed, "batch_id", "left_anti")
    if sound.isEmpty():
        raise ValueError("no delivery has volume, agent and survey rows")
    if cutoff is None:
        cutoff = batch_windows(newest).agg(F.max("batch_date")).first()[0] or dt.date.max
    vol, queue, aq = side_by_side(
        lambda build: cut_lineage(build(sound)), [volume.volume_day, volume.volume_queue_day, agents.agent_queue_day]
    )
    findings = audits.audit_tables(vol, queue, aq, agents.sum_agent_day(aq), cutoff).where("severity = 'error'")
    errors = findings.groupBy(F.get_json_object("evidence", "$.operation").alias("operation")).count()
    status = F.when(F.col("failed"), "left_out").when(F.col("count") > 0, "blocked").otherwise("published")
    judged = cut_lineage(
        newest.join(failed.withColumn("failed", F.lit(True)), "batch_id", "left")
        .join(errors, "operation", "left")
        .select("operation", "batch_id", status.alias("status"), F.coalesce("count", F.lit(0)).alias("errors"))
    )
    passed = judged.where("status = 'published'")
    if not passed.isEmpty():
        history.apply_deliveries(own.join(passed, "batch_id", "left_semi"), warehouse, {"manifest": manifest})
    return judged


def history_model(spark: SparkSession, data_dir: str, out_dir: str | None) -> DataFrame:
    """Rebuild every fact and the dimension from all deliveries and publish them.

    Open days belong to the history, so no audit stands before it.
    """
    return run_and_publish(history_tables(report_rows(spark, data_dir)), None, out_dir)


def waiting_batches(files: DataFrame) -> DataFrame:
    """Raw rows of the complete deliveries waiting in the drop folders, each delivery a batch of its own."""
    batch_id = F.concat_ws("/", "operation", F.lpad(F.col("delivery").cast("string"), 12, "0"))
    paired = deliveries.paired_files(files).where("delivery is not null")
    paired = paired.select("path", "operation", "delivery", batch_id.alias("batch_id"))
    rows = deliveries.drop_rows(files).where(F.col("error").isNull()).join(paired, "path")
    return rows.select("operation", "delivery", "batch_id", "family", "path", "row_no", "cells")


def judged_batches(rows: DataFrame, already: DataFrame) -> DataFrame:
    """``operation, delivery, day, status, files`` of each waiting delivery, judged alone."""
    params = report_day_parameter(rows.where("family = 'agent_survey'")).where(F.col("status") == EXPLICIT_DAY)
    dated = rows.select("operation", "delivery", "path").distinct().join(params.select("path", "day"), "path", "left")
    held = dated.groupBy("operation", "delivery").agg(
        F.max("day").alias("day"), F.array_sort(F.collect_list(file_name(F.col("path")))).alias("files")
    )
    return delivery_status(held, already).join(held.drop("day"), ["operation", "delivery"])


def preview_deliveries(rows: DataFrame, failed: DataFrame) -> dict[str, DataFrame]:
    """All tables of each waiting delivery by itself, with its ``delivery`` number.

    Every table is keyed by operation, so the deliveries are kept apart by taking
    each for an operation of its own.
    """
    tables = history_tables(rows.drop("delivery").withColumn("operation", F.col("batch_id")), failed)
    parts = F.split("operation", "/")
    return {
        name: df.withColumns({"delivery": parts[1].cast("int"), "operation": parts[0]}) for name, df in tables.items()
    }


def import_previewed(tables: dict[str, DataFrame], accepted: DataFrame, warehouse: str) -> None:
    """Load the previewed tables of ``accepted`` deliveries and record their days, all in one release.

    Stored rows are replaced where their key arrives again; of two deliveries in
    one import the later wins.
    """
    spark = accepted.sparkSession

    def merged(name: str) -> DataFrame:
        df = tables[name]
        taken = df.join(accepted.select("operation", "delivery"), ["operation", "delivery"], "left_semi")
        new = cut_lineage(keep_latest(taken, HISTORY_KEYS[name], ("delivery",)).select(*df.drop("delivery").columns))
        stored = read_release(spark, warehouse, name, [r[0] for r in new.select(month_part(new)).distinct().collect()])
        return new if stored is None else merge_replace_keys(stored, new, HISTORY_KEYS[name]).drop("origin")

    loaded = dict(zip(tables, side_by_side(merged, tables)))
    ledger = read_release(spark, warehouse, IMPORTED_DAY)
    record = import_record(accepted, ledger.schema)
    months = [r[0] for r in record.select(month_part(record)).distinct().collect()]
    loaded[IMPORTED_DAY] = read_release(spark, warehouse, IMPORTED_DAY, months).unionByName(record)
    release_tables(spark, warehouse, loaded)


def preview_then_import(files: DataFrame, survey_days: DataFrame, warehouse: str, preview: str) -> DataFrame:
    """Show the tables of each waiting delivery, then import those that pass their checks.

    The tables of all deliveries, each computed alone, are released in the folder
    ``preview`` before anything is loaded. A delivery is imported into
    ``warehouse`` if its agent survey names one day that was not imported before
    (nor stands in ``survey_days``) and each of its required reports has rows.
    Returns one row per delivery and table: ``operation, delivery, day, status,
    table_name, rows``. Running it again imports nothing.
    """
    spark = files.sparkSession
    rows = cut_lineage(waiting_batches(files))
    already = deliveries.imported_days(read_release(spark, warehouse, IMPORTED_DAY), survey_days)
    failed = cut_lineage(audits.quarantine_batches(rows).select("batch_id").distinct())
    # An empty delivery must not keep another one of its day out.
    sound = judged_batches(rows.join(failed, "batch_id", "left_anti"), already)
    refused = judged_batches(rows.join(failed, "batch_id", "left_semi"), already).withColumn("status", F.lit(EMPTY_REPORT))
    judged = cut_lineage(sound.unionByName(refused))

    release_tables(spark, preview, preview_deliveries(rows, failed))
    tables = {name: read_release(spark, preview, name) for name in HISTORY_KEYS}
    accepted = judged.where(F.col("status") == IMPORTED)
    if not accepted.isEmpty():
        import_previewed(tables, accepted, warehouse)
    held = [df.groupBy("operation", "delivery").count().withColumn("table_name", F.lit(n)) for n, df in tables.items()]
    listed = judged.withColumn("table_name", F.explode(F.array(*map(F.lit, HISTORY_KEYS))))
    counted = listed.join(reduce(DataFrame.unionByName, held), ["operation", "delivery", "table_name"], "left")
    return counted.select(
        "operation", "delivery", "day", "status", "table_name", F.coalesce("count", F.lit(0)).alias("rows")
    )


# ---------------------------------------------------------------------------
# Jobs over a data folder


def _run_dir(spark: SparkSession, name: str) -> str:
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def audited_package_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily package on top of the older deliveries' tables; one row per operation."""
    warehouse, rows = _run_dir(spark, "package"), report_rows(spark, data_dir)
    older = rows.join(newest_deliveries(rows), ["operation", "batch_id"], "left_anti")
    history.apply_deliveries(older, warehouse)
    return audited_package(rows, file_manifest(read_table(spark, data_dir, DROP_FILE)), warehouse)


def history_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history model into a new folder; one summary row per table."""
    return history_model(spark, data_dir, _run_dir(spark, "history"))


def preview_then_import_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the waiting deliveries and import those that pass into a new warehouse with the stored ledger."""
    warehouse = _run_dir(spark, "import")
    release_tables(spark, warehouse, {IMPORTED_DAY: read_table(spark, data_dir, IMPORTED_DAY)})
    surveys = csat.csat_agent_detail(report_rows(spark, data_dir))
    return preview_then_import(read_table(spark, data_dir, DROP_FILE), surveys, warehouse, f"{warehouse}/preview")
