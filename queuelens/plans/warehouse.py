"""Loading the agent-day table into the text warehouse, and the load ledger.

The warehouse keeps every column as text keyed on (operation, day, agent_id,
team).  Incoming rows are the agent-day rows of the deliveries dated after
the last load (by default after 2026-06-14), built from those deliveries only.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.keys import business_key, key_columns
from queuelens.functions.numbers import format_hms
from queuelens.functions.text import strip_spaces
from queuelens.operators import loads, merge
from queuelens.operators.batches import window_columns
from queuelens.operators.sinks import as_text, locale_text, publish, stamp_load
from queuelens.plans import agents, volume
from queuelens.session import checkpoint_dir, cut_lineage
from queuelens.sources.tables import LOAD_LOG, STORED_AGENT_DAY, read_table, report_rows

AGENT_KEY = ["operation", "day", "agent_id", "team"]
AGENT_TABLE = "f_agent_contact_diario"
DEFAULT_SINCE = dt.date(2026, 6, 14)
RECENT_LOADS = 100
PREVIEW_ROWS = 500
PUBLISHED_AGENT_DAY = (
    "operation", "day", "agent_id", "agent", "team", "queues", "calls", "avg_handle_s",
    "avg_handle_hms", "wrap_total_s", "survey_note",
)
# Default lineage of a load stamped by hand.
DEFAULT_STAMP = {
    "load_id": "manual",
    "loaded_at": "2026-07-01 06:00:00",
    "source_file": f"{AGENT_TABLE}.csv",
    "file_hash": "",
}


def incoming_agent_days(rows: DataFrame, since: dt.date = DEFAULT_SINCE) -> DataFrame:
    """Agent-day rows built from the deliveries dated after ``since`` only."""
    recent = rows.where(window_columns("batch_id")["batch_date"] > F.lit(since))
    return agents.agent_day(recent)


def incoming_text(rows: DataFrame, since: dt.date = DEFAULT_SINCE) -> DataFrame:
    """Incoming agent-day rows with every value as text (dates ISO, null empty)."""
    return as_text(incoming_agent_days(rows, since))


def typed_view(stored: DataFrame) -> DataFrame:
    """Typed view of the text table: blanks null, numbers cast, mean recomputed."""

    def blank_null(c: str):
        return F.when(strip_spaces(F.col(c)) != "", F.col(c))

    def integer(c: str):
        return blank_null(c).try_cast("bigint")

    calls = integer("calls")
    total = integer("total_handle_s")
    return stored.select(
        blank_null("operation").alias("operation"),
        F.try_to_date(blank_null("day"), "yyyy-MM-dd").alias("day"),
        blank_null("agent_id").alias("agent_id"),
        blank_null("team").alias("team"),
        calls.alias("calls"),
        total.alias("total_handle_s"),
        F.try_divide(total.cast("double"), F.when(calls != 0, calls).cast("double")).alias("avg_handle_s"),
    )


def conform(agent_days: DataFrame) -> DataFrame:
    """Agent-day rows on the published column list; absent columns are null."""
    df = agent_days.withColumn("avg_handle_hms", format_hms(F.col("avg_handle_s")))
    cols = [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in PUBLISHED_AGENT_DAY]
    return df.select(*cols)


def table_inventory(log: DataFrame) -> DataFrame:
    """Per (operation, table): loads, rows written, last load time and status."""
    return log.groupBy("operation", "table_name").agg(
        F.count_distinct("load_id").alias("loads"),
        F.coalesce(F.sum("rows_written"), F.lit(0)).cast("bigint").alias("rows_written"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.max_by("status", F.struct("loaded_at", "log_id")).alias("last_status"),
    )


def recent_loads(log: DataFrame, n: int = RECENT_LOADS) -> DataFrame:
    """The ``n`` latest ledger rows (ties by the larger log id)."""
    return log.orderBy(F.col("loaded_at").desc_nulls_last(), F.col("log_id").desc()).limit(n)


def ordered_preview(agent_days: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` agent-day rows in publication order (nulls last)."""
    order = [F.col(c).asc_nulls_last() for c in ("operation", "day", "team", "agent_id")]
    return agent_days.orderBy(*order).limit(n).select("operation", "day", "team", "agent_id", "calls")


def record_loads(spark: SparkSession, warehouse: str, entries: list[dict]) -> None:
    """Append one row per loaded table to the ledger of ``warehouse``, numbered on from its last."""
    ledger = f"{warehouse}/{LOAD_LOG}"
    log = spark.read.parquet(ledger)
    last = log.agg(F.coalesce(F.max("log_id"), F.lit(0))).first()[0]
    rows = [{"log_id": last + i} | entry for i, entry in enumerate(entries, 1)]
    rows = [tuple(row[name] for name in log.columns) for row in rows]
    spark.createDataFrame(rows, log.schema).coalesce(1).write.mode("append").parquet(ledger)


def load_entry(name: str, mode: str, load_id: str, loaded_at: dt.datetime, read: int, written: int, error: str = "") -> dict:
    """Ledger values of one table's load; rows that were read and not written count as ignored."""
    ignored = f"{read - written} row(s) ignored" if read > written else ""
    return {
        "operation": None, "load_id": load_id, "source_file": f"{name}.csv", "table_name": name, "mode": mode,
        "status": "erro" if error else "ok", "message": (error or ignored)[:4000], "loaded_at": loaded_at,
        "rows_read": read, "rows_written": written,
    }


def load_tables(
    spark: SparkSession,
    tables: dict[str, tuple[DataFrame, str, list[str], str]],
    warehouse: str,
    load_id: str,
    loaded_at: dt.datetime,
) -> None:
    """Load each table into its folder of ``warehouse`` and record it in the ledger.

    ``tables`` maps a table name to its incoming rows, the mode (``upsert``,
    ``append`` or ``novas_chaves``, which adds new keys only), the key, and the key
    column that partitions the table. A table that fails, for example on a
    repeated key, is recorded with status ``erro`` and keeps its content; the
    others still load.
    """
    entries = []
    for name, (incoming, mode, keys, by) in tables.items():
        path, read, written, error = f"{warehouse}/{name}", 0, 0, ""
        try:
            staged = cut_lineage(incoming)
            read = staged.count()
            if mode != "append":
                merge.assert_unique_keys(staged, keys)
            if mode == "append" or not loads.table_exists(spark, path):
                loads.append_loaded(staged, path, by)
                written = read
            elif mode == "upsert":
                written = loads.upsert_loaded(staged, path, keys, by)
            elif mode == "novas_chaves":
                written = loads.append_new_loaded(staged, path, keys, by).count()
            else:
                raise ValueError(f"unknown load mode {mode}")
        except Exception as exc:  # one failing table must not stop the others
            error = str(exc)
        entries.append(load_entry(name, mode, load_id, loaded_at, read, written, error))
    record_loads(spark, warehouse, entries)


# ---------------------------------------------------------------------------
# Jobs over a data folder


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STORED_AGENT_DAY)


def _new_warehouse(spark: SparkSession, data_dir: str) -> str:
    """A new warehouse folder that starts from the stored agent days and the load ledger."""
    warehouse = f"{checkpoint_dir(spark)}/warehouse-{uuid.uuid4().hex}"
    loads.create_loaded(_stored(spark, data_dir), f"{warehouse}/{AGENT_TABLE}", "day")
    read_table(spark, data_dir, LOAD_LOG).write.parquet(f"{warehouse}/{LOAD_LOG}")
    return warehouse


def business_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = _stored(spark, data_dir)
    return stored.select(*AGENT_KEY, business_key(stored, AGENT_KEY).alias("business_key"))


def scan_warehouse_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct normalised keys of the stored agent-day table."""
    keyed, names = key_columns(_stored(spark, data_dir), AGENT_KEY)
    return keyed.select(*[F.col(n).alias(k) for n, k in zip(names, AGENT_KEY)]).distinct()


def typed_kpi_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_view(_stored(spark, data_dir))


def merge_keep_existing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = _stored(spark, data_dir)
    incoming = incoming_text(report_rows(spark, data_dir))
    out = merge.merge_keep_existing(stored, incoming, AGENT_KEY)
    return out.select(*AGENT_KEY, "calls", "total_handle_s", "origin")


def merge_replace_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = _stored(spark, data_dir)
    incoming = incoming_text(report_rows(spark, data_dir))
    out = merge.merge_replace_keys(stored, incoming, AGENT_KEY)
    return out.select(*AGENT_KEY, "calls", "total_handle_s", "origin")


def union_distinct_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = merge.union_distinct(_stored(spark, data_dir), incoming_text(report_rows(spark, data_dir)))
    return out.select(*AGENT_KEY, "calls", "load_id")


def merge_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.merge_statistics(
        _stored(spark, data_dir), incoming_text(report_rows(spark, data_dir)), AGENT_KEY
    )


def load_new_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the agent days with new keys to a new warehouse, record the ignored ones, and return what was added."""
    warehouse = _new_warehouse(spark, data_dir)
    incoming = cut_lineage(incoming_text(report_rows(spark, data_dir)))
    fresh = loads.append_new_loaded(incoming, f"{warehouse}/{AGENT_TABLE}", AGENT_KEY, "day")
    entry = load_entry(AGENT_TABLE, "novas_chaves", uuid.uuid4().hex, dt.datetime.now(), incoming.count(), fresh.count())
    record_loads(spark, warehouse, [entry])
    return fresh.select(*AGENT_KEY, "calls")


def load_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest agent days into a new warehouse and return the table as it is then."""
    path = f"{_new_warehouse(spark, data_dir)}/{AGENT_TABLE}"
    loads.upsert_loaded(incoming_text(report_rows(spark, data_dir)), path, AGENT_KEY, "day")
    return loads.read_loaded(spark, path).select(*AGENT_KEY, "calls", "total_handle_s", "load_id")


def load_append_replace_job(spark: SparkSession, data_dir: str, mode: str = "append") -> DataFrame:
    """Append the latest agent days to a new warehouse's table, or replace it by them, and return it as it is then."""
    incoming = incoming_text(report_rows(spark, data_dir))
    if mode == "replace":
        path = f"{checkpoint_dir(spark)}/warehouse-{uuid.uuid4().hex}/{AGENT_TABLE}"
        loads.create_loaded(incoming.withColumn("load_id", F.lit(None).cast("string")), path, "day")
    else:
        path = f"{_new_warehouse(spark, data_dir)}/{AGENT_TABLE}"
        loads.append_loaded(incoming, path, "day")
    return loads.read_loaded(spark, path).select(*AGENT_KEY, "calls", "load_id")


def rebuild_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The agent-day table published anew from all deliveries; readers see it once it is complete."""
    path = f"{checkpoint_dir(spark)}/warehouse-{uuid.uuid4().hex}/{AGENT_TABLE}"
    version = publish(agents.agent_day(report_rows(spark, data_dir)), path)
    return spark.read.parquet(version).select(*AGENT_KEY, "calls")


def stamp_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    days = agents.agent_day(report_rows(spark, data_dir))
    stamped = stamp_load(days, **DEFAULT_STAMP)
    return stamped.select(
        "operation", "day", "agent_id", "calls", "load_id", "loaded_at", "source_file", "file_hash"
    )


def conform_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(agents.agent_day(report_rows(spark, data_dir)))


def ordered_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ordered_preview(agents.agent_day(report_rows(spark, data_dir)))


def table_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_inventory(read_table(spark, data_dir, LOAD_LOG))


def recent_loads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    log = recent_loads(read_table(spark, data_dir, LOAD_LOG))
    return log.select("log_id", "operation", "table_name", "status", "loaded_at")


def export_locale_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The volume-day table as export text (decimal comma, fixed rounding)."""
    text = locale_text(volume.volume_day(report_rows(spark, data_dir)))
    return text.select("operation", "day", "received", "answer_rate", "abandon_rate")


def load_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily tables into a new warehouse and return its ledger with the new entries."""
    rows = report_rows(spark, data_dir)
    warehouse = _new_warehouse(spark, data_dir)
    tables = {
        "f_volume_geral_diario": (as_text(volume.volume_day(rows)), "upsert", ["operation", "day"], "day"),
        "f_volume_fila_diario": (as_text(volume.volume_queue_day(rows)), "upsert", ["operation", "day", "queue"], "day"),
        AGENT_TABLE: (incoming_text(rows), "novas_chaves", AGENT_KEY, "day"),
    }
    load_tables(spark, tables, warehouse, uuid.uuid4().hex, dt.datetime.now())
    return spark.read.parquet(f"{warehouse}/{LOAD_LOG}")
