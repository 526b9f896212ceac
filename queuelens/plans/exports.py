"""CSV files for the BI tool, and what has been exported so far."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.operators.sinks import BOM, locale_text
from queuelens.plans.curated_loads import record_splitter
from queuelens.plans.pipelines import HISTORY_KEYS, history_tables
from queuelens.session import checkpoint_dir, cut_lineage
from queuelens.sources.tables import CURATED_FILE, dealt_report_rows, read_table

# File names that the BI tool expects, without .csv, and the table that each one holds.
BI_FILES = {
    "dim_atendentes": "dim_agent",
    "f_agent_contact_diario": "agent_day",
    "f_agent_contact_fila_diario": "agent_queue_day",
    "f_gente_contact_diario": "agent_day",
    "f_gente_contact_fila_diario": "agent_queue_day",
    "f_volume_geral_diario": "volume_day",
    "f_volume_fila_diario": "volume_queue_day",
    "f_css_atendente": "csat_agent",
    "f_css_detalhado": "csat_agent_detail",
    "f_css_periodo_atendente": "csat_agent_period",
    "f_css_periodo_geral": "csat_period",
    "f_css_fila_detalhado_diario": "csat_queue_detail",
    "f_css_fila_diario": "csat_queue_day",
    "f_css_geral_diario": "csat_day",
    "f_indicadores_agentes_diario": "kpi_agent_day",
    "f_indicadores_agentes_periodo": "kpi_agent_period",
    "f_indicadores_gerais": "kpi_day",
    "f_indicadores_gerais_periodo": "kpi_period",
}
CSV_OPTIONS = {
    "sep": ";", "escape": '"', "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def _file_writer(folder: str):
    """Task function: write sorted ``operation, file_name, line`` rows to one file each and count its records.

    A file gets its name when it is complete, so a task that is run again replaces it.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        system, root = fs.FileSystem.from_uri(folder)
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        for (operation, name), lines in groupby(rows, key=lambda row: row[:2]):
            target = f"{root}/{quote(operation, safe='')}"
            system.create_dir(target, recursive=True)
            part, count = f"{target}/.{name}-{uuid.uuid4().hex}", -1  # the header is no record
            with system.open_output_stream(part) as out:
                for *_, line in lines:
                    out.write(f"{line}\n".encode())
                    count += 1
            system.move(part, f"{target}/{name}")
            yield pd.DataFrame({"operation": [operation], "file_name": [name], "rows": [count]})

    return write


def export_bi_package(
    tables: dict[str, DataFrame], operations: DataFrame, folder: str, keys: dict[str, list[str]] = HISTORY_KEYS
) -> DataFrame:
    """Write ``<folder>/<operation>/<file name>`` for every operation and file of the BI tool.

    The files are semicolon CSV with decimal commas, ISO dates and a byte order mark,
    their rows in key order. A table without rows of an operation gives a file with
    only a header. Spark formats the lines; one task streams them into a file.
    Returns ``operation, file_name, rows``.
    """

    def lines(name: str, table: str) -> DataFrame:
        df = tables[table]
        text = locale_text(df)
        line = F.to_csv(F.struct(*text.columns), CSV_OPTIONS)
        body = text.select("operation", F.array(*keys[table]).alias("place"), line.alias("line"))
        header = operations.select(
            "operation", F.array().cast("array<string>").alias("place"), F.lit(BOM + ";".join(df.columns)).alias("line")
        )
        return header.unionByName(body).withColumn("file_name", F.lit(f"{name}.csv"))

    every = reduce(DataFrame.unionByName, (lines(name, table) for name, table in BI_FILES.items()))
    file = ["operation", "file_name"]
    dealt = every.repartition(*file).sortWithinPartitions(*file, "place").select(*file, "line")
    return cut_lineage(dealt.mapInPandas(_file_writer(folder), "operation string, file_name string, rows bigint"))


def _record_counter():
    """Task function: number of records after the header of each file."""
    records = record_splitter()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            contents = map(bytes, batch["content"])
            # White space alone is no header.
            rows = [max(sum(1 for _ in records(c)) - 1, 0) if c.removeprefix(b"\xef\xbb\xbf").strip() else 0 for c in contents]
            yield pd.DataFrame({"path": batch["path"], "rows": rows})

    return count


def export_inventory(files: DataFrame) -> DataFrame:
    """Newest exported file of every BI table and operation, with its rows, bytes and last change.

    A table that an operation has never exported is listed as ``not created``. Only
    the newest files are opened.
    """
    named = files.select(
        F.substring_index("path", "/", 1).alias("operation"),
        F.regexp_extract("path", r"([^/]*)\.csv$", 1).alias("table_name"),
        "path", "modified_at", F.length("content").cast("bigint").alias("size_bytes"),
    )
    newest = named.groupBy("operation", "table_name").agg(
        F.max(F.struct("modified_at", "path", "size_bytes")).alias("file")
    )
    expected = named.select("operation").distinct().withColumn("table_name", F.explode(F.array(*map(F.lit, BI_FILES))))
    listed = cut_lineage(expected.join(newest, ["operation", "table_name"], "left").select("operation", "table_name", "file.*"))
    opened = files.select("path", "content").join(listed.select("path"), "path", "left_semi")
    counted = opened.mapInPandas(_record_counter(), "path string, rows bigint")
    status = F.when(F.col("path").isNull(), "not created").otherwise("ok")
    return listed.join(counted, "path", "left").select(
        "operation", "table_name", status.alias("status"), F.coalesce("rows", F.lit(0)).alias("rows"),
        "size_bytes", "modified_at", "path",
    )


# ---------------------------------------------------------------------------
# Jobs over a data folder


def export_bi_package_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all tables of every operation into a new folder below the checkpoint folder."""
    rows = dealt_report_rows(spark, data_dir)
    no_delivery = rows.select("batch_id").where("false")
    folder = f"{checkpoint_dir(spark)}/bi-{uuid.uuid4().hex}"
    return export_bi_package(history_tables(rows, no_delivery), rows.select("operation").distinct(), folder)


def export_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each operation has exported of every BI table."""
    return export_inventory(read_table(spark, data_dir, CURATED_FILE))
