"""Load of exported tables that wait as CSV files in the output folders.

Each file is judged alone and taken whole or refused. Accepted files apply in the
order of their change time, then path: for each key and column the last file that
has the column gives its value.
"""

from __future__ import annotations

import csv
import io
import unicodedata
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.keys import key_part
from queuelens.session import checkpoint_dir, cut_lineage
from queuelens.sources.csv_rows import LONGEST_CELL
from queuelens.sources.tables import CURATED_FILE, read_table

# Key columns of each table that can be loaded.
TABLE_KEYS = {
    "f_volume_geral_diario": ["data"],
    "f_volume_fila_diario": ["data", "fila"],
    "f_agent_contact_diario": ["data", "atendente_id", "grupo"],
    "dim_atendentes": ["atendente_id"],
}
LINE = "path string, table_name string, changed string, file_hash string, values map<string,string>, key array<string>, error string"


def record_splitter() -> Callable[[bytes], Iterator[list[str]]]:
    """Function that splits an exported file into its records, the header first; empty lines are none.

    It is made here so that it travels to the executors by value.
    """

    def records(content: bytes) -> Iterator[list[str]]:
        csv.field_size_limit(LONGEST_CELL)
        try:
            text = content.decode("utf-8-sig")
        except UnicodeDecodeError:
            text = content.decode("latin-1")

        def split(separator: str) -> Iterator[list[str]]:
            return filter(None, csv.reader(io.StringIO(text, newline=""), delimiter=separator))

        return split(max(";,\t|", key=lambda s: len(next(split(s), []))))

    return records


def _line_reader(table_keys: dict[str, list[str]]):
    """Task function: one row per line of each file, or one row without values for a file that has none or a fault."""
    records = record_splitter()

    def lines_of(content: bytes, keys: list[str]) -> tuple[list[dict], str | None]:
        lines = records(content)
        names = [unicodedata.normalize("NFKD", name.strip().lower()) for name in next(lines, [])]
        names = ["".join(c for c in name if not unicodedata.combining(c)) for name in names]
        missing = [key for key in keys if key not in names]
        if missing:
            return [], f"key column missing: {', '.join(missing)}"
        rows = []
        for line in lines:
            if len(line) > len(names):
                return [], "a line is longer than the header"
            rows.append(dict(zip(names, line + [""] * (len(names) - len(line)))))
        return rows, None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, table, changed, file_hash, content in batch.itertuples(index=False):
                keys = table_keys[table]
                try:
                    rows, error = lines_of(bytes(content), keys)
                except csv.Error as fault:
                    rows, error = [], str(fault)
                yield pd.DataFrame({
                    "path": path, "table_name": table, "changed": changed, "file_hash": file_hash,
                    "values": rows or [None], "key": [[row[k] for k in keys] for row in rows] or [None], "error": error,
                })

    return read


def load_curated(files: DataFrame, warehouse: str, table_keys: dict[str, list[str]] = TABLE_KEYS) -> DataFrame:
    """Load ``files`` into new tables below ``warehouse`` and return all their rows.

    Writes ``curated``, partitioned by table, and ``curated_log`` with one row per
    file: status, message, rows read and written, and the content's hash. A file is
    refused whole if a key column is missing, a line is longer than the header, or
    a key is blank or repeated. Blank files and those of other tables are skipped.
    """
    spark = files.sparkSession
    blank = F.trim(F.regexp_replace(F.decode("content", "iso-8859-1"), r"^\x{EF}\x{BB}\x{BF}|\s", "")) == ""
    waiting = files.withColumn("table_name", F.regexp_extract("path", r"([^/]+)\.csv$", 1))
    waiting = waiting.where(F.col("table_name").isin(list(table_keys)) & ~blank).select(
        "path", "table_name", F.col("modified_at").cast("string").alias("changed"), F.sha2("content", 256).alias("file_hash"), "content"
    )
    parts = F.transform("key", lambda part: key_part(part))
    staged = cut_lineage(waiting.mapInPandas(_line_reader(table_keys), LINE).withColumn("row_key", F.array_join(parts, "|")))

    per_key = staged.groupBy("path", "table_name", "file_hash", "row_key").agg(
        F.count("values").alias("lines"), F.max("error").alias("error"), F.max(F.array_join(parts, "") == "").alias("blank")
    )
    fault = F.coalesce(
        F.max("error"), F.when(F.max("blank"), "a key is blank"), F.when(F.max("lines") > 1, "a key is repeated"), F.lit("")
    )
    judged = per_key.groupBy("path", "table_name", "file_hash").agg(fault.alias("message"), F.sum("lines").alias("rows_read"))
    fine = F.col("message") == ""
    log = cut_lineage(
        judged.withColumn("status", F.when(fine, "ok").otherwise("erro"))
        .withColumn("rows_written", F.when(fine, F.col("rows_read")).otherwise(0))
        .withColumn("loaded_at", F.current_timestamp())
    )

    row = ["operation", "table_name", "row_key"]
    cells = (
        staged.join(log.where(fine).select("path"), "path", "left_semi")
        .withColumn("operation", F.substring_index("path", "/", 1))
        .select(*row, F.struct("changed", "path").alias("file"), F.explode("values").alias("name", "value"))
    )
    last = cells.groupBy(*row, "name").agg(F.max_by("value", "file").alias("value"), F.max("file").alias("file"))
    table = last.groupBy(*row).agg(
        F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("values"), F.max("file")["path"].alias("source_path")
    )
    table.write.partitionBy("table_name").parquet(f"{warehouse}/curated")
    log.write.parquet(f"{warehouse}/curated_log")
    return spark.read.schema(table.schema).parquet(f"{warehouse}/curated").select(*row, "values", "source_path")


def load_curated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported tables that wait in the output folders into a new warehouse."""
    return load_curated(read_table(spark, data_dir, CURATED_FILE), f"{checkpoint_dir(spark)}/warehouse-{uuid.uuid4().hex}")
