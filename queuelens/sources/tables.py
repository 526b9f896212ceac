"""Reading the service's stored tables.

Every table is one Parquet dataset named after the table inside a data
folder.  Reads go through :func:`read_table` so column pruning and filter
pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REPORT_ROW = "report_row"
CURATED_FILE = "curated_file"
DROP_FILE = "drop_file"
AGENT_REPORT_ROW = "agent_report_row"
TICKET_FILE = "ticket_file"
STORED_AGENT_DAY = "stored_agent_day"
LOAD_LOG = "load_log"
IMPORTED_DAY = "imported_day"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` of ``data_dir`` as a DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived report rows: operation, batch_id, family, path, row_no, cells."""
    return read_table(spark, data_dir, REPORT_ROW)


def dealt_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report rows, dealt over all cores if the stored table has fewer splits than cores.

    For jobs that parse most of the rows, which costs far more than moving them.
    A large table has enough splits and is read as it lies.
    """
    rows = report_rows(spark, data_dir)
    cores = spark.sparkContext.defaultParallelism
    return rows if rows.rdd.getNumPartitions() >= cores else rows.repartition(cores)
