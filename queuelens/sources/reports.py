"""Distributed scans of delivered files into raw report rows.

Spark's CSV reader cannot be used for the report exports: it returns the
same row for ``a,,c,`` and ``a,,c`` and drops blank lines, while row width and
position identify a record kind.  Each file is therefore split inside one Spark
task (``mapInPandas`` over the file table) and emitted in pieces as ``(path,
row_no, cells)`` rows, so a task holds a file's text but never all its rows.  The work is spread by
file, so it grows with the number of delivered files, not with the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.sources import csv_rows, xlsx_rows
from queuelens.sources.files import content_size, is_csv, is_lock_file, is_xlsx

try:
    from pyspark import cloudpickle

    # Ship the per-file splitters with the task itself, so executors do not
    # need this package installed to run the scans.
    for _module in (csv_rows, xlsx_rows):
        cloudpickle.register_pickle_by_value(_module)
except (ImportError, AttributeError, ValueError):
    pass

REPORT_ROW_SCHEMA = "path string, row_no bigint, cells array<string>, error string"
SHEET_ROW_SCHEMA = (
    "path string, sheet string, row_no bigint, cells array<string>, error string"
)
TICKET_SHEET = "_DATA_MASTER"
# Bytes of files that a task splits, on average.
TASK_BYTES = 16 << 20


def dealt_files(files: DataFrame) -> DataFrame:
    """The files, dealt over so many tasks that each holds few of them.

    A task receives up to 10,000 files at once, and stored tables are well
    compressed, so one part of a large table can hold gigabytes of text.
    """
    total = files.agg(F.sum(content_size(F.col("content")))).first()[0] or 0
    return files.repartition(-(-total // TASK_BYTES)) if total > TASK_BYTES else files


def scan_csv_rows(files: DataFrame) -> DataFrame:
    """Rows of every non-empty ``.csv`` file of a file table.

    ``row_no`` counts records from 0 in file order; ``cells`` holds the text
    exactly as written.  A file that cannot be split yields a single row with
    ``error`` set and no cells.
    """
    candidates = files.where(is_csv(F.col("path")) & (content_size(F.col("content")) > 0))
    return dealt_files(candidates.select("path", "content")).mapInPandas(csv_rows.split_batches, REPORT_ROW_SCHEMA)


def scan_workbook_rows(files: DataFrame, prefer_sheet: str | None = None) -> DataFrame:
    """Rows of every ``.xlsx`` workbook (lock files ``~$*`` skipped).

    The preferred sheet is read when present, else the first sheet.  An
    unreadable workbook yields one row with ``error`` set and no cells.
    """
    candidates = files.where(is_xlsx(F.col("path")) & ~is_lock_file(F.col("path")))
    return dealt_files(candidates.select("path", "content")).mapInPandas(
        xlsx_rows.sheet_batches(prefer_sheet), SHEET_ROW_SCHEMA
    )
