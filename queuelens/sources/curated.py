"""Reading curated CSV tables back as text.

Curated tables are exported as CSV for spreadsheets and BI tools (see
:func:`queuelens.operators.sinks.export_locale_csv`), and such files come back
after a round through other tools in another encoding or with another
separator.  Each file is parsed inside a Spark task under every candidate
encoding and separator, and the parse that explains the file best is kept:
the widest header, then most rows as wide as it.  Files are spread
over tasks by Spark, so the work grows with the number of files.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.sources import csv_rows
from queuelens.sources.csv_rows import LONGEST_CELL, frames

ENCODINGS = ("utf-8-sig", "cp1252", "latin-1")
DELIMITERS = (";", ",", "\t", "|")
CURATED_SCHEMA = "path string, line bigint, encoding string, delimiter string, values map<string,string>, extra array<string>, error string"


def best_parse(content: bytes) -> tuple[list[list[str]], str, str] | None:
    """Rows, encoding and delimiter of the best parse, or None when no
    candidate decodes and splits the file."""
    csv.field_size_limit(LONGEST_CELL)
    best, best_score = None, None
    for encoding in ENCODINGS:
        try:
            text = content.decode(encoding)
        except UnicodeDecodeError:
            continue
        for delimiter in DELIMITERS:
            try:
                rows = list(csv.reader(io.StringIO(text, newline=""), delimiter=delimiter, strict=True))
            except csv.Error:
                continue
            rows = [r for r in rows if r]
            if not rows:
                continue
            width = len(rows[0])
            score = (width, sum(len(r) == width for r in rows))
            if best_score is None or score > best_score:
                best, best_score = (rows, encoding, delimiter), score
    return best


def parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: ``(path, content)`` to one row per data line, or one with ``error`` set."""

    def lines(path: str, content: bytes) -> Iterator[tuple]:
        parsed = best_parse(content)
        if parsed is None:
            yield path, None, None, None, None, None, "no header, or quotes that never close"
            return
        (names, *rows), encoding, delimiter = parsed
        header = [h.strip() for h in names]
        for i, row in enumerate(rows):
            yield path, i, encoding, delimiter, dict(zip(header, row)), row[len(header) :], None

    files = (file for pdf in batches for file in zip(pdf["path"], pdf["content"]))
    rows = (row for path, content in files for row in lines(path, bytes(content)))
    yield from frames(rows, ["path", "line", "encoding", "delimiter", "values", "extra", "error"])


try:
    import sys

    from pyspark import cloudpickle

    for _module in (csv_rows, sys.modules[__name__]):
        cloudpickle.register_pickle_by_value(_module)
except (ImportError, AttributeError, ValueError):
    pass


def read_curated_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the ``.csv`` files under ``path``: ``path, line, encoding,
    delimiter, values`` (header name to cell text), ``extra`` (cells beyond the
    header) and ``error`` (set in the only row of a file that can't be read)."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .load(path)
        .where(F.col("length") > 0)
        .select("path", "content")
    )
    return files.mapInPandas(parse_batches, CURATED_SCHEMA)
