"""Writing tables: text-warehouse stamping, locale CSV export, versioned
publishing and the load ledger.

Tables are published as Parquet under a ``v=<n>`` folder per version: a new
version is written next to the old ones and becomes current only when its
write has completed, so a failed write leaves the previous version readable.
"""

from __future__ import annotations

import os
import re
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from queuelens.functions.numbers import export_round

MAX_NAME = 63
BOM = "\ufeff"


# ---------------------------------------------------------------------------
# Text warehouse


def warehouse_names(columns: list[str]) -> list[str]:
    """Names that the text warehouse accepts, all different, in column order.

    Letters lose their accents and case, anything but ``a-z`` and ``0-9``
    separates words by ``_``, a leading digit gets ``c_`` before it, and a name
    has at most ``MAX_NAME`` characters. A name already taken is numbered from
    2, and the number fits into that length too.
    """
    chosen: list[str] = []
    for column in columns:
        letters = [c for c in unicodedata.normalize("NFKD", column.lower()) if not unicodedata.combining(c)]
        words = "".join(c if c.isascii() and c.isalnum() else " " for c in letters).split()
        whole = "_".join(words) or "campo"
        whole = f"c_{whole}" if whole[0].isdigit() else whole
        name, number = whole[:MAX_NAME], 1
        while name in chosen:
            number += 1
            name = f"{whole[: MAX_NAME - len(str(number)) - 1]}_{number}"
        chosen.append(name)
    return chosen


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text, dates as ISO, null as the empty string."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        cols.append(F.coalesce(c.cast("string"), F.lit("")).alias(f.name))
    return df.select(*cols)


def stamp_load(df: DataFrame, load_id: str, loaded_at: str, source_file: str, file_hash: str) -> DataFrame:
    """Rows ready for the text warehouse: safe names, all text, lineage columns."""
    text = as_text(df)
    text = text.toDF(*warehouse_names(text.columns))
    return text.withColumns(
        {
            "load_id": F.lit(load_id),
            "loaded_at": F.lit(loaded_at),
            "source_file": F.lit(source_file),
            "file_hash": F.lit(file_hash),
        }
    )


# ---------------------------------------------------------------------------
# Locale CSV


def _decimal_text(c: Column, places: int) -> Column:
    """Rounded double as the shortest plain decimal text, comma as the point."""
    rounded = export_round(c, places)
    text = F.format_string(f"%.{places}f", rounded)
    text = F.regexp_replace(text, r"(\.\d*?[1-9])0+$", "$1")
    text = F.regexp_replace(text, r"\.0+$", ".0")
    # A missing number would be printed as the word null.
    return F.when(rounded.isNotNull(), F.replace(text, F.lit("."), F.lit(",")))


def locale_text(df: DataFrame) -> DataFrame:
    """Format every column for the pt-BR CSV export.

    Dates ISO, nulls empty, integers plain; rates (names ending ``_rate``) at
    4 decimals, other decimals at 2, half to even, with a decimal comma.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.FloatType, T.DoubleType, T.DecimalType)):
            places = 4 if f.name.endswith("_rate") else 2
            c = _decimal_text(c.cast("double"), places)
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        else:
            c = c.cast("string")
        cols.append(F.coalesce(c, F.lit("")).alias(f.name))
    return df.select(*cols)


def export_locale_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as semicolon CSV with decimal commas and a UTF-8 BOM.

    The BOM is prefixed to the first header name, which the CSV writer then
    emits as the first characters of each part file.
    """
    text = locale_text(df)
    first = text.columns[0]
    text = text.withColumnRenamed(first, BOM + first)
    (
        text.write.mode("overwrite")
        .option("sep", ";")
        .option("header", True)
        .option("emptyValue", "")
        .option("quoteAll", False)
        .csv(path)
    )


# ---------------------------------------------------------------------------
# Versioned publishing


def _versions(spark, path: str) -> list[int]:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return []
    found = []
    for status in fs.listStatus(jvm_path):
        name = status.getPath().getName()
        m = re.fullmatch(r"v=(\d+)", name)
        if m and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def current_version_path(spark, path: str) -> str | None:
    """The folder of the latest completely written version, if any."""
    versions = _versions(spark, path)
    return os.path.join(path, f"v={versions[-1]}") if versions else None


def read_published(spark, path: str) -> DataFrame | None:
    current = current_version_path(spark, path)
    return spark.read.parquet(current) if current else None


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the table at ``path``.

    Readers keep seeing the previous version until this write completes
    (its ``_SUCCESS`` marker exists).  Returns the new version's folder.
    """
    spark = df.sparkSession
    versions = _versions(spark, path)
    target = os.path.join(path, f"v={(versions[-1] + 1) if versions else 1}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target
