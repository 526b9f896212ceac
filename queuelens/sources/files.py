"""Delivered files: fingerprints and report-family classification.

A drop folder holds report exports next to lock files, thumbnails and other
junk.  A file belongs to a report family when its lower-cased name (without
folder and ``.csv``) equals the family's export name or continues it with
``_``, `` (`` or `` -`` (the exporter's ``_1``, `` (1)`` and `` - 20260623``
suffixes).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Report families and the export name each family's files start with, in
# matching order (first match wins).
REPORT_FAMILIES = (
    ("volume", "volume 4 - daily"),
    ("agent", "agent - contact handling time 4 - daily"),
    ("agent_survey", "script result 5 - agent volume"),
    ("queue_survey", "script result 3 - queue volume per day"),
)
# Families a delivery must contain; the queue survey can be waived.
REQUIRED_FAMILIES = ("volume", "agent", "agent_survey")
# Export file name of each family, as the exporter writes it.
FAMILY_FILE_NAMES = {
    "volume": "Volume 4 - Daily.csv",
    "agent": "Agent - Contact Handling Time 4 - Daily.csv",
    "agent_survey": "Script Result 5 - Agent Volume.csv",
    "queue_survey": "Script Result 3 - Queue Volume per Day.csv",
}


def file_name(path: Column) -> Column:
    """Text after the last ``/``."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def folder_of(path: Column) -> Column:
    """Text before the last ``/`` (empty for a bare name)."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def is_lock_file(path: Column) -> Column:
    return file_name(path).startswith("~$")


def is_csv(path: Column) -> Column:
    return F.lower(path).endswith(".csv")


def is_xlsx(path: Column) -> Column:
    return F.lower(path).endswith(".xlsx")


def content_size(content: Column) -> Column:
    return F.coalesce(F.length(content), F.lit(0)).cast("bigint")


def family_of(path: Column, content: Column) -> Column:
    """Report family of a file from its name, null when unidentified."""
    name = file_name(path)
    stem = F.trim(F.lower(F.regexp_replace(name, r"(?i)\.csv$", "")))
    candidate = is_csv(path) & (content_size(content) > 0)
    out = F.lit(None).cast("string")
    for family, base in reversed(REPORT_FAMILIES):
        match = (
            (stem == base)
            | stem.startswith(base + "_")
            | stem.startswith(base + " (")
            | stem.startswith(base + " -")
        )
        out = F.when(match, F.lit(family)).otherwise(out)
    return F.when(candidate, out)


def classify_report_files(files: DataFrame) -> DataFrame:
    """``path, family`` for every listed file (family null when unidentified)."""
    return files.select("path", family_of(F.col("path"), F.col("content")).alias("family"))


def file_manifest(files: DataFrame) -> DataFrame:
    """Name, folder, byte size, SHA-256 and modification time of every file."""
    content = F.coalesce(F.col("content"), F.lit(b"").cast("binary"))
    return files.select(
        "path",
        folder_of(F.col("path")).alias("folder"),
        file_name(F.col("path")).alias("name"),
        content_size(F.col("content")).alias("size_bytes"),
        F.sha2(content, 256).alias("sha256"),
        F.col("modified_at").cast("timestamp").alias("modified_at"),
    )
