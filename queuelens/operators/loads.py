"""Keyed loads into a stored table that rewrite only what they touch.

The table is a Parquet folder with one partition per value of one key column,
such as the day. A load reads and replaces the partitions of its own rows, so its
cost follows the load and not the history.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from queuelens.functions.keys import key_part
from queuelens.operators.merge import assert_unique_keys, new_keys, upsert
from queuelens.session import cut_lineage

PART = "load_part"


def _with_part(rows: DataFrame, by: str) -> DataFrame:
    part = key_part(F.col(by), rows.schema[by].dataType)
    return rows.withColumn(PART, F.when(part == "", "none").otherwise(part))


def create_loaded(rows: DataFrame, path: str, by: str) -> None:
    """Write the first state of a table; fails if the folder exists."""
    _with_part(rows, by).write.partitionBy(PART).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet folder lies at ``path``."""
    try:
        spark.read.schema("none string").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def _parts(spark: SparkSession, path: str) -> DataFrame:
    """The table with its partition value as text, whatever it looks like."""
    fields = spark.read.option("mergeSchema", True).parquet(path).schema
    text = StructType([StructField(f.name, StringType()) if f.name == PART else f for f in fields])
    return spark.read.schema(text).parquet(path)


def read_loaded(spark: SparkSession, path: str) -> DataFrame:
    """The stored table at ``path``."""
    return _parts(spark, path).drop(PART)


def upsert_loaded(incoming: DataFrame, path: str, keys: list[str], by: str) -> int:
    """Upsert ``incoming`` by its normalised key and return the number of its rows.

    ``by`` is one of the keys. The new state of the touched partitions is staged
    in the checkpoint folder before any of them is replaced, and loading the
    same rows again leaves the table as it is. Repeated incoming keys raise an
    error before anything is written.
    """
    staged = cut_lineage(_with_part(incoming, by))
    assert_unique_keys(staged, keys)
    count = staged.count()
    if count:
        touched = _parts(incoming.sparkSession, path).join(staged.select(PART).distinct(), PART, "left_semi")
        merged = cut_lineage(upsert(touched, staged, keys))
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(path)
    return count


def append_loaded(incoming: DataFrame, path: str, by: str) -> None:
    """Add ``incoming`` to the table at ``path`` as it is; no key is checked."""
    _with_part(incoming, by).write.mode("append").partitionBy(PART).parquet(path)


def append_new_loaded(incoming: DataFrame, path: str, keys: list[str], by: str) -> DataFrame:
    """Append the incoming rows whose normalised key the table lacks, and return them.

    Only the partitions that ``incoming`` belongs to are read. Loading the same
    rows again appends none; repeated incoming keys raise an error first.
    """
    staged = cut_lineage(_with_part(incoming, by))
    assert_unique_keys(staged, keys)
    touched = _parts(incoming.sparkSession, path).join(staged.select(PART).distinct(), PART, "left_semi")
    fresh = cut_lineage(new_keys(touched, staged, keys).drop(PART))
    append_loaded(fresh, path, by)
    return fresh
