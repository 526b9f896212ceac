"""Keyed merges of incoming rows into a stored table.

Keys are compared normalised (text trimmed and upper-cased, dates as ISO), so
``" ana_lima"`` and ``"ANA_LIMA"`` are the same agent.  Every merge is an
anti-join, semi-join or full outer join on the normalised key columns, which
Spark hash-partitions on both sides; no side is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.functions.keys import key_columns

KEEP, REPLACE = "keep", "replace"


class DuplicateKeyError(ValueError):
    """Raised when incoming rows repeat a business key."""


def _keyed(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    return key_columns(df, keys, prefix="_k_")


def merge_keep_existing(stored: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows unchanged plus incoming rows whose key is not stored.

    Adds ``origin`` (``stored`` / ``new``).  Merging the result again adds
    nothing, because every incoming key is then stored.
    """
    s, names = _keyed(stored, keys)
    i, _ = _keyed(incoming, keys)
    fresh = i.join(s.select(*names).distinct(), names, "left_anti")
    out = s.withColumn("origin", F.lit("stored")).unionByName(
        fresh.withColumn("origin", F.lit("new")), allowMissingColumns=True
    )
    return out.drop(*names)


def merge_replace_keys(stored: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows whose key does not arrive plus every incoming row.

    Incoming rows win even when they come from an older delivery.
    """
    s, names = _keyed(stored, keys)
    i, _ = _keyed(incoming, keys)
    kept = s.join(i.select(*names).distinct(), names, "left_anti")
    out = kept.withColumn("origin", F.lit("stored")).unionByName(
        i.withColumn("origin", F.lit("incoming")), allowMissingColumns=True
    )
    return out.drop(*names)


def union_distinct(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union by column name (missing columns null) without whole-row copies."""
    return first.unionByName(second, allowMissingColumns=True).distinct()


def merge_statistics(stored: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Counts of a keyed merge for both modes, from one full outer join of keys."""
    s, names = _keyed(stored, keys)
    i, _ = _keyed(incoming, keys)
    s_keys = s.groupBy(*names).agg(F.count(F.lit(1)).alias("_s"))
    i_keys = i.groupBy(*names).agg(F.count(F.lit(1)).alias("_i"))
    both = s_keys.join(i_keys, names, "full_outer")
    totals = both.agg(
        F.coalesce(F.sum("_s"), F.lit(0)).cast("bigint").alias("existing"),
        F.coalesce(F.sum("_i"), F.lit(0)).cast("bigint").alias("processed"),
        F.count_if(F.col("_i").isNotNull()).cast("bigint").alias("_incoming_keys"),
        F.count_if(F.col("_i").isNotNull() & F.col("_s").isNull()).cast("bigint").alias("_new_keys"),
        F.count_if(F.col("_i").isNotNull() & F.col("_s").isNotNull()).cast("bigint").alias("_seen_keys"),
    )
    modes = F.array(
        F.struct(
            F.lit(KEEP).alias("mode"), F.col("existing"), F.col("processed"),
            F.col("_new_keys").alias("new"), F.col("_seen_keys").alias("ignored"),
            F.lit(0).cast("bigint").alias("replaced"),
            (F.col("processed") - F.col("_incoming_keys")).alias("duplicates_removed"),
        ),
        F.struct(
            F.lit(REPLACE).alias("mode"), F.col("existing"), F.col("processed"),
            F.col("_incoming_keys").alias("new"), F.lit(0).cast("bigint").alias("ignored"),
            F.col("_seen_keys").alias("replaced"),
            (F.col("processed") - F.col("_incoming_keys")).alias("duplicates_removed"),
        ),
    )
    return totals.select(F.inline(modes))


def new_keys(target: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Incoming rows whose normalised key is absent from the target."""
    t, names = _keyed(target, keys)
    i, _ = _keyed(incoming, keys)
    return i.join(t.select(*names).distinct(), names, "left_anti").drop(*names)


def assert_unique_keys(df: DataFrame, keys: list[str]) -> None:
    """Fail when a normalised key repeats (checked with one aggregate)."""
    k, names = _keyed(df, keys)
    repeated = k.groupBy(*names).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        sample = "|".join(str(repeated[0][n]) for n in names)
        raise DuplicateKeyError(f"incoming rows repeat the key {keys}: {sample}")


def upsert(target: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert by normalised key.

    Matched target rows take the incoming values of the incoming columns;
    columns only the target has keep their values; unmatched incoming rows
    are added with those columns null; target-only rows stay.
    """
    t, names = _keyed(target, keys)
    i, _ = _keyed(incoming, keys)
    in_cols = list(incoming.columns)
    target_only = [c for c in target.columns if c not in in_cols]
    ti = t.select(*names, *[F.col(c).alias(f"_t_{c}") for c in target.columns]).withColumn("_t", F.lit(True))
    ii = i.select(*names, *[F.col(c).alias(f"_i_{c}") for c in in_cols]).withColumn("_i", F.lit(True))
    joined = ti.join(ii, names, "full_outer")
    matched_incoming = F.col("_i").isNotNull()
    cols = []
    for c in in_cols:
        if c in target.columns:
            cols.append(F.when(matched_incoming, F.col(f"_i_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
        else:
            cols.append(F.col(f"_i_{c}").alias(c))
    for c in target_only:
        cols.append(F.col(f"_t_{c}").alias(c))
    order = [c for c in target.columns] + [c for c in in_cols if c not in target.columns]
    return joined.select(*cols).select(*order)
