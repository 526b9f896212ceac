"""Mix sources to target weights: blocks of equal words apportioned by highest quotients."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from queuelens.llm.graph import saved
from queuelens.sources.tables import read_table

# Words in a block. Blocks are smaller where a source's target has under 50 of them.
BLOCK_WORDS, LEAST_BLOCKS, SMALLEST_BLOCK = 256, 50, 8
WORD = r"[^\x20\x09-\x0D]+"


def apportioned(rows: DataFrame, group: Sequence[str], key: str, weight: str, seats: str) -> DataFrame:
    """Share ``seats`` among the rows of each group in proportion to ``weight``.

    Sainte-Lague: seat number j of a row (from 0) has the quotient weight /
    (2j + 1), and the highest quotients win, ties by ``key``. The divisor that
    rounds all weights to their seats lies in a known range, so the seats below
    that range are given at once and only those within it, about three for each
    row, are ranked. Adds ``quota``.
    """
    whole = Window.partitionBy(*group)
    exact = F.col(seats) * F.col(weight) / F.sum(weight).over(whole)
    slack = F.count("*").over(whole) / (2 * F.col(seats))
    sure = F.greatest(F.lit(0), F.floor(exact * (1 - slack) - 0.5)).cast("long")
    most = F.ceil(exact * (1 + slack) + 0.5).cast("long")
    shared = rows.where(f"{weight} > 0 and {seats} > 0").select(
        *group, key, weight, seats, sure.alias("sure"), most.alias("most")
    )
    left = F.col(seats) - F.sum("sure").over(whole)
    ranked = (
        shared.withColumn("left", left)
        .withColumn("seat", F.explode(F.expr("sequence(sure, most)")))
        .withColumn("quotient", F.col(weight) / (2 * F.col("seat") + 1))
        .withColumn("rank", F.row_number().over(whole.orderBy(F.desc("quotient"), key, "seat")))
    )
    won = ranked.groupBy(*group, key).agg(
        (F.first("sure") + F.count_if(F.col("rank") <= F.col("left"))).alias("quota")
    )
    return rows.join(won, [*group, key], "left").withColumn("quota", F.coalesce("quota", F.lit(0)))


def source_targets(sources: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """Add ``target`` words to each source (``origin``, ``source_size``).

    Sources take the weights in turn, by code point, null last. Together they
    get ``share`` times all words; a source stops at ``most`` times its own and
    what it leaves is shared again. That is one common level per weight, found
    with running sums over the sources ordered by the level at which each stops.
    """
    place = (F.row_number().over(Window.orderBy("origin")) - 1) % len(weights)
    ranked = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1)).withColumn(
        "stop", most * F.col("source_size") / F.col("weight")
    )
    order = Window.orderBy("stop", "origin")
    total = F.sum("source_size").over(Window.partitionBy())
    stopped = F.coalesce(F.sum(most * F.col("source_size")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rising = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.withColumn("level", (share * total - stopped) / rising)
    # Of sources that stop at the same level, only the first one's counts none of them as stopped.
    first = F.min(F.when(F.col("level") <= F.col("stop"), F.struct("stop", "origin", "level"))).over(Window.partitionBy())
    return levels.withColumn("common", first["level"]).select(
        "origin",
        "source_size",
        F.least(most * F.col("source_size"), F.coalesce(F.col("common") * F.col("weight"), F.lit(math.inf))).alias("target"),
    )


def mixed(
    docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 1
) -> DataFrame:
    """How many words a mix takes from each row of ``docs`` (``doc_id, text, source``).

    Returns ``doc_id, size, source_size, target, taken``. The words of a source
    are dealt into shards by ``doc_id``. Each source gets a whole number of
    blocks, and each of its shards a whole number of those. Within a shard,
    documents are laid end to end in an order set by ``seed``; the quota takes
    full passes over them first and lays its remaining blocks from the start.
    So documents are taken whole, but for the one in each shard where the quota
    ends, which gives its first words, and a rerun takes the same words. A null
    or blank text has size 0 and gives nothing; a null source is a source.
    Repeated rows count as rows of their own.
    """
    sized = docs.select(
        "doc_id",
        F.struct(F.col("source").isNull().alias("missing"), F.coalesce("source", F.lit("")).alias("name")).alias("origin"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    sized = saved(sized)
    parts = math.ceil(math.sqrt(sized.count()) / 16) or 1
    sized = sized.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(parts)))
    shards = saved(sized.groupBy("origin", "part").agg(F.sum("size").alias("words")))
    sources = shards.groupBy("origin").agg(F.sum("words").alias("source_size"))
    sources = saved(source_targets(sources, weights, share, most))
    whole = sources.where("target > 0").agg(F.min("target").alias("least"), F.sum("target").alias("all")).first()
    block = max(SMALLEST_BLOCK, min(BLOCK_WORDS, int((whole["least"] or 0) / LEAST_BLOCKS)))
    sources = sources.withColumn("blocks", F.lit(round((whole["all"] or 0) / block))).withColumn("all", F.lit(1))
    sources = apportioned(sources, ["all"], "origin", "target", "blocks")
    plan = shards.join(sources.select("origin", "source_size", "target", F.col("quota").alias("seats")), "origin")
    plan = apportioned(plan, ["origin"], "part", "words", "seats")
    quota = F.least(F.col("quota") * block, F.floor(most * F.col("words")))
    passes = F.when(F.col("words") > 0, F.floor(quota / F.col("words"))).otherwise(0)
    plan = saved(
        plan.select("origin", "part", "words", "source_size", "target", passes.alias("passes"), quota.alias("quota"))
    ).withColumn("rest", F.col("quota") - F.col("passes") * F.col("words"))
    laid = Window.partitionBy("origin", "part").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    end = F.sum("size").over(laid.rowsBetween(Window.unboundedPreceding, 0))
    part = F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("end") + F.col("size")))
    return (
        sized.withColumn("end", end)
        .join(plan, ["origin", "part"])
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("passes") * F.col("size") + part).cast("long").alias("taken"),
        )
    )


@F.pandas_udf(StringType())
def first_words(texts: pd.Series, counts: pd.Series) -> pd.Series:
    """Each text up to the end of its word number ``counts``."""

    def cut(text: str, count: int) -> str:
        for number, word in enumerate(re.finditer(WORD, text), 1):
            if number == count:
                return text[: word.end()]
        return text

    return pd.Series([cut(text, count) for text, count in zip(texts, counts)], dtype=object)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighted 3, 1, 2 in turn, takes from each document."""
    return mixed(read_table(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)
