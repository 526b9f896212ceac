"""Shards of nearly equal bytes by Karmarkar-Karp differencing; equal texts stay together."""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuelens.llm.graph import saved
from queuelens.sources.tables import read_table

# Small groups are bundled into this many items per shard, so what the driver
# balances does not grow with the table.
BUNDLES_PER_SHARD = 400


def largest_differencing(sizes: Sequence[int], shards: int) -> list[int]:
    """Assign each size to one of ``shards`` so that the sums come close to each other.

    Each size starts as a partial partition of its own. The two partitions with
    the largest spread are combined again and again, the largest part of one
    with the smallest of the other.
    """
    if not sizes:
        return []
    # A part is (sum, members); members are nested pairs, so joining two is cheap.
    heap = [(-size, i, [(size, i)] + [(0, None)] * (shards - 1)) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    for number in range(len(sizes), 2 * len(sizes) - 1):
        one, other = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        parts = [
            (a + b, y if x is None else x if y is None else (x, y)) for (a, x), (b, y) in zip(one, reversed(other))
        ]
        parts.sort(key=lambda part: -part[0])
        heapq.heappush(heap, (parts[-1][0] - parts[0][0], number, parts))
    shard_of = [0] * len(sizes)
    for shard, (_, members) in enumerate(heap[0][2]):
        open_pairs = [] if members is None else [members]
        while open_pairs:
            item = open_pairs.pop()
            if isinstance(item, tuple):
                open_pairs.extend(item)
            else:
                shard_of[item] = shard
    return shard_of


def balanced_shards(docs: DataFrame, shards: int = 24, overhead: int = 8) -> DataFrame:
    """Put every row of ``docs`` (``doc_id``, ``text``) into one of ``shards``.

    A row weighs the UTF-8 bytes of its text plus ``overhead``. Rows with equal
    texts are one indivisible group; a null text counts as an empty one. A
    group larger than an even share has a shard of its own. Returns ``doc_id,
    size, text_crc32, shard, slot``: ``slot`` numbers the rows of a shard from
    0 without gaps. Repeated rows and rows without ``doc_id`` each get a slot.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + overhead).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.md5(text)).alias("group"),
    )
    groups = saved(rows.groupBy("group").agg(F.sum("size").alias("size"), F.count("*").alias("rows")))
    total = groups.agg(F.sum("size").alias("size"), F.sum("rows").alias("rows")).first()
    bundles = shards * BUNDLES_PER_SHARD
    bundle = F.pmod(F.xxhash64("group"), F.lit(bundles))
    # At most `bundles` groups can be this large.
    large = F.col("size") * bundles > (total["size"] or 0)
    items = (
        groups.groupBy(F.when(large, F.col("group")).alias("group"), F.when(~large, bundle).alias("bundle"))
        .agg(F.sum("size").alias("size"))
        .orderBy(F.desc("size"), "group", "bundle")
        .collect()
    )
    placed = list(zip(items, largest_differencing([item["size"] for item in items], shards)))
    spark = docs.sparkSession
    alone = spark.createDataFrame([(i["group"], s) for i, s in placed if i["group"] is not None], "group binary, own int")
    bundled = spark.createDataFrame([(i["bundle"], s) for i, s in placed if i["group"] is None], "bundle long, shared int")
    located = (
        rows.withColumn("bundle", bundle)
        .join(F.broadcast(alone), "group", "left")
        .join(F.broadcast(bundled), "bundle", "left")
        .withColumn("shard", F.coalesce("own", "shared"))
    )
    return numbered(located, total["rows"] or 0).select("doc_id", "size", "text_crc32", "shard", "slot")


def numbered(rows: DataFrame, count: int) -> DataFrame:
    """Add ``slot``, a gapless number from 0 within each ``shard``.

    Each shard is numbered in parts: a part starts where the counts of the
    parts before it end, so no task sees a whole shard.
    """
    parts = math.ceil(math.sqrt(count) / 16) or 1
    rows = saved(rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts))))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("shard", "part")
        .agg(F.count("*").alias("count"))
        .select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32"))
    return rows.withColumn("place", within).join(starts, ["shard", "part"]).withColumn("slot", F.col("start") + F.col("place") - 1)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    return balanced_shards(read_table(spark, folder, "documents"), shards=24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
