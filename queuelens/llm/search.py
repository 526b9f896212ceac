"""Exact top-k inner products by three-phase uniform threshold.

The components of a vector are split into ``SLICES`` runs, each of which gives
a partial score, and the candidates into blocks.

1. Each block lists, per query and slice, the best partial scores. The scores of
   the listed candidates give a cutoff: at least k candidates reach it.
2. The cutoff goes back to every block. A candidate that reaches it must reach
   the cutoff divided by the number of slices in one slice at least, so only
   those entries are collected.
3. Their scores are completed exactly, and the k best of each query remain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuelens.llm.graph import saved
from queuelens.llm.vectors import matrix, usable, usual_length
from queuelens.sources.tables import read_table

SLICES = 2
# Candidates in a block at most, queries scored at a time, and the blocks a small table is split into.
BLOCK_ROWS, QUERY_ROWS, LEAST_BLOCKS = 50_000, 128, 48


def _slices(queries: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Partial inner products of each slice of components."""
    cuts = np.linspace(0, rows.shape[1], SLICES + 1).astype(int)
    return [queries[:, a:b] @ rows[:, a:b].T for a, b in zip(cuts, cuts[1:])]


def _lists(parts: list[np.ndarray], own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Phase 1: the entries that are among the k best of a slice."""
    listed = np.zeros(own.shape, dtype=bool)
    for part in parts:
        part = np.where(own, -np.inf, part)
        best = np.argpartition(-part, k - 1, axis=1)[:, :k] if k < part.shape[1] else np.arange(part.shape[1])[None, :]
        np.put_along_axis(listed, np.broadcast_to(best, (len(part), best.shape[1])), True, axis=1)
    return np.nonzero(listed & ~own)


def _scored(k: int, with_cutoff: bool):
    """Score the queries of each block against its candidates, which come first."""

    def answers(ids, rows, batch):
        for start in range(0, batch.num_rows, QUERY_ROWS):
            some = batch.slice(start, QUERY_ROWS)
            query_ids = some.column("id").to_numpy()
            parts = _slices(matrix(some.column("vector")), rows)
            own = query_ids[:, None] == ids[None, :]
            if with_cutoff:
                cutoff = some.column("cutoff").to_numpy(zero_copy_only=False)[:, None]
                q, c = np.nonzero(np.logical_or.reduce([p >= cutoff / SLICES for p in parts]) & ~own)
            else:
                q, c = _lists(parts, own, k)
            score = sum(p[q, c] for p in parts)
            if with_cutoff:
                enough = score >= cutoff[q, 0]
                q, c, score = q[enough], c[enough], score[enough]
            columns = [query_ids[q], ids[c], score.astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["query_id", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, ids, rows = None, [], None, None
        for batch in batches:
            keys = batch.column("block").to_numpy() * 2 + batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                if block != keys[start] // 2:
                    block, held, rows = keys[start] // 2, [], None
                if not keys[start] % 2:
                    held.append((part.column("id").to_numpy(), matrix(part.column("vector"))))
                    continue
                if rows is None and held:
                    ids, rows = (np.concatenate(x) for x in zip(*held))
                    held = []
                if rows is not None:
                    yield from answers(ids, rows, part)

    return run


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    ``vectors`` and ``queries`` have ``vec_id`` (long) and ``vector`` (array of
    long). Scores are exact while their absolute terms sum to less than 2**53.
    Returns ``query_id, rank, vec_id, score``, ties to the smaller ``vec_id``.
    A query's own ``vec_id`` is no candidate for it. Null vectors, those with
    null components or of an unusual length, and rows without ``vec_id`` take
    no part. With fewer than ``k`` candidates, all are returned.
    """
    length = usual_length(vectors, "vector")

    def clean(df: DataFrame) -> DataFrame:
        right = F.col("vec_id").isNotNull() & usable(F.col("vector"), length)
        return df.where(right).select(F.col("vec_id").cast("long").alias("id"), F.col("vector").cast("array<long>"))

    rows, asked = saved(clean(vectors)), saved(clean(queries))
    number = rows.count()
    blocks = max(-(-number // BLOCK_ROWS), min(LEAST_BLOCKS, -(-number // 1_000)), 1)
    placed = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).select(
        "block", F.lit(0).alias("asks"), "id", "vector", F.lit(None).cast("double").alias("cutoff")
    )

    def answered(asking: DataFrame, with_cutoff: bool) -> DataFrame:
        everywhere = asking.select(
            F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(1).alias("asks"), "id", "vector", "cutoff"
        )
        return (
            placed.unionByName(everywhere)
            .repartition("block")
            .sortWithinPartitions("block", "asks")
            .mapInArrow(_scored(k, with_cutoff), "query_id long, vec_id long, score long")
        )

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    listed = answered(asked.withColumn("cutoff", F.lit(None).cast("double")), False)
    cutoffs = saved(
        listed.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .groupBy(F.col("query_id").alias("id"))
        .agg(F.when(F.count("*") == k, F.min("score")).cast("double").alias("cutoff"))
    )
    asking = asked.join(cutoffs, "id", "left").withColumn("cutoff", F.coalesce("cutoff", F.lit(float("-inf"))))
    return (
        answered(asking, True)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best matches, by fixed-point inner product, of every hundredth embedding id."""
    rows = read_table(spark, folder, "embeddings")
    rows = rows.where(usable(F.col("embedding"), usual_length(rows, "embedding")))
    fixed = rows.select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector")
    )
    return top_matches(fixed, fixed.where(F.col("vec_id") % 100 == 0), k=10)
