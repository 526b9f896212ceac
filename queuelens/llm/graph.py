"""Shared steps of the operators that link rows: saved tables, groups, components."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.session import checkpoint_dir


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    The plan ends there: a lost executor costs the tasks that read the table,
    not the work that made it.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Split Arrow batches, sorted by ``key``, into one table per key value."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if held and keys[start] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = keys[start]
    if held:
        yield pa.Table.from_batches(held)


def spanning_stars(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row it is connected with."""
    root = np.full(len(linked), -1)
    for first in range(len(linked)):
        if root[first] >= 0:
            continue
        root[first] = first
        front = np.array([first])
        while len(front):
            front = np.flatnonzero(linked[front].any(axis=0) & (root < 0))
            root[front] = first
    return root


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (columns ``a`` and ``b``, long).

    Returns ``node, component`` for every node but the smallest of each
    component, which is its ``component``. Each pass points a node at its
    smallest neighbour, hands its other neighbours on to that one, and shortens
    pointers by a step, so long chains halve. Only neighbours with a smaller id
    are gathered per node. Callers give stars with the smallest id in the
    middle, so that list is short however large a component is.
    """
    links = saved(
        edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct()
    )
    while True:
        near = saved(
            links.groupBy("node").agg(F.min("component").alias("low"), F.collect_set("component").alias("lower"))
        )
        several = F.size("lower") > 1
        steps = near.select("node", "low", several.alias("open")).unionByName(
            near.where(several)
            .select(F.explode("lower").alias("node"), "low", F.lit(True).alias("open"))
            .where("node != low")
        )
        ahead = near.select(F.col("node").alias("low"), F.col("low").alias("next"))
        links = saved(
            steps.join(ahead, "low", "left")
            .groupBy("node", F.coalesce("next", "low").alias("component"))
            .agg(F.max(F.col("open") | F.col("next").isNotNull()).alias("open"))
        )
        if links.where("open").isEmpty():
            return links.select("node", "component")
