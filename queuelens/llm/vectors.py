"""Near-duplicate embeddings: spherical k-means cells, blocked cosine products, one kept per group."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from queuelens.llm.graph import components, saved, spanning_stars
from queuelens.session import cut_lineage
from queuelens.sources.tables import read_table

# Vectors that the cell centres are fitted on, and the most centres.
SAMPLE, MOST_CELLS = 40_000, 2_000
# Most rows and numbers of a block; two blocks are compared at a time, in tiles.
BLOCK_ROWS, BLOCK_NUMBERS, TILE_ROWS = 4_096, 1 << 18, 512
# Blocks of either side that a task reads.
TASK_BLOCKS = 4


def usable(vector: Column, length: int) -> Column:
    """The vector has ``length`` components, all present and finite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) == length) & fine


def usual_length(vectors: DataFrame, column: str) -> int:
    """The most frequent vector length (the smallest of several), 0 for a table without vectors."""
    sizes = vectors.where(F.size(column) > 0).groupBy(F.size(column).alias("length")).count()
    first = sizes.orderBy(F.desc("count"), "length").first()
    return first["length"] if first else 0


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix of doubles."""
    rows = len(column)
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def unit_rows(values: np.ndarray) -> np.ndarray:
    """Each row scaled to length 1; scaling by the largest component first keeps squares in range."""
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def cell_centres(sample: np.ndarray, cells: int, rounds: int = 12) -> np.ndarray:
    """Unit centres of a spherical k-means over unit vectors."""
    pick = np.random.default_rng(5)
    centres = sample[pick.choice(len(sample), cells, replace=False)]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        order = np.argsort(nearest, kind="stable")
        used, first = np.unique(nearest[order], return_index=True)
        sums = np.add.reduceat(sample[order], first, axis=0)
        length = np.linalg.norm(sums, axis=1)
        centres[used[length > 1e-9]] = (sums / np.maximum(length, 1e-9)[:, None])[length > 1e-9]
    return centres


def _placed(centres: np.ndarray):
    """Task function: add the nearest centre of each vector as ``cell``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cell = (unit_rows(matrix(batch.column("embedding"))) @ centres.T).argmax(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32))], [*batch.schema.names, "cell"])

    return run


def _packed(kind: np.dtype, size: int):
    """Task function: pack the rows of a partition, a few blocks, into one row per block of ``size`` vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        rows = pa.Table.from_batches(held)
        for start in range(0, len(rows), size):
            block = rows.slice(start, size)
            parts = [block.column(c).to_numpy() for c in ("vec_id", "copies")] + [matrix(block.column("embedding")).astype(kind)]
            yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()]) for part in parts], ["ids", "copies", "vectors"])

    return run


def _linked(kind: np.dtype, cosine: float):
    """Task function: links of each vector found in each pair of blocks, and the first vector it is connected with there."""
    # Linked vectors are at most this far apart, along any direction too. The margin covers rounding.
    reach = math.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-6

    def opened(block: pa.StructScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, copies = (np.frombuffer(block[c].as_buffer(), np.int64) for c in ("ids", "copies"))
        return ids, copies, unit_rows(np.frombuffer(block["vectors"].as_buffer(), kind).astype(np.float64).reshape(len(ids), -1))

    def links_between(one: pa.StructScalar, two: pa.StructScalar) -> pa.RecordBatch | None:
        same = one["block"] == two["block"]
        (ids, copies, a), (other_ids, other_copies, b) = opened(one), opened(two)
        # Along the line between the blocks' means, only vectors near the other block can have links there.
        way = a.mean(axis=0) - b.mean(axis=0)
        way /= max(np.linalg.norm(way), 1e-12)
        order, other_order = np.argsort(a @ way, kind="stable"), np.argsort(-(b @ way), kind="stable")
        a, b = a[order], b[other_order]
        ahead, other_ahead = a @ way, -(b @ way)
        rough, other_rough = a.astype(np.float32), b.astype(np.float32)
        least = cosine - (a.shape[1] + 8) * 2.0**-23
        linked = np.zeros((len(a), len(b)), dtype=bool)
        links, other_links = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        for start in range(0, len(a), TILE_ROWS):
            end = np.searchsorted(other_ahead, reach - ahead[start], "right")
            if not end:
                break
            # Single precision finds the rows that may have links, double precision decides.
            near = (rough[start : start + TILE_ROWS] @ other_rough[:end].T).max(axis=1) >= least
            rows = start + np.flatnonzero(near)
            if not len(rows):
                continue
            hits = a[rows] @ b[:end].T >= cosine
            if same:
                hits &= order[rows][:, None] != other_order[:end]
            linked[np.ix_(order[rows], other_order[:end])] = hits
            links[order[rows]] += hits @ other_copies[other_order[:end]]
            other_links[other_order[:end]] += copies[order[rows]] @ hits
        hosts, guests = np.flatnonzero(links), np.flatnonzero(other_links)
        if not len(hosts):
            return None
        linked = linked[np.ix_(hosts, guests)]
        if not same:
            guests = guests + len(ids)
            ids, links = np.concatenate([ids, other_ids]), np.concatenate([links, other_links])
        nodes = np.union1d(hosts, guests)
        nodes = nodes[np.argsort(ids[nodes], kind="stable")]
        place = np.zeros(len(ids), dtype=np.int64)
        place[nodes] = np.arange(len(nodes))
        pairs = np.zeros((len(nodes), len(nodes)), dtype=bool)
        pairs[np.ix_(place[hosts], place[guests])] = linked
        pairs[np.ix_(place[guests], place[hosts])] = linked.T
        columns = [ids[nodes], links[nodes], ids[nodes][spanning_stars(pairs)]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["vec_id", "links", "root"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, two in zip(batch.column("one"), batch.column("two")):
                found = links_between(one, two)
                if found is not None:
                    yield found

    return run


def near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link vectors with at least this cosine and keep one of each connected group.

    Returns one row per row of ``vectors`` (needs ``vec_id`` long and
    ``embedding``, an array of numbers): ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest ``vec_id`` reachable, itself
    included) and ``kept``. Vectors that are null, empty, zero, of an unusual
    length, or hold null or non-finite components link with nothing, as do
    rows without ``vec_id``, which have no component and are kept. Equal
    vectors are compared once, as a class with its number of copies.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    length = usual_length(vectors, "embedding")
    good = F.col("vec_id").isNotNull() & usable(F.col("embedding"), length)
    good &= F.exists("embedding", lambda x: x != 0)
    classes = saved(
        vectors.where(good).groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    )
    number = classes.count()
    if not number:
        return vectors.select(
            "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
        )
    sample = classes.select("embedding", "vec_id").orderBy(F.xxhash64("vec_id")).limit(SAMPLE)
    sample = unit_rows(matrix(sample.select("embedding").toArrow().column(0)))
    cells = min(MOST_CELLS, max(1, round(math.sqrt(number) / 8)), len(sample))
    found = saved(_compared(classes, cell_centres(sample, cells), number, length, cosine))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    results = (
        classes.join(links, "vec_id", "left")
        .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
        .where("n_links > 0")
    )
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
    return vectors.join(results, "embedding", "left").select(
        "vec_id",
        F.when(F.col("vec_id").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def _compared(classes: DataFrame, centres: np.ndarray, number: int, length: int, cosine: float) -> DataFrame:
    """Links of each vector found in each pair of blocks.

    Blocks hold vectors of the same or neighbouring cells. Every task reads a few
    blocks of either side from the checkpoint folder, so the vectors are stored
    once, not once per pair that they are compared in.
    """
    stored = classes.schema["embedding"].dataType
    kind = np.dtype(np.float32 if stored.elementType == FloatType() else np.float64)
    size = max(1, min(BLOCK_ROWS, BLOCK_NUMBERS // length))
    blocks = cut_lineage(
        classes.select("vec_id", "copies", "embedding")
        .mapInArrow(_placed(centres), f"vec_id long, copies long, embedding {stored.simpleString()}, cell int")
        .repartitionByRange(-(-number // (size * TASK_BLOCKS)), "cell", "vec_id")
        .sortWithinPartitions("cell", "vec_id")
        .mapInArrow(_packed(kind, size), "ids binary, copies binary, vectors binary")
        .withColumn("block", F.monotonically_increasing_id())
    )
    one, two = (blocks.select(F.struct("*").alias(side)) for side in ("one", "two"))
    pairs = one.hint("shuffle_replicate_nl").join(two, F.col("one.block") <= F.col("two.block"))
    return pairs.mapInArrow(_linked(kind, cosine), "vec_id long, links long, root long")


def embedding_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.9."""
    return near_vectors(read_table(spark, folder, "embeddings"), cosine=0.9)
