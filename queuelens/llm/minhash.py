"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its word shingles. Equal sets are one class, however
many documents share them. The set of a class is hashed once; the smallest hash
in each of ``BANDS * ROWS`` equal ranges makes its signature, and an empty range
borrows from the first filled one in an order of its own (optimal
densification). Classes that agree on a whole band meet in a bucket, and each
bucket links its members to its smallest one only, so a bucket of n costs n - 1
edges. The connected candidates are then compared on their full sets, in blocks
of bounded size, and only true links form the final components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.llm.graph import components, saved, sorted_groups, spanning_stars
from queuelens.sources.tables import read_table

# Two sets of similarity s share a band with probability 1 - (1 - s**ROWS)**BANDS:
# 0.9998 at 0.8 and over 0.999999 at 0.85.
BANDS, ROWS = 48, 8
# Most shingles and classes that one block of a comparison holds.
BLOCK_SHINGLES, BLOCK_CLASSES = 400_000, 1_000

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LETTER = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1]
_PLACES = np.random.default_rng(12).integers(1, 2**62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> np.ndarray:
    return np.cumprod(np.full(size, 0x9E3779B97F4A7C15, dtype=np.uint64))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word; words are runs of bytes other than ASCII white space."""
    data = np.frombuffer(text, dtype=np.uint8)
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    size = 1 << int(lengths.max() - 1).bit_length()
    return _mixed(np.add.reduceat(_LETTER[data[inside[1:-1]]] * _powers(max(size, 64))[place], first))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words, A-Z lower-cased.

    A shorter text is one shingle, its whole word sequence; a text without words has none.
    """
    hashes = word_hashes((text or "").encode())
    size = min(words, len(hashes))
    if not size:
        return hashes
    runs = len(hashes) - size + 1
    total = np.full(runs, size, dtype=np.uint64)
    for i in range(size):
        total += hashes[i : i + runs] * _PLACES[i % len(_PLACES)]
    return np.unique(_mixed(total))


@lru_cache(maxsize=1)
def _orders(bins: int) -> np.ndarray:
    """For each bin, the rank of every other bin in its own random order."""
    return np.random.default_rng(13).random((bins, bins)).argsort(axis=1).astype(np.int32)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """The ``BANDS`` bucket keys of a sorted, non-empty shingle set."""
    bins = BANDS * ROWS
    place = ((shingles >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
    filled, first = np.unique(place, return_index=True)
    signature = np.zeros(bins, dtype=np.uint64)
    signature[filled] = shingles[first]
    empty = np.setdiff1d(np.arange(bins), filled, assume_unique=True)
    if len(empty):
        signature[empty] = signature[filled[_orders(bins)[np.ix_(empty, filled)].argmin(axis=1)]]
    bands = signature.reshape(BANDS, ROWS)
    return _mixed((bands * _PLACES[:ROWS]).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def _signatures(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), words)
                sizes.append(len(shingles))
                keys.append(blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                bands.append(band_keys(shingles).view(np.int64) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_key", "bands"],
            )

    return run


def _full_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), words).view(np.int64) for text in batch.column("text")]
            columns = [*(batch.column(c) for c in ("doc_id", "unit")), pa.array(sets, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "unit", "shingles"])

    return run


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of shingle sets have 100 * intersection >= percent * union."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = holders[column] > 1  # a shingle of one set only is in no intersection
    owner, (_, column) = owner[shared], np.unique(column[shared], return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        has = np.zeros((len(sets), width), dtype=np.float32)
        has[owner[low:high], column[low:high] - start] = 1
        common += has @ has.T
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    return 100.0 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def _confirmed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "unit"):
            ids = group.column("doc_id").to_numpy()
            order = np.argsort(ids)
            column = group.column("shingles").combine_chunks()
            offsets, values = column.offsets.to_numpy(), column.values.to_numpy()
            sets = [values[offsets[i] : offsets[i + 1]] for i in order]
            root = spanning_stars(similar(sets, percent))
            ids, tied = ids[order], root != np.arange(len(root))
            yield pa.RecordBatch.from_arrays([pa.array(ids[tied]), pa.array(ids[root[tied]])], ["a", "b"])

    return run


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents whose shingle sets are at least ``percent`` % alike.

    Returns one row per row of ``docs`` (needs ``doc_id`` long and ``text``):
    ``doc_id``, ``n_shingles``, ``component_id`` (smallest ``doc_id`` reachable
    over links, its own included) and ``kept`` (the document is that one). A
    null, empty or blank text has no shingles and links with nothing. Repeated
    rows of one ``doc_id`` are copies of each other. A row without ``doc_id``
    has no component and is kept. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = saved(
        docs.mapInArrow(_signatures(words), "doc_id long, n_shingles long, set_key binary, bands array<long>")
    )
    classes = saved(
        signed.where("doc_id is not null and set_key is not null")
        .groupBy("set_key")
        .agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("first"))
        .select("set_key", "first.*")
    )
    buckets = classes.select(F.explode("bands").alias("band"), "doc_id")
    hubs = saved(buckets.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1"))
    stars = buckets.join(hubs, "band").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    near = components(stars)
    links = _links(docs, classes, near, words, percent)
    found = components(links).withColumnRenamed("node", "doc_id")
    groups = classes.join(found, "doc_id", "left").select(
        "set_key", F.coalesce("component", "doc_id").alias("component_id")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        signed.drop("bands")
        .join(groups, "set_key", "left")
        .select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
        )
    )


def _links(docs: DataFrame, classes: DataFrame, near: DataFrame, words: int, percent: int) -> DataFrame:
    """True links between candidate classes, as stars around the smallest id of each block pair."""
    members = near.unionByName(near.select(F.col("component").alias("node"), "component").distinct())
    members = saved(members.join(classes.select(F.col("doc_id").alias("node"), "n_shingles"), "node"))
    blocks = F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_CLASSES)).cast("int")
    sizes = saved(members.groupBy("component").agg(blocks.alias("blocks")))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # Every two blocks of a group meet in one unit; a small group is a unit by itself.
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own"))
    )
    units = (
        members.join(sizes, "component")
        .withColumn("own", own)
        .withColumn("other", F.explode(others))
        .select(
            F.col("node").alias("doc_id"),
            F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("unit"),
        )
    )
    texts = docs.where("doc_id is not null").join(units, "doc_id")
    sets = texts.mapInArrow(_full_sets(words), "doc_id long, unit long, shingles array<long>")
    return sets.repartition("unit").sortWithinPartitions("unit").mapInArrow(_confirmed(percent), "a long, b long")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose sets of three-word shingles are at least 85 % alike."""
    return near_duplicates(read_table(spark, folder, "documents"), words=3, percent=85)
