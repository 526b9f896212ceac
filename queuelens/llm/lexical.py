"""Ranked lexical search turned round: documents stream past an index of the questions.

The questions are few and the documents many, so the questions are indexed: each
term lists the items that hold it. Every task gets this index and

1. counts the index's terms in its documents, from which the terms' weights follow;
2. adds up each document's scores along the index, with a bounded heap of the best
   documents per item.

The heaps of all tasks are merged into one ranking per item. Scores are BM25 in
whole numbers, so they do not depend on the order of the documents.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuelens.llm.graph import saved
from queuelens.llm.terms import LETTERS_AND_DIGITS, terms
from queuelens.sources.tables import read_table

# Entries of an index at most; more questions take further passes over the documents.
INDEX_ENTRIES = 1_000_000
# Scores that a task holds at a time.
SCORES = 4_000_000


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            (item, term, times)
            for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text").cast(pa.binary()))
            for term, times in Counter(terms(text.as_py(), LETTERS_AND_DIGITS)).items()
        ]
        types = [batch.schema.field("item_id").type, pa.binary(), pa.int64()]
        columns = zip(*rows) if rows else [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["item_id", "term", "times"])


def _counted(known: dict[bytes, int]):
    """Length of every document with terms, and the count of each of the ``known`` ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())):
                counts = Counter(terms(text.as_py(), LETTERS_AND_DIGITS))
                if counts:
                    found = sorted((known[t], counts[t]) for t in counts.keys() & known.keys())
                    rows.append((doc, counts.total(), [t for t, _ in found], [n for _, n in found]))
            types = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())]
            columns = zip(*rows) if rows else [[], [], [], []]
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "length", "terms", "counts"])

    return run


def _best(index: tuple[np.ndarray, np.ndarray, np.ndarray], weights: np.ndarray, number: int, length: int, k: int):
    """The ``k`` best documents of a task for each item.

    ``index`` holds where each term's items start, the items and how often they
    have the term.
    """
    starts, items, times = index
    size = int(items.max()) + 1
    listed = np.diff(starts)

    def scores(lengths: np.ndarray, doc: np.ndarray, term: np.ndarray, count: np.ndarray) -> np.ndarray:
        longer = 75 + 25 * lengths[doc] * number // length
        gain = weights[term] * (1_000_000_000 * count // (1_000 * count + 12 * longer))
        many = listed[term]
        entry = np.arange(many.sum()) + np.repeat(starts[term] - np.cumsum(many) + many, many)
        score = np.zeros(len(lengths) * size, dtype=np.int64)
        np.add.at(score, np.repeat(doc, many) * size + items[entry], np.repeat(gain, many) * times[entry])
        return score.reshape(-1, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: list[list[tuple[int, int]]] = [[] for _ in range(size)]
        least = np.ones(size, dtype=np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, max(1, SCORES // size)):
                part = batch.slice(start, max(1, SCORES // size))
                lists = part.column("terms")
                docs, lengths = part.column("doc_id").to_numpy(), part.column("length").to_numpy()
                doc = np.repeat(np.arange(len(docs)), np.diff(lists.offsets.to_numpy()))
                term, count = lists.flatten().to_numpy(), part.column("counts").flatten().to_numpy()
                score = scores(lengths, doc, term, count)
                for row, item in zip(*np.nonzero(score >= least)):
                    heap, entry = heaps[item], (int(score[row, item]), -int(docs[row]))
                    if len(heap) < k:
                        heapq.heappush(heap, entry)
                    else:
                        heapq.heappushpop(heap, entry)
                    if len(heap) == k:
                        least[item] = heap[0][0]
        rows = [(item, -doc, score) for item, heap in enumerate(heaps) for score, doc in heap]
        if rows:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), pa.int64(), pa.int64()])]
            yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])

    return run


def _ranked(docs: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """Rank ``docs`` for the items of one index, given as ``item_id, term, times``."""
    rows = asked.toPandas()
    names, item = np.unique(rows["item_id"].to_numpy(), return_inverse=True)
    found, term = np.unique(rows["term"].map(bytes).to_numpy(dtype=object), return_inverse=True)
    order = np.lexsort((item, term))
    starts = np.concatenate([[0], np.cumsum(np.bincount(term, minlength=len(found)))])
    index = starts, item[order], rows["times"].to_numpy()[order]
    counted = saved(
        docs.mapInArrow(
            _counted({t: i for i, t in enumerate(found)}),
            "doc_id long, length long, terms array<int>, counts array<long>",
        )
    )
    number, length = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    having = dict(counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect())
    weights = [math.floor(1000 * math.log((2 * number + 2) / (2 * having.get(t, 0) + 1))) for t in range(len(found))]
    best = counted.where("doc_id is not null").mapInArrow(
        _best(index, np.array(weights, dtype=np.int64), number, length, k), "item int, doc_id long, score long"
    )
    labels = docs.sparkSession.createDataFrame(
        [(i, name) for i, name in enumerate(names.tolist())], f"item int, item_id {asked.schema['item_id'].dataType.simpleString()}"
    )
    return best.join(F.broadcast(labels), "item")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents (``doc_id, text``) that match each item (``item_id, text``) best.

    Terms are runs of letters and digits, A-Z in lower case. A document scores by
    BM25 (k1 = 1.2, b = 0.25) for every term of the item, repeats included.
    Returns ``item_id, rank, doc_id, score``; equal scores rank by ``doc_id``, and
    documents that share no term with an item are not listed for it.

    Texts that are null or have no term match nothing and do not count as
    documents. Rows without ``doc_id`` count, but are not listed; rows that repeat
    one are ranked each. Items without ``item_id`` are left out. Rows that repeat
    an ``item_id`` are one item with the terms of all its different texts.
    """
    asked = items.where("item_id is not null").select("item_id", "text").distinct()
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, term binary, times long"
    entries = saved(asked.mapInArrow(_item_terms, schema).groupBy("item_id", "term").agg(F.sum("times").alias("times")))
    passes = -(-entries.count() // INDEX_ENTRIES)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if not passes:
        nothing = "item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")
        return entries.select(*nothing)
    indexes = [entries.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i) for i in range(passes)]
    best = reduce(DataFrame.unionByName, [_ranked(texts, index, k) for index in indexes if not index.isEmpty()])
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
