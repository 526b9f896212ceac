"""Source divergence audit: how the words of each source differ from its language's other sources.

1. Each task folds whole documents into stripes: per language and term, the number
   of documents and the count in each source. Full stripes are spilled.
2. Spilled stripes with the same key come together sorted and are merged.
3. Merged stripes directly give each source's divergence from the others, summed
   over terms, and the terms that set a source apart.

Shares of a term are smoothed and taken in billionths, so all arithmetic is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuelens.llm.graph import saved
from queuelens.llm.terms import LETTERS, terms
from queuelens.sources.tables import read_table

# A task spills its stripes when they hold this many counts.
MOST_COUNTS = 300_000
# Numbers in a block of terms by sources whose shares are compared at a time.
BLOCK = 2_000_000
STRIPE = "lang int, term binary, documents long, sources array<int>, counts array<long>"

Stripes = dict[tuple[int, bytes], list]


def _batch(stripes: Iterator[tuple[tuple[int, bytes], list]]) -> Iterator[pa.RecordBatch]:
    """Stripes as Arrow batches of a few thousand rows."""
    types = [pa.int32(), pa.binary(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())]
    names = ["lang", "term", "documents", "sources", "counts"]
    rows = []
    for (lang, term), (documents, counts) in stripes:
        rows.append((lang, term, documents, list(counts), list(counts.values())))
        if len(rows) == 5_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of all documents of a task."""
    stripes: Stripes = {}
    held = 0
    for batch in batches:
        langs, sources = batch.column("lang_id").to_pylist(), batch.column("source_id").to_pylist()
        for lang, source, text in zip(langs, sources, batch.column("text").cast(pa.binary())):
            for term, count in Counter(terms(text.as_py(), LETTERS)).items():
                stripe = stripes.setdefault((lang, term), [0, {}])
                stripe[0] += 1
                held += source not in stripe[1]
                stripe[1][source] = stripe[1].get(source, 0) + count
            if held >= MOST_COUNTS:
                yield from _batch(iter(stripes.items()))
                stripes, held = {}, 0
    yield from _batch(iter(stripes.items()))


def _summed(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Merge the neighbouring stripes of ``rows`` that have the same key."""
    lang, term, documents, lists, counts = rows.columns
    new = (lang.to_numpy()[1:] != lang.to_numpy()[:-1]) | pc.not_equal(term[1:], term[:-1]).to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(np.concatenate([[True], new]))
    stripe = np.repeat(np.cumsum(np.concatenate([[0], new])), np.diff(lists.offsets.to_numpy()))
    source = lists.flatten().to_numpy()
    order = np.lexsort((source, stripe))
    stripe, source = stripe[order], source[order]
    first = np.flatnonzero((np.diff(stripe, prepend=-1) != 0) | (np.diff(source, prepend=-1) != 0))
    offsets = pa.array(np.searchsorted(stripe[first], np.arange(len(starts) + 1)), pa.int32())
    columns = [
        lang.take(pa.array(starts)),
        term.take(pa.array(starts)),
        pa.array(np.add.reduceat(documents.to_numpy(), starts)),
        pa.ListArray.from_arrays(offsets, pa.array(source[first])),
        pa.ListArray.from_arrays(offsets, pa.array(np.add.reduceat(counts.flatten().to_numpy()[order], first))),
    ]
    return pa.RecordBatch.from_arrays(columns, rows.schema.names)


def _merged(least: int):
    """Merge stripes, which come sorted, and keep terms in ``least`` documents or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            merged = _summed(batch if last is None else pa.concat_batches([last, batch.cast(last.schema)]))
            # The last stripe may go on in the next batch.
            last = merged.slice(merged.num_rows - 1)
            yield merged.slice(0, merged.num_rows - 1).filter(pc.field("documents") >= least)
        if last is not None:
            yield last.filter(pc.field("documents") >= least)

    return run


def shares(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """``1 + floor(10**9 * (count + 2) / (total + 2 * terms))``, by long division in three steps of a thousand."""
    rest, whole, share = counts + 2, totals + 2 * terms, 0
    for _ in range(3):
        rest = rest * 1000
        share = share * 1000 + rest // whole
        rest = rest % whole
    return share + 1


def _apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _divergences(totals: dict[int, tuple[np.ndarray, int]], most: int):
    """Divergence of each source's shares from the others' and the terms most above the language's share.

    ``totals`` holds, per language, the words of each source and the number of terms.
    """

    def block(lang: int, rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        total, number = totals[lang]
        rows.sort()
        counts = np.zeros((len(rows), len(total)), dtype=np.int64)
        for i, (_, sources, found) in enumerate(rows):
            counts[i, sources] = found
        share = shares(counts, total, number)
        usual = shares(counts.sum(axis=1), total.sum(), number)
        names = np.array([term for term, _, _ in rows], dtype=object)
        for source in range(len(total)):
            others = _apart(share[:, source : source + 1], share).sum(axis=0)
            own = share[:, source]
            above = np.flatnonzero((counts[:, source] > 0) & (own > usual))
            value = _apart(own[above], usual[above])
            best = np.argsort(-value, kind="stable")[:most]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * (len(total) + len(best)), pa.int32()),
                    pa.array([source] * (len(total) + len(best)), pa.int32()),
                    pa.array([*range(len(total)), *[None] * len(best)], pa.int32()),
                    pa.array([*[None] * len(total), *names[above[best]]], pa.binary()),
                    pa.array(np.concatenate([others, value[best]]), pa.int64()),
                ],
                ["lang_id", "source_id", "other_id", "term", "value"],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple]] = {}
        for batch in batches:
            for lang, term, _, sources, counts in zip(*(c.to_pylist() for c in batch.columns)):
                rows = held.setdefault(lang, [])
                rows.append((term, sources, counts))
                if len(rows) * len(totals[lang][0]) >= BLOCK:
                    yield from block(lang, held.pop(lang))
        for lang, rows in held.items():
            yield from block(lang, rows)

    return run


def source_divergence(docs: DataFrame, least: int = 10, most: int = 10) -> DataFrame:
    """Compare the words of each ``lang, source`` of ``docs`` (``text, lang, source``) with its language.

    Terms are runs of letters, A-Z in lower case, found in ``least`` documents of
    their language or more. A source's share of a term is its count plus 2, over
    the sum of these. Two shares p and q differ by (p - q)**2 / (p + q). Returns
    ``lang, source, part, item, value, rank``. For part ``pair`` the items are all
    other sources of the language, with the sum over all terms (0 without any).
    For part ``term`` they are the ``most`` terms of the source that lie furthest
    above the language's share. Ties are ranked by item.

    A null text, language or source counts as an empty one; repeated rows count
    as documents of their own; further columns are ignored. The names of the
    sources go to every task: the result has a row for each pair of them in a
    language, so there are far fewer names than rows.
    """
    read = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), "text")
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = read.select("lang", "source").distinct().withColumn("source_id", place)
    langs = groups.select("lang").distinct().withColumn("lang_id", F.row_number().over(Window.orderBy("lang")) - 1)
    groups = saved(groups.join(langs, "lang"))
    folded = read.join(groups, ["lang", "source"]).select("lang_id", "source_id", "text").mapInArrow(_folded, STRIPE)
    stripes = saved(
        folded.repartition("lang", "term").sortWithinPartitions("lang", "term").mapInArrow(_merged(least), STRIPE)
    )
    words = stripes.select(F.col("lang").alias("lang_id"), F.explode(F.arrays_zip("sources", "counts")).alias("x"))
    words = words.groupBy("lang_id", F.col("x.sources").alias("source_id")).agg(F.sum("x.counts").alias("words"))
    numbers = {r["lang"]: r["count"] for r in stripes.groupBy("lang").count().collect()}
    totals: dict[int, list[int]] = {}
    for r in groups.join(words, ["lang_id", "source_id"], "left").orderBy("lang_id", "source_id").collect():
        totals.setdefault(r["lang_id"], []).append(r["words"] or 0)
    known = {lang: (np.array(counts), numbers.get(lang, 0)) for lang, counts in totals.items()}
    found = saved(
        stripes.mapInArrow(
            _divergences(known, most), "lang_id int, source_id int, other_id int, term binary, value long"
        )
    )
    sums = found.where("term is null").groupBy("lang_id", "source_id", "other_id").agg(F.sum("value").alias("value"))
    other = groups.select("lang_id", F.col("source_id").alias("other_id"), F.col("source").alias("item"))
    pairs = (
        groups.join(other, "lang_id")
        .where("source_id != other_id")
        .join(sums, ["lang_id", "source_id", "other_id"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    )
    telling = found.where("term is not null").join(groups, ["lang_id", "source_id"])
    telling = telling.select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), "value")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = pairs.unionByName(telling).withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= most))


def document_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence between all sources of each language, and the ten most telling terms of each."""
    return source_divergence(read_table(spark, folder, "documents"))
