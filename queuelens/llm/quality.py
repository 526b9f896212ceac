"""Quality rules: documents whose statistics lie far from those of their language and source.

Fixed rules first reject texts that are too short or repeat themselves. From the
rest, each language and source learns what its texts usually look like: a
minimum-covariance-determinant estimate, the mean and covariance of the three
quarters of its documents that lie closest together. Documents too far from it,
by Mahalanobis distance, are rejected.

The estimate starts from medians and quartiles. Each step measures all distances,
keeps the nearest three quarters and takes their mean and covariance, until these
have been seen before. Spark counts and sums over all documents; only the sums of each
group, a few numbers, are turned into an estimate.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuelens.llm.graph import saved
from queuelens.sources.tables import read_table

SPACE, SYMBOLS = b" \t\n\x0b\x0c\r", b"#*$%&|<>"
# Second and later bytes of a character in UTF-8.
_CONTINUED = bytes(range(0x80, 0xC0))

MEASURES = ["word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# A measure is a rate per word. A short text's rate leans on its group's, as if it had this many more words.
USUAL_WORDS = 50
# Least standard deviation of the square root of each rate, so that one stray symbol is not far out.
LEAST_SPREAD = np.array([0.05, 0.1, 0.1, 0.1])
# Roots are kept as whole numbers of this fraction, so that sums do not depend on their order.
UNIT = 1024
# Sources with fewer documents are estimated together.
LEAST_DOCUMENTS = 50
# Share of the documents that an estimate covers, and what their covariance lacks if all are normal.
COVERED, LACKING = 0.75, 1.49
# Squared distance that one in a thousand normal documents exceeds (chi-square, four measures).
FAR = 18.47
MOST_STEPS = 20


def repeated_words(words: list[bytes], width: int = 5) -> int:
    """Words that lie in a window of ``width`` words which the text holds twice or more."""
    windows = Counter(zip(*(words[i:] for i in range(width))))
    if windows.total() == len(windows):
        return 0
    count, end = 0, 0
    for start, window in enumerate(zip(*(words[i:] for i in range(width)))):
        if windows[window] > 1:
            count += start + width - max(start, end)
            end = start + width
    return count


def text_measures(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words of a text in UTF-8."""
    words = text.split()
    lines = Counter(line for line in text.split(b"\n") if line.strip(SPACE))
    return (
        len(words),
        len(text.translate(None, SPACE + _CONTINUED)),
        len(text) - len(text.translate(None, SYMBOLS)),
        lines.total() - len(lines),
        repeated_words(words),
    )


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        rows = [text_measures(t.as_py() or b"") for t in texts]
        counts = np.array(rows, dtype=np.int64).reshape(-1, 5).T
        kept = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in kept] + [pa.array(c) for c in counts], [*kept, "n_words", *MEASURES]
        )


def _grouped(measured: DataFrame) -> DataFrame:
    """The group that each ``lang, source`` is estimated in, with that group's rates.

    A source with few documents joins the other small ones of its language, and
    these join those of other languages if they are still few.
    """
    sizes = measured.where("not base_failed").groupBy("lang", "source")
    sizes = sizes.agg(F.count("*").alias("documents"), *[F.sum(c).alias(c) for c in ["n_words", *MEASURES]])
    small = F.col("documents") < LEAST_DOCUMENTS
    together = F.sum("documents").over(Window.partitionBy("lang", small)) < LEAST_DOCUMENTS
    group = F.struct(
        F.when(together, 2).when(small, 1).otherwise(0).alias("level"),
        F.when(~together, F.col("lang")).alias("lang"),
        F.when(~small, F.col("source")).alias("source"),
    )
    whole = Window.partitionBy("group")
    rates = [F.sum(c).over(whole) / F.sum("n_words").over(whole) for c in MEASURES]
    return sizes.withColumn("group", group).select(
        "lang", "source", "group", F.sum("documents").over(whole).alias("documents"), F.array(*rates).alias("rates")
    )


def _distance(mean: Column, inverse: Column) -> Column:
    """Squared Mahalanobis distance of ``point``; ``inverse`` holds the matrix row by row."""
    size = len(MEASURES)
    off = [F.col("point")[i] / UNIT - mean[i] for i in range(size)]
    return sum(off[i] * off[j] * inverse[i * size + j] for i in range(size) for j in range(size))


def _inverted(mean: np.ndarray, covariance: np.ndarray) -> tuple[list[float], list[float]]:
    return mean.tolist(), np.linalg.inv(covariance + np.diag(LEAST_SPREAD**2)).ravel().tolist()


def _start(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """First estimate: medians, and spreads from the quartiles (1.349 deviations apart if normal)."""
    for rows in groups:
        found = []
        for low, middle, high in rows["quartiles"].map(lambda q: np.stack(q).T / UNIT):
            found.append(_inverted(middle, np.diag(((high - low) / 1.349) ** 2)))
        yield rows[["id"]].assign(mean=[m for m, _ in found], inverse=[v for _, v in found])


def _step(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Mean and covariance from the number of near documents, their sums and sums of products."""
    size = len(MEASURES)
    for rows in groups:
        found = []
        for count, *sums in rows.drop(columns="id").to_numpy(dtype=float):
            mean = np.array(sums[:size]) / count / UNIT
            square = np.zeros((size, size))
            square[np.triu_indices(size)] = np.array(sums[size:]) / count / UNIT**2
            square += np.triu(square, 1).T
            found.append(_inverted(mean, LACKING * (square - np.outer(mean, mean))))
        yield rows[["id"]].assign(mean=[m for m, _ in found], inverse=[v for _, v in found])


def _estimates(points: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimate of each group: ``id, mean, inverse``."""
    schema = "id long, mean array<double>, inverse array<double>"
    axes = [F.col("point")[i] for i in range(len(MEASURES))]
    quartiles = F.array(*[F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))) for x in axes])
    pairs = [axes[i] * axes[j] for i, j in zip(*np.triu_indices(len(axes)))]
    names = [f"sum_{n}" for n in range(len(axes) + len(pairs))]
    # Only rings far outside can overflow, and these are not used.
    sums = [F.try_sum(x).alias(name) for x, name in zip([*axes, *pairs], names)]
    estimates = saved(points.groupBy("id").agg(quartiles.alias("quartiles")).mapInPandas(_start, schema))
    inside = Window.partitionBy("id").orderBy("ring").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("documents").over(inside), F.lit(0))
    needed = COVERED * F.sum("documents").over(Window.partitionBy("id"))
    seen = set()
    for _ in range(MOST_STEPS):
        # Documents are summed in rings around the mean, each wider by about four per cent.
        ring = F.floor(16 * F.log2(1 + _distance(F.col("mean"), F.col("inverse"))))
        rings = points.join(estimates, "id").groupBy("id", ring.alias("ring")).agg(F.count("*").alias("documents"), *sums)
        nearest = rings.withColumn("near", before < needed).where("near").groupBy("id")
        estimates = saved(nearest.agg(*[F.sum(c).alias(c) for c in ["documents", *names]]).mapInPandas(_step, schema))
        state = estimates.agg(F.bit_xor(F.xxhash64(*estimates.columns))).first()[0]
        if state in seen:
            break
        seen.add(state)
    return estimates


def quality_rated(docs: DataFrame) -> DataFrame:
    """Measure every text of ``docs`` (``doc_id, text, lang, source``) and say which to keep.

    Returns ``doc_id, n_words``, the measures, ``base_failed``, ``kept`` and
    ``distance``, the squared distance from the usual text of the same language
    and source. A null text has no words, and fails. A null language or source
    counts as an empty one. ``distance`` is null, and rejects nothing, for texts
    that failed and where fewer than ``LEAST_DOCUMENTS`` are left to learn from.
    Repeated rows count as rows of their own; further columns are left out.
    """
    read = docs.select("doc_id", *[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")], "text")
    schema = read.drop("text").schema
    for name in ["n_words", *MEASURES]:
        schema = schema.add(name, "long")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = saved(read.mapInArrow(_measured, schema).withColumn("base_failed", failed))
    groups = saved(_grouped(measured).withColumn("id", F.xxhash64("group")))
    rates = [
        F.sqrt((F.col(c) + USUAL_WORDS * F.col("rates")[i]) / (F.col("n_words") + USUAL_WORDS))
        for i, c in enumerate(MEASURES)
    ]
    point = F.array(*[F.round(UNIT * r).cast("long") for r in rates])
    placed = saved(measured.join(groups, ["lang", "source"], "left").withColumn("point", point).drop("rates", "group"))
    learned = placed.where(~F.col("base_failed") & (F.col("documents") >= LEAST_DOCUMENTS))
    distance = F.when(~F.col("base_failed"), _distance(F.col("mean"), F.col("inverse")))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= FAR)
    return (
        placed.join(_estimates(learned.select("id", "point")), "id", "left")
        .withColumn("distance", distance)
        .select("doc_id", "n_words", *MEASURES, "base_failed", kept.alias("kept"), "distance")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rated(read_table(spark, folder, "documents"))
