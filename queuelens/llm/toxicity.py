"""Toxicity by a weighted lexicon, learned from labelled texts and matched by Aho-Corasick.

Texts are folded first, so that look-alike letters and digits inside words do
not hide a term. Hits inside an exception phrase do not count. The score weighs
the sum of the hits against the length of the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from queuelens.llm.graph import saved
from queuelens.llm.minhash import shingle_set
from queuelens.sources.tables import read_table

# Labelled texts that the lexicon is learned from, at most.
SAMPLE = 20_000
# Terms are whole words or word beginnings of these lengths.
BEGINNINGS = range(4, 11)
# Likelihood ratio that chance reaches for about one candidate in 100,000.
SURE = 20

# Cyrillic and Greek letters that look like Latin ones, and invisible characters.
_ALIKE = dict(zip("авсԁеցһіјкӏмпорԛѕтԝхузαβεικνορτυχ", "abcdeghijklmnopqstwxyzabeiknoptux"))
_FOLDED = {ord(a): b for a, b in _ALIKE.items()} | dict.fromkeys([0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF])
_FOLDED |= {0xFF41 + i: chr(ord("a") + i) for i in range(26)}
_DIGITS = str.maketrans("0134578@$!", "oieastbasi")
_DIGITS_IN_WORD = re.compile(r"[0134578@$!]+(?=[^\W\d_])|(?<=[^\W\d_])[013457]+(?![\w@])")
_WORD = re.compile(r"[^\W\d_]+")


def folded(text: str) -> str:
    """Lower-case words with look-alikes undone, one space before and after each."""
    text = text.lower()
    if not text.isascii():
        text = text.translate(_FOLDED)
    text = _DIGITS_IN_WORD.sub(lambda m: m.group().translate(_DIGITS), text)
    return f" {' '.join(_WORD.findall(text))} "


@dataclass
class Lexicon:
    """Terms with weights, phrases that excuse them, and the curve from hits to a score.

    A term starts with a space and ends with one if it is a whole word.
    ``curve`` holds the offset and the factors of the logarithms of the summed
    weight and of the number of words.
    """

    terms: dict[str, float] = field(default_factory=dict)
    exceptions: frozenset[str] = frozenset()
    clean: float = 0.0
    curve: tuple[float, float, float] = (0.0, 1.0, 0.0)

    def matcher(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), 0.0))
        for term, weight in self.terms.items():
            found.add_word(term, (len(term), weight))
        if len(found):
            found.make_automaton()
        return found


def weight_of_hits(matcher: ahocorasick.Automaton, text: str) -> float:
    """Summed weight of the terms in a folded text, those inside exception phrases left out."""
    hits, excused = [], []
    for end, (length, weight) in matcher.iter(text):
        (hits if weight else excused).append((end - length + 1, end, weight))
    if excused:
        hits = [h for h in hits if not any(a <= h[0] and h[1] <= b for a, b, _ in excused)]
    return sum(weight for _, _, weight in hits)


def _score(lexicon: Lexicon, hits: np.ndarray, words: np.ndarray) -> np.ndarray:
    offset, by_hits, by_words = lexicon.curve
    score = 1 / (1 + np.exp(-(offset + by_hits * np.log1p(hits) + by_words * np.log1p(words))))
    return np.where(hits > 0, score, lexicon.clean)


def _beginnings(text: str) -> set[str]:
    words = set(text.split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for n in BEGINNINGS for w in words if len(w) > n}


def _texts_by_term(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter(), Counter()
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
            counts[toxic].update(_beginnings(text.as_py()))
        for toxic, texts in enumerate(counts):
            columns = [pa.array(texts, pa.string()), pa.array([toxic] * len(texts), pa.int32()), pa.array(texts.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["term", "toxic", "texts"])


def _telling(texts: DataFrame, toxic: int, clean: int) -> DataFrame:
    """Terms whose share of toxic texts is high and can't be chance (a likelihood ratio over ``SURE``).

    Returns ``term, support`` (toxic texts with it), ``clean`` (other texts with
    it) and ``odds``, the log-odds. ``toxic`` and ``clean`` count the ``texts``.
    """
    counts = texts.mapInArrow(_texts_by_term, "term string, toxic int, texts long").groupBy("term")
    counts = counts.agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("texts")).otherwise(0)).alias("support"),
        F.sum(F.when(F.col("toxic") == 0, F.col("texts")).otherwise(0)).alias("clean"),
    )
    both, share = F.col("support") + F.col("clean"), toxic / (toxic + clean)
    ratio = 2 * F.col("support") * F.log(F.col("support") / (both * share))
    ratio += 2 * F.col("clean") * F.log(F.greatest("clean", F.lit(0.5)) / (both * (1 - share)))
    odds = F.log((F.col("support") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    return counts.where("support > 2").withColumn("odds", odds).where((F.col("odds") > 0) & (ratio > SURE))


def _occurring(terms: list[str]):
    number = {term: i for i, term in enumerate(terms)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(number[t] for t in _beginnings(x.as_py()) if t in number) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("alike"), pa.array(found, pa.list_(pa.int32()))], ["alike", "terms"])

    return run


def _folded_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [x.as_py() or "" for x in batch.column("text")]
        # Near copies mostly share their smallest shingle.
        alike = [int(s[0].view(np.int64)) if len(s := shingle_set(t, 5)) else 0 for t in texts]
        columns = [pa.array([folded(t) for t in texts], pa.string()), batch.column("toxic"), pa.array(alike, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["text", "toxic", "alike"])


def _phrases(lexicon: Lexicon):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = lexicon.matcher()
        for batch in batches:
            found, toxic = [], []
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                around = Counter()
                for end, (length, _) in matcher.iter(text):
                    start, stop = end - length + 1, text.index(" ", end)
                    before, after = text.rfind(" ", 0, start), text.find(" ", stop + 1)
                    around[text[start : stop + 1]] += 1
                    around.update([text[max(before, 0) : stop + 1]] * (before >= 0) + [text[start : after + 1]] * (after > 0))
                found += around
                toxic += [label] * len(around)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(toxic, pa.int32())], ["phrase", "toxic"])

    return run


def _chosen(terms: list[str], odds: np.ndarray, cost: np.ndarray, owner: np.ndarray, term: np.ndarray) -> dict[str, float]:
    """Those of the telling terms that add to the others, with their log-odds.

    Terms are taken one by one, the most telling first. A text counts half as
    much each time a taken term occurs in it, so words that merely stand beside
    a taken term are not taken for it. ``cost`` is what the clean texts with a
    term weigh against it; ``owner`` is the toxic text and ``term`` the number
    of each term that occurs in one.
    """
    open_share, taken = np.ones(owner.max() + 1), {}
    left = np.ones(len(terms), dtype=bool)
    length = np.array([len(t) for t in terms])
    while left.any():
        gain = np.bincount(term, open_share[owner], minlength=len(terms)) - cost
        gain[~left] = 0
        best = np.lexsort((length, np.round(gain, 6)))[-1]
        if gain[best] < 2:
            break
        taken[terms[best]] = float(odds[best])
        open_share[owner[term == best]] /= 2
        left[best] = False
    # A beginning covers all longer terms that start with it.
    return {t: w for t, w in taken.items() if not any(t != o and t.startswith(o) for o in taken)}


def _curve(hits: np.ndarray, words: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression of the label on hits and length, by Newton's method with a small ridge."""
    x = np.column_stack([np.ones(len(hits)), np.log1p(hits), np.log1p(words)])
    factors = np.zeros(3)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ factors, -30, 30)))
        slope = x.T @ (toxic - chance) - 0.1 * factors
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + 0.1 * np.eye(3)
        factors = factors + np.linalg.solve(bend, slope)
    return tuple(float(f) for f in factors)


def learned(texts: DataFrame) -> Lexicon:
    """Learn a lexicon from labelled texts (``text``, ``toxic`` 0 or 1), ``SAMPLE`` rows at most.

    Without toxic examples the lexicon is empty and every text scores 0.
    """
    sample = saved(
        texts.where("toxic in (0, 1)")
        .select(F.col("text").cast("string"), F.col("toxic").cast("int"))
        .mapInArrow(_folded_sample, "text string, toxic int, alike long")
    )
    texts = saved(sample.dropDuplicates(["alike", "toxic"]))
    toxic, clean = texts.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    if not toxic or not clean:
        return Lexicon()
    telling = _telling(texts, toxic, clean).orderBy(F.desc("support"), "term").toPandas()
    if telling.empty:
        return Lexicon()
    terms = telling["term"].tolist()
    rows = texts.where("toxic = 1").mapInArrow(_occurring(terms), "alike long, terms array<int>").orderBy("alike").toArrow()
    found = rows.column("terms").combine_chunks()
    owner = np.repeat(np.arange(len(found)), pc.list_value_length(found).to_numpy())
    cost = 4 * telling["clean"].to_numpy() * toxic / (toxic + clean)
    lexicon = Lexicon(_chosen(terms, telling["odds"].to_numpy(), cost, owner, found.flatten().to_numpy()))
    if not lexicon.terms:
        return lexicon
    phrases = sample.mapInArrow(_phrases(lexicon), "phrase string, toxic int").groupBy("phrase")
    phrases = phrases.agg(F.count("*").alias("texts"), F.max("toxic").alias("toxic")).where("texts > 1 and toxic = 0")
    lexicon.exceptions = frozenset(r["phrase"] for r in phrases.select("phrase").collect())
    counted = sample.mapInArrow(_hits(lexicon), "toxic int, hits double, words double").toArrow()
    hits, words, toxic = (counted.column(c).to_numpy() for c in ("hits", "words", "toxic"))
    lexicon.clean = float((toxic[hits == 0].sum() + 0.5) / ((hits == 0).sum() + 1)) if (hits == 0).any() else 0.0
    lexicon.curve = _curve(hits[hits > 0], words[hits > 0], toxic[hits > 0])
    return lexicon


def _counted(lexicon: Lexicon, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Weight of the hits and number of words of each folded text."""
    matcher = lexicon.matcher()
    pairs = [(weight_of_hits(matcher, t) if lexicon.terms else 0.0, t.count(" ") - 1) for t in texts]
    return np.array([hits for hits, _ in pairs], dtype=float), np.array([words for _, words in pairs], dtype=float)


def _hits(lexicon: Lexicon):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = map(pa.array, _counted(lexicon, batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), *columns], ["toxic", "hits", "words"])

    return run


def score_of(lexicon: Lexicon):
    """A function of a text column that gives its toxicity from 0 to 1.

    A text without any term, such as an empty or null one, scores as the
    labelled texts without a term did, which is low.
    """

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(_score(lexicon, *_counted(lexicon, (folded(t or "") for t in texts))))

    return score


def toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs`` (``doc_id``, ``text``), whole texts."""
    return docs.select("doc_id", score_of(lexicon)(F.col("text").cast("string")).alias("score"))


def held_out(doc_id: Column) -> Column:
    """Rows that no lexicon is learned from: a quarter, by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of at most ``SAMPLE`` labelled documents that are not held out.

    The labels are drawn by a hash of their id, so the choice is repeatable, and
    the texts of all other documents stay where they are.
    """
    drawn = labels.where("toxic in (0, 1) and doc_id is not null").where(~held_out(F.col("doc_id")))
    drawn = drawn.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(SAMPLE)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents; a score of 0.3 or more is predicted to be toxic."""
    docs = read_table(spark, folder, "documents")
    lexicon = learned(labelled_texts(docs, read_table(spark, folder, "labels")))
    return toxicity(docs, lexicon).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
