"""Quality measures against plain Python, and outliers among texts made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np

from queuelens.llm.quality import COVERED, FAR, LACKING, LEAST_SPREAD, MEASURES, USUAL_WORDS, quality_rated

SCHEMA = "doc_id long, text string, lang string, source string, kept string"


def measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    twice = {w for w in windows if windows.count(w) > 1}
    covered = {i + j for i, w in enumerate(windows) if w in twice for j in range(5)}
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(covered),
    )


def usual_text(pick, words="ação de um rio que passa por uma casa velha e clara no alto da serra".split()):
    return " ".join(pick.choice(words) + pick.choice(["", "s", "mente"]) for _ in range(pick.randrange(60, 200)))


def test_measures_equal_plain_python(spark):
    pick = random.Random(4)
    texts = [None, "", " \n\t ", "é", "a b c d e a b c d e f", "x\nx\n x\nx ", "a a a a a a a", "<b># 50%</b>\x0b|&| *$"]
    texts += [" ".join(pick.choice("ab\n") for _ in range(n)) for n in range(4, 40)]
    texts += ["one two three four five six seven\n" * 3000, usual_text(pick)]
    rows = [(i, t, None, "a", "x") for i, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in quality_rated(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    for i, text in enumerate(texts):
        if i == len(texts) - 2:
            assert [got[i][c] for c in ["n_words", *MEASURES]] == [21_000, 81_000, 0, 2_999, 21_000]
            continue
        want = measured(text or "")
        assert tuple(got[i][c] for c in ["n_words", *MEASURES]) == want, text
        assert got[i]["base_failed"] == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert got[i]["kept"] == (not got[i]["base_failed"])


def estimated_distances(rows):
    """Squared distances by a plain estimate over all rows of one group."""
    counts = np.array(rows, dtype=float)
    rates = counts[:, 1:].sum(axis=0) / counts[:, 0].sum()
    points = np.sqrt((counts[:, 1:] + USUAL_WORDS * rates) / (counts[:, :1] + USUAL_WORDS))
    mean, covariance = np.median(points, axis=0), np.eye(len(MEASURES))
    for _ in range(50):
        off = points - mean
        distance = np.einsum("ij,jk,ik->i", off, np.linalg.inv(covariance + np.diag(LEAST_SPREAD**2)), off)
        near = points[np.argsort(distance)[: int(np.ceil(COVERED * len(points)))]]
        mean, covariance = near.mean(axis=0), LACKING * np.cov(near.T, bias=True)
    return distance


def test_outliers_of_each_source_are_rejected(spark):
    pick = random.Random(5)
    rows, odd = [], set()
    for source, spoiled in (("news", 0), ("forum", 30), (None, 5)):
        for i in range(200):
            text = usual_text(pick)
            if i < spoiled:
                text = re.sub(" ", "|#$ ", text)
                odd.add(len(rows))
            rows.append((len(rows), text, "pt", source, "x"))
    # A source full of tables is usual for itself.
    tables = range(len(rows), len(rows) + 100)
    rows += [(i, re.sub(" ", "| ", usual_text(pick)), "pt", "tables", "x") for i in tables]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r["doc_id"]: r for r in quality_rated(docs).collect()}
    assert {i for i, r in got.items() if not r["kept"] and not r["base_failed"]} == odd
    forum = [i for i, _, _, source, _ in rows if source == "forum" and not got[i]["base_failed"]]
    want = estimated_distances([[got[i][c] for c in ["n_words", *MEASURES]] for i in forum])
    assert [got[i]["distance"] > FAR for i in forum] == list(want > FAR)
    clean = np.array([i not in odd for i in forum])
    ours = np.array([got[i]["distance"] for i in forum])
    assert np.allclose(ours[clean], want[clean], atol=0.5)
    again = {r["doc_id"]: r for r in quality_rated(docs.repartition(7)).collect()}
    assert again == got


def test_small_sources_are_estimated_together(spark):
    pick = random.Random(6)
    rows = [(i, usual_text(pick), "pt", f"s{i % 30}", "x") for i in range(120)]
    rows[7] = (7, re.sub(" ", "#|# ", rows[7][1]), "pt", "s7", "x")
    rows.append((500, re.sub(" ", "#|# ", usual_text(pick)), "es", "alone", "x"))
    got = {r["doc_id"]: r for r in quality_rated(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not got[7]["kept"] and got[8]["kept"]
    assert got[500]["kept"] and got[500]["distance"] is None
    assert quality_rated(spark.createDataFrame([], SCHEMA)).count() == 0
