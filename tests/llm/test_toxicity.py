"""Toxicity lexicon: folding, exceptions, length, and accuracy on held-out labels."""

from __future__ import annotations

import os
import random

import pytest

from queuelens.llm.toxicity import Lexicon, folded, held_out, labelled_texts, learned, toxicity, weight_of_hits


def test_folding_undoes_disguises():
    # Made-up disguises of a harmless word: digits, Cyrillic letters, full width, an invisible joiner.
    for text in ("Gremlin", "gr3ml1n", "grеmlіn", "ｇｒｅｍｌｉｎ", "grem​lin", "gremlin!!", "(gremlin)"):
        assert folded(text) == " gremlin "
    assert folded("10 apples,  2.5 kg") == " apples kg "
    assert folded("") == "  "


def test_exception_phrases_excuse_a_hit():
    matcher = Lexicon({" gremlin": 2.0, " ogre ": 1.0}, frozenset({" garden gremlin "})).matcher()
    assert weight_of_hits(matcher, " a gremlin and gremlins ") == 4.0
    assert weight_of_hits(matcher, " a garden gremlin and an ogre ") == 1.0
    assert weight_of_hits(matcher, " ogres ") == 0.0


def test_learns_terms_from_made_up_labels(spark):
    pick = random.Random(4)
    words = [f"{a}{b}" for a in ("lor", "ip", "dol", "am", "con") for b in ("em", "sum", "or", "et", "sect")]
    rows = []
    for i in range(600):
        text = pick.choices(words, k=pick.choice([5, 50, 500]))
        toxic = i % 5 == 0
        if toxic:
            text[pick.randrange(len(text))] = pick.choice(["gremlin", "gremlins", "ogre"])
        elif i % 7 == 0:
            text += ["friendly", "ogre"]
        rows.append((i, " ".join(text), int(toxic)))
    model = learned(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert any(t.startswith(" grem") for t in model.terms)
    new = [(1, "lorem ipsum gr3mlin dolor"), (2, "lorem ipsum dolor"), (3, None), (4, ""), (None, "amet gremlins")]
    scores = {r["doc_id"]: r["score"] for r in toxicity(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert scores[1] >= 0.3 and scores[None] >= 0.3
    assert max(scores[2], scores[3], scores[4]) < 0.3


def test_learns_a_term_that_is_rarer_than_many_ordinary_words(spark):
    pick = random.Random(9)
    words, rows = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(3_000)], []
    for i in range(120):
        text = pick.sample(words, len(words)) + ["gremlin"] * (i < 25)
        rows.append((" ".join(text), int(i < 40)))
    assert any(t.startswith(" grem") for t in learned(spark.createDataFrame(rows, "text string, toxic int")).terms)


def test_no_labels(spark):
    model = learned(spark.createDataFrame([], "text string, toxic int"))
    docs = spark.createDataFrame([(1, "any text")], "doc_id long, text string")
    assert toxicity(docs, model).first()["score"] == 0
    assert toxicity(docs.limit(0), model).count() == 0


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = learned(labelled_texts(docs, labels))
    rows = toxicity(docs, model).join(labels.where(held_out(labels["doc_id"])), "doc_id").collect()
    toxic = [r["score"] >= 0.3 for r in rows if r["toxic"] == 1]
    clean = [r["score"] >= 0.3 for r in rows if r["toxic"] == 0]
    assert sum(toxic) >= 0.95 * len(toxic) > 0
    assert sum(clean) <= 0.01 * len(clean)
    assert pytest.approx(0, abs=0.3) == model.clean
